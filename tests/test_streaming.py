"""Streaming the feed: restart from the checkpoint, end equal to a one-shot merge."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from blotter.operators import cleaning as C
from blotter.operators import merge as MG
from blotter.plans.master import build_master
from blotter.sources.store import IncidentStore
from blotter.sources.tables import incident_reports, incident_updates
from blotter.streaming import feed as S


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def land(spark, feed, folder, sources):
    """Write some export files of the feed into the landing folder."""
    feed.where(F.col("source_file").isin(sources)).write.mode("append").partitionBy("source_file").parquet(folder)


@pytest.fixture(scope="module")
def feed_setup(spark, odd_dir, tmp_path_factory):
    feed = incident_updates(spark, odd_dir)
    order = feed.groupBy("source_file").agg(F.min("received_at").alias("t")).orderBy("t", "source_file")
    names = [r["source_file"] for r in order.collect()]
    return feed, names, str(tmp_path_factory.mktemp("landing"))


def run_in_two_parts(spark, feed, names, base_dir, job, store):
    """Land the first half, run, then land the rest and restart from the checkpoint."""
    folder = os.path.join(base_dir, uuid.uuid4().hex)
    checkpoint = os.path.join(base_dir, "cp-" + uuid.uuid4().hex)
    half = len(names) // 2
    land(spark, feed, folder, names[:half])
    job(store, S.read_feed_stream(spark, folder, 40), checkpoint)
    land(spark, feed, folder, names[half:])
    return job(store, S.read_feed_stream(spark, folder, 40), checkpoint)


def test_ingest_survives_restart(spark, odd_dir, feed_setup):
    feed, names, base_dir = feed_setup
    store = IncidentStore.default(spark, f"s_{uuid.uuid4().hex[:8]}")
    raw = incident_reports(spark, odd_dir)
    build_master(store, raw)
    got = run_in_two_parts(spark, feed, names, base_dir, S.ingest_updates, store)
    expected = MG.upsert_incident_updates(C.clean_versions(raw), feed)
    assert rows(got) == rows(expected)


def test_arrival_counts_survive_restart(spark, feed_setup):
    feed, names, base_dir = feed_setup
    store = IncidentStore.default(spark, f"s_{uuid.uuid4().hex[:8]}")
    got = run_in_two_parts(spark, feed, names, base_dir, S.arrival_counts, store)
    expected = S.arrival_count_rows(feed)
    assert rows(got) == rows(expected)
    assert got.agg(F.sum("records")).first()[0] == feed.distinct().count()


def test_late_incidents_survive_restart(spark, feed_setup):
    feed, names, base_dir = feed_setup
    store = IncidentStore.default(spark, f"s_{uuid.uuid4().hex[:8]}")
    got = run_in_two_parts(spark, feed, names, base_dir, S.late_incidents, store)
    expected = S.late_incident_rows(feed)
    assert rows(got) == rows(expected)
    assert got.count() > 0
    assert got.where(F.col("delay_days") < 30).count() == 0


def test_files_weeks_out_of_order_are_counted(spark, feed_setup):
    feed, _, base_dir = feed_setup
    store = IncidentStore.default(spark, f"s_{uuid.uuid4().hex[:8]}")
    folder, checkpoint = (os.path.join(base_dir, uuid.uuid4().hex) for _ in range(2))
    row = feed.where("received_at is not null").limit(1)
    for day in ("2019-04-20", "2019-04-01"):  # made-up delivery times, the earlier one landing last
        late = row.withColumn("received_at", F.to_timestamp_ntz(F.lit(day + " 05:00:00"))).withColumn("source_file", F.lit(day))
        late.write.mode("append").partitionBy("source_file").parquet(folder)
        got = S.arrival_counts(store, S.read_feed_stream(spark, folder), checkpoint)
    assert got.agg(F.sum("records")).first()[0] == 2


def test_records_without_a_delivery_time_are_counted(spark, feed_setup, tmp_path):
    feed, names, _ = feed_setup
    store = IncidentStore.default(spark, f"s_{uuid.uuid4().hex[:8]}")
    some = feed.where(F.col("source_file").isin(names[:2]))
    unknown = some.limit(5).withColumn("received_at", F.lit(None).cast(feed.schema["received_at"].dataType))
    got = run_in_two_parts(spark, some.unionByName(unknown).localCheckpoint(), names[:2], str(tmp_path), S.arrival_counts, store)
    assert got.where("window_start is null").agg(F.sum("records")).first()[0] == unknown.distinct().count()
