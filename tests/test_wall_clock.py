"""Wall-clock times count as written, also in the hour that a session time zone skips."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from blotter.functions import elapsed_micros, hour_start
from blotter.operators.merge import latest_versions
from blotter.schema import VERSIONED_SCHEMA
from blotter.streaming.feed import arrival_count_rows

GAP, AFTER = datetime(2019, 3, 10, 2, 30), datetime(2019, 3, 10, 3, 15)


@pytest.fixture(params=["America/Chicago", "UTC"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_times_in_the_skipped_hour(spark, zone):
    times = spark.createDataFrame([(GAP, AFTER)], "a timestamp_ntz, b timestamp_ntz")
    row = times.select(elapsed_micros(F.col("a"), F.col("b")).alias("gap"), elapsed_micros(F.col("b"), F.col("a")).alias("back"),
                       hour_start("a").alias("hour")).first()
    assert (row.gap, row.back) == (45 * 60 * 1_000_000, -45 * 60 * 1_000_000)
    assert row.hour == datetime(2019, 3, 10, 2)


def newest(spark, *times):
    """Update time of the version that wins among versions of one id with these times."""
    versions = spark.createDataFrame([(t,) for t in times], "updatedon timestamp_ntz")
    empty = {f.name: F.lit(None).cast(f.dataType) for f in VERSIONED_SCHEMA.fields if f.name != "updatedon"}
    extra = {"id": F.lit(1), "received_at": F.lit(None).cast("timestamp_ntz"), "from_feed": F.lit(1)}
    return latest_versions(versions.withColumns({**empty, **extra})).first()["updatedon"]


def test_later_version_wins_in_the_skipped_hour(spark, zone):
    assert newest(spark, GAP, AFTER) == newest(spark, AFTER, GAP) == AFTER


def test_unknown_times_are_oldest(spark, zone):
    assert newest(spark, None, datetime(1, 1, 2)) == datetime(1, 1, 2)


def test_arrivals_keep_their_hour(spark, zone):
    feed = spark.createDataFrame([(GAP, "THEFT"), (GAP, "THEFT"), (AFTER, "THEFT")], "received_at timestamp_ntz, crimetype string")
    got = {(r.window_start, r.window_end, r.records) for r in arrival_count_rows(feed).collect()}
    assert got == {(datetime(2019, 3, 10, 2), datetime(2019, 3, 10, 3), 1), (datetime(2019, 3, 10, 3), datetime(2019, 3, 10, 4), 1)}
