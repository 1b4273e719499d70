"""Structured Streaming over the update feed as files arrive.

Three jobs read the same stream of feed files:

* :func:`ingest_updates` adds every micro-batch to the stored incident
  versions and publishes the master from them, so the final master equals a
  one-shot merge of the whole feed.
* :func:`arrival_counts` keeps hourly counts of delivered records per type.
* :func:`late_incidents` flags records that arrive long after they occurred.

All three checkpoint their progress; each batch's writes replace what an
earlier attempt of the same batch wrote, so a restart after a stop neither
skips nor repeats a record.  Re-sent copies carry the same ``received_at``,
so they meet within one delivery date: the last two jobs log each
micro-batch by delivery date and compute the dates it touched anew from the
log, however late a file comes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import elapsed_micros, hour_start, label_form, parse_report_time
from blotter.plans.master import publish_master
from blotter.plans.versions import add_feed, current_incidents
from blotter.schema import FEED_COLUMNS, FEED_SCHEMA
from blotter.sources.store import IncidentStore

ARRIVALS_TABLE = "arrival_counts"
LATE_TABLE = "late_incidents"


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed files under ``path`` with the fixed feed schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_name(checkpoint: str, batch_id: int) -> str:
    """A name for one micro-batch of the stream that keeps its progress in ``checkpoint``."""
    return f"stream-{hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}-{batch_id}"


def ingest_updates(store: IncidentStore, feed_stream: DataFrame, checkpoint: str) -> DataFrame:
    """Merge feed files into the stored master until no more are available.

    Each micro-batch adds its rows to the stored versions under its own name,
    which costs what the batch costs, and the master is published from them
    once the run has caught up.  Returns the master with ``updatedon``.
    """
    _run(feed_stream.writeStream.foreachBatch(lambda df, bid: add_feed(store, df, batch_name(checkpoint, bid))), checkpoint)
    publish_master(store)
    return current_incidents(store)


def by_delivery_date(store: IncidentStore, feed_stream: DataFrame, checkpoint: str, name: str, rows_of: Callable) -> None:
    """Keep table ``name`` equal to ``rows_of`` all distinct records delivered so far.

    Each micro-batch is appended to a log, partitioned by delivery date and
    batch.  Then only the dates in the batch are computed anew and replaced,
    so a replayed batch leaves the same tables and no record is too late.
    """
    log = f"{name}_log"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*FEED_COLUMNS, F.to_date("received_at").alias("delivered"), F.lit(batch_name(checkpoint, batch_id)).alias("load"))
        store.history.write(log, rows, partition_by=["delivered", "load"], only_partitions_written=True)
        dates = [r["delivered"] for r in rows.select("delivered").distinct().collect()]
        touched = F.col("delivered").isin([d for d in dates if d is not None])
        if None in dates:
            touched = touched | F.col("delivered").isNull()
        records = store.history.read(log).where(touched).select(*FEED_COLUMNS)
        result = rows_of(records)
        delivered = F.to_date("window_start" if "window_start" in result.columns else "received_at")
        store.write(name, result.withColumn("delivered", delivered), partition_by=["delivered"], only_partitions_written=True)

    _run(feed_stream.writeStream.foreachBatch(write), checkpoint)


def arrival_count_rows(feed: DataFrame) -> DataFrame:
    """Hourly (window_start, window_end, crimetype, records) over distinct records.

    Windows are whole wall-clock hours of ``received_at``.
    """
    return (
        feed.distinct()
        .groupBy(hour_start("received_at").alias("window_start"), label_form("crimetype").alias("crimetype"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select(
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "crimetype",
            "records",
        )
    )


def arrival_counts(store: IncidentStore, feed_stream: DataFrame, checkpoint: str) -> DataFrame:
    """Maintain the hourly arrival counts table as the feed streams in."""
    by_delivery_date(store, feed_stream, checkpoint, ARRIVALS_TABLE, arrival_count_rows)
    return store.read(ARRIVALS_TABLE, ["window_start", "window_end", "crimetype", "records"])


def late_incident_rows(feed: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Distinct records arriving more than ``threshold_days`` after occurring."""
    rows = feed.distinct().where(F.col("id").isNotNull())
    occurred = parse_report_time("date1")
    micros = elapsed_micros(F.col("occurrence_date"), F.col("received_at"))
    return (
        rows.select("id", "casenumber", occurred.alias("occurrence_date"), "received_at")
        .where(F.col("occurrence_date").isNotNull() & (micros > F.lit(threshold_days * 86_400_000_000)))
        .withColumn("delay_days", F.floor(micros / F.lit(86_400_000_000)).cast("int"))
    )


def late_incidents(store: IncidentStore, feed_stream: DataFrame, checkpoint: str, threshold_days: int = 30) -> DataFrame:
    """Maintain the table of records that arrive long after they occurred."""
    by_delivery_date(store, feed_stream, checkpoint, LATE_TABLE, lambda feed: late_incident_rows(feed, threshold_days))
    return store.read(LATE_TABLE, ["id", "casenumber", "occurrence_date", "received_at", "delay_days"])


# DuckDB statements of the streamed results once the whole feed has arrived.
STREAM_LATE_INCIDENTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM incident_updates),
t AS (SELECT id, casenumber, CASE WHEN regexp_full_match(date1,
      '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} (AM|PM)')
    THEN CAST(try_strptime(date1, '%m/%d/%Y %I:%M:%S %p') AS TIMESTAMP) END AS occurrence_date, received_at
  FROM d WHERE id IS NOT NULL)
SELECT id, casenumber, occurrence_date, received_at,
  CAST(floor(date_diff('microsecond', occurrence_date, received_at) / 86400000000) AS INTEGER) AS delay_days
FROM t WHERE occurrence_date IS NOT NULL
  AND date_diff('microsecond', occurrence_date, received_at) > CAST(30 AS BIGINT) * 86400000000
"""
STREAM_ARRIVAL_COUNTS_SQL = """
SELECT date_trunc('hour', received_at) AS window_start, date_trunc('hour', received_at) + INTERVAL 1 HOUR AS window_end,
  replace(lower(trim(crimetype, ' ')), ' ', '_') AS crimetype, count(*) AS records
FROM (SELECT DISTINCT * FROM incident_updates) AS d GROUP BY ALL
"""
