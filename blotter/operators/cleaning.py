"""From the raw export to the cleaned, deduplicated master table.

The order of steps matters and follows the load job: null checks, then the
two deduplication passes on the raw text, then the time fields, then column
removal and text normalisation, and last the integer area codes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import clock_hour, half_day, label_form, month_of, parse_report_time, trim_spaces
from blotter.schema import (
    LABEL_COLUMNS,
    MASTER_COLUMNS,
    RAW_COLUMNS,
    RAW_ONLY_COLUMNS,
    REQUIRED_COLUMNS,
    VERSIONED_COLUMNS,
)

# Words of 64 bits in the filter that marks keys: a power of two.
_FILTER_WORDS = 2**20


def require_columns(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows with a null in any of ``columns``; empty text is not null."""
    return df.dropna(how="any", subset=list(columns))


def keep_lowest(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key`` value: the row lowest by ``order``, ascending, nulls last.

    ``order`` must name every column other than ``key``, so the winner is a
    whole row and ties are exact copies.  Spark keeps one row per key in each
    task before the shuffle, so a key repeated on a third of all rows costs
    one row per map task.
    """
    if sorted(order) != sorted(c for c in df.columns if c != key):
        raise ValueError(f"order must list every column but {key!r}")
    lowest = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("row_rank", F.row_number().over(lowest)).where("row_rank = 1").select(*df.columns)


def _place(hashed: str) -> tuple[Column, Column]:
    """The word of the filter that a hash belongs to, and its three bits in there."""
    bits = " | ".join(f"shiftleft(1L, int(shiftrightunsigned({hashed}, {start}) & 63))" for start in (0, 6, 12))
    return F.expr(f"shiftrightunsigned({hashed}, 18) & {_FILTER_WORDS - 1}"), F.expr(bits)


def _marked(df: DataFrame, key: str, hashes: DataFrame) -> tuple[DataFrame, Column]:
    """``df`` with the filter of ``hashes`` (column ``hashed``) at hand, and whether a row's ``key`` passes it.

    Every key with one of the hashes passes.  Of others one in a thousand does
    where a few million are marked, and more only where there are far more.
    """
    word, bits = _place("hashed")
    marks = hashes.select(word.alias(f"word_{key}"), bits.alias("bits")).groupBy(f"word_{key}").agg(F.bit_or("bits").alias(f"bits_{key}"))
    word, bits = _place(f"xxhash64({key})")
    return (df.withColumn(f"word_{key}", word).join(F.broadcast(marks), f"word_{key}", "left"),
            F.coalesce(F.col(f"bits_{key}").bitwiseAND(bits) == bits, F.lit(False)))


def rows_with(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``keys``, few of many: hardly any others are shuffled."""
    near, passes = _marked(df, key, keys.select(F.xxhash64(key).alias("hashed")))
    return near.where(passes).select(*df.columns).join(keys, key, "left_semi")


def split_shared(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows that share no value of ``keys`` with another row, and the rest.

    Few rows repeat a key, so what works on whole groups needs to shuffle only
    the second part; of the first each query reads just its own columns.  Only
    hashes of the keys are counted over all rows.  Those that repeat are marked
    in a filter of fixed size (16 MB a key at most) that every task gets.  Now
    and then another key passes it, so some lone rows are among the second
    part, but never the reverse.  ``df`` is read several times: pass a scan.
    """
    flagged, shared = df, F.lit(False)
    for key in keys:
        counted = df.groupBy(F.xxhash64(key).alias("hashed")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        flagged, repeats = _marked(flagged, key, counted)
        shared = shared | repeats
    return flagged.where(~shared).select(*df.columns), flagged.where(shared).select(*df.columns)


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep one raw report per id, then of those one per case number.

    Pass 1 keeps per id the row lowest by (casenumber, date1, the other raw
    columns in table order); pass 2 per casenumber the lowest by (id, date1,
    the others).  Raw text is compared as stored.  Reports that share neither
    with another stay as they are and take no part in the passes.
    """
    alone, df = split_shared(df, ["id", "casenumber"])
    cols = df.columns
    by_id = ["casenumber", "date1"] + [c for c in cols if c not in ("id", "casenumber", "date1")]
    by_case = ["id", "date1"] + [c for c in cols if c not in ("id", "casenumber", "date1")]
    return alone.unionByName(keep_lowest(keep_lowest(df, "id", by_id), "casenumber", by_case))


def add_time_fields(df: DataFrame, text_column: str = "date1") -> DataFrame:
    """Add occurrence_date, hour (1-12), month and am_pm from the raw text time."""
    ts = parse_report_time(text_column)
    return df.withColumn("occurrence_date", ts).withColumns(
        {
            "hour": clock_hour("occurrence_date"),
            "month": month_of("occurrence_date"),
            "am_pm": half_day("occurrence_date"),
        }
    )


def drop_unused_columns(df: DataFrame) -> DataFrame:
    """Derive the time fields, then remove the eight raw-only columns."""
    return add_time_fields(df).drop(*RAW_ONLY_COLUMNS)


def trim_lower(df: DataFrame) -> DataFrame:
    """Trim U+0020 from every text column; lower-case the four label columns."""
    exprs = {}
    for field in df.schema.fields:
        if field.dataType.typeName() != "string":
            continue
        c = trim_spaces(field.name)
        exprs[field.name] = F.lower(c) if field.name in LABEL_COLUMNS else c
    return df.withColumns(exprs)


def underscore_spaces(df: DataFrame) -> DataFrame:
    """Replace every U+0020 in the four label columns with '_', one for one."""
    return df.withColumns({c: F.translate(c, " ", "_") for c in LABEL_COLUMNS if c in df.columns})


def area_codes_to_int(df: DataFrame) -> DataFrame:
    """District, ward and community area as integers."""
    return df.withColumns({c: F.col(c).cast("int") for c in ("district", "ward", "communityarea")})


def normalise(df: DataFrame) -> DataFrame:
    """Time fields, column removal, text clean-up and integer area codes.

    Everything the load does to a row after the null checks and
    deduplication.  Extra columns (such as a feed's delivery time) pass
    through.
    """
    out = drop_unused_columns(df)
    texts = {c: trim_spaces(c) for c in ("casenumber", "location") if c in out.columns}
    labels = {c: label_form(c) for c in LABEL_COLUMNS}
    return area_codes_to_int(out.withColumns({**texts, **labels}))


def clean_incidents(raw: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """The master table: checked, deduplicated, typed and normalised incidents."""
    return clean_versions(raw, required).select(*MASTER_COLUMNS)


def with_update_time(df: DataFrame) -> DataFrame:
    """Normalise rows as the master does, keeping each row's parsed update time.

    Extra columns, such as a feed's delivery time, pass through.
    """
    stamped = df.withColumn("updated_at", parse_report_time("updatedon"))
    return normalise(stamped).withColumnRenamed("updated_at", "updatedon")


def clean_versions(raw: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """The master with each row's last update time (``updatedon``, parsed).

    Stored so that later merges can tell which version of an incident is
    newer.
    """
    deduped = deduplicate(require_columns(raw.select(*RAW_COLUMNS), required))
    return with_update_time(deduped).select(*VERSIONED_COLUMNS)


def quarantine_rejected_rows(raw: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Every raw row cleaning does not keep, with the reason it was dropped.

    Reasons, first that applies: ``null_<column>`` for each required column
    in order, then ``duplicate_id`` (lost in the id pass) or
    ``duplicate_casenumber`` (lost in the casenumber pass).  Each raw row,
    repeats included, gets its own row, so kept plus quarantined rows equal
    the input rows.

    Each physical row is tagged once so that of several identical copies
    exactly one can win; the tag is the last sort field, so winners hold the
    same values as in :func:`clean_incidents`.  Rows are matched to the
    winners by tag, a unique key, so no group grows with repeated content.
    Reports that share neither id nor case number with another are never lost.
    The tag comes from the row's partition and position, which a re-read of
    the same files (a retried task, another branch of the plan) reproduces;
    pass a file scan or a checkpointed DataFrame, not a shuffled one.
    """
    raw = raw.select(*RAW_COLUMNS).withColumn("row_tag", F.monotonically_increasing_id())
    reason = F.lit(None).cast("string")
    for c in reversed(list(required)):
        reason = F.when(F.col(c).isNull(), F.lit(f"null_{c}")).otherwise(reason)
    nulls = raw.where(reason.isNotNull()).select(*RAW_COLUMNS, reason.alias("reason"))

    _, valid = split_shared(require_columns(raw, required), ["id", "casenumber"])
    others = [c for c in RAW_COLUMNS if c not in ("id", "casenumber", "date1")] + ["row_tag"]
    pass1 = keep_lowest(valid, "id", ["casenumber", "date1"] + others)
    pass2 = keep_lowest(pass1, "casenumber", ["id", "date1"] + others)
    survived = pass1.select("row_tag", F.lit(1).alias("passes")).unionByName(
        pass2.select("row_tag", F.lit(2).alias("passes"))
    )
    survived = survived.groupBy("row_tag").agg(F.max("passes").alias("passes"))
    lost_reason = F.when(F.col("passes").isNull(), F.lit("duplicate_id")).when(
        F.col("passes") == 1, F.lit("duplicate_casenumber")
    )
    lost = valid.join(survived, "row_tag", "left").where(lost_reason.isNotNull())
    return nulls.unionByName(lost.select(*RAW_COLUMNS, lost_reason.alias("reason")))


def _lowest_sql(source: str, key: str, order: Sequence[str]) -> str:
    keys = ", ".join(f"{c} NULLS LAST" for c in order)
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {key} ORDER BY {keys}) AS rn FROM {source}) WHERE rn = 1"
    )


_OTHERS = [c for c in RAW_COLUMNS if c not in ("id", "casenumber", "date1")]

# DuckDB statement of the master table over a view named incident_reports.
MASTER_SQL = f"""
WITH valid AS (
  SELECT * FROM incident_reports
  WHERE id IS NOT NULL AND casenumber IS NOT NULL AND location_description IS NOT NULL
), by_id AS ({_lowest_sql("valid", "id", ["casenumber", "date1"] + _OTHERS)}
), by_case AS ({_lowest_sql("by_id", "casenumber", ["id", "date1"] + _OTHERS)}
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(date1,
      '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} (0[1-9]|1[0-2]):[0-9]{{2}}:[0-9]{{2}} (AM|PM)')
    THEN try_strptime(date1, '%m/%d/%Y %I:%M:%S %p') END AS ts
  FROM by_case
)
SELECT id, trim(casenumber, ' ') AS casenumber, CAST(ts AS TIMESTAMP) AS occurrence_date, arrest,
  replace(lower(trim(block, ' ')), ' ', '_') AS block,
  replace(lower(trim(crimetype, ' ')), ' ', '_') AS crimetype,
  replace(lower(trim(description, ' ')), ' ', '_') AS description,
  replace(lower(trim(location_description, ' ')), ' ', '_') AS location_description,
  year, latitude, longitude,
  CAST((hour(ts) + 11) % 12 + 1 AS INTEGER) AS hour,
  CASE WHEN hour(ts) < 12 THEN 'AM' WHEN hour(ts) >= 12 THEN 'PM' END AS am_pm,
  trim(location, ' ') AS location,
  CAST(month(ts) AS INTEGER) AS month,
  CAST(trunc(district) AS INTEGER) AS district,
  CAST(trunc(ward) AS INTEGER) AS ward,
  CAST(trunc(communityarea) AS INTEGER) AS communityarea
FROM timed
"""

_TS = """CASE WHEN regexp_full_match(date1,
      '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} (AM|PM)')
    THEN CAST(try_strptime(date1, '%m/%d/%Y %I:%M:%S %p') AS TIMESTAMP) END"""
_REQUIRED = "id IS NOT NULL AND casenumber IS NOT NULL AND location_description IS NOT NULL"
_TIMED = f"SELECT *, {_TS} AS occurrence_date FROM incident_reports"

# DuckDB statements of the single cleaning steps.
PARSE_TIMESTAMP_SQL = f"SELECT id, date1, occurrence_date FROM ({_TIMED})"
CLOCK_HOUR_SQL = f"""
SELECT id, occurrence_date, CAST((hour(occurrence_date) + 11) % 12 + 1 AS INTEGER) AS hour FROM ({_TIMED})
"""
HALF_DAY_SQL = f"""
SELECT id, occurrence_date,
  CASE WHEN hour(occurrence_date) < 12 THEN 'AM' WHEN hour(occurrence_date) >= 12 THEN 'PM' END AS am_pm
FROM ({_TIMED})
"""
MONTH_OF_YEAR_SQL = f"SELECT id, occurrence_date, CAST(month(occurrence_date) AS INTEGER) AS month FROM ({_TIMED})"
REQUIRE_COLUMNS_SQL = f"SELECT * FROM incident_reports WHERE {_REQUIRED}"
DROP_UNUSED_COLUMNS_SQL = f"""
SELECT id, casenumber, block, crimetype, description, location_description, arrest, district, ward,
  communityarea, year, latitude, longitude, location, occurrence_date,
  CAST((hour(occurrence_date) + 11) % 12 + 1 AS INTEGER) AS hour,
  CAST(month(occurrence_date) AS INTEGER) AS month,
  CASE WHEN hour(occurrence_date) < 12 THEN 'AM' WHEN hour(occurrence_date) >= 12 THEN 'PM' END AS am_pm
FROM ({_TIMED})
"""
TRIM_LOWER_SQL = f"""
SELECT * REPLACE (trim(casenumber, ' ') AS casenumber, lower(trim(block, ' ')) AS block,
  lower(trim(crimetype, ' ')) AS crimetype, lower(trim(description, ' ')) AS description,
  lower(trim(location_description, ' ')) AS location_description, trim(location, ' ') AS location,
  trim(am_pm, ' ') AS am_pm)
FROM ({DROP_UNUSED_COLUMNS_SQL})
"""
UNDERSCORE_SPACES_SQL = f"""
SELECT * REPLACE (replace(block, ' ', '_') AS block, replace(crimetype, ' ', '_') AS crimetype,
  replace(description, ' ', '_') AS description,
  replace(location_description, ' ', '_') AS location_description)
FROM ({TRIM_LOWER_SQL})
"""
DEDUPLICATE_SQL = f"""
WITH valid AS ({REQUIRE_COLUMNS_SQL}),
by_id AS ({_lowest_sql("valid", "id", ["casenumber", "date1"] + _OTHERS)})
{_lowest_sql("by_id", "casenumber", ["id", "date1"] + _OTHERS)}
"""
QUARANTINE_REJECTED_ROWS_SQL = f"""
WITH tagged AS (SELECT *, row_number() OVER () AS tag FROM incident_reports),
valid AS (SELECT * FROM tagged WHERE {_REQUIRED}),
by_id AS ({_lowest_sql("valid", "id", ["casenumber", "date1"] + _OTHERS + ["tag"])}),
by_case AS ({_lowest_sql("by_id", "casenumber", ["id", "date1"] + _OTHERS + ["tag"])})
SELECT * EXCLUDE (tag), CASE WHEN id IS NULL THEN 'null_id' WHEN casenumber IS NULL THEN 'null_casenumber'
  ELSE 'null_location_description' END AS reason
FROM tagged WHERE NOT ({_REQUIRED})
UNION ALL SELECT * EXCLUDE (tag), 'duplicate_id' FROM valid WHERE tag NOT IN (SELECT tag FROM by_id)
UNION ALL SELECT * EXCLUDE (tag), 'duplicate_casenumber' FROM by_id WHERE tag NOT IN (SELECT tag FROM by_case)
"""
