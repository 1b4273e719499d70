"""Find credentials in texts, and the parts of multipart credentials by their neighbours.

Three kinds of span count wherever they occur: a value assigned to a secret's
name, a cloud access key id and a long hexadecimal run.  Other parts are weak
evidence alone: a user or client id, a long opaque string, an endpoint.  They
are reported only near parts that complete them, found by an interval join
within the text.

All of it is Spark expressions.  The texts are scanned once; what moves on are
the places and sizes of matches, never the matched credentials.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import store_rows
from blotter.sources.tables import read_input

#: Most characters between parts that belong together.
REACH = 200


class Kind(NamedTuple):
    """A kind of span: a pattern, and the least length of a group of it (0: the whole match)."""

    name: str
    pattern: str
    group: int
    least: int
    role: str


_QUOTED_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
KINDS = [
    Kind("assign", r"(?i:password|passwd|secret|token|api_?key)" + _QUOTED_VALUE + r"([A-Za-z0-9+/_.=-]+)", 1, 6, "secret"),
    Kind("access", r"AKIA[A-Z0-9]{16,}", 0, 20, "identifier"),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24, "secret"),
]
WEAK_KINDS = [
    Kind("identifier", r"(?i:user_?name|user|login|account|client_?id|access_?key_?id)" + _QUOTED_VALUE + r"([A-Za-z0-9+/_.@-]+)", 1, 3, "identifier"),
    Kind("opaque", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{32,}", 0, 32, "secret"),
    Kind("endpoint", r"(?i:https?|jdbc:[a-z]{2,12}|postgres|postgresql|mysql|mongodb|redis|amqp|ftp)://[^\s\"'<>]+", 0, 10, "endpoint"),
]
#: Roles that complete a weak part of each role; an endpoint needs both.
COMPLETED_BY = {"identifier": ["secret"], "secret": ["identifier"], "endpoint": ["identifier", "secret"]}


def _matches(kind: Kind, rank: int) -> Column:
    """Gap before each match, its length and whether it is long enough, in text order.

    The text between matches is measured only where there is a match.
    """
    pattern = F.lit(kind.pattern)
    found = F.regexp_extract_all("text", pattern, F.lit(0))
    valid = (lambda m: F.length(F.regexp_extract(m, kind.pattern, kind.group)) >= kind.least) if kind.group else (
        lambda m: F.length(m) >= kind.least)
    measured = F.transform(found, lambda m: F.struct(F.length(m).alias("size"), valid(m).alias("valid")))
    gaps = F.transform(F.split("text", kind.pattern, -1), lambda x: F.length(x))
    zipped = F.when(F.col("text").rlike(kind.pattern), F.transform(
        F.arrays_zip(measured.alias("m"), gaps.alias("gap")),
        lambda x, k: F.struct(F.lit(rank).alias("rank"), k.alias("place"), x["gap"].alias("gap"), x["m"]["size"].alias("size"), x["m"]["valid"].alias("valid"))))
    return F.coalesce(zipped, F.array().cast("array<struct<rank:int,place:int,gap:int,size:int,valid:boolean>>"))


def find_parts(docs: DataFrame) -> DataFrame:
    """All parts, weak ones included: ``key`` of the text's row, ``rank`` of the kind, ``start`` and ``end``."""
    kinds = KINDS + WEAK_KINDS
    arrays = docs.select(row_key().alias("key"), F.coalesce("text", F.lit("")).alias("text")).select(
        "key", F.concat(*(_matches(kind, rank) for rank, kind in enumerate(kinds))).alias("parts"))
    rows = arrays.filter(F.size("parts") > 0).dropDuplicates(["key"]).select("key", F.inline("parts"))
    upto = F.expr("sum(gap + coalesce(size, 0)) over (partition by key, rank order by place)")
    return (rows.withColumn("end", upto).filter("valid")
            .select("key", "rank", (F.col("end") - F.col("size")).alias("start"), "end"))


def row_key() -> Column:
    """Names a document row by its id and text; equal rows have equal credentials."""
    return F.xxhash64("doc_id", "text")


def link_parts(parts: DataFrame, reach: int = REACH) -> DataFrame:
    """Keep strong parts, and the weak ones that others within ``reach`` characters complete.

    The join's key is a stretch of one text as long as the reach, which
    holds a bounded number of parts.
    """
    roles = F.array(*(F.lit(k.role) for k in KINDS + WEAK_KINDS))[F.col("rank")]
    parts = parts.withColumn("role", roles)
    strong, weak = F.col("rank") < len(KINDS), F.col("rank") >= len(KINDS)
    stretch = lambda low, high: F.explode(F.sequence(F.floor(low / reach), F.floor(high / reach)))
    near = parts.select("key", F.col("role").alias("other"), F.col("start").alias("from"), F.col("end").alias("to"),
                        stretch(F.col("start"), F.col("end")).alias("stretch"))
    seeking = parts.filter(weak).withColumn("stretch", stretch(F.greatest(F.col("start") - reach, F.lit(0)), F.col("end") + reach))
    within = (F.col("from") <= F.col("end") + reach) & (F.col("to") >= F.col("start") - reach)
    met = (seeking.join(near, ["key", "stretch"]).filter(within)
           .groupBy("key", "rank", "start", "end", "role").agg(*(F.max(F.col("other") == r).alias(r) for r in COMPLETED_BY)))
    complete = F.lit(False)
    for role, others in COMPLETED_BY.items():
        needs = F.col("role") == role
        for other in others:
            needs = needs & F.col(other)
        complete = complete | needs
    columns = ["key", "rank", "start", "end"]
    return parts.filter(strong).select(columns).unionByName(met.filter(complete).select(columns))


def _joined(spans: Column) -> Column:
    """Spans as text, kind:start:end, comma-joined."""
    names = F.array(*(F.lit(k.name) for k in KINDS + WEAK_KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["end"])), ",")


def find_credentials(docs: DataFrame) -> DataFrame:
    """Find the credentials of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row for each document: ``doc_id``; the strong spans' numbers
    ``n_assign``, ``n_access`` and ``n_hex`` and digest ``base_sha256``; all
    ``spans`` as text, in order of start and kind, in code points with the
    end exclusive; and ``n_linked``, the weak parts among them.  A null text
    counts as empty.  Rows that repeat an id are searched each by itself.
    """
    parts = store_rows(find_parts(docs))
    spans = link_parts(parts).groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "rank", "end"))).alias("spans"))
    rows = docs.select("doc_id", row_key().alias("key")).join(spans, "key", "left")
    spans = F.coalesce("spans", F.array().cast("array<struct<start:bigint,rank:int,end:bigint>>"))
    rows = rows.select("doc_id", spans.alias("spans"))
    count = lambda rank: F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")
    base = F.filter("spans", lambda s: s["rank"] < len(KINDS))
    return rows.select(
        "doc_id", *(count(rank).alias(f"n_{kind.name}") for rank, kind in enumerate(KINDS)),
        F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(base)).cast("long").alias("n_linked"))


def redact_credentials(docs: DataFrame, mark: str = "[credential]") -> DataFrame:
    """Replace every credential span by ``mark``, keeping all rows and columns.

    Overlapping spans become one mark.  ``n_chars``, where there is such a
    column, follows the new text.
    """
    linked = link_parts(store_rows(find_parts(docs)))
    before = F.expr("coalesce(max(end) over (partition by key order by start, end, rank rows between unbounded preceding and 1 preceding), 0)")
    cuts = (linked.withColumn("before", before).filter("end > before")
            .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "before", "end"))).alias("cuts")))
    kept = F.transform("cuts", lambda c: F.when(c["start"] < c["before"], "").otherwise(
        F.concat(F.col("text").substr((c["before"] + 1).cast("int"), (c["start"] - c["before"]).cast("int")), F.lit(mark))))
    rest = F.col("text").substr((F.element_at("cuts", -1)["end"] + 1).cast("int"), F.length("text"))
    text = F.when(F.col("cuts").isNull(), F.col("text")).otherwise(F.concat(F.array_join(kept, ""), rest))
    key = "credential_row_key"
    out = docs.withColumn(key, row_key()).join(cuts.withColumnRenamed("key", key), key, "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("cuts").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of all documents."""
    return find_credentials(read_input(spark, data_dir, "documents"))
