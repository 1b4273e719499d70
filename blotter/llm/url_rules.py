"""Judge URLs by rules on host suffixes and path prefixes, matched by hashes.

A rule such as ``example.com/en/`` fits its host and all subdomains, and
every path that starts with its own.  Each URL is expanded into the host
suffixes and path prefixes that a rule could consist of.  They meet the
rules in an equi-join on a four-byte hash prefix; full digests confirm the
match, and the longest rule decides.  Each distinct URL is judged once.

All of it is Spark expressions.  Rules are one side of a plain join: a small
list is broadcast by its measured size, a large one is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.tables import read_input

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rules for the collected pages: one site's English pages only under www, and no Spanish or French pages of .net hosts.
PAGE_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both are empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, parts, k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _digest(expression: Column) -> Column:
    return F.sha2(expression.cast("binary"), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every page's URL by the longest rule that fits it.

    ``pages`` has ``page_id`` and ``url``, ``rules`` ``rule`` (host, then
    path from its first slash) and ``verdict``; other columns are ignored.
    Returns one row for each page row: ``page_id``, ``host``, ``path``,
    ``rule`` and ``verdict``; null and ``default`` where no rule fits.  Of
    rules with one text, blocking wins.  Of different rules of one length,
    the one with the longer host wins.  Null rules are ignored.
    """
    split = lambda column: (F.regexp_extract(column, "^[^/]*", 0), F.regexp_extract(column, "(?s)/.*", 0))
    host, path = split(F.col("rule"))
    rules = (rules.filter("rule is not null").groupBy(F.concat(F.translate(host, UPPER, LOWER), path).alias("rule"))
             .agg(F.max("verdict").alias("verdict")))
    host, path = split(F.col("rule"))
    rules = rules.select("rule", "verdict", F.size(F.split(host, "[.]", -1)).alias("labels"), F.length(path).alias("reach"), F.length("rule").alias("size"),
                         _digest(F.col("rule")).alias("digest"))
    # Shapes of rules: far fewer than rules, since labels and lengths are small numbers.
    shapes = [(r.labels, r.reach) for r in rules.select("labels", "reach").distinct().collect()]
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    suffix = lambda labels: F.substring_index("host", ".", -labels)
    fits = lambda labels, reach: (F.size(F.split("host", "[.]", -1)) >= labels) & (F.length("path") >= reach)
    expressions = F.array_compact(F.array(*(
        F.when(fits(labels, reach), F.concat(suffix(labels), F.substring("path", 1, reach))) for labels, reach in shapes)))
    expressions = expressions if shapes else F.array().cast("array<string>")
    asked = (pages.select("host", "path").distinct().select("host", "path", F.explode(expressions).alias("expression"))
             .withColumn("asked", _digest(F.col("expression"))).withColumn("prefix", F.substring("asked", 1, 8)))
    met = asked.join(rules.withColumn("prefix", F.substring("digest", 1, 8)), "prefix").filter("asked = digest")
    best = met.groupBy("host", "path").agg(F.max(F.struct("size", -F.col("reach"), "rule", "verdict")).alias("best"))
    return pages.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all pages by PAGE_RULES."""
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, rule string")
    return judge_urls(read_input(spark, data_dir, "pages"), rules)
