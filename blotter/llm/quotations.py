"""Link replies to what they quote, and order conversations by replies.

Lines that start with ``>`` quote an earlier message, one mark for each
level.  Quoted lines are normalised and hashed, which finds the earlier
messages of the conversation that wrote them.  A message answers the one
that wrote most of what it quotes at the first level.  Following these links
gives each message its thread and depth; the quotes themselves are removed.

All of it is Spark expressions.  Each quoted line first meets only its latest
writer, so common lines don't multiply.  Other writers are looked up only for
messages whose lines have different latest writers, and only by those lines
that a better source must have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import store_rows

QUOTED = r"^\s*>"
MARKS = r"^(?:\s*>)+\s*"
#: A line that introduces a quote.
ATTRIBUTION = r"(?i)^\s*(?:on\b.{1,200}\bwrote|.{1,100}\bschrieb.{0,100}|le\b.{1,200}\ba écrit)\s*:\s*$"


def _line_hash(line: Column) -> Column:
    """Hash of a line's letters and digits, whatever its marks, case and spacing."""
    return F.xxhash64(F.lower(F.regexp_replace(F.regexp_replace(line, MARKS, ""), r"[^\p{L}\p{N}]+", " ")))


def _lines(messages: DataFrame, keep, level) -> DataFrame:
    """Lines of messages that pass ``keep``: hash, size and quote level; lines without letters or digits don't count."""
    lines = F.filter(F.split("text", r"\r?\n", -1), lambda x: keep(x) & x.rlike(r"[\p{L}\p{N}]"))
    return messages.select("conv_id", "turn", F.explode(lines).alias("line")).select(
        "conv_id", "turn", _line_hash(F.col("line")).alias("hash"), F.length("line").alias("size"), level(F.col("line")).alias("level"))


def _replies(quoted: DataFrame, written: DataFrame) -> DataFrame:
    """The earlier message that wrote most of what each message quotes; of equal ones, the latest.

    ``quoted`` has the lines that messages quote (``conv_id``, ``turn``,
    ``hash``, ``size``), ``written`` those they wrote (``conv_id``, ``turn``,
    ``hash``).
    """
    message = ["conv_id", "turn"]
    known = F.col("conv_id").isNotNull() & F.col("turn").isNotNull()
    quoted = quoted.filter(known).groupBy(*message, "hash").agg(F.sum("size").alias("size"))
    written = written.filter(known).select(*message, "hash").distinct()
    # At one turn, quoted lines (with a size) come before written ones, so only earlier writers count.
    earlier = Window.partitionBy("conv_id", "hash").orderBy("turn", F.col("size").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    writer = F.when(F.col("size").isNull(), F.col("turn"))
    lines = store_rows(quoted.unionByName(written, allowMissingColumns=True)
                       .withColumn("source", F.max(writer).over(earlier)).withColumn("writers", F.count(writer).over(earlier))
                       .filter("size is not null and source is not null"))
    best = (lines.groupBy(*message, "source").agg(F.sum("size").alias("size"))
            .groupBy(*message).agg(F.max("size").alias("least"), F.max("source").alias("reply_to"), F.count("*").alias("sources")))
    replies = best.filter("sources = 1").select(*message, "reply_to")
    mixed = store_rows(lines.join(best.filter("sources > 1").select(*message, "least"), message))
    if mixed.isEmpty():
        return replies
    # A source of at least that size has a line besides the most common ones, which together are smaller, or is the latest writer of a single one.
    common_first = Window.partitionBy(*message).orderBy(F.desc("writers"), "hash")
    telling = (mixed.withColumn("place", F.row_number().over(common_first))
               .withColumn("sum", F.sum("size").over(common_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
               .filter("place > 1 and sum >= least").select(*message, "hash"))
    by_source = written.withColumnRenamed("turn", "source")
    sources = (telling.join(by_source, ["conv_id", "hash"]).filter("source < turn").select(*message, "source")
               .unionByName(mixed.select(*message, "source")).distinct())
    scores = (sources.join(mixed.select(*message, "hash", "size"), message).join(by_source, ["conv_id", "source", "hash"])
              .groupBy(*message, "source").agg(F.sum("size").alias("size")))
    return replies.unionByName(scores.groupBy(*message).agg(F.max(F.struct("size", "source"))["source"].alias("reply_to")))


def _threads(replies: DataFrame) -> DataFrame:
    """First message and depth of every reply, by doubling the length of links until all end at a first message.

    Only the links that don't end there yet are joined again.
    """
    links = store_rows(replies.select("conv_id", "turn", F.col("reply_to").alias("thread"), F.lit(1).alias("depth"), F.lit(True).alias("open")))
    while not links.filter("open").isEmpty():
        above = links.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("higher"), F.col("depth").alias("more"))
        longer = links.filter("open").join(above, ["conv_id", "thread"], "left").select(
            "conv_id", "turn", F.coalesce("higher", "thread").alias("thread"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("higher").isNotNull().alias("open"))
        links = store_rows(links.filter("not open").unionByName(longer))
    return links.drop("open")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Order conversations by replies and remove quotes.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored.  Returns one row for each distinct message:
    ``conv_id``; ``thread``, the turn that started its thread; ``turn``;
    ``depth`` below the start; ``reply_to``, the turn it answers (null if it
    quotes nothing that is known); ``role``; ``text`` without quotes;
    ``n_quoted`` lines; and ``quote_levels``, how deep they nest.  Ordered by
    conv_id, thread and turn, every message comes after the one it answers.
    Only earlier turns are answered; of equal candidates, the latest.
    Messages without a conversation or turn are returned, but not linked.  A
    null text stays null.
    """
    messages = messages.select("conv_id", "turn", "role", "text").distinct()
    quoting = messages.filter(F.col("text").rlike(r"(?m)" + QUOTED))
    marks = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", ""))
    quoted = store_rows(_lines(quoting, lambda x: x.rlike(QUOTED), marks))
    written = _lines(messages, lambda x: ~x.rlike(QUOTED), lambda _: F.lit(0))
    replies = store_rows(_replies(quoted.filter("level = 1"), written))
    levels = quoted.groupBy("conv_id", "turn").agg(F.count("*").alias("n_quoted"), F.max("level").alias("quote_levels"))
    lines = F.filter(F.split("text", r"\r?\n", -1), lambda x: ~x.rlike(QUOTED) & ~x.rlike(ATTRIBUTION))
    own = F.when(F.col("text").rlike(r"(?m)" + QUOTED), F.regexp_replace(F.array_join(lines, "\n"), r"^\s+|\s+$", "")).otherwise(F.col("text"))
    keys = ["conv_id", "turn"]
    return (messages.join(replies, keys, "left").join(_threads(replies), keys, "left").join(levels, keys, "left")
            .select("conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", F.coalesce("depth", F.lit(0)).alias("depth"), "reply_to", "role",
                    own.alias("text"), F.coalesce("n_quoted", F.lit(0)).alias("n_quoted"), F.coalesce("quote_levels", F.lit(0)).alias("quote_levels")))
