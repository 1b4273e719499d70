"""Turn collected documents into packed training sequences.

Documents of low quality go first, then near copies, documents that hold
benchmark passages, and credentials; what is left is tokenised and packed.
``STAGES`` lists the steps.  Each takes ``(spark, docs, data_dir)`` and
returns the documents it keeps with all their columns, the last one the
pieces of the packed sequences.

Decisions are kept by row, not by id: each stage that drops documents names
its rows by the file and place they are stored in, so rows without a doc_id and
different texts under one id are judged each by itself.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.decontamination import find_contamination
from blotter.llm.jaccard_join import group_similar
from blotter.llm.packing import pack_documents
from blotter.llm.quality import score_quality
from blotter.llm.secrets import redact_credentials
from blotter.session import store_rows
from blotter.sources.tables import read_input


def named(docs: DataFrame) -> DataFrame:
    """Each document as ``doc``, with a name for its ``row`` that stays the same however the files are read.

    Documents that don't come straight from files are stored first.
    """
    try:
        place = docs.metadataColumn("_metadata")
        docs.select(place["row_index"])
    except AnalysisException:
        docs = store_rows(docs)
        place = docs.metadataColumn("_metadata")
    return docs.select(F.concat_ws(":", place["file_path"], place["row_index"]).alias("row"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"))


def by_row(rows: DataFrame) -> DataFrame:
    """Named documents as operators read them, with the row's name for an id."""
    return rows.select(F.col("row").alias("doc_id"), "doc.text")


def placed(rows: DataFrame) -> DataFrame:
    """Named rows with their ``file``, the ``stretch`` of 64 places in it that they lie in, and their ``bit`` there."""
    rows = rows.withColumns({"file": F.regexp_replace("row", ":[0-9]+$", ""), "place": F.substring_index("row", ":", -1).cast("long")})
    return rows.withColumns({"stretch": F.expr("place div 64"), "bit": F.expr("shiftleft(1L, int(place % 64))")})


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Named documents but the dropped ones, with their own columns.

    Which ones are dropped takes a bit for each place in a file, so every task
    can have all of them and no text is shuffled, however many there are.
    """
    marks = placed(dropped.select(F.col("doc_id").alias("row"))).groupBy("file", "stretch").agg(F.bit_or("bit").alias("bits"))
    return (placed(rows).join(F.broadcast(store_rows(marks)), ["file", "stretch"], "left")
            .where("coalesce(bits, 0) & bit = 0").select("doc.*"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Labels of the fifth of documents that is held out by id are not learnt from.
    """
    rows = named(docs)
    labels = read_input(spark, data_dir, "labels").filter(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0)
    labels = labels.join(rows.select("doc.doc_id", "row"), "doc_id").select(F.col("row").alias("doc_id"), "quality")
    return without(rows, score_quality(by_row(rows), labels).filter("predicted = 0"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies.

    Near copies share four fifths of their runs of five words, or more.  One
    without an id is kept only if its whole group has none.
    """
    rows = named(docs)
    groups = store_rows(group_similar(by_row(rows), size=5, percent=80).select(F.col("doc_id").alias("row"), "component_id"))
    several = groups.filter(F.col("row") != F.col("component_id")).select("component_id").distinct()
    copies = store_rows(groups.join(several, "component_id", "left_semi").join(rows.select("row", "doc.doc_id"), "row"))
    first = copies.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))["row"].alias("row"))
    return without(rows, copies.join(first, "row", "left_anti").select(F.col("row").alias("doc_id")))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold passages of benchmark items."""
    rows = named(docs)
    return without(rows, find_contamination(by_row(rows), read_input(spark, data_dir, "benchmark")).filter("contaminated"))


def remove_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; no document goes."""
    return redact_credentials(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of up to 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("secret scans", remove_credentials),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``<data_dir>/documents.parquet``, storing what each returns."""
    docs = read_input(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = store_rows(stage(spark, docs, data_dir))
    return docs
