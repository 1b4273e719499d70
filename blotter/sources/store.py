"""A namespace of stored incident tables in the Spark catalog.

Each table is a Parquet folder under one root and is registered in a catalog
database, so it can be read with ``spark.table`` or SQL.  Tables are created
with an explicit location: a catalog that forgets them (a new session with
an in-memory catalog) adopts the folder again instead of failing.  Writes go
through ``insertInto``, so the catalog's partition list stays in step with
the files.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.session import cut_lineage, warehouse_dir

MASTER_TABLE = "master"
_NAME = re.compile(r"^[a-z][a-z0-9_]{0,127}$")


class InvalidTableName(ValueError):
    """A table name that is not a plain lower-case identifier."""


class UnknownTable(LookupError):
    """A table the namespace does not hold."""


class DuplicateKey(ValueError):
    """Rows to be written repeat a primary key."""


@contextmanager
def overwrite_mode(spark: SparkSession, mode: str):
    """Run a block with ``spark.sql.sources.partitionOverwriteMode`` set to ``mode``.

    'static' replaces every partition of the table; 'dynamic' only those the
    written rows fall in.  ``insertInto`` reads the mode from the session of
    the DataFrame it writes, which inside ``foreachBatch`` is the stream's
    own session.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def check_name(name: str) -> str:
    """Accept only plain identifiers, so names never inject into statements."""
    if not isinstance(name, str) or not _NAME.match(name):
        raise InvalidTableName(f"invalid table name: {name!r}")
    return name


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def check_unique_key(df: DataFrame, key: Sequence[str]) -> None:
    """Fail if two rows share ``key``; null key parts count as a value.

    One aggregation, combined map-side; only the first offending key is
    brought back.
    """
    dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(1).collect()
    if dup:
        raise DuplicateKey(f"key {list(key)} repeats: {dup[0].asDict()}")


class IncidentStore:
    """Catalog database ``database`` whose tables live under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "incidents"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = check_name(database)

    @classmethod
    def default(cls, spark: SparkSession, database: str = "incidents") -> IncidentStore:
        """The namespace under the session's warehouse folder."""
        return cls(spark, f"{warehouse_dir(spark)}/{database}_tables", database)

    @property
    def history(self) -> IncidentStore:
        """The namespace of what is kept beside these tables: versions, rejected rows, progress."""
        return IncidentStore(self.spark, f"{self.root}_history", f"{self.database}_history")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{check_name(name)}`"

    def path(self, name: str) -> str:
        return f"{self.root}/{check_name(name)}"

    def create_namespace(self) -> None:
        """Create the catalog database if absent."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{check_name(name)}")

    def tables(self) -> list[str]:
        """Names of the tables the namespace holds, sorted."""
        self.create_namespace()
        return sorted(t.name for t in self.spark.catalog.listTables(self.database) if not t.isTemporary)

    def create_table(self, name: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
        """Create the table if absent, at its folder, adopting data already there."""
        self.create_namespace()
        if self.exists(name):
            return
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({cols}) USING parquet{parts} "
            f"LOCATION '{self.path(name)}'"
        )
        if partition_by and path_exists(self.spark, self.path(name)):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} RECOVER PARTITIONS")

    def write(
        self,
        name: str,
        df: DataFrame,
        mode: str = "overwrite",
        partition_by: Sequence[str] = (),
        key: Sequence[str] | None = None,
        only_partitions_written: bool = False,
        gathered: bool = False,
    ) -> None:
        """Write ``df`` to table ``name`` in an explicit mode ('overwrite' or 'append').

        With ``key``, uniqueness is checked first and a repeat writes nothing.
        ``only_partitions_written`` replaces just the partitions ``df`` holds
        rows for (dynamic partition overwrite) and leaves the others.  Tables
        partitioned by year gather each year's rows before the write, so the
        number of files follows from their size, not from the number of tasks;
        ``gathered`` says that few tasks hold each year's rows already.
        """
        check_name(name)
        if mode not in ("overwrite", "append"):
            raise ValueError(f"save mode must be 'overwrite' or 'append', not {mode!r}")
        if key:
            check_unique_key(df, key)
        self.create_table(name, df.schema, partition_by)
        order = [f.name for f in self.spark.table(self.qualified(name)).schema.fields]
        if "year" in partition_by and not gathered:
            df = df.hint("rebalance", "year")
        with overwrite_mode(df.sparkSession, "dynamic" if only_partitions_written else "static"):
            df.select(*order).write.insertInto(self.qualified(name), overwrite=(mode == "overwrite"))
        self.spark.catalog.refreshTable(self.qualified(name))

    def replace_partitions(self, name: str, df: DataFrame, column: str, values: Sequence | None = None, gathered: bool = False) -> None:
        """Replace the partitions of ``values`` (default: all) with ``df``'s rows, others staying as they are.

        New files are complete before old ones go.  Then partitions that
        ``df`` has no rows for are emptied: those whose files are unchanged.
        """
        before = self._newest_files(name, column, values)
        self.write(name, df, partition_by=[column], only_partitions_written=True, gathered=gathered)
        after = self._newest_files(name, column, values)
        left = [v for v, file in before.items() if after.get(v) == file]
        for value in left:
            if value is None:  # no statement addresses the null partition alone
                rest = cut_lineage(self.read(name).where(F.col(column).isNotNull()))
                self.write(name, rest, partition_by=[column])
            else:
                self.empty_partition(name, column, value)

    def empty_partition(self, name: str, column: str, value: int) -> None:
        """Replace one partition with no rows."""
        table = self.qualified(name)
        fields = [f for f in self.read(name).schema.fields if f.name != column]
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in fields)
        self.spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{column}` = {int(value)}) SELECT {nothing} WHERE false")
        self.spark.catalog.refreshTable(table)

    def _newest_files(self, name: str, column: str, values: Sequence | None) -> dict:
        """One file name per partition that has rows; reads no column data."""
        if not self.exists(name):
            return {}
        files = self.read(name).groupBy(column).agg(F.max("_metadata.file_name").alias("file"))
        return {r[column]: r["file"] for r in files.collect() if values is None or r[column] in values}

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Scan a stored table; ``columns`` selects and orders by name."""
        if not self.exists(name):
            raise UnknownTable(f"no table {name!r} in {self.database}")
        df = self.spark.table(self.qualified(name))
        return df.select(*columns) if columns else df

    def _targets(self, which: str, spare: str = MASTER_TABLE) -> list[str]:
        if which == "none":
            return []
        if which == "all":
            return [t for t in self.tables() if t != spare]
        return [check_name(which)]

    def truncate(self, which: str = "none") -> list[str]:
        """Empty 'none', one named table, or 'all' tables but the master.

        Tables keep their schemas.  An unknown name is an error.
        """
        names = self._targets(which)
        for name in names:
            if not self.exists(name):
                raise UnknownTable(f"no table {name!r} in {self.database}")
            table = self.spark.table(self.qualified(name))
            empty = self.spark.createDataFrame([], table.schema)
            with overwrite_mode(self.spark, "static"):
                empty.write.insertInto(self.qualified(name), overwrite=True)
            self.spark.catalog.refreshTable(self.qualified(name))
        return names

    def drop(self, which: str = "none") -> list[str]:
        """Drop 'none', one named table, or 'all' tables but the master.

        A dropped table is emptied first, so a later session that adopts the
        folder finds no stale rows.  Dropping an absent table is not an error.
        """
        names = self._targets(which)
        for name in names:
            if self.exists(name):
                self.truncate(name)
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        return names

    def row_counts(self, names: Iterable[str] | None = None) -> DataFrame:
        """(table_name, rows) for each named table (default: all tables).

        One count per table, answered mostly from Parquet footers; the result
        has one row per table.
        """
        names = list(names) if names is not None else self.tables()
        rows = [(n, int(self.read(n).count())) for n in names]
        return self.spark.createDataFrame(rows, "table_name string, rows bigint")

    def columns(self) -> DataFrame:
        """(table_name, column_name, data_type) of every table."""
        rows = [(t, c, kind) for t in self.tables() for c, kind in self.read(t).dtypes]
        return self.spark.createDataFrame(rows, "table_name string, column_name string, data_type string")
