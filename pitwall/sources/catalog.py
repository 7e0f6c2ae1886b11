"""Catalog layers and table sinks.

A layer is a catalog database whose tables all live under one root URI
(``curated``, ``presentation``). Tables are written as external Parquet
tables with an explicit path, so a rerun replaces them even when a fresh
catalog no longer remembers the previous run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.folders import has_plain_keys, mounted_path, write_key_folders

#: Rows of one key folder that one task writes; a larger folder is shared out among tasks.
ROWS_PER_TASK = 5_000_000


def gathered_by(df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` with the rows of each key in one task, or in several where one would get too many.

    The rows of each key are counted first. Rows of a large key are dealt out by the hash of all their
    columns, so a repeated job deals them out alike. The session's partition count is kept: the cost of
    writing by key grows with the number of folders, not bytes, so it must not be coalesced into a few tasks.
    """
    counts = df.groupBy(*(F.col(k).alias(f"_{k}") for k in keys)).agg(F.count(F.lit(1)).alias("_rows"))
    large = counts.where(F.col("_rows") > rows_per_task)
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    parts = F.coalesce(F.ceil(F.col("_rows") / rows_per_task), F.lit(1))
    part = F.pmod(F.xxhash64(*df.columns), parts)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.join(large, same, "left").withColumn("_part", part).repartition(tasks, *keys, "_part").select(*df.columns)


@dataclass(frozen=True)
class Layer:
    """A database name and the root URI its tables are stored under."""

    database: str
    root: str

    def create(self, spark: SparkSession) -> Layer:
        """Create the database at its root if it does not exist yet."""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")
        return self

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def write(
        self,
        df: DataFrame,
        table: str,
        partition_by: Sequence[str] = (),
        mode: str = "overwrite",
    ) -> None:
        """Store ``df`` as ``database.table`` (Parquet), replacing it by default.

        With partition keys the rows are first gathered by those keys, so a
        key's folder gets one file, or a few if it is large, instead of one
        from every task. ``mode="errorifexists"`` gives create-table-as-select
        semantics.

        On a mounted file system the table is first replaced by an empty one.
        Then tasks write the key folders, and the catalog learns of them once
        all are complete.
        """
        spark, name, path = df.sparkSession, self.qualified(table), self.path(table)
        if not partition_by:
            df.write.format("parquet").mode(mode).saveAsTable(name, path=path)
            return
        folder = mounted_path(spark, path) if mode != "append" and has_plain_keys(df, partition_by) else None
        gathered = gathered_by(df, partition_by)
        first = gathered if folder is None else df.limit(0)
        first.write.format("parquet").mode(mode).partitionBy(*partition_by).saveAsTable(name, path=path)
        if folder is not None:
            write_key_folders(gathered, folder, partition_by)
            # Where the catalog doesn't keep partitions, reads find them by their folders.
            managed = spark.conf.get("spark.sql.hive.manageFilesourcePartitions") == "true"
            (spark.catalog.recoverPartitions if managed else spark.catalog.refreshTable)(name)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a stored table back through the catalog."""
        return spark.table(self.qualified(table))


def write_overwrite(df: DataFrame, layer: Layer, table: str) -> None:
    """Replace a named Parquet table."""
    layer.write(df, table)


def write_partitioned(df: DataFrame, layer: Layer, table: str, partition_by: Sequence[str]) -> None:
    """Replace a table stored one folder per partition-key value."""
    layer.write(df, table, partition_by=partition_by)


def create_table_as(df: DataFrame, layer: Layer, table: str) -> None:
    """Create a table from a query; fails if the table already exists."""
    layer.write(df, table, mode="errorifexists")
