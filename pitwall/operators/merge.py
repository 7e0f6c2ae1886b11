"""Merging deliveries into stored Parquet tables without a table format.

A :class:`BucketedTable` stores rows in folders by a hash bucket of a key
(``_bucket=0 .. n-1``). Merging a batch of incoming rows reads only the
buckets the batch touches, sets their rows aside, reduces stored and incoming
rows together with an order-independent rule (latest version wins, or a group
replaced by its newest delivery), and overwrites just those buckets. The
number of folders is fixed by the bucket count, not by the data, so the
layout holds at any scale, and a merge rewrites work proportional to the
rows it touches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.operators.versions import latest_delivery_per_group, latest_versions

BUCKET = "_bucket"


def stored_rows(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no file; any other fault is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job has written ``path`` to its end."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table at ``path``, one folder per hash bucket of ``key``."""

    path: str
    key: tuple[str, ...]
    buckets: int = 64

    def bucket_of(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int"))

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The stored rows (empty, with ``schema``, before the first merge)."""
        stored = stored_rows(spark, self.path)
        return spark.createDataFrame([], schema) if stored is None else stored.select(*schema.fieldNames())

    def merge(
        self,
        spark: SparkSession,
        incoming: DataFrame,
        reduce: Callable[..., DataFrame],
        staging: str,
    ) -> None:
        """Merge ``incoming`` into the stored rows, rewriting only the buckets it touches.

        ``reduce(rows, within)`` turns stored-plus-incoming rows into the new
        current rows; it must be order-independent and idempotent. Its shuffle
        by key is the only one: each of its tasks writes its share of every
        bucket, in key order, which also keeps the files small.

        The stored rows of those buckets are first copied to ``staging``, and
        the merge takes them from there. So the table is never read and
        overwritten by the same job, and the merged rows are written once,
        straight into the table.

        ``staging`` names this delivery: no other may use it. When a stopped
        merge is run again, a complete copy there is merged with the delivery
        once more - the stop may have left the table half overwritten - and an
        incomplete one is written anew. A delivery with columns that the table
        lacks, or without some that it has, is refused.

        Only buckets that receive rows are replaced, so a rule
        must never empty a touched bucket; both rules below keep at least the
        incoming rows' keys (the newest version of a key, or the newest
        delivery of a group, is always among the incoming or stored rows).
        """
        columns, tagged = incoming.columns, self.bucket_of(incoming)
        if not is_complete(spark, staging):
            stored = stored_rows(spark, self.path)
            if stored is None:
                held = tagged.limit(0)
            elif set(stored.columns) != {*columns, BUCKET}:
                raise ValueError(f"{self.path} has columns {stored.columns}, the delivery {columns}")
            else:
                # At most ``buckets`` values.
                touched = [r[0] for r in tagged.select(BUCKET).distinct().collect()]
                held = stored.where(F.col(BUCKET).isin(touched)).select(*columns, BUCKET)
            held.write.mode("overwrite").parquet(staging)
        merged = reduce(spark.read.parquet(staging).unionByName(tagged), [BUCKET]).select(*columns, BUCKET)
        (
            merged.sortWithinPartitions(BUCKET, *self.key)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(self.path)
        )


def keep_latest(key: Sequence[str], version: str) -> Callable[..., DataFrame]:
    """Reduction rule: one row per ``key``, the greatest ``version`` (copies are identical)."""

    def rule(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        return latest_versions(df, [*within, *key], version)

    return rule


def keep_newest_delivery(group: Sequence[str], row_key: Sequence[str], version: str) -> Callable[..., DataFrame]:
    """Reduction rule: each group's rows from its newest delivery only, one per ``row_key``."""

    def rule(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        return latest_delivery_per_group(df, [*within, *group], [*within, *row_key], version)

    return rule
