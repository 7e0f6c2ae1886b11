"""Reading corpus tables, writing intermediate ones, and filtering by a bounded set of ids."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pitwall.sources import fresh_folder

#: Bits of an id filter: 1 MB, however many ids it holds.
FILTER_BITS = 1 << 23


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later steps never recompute it."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _bit(column: Column) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def bit_set(places: DataFrame, column: str, bits: int) -> np.ndarray:
    """One bit for each place from 0 to ``bits`` - 1, set where ``places[column]`` names it; for :func:`is_set`.

    Tasks build the bits, so the driver gets ``bits`` / 8 bytes at most, however many places there are.
    """
    parts = places.groupBy(F.bitmap_bucket_number(column).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(column)).alias("bits")
    )
    mask = np.zeros((bits // 32768 + 2) * 4096, dtype=np.uint8)
    for row in parts.collect():
        at = row["bucket"] * 4096
        mask[at : at + 4096] = np.frombuffer(row["bits"], dtype=np.uint8)
    return mask


def is_set(mask: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether :func:`bit_set` has set each of ``places``. Spark keeps place 0 apart, before the other buckets."""
    at = np.where(places == 0, 0, places.astype(np.int64) + 32767)
    return (mask[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def maybe_among(ids: DataFrame, column: str):
    """A function of a column: false only where its value is surely not in ``ids[column]``.

    It keeps rows that a later join would drop from being shuffled. The bits have a fixed size; with
    very many ids more rows pass, and the join decides.
    """
    mask = bit_set(ids.select(_bit(F.col(column)).alias("bit")), "bit", FILTER_BITS)

    @arrow_udf("boolean")
    def present(places: pa.Array) -> pa.Array:
        return pa.array(is_set(mask, places.to_numpy(zero_copy_only=False)))

    return lambda c: present(_bit(c))


def batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch of the given columns, cast to the schema's types."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)],
        schema=schema,
    )


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run`` for ``mapInArrow``; at the end of a task the worker gives back memory that Arrow keeps.

    Python workers stay for later tasks, and several wait beside those at work.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return task
