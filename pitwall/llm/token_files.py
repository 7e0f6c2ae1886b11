"""Token counts of documents in flat token files that have no index.

A token file is nothing but ids of a fixed width, each document ended by a separator id. Files are searched
in blocks, each on its own and with vector operations, so a document may begin and end anywhere. A prefix
scan over the blocks of a file - tokens so far, separators so far, place of the last separator - then tells
each block which document it starts in, and where that one began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import batch

BLOCK_TOKENS = 1 << 16

BLOCKS = "file string, block long, tokens binary"


def read_token_files(spark: SparkSession, path: str, width: int = 2) -> DataFrame:
    """``file, block, tokens`` of the flat files under ``path``, of up to 2 GB each, in blocks of BLOCK_TOKENS."""
    size = BLOCK_TOKENS * width
    schema = pa.schema([("file", pa.string()), ("block", pa.int64()), ("tokens", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for name, content in zip(rows["path"].to_pylist(), rows["content"], strict=True):
                content = content.as_buffer()
                for block, start in enumerate(range(0, len(content), size)):
                    yield batch(schema, [name], [block], [content[start : start + size].to_pybytes()])

    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(run, BLOCKS)


def document_lengths(blocks: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """``file, document, start, tokens`` of each document in ``blocks`` (``file, block, tokens``).

    ``document`` counts from 0 in each file, ``start`` is its first token, and ``tokens`` leaves out the
    separator. What follows the last separator is a document if it has any tokens. Blocks hold whole ids,
    little-endian and ``width`` bytes wide, and may have any size; a NULL block is empty.
    """
    kind = {1: "<u1", 2: "<u2", 4: "<u4", 8: "<u8"}[width]
    schema = pa.schema(
        [("file", pa.string()), ("block", pa.int64()), ("size", pa.int64()), ("ends", pa.list_(pa.int64()))]
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids = [np.frombuffer(t.as_py() or b"", dtype=kind) for t in rows["tokens"]]
            ends = [np.flatnonzero(x == separator) for x in ids]
            yield batch(schema, rows["file"], rows["block"], [len(x) for x in ids], ends)

    found = blocks.select("file", "block", "tokens").mapInArrow(search, "file string, block long, size long, ends array<long>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("first", F.coalesce(F.sum("size").over(before), F.lit(0)))
    last_end = F.when(F.size("ends") > 0, F.col("first") + F.element_at("ends", -1))
    found = found.withColumn("last_end", last_end).select(
        "file",
        "first",
        "size",
        "ends",
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).cast("long").alias("documents"),
        # Where the document that is open at the block's start began.
        (F.coalesce(F.last("last_end", ignorenulls=True).over(before), F.lit(-1)) + 1).alias("open"),
        F.lead("file").over(Window.partitionBy("file").orderBy("block")).isNull().alias("ends_file"),
    )
    rest = F.when(F.col("ends_file"), F.array(F.col("size"))).otherwise(F.array().cast("array<long>"))
    found = found.select("*", F.posexplode(F.concat("ends", rest)).alias("n", "end"))
    start = F.when(F.col("n") == 0, F.col("open")).otherwise(F.col("first") + F.get("ends", F.col("n") - 1) + 1)
    documents = found.select(
        "file",
        (F.col("documents") + F.col("n")).alias("document"),
        start.alias("start"),
        (F.col("first") + F.col("end") - start).alias("tokens"),
        (F.col("n") < F.size("ends")).alias("ended"),
    )
    return documents.where(F.col("ended") | (F.col("tokens") > 0)).drop("ended")
