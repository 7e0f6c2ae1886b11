"""Writing tables that have one folder per key, of which there may be hundreds of thousands.

Hadoop, which Spark's writer goes through, starts a shell command for every folder and file that it creates on a
mounted file system, unless its native library is installed. For small folders that takes many times longer than
writing their rows. Here the tasks write the same Parquet files with Arrow instead.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

#: Spark's name for the folder of rows without a key.
NO_KEY = "__HIVE_DEFAULT_PARTITION__"
#: Rows of one key that are written at once.
ROW_GROUP = 100_000


def mounted_path(spark: SparkSession, uri: str) -> str | None:
    """``uri`` as a path on a file system that is mounted on all machines, or None if it is of another kind."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(path).toUri().getPath() if system.getUri().getScheme() == "file" else None


def has_plain_keys(df: DataFrame, keys: Sequence[str]) -> bool:
    """Whether all keys are whole numbers, which stand in folder names as they are."""
    return all(isinstance(f.dataType, IntegralType) for f in df.select(*keys).schema)


def _runs(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Neighbouring rows with the same key, without their key columns."""
    for batch in batches:
        rows = pa.RecordBatch.from_arrays(batch.columns[n_keys:], schema=pa.schema(list(batch.schema)[n_keys:]))
        start = 0
        for key, same in groupby(zip(*(c.to_pylist() for c in batch.columns[:n_keys]))):
            length = sum(1 for _ in same)
            yield key, rows.slice(start, length)
            start += length


def _file_writer(root: str, keys: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}.snappy.parquet"
        for key, runs in groupby(_runs(batches, len(keys)), lambda run: run[0]):
            folder = os.path.join(root, *(f"{k}={NO_KEY if v is None else v}" for k, v in zip(keys, key)))
            os.makedirs(folder, exist_ok=True)
            # Readers pass over names with a leading dot. A task that is run again replaces its own files.
            unfinished = f"{folder}/.{name}.{task.taskAttemptId()}"
            held: list[pa.RecordBatch] = []
            _, first = next(runs)
            with pq.ParquetWriter(unfinished, first.schema, compression="snappy", store_schema=False) as file:
                held.append(first)
                for _, rows in runs:
                    if sum(r.num_rows for r in held) >= ROW_GROUP:
                        file.write_table(pa.Table.from_batches(held))
                        held = []
                    held.append(rows)
                file.write_table(pa.Table.from_batches(held))
            os.replace(unfinished, f"{folder}/{name}")
        yield from ()

    return write


def write_key_folders(df: DataFrame, root: str, keys: Sequence[str]) -> None:
    """Write the rows of ``df`` below the mounted folder ``root``, each task one file per key that it holds."""
    rows = df.select(*keys, *df.drop(*keys).columns).sortWithinPartitions(*keys)
    rows.mapInArrow(_file_writer(root, keys), "nothing int").write.format("noop").mode("overwrite").save()
