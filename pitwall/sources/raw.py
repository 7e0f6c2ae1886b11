"""Readers for the raw layer.

The raw layer is one file (or folder) per entity under a root URI, named
``<table>.<format>``. Every read applies the declared schema, so a column that
does not parse becomes NULL instead of changing the table's type, and Parquet
reads prune to the columns a job actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitwall.sources.quoted_csv import read_quoted_csv
from pitwall.sources.schemas import RAW_SCHEMAS

#: Name of the CSV form in which no value is lost; its files end in ``.csv`` too.
QUOTED_CSV = "quoted_csv"


def raw_path(root: str, table: str, fmt: str = "parquet") -> str:
    """Location of one raw table under the raw root."""
    return f"{root.rstrip('/')}/{table}.{'csv' if fmt == QUOTED_CSV else fmt}"


def read_csv_typed(spark: SparkSession, uri: str, schema: StructType, **options: object) -> DataFrame:
    """Read CSV files with a header against a declared schema.

    Columns bind by position; cells that do not fit their type become NULL.
    No null marker or escape is set unless the caller passes one, so a text
    token such as ``\\N`` stays text in string columns.
    """
    return spark.read.csv(uri, schema=schema, header=True, **options)


def read_raw(
    spark: SparkSession,
    root: str,
    table: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    **options: object,
) -> DataFrame:
    """Read one raw table (``circuits``, ``results``, ...) with its declared schema."""
    schema = schema or RAW_SCHEMAS[table]
    path = raw_path(root, table, fmt)
    if fmt == QUOTED_CSV:
        return read_quoted_csv(spark, path, schema)
    if fmt == "csv":
        return read_csv_typed(spark, path, schema, **options)
    return spark.read.schema(schema).options(**options).format(fmt).load(path)


def read_raw_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All eight raw tables, keyed by raw name."""
    return {name: read_raw(spark, root, name, fmt) for name in RAW_SCHEMAS}
