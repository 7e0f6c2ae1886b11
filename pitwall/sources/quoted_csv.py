"""CSV deliveries in which every value survives: quotes, commas, line breaks, backslashes, outer spaces.

Files have a header and follow the usual quoting: a text with a comma, quote or line break stands in double
quotes, and quotes inside it are doubled. ``\\N`` is NULL in number and date columns; in text columns it stays
those two characters. An empty cell is a NULL text, and ``""`` an empty one.

A quoted text may hold line breaks, so a file can only be read from its start: one task reads each file. Large
tables should come as folders of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from pitwall.functions.columns import NULL_MARKER

#: How Spark is told about this form. Only line feeds end rows: a carriage return is part of a text.
_FORM = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}
_WRITTEN = {"nullValue": "", "emptyValue": '""'}
# A missing cell and a quoted empty text must come in as different strings; no delivery holds the first.
_READ = {"nullValue": "\0NULL\0", "emptyValue": "", "multiLine": True}


def _cell(name: str, kind: DataType) -> Column:
    value = F.col(f"`{name}`")
    return value if isinstance(kind, StringType) else F.coalesce(value.cast("string"), F.lit(NULL_MARKER))


def _value(name: str, kind: DataType) -> Column:
    """The cell as its type; a cell that can't be one stops the load instead of turning into NULL."""
    cell = F.col(f"`{name}`")
    if isinstance(kind, StringType):
        return cell
    filled = F.when(cell != NULL_MARKER, cell)
    value = filled.try_cast(kind)
    fault = F.raise_error(F.concat(F.lit(f"{name} can't be read as {kind.simpleString()}: "), filled)).cast(kind)
    return F.when(filled.isNotNull() & value.isNull(), fault).otherwise(value)


def write_quoted_csv(df: DataFrame, uri: str) -> None:
    """Write ``df`` as a new folder of CSV files, one from each task."""
    df.select(*(_cell(f.name, f.dataType).alias(f.name) for f in df.schema)).write.options(**_FORM, **_WRITTEN).csv(uri)


def read_quoted_csv(spark: SparkSession, uri: str, schema: StructType) -> DataFrame:
    """Read a CSV file, or a folder of them, against a declared schema.

    Columns are found by their header names, in any order; others in the files are left out, and a missing one is
    an error. Files without any row need no header.
    """
    cells = spark.read.options(**_FORM, **_READ).csv(uri)
    if not cells.columns:
        return spark.createDataFrame([], schema)
    return cells.select(*(_value(f.name, f.dataType).alias(f.name) for f in schema))
