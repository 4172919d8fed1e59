"""CSV readers and writers for dashboards, with lossless round-tripping of strings."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trayline.operators.frames import conform_schema, normalize_headers
from trayline.sources.schemas import SchemaError

# RFC 4180 quoting: quotes are doubled, backslashes are literal and whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write CSV part files to a new directory. Any sort order is preserved in file name order."""
    df.write.options(**_DIALECT).csv(path)


def read_csv_sheet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a manually maintained CSV, normalizing its headers and accepting any column order."""
    raw_df = normalize_headers(
        spark.read.csv(path, header=True, escape='"', multiLine=True)
    )
    if missing := [name for name in schema.names if name not in raw_df.columns]:
        raise SchemaError(f"{path}: {', '.join(missing)} missing")
    return conform_schema(raw_df, schema)


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read a CSV export, failing on any header or value that does not match ``schema``."""
    # Spark reads quoted empty strings as null unless nullValue is set to another sentinel.
    reader = spark.read.options(**_DIALECT, nullValue=uuid4().hex)
    return reader.csv(
        paths, schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
