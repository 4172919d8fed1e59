"""Input tables, validated against their declared schemas on read.

Inputs are read from Parquet or from a table store written by an upstream job. Archive reports can
therefore also run on a newly loaded star schema, and jobs that read landed POS lines can also run
on ingested spreadsheets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from trayline.operators.numbering import assign_surrogate_key
from trayline.sources import schemas
from trayline.sources.files import SharedPath
from trayline.sources.store import TableStore

# Fallback table for each input, used when the store has no table with the input's name.
_FALLBACK_TABLES = {
    "pos_lines": "raw_lines",
    "menu_categories": "dim_categories",
    "grade_replies": "deciding_replies",
    "booked_items": "dim_items",
    "booked_checks": "fact_transactions",
    "booked_lines": "fact_line_items",
}


def read_validated_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the declared columns of a Parquet table, failing fast on a schema mismatch."""
    schemas.check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the named input from ``path``, which is either a Parquet table or a table store."""
    schema = schemas.INPUT_SCHEMAS[name]
    store = TableStore(spark, path)
    if not store.version:
        return read_validated_parquet(spark, path, schema)
    df = store.read_table(_resolve_table_name(store, name))
    if "sheet_row" in df.columns:
        df = with_source_order(df).withColumn(
            "exported_at", lit(None).cast("timestamp_ntz")
        )
    schemas.check_schema(df.schema, schema, path)
    return df.select(*schema.names)


def has_input(spark: SparkSession, path: str, name: str) -> bool:
    """Return whether the named input exists at ``path`` for ``read_input`` to read."""
    store = TableStore(spark, path)
    return (
        _resolve_table_name(store, name) in store
        if store.version
        else SharedPath(spark, path).exists()
    )


def with_source_order(sheet_df: DataFrame) -> DataFrame:
    """Add ``src_row`` if missing, numbering spreadsheet rows by file name and then sheet row."""
    if "src_row" in sheet_df.columns:
        return sheet_df
    return assign_surrogate_key(sheet_df, ["file_name", "sheet_row"], "src_row")


@dataclass(frozen=True)
class Inputs:
    """Input tables backed by a directory of ``<name>.parquet`` tables or by a table store."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the source path of the named input."""
        is_stored = _resolve_table_name(self._store, name) in self._store
        return self.folder if is_stored else f"{self.folder}/{name}.parquet"

    @cached_property
    def pos_lines(self) -> DataFrame:
        """Raw sales lines as landed from the POS terminals."""
        return self._read("pos_lines")

    @cached_property
    def menu_categories(self) -> DataFrame:
        """The manually maintained mapping from category to margin group."""
        return self._read("menu_categories")

    @cached_property
    def grade_replies(self) -> DataFrame:
        """The log of calls to the nutrition grader."""
        return self._read("grade_replies")

    @cached_property
    def booked_items(self) -> DataFrame:
        """The archived item dimension table."""
        return self._read("booked_items")

    @cached_property
    def booked_checks(self) -> DataFrame:
        """The archived check fact table."""
        return self._read("booked_checks")

    @cached_property
    def booked_lines(self) -> DataFrame:
        """The archived line item fact table."""
        return self._read("booked_lines")

    @cached_property
    def _store(self) -> TableStore:
        return TableStore(self.spark, self.folder)

    def _read(self, name: str) -> DataFrame:
        return read_input(self.spark, self.path(name), name)


def _resolve_table_name(store: TableStore, name: str) -> str:
    return name if name in store else _FALLBACK_TABLES.get(name, name)
