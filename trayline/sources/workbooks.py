"""Read folders of spreadsheet exports.

Files are distributed across the executors, where Python unzips each one and maps its cells to the
required headers. All conversion to typed columns happens in Spark afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    floor,
    format_string,
    length,
    lit,
    struct,
    substr,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DataType, DateType, IntegralType, NumericType, StructType

from trayline.operators.frames import normalize_header
from trayline.operators.numbering import with_row_offset
from trayline.operators.skew import join_dimension, repartition_small_scan
from trayline.sources import schemas
from trayline.sources.files import SharedPath
from trayline.sources.inputs import read_validated_parquet
from trayline.sources.scratch import materialize
from trayline.sources.xlsx import read_sheet

STATUS_OK = "ok"

# Excel serial dates count days from this epoch. The bounds correspond to the years 1 and 9999.
_EXCEL_EPOCH = "1899-12-30"
_FIRST_DAY, _LAST_DAY = -693_593, 2_958_465
_SECONDS_PER_DAY = 86_400
_NUMBER_PATTERN = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,3})?\s*\z"
_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Matches metadata files and in-progress copies, which Spark skips.
_HIDDEN_FILE_PATTERN = r"(\A|/)[._]|\._COPYING_\z"

_RECORDS_PER_BATCH = 10_000
_RECORD_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "status": pa.string(),
        "digest": pa.binary(),
        "data_rows": pa.int64(),
        "headers": pa.list_(
            pa.struct(
                {
                    "column_number": pa.int32(),
                    "header": pa.string(),
                    "column_name": pa.string(),
                }
            )
        ),
        "sheet_row": pa.int32(),
        "data_row": pa.int32(),
        "cells": pa.list_(pa.struct({"text": pa.string(), "is_number": pa.bool_()})),
    }
)


@dataclass(frozen=True)
class SheetLayout:
    """The sheet to read and the schema of the columns to extract.

    ``headers`` maps a column name to its normalised header where the two differ.
    ``clock_columns`` are string columns in which a numeric cell represents a time of day.
    """

    sheet: str
    schema: StructType
    headers: Mapping[str, str] = field(default_factory=dict)
    clock_columns: tuple[str, ...] = ()

    @property
    def required_headers(self) -> list[str]:
        """The normalised headers that a file must have, in schema order."""
        return [self.headers.get(name, name) for name in self.schema.names]


POS_SHEET = SheetLayout(
    "POS", schemas.TILL_COLUMNS, {"sale_date": "date"}, ("sale_time_exact",)
)
CATEGORY_SHEET = SheetLayout("dim_categories", schemas.MENU_CATEGORIES)


def is_packed(folder: str) -> bool:
    """Return whether the exports are packed into a Parquet table with one row per file."""
    return folder.rstrip("/").endswith(".parquet")


def select_file_columns(binary_files: DataFrame, folder: str) -> DataFrame:
    """Select ``file_name`` (relative to ``folder``) and ``file_bytes`` from ``binaryFile`` rows."""
    root = SharedPath(binary_files.sparkSession, folder).qualified()
    path = col("path")
    name = when(path.startswith(f"{root}/"), substr(path, length(lit(root)) + 2))
    name = name.otherwise(substring_index(path, "/", -1))
    return binary_files.select(
        name.alias("file_name"), col("content").alias("file_bytes")
    )


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``file_name`` and ``file_bytes`` for every export in a packed table or directory tree.

    Pack the folder once it holds millions of files: listing them then costs more than reading.
    """
    if is_packed(folder):
        return read_validated_parquet(spark, folder, schemas.POS_WORKBOOKS)
    return select_file_columns(_read_binary_files(spark, folder), folder).union(
        find_skipped_files(spark, folder)
    )


def find_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the empty and hidden files that Spark skips. Hidden files have null ``file_bytes``."""
    all_files = SharedPath(spark, folder).files()
    skipped = all_files.join(_read_binary_files(spark, folder), "path", "left_anti")
    skipped = select_file_columns(skipped.withColumn("content", lit(b"")), folder)
    return skipped.withColumn(
        "file_bytes", when(~col("file_name").rlike(_HIDDEN_FILE_PATTERN), lit(b""))
    )


def parse_workbooks(
    files: DataFrame, layout: SheetLayout, with_rows: bool = True
) -> DataFrame:
    """Parse each file into one metadata record and, if it is valid, one record per data row.

    Split the result with ``get_file_reports`` and ``get_sheet_rows``. An invalid file never fails
    the job.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for name, content in zip(*batch.columns)
            for record in _parse_file_records(
                name.as_py(), content.as_py(), layout, with_rows
            )
        )
        while chunk := list(islice(records, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)

    files = repartition_small_scan(files.select("file_name", "file_bytes"), "file_name")
    records = files.mapInArrow(parse_batches, from_arrow_schema(_RECORD_SCHEMA))
    return records.withColumn("values", _cast_row(col("cells"), layout)).drop("cells")


def get_file_reports(parsed: DataFrame) -> DataFrame:
    """Return one row per file with its status, content digest, data row count and headers."""
    reports = parsed.where(col("status").isNotNull())
    return reports.select("file_name", "status", "digest", "data_rows", "headers")


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Return the name and rejection reason of each file that could not be loaded."""
    rejected = get_file_reports(parsed).where(col("status") != STATUS_OK)
    return rejected.select("file_name", col("status").alias("reason"))


def get_sheet_rows(parsed: DataFrame) -> DataFrame:
    """Return the data rows cast to the layout's schema. Values that fail to cast are null."""
    return parsed.where(col("sheet_row").isNotNull()).select(
        "file_name", "sheet_row", "values.*"
    )


def get_numbered_rows(parsed: DataFrame) -> DataFrame:
    """Return the data rows with a global row number, ``src_row``, ordered by file name and row.

    ``parsed`` must already be materialized.
    """
    row_counts = parsed.where("data_rows > 0").select("file_name", "data_rows")
    offsets = with_row_offset(row_counts, "file_name", "data_rows", "ahead").drop(
        "data_rows"
    )
    rows = join_dimension(parsed.where("sheet_row IS NOT NULL"), offsets, ["file_name"])
    row_number = (col("ahead") + col("data_row")).alias("src_row")
    return rows.select(row_number, "file_name", "sheet_row", "values.*")


def read_workbooks(
    spark: SparkSession, folder: str, layout: SheetLayout = POS_SHEET
) -> DataFrame:
    """Read the typed rows of one sheet from all valid workbooks in a folder."""
    return get_sheet_rows(parse_workbooks(read_export_folder(spark, folder), layout))


def read_workbook_table(
    spark: SparkSession, path: str, layout: SheetLayout
) -> DataFrame:
    """Read a table from a single workbook. Raises ``SchemaError`` if the file is rejected."""
    parsed = materialize(parse_workbooks(read_export_folder(spark, path), layout))
    if rejected := rejected_files(parsed).first():
        raise schemas.SchemaError(f"{path}: {rejected.reason}")
    return get_sheet_rows(parsed).select(*layout.schema.names)


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)


def _parse_file_records(
    name: str, content: bytes | None, layout: SheetLayout, with_rows: bool
) -> Iterator[dict[str, Any]]:
    if content is None:
        yield {"file_name": name, "status": "hidden_name"}
        return
    report = {"file_name": name, "digest": sha256(content).digest()}
    try:
        sheet = read_sheet(content, layout.sheet)
    except MemoryError:
        raise
    except Exception:
        # Catch broadly: a corrupt file can raise zip, decompression, XML or relationship errors.
        yield {**report, "status": "unreadable"}
        return
    if sheet is None:
        yield {**report, "status": "no_sheet"}
        return

    report["headers"] = [
        (number, text, normalize_header(text))
        for number, (text, _) in sheet.pop(1, {}).items()
    ]
    positions = {column_name: number for number, _, column_name in report["headers"]}
    required_positions = [positions.get(header) for header in layout.required_headers]
    if len(positions) < len(report["headers"]):
        yield {**report, "status": "header_clash"}
    elif None in required_positions:
        yield {**report, "status": "missing_column"}
    else:
        yield {**report, "status": STATUS_OK, "data_rows": len(sheet)}
        if with_rows:
            for data_row, sheet_row in enumerate(sorted(sheet), start=1):
                cells = [*map(sheet[sheet_row].get, required_positions)]
                yield {
                    "file_name": name,
                    "sheet_row": sheet_row,
                    "data_row": data_row,
                    "cells": cells,
                }


def _cast_row(cells: Column, layout: SheetLayout) -> Column:
    values = []
    for position, column in enumerate(layout.schema):
        cell = cells[position]
        is_time_column = column.name in layout.clock_columns
        value = (
            _format_time_of_day(cell)
            if is_time_column
            else _cast_cell(cell, column.dataType)
        )
        values.append(value.alias(column.name))
    return struct(*values)


def _cast_cell(cell: Column, data_type: DataType) -> Column:
    text = cell["text"]
    numeric_text = when(text.rlike(_NUMBER_PATTERN), text)
    decimal = numeric_text.try_cast("decimal(38,18)")
    if isinstance(data_type, DateType):
        days = when(
            floor(decimal).between(_FIRST_DAY, _LAST_DAY), floor(decimal).cast("int")
        )
        date_from_serial = date_add(lit(_EXCEL_EPOCH).cast("date"), days)
        return when(cell["is_number"], date_from_serial).when(
            text.rlike(_ISO_DATE_PATTERN), text.try_cast("date")
        )
    if isinstance(data_type, IntegralType):
        return when(decimal % 1 == 0, decimal.try_cast(data_type))
    return (numeric_text if isinstance(data_type, NumericType) else text).try_cast(
        data_type
    )


def _format_time_of_day(cell: Column) -> Column:
    """Format a day fraction as HH:mm:ss, rounded to the second. Other cells keep their text."""
    seconds = F.round(cell["text"].try_cast("double") * _SECONDS_PER_DAY).try_cast(
        "int"
    )
    formatted_time = format_string(
        "%02d:%02d:%02d", floor(seconds / 3600), floor(seconds / 60) % 60, seconds % 60
    )
    return when(cell["is_number"] & (seconds >= 0), formatted_time).otherwise(
        cell["text"]
    )
