"""Audit and ingest a folder of POS exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, nullif, size

from trayline.session import run_concurrently
from trayline.sources import workbooks
from trayline.sources.scratch import materialize, scratch_scope
from trayline.sources.store import Commit, TableStore
from trayline.sources.workbooks import POS_SHEET, SheetLayout

RAW_LINES = "raw_lines"
REJECTED_FILES = "rejected_files"


def header_names(files: DataFrame, layout: SheetLayout = POS_SHEET) -> DataFrame:
    """Return each readable file's headers with their normalized names, flagging name collisions."""
    reports = workbooks.get_file_reports(
        workbooks.parse_workbooks(files, layout, with_rows=False)
    )
    same_name_headers = F.filter(
        "headers", lambda header: header["column_name"] == col("column_name")
    )
    return (
        reports.select("file_name", "headers", inline("headers"))
        .withColumn("collides", size(same_name_headers) > 1)
        .drop("headers")
    )


def audit_exports(files: DataFrame, layout: SheetLayout = POS_SHEET) -> DataFrame:
    """Return each file's status, data row count and, for duplicates, the first identical file.

    Files are compared by SHA-256 digest to avoid shuffling their contents.
    """
    parsed = workbooks.parse_workbooks(files, layout, with_rows=False)
    reports = materialize(workbooks.get_file_reports(parsed).drop("headers"))
    duplicate_digests = (
        reports.groupBy("digest")
        .agg(F.min("file_name").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return reports.join(materialize(duplicate_digests), "digest", "left").select(
        "file_name",
        "status",
        "data_rows",
        nullif("original", "file_name").alias("copy_of"),
    )


def ingest_exports(
    store: TableStore, folder: str, layout: SheetLayout = POS_SHEET
) -> None:
    """Overwrite ``raw_lines`` and ``rejected_files`` in ``store`` from the files in ``folder``."""
    with scratch_scope(), store.commit() as commit:
        write_ingested_lines(commit, folder, layout)


def write_ingested_lines(commit: Commit, folder: str, layout: SheetLayout) -> DataFrame:
    """Write and return the folder's rows, numbered by file name and row; record rejected files."""
    spark = commit.store.spark
    files = workbooks.read_export_folder(spark, folder)
    parsed = materialize(workbooks.parse_workbooks(files, layout))
    lines, _ = run_concurrently(
        spark,
        lambda: commit.replace(RAW_LINES, workbooks.get_numbered_rows(parsed)),
        lambda: commit.replace(REJECTED_FILES, workbooks.rejected_files(parsed)),
    )
    return lines
