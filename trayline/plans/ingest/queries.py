"""Ingestion queries over a data directory with exports packed in ``pos_workbooks``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trayline.plans.ingest import exports
from trayline.sources.inputs import Inputs
from trayline.sources.store import open_store
from trayline.sources.workbooks import POS_SHEET, SheetLayout, read_export_folder


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each export's headers to normalized column names and flag collisions.

    Header spelling varies across POS terminals; use this to debug files rejected for their headers.
    One row per header cell of each file that contains the expected sheet.
    """
    return exports.header_names(
        read_export_folder(spark, _export_folder(spark, data_dir))
    )


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's validation status and whether it duplicates another file.

    One row per file. The status is the first of "unreadable", "no_sheet", "header_clash" and
    "missing_column" that applies, otherwise "ok". Run this to find invalid files before a load
    skips them.
    """
    return exports.audit_exports(
        read_export_folder(spark, _export_folder(spark, data_dir))
    )


def workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    layout: SheetLayout = POS_SHEET,
) -> DataFrame:
    """Ingest all valid exports into one typed table in source order, and return it.

    One row per non-empty sheet row. Duplicate files are kept because deduplication happens
    downstream. Invalid files are recorded in the store's ``rejected_files`` table.
    """
    store = open_store(spark, output)
    exports.ingest_exports(store, _export_folder(spark, data_dir), layout)
    return store.read_table(exports.RAW_LINES)


def _export_folder(spark: SparkSession, data_dir: str) -> str:
    return Inputs(spark, data_dir).path("pos_workbooks")
