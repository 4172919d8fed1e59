"""Append each incoming spreadsheet export to the raw table exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trayline.plans.ingest.exports import RAW_LINES, REJECTED_FILES
from trayline.session import run_concurrently
from trayline.sources import schemas, workbooks
from trayline.sources.scratch import materialize, scratch_scope
from trayline.sources.store import Commit, TableStore
from trayline.sources.workbooks import POS_SHEET, SheetLayout
from trayline.streaming.runner import commit_each_batch, file_stream

SEEN_FILES_TABLE = "seen_files"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_export_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream exports from a packed or unpacked folder. Files must be complete when moved in."""
    if workbooks.is_packed(folder):
        return file_stream(spark, schemas.POS_WORKBOOKS).parquet(folder)
    reader = file_stream(spark, _BINARY_FILE_SCHEMA).format("binaryFile")
    return workbooks.select_file_columns(
        reader.load(folder, recursiveFileLookup=True), folder
    )


def start_export_ingestion(
    spark: SparkSession,
    folder: str,
    output: str,
    layout: SheetLayout = POS_SHEET,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest a folder as in ``start_raw_lines_stream``, also recording files that Spark skips.

    In an unpacked folder, empty and hidden files never reach the stream, so they are listed at
    startup and on each micro-batch. They are recorded as rejected, and a hidden file is loaded if
    it is later renamed.
    """

    def get_skipped_files() -> DataFrame:
        return workbooks.find_skipped_files(spark, folder)

    files = read_export_stream(spark, folder)
    if workbooks.is_packed(folder):
        return start_raw_lines_stream(files, output, layout, interval)
    with scratch_scope(), TableStore(spark, output).commit() as commit:
        _ingest_batch(commit, get_skipped_files(), layout)

    def write_batch(batch: DataFrame, commit: Commit) -> None:
        _ingest_batch(commit, batch.unionByName(get_skipped_files()), layout)

    return commit_each_batch(files, output, write_batch, interval)


def start_raw_lines_stream(
    files: DataFrame,
    output: str,
    layout: SheetLayout = POS_SHEET,
    interval: str | None = None,
) -> StreamingQuery:
    """Append rows from valid files to ``raw_lines`` and record invalid files in ``rejected_files``.

    Files are deduplicated by name against ``seen_files``, so a corrected file needs a new name.
    """
    return commit_each_batch(
        files,
        output,
        lambda batch, commit: _ingest_batch(commit, batch, layout),
        interval,
    )


def _ingest_batch(commit: Commit, files: DataFrame, layout: SheetLayout) -> None:
    """Ingest files, deduplicating by name only. Contents are shuffled only if a name repeats."""
    name_counts = commit.append(SEEN_FILES_TABLE, files.groupBy("file_name").count())
    if SEEN_FILES_TABLE in commit.store:
        seen = materialize(
            commit.store.lookup(SEEN_FILES_TABLE, name_counts.select("file_name"))
        )
        files = files if seen.isEmpty() else files.join(seen, "file_name", "left_anti")
    if not name_counts.filter("count > 1").isEmpty():
        files = files.groupBy("file_name").agg(F.max("file_bytes").alias("file_bytes"))
    parsed = materialize(workbooks.parse_workbooks(files, layout))
    run_concurrently(
        files.sparkSession,
        lambda: commit.append(RAW_LINES, workbooks.get_sheet_rows(parsed)),
        lambda: commit.append(REJECTED_FILES, workbooks.rejected_files(parsed)),
    )
