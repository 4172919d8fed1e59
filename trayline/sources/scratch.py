"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, and gives the planner accurate size
statistics, so it is broadcast in a join only if it is known to be small.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trayline.session import is_local_mode
from trayline.sources.files import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_materialized_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared directory, deleted when the scratch scope or application exits."""
    return str(_create_temp_folder(spark, purpose))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits.

    Jobs must write their outputs before then. Without a scope, a streaming job would accumulate
    scratch directories.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Eagerly write ``df`` to scratch storage with the Parquet ``options`` and read it back."""
    folder = _create_temp_folder(df.sparkSession, "stage")
    df.write.options(**options).parquet(f"{folder}/rows")
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete ``materialize`` results that will not be read again, e.g. from a prior iteration."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _create_temp_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, _get_shared_root(spark), f"trayline-{purpose}")
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if is_local_mode(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
    )
