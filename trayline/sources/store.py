"""A file-based table store with atomic multi-table commits.

Every write goes to a new directory, ``<root>/<table>/<part>``. A small JSON manifest, published
last, lists the directories that make up each table. A job that fails midway therefore leaves
existing tables unchanged, and nothing is ever overwritten or deleted. A store supports a single
writer and any number of concurrent readers. CSV exports use the fixed path
``<root>/exports/<name>`` because their consumers do not read manifests.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, struct

from trayline.operators.partitioning import by_hash
from trayline.operators.skew import distinct_rows
from trayline.session import run_concurrently
from trayline.sources.csv import export_csv, read_csv
from trayline.sources.files import SharedPath
from trayline.sources.scratch import materialize, create_scratch_folder

# Upserted rows carry their commit version and a live flag, which is false for tombstones.
_VERSION, _LIVE = "_version", "_live"
_PARTITION_COLUMN = "slice"
_CODEC = "zstd"

# Appends and upserts compact a table's newest parts to stay within this limit.
MAX_PARTS = 8


def partition_by_week(date_column: str) -> str:
    """Return a weekly partition expression for a table looked up by ``date_column``."""
    return f"coalesce(unix_date({date_column}) DIV 7, 0)"


def partition_by_id_range(id_column: str) -> str:
    """Return a partition expression for ID lookups, with bounded cardinality even on sparse IDs."""
    return f"pmod(shiftright({id_column}, 20), 4096)"


def open_store(spark: SparkSession, root: str | None = None) -> TableStore:
    """Open the store at ``root``, or create a temporary one that is deleted on application exit."""
    return TableStore(spark, root or create_scratch_folder(spark, "output"))


def materialize_distinct_keys(df: DataFrame, *key_columns: str) -> DataFrame:
    """Materialize the distinct keys of ``df``, as required by ``TableStore.lookup``.

    This lets Spark broadcast a small key set, or otherwise split skewed partitions in the join.
    """
    return materialize(distinct_rows(df.select(*key_columns)))


class TableStore:
    """A snapshot of the tables under ``root`` as of the latest commit when the store was opened."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.version = self._latest_version()
        manifest = (
            json.loads(self._manifest(self.version).read_text()) if self.version else {}
        )
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self.tables: dict[str, dict[str, Any]] = manifest.get("tables", {})

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read_table(self, name: str) -> DataFrame:
        """Read a table's current rows, deduplicating only partitions that span multiple parts."""
        parts = self.locations(name)
        table = self.tables[name]
        if not (table["key"] and table.get("slices") and len(parts) > 1):
            return self._current(name, _read_parts(self.spark, table, parts))
        single_part_paths, multi_part_paths = [], []
        for paths in self._slice_folders(name).values():
            (multi_part_paths if len(paths) > 1 else single_part_paths).extend(paths)
        df = _drop_tombstones(_read_parts(self.spark, table, single_part_paths))
        if not multi_part_paths:
            return df
        return df.unionByName(
            self._current(name, _read_parts(self.spark, table, multi_part_paths))
        )

    def lookup(
        self,
        name: str,
        keys: DataFrame,
        predicate: Column | None = None,
        sized: bool = False,
    ) -> DataFrame:
        """Return the current rows matching the materialized ``keys`` table on all of its columns.

        Partitions with no matching keys are pruned, and files outside the range of ``keys`` or
        excluded by ``predicate`` are skipped. Filtering happens before deduplication, so for an
        upserted table, ``keys`` may contain only key columns, and if ``predicate`` matches a row it
        must also match every later version of that row.

        With ``sized``, join parallelism scales with the row count, but skewed keys are not split.
        """
        ranges = (
            array(F.min(key), F.max(key)).cast("array<string>") for key in keys.columns
        )
        df = _read_parts(
            self.spark, self.tables[name], self._touched_folders(name, keys)
        )
        df = df if predicate is None else df.filter(predicate)
        for field, bounds in zip(keys.schema, keys.agg(*ranges).first()):
            lower, upper = (lit(bound).cast(field.dataType) for bound in bounds)
            df = df.filter(col(field.name).between(lower, upper))
        if sized:
            keys = by_hash(keys, df.count() + keys.count(), *keys.columns)
        return self._current(name, df.join(keys, keys.columns, "left_semi"))

    def locations(self, name: str) -> list[str]:
        """Return a table's data directories, for tools that read the files directly."""
        if name not in self:
            raise LookupError(f"No finished write of {name} under {self.root}.")
        if self.tables[name]["format"] == "csv":
            return [self._export_folder(name)]
        return [f"{self.root}/{name}/{part}" for part in self.tables[name]["parts"]]

    def superseded(self) -> list[str]:
        """Return directories from replaced or aborted writes, which a retention job may delete."""
        return [
            f"{self.root}/{name}/{part}"
            for name, table in self.tables.items()
            for part in SharedPath(self.spark, f"{self.root}/{name}").names()
            if part not in table["parts"] and int(part.split("-")[0]) <= self.version
        ]

    @contextmanager
    def commit(self, **notes: Any) -> Iterator[Commit]:
        """Stage writes and commit them, with ``notes`` as metadata, if the block exits normally."""
        commit = Commit(self)
        yield commit
        for name, table in commit.tables.items():
            if table["format"] == "csv":
                self._install_export(name, *table["parts"])
        notes = {**self.notes, **notes}
        tables = {**self.tables, **commit.tables}
        self._manifest(commit.version).publish_text(
            json.dumps({"notes": notes, "tables": tables})
        )
        self.version, self.notes, self.tables = commit.version, notes, tables

    def write_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace the given tables in a single commit."""
        with self.commit() as commit:
            commit.replace_all(tables)

    def compact(self, name: str) -> None:
        """Compact a multi-part table into a single part containing only its current rows."""
        if len(self.locations(name)) > 1:
            table = self.tables[name]
            with self.commit() as commit:
                commit.replace(
                    name, self.read_table(name), table["key"], table.get("slices")
                )

    def _slice_folders(self, name: str) -> dict[str, list[str]]:
        partition_paths = defaultdict(list)
        for part in self.locations(name):
            for dir_name in SharedPath(self.spark, part).names():
                if dir_name.startswith(f"{_PARTITION_COLUMN}="):
                    partition_paths[dir_name].append(f"{part}/{dir_name}")
        return partition_paths

    def _touched_folders(self, name: str, keys: DataFrame) -> list[str]:
        parts = self.locations(name)
        if not (slices := self.tables[name].get("slices")):
            return parts
        selected = {
            f"{_PARTITION_COLUMN}={value}"
            for (value,) in keys.selectExpr(slices).distinct().collect()
        }
        paths = self._slice_folders(name)
        return [
            path
            for partition in paths
            if partition in selected
            for path in paths[partition]
        ]

    def _current(self, name: str, df: DataFrame) -> DataFrame:
        table = self.tables[name]
        if not table["key"]:
            return df
        if len(table["parts"]) > 1:
            df = _get_latest_records(df, table["key"])
        return _drop_tombstones(df)

    def _export_folder(self, name: str) -> str:
        return f"{self.root}/exports/{name}"

    def _install_export(self, name: str, part: str) -> None:
        """Move a completed export to its fixed path, keeping the old one as a superseded part."""
        target = SharedPath(self.spark, self._export_folder(name))
        table_dir = f"{self.root}/{name}"
        if target.exists():
            target.move_to(
                SharedPath(
                    self.spark, f"{table_dir}/{_generate_part_name(self.version)}"
                )
            )
        SharedPath(self.spark, f"{table_dir}/{part}").move_to(target)

    def _manifest(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_commits/{version:010d}.json")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, without listing all manifests.

        Relies on versions being contiguous and starting at 1.
        """
        # Some file systems raise an error when checking a path under a regular file.
        if not SharedPath(self.spark, self.root).is_folder():
            return 0
        latest, step = 0, 1
        while step:
            if self._manifest(latest + step).exists():
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


class Commit:
    """Staged writes for a commit, at most one per table. Some methods return the written data.

    ``slices`` is a low-cardinality integer SQL expression used to partition a table on disk.
    For a keyed table, it may reference only key columns.
    """

    def __init__(self, store: TableStore):
        self.store = store
        self.version = store.version + 1
        self.tables: dict[str, dict[str, Any]] = {}

    def replace(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str] = (),
        slices: str | None = None,
    ) -> DataFrame:
        """Replace the table with ``df``. Pass ``key_columns`` to allow upserts in later commits."""
        output_df = self._versioned(df, live=True) if key_columns else df
        return self._write(name, output_df, key_columns, slices).select(*df.columns)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace multiple independent tables concurrently."""
        writes = (partial(self.replace, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.store.spark, *writes)))

    def append(
        self, name: str, df: DataFrame, slices: str | None = None, ranged: bool = False
    ) -> DataFrame:
        """Append ``df`` to the table. See ``upsert`` for ``ranged``."""
        return self._write(name, df, slices=slices, extend=True, ranged=ranged)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        withdrawn: DataFrame | None = None,
        slices: str | None = None,
        ranged: bool = False,
    ) -> None:
        """Upsert ``df`` on ``key_columns`` and delete any ``withdrawn`` keys that are not in ``df``.

        Set ``ranged`` to skip the shuffle when each Spark partition spans few table partitions.
        """
        changes = self._versioned(df, live=True)
        if withdrawn is not None:
            changes = changes.unionByName(self._versioned(withdrawn, live=False))
        self._write(name, changes, key_columns, slices, extend=True, ranged=ranged)

    def export(self, name: str, df: DataFrame) -> None:
        """Export ``df`` as a CSV table, replacing the previous export."""
        self._write(name, df, kind="csv")

    def _versioned(self, df: DataFrame, live: bool) -> DataFrame:
        return df.withColumns({_VERSION: lit(self.version), _LIVE: lit(live)})

    def _write(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str] = (),
        slices: str | None = None,
        kind: str = "parquet",
        extend: bool = False,
        ranged: bool = False,
    ) -> DataFrame:
        if name in self.tables:
            raise ValueError(f"{name} is already written in this commit.")
        table_spec = {
            "format": kind,
            "columns": dict(df.dtypes),
            "key": list(key_columns),
        }
        existing_parts = []
        if extend and name in self.store:
            existing_table = self.store.tables[name]
            if any(
                existing_table[field] != value for field, value in table_spec.items()
            ):
                raise ValueError(
                    f"The new rows differ from {name} in columns, key or format."
                )
            existing_parts = self._with_room_for_a_part(name)
            slices = existing_table.get("slices")
        table = self.tables[name] = {**table_spec, "slices": slices}
        part = self._write_part(name, df, table, ranged)
        table["parts"] = [*existing_parts, part]
        return _read_parts(
            self.store.spark, table, [f"{self.store.root}/{name}/{part}"]
        )

    def _with_room_for_a_part(self, name: str) -> list[str]:
        """Return a table's parts, applying size-tiered compaction once it reaches ``MAX_PARTS``.

        Merges the two newest parts, adding older ones while each is no larger than the combined
        size of the parts after it.
        """
        spark = self.store.spark
        table = self.store.tables[name]
        paths = self.store.locations(name)
        if len(paths) < MAX_PARTS:
            return table["parts"]
        sizes = [SharedPath(spark, path).size() for path in paths]
        merge_start = len(paths) - 2
        while merge_start and sizes[merge_start - 1] <= sum(sizes[merge_start:]):
            merge_start -= 1
        df = _read_parts(spark, table, paths[merge_start:])
        df = _get_latest_records(df, table["key"]) if table["key"] else df
        return [*table["parts"][:merge_start], self._write_part(name, df, table)]

    def _write_part(
        self, name: str, df: DataFrame, table: Mapping[str, Any], ranged: bool = False
    ) -> str:
        part = _generate_part_name(self.version)
        path = f"{self.store.root}/{name}/{part}"
        if table["format"] == "csv":
            export_csv(df, path)
        elif table.get("slices"):
            output_df = df.withColumn(_PARTITION_COLUMN, expr(table["slices"]))
            output_df = (
                output_df if ranged else output_df.hint("rebalance", _PARTITION_COLUMN)
            )
            output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
                path, compression=_CODEC
            )
        else:
            df.write.parquet(path, compression=_CODEC)
        return part


def _generate_part_name(version: int) -> str:
    return f"{version:010d}-{uuid4().hex[:8]}"


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(_LIVE).drop(_VERSION, _LIVE)


def _get_latest_records(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    row_version = struct(_VERSION, _LIVE)
    is_latest = row_version == F.max(row_version).over(Window.partitionBy(*key_columns))
    return df.withColumn("_newest", is_latest).filter("_newest").drop("_newest")


def _read_parts(
    spark: SparkSession, table: Mapping[str, Any], paths: list[str]
) -> DataFrame:
    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in table["columns"].items()
    )
    if table["format"] == "csv":
        return read_csv(spark, paths, schema)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
