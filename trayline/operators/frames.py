"""Projections and filters for cleaning and standardizing DataFrames."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit
from pyspark.sql.types import StructType

from trayline.functions.text import WHITE_SPACE

# (pattern, replacement) rules, applied in order to a stripped, lowercased header.
HEADER_RULES = (("[ -]", "_"), ("___", "_"), ("__", "_"), ("[^a-z0-9_]", ""))


def normalize_header(header: str) -> str:
    """The standard column name for a header: "Sale Time - Exact" gives "sale_time_exact"."""
    name = header.strip(WHITE_SPACE).lower()
    for pattern, replacement in HEADER_RULES:
        name = re.sub(pattern, replacement, name)
    return name


def normalize_headers(df: DataFrame) -> DataFrame:
    """Normalize all column names, raising ``ValueError`` if any of them collide."""
    names = [normalize_header(column) for column in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Several headers normalise to each of {duplicates}.")
    return df.toDF(*names)


def conform_schema(
    df: DataFrame, schema: StructType, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename columns (old to new), then select, order and cast them to match ``schema``."""
    renamed = df.withColumnsRenamed(dict(renames)) if renames else df
    return renamed.select(*(col(field.name).cast(field.dataType) for field in schema))


def fill_defaults(df: DataFrame, defaults: Mapping[str, Any] | Any) -> DataFrame:
    """Replace nulls with per-column defaults, or with a single default for all columns.

    Unlike ``fillna``, this casts the value to the column's type, so 0 becomes "0" for strings.
    """
    if not isinstance(defaults, Mapping):
        defaults = dict.fromkeys(df.columns, defaults)
    return df.withColumns(
        {
            name: coalesce(name, lit(value).cast(df.schema[name].dataType))
            for name, value in defaults.items()
        }
    )


def filter_positive(df: DataFrame, *measures: str) -> DataFrame:
    """Keep rows where all ``measures`` are greater than 0."""
    for measure in measures:
        df = df.filter(col(measure) > 0)
    return df


def sort_order(keys: Sequence[Column | str]) -> list[Column]:
    """Build sort expressions, treating plain column names as ascending with nulls last."""
    return [asc_nulls_last(key) if isinstance(key, str) else key for key in keys]


def sorted_report(
    df: DataFrame, keys: Sequence[Column | str], n: int | None = None
) -> DataFrame:
    """Sort by ``keys``. If ``n`` is given, return the top ``n`` rows, which avoids a full sort."""
    sorted_df = df.orderBy(*sort_order(keys))
    return sorted_df if n is None else sorted_df.limit(n)
