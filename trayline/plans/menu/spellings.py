"""Fuzzy matching of manually entered item names that refer to the same product."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    struct,
)

from trayline.functions.text import normalize_name, split_item_name
from trayline.operators.baskets import Baskets
from trayline.operators.graph import connected_components
from trayline.operators.near_matches import find_single_edit_pairs
from trayline.operators.skew import join_dimension
from trayline.plans.cleaning.lines import with_category_key
from trayline.sources.scratch import materialize

MASTER_MENU = "master_menu"


def similar_item_names(raw_lines: DataFrame) -> DataFrame:
    """Return pairs of names within edit distance 1, ignoring case, accents and punctuation.

    Every step after the initial count runs on distinct names, and the edit-distance search runs on
    distinct normalized names.
    """
    _, name = split_item_name(col("item_name"))
    name_counts = raw_lines.groupBy(name.alias("item")).agg(count("*").alias("lines"))
    names = materialize(
        name_counts.withColumn("form", normalize_name(col("item")))
    ).filter("form != ''")

    exact_matches = Baskets.from_lines(
        names, ["form"], "item", ["lines"]
    ).basket_pairs()
    spellings = names.select("form", struct("item", "lines"))
    fuzzy_matches = (
        find_single_edit_pairs(materialize(names.select("form").distinct()), "form")
        .join(spellings.toDF("left", "x"), "left")
        .join(spellings.toDF("right", "y"), "right")
        .select(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
    )
    pairs = exact_matches.select("a", "b", lit(0).alias("distance")).unionByName(
        fuzzy_matches.withColumn("distance", lit(1))
    )
    return pairs.select(
        col("a.item").alias("name_a"),
        col("b.item").alias("name_b"),
        "distance",
        col("a.lines").alias("lines_a"),
        col("b.lines").alias("lines_b"),
    )


def master_menu(raw_lines: DataFrame) -> DataFrame:
    """Map each item name to the most frequent name in its connected component of similar names."""
    _, name = split_item_name(col("item_name"))
    named_lines = raw_lines.filter("item_name IS NOT NULL")
    item_counts = named_lines.groupBy(
        name.alias("item_name"), "category", "cost_center"
    ).count()
    item_counts = materialize(with_category_key(item_counts))

    components = connected_components(_product_links(item_counts)).toDF(
        "item_name", "product"
    )
    names = item_counts.groupBy("item_name").agg(F.sum("count").alias("raw_rows"))
    names = names.join(components, "item_name", "left")
    names = materialize(names.withColumn("product", coalesce("product", "item_name")))
    products = (
        item_counts.join(names, "item_name")
        .groupBy("product")
        .agg(
            F.min(struct(-col("raw_rows"), "item_name"))["item_name"].alias(
                "product_name"
            ),
            count_distinct("item_name").alias("spellings"),
            count_distinct("cost_center").alias("centers"),
        )
    )
    return join_dimension(names, materialize(products), ["product"]).select(
        "item_name", "product_name", "raw_rows", "spellings", "centers"
    )


def _product_links(item_counts: DataFrame) -> DataFrame:
    """Build edges between similar names with the same category and distinguishing characters.

    Names with the same normalized form link to the group's minimum name to avoid an all-pairs join.
    """
    name = col("item_name")
    match_keys = ["category_key", "telling"]
    distinguishing_chars = arrow_udf(_extract_distinguishing_chars, "string")(name)
    names = item_counts.select(name, "category_key").distinct()
    names = materialize(
        names.withColumns(
            {"form": normalize_name(name), "telling": distinguishing_chars}
        )
    )
    representatives = (
        names.filter("form != ''")
        .groupBy("form", *match_keys)
        .agg(F.min(name).alias("b"))
    )
    representatives = materialize(representatives)
    fuzzy_matches = (
        find_single_edit_pairs(
            materialize(representatives.select("form").distinct()), "form"
        )
        .join(representatives.toDF("left", *match_keys, "a"), "left")
        .join(representatives.toDF("right", *match_keys, "b"), ["right", *match_keys])
    )
    exact_matches = names.join(representatives, ["form", *match_keys]).select(
        name.alias("a"), "b"
    )
    return exact_matches.union(fuzzy_matches.select("a", "b"))


def _extract_distinguishing_chars(names: pa.Array) -> pa.Array:
    """Extract digits and non-ASCII letters, so sizes and foreign names aren't treated as typos."""

    def is_distinguishing(character: str) -> bool:
        return character.isdigit() if character.isascii() else character.isalpha()

    decomposed = (
        unicodedata.normalize("NFKD", name).lower() for name in names.to_pylist()
    )
    return pa.array(
        ["".join(filter(is_distinguishing, name)) for name in decomposed], pa.string()
    )
