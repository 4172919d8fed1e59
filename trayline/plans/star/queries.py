"""Star schema queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trayline.functions.money import DEFAULT_MARGINS, Margins
from trayline.plans.cleaning.lines import clean_lines, dedupe_lines, parse_lines
from trayline.plans.star import dimensions, integrity, recosting
from trayline.session import run_concurrently
from trayline.sources.inputs import Inputs
from trayline.sources.scratch import materialize
from trayline.sources.store import open_store


def modal_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each item's unit price per cost center as its most frequent line total.

    POS exports have no unit prices, but most lines are for a single unit. One row per item with at
    least one positive-revenue sale.
    """
    return dimensions.modal_price(_unnumbered_lines(Inputs(spark, data_dir)))


def dim_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item dimension with each item's price, cost, margin and nutrition grade per site.

    One row and surrogate key per name, group, category and site. Values missing from the category
    sheet default to 0, and items without a valid grade default to C.
    """
    inputs = Inputs(spark, data_dir)
    items = dimensions.costed_items(_unnumbered_lines(inputs), _read_categories(inputs))
    return dimensions.dim_items(items, inputs.grade_replies)


def margin_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue that has no estimated profit because of a gap in the category sheet.

    One row per category and site. ``reason`` gives the cause: "no_category", "no_margin_group",
    "accent_mismatch" or "unlisted".
    """
    inputs = Inputs(spark, data_dir)
    return dimensions.margin_gaps(_unnumbered_lines(inputs), _read_categories(inputs))


def archive_recosting(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the archive recosted with the current category sheet; report profit changes.

    One row per selling site and month, either of which is null if unknown. Every archived line is
    included, and the source archive is not modified.
    """
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, output)
    recosting.recost_archive(
        store, inputs.booked_lines, inputs.booked_items, _read_categories(inputs)
    )
    return recosting.profit_change(
        store.read_table(recosting.RECOSTED_LINES), inputs.booked_checks
    )


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archive against eight integrity rules and count the violations of each.

    One row per rule: orphaned lines and checks, mismatched sites and beverage flags, missing
    timestamps and margins, and unsold items. Run this before relying on downstream reports.
    """
    inputs = Inputs(spark, data_dir)
    return integrity.star_integrity(
        inputs.booked_lines, inputs.booked_items, inputs.booked_checks
    )


def _read_categories(inputs: Inputs) -> DataFrame:
    return dimensions.dim_categories(inputs.menu_categories)


def _unnumbered_lines(inputs: Inputs) -> DataFrame:
    return parse_lines(dedupe_lines(inputs.pos_lines))
