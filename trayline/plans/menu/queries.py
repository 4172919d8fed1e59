"""Menu queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trayline.plans.cleaning.lines import dedupe_lines
from trayline.plans.menu import assortment, prices, reach, spellings
from trayline.sources.inputs import Inputs
from trayline.sources.scratch import scratch_scope
from trayline.sources.store import open_store


def menu_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's menu items by profit and assign ABC classes.

    One row per site and item name, including unsold items. Class A covers the first 80% of profit,
    B the next 15% and C the rest; class D items make no profit.
    """
    inputs = Inputs(spark, data_dir)
    return assortment.menu_abc(inputs.booked_lines, inputs.booked_items)


def menu_expansion_gaps(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each site's top candidates among the items sold only at other sites.

    Up to ``k`` ranked rows per site. Expected revenue assumes the same revenue per check as at the
    sites that already sell the item.
    """
    inputs = Inputs(spark, data_dir)
    return assortment.menu_expansion_gaps(inputs.booked_lines, inputs.booked_items, k)


def cross_site_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's price across sites to support price standardization.

    One row per item name sold at two or more sites. ``spread`` is the difference between the
    highest and lowest price, as a fraction of the lowest.
    """
    return prices.cross_site_prices(dedupe_lines(Inputs(spark, data_dir).pos_lines))


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history per item and site, inferred from monthly sales.

    One row per period of constant price. ``valid_to`` is the start of the next period, or null for
    the current one.
    """
    return prices.item_price_history(dedupe_lines(Inputs(spark, data_dir).pos_lines))


def similar_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate item names to help merge the operators' menus.

    One row per pair of names: ``distance`` is 0 if only case, accents or punctuation differ, and 1
    for a single edit. The line counts suggest which name to keep.
    """
    return spellings.similar_item_names(Inputs(spark, data_dir).pos_lines)


def master_menu(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the mapping from each item name to its canonical product name.

    One row per item name. Similar names are merged if they were sold in the same category and have
    the same digits and non-ASCII letters, so different sizes of a drink remain separate products.
    """
    store = open_store(spark, output)
    with scratch_scope():
        products = spellings.master_menu(Inputs(spark, data_dir).pos_lines)
        store.write_tables({spellings.MASTER_MENU: products})
    return store.read_table(spellings.MASTER_MENU)


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct checks containing each item, per month and overall.

    One row per item name and month, plus one per name with the period "all". Reads raw lines, so
    it can run as soon as they land, without waiting for a load.
    """
    return reach.approx_item_reach(Inputs(spark, data_dir).pos_lines)
