"""Tests for the site, menu and wellness reports on a small archive with hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.tables import assert_rows, write_table
from trayline.catalog import QUERIES
from trayline.sources.store import TableStore

JAN_22, FEB_22, MAR_22 = (date(2022, month, 1) for month in (1, 2, 3))
JAN_23 = date(2023, 1, 1)

# Item ID -> (name, category, sub-category, price, site, margin, grader reply).
ITEMS = {
    1: ("Burger", "Food", "Hot", 4, "North", "0.5", "E"),
    2: ("Salad", "Food", "Cold", 4, "North", "0.25", "A"),
    3: ("Apple", "Food", "Cold", 2, "North", "0.5", "B"),
    4: ("Cola", "Beverage", "Soda", 1, "North", "0.5", "D"),
    5: ("Burger", "Food", "Hot", 5, "South", "0.5", "E"),
    6: ("Soup", "Food", "Hot", 0, "South", "0.5", "unsure"),
}
# All dates are Mondays. Check 5 has a null timestamp and check 6 has no line items.
CHECKS = {
    1: (datetime(2022, 1, 3, 8), "North", True, "Lunch"),
    2: (datetime(2022, 1, 3, 12), "North", False, "Lunch"),
    3: (datetime(2022, 3, 7, 12), "South", False, None),
    4: (datetime(2023, 1, 2, 9), "North", True, "Lunch"),
    5: (None, "South", False, None),
    6: (datetime(2022, 2, 7, 9), "South", False, "Lunch"),
}
# Check ID -> [(item ID, amount)]. Item 0 and check 9 are orphan keys; 10 implies 2.5 burgers.
LINES = {
    1: [(1, 4), (4, 1)],
    2: [(2, 4), (3, 2)],
    3: [(5, 5), (5, -5)],
    4: [(1, 10), (0, 3)],
    5: [(6, 24)],
    9: [(1, 4)],
}

# Report name -> (rule under test, result filter, expected rows).
ARCHIVE_CASES = {
    "site_comparison": (
        "equal revenue shares a rank, and checks without time or lines count",
        "true",
        [("North", 3, 6, 24, 8.0, 2.0, 0.5, 1), ("South", 3, 3, 24, 8.0, 1.0, 0.5, 1)],
    ),
    "site_monthly_growth": (
        "no growth over a gap or from nothing",
        "true",
        [
            ("North", JAN_22, 2, 11, None, None),
            ("North", JAN_23, 1, 13, None, 2 / 11),
            ("South", FEB_22, 1, 0, None, None),
            ("South", MAR_22, 1, 0, None, None),
        ],
    ),
    "hourly_traffic": (
        "the earliest of equally busy hours is the peak",
        "is_peak",
        [("North", 1, 8, 1, 5, 2, 0.5, True), ("South", 1, 9, 1, 0, 2, 0.5, True)],
    ),
    "daily_revenue_trend": (
        "idle days count, and an average waits for a full window",
        "cost_center = 'North' AND sale_date BETWEEN '2022-01-08' AND '2022-01-10'",
        [
            ("North", date(2022, 1, 8), 0, 0, None, None),
            ("North", date(2022, 1, 9), 0, 0, 11 / 7, None),
            ("North", date(2022, 1, 10), 0, 0, 0.0, None),
        ],
    ),
    "day_part_product_mix": (
        "a null day part is a day part",
        "sub_category = 'Hot'",
        [
            ("North", "Lunch", "Food", "Hot", 2, 2, 14, 2 / 5, 14 / 21),
            ("South", None, "Food", "Hot", 3, 2, 24, 1.0, 1.0),
        ],
    ),
    "category_seasonality": (
        "a month in which only other things sold counts as 0, and one without lines not at all",
        "sub_category = 'Cold'",
        [("Food", "Cold", 1, 2, 6, 3.0, 1.5), ("Food", "Cold", 3, 1, 0, 0.0, 0.0)],
    ),
    "profit_rollup": (
        "half a unit rounds to even, and a free item has no units",
        "depth < 2",
        [
            (0, None, None, None, 9, 7, 49, Decimal("25.5"), Decimal("23.5")),
            (1, "North", None, None, 6, 7, 25, Decimal("13.5"), Decimal("11.5")),
            (1, "South", None, None, 3, 0, 24, 12, 12),
        ],
    ),
    "beverage_attach_rate": (
        "the flag decides, and a rate equal to the site's is not below it",
        "item_name IN ('Burger', 'Salad')",
        [
            ("North", "Burger", 2, 2, 1.0, 2 / 3, False),
            ("North", "Salad", 1, 0, 0.0, 2 / 3, True),
            ("South", "Burger", 1, 0, 0.0, 0.0, False),
        ],
    ),
    "menu_abc": (
        "equal profits go by name, and no profit is class D",
        "true",
        [
            ("North", "Burger", 3, 18, 9, 1, "A"),
            ("North", "Apple", 1, 2, 1, 2, "A"),
            ("North", "Salad", 1, 4, 1, 3, "B"),
            ("North", "Cola", 1, 1, Decimal("0.5"), 4, "C"),
            ("South", "Soup", 1, 24, 12, 1, "A"),
            ("South", "Burger", 2, 0, 0, 2, "D"),
        ],
    ),
    "menu_expansion_gaps": (
        "a refunded sale still means that the site sells the item",
        "true",
        [
            ("North", 1, "Soup", 1, 24, 48.0),
            ("South", 1, "Salad", 1, 4, 2.0),
            ("South", 2, "Apple", 1, 2, 1.0),
            ("South", 3, "Cola", 1, 1, 0.5),
        ],
    ),
    "healthy_price_gap": (
        "no ratio without healthy sales",
        "true",
        [
            ("North", "Food", 2, 3, 3.0, 4.0, 0.75),
            ("North", "Beverage", 0, 1, None, 1.0, None),
            ("South", "Food", 0, 1, None, 5.0, None),
        ],
    ),
    "nutrition_mix": (
        "refunds count, unknown items and untimed checks do not",
        "nutri_score IN ('C', 'E')",
        [
            ("North", JAN_22, "E", 1, 0, 4, 2, 0.25),
            ("North", JAN_23, "E", 1, 0, 10, 5, 1.0),
            ("South", MAR_22, "E", 2, 0, 0, 0, 1.0),
        ],
    ),
    "healthier_swaps": (
        "an equal price is allowed, and of equally popular swaps the lowest id wins",
        "true",
        [
            (1, "Burger", "E", 4, 3, 2, "Salad", 4, -1),
            (4, "Cola", "D", 1, 1, None, None, None, None),
            (5, "Burger", "E", 5, 1, None, None, None, None),
        ],
    ),
    "growth_drivers": (
        "dropped items are range, and a month without a year before it has no row",
        "true",
        [("North", JAN_23, 10, 11, 2, 0, 4, -7)],
    ),
    "archive_recosting": (
        "the first listing counts, and lines without an item or a check stay",
        "sale_month IS NULL OR sale_month = '2023-01-01'",
        [
            ("North", JAN_23, 2, 1, 13, 6, 4, 5, -1),
            ("South", None, 1, 1, 24, 24, 0, 12, -12),
            (None, None, 1, 1, 4, Decimal("2.4"), Decimal("1.6"), 2, Decimal("-0.4")),
        ],
    ),
}


@pytest.fixture(scope="module")
def archive_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive")
    items, replies = [], []
    for item_id, (name, category, subcat, price, site, margin, reply) in ITEMS.items():
        items.append(
            (
                item_id,
                name,
                "Group",
                category,
                subcat,
                Decimal(price),
                site,
                Decimal(margin),
            )
        )
        replies.append(
            (item_id, datetime(2024, 1, 1), name, category, subcat, reply, None)
        )
    sales = [
        (check, item, Decimal(amount))
        for check, lines in LINES.items()
        for item, amount in lines
    ]
    category_rows = [
        (2, "Food", "Hot", "North", "Snacks"),
        (1, "Food", "Hot", "North", "Food"),
    ]
    write_table(folder, "booked_items", items)
    write_table(folder, "grade_replies", replies)
    write_table(
        folder, "booked_checks", [(i, i, *check) for i, check in CHECKS.items()]
    )
    write_table(folder, "booked_lines", [(i, *sale) for i, sale in enumerate(sales)])
    write_table(folder, "menu_categories", category_rows)
    return str(folder)


def write_raw_lines(folder, sales):
    """Write ``(name, site, month, amount, category)`` tuples as raw POS lines dated in 2022."""
    rows = [
        (
            i,
            i,
            name,
            date(2022, month, 9),
            "12:00",
            "No",
            site,
            category,
            None,
            Decimal(amount),
        )
        for i, (name, site, month, amount, category) in enumerate(sales)
    ]
    write_table(folder, "pos_lines", rows)
    return str(folder)


@pytest.mark.parametrize("name", ARCHIVE_CASES)
def test_archive_report(spark, archive_dir, name):
    _, condition, expected = ARCHIVE_CASES[name]
    assert_rows(QUERIES[name](spark, archive_dir).filter(condition), expected)


def test_archive_recosting_is_idempotent(spark, archive_dir, store):
    for _ in range(2):
        QUERIES["archive_recosting"](spark, archive_dir, store.root)
    reopened = TableStore(spark, store.root)
    margins = [(1, Decimal("0.4")), *((item_id, 0) for item_id in range(2, 7))]
    assert_rows(
        reopened.read_table("recosted_items").select("item_id", "margin"), margins
    )
    quantities = list(enumerate([1, 1, 1, 1, 1, -1, 2, 0, 0, 1]))
    assert_rows(
        reopened.read_table("recosted_lines").select("line_item_id", "quantity"),
        quantities,
    )


def test_cross_site_prices_break_ties_by_lowest_amount_and_site_name(spark, tmp_path):
    sales = [
        ("North", 3),
        ("North", 2),
        ("East", 2),
        ("West", 5),
        ("South", 5),
        ("Hill", -9),
    ]
    folder = write_raw_lines(
        tmp_path, [("Tea", site, 1, amount, "Drinks") for site, amount in sales]
    )
    assert_rows(
        QUERIES["cross_site_prices"](spark, folder),
        [("Tea", 4, 2, 5, "East", "South", 1.5)],
    )


def test_price_history_interval_spans_months_without_sales(spark, tmp_path):
    sales = [(1, 2), (3, 2), (3, 3), (4, 3)]
    folder = write_raw_lines(
        tmp_path, [("Tea", "North", month, amount, "Drinks") for month, amount in sales]
    )
    april = date(2022, 4, 1)
    expected = [
        ("Tea", "North", JAN_22, april, 2, 3),
        ("Tea", "North", april, None, 3, 1),
    ]
    assert_rows(QUERIES["item_price_history"](spark, folder), expected)


def test_spellings_merge_transitively_except_across_sizes_scripts_or_categories(
    spark, tmp_path
):
    sales = [
        ("Bar - Latte", "North", "Café"),
        ("Late", "South", "Cafe"),
        ("Late", None, "Snacks"),
        ("Lat", "North", "Snacks"),
        ("Lat", "North", "Snacks"),
        ("Latté", "North", "Gifts"),
        *(
            (name, "East", None)
            for name in ["Tea 12", "tea １２", "Tea 16", "Tea 茶", "Tea 水", "!", "?"]
        ),
        (None, "East", None),
    ]
    folder = write_raw_lines(
        tmp_path, [(name, site, 1, 1, category) for name, site, category in sales]
    )
    expected = [
        ("Latte", "Lat", 1, 3, 2),
        ("Late", "Lat", 2, 3, 2),
        ("Lat", "Lat", 2, 3, 2),
        ("Tea 12", "Tea 12", 1, 2, 1),
        ("tea １２", "Tea 12", 1, 2, 1),
        *(
            (name, name, 1, 1, 1)
            for name in ["Latté", "Tea 16", "Tea 茶", "Tea 水", "!", "?"]
        ),
    ]
    assert_rows(QUERIES["master_menu"](spark, folder), expected)
