"""Tests for column expressions on realistic POS and grader values."""

import sys
import unicodedata
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from trayline.functions import aggregates, grades, money, text, times


@pytest.fixture
def check(spark):
    """Assert that a function maps each input, or tuple of inputs, to the expected value."""

    def assert_cases(function, types, cases):
        rows = [args if isinstance(args, tuple) else (args,) for args in cases]
        df = spark.createDataFrame(
            rows, ", ".join(f"c{i} {t}" for i, t in enumerate(types))
        )
        result = function(*map(F.col, df.columns))
        column = struct(*result) if isinstance(result, tuple) else result
        assert (
            dict(zip(cases, (row[0] for row in df.select(column).collect()))) == cases
        )

    return assert_cases


def test_item_names_split_at_the_first_separator(check):
    cases = {
        "a - b - c": ("a", "b - c"),
        "a-b": ("a-b", "a-b"),
        " - Open": ("", "Open"),
        "é - ": ("é", ""),
        "a - - b": ("a", "- b"),
        None: (None, None),
    }
    check(text.split_item_name, ["string"], cases)


def test_split_category_splits_once_and_trims_whitespace(check):
    cases = {
        "a > b > c": ("a", "b > c"),
        "Food\xa0> Side\t": ("Food", "Side"),
        " Snacks ": ("Snacks", "Snacks"),
        "Food >": ("Food", ""),
        None: (None, None),
    }
    check(text.split_category, ["string"], cases)


def test_split_category_leaf_preserves_whitespace(check):
    cases = {
        "a > b > c": ("a ", " c"),
        "a": ("a", "a"),
        ">": ("", ""),
        None: (None, None),
    }
    check(text.split_category_leaf, ["string"], cases)


def test_parse_yes_flag_is_true_only_for_yes(check):
    cases = {" YES ": True, "yes\t": True, "y": False, "": False, None: False}
    check(text.parse_yes_flag, ["string"], cases)


def test_fold_accents_returns_ascii(check):
    cases = {
        "Entrée": "Entree",
        "a™": "aTM",
        "Straße": "Strae",
        "a\xa0\nb": "a \nb",
        None: None,
    }
    check(text.fold_accents, ["string"], cases)


def test_fold_accents_matches_nfkd_for_all_assigned_characters(check):
    assigned = [
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(char) not in ("Cs", "Cn", "Co")
    ]
    texts = (
        "|".join(assigned[start : start + 500])
        for start in range(0, len(assigned), 500)
    )
    cases = {
        t: "".join(filter(str.isascii, unicodedata.normalize("NFKD", t))) for t in texts
    }
    check(text.fold_accents, ["string"], cases)


def test_fold_accents_matches_nfkd_for_latin_characters_in_words(check):
    texts = [f"é{chr(code_point)}x" for code_point in range(0x300)]
    cases = {
        t: "".join(filter(str.isascii, unicodedata.normalize("NFKD", t))) for t in texts
    }
    check(text.fold_accents, ["string"], cases)


def test_combine_timestamp_parses_only_valid_24h_times(check):
    day = date(2024, 3, 10)
    cases = {
        (day, "02:30:00"): datetime(2024, 3, 10, 2, 30),
        (day, "23:59"): datetime(2024, 3, 10, 23, 59),
        (day, "01:02:03.5"): datetime(2024, 3, 10, 1, 2, 3, 500_000),
        (None, "12:00:00"): None,
    }
    for invalid in (
        "24:00:00",
        "12:00:60",
        "9:00",
        "12:00:00\n",
        "12:00:00.1234567",
        "",
        None,
    ):
        cases[day, invalid] = None
    check(times.combine_timestamp, ["date", "string"], cases)


def test_configured_time_formats_are_parsed_and_detected(check):
    day = date(2024, 3, 10)
    formats = ["24h", "12h", "HH.mm"]
    cases = {
        "13:05": ("24h", datetime(2024, 3, 10, 13, 5)),
        "1:05 PM": ("12h", datetime(2024, 3, 10, 13, 5)),
        "02:30 am": ("12h", datetime(2024, 3, 10, 2, 30)),
        "12:10:07.250 AM": ("12h", datetime(2024, 3, 10, 0, 10, 7, 250_000)),
        "12:00 pM": ("12h", datetime(2024, 3, 10, 12)),
        "02.30": ("HH.mm", datetime(2024, 3, 10, 2, 30)),
        None: ("missing", None),
    }
    cases |= dict.fromkeys(
        ["13:05 PM", "0:05 AM", "1:05PM", "1:05 PM ", ""], ("unreadable", None)
    )
    timestamps = {(day, time): timestamp for time, (_, timestamp) in cases.items()}
    check(
        lambda *cols: times.combine_timestamp(*cols, formats),
        ["date", "string"],
        timestamps,
    )
    format_names = {time: name for time, (name, _) in cases.items()}
    check(
        lambda time: times.detect_time_format(time, formats), ["string"], format_names
    )


def test_hour_start_ignores_session_time_zone_dst_gap(check):
    cases = {datetime(2024, 3, 10, 2, 59, 59): datetime(2024, 3, 10, 2)}
    check(times.hour_start, ["timestamp_ntz"], cases)


def test_map_margin_requires_exact_category_match(check):
    cases = {
        "Beverage": Decimal("0.6"),
        "Snacks": Decimal("0.3"),
        "food": None,
        None: None,
    }
    check(money.map_margin, ["string"], cases)


def test_infer_quantity_rounds_half_to_even(check):
    revenues = {"3": 2, "5": 2, "1": 0, "-3": -2, "5.01": 3}
    cases = {
        (Decimal(revenue), Decimal(2)): units for revenue, units in revenues.items()
    }
    cases |= {(Decimal(3), None): 0, (Decimal(3), Decimal(0)): 0}
    check(money.infer_quantity, [money.AMOUNT_TYPE, money.AMOUNT_TYPE], cases)


def test_cost_and_profit_are_exact(check):
    cases = {
        (Decimal("0.07"), Decimal("0.3333")): (Decimal("0.046669"), Decimal("0.023331"))
    }
    check(money.line_profit, [money.AMOUNT_TYPE, money.MARGIN_TYPE], cases)


def test_replies_map_to_grade_and_status(check):
    cases = {
        " a ": ("A", "graded"),
        "\xa0C\t": ("C", "graded"),
        "A.": ("C", "invalid"),
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}": ("C", "invalid"),
        "": ("C", "invalid"),
        None: ("C", "failed"),
    }
    check(
        lambda col: (grades.validate_grade(col), grades.reply_status(col)),
        ["string"],
        cases,
    )


@pytest.mark.parametrize(
    ("votes", "winner"),
    [
        ([("b", 1), ("a", 1)], "a"),
        ([("b", 1), ("a", 3), ("b", 3)], "b"),
        ([(None, 9), ("z", 1)], "z"),
        ([(None, 1), (None, 2)], None),
        ([("a", 1), (None, 5), ("a", 2)], "a"),
        ([], None),
    ],
)
def test_weighted_mode(spark, votes, winner):
    df = spark.createDataFrame(
        [(votes,)], "votes array<struct<choice string, weight bigint>>"
    )
    assert (
        df.select(aggregates.weighted_mode(df.votes, "choice", "weight")).first()[0]
        == winner
    )


def test_group_aggregates_skip_nulls(spark):
    rows = [(3, "a", None), (1, None, None), (2, "b", None), (4, None, None)]
    df = spark.createDataFrame(rows, "place int, value string, amount decimal(18,2)")
    result = df.agg(
        aggregates.first_non_null(df.value, df.place),
        aggregates.group_mode("value"),
        aggregates.total("amount"),
    )
    assert tuple(result.first()) == ("b", "a", 0)
