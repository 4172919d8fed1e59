"""Round-trip tests for ingesting spreadsheet exports."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tests.support.tables import assert_rows, read_table, write_table
from tests.support.workbooks import HEADERS, RawCell, build_workbook
from trayline.plans.ingest import exports, queries
from trayline.sources import schemas
from trayline.sources.workbooks import SheetLayout, read_workbooks

SALE = [
    7,
    " Tea ",
    date(2025, 1, 1),
    "08:00",
    "No",
    "North",
    "Beverage",
    "Lunch",
    Decimal("1.50"),
]


@pytest.fixture(scope="module")
def files():
    """Build synthetic exports, several of them intentionally malformed."""
    valid = build_workbook(
        {"Notes": [["x"]], "POS": [HEADERS, SALE, [], ["", None], [None, "End"]]}
    )
    padding = [None] * 30
    return {
        "b good.xlsx": valid,
        "a résent 100%.xlsx": valid,
        "reordered.xlsx": build_workbook(
            {
                "POS": [
                    ["Till #", *padding, *HEADERS[::-1]],
                    [3, *padding, *SALE[::-1]],
                    [4],
                ]
            },
            inline_text=True,
        ),
        "header only.xlsx": build_workbook({"POS": [HEADERS]}),
        "clash.xlsx": build_workbook({"POS": [[*HEADERS[1:], "day-part"], SALE]}),
        "short.xlsx": build_workbook({"POS": [HEADERS[:-1], SALE]}),
        "late header.xlsx": build_workbook({"POS": [[], HEADERS, SALE]}),
        "other sheet.xlsx": build_workbook({"pos": [HEADERS, SALE]}),
        "cut off.xlsx": valid[:-40],
        "broken row.xlsx": build_workbook(
            {"POS": [HEADERS, SALE, [RawCell("<c><v>1</c>")]]}
        ),
        "far away.xlsx": build_workbook(
            {"POS": [[RawCell('<c r="ZZZZZZZZ1"><v>1</v></c>')]]}
        ),
        "empty é.xlsx": b"",
        "text.xlsx": b"Export failed",
    }


@pytest.fixture(scope="module")
def packed_dir(files, tmp_path_factory):
    folder = tmp_path_factory.mktemp("packed")
    write_table(folder, "pos_workbooks", files.items())
    return str(folder)


def test_audit_reports_status_row_count_and_duplicates(spark, packed_dir):
    expected = [
        ("a résent 100%.xlsx", "ok", 2, None),
        ("b good.xlsx", "ok", 2, "a résent 100%.xlsx"),
        ("reordered.xlsx", "ok", 2, None),
        ("header only.xlsx", "ok", 0, None),
        ("clash.xlsx", "header_clash", None, None),
        ("short.xlsx", "missing_column", None, None),
        ("late header.xlsx", "missing_column", None, None),
        ("other sheet.xlsx", "no_sheet", None, None),
        ("cut off.xlsx", "unreadable", None, None),
        ("broken row.xlsx", "unreadable", None, None),
        ("empty é.xlsx", "unreadable", None, None),
        ("text.xlsx", "unreadable", None, None),
        ("far away.xlsx", "unreadable", None, None),
    ]
    assert_rows(queries.workbook_audit(spark, packed_dir), expected)


def test_normalizes_headers_and_flags_collisions(spark, packed_dir):
    headers = queries.normalize_headers(spark, packed_dir)
    assert_rows(
        headers.filter("collides OR column_number = 40"),
        [
            ("clash.xlsx", 7, "Day Part", "day_part", True),
            ("clash.xlsx", 9, "day-part", "day_part", True),
            ("reordered.xlsx", 40, "Check ID", "check_id", False),
        ],
    )
    assert headers.count() == 9 + 9 + 10 + 9 + 9 + 8


def test_xlsx_and_parquet_sources_produce_same_tables(
    spark, files, packed_dir, tmp_path, store
):
    xlsx_dir = tmp_path / "loose"
    xlsx_dir.mkdir()
    for name, content in files.items():
        (xlsx_dir / name).write_bytes(content)
    footer = [None, "End", *[None] * 7]
    expected = [
        (1, "a résent 100%.xlsx", 2, *SALE),
        (2, "a résent 100%.xlsx", 5, *footer),
        (3, "b good.xlsx", 2, *SALE),
        (4, "b good.xlsx", 5, *footer),
        (5, "reordered.xlsx", 2, *SALE),
        (6, "reordered.xlsx", 3, *[None] * 9),
    ]
    for folder in (str(xlsx_dir), f"{packed_dir}/pos_workbooks.parquet"):
        exports.ingest_exports(store, folder)
        assert_rows(store.read_table("raw_lines"), expected)
        rejected = dict(store.read_table("rejected_files").collect())
        assert len(rejected) == 9 and rejected["empty é.xlsx"] == "unreadable"


@pytest.mark.parametrize(
    ("data_type", "cells"),
    [
        (
            "bigint",
            {
                12: 12,
                " 13 ": 13,
                "2.2E3": 2200,
                1.5: None,
                "VOID": None,
                "9" * 30: None,
            },
        ),
        (
            "decimal(18,2)",
            {
                RawCell("<c><v>6.8499999999999996</v></c>"): Decimal("6.85"),
                RawCell("<c><v>7.0000000000000007E-2</v></c>"): Decimal("0.07"),
                "-2.5": Decimal("-2.50"),
                "see note": None,
                "NaN": None,
                1e30: None,
            },
        ),
        (
            "date",
            {
                45658.75: date(2025, 1, 1),
                "2025-02-03": date(2025, 2, 3),
                "2025-02-30": None,
                "2025-2-3": None,
                "45658": None,
                1e12: None,
            },
        ),
        (
            "string",
            {
                0.0137384259259259: "00:19:47",
                0.5: "12:00:00",
                0: "00:00:00",
                "0.5": "0.5",
                " a\r\n<b> ": " a\r\n<b> ",
                RawCell('<c t="b"><v>1</v></c>'): "TRUE",
                RawCell('<c t="str"><f>A1</f><v>formula</v></c>'): "formula",
                RawCell(
                    '<c t="inlineStr"><is><r><rPr><b/></rPr><t>bo</t></r><r><t>ld</t></r>'
                    "<rPh><t>hint</t></rPh></is></c>"
                ): "bold",
            },
        ),
    ],
)
def test_cells_are_cast_to_column_type_or_null(spark, tmp_path, data_type, cells):
    (tmp_path / "a.xlsx").write_bytes(
        build_workbook({"Data": [["Value"], *([cell] for cell in cells)]})
    )
    time_columns = ("value",) if data_type == "string" else ()
    layout = SheetLayout(
        "Data", StructType.fromDDL(f"value {data_type}"), {}, time_columns
    )
    result = read_workbooks(spark, str(tmp_path), layout).drop("file_name")
    assert_rows(result, list(enumerate(cells.values(), start=2)))


@pytest.fixture(scope="module")
def odd_sheet_rows(odd_dir):
    """Return the rows written to the edge-case dataset's valid workbooks, in source order."""
    lines = read_table(odd_dir, "pos_lines")
    offsets = {"export 10.xlsx": 400, "export 11.xlsx": 600, "export 12.xlsx": 0}
    offsets |= {"export 8.xlsx": 0, "export 9.xlsx": 200}
    rows = [
        (
            name,
            row_num,
            *(None if line[c] == "" else line[c] for c in schemas.TILL_COLUMNS.names),
        )
        for name, offset in offsets.items()
        for row_num, line in enumerate(lines[offset : offset + 200], start=2)
    ]
    return [(src_row, *row) for src_row, row in enumerate(rows, start=1)]


def test_edge_case_rows_round_trip(spark, odd_dir, odd_sheet_rows):
    assert_rows(queries.workbook_ingest(spark, odd_dir), odd_sheet_rows)
