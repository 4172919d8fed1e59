"""Quarantine the raw rows that the load would drop, and flag rows with data quality warnings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, when

from trayline.functions.text import normalize_flag
from trayline.functions.times import TIME_24H_PATTERN
from trayline.plans.cleaning.lines import has_sale_key
from trayline.sources.store import TableStore


def with_validation_errors(raw: DataFrame) -> DataFrame:
    """Add ``faults`` (comma-separated failed rules, empty for a valid row) and ``quarantined``.

    Only rows with an incomplete key are quarantined; the other failures are warnings.
    """
    rules = {
        "null_key": ~has_sale_key(),
        "bad_time": ~col("sale_time_exact").rlike(TIME_24H_PATTERN),
        "bad_flag": ~normalize_flag(col("is_beverage_on_check")).isin("yes", "no"),
        "null_category": col("category").isNull(),
        "null_revenue": col("gross_revenue").isNull(),
    }
    errors = concat_ws(
        ",", *(when(is_violated, rule_name) for rule_name, is_violated in rules.items())
    )
    return raw.withColumns({"faults": errors, "quarantined": rules["null_key"]})


def quarantine_lines(raw: DataFrame, store: TableStore) -> None:
    """Write rows to ``accepted_lines`` or ``quarantined_lines``, and errors to ``line_faults``."""
    validated = with_validation_errors(raw)
    store.write_tables(
        {
            "accepted_lines": validated.filter("NOT quarantined").select(*raw.columns),
            "quarantined_lines": validated.filter("quarantined").select(
                *raw.columns, "faults"
            ),
            "line_faults": validated.filter("faults != ''").select(
                "src_row", "faults", "quarantined"
            ),
        }
    )
