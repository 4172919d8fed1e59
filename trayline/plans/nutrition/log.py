"""Extract item grades from the grader's call log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from trayline.functions.aggregates import total
from trayline.functions.grades import (
    FALLBACK_GRADE,
    GRADES,
    parse_grade,
    reply_status,
    validate_grade,
)

# The grader's input columns. Items with the same values share a grade.
GRADE_KEY = ("item_name", "category", "sub_category")


def validate_grades(replies: DataFrame) -> DataFrame:
    """Return each call's grade and status: graded, invalid or failed."""
    return replies.select(
        "request_id",
        "item_name",
        validate_grade(col("reply")).alias("nutri_score"),
        reply_status(col("reply")).alias("status"),
    ).distinct()


def dedupe_calls(replies: DataFrame) -> DataFrame:
    """Deduplicate calls and parse each reply into ``letter``, which is null for invalid replies."""
    letter = parse_grade(col("reply")).alias("letter")
    return replies.select(*GRADE_KEY, "request_id", "requested_at", letter).distinct()


def logged_item_grades(replies: DataFrame) -> DataFrame:
    """Return each item's latest valid grade, with counts of total, valid and agreeing calls."""
    letter = col("letter")
    latest = F.max(
        when(letter.isNotNull(), struct("requested_at", "request_id", "letter"))
    )
    agreeing_counts = (
        when(latest["letter"] == grade, count_if(letter == grade)) for grade in GRADES
    )
    return (
        dedupe_calls(replies)
        .groupBy(*GRADE_KEY)
        .agg(
            coalesce(latest["letter"], lit(FALLBACK_GRADE)).alias("nutri_score"),
            latest["requested_at"].alias("graded_at"),
            count("*").alias("calls"),
            count(letter).alias("valid_calls"),
            coalesce(*agreeing_counts, lit(0)).alias("agreeing_calls"),
        )
    )


def latest_valid_replies(replies: DataFrame) -> DataFrame:
    """Return the latest valid reply for each item, which determines its grade."""
    call = struct("requested_at", "request_id", "reply", "failure")
    valid_replies = replies.filter(parse_grade(col("reply")).isNotNull())
    return (
        valid_replies.groupBy(*GRADE_KEY)
        .agg(F.max(call).alias("call"))
        .select(*GRADE_KEY, "call.*")
    )


def attach_grades(items: DataFrame, replies: DataFrame) -> DataFrame:
    """Add each item's ``nutri_score``, and an ``is_fallback`` flag set if it has no valid grade."""
    letter = parse_grade(col("reply")).alias("letter")
    latest_grades = latest_valid_replies(replies).select(*GRADE_KEY, letter)
    return items.join(latest_grades, list(GRADE_KEY), "left").select(
        *items.columns,
        coalesce("letter", lit(FALLBACK_GRADE)).alias("nutri_score"),
        col("letter").isNull().alias("is_fallback"),
    )


def regrade_backlog(sales: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the items in ``sales`` that have no valid grade, with the reason and their revenue."""
    item_sales = sales.groupBy(*GRADE_KEY).agg(
        count("*").alias("line_count"), total("gross_revenue").alias("revenue")
    )
    with_grades = item_sales.join(logged_item_grades(replies), list(GRADE_KEY), "left")
    return with_grades.filter("graded_at IS NULL").select(
        *GRADE_KEY,
        when(col("calls").isNull(), "never_asked")
        .otherwise("no_valid_reply")
        .alias("reason"),
        coalesce("calls", lit(0)).alias("calls"),
        "line_count",
        "revenue",
    )
