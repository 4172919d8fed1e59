"""Column expressions for building nutrition grading prompts and parsing the responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, lit, upper, when

from trayline.functions.text import strip_whitespace

# Nutrition grades from best to worst, and the fallback for items without a valid response.
GRADES = ("A", "B", "C", "D", "E")
FALLBACK_GRADE = "C"
HEALTHY_GRADES = ("A", "B")
UNHEALTHY_GRADES = ("D", "E")

PROMPT_TEMPLATE = (
    "Rate how healthy one product of a hospital dining outlet is, from A (best) to E (worst).\n"
    "A is for water, unsweetened tea or coffee, fruit, vegetables and lean protein.\n"
    "E is for soda, energy and sugary drinks, candy and deep-fried food.\n"
    "An unclear item is judged by its typical ingredients.\n"
    "\n"
    "Product: %s\n"
    "Category: %s\n"
    "Sub-category: %s\n"
    "\n"
    "Answer with a single letter, A, B, C, D or E, and nothing else."
)


def build_grade_prompt(
    item_name: Column, category: Column, sub_category: Column | None = None
) -> Column:
    """Build an item's grading prompt from the rubric and its verbatim name and categories."""
    sub_category = lit("") if sub_category is None else sub_category
    return format_string(PROMPT_TEMPLATE, item_name, category, sub_category)


def parse_grade(response: Column) -> Column:
    """Parse a single-letter grade (A to E), ignoring case and padding. Return null if invalid."""
    letter = upper(strip_whitespace(response))
    return when(letter.isin(*GRADES), letter)


def validate_grade(response: Column) -> Column:
    """Return the parsed grade, or the fallback if the call failed or the response is invalid."""
    return coalesce(parse_grade(response), lit(FALLBACK_GRADE))


def reply_status(response: Column) -> Column:
    """Return "graded", "invalid" or "failed", to distinguish a real C from the fallback."""
    return (
        when(response.isNull(), "failed")
        .when(parse_grade(response).isNull(), "invalid")
        .otherwise("graded")
    )
