"""Schema definitions for the input tables and the star schema tables written by the load job."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_LONG = LongType()
_STRING = StringType()
_BOOLEAN = BooleanType()
_TIMESTAMP = TimestampNTZType()
_AMOUNT = DecimalType(18, 2)
_MARGIN = DecimalType(5, 4)
_ESTIMATE = DecimalType(24, 6)


class SchemaError(ValueError):
    """Raised when an input column is missing or cannot be losslessly cast to its declared type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TILL_COLUMNS = _build_schema(
    check_id=_LONG,
    item_name=_STRING,
    sale_date=DateType(),
    sale_time_exact=_STRING,
    is_beverage_on_check=_STRING,
    cost_center=_STRING,
    category=_STRING,
    day_part=_STRING,
    gross_revenue=_AMOUNT,
)
POS_LINES = StructType(
    [
        *_build_schema(src_row=_LONG),
        *TILL_COLUMNS,
        *_build_schema(exported_at=_TIMESTAMP),
    ]
)
POS_WORKBOOKS = _build_schema(file_name=_STRING, file_bytes=BinaryType())
MENU_CATEGORIES = _build_schema(
    category_id=_LONG,
    cat_level1=_STRING,
    cat_level2=_STRING,
    cat_cost_center=_STRING,
    margin_group=_STRING,
)
GRADE_REPLIES = _build_schema(
    request_id=_LONG,
    requested_at=_TIMESTAMP,
    item_name=_STRING,
    category=_STRING,
    sub_category=_STRING,
    reply=_STRING,
    failure=_STRING,
)
LOADED_ITEMS = _build_schema(
    item_id=_LONG,
    item_name=_STRING,
    item_group=_STRING,
    category=_STRING,
    sub_category=_STRING,
    price=_AMOUNT,
    item_cost_center=_STRING,
    margin=_MARGIN,
)
LOADED_CHECKS = _build_schema(
    transaction_id=_LONG,
    check_id=_LONG,
    sold_at=_TIMESTAMP,
    transaction_cost_center=_STRING,
    has_beverage=_BOOLEAN,
    day_part=_STRING,
)
LOADED_LINES = _build_schema(
    line_item_id=_LONG, transaction_id=_LONG, item_id=_LONG, gross_revenue=_AMOUNT
)
INPUT_SCHEMAS = {
    "pos_lines": POS_LINES,
    "pos_workbooks": POS_WORKBOOKS,
    "menu_categories": MENU_CATEGORIES,
    "grade_replies": GRADE_REPLIES,
    "booked_items": LOADED_ITEMS,
    "booked_checks": LOADED_CHECKS,
    "booked_lines": LOADED_LINES,
}

DIM_CATEGORIES = StructType([*MENU_CATEGORIES, *_build_schema(margin=_MARGIN)])
DIM_ITEMS = _build_schema(
    item_id=_LONG,
    item_name=_STRING,
    item_group=_STRING,
    category=_STRING,
    sub_category=_STRING,
    price=_AMOUNT,
    item_cost_center=_STRING,
    cat_level1=_STRING,
    cat_level2=_STRING,
    cat_cost_center=_STRING,
    margin=_MARGIN,
    category_id=_LONG,
    est_cost=_ESTIMATE,
    nutri_score=_STRING,
)
FACT_TRANSACTIONS = _build_schema(
    transaction_id=_LONG,
    check_id=_LONG,
    sold_at=_TIMESTAMP,
    total_amount=DecimalType(28, 2),
    num_items=_LONG,
    transaction_cost_center=_STRING,
    top_group=_STRING,
    has_beverage=_BOOLEAN,
    day_part=_STRING,
)
FACT_LINE_ITEMS = _build_schema(
    line_item_id=_LONG,
    transaction_id=_LONG,
    item_id=_LONG,
    gross_revenue=_AMOUNT,
    margin=_MARGIN,
    price=_AMOUNT,
    est_cost=_ESTIMATE,
    est_profit=_ESTIMATE,
    quantity=_LONG,
)


def check_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise ``SchemaError`` listing any expected columns missing or incompatible in ``actual``."""
    actual_types = {field.name: field.dataType for field in actual}
    errors = []
    for field in expected:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif not _can_upcast(actual_types[field.name], field.dataType):
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()},"
                f" not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")


def _can_upcast(actual: DataType, expected: DataType) -> bool:
    if isinstance(expected, LongType):
        return isinstance(actual, IntegralType)
    if isinstance(expected, TimestampNTZType):
        return isinstance(actual, (TimestampNTZType, TimestampType))
    if isinstance(expected, DecimalType) and isinstance(actual, DecimalType):
        return (
            0 <= expected.scale - actual.scale <= expected.precision - actual.precision
        )
    return actual == expected
