"""Write small input tables and compare results regardless of row order."""

from collections import defaultdict
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from trayline.plans.definitions import build_sql
from trayline.sources import schemas


def write_table(data_dir, table_name, rows, file_name=None):
    """Write tuples or dicts as the named input table and return the Parquet file path."""
    schema = to_arrow_schema(schemas.INPUT_SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path = Path(data_dir) / f"{file_name or table_name}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def read_table(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_reference_sql(data_dir, query_name):
    """Run a query's reference SQL on the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table in schemas.INPUT_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                conn.execute(f"CREATE VIEW {table} AS FROM '{path}'")
        return conn.sql(build_sql(query_name)).to_arrow_table()


def basket_revenues(data_dir):
    """Aggregate booked revenue by transaction and item name in plain Python."""
    item_names = {
        item["item_id"]: item["item_name"]
        for item in read_table(data_dir, "booked_items")
    }
    baskets = defaultdict(lambda: defaultdict(int))
    for line in read_table(data_dir, "booked_lines"):
        if line["item_id"] in item_names:
            baskets[line["transaction_id"]][item_names[line["item_id"]]] += line[
                "gross_revenue"
            ]
    return dict(baskets)


def assert_rows(df, expected):
    """Assert that ``df`` has exactly the expected rows, ignoring order and float rounding."""

    def sort_key(row):
        non_float_values = [value for value in row if not isinstance(value, float)]
        return [(value is None, value) for value in non_float_values]

    actual, expected = sorted(map(tuple, df.collect()), key=sort_key), sorted(
        expected, key=sort_key
    )
    assert actual == [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
            for v in row
        )
        for row in expected
    ]


def assert_matches_reference_sql(df, data_dir, query_name):
    """Assert that ``df`` matches the columns, types and rows of the query's reference SQL."""
    expected = run_reference_sql(data_dir, query_name)
    actual_schema = to_arrow_schema(df.schema)
    assert actual_schema.names == expected.column_names
    for field, expected_field in zip(actual_schema, expected.schema):
        assert (
            pa.types.is_list(expected_field.type) or field.type == expected_field.type
        ), field.name
    assert_rows(df, [tuple(row.values()) for row in expected.to_pylist()])
