"""Test helpers for building small input DataFrames and comparing results."""

import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb

from tillscope.operators.review_calendar import build_review_calendar
from tillscope.plans.customers_sql import SEGMENT_CUSTOMERS
from tillscope.schema import DELIVERY_SCHEMA, TRANSACTION_SCHEMA
from tillscope.sources.tables import create_literal_table

_DEFAULT_LINE = {
    "invoice_no": "A1",
    "stock_code": "S1",
    "description": "lamp",
    "quantity": 1,
    "invoice_date": "2024-01-01",
    "unit_price": 1.0,
    "customer_id": 1,
    "country": "Home",
}


def to_datetime(timestamp):
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def line(**overrides):
    """Return a transaction line tuple for a default purchase with the given field overrides."""
    values = _DEFAULT_LINE | overrides
    return tuple(
        (values | {"invoice_date": to_datetime(values["invoice_date"])}).values()
    )


def make_delivery_row(upload_id, received_at, **overrides):
    return (upload_id, to_datetime(received_at), *line(**overrides))


def make_lines_df(spark, *rows):
    return create_literal_table(spark, rows, TRANSACTION_SCHEMA)


def make_deliveries_df(spark, *rows):
    return create_literal_table(spark, rows, DELIVERY_SCHEMA)


def make_calendar_df(spark, dates):
    return build_review_calendar(
        create_literal_table(spark, zip(dates), "reference_date timestamp_ntz")
    )


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _is_float_or_decimal(value):
    return isinstance(value, (float, Decimal))


def _sort_key(row):
    exact_values = [repr(value) for value in row if not _is_float_or_decimal(value)]
    return exact_values, [
        f"{float(value) + 0.0:.6e}" for value in row if _is_float_or_decimal(value)
    ]


def _values_match(actual, expected, tolerance):
    if _is_float_or_decimal(actual) and _is_float_or_decimal(expected):
        both_nan = math.isnan(actual) and math.isnan(expected)
        abs_tolerance = 1e-12 if 0 in (actual, expected) else 0
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=abs_tolerance
        )
    return actual == expected


def assert_rows(df, expected, tolerance=1e-9):
    """Assert row equality, ignoring order. Floats and decimals use a relative tolerance."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if not all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, sql):
    """Assert that `df` has the same column names, types and rows as the SQL result."""
    expected = run_sql(data_dir, sql)
    schema = df.limit(0).toArrow().schema
    assert list(zip(schema.names, schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_rows(df, zip(*expected.to_pydict().values()))


def make_segmented_df(spark, *rows):
    """Build a customer DataFrame from (segment, recency_days, frequency, monetary) rows."""
    rows_with_ids = [(n, *row[:3], Decimal(str(row[3]))) for n, row in enumerate(rows)]
    schema = "customer_id long, segment string, recency_days long, frequency long"
    return create_literal_table(
        spark, rows_with_ids, f"{schema}, monetary decimal(38,4)"
    )


def expected_customers(data_dir):
    """Return the segmented customers from the reference SQL as dicts."""
    return run_sql(data_dir, SEGMENT_CUSTOMERS).to_pylist()


def column_values(rows, name, **filters):
    """Return the values of column `name` from the dicts or Rows matching all equality filters."""
    return [
        row[name]
        for row in rows
        if all(row[key] == value for key, value in filters.items())
    ]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def sum_plan_metric(df, node_name, metric):
    """Sum a metric over the named plan nodes. `df` must have been collected with AQE disabled."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    for node in nodes:
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName().strip() == node_name:
            total += node.metrics().apply(metric).value()
    return total
