"""Tests for snapshots over large review calendars and out-of-order history merges."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pyarrow.parquet as pq

from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_calendar_df,
    line,
    make_lines_df,
)
from tillscope.functions.money import cast_decimals_to_double
from tillscope.jobs.snapshots import merge_history
from tillscope.operators import snapshots
from tillscope.operators.sales import aggregate_invoice_sales
from tillscope.plans import snapshots_sql
from tillscope.schema import SEGMENTS
from tillscope.sources.scratch import materialize
from tillscope.sources.tables import create_literal_table

START = datetime(2024, 1, 1)


def test_snapshot_outputs_match_sql_for_large_calendar(spark, tmp_path):
    rng = random.Random(0)
    dense_dates = [START + timedelta(days=40, seconds=7 * n) for n in range(3_000)]
    hourly_dates = [
        START + timedelta(days=50, hours=n, minutes=n * n % 59) for n in range(3_000)
    ]
    dates = [
        *dense_dates,
        *hourly_dates,
        START - timedelta(days=400),
        START + timedelta(days=900),
    ]
    invoice_dates = [
        *rng.sample(dates[:-2], 15),
        *[START + timedelta(days=11 * n) for n in range(25)],
    ]
    rows = [
        line(
            invoice_no=f"A{n % 9}",
            customer_id=n % 6,
            quantity=1 + n,
            invoice_date=invoice_date,
        )
        for n, invoice_date in enumerate(invoice_dates)
    ]
    lines_df = make_lines_df(spark, *rows)
    calendar_df = make_calendar_df(spark, [*dates, None, dates[0]])
    pq.write_table(lines_df.toArrow(), tmp_path / "invoice_lines.parquet")
    dates_df = create_literal_table(spark, zip(dates), "reference_date timestamp_ntz")
    pq.write_table(dates_df.toArrow(), tmp_path / "reference_dates.parquet")

    sales_df = aggregate_invoice_sales(lines_df)
    snapshots_df = materialize(snapshots.build_segment_snapshots(sales_df, calendar_df))
    results = {
        snapshots_sql.SEGMENT_SNAPSHOTS: snapshots_df,
        snapshots_sql.SEGMENT_MIGRATION: snapshots.count_segment_transitions(
            snapshots_df, calendar_df
        ),
        snapshots_sql.SEGMENT_HISTORY: merge_history(
            snapshots_df, f"{tmp_path}/history"
        ),
        snapshots_sql.SEGMENT_BACKTEST: snapshots.backtest(sales_df, calendar_df),
        snapshots_sql.SEGMENT_SHARE_PROJECTION: snapshots.project_segment_shares(
            snapshots_df
        ),
    }
    for sql, result_df in results.items():
        assert_matches_sql(cast_decimals_to_double(result_df), tmp_path, sql)


def build_expected_history(rows):
    for customer_id, customer_rows in groupby(sorted(rows), lambda row: row[0]):
        run_starts = [
            next(run) for _, run in groupby(customer_rows, lambda row: row[2])
        ]
        for (_, start, segment), end in zip(
            run_starts, [*[row[1] for row in run_starts[1:]], None]
        ):
            yield customer_id, start, end, segment, end is None


def test_history_matches_full_rebuild_after_backfills_and_corrections(spark, tmp_path):
    rng, rows_by_date = random.Random(0), {}
    schema = "customer_id long, reference_date timestamp_ntz, segment string"
    # Each batch maps the months to merge to their customer counts.
    for batch in [{1: 20, 7: 40, 10: 45}, {4: 30}, {4: 25, 10: 45}, {1: 0}]:
        dates = [datetime(2024, month, 1) for month in batch]
        for date, customer_count in zip(dates, batch.values()):
            rows_by_date[date] = [
                (n, date, rng.choice(SEGMENTS[:2])) for n in range(customer_count)
            ]
        batch_df = create_literal_table(
            spark, [row for date in dates for row in rows_by_date[date]], schema
        )
        merged_df = merge_history(
            batch_df, str(tmp_path), make_calendar_df(spark, dates)
        )
        assert_rows(
            merged_df,
            build_expected_history(
                row for rows in rows_by_date.values() for row in rows
            ),
        )
