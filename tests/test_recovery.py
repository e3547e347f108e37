"""Check that batching, failures and reruns do not change incremental or streaming job results."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, day, make_dt_interval, year

from tests.awkward_tables import HEADER
from tests.support import (
    assert_matches_sql,
    assert_rows,
    to_datetime,
    make_calendar_df,
    make_delivery_row,
    make_deliveries_df,
    line,
    make_lines_df,
    sum_plan_metric,
)
from tillscope.cli import main
from tillscope.functions.dates import moment_literal
from tillscope.functions.money import cast_decimals_to_double
from tillscope.incremental import batch_table
from tillscope.incremental.arrivals import split_by_arrival_time
from tillscope.incremental.batch_table import BatchTable
from tillscope.incremental.ledger import Ledger
from tillscope.jobs.deliveries import DeliveryStore
from tillscope.jobs.snapshots import merge_history, store_snapshots
from tillscope.operators import joins
from tillscope.operators.sales import with_line_revenue
from tillscope.plans import deliveries_sql, inputs, snapshots_sql, streams_sql
from tillscope.schema import EXPORT_SCHEMA, REQUIRED_COLUMNS
from tillscope.sources.tables import create_literal_table, read_table
from tillscope.streaming.customers import LiveSegments, WinbackAlerts
from tillscope.streaming.lines import (
    CleanLines,
    CsvIntake,
    CustomerMetrics,
    DailyRevenue,
)
from tillscope.streaming.quality import QualityMonitor


@contextmanager
def stopping_while_writing(table, batches=1):
    """Inject a write failure that leaves a partial file, and assert that the job raises.

    Only writes to `table` that span at least `batches` batches fail.
    """
    original_write = BatchTable._write

    def failing_write(self, batch_range, df):
        if self.path != table.path or batch_range[1] - batch_range[0] < batches:
            return original_write(self, batch_range, df)
        batch_dir = Path(self._folder(*batch_range))
        batch_dir.mkdir(parents=True)
        (batch_dir / "part-00000.parquet").write_bytes(b"cut short")
        raise RuntimeError("simulated stop")

    with patch.object(BatchTable, "_write", failing_write):
        with pytest.raises(Exception, match="simulated stop"):
            yield


def test_batch_table_upserts_idempotently_and_compacts(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id long, value string", key=["id"])

    def append(batch_id, *rows):
        table.append(batch_id, create_literal_table(spark, rows, table.schema))

    assert table.read().isEmpty()
    append(0, (1, "a"), (2, "b"))
    append(9, (2, None))
    append(9, (2, "ignored"))
    table.compact()
    append(10, (1, "c"))
    append(11)
    assert_rows(table.read(), [(1, "c"), (2, None)])
    assert_rows(table.read(through=0), [(1, "a"), (2, "b")])
    assert_rows(table.added(0, 9), [(2, None)])
    assert not any("/batch=0/" in path for path in table.read().inputFiles())


def test_compaction_bounds_file_count_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "FAN_IN", 3)
    table = BatchTable(spark, str(tmp_path), "id long")
    for batch_id in range(28):
        df = spark.range(batch_id, batch_id + 1, numPartitions=1)
        if batch_id == 9:
            with stopping_while_writing(table, batches=2):
                table.append(batch_id, df)
            assert_rows(table.read(), zip(range(10)))
        table.append(batch_id, df)
        assert len(table.read().inputFiles()) <= 7
    assert len(table.read().inputFiles()) == 2
    assert_rows(table.read(), zip(range(28)))
    assert_rows(table.read(through=13), zip(range(14)))
    assert_rows(table.added(4, 20), zip(range(5, 21)))


def test_late_line_merge_prunes_scan_by_day_and_minimises_shuffle(
    spark, tmp_path, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.enabled", False)
    settings(joins.BROADCAST_BYTES_SETTING, 0)
    lines = (
        spark.range(300_000)
        .selectExpr("id AS number")
        .crossJoin(make_lines_df(spark, line()))
    )
    invoice_date = lines.invoice_date + make_dt_interval(
        (lines.number % 30).cast("int")
    )
    history = lines.withColumns(
        {"quantity": lines.number, "invoice_date": invoice_date}
    )
    ledger = Ledger(spark, str(tmp_path))
    ledger.seed(history)

    duplicate, late = (
        make_delivery_row(1, "2024-06-01", quantity=quantity) for quantity in (30, 31)
    )
    with patch.object(Ledger, "append") as mock_append:
        ledger.merge(1, make_deliveries_df(spark, duplicate, late))
    new_lines = mock_append.call_args.args[1]
    assert [row.quantity for row in new_lines.collect()] == [31]
    assert (
        10_000 <= sum_plan_metric(new_lines, "Scan parquet", "numOutputRows") <= 40_000
    )
    assert sum_plan_metric(new_lines, "Exchange", "shuffleRecordsWritten") < 100


@pytest.mark.parametrize(
    ("job", "victim", "sql"),
    [
        ("merge_lines", "ledger", deliveries_sql.MERGE_DELIVERIES),
        ("upsert_customers", "customers", deliveries_sql.UPSERT_CUSTOMER_METRICS),
        ("restate_months", "months", deliveries_sql.RESTATE_MONTHLY_TRENDS),
    ],
    ids=["lines", "customers", "months"],
)
def test_delivery_jobs_recover_when_rebatched(
    spark, awkward_dir, tmp_path, job, victim, sql
):
    feed = inputs.deliveries(spark, awkward_dir)
    first_batch, second_batch, _ = split_by_arrival_time(feed, 3)
    store = DeliveryStore(inputs.purchases(spark, awkward_dir), str(tmp_path))
    run_job = getattr(store, job)
    run_job(first_batch)
    with stopping_while_writing(getattr(store, victim)):
        run_job(second_batch)
    assert_matches_sql(
        cast_decimals_to_double(run_job(feed, batches=2)), awkward_dir, sql
    )
    incomplete_count = sum(
        None in tuple(row) for row in feed.select(*REQUIRED_COLUMNS).collect()
    )
    assert store.quarantine.read().agg(F.sum("copies")).first()[0] == incomplete_count


def test_upsert_rewrites_only_changed_customers(spark, tmp_path):
    store = DeliveryStore(
        make_lines_df(spark, line(), line(customer_id=2)), str(tmp_path)
    )
    duplicate = make_delivery_row(1, "2024-05-01")
    late = make_delivery_row(1, "2024-05-01", customer_id=2, quantity=4)
    store.upsert_customers(make_deliveries_df(spark, duplicate, late))
    upserted = store.customers.added(0, 1).select("customer_id", "invoices", "revenue")
    assert_rows(upserted, [(2, 1, 5.0)])


def test_segment_refresh_returns_same_changes_after_failure(
    spark, awkward_dir, tmp_path
):
    feed = inputs.deliveries(spark, awkward_dir)
    store = DeliveryStore(inputs.purchases(spark, awkward_dir), str(tmp_path))
    assert store.refresh_segments(feed.limit(0)).isEmpty()
    initial_segments = dict(store.segments.read().collect())
    with stopping_while_writing(store.segments):
        store.refresh_segments(feed)
    for _ in range(2):
        changes = cast_decimals_to_double(store.refresh_segments(feed))
        assert_matches_sql(changes, awkward_dir, deliveries_sql.REFRESH_SEGMENTS)
    expected = initial_segments | dict(
        changes.select("customer_id", "new_segment").collect()
    )
    assert_rows(store.segments.read(), expected.items())
    for noop_feed in (feed.limit(0), feed.withColumn("upload_id", -feed.upload_id)):
        assert store.refresh_segments(noop_feed).isEmpty()
    assert_rows(store.segments.read(), expected.items())


def test_snapshots_and_history_build_incrementally(spark, awkward_dir, tmp_path):
    sales = with_line_revenue(inputs.purchases(spark, awkward_dir))
    dates = sorted(
        row[0] for row in read_table(spark, awkward_dir, "reference_dates").collect()
    )
    snapshot_dir = f"{tmp_path}/snapshots"
    history_dir = f"{tmp_path}/history"

    merge_history(
        store_snapshots(sales, make_calendar_df(spark, dates[:4]), snapshot_dir),
        history_dir,
    )
    store_snapshots(
        sales.filter("customer_id > 50"),
        make_calendar_df(spark, dates[4:5]),
        snapshot_dir,
    )
    snapshots = store_snapshots(sales, make_calendar_df(spark, dates[4:]), snapshot_dir)
    assert_matches_sql(snapshots, awkward_dir, snapshots_sql.SEGMENT_SNAPSHOTS)
    with stopping_while_writing(BatchTable(spark, history_dir, snapshots.schema)):
        merge_history(snapshots, history_dir)
    for _ in range(2):
        merged = merge_history(snapshots, history_dir)
        assert_matches_sql(merged, awkward_dir, snapshots_sql.SEGMENT_HISTORY)

    expected = snapshots.filter(
        col("reference_date") != moment_literal(dates[3])
    ).collect()
    assert_rows(
        store_snapshots(
            sales.limit(0), make_calendar_df(spark, dates[3:4]), snapshot_dir
        ),
        expected,
    )


def factory_with_history(job_cls, load_history):
    return lambda spark, data_dir, job_dir: job_cls(
        load_history(spark, data_dir), job_dir
    )


def factory_without_history(job_cls):
    return lambda spark, data_dir, job_dir: job_cls(spark, job_dir)


# Stream name -> (job factory, last table written per micro-batch, SQL for the final state).
STREAMS = {
    "lines": (
        factory_without_history(CleanLines),
        "ledger",
        streams_sql.STREAM_CLEAN_LINES,
    ),
    "customers": (
        factory_without_history(CustomerMetrics),
        "totals",
        streams_sql.STREAM_CUSTOMER_METRICS,
    ),
    "days": (
        factory_without_history(DailyRevenue),
        "totals",
        streams_sql.STREAM_DAILY_REVENUE,
    ),
    "quality": (
        factory_without_history(QualityMonitor),
        "days",
        streams_sql.STREAM_QUALITY_MONITOR,
    ),
    "segments": (
        factory_with_history(LiveSegments, inputs.purchases),
        "live",
        streams_sql.STREAM_LIVE_SEGMENTS,
    ),
    "alerts": (
        factory_with_history(WinbackAlerts, inputs.segmented),
        "alerts",
        streams_sql.STREAM_WINBACK_ALERTS,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_streams_resume_after_micro_batch_failure(spark, awkward_dir, tmp_path, name):
    create_job, failing_table, sql = STREAMS[name]
    landing_dir = f"{tmp_path}/landing"
    job_dir = f"{tmp_path}/job"
    first_batch, second_batch = split_by_arrival_time(
        inputs.deliveries(spark, awkward_dir), 2
    )

    job = create_job(spark, awkward_dir, job_dir)
    first_batch.write.mode("append").parquet(landing_dir)
    job.drain(landing_dir)
    second_batch.write.mode("append").parquet(landing_dir)
    with stopping_while_writing(getattr(job, failing_table)):
        job.drain(landing_dir)
    result = create_job(spark, awkward_dir, job_dir).drain(landing_dir)
    assert_matches_sql(cast_decimals_to_double(result), awkward_dir, sql)


@pytest.mark.parametrize("name", ["customers", "segments"])
def test_results_are_independent_of_arrival_order(spark, awkward_dir, tmp_path, name):
    create_job, _, sql = STREAMS[name]
    for batch in reversed(
        list(split_by_arrival_time(inputs.deliveries(spark, awkward_dir), 2))
    ):
        batch.write.mode("append").parquet(f"{tmp_path}/landing")
    job = create_job(spark, awkward_dir, f"{tmp_path}/job")
    result = job.drain(f"{tmp_path}/landing", maxFilesPerTrigger=1)
    assert job.ledger.last_batch() == 2
    assert_matches_sql(cast_decimals_to_double(result), awkward_dir, sql)


def test_late_rows_are_stored_separately_and_future_dates_do_not_affect_lateness(
    spark, tmp_path
):
    future_dated = make_delivery_row(1, "2024-01-02", invoice_date="2030-01-01")
    on_time = make_delivery_row(2, "2024-01-08")
    late = make_delivery_row(3, "2024-01-08 00:00:00.000001", quantity=5)
    job = DailyRevenue(spark, str(tmp_path))
    daily_revenue = job.replay(
        make_deliveries_df(spark, future_dated, on_time, late), batches=3
    )
    assert_rows(
        daily_revenue.select(year("day"), "revenue"), [(2024, 1.0), (2030, 1.0)]
    )
    assert_rows(job.late_rows.read(), [late])


def test_second_replay_ingests_only_new_rows(spark, tmp_path):
    first = make_delivery_row(1, "2024-01-02")
    duplicate = make_delivery_row(2, "2024-01-03")
    job = QualityMonitor(spark, str(tmp_path))
    job.replay(make_deliveries_df(spark, first), batches=1)
    stats = job.replay(make_deliveries_df(spark, first, duplicate), batches=1)
    assert_rows(
        stats.select(day("day"), "row_count", "duplicate_rows"), [(2, 1, 0), (3, 1, 1)]
    )


def test_second_replay_ingests_backfilled_rows(spark, tmp_path):
    first = make_delivery_row(1, "2024-01-03")
    backfilled = make_delivery_row(2, "2024-01-02", quantity=2)
    job = CleanLines(spark, str(tmp_path))
    job.replay(make_deliveries_df(spark, first), batches=1)
    lines = job.replay(make_deliveries_df(spark, first, backfilled), batches=1)
    assert_rows(lines, [line(), line(quantity=2)])


def test_csv_ingestion_resumes_after_failure_and_records_rejected_files_once(
    spark, tmp_path
):
    landing_dir = f"{tmp_path}/landing"
    job_dir = f"{tmp_path}/job"
    record = "A1,S1,lamp,1,2024-01-01 00:00:00,1.0,1,Home"

    def write_exports(contents):
        files = [
            (n, f"{n}.csv", to_datetime("2024-02-01"), text.encode())
            for n, text in contents.items()
        ]
        create_literal_table(spark, files, EXPORT_SCHEMA).write.mode("append").parquet(
            landing_dir
        )

    # Files 2 and 4 are deliberately corrupted for the test.
    job = CsvIntake(spark, job_dir)
    write_exports({1: f"{HEADER}\n{record}", 2: ""})
    job.drain(landing_dir)
    write_exports(
        {
            3: f"{HEADER}\n{record}\n{record.replace('1.0', '2.5')}",
            4: f'{HEADER}\nA2,"S',
        }
    )
    with stopping_while_writing(job.totals):
        job.drain(landing_dir)
    resumed = CsvIntake(spark, job_dir)
    assert_rows(resumed.drain(landing_dir), [("2024-01", 2, 1, 3.5)])
    assert_rows(
        resumed.refused.read().select("file_id", "file_name"),
        [(2, "2.csv"), (4, "4.csv")],
    )


def test_incomplete_rows_are_quarantined_with_upload_id_and_reason(spark, tmp_path):
    rows = [
        make_delivery_row(1, "2024-01-02"),
        make_delivery_row(2, "2024-01-02", quantity=None),
    ]
    make_deliveries_df(spark, *rows).write.parquet(f"{tmp_path}/landing")
    assert (
        main(["stream", "clean_lines", f"{tmp_path}/landing", f"{tmp_path}/job"]) == 0
    )
    job = CleanLines(spark, f"{tmp_path}/job")
    assert_rows(job.result(), [line()])
    assert_rows(
        job.quarantine.read().select("upload_id", "reason"), [(2, "missing quantity")]
    )
