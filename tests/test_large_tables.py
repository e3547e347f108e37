"""Test correctness, shuffle size and disk usage for tables too large for a single task."""

import gzip
import random
from collections import Counter
from contextlib import suppress
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    date_format,
    greatest,
    grouping,
    input_file_name,
    left,
    lit,
    nullif,
    pmod,
    sha2,
    substring,
)

from tests.support import assert_rows, line, make_lines_df
from tillscope.functions.money import MONEY
from tillscope.incremental.ledger import Ledger
from tillscope.jobs import cleaning as jobs
from tillscope.jobs.deliveries import DeliveryStore
from tillscope.models.cross_sell import recommend_products
from tillscope.models.features import build_customer_features
from tillscope.models.forecasts import get_segments_as_of
from tillscope.operators.baskets import compute_product_affinity
from tillscope.operators.cleaning import count_line_occurrences
from tillscope.operators.gates import summarise_checks
from tillscope.operators.joins import anti_join
from tillscope.operators.revenue import build_revenue_cube
from tillscope.operators.rfm import customer_totals
from tillscope.operators.sales import with_line_revenue
from tillscope.operators.segments import segment_customers
from tillscope.plans.estimates import approx_line_quartiles
from tillscope.plans.exploration import exploratory_summary, line_revenue
from tillscope.plans.marketing import segment_top_products
from tillscope.plans.segments import chart_tables, insights_report
from tillscope.sources.csv_lines import CsvLayout
from tillscope.sources.scratch import new_scratch_path
from tillscope.sources.tables import create_literal_table
from tillscope.sources.transactions import LineFiles

CUSTOMERS, PRODUCTS = 600, 900


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    # Synthetic data: a guest account has a third of the lines, and 1% of lines are duplicated.
    rng, rows = random.Random(0), []
    for invoice in range(3_000):
        invoice_fields = {
            "invoice_no": f"A{invoice}",
            "invoice_date": datetime(2024, 1, 1) + timedelta(minutes=invoice),
            "customer_id": rng.randrange(CUSTOMERS) if invoice % 3 else 0,
        }
        for code in rng.sample(range(PRODUCTS), 6):
            rows.append(
                line(
                    stock_code=f"S{code}",
                    description=rng.randbytes(30).hex(),
                    **invoice_fields,
                )
            )
    source = LineFiles(f"{tmp_path_factory.mktemp('history')}/invoice_lines.parquet")
    source.write(make_lines_df(spark, *rows, *rows[::100]).coalesce(2))
    return source


@pytest.fixture
def lines(spark, history):
    return history.read(spark, "history")


@pytest.fixture
def catalogue_lines(spark, lines):
    # Synthetic data: one description per product, plus a few edge-case codes and descriptions.
    edge_cases = [
        (None, "x"),
        ("x", None),
        (None, None),
        ("", ""),
        ("x", "y"),
        ("X", "y "),
    ]
    edge_case_rows = [
        line(
            stock_code=code,
            description=text,
            quantity=n,
            invoice_date=datetime(2024, 1, 2),
        )
        for code, text in [*edge_cases, ("x", "é" * 300)]
        for n in range(1, 41)
    ]
    product_code = (substring("stock_code", 2, 3).cast("int") % 300).cast("string")
    catalogue_df = lines.withColumns(
        {"stock_code": product_code, "description": sha2(product_code, 512)}
    )
    return (
        catalogue_df.union(make_lines_df(spark, *edge_case_rows))
        .distinct()
        .localCheckpoint()
    )


@pytest.fixture
def invoices(spark):
    # Synthetic data: 1,000 customers with purchases spread over two years and 30 countries.
    def hash_bucket(seed, num_buckets):
        return pmod(F.hash("id", lit(seed)), num_buckets)

    sales_df = spark.range(40_000, numPartitions=2).select(
        hash_bucket(1, 1_000).cast("long").alias("customer_id"),
        col("id").cast("string").alias("invoice_no"),
        date_add(lit("2023-01-01"), hash_bucket(2, 730))
        .cast("timestamp_ntz")
        .alias("invoice_date"),
        hash_bucket(3, 30).cast("string").alias("country"),
        (hash_bucket(4, 500) + 1).cast(MONEY).alias("revenue"),
    )
    return sales_df.localCheckpoint()


@pytest.fixture
def feed(lines):
    # Synthetic data: every line is delivered, and one product's lines are redelivered a day later.
    def with_upload_metadata(df, day):
        received_at = lit(f"2024-02-0{day}").cast("timestamp_ntz")
        return df.withColumns(
            {"upload_id": lit(day).cast("long"), "received_at": received_at}
        )

    return (
        with_upload_metadata(lines.filter("stock_code = 'S1'"), 2)
        .union(with_upload_metadata(lines, 1))
        .localCheckpoint()
    )


@pytest.fixture
def store(spark, tmp_path, small_tasks, settings):
    """Return a store with one historical line, configured to treat the feed as a large delivery."""
    small_tasks()
    settings("spark.tillscope.broadcastBytes", 1_000_000)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    historical_line = line(customer_id=-1, invoice_date=datetime(2023, 6, 1))
    return DeliveryStore(make_lines_df(spark, historical_line), str(tmp_path))


@pytest.fixture
def small_tasks(settings):
    return lambda rows=5_000: settings("spark.tillscope.groupedRows", rows)


def total_file_bytes(files):
    """Return the total size of the files in bytes, skipping any Spark has already deleted."""
    total = 0
    for file in files:
        with suppress(FileNotFoundError):
            total += file.stat().st_size
    return total


def shuffled(spark, action):
    """Run an action and return its result and the size in bytes of its new shuffle files."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    result = action()
    return result, total_file_bytes(list_shuffle_files() - existing_files)


def full_shuffle_bytes(df):
    """Return the bytes written by one full shuffle of the DataFrame."""
    repartitioned_df = df.repartition(8, *df.columns)
    return shuffled(df.sparkSession, repartitioned_df.toArrow)[1]


def test_recommendation_scoring_avoids_shuffling_candidates(spark, lines, small_tasks):
    rng = random.Random(0)
    rules = [
        (f"S{code}", f"S{companion}", rng.random())
        for code in range(PRODUCTS)
        for companion in rng.sample(range(PRODUCTS), 20)
    ]
    rules_df = create_literal_table(
        spark, rules, "stock_code string, companion string, score double"
    )
    expected = recommend_products(lines, rules_df).collect()
    small_tasks(15_000)
    recommendations, shuffle_bytes = shuffled(
        spark, lambda: recommend_products(lines, rules_df).collect()
    )
    assert sorted(recommendations) == sorted(expected)
    assert shuffle_bytes < full_shuffle_bytes(lines) / 2


def test_product_affinity_is_independent_of_task_size(lines, small_tasks):
    expected = compute_product_affinity(lines, 2).collect()
    small_tasks()
    assert_rows(compute_product_affinity(lines, 2), expected, tolerance=0)


def test_csv_read_uses_less_scratch_space_than_input_size(spark, tmp_path, settings):
    rows = [
        line(invoice_no=f"A{n // 6}", stock_code=f"S{n % 900}") for n in range(20_000)
    ]
    rows += [line(description=f"two\nlines {n}") for n in range(50)]
    source = LineFiles(f"{tmp_path}/csv", CsvLayout())
    source.write(make_lines_df(spark, *rows).coalesce(2))
    scratch_dir = Path(new_scratch_path(spark, "probe").removeprefix("file:")).parents[
        1
    ]
    existing_files = set(scratch_dir.rglob("part-*"))
    csv_bytes = total_file_bytes(tmp_path.rglob("part-*"))
    settings("spark.tillscope.broadcastBytes", 1_000)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    loaded_df, shuffle_bytes = shuffled(spark, lambda: source.read(spark, "copy"))
    scratch_bytes = total_file_bytes(set(scratch_dir.rglob("part-*")) - existing_files)
    assert_rows(loaded_df, rows, tolerance=0)
    assert scratch_bytes < csv_bytes / 2 and shuffle_bytes < csv_bytes / 20


def test_duplicate_counts_are_exact_in_small_tasks(spark, small_tasks):
    # Spark's hash skips nulls, so these two distinct lines produce a hash collision.
    colliding_rows = [
        line(stock_code=None, description="x"),
        line(stock_code="x", description=None),
    ]
    price_rows = [
        line(unit_price=price)
        for price in (0.0, -0.0, float("nan"), float("nan"), None)
    ]
    unique_rows = [line(quantity=n) for n in range(2, 30)]
    lines_df = make_lines_df(
        spark,
        *colliding_rows,
        *price_rows,
        *unique_rows,
        *[line()] * 40,
        *[(None,) * 8] * 2,
    )
    expected = lines_df.groupBy(*lines_df.columns).count().collect()
    small_tasks(10)
    assert_rows(count_line_occurrences(lines_df), expected, tolerance=0)


def test_quality_checks_do_not_shuffle_unique_lines(spark, lines, small_tasks):
    expected = summarise_checks(lines).collect()
    small_tasks()
    check_results, shuffle_bytes = shuffled(
        spark, lambda: summarise_checks(lines).collect()
    )
    assert check_results == expected and check_results[0].duplicate_rows == 180
    assert shuffle_bytes < full_shuffle_bytes(lines) / 4


def test_cleaning_shuffles_only_duplicate_lines(
    spark, history, lines, tmp_path, small_tasks
):
    small_tasks()
    result, shuffle_bytes = shuffled(
        spark, lambda: jobs.clean(spark, history, LineFiles(str(tmp_path)))
    )
    assert_rows(result.working, set(lines.collect()), tolerance=0)
    assert shuffle_bytes < full_shuffle_bytes(lines) / 4


def test_stages_can_be_saved_as_gzipped_csv(spark, history, lines, tmp_path):
    stage = LineFiles(str(tmp_path), CsvLayout(compression="gzip"))
    jobs.save_stages(spark, history, deduplicated=stage)
    headers = {
        gzip.decompress(file.read_bytes()).split()[0]
        for file in tmp_path.glob("part-*")
    }
    assert headers == {",".join(lines.columns).encode()}
    assert_rows(stage.read(spark, "stage"), set(lines.collect()), tolerance=0)


def test_customer_features_shuffle_sales_once_for_all_cutoffs(
    spark, lines, small_tasks
):
    # Make each line its own invoice, assigned to one of about 100 customers.
    sales_df = with_line_revenue(lines).withColumns(
        {"invoice_no": lines.description, "customer_id": lines.stock_code.substr(-2, 2)}
    )
    cutoffs = [datetime(2024, month, 2) for month in range(1, 7)]
    expected = build_customer_features(sales_df, cutoffs).collect()
    small_tasks(20_000)
    features_df, shuffle_bytes = shuffled(
        spark, lambda: build_customer_features(sales_df, cutoffs).localCheckpoint()
    )
    assert_rows(features_df, expected)
    assert shuffle_bytes < 1.5 * full_shuffle_bytes(sales_df)


def test_top_products_avoid_full_shuffle(spark, history, lines, small_tasks):
    data_dir = str(Path(history.path).parent)
    small_tasks()
    top_products_df, shuffle_bytes = shuffled(
        spark, lambda: segment_top_products(spark, data_dir).localCheckpoint()
    )
    small_tasks(1_000_000)
    assert_rows(
        top_products_df, segment_top_products(spark, data_dir).collect(), tolerance=0
    )
    assert shuffle_bytes < full_shuffle_bytes(lines) / 2


def test_ledger_seed_limits_partition_size(spark, lines, tmp_path, small_tasks):
    small_tasks()
    ledger = Ledger(spark, str(tmp_path))
    ledger.seed(lines)
    rows_per_file = ledger.read().groupBy(input_file_name()).count().collect()
    assert sum(count for _, count in rows_per_file) == lines.count()
    assert max(count for _, count in rows_per_file) < 7_500


def test_cleaning_limits_partition_size_for_fully_duplicated_input(
    spark, lines, tmp_path, small_tasks, settings
):
    duplicated_source = LineFiles(f"{tmp_path}/raw")
    duplicated_source.write(lines.union(lines))
    small_tasks()
    settings("spark.sql.shuffle.partitions", 1)
    working_df = jobs.clean(
        spark, duplicated_source, LineFiles(f"{tmp_path}/working")
    ).working
    rows_per_file = working_df.groupBy(input_file_name()).count().collect()
    assert sorted(working_df.collect()) == sorted(set(lines.collect()))
    assert max(count for _, count in rows_per_file) < 5_000


def test_as_of_segments_shuffle_invoices_once(spark, invoices, small_tasks, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    as_of = datetime(2024, 10, 1)
    expected, two_stage_bytes = shuffled(
        spark, lambda: get_segments_as_of(invoices, as_of).collect()
    )
    small_tasks()
    segments, shuffle_bytes = shuffled(
        spark, lambda: get_segments_as_of(invoices, as_of).collect()
    )
    assert sorted(segments) == sorted(expected)
    assert shuffle_bytes < 0.9 * two_stage_bytes


def test_anti_join_does_not_shuffle_rows_known_to_be_new(spark, lines, settings):
    # These two lines have the same hash, and the incoming quantity column has a narrower type.
    old_row = line(stock_code=None, description="x")
    new_row = line(stock_code="x", description=None)
    redelivered_rows = [*lines.distinct().take(200), line(country=None)]
    existing_df = make_lines_df(
        spark, old_row, line(quantity=2**40), *redelivered_rows
    ).localCheckpoint()
    incoming_df = lines.union(
        make_lines_df(spark, new_row, *redelivered_rows)
    ).distinct()
    incoming_df = incoming_df.withColumn(
        "quantity", col("quantity").cast("int")
    ).localCheckpoint()
    settings("spark.tillscope.broadcastBytes", 1_000)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    unmatched_rows, shuffle_bytes = shuffled(
        spark, lambda: anti_join(incoming_df, existing_df, lines.columns).collect()
    )
    assert Counter(unmatched_rows) == Counter(incoming_df.collect()) - Counter(
        existing_df.collect()
    )
    assert shuffle_bytes < full_shuffle_bytes(incoming_df) / 3


def test_upsert_customers_shuffles_full_deliveries_once(spark, lines, feed, store):
    customers_df, shuffle_bytes = shuffled(spark, lambda: store.upsert_customers(feed))
    expected = customer_totals(with_line_revenue(lines.distinct())).collect()
    inserted = customers_df.filter("change = 'inserted'").drop("change").collect()
    assert sorted(inserted) == sorted(expected)
    received_at_counts = Counter(
        row.first_received_at for row in store.ledger.lines().collect()
    )
    assert received_at_counts == {None: 1, datetime(2024, 2, 1): 18_000}
    assert shuffle_bytes < 2 * full_shuffle_bytes(feed)


def test_refresh_segments_shuffles_full_deliveries_once(spark, feed, store):
    changes_df, shuffle_bytes = shuffled(spark, lambda: store.refresh_segments(feed))
    expected_df = segment_customers(store.ledger.lines()).filter("customer_id >= 0")
    new_customers_df = changes_df.filter("movement = 'new'").select(
        "customer_id", "new_segment"
    )
    assert sorted(new_customers_df.collect()) == sorted(
        expected_df.select("customer_id", "segment").collect()
    )
    assert shuffle_bytes < 2 * full_shuffle_bytes(feed)


def test_revenue_cube_does_not_reshuffle_customers_per_subtotal(
    spark, invoices, small_tasks
):
    # One skewed customer is too large for a task; some invoices span cells or have a null country.
    sales_df = invoices.withColumns(
        {
            "customer_id": greatest("customer_id", lit(300)),
            "invoice_no": (col("invoice_no").cast("int") % 39_900).cast("string"),
            "country": nullif(left("country", lit(1)), lit("1")),
        }
    )
    segment = (col("customer_id") % 2).cast("string").alias("segment")
    segmented_df = sales_df.select("customer_id", segment).distinct().localCheckpoint()
    dimensions = ["segment", "month", "country"]
    expected_df = (
        sales_df.select(
            "*", segment, date_format("invoice_date", "yyyy-MM").alias("month")
        )
        .cube(*dimensions)
        .agg(
            *[grouping(name) == 1 for name in dimensions],
            count_distinct("customer_id"),
            count_distinct("invoice_no"),
            F.sum("revenue"),
        )
    )
    small_tasks(40_000)
    cube, shuffle_bytes = shuffled(
        spark, lambda: build_revenue_cube(sales_df, segmented_df).collect()
    )
    assert Counter(row[3:6] + row[:3] + row[6:] for row in cube) == Counter(
        expected_df.collect()
    )
    assert shuffle_bytes < 2.5 * full_shuffle_bytes(sales_df)


def test_restate_months_shuffles_full_deliveries_once(spark, feed, store):
    months_df, shuffle_bytes = shuffled(spark, lambda: store.restate_months(feed))
    expected = [("2023-06", 1, 0, "unchanged"), ("2024-01", 3_000, 18_000, "new")]
    assert sorted(months_df.drop("revenue").collect()) == expected
    assert shuffle_bytes < 2 * full_shuffle_bytes(feed)


def test_approx_quartiles_sketch_distinct_lines_without_full_shuffle(
    spark, history, lines, small_tasks
):
    data_dir = str(Path(history.path).parent)
    small_tasks()
    rows, shuffle_bytes = shuffled(
        spark, lambda: approx_line_quartiles(spark, data_dir).collect()
    )
    assert Counter((row.period, row.n) for row in rows) == {
        ("2024-01", 18_000): 3,
        ("all", 18_000): 3,
    }
    assert shuffle_bytes < full_shuffle_bytes(lines) / 2


def test_exploratory_summary_avoids_full_shuffle(spark, history, lines, small_tasks):
    data_dir = str(Path(history.path).parent)
    small_tasks()
    summary, shuffle_bytes = shuffled(
        spark, lambda: exploratory_summary(spark, data_dir).first()
    )
    assert (summary.row_count, summary.unique_invoices) == (18_000, 3_000)
    assert shuffle_bytes < full_shuffle_bytes(lines) / 2


def test_line_revenue_avoids_full_shuffle(spark, history, lines, small_tasks):
    data_dir = str(Path(history.path).parent)
    small_tasks()
    sales, shuffle_bytes = shuffled(
        spark, lambda: line_revenue(spark, data_dir).collect()
    )
    assert Counter(row[:-1] for row in sales) == Counter(set(lines.collect()))
    assert shuffle_bytes < full_shuffle_bytes(lines) / 4


def test_chart_tables_avoid_full_shuffle(spark, history, lines, small_tasks):
    data_dir = str(Path(history.path).parent)
    small_tasks()
    points, shuffle_bytes = shuffled(
        spark, lambda: chart_tables(spark, data_dir).collect()
    )
    panels_per_customer = {row.customer_id: 3 for row in lines.collect()}
    assert Counter(point.customer_id for point in points) == panels_per_customer
    assert shuffle_bytes < full_shuffle_bytes(lines) / 2


def test_insights_report_avoids_full_shuffle(spark, history, lines, small_tasks):
    data_dir = str(Path(history.path).parent)
    small_tasks()
    report_rows, shuffle_bytes = shuffled(
        spark, lambda: insights_report(spark, data_dir).collect()
    )
    assert len(report_rows) == 1
    assert shuffle_bytes < full_shuffle_bytes(lines) / 2


def test_ledger_seed_does_not_shuffle_frequent_strings(
    spark, catalogue_lines, tmp_path, small_tasks
):
    small_tasks()
    ledger = Ledger(spark, str(tmp_path))
    _, shuffle_bytes = shuffled(spark, lambda: ledger.seed(catalogue_lines))
    stored_df = ledger.lines().drop("first_received_at")
    assert Counter(stored_df.collect()) == Counter(catalogue_lines.collect())
    assert shuffle_bytes < 0.7 * full_shuffle_bytes(catalogue_lines)


def test_restate_months_limits_partition_size_for_large_delivery(feed, store, settings):
    settings("spark.sql.shuffle.partitions", 1)
    added_counts_df = store.restate_months(feed).select("month", "added_lines")
    rows_per_file = store.ledger.read().groupBy(input_file_name()).count().collect()
    assert sorted(added_counts_df.collect()) == [("2023-06", 0), ("2024-01", 18_000)]
    assert max(count for _, count in rows_per_file) < 5_000
