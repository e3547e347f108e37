from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests import brute_force
from tests.support import (
    assert_rows,
    column_values,
    expected_customers,
    line,
    make_lines_df,
    run_sql,
    make_segmented_df,
)
from tillscope.cli import main
from tillscope.functions.dates import moment_literal
from tillscope.models import clustering, cross_sell, features, forecasts
from tillscope.operators.sales import aggregate_invoice_sales
from tillscope.plans import estimates, inputs
from tillscope.plans.inputs_sql import WITH_PURCHASES, days_between
from tillscope.schema import AVERAGE, LOST, METRICS, SEGMENTS

HOLDOUT_SQL = f"""{WITH_PURCHASES},
dated AS (SELECT *, max(invoice_date) OVER () - INTERVAL 90 DAYS AS cut_off FROM purchases)
SELECT customer_id, {days_between("max(invoice_date) FILTER (known)", "cut_off")} AS recency_days,
    count(DISTINCT invoice_no) FILTER (known) AS frequency, sum(revenue) FILTER (known) AS monetary,
    bool_and(known) AS lapsed, coalesce(sum(revenue) FILTER (NOT known), 0) AS actual_revenue
FROM (SELECT *, invoice_date <= cut_off AS known FROM dated)
GROUP BY customer_id, cut_off HAVING frequency > 0"""


def build_features_and_labels(customers):
    log_rfm = np.log1p([[row[metric] for metric in METRICS] for row in customers])
    labels = np.array([SEGMENTS.index(row["segment"]) for row in customers])
    return (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0), labels


def squared_distances(points, centroids):
    return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)


def test_kmeans_refinement_matches_lloyds_algorithm(spark, data_dir):
    customers = expected_customers(data_dir)
    points, labels = build_features_and_labels(customers)
    centroids = np.full((5, 3), np.inf)
    for _ in range(20):
        for label in set(labels):
            centroids[label] = points[labels == label].mean(axis=0)
        labels = squared_distances(points, centroids).argmin(axis=1)
    distances = np.sqrt(squared_distances(points, centroids).min(axis=1))
    expected = zip(
        column_values(customers, "customer_id"),
        column_values(customers, "segment"),
        (labels + 1).tolist(),
        distances.tolist(),
    )
    assert_rows(estimates.refine_segments_kmeans(spark, data_dir), expected)


def test_cluster_sweep_returns_converged_clusters(spark, data_dir):
    points, segments = build_features_and_labels(expected_customers(data_dir))
    rows = sorted(estimates.customer_cluster_sweep(spark, data_dir).collect())
    for k in range(2, 9):
        clusters = [row for row in rows if row.k == k]
        assert column_values(clusters, "cluster") == list(range(1, k + 1))
        assert np.diff(column_values(clusters, "centre_monetary")).max() <= 0
        costs = squared_distances(points, [row[2:5] for row in clusters])
        for index, row in enumerate(clusters):
            in_cluster = costs.argmin(axis=1) == index
            assert row.customers == in_cluster.sum() > 0
            assert row.cost == pytest.approx(costs[in_cluster, index].sum())
            assert np.linalg.norm(points[in_cluster].mean(axis=0) - row[2:5]) < 0.1
    groups = [points[segments == segment] for segment in set(segments)]
    rule_based_cost = sum(len(group) * group.var(axis=0).sum() for group in groups)
    assert sum(column_values(rows, "cost", k=5)) <= rule_based_cost


def test_cluster_sweep_caps_k_at_distinct_point_count(spark):
    rows = [(AVERAGE, 5, 1, 10)] * 20 + [(AVERAGE, 5, 1, 10.01), (LOST, 900, 1, 10)]
    clusters = clustering.sweep_cluster_counts(
        make_segmented_df(spark, *rows)
    ).collect()
    assert sorted((row.k, row.customers) for row in clusters) == [
        *[(2, 1), (2, 21)],
        *[(3, 1), (3, 1), (3, 20)],
    ]
    assert clustering.sweep_cluster_counts(
        make_segmented_df(spark, *rows[:20])
    ).isEmpty()


def assert_holdout_stats(result, data_dir):
    columns = result.columns[:-1]
    expected = run_sql(data_dir, HOLDOUT_SQL).select(columns)
    assert_rows(result.select(columns), zip(*expected.to_pydict().values()))


@pytest.mark.parametrize(
    "model", [estimates.lapse_risk_model, estimates.future_spend_model]
)
def test_every_customer_gets_finite_non_negative_forecast(spark, awkward_dir, model):
    result = model(spark, awkward_dir)
    assert_holdout_stats(result, awkward_dir)
    assert all(0 <= row[-1] < np.inf for row in result.collect())


def test_lapse_risk_outperforms_naive_baselines(spark, medium_dir):
    result = estimates.lapse_risk_model(spark, medium_dir)
    assert_holdout_stats(result, medium_dir)
    rows = result.collect()
    risk = np.array(column_values(rows, "risk"))
    lapsed = np.array(column_values(rows, "lapsed"))
    recency_auc = brute_force.roc_auc(column_values(rows, "recency_days"), lapsed)
    assert brute_force.roc_auc(risk, lapsed) > recency_auc
    assert risk.max() <= 1 and np.mean((risk - lapsed) ** 2) < lapsed.var()


def test_spend_forecast_ranks_better_than_past_spend(spark, medium_dir):
    rows = estimates.future_spend_model(spark, medium_dir).collect()
    actual = column_values(rows, "actual_revenue")
    baseline_corr = brute_force.spearman(column_values(rows, "monetary"), actual)
    assert (
        brute_force.spearman(column_values(rows, "predicted_revenue"), actual)
        > baseline_corr
    )


def test_holdout_forecast_has_no_leakage_and_matches_saved_model(
    spark, small_dir, tmp_path
):
    lines = inputs.purchases(spark, small_dir)
    cols = ["customer_id", "risk", "predicted_revenue"]
    latest = lines.agg(F.max("invoice_date")).first()[0]
    cutoff = latest - timedelta(days=90)
    altered_lines = lines.filter(col("invoice_date") <= moment_literal(cutoff)).union(
        make_lines_df(spark, line(invoice_date=latest))
    )
    sales = aggregate_invoice_sales(lines)
    fit = forecasts.fit_future_spend
    model_path = f"{tmp_path}/first"
    expected = forecasts.hold_out(sales, fit, model_path).select(cols).collect()
    actual = forecasts.hold_out(
        aggregate_invoice_sales(altered_lines), fit, f"{tmp_path}/second"
    )
    assert_rows(actual.select(cols), expected)
    assert_rows(forecasts.forecast(sales, model_path, cutoff).select(cols), expected)


@pytest.mark.parametrize("end", ["2024-06-01", "2024-03-31"])
def test_insufficient_history_falls_back_to_base_rate(spark, tmp_path, end):
    sales = aggregate_invoice_sales(
        make_lines_df(spark, line(), line(customer_id=2, invoice_date=end))
    )
    holdout = forecasts.hold_out(
        sales, forecasts.fit_future_spend, str(tmp_path / "model")
    )
    assert_rows(
        holdout.select("customer_id", "lapsed", "predicted_revenue"), [(1, True, 0.0)]
    )
    assert 0 < holdout.first().risk < 1


def test_lower_segments_forecast_more_lapses_and_less_revenue(spark, medium_dir):
    rows = sorted(estimates.segment_outlook(spark, medium_dir).collect())
    assert sum(column_values(rows, "customers")) == len(expected_customers(medium_dir))
    assert np.diff([row.expected_lapses / row.customers for row in rows]).min() > 0
    assert np.diff([row.expected_revenue / row.customers for row in rows]).max() < 0
    for row in rows:
        assert abs(row.lapses_error) < 0.1 and abs(row.revenue_error) < 0.6


def test_forecast_totals_are_close_to_actuals(spark, medium_dir):
    sales = aggregate_invoice_sales(inputs.purchases(spark, medium_dir))
    rows = forecasts.hold_out(sales, forecasts.fit_future_spend).collect()
    for prediction_col, label_col in [
        ("predicted_revenue", "actual_revenue"),
        ("risk", "lapsed"),
    ]:
        actual_total = float(sum(column_values(rows, label_col)))
        assert sum(column_values(rows, prediction_col)) == pytest.approx(
            actual_total, rel=0.1
        )


def test_training_set_includes_oldest_window(spark):
    end = datetime(2024, 1, 1)
    monthly = [line(invoice_date=end - timedelta(days=30 * n)) for n in range(61)]
    training = features.build_training_set(
        aggregate_invoice_sales(make_lines_df(spark, *monthly)), end
    )
    assert_rows(
        training.select("as_of"),
        [(end - n * features.FORECAST_HORIZON,) for n in range(1, 20)],
    )


def test_cli_forecast_succeeds_only_after_training(spark, small_dir, tmp_path):
    input_path = inputs.working_set(spark, small_dir).path
    model_path = f"{tmp_path}/model"
    forecast_args = ["forecast", input_path, f"{tmp_path}/out", "--model", model_path]
    assert [
        main(forecast_args),
        main(["train", input_path, model_path]),
        main(forecast_args),
    ] == [1, 0, 0]
    predictions = spark.read.parquet(f"{tmp_path}/out").filter(
        "predicted_revenue > 0 AND risk < 1"
    )
    assert predictions.count() == len(expected_customers(small_dir))


PURCHASED_ITEMS_SQL = f"""{WITH_PURCHASES}
SELECT DISTINCT invoice_date <= max(invoice_date) OVER () - INTERVAL 90 DAYS AS known,
    customer_id, stock_code
FROM purchases"""


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_offers_exclude_purchased_products_and_report_hit_counts(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    history = defaultdict(set)
    holdout = defaultdict(set)
    for row in run_sql(data_dir, PURCHASED_ITEMS_SQL).to_pylist():
        (history if row["known"] else holdout)[row["customer_id"]].add(
            row["stock_code"]
        )
    buyer_counts = Counter(
        code for codes in history.values() for code in codes - {None}
    )
    best_sellers = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))

    result = estimates.cross_sell_model(spark, data_dir)
    offers = defaultdict(list)
    baseline_hits = 0
    for row in sorted(result.collect()):
        offers[row.customer_id].append(row.stock_code)
        assert row.position == len(offers[row.customer_id]) and row.segment in SEGMENTS
        assert row.bought_later == (row.stock_code in holdout[row.customer_id])
    assert set(offers) <= set(history)
    for customer, codes in history.items():
        candidates = [code for code in best_sellers if code not in codes]
        assert len(set(offers[customer]) & set(candidates)) == len(offers[customer])
        assert len(offers[customer]) == len(candidates[:10])
        baseline_hits += len(holdout[customer].intersection(candidates[:10]))
    hits = sum(
        len(holdout[customer].intersection(codes)) for customer, codes in offers.items()
    )
    comment = result.schema["bought_later"].metadata["comment"]
    assert (
        comment
        == f"{hits} offers were bought, against {baseline_hits} of the best sellers"
    )
    assert hits > baseline_hits or len(history) < 1_000


def test_offers_rank_by_co_occurrence_without_leakage(spark):
    def make_basket(customer, codes, day="2024-01-01"):
        return [
            line(customer_id=customer, stock_code=code, invoice_date=day)
            for code in codes
        ]

    rows = [
        row
        for n in range(6)
        for row in make_basket(n, ["cup", "saucer"] if n < 2 else ["lamp"])
    ]
    rows += make_basket(9, ["cup"]) + make_basket(9, ["saucer"], "2024-06-01")
    rows += [
        row
        for n in range(20, 30)
        for row in make_basket(n, ["cup", "lamp", "rug"], "2024-06-01")
    ]
    offers = cross_sell.evaluate_holdout(make_lines_df(spark, *rows)).offers.filter(
        "customer_id = 9"
    )
    assert_rows(
        offers.drop("customer_id", "segment"), [(1, "saucer", True), (2, "lamp", False)]
    )
