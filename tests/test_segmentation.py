"""Tests for RFM metrics, scores and segments on small datasets with known results."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import concat, lit

from tests import brute_force
from tests.support import (
    assert_rows,
    to_datetime,
    line,
    make_lines_df,
    make_segmented_df,
)
from tillscope.errors import InvalidDataError
from tillscope.functions.money import MONEY, line_revenue, round_ratio_to_cents
from tillscope.operators import rfm, scoring, segments
from tillscope.schema import (
    AT_RISK,
    AVERAGE,
    CHAMPIONS,
    LOST,
    LOYAL,
    SCORE_COLUMNS,
    SEGMENTS,
)
from tillscope.sources.tables import create_literal_table


def test_customer_metrics_count_distinct_invoices_and_sum_revenue(spark):
    lines = make_lines_df(
        spark,
        line(invoice_no="X", quantity=2, unit_price=10.0),
        line(invoice_no="X", quantity=3, unit_price=20.0),
        line(invoice_no="Y", quantity=5, unit_price=30.0, invoice_date="2024-06-15"),
    )
    latest = to_datetime("2024-06-15")
    assert_rows(rfm.customer_metrics(lines), [(1, latest, 0, 2, 230.0, latest)])


def test_revenue_is_exact_across_price_magnitudes_and_precisions(spark):
    rng = random.Random(0)
    prices = [0.0, 0.00005, 0.00015, 2.675, 0.1 + 0.2, 9_999_999_999.9999, 1e10, 5e-324]
    prices += [round(rng.uniform(-1, 1) * 10 ** (n % 11), n % 6) for n in range(3_000)]
    rows = [(quantity, price) for price in prices for quantity in (0, 1, -7, 10**12)]
    lines = create_literal_table(spark, rows, "quantity long, unit_price double")
    result = lines.withColumn("revenue", line_revenue())
    assert result.schema["revenue"].dataType == MONEY
    for quantity, price, revenue in result.collect():
        assert revenue == quantity * Decimal(str(price)).quantize(
            Decimal("1e-4"), ROUND_HALF_UP
        )


@pytest.mark.parametrize(
    ("reference_date", "days"),
    [
        ("2024-03-10 12:50", 0),
        ("2024-03-10 17:59:59.999999", 0),
        (to_datetime("2024-03-10 18:00"), 1),
        ("2024-03-09 17:00", -1),
        ("2024-03-08 18:00", -1),
        (date(2024, 3, 12), 2),
        ("9999-03-09 17:59:59.999999", (date(9999, 3, 8) - date(2024, 3, 9)).days),
    ],
)
def test_recency_counts_elapsed_days_rounded_down(spark, reference_date, days):
    lines = make_lines_df(spark, line(invoice_date="2024-03-09 18:00"))
    assert rfm.customer_metrics(lines, reference_date).first().recency_days == days


def test_errors_report_missing_columns_and_invalid_reference_date(spark):
    lines = make_lines_df(spark, line())
    with pytest.raises(InvalidDataError, match="customer_id, invoice_no, unit_price"):
        rfm.customer_metrics(lines.drop("unit_price", "invoice_no", "customer_id"))
    with pytest.raises(InvalidDataError, match="next week"):
        rfm.customer_metrics(lines, "next week")


def test_equal_revenue_totals_tie_without_floating_point_error(spark):
    lines = make_lines_df(
        spark,
        line(customer_id=1, unit_price=0.1),
        line(customer_id=1, unit_price=0.2),
        line(customer_id=2, unit_price=0.3),
        line(customer_id=3, unit_price=0.1, quantity=3),
        line(customer_id=4, unit_price=0.29995),
    )
    segmented = segments.segment_customers(lines)
    assert_rows(segmented.select(*SCORE_COLUMNS, "segment"), [(3, 3, 3, AVERAGE)] * 4)


def test_supports_string_customer_ids(spark):
    lines = make_lines_df(
        spark, line(), line(customer_id=2, unit_price=90.0, invoice_date="2024-06-15")
    )
    with_string_ids = lines.withColumn("customer_id", concat(lit("c"), "customer_id"))
    scores = segments.segment_customers(with_string_ids).select(
        "customer_id", *SCORE_COLUMNS
    )
    assert_rows(scores, [("c1", 2, 3, 2), ("c2", 4, 3, 4)])


def test_ties_are_scored_by_midrank(spark):
    """Check every way of splitting up to ten ordered customers into groups of tied values."""
    populations = [
        [(pattern % 2**index).bit_count() for index in range(size)]
        for size in range(1, 11)
        for pattern in range(2 ** (size - 1))
    ]
    rows, expected = [], []
    for group, values in enumerate(populations):
        for value, score in zip(values, brute_force.scores(values)):
            rows.append((group, value, value, value))
            expected.append((*rows[-1], 6 - score, score, score))
    schema = "group int, recency_days long, frequency long, monetary long"
    assert_rows(
        scoring.score_by_group(create_literal_table(spark, rows, schema), ["group"]),
        expected,
    )


def test_nulls_and_nans_count_in_population_but_exceed_no_threshold(spark):
    df = create_literal_table(
        spark, zip([1.0, 2.0, None, float("nan"), None]), "monetary double"
    )
    scores = scoring.score_customers(df, ["monetary"]).select("monetary_score")
    assert_rows(scores, zip(brute_force.scores([1, 2, None, None, None])))


@pytest.mark.parametrize(
    "population", [[10], [10, 20, 30, 40, 50], [10] * 6 + [20, 30, 30, 40]]
)
def test_fitted_scale_scores_unseen_values(spark, population):
    values = list(range(5, 60, 5))
    train, test = (
        create_literal_table(spark, zip(v), "frequency long")
        for v in (population, values)
    )
    scored = scoring.apply_scale(test, scoring.fit_scale(train, ["frequency"]))
    assert_rows(scored, zip(values, brute_force.scores(values, population)))


def test_segment_assignment_at_total_score_boundaries(spark):
    expected = {
        (5, 5, 3): CHAMPIONS,
        (5, 4, 3): LOYAL,
        (4, 3, 3): LOYAL,
        (3, 3, 3): AVERAGE,
        (4, 2, 1): AVERAGE,
        (2, 2, 2): AT_RISK,
        (2, 1, 1): AT_RISK,
        (1, 1, 1): LOST,
        (5, 5, None): LOYAL,
        (None, None, None): LOST,
    }
    scored = create_literal_table(
        spark, expected, ", ".join(f"{name} int" for name in SCORE_COLUMNS)
    )
    assert_rows(
        segments.assign_segments(scored),
        [(*key, name) for key, name in expected.items()],
    )
    with pytest.raises(InvalidDataError, match="numeric: recency_score"):
        segments.assign_segments(scored.withColumn("recency_score", lit("5")))


def test_segment_sizes_include_exactly_the_five_known_segments(spark):
    segmented = make_segmented_df(
        spark, *[(name, 1, 1, 1) for name in (LOYAL, LOYAL, "Other", None)]
    )
    assert_rows(
        segments.segment_sizes(segmented), zip(range(1, 6), SEGMENTS, [0, 2, 0, 0, 0])
    )
    with pytest.raises(InvalidDataError, match="empty"):
        segments.segment_sizes(segmented.limit(0))
    with pytest.raises(InvalidDataError, match="Missing columns.*segment$"):
        segments.segment_sizes(segmented.drop("segment"))


def test_ratio_rounds_half_to_even_only_on_exact_ties(spark):
    ratios = [
        round_ratio_to_cents(lit(125 * 10**12 + offset), lit(10**15))
        for offset in (0, 1)
    ]
    assert_rows(spark.range(1).select(*ratios), [(0.12, 0.13)])
