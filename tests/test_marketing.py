"""Test returns, campaign lists and revenue breakdowns on small, hand-checkable datasets."""

from collections import Counter
from itertools import combinations

import pytest

from tests.support import assert_rows, line, make_lines_df, make_segmented_df
from tillscope.operators import baskets, campaigns, returns, revenue
from tillscope.operators.sales import with_line_revenue
from tillscope.schema import AT_RISK, LOST, LOYAL


@pytest.mark.parametrize("day", ["2024-03-10", "1969-12-31"])
def test_matches_latest_purchase_at_or_before_cancellation(spark, day):
    invoice_times = {
        "A1": "01:59:59",
        "C1": "01:59:58",
        "C2": "02:30:05",
        "A2": "02:30:10",
        "A3": "02:30:10",
        "C3": "02:30:10",
        "C4": "02:30:19.999999",
        "A0": "02:30:20",
        "C5": "23:59:30",
    }
    rows = [
        line(invoice_no=no, invoice_date=f"{day} {time}")
        for no, time in invoice_times.items()
    ]
    rows += [
        line(invoice_no=no, stock_code=None, invoice_date=day) for no in ("A6", "C6")
    ]
    matched_df = returns.match_cancellations(make_lines_df(spark, *rows))
    expected = {"C1": None, "C2": "A1", "C3": "A3", "C4": "A3", "C5": "A0", "C6": None}
    assert_rows(matched_df.select("invoice_no", "matched_invoice_no"), expected.items())


def test_revenue_cube_counts_distinct_invoices_and_keeps_null_country(spark):
    segmented_df = make_segmented_df(spark, (LOYAL, 0, 1, 1), (LOST, 0, 1, 1))
    lines_df = make_lines_df(
        spark, line(customer_id=0), line(country=None), line(invoice_no="A2")
    )
    cube_df = revenue.build_revenue_cube(
        with_line_revenue(lines_df), segmented_df
    ).filter("all_segments AND all_months")
    assert_rows(
        cube_df.select("all_countries", "country", "customers", "invoices", "revenue"),
        [(True, None, 2, 2, 3.0), (False, "Home", 2, 2, 2.0), (False, None, 1, 1, 1.0)],
    )


def test_concentration_splits_ties_at_cutoff(spark):
    customers_df = make_segmented_df(
        spark, *[(LOYAL, 0, 1, spend) for spend in (10, 10, 10, 70)]
    )
    assert_rows(
        revenue.compute_concentration(customers_df, [1, 50]),
        [(1, 1, 70.0, 70.0, 70.0, 0.45), (50, 2, 80.0, 80.0, 10.0, 0.45)],
    )


def test_reengagement_skips_nulls_and_breaks_ties_lexicographically(spark):
    segmented_df = make_segmented_df(
        spark, (AT_RISK, 9, 1, 5), (AT_RISK, 8, 1, 5), (LOYAL, 1, 1, 99)
    )
    lines_df = make_lines_df(
        spark,
        line(customer_id=0, stock_code=None, country=None),
        line(stock_code="b", country="Bay"),
        line(stock_code="a", country="Cove"),
        line(stock_code=None, country=None, quantity=3, invoice_date="2024-02-01"),
    )
    reengagement_df = campaigns.reengagement_list(lines_df, segmented_df).drop(
        "recency_days", "monetary"
    )
    assert_rows(reengagement_df, [(1, 1, "Bay", "a"), (0, 2, None, None)])


def test_product_affinity_counts_each_pair_once_in_chunked_basket(spark, monkeypatch):
    monkeypatch.setattr(baskets, "_CODES_PER_SIDE", 4)
    codes_by_basket = {
        (1, "A"): range(30),
        (2, "A"): range(0, 30, 3),
        (1, "B"): [3, 6],
        (3, "C"): [3],
    }
    rows = [
        line(
            customer_id=customer,
            invoice_no=invoice,
            stock_code=str(code),
            quantity=quantity,
        )
        for (customer, invoice), codes in codes_by_basket.items()
        for code in codes
        for quantity in (1, 2)
    ]
    pairs_df = baskets.compute_product_affinity(
        make_lines_df(spark, *rows, line(stock_code=None)), min_baskets=1
    )
    pair_counts = Counter(
        pair
        for codes in codes_by_basket.values()
        for pair in combinations(sorted(map(str, codes)), 2)
    )
    expected = [
        (*pair, count / len(codes_by_basket)) for pair, count in pair_counts.items()
    ]
    assert_rows(pairs_df.select("stock_code_a", "stock_code_b", "support"), expected)
