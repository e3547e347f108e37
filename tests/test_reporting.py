"""Check that report findings are supported by the data."""

from tests.support import column_values, run_sql
from tillscope.operators.scoring import score_customers
from tillscope.operators.segments import rank_by_segment
from tillscope.plans import segments, segments_sql

EXPECTED_FINDINGS = [
    "A minority of customers brings most of the revenue",
    "More than half of the revenue depends on Champions",
    "also tend to spend more",
    "The segments differ in frequency and monetary",
    "Normality is rejected",
    "Protect Champions",
    "Re-engage At-Risk Customers",
    "Spend little on Lost Customers",
]


def test_report_has_seven_findings_with_measured_totals(spark, small_dir):
    (summary,) = run_sql(small_dir, segments_sql.INSIGHTS_REPORT).to_pylist()
    findings = segments.final_findings(spark, small_dir).collect()
    assert column_values(findings, "finding_no") == list(range(1, 8))
    assert all(row.measured and row.interpretation for row in findings)
    (revenue_text,) = column_values(findings, "measured", section="revenue")
    assert f"£{summary['total_revenue']:,.2f}" in revenue_text
    assert f"{summary['highest_revenue_share_percent']:.2f}%" in revenue_text
