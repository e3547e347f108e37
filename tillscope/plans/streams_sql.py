"""DuckDB SQL for the expected streaming results, computed in batch over the full feed."""

from tillscope.plans.inputs_sql import (
    CUSTOMER_COLUMNS,
    IS_INCOMPLETE,
    IS_INVALID,
    LINE_COLUMNS,
    IS_PURCHASE,
    REVENUE,
    WITH_MERGED,
    WITH_SEGMENTS,
    days_between,
    segment,
)

STREAM_CLEAN_LINES = (
    f"SELECT DISTINCT {LINE_COLUMNS} FROM line_deliveries WHERE {IS_PURCHASE}"
)

STREAM_CUSTOMER_METRICS = f"""
SELECT customer_id, max(invoice_date) AS last_purchase, count(DISTINCT invoice_no) AS frequency,
    sum({REVENUE})::DOUBLE AS monetary
FROM ({STREAM_CLEAN_LINES}) GROUP BY customer_id"""

STREAM_DAILY_REVENUE = f"""
SELECT invoice_date::DATE AS day, country, count(*) AS line_count,
    count(DISTINCT invoice_no) AS invoices, sum({REVENUE})::DOUBLE AS revenue
FROM ({STREAM_CLEAN_LINES} AND received_at <= invoice_date + INTERVAL 7 DAYS)
WHERE country IS NOT NULL GROUP BY day, country"""

STREAM_QUALITY_MONITOR = f"""
SELECT received_at::DATE AS day, count(*) AS row_count,
    count(*) FILTER ({IS_INCOMPLETE}) AS missing_required, count(*) FILTER ({IS_INVALID}) AS invalid_rows,
    count(*) FILTER (copy_no > 1) AS duplicate_rows,
    missing_required + invalid_rows + duplicate_rows = 0 AS verified
FROM (
    SELECT *, row_number() OVER (PARTITION BY {LINE_COLUMNS} ORDER BY received_at) AS copy_no
    FROM line_deliveries)
GROUP BY day"""


def _build_baseline_score_sql(metric: str) -> str:
    return f"""(
        SELECT least(5, 1 + (5 * (count(*) FILTER (frozen.{metric} < live.{metric})
            + count(*) FILTER (frozen.{metric} <= live.{metric}))) // greatest(2 * count(*), 1))
        FROM segmented frozen)::INTEGER"""


STREAM_LIVE_SEGMENTS = f"""{WITH_MERGED},
buyers AS (
    SELECT customer_id, max(received_at) AS scored_at FROM line_deliveries WHERE {IS_PURCHASE}
    GROUP BY customer_id),
live AS (
    SELECT customer_id, scored_at, max(invoice_date) AS last_purchase,
        {days_between("max(invoice_date)", "scored_at")} AS recency_days,
        count(DISTINCT invoice_no) AS frequency, sum(revenue) AS monetary
    FROM buyers JOIN merged USING (customer_id) GROUP BY customer_id, scored_at),
scored AS (
    SELECT *, 6 - {_build_baseline_score_sql("recency_days")} AS recency_score,
        {_build_baseline_score_sql("frequency")} AS frequency_score,
        {_build_baseline_score_sql("monetary")} AS monetary_score
    FROM live)
SELECT customer_id, scored_at, {CUSTOMER_COLUMNS}, {segment()} AS segment FROM scored"""

STREAM_WINBACK_ALERTS = f"""{WITH_SEGMENTS}
SELECT customer_id, segment, received_at, invoice_date, invoice_no,
    {days_between("last_purchase", "invoice_date")} AS days_away
FROM line_deliveries JOIN segmented USING (customer_id)
WHERE {IS_PURCHASE} AND segment IN ('At-Risk Customers', 'Lost Customers')
    AND invoice_date > (SELECT max(invoice_date) FROM purchases)
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY received_at, invoice_date, invoice_no) = 1"""
