"""DuckDB reference SQL that fully recomputes the expected results of the delivery queries."""

from tillscope.plans.inputs_sql import LINE_COLUMNS, WITH_MERGED, build_segmentation_sql

MERGE_DELIVERIES = f"{WITH_MERGED} SELECT {LINE_COLUMNS}, first_received_at FROM merged"

UPSERT_CUSTOMER_METRICS = f"""{WITH_MERGED}
SELECT customer_id, max(invoice_date) AS last_purchase, count(DISTINCT invoice_no) AS frequency,
    sum(revenue)::DOUBLE AS monetary,
    CASE WHEN customer_id NOT IN (SELECT customer_id FROM purchases) THEN 'inserted'
        WHEN count(first_received_at) > 0 THEN 'updated' ELSE 'unchanged' END AS change
FROM merged GROUP BY customer_id"""

REFRESH_SEGMENTS = f"""{WITH_MERGED},
earlier AS (SELECT * FROM segmented JOIN segments USING (segment)),
later AS (SELECT * FROM ({build_segmentation_sql("merged")}) JOIN segments USING (segment))
SELECT customer_id, earlier.segment AS old_segment, later.segment AS new_segment,
    CASE WHEN earlier.segment IS NULL THEN 'new'
        WHEN later.segment_order < earlier.segment_order THEN 'up' ELSE 'down' END AS movement,
    later.recency_days, later.frequency, later.monetary::DOUBLE AS monetary
FROM later LEFT JOIN earlier USING (customer_id)
WHERE earlier.segment IS DISTINCT FROM later.segment"""

RESTATE_MONTHLY_TRENDS = f"""{WITH_MERGED}
SELECT month, count(DISTINCT invoice_no) AS invoices, sum(revenue)::DOUBLE AS revenue,
    count(first_received_at) AS added_lines,
    CASE WHEN month NOT IN (SELECT month FROM purchases) THEN 'new'
        WHEN added_lines > 0 THEN 'restated' ELSE 'unchanged' END AS status
FROM (SELECT *, strftime(invoice_date, '%Y-%m') AS month FROM merged) GROUP BY month"""
