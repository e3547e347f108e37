"""DuckDB SQL for the segment snapshot queries."""

from tillscope.plans.inputs_sql import (
    CUSTOMER_COLUMNS,
    WITH_SEGMENTS,
    build_segmentation_sql,
)

_WITH_SNAPSHOTS = f"""{WITH_SEGMENTS},
known AS (SELECT * FROM purchases JOIN reference_dates ON invoice_date <= reference_date),
snapshots AS ({build_segmentation_sql("known", group="reference_date", reference_date="reference_date")}),
steps AS (
    SELECT lag(reference_date) OVER (ORDER BY reference_date) AS from_date,
        reference_date AS to_date
    FROM reference_dates QUALIFY from_date IS NOT NULL),
migration AS (
    SELECT from_date, to_date, coalesce(earlier.segment, 'New') AS from_segment,
        later.segment AS to_segment, count(*) AS customers,
        sum(later.monetary - coalesce(earlier.monetary, 0))::DOUBLE AS revenue_between
    FROM steps JOIN snapshots later ON later.reference_date = to_date
    LEFT JOIN snapshots earlier
        ON earlier.reference_date = from_date AND earlier.customer_id = later.customer_id
    GROUP BY ALL)"""

SEGMENT_SNAPSHOTS = f"""{_WITH_SNAPSHOTS}
SELECT reference_date, customer_id, {CUSTOMER_COLUMNS}, segment FROM snapshots"""

SEGMENT_MIGRATION = f"{_WITH_SNAPSHOTS} SELECT * FROM migration"

SEGMENT_HISTORY = f"""{_WITH_SNAPSHOTS},
starts AS (
    SELECT customer_id, reference_date AS valid_from, segment FROM snapshots
    QUALIFY segment IS DISTINCT FROM
        lag(segment) OVER (PARTITION BY customer_id ORDER BY reference_date))
SELECT customer_id, valid_from,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
    segment, valid_to IS NULL AS is_current
FROM starts"""

SEGMENT_BACKTEST = f"""{_WITH_SNAPSHOTS}
SELECT reference_date, segment, count(DISTINCT snapshots.customer_id) AS customers,
    count(DISTINCT purchases.customer_id) AS repeat_customers,
    repeat_customers / customers AS repeat_rate, coalesce(sum(revenue), 0)::DOUBLE AS later_revenue
FROM snapshots LEFT JOIN purchases ON snapshots.customer_id = purchases.customer_id
    AND invoice_date > reference_date AND invoice_date <= reference_date + INTERVAL 90 DAYS
WHERE reference_date + INTERVAL 90 DAYS <= (SELECT max(invoice_date) FROM purchases)
GROUP BY reference_date, segment"""

SEGMENT_SHARE_PROJECTION = f"""{_WITH_SNAPSHOTS},
rates AS (
    SELECT segment AS source, coalesce(to_segment, segment) AS target,
        coalesce(sum(customers) / sum(sum(customers)) OVER (PARTITION BY segment), 1) AS rate
    FROM segments LEFT JOIN migration ON from_segment = segment GROUP BY segment, to_segment),
latest AS (
    SELECT segment FROM snapshots
    WHERE reference_date = (SELECT max(reference_date) FROM reference_dates)),
projected AS (
    WITH RECURSIVE chain(step, segment, expected) AS (
        SELECT 0, segment, count(*)::DOUBLE FROM latest GROUP BY segment
        UNION ALL
        SELECT step + 1, target, sum(expected * rate)
        FROM chain JOIN rates ON source = segment WHERE step < 12 GROUP BY step, target)
    SELECT * FROM chain)
SELECT step, segment, coalesce(expected, 0) AS expected_customers,
    expected_customers / nullif((SELECT count(*) FROM latest), 0) AS share
FROM (SELECT unnest(range(13))::INTEGER AS step, segment FROM segments)
LEFT JOIN projected USING (step, segment)"""
