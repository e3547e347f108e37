"""DuckDB reference SQL for the customer queries."""

from tillscope.plans.inputs_sql import (
    CUSTOMER_COLUMNS,
    REVENUE,
    WITH_PURCHASES,
    WITH_SEGMENTS,
    build_segmentation_sql,
)
from tillscope.schema import SCORE_COLUMN_BY_METRIC

RFM_ANALYSIS = f"""{WITH_SEGMENTS}
SELECT customer_id, {CUSTOMER_COLUMNS}, max(last_purchase) OVER () AS reference_date
FROM segmented"""

SEGMENT_CUSTOMERS = f"""{WITH_SEGMENTS}
SELECT customer_id, {CUSTOMER_COLUMNS}, segment FROM segmented"""

RFM_AT_REFERENCE_DATE = f"""{WITH_PURCHASES}
SELECT customer_id, {CUSTOMER_COLUMNS}
FROM ({build_segmentation_sql("purchases", reference_date="TIMESTAMP '2024-10-01'")})"""

RFM_UNCLEANED_LINES = f"""
WITH lines AS (SELECT *, {REVENUE} AS revenue FROM line_deliveries)
SELECT customer_id, {CUSTOMER_COLUMNS} FROM ({build_segmentation_sql("lines")})"""

EVENT_RFM = f"""
WITH lines AS (
    SELECT user_id AS customer_id, event_id AS invoice_no, ts AS invoice_date,
        value::DECIMAL(19, 4) AS revenue
    FROM (SELECT DISTINCT * FROM events)
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND ts IS NOT NULL
        AND value > 0 AND isfinite(value))
SELECT customer_id AS user_id, {CUSTOMER_COLUMNS}, segment FROM ({build_segmentation_sql("lines")})"""

ORDER_HISTORY_SEGMENTS = f"""
WITH lines AS (
    SELECT o_custkey AS customer_id, o_orderkey AS invoice_no, o_orderdate AS invoice_date,
        l_quantity::DECIMAL(19, 4) * p_retailprice::DECIMAL(19, 4) AS revenue
    FROM (SELECT DISTINCT * FROM lineitem)
    JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
        AND l_quantity > 0 AND isfinite(l_quantity)
        AND p_retailprice > 0 AND isfinite(p_retailprice))
SELECT customer_id, {CUSTOMER_COLUMNS}, segment FROM ({build_segmentation_sql("lines")})"""

SEGMENTS_WITHIN_COUNTRY = f"""{WITH_PURCHASES}
SELECT country, customer_id, {CUSTOMER_COLUMNS}, segment
FROM ({build_segmentation_sql("purchases", group="country")}) WHERE country IS NOT NULL"""

RFM_REPORT_SUMMARY = f"""{WITH_SEGMENTS}
SELECT count(*) AS customer_count, avg(recency_days) AS avg_recency_days,
    avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary,
    min(recency_days) AS min_recency_days, max(recency_days) AS max_recency_days,
    median(frequency::DOUBLE) AS median_frequency, median(monetary::DOUBLE) AS median_monetary
FROM segmented"""

SCORE_CUT_POINTS = WITH_SEGMENTS + " UNION ALL ".join(
    f"""
    SELECT '{metric}' AS metric, {score_col} AS score,
        min({metric})::DOUBLE AS min_value, max({metric})::DOUBLE AS max_value
    FROM segmented GROUP BY {score_col}"""
    for metric, score_col in SCORE_COLUMN_BY_METRIC.items()
)
