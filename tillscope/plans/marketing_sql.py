"""DuckDB SQL for the revenue and campaign queries."""

from tillscope.plans.inputs_sql import (
    HAS_BAD_PRICE,
    IS_CANCELLED,
    LINE_COLUMNS,
    REVENUE,
    WITH_PURCHASES,
    WITH_SEGMENTS,
    days_between,
    score,
    segment,
)

REVENUE_CONCENTRATION = f"""{WITH_SEGMENTS},
ranked AS (
    SELECT monetary, row_number() OVER (ORDER BY monetary) AS i, count(*) OVER () AS n
    FROM segmented),
marked AS (
    SELECT *, n - i < ceil(n * top_percent / 100) AS taken
    FROM (SELECT *, unnest([1, 5, 10, 20, 50]) AS top_percent FROM ranked)
    RIGHT JOIN (SELECT unnest([1, 5, 10, 20, 50]) AS top_percent) USING (top_percent))
SELECT top_percent, count(*) FILTER (taken) AS customers,
    (sum(monetary) FILTER (taken))::DOUBLE AS revenue,
    100 * revenue / nullif(sum(monetary), 0) AS revenue_share_percent,
    (min(monetary) FILTER (taken))::DOUBLE AS min_monetary,
    sum((2 * i - n - 1) * monetary)::DOUBLE / nullif(count(*) * sum(monetary), 0) AS gini
FROM marked GROUP BY top_percent"""

SEGMENT_REVENUE_CUBE = f"""{WITH_SEGMENTS}
SELECT grouping(segment) = 1 AS all_segments, grouping(month) = 1 AS all_months,
    grouping(country) = 1 AS all_countries, segment, month, country,
    count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS invoices,
    sum(revenue)::DOUBLE AS revenue
FROM purchases JOIN segmented USING (customer_id)
GROUP BY CUBE (segment, month, country) HAVING count(*) > 0"""

SEGMENT_TOP_PRODUCTS = f"""{WITH_SEGMENTS},
sized AS (SELECT *, count(*) OVER (PARTITION BY segment) AS segment_size FROM segmented)
SELECT segment,
    (row_number() OVER (PARTITION BY segment ORDER BY sum(revenue) DESC, stock_code))::INTEGER
        AS position,
    stock_code, sum(revenue)::DOUBLE AS revenue, count(DISTINCT customer_id) AS buyers,
    buyers / segment_size AS buyer_share
FROM purchases JOIN sized USING (customer_id) WHERE stock_code IS NOT NULL
GROUP BY segment, segment_size, stock_code QUALIFY position <= 10"""

REENGAGEMENT_LIST = f"""{WITH_SEGMENTS},
countries AS (
    SELECT customer_id, first(country ORDER BY invoice_date DESC, country) AS country
    FROM purchases WHERE country IS NOT NULL GROUP BY customer_id),
favourites AS (
    SELECT customer_id, first(stock_code ORDER BY spend DESC, stock_code) AS top_stock_code
    FROM (SELECT customer_id, stock_code, sum(revenue) AS spend FROM purchases GROUP BY ALL)
    WHERE stock_code IS NOT NULL GROUP BY customer_id)
SELECT customer_id,
    row_number() OVER (ORDER BY segmented.monetary DESC, recency_days, customer_id) AS priority,
    recency_days, monetary::DOUBLE AS monetary, country, top_stock_code
FROM segmented LEFT JOIN countries USING (customer_id) LEFT JOIN favourites USING (customer_id)
WHERE segment = 'At-Risk Customers'"""

NET_OF_RETURNS_SEGMENTS = f"""{WITH_SEGMENTS},
refunds AS (
    SELECT customer_id, -sum({REVENUE}) AS refunded FROM (SELECT DISTINCT {LINE_COLUMNS} FROM invoice_lines)
    WHERE {IS_CANCELLED} AND quantity < 0 AND NOT {HAS_BAD_PRICE} GROUP BY customer_id),
netted AS (
    SELECT *, monetary - coalesce(refunded, 0) AS net
    FROM segmented LEFT JOIN refunds USING (customer_id))
SELECT customer_id, monetary::DOUBLE AS monetary, coalesce(refunded, 0)::DOUBLE AS returned_value,
    net::DOUBLE AS net_monetary, net_monetary_score, segment,
    {segment("net_monetary_score")} AS net_segment
FROM (SELECT *, {score("net")} AS net_monetary_score FROM netted)"""

CANCELLATION_MATCHING = f"""{WITH_PURCHASES},
cancellations AS (SELECT DISTINCT {LINE_COLUMNS} FROM invoice_lines WHERE {IS_CANCELLED}),
moments AS (
    SELECT customer_id, stock_code, invoice_date AS matched_date,
        max(invoice_no) AS matched_invoice_no
    FROM purchases GROUP BY ALL)
SELECT cancellations.*, matched_invoice_no, matched_date,
    {days_between("matched_date", "invoice_date")} AS days_since_purchase
FROM cancellations ASOF LEFT JOIN moments
    ON cancellations.customer_id = moments.customer_id
    AND cancellations.stock_code = moments.stock_code AND invoice_date >= matched_date"""

PRODUCT_AFFINITY = f"""{WITH_PURCHASES},
contents AS (
    SELECT customer_id, invoice_no, stock_code, count(*) OVER (PARTITION BY stock_code) AS holders
    FROM purchases WHERE stock_code IS NOT NULL GROUP BY customer_id, invoice_no, stock_code),
everything AS (SELECT count(DISTINCT (customer_id, invoice_no)) AS total FROM contents)
SELECT a.stock_code AS stock_code_a, b.stock_code AS stock_code_b, count(*) AS baskets,
    a.holders AS baskets_a, b.holders AS baskets_b, baskets / total AS support,
    baskets / baskets_a AS confidence_a_to_b, baskets / baskets_b AS confidence_b_to_a,
    baskets * total / (baskets_a * baskets_b) AS lift
FROM contents a JOIN contents b USING (customer_id, invoice_no), everything
WHERE a.stock_code < b.stock_code
GROUP BY a.stock_code, b.stock_code, a.holders, b.holders, total HAVING baskets >= 5"""
