"""DuckDB reference SQL for the exploratory analysis queries."""

from itertools import product

from tillscope.plans.inputs_sql import LINE_COLUMNS, WITH_PURCHASES

EXPLORATORY_SUMMARY = f"""{WITH_PURCHASES}
SELECT count(*) AS row_count, count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT invoice_no) AS unique_invoices, count(DISTINCT country) AS unique_countries,
    min(invoice_date) AS observation_start, max(invoice_date) AS observation_end,
    coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
    avg(quantity) AS avg_quantity, avg(unit_price) AS avg_unit_price
FROM purchases"""

LINE_REVENUE = (
    f"{WITH_PURCHASES} SELECT {LINE_COLUMNS}, revenue::DOUBLE AS revenue FROM purchases"
)

REVENUE_BY_COUNTRY = f"""{WITH_PURCHASES}
SELECT country, sum(revenue)::DOUBLE AS revenue,
    row_number() OVER (ORDER BY sum(revenue) DESC, country) AS position
FROM purchases WHERE country IS NOT NULL GROUP BY country"""

NUMERIC_DISTRIBUTION = WITH_PURCHASES + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std,
        min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM purchases)"""
    for name in ("quantity", "unit_price")
)

MONTHLY_TRENDS = f"""{WITH_PURCHASES}
SELECT month, count(DISTINCT invoice_no) AS invoices, sum(revenue)::DOUBLE AS revenue
FROM purchases GROUP BY month"""

TRANSACTION_CORRELATIONS = WITH_PURCHASES + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS r
    FROM purchases"""
    for a, b in product(("quantity", "unit_price", "revenue"), repeat=2)
)

COHORT_RETENTION = f"""{WITH_PURCHASES},
cohorts AS (
    SELECT customer_id, min(invoice_date) AS joined, min(month) AS cohort_month,
        count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM purchases GROUP BY customer_id)
SELECT cohort_month, date_diff('month', joined, invoice_date)::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    sum(revenue)::DOUBLE AS revenue
FROM purchases JOIN cohorts USING (customer_id) GROUP BY cohort_month, months_since, cohort_size"""
