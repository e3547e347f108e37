"""Shared DuckDB SQL expressions and CTEs, written for clarity rather than for scale."""

LINE_COLUMNS = """invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
    country"""
REVENUE = "quantity * CAST(CASE WHEN isfinite(unit_price) THEN unit_price END AS DECIMAL(19, 4))"

IS_CANCELLED = "coalesce(starts_with(invoice_no, 'C'), false)"
HAS_BAD_QUANTITY = f"(coalesce(quantity <= 0, false) AND NOT {IS_CANCELLED})"
HAS_BAD_PRICE = "coalesce(unit_price <= 0 OR NOT isfinite(unit_price), false)"
IS_INVALID = f"({IS_CANCELLED} OR {HAS_BAD_QUANTITY} OR {HAS_BAD_PRICE})"
IS_INCOMPLETE = """(invoice_no IS NULL OR quantity IS NULL OR invoice_date IS NULL
    OR unit_price IS NULL OR customer_id IS NULL)"""
IS_PURCHASE = f"(NOT {IS_INVALID} AND NOT {IS_INCOMPLETE})"

CUSTOMER_COLUMNS = """last_purchase, recency_days, frequency, monetary::DOUBLE AS monetary,
    recency_score, frequency_score, monetary_score"""


def days_between(start: str, end: str) -> str:
    """Return SQL for the number of 24-hour periods from `start` to `end`, rounded down."""
    elapsed_us = f"(epoch_us({end}) - epoch_us({start}))"
    us_per_day = 86_400_000_000
    return (
        f"({elapsed_us} // {us_per_day} - ({elapsed_us} % {us_per_day} < 0)::INTEGER)"
    )


def score(metric: str, group: str = "true") -> str:
    """Return SQL for a metric's ascending mid-rank quintile score within a group."""
    lower_count = f"rank() OVER (PARTITION BY {group} ORDER BY {metric} NULLS LAST) - 1"
    tie_count = f"count(*) OVER (PARTITION BY {group}, {metric})"
    bucket = f"(5 * (2 * ({lower_count}) + {tie_count})) // (2 * count(*) OVER (PARTITION BY {group}))"
    return f"(CASE WHEN {metric} IS NULL THEN 1 ELSE {bucket} + 1 END)::INTEGER"


def segment(monetary_score: str = "monetary_score") -> str:
    """Return SQL that maps the sum of the three RFM scores to a segment."""
    total = f"recency_score + frequency_score + {monetary_score}"
    return f"""CASE WHEN {total} >= 13 THEN 'Champions' WHEN {total} >= 10 THEN 'Loyal Customers'
        WHEN {total} >= 7 THEN 'Average Customers' WHEN {total} >= 4 THEN 'At-Risk Customers'
        ELSE 'Lost Customers' END"""


def build_segmentation_sql(
    relation: str, group: str = "", reference_date: str = ""
) -> str:
    """Return SQL that segments customers from lines with `revenue`, optionally within groups."""
    keys, partition = (
        (f"{group}, customer_id", group) if group else ("customer_id", "true")
    )
    as_of_date = (
        reference_date or f"max(max(invoice_date)) OVER (PARTITION BY {partition})"
    )
    return f"""
    SELECT *, {segment()} AS segment FROM (
        SELECT *, 6 - {score("recency_days", partition)} AS recency_score,
            {score("frequency", partition)} AS frequency_score,
            {score("monetary", partition)} AS monetary_score
        FROM (
            SELECT {keys}, max(invoice_date) AS last_purchase,
                {days_between("max(invoice_date)", as_of_date)} AS recency_days,
                count(DISTINCT invoice_no) AS frequency, coalesce(sum(revenue), 0) AS monetary
            FROM {relation} GROUP BY {keys})
        WHERE customer_id IS NOT NULL)"""


def round_to_cents(numerator: str, denominator: str = "1") -> str:
    """Return SQL that rounds an exact non-negative ratio to two decimals (round half to even)."""
    dividend = f"(({numerator}) * 100000000)::HUGEINT"
    divisor = f"nullif((({denominator}) * 1000000)::HUGEINT, 0)"
    rounds_up = (
        f"2 * ({dividend} % {divisor}) + ({dividend} // {divisor}) % 2 > {divisor}"
    )
    return f"({dividend} // {divisor} + ({rounds_up})::INTEGER) / 100"


WITH_PURCHASES = f"""
WITH purchases AS (
    SELECT *, {REVENUE} AS revenue, strftime(invoice_date, '%Y-%m') AS month
    FROM (SELECT DISTINCT {LINE_COLUMNS} FROM invoice_lines WHERE {IS_PURCHASE}))"""

WITH_SEGMENTS = f"""{WITH_PURCHASES},
segmented AS ({build_segmentation_sql("purchases")}),
segments(segment_order, segment) AS (
    VALUES (1, 'Champions'), (2, 'Loyal Customers'), (3, 'Average Customers'),
        (4, 'At-Risk Customers'), (5, 'Lost Customers'))"""

WITH_MERGED = f"""{WITH_SEGMENTS},
merged AS (
    SELECT {LINE_COLUMNS}, {REVENUE} AS revenue,
        CASE WHEN count(received_at) = count(*) THEN min(received_at) END AS first_received_at
    FROM (SELECT {LINE_COLUMNS}, NULL::TIMESTAMP AS received_at FROM purchases
        UNION ALL SELECT {LINE_COLUMNS}, received_at FROM line_deliveries WHERE {IS_PURCHASE})
    GROUP BY {LINE_COLUMNS})"""
