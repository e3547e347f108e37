"""DuckDB reference SQL for the cleaning queries."""

from tillscope.plans.inputs_sql import (
    HAS_BAD_PRICE,
    HAS_BAD_QUANTITY,
    IS_CANCELLED,
    IS_INVALID,
    LINE_COLUMNS,
    WITH_PURCHASES,
)
from tillscope.schema import REQUIRED_COLUMNS, TRANSACTION_COLUMNS

_SOURCES = ("invoice_lines", "line_deliveries")

CLEAN_WORKING_SET = f"{WITH_PURCHASES} SELECT {LINE_COLUMNS} FROM purchases"

SAVE_DEDUPLICATED_LINES = f"SELECT DISTINCT {LINE_COLUMNS} FROM invoice_lines"

MISSING_COUNTS = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, '{name}' AS column_name, count(*) AS total_rows,
        count(*) - count({name}) AS nulls,
        100 * (count(*) - count({name})) / nullif(count(*), 0) AS null_percent,
        {name in REQUIRED_COLUMNS} AS required
    FROM {source}""" for source in _SOURCES for name in TRANSACTION_COLUMNS
)

DUPLICATE_COUNT = " UNION ALL ".join(
    f"""SELECT *, total_rows - distinct_rows AS duplicate_rows FROM (
        SELECT '{source}' AS source, (SELECT count(*) FROM {source}) AS total_rows,
            count(*) AS distinct_rows
        FROM (SELECT DISTINCT {LINE_COLUMNS} FROM {source}))""" for source in _SOURCES
)

INVALID_RULE_COUNTS = " UNION ALL ".join(f"""SELECT '{source}' AS source,
        count(*) FILTER ({IS_CANCELLED}) AS r1_cancellations,
        count(*) FILTER ({HAS_BAD_QUANTITY}) AS r2_bad_quantity,
        count(*) FILTER ({HAS_BAD_PRICE}) AS r3_bad_price,
        count(*) FILTER ({IS_INVALID}) AS invalid_rows,
        count(*) FILTER ({HAS_BAD_QUANTITY} AND NOT {HAS_BAD_PRICE}) AS r2_outside_r3,
        count(*) FILTER ({IS_CANCELLED} AND {HAS_BAD_PRICE}) AS r1_and_r3,
        count(*) FILTER (NOT {IS_INVALID}) AS kept_rows
    FROM (SELECT DISTINCT {LINE_COLUMNS} FROM {source})""" for source in _SOURCES)

REMOVED_LINES = f"""
SELECT {LINE_COLUMNS},
    CASE WHEN {IS_CANCELLED} THEN 'cancellation' WHEN {HAS_BAD_QUANTITY} THEN 'bad_quantity'
        WHEN {HAS_BAD_PRICE} THEN 'bad_price' ELSE 'duplicate' END AS reason,
    CASE WHEN {IS_INVALID} THEN count(*) ELSE count(*) - 1 END AS copies_removed
FROM invoice_lines GROUP BY {LINE_COLUMNS} HAVING copies_removed > 0"""

CLEANING_FUNNEL = f"""{WITH_PURCHASES},
stages(stage_order, stage, row_count) AS (
    SELECT 1, 'raw', count(*) FROM invoice_lines
    UNION ALL SELECT 2, 'missing_handled', count(*) FROM invoice_lines
    UNION ALL SELECT 3, 'deduplicated', count(*) FROM ({SAVE_DEDUPLICATED_LINES})
    UNION ALL SELECT 4, 'working', count(*) FROM purchases)
SELECT *, coalesce(lag(row_count) OVER (ORDER BY stage_order) - row_count, 0) AS rows_removed
FROM stages"""
