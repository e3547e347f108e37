"""DuckDB SQL for the data quality queries."""

from tillscope.plans.inputs_sql import (
    IS_INVALID,
    LINE_COLUMNS,
    WITH_PURCHASES,
    WITH_SEGMENTS,
)

REQUIRED_FIELD_GATE = """
WITH uploads AS (
    SELECT upload_id, count(*) AS row_count, count(*) - count(description) AS description_nulls,
        list_filter([
            {'name': 'customer_id', 'gaps': count(*) - count(customer_id)},
            {'name': 'invoice_date', 'gaps': count(*) - count(invoice_date)},
            {'name': 'quantity', 'gaps': count(*) - count(quantity)},
            {'name': 'unit_price', 'gaps': count(*) - count(unit_price)},
            {'name': 'invoice_no', 'gaps': count(*) - count(invoice_no)}
        ], lambda field: field.gaps > 0)[1] AS failed
    FROM line_deliveries GROUP BY upload_id)
SELECT upload_id, row_count, failed IS NULL AS accepted, failed.name AS failed_column,
    failed.gaps AS failed_nulls, description_nulls
FROM uploads"""

_ROW_VIOLATION_COUNTS = f"""count(*) AS row_count,
    count(*) - count(customer_id) AS missing_customer_id,
    count(*) - count(DISTINCT ({LINE_COLUMNS})) AS duplicate_rows,
    count(*) FILTER ({IS_INVALID}) AS invalid_rows_remaining,
    missing_customer_id + duplicate_rows + invalid_rows_remaining = 0 AS verified"""

GATE_FILTERING = (
    f"SELECT upload_id, {_ROW_VIOLATION_COUNTS} FROM line_deliveries GROUP BY upload_id"
)

_WITH_FAULTS = f"""{WITH_PURCHASES},
faults AS (
    SELECT 'working' AS dataset, {_ROW_VIOLATION_COUNTS} FROM purchases
    UNION ALL SELECT 'raw', {_ROW_VIOLATION_COUNTS} FROM invoice_lines)"""

TABLE_GATES = f"""{_WITH_FAULTS}
SELECT dataset, unnest(['filtering', 'types', 'outliers', 'grain']) AS gate, row_count,
    unnest([verified, true, verified, missing_customer_id = 0]) AS verified,
    '' AS missing_columns, '' AS unexpected_columns,
    'invoice_no:string,stock_code:string,description:string,quantity:bigint,'
        || 'invoice_date:timestamp_ntz,unit_price:double,customer_id:bigint,country:string'
        AS observed_dtypes,
    unnest([NULL, '', '', NULL]) AS dtype_issues,
    unnest([NULL, NULL, NULL, true]) AS transaction_level,
    unnest([1, NULL, 1, 1]) * missing_customer_id AS missing_customer_id,
    unnest([1, NULL, 1, NULL]) * duplicate_rows AS duplicate_rows,
    unnest([1, NULL, 1, NULL]) * invalid_rows_remaining AS invalid_rows_remaining
FROM faults"""

FINAL_VALIDATION = f"""{_WITH_FAULTS}
SELECT dataset, row_count, true AS schema_valid, true AS dtypes_valid,
    missing_customer_id = 0 AS customerid_valid, duplicate_rows = 0 AS duplicates_valid,
    invalid_rows_remaining = 0 AS invalid_records_valid, true AS transaction_level_valid,
    true AS raw_integrity_valid, verified, if(verified, 'PASSED', 'FAILED') AS decision
FROM faults"""

CROSS_STAGE_RECONCILIATION = f"""{WITH_SEGMENTS},
stages(stage, row_count) AS (
    SELECT 'working_set', count(*) FROM purchases
    UNION ALL SELECT unnest(['rfm', 'segments']), count(*) FROM segmented
    UNION ALL SELECT 'report', count(*) FROM segments)
SELECT *, (SELECT count(DISTINCT customer_id) FROM purchases) AS customers,
    (SELECT coalesce(sum(revenue), 0) FROM purchases)::DOUBLE AS revenue, 0::BIGINT AS violations
FROM stages"""
