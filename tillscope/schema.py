"""Table schemas, column names and segment labels shared by all jobs."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRANSACTION_SCHEMA = StructType(
    [
        StructField("invoice_no", StringType()),
        StructField("stock_code", StringType()),
        StructField("description", StringType()),
        StructField("quantity", LongType()),
        StructField("invoice_date", TimestampNTZType()),
        StructField("unit_price", DoubleType()),
        StructField("customer_id", LongType()),
        StructField("country", StringType()),
    ]
)
TRANSACTION_COLUMNS = tuple(TRANSACTION_SCHEMA.names)

# Columns that must be non-null for a line to be analysed, in validation order.
REQUIRED_COLUMNS = (
    "customer_id",
    "invoice_date",
    "quantity",
    "unit_price",
    "invoice_no",
)

DELIVERY_SCHEMA = StructType(
    [
        StructField("upload_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *TRANSACTION_SCHEMA.fields,
    ]
)

EXPORT_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("received_at", TimestampNTZType()),
        StructField("content", BinaryType()),
    ]
)

# Maps each RFM metric to its score column.
SCORE_COLUMN_BY_METRIC = {
    "recency_days": "recency_score",
    "frequency": "frequency_score",
    "monetary": "monetary_score",
}
METRICS = tuple(SCORE_COLUMN_BY_METRIC)
SCORE_COLUMNS = tuple(SCORE_COLUMN_BY_METRIC.values())

CHAMPIONS = "Champions"
LOYAL = "Loyal Customers"
AVERAGE = "Average Customers"
AT_RISK = "At-Risk Customers"
LOST = "Lost Customers"

# Inclusive (min, max) range of the total RFM score for each segment, ordered best to worst.
SEGMENT_SCORE_RANGES = {
    CHAMPIONS: (13, 15),
    LOYAL: (10, 12),
    AVERAGE: (7, 9),
    AT_RISK: (4, 6),
    LOST: (3, 3),
}
SEGMENTS = tuple(SEGMENT_SCORE_RANGES)
