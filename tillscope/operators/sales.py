"""Sales tables with a customer, invoice, date, country and exact `revenue` per row.

Analyses that do not use product columns accept sales at line or invoice grain. Line grain needs no
shuffle. Invoice grain costs one shuffle, but lets several analyses share a much smaller table
instead of each shuffling the lines to count distinct invoices.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillscope.errors import require_columns
from tillscope.functions.money import line_revenue
from tillscope.schema import REQUIRED_COLUMNS
from tillscope.sources.scratch import materialize


def with_line_revenue(lines_df: DataFrame) -> DataFrame:
    """Add `revenue` to each transaction line."""
    require_columns(lines_df, REQUIRED_COLUMNS, "transactions")
    return lines_df.withColumn("revenue", line_revenue())


def aggregate_invoice_sales(lines_df: DataFrame) -> DataFrame:
    """Aggregate transaction lines to invoice grain and materialise the result.

    An invoice number produces multiple rows if its lines differ in customer, date or country.
    """
    grouped_lines = with_line_revenue(lines_df).groupBy(
        "customer_id", "invoice_no", "invoice_date", "country"
    )
    return materialize(
        grouped_lines.agg(
            F.sum("revenue").alias("revenue"),
            count("*").alias("line_count"),
            F.sum(col("quantity").cast("double")).alias("quantity_sum"),
            F.sum("unit_price").alias("unit_price_sum"),
        )
    )
