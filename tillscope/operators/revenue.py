"""Revenue concentration, the revenue cube and cohort retention."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    grouping,
    least,
    lit,
    to_date,
    trunc,
    try_divide,
    when,
    year,
)

from tillscope.functions.dates import year_month
from tillscope.functions.money import line_revenue
from tillscope.functions.rows import explode_records
from tillscope.operators.grouping import aggregate_by_key
from tillscope.operators.joins import lookup_join
from tillscope.operators.ranking import centred_rank, cumulative_counts
from tillscope.operators.stacking import sum_columns, union_all
from tillscope.sources.scratch import materialize, spool

TOP_PERCENTS = (1, 5, 10, 20, 50)

# Maps each cube dimension to the flag column indicating that it is rolled up.
CUBE_FLAGS = {
    "segment": "all_segments",
    "month": "all_months",
    "country": "all_countries",
}


def compute_concentration(
    customers_df: DataFrame, top_percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Compute the exact revenue share of the top N% of customers and the exact Gini coefficient."""
    spend_df = customers_df.unpivot([], ["monetary"], "metric", "value")
    value, n_tied, n_below, n_total = (
        col(name) for name in ("value", "n", "n_below", "n_total")
    )
    n_top = expr("(n_total * top_percent + 99) div 100")
    n_included = greatest(least(n_top - (n_total - n_below - n_tied), n_tied), lit(0))
    total_revenue = F.sum(value * n_tied).cast("double")
    gini_numerator = F.sum(
        value * n_tied * 2 * centred_rank(n_tied, n_below, n_total) / n_total
    )
    # Keeps every percentage in the result when there are no customers.
    placeholder_df = customers_df.sparkSession.sql("SELECT 0 AS value, 0 AS n")
    return (
        union_all(cumulative_counts(spend_df, ["metric"]), placeholder_df)
        .withColumn("top_percent", explode(lit(list(top_percents))))
        .groupBy("top_percent")
        .agg(
            F.sum(n_included).alias("customers"),
            F.sum(value * n_included).alias("revenue"),
            try_divide(100 * F.sum(value * n_included), total_revenue).alias(
                "revenue_share_percent"
            ),
            F.min(when(n_included > 0, value)).alias("min_monetary"),
            try_divide(gini_numerator, total_revenue).alias("gini"),
        )
    )


def with_segment(fact_df: DataFrame, segmented_df: DataFrame) -> DataFrame:
    """Add each customer's `segment` to a stored fact table using a skew-aware join."""
    return lookup_join(
        fact_df, segmented_df.select("customer_id", "segment"), ["customer_id"]
    )


def _cube(df: DataFrame, *measures: Column) -> DataFrame:
    flags = [
        (grouping(dimension) == 1).alias(flag) for dimension, flag in CUBE_FLAGS.items()
    ]
    return df.cube(*CUBE_FLAGS).agg(*flags, *measures)


def _aggregate_invoice_cells(sales: DataFrame) -> DataFrame:
    """Sum revenue per invoice and cube cell, flagging single-cell invoices as `alone`."""
    return (
        sales.groupBy(*CUBE_FLAGS, "invoice_no")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("alone", count("*").over(Window.partitionBy("invoice_no")) == 1)
    )


def _get_distinct_customer_cells(sales: DataFrame) -> DataFrame:
    """Return one row per customer for each cube cell and subtotal in which they made a purchase."""
    grouping_sets = explode_records(
        dict(zip(CUBE_FLAGS.values(), flags, strict=True))
        for flags in product((False, True), repeat=len(CUBE_FLAGS))
    )
    return (
        sales.select("customer_id", *CUBE_FLAGS)
        .distinct()
        .select("*", grouping_sets)
        .withColumns(
            {name: when(~col(flag), col(name)) for name, flag in CUBE_FLAGS.items()}
        )
        .distinct()
    )


def build_revenue_cube(sales: DataFrame, segmented_df: DataFrame) -> DataFrame:
    """Aggregate customers, invoices and revenue by segment, month and country, with all subtotals.

    A cube with two distinct counts would shuffle each sale sixteen times. However, nearly every
    invoice belongs to a single cell, so its count is additive like revenue. Only the few multi-cell
    invoices, and one row per customer and cell, need counting in each of the eight grouping sets.
    Sales are shuffled by customer before being expanded, so only counts are shuffled afterwards.
    """
    enriched_df = with_segment(sales, segmented_df).withColumn(
        "month", year_month(col("invoice_date"))
    )
    enriched_df = spool(
        enriched_df.select(*CUBE_FLAGS, "customer_id", "invoice_no", "revenue")
    )
    invoices_df = materialize(
        aggregate_by_key(enriched_df, ["invoice_no"], _aggregate_invoice_cells)
    )
    cell_totals_df = invoices_df.groupBy(*CUBE_FLAGS).agg(
        count_if("alone").alias("invoices"), F.sum("revenue").alias("revenue")
    )
    customer_cells_df = aggregate_by_key(
        enriched_df,
        ["customer_id"],
        _get_distinct_customer_cells,
        growth=2 ** len(CUBE_FLAGS),
    )
    cube_keys = [*CUBE_FLAGS.values(), *CUBE_FLAGS]
    partial_aggregates = [
        customer_cells_df.groupBy(*cube_keys).agg(
            count("customer_id").alias("customers")
        ),
        _cube(
            invoices_df.filter(~col("alone")),
            count_distinct("invoice_no").alias("invoices"),
        ),
        _cube(cell_totals_df, *sum_columns("invoices", "revenue")),
    ]
    return (
        union_all(*partial_aggregates)
        .groupBy(*cube_keys)
        .agg(*sum_columns("customers", "invoices", "revenue"))
    )


def compute_cohort_retention(lines_df: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month.

    Both windows run over at most one row per calendar month.
    """
    month, cohort = col("month"), col("cohort")
    activity_df = (
        lines_df.groupBy(
            "customer_id", trunc(to_date("invoice_date"), "month").alias("month")
        )
        .agg(F.sum(line_revenue()).alias("revenue"))
        .withColumn("cohort", F.min(month).over(Window.partitionBy("customer_id")))
        .groupBy(cohort, month)
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    # Every customer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy(cohort))
    return activity_df.select(
        year_month(cohort).alias("cohort_month"),
        (12 * (year(month) - year(cohort)) + F.month(month) - F.month(cohort)).alias(
            "months_since"
        ),
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )
