"""Clean raw transaction lines into the working set and report on the removed rows.

Two lines are duplicates only if all eight columns match under null-safe equality. Values are never
modified or imputed, and quantity and price outliers are kept.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    try_divide,
    when,
)

from tillscope.errors import InvalidDataError, require_columns
from tillscope.functions import rules
from tillscope.functions.rows import explode_records
from tillscope.operators.grouping import count_row_occurrences
from tillscope.schema import REQUIRED_COLUMNS, TRANSACTION_COLUMNS


def require_complete(lines: DataFrame) -> int:
    """Validate that the required columns have no nulls and return the row count.

    Raises `InvalidDataError` with the failing columns and their null counts. Every column is
    scanned, so this also surfaces corruption anywhere in a stored table.
    """
    require_columns(lines, TRANSACTION_COLUMNS, "transactions")
    counts = lines.agg(
        count("*").alias("rows"), *null_counts(TRANSACTION_COLUMNS)
    ).first()
    violations = [
        f"{name} ({counts[name]})" for name in REQUIRED_COLUMNS if counts[name]
    ]
    if violations:
        raise InvalidDataError(f"Required columns hold nulls: {', '.join(violations)}")
    return counts.rows


def deduplicate_lines(lines: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Deduplicate stored lines. Shuffled rows are sorted by `order` within each partition."""
    return count_row_occurrences(lines.select(*TRANSACTION_COLUMNS), order).drop(
        "copies"
    )


def drop_invalid(lines: DataFrame) -> DataFrame:
    """Drop lines that violate a validity rule. Missing values alone are not a violation."""
    return lines.filter(~rules.is_invalid())


def purchases(lines: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Return the working set of complete, valid, deduplicated lines.

    Duplicates have the same validity, so filtering first is equivalent and shuffles less data.
    """
    require_columns(lines, TRANSACTION_COLUMNS, "transactions")
    return deduplicate_lines(lines.filter(rules.is_purchase()), order)


def null_counts(columns: Sequence[str]) -> list[Column]:
    """Build a null-count aggregate for each column, aliased to the column's name."""
    return [count_if(isnull(name)).alias(name) for name in columns]


def count_line_occurrences(
    lines: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct lines per group with their occurrence count in `copies`."""
    return count_row_occurrences(lines.select(*group_cols, *TRANSACTION_COLUMNS))


def count_rows_where(condition: Column | bool = True) -> Column:
    """Build an aggregate over `count_line_occurrences` output that counts matching source rows."""
    return coalesce(F.sum(when(lit(condition), col("copies"))), lit(0))


def missing_counts(lines: DataFrame) -> DataFrame:
    """Return one row of null statistics per transaction column, computed in a single scan."""
    counts = lines.agg(
        count("*").alias("total_rows"), *null_counts(TRANSACTION_COLUMNS)
    )
    return counts.unpivot(
        "total_rows", list(TRANSACTION_COLUMNS), "column_name", "nulls"
    ).select(
        "column_name",
        "total_rows",
        "nulls",
        try_divide(100 * col("nulls"), "total_rows").alias("null_percent"),
        col("column_name").isin(*REQUIRED_COLUMNS).alias("required"),
    )


def duplicate_count(lines: DataFrame) -> DataFrame:
    """Return a single row with the total, distinct and duplicate row counts."""
    return count_line_occurrences(lines).agg(
        count_rows_where().alias("total_rows"),
        count("*").alias("distinct_rows"),
        (count_rows_where() - count("*")).alias("duplicate_rows"),
    )


def invalid_rule_counts(lines: DataFrame) -> DataFrame:
    """Return a single row counting distinct lines per violated rule, with totals and overlaps."""
    cancellation, bad_quantity, bad_price = rules.rule_violations().values()
    is_invalid = rules.is_invalid()
    return deduplicate_lines(lines).agg(
        count_if(cancellation).alias("r1_cancellations"),
        count_if(bad_quantity).alias("r2_bad_quantity"),
        count_if(bad_price).alias("r3_bad_price"),
        count_if(is_invalid).alias("invalid_rows"),
        count_if(bad_quantity & ~bad_price).alias("r2_outside_r3"),
        count_if(cancellation & bad_price).alias("r1_and_r3"),
        count_if(~is_invalid).alias("kept_rows"),
    )


def get_removed_lines(lines: DataFrame) -> DataFrame:
    """Return each distinct line that is dropped or deduplicated, with reason and removal count."""
    violated_rule = rules.first_violated_rule()
    return (
        count_line_occurrences(lines)
        .select(
            *TRANSACTION_COLUMNS,
            coalesce(violated_rule, lit("duplicate")).alias("reason"),
            (col("copies") - violated_rule.isNull().cast("int")).alias(
                "copies_removed"
            ),
        )
        .filter(col("copies_removed") > 0)
    )


def build_cleaning_funnel(lines: DataFrame) -> DataFrame:
    """Count rows after each cleaning stage. The null check rejects input and never drops rows."""
    counts = count_line_occurrences(lines).agg(
        count_rows_where().alias("raw"),
        count_rows_where().alias("missing_handled"),
        count("*").alias("deduplicated"),
        count_if(~rules.is_invalid()).alias("working"),
    )
    stages = counts.columns
    return counts.select(
        explode_records(
            {
                "stage_order": index + 1,
                "stage": stage,
                "row_count": col(stage),
                "rows_removed": col(stages[max(index - 1, 0)]) - col(stage),
            }
            for index, stage in enumerate(stages)
        )
    )
