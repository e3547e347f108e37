"""Data integrity checks and reconciliation to detect lost or duplicated rows between stages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    sha2,
    struct,
    translate,
    when,
    xxhash64,
)

from tillscope.functions import rules
from tillscope.functions.money import line_revenue
from tillscope.functions.scores import MAX_SCORE
from tillscope.operators.cleaning import count_rows_where, count_line_occurrences
from tillscope.operators.segments import aggregate_by_segment
from tillscope.operators.stacking import union_with_label
from tillscope.schema import SCORE_COLUMNS, SEGMENT_SCORE_RANGES


def fingerprint(df: DataFrame) -> DataFrame:
    """Return one row with `row_count` and a `fingerprint` independent of row order and file layout.

    Row hashes are summed rather than XORed so that pairs of duplicates do not cancel out. Spark's
    hash skips nulls, so a null indicator for each column is hashed as well.
    """
    df = df.toDF(*[f"column_{index}" for index in range(len(df.columns))])
    hash_inputs = [
        expr for name in df.columns for expr in (df[name].isNull(), df[name])
    ]
    hash_sums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(38,0)"))
        for seed in (1, 2)
    ]
    digest = sha2(concat_ws(":", count("*"), *hash_sums), 256)
    return df.agg(count("*").alias("row_count"), digest.alias("fingerprint"))


def compare_fingerprints(raw: DataFrame, **others: DataFrame) -> DataFrame:
    """Fingerprint `raw` and each named dataset, and flag whether each matches `raw`."""
    datasets = {"raw": raw, **others}
    fingerprints = union_with_label(
        "dataset", {name: fingerprint(df) for name, df in datasets.items()}
    )
    with_baseline = fingerprints.agg(
        collect_list(struct(*fingerprints.columns)).alias("datasets"),
        F.max(when(col("dataset") == "raw", col("fingerprint"))).alias("raw"),
    )
    return with_baseline.select(inline("datasets"), "raw").select(
        *fingerprints.columns, (col("fingerprint") == col("raw")).alias("matches_raw")
    )


def check_file_integrity(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Check each expected or received file's size and SHA-256 digest against the manifest.

    Files are hashed before the join, so only their size and digest are shuffled.
    """
    file_stats = files.select(
        "file_id",
        length("content").alias("bytes"),
        sha2("content", 256).alias("sha256"),
    )
    status = (
        when(isnull("bytes"), "missing")
        .when(isnull("listed"), "unlisted")
        .when(isnull("declared_bytes") | isnull("declared_sha256"), "unpinned")
        .when(col("bytes") != col("declared_bytes"), "size_differs")
        .when(
            col("sha256") != translate("declared_sha256", "ABCDEF", "abcdef"),
            "hash_differs",
        )
        .otherwise("intact")
    )
    return (
        file_stats.join(manifest.withColumn("listed", lit(True)), "file_id", "full")
        .select("file_id", status.alias("status"))
        .withColumn("verified", col("status") == "intact")
    )


def _audit(
    df: DataFrame, rows: Column, customers: Column, revenue: Column, violations: Column
) -> DataFrame:
    return df.agg(
        rows.alias("row_count"),
        customers.alias("customers"),
        coalesce(F.sum(revenue), lit(0)).cast("double").alias("revenue"),
        violations.alias("violations"),
    )


def _audit_lines(working_set: DataFrame) -> DataFrame:
    return _audit(
        count_line_occurrences(working_set),
        rows=count_rows_where(),
        customers=count_distinct("customer_id"),
        revenue=line_revenue() * col("copies"),
        violations=count_rows_where() - count_if(rules.is_purchase()),
    )


def _audit_scores(scored: DataFrame) -> DataFrame:
    is_valid = (
        ~greatest(*[isnull(name) for name in scored.columns])
        & (col("recency_days") >= 0)
        & (least("frequency", *SCORE_COLUMNS) >= 1)
        & (greatest(*SCORE_COLUMNS) <= MAX_SCORE)
    )
    per_customer = scored.groupBy("customer_id").agg(
        count("*").alias("copies"),
        F.sum("monetary").alias("monetary"),
        bool_or(is_valid).alias("has_sound_row"),
    )
    return _audit(
        per_customer,
        rows=count_rows_where(),
        customers=count("customer_id"),
        revenue=col("monetary"),
        violations=count_rows_where() - count_if("has_sound_row"),
    )


def _audit_segments(segmented: DataFrame) -> DataFrame:
    total_score = sum(col(name) for name in SCORE_COLUMNS)
    range_checks = [
        when(col("segment") == name, total_score.between(*score_range))
        for name, score_range in SEGMENT_SCORE_RANGES.items()
    ]
    return _audit(
        segmented,
        rows=count("*"),
        customers=count_distinct("customer_id"),
        revenue=col("monetary"),
        violations=count("*") - count_if(coalesce(*range_checks)),
    )


def _audit_report(overview: DataFrame, segmented: DataFrame) -> DataFrame:
    expected_counts = aggregate_by_segment(segmented).select(
        "segment", col("customers").alias("counted")
    )
    return _audit(
        overview.join(broadcast(expected_counts), "segment", "left"),
        rows=count("*"),
        customers=F.sum("customers"),
        revenue=col("revenue"),
        violations=count_if(~col("customers").eqNullSafe(col("counted"))),
    )


def reconcile_stages(
    working_set: DataFrame, scored: DataFrame, segmented: DataFrame, overview: DataFrame
) -> DataFrame:
    """Compute row, customer, revenue and violation totals from each stage's own output."""
    audits = {
        "working_set": _audit_lines(working_set),
        "rfm": _audit_scores(scored),
        "segments": _audit_segments(segmented),
        "report": _audit_report(overview, segmented),
    }
    return union_with_label("stage", audits)
