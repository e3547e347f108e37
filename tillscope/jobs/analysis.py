"""Analysis jobs, run individually on a stored working set or as a full pipeline from raw data.

Each job writes its tables under the given folder, overwriting previous output, then reads them
back and returns them keyed by name.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tillscope.errors import require_rows
from tillscope.functions.dates import TimestampLike, moment_literal
from tillscope.jobs.cleaning import WORKING_SET, CleaningStats, clean
from tillscope.operators import (
    charts,
    comparisons,
    exploration,
    profiles,
    rfm,
    scoring,
    segments,
)
from tillscope.operators.sales import aggregate_invoice_sales, with_line_revenue
from tillscope.operators.study import SegmentStudy, study_segments
from tillscope.reporting.facts import gather_facts
from tillscope.reporting.findings import findings_table
from tillscope.reporting.markdown import render_report
from tillscope.session import run_concurrently
from tillscope.sources import filesystem
from tillscope.sources.csv_lines import CsvLayout
from tillscope.sources.outputs import require_no_raw_overlap, publish_tables
from tillscope.sources.scratch import materialize
from tillscope.sources.transactions import LineFiles

Tables = dict[str, DataFrame]
REPORT_FILE = "findings.md"


def _read_working_set(spark: SparkSession, working: LineFiles) -> DataFrame:
    lines = working.read(spark, WORKING_SET)
    require_rows(lines, WORKING_SET)
    return lines


def _segment_and_rank(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    segmented = segments.segment_sales(sales)
    return segmented, materialize(segments.rank_by_segment(segmented))


def _publish_exploration(lines: DataFrame, invoices: DataFrame, folder: str) -> Tables:
    return publish_tables(
        lines.sparkSession,
        folder,
        dataset_summary=lambda: exploration.dataset_summary(invoices),
        revenue_by_country=lambda: exploration.revenue_by_country(invoices),
        monthly_trends=lambda: exploration.monthly_trends(invoices),
        numeric_distribution=lambda: exploration.numeric_distribution(lines),
        transaction_correlations=lambda: exploration.transaction_correlations(lines),
    )


def _publish_statistics(study: SegmentStudy, folder: str) -> Tables:
    return publish_tables(
        study.figures.sparkSession,
        folder,
        tests=study.test_summary,
        segment_sizes=lambda: study.figures.select(*profiles.SIZE_COLUMNS),
        segment_profiles=lambda: profiles.segment_profiles(study.figures),
    )


def _publish_charts(segmented: DataFrame, ranks: DataFrame, folder: str) -> Tables:
    return publish_tables(
        segmented.sparkSession,
        folder,
        score_distribution=lambda: charts.score_distribution(segmented),
        segment_sizes=lambda: segments.aggregate_by_segment(segmented),
        segment_monetary_box=lambda: charts.monetary_box(ranks),
        metric_scatter=lambda: charts.metric_scatter(segmented),
    )


def _publish_report(study: SegmentStudy, folder: str) -> Tables:
    spark = study.figures.sparkSession

    def write_report() -> DataFrame:
        facts = gather_facts(study)
        filesystem.write_text(spark, f"{folder}/{REPORT_FILE}", render_report(facts))
        return findings_table(spark, facts)

    return publish_tables(
        spark,
        folder,
        headline=lambda: profiles.headline_facts(study.figures, study.strengths()),
        findings=write_report,
    )


def explore(spark: SparkSession, working: LineFiles, folder: str) -> Tables:
    """Profile the working set: totals, country revenue, distributions, correlations and trends."""
    lines = working.read(spark, WORKING_SET)
    return _publish_exploration(lines, aggregate_invoice_sales(lines), folder)


def score(
    spark: SparkSession,
    working: LineFiles,
    folder: str,
    reference_date: TimestampLike | None = None,
) -> Tables:
    """Build and score each customer's recency, frequency and monetary value."""
    customers = rfm.customer_metrics(_read_working_set(spark, working), reference_date)
    scored = scoring.score_customers(customers)
    columns = [*scored.drop("reference_date").columns, "reference_date"]
    return publish_tables(
        spark, folder, scored_customers=lambda: scored.select(*columns)
    )


def segment(
    spark: SparkSession,
    working: LineFiles,
    folder: str,
    reference_date: TimestampLike | None = None,
) -> Tables:
    """Assign each customer to a segment and compute segment sizes."""
    customers = rfm.customer_metrics(_read_working_set(spark, working), reference_date)
    return segment_scored(
        scoring.score_customers(customers.drop("reference_date")), folder
    )


def segment_scored(scored: DataFrame, folder: str) -> Tables:
    """Segment customers that already have RFM scores and compute segment sizes."""
    segmented = materialize(segments.assign_segments(scored))
    sizes = segments.segment_sizes(segmented)
    return publish_tables(
        scored.sparkSession,
        folder,
        customers=lambda: segmented,
        segment_sizes=lambda: sizes,
    )


def statistics(spark: SparkSession, working: LineFiles, folder: str) -> Tables:
    """Compute metric correlations, run normality tests, and profile and compare the segments."""
    segmented, ranks = _segment_and_rank(
        with_line_revenue(_read_working_set(spark, working))
    )
    comparisons.require_comparable(segmented)
    return _publish_statistics(study_segments(segmented, ranks), folder)


def chart(spark: SparkSession, working: LineFiles, folder: str) -> Tables:
    """Write the data for the four standard charts."""
    return _publish_charts(
        *_segment_and_rank(with_line_revenue(_read_working_set(spark, working))), folder
    )


def report(spark: SparkSession, working: LineFiles, folder: str) -> Tables:
    """Write the findings report, and save its headline metrics and findings as tables."""
    segmented, ranks = _segment_and_rank(
        with_line_revenue(_read_working_set(spark, working))
    )
    return _publish_report(study_segments(segmented, ranks), folder)


def run_overview(segmented: DataFrame, record: CleaningStats) -> DataFrame:
    """Return size and revenue for all five segments, with the run's row counts and reference date."""
    return (
        segments.aggregate_by_segment(segmented, F.sum("monetary").alias("revenue"))
        .withColumn("revenue", coalesce("revenue", lit(0)))
        .withColumn("raw_rows", lit(record.raw_rows).cast("long"))
        .withColumn("working_rows", lit(record.working_rows).cast("long"))
        .withColumn(
            "reference_date", moment_literal(rfm.get_latest_purchase_time(segmented))
        )
    )


def run_pipeline(
    spark: SparkSession,
    raw: LineFiles,
    folder: str,
    working_csv_layout: CsvLayout | None = None,
) -> DataFrame:
    """Clean the raw data, run all analyses and return the run overview.

    The working set is written as Parquet, or as CSV if `working_csv_layout` is set. As with
    `statistics`, the run fails if the segments are too few or too small to compare.
    Customers are segmented and ranked once, and independent analyses run concurrently.
    """
    subdirs = (
        "working_set",
        "exploration",
        "customers",
        "charts",
        "statistics",
        "report",
    )
    require_no_raw_overlap(
        spark, raw.path, *[f"{folder}/{subdir}" for subdir in (*subdirs, "overview")]
    )
    cleaning_result = clean(
        spark, raw, LineFiles(f"{folder}/working_set", working_csv_layout)
    )
    lines = cleaning_result.working
    require_rows(lines, WORKING_SET)
    invoices = aggregate_invoice_sales(lines)

    def publish_statistics_and_report(segmented: DataFrame, ranks: DataFrame) -> None:
        study = study_segments(segmented, ranks)
        run_concurrently(
            spark,
            lambda: _publish_statistics(study, f"{folder}/statistics"),
            lambda: _publish_report(study, f"{folder}/report"),
        )

    def analyse_customers() -> Tables:
        segmented, ranks = _segment_and_rank(invoices)
        comparisons.require_comparable(segmented)
        build_overview = partial(run_overview, segmented, cleaning_result)
        return run_concurrently(
            spark,
            lambda: publish_statistics_and_report(segmented, ranks),
            lambda: _publish_charts(segmented, ranks, f"{folder}/charts"),
            lambda: publish_tables(
                spark, folder, customers=lambda: segmented, overview=build_overview
            ),
        )[-1]

    run_exploration = partial(
        _publish_exploration, lines, invoices, f"{folder}/exploration"
    )
    tables, _ = run_concurrently(spark, analyse_customers, run_exploration)
    return tables["overview"]
