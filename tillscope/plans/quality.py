"""Data quality queries that validate invoice line tables without modifying them."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.jobs import cleaning as jobs
from tillscope.jobs.analysis import run_overview
from tillscope.operators import gates, integrity, rfm, scoring, segments
from tillscope.operators.stacking import union_with_label
from tillscope.plans import inputs
from tillscope.plans.inputs import query
from tillscope.sources.scratch import materialize, new_scratch_path
from tillscope.sources.transactions import LineFiles


@query
def required_field_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each upload based on null checks of its required columns."""
    return gates.check_required_fields(
        inputs.deliveries(spark, data_dir), ["upload_id"]
    )


@query
def gate_filtering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upload for missing customer IDs, duplicates and invalid rows."""
    uploads = inputs.deliveries(spark, data_dir).drop("received_at")
    check_results = gates.check_filtering(uploads, ["upload_id"])
    return check_results.select(
        "upload_id", "row_count", *gates.ROW_VIOLATION_COLUMNS, "verified"
    )


@query
def table_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the filtering, type, outlier and grain checks on the raw and cleaned history."""
    datasets = {
        "raw": inputs.read_raw_lines(spark, data_dir),
        "working": inputs.materialise_purchases(spark, data_dir),
    }
    return union_with_label(
        "dataset",
        {name: gates.summarise_checks(lines) for name, lines in datasets.items()},
    )


@query
def final_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the historical data, then validate the stored working set and the raw table."""
    raw = inputs.get_raw_files(data_dir)
    working = LineFiles(new_scratch_path(spark, "working_set"))
    fingerprint = jobs.compute_raw_fingerprint(spark, raw)
    cleaning_result = jobs.clean(spark, raw, working)
    return jobs.validate(spark, raw, working, cleaning_result.working_rows, fingerprint)


@query
def cross_stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile customer counts and revenue, which must match across all pipeline stages."""
    working = LineFiles(new_scratch_path(spark, "working_set"))
    cleaning_result = jobs.clean(spark, inputs.get_raw_files(data_dir), working)
    lines = cleaning_result.working
    scored = materialize(scoring.score_customers(rfm.customer_metrics(lines)))
    segmented = segments.assign_segments(scored)
    return integrity.reconcile_stages(
        lines, scored, segmented, run_overview(segmented, cleaning_result)
    )
