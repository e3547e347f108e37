"""Jobs that clean raw data into the working set and run data quality checks on it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillscope.errors import InvalidDataError, MissingInputError
from tillscope.operators import cleaning, exports, gates, integrity
from tillscope.operators.stacking import union_with_label
from tillscope.session import run_concurrently
from tillscope.sources.outputs import require_no_raw_overlap, publish_tables
from tillscope.sources.scratch import materialize
from tillscope.sources.tables import require_path
from tillscope.sources.transactions import LineFiles, explaining_read_errors

RAW = "raw data"
WORKING_SET = "working set"


@dataclass(frozen=True)
class CleaningStats:
    """Input and output row counts for a cleaning run."""

    raw_rows: int
    working_rows: int


@dataclass(frozen=True)
class CleaningResult(CleaningStats):
    """Cleaning stats plus the raw and working DataFrames, so callers can avoid reparsing them."""

    raw: DataFrame
    working: DataFrame


def _read_and_validate(spark: SparkSession, raw: LineFiles) -> tuple[DataFrame, int]:
    raw_df = raw.read_as_stored(spark, RAW, strict=True)
    with explaining_read_errors(raw.path):
        return raw_df, cleaning.require_complete(raw_df)


def clean(spark: SparkSession, raw: LineFiles, working: LineFiles) -> CleaningResult:
    """Build the working set. Nothing is written unless all raw lines parse and are complete."""
    require_no_raw_overlap(spark, raw.path, working.path)
    raw_df, raw_count = _read_and_validate(spark, raw)
    working.write(cleaning.purchases(raw_df, order=["invoice_date"]))
    working_df = working.read(spark, WORKING_SET)
    return CleaningResult(raw_count, working_df.count(), raw_df, working_df)


def save_stages(
    spark: SparkSession,
    raw: LineFiles,
    checked: LineFiles | None = None,
    deduplicated: LineFiles | None = None,
) -> None:
    """Write the null-checked and deduplicated stages for debugging, each only if given a target."""
    require_no_raw_overlap(
        spark, raw.path, *[stage.path for stage in (checked, deduplicated) if stage]
    )
    raw_df, _ = _read_and_validate(spark, raw)
    write_tasks = []
    if checked:
        write_tasks.append(lambda: checked.write(raw_df))
    if deduplicated:
        write_tasks.append(
            lambda: deduplicated.write(cleaning.deduplicate_lines(raw_df))
        )
    run_concurrently(spark, *write_tasks)


def compute_fingerprint(raw_df: DataFrame) -> str:
    """Compute a fingerprint of the raw lines to pass to `validate` later."""
    return integrity.fingerprint(raw_df).first().fingerprint


def compute_raw_fingerprint(spark: SparkSession, raw: LineFiles) -> str:
    """Read the raw data and compute its current fingerprint."""
    with explaining_read_errors(raw.path):
        return compute_fingerprint(raw.read_as_stored(spark, RAW))


def validate(
    spark: SparkSession,
    raw: LineFiles,
    working: LineFiles,
    expected_rows: int,
    expected_fingerprint: str,
) -> DataFrame:
    """Run the final data quality checks on the working set and, for comparison, the raw data.

    Only a missing working set raises an error. An unreadable dataset fails all of its checks,
    and unreadable raw data is treated as not intact.
    """
    require_path(spark, working.path, WORKING_SET)
    try:
        with explaining_read_errors(raw.path):
            raw_df = raw.read_as_stored(spark, RAW)
            raw_intact = compute_fingerprint(raw_df) == expected_fingerprint
            raw_results = gates.run_final_checks(raw_df, raw_intact)
    except (InvalidDataError, MissingInputError):
        raw_intact, raw_results = False, gates.build_unreadable_result(
            spark, raw_intact=False
        )
    try:
        with explaining_read_errors(working.path):
            working_df = working.read_as_stored(spark, WORKING_SET)
            working_results = materialize(
                gates.run_final_checks(working_df, raw_intact, expected_rows)
            )
    except InvalidDataError:
        working_results = gates.build_unreadable_result(spark, raw_intact)
    return union_with_label("dataset", {"working": working_results, "raw": raw_results})


def load_exports(files: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Parse each CSV export once, writing loaded rows to `lines` and rejects to `refused_files`."""
    validated = materialize(
        exports.validate_files(files.select("file_id", "file_name", "content"))
    )
    return publish_tables(
        files.sparkSession,
        folder,
        lines=lambda: exports.extract_loaded_lines(validated),
        refused_files=lambda: exports.refused_files(validated),
    )
