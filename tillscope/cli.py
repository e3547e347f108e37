"""The command line. Every command ends with status 0, or with status 1 and the error."""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillscope.errors import InvalidDataError, MissingInputError
from tillscope.jobs import analysis, cleaning, snapshots
from tillscope.jobs.deliveries import DeliveryStore
from tillscope.models import forecasts
from tillscope.models.features import get_latest_sale_time
from tillscope.operators.review_calendar import build_review_calendar
from tillscope.operators.sales import aggregate_invoice_sales, with_line_revenue
from tillscope.operators.segments import segment_customers
from tillscope.plans.catalog import QUERIES
from tillscope.schema import DELIVERY_SCHEMA, TRANSACTION_COLUMNS
from tillscope.session import build_session
from tillscope.sources.csv_lines import CsvLayout
from tillscope.sources.export_folder import read_export_folder
from tillscope.sources.outputs import require_no_raw_overlap, overwrite_table
from tillscope.sources.tables import create_literal_table
from tillscope.sources.transactions import LineFiles
from tillscope.streaming.customers import LiveSegments, WinbackAlerts
from tillscope.streaming.lines import (
    CleanLines,
    CsvIntake,
    CustomerMetrics,
    DailyRevenue,
)
from tillscope.streaming.quality import QualityMonitor

ANALYSES = (analysis.explore, analysis.statistics, analysis.chart, analysis.report)
DATED_ANALYSES = (analysis.score, analysis.segment)
UPDATES = {
    "lines": DeliveryStore.merge_lines,
    "customers": DeliveryStore.upsert_customers,
    "months": DeliveryStore.restate_months,
    "segments": DeliveryStore.refresh_segments,
}
MODELS = {
    "lapse_risk": forecasts.fit_lapse_risk,
    "future_spend": forecasts.fit_future_spend,
}
STREAMS = {
    "clean_lines": CleanLines,
    "csv_intake": CsvIntake,
    "customer_metrics": CustomerMetrics,
    "daily_revenue": DailyRevenue,
    "quality_monitor": QualityMonitor,
}
STREAMS_FROM_HISTORY = {
    "live_segments": LiveSegments,
    "winback_alerts": lambda history, folder: WinbackAlerts(
        segment_customers(history), folder
    ),
}


def _raw_files(arguments: argparse.Namespace) -> LineFiles:
    if arguments.raw_format == "parquet":
        return LineFiles(arguments.raw)
    layout = CsvLayout(
        header=tuple(arguments.header),
        timestamp_format=arguments.timestamp_format,
        encoding=arguments.encoding,
    )
    return LineFiles(arguments.raw, layout)


def _working_layout(arguments: argparse.Namespace) -> CsvLayout | None:
    return CsvLayout() if arguments.working_format == "csv" else None


def _working_files(arguments: argparse.Namespace) -> LineFiles:
    return LineFiles(arguments.working, _working_layout(arguments))


def _read_history(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if not arguments.working:
        raise MissingInputError(
            "This job starts from a working set: name it with --working"
        )
    return _working_files(arguments).read(spark, cleaning.WORKING_SET)


def _show(table: DataFrame) -> None:
    table.show(truncate=False)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run everything, from the raw data to the findings report."""
    overview = analysis.run_pipeline(
        spark, _raw_files(arguments), arguments.output, _working_layout(arguments)
    )
    _show(overview.orderBy("segment_order"))


def _clean(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Store the working set, and print what `validate` will ask for."""
    record = cleaning.clean(spark, _raw_files(arguments), _working_files(arguments))
    print(
        f"Kept {record.working_rows:,} of {record.raw_rows:,} rows. To validate them later:"
    )
    print(
        f"--rows {record.working_rows} --fingerprint {cleaning.compute_fingerprint(record.raw)}"
    )


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load the sound CSV exports of a folder as typed lines, and show why others are refused."""
    require_no_raw_overlap(spark, arguments.exports, arguments.output)
    files = read_export_folder(spark, arguments.exports)
    _show(cleaning.load_exports(files, arguments.output)["refused_files"])


def _validate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the final gate, and fail unless the working set passes."""
    verdicts = cleaning.validate(
        spark,
        _raw_files(arguments),
        _working_files(arguments),
        arguments.rows,
        arguments.fingerprint,
    )
    verdict = verdicts.filter("dataset = 'working'").first()
    if not verdict.verified:
        checks = [name for name in verdicts.columns if name.endswith("_valid")]
        failed = [name for name in checks if not verdict[name]]
        raise InvalidDataError(f"The working set fails on {', '.join(failed)}")
    print(verdict.decision)


def _analyse(spark: SparkSession, arguments: argparse.Namespace) -> None:
    dated = [arguments.reference_date] if arguments.job in DATED_ANALYSES else []
    for name in arguments.job(
        spark, _working_files(arguments), arguments.output, *dated
    ):
        print(f"{arguments.output}/{name}")


def _snapshot(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Store the segments as they stood at the given dates, and extend the segment history."""
    dates = create_literal_table(
        spark, zip(arguments.dates), "reference_date timestamp_ntz"
    )
    sales = with_line_revenue(_read_history(spark, arguments))
    calendar = build_review_calendar(dates)
    stored = snapshots.store_snapshots(sales, calendar, f"{arguments.output}/snapshots")
    _show(snapshots.merge_history(stored, f"{arguments.output}/history", calendar))


def _update(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Bring a stored table up to date with delivered lines."""
    require_no_raw_overlap(spark, arguments.deliveries, arguments.output)
    deliveries = spark.read.schema(DELIVERY_SCHEMA).parquet(arguments.deliveries)
    tables = DeliveryStore(_read_history(spark, arguments), arguments.output)
    _show(UPDATES[arguments.table](tables, deliveries, arguments.batches))


def _train(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Train a forecasting model on the whole working set and store it."""
    sales = aggregate_invoice_sales(_read_history(spark, arguments))
    forecasts.train(
        sales, MODELS[arguments.kind], get_latest_sale_time(sales), arguments.model
    )


def _forecast(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Store what a stored model expects of each customer over the next 90 days."""
    require_no_raw_overlap(spark, arguments.working, arguments.output)
    sales = with_line_revenue(_read_history(spark, arguments))
    expected = forecasts.forecast(
        sales, arguments.model, arguments.as_of or get_latest_sale_time(sales)
    )
    names = [name for name in ("risk", "predicted_revenue") if name in expected.columns]
    _show(
        overwrite_table(
            expected.select("customer_id", "as_of", *names), arguments.output
        )
    )


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a named query on a folder of tables, and show or store its result."""
    if arguments.output:
        require_no_raw_overlap(spark, arguments.tables, arguments.output)
    result = QUERIES[arguments.name](spark, arguments.tables)
    _show(overwrite_table(result, arguments.output) if arguments.output else result)


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Process the files that have landed since the last run, or keep following them."""
    require_no_raw_overlap(spark, arguments.landing, arguments.output)
    if arguments.name in STREAMS:
        job = STREAMS[arguments.name](spark, arguments.output)
    else:
        job = STREAMS_FROM_HISTORY[arguments.name](
            _read_history(spark, arguments), arguments.output
        )
    if arguments.every:
        job.start(
            job.watch(arguments.landing), processingTime=arguments.every
        ).awaitTermination()
    else:
        _show(job.drain(arguments.landing))


def _parser() -> argparse.ArgumentParser:
    raw = argparse.ArgumentParser(add_help=False)
    raw.add_argument("raw", help="file or folder of raw transaction lines")
    raw.add_argument("--raw-format", choices=["csv", "parquet"], default="csv")
    raw.add_argument(
        "--header",
        nargs=len(TRANSACTION_COLUMNS),
        default=TRANSACTION_COLUMNS,
        metavar=TRANSACTION_COLUMNS,
        help="what the raw CSV calls the eight columns",
    )
    raw.add_argument(
        "--timestamp-format", help="Spark date pattern of the raw CSV, if not ISO"
    )
    raw.add_argument("--encoding", default="UTF-8", help="encoding of the raw CSV")
    working_format = argparse.ArgumentParser(add_help=False)
    working_format.add_argument(
        "--working-format", choices=["csv", "parquet"], default="parquet"
    )
    working = argparse.ArgumentParser(add_help=False, parents=[working_format])
    working.add_argument("working", help="folder of the working set")
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("output", help="folder for the results")

    parser = argparse.ArgumentParser(prog="tillscope", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(name: str, handler, *parents, job=None) -> argparse.ArgumentParser:
        purpose = (job or handler).__doc__
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(handler=handler, job=job)
        return added

    command("run", _run, raw, output, working_format)
    command("clean", _clean, raw, working)
    load = command("load", _load)
    load.add_argument("exports", help="folder of CSV files")
    load.add_argument("output", help="folder for the lines and the refused files")
    validate = command("validate", _validate, raw, working)
    validate.add_argument(
        "--rows", type=int, required=True, help="rows stored by `clean`"
    )
    validate.add_argument(
        "--fingerprint", required=True, help="fingerprint printed by `clean`"
    )
    for job in DATED_ANALYSES:
        dated = command(job.__name__, _analyse, working, output, job=job)
        dated.add_argument(
            "--reference-date", help="ISO date or time that recency runs to"
        )
    for job in ANALYSES:
        command(job.__name__, _analyse, working, output, job=job)

    snapshot = command("snapshot", _snapshot, working, output)
    snapshot.add_argument(
        "dates", nargs="+", type=datetime.fromisoformat, help="ISO review dates"
    )
    update = command("update", _update, working, output)
    update.add_argument("deliveries", help="Parquet file or folder of delivered lines")
    update.add_argument("--table", choices=UPDATES, default="lines")
    update.add_argument(
        "--batches", type=int, default=1, help="steps in which to apply them"
    )

    train = command("train", _train, working)
    train.add_argument("model", help="new folder for the model")
    train.add_argument("--kind", choices=MODELS, default="future_spend")
    forecast = command("forecast", _forecast, working, output)
    forecast.add_argument("--model", required=True, help="folder written by `train`")
    forecast.add_argument(
        "--as-of", type=datetime.fromisoformat, help="ISO time to start from"
    )

    query = command("query", _query)
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    query.add_argument(
        "tables", help="folder that holds the input tables as NAME.parquet"
    )
    query.add_argument("--output", help="where to store the result as Parquet")
    stream = command("stream", _stream)
    stream.add_argument("name", choices=[*STREAMS, *STREAMS_FROM_HISTORY])
    stream.add_argument("landing", help="folder in which Parquet files arrive")
    stream.add_argument("output", help="folder for the stream's tables and checkpoint")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument(
        "--working", help="Parquet working set, for the streams that need history"
    )
    stream.set_defaults(working_format="parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.handler(build_session(), arguments)
    except Exception as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0
