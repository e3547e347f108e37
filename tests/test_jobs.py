"""Test the outputs and error handling of the batch jobs and the CLI."""

from pathlib import Path

import pytest

from tests.awkward_tables import HEADER
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_delivery_row,
    make_deliveries_df,
    line,
    make_lines_df,
    run_sql,
)
from tillscope.cli import main
from tillscope.errors import InvalidDataError, MissingInputError, UnsafeDestinationError
from tillscope.jobs import analysis, cleaning
from tillscope.plans import customers_sql, exploration_sql, inputs, segments_sql
from tillscope.sources.csv_lines import CsvLayout
from tillscope.sources.transactions import LineFiles

RECORD = "A1,S1,lamp,1,2024-01-01 00:00:00,1.0,1,Home"
CUSTOMER_JOBS = [
    analysis.score,
    analysis.segment,
    analysis.statistics,
    analysis.chart,
    analysis.report,
]
FULL_RUN_TABLES = {
    "customers": customers_sql.SEGMENT_CUSTOMERS,
    "exploration/dataset_summary": exploration_sql.EXPLORATORY_SUMMARY,
    "exploration/revenue_by_country": exploration_sql.REVENUE_BY_COUNTRY,
    "exploration/monthly_trends": exploration_sql.MONTHLY_TRENDS,
    "exploration/numeric_distribution": exploration_sql.NUMERIC_DISTRIBUTION,
    "exploration/transaction_correlations": exploration_sql.TRANSACTION_CORRELATIONS,
    "statistics/segment_sizes": segments_sql.SEGMENT_SIZES,
    "statistics/segment_profiles": segments_sql.SEGMENT_PROFILES,
    "charts/score_distribution": segments_sql.SCORE_DISTRIBUTION,
    "charts/segment_sizes": segments_sql.SEGMENT_SIZES,
    "charts/segment_monetary_box": segments_sql.SEGMENT_MONETARY_BOX,
    "charts/metric_scatter": segments_sql.CHART_TABLES,
    "report/headline": segments_sql.INSIGHTS_REPORT,
}


def write_raw_csv(tmp_path, content=f"{HEADER}\n{RECORD}\n{RECORD}\n"):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir(exist_ok=True)
    (raw_dir / "lines.csv").write_bytes(
        content if isinstance(content, bytes) else content.encode()
    )
    return LineFiles(str(raw_dir), CsvLayout())


def test_csv_round_trip_preserves_values(spark, awkward_dir, tmp_path):
    lines_df = inputs.read_raw_lines(spark, awkward_dir)
    source = LineFiles(str(tmp_path), CsvLayout())
    source.write(lines_df)
    assert_rows(source.read(spark, "copy"), lines_df.collect(), tolerance=0)


def test_reads_csv_with_crlf_and_bom(spark, tmp_path):
    raw = write_raw_csv(tmp_path, f"{HEADER}\r\n{RECORD}\r\n\r\n".encode("utf-8-sig"))
    assert_rows(raw.read(spark, "raw data"), [line()])


@pytest.mark.parametrize("records", [[], [RECORD + "\N{REPLACEMENT CHARACTER}"]])
def test_accepts_header_only_csv_and_literal_replacement_character(
    spark, tmp_path, records
):
    raw = write_raw_csv(tmp_path, "\n".join([HEADER, *records]))
    assert cleaning.clean(
        spark, raw, LineFiles(f"{tmp_path}/working")
    ).working_rows == len(records)


def test_empty_raw_directory_raises_missing_input(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no file"):
        cleaning.compute_raw_fingerprint(spark, LineFiles(str(tmp_path), CsvLayout()))


# These files are deliberately corrupted for the test.
@pytest.mark.parametrize(
    ("content", "message"),
    [
        ("", "is empty"),
        ("\n" * 200, "is empty"),
        (" \r\n" * 350_000, "lines.csv is empty"),
        (b"\xff\xfe\x00noise", "could not be read or parsed"),
        (b"\xff\xfe\x00noise" * 50, "could not be read or parsed"),
        (
            f"{HEADER.replace('country', 'continent')}\n{RECORD}",
            "could not be read or parsed",
        ),
        (f"{HEADER}\n{RECORD}é".encode("latin-1"), "lines.csv .* not UTF-8"),
        (f"{HEADER}\n{RECORD},surplus", "could not be read or parsed"),
        (
            f"{HEADER}\n{RECORD.replace('01-01', '13-45')}",
            "could not be read or parsed",
        ),
        (f"{HEADER}\n{RECORD.replace('1.0', '')}", r"unit_price \(1\)"),
        (
            f"{HEADER}\n{RECORD.replace('1.0', '2.5d')}",
            "lines.csv .* unit_price cannot be 2.5d",
        ),
        (
            f"{HEADER}\n{RECORD[:-4]}" + '"UK' + f"\n{RECORD}" * 998,
            "lines.csv .* never closed",
        ),
        (
            f"{HEADER.replace(',country', '')}\n{RECORD[:-5]}",
            "lines.csv .* lacks country",
        ),
        (f"{HEADER},country\n{RECORD},Away", "lines.csv .* named twice"),
        (f"{HEADER},note\r{RECORD},x", "lines.csv .* malformed header"),
    ],
    ids=lambda value: ascii(value[-24:]),
)
def test_invalid_raw_data_fails_before_writing_output(
    spark, tmp_path, content, message
):
    raw = write_raw_csv(tmp_path, content)
    Path(raw.path, "sound.csv").write_text(f"{HEADER}\n{RECORD}\n")
    with pytest.raises(InvalidDataError, match=message):
        analysis.run_pipeline(spark, raw, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "destination", ["raw", "raw/clean", "other/../raw/x", "link/clean", "."]
)
def test_rejects_destinations_overlapping_raw_directory(spark, tmp_path, destination):
    dir_source = write_raw_csv(tmp_path)
    (tmp_path / "link").symlink_to(dir_source.path)
    target = LineFiles(f"{tmp_path}/{destination}")
    for raw in (
        dir_source,
        LineFiles(f"file://{dir_source.path}/lines.csv", CsvLayout()),
    ):
        with pytest.raises(UnsafeDestinationError, match="raw folder"):
            cleaning.clean(spark, raw, target)
        with pytest.raises(UnsafeDestinationError, match="raw folder"):
            cleaning.save_stages(spark, raw, deduplicated=target)
    assert [path.name for path in Path(dir_source.path).iterdir()] == ["lines.csv"]


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for destination in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(UnsafeDestinationError, match="not part of a stored table"):
            LineFiles(str(destination)).write(make_lines_df(spark, line()))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_saves_only_requested_stages(spark, tmp_path):
    raw = write_raw_csv(tmp_path)
    checked_stage = LineFiles(f"{tmp_path}/raw_checked", CsvLayout())
    cleaning.save_stages(spark, raw, checked=checked_stage)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["raw", "raw_checked"]
    assert_rows(checked_stage.read(spark, "stage"), [line(), line()])


@pytest.mark.parametrize("job", [analysis.explore, *CUSTOMER_JOBS])
def test_analysis_jobs_fail_on_missing_working_set_or_columns(spark, tmp_path, job):
    working_set = LineFiles(f"{tmp_path}/working")
    output_dir = f"{tmp_path}/out"
    with pytest.raises(MissingInputError, match="working set was not found"):
        job(spark, working_set, output_dir)
    make_lines_df(spark, line()).drop("quantity", "country").write.parquet(
        working_set.path
    )
    with pytest.raises(InvalidDataError, match="country, quantity"):
        job(spark, working_set, output_dir)


@pytest.mark.parametrize("job", CUSTOMER_JOBS)
def test_customer_jobs_fail_on_empty_working_set(spark, tmp_path, job):
    working_set = LineFiles(f"{tmp_path}/working")
    working_set.write(make_lines_df(spark))
    with pytest.raises(InvalidDataError, match="working set is empty"):
        job(spark, working_set, f"{tmp_path}/out")


def test_full_run_requires_comparable_segments(spark, tmp_path, capsys):
    assert main(["run", write_raw_csv(tmp_path).path, f"{tmp_path}/out"]) == 1
    assert (
        "segments" in capsys.readouterr().err and not (tmp_path / "out/report").exists()
    )


def test_full_run_overwrites_previous_and_partial_output(spark, awkward_dir, tmp_path):
    output_dir = tmp_path / "out"
    initial_raw = LineFiles(f"{tmp_path}/first", CsvLayout())
    lines = [line(customer_id=n, quantity=1 + n // 2) for n in range(4)]
    initial_raw.write(make_lines_df(spark, *lines))
    assert (
        main(["run", initial_raw.path, str(output_dir), "--working-format", "csv"]) == 0
    )
    assert_rows(
        LineFiles(f"{output_dir}/working_set", CsvLayout()).read(spark, "working set"),
        lines,
    )
    (output_dir / "customers/_temporary").mkdir()
    (output_dir / "customers/part-99999.parquet").write_bytes(b"cut short")

    raw = LineFiles(f"{tmp_path}/more", CsvLayout())
    raw.write(inputs.read_raw_lines(spark, awkward_dir).repartition(3))
    assert main(["run", raw.path, str(output_dir)]) == 0
    for name, sql in FULL_RUN_TABLES.items():
        assert_matches_sql(spark.read.parquet(str(output_dir / name)), awkward_dir, sql)
    (headline,) = run_sql(awkward_dir, segments_sql.INSIGHTS_REPORT).to_pylist()
    report = (output_dir / "report/findings.md").read_text(encoding="utf-8")
    assert f"£{headline['total_revenue']:,.2f}" in report


def test_cli_clean_validate_and_score(spark, tmp_path, capsys):
    header = ["No", "Code", "Text", "Units", "When", "Price", "Buyer", "Land"]
    content = f"{','.join(header)}\n007,S1,café,2,1/31/2024 8:05,1.5,9,Home\n"
    raw = write_raw_csv(tmp_path, content.encode("latin-1"))
    working_dir = f"{tmp_path}/working"
    common_args = [
        raw.path,
        working_dir,
        "--working-format",
        "csv",
        "--header",
        *header,
    ]
    common_args += ["--timestamp-format", "M/d/yyyy H:mm", "--encoding", "ISO-8859-1"]

    assert main(["clean", *common_args]) == 0
    validate_args = capsys.readouterr().out.splitlines()[-1].split()
    assert (
        LineFiles(working_dir, CsvLayout())
        .read(spark, "working set")
        .first()
        .description
        == "café"
    )
    assert main(["validate", *common_args, *validate_args]) == 0

    score_args = ["--working-format", "csv", "--reference-date", "2024-02-10"]
    assert main(["score", working_dir, f"{tmp_path}/out", *score_args]) == 0
    assert (
        spark.read.parquet(f"{tmp_path}/out/scored_customers").first().recency_days == 9
    )

    write_raw_csv(tmp_path, content.replace("1.5", "1.6").encode("latin-1"))
    assert main(["validate", *common_args, *validate_args, "--rows", "2"]) == 1
    assert "transaction_level_valid, raw_integrity_valid" in capsys.readouterr().err


def test_cli_load_skips_and_reports_invalid_files(spark, tmp_path, capsys):
    raw_dir = Path(write_raw_csv(tmp_path).path)
    (raw_dir / "no bytes.csv").touch()
    (raw_dir / "cut short.csv").write_text(f'{HEADER}\nA1,"S')
    assert main(["load", str(raw_dir), f"{tmp_path}/out"]) == 0
    stdout = capsys.readouterr().out
    assert (
        "no bytes.csv" in stdout
        and "cut short.csv" in stdout
        and "lines.csv" not in stdout
    )
    assert_rows(
        LineFiles(f"{tmp_path}/out/lines").read(spark, "lines"), [line(), line()]
    )


def test_cli_snapshot_update_and_winback_alerts(spark, tmp_path, capsys):
    working_dir = f"{tmp_path}/working"
    feed_dir = f"{tmp_path}/feed"
    active_customer_lines = [
        line(customer_id=2, invoice_no=no, invoice_date="2024-03-01") for no in "XY"
    ]
    LineFiles(working_dir).write(make_lines_df(spark, line(), *active_customer_lines))
    winback_row = make_delivery_row(
        1, "2024-04-02", invoice_no="BACK", invoice_date="2024-04-01"
    )
    make_deliveries_df(spark, winback_row).write.parquet(feed_dir)

    assert (
        main(
            ["snapshot", working_dir, f"{tmp_path}/reviews", "2024-03-15", "2024-02-01"]
        )
        == 0
    )
    assert capsys.readouterr().out.count("Customers") == 3
    assert (
        main(
            ["update", working_dir, f"{tmp_path}/store", feed_dir, "--table", "months"]
        )
        == 0
    )
    assert "2024-04" in capsys.readouterr().out
    alert_args = ["stream", "winback_alerts", feed_dir, f"{tmp_path}/alerts"]
    assert main(alert_args) == 1 and "--working" in capsys.readouterr().err
    assert (
        main([*alert_args, "--working", working_dir]) == 0
        and "BACK" in capsys.readouterr().out
    )


def test_cli_runs_named_query_and_reports_missing_input(
    spark, small_dir, tmp_path, capsys
):
    assert (
        main(["query", "monthly_trends", small_dir, "--output", f"{tmp_path}/trend"])
        == 0
    )
    output_df = spark.read.parquet(f"{tmp_path}/trend")
    assert_matches_sql(output_df, small_dir, exploration_sql.MONTHLY_TRENDS)
    assert main(["run", f"{tmp_path}/absent", f"{tmp_path}/out"]) == 1
    assert f"not found at {tmp_path}/absent" in capsys.readouterr().err
