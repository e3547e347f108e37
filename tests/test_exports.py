"""Test the export queries against a pure-Python reference CSV parser."""

import random
import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

import pytest

from tests.awkward_tables import HEADER
from tests.support import assert_rows, to_datetime, column_values, run_sql
from tillscope.jobs.cleaning import load_exports
from tillscope.operators import export_gates, exports
from tillscope.plans import exports as plans
from tillscope.plans.streams import stream_csv_intake
from tillscope.schema import EXPORT_SCHEMA, REQUIRED_COLUMNS, TRANSACTION_COLUMNS
from tillscope.sources.tables import create_literal_table

CONVERSIONS = {
    "invoice_date": ({"timestamp"}, datetime.fromisoformat),
    "quantity": ({"integer"}, int),
    "unit_price": ({"integer", "number"}, float),
    "customer_id": ({"integer"}, int),
}


def split_csv(text):
    """Split CSV text into records, or return None if a quoted field is unterminated."""
    records = []
    fields = [""]
    in_quotes = False
    at_field_start = True
    is_blank = True
    index = 0
    while index < len(text):
        token = text[index : index + 2]
        if token != ('""' if in_quotes else "\r\n"):
            token = token[0]
        index += len(token)
        if in_quotes:
            in_quotes = token != '"'
            fields[-1] += token[0] if in_quotes else ""
        elif token in ("\n", "\r\n"):
            records += [] if is_blank else [fields]
            fields = [""]
            at_field_start = True
            is_blank = True
        else:
            if token == ",":
                fields.append("")
            elif token == '"' and at_field_start:
                in_quotes = True
            else:
                fields[-1] += token
            at_field_start, is_blank = token == ",", False
    return None if in_quotes else records + ([] if is_blank else [fields])


def infer_value_type(value):
    if re.fullmatch(r"-?[0-9]+", value) and -(2**63) <= int(value) < 2**63:
        return "integer"
    if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
        return "number"
    try:
        round_trips = datetime.fromisoformat(value).isoformat(" ", "seconds") == value
    except ValueError:
        round_trips = False
    return "timestamp" if round_trips and len(value) == 19 else "text"


@dataclass
class ParsedExport:
    header: list
    records: list

    @property
    def missing(self):
        return [name for name in TRANSACTION_COLUMNS if name not in self.header]

    def values(self, column):
        index = column if isinstance(column, int) else self.header.index(column)
        return [record[index] for record in self.records]

    def kind(self, column):
        types = {infer_value_type(value) for value in self.values(column) if value} or {
            "empty"
        }
        if len(types) == 1:
            return types.pop()
        return "number" if types == {"integer", "number"} else "text"

    def wrong_kinds(self):
        return [
            c
            for c, (types, _) in CONVERSIONS.items()
            if self.kind(c) not in {"empty", *types}
        ]

    @property
    def status(self):
        if self.missing:
            return "missing_columns"
        return "bad_values" if self.wrong_kinds() else "loaded"

    def lines(self):
        typed_columns = [
            [
                CONVERSIONS.get(name, (None, str))[1](v) if v else None
                for v in self.values(name)
            ]
            for name in TRANSACTION_COLUMNS
        ]
        return list(zip(*typed_columns))


def parse_export(content):
    """Parse file bytes into a `ParsedExport`, or return the failure status as a string."""
    if content is None:
        return "missing"
    try:
        records = split_csv(content.decode("utf-8-sig"))
    except UnicodeDecodeError:
        return "unreadable"
    if records == []:
        return "empty"
    if records is None or max(map(len, records)) > len(records[0]):
        return "unreadable"
    header, *records = records
    return ParsedExport(
        header, [(*record, *[""] * (len(header) - len(record))) for record in records]
    )


@pytest.fixture(scope="module")
def files(data_dir):
    sql = "SELECT file_id, content FROM export_files FULL JOIN export_manifest USING (file_id)"
    rows = run_sql(data_dir, sql).to_pylist()
    return {row["file_id"]: parse_export(row["content"]) for row in rows}


@pytest.fixture(scope="module")
def readable(files):
    return [
        (file_id, file)
        for file_id, file in files.items()
        if isinstance(file, ParsedExport)
    ]


def make_exports_df(spark, *contents):
    rows = [
        (n, f"{n}.csv", to_datetime("2024-01-01"), text.encode())
        for n, text in enumerate(contents)
    ]
    return create_literal_table(spark, rows, EXPORT_SCHEMA)


def test_load_status_matches_reference(spark, data_dir, files):
    expected = [
        (
            (file_id, file, None, None)
            if isinstance(file, str)
            else (
                file_id,
                file.status,
                len(file.records),
                ",".join(sorted(file.missing)),
            )
        )
        for file_id, file in files.items()
    ]
    assert_rows(plans.csv_load_status(spark, data_dir).drop("message"), expected)


def test_loaded_lines_match_reference(spark, data_dir, readable):
    expected = [
        (file_id, line_number, *line)
        for file_id, file in readable
        if file.status == "loaded"
        for line_number, line in enumerate(file.lines(), start=1)
    ]
    assert_rows(plans.load_csv_exports(spark, data_dir), expected, tolerance=0)


def test_column_types_match_reference(spark, data_dir, readable):
    expected = [
        (file_id, index + 1, name, file.kind(index), file.values(index).count(""))
        for file_id, file in readable
        for index, name in enumerate(file.header)
    ]
    assert_rows(plans.export_column_types(spark, data_dir), expected)


def test_type_check_matches_reference(spark, data_dir, readable):
    expected = []
    for file_id, file in readable:
        extra_columns = [
            name for name in file.header if name not in TRANSACTION_COLUMNS
        ]
        issues = None if file.missing else ",".join(file.wrong_kinds())
        column_lists = (",".join(file.missing), ",".join(extra_columns), issues)
        expected.append(
            (
                file_id,
                len(file.records),
                *column_lists,
                issues == "" and not extra_columns,
            )
        )
    assert_rows(plans.gate_types(spark, data_dir), expected)


def test_outlier_check_matches_reference(spark, data_dir, readable):
    def is_non_positive(value):
        return infer_value_type(value) in ("integer", "number") and Decimal(value) <= 0

    def summarise_issues(file):
        numeric_columns = ["quantity", "unit_price", "customer_id"]
        string_columns = ["invoice_no", "stock_code", "description", "country"]
        issues = ["invoice_date"] * (
            file.kind("invoice_date") in ("integer", "number", "text")
        )
        issues += [
            name for name in numeric_columns if file.kind(name) in ("timestamp", "text")
        ]
        issues += [
            name for name in string_columns if file.kind(name) in ("integer", "number")
        ]
        rows = zip(*map(file.values, ["invoice_no", "quantity", "unit_price"]))
        invalid_count = sum(
            no[:1] == "C" or is_non_positive(q) or is_non_positive(p)
            for no, q, p in rows
        )
        duplicate_count = len(file.records) - len(set(file.records))
        return (
            ",".join(issues),
            file.values("customer_id").count(""),
            duplicate_count,
            invalid_count,
        )

    expected = []
    for file_id, file in readable:
        schema_valid = sorted(file.header) == sorted(TRANSACTION_COLUMNS)
        summary = (None,) * 4 if file.missing else summarise_issues(file)
        expected.append(
            (
                file_id,
                len(file.records),
                schema_valid,
                *summary,
                schema_valid and not any(summary),
            )
        )
    assert_rows(plans.gate_outliers(spark, data_dir), expected)


def test_grain_check_matches_reference(spark, data_dir, readable):
    expected = []
    for file_id, file in readable:
        header_matches = tuple(file.header) == TRANSACTION_COLUMNS
        null_count = None if file.missing else file.values("customer_id").count("")
        expected.append(
            (
                file_id,
                len(file.records),
                header_matches,
                null_count,
                header_matches and null_count == 0,
            )
        )
    assert_rows(plans.gate_grain(spark, data_dir), expected)


def test_streaming_ingestion_matches_reference(spark, data_dir, readable):
    required_indices = [TRANSACTION_COLUMNS.index(name) for name in REQUIRED_COLUMNS]
    accepted_lines = set()
    for lines in (file.lines() for _, file in readable if file.status == "loaded"):
        if all(line[index] is not None for line in lines for index in required_indices):
            accepted_lines.update(lines)
    sales_by_month = defaultdict(list)
    for invoice, _, _, quantity, invoice_date, price, _, _ in accepted_lines:
        if quantity > 0 and price > 0 and not invoice.startswith("C"):
            sales_by_month[invoice_date.isoformat()[:7]].append(
                (invoice, quantity * price)
            )
    expected = [
        (month, len(sales), len(dict(sales)), sum(revenue for _, revenue in sales))
        for month, sales in sales_by_month.items()
    ]
    assert_rows(stream_csv_intake(spark, data_dir), expected)


def test_parser_matches_reference_on_random_input(spark):
    rng = random.Random(11)
    alphabet = [
        '"',
        '"',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\\",
        "a",
        "\N{TEAPOT}",
        "\x85",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(5_000)]
    parsed_df = exports.parse_files(
        make_exports_df(spark, *[f"{',' * 14}\n{text}" for text in texts])
    )
    for file in parsed_df.collect():
        records = [[field or "" for field in record] for record in file.records]
        assert (None if file.fault else records) == split_csv(texts[file.file_id])


def test_edge_case_files_cover_every_status(spark, awkward_dir):
    rows = plans.csv_load_status(spark, awkward_dir).collect()
    statuses = {
        "missing",
        "empty",
        "unreadable",
        "missing_columns",
        "bad_values",
        "loaded",
    }
    assert set(column_values(rows, "status")) == statuses
    assert all(column_values(rows, "message"))


def test_rejected_files_are_reported_by_name(spark, tmp_path):
    valid_csv = f"{HEADER}\nA1,S1,lamp,2,2024-01-01 10:00:00,1.5,7,Home\n"
    tables = load_exports(
        make_exports_df(spark, valid_csv, valid_csv.replace(",2,", ",two,"), ""),
        str(tmp_path),
    )
    assert column_values(tables["lines"].collect(), "file_id") == [0]
    rejected_files = sorted(tables["refused_files"].collect())
    assert [row[1:3] for row in rejected_files] == [
        ("1.csv", "bad_values"),
        ("2.csv", "empty"),
    ]
    assert "quantity" in rejected_files[0].message


def test_handles_large_fields_and_files(spark):
    description = 'a "quoted" line,\n' * 50_000
    record = 'A1,S1,"{}",1,2024-01-01 10:00:00,1.5,7,Home\n'
    large_record = record.format(description.replace('"', '""'))
    exports_df = make_exports_df(spark, f"{HEADER}\n{large_record}{record * 50_000}")
    lines_df = exports.extract_loaded_lines(exports.validate_files(exports_df))
    assert_rows(
        lines_df.groupBy("description").count(), [(description, 1), ("{}", 50_000)]
    )
    assert export_gates.check_outliers(exports_df).first().duplicate_rows == 49_999
