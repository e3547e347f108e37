"""Test that raw CSV is parsed exactly or rejected, and final validation reports CSV errors without raising."""

import random
from itertools import product
from pathlib import Path

import pytest

from tests.awkward_tables import HEADER
from tests.support import assert_rows, line, make_lines_df
from tillscope.errors import InvalidDataError, MissingInputError
from tillscope.jobs import cleaning
from tillscope.schema import TRANSACTION_COLUMNS
from tillscope.sources.csv_lines import CsvLayout
from tillscope.sources.tables import create_literal_table
from tillscope.sources.transactions import LineFiles

RECORD = "A1,S1,lamp,1,2024-01-01 00:00:00,1.0,1,Home"


def write_csv_files(directory, **contents):
    directory.mkdir(exist_ok=True)
    for name, content in contents.items():
        (directory / f"{name}.csv").write_bytes(content.encode())
    return LineFiles(str(directory), CsvLayout())


def format_csv_field(value):
    if not isinstance(value, str):
        return "" if value is None else str(value)
    can_omit_quotes = value and not set(value) & set(',\r\n"')
    return value if can_omit_quotes else '"' + value.replace('"', '""') + '"'


@pytest.mark.parametrize("block_bytes", [97, 2**20])
def test_mixed_layouts_are_parsed_exactly_at_any_split_size(
    spark, tmp_path, settings, block_bytes
):
    rng, contents, expected = random.Random(0), {}, []
    fragments = [
        "\n",
        "\r\n",
        "\r",
        '"',
        '""',
        ",",
        '","',
        "\\",
        " ",
        "é",
        f"\n{RECORD}\n",
        "\n" * 5,
    ]

    def make_random_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randint(0, 5)))] * 5]
        )

    for name, line_ending in [
        ("unix", "\n"),
        ("windows file", "\r\n"),
        ("spaced", "\r\n\r\n"),
    ]:
        column_order = rng.sample(range(8), 8)
        rows = [
            line(
                description=make_random_text(),
                country=make_random_text(),
                unit_price=1e-9 * n,
            )
            for n in range(25)
        ]
        rows.append(
            line(description="long\n" * 100, invoice_date="2024-01-01 01:02:03.000004")
        )
        records = [
            ",".join(format_csv_field(row[n]) for n in column_order)
            for row in [TRANSACTION_COLUMNS, *rows]
        ]
        contents[name], expected = line_ending.join(records), expected + rows
    settings("spark.sql.files.maxPartitionBytes", block_bytes)
    settings("spark.sql.files.maxPartitionNum", 8)
    assert_rows(
        write_csv_files(tmp_path, **contents).read(spark, "raw data"),
        expected,
        tolerance=0,
    )


def test_special_characters_round_trip(spark, tmp_path):
    characters = ["", *'\r\n\0\t ",\\#a\ufeff\x85']
    texts = ["".join(combination) for combination in product(characters, repeat=3)]
    rows = [line(invoice_no=text, description=text, country=text) for text in texts]
    source = LineFiles(str(tmp_path), CsvLayout())
    source.write(make_lines_df(spark, *rows))
    assert_rows(source.read(spark, "copy"), rows)


def test_accepts_quotes_in_unquoted_fields_and_extra_columns(spark, tmp_path):
    descriptions = ['7" plate', 'frame 9"', "two\nlines", 'a "b" c']
    fields = [format_csv_field(text) if "\n" in text else text for text in descriptions]
    records = [f"x,{RECORD.replace('lamp', field)}" for field in fields]
    raw = write_csv_files(
        tmp_path, lines="\n".join(["", f"Country,{HEADER}", *records])
    )
    assert_rows(
        raw.read(spark, "raw data"), [line(description=text) for text in descriptions]
    )


@pytest.mark.parametrize("place", [0, 2, 5, 7])
def test_rejects_unclosed_quote_even_if_later_record_closes_it(spark, tmp_path, place):
    # Deliberately corrupt two records with an unclosed quote.
    malformed = ",".join(
        '"' * (n == place) + field for n, field in enumerate(RECORD.split(","))
    )
    raw = write_csv_files(
        tmp_path,
        **{"shop 1": "\n".join([HEADER, malformed, RECORD, malformed, RECORD])},
    )
    with pytest.raises(InvalidDataError, match="shop%201.csv .* misplaced quotes"):
        raw.read(spark, "raw data")


@pytest.mark.parametrize(
    ("name", "accepted", "refused"),
    [
        ("quantity", ["-3", "007"], ["1.0", " 1", "1e3", "9" * 20]),
        (
            "unit_price",
            ["1.0E-9", ".5", "NaN", "-Infinity"],
            ["2.5d", "0x1p3", "1,5", "1 "],
        ),
        (
            "invoice_date",
            ["2024-03-10 02:30:00", "2024-01-01T00:00:00.5"],
            [
                "45293",
                "2024",
                "2024-01",
                "2024-02-30 00:00:00",
                "2024-01-01 00:00:00+01:00",
            ],
        ),
    ],
)
def test_values_are_parsed_strictly(spark, name, accepted, refused):
    df = create_literal_table(spark, zip(accepted + refused), "text string")
    assert_rows(
        df.filter(CsvLayout().readers()[name](df.text).isNotNull()), zip(accepted)
    )


ALL_CHECKS = "schema dtypes customerid duplicates invalid_records transaction_level"
REVERSED_COLUMNS_CSV = "\n".join(
    ",".join(text.split(",")[::-1]) for text in (HEADER, RECORD)
)

# Deliberately corrupted files. Each case is (dataset, CSV content, expected failed checks).
CORRUPTION_CASES = {
    "none": ("working", f"{HEADER}\n{RECORD}", ""),
    "added column": (
        "working",
        f"{HEADER},Frequency\n{RECORD},3",
        "schema transaction_level",
    ),
    "lost column": ("working", f"{HEADER[:-8]}\n{RECORD[:-5]}", ALL_CHECKS),
    "reordered": ("working", REVERSED_COLUMNS_CSV, "transaction_level"),
    "text quantity": (
        "working",
        f"{HEADER}\n{RECORD.replace('p,1', 'p,one')}",
        "dtypes",
    ),
    "cut short": ("working", f'{HEADER}\nA1,"S', ALL_CHECKS),
    "raw cut short": ("raw", f'{HEADER}\nA1,"S', "raw_integrity"),
    "raw noise": ("raw", "a.b,,`\n1,2,3", "raw_integrity"),
}


@pytest.mark.parametrize("damage", CORRUPTION_CASES)
def test_final_validation_reports_failed_csv_checks(spark, tmp_path, damage):
    dataset, content, expected = CORRUPTION_CASES[damage]
    raw, working = (
        write_csv_files(
            tmp_path / name, lines=content if name == dataset else f"{HEADER}\n{RECORD}"
        )
        for name in ("raw", "working")
    )
    fingerprint = cleaning.compute_fingerprint(make_lines_df(spark, line()))
    validation_df = cleaning.validate(spark, raw, working, 1, fingerprint)
    rows_by_dataset = {row.dataset: row for row in validation_df.collect()}
    flags = rows_by_dataset["working"].asDict()
    failed_checks = [
        name for name, passed in flags.items() if name.endswith("_valid") and not passed
    ]
    assert failed_checks == [f"{check}_valid" for check in expected.split()]
    assert (
        rows_by_dataset[dataset].decision
        == flags["decision"]
        == ("FAILED" if failed_checks else "PASSED")
    )


def test_final_validation_raises_only_for_missing_working_set(spark, tmp_path):
    raw = LineFiles(f"{tmp_path}/raw")
    working = LineFiles(f"{tmp_path}/working.parquet")
    with pytest.raises(MissingInputError, match="working set"):
        cleaning.validate(spark, raw, working, 1, "")
    Path(working.path).write_text("deliberately corrupted for the test")
    validation_df = cleaning.validate(spark, raw, working, 1, "")
    assert_rows(validation_df.select("row_count", "decision"), [(None, "FAILED")] * 2)
