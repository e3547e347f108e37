"""Generate small synthetic tables covering ties, nulls, duplicates and extreme values."""

import hashlib
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillscope.schema import DELIVERY_SCHEMA, EXPORT_SCHEMA, TRANSACTION_SCHEMA

NAN, INFINITY = float("nan"), float("inf")
TEXT_VALUES = [
    *(None, "", " ", "mug", "Mug", "mug ", "#1", "007", "null", "a,b"),
    *('say "hi"', '"', "\\", 'a\\"'),
    *("two\nlines", "cr\rlf\r\n", "caf\N{LATIN SMALL LETTER E WITH ACUTE}"),
    *("cafe\N{COMBINING ACUTE ACCENT}", "\N{FULLWIDTH TILDE}", "\N{TEAPOT}"),
]
PRICES = [0.1, 0.2, 0.3, 0.125, 1.0, 2.5, 19.99] * 4 + [0.00004, 1.23456, 9e6]
INVALID_PRICES = [0.0, -1.0, NAN, INFINITY, -INFINITY]
# Includes a time in New York's DST gap, and times one microsecond apart.
TIMES_OF_DAY = [
    timedelta(0),
    timedelta(hours=2, minutes=30),
    timedelta(hours=12),
    timedelta(hours=12, microseconds=1),
    timedelta(days=1, microseconds=-1),
]
START_DATE = datetime(2023, 3, 12)
HEADER = ",".join(TRANSACTION_SCHEMA.names)


def _random_timestamp(rng, first_day=0, last_day=600):
    return (
        START_DATE
        + timedelta(rng.randrange(first_day, last_day, 10))
        + rng.choice(TIMES_OF_DAY)
    )


def _random_line(rng, **day_range):
    customer_id = rng.choice([-7, rng.randrange(12), rng.randrange(150)])
    prefix = rng.choice(["W"] * 12 + ["C", "C", "c", " C", ""])
    return [
        f"{prefix}{rng.choice([customer_id, 5]):03}{rng.randrange(6)}",
        rng.choice(
            [None, "", "a", "A", "\N{FULLWIDTH TILDE}", "\N{TEAPOT}", *"bcdefgh"]
        ),
        rng.choice(TEXT_VALUES),
        rng.choice([1, 1, 1, 2, 3] * 4 + [0, -1, -2, -3, 80_000]),
        _random_timestamp(rng, **day_range),
        rng.choice(PRICES * 2 + INVALID_PRICES),
        customer_id,
        rng.choice(["Home"] * 20 + ["Away"] * 6 + TEXT_VALUES[:6] + TEXT_VALUES[-2:]),
    ]


def _random_deliveries(rng, history):
    rows = []
    for upload_id in range(30):
        received_at = _random_timestamp(rng, 600, 660)
        for _ in range(rng.randrange(1, 15)):
            new_line = _random_line(rng, first_day=560, last_day=680)
            new_line[4] = rng.choice(
                [new_line[4], received_at - timedelta(7) - rng.choice(TIMES_OF_DAY)]
            )
            new_line[6] += rng.choice([0, 0, 1000])
            if rng.random() < 0.25:
                new_line[rng.choice([0, 3, 4, 5, 6])] = None
            resent_line = rng.choice(rows)[2:] if rows else new_line
            existing_line = rng.choice(history)
            rows.append(
                [
                    upload_id,
                    received_at,
                    *rng.choice([new_line, new_line, resent_line, existing_line]),
                ]
            )
    return rows + rng.choices(rows, k=10)


def _random_csv_export(rng):
    """Generate the contents of a small CSV file, often deliberately corrupted."""
    columns = list(TRANSACTION_SCHEMA.names)
    if rng.random() < 0.3:
        columns = rng.choice(
            [
                columns[::-1],
                columns[1:],
                [*columns, "Frequency"],
                [*columns, "quantity"],
                [*columns, ""],
            ]
        )
    valid_values = {
        "invoice_no": ["W1", "W2", "C3", "004"],
        "quantity": ["1", "2", "-2", "007", "9223372036854775807"],
        "invoice_date": [
            "2024-02-29 10:00:00",
            "2023-03-12 02:30:00",
            "0001-01-01 00:00:00",
        ],
        "unit_price": ["1.5", "1.50", "2", "0.0", "-0.25"],
        "customer_id": ["1", "2", "-9223372036854775808"],
    }
    invalid_values = [
        *(
            "",
            "",
            "",
            " 1",
            "+1",
            "1.",
            ".5",
            "1e3",
            "NaN",
            "9223372036854775808",
            "1\n",
        ),
        *(
            "2023-02-29 10:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 23:59:60",
            "2024-1-1 00:00:00",
        ),
        *("0000-01-01 00:00:00", "2024-01-01T00:00:00", "\N{ARABIC-INDIC DIGIT ONE}"),
    ]
    error_rate = rng.choice([0, 0, 0.05])

    def random_field(column):
        value = rng.choice(
            invalid_values
            if rng.random() < error_rate
            else valid_values.get(column, TEXT_VALUES[1:])
        )
        if rng.random() < 0.2 or any(char in value for char in ',"\r\n'):
            return '"' + value.replace('"', '""') + '"'
        return value

    records = [",".join(map(random_field, columns)) for _ in range(rng.randrange(5))]
    records += rng.choice(
        [[], [], records[:1], [""], ["W9,short"], ['W9,5" nail,"a"b'], ['""']]
    )
    line_ending = rng.choice(["\n", "\r\n"])
    content = (
        line_ending.join([",".join(columns), *records]) + rng.choice(["", line_ending])
    ).encode()
    byte_order_mark = b"\xef\xbb\xbf"
    corrupted_variants = [
        *(
            None,
            b"",
            b"\r\n\n",
            byte_order_mark,
            byte_order_mark + content,
            b"\n" + content,
        ),
        *(content + b"\xe9", content + b'\n"open', content + b"\n" + b"," * 12),
        content[: rng.randrange(len(content))],
    ]
    return rng.choice(corrupted_variants) if rng.random() < 0.3 else content


def _random_manifest(rng, files):
    rows = [[len(files), 10, "00"]]
    for file_id, _, _, content in files[1:]:
        size = len(content or b"")
        digest = hashlib.sha256(content or b"").hexdigest()
        digests = [digest, digest, digest.upper(), digest + " ", None]
        rows.append(
            [file_id, rng.choice([size] * 5 + [size + 1, None]), rng.choice(digests)]
        )
    return rows


def write_table(output_dir, name, rows, schema):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
    )


def write_edge_case_tables(output_dir, seed=1):
    rng = random.Random(seed)
    long_type = pa.int64()
    double_type = pa.float64()
    string_type = pa.string()
    timestamp_type = pa.timestamp("us")

    def write(name, rows, **columns):
        write_table(output_dir, name, rows, pa.schema(columns))

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def random_amount():
        return maybe_null(rng.choice(PRICES + INVALID_PRICES))

    history = [_random_line(rng) for _ in range(600)]
    history += rng.choices(history[:40], k=80)
    files = [
        [n, f"shop/{n}.csv", _random_timestamp(rng), _random_csv_export(rng)]
        for n in range(400)
    ]
    write_table(
        output_dir, "invoice_lines", history, to_arrow_schema(TRANSACTION_SCHEMA)
    )
    deliveries = _random_deliveries(rng, history)
    write_table(
        output_dir, "line_deliveries", deliveries, to_arrow_schema(DELIVERY_SCHEMA)
    )
    write_table(output_dir, "export_files", files, to_arrow_schema(EXPORT_SCHEMA))
    manifest = _random_manifest(rng, files)
    write(
        "export_manifest",
        manifest,
        file_id=long_type,
        declared_bytes=long_type,
        declared_sha256=string_type,
    )

    day_offsets = [300, -20, -10, 100, 130, 190, 550, 900]
    dates = [[START_DATE + timedelta(offset, hours=12), None] for offset in day_offsets]
    write(
        "reference_dates", dates, reference_date=timestamp_type, review_name=string_type
    )

    event_types = ["purchase"] * 4 + ["Purchase", "view", None]
    events = [
        [
            rng.randrange(200),
            maybe_null(_random_timestamp(rng)),
            maybe_null(rng.randrange(40)),
            rng.choice(event_types),
        ]
        + [random_amount(), maybe_null("{}")]
        for _ in range(300)
    ]
    write(
        "events",
        events + events[:30],
        event_id=long_type,
        ts=timestamp_type,
        user_id=long_type,
        event_type=string_type,
        value=double_type,
        props=string_type,
    )
    line_items = [
        [
            rng.randrange(110),
            maybe_null(rng.randrange(22)),
            rng.randrange(2),
            random_amount(),
        ]
        for _ in range(400)
    ]
    write(
        "lineitem",
        line_items + line_items[:30],
        l_orderkey=long_type,
        l_partkey=long_type,
        l_linenumber=long_type,
        l_quantity=double_type,
    )
    orders = [
        [key, maybe_null(rng.randrange(30)), maybe_null(_random_timestamp(rng))]
        for key in range(100)
    ]
    write(
        "orders",
        orders,
        o_orderkey=long_type,
        o_custkey=long_type,
        o_orderdate=timestamp_type,
    )
    write(
        "part",
        [[key, random_amount()] for key in range(20)],
        p_partkey=long_type,
        p_retailprice=double_type,
    )
    return str(output_dir)
