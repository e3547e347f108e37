"""Small test corpora for the text operators. All text is synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import lit, struct

from tillscope.sources.tables import create_literal_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ka lo mi ne ru sa te vi ön é za pu the ing".split()
# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key run range rows bytes tie count stays keeper fingerprint id_hash text_hash digest "
    "content label length first kind value start document _part _parts _key_hash odd.name"
).split()


def generate_text(seed, n_words=80):
    """Generate random text. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(n_words)
    ).rstrip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS ",
    "\n\nÉTÉ été\u00a0no-break \u2003 em\x1c\x85 end\n \nx\n",
    "it's they'll 'd 12.5% <s></s> <|endoftext|> a  <|endoftext|>b",
    "\x00\ufeff▁marked ▁▁ 日本語のテキスト 🙂👍🏽 e\u0301 ﬁ",
    "a" * 5_000,
    "la " * 400,
    generate_text("long", 200_000),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=-3),
    (None, generate_text("unnamed")),
    (None, generate_text("unnamed too")),
    (None, None),
    *[(50, generate_text("repeated"))] * 3,
    (51, generate_text("shared id")),
    (51, generate_text("shared id too")),
    (2**62, generate_text("repeated")),
]


def documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text) pairs, with a skewed, nullable `source`."""
    full_rows = [
        (
            doc_id,
            text,
            ["en", "fr", None][n % 3],
            [None, "a", "hot", "hot"][n % 4],
            _text_length(text),
        )
        for n, (doc_id, text) in enumerate(rows)
    ]
    return create_literal_table(spark, full_rows, SCHEMA).coalesce(2)


def _text_length(text):
    return None if text is None else len(text)


def with_conflicting_columns(df, *extra_names):
    """Add columns whose names collide with those the operators use."""
    extra_columns = {
        name: lit("extra") for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
    }
    return df.withColumns(
        extra_columns | {"nested": struct(lit(None).cast("int").alias("text"))}
    )


def to_multiset(rows):
    """Convert a DataFrame or iterable of rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def split_text_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def read_rows(spark, data_dir, table_name="documents", columns=("doc_id", "text")):
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    return [tuple(row) for row in df.select(*columns).collect()]
