"""All addresses, numbers and identifiers in these tests are synthetic."""

import hashlib
import random
import re
import time

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    with_conflicting_columns,
    documents,
    generate_text,
    read_rows,
)
from tests.support import get_physical_plan
from tillscope.llm import queries
from tillscope.llm.mentions import ENTITY_TYPES, find_mentions
from tillscope.llm.pii import BootstrapConfig, find_pii, redact_pii
from tillscope.operators.joins import BROADCAST_BYTES_SETTING


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    luhn_sum = sum(
        doubled[d] if n % 2 else d
        for n, d in enumerate(reversed(extract_digits(value)))
    )
    return 14 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (match.start(), match.end(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_seed_patterns_match_reference_regexes():
    rng, seen_kinds = random.Random(0), set()
    fragments = [
        *"@@..  -+(0019aé🙂\n",
        "1.2.",
        "255",
        "256",
        "a@b.c",
        "+1 555",
        "4111 1111 1111 1111",
    ]
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 12)))
        expected = reference_spans(text)
        assert [
            mention[:3] for mention in find_mentions(text) if mention.kind
        ] == expected, text
        seen_kinds.update(kind for *_, kind in expected)
    assert seen_kinds == set(ENTITY_TYPES)


def test_long_near_matches_are_scanned_in_linear_time():
    start_time = time.process_time()
    for fragment in ["a", "7", "a.", "7 ", "+1", "a@", "é1-"]:
        assert not any(
            mention.kind for mention in find_mentions(fragment * 200_000 + " @")
        )
    assert [mention.kind for mention in find_mentions("0" * 10_000 + ".1.2.3")] == [
        "ip"
    ]
    assert time.process_time() - start_time < 20


def test_bootstrapping_iteratively_discovers_identifiers_from_seed_contexts(spark):
    texts = [
        *[
            f"{generate_text(n, 5)} ring us +1 555 010 00{n:02} {generate_text(100 + n, 5)}"
            for n in range(40)
        ],
        *[f"Ring us 0100-20{n}" for n in range(6)],
        *[f"pager code 0100-20{n}" for n in range(6)],
        "pager code ZX9-88771 only",
        *[f"part number 4400-11{n}" for n in range(6)],
        *["part number +1 555 010 0000"] * 50,
    ]
    docs = documents(spark, list(enumerate(texts)))

    def discover_identifiers(iterations):
        rows = find_pii(docs, BootstrapConfig(iterations, min_confidence=0.6)).collect()
        spans = [
            (row.text[span.start : span.end], span)
            for row in rows
            for span in row.spans
        ]
        assert sum(span.kind == "phone" for _, span in spans) == 90
        return to_multiset(
            (value, span.resembles)
            for value, span in spans
            if span.kind == "identifier"
        )

    first_iteration = [(f"0100-20{n}", "phone") for n in range(6)] * 2
    assert discover_identifiers(iterations=1) == to_multiset(first_iteration)
    assert discover_identifiers(iterations=3) == to_multiset(
        [*first_iteration, ("ZX9-88771", "phone")]
    )


def test_redaction_only_modifies_pii_spans(spark, without_broadcasts):
    long_text = generate_text("filler", 200_000)
    cases = [
        (None, "🙂 kim@example.org, 10.0.0.1", "🙂 [EMAIL], [IP]"),
        (51, "to kim@10.0.0.1.example.org or 300.0.0.1", "to [EMAIL] or 300.0.0.1"),
        *[
            (
                80,
                "4111-1111-1111-1111 / 4111-1111-1111-1112",
                "[CARD] / 4111-1111-1111-1112",
            )
        ]
        * 5,
        (81, f"{long_text} +1 (555) 010-0000", f"{long_text} [PHONE]"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *[row[:2] for row in cases]]), "spans"
    )
    redacted_df = redact_pii(docs)
    rows = redacted_df.collect()
    assert redacted_df.columns == docs.columns and {row.spans for row in rows} == {
        "extra"
    }
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        [*EDGE_CASE_ROWS, *[row[::2] for row in cases]]
    )


def test_discovered_and_seed_spans_are_redacted_in_order(spark, without_broadcasts):
    seed_rows = [
        (n, f"ring us +1 555 010 00{n:02}", "ring us [PHONE]") for n in range(20)
    ]
    mixed_row = (
        None,
        "a@b.example ring us 0100-207 10.0.0.1",
        "[EMAIL] ring us [IDENTIFIER] [IP]",
    )
    rows = [*seed_rows, *[mixed_row] * 7, (30, "🙂 0100-207", "🙂 [IDENTIFIER]")]
    docs = with_conflicting_columns(
        documents(spark, [row[:2] for row in rows]), "discovered"
    )
    redacted_df = redact_pii(docs, BootstrapConfig(iterations=1))
    assert to_multiset(redacted_df.select("doc_id", "text")) == to_multiset(
        row[::2] for row in rows
    )


def test_trusted_contexts_detect_spaced_numbers_addresses_and_short_values(spark):
    rows = [
        *[(f"ring us +1 555 010 00{n:02}", "ring us [PHONE]") for n in range(20)],
        *[(f"write to kim{n}@example.org", "write to [EMAIL]") for n in range(20)],
        ("ring us 555 010 0099, 24 hours", "ring us [IDENTIFIER], 24 hours"),
        ("ring us (555) 010-0098.", "ring us [IDENTIFIER]."),
        ("ring us 4711", "ring us [IDENTIFIER]"),
        ("write to kim@intranet.", "write to [IDENTIFIER]."),
        ("write to kim+desk@intranet", "write to [IDENTIFIER]"),
        ("🙂 555 010 0099 is kim@intranet", "🙂 [IDENTIFIER] is [IDENTIFIER]"),
        *[
            (text, text)
            for text in ["page 4711 of 555", "lot 555 010 0097", "ring us today at 9"]
        ],
    ]
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(rows)])
    assert to_multiset(redact_pii(docs).select("text")) == to_multiset(
        row[1:] for row in rows
    )
    for row in find_pii(docs, BootstrapConfig(iterations=1)).collect():
        assert len(row.spans) == rows[row.doc_id][1].count("[")


def test_text_is_not_shuffled_when_seeds_exceed_broadcast_limit(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings(BROADCAST_BYTES_SETTING, 1_000)
    pii_df = find_pii(
        documents(spark, [(n, f"kim{n}@example.org") for n in range(200)])
    )
    assert "hashpartitioning" not in get_physical_plan(pii_df)
    assert [len(row.spans) for row in pii_df.collect()] == [1] * 200


def test_empty_table(spark):
    assert (
        find_pii(with_conflicting_columns(documents(spark, []), "spans")).count() == 0
    )


def test_query_matches_reference_regexes(spark, medium_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, medium_dir).collect()
    }
    for doc_id, text in read_rows(spark, medium_dir):
        spans, row = sorted(
            reference_spans(text), key=lambda span: span[0]
        ), rows_by_id.pop(doc_id)
        serialized_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert list(row[1:5]) == [
            sum(span[2] == kind for span in spans) for kind in ENTITY_TYPES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(ENTITY_TYPES)
        ] == serialized_spans
    assert not rows_by_id
