import random
import unicodedata
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
import regex
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    with_conflicting_columns,
    documents,
    generate_text,
    read_rows,
)
from tests.support import assert_rows
from tillscope.llm import decontamination, queries
from tillscope.llm.batches import ngram_hashes, mix_hashes
from tillscope.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tillscope.sources.tables import create_literal_table

# Synthetic benchmark items; several share the same instruction prefix.
INSTRUCTION = "read the passage below and then answer the question"
ITEMS = [
    (n, f"{INSTRUCTION * (n % 2)} {generate_text(f'item {n}', 12 + 9 * n)}")
    for n in range(8)
]


def make_benchmark_df(spark, items):
    return create_literal_table(spark, items, "item_id long, text string")


def compute_shingles(text, width):
    words = regex.findall(
        r"[\p{L}\p{M}\p{N}]+", unicodedata.normalize("NFKC", text).casefold()
    )
    hashes = np.array([xxh64_intdigest(word.encode()) for word in words], np.uint64)
    return (
        ngram_hashes(hashes, np.array([0, len(words)]), width)[0] >> 4 << 4
    ).tolist()


def brute_force_matches(rows, items, config):
    width = config.shingle_words
    item_frequency = Counter(
        shingle for _, text in items for shingle in set(compute_shingles(text, width))
    )

    def weight(shingle):
        return 9 - max(item_frequency[shingle], 1).bit_length()

    def simhash_bits(shingles):
        hashes = mix_hashes(np.array(shingles, np.uint64))[:, None]
        signs = 2 * (hashes >> np.arange(64, dtype=np.uint64) & 1).astype(int) - 1
        return np.array([weight(shingle) for shingle in shingles]) @ signs > 0

    for doc_id, text in rows:
        doc_shingles = compute_shingles(text, width)
        for item_id, item_text in items:
            item_shingles = compute_shingles(item_text, width)
            matches = []
            for start in range(
                max(len(doc_shingles) - len(item_shingles), 0) + bool(doc_shingles)
            ):
                window = doc_shingles[start : start + len(item_shingles)]
                shingle_sets = (
                    set(window) & set(item_shingles),
                    set(window),
                    set(item_shingles),
                )
                shared_weight, *total_weights = (
                    sum(map(weight, shingle_set)) for shingle_set in shingle_sets
                )
                if (
                    similarity := 2 * shared_weight / sum(total_weights)
                ) >= config.similarity:
                    if (
                        distance := int(
                            (simhash_bits(window) != simhash_bits(item_shingles)).sum()
                        )
                    ) <= config.radius:
                        matches.append(
                            (
                                similarity,
                                distance,
                                start,
                                len(item_shingles) + width - 1,
                            )
                        )
            if matches:
                yield (doc_id, item_id, *max(matches, key=lambda match: match[0]))


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(shingle_words=2, similarity=0.6, radius=12, portion_entries=400),
    ],
    ids=["defaults", "loose, in portions"],
)
def test_indexed_search_with_pruning_matches_brute_force(spark, matching):
    rng, rows = random.Random(1), []
    for doc_id in range(96):
        words = ITEMS[doc_id % 8][1].split()
        for _ in range(doc_id // 24):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["edited"] * rng.randint(
                0, 1
            )
        prefix, suffix = (
            generate_text(rng.random(), rng.choice([0, 30])) for _ in range(2)
        )
        rows.append((doc_id, " ".join([prefix, *words, suffix])))
    expected = list(brute_force_matches(rows, ITEMS, matching))
    assert 24 < len(expected) < 96 and any(0 < match[3] for match in expected)
    actual = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, ITEMS), matching
    )
    assert_rows(actual, expected)


def test_finds_near_duplicates_regardless_of_hamming_distance(spark):
    # Synthetic items, and copies with one word replaced. Shingles shared across items are
    # down-weighted, which increases the relative weight of an edit.
    similar_items = [
        (100 + n, f"{generate_text('alike', 70)} answer{n}") for n in range(64)
    ]
    items = [*[(n, generate_text(f"item {n}", 30)) for n in range(4)], *similar_items]
    rows = []
    for _, text in items[:5]:
        words = text.split()
        for position in range(0, len(words), 3):
            rows.append(
                (
                    len(rows),
                    " ".join([*words[:position], "edited", *words[position + 1 :]]),
                )
            )
    expected = list(brute_force_matches(rows, items, MatchConfig(radius=64)))
    assert {match[0] for match in expected} == set(range(len(rows)))
    assert any(match[3] > 23 for match in expected)
    assert_rows(
        find_contamination(documents(spark, rows), make_benchmark_df(spark, items)),
        expected,
    )


def test_drops_reformatted_or_embedded_items_and_keeps_clean_rows(
    spark, without_broadcasts
):
    item = ITEMS[2][1]
    contaminated_rows = [
        (None, f"{generate_text(1)} {item}"),
        (51, item.upper().replace(" ", " |\n")),
        *[(60, f"“{item}”")] * 5,
        (61, f"{generate_text(2, 200_000)} {item}"),
        (62, f"{item} " * 400),
    ]
    clean_rows = [
        *EDGE_CASE_ROWS,
        (70, f"{INSTRUCTION} {generate_text(3)}"),
        (71, item[:90]),
        (72, item[90:]),
    ]
    items = [*ITEMS, ITEMS[2], (None, item), (20, None), (21, ""), (22, "one")]
    docs = with_conflicting_columns(documents(spark, [*clean_rows, *contaminated_rows]))
    result = drop_contaminated(
        docs, with_conflicting_columns(make_benchmark_df(spark, items))
    )
    clean_rows.remove((1, "one"))  # Exact match for item 22.
    assert result.columns == docs.columns and to_multiset(
        result.select("doc_id", "text")
    ) == to_multiset(clean_rows)


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(portion_entries=6)],
    ids=["defaults", "in portions"],
)
def test_items_shorter_than_a_shingle_require_full_match(spark, matching):
    # Synthetic benchmark items.
    short_texts = ["Zebra", "blue whale", "red fox den", "four old grey owls"]
    items = [ITEMS[0], *enumerate(short_texts, start=1), (5, "?!")]
    rows = [
        *items,
        (
            10,
            f"{generate_text(1, 7)} FOUR old, grey owls; red fox den, blue whale, zebra {ITEMS[0][1]}",
        ),
        *enumerate(
            ["zebras", "whale blue", "whale", "red fox", "four old grey hens"], start=20
        ),
    ]
    actual = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), matching
    )
    spans = {4: (7, 4), 3: (11, 3), 2: (14, 2), 1: (16, 1), 0: (17, 12)}
    self_matches = [(n, n, 1.0, 0, 0, n_words) for n, (_, n_words) in spans.items()]
    assert_rows(
        actual, [*self_matches, *[(10, n, 1.0, 0, *span) for n, span in spans.items()]]
    )


def test_large_benchmark_chunks_are_matched_against_candidate_documents_only(spark):
    contaminated_rows = [
        (100 + item_id, f"{generate_text(item_id)} {text}") for item_id, text in ITEMS
    ]
    clean_rows = [
        *EDGE_CASE_ROWS,
        *[(200 + n, generate_text(f"clean {n}")) for n in range(200)],
    ]
    docs = with_conflicting_columns(documents(spark, [*clean_rows, *contaminated_rows]))
    config = MatchConfig(portion_entries=500)
    match_portion = decontamination._match_portion
    with patch.object(
        decontamination, "_match_portion", wraps=match_portion
    ) as match_spy:
        actual = find_contamination(docs, make_benchmark_df(spark, ITEMS), config)
    assert [to_multiset(call.args[0]) for call in match_spy.call_args_list] == [
        to_multiset(contaminated_rows)
    ] * 2
    assert to_multiset(actual.select("doc_id", "item_id")) == to_multiset(
        (100 + n, n) for n, _ in ITEMS
    )


@pytest.mark.parametrize(("rows", "items"), [([], ITEMS), (ITEMS, [])])
def test_empty_tables(spark, rows, items):
    assert (
        find_contamination(
            documents(spark, rows), make_benchmark_df(spark, items)
        ).count()
        == 0
    )


def test_query_finds_all_exact_matches_without_false_positives(spark, medium_dir):
    texts = dict(read_rows(spark, medium_dir))
    items = dict(read_rows(spark, medium_dir, "benchmark", ["item_id", "text"]))
    exact_matches = {
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    }
    actual = set(
        to_multiset(
            queries.benchmark_leaks(spark, medium_dir).select("doc_id", "item_id")
        )
    )
    assert exact_matches and exact_matches <= actual
    for doc_id, item_id in actual - exact_matches:
        item_shingles = set(compute_shingles(items[item_id], 5))
        assert len(item_shingles & set(compute_shingles(texts[doc_id], 5))) > 0.7 * len(
            item_shingles
        )
