from collections import Counter
from itertools import permutations

import pyarrow as pa

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    with_conflicting_columns,
    documents,
    generate_text,
    read_rows,
    split_text_words,
)
from tests.support import assert_matches_sql, get_physical_plan
from tillscope.llm import queries, queries_sql, text_measures
from tillscope.llm.quality_rules import (
    RULES,
    Profile,
    drop_rejected,
    apply_rules,
    profile_rules,
    run_cascade,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Each text is deliberately corrupted to fail exactly one rule.
FAILING_TEXTS = {
    "too_short": generate_text(1, 49),
    "repetitive": f"{generate_text(2, 40)} ".replace("\n", " ") * 2,
    "symbols": generate_text(3).replace(" ", "# "),
    "shouting": generate_text(4).upper(),
    "repeated_lines": generate_text(5, 200).replace("\n", " ") + "\nmenu" * 5,
    "word_length": generate_text(6).replace(" ", "x" * 20 + " "),
}


def reference_counts(text):
    words = split_text_words(text)
    lines = [line for line in (text or "").split("\n") if split_text_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_counts_match_python_reference(spark):
    rows = [*EDGE_CASE_ROWS, *enumerate(FAILING_TEXTS.values())]
    rows += [(9, "a b\n\n \n\na b\r\na b\na b c"), (9, "b c")]
    result_df = apply_rules(
        with_conflicting_columns(documents(spark, rows), "Kept", "n_words"),
        report=COUNT_COLUMNS,
    )
    assert to_multiset(result_df.select("doc_id", *COUNT_COLUMNS)) == to_multiset(
        (n, *reference_counts(t)) for n, t in rows
    )
    assert get_physical_plan(result_df.filter("kept")).count("ArrowEvalPython") == 1


def test_repeat_count_is_exact_with_millions_of_distinct_words():
    text = " ".join(map(str, range(2_200_000))) + " 7 8 9 10"
    assert text_measures.repeats(pa.array([text]))["n_repeat_words"].tolist() == [8]


def test_each_rule_rejects_its_failing_text_regardless_of_order():
    texts = pa.array([*FAILING_TEXTS.values(), generate_text(7, 50)])
    for rules in list(permutations(RULES))[::37]:
        assert run_cascade(rules, [], texts).field("rejected_by").to_pylist() == [
            *FAILING_TEXTS,
            None,
        ]


def test_cascade_short_circuits_on_rejected_text(monkeypatch):
    measured_texts = []

    def spy(texts):
        measured_texts.extend(texts.to_pylist())
        return text_measures.repeats(texts)

    monkeypatch.setitem(text_measures.MEASURE_BY_COLUMN, "n_repeat_words", spy)
    run_cascade(RULES, [], pa.array(["short", generate_text(8), ""]))
    assert measured_texts == [generate_text(8)]


def test_rules_are_ordered_by_marginal_rejections_per_marginal_cost():
    seconds = {
        "words": 2.0,
        "repeats": 10.0,
        "symbols": 1.0,
        "capitals": 2.0,
        "lines": 1.0,
    }
    failures = {
        frozenset({"symbols", "repeated_lines"}): 30,
        frozenset({"symbols"}): 1,
        frozenset({"repetitive"}): 40,
        frozenset({"too_short"}): 20,
        frozenset({"word_length"}): 1,
    }
    order = [rule.name for rule in Profile(seconds, failures).order(RULES)]
    assert (
        order
        == "repeated_lines too_short word_length repetitive symbols shouting".split()
    )


def test_rules_are_profiled_on_a_sample(spark):
    rows = [
        (n, FAILING_TEXTS["symbols"] if n % 2 else generate_text(n))
        for n in range(1_000)
    ]
    profile = profile_rules(documents(spark, rows), sample_rows=200)
    assert set(profile.failures) == {frozenset(), frozenset({"symbols"})}
    assert (
        150 < sum(profile.failures.values()) < 250 and min(profile.seconds.values()) > 0
    )
    assert profile.order(RULES)[0].name == "symbols"


def test_filtering_keeps_valid_rows_unchanged(spark):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *enumerate(FAILING_TEXTS.values())]), "kept"
    )
    valid_rows = [
        row
        for row in docs.collect()[: len(EDGE_CASE_ROWS)]
        if len(set(split_text_words(row.text))) >= 50
    ]
    assert to_multiset(drop_rejected(docs)) == to_multiset(valid_rows)
    assert apply_rules(documents(spark, [])).count() == 0


def test_query_matches_reference_sql_and_labels(spark, medium_dir):
    result_df = queries.rule_verdicts(spark, medium_dir)
    assert_matches_sql(result_df, medium_dir, queries_sql.RULE_VERDICTS)
    labels = dict(read_rows(spark, medium_dir, "labels", ["doc_id", "quality"]))
    labeled_rows = [
        row
        for row in result_df.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(row.kept == labels[row.doc_id] for row in labeled_rows) > 0.99 * len(
        labeled_rows
    )
