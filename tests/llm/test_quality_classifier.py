import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, xxhash64

from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    with_conflicting_columns,
    documents,
    generate_text,
    read_rows,
)
from tillscope.llm import quality_classifier, queries
from tillscope.llm.quality_classifier import FtrlConfig, HashedNgrams, score, train
from tillscope.sources.tables import create_literal_table


def example(doc_id):
    """Every third text is deliberately corrupted for the test."""
    words = generate_text(doc_id, 40).split()
    corrupted_text = " ".join(
        word.upper() + "!!" if doc_id % 2 else f"{word} " * 4 for word in words
    )
    return (
        (doc_id, corrupted_text, 0) if doc_id % 3 == 0 else (doc_id, " ".join(words), 1)
    )


EXAMPLES = [example(doc_id) for doc_id in range(120)]
TEXTS = [(doc_id, text) for doc_id, text, _ in EXAMPLES]


def make_labels_df(spark, examples):
    rows = [(doc_id, label) for doc_id, _, label in examples]
    return create_literal_table(spark, rows, "doc_id long, label int")


def test_one_epoch_matches_published_ftrl_update_rule(spark):
    docs = documents(spark, TEXTS[:20])
    config = FtrlConfig()
    features = HashedNgrams(bits=10)
    model = train(docs, make_labels_df(spark, EXAMPLES), epochs=1, features=features)
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        thresholded = math.copysign(max(abs(z[i]) - config.l1, 0), z[i])
        return -thresholded / (
            (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        )

    for (doc_id,) in docs.orderBy(xxhash64("doc_id")).select("doc_id").collect():
        _, text, label = EXAMPLES[doc_id]
        vector = dict(zip(*features.vectoriser()(pa.array([text]))[:2]))
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * x for i, x in vector.items())))
            - label
        )
        for i, x in vector.items():
            sigma = (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / config.alpha
            z[i] += error * x - sigma * compute_weight(i)
            n[i] += (error * x) ** 2
    assert model.weights == pytest.approx(
        [compute_weight(i) for i in range(1024)], abs=1e-6
    )


def test_model_trained_across_tasks_scores_held_out_and_edge_case_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(quality_classifier, "_EXAMPLES_PER_TASK", 30)
    docs = with_conflicting_columns(
        documents(spark, [*TEXTS[60:], *EDGE_CASE_ROWS]), "score"
    )
    noisy_examples = [
        (None, "", 1),
        (50, "", None),
        (51, "", 0),
        (51, "", 1),
        (-3, "", 1),
        (999, "", 0),
    ]
    model = train(
        docs,
        make_labels_df(spark, [*EXAMPLES[60:], *EXAMPLES[60:70], *noisy_examples]),
        epochs=2,
    )

    predictions_df = score(documents(spark, TEXTS[:60]), model).select(
        "doc_id", col("score") > 0.5
    )
    assert to_multiset(predictions_df) == to_multiset(
        (doc_id, label == 1) for doc_id, _, label in EXAMPLES[:60]
    )
    scored_rows = score(docs, model).select("text", "score").collect()
    assert len(scored_rows) == 60 + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len(set(scored_rows)) == len({row.text for row in scored_rows})
    intercept_score = 1 / (1 + math.exp(-model.weights[0]))
    assert [row.score for row in scored_rows if not row.text] == pytest.approx(
        [intercept_score] * 3
    )


def test_max_examples_limits_training_sample(spark):
    docs = documents(spark, TEXTS)
    sample = docs.orderBy(xxhash64("doc_id")).limit(10).collect()
    capped_model = train(
        docs, make_labels_df(spark, EXAMPLES), max_examples=10, epochs=1
    )
    expected_model = train(
        docs, make_labels_df(spark, [EXAMPLES[row.doc_id] for row in sample]), epochs=1
    )
    assert np.array_equal(capped_model.weights, expected_model.weights)


def test_model_round_trip_preserves_scores(spark, tmp_path):
    docs = documents(spark, TEXTS[:20])
    features = HashedNgrams(longest=3, bits=12)
    model = train(docs, make_labels_df(spark, EXAMPLES), epochs=1, features=features)
    quality_classifier.save_model(spark, model, f"{tmp_path}/model")
    loaded_model = quality_classifier.load_model(spark, f"{tmp_path}/model")
    assert to_multiset(score(docs, loaded_model)) == to_multiset(score(docs, model))


def test_empty_tables(spark):
    model = train(documents(spark, []), make_labels_df(spark, []))
    assert score(documents(spark, []), model).count() == 0
    assert score(documents(spark, TEXTS[:1]), model).first().score == 0.5


def test_query_is_accurate_on_held_out_fold(spark, medium_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, medium_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % key) % 5 == 0)
        for key, row in rows_by_id.items()
    )
    labels = read_rows(spark, medium_dir, "labels", ["doc_id", "quality"])
    held_out = [
        (rows_by_id[doc_id], label)
        for doc_id, label in labels
        if rows_by_id[doc_id].held_out
    ]
    is_positive = np.array([label == 1 for _, label in held_out])
    assert brute_force.roc_auc([row.score for row, _ in held_out], is_positive) > 0.98
    assert np.mean([row.predicted == label for row, label in held_out]) > 0.97
