"""Test rule statistics against a naive implementation, and both quality models on unseen rows."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayweave.llm import rule_statistics
from stayweave.llm.isolation_forest import IsolationForest
from stayweave.llm.positive_unlabelled import fit_positive_unlabelled
from stayweave.llm.quality import QualityClassifier, apply_quality_rules
from tests.llm.support import generate_words, table, text
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"
PIECES = ["a ", "b ", "a\n", "\n", "#", "é😀", "\r", "\xa0"]
EDGE_CASE_ROWS = [
    (1000, None),
    (1001, ""),
    *[(1002, text(generate_words(0, 50_000)))] * 2,
    (None, text(generate_words(1, 90))),
]


def is_junk(doc_id):
    return doc_id % 5 == 0


@pytest.fixture(scope="module")
def documents(spark):
    # Deliberately corrupt every fifth document with symbols or all-caps text.
    corruption_fns = ["{}$$$".format, lambda word: f"{word.upper()}!!"]
    texts = (
        map(corruption_fns[n % 2] if is_junk(n) else str, generate_words(n, 60 + n))
        for n in range(400)
    )
    return table(spark, [*enumerate(map(text, texts)), *EDGE_CASE_ROWS])


@given(st.lists(st.none() | st.lists(st.sampled_from(PIECES)).map("".join)))
def test_batch_counts_match_naive_implementation(texts):
    for value, counts in zip(
        texts,
        rule_statistics._compute_batch_counts(pa.array(texts, pa.string())).to_pylist(),
    ):
        data = (value or "").encode()
        words, lines = data.split(), [
            line for line in data.split(b"\n") if line.split()
        ]
        trigrams = list(zip(words, words[1:], words[2:]))
        repeated_positions = {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigrams.count(trigram) > 1
            for offset in range(3)
        }
        assert counts["n_words"] == len(words)
        assert counts["word_chars"] == sum(len(word.decode()) for word in words)
        assert counts["n_symbols"] == data.count(b"#")
        assert counts["n_dup_lines"] == sum(
            line in lines[:i] for i, line in enumerate(lines)
        )
        assert counts["n_repeat_words"] == len(repeated_positions)


def test_pu_learning_recovers_class_prior_and_decision_boundary(spark):
    rng = np.random.default_rng(0)
    is_positive = rng.random(4000) < 0.3
    signal = rng.normal(4.0 * is_positive - 2, 0.7)
    noise = rng.normal(size=4000)
    features = np.column_stack([signal, noise, np.ones(4000)])
    is_labelled = is_positive & (rng.random(4000) < 0.4)
    train_df = table(
        spark,
        zip(features.tolist(), is_labelled.tolist()),
        "features array<double>, trusted boolean",
    )
    model = fit_positive_unlabelled(train_df, 3)
    assert model.prior == pytest.approx(0.3, abs=0.03)
    assert np.mean((features @ model.weights >= 0) == is_positive) > 0.98


def test_classifier_drops_junk_and_scores_edge_case_rows(spark, documents):
    positive_labels = [(n, 1) for n in range(0, 400, 3) if not is_junk(n)]
    classifier = QualityClassifier.fit(
        documents,
        table(
            spark,
            [*positive_labels, *positive_labels, (None, 1), (-1, 1)],
            LABELS_SCHEMA,
        ),
    )
    filtered = classifier.keep_good(documents)
    assert filtered.dtypes == documents.dtypes
    doc_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(filtered, "doc_id")
        if doc_id not in (1000, 1001)
    ]
    assert doc_ids == [None, *(n for n in range(400) if not is_junk(n)), 1002, 1002]
    scores = dict(
        collect_sorted_rows(
            documents, "doc_id", classifier.score("text").alias("score")
        )
    )
    assert scores[1000] == scores[1001] and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_classifier_gives_neutral_scores_without_positive_labels(spark, documents):
    classifier = QualityClassifier.fit(documents, table(spark, [], LABELS_SCHEMA))
    assert set(
        collect_sorted_rows(documents, classifier.score("text").alias("score"))
    ) == {(0.5,)}


def test_isolation_forest_rejects_junk_that_passes_base_rules(spark, documents):
    labels = [
        *((n, int(not is_junk(n))) for n in range(0, 400, 3)),
        (1, None),
        (None, 0),
        (2, 0),
        (2, 1),
    ]
    boundary_texts = [text(generate_words(2, 49)), text(generate_words(2, 50))]
    boundary_texts += [text(["la"] * n, generate_words(3, 60 - n)) for n in (30, 31)]
    documents = documents.unionByName(table(spark, enumerate(boundary_texts, 2000)))
    result = apply_quality_rules(
        documents, table(spark, labels, LABELS_SCHEMA), n_trees=40
    )
    rows = collect_sorted_rows(result, "doc_id", "base_failed", "kept")
    assert len(rows) == documents.count()
    assert [doc_id for doc_id, base_failed, _ in rows if base_failed] == [
        1000,
        1001,
        2000,
        2003,
    ]
    assert not any(base_failed and is_kept for _, base_failed, is_kept in rows)
    assert (
        np.mean([is_kept != is_junk(doc_id) for doc_id, _, is_kept in rows[1:401]])
        >= 0.98
    )


def test_only_base_rules_apply_with_empty_labels_or_input(spark, documents):
    labels = table(spark, [], LABELS_SCHEMA)
    assert (
        apply_quality_rules(documents, labels)
        .where(F.col("kept") == F.col("base_failed"))
        .isEmpty()
    )
    assert apply_quality_rules(table(spark, []), labels).isEmpty()


def test_anomaly_score_increases_with_distance_from_training_sample():
    sample = np.random.default_rng(0).normal(0.3, 0.03, (1000, 2))
    scores = IsolationForest.grow(sample, 30, 128).scores(
        np.array([[0.3, x] for x in (0.3, 0.36, 0.5, 0.9)])
    )
    assert scores[0] < 0.5 and np.all(np.diff(scores) > 0) and scores[-1] <= 1
