"""Test both substring deduplication methods against a naive sliding-window implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stayweave.llm import batches
from stayweave.llm.repeats import SamplingConfig
from stayweave.llm.sparse_suffixes import remove_repeated_passages
from stayweave.llm.super_kmers import remove_repeated_windows
from stayweave.llm.words import TokenizedTexts
from tests.llm.support import replace_words, generate_words, table, text

parametrize_methods = pytest.mark.parametrize(
    "remove", [remove_repeated_windows, remove_repeated_passages]
)


def split(value):
    return tuple((value or "").encode().split())


def reference_remove_repeats(rows, window_size):
    def get_windows(words):
        return [
            (start, words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, value in rows:
        for _, passage in get_windows(split(value)) if doc_id is not None else []:
            min_doc_ids[passage] = min(min_doc_ids.get(passage, doc_id), doc_id)
    for doc_id, value in rows:
        words = split(value)
        candidate_windows = get_windows(words) if doc_id is not None else []
        duplicate_starts = [
            start
            for start, passage in candidate_windows
            if min_doc_ids[passage] < doc_id
        ]
        removed_positions = {
            i for start in duplicate_starts for i in range(start, start + window_size)
        }
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, value is None, remaining_words, len(words), len(
            removed_positions
        ), sorted(removed_positions)


def assert_matches_reference(remove, spark, rows, sampling):
    result = remove(table(spark, rows), sampling).collect()
    actual = [
        (
            doc_id,
            value is None,
            split(value),
            *counts,
            [i for span in spans for i in range(*span)],
        )
        for doc_id, value, *counts, spans in result
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_remove_repeats(rows, sampling.window), key=repr
    )
    return {row.doc_id: row for row in result}


@parametrize_methods
def test_keeps_repeated_fifty_word_passages_only_in_first_document(spark, remove):
    passage = generate_words(1, 80)
    long_doc = generate_words(2, 60_000)
    rows = [
        (-5, text(generate_words(3, 30), passage)),
        (1, "Before\tit\n" + "\r\n ".join(passage[:50]) + "\n\nafter  it "),
        (2, text(passage[:49], generate_words(4, 20))),
        (3, text(passage).upper()),
        *[(4, text(passage))] * 2,
        (4, text(generate_words(5, 70))),
        (5, text(generate_words(6, 60) * 2)),
        (6, text(long_doc)),
        (2**40, text(replace_words(long_doc, range(0, 60_000, 4000)))),
        (7, "la " * 400),
        (8, "la " * 170 + "end"),
        (9, None),
        (10, ""),
        (11, " \n\x0b"),
        (12, text(passage).replace(" ", "\xa0", 40)),
        (None, text(passage)),
    ]
    cleaned = assert_matches_reference(remove, spark, rows, SamplingConfig())
    assert (cleaned[1].text, cleaned[1].removed) == (
        "Before\tit\nafter  it ",
        [(2, 52)],
    )
    assert [cleaned[doc_id].n_removed for doc_id in (2, 3, 5, 8, None)] == [
        0,
        0,
        0,
        170,
        0,
    ]


@parametrize_methods
def test_splitting_hot_minimisers_across_buckets_preserves_results(
    spark, as_if_huge, remove
):
    rng = random.Random(7)
    vocabulary = ["a", "a\x01", "ab", "é"]
    rows = [
        (n // 2, text(rng.choices(vocabulary, k=rng.randrange(60)))) for n in range(150)
    ]
    cleaned = assert_matches_reference(
        remove, spark, rows, SamplingConfig(window=7, minimiser_words=2, bucket_rows=40)
    )
    assert (
        0
        < sum(row.n_removed for row in cleaned.values())
        < sum(row.n_words for row in cleaned.values())
    )


@parametrize_methods
def test_empty_input_returns_no_rows(spark, remove):
    assert assert_matches_reference(remove, spark, [], SamplingConfig()) == {}


def test_rejects_minimiser_longer_than_window():
    with pytest.raises(ValueError):
        SamplingConfig(window=10)


@given(
    st.lists(
        st.none() | st.text("ab \n\x0c\0é ", max_size=90) | st.text("ab", min_size=30)
    )
)
def test_tokens_and_hashes_match_whitespace_split(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [split(value) for value in texts]
    all_words = [word for words in expected for word in words]
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert [tokenized.passage(i, 1) for i in range(len(all_words))] == all_words
    assert (
        len(set(all_words))
        == len(set(tokenized.hashes))
        == len(set(zip(all_words, tokenized.hashes)))
    )


def test_rebatch_by_key_never_splits_a_group_across_batches(monkeypatch):
    monkeypatch.setattr(batches, "_PIECE_ROWS", 3)
    input_batch = pa.record_batch({"key": np.repeat(np.arange(6), [1, 7, 2, 1, 1, 4])})
    keys_per_batch = [
        batch["key"].to_pylist()
        for batch in batches.rebatch_by_key([input_batch[:5], input_batch[5:]], "key")
    ]
    assert sum(keys_per_batch, []) == input_batch["key"].to_pylist()
    assert sum(len(set(keys)) for keys in keys_per_batch) == 6
