"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stayweave.llm import near_duplicates
from stayweave.llm.minhash import LshConfig
from stayweave.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.support import replace_words, generate_words, table, text
from tests.support import collect_sorted_rows


def brute_force_near_duplicates(rows):
    tokenized_docs = [
        tuple((value or "").encode().lower().split()) for _, value in rows
    ]
    shingle_sets = [
        {words[i : i + 5] for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized_docs
    ]
    clusters = [{i} for i in range(len(rows))]
    eligible_indices = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if shingle_sets[i] and doc_id is not None
    ]
    for a, b in combinations(eligible_indices, 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if 100 * n_shared >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    for (doc_id, _), shingles, members in zip(rows, shingle_sets, clusters):
        cluster_id = min(rows[member][0] for member in members)
        yield doc_id, len(shingles), cluster_id, doc_id == cluster_id


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_PROBES", 6)
    rng = random.Random(3)
    original = generate_words(1, 120)
    passage = generate_words(2, 60)
    story = generate_words(3, 500)
    long_doc = generate_words(4, 40_000)
    borderline_doc = generate_words(5, 44)
    texts = [
        *(
            text(replace_words(original, rng.sample(range(120), n % 8)))
            for n in range(120)
        ),
        *(text(passage, generate_words(100 + n, n % 25)) for n in range(60)),
        *(text(story[start : start + 100]) for start in range(0, 400, 11)),
        *(text(borderline_doc[:length]) for length in (44, 34, 26)),
        *(text(long_doc), text(replace_words(long_doc, range(0, 40_000, 100)))),
        *(
            "One two",
            "one\n TWO",
            "two one",
            "été",
            "ÉTÉ",
            "la " * 9,
            "la " * 90,
            "",
            " ",
            None,
            None,
        ),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (1, text(generate_words(6, 30))),
        (None, text(original)),
    ]
    assert Counter(
        collect_sorted_rows(cluster_near_duplicates(table(spark, rows)))
    ) == Counter(brute_force_near_duplicates(rows))


def test_keeps_exactly_one_unmodified_row_per_cluster(spark):
    words = generate_words(1, 100)
    duplicate_rows = [
        (3, text(words)),
        (3, text(words)),
        (3, text(replace_words(words, [9]))),
        (8, text(words[:-3])),
    ]
    documents = table(
        spark, [*duplicate_rows, (5, None), (6, ""), (7, "short"), (None, "short")]
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (None,),
        (3,),
        (5,),
        (6,),
        (7,),
    ]
    assert set(collect_sorted_rows(deduplicated)) <= set(collect_sorted_rows(documents))


def test_half_key_collisions_follow_binomial_distribution():
    lsh_config = LshConfig()
    pairs = [
        (generate_words(seed, 44), generate_words(seed, 34)) for seed in range(2000)
    ]
    sketches = lsh_config._sketches(
        pa.array([text(words) for pair in pairs for words in pair])
    )
    half_keys = sketches.field("halves").flatten().to_numpy().reshape(len(pairs), 2, -1)
    n_collisions = (half_keys[:, 0] == half_keys[:, 1]).sum(axis=1)
    collision_prob = 0.75**lsh_config.hashes_per_half
    assert np.mean(n_collisions) == pytest.approx(
        lsh_config.half_keys * collision_prob, rel=0.02
    )
    assert np.var(n_collisions) == pytest.approx(
        lsh_config.half_keys * collision_prob * (1 - collision_prob), rel=0.1
    )
    assert n_collisions.min() >= 2 and lsh_config.miss_probability(0.75) < 5e-6
