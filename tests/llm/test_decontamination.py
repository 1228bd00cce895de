"""Test decontamination on edited copies of synthetic benchmark items against brute-force alignment."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stayweave.llm.alignment import GAP, MATCH, MISMATCH, align
from stayweave.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from tests.llm.support import replace_words, generate_words, table, text
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"
STOCK_PHRASE = "which of the following".split()


def reference_alignment_score(item, passage):
    prev_row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        row = [0]
        for passage_word, diagonal, up in zip(passage, prev_row, prev_row[1:]):
            row.append(
                max(
                    0,
                    diagonal + (MATCH if item_word == passage_word else MISMATCH),
                    up + GAP,
                    row[-1] + GAP,
                )
            )
        prev_row, best_score = row, max(best_score, *row)
    return best_score


@given(*[st.lists(st.integers(0, 3), max_size=25)] * 2, st.integers(1, 20))
def test_alignment_matches_reference_smith_waterman(item, passage, min_score):
    alignment = align(np.array(item), np.array(passage), min_score)
    expected_score = reference_alignment_score(item, passage)
    if expected_score < min_score:
        assert alignment is None
    else:
        assert (
            alignment.score
            == expected_score
            == reference_alignment_score(
                item, passage[alignment.start : alignment.stop]
            )
        )


def test_detects_edited_and_frequently_copied_items_but_not_stock_phrases(spark):
    items = [STOCK_PHRASE + generate_words(n, 12 + 2 * n) for n in range(12)] + [
        generate_words(12, 5)
    ]
    filler = generate_words(50, 40)
    leaked_item = items[9]
    texts = [
        filler + leaked_item + filler,
        filler + replace_words(leaked_item, range(3, 99, 4)),
        [word for i, word in enumerate(leaked_item) if i % 6] + filler,
        leaked_item[:12] + filler[:6] + leaked_item[12:],
        leaked_item[18:] + leaked_item[:18],
        leaked_item[10:17] + filler,
        items[12] + generate_words(51, 300) + items[3] + items[4],
        items[12][:4] + filler,
        *(
            generate_words(100 + n, 9) + STOCK_PHRASE + generate_words(200 + n, 9)
            for n in range(30)
        ),
        *(
            generate_words(300 + n, 9) + replace_words(items[1], range(3, 99, 4))
            for n in range(30)
        ),
    ]
    benchmark = table(spark, enumerate(map(text, items)), ITEMS_SCHEMA)
    leaks = dict(
        collect_sorted_rows(
            find_leaks(table(spark, enumerate(map(text, texts))), benchmark)
        )
    )
    for doc_id, words in enumerate(texts):
        scores = (
            (item_id, reference_alignment_score(item, words))
            for item_id, item in enumerate(items)
        )
        expected = [
            (item_id, score)
            for item_id, score in scores
            if score >= MatchConfig().min_score(len(items[item_id]))
        ]
        assert sorted(leak[:2] for leak in leaks[doc_id]) == expected
    assert leaks[0] == [(9, 68, 1.0, 40, 74)]
    assert [leak[0::3] for leak in leaks[6]] == [(4, 327), (3, 305), (12, 0)]
    assert [len(leaks[doc_id]) for doc_id in (1, 2, 3, 4, 5, 7, 8, 40)] == [
        1,
        1,
        1,
        1,
        0,
        0,
        0,
        1,
    ]


@pytest.mark.parametrize("n_copies", [1, 2, 1000])
def test_detects_single_seed_match_regardless_of_frequency(spark, n_copies):
    # The item and its edited copies are synthetic. Their only shared seed is the first three words.
    item = generate_words(1, 38)
    edited_item = replace_words(item, range(3, 38, 3))
    texts = [
        text(generate_words(100 + n, 9), edited_item, generate_words(5000 + n, 9))
        for n in range(n_copies)
    ]
    documents = table(
        spark,
        enumerate(
            [*texts, text(generate_words(2, 9), item[:3], generate_words(3, 40))]
        ),
    )
    leaks = dict(
        collect_sorted_rows(
            find_leaks(documents, table(spark, [(7, text(item))], ITEMS_SCHEMA))
        )
    )
    assert leaks.pop(n_copies) == []
    assert [[leak[:2] for leak in doc_leaks] for doc_leaks in leaks.values()] == [
        [(7, 40)]
    ] * n_copies


@pytest.mark.parametrize("n_items", [8, 9, 100])
def test_detects_passage_shared_by_many_items(spark, as_if_huge, n_items):
    # The items and the exact, edited and partial quotations are synthetic.
    shared_passage = generate_words(1, 30)
    items = [shared_passage + generate_words(100 + n, 15) for n in range(n_items)]
    quotations = [
        shared_passage,
        replace_words(shared_passage, range(3, 30, 3)),
        shared_passage[:12],
    ] * 3
    texts = [
        generate_words(10 + n, 9) + words + generate_words(30 + n, 9)
        for n, words in enumerate(quotations)
    ]
    benchmark = table(spark, enumerate(map(text, items)), ITEMS_SCHEMA)
    leaks = dict(
        collect_sorted_rows(
            find_leaks(table(spark, enumerate(map(text, texts))), benchmark)
        )
    )
    assert [len(leaks[doc_id]) for doc_id in range(9)] == [n_items, n_items, 0] * 3
    for doc_id, words in enumerate(texts):
        assert all(
            score == reference_alignment_score(items[item_id], words)
            for item_id, score, *_ in leaks[doc_id]
        )


def test_drop_contaminated_handles_edge_cases_and_ignores_case_and_punctuation(
    spark, as_if_huge
):
    item = generate_words(1, 20)
    null_id_item = generate_words(2, 20)
    items = [
        (1, text(item)),
        (1, text(item)),
        (2, None),
        (3, ""),
        (4, "too short"),
        (None, text(null_id_item)),
    ]
    long_doc = generate_words(3, 100_000)
    quoted_text = "“" + "”, ".join(item).upper()
    clean_rows = [
        (None, "too short"),
        (1, None),
        (2, ""),
        (3, "clean"),
        (3, "clean"),
        (4, text(long_doc)),
    ]
    contaminated_rows = [
        (3, quoted_text),
        (None, text(null_id_item)),
        *[(5, text(long_doc, item))] * 2,
    ]
    documents = table(spark, clean_rows + contaminated_rows)
    decontaminated = drop_contaminated(documents, table(spark, items, ITEMS_SCHEMA))
    assert (
        decontaminated.dtypes == documents.dtypes
        and collect_sorted_rows(decontaminated, "doc_id", "text") == clean_rows
    )


def test_empty_benchmark_yields_no_leaks(spark):
    assert collect_sorted_rows(
        find_leaks(
            table(spark, [(1, text(generate_words(1, 9)))]),
            table(spark, [], ITEMS_SCHEMA),
        )
    ) == [(1, [])]
