"""Detect exact and edited copies of benchmark items in training documents.

Texts are lowercased, stripped of punctuation and compared word by word. Every word trigram of an item is
a seed. The corpus is scanned once to extract the passages around seed matches. Only those passages are
shuffled: they are joined to the items on their seeds and then aligned against them.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil
from string import punctuation
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.llm.alignment import MATCH, Alignment, align
from stayweave.llm.batches import (
    build_list_array,
    apply_arrow_udf,
    apply_text_udf,
    ragged_range,
    build_struct_array,
)
from stayweave.llm.bit_filter import BitFilter
from stayweave.llm.corpus import (
    select_keyed_text,
    build_document_key,
    materialize_table,
)
from stayweave.llm.words import WHITE_SPACE, TokenizedTexts
from stayweave.operators.joins import broadcast_if_small, salted_join, tiled_join

_SEPARATORS = WHITE_SPACE + punctuation.encode()
# Non-ASCII whitespace and punctuation: Latin-1, the General Punctuation block, and CJK.
_UNICODE_SEPARATOR_PATTERN = (
    "[\u00a0¡«·»¿\u2000-\u206f\u3000-\u3003\uff01\uff0c\uff1a\uff1b\uff1f]"
)

_NGRAMS_TYPE = "array<struct<gram: bigint, position: int>>"
_PASSAGES_TYPE = (
    f"array<struct<first: int, words: array<bigint>, hits: {_NGRAMS_TYPE}>>"
)
_ALIGNMENTS_TYPE = "array<struct<score: int, start: int, stop: int>>"

# Every n-gram in the corpus is tested against the filter, so its false positive rate must be very low.
_FILTER_BITS_PER_NGRAM = 2**14


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for treating a passage as a copy of a benchmark item.

    The alignment must reach ``min_similarity`` of the item's perfect score, with that threshold clamped
    between the scores of ``fewest_words`` and ``enough_words`` matching words. A very short item must
    therefore appear in full, and a long quotation matches regardless of the item's length.

    Every n-gram of ``seed_words`` words is a seed, however many items or documents contain it. Frequency
    cannot distinguish a stock phrase from a shared or widely copied passage, so only the alignment decides.
    """

    seed_words: int = 3
    min_similarity: float = 0.5
    fewest_words: int = 8
    enough_words: int = 13

    def min_score(self, n_words: int) -> int:
        """Return the minimum alignment score required to match an item of ``n_words`` words."""
        required_words = min(
            max(self.min_similarity * n_words, self.fewest_words),
            self.enough_words,
            n_words,
        )
        return ceil(MATCH * required_words)


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``leaks`` from a ``benchmark`` of ``item_id`` and ``text``.

    A leak is the best alignment with one item: its ``item_id``, ``score``, ``similarity`` as a fraction of
    the perfect score, and ``start`` and exclusive ``stop`` word offsets. Leaks are sorted by descending score.

    On either side, texts that are null, empty or shorter than a seed never match. Items with identical
    words are deduplicated under their smallest id. Null ids are matched like any other. Duplicate rows get
    identical results, other columns are ignored, and an empty benchmark yields empty lists.
    """
    leaks = broadcast_if_small(_find_document_leaks(documents, benchmark, matching))
    joined = select_keyed_text(documents).join(leaks, "document", "left")
    return joined.select(
        "document.doc_id", F.coalesce("leaks", F.array()).alias("leaks")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, preserving all columns and duplicates among the rest."""
    key_col = f"leaked_{uuid4().hex}"
    contaminated = _find_document_leaks(documents, benchmark, matching).select(
        F.col("document").alias(key_col)
    )
    return documents.join(
        broadcast_if_small(contaminated),
        build_document_key(documents) == contaminated[key_col],
        "left_anti",
    )


def _find_document_leaks(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the ``leaks`` of each distinct contaminated ``document``."""
    texts = select_keyed_text(documents)
    items = _prepare_benchmark_items(benchmark, matching)
    seeds = materialize_table(
        items.select("item", F.inline("grams")).withColumnRenamed("position", "offset")
    )

    reach = 2 * (items.agg(F.max(F.size("words"))).first()[0] or 0)
    seed_filter = BitFilter.of(seeds.select("gram"), _FILTER_BITS_PER_NGRAM)
    extract_passages = partial(
        _extract_candidate_passages,
        length=matching.seed_words,
        seeds=seed_filter,
        reach=reach,
    )
    passages = materialize_table(
        texts.select(
            "document",
            F.inline(apply_text_udf(extract_passages, _PASSAGES_TYPE, "text")),
        )
    )
    passage_keys = ["document", "first"]
    hits = passages.select(*passage_keys, F.inline("hits"))
    seed_matches = tiled_join(
        hits,
        seeds,
        ["gram"],
        hits.groupBy("gram").count(),
        seeds.groupBy("gram").count(),
    )
    origins = F.sort_array(F.collect_set(F.col("position") - F.col("offset"))).alias(
        "origins"
    )
    pairs = salted_join(
        materialize_table(seed_matches.groupBy(*passage_keys, "item").agg(origins)),
        items.drop("grams"),
        ["item"],
    )
    candidates = F.collect_list(F.struct("item", "item_id", "words", "origins")).alias(
        "candidates"
    )
    candidate_passages = passages.drop("hits").join(
        pairs.groupBy(passage_keys).agg(candidates), passage_keys
    )

    alignments = apply_arrow_udf(
        partial(_align_candidates, matching=matching),
        _ALIGNMENTS_TYPE,
        "words",
        "candidates",
    )
    aligned = candidate_passages.select(
        *passage_keys,
        F.inline(F.arrays_zip("candidates", alignments)).alias("one", "found"),
    )
    leak = F.expr(
        f"""struct(one.item_id, found.score, found.score / ({MATCH} * size(one.words)) AS similarity,
                   first + found.start AS start, first + found.stop AS stop) AS leak"""
    )
    grouped_matches = aligned.where("found.score > 0").groupBy("document", "one.item")
    best_matches = grouped_matches.agg(
        F.min(F.struct(-F.col("found.score"), leak)).alias("best")
    )
    return materialize_table(
        best_matches.groupBy("document").agg(
            F.sort_array(F.collect_list("best"))["leak"].alias("leaks")
        )
    )


def _prepare_benchmark_items(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Deduplicate items by ``words``, keeping their ``grams`` and smallest id, and add a surrogate key ``item``."""
    parse = partial(_extract_words_and_ngrams, length=matching.seed_words)
    parsed = apply_text_udf(
        parse, f"words array<bigint>, grams {_NGRAMS_TYPE}", "text"
    ).alias("parsed")
    items = benchmark.select("item_id", parsed).groupBy("parsed.words", "parsed.grams")
    items = items.agg(F.min("item_id").alias("item_id"))
    return materialize_table(items.withColumn("item", F.monotonically_increasing_id()))


def _tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_SEPARATOR_PATTERN, " "
        ),
        _SEPARATORS,
    )


def _hash_ngrams(
    words: TokenizedTexts, length: int, ngram_filter: BitFilter | None = None
) -> list[np.ndarray]:
    """Return the text index, start word index and hash of each n-gram that passes the optional filter."""
    text_indices, ngram_starts = words.windows(length)
    ngram_hashes = words.run_hashes(ngram_starts, length).view(np.int64)
    selected = slice(None)
    if ngram_filter is not None:
        selected = np.flatnonzero(ngram_filter.passes(ngram_hashes))
    return [text_indices[selected], ngram_starts[selected], ngram_hashes[selected]]


def _extract_words_and_ngrams(texts: pa.Array, length: int) -> pa.StructArray:
    words = _tokenize_normalized(texts)
    text_indices, ngram_starts, ngram_hashes = _hash_ngrams(words, length)
    ngrams = build_struct_array(
        gram=ngram_hashes,
        position=(ngram_starts - words.firsts[text_indices]).astype(np.int32),
    )
    return build_struct_array(
        words=build_list_array(
            words.hashes.view(np.int64), words.windows(1)[0], len(texts)
        ),
        grams=build_list_array(ngrams, text_indices, len(texts)),
    )


def _extract_candidate_passages(
    texts: pa.Array, length: int, seeds: BitFilter, reach: int
) -> pa.ListArray:
    """Extract the spans within ``reach`` words of a seed match, merging spans that overlap."""
    words = _tokenize_normalized(texts)
    text_indices, ngram_starts, ngram_hashes = _hash_ngrams(words, length, seeds)
    is_new_passage = (np.diff(text_indices, prepend=-1) > 0) | (
        np.diff(ngram_starts, prepend=0) > 2 * reach
    )
    hit_passage_ids = np.cumsum(is_new_passage) - 1
    text_indices = text_indices[is_new_passage]
    starts = np.maximum(
        ngram_starts[is_new_passage] - reach, words.firsts[text_indices]
    )
    stops = np.minimum(
        ngram_starts[np.roll(is_new_passage, -1)] + reach,
        (words.firsts + words.counts)[text_indices],
    )
    word_passage_ids, offsets = ragged_range(stops - starts)
    hits = build_struct_array(
        gram=ngram_hashes,
        position=(ngram_starts - starts[hit_passage_ids]).astype(np.int32),
    )
    passages = build_struct_array(
        first=(starts - words.firsts[text_indices]).astype(np.int32),
        words=build_list_array(
            words.hashes[starts[word_passage_ids] + offsets].view(np.int64),
            word_passage_ids,
            len(starts),
        ),
        hits=build_list_array(hits, hit_passage_ids, len(starts)),
    )
    return build_list_array(passages, text_indices, len(texts))


def _align_candidates(
    passages: pa.ListArray, candidates: pa.ListArray, matching: MatchConfig
) -> pa.ListArray:
    flat_candidates, (passage_indices, _) = candidates.flatten(), ragged_range(
        candidates.value_lengths().to_numpy()
    )
    alignments = np.zeros((3, len(flat_candidates)), np.int32)
    for i, (item, origins) in enumerate(
        zip(flat_candidates.field("words"), flat_candidates.field("origins"))
    ):
        passage = passages[passage_indices[i]].values.to_numpy()
        alignments[:, i] = _find_best_alignment(
            item.values.to_numpy(), passage, origins.as_py(), matching
        )
    return build_list_array(
        build_struct_array(**dict(zip(Alignment._fields, alignments))),
        passage_indices,
        len(passages),
    )


def _find_best_alignment(
    item: np.ndarray, passage: np.ndarray, origins: list[int], matching: MatchConfig
) -> Alignment:
    """Return the best alignment at the seeded offsets, padded by the item's length on each side for insertions."""
    windows = []
    for origin in origins:
        start = max(origin - len(item), 0)
        stop = origin + 2 * len(item)
        if windows and start <= windows[-1][1]:
            start, _ = windows.pop()
        windows.append((start, stop))
    best = Alignment(0, 0, 0)
    for start, stop in windows:
        if alignment := align(
            item,
            passage[start:stop],
            max(matching.min_score(len(item)), best.score + 1),
        ):
            best = Alignment(
                alignment.score, start + alignment.start, start + alignment.stop
            )
    return best
