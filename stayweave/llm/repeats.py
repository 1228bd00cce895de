"""Shared logic for the two substring deduplication operators.

The minimiser of a word window is its n-gram with the smallest hash. Identical windows have identical
minimisers, so only excerpts that share a minimiser need to be compared, and an excerpt whose
minimiser appears in no other document does not need to be shuffled.

To handle skew, a minimiser that is too frequent for one bucket is salted across several. Each bucket
deduplicates locally and emits 128-bit digests of its first occurrences, and a final aggregation on
those digests finds duplicates across buckets.
"""

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.llm.batches import (
    build_list_array,
    map_arrow_batches,
    apply_text_udf,
    build_struct_array,
    rebatch_by_key,
)
from stayweave.llm.corpus import DOCUMENT_KEY_TYPE, select_keyed_text, materialize_table
from stayweave.llm.words import TokenizedTexts, split_words
from stayweave.operators.joins import salted_join

_MATCHES_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, start int, stop int, digest binary"
_CLEANED_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: int, stop: int>>"
_POSITION_MASK = 2**32 - 1


@dataclass(frozen=True)
class SamplingConfig:
    """Sampling settings. ``window`` is the minimum duplicate length in words; the rest only affect performance."""

    window: int = 50
    minimiser_words: int = 16
    bucket_rows: int = 512

    def __post_init__(self):
        if not 1 <= self.minimiser_words <= self.window or self.bucket_rows < 1:
            raise ValueError(
                f"a minimiser must fit in a window, and a bucket hold a row: {self}"
            )

    def minimisers(
        self, words: TokenizedTexts, window_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of each window's minimiser, taking the leftmost on ties."""
        positions = np.arange(max(len(words.starts) - self.minimiser_words + 1, 0))
        hashes = words.run_hashes(positions, self.minimiser_words).view(np.int64)
        rolling_min = (hashes & ~_POSITION_MASK) | positions
        n_covered = 1
        n_candidates = self.window - self.minimiser_words + 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            n_covered += step
        minimiser_starts = rolling_min[window_starts] & _POSITION_MASK
        return minimiser_starts, hashes[minimiser_starts]


def bucket_excerpts(
    documents: DataFrame, samples: Column, sampling: SamplingConfig
) -> DataFrame:
    """Return the sampled excerpts whose minimiser occurs in multiple documents, partitioned by ``bucket``.

    ``samples`` is a per-text array of structs with ``minimiser``, ``start`` and ``stop`` word offsets,
    and any extra fields. Each struct becomes a row with its ``document`` key, its words joined by single
    spaces as ``excerpt``, and a ``divided`` flag set if its minimiser is salted across several buckets.
    """
    texts = select_keyed_text(documents.where("doc_id IS NOT NULL"))
    samples_df = materialize_table(texts.select("document", samples.alias("samples")))
    samples_df = samples_df.select("document", F.inline("samples"))
    is_shared = F.min("document.doc_id") < F.max("document.doc_id")
    counts_df = samples_df.groupBy("minimiser").agg(
        F.count("*").alias("count"), is_shared.alias("shared")
    )
    shared_df = materialize_table(counts_df.where("shared").drop("shared"))

    n_buckets = F.ceil(F.col("count") / sampling.bucket_rows)
    bucket = F.xxhash64("minimiser", F.pmod(F.xxhash64("document", "start"), n_buckets))
    fields = samples_df.drop("document", "minimiser").columns
    bucketed_sample = F.struct(
        bucket.alias("bucket"), (n_buckets > 1).alias("divided"), *fields
    )
    candidates_df = salted_join(samples_df, shared_df, ["minimiser"], counts=shared_df)
    candidates_df = candidates_df.groupBy("document").agg(
        F.collect_set(bucketed_sample).alias("samples")
    )

    def add_excerpts(words: Column) -> Column:
        def slice_excerpt(sample: Column) -> Column:
            return F.array_join(
                F.slice(words, sample.start + 1, sample.stop - sample.start), " "
            )

        return F.transform(
            "samples", lambda sample: sample.withField("excerpt", slice_excerpt(sample))
        )

    # Wrap the words in a one-element array so each text is split once rather than once per excerpt.
    excerpts = F.inline(F.transform(F.array(split_words("text")), add_excerpts)[0])
    excerpts_df = texts.join(candidates_df, "document").select("document", excerpts)
    return excerpts_df.repartition("bucket").distinct()


def encode_words(excerpts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode all words, returning the flat word ids and each excerpt's start offset."""
    words = pc.split_pattern(excerpts, " ")
    return (
        words.flatten().dictionary_encode().indices.to_numpy(),
        words.offsets.to_numpy()[:-1],
    )


def remove_repeats(
    documents: DataFrame,
    excerpts: DataFrame,
    group_windows: Callable[
        [pa.RecordBatch, int], tuple[np.ndarray, np.ndarray, np.ndarray]
    ],
    window: int,
) -> DataFrame:
    """Remove from ``documents`` every window that also appears in a document with a smaller id.

    ``excerpts`` must be sorted by bucket. Given complete buckets, ``group_windows`` returns each window's
    row index, its offset in that row's excerpt, and a small group id shared by exactly the identical windows.
    """

    def find_matches(batches):
        for buckets in rebatch_by_key(batches, "bucket"):
            yield from _find_repeated_spans(
                buckets, *group_windows(buckets, window), window
            )

    matches_df = materialize_table(
        map_arrow_batches(excerpts, find_matches, _MATCHES_SCHEMA)
    )
    unresolved_df = matches_df.where("digest IS NOT NULL")
    first_seen_df = unresolved_df.groupBy("digest").agg(
        F.count("*").alias("count"), F.min("document.doc_id").alias("first_id")
    )
    first_seen_df = materialize_table(first_seen_df.where("count > 1"))
    cross_bucket_df = salted_join(
        unresolved_df, first_seen_df, ["digest"], counts=first_seen_df
    ).where("document.doc_id > first_id")
    duplicates_df = matches_df.where("digest IS NULL").unionByName(
        cross_bucket_df.select(matches_df.columns)
    )
    spans = duplicates_df.groupBy("document").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
    cleaned = apply_text_udf(_remove_spans, _CLEANED_SCHEMA, "text", "spans").alias(
        "cleaned"
    )
    joined_df = select_keyed_text(documents).join(spans, "document", "left")
    return joined_df.select("document.doc_id", cleaned).select("doc_id", "cleaned.*")


def _find_repeated_spans(
    buckets: pa.RecordBatch,
    rows: np.ndarray,
    offsets: np.ndarray,
    group_ids: np.ndarray,
    window: int,
) -> list[pa.RecordBatch]:
    """Return confirmed duplicate spans, plus windows that may also occur in other buckets, with their digests."""
    doc_ids = buckets["document"].field("doc_id").to_numpy()[rows]
    is_duplicate = doc_ids > _min_by_group(group_ids, doc_ids)[group_ids]

    def build_spans(
        rows: np.ndarray, first: np.ndarray, last: np.ndarray, digests: list
    ) -> pa.RecordBatch:
        excerpt_starts = buckets["start"].to_numpy()[rows]
        return pa.record_batch(
            {
                "document": buckets["document"].take(rows),
                "start": (excerpt_starts + first).astype(np.int32),
                "stop": (excerpt_starts + last + window).astype(np.int32),
                "digest": pa.array(digests, pa.binary()),
            }
        )

    # All windows in an excerpt overlap, so its duplicate windows merge into a single span.
    matched_rows, inverse = np.unique(rows[is_duplicate], return_inverse=True)
    first = _min_by_group(inverse, offsets[is_duplicate])
    last = -_min_by_group(inverse, -offsets[is_duplicate])
    is_unresolved = (
        ~is_duplicate & buckets["divided"].to_numpy(zero_copy_only=False)[rows]
    )
    rows, offsets = rows[is_unresolved], offsets[is_unresolved]
    digests = _hash_windows(buckets["excerpt"], rows, offsets, window)
    return [
        build_spans(matched_rows, first, last, [None] * len(matched_rows)),
        build_spans(rows, offsets, offsets, digests),
    ]


def _min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    minimums = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, group_ids, values)
    return minimums


def _hash_windows(
    excerpts: pa.Array, rows: np.ndarray, offsets: np.ndarray, window: int
) -> list:
    unique_rows, text_indices = np.unique(rows, return_inverse=True)
    words = TokenizedTexts(excerpts.take(unique_rows))
    window_starts = (words.firsts[text_indices] + offsets).tolist()
    return [
        blake2b(words.passage(start, window), digest_size=16).digest()
        for start in window_starts
    ]


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Merge each text's word spans and remove them along with their trailing whitespace."""
    words = TokenizedTexts(texts)
    flat_spans = spans.flatten()
    # Leave a one-position gap after each text so spans from adjacent texts are not merged.
    text_offsets = words.firsts + np.arange(len(texts))
    span_offsets = np.repeat(
        text_offsets, pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    start_counts, stop_counts = (
        np.bincount(
            flat_spans.field(bound).to_numpy() + span_offsets,
            minlength=len(words.starts) + len(texts),
        )
        for bound in ("start", "stop")
    )
    merged_spans = np.flatnonzero(
        np.diff(np.cumsum(start_counts - stop_counts) > 0, prepend=False)
    ).reshape(-1, 2)
    text_indices = np.searchsorted(text_offsets, merged_spans[:, 0], "right") - 1
    starts, stops = (merged_spans.T - text_offsets[text_indices]).astype(np.int32)

    parts_by_text: dict[int, list[bytes]] = {}
    cursors = words.text_starts[:-1].copy()
    text_ends = words.text_starts[1:] - 1
    for index, start, stop in zip(text_indices.tolist(), starts, stops):
        first_word = words.firsts[index]
        parts_by_text.setdefault(index, []).append(
            words.data[cursors[index] : words.starts[first_word + start]]
        )
        cursors[index] = (
            words.starts[first_word + stop]
            if stop < words.counts[index]
            else text_ends[index]
        )
    cleaned_texts = list(words.texts)
    for index, parts in parts_by_text.items():
        cleaned_texts[index] = b"".join(
            [*parts, words.data[cursors[index] : text_ends[index]]]
        )
    null_mask = texts.is_null().to_numpy(zero_copy_only=False)
    return build_struct_array(
        text=pa.array(cleaned_texts, pa.binary(), mask=null_mask).view(pa.string()),
        n_words=words.counts,
        n_removed=np.bincount(text_indices, stops - starts, len(texts)).astype(
            np.int64
        ),
        removed=build_list_array(
            build_struct_array(start=starts, stop=stops), text_indices, len(texts)
        ),
    )
