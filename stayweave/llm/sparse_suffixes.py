"""Passage deduplication with a sparse suffix array.

Only suffixes that start at a minimiser are indexed, about one in eighteen. Every repeated passage
contains a minimiser at the same offset in all of its copies (Grabowski and Raniszewski, "Sampling
the suffix array with minimizers", SPIRE 2015). Spark sorts the suffixes. Comparing adjacent ones
extends each match to the right, and comparing their preceding words extends it to the left.

Each suffix is truncated at the end of the last window that selects its minimiser. Longer matches
are still found in full because the partial matches of successive suffixes overlap and are merged.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.llm.batches import build_list_array, apply_text_udf, build_struct_array
from stayweave.llm.repeats import (
    SamplingConfig,
    bucket_excerpts,
    remove_repeats,
    encode_words,
)
from stayweave.llm.words import TokenizedTexts

_SUFFIXES_TYPE = (
    "array<struct<minimiser: bigint, start: int, position: int, stop: int>>"
)


def remove_repeated_passages(
    documents: DataFrame, sampling: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Deduplicate passages of at least ``sampling.window`` words, keeping them in the lowest-id document.

    Each output row has ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed``, and
    the ``removed`` passages as word offsets with an exclusive stop.

    Null texts stay null, and passages repeated only within one text are kept. Rows that share an id,
    identical or not, are not deduplicated against each other. Rows with a null id are left unchanged
    and cause no removals. Other columns are ignored, and empty input gives empty output.
    """
    samples = apply_text_udf(
        partial(_sample_suffixes, sampling=sampling), _SUFFIXES_TYPE, "text"
    )
    # The trailing space keeps suffixes with the same leading words adjacent, wherever they are truncated.
    suffix = F.expr("concat(substring_index(excerpt, ' ', position - stop), ' ')")
    suffix_array = bucket_excerpts(documents, samples, sampling).sortWithinPartitions(
        "bucket", suffix
    )
    return remove_repeats(documents, suffix_array, _extend_matches, sampling.window)


def _sample_suffixes(texts: pa.Array, sampling: SamplingConfig) -> pa.ListArray:
    """Return each minimiser's ``position`` and the word span of the windows that select it."""
    words = TokenizedTexts(texts)
    text_indices, window_starts = words.windows(sampling.window)
    positions, minimisers = sampling.minimisers(words, window_starts)
    run_starts = np.flatnonzero(np.diff(positions, prepend=-1))
    run_ends = np.flatnonzero(np.diff(positions, append=-1))
    spans = np.stack(
        [
            window_starts[run_starts],
            positions[run_starts],
            window_starts[run_ends] + sampling.window,
        ]
    )
    start, position, stop = (spans - words.firsts[text_indices[run_starts]]).astype(
        np.int32
    )
    suffixes = build_struct_array(
        minimiser=minimisers[run_starts], start=start, position=position, stop=stop
    )
    return build_list_array(suffixes, text_indices[run_starts], len(texts))


def _extend_matches(
    suffixes: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, offset and match group of every ``length``-word window around the sorted suffixes.

    The suffix with the longest match to the right may not match to the left. The preceding words are
    therefore sorted too, and windows match when they fall in the same run in both sort orders.
    """
    word_ids, excerpt_starts = encode_words(suffixes["excerpt"])
    start, position, stop = (
        suffixes[name].to_numpy() for name in ("start", "position", "stop")
    )
    n_before = position - start
    n_after = stop - position
    steps = np.arange(length)
    anchors = (excerpt_starts + n_before)[:, None]
    right_context = np.where(
        steps < n_after[:, None], word_ids.take(anchors + steps, mode="clip"), -1
    )
    left_context = np.where(
        steps < n_before[:, None], word_ids.take(anchors - 1 - steps, mode="clip"), -1
    )
    left_order = np.argsort(
        left_context.view(f"V{length * left_context.itemsize}").ravel()
    )
    right_lcp = _common_prefix_lengths(right_context)
    left_lcp = _common_prefix_lengths(left_context[left_order])

    rows, left_shifts = np.nonzero(
        (steps <= n_before[:, None]) & (length - steps <= n_after[:, None])
    )
    right_runs = np.cumsum(right_lcp[:, None] < length - steps, axis=0)[
        rows, left_shifts
    ]
    left_runs = np.cumsum(left_lcp[:, None] < steps, axis=0)[
        np.argsort(left_order)[rows], left_shifts
    ]
    match_keys = (right_runs * (len(suffixes) + 1) + left_runs) * length + left_shifts
    return (
        rows,
        n_before[rows] - left_shifts,
        np.unique(match_keys, return_inverse=True)[1],
    )


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each row and the previous row."""
    return np.append(
        0, np.logical_and.accumulate(rows[1:] == rows[:-1], axis=1).sum(axis=1)
    )
