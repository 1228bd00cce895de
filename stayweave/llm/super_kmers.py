"""Exact substring deduplication by super-k-mer partitioning.

Consecutive windows usually share a minimiser. Each such run, a super-k-mer, is shuffled to its
minimiser's bucket as one packed string, which stores each word once instead of once per window.
Each bucket's windows are then unpacked and sorted, so duplicates are matched by content, not by hash
(Li et al., "Memory efficient minimum substring partitioning", PVLDB 2013).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from stayweave.llm.batches import (
    build_list_array,
    apply_text_udf,
    ragged_range,
    build_struct_array,
)
from stayweave.llm.repeats import (
    SamplingConfig,
    bucket_excerpts,
    remove_repeats,
    encode_words,
)
from stayweave.llm.words import TokenizedTexts

_SUPER_KMERS_TYPE = "array<struct<minimiser: bigint, start: int, stop: int>>"


def remove_repeated_windows(
    documents: DataFrame, sampling: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Each output row has ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed``, and
    the ``removed`` spans as word offsets with an exclusive stop. Windows are compared before any removal.

    Null texts stay null, and texts shorter than a window are kept in full. Rows that share an id,
    identical or not, are not deduplicated against each other. Rows with a null id are left unchanged
    and cause no removals. Other columns are ignored, and empty input gives empty output.
    """
    samples = apply_text_udf(
        partial(_extract_super_kmers, sampling=sampling), _SUPER_KMERS_TYPE, "text"
    )
    bucketed_df = bucket_excerpts(documents, samples, sampling).sortWithinPartitions(
        "bucket"
    )
    return remove_repeats(documents, bucketed_df, _sort_windows, sampling.window)


def _extract_super_kmers(texts: pa.Array, sampling: SamplingConfig) -> pa.ListArray:
    words = TokenizedTexts(texts)
    text_indices, window_starts = words.windows(sampling.window)
    _, minimisers = sampling.minimisers(words, window_starts)
    is_run_start = np.diff(text_indices, prepend=-1) != 0
    is_run_start[1:] |= minimisers[1:] != minimisers[:-1]
    run_starts = np.flatnonzero(is_run_start)
    # Highly repetitive text has one minimiser throughout, so split runs to bound the packed string length.
    run_indices, chunk_indices = ragged_range(
        -(-np.diff(run_starts, append=len(window_starts)) // sampling.window)
    )
    chunk_starts = run_starts[run_indices] + chunk_indices * sampling.window
    starts = window_starts[chunk_starts] - words.firsts[text_indices[chunk_starts]]
    stops = (
        starts + np.diff(chunk_starts, append=len(window_starts)) + sampling.window - 1
    )
    super_kmers = build_struct_array(
        minimiser=minimisers[chunk_starts],
        start=starts.astype(np.int32),
        stop=stops.astype(np.int32),
    )
    return build_list_array(super_kmers, text_indices[chunk_starts], len(texts))


def _sort_windows(
    buckets: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's row, offset and dense rank. Identical excerpts are unpacked only once."""
    excerpts = buckets["excerpt"].dictionary_encode()
    word_ids, excerpt_starts = encode_words(excerpts.dictionary)
    n_windows = np.diff(excerpt_starts, append=len(word_ids)) - window + 1
    excerpt_ids, offsets = ragged_range(n_windows)
    windows = sliding_window_view(word_ids, window)[
        excerpt_starts[excerpt_ids] + offsets
    ]
    _, ranks = np.unique(
        windows.view(f"V{window * word_ids.itemsize}").ravel(), return_inverse=True
    )

    excerpt_ids = excerpts.indices.to_numpy()
    rows, offsets = ragged_range(n_windows[excerpt_ids])
    return (
        rows,
        offsets,
        ranks[(np.cumsum(n_windows) - n_windows)[excerpt_ids[rows]] + offsets],
    )
