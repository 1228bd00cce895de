"""Text statistics for quality filtering: raw counts and the ratios used as model features."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stayweave.llm.batches import apply_text_udf, build_struct_array
from stayweave.llm.words import TokenizedTexts, mix64

# Maps each count field to the characters it counts.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_exclamations": "!?",
    "n_stops": ".,;:",
    "n_other_marks": "+/=@[\\]^_`{}~",
}
_CHARACTER_CLASS_MASKS = np.array(
    [
        [chr(byte) in chars for chars in _CHARACTER_CLASSES.values()]
        for byte in range(256)
    ]
)
_EDGE_SYMBOL_MASK = np.array(
    [chr(byte) in "!#$%&*+/<=>@\\^_`{|}~" for byte in range(256)]
)

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echoes",
    "n_short_words",
    "n_long_words",
    "n_odd_starts",
    "n_odd_ends",
    *_CHARACTER_CLASSES,
)

# Maps each ratio to its (numerator, denominator) count fields.
RATIO_FIELDS = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "exclamations": ("n_exclamations", "word_chars"),
    "stops": ("n_stops", "word_chars"),
    "other_marks": ("n_other_marks", "word_chars"),
    "word_density": ("n_words", "word_chars"),
    "short_words": ("n_short_words", "n_words"),
    "long_words": ("n_long_words", "n_words"),
    "odd_starts": ("n_odd_starts", "n_words"),
    "odd_ends": ("n_odd_ends", "n_words"),
    "repeat_words": ("n_repeat_words", "n_words"),
    "echoes": ("n_echoes", "n_words"),
    "dup_lines": ("n_dup_lines", "n_lines"),
}


def compute_rule_counts(text: Column | str) -> Column:
    """Return a struct of ``COUNT_FIELDS`` computed over the full text. All counts are 0 for null.

    ``word_chars`` counts code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    those identical to an earlier line. ``n_repeat_words`` counts words in a trigram that occurs more
    than once, and ``n_echoes`` words identical to the previous word. Short words have at most 3 bytes
    and long words more than 24. ``n_odd_starts`` and ``n_odd_ends`` count words that start or end with
    a symbol that is rare in that position in prose.
    """
    return apply_text_udf(
        _compute_batch_counts,
        ", ".join(f"{name} bigint" for name in COUNT_FIELDS),
        text,
    )


def ratios(counts: Column, names: tuple[str, ...] = tuple(RATIO_FIELDS)) -> Column:
    """Return an array of the selected ``RATIO_FIELDS``, each in [0, 1]."""
    field_pairs = (RATIO_FIELDS[name] for name in names)
    return F.array(
        *(
            counts[numerator] / F.greatest(counts[denominator], F.lit(1))
            for numerator, denominator in field_pairs
        )
    )


def _compute_batch_counts(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts(texts)
    text_indices = np.repeat(np.arange(len(texts)), words.counts)

    def count_per_text(selection: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[selection], minlength=len(texts))

    byte_counts = np.zeros((len(texts), 256), np.int64)
    line_counts = np.zeros((2, len(texts)), np.int64)
    for index, text in enumerate(words.texts):
        byte_counts[index] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        lines = [line for line in text.split(b"\n") if line.strip()]
        line_counts[:, index] = len(lines), len(lines) - len(set(lines))
    lengths = words.ends - words.starts
    continuation_bytes = byte_counts[:, 0x80:0xC0].sum(axis=1)
    data, (_, bigram_starts) = np.frombuffer(words.data, np.uint8), words.windows(2)
    return build_struct_array(
        n_words=words.counts,
        word_chars=np.bincount(text_indices, lengths, len(texts)).astype(np.int64)
        - continuation_bytes,
        n_lines=line_counts[0],
        n_dup_lines=line_counts[1],
        n_repeat_words=count_per_text(_mark_repeated_ngrams(words, 3)),
        n_echoes=count_per_text(
            bigram_starts[
                words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]
            ]
        ),
        n_short_words=count_per_text(lengths <= 3),
        n_long_words=count_per_text(lengths > 24),
        n_odd_starts=count_per_text(_EDGE_SYMBOL_MASK[data[words.starts]]),
        n_odd_ends=count_per_text(_EDGE_SYMBOL_MASK[data[words.ends - 1]]),
        **dict(zip(_CHARACTER_CLASSES, (byte_counts @ _CHARACTER_CLASS_MASKS).T)),
    )


def _mark_repeated_ngrams(words: TokenizedTexts, length: int) -> np.ndarray:
    text_indices, ngram_starts = words.windows(length)
    per_text_hashes = words.run_hashes(ngram_starts, length) ^ mix64(
        text_indices.astype(np.uint64)
    )
    ngram_ids = pa.array(per_text_hashes).dictionary_encode().indices.to_numpy()
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[
        ngram_starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(length)
    ] = True
    return is_repeated
