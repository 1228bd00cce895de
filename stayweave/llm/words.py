"""Words as runs of anything but ASCII white space, as a column and as arrays inside a task."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stayweave.llm.batches import ragged_range

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def split_words(text: Column | str) -> Column:
    """The array of a text's words."""
    return F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)


def normalize_whitespace(text: Column | str) -> Column:
    """A text's words joined by one space; empty for null."""
    spaced = F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return F.coalesce(F.trim(spaced), F.lit(""))


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly, one to one, with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class TokenizedTexts:
    """The words of several texts, numbered straight through.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has ``counts[t]`` words from number
    ``firsts[t]`` on.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        self.texts: list[bytes] = [
            text or b"" for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        # The padding lets eight bytes be read from any position.
        self.data = b" ".join([*self.texts, b" " * 8])
        in_word = self.data.translate(
            bytes(byte not in separators for byte in range(256))
        )
        edges = np.flatnonzero(np.diff(np.frombuffer(in_word, bool), prepend=False))
        self.starts, self.ends = edges.reshape(-1, 2).T.copy()
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in self.texts)])
        bounds = np.searchsorted(self.starts, self.text_starts)
        self.firsts = bounds[:-1]
        self.counts = np.diff(bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taken eight bytes at a time for all words at once."""
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * _HASH_BASE
        unfinished = slice(None)
        for done in range(0, _LONG_WORD_BYTES, 8):
            mask = _LOW_BYTE_MASKS[np.minimum(lengths[unfinished] - done, 8)]
            part = eights[self.starts[unfinished] + done] & mask
            hashes[unfinished] = mix64(hashes[unfinished] ^ part)
            unfinished = np.flatnonzero(lengths > done + 8)
        for word in unfinished:
            hashes[word] = xxh3_64_intdigest(self.passage(word, 1))
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the first word of each run of ``length`` words within one text."""
        owners, offsets = ragged_range(np.maximum(self.counts - length + 1, 0))
        return owners, self.firsts[owners] + offsets

    def run_hashes(self, firsts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """A 64-bit polynomial hash of each run of words, whatever separates them."""
        up, down = (
            np.cumprod(np.full(len(self.starts), step, np.uint64))
            for step in (_HASH_BASE, _HASH_BASE_INVERSE)
        )
        sums = np.cumulative_sum(self.hashes * up, include_initial=True)
        return mix64((sums[firsts + lengths] - sums[firsts]) * down[firsts])

    def passage(self, first: int, length: int) -> bytes:
        """A run of words as it stands in its text."""
        return self.data[self.starts[first] : self.ends[first + length - 1]]
