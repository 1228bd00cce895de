"""SentencePiece text normalisation: the first, deterministic stage of a model's transducer.

A model stores its normalisation rules, such as NFKC or case folding, as a byte-level double-array trie whose
accepting states point to their replacements. Trie traversal is vectorised over all start positions in the
texts, and the leftmost-longest matches are replaced.
"""

import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import NormalizerSpec

SPACE_MARK = "▁"

# This byte never occurs in UTF-8, so no rule can match across the boundary between two texts.
_SEPARATOR = b"\xff"
_EXTRA_SPACES_PATTERN = re.compile(rb"(?<![^ ]) +")
_VERBATIM = -1


def build_longest_match_pattern(symbols: Collection[str]) -> bytes:
    """Build a regex that matches the longest of ``symbols`` at a given position."""
    return b"|".join(
        re.escape(symbol.encode()) for symbol in sorted(symbols, key=len, reverse=True)
    )


class Normaliser:
    """Applies a model's character rules, except within ``protected_symbols``, followed by its whitespace rules."""

    def __init__(self, spec: NormalizerSpec, protected_symbols: Collection[str]):
        self.prefix = " " if spec.add_dummy_prefix else ""
        self.squeezes = spec.remove_extra_whitespaces
        character_map = spec.precompiled_charsmap
        self._rules = (
            _CharacterRuleTrie(character_map, protected_symbols)
            if character_map
            else None
        )

    def apply(self, texts: pa.Array) -> list[bytes]:
        """Normalise texts for vocabulary lookup, using a plain space for ``SPACE_MARK``. Nulls become empty."""
        raw_texts = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        return list(
            map(
                self._spaced,
                self._rules.rewrite(raw_texts) if self._rules else raw_texts,
            )
        )

    def _spaced(self, text: bytes) -> bytes:
        if self.squeezes:
            text = _EXTRA_SPACES_PATTERN.sub(b"", text)
        text = text and self.prefix.encode() + text.replace(SPACE_MARK.encode(), b" ")
        return text.rstrip(b" ") if self.squeezes else text


class _CharacterRuleTrie:
    """A double-array trie. The transition on a byte is cell ``state ^ byte``, if that cell's label is the byte."""

    def __init__(self, character_map: bytes, protected_symbols: Collection[str]):
        # Binary layout: the trie's size in bytes, its packed cells, then null-terminated replacement strings.
        n_bytes = int.from_bytes(character_map[:4], "little")
        cells = np.frombuffer(character_map, "<u4", n_bytes // 4, offset=4)
        self._outputs = character_map[4 + n_bytes :]
        self._labels = cells & 0x800000FF
        self._ends_rule = (cells & 0x100) > 0
        self._targets = np.arange(len(cells), dtype=np.uint32) ^ (
            (cells >> 10) << ((cells & 0x200) >> 6)
        )
        self._output_starts = cells & 0x7FFFFFFF
        self._protected = (
            re.compile(b"(?=(%b))" % build_longest_match_pattern(protected_symbols))
            if protected_symbols
            else None
        )

    def rewrite(self, texts: list[bytes]) -> list[bytes]:
        """Return the texts with each leftmost-longest match replaced by its rule's output."""
        joined = _SEPARATOR.join([*texts, b""])
        parts, cursor = [], 0
        for start, stop, output_offset in zip(
            *map(memoryview, self._longest_matches(joined))
        ):
            if start >= cursor:
                parts.append(joined[cursor:start])
                parts.append(
                    joined[start:stop]
                    if output_offset == _VERBATIM
                    else self._output(output_offset)
                )
                cursor = stop
        return b"".join([*parts, joined[cursor:]]).split(_SEPARATOR)[:-1]

    def _output(self, start: int) -> bytes:
        return self._outputs[start : self._outputs.index(0, start)]

    def _longest_matches(
        self, joined: bytes
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, stop and output offset of the longest match at each matching position."""
        data = np.frombuffer(joined, np.uint8)
        stops, output_offsets = np.zeros((2, len(data)), np.int32)
        starts = np.arange(len(data), dtype=np.int32)
        states = self._targets[0]
        length = 0
        while len(starts):
            next_bytes = data[starts + length]
            transitions = states ^ next_bytes
            is_valid = self._labels[transitions] == next_bytes
            starts = starts[is_valid]
            transitions = transitions[is_valid]
            length = length + 1
            states = self._targets[transitions]
            is_accepting = self._ends_rule[transitions]
            stops[starts[is_accepting]] = starts[is_accepting] + length
            output_offsets[starts[is_accepting]] = self._output_starts[
                states[is_accepting]
            ]
        for match in self._protected.finditer(joined) if self._protected else ():
            stops[match.start()], output_offsets[match.start()] = (
                match.end(1),
                _VERBATIM,
            )
        starts = np.flatnonzero(stops)
        return starts, stops[starts], output_offsets[starts]
