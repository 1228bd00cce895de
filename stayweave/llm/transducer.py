"""A SentencePiece model compiled into a weighted finite-state transducer from text to piece ids.

The transducer cascades a normaliser, which is deterministic and so is applied as a rewrite, and a
lexicon: a byte trie that emits an id and returns to the start state at the end of each piece.
High-weight self-loops on the start state provide byte fallback. Composing a text with the transducer
gives a lattice of all segmentations, and the encoding is the shortest path in the tropical semiring
(weights are summed along a path and minimised across paths).

A unigram piece's weight is its negative log probability. BPE scores are merge ranks, so they cannot
be summed. However, a sequence is a valid BPE encoding if and only if every adjacent pair is the BPE
encoding of its own text (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). For BPE,
an arc therefore has infinite weight (the semiring zero) after an incompatible piece, leaving one path.
A user-defined symbol, such as a chat marker, is a single arc that no other arc crosses.
"""

import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from stayweave.llm.normaliser import SPACE_MARK, Normaliser, build_longest_match_pattern

_PieceType = ModelProto.SentencePiece
_FALLBACK_WEIGHT = 1e4
_PAIR_CACHE_SIZE = 2**18

# Few segments exceed this many bytes, so deeper arcs are relaxed in a scalar loop rather than vectorised.
_DEPTH_THRESHOLD = 64


class Transducer:
    """Encodes and decodes Arrow arrays with a unigram or BPE model that has byte fallback."""

    def __init__(self, serialised_model: bytes):
        model = ModelProto.FromString(serialised_model)
        _validate_model(model)
        self._by_merges = model.trainer_spec.model_type == TrainerSpec.BPE
        self._spellings = [
            piece.piece.replace(SPACE_MARK, " ") for piece in model.pieces
        ]
        piece_types = np.array([piece.type for piece in model.pieces])
        scores = np.array([piece.score for piece in model.pieces])
        self._is_piece = piece_types == _PieceType.NORMAL
        self._byte_ids = np.flatnonzero(piece_types == _PieceType.BYTE)
        self._weights = np.where(
            self._is_piece, 1.0 if self._by_merges else -scores, _FALLBACK_WEIGHT
        )
        piece_ids = np.flatnonzero(self._is_piece).tolist()
        self._ranks = {
            self._spellings[token_id]: -float(scores[token_id])
            for token_id in piece_ids
        }
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._survives_merging)

        symbol_ids = np.flatnonzero(piece_types == _PieceType.USER_DEFINED).tolist()
        self._weights[symbol_ids] = 0.0
        symbols = [self._spellings[token_id] for token_id in symbol_ids]
        self._symbols = (
            re.compile(build_longest_match_pattern(symbols)) if symbols else None
        )
        protected_symbols = [model.pieces[token_id].piece for token_id in symbol_ids]
        self._normaliser = Normaliser(model.normalizer_spec, protected_symbols)

        surfaces = {
            token_id: self._spellings[token_id].encode()
            for token_id in piece_ids + symbol_ids
        }
        self._compile_lexicon(surfaces)
        surfaces |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(self._byte_ids)
        }
        surfaces[model.trainer_spec.unk_id] = model.trainer_spec.unk_surface.encode()
        self._surfaces = pa.array(
            [surfaces.get(token_id, b"") for token_id in range(len(piece_types))]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or null for a null text."""
        segments, segment_offsets = self._segments(self._normaliser.apply(texts))
        dict_encoded = segments.dictionary_encode()
        paths = self._shortest_paths(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = paths.offsets.take(segment_offsets)
        return pa.ListArray.from_arrays(offsets, paths.values, mask=texts.is_null())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode token ids to text, skipping null ids and replacing invalid UTF-8 with U+FFFD."""
        surfaces = self._surfaces.take(ids.flatten()).fill_null(b"")
        offsets = np.cumulative_sum(
            ids.value_lengths().fill_null(0).to_numpy(), include_initial=True
        )
        prefix = self._normaliser.prefix
        if self._normaliser.squeezes:
            surfaces, prefix = _strip_leading_spaces(surfaces, offsets), " "
        surface_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), surfaces, mask=ids.is_null()
        )
        texts = [
            None if text is None else text.decode(errors="replace").removeprefix(prefix)
            for text in pc.binary_join(surface_lists, b"").to_pylist()
        ]
        return pa.array(texts, pa.string())

    def _compile_lexicon(self, surfaces: dict[int, bytes]) -> None:
        """Build the byte trie, in which arc ``i`` leads to state ``i + 1``."""
        arcs, final_states = {}, {}
        self._joinable = np.zeros((256, 256), bool)
        for token_id, surface in surfaces.items():
            state = 0
            for byte in surface:
                state = arcs.setdefault(256 * state + byte, len(arcs) + 1)
            final_states[state] = token_id
            self._joinable[list(surface[:-1]), list(surface[1:])] = True
        self._joinable[:, 0x80:0xC0] = True
        self._arcs = pd.Index(list(arcs))
        self._outputs = np.full(len(arcs) + 1, -1, np.int32)
        self._outputs[list(final_states)] = list(final_states.values())

    def _segments(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split texts at byte pairs that occur in no piece, since every path is at the start state there.

        Most segments are words, and duplicates are encoded once. Also returns each text's segment offset.
        """
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_starts = np.cumsum([0, *map(len, texts)])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1], data[1:]]
        is_boundary[text_starts] = True
        for text_start, text in zip(text_starts, texts) if self._symbols else ():
            for symbol in self._symbols.finditer(text):
                start = text_start + symbol.start()
                stop = text_start + symbol.end()
                is_boundary[start:stop] = False
                is_boundary[start] = is_boundary[stop] = True
        bounds = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            pa.binary(), len(bounds) - 1, buffers
        ), bounds.searchsorted(text_starts)

    def _compose(self, data: np.ndarray) -> list[np.ndarray]:
        """Return the source, target and token id of every lattice arc. States are byte positions."""
        sources = np.flatnonzero(data != 0xFF).astype(np.int32)
        arcs = [(sources, sources + 1, self._byte_ids[data[sources]].astype(np.int32))]
        states = np.zeros(len(sources), np.int64)
        length = 0
        while len(sources):
            states = self._arcs.get_indexer(256 * states + data[sources + length]) + 1
            active = np.flatnonzero(states)
            sources = sources[active]
            states = states[active]
            length = length + 1
            outputs = self._outputs[states]
            accepting = np.flatnonzero(outputs >= 0)
            arcs.append(
                (sources[accepting], sources[accepting] + length, outputs[accepting])
            )
        return [np.concatenate(arrays) for arrays in zip(*arcs)]

    def _shortest_paths(self, segments: pa.Array) -> pa.ListArray:
        """Run Viterbi over all segment lattices at once: relax arcs by position, then backtrack."""
        # Terminate each segment with 0xFF, which never occurs in UTF-8. Its position is the final state.
        data = np.frombuffer(b"\xff".join([*segments.to_pylist(), b""]), np.uint8)
        lengths = pc.binary_length(segments).to_numpy()
        bounds = np.cumulative_sum(lengths + 1, include_initial=True)
        sources, targets, ids = self._compose(data)
        depths = np.arange(len(data)) - np.repeat(bounds[:-1], lengths + 1)
        levels = np.minimum(depths, _DEPTH_THRESHOLD).astype(np.uint8)[targets]
        level_ends = np.bincount(levels, minlength=_DEPTH_THRESHOLD).cumsum()[
            :_DEPTH_THRESHOLD
        ]
        *arcs_by_level, deep_arcs = np.split(
            np.argsort(levels, stable=True), level_ends
        )

        distances = np.where(depths == 0, 0.0, np.inf)
        last_ids = np.full(len(data), self._byte_ids[0], np.int32)
        backpointers = np.zeros(len(data), np.int32)
        for arcs in filter(len, arcs_by_level):
            source = sources[arcs]
            target = targets[arcs]
            token_id = ids[arcs]
            path_cost = distances[source] + self._arc_weights(
                last_ids[source], token_id
            )
            np.minimum.at(distances, target, path_cost)
            best = np.flatnonzero(path_cost == distances[target])
            last_ids[target[best]], backpointers[target[best]] = (
                token_id[best],
                source[best],
            )
        deep_arcs = deep_arcs[np.argsort(targets[deep_arcs], stable=True)]
        for source, target, token_id in zip(
            *(memoryview(array[deep_arcs]) for array in (sources, targets, ids))
        ):
            path_cost = distances[source] + self._weights[token_id]
            if path_cost <= distances[target] and self._may_follow(
                int(last_ids[source]) << 32 | token_id
            ):
                distances[target], last_ids[target], backpointers[target] = (
                    path_cost,
                    token_id,
                    source,
                )

        on_path = np.zeros(len(data), bool)
        states = bounds[1:] - 1
        while len(states := states[depths[states] > 0]):
            on_path[states], states = True, backpointers[states]
        states = np.flatnonzero(on_path)
        return pa.ListArray.from_arrays(
            states.searchsorted(bounds).astype(np.int32), last_ids[states]
        )

    def _arc_weights(self, previous_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
        weights = self._weights[ids]
        if self._by_merges:
            pair_indices = np.flatnonzero(
                self._is_piece[previous_ids] & self._is_piece[ids]
            )
            codes, pairs = pd.factorize(
                previous_ids[pair_indices].astype(np.int64) << 32 | ids[pair_indices]
            )
            is_allowed = np.fromiter(
                map(self._may_follow, pairs.tolist()), bool, len(pairs)
            )
            weights[pair_indices[~is_allowed[codes]]] = np.inf
        return weights

    def _survives_merging(self, packed_pair: int) -> bool:
        """Check whether BPE (best rank first, then leftmost) reproduces two pieces from their joined text.

        ``packed_pair`` holds the two ids in its high and low 32 bits. Byte and unigram pieces never merge.
        """
        if (
            not self._by_merges
            or not self._is_piece[list(divmod(packed_pair, 2**32))].all()
        ):
            return True
        left, right = (
            self._spellings[token_id] for token_id in divmod(packed_pair, 2**32)
        )
        parts = list(left + right)
        while len(parts) > 1:
            ranks = [self._ranks.get(a + b, np.inf) for a, b in pairwise(parts)]
            merge_index = ranks.index(min(ranks))
            if ranks[merge_index] == np.inf:
                break
            parts[merge_index] += parts.pop(merge_index + 1)
        return parts == [left, right]


def _strip_leading_spaces(surfaces: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Replace the leading single-space tokens of each sequence with empty bytes."""
    is_blank = pc.is_in(surfaces, pa.array([b"", b" "])).to_numpy(zero_copy_only=False)
    n_nonblank = np.cumulative_sum(~is_blank, include_initial=True)
    return pc.if_else(
        n_nonblank[1:] == np.repeat(n_nonblank[offsets[:-1]], np.diff(offsets)),
        b"",
        surfaces,
    )


def _validate_model(model: ModelProto) -> None:
    piece_types = {piece.type for piece in model.pieces}
    is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
    requirements = {
        "byte fallback": model.trainer_spec.byte_fallback,
        "the unigram or BPE type": model.trainer_spec.model_type
        in (TrainerSpec.UNIGRAM, TrainerSpec.BPE),
        "spaces before words": not model.trainer_spec.treat_whitespace_as_suffix,
        "a mark for spaces": model.normalizer_spec.escape_whitespaces,
        "no rules for decoding": not model.denormalizer_spec.precompiled_charsmap,
        "the BPE type for user-defined symbols": is_bpe
        or _PieceType.USER_DEFINED not in piece_types,
        "the unigram type for unused pieces": not is_bpe
        or _PieceType.UNUSED not in piece_types,
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the SentencePiece model must have {' and '.join(unmet)}")
