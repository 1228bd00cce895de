"""Compute shingle sets and their MinHash LSH table keys using tensored banding.

Standard banding computes separate minhashes for every hash table. Here a few half keys are computed and
every pair of them forms a table key, so the number of minhashes grows only with the square root of the
number of tables (Andoni and Indyk, "Efficient algorithms for substring near neighbor problem", SODA 2006).
"""

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.llm.batches import (
    build_list_array,
    apply_text_udf,
    ragged_range,
    build_struct_array,
)
from stayweave.llm.corpus import materialize_table
from stayweave.llm.words import TokenizedTexts, mix64
from stayweave.operators.joins import salted_shuffle_join


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters. The defaults give 378 tables from 84 minhashes and miss 5 per million pairs at similarity 0.75."""

    shingle_words: int = 5
    half_keys: int = 28
    hashes_per_half: int = 3

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no table key."""
        half_match_prob = similarity**self.hashes_per_half
        return (1 - half_match_prob) ** (self.half_keys - 1) * (
            1 + (self.half_keys - 1) * half_match_prob
        )

    def shingles(self, text: Column | str) -> Column:
        """Return a text's distinct shingles as 64-bit hashes.

        Only ASCII letters are lowercased. A text shorter than one shingle yields one shingle of all its words.
        """

        def shingle_batch(texts: pa.Array) -> pa.ListArray:
            text_indices, hashes = self._sets(texts)
            return build_list_array(hashes.view(np.int64), text_indices, len(texts))

        return apply_text_udf(shingle_batch, "array<bigint>", text)

    def sketch(self, text: Column | str) -> Column:
        """Return the size, 128-bit digest and half keys of a text's shingle set."""
        return apply_text_udf(
            self._sketches,
            "n_shingles bigint, digest binary, halves array<bigint>",
            text,
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each text's distinct shingles, sorted by index and then hash."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        shingle_lengths = np.clip(words.counts, 1, self.shingle_words)
        shingle_counts = words.counts - shingle_lengths + 1
        text_indices, offsets = ragged_range(shingle_counts)
        hashes = words.run_hashes(
            words.firsts[text_indices] + offsets, shingle_lengths[text_indices]
        )
        for text_hashes in np.split(hashes, np.cumsum(shingle_counts)):
            text_hashes.sort()
        is_distinct = (offsets == 0) | (hashes != np.roll(hashes, 1))
        return text_indices[is_distinct], hashes[is_distinct]

    def _sketches(self, texts: pa.Array) -> pa.StructArray:
        text_indices, hashes = self._sets(texts)
        sizes = np.bincount(text_indices, minlength=len(texts))
        ends = np.cumsum(sizes)
        non_empty = np.flatnonzero(sizes)
        digests = [
            blake2b(text_hashes, digest_size=16).digest()
            for text_hashes in np.split(hashes, ends)[:-1]
        ]

        # The hashes are already uniform, so multiplying by an odd number permutes them well enough.
        seeds = np.arange(1, self.half_keys * self.hashes_per_half + 1, dtype=np.uint64)
        multipliers = (mix64(seeds) | 1).astype(np.uint32)
        values = hashes.astype(np.uint32)
        starts = (ends - sizes)[non_empty]
        minhashes = np.stack(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        half_keys = mix64(seeds[: self.half_keys])
        for chunk in np.split(minhashes, self.hashes_per_half, axis=1):
            half_keys = mix64(half_keys ^ chunk)
        half_keys = build_list_array(
            half_keys.ravel().view(np.int64),
            np.repeat(non_empty, self.half_keys),
            len(texts),
        )
        return build_struct_array(
            n_shingles=sizes, digest=pa.array(digests, pa.binary()), halves=half_keys
        )


def find_colliding_nodes(shingle_sets: DataFrame) -> DataFrame:
    """Return each ``node`` that shares a table key with another, with its shared ``halves`` and ``centre``.

    The centre is the node, possibly itself, with the highest total half key frequency in any of its buckets.
    """
    nodes = materialize_table(_find_shared_half_keys(shingle_sets))
    memberships = nodes.select(
        "node", "popularity", F.explode(_build_table_keys("halves")).alias("bucket")
    )
    buckets = memberships.groupBy("bucket").agg(
        F.count("*").alias("count"),
        F.max(F.struct("popularity", "node")).alias("centre"),
    )
    buckets = materialize_table(buckets.where("count > 1"))
    collisions = salted_shuffle_join(
        memberships.drop("popularity"), buckets, ["bucket"], counts=buckets
    )
    centres = collisions.groupBy("node").agg(F.max("centre")["node"].alias("centre"))
    return nodes.drop("popularity").join(centres, "node")


def _find_shared_half_keys(shingle_sets: DataFrame) -> DataFrame:
    """Return each ``node`` that can collide, with its shared ``halves`` and their total frequency as ``popularity``.

    A half key unique to one set cannot cause a collision, so most sets produce no table key. Half keys
    shared by the same nodes would produce identical buckets, so each is replaced by a hash of its nodes.
    """
    node_halves = shingle_sets.select("node", F.explode("halves").alias("half"))
    shared_halves = node_halves.groupBy("half").agg(
        F.count("*").alias("count"), F.bit_xor(F.xxhash64("node")).alias("holders")
    )
    shared_halves = materialize_table(shared_halves.where("count > 1"))
    return (
        salted_shuffle_join(node_halves, shared_halves, ["half"], counts=shared_halves)
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list("holders")).alias("halves"),
            F.sum("count").alias("popularity"),
        )
        .where(F.size("halves") > 1)
    )


def _build_table_keys(half_keys: Column | str) -> Column:
    """Hash every pair in a sorted array of half keys and return the distinct table keys."""

    def hash_pairs(half_key: Column, index: Column) -> Column:
        subsequent_keys = F.slice(half_keys, index + 2, F.size(half_keys))
        return F.transform(subsequent_keys, lambda other: F.xxhash64(half_key, other))

    return F.array_distinct(F.flatten(F.transform(half_keys, hash_pairs)))
