"""A size-bounded Bloom filter for pruning non-matching rows before a join."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.llm.batches import apply_arrow_udf

# 32 MiB. Beyond this capacity the false positive rate rises, but there are never false negatives.
_MAX_BITS = 2**28


@dataclass(frozen=True)
class BitFilter:
    """A broadcast Bloom filter that sets one bit per 64-bit hash."""

    cells: Broadcast

    @classmethod
    def of(cls, hashes_df: DataFrame, bits_per_hash: int) -> "BitFilter":
        """Build a filter from a single hash column, with a false positive rate of about 1/``bits_per_hash``."""
        n_bits = min(
            2 ** max(bits_per_hash * hashes_df.count(), 63).bit_length(), _MAX_BITS
        )
        cell_masks = hashes_df.toDF("hash").groupBy(
            F.expr(f"shiftright(hash & {n_bits - 1}, 6) AS cell")
        )
        cell_masks = cell_masks.agg(
            F.expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits")
        ).toArrow()
        bitset = np.zeros(n_bits // 64, np.int64)
        bitset[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(hashes_df.sparkSession.sparkContext.broadcast(bitset))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that might be in the filter."""
        bitset = self.cells.value
        return (bitset[(hashes >> 6) & (len(bitset) - 1)] >> (hashes & 63) & 1).astype(
            bool
        )

    def may_hold(self, hash_col: Column | str) -> Column:
        """Apply ``passes`` to a column of hashes, which must not contain nulls."""
        return apply_arrow_udf(
            lambda batch: pa.array(self.passes(batch.to_numpy())), "boolean", hash_col
        )
