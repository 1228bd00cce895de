"""Exact similarity join on Levenshtein distance.

If two texts are at most k edits apart and one is split into k + 1 segments, at least one segment
appears unchanged in the other at nearly the same offset (Li et al., "Pass-Join", PVLDB 5(3), 2011).
With that segment removed, the remainders are still at most k edits apart, so the same filter is
applied to them recursively when a segment is too common to be selective.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.operators.blocking import CROWD, candidate_pairs, parity_bits
from stayweave.sources.scratch import materialize_all

# Removing a third of the remainder six times leaves less than a tenth of the text uncompared.
_MAX_DEPTH = 6


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    max_distance: int,
    block_threshold: int = CROWD,
) -> DataFrame:
    """Return the distinct text pairs that match on ``join_keys`` and are at most ``max_distance`` edits apart.

    Both inputs have the ``join_keys`` columns and ``text``, and are deduplicated first. The result has
    the ``join_keys`` columns, ``left_text``, ``right_text`` and ``distance``. Pass the smaller input as
    ``left``, since that side generates more signatures.
    """
    char_parity = parity_bits(F.transform(F.split("text", ""), F.ascii))
    left, right = materialize_all(
        *(df.distinct().withColumn("bits", char_parity) for df in (left, right))
    )
    length = F.length("text")
    candidate_lengths = F.sequence(
        F.greatest(length - max_distance, F.lit(0)), length + max_distance
    )
    probe_df = left.withColumn("partner_length", F.explode(candidate_lengths)).select(
        F.xxhash64(*join_keys, "partner_length").alias("block"),
        *_get_blocking_columns("left", join_keys),
        "partner_length",
    )
    index_df = right.select(
        F.xxhash64(*join_keys, length).alias("block"),
        *_get_blocking_columns("right", join_keys),
    )
    pairs = candidate_pairs(
        probe_df,
        index_df,
        partial(_explode_probe_segments, max_distance=max_distance),
        partial(_explode_index_segments, max_distance=max_distance),
        F.expr("bit_count(left_bits ^ right_bits)") <= 2 * max_distance,
        _MAX_DEPTH,
        block_threshold,
    )
    return (
        pairs.where("left_group = right_group")
        .select("left_group.*", "left_text", "right_text")
        .groupBy(*join_keys, "left_text", "right_text")
        .agg(
            F.max(F.levenshtein("left_text", "right_text", max_distance)).alias(
                "distance"
            )
        )
        .where("distance >= 0")
    )


def _get_blocking_columns(side: str, join_keys: Sequence[str]) -> list[Column]:
    """Return the side-prefixed columns used during blocking. The remainder starts as the full text."""
    columns = {
        "group": F.struct(*join_keys),
        "text": F.col("text"),
        "bits": F.col("bits"),
    }
    columns["rest"] = columns["text"]
    return [column.alias(f"{side}_{name}") for name, column in columns.items()]


def _explode_index_segments(rows: DataFrame, max_distance: int) -> DataFrame:
    """Split the remainder evenly into ``max_distance + 1`` segments and emit one row per segment."""
    segments_df = _with_segment_bounds(rows, "length(right_rest)", max_distance + 1)
    return _move_segment_to_block(segments_df, "right_rest").select(rows.columns)


def _explode_probe_segments(rows: DataFrame, max_distance: int) -> DataFrame:
    """Emit one row for each offset at which a candidate's segment could appear unchanged.

    Segment i only needs to be probed at offsets with at most i edits before it and k - i after it.
    """
    length_diff = "(length(left_rest) - partner_length)"
    edits_after = f"({max_distance} - segment)"
    min_start = f"greatest(0, start - segment, start + {length_diff} - {edits_after})"
    max_start = f"least(length(left_rest) - width, start + segment, start + {length_diff} + {edits_after})"
    segments_df = (
        _with_segment_bounds(rows, "partner_length", max_distance + 1)
        .where(f"{min_start} <= {max_start}")
        .withColumn("start", F.expr(f"explode(sequence({min_start}, {max_start}))"))
        .withColumn("partner_length", F.expr("partner_length - width"))
    )
    return _move_segment_to_block(segments_df, "left_rest").select(rows.columns)


def _with_segment_bounds(rows: DataFrame, length: str, n_segments: int) -> DataFrame:
    start = f"int({length} * segment div {n_segments})"
    end = f"int({length} * (segment + 1) div {n_segments})"
    segments_df = rows.selectExpr(
        "*", f"explode(sequence(0, {n_segments - 1})) AS segment"
    )
    return segments_df.selectExpr("*", f"{start} AS start", f"{end} - {start} AS width")


def _move_segment_to_block(segments_df: DataFrame, remainder_col: str) -> DataFrame:
    """Hash the segment into the blocking key and remove it from the remainder."""
    return segments_df.withColumns(
        {
            "block": F.expr(
                f"xxhash64(block, segment, substr({remainder_col}, start + 1, width))"
            ),
            remainder_col: F.expr(
                f"left({remainder_col}, start) || substr({remainder_col}, start + width + 1)"
            ),
        }
    )
