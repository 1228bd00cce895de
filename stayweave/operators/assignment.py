"""Distributed greedy one-to-one assignment with the same result as the sequential algorithm.

The sequential algorithm visits candidate pairs in (cost, left member, right member) order and accepts
a pair if both members are unmatched. Two properties let Spark parallelise it. First, members of a
class share the same candidates, so a class can be matched in one step without enumerating its pairs.
Second, classes compete only within a connected component. Most components have one class per side,
whose members are paired in sort order; a contested component with few pairs is solved in one task.
"""

from collections.abc import Iterator
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.operators.components import connected_components
from stayweave.operators.joins import salted_join, union_all
from stayweave.operators.ordering import with_position
from stayweave.operators.top import top_rows
from stayweave.sources.scratch import materialize, materialize_all

# Components with at most this many candidate pairs are solved sequentially in a single task.
SMALL_UNIT_THRESHOLD = 200_000

_RESULT_COLUMNS = ["unit", "left_member", "right_member", "cost"]


def greedy_assignment(
    left: DataFrame,
    right: DataFrame,
    edges: DataFrame,
    small_unit: int = SMALL_UNIT_THRESHOLD,
) -> DataFrame:
    """Return the greedily matched pairs as ``(unit, left_member, right_member, cost)``.

    ``left`` has columns ``(unit, left_class, left_member)``, and ``right`` is analogous. ``edges`` has
    ``(unit, left_class, right_class, cost)``; an edge makes every pair of members from its two classes
    a candidate. All three inputs are read more than once.
    """
    members = {"left": left, "right": right}
    endpoints = [F.xxhash64(F.lit(side), *_class(side)) for side in members]
    degrees = (
        edges.select(F.explode(F.array(*endpoints)).alias("node"))
        .groupBy("node")
        .count()
    )
    branch_nodes = materialize(degrees.where("count > 1"))
    uncontested = edges
    for endpoint in endpoints:
        uncontested = salted_join(
            uncontested.withColumn("node", endpoint),
            branch_nodes,
            ["node"],
            "anti",
            counts=branch_nodes,
        )
    uncontested = materialize(uncontested.select(edges.columns))
    contested = edges.join(uncontested, [*_class("left"), "right_class"], "anti")

    components = connected_components(
        materialize(contested.select(*endpoints).toDF("source", "target"))
    )
    contested = materialize(
        salted_join(contested.withColumn("node", endpoints[0]), components, ["node"])
    )
    unit = F.struct("unit", "component")

    def key_by_component(side: str) -> DataFrame:
        classes = contested.select(*_class(side), "component").distinct()
        return (
            salted_join(members[side], classes, _class(side))
            .withColumn("unit", unit)
            .drop("component")
        )

    contested_members = dict(
        zip(members, materialize_all(*map(key_by_component, members)))
    )
    assigned = _assign_large_units(
        contested_members,
        contested.withColumn("unit", unit).select(edges.columns),
        small_unit,
    )
    return _pair_by_position(uncontested, members).unionByName(
        assigned.withColumn("unit", F.col("unit.unit"))
    )


def _pair_by_position(edges: DataFrame, members: dict[str, DataFrame]) -> DataFrame:
    """Pair the i-th member of each class with the i-th member of its only adjacent class."""
    member_columns = ["left_member", "right_member"]
    combined_df = union_all(
        salted_join(members[side], edges, _class(side)) for side in members
    )
    combined_df = combined_df.select(
        *_class("left"),
        "cost",
        *member_columns,
        F.isnull("right_member").alias("is_left"),
    )
    return (
        with_position(combined_df, [*_class("left"), "is_left"], member_columns)
        .groupBy(*_class("left"), "cost", "position")
        .agg(*(F.max(column).alias(column) for column in member_columns))
        .dropna(subset=member_columns)
        .select(_RESULT_COLUMNS)
    )


def _assign_large_units(
    members: dict[str, DataFrame], edges: DataFrame, small_unit: int
) -> DataFrame:
    """Match large units in rounds, alternating the proposing side, until every unit is small or solved."""
    accepted, small_unit_pairs = [], []
    for proposer_side, candidate_side in cycle([("left", "right"), ("right", "left")]):
        edges = materialize(_get_available_edges(edges, members))
        small_unit_pairs.append(
            _expand_to_member_pairs(
                edges.where(F.col("n_pairs") <= small_unit), members
            )
        )
        edges = edges.where(F.col("n_pairs") > small_unit).drop("n_pairs")
        if edges.isEmpty():
            return union_all([*accepted, _pair_by_pair(union_all(small_unit_pairs))])
        accepted.append(
            materialize(_propose_pairs(edges, members, proposer_side, candidate_side))
        )
        unmatched = (
            _get_unmatched_members(members[side], side, edges, accepted[-1])
            for side in members
        )
        members = dict(zip(members, materialize_all(*unmatched)))


def _class(side: str) -> list[str]:
    return ["unit", f"{side}_class"]


def _get_available_edges(edges: DataFrame, members: dict[str, DataFrame]) -> DataFrame:
    """Return edges with unmatched members on both sides, with their unit's pair count as ``n_pairs``."""
    sized_edges = edges
    for side, side_members in members.items():
        class_sizes = side_members.groupBy(_class(side)).agg(
            F.count("*").cast("double").alias(f"n_{side}")
        )
        sized_edges = sized_edges.join(class_sizes, _class(side))
    unit_sizes = sized_edges.groupBy("unit").agg(
        F.expr("sum(n_left * n_right) AS n_pairs")
    )
    return salted_join(sized_edges.select(edges.columns), unit_sizes, ["unit"])


def _get_unmatched_members(
    members: DataFrame, side: str, edges: DataFrame, accepted: DataFrame
) -> DataFrame:
    unmatched = members.join(accepted, ["unit", f"{side}_member"], "anti")
    return salted_join(
        unmatched, edges.select(_class(side)).distinct(), _class(side), "semi"
    )


def _propose_pairs(
    edges: DataFrame,
    members: dict[str, DataFrame],
    proposer_side: str,
    candidate_side: str,
) -> DataFrame:
    """Pair the i-th unmatched member of each proposing class with its i-th best unmatched candidate.

    This agrees with the sequential algorithm up to the first pair whose candidate another class might
    claim earlier, so only the pairs before it are returned. A unit's first pair is always accepted.
    """
    proposer_col = f"{proposer_side}_member"
    candidate_col = f"{candidate_side}_member"
    class_key = _class(proposer_side)
    first_members = (
        members[proposer_side]
        .groupBy(class_key)
        .agg(F.min(proposer_col).alias(proposer_col))
    )
    claims = (
        edges.join(first_members, class_key)
        .withColumn("claim", F.struct("cost", proposer_col))
        .drop(proposer_col)
    )
    top_two_claims = top_rows(claims, _class(candidate_side), ["claim"], 2).groupBy(
        _class(candidate_side)
    )
    best_claims = top_two_claims.agg(F.collect_list("claim").alias("best"))
    competing_claim = F.array_min(F.array_remove("best", F.col("claim"))).alias("rival")
    contested_edges = claims.join(best_claims, _class(candidate_side)).select(
        *edges.columns, competing_claim
    )
    candidates = salted_join(
        members[candidate_side], contested_edges, _class(candidate_side)
    )

    combined_df = union_all([members[proposer_side], candidates]).withColumn(
        "is_wish", F.isnotnull("cost")
    )
    pairs = (
        with_position(
            combined_df, [*class_key, "is_wish"], ["cost", proposer_col, candidate_col]
        )
        .groupBy(*class_key, "position")
        .agg(
            *(
                F.max(column).alias(column)
                for column in (proposer_col, candidate_col, "cost", "rival")
            )
        )
        .dropna(subset=[proposer_col, candidate_col])
    )
    conflicts = pairs.where(F.col("rival") < F.struct("cost", proposer_col))
    cutoffs = conflicts.groupBy(class_key).agg(F.min("position").alias("stop"))
    accepted = salted_join(pairs, cutoffs, class_key, "left").where(
        "stop IS NULL OR position < stop"
    )
    return accepted.select(_RESULT_COLUMNS)


def _expand_to_member_pairs(
    edges: DataFrame, members: dict[str, DataFrame]
) -> DataFrame:
    pairs = edges
    for side, side_members in members.items():
        pairs = salted_join(side_members, pairs, _class(side))
    return pairs.select(_RESULT_COLUMNS)


def _pair_by_pair(pairs: DataFrame) -> DataFrame:
    """Run the sequential greedy algorithm over the sorted candidate pairs of each small unit."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_unit = None
        matched_left = set()
        matched_right = set()
        for batch in batches:
            is_accepted = []
            for unit, left, right in zip(
                *(batch[name].to_pylist() for name in _RESULT_COLUMNS[:3])
            ):
                if unit != current_unit:
                    current_unit = unit
                    matched_left = set()
                    matched_right = set()
                is_accepted.append(
                    left not in matched_left and right not in matched_right
                )
                if is_accepted[-1]:
                    matched_left.add(left)
                    matched_right.add(right)
            yield batch.filter(is_accepted)

    sorted_pairs = pairs.repartition("unit").sortWithinPartitions(
        "unit", "cost", "left_member", "right_member"
    )
    return sorted_pairs.mapInArrow(match_partition, pairs.schema)
