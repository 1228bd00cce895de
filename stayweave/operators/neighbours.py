"""Exact k-nearest-neighbour search in low dimensions, using a multi-resolution grid.

For each point, find the finest grid level at which its own cell holds enough neighbours. Its nearest
neighbours are then within that cell's diagonal, so only the adjacent cells of a coarser level need to
be searched. Dense regions use small cells and sparse regions large ones, all in a single join.
"""

from itertools import product
from math import ceil, log2, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.operators.joins import salted_join, tiled_join
from stayweave.operators.top import top_rows
from stayweave.sources.scratch import materialize

_DIMENSIONS = 3
_DECIMALS = 6

# Distances within this tolerance can tie after rounding.
_TIE_TOLERANCE = 2 * 10**-_DECIMALS

# Cells at level n have side length 2^n. Twice the finest side still covers a diagonal plus the tolerance.
_FINEST_LEVEL = ceil(log2(_TIE_TOLERANCE / (2 - sqrt(_DIMENSIONS))))

_LOCATION_KEY = ["area", "point", "kin"]


def find_nearest_neighbours(df: DataFrame, k: int, max_coordinate: float) -> DataFrame:
    """Return the ``k`` nearest neighbours of each ``id`` as ``position``, ``neighbour`` and ``distance``.

    ``df`` must have the columns ``id``, ``area``, ``kin`` and ``point``, which holds three coordinates from
    0 to ``max_coordinate``. Neighbours have the same ``area`` and a different ``kin``. They are ordered by
    distance rounded to six decimals, then by id.
    """
    coarsest_level = ceil(log2(max_coordinate)) + 1
    levels = F.explode(F.sequence(F.lit(_FINEST_LEVEL), F.lit(coarsest_level))).alias(
        "level"
    )
    candidates = materialize(_select_candidates(df, k))
    kin_counts = (
        candidates.select("*", levels)
        .groupBy(_get_grid_cell().alias("cell"), "kin")
        .count()
    )
    cell_counts = kin_counts.groupBy("cell").agg(
        F.sum("count").alias("count"), F.max("count").alias("of_one_kin")
    )
    cell_counts = materialize(cell_counts.where(F.col("count") > k))

    locations = (
        df.select(_LOCATION_KEY)
        .distinct()
        .select("*", levels)
        .withColumn("cell", _get_grid_cell())
    )
    eligible_level = F.when(
        F.col("count") - F.col("of_one_kin") >= k, F.col("level") + 1
    )
    with_counts = salted_join(
        locations, cell_counts, ["cell"], "left", counts=cell_counts
    )
    search_levels = materialize(
        with_counts.groupBy(_LOCATION_KEY).agg(
            F.least(F.min(eligible_level), F.lit(coarsest_level)).alias("level")
        )
    )

    offsets = F.lit(
        [list(offset) for offset in product((-1, 0, 1), repeat=_DIMENSIONS)]
    )
    probes = (
        search_levels.withColumn("step", F.explode(offsets))
        .withColumn("cell", _get_grid_cell("step"))
        .drop("step")
    )
    grid_index = candidates.select("*", levels).select(
        _get_grid_cell().alias("cell"), F.struct(*_LOCATION_KEY, "id").alias("other")
    )
    distance = F.sqrt(
        sum(
            (F.col("point")[i] - F.col("other.point")[i]) ** 2
            for i in range(_DIMENSIONS)
        )
    )
    pairs = (
        tiled_join(
            probes, grid_index, ["cell"], probes.groupBy("cell").count(), cell_counts
        )
        .where("area = other.area AND kin <> other.kin")
        .where(distance <= F.pow(2, "level"))
        .select(
            *_LOCATION_KEY,
            F.col("other.id").alias("neighbour"),
            distance.alias("distance")
        )
    )
    order = [F.round("distance", _DECIMALS), "neighbour"]
    nearest = F.sort_array(F.collect_list(F.struct(*order, "distance"))).alias(
        "nearest"
    )
    neighbour_lists = materialize(
        top_rows(pairs, _LOCATION_KEY, order, k).groupBy(_LOCATION_KEY).agg(nearest)
    )
    exploded = salted_join(df, neighbour_lists, _LOCATION_KEY).select(
        "id", F.posexplode("nearest").alias("index", "one")
    )
    return exploded.selectExpr(
        "id", "index + 1 AS position", "one.neighbour", "one.distance"
    )


def _select_candidates(df: DataFrame, k: int) -> DataFrame:
    """Return the candidate neighbours. Among rows at the same point, only the lowest ids can qualify."""
    return top_rows(
        top_rows(df, _LOCATION_KEY, ["id"], k), ["area", "point"], ["id"], 2 * k
    )


def _get_grid_cell(offset_col: str | None = None) -> Column:
    """Return the hash of the cell containing ``point`` at ``level``, shifted by ``offset_col`` if given."""
    cell_indices = (
        F.floor(F.col("point")[i] / F.pow(2, "level"))
        + (F.col(offset_col)[i] if offset_col else 0)
        for i in range(_DIMENSIONS)
    )
    return F.xxhash64("area", "level", *cell_indices)
