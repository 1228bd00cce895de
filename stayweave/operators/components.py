"""Connected components by iterative graph contraction.

Each node is mapped to the node with the smallest hash among itself and its neighbours, and this is
repeated on the contracted graph until no edges remain. An iteration with a new hash seed removes a
constant fraction of the nodes on average, so even a long chain needs only logarithmically many
iterations (Bögeholz et al., "In-database connected component analysis", ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.operators.joins import salted_join
from stayweave.sources.scratch import materialize

# Reusing a seed for a few iterations makes small components converge to their minimum-hash node sooner.
_ITERATIONS_PER_SEED = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the undirected ``(source, target)`` edges.

    Each component is identified by one of its nodes.
    """
    mappings = [materialize(_contract_edges(edges, seed=0))]
    while not (edges := materialize(_contract(edges, mappings[-1]))).isEmpty():
        mappings.append(
            materialize(_contract_edges(edges, len(mappings) // _ITERATIONS_PER_SEED))
        )
    components = mappings.pop()
    while mappings:
        components = relabel(mappings.pop(), "component", components)
    return components.select("node", "component")


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        F.struct(F.xxhash64(F.lit(seed), name), F.col(name).alias("node"))
        for name in edges.columns
    )
    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("node"),
        F.least(*endpoints).alias("end"),
    )
    return candidates.groupBy("node").agg(F.min("end")["node"].alias("component"))


def _contract(edges: DataFrame, merged: DataFrame) -> DataFrame:
    relabelled = relabel(relabel(edges, "source", merged), "target", merged).where(
        "source <> target"
    )
    canonical = relabelled.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return canonical.distinct()


def relabel(df: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component in ``merged``, leaving unmapped nodes unchanged."""
    mapping_df = merged.select(
        F.col("node").alias(column), F.col("component").alias("_moved")
    )
    joined_df = salted_join(df, mapping_df, [column], "left")
    return joined_df.withColumn(column, F.coalesce("_moved", column)).drop("_moved")
