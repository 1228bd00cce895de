"""Cluster near-duplicate documents without comparing all pairs in an LSH bucket.

Identical shingle sets are first collapsed into one node. Nodes that share a table key are candidates, and
every edge is verified on the full sets. Only edges between different clusters matter, which saves most work:

1. Each node is compared with the most central node in its buckets. This merges nearly all duplicates.
2. Nodes that still collide with another cluster are unresolved. Most are heavily edited copies or only
   share a passage, and would fill their buckets with false positive pairs. Prefix filtering therefore
   joins them only on their rarest shingles, which loses no edges (Xiao et al., "Efficient similarity
   joins for near duplicate detection", WWW 2008).
3. For each such shingle, a growing number of probe nodes from outside the largest cluster is compared
   with the other clusters and removed from the posting list, until only one cluster remains.

The clusters therefore include every edge that verifying all candidate pairs would find.
"""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayweave.llm.bit_filter import BitFilter
from stayweave.llm.corpus import (
    select_keyed_text,
    build_document_key,
    materialize_table,
)
from stayweave.llm.minhash import LshConfig, find_colliding_nodes
from stayweave.operators.components import connected_components, relabel
from stayweave.operators.joins import salted_join, salted_shuffle_join, tiled_join

# Number of probe nodes per shingle in the first iteration, and the growth factor per iteration.
_PROBES = 32


def cluster_near_duplicates(
    documents: DataFrame, min_percent: int = 75, lsh_config: LshConfig = LshConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Documents are linked if their shingle sets have a Jaccard similarity of at least ``min_percent`` percent.
    Each cluster is a connected component identified by its smallest id, and rows with that id are kept.

    A row with no words or a null id is never linked and always kept. Duplicate rows get identical
    results. Other columns are ignored, and empty input yields empty output.
    """
    return _assign_representatives(documents, min_percent, lsh_config).selectExpr(
        "document.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "document.doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, min_percent: int = 75, lsh_config: LshConfig = LshConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by ``cluster_near_duplicates``.

    If several rows in a cluster share its smallest id, a hash of their values breaks the tie.
    """
    key_col, rank_col = (f"{prefix}_{uuid4().hex}" for prefix in ("leader", "copy"))
    representatives = _assign_representatives(documents, min_percent, lsh_config).where(
        "document = leader"
    )
    representatives = materialize_table(
        representatives.select(F.col("leader").alias(key_col))
    )
    rows = documents.withColumn(key_col, build_document_key(documents)).join(
        representatives, key_col, "left_semi"
    )
    row_hash = F.xxhash64(F.to_json(F.struct("*").dropFields("text")))
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    ranked = rows.withColumn(rank_col, row_hash).withColumn(rank_col, row_number)
    return ranked.where(F.col(rank_col) == 1).drop(key_col, rank_col)


def _assign_representatives(
    documents: DataFrame, min_percent: int, lsh_config: LshConfig
) -> DataFrame:
    """Return each row's ``document`` and ``n_shingles``, with its cluster's smallest document key as ``leader``."""
    texts = select_keyed_text(documents)
    sketches = texts.select("document", lsh_config.sketch("text").alias("sketch"))
    sketches = materialize_table(sketches.select("document", "sketch.*"))
    is_linkable = F.expr("n_shingles > 0 AND document.doc_id IS NOT NULL")
    shingle_sets = sketches.where(is_linkable).groupBy("digest", "n_shingles")
    shingle_sets = shingle_sets.agg(
        F.min("document").alias("document"), F.first("halves").alias("halves")
    )
    shingle_sets = materialize_table(
        shingle_sets.withColumn("node", F.monotonically_increasing_id())
    )

    nodes = materialize_table(
        find_colliding_nodes(shingle_sets).join(
            shingle_sets.select("node", "document", "n_shingles"), "node"
        )
    )
    candidate_filter = BitFilter.of(
        nodes.select("document.text_hash"), bits_per_hash=64
    )
    candidate_texts = texts.where(
        candidate_filter.may_hold("document.text_hash")
    ).dropDuplicates(["document"])
    candidate_texts = candidate_texts.join(nodes.select("document", "node"), "document")
    shingles = materialize_table(
        candidate_texts.select("node", lsh_config.shingles("text").alias("shingles"))
    )
    clusters = _ClusterLinker(shingles, min_percent).classes(nodes)

    representatives = clusters.groupBy("component").agg(
        F.min("document").alias("leader")
    )
    assignments = salted_join(
        clusters.select("node", "component"), representatives, ["component"]
    )
    assignments = shingle_sets.join(assignments, "node", "left").selectExpr(
        "digest", "nvl(leader, document) AS leader"
    )
    rows = sketches.select("document", "n_shingles", "digest")
    assigned_rows = salted_join(
        rows.where(is_linkable), materialize_table(assignments), ["digest"]
    )
    return assigned_rows.unionByName(
        rows.where(~is_linkable).withColumn("leader", F.col("document"))
    )


@dataclass(frozen=True)
class _ClusterLinker:
    """Merges nodes into clusters. A posting is one (shingle, node) entry in the inverted index."""

    shingles: DataFrame
    min_percent: int

    def classes(self, nodes: DataFrame) -> DataFrame:
        """Return ``nodes`` with each node's cluster id as ``component``."""
        pairs = nodes.selectExpr(
            "centre AS probe", "node", "centre AS source", "node AS target"
        )
        merges = self._merges(pairs.where("probe <> node"))
        nodes = materialize_table(
            relabel(nodes.withColumn("component", F.col("node")), "component", merges)
        )
        postings = materialize_table(self._seats(_find_unresolved_nodes(nodes)))
        n_probes = _PROBES
        while not (
            postings := materialize_table(_find_cross_cluster_postings(postings))
        ).isEmpty():
            sample_key = F.pmod(F.xxhash64("node"), F.lit(2**40)) / 2**40
            is_probe = (F.col("component") != F.col("largest")) & (
                sample_key * F.col("n_others") < n_probes
            )
            merges = self._merges(
                materialize_table(
                    self._pairs_across_classes(postings.where(is_probe), postings)
                )
            )
            nodes = materialize_table(relabel(nodes, "component", merges))
            postings = relabel(
                postings.where(~is_probe).drop("largest", "n_others"),
                "component",
                merges,
            )
            n_probes *= _PROBES
        return nodes

    def _linked_by(self, overlap: str, size: str, other_size: str) -> str:
        """Build a SQL predicate testing whether two set sizes and their ``overlap`` meet the Jaccard threshold."""
        total_size = f"(bigint({size}) + {other_size})"
        return f"{100 + self.min_percent} * bigint({overlap}) >= {self.min_percent} * {total_size}"

    def _with_shingles(self, df: DataFrame) -> DataFrame:
        return self.shingles.hint("merge").join(df, "node")

    def _seats(self, nodes: DataFrame) -> DataFrame:
        """Build postings for each shingle that could be the rarest a node shares with a match in another cluster.

        The pair's overlap is then at most ``n_left``: that shingle plus the node's more frequent ones.
        """
        node_shingles = materialize_table(
            self._with_shingles(nodes.select("node", "component", "n_shingles"))
        )
        node_shingles = node_shingles.withColumn("shingle", F.explode("shingles")).drop(
            "shingles"
        )
        shared_shingles = node_shingles.groupBy("shingle").agg(
            F.count("*").alias("count"),
            F.min("n_shingles").alias("smallest"),
            _spans_multiple_clusters(),
        )
        shared_shingles = materialize_table(
            shared_shingles.where("in_two_classes").drop("in_two_classes")
        )
        max_overlap = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
        )
        postings = salted_shuffle_join(
            node_shingles, shared_shingles, ["shingle"], counts=shared_shingles
        ).withColumn("n_left", max_overlap)
        can_meet_threshold = self._linked_by(
            "n_left", "n_shingles", "greatest(smallest, n_left)"
        )
        return postings.where(can_meet_threshold).drop("count", "smallest")

    def _pairs_across_classes(
        self, probes: DataFrame, postings: DataFrame
    ) -> DataFrame:
        """Pair each probe with nodes of other clusters that share its shingle and could meet the threshold."""
        probes = probes.selectExpr(
            "shingle", "struct(node, component, n_shingles, n_left) AS probe"
        )
        counts = (side.groupBy("shingle").count() for side in (probes, postings))
        return (
            tiled_join(probes, postings, ["shingle"], *counts)
            .where("probe.component <> component")
            .where(
                self._linked_by(
                    "least(n_left, probe.n_left)", "n_shingles", "probe.n_shingles"
                )
            )
            .selectExpr(
                "probe.node AS probe",
                "node",
                "probe.component AS source",
                "component AS target",
            )
            .distinct()
        )

    def _merges(self, pairs: DataFrame) -> DataFrame:
        """Verify ``probe`` and ``node`` pairs, and merge the ``source`` and ``target`` clusters of those that match."""
        counts = pairs.groupBy("probe").count()
        probes = self._with_shingles(counts.selectExpr("probe AS node")).toDF(
            "probe", "probed"
        )
        pairs_with_shingles = salted_shuffle_join(
            self._with_shingles(pairs), probes, ["probe"], counts
        )
        overlap = "size(array_intersect(shingles, probed))"
        edges = pairs_with_shingles.where(
            self._linked_by(overlap, "size(shingles)", "size(probed)")
        )
        return connected_components(
            materialize_table(edges.select("source", "target").distinct())
        )


def _spans_multiple_clusters() -> Column:
    return (F.min("component") < F.max("component")).alias("in_two_classes")


def _find_unresolved_nodes(nodes: DataFrame) -> DataFrame:
    """Return nodes that share at least two half keys with other clusters, the minimum for a shared table key."""
    node_halves = nodes.select("node", "component", F.explode("halves").alias("half"))
    shared_halves = node_halves.groupBy("half").agg(
        F.count("*").alias("count"), _spans_multiple_clusters()
    )
    shared_halves = materialize_table(shared_halves.where("in_two_classes"))
    shared_counts = (
        salted_join(node_halves, shared_halves, ["half"], "semi", counts=shared_halves)
        .groupBy("node")
        .count()
    )
    return nodes.join(shared_counts.where("count > 1"), "node", "semi")


def _find_cross_cluster_postings(postings: DataFrame) -> DataFrame:
    """Return postings whose shingle spans clusters, with its ``largest`` cluster and the ``n_others`` outside it."""
    shingle_stats = (
        postings.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.sum("count").alias("count"),
            F.max_by("component", "count").alias("largest"),
            (F.sum("count") - F.max("count")).alias("n_others"),
        )
    )
    shingle_stats = materialize_table(shingle_stats.where("n_others > 0"))
    return salted_join(postings, shingle_stats, ["shingle"], counts=shingle_stats).drop(
        "count"
    )
