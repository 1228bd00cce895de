"""Detect duplicate records that refer to the same hotel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.functions.keys import street_key
from stayweave.operators.components import connected_components
from stayweave.operators.joins import broadcast_if_small, salted_join, union_all
from stayweave.plans.matching.names import (
    NAME_GROUP,
    get_keyed_listings,
    get_keyed_masters,
    named,
)
from stayweave.plans.prepare.enrich import get_province_names
from stayweave.sources.raw import Sources
from stayweave.sources.scratch import materialize


def find_duplicate_masters(sources: Sources) -> DataFrame:
    """Return the name groups with multiple masters. All masters in a group show the same offers."""
    masters = named(get_keyed_masters(sources)).withColumn(
        "street_key", street_key("address")
    )
    groups = masters.groupBy(NAME_GROUP).agg(
        F.sort_array(F.collect_list("master_id")).alias("master_ids"),
        F.count_distinct("street_key").alias("n_streets"),
    )
    listing_counts = (
        get_keyed_listings(sources)
        .groupBy(NAME_GROUP)
        .agg(F.count("*").alias("n_listings"))
    )
    return (
        groups.where("size(master_ids) > 1")
        .join(listing_counts, NAME_GROUP, "left")
        .fillna(0)
    )


def cluster_hotels(sources: Sources) -> DataFrame:
    """Cluster masters and listings that are transitively connected by shared names or streets.

    Names and streets are the graph's nodes, and each record is an edge between its name and its street.
    This needs only one edge per record, whereas using records as nodes would need one per matching pair.
    """
    records = materialize(_build_record_edges(sources))
    components = connected_components(records.select("source", "target").dropna())
    record_nodes = records.selectExpr(
        "record_id", "is_master", "coalesce(source, target, record_id) AS node"
    )
    members = materialize(
        salted_join(record_nodes, components, ["node"], "left").selectExpr(
            "record_id", "is_master", "coalesce(component, node) AS component"
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("record_id").alias("cluster_id"),
        F.count("*").alias("n_records"),
        F.count_if("is_master").alias("n_masters"),
    )
    return salted_join(members, clusters, ["component"]).drop("component", "is_master")


def _build_record_edges(sources: Sources) -> DataFrame:
    """Return each record's name node as ``source`` and street node as ``target``, or null if unusable."""
    provinces = broadcast_if_small(get_province_names(sources.provinces))
    common_cols = [*NAME_GROUP, "province", "address"]
    masters = get_keyed_masters(sources).join(provinces, "province_id", "left")
    records = union_all(
        [
            masters.selectExpr(
                "'m:' || master_id AS record_id", "true AS is_master", *common_cols
            ),
            get_keyed_listings(sources).selectExpr(
                "concat_ws(':', 'l', domain_id, domain_hotel_id) AS record_id",
                "false AS is_master",
                *common_cols,
            ),
        ]
    )
    valid_name_key = F.expr(
        "if(name_key <> '' AND name_key IS DISTINCT FROM province, name_key, NULL)"
    )
    return records.select(
        "record_id",
        "is_master",
        _build_node_id("name", valid_name_key).alias("source"),
        _build_node_id("street", street_key("address")).alias("target"),
    )


def _build_node_id(node_type: str, key: Column) -> Column:
    return F.concat(F.lit(f"{node_type}:"), "province_id", F.lit(":"), key)
