"""Consensus star ratings, weighting each provider by how often it agrees with the consensus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.functions.scores import clean_star_rating
from stayweave.operators.joins import salted_join
from stayweave.plans.matching.names import (
    NAME_GROUP,
    expand_to_masters,
    get_keyed_listings,
    get_keyed_masters,
    count_masters_by_name_group,
)
from stayweave.sources.raw import Sources
from stayweave.sources.scratch import materialize

_WEIGHT_DECIMALS = 9


def compute_star_consensus(sources: Sources, iterations: int = 10) -> DataFrame:
    """Compute each master's star rating by alternating weighted votes and provider weight updates.

    The votes are materialized once, at name group level. Only the provider weights change between
    iterations, so the loop stops early once they converge.
    """
    rated_listings = get_keyed_listings(sources).where(clean_star_rating().isNotNull())
    distinct_votes = rated_listings.select(
        *NAME_GROUP, "domain_id", "star_number"
    ).distinct()
    votes = materialize(
        distinct_votes.join(count_masters_by_name_group(sources), NAME_GROUP)
    )
    weights = votes.select("domain_id").distinct().withColumn("weight", F.lit(1.0))
    for _ in range(iterations - 1):
        updated_weights = materialize(
            _compute_provider_weights(_compute_weighted_vote(votes, weights))
        )
        weights = updated_weights.select("domain_id", "weight")
        if updated_weights.where("weight <> previous").isEmpty():
            break
    consensus = _compute_weighted_vote(votes, weights).select(
        *NAME_GROUP, "star_number", "support", "n_claims"
    )
    return expand_to_masters(consensus, get_keyed_masters(sources))


def _compute_weighted_vote(votes: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each name group's highest-weighted rating and its votes (at most five per provider)."""
    weight_sums_sql = ", ".join(
        f"sum(if(star_number = {stars}, weight, 0D))" for stars in range(1, 6)
    )
    vote_totals = (
        salted_join(votes, weights, ["domain_id"])
        .groupBy(*NAME_GROUP, "n_masters")
        .agg(
            F.expr(f"array({weight_sums_sql}) AS totals"),
            F.sum("weight").alias("total"),
            F.count("*").alias("n_claims"),
            F.collect_list(F.struct("domain_id", "star_number", "weight")).alias(
                "claims"
            ),
        )
    )
    rounded_totals = F.transform(
        "totals", lambda total: F.round(total, _WEIGHT_DECIMALS)
    )
    winning_rating = F.array_position(rounded_totals, F.array_max(rounded_totals)).cast(
        "int"
    )
    support = F.element_at("totals", winning_rating) / F.col("total")
    return vote_totals.withColumns({"star_number": winning_rating, "support": support})


def _compute_provider_weights(consensus: DataFrame) -> DataFrame:
    votes = consensus.selectExpr(
        "n_masters", "star_number AS consensus", "inline(claims)"
    )
    return votes.groupBy("domain_id").agg(
        F.expr(
            "(sum(if(star_number = consensus, n_masters, 0)) + 1) / (sum(n_masters) + 2) AS weight"
        ),
        F.max("weight").alias("previous"),
    )
