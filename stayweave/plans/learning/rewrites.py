"""Mine rewrite rules for name keys from the differences between the names of confirmed matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave import rules
from stayweave.functions.keys import standard_name
from stayweave.operators.joins import salted_join, union_all
from stayweave.operators.top import top_rows
from stayweave.plans.matching.labels import get_latest_labels
from stayweave.plans.prepare.locate import deduplicate_crawls
from stayweave.sources.raw import Sources
from stayweave.sources.schemas import LISTING_KEY
from stayweave.sources.scratch import materialize

# Pairs that share fewer words indicate a renamed hotel rather than a variation in wording.
_MIN_SHARED_WORDS = 2


def mine_rewrite_rules(
    sources: Sources, min_hotels: int = 3, min_confidence: float = 0.5
) -> DataFrame:
    """Mine rules that rewrite a ``phrase`` in listing names to the ``replacement`` used in master names.

    A "noise" rule deletes a word that appears in listing names but usually not in their masters' names.
    A "synonym" rule replaces all the words unique to a listing's name with those unique to its master's.
    ``n_hotels`` is the rule's support (the number of masters consistent with it), and ``confidence`` is
    that support as a fraction of the masters the rule would apply to.

    Each phrase gets at most one rule, with synonyms taking precedence. Rules that rewrite a word produced
    by the built-in synonyms, or reintroduce a phrase that they replace, are excluded.
    """
    pairs = materialize(_get_confirmed_name_pairs(sources))
    observations = union_all(
        [
            pairs.selectExpr("*", "explode(listed) AS phrase").selectExpr(
                "'noise' AS kind",
                "phrase",
                "if(array_contains(known, phrase), NULL, '') AS replacement",
                "master_id",
            ),
            pairs.selectExpr(
                "'synonym' AS kind",
                "array_join(array_except(listed, known), ' ') AS phrase",
                "nullif(array_join(array_except(known, listed), ' '), '') AS replacement",
                "master_id",
            ).where("phrase <> ''"),
        ]
    ).distinct()
    phrase_counts = observations.groupBy("kind", "phrase").agg(
        F.count_distinct("master_id").alias("n_occasions")
    )
    support = (
        observations.dropna()
        .groupBy("kind", "phrase", "replacement")
        .agg(F.count("*").alias("n_hotels"))
    )
    built_in_words = [
        word for _, replacement in rules.NAME_SYNONYMS for word in replacement.split()
    ]
    candidate_rules = (
        support.where(F.col("n_hotels") >= min_hotels)
        .join(phrase_counts, ["kind", "phrase"])
        .selectExpr(
            "kind",
            "phrase",
            "replacement",
            "n_hotels",
            "n_hotels / n_occasions AS confidence",
        )
        .where(F.col("confidence") >= min_confidence)
    )
    return (
        top_rows(
            candidate_rules,
            ["phrase"],
            [F.desc("kind"), F.desc("n_hotels"), "replacement"],
            1,
        )
        .where(~F.arrays_overlap(F.split("phrase", " "), F.lit(built_in_words)))
        .where(
            ~F.col("replacement").rlike(
                "|".join(pattern for pattern, _ in rules.NAME_SYNONYMS)
            )
        )
    )


def collect_word_rules(mined_rules: DataFrame, max_rules: int = 1000) -> dict[str, str]:
    """Collect mined rules into a dict for matching, raising if there are too many for one expression."""
    rows = mined_rules.select("phrase", "replacement").take(max_rules + 1)
    if len(rows) > max_rules:
        raise ValueError(
            f"there are over {max_rules} rules; ask for more hotels or confidence per rule"
        )
    return dict(rows)


def _get_confirmed_name_pairs(sources: Sources) -> DataFrame:
    """Return the name tokens of each confirmed pair: ``known`` for the master, ``listed`` for the listing."""
    masters = sources.masters.select(
        F.col("id").alias("master_id"), _tokenize_name().alias("known")
    )
    listings = deduplicate_crawls(sources.listings).select(
        *LISTING_KEY, _tokenize_name().alias("listed")
    )
    confirmed_matches = get_latest_labels(sources.match_labels).where("is_match")
    pairs = salted_join(
        salted_join(confirmed_matches, masters, ["master_id"]), listings, LISTING_KEY
    )
    similar_pairs = pairs.where(
        F.array_size(F.array_intersect("known", "listed")) >= _MIN_SHARED_WORDS
    )
    return similar_pairs.select("master_id", "known", "listed")


def _tokenize_name() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(standard_name("name"), F.lit(r"\p{L}+"), 0)
    )
