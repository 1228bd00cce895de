"""Models of a listing's price, quality and market segment."""

from datetime import datetime
from functools import partial
from math import log

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave import rules
from stayweave.functions.keys import standard_name
from stayweave.functions.scores import (
    clean_guest_score,
    clean_star_rating,
    unknown_as_zero,
)
from stayweave.functions.text import words
from stayweave.operators.joins import salted_join
from stayweave.operators.least_squares import fit_ridge
from stayweave.plans.prepare.locate import located_listings
from stayweave.plans.prepare.service import service_scores, with_service_columns
from stayweave.plans.pricing.daily import compute_median_prices
from stayweave.session import create_literal_df, run_concurrently
from stayweave.sources.raw import Sources
from stayweave.sources.schemas import AMENITY_FLAGS, LISTING_KEY, QUALITY_SCORES
from stayweave.sources.scratch import materialize

# Words in a standardised name that indicate the lodging type, a proxy for a missing star rating.
_LODGING_WORDS = [
    "hotel",
    "mini",
    "stay",
    "homestay",
    "hostel",
    "resort",
    "villa",
    "apartment",
]

_REGULARIZATION = 1e-3

# Leave the categorical vocabulary uncapped. Above a few thousand features, Spark switches from a
# single-pass solver to an iterative one.
_MAX_FEATURES = 2**31 - 1

# Fallback predictions for when there is no training data.
_DEFAULT_PRICE = 1_000_000
_DEFAULT_SCORE = 5.0


def estimate_fair_prices(sources: Sources, new_since: datetime) -> DataFrame:
    """Predict each new listing's fair price with a regression trained on existing listings' log prices."""
    listings = _build_listing_features(sources, new_since).join(
        compute_median_prices(sources.prices), LISTING_KEY, "left"
    )
    examples = listings.withColumn("log_price", F.ln("typical_price"))
    score_cols = ["overall_score", *QUALITY_SCORES]
    predictions = _with_estimates(
        examples, score_cols, {"log_price": log(_DEFAULT_PRICE)}
    )
    return predictions.where("is_new").selectExpr(
        *LISTING_KEY, "typical_price", "exp(log_price_estimate) AS fair_price"
    )


def estimate_quality_scores(sources: Sources, new_since: datetime) -> DataFrame:
    """Return each listing's observed and estimated quality scores, using no quality score as a feature."""
    defaults = dict.fromkeys(QUALITY_SCORES, _DEFAULT_SCORE)
    return _with_estimates(
        _build_listing_features(sources, new_since), ["overall_score"], defaults
    ).selectExpr(
        *LISTING_KEY,
        *QUALITY_SCORES,
        "cleanliness_score_estimate AS cleanliness_estimate",
        "meal_score_estimate AS meal_estimate",
    )


def fit_service_weights(sources: Sources, penalty: float = 1) -> DataFrame:
    """Fit a ridge regression of overall guest scores on the six inputs of the service score."""
    service_cols = [*rules.SERVICE_INPUTS, "scoreservice"]
    listings = (
        located_listings(sources)
        .where(clean_guest_score().isNotNull())
        .select("hotel_id", "overall_score")
    )
    rated_listings = with_service_columns(
        listings, service_scores(sources), service_cols
    ).where("scoreservice IS NOT NULL")
    observations = rated_listings.select(
        *map(unknown_as_zero, rules.SERVICE_INPUTS), "overall_score"
    )
    n_listings, weights = fit_ridge(
        observations.toDF(*rules.SERVICE_INPUTS, "score"), penalty
    )
    coefficients = zip(("intercept", *rules.SERVICE_INPUTS), weights)
    return create_literal_df(
        sources.spark,
        [(term, weight, n_listings) for term, weight in coefficients],
        "term string, weight double, n_listings bigint",
    )


def cluster_market_segments(
    sources: Sources, n_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster listings with k-means on standardised log price, stars, guest score and service score."""
    feature_exprs = {
        "log_price": F.ln("typical_price"),
        "stars": clean_star_rating(),
        "score": clean_guest_score(),
        "service": F.col("scoreservice"),
    }
    listings = located_listings(sources).select(
        *LISTING_KEY, "hotel_id", "star_number", "overall_score"
    )
    priced_listings = listings.join(compute_median_prices(sources.prices), LISTING_KEY)
    features = with_service_columns(
        priced_listings, service_scores(sources)
    ).withColumns(feature_exprs)
    points = materialize(features.select(*LISTING_KEY, *feature_exprs).dropna())
    scaled_cols = _standardize_columns(points, list(feature_exprs))
    if not scaled_cols:
        return points.selectExpr(*LISTING_KEY, "0 AS segment", "0D AS distance")
    vectors = points.withColumns(scaled_cols).withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    kmeans = KMeans(
        k=n_segments, seed=seed, predictionCol="segment", maxIter=50, tol=0.02
    )
    assignments = kmeans.fit(vectors).transform(vectors)
    centroids = assignments.groupBy("segment").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in scaled_cols)
    )
    squared_distance = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in scaled_cols
    )
    return salted_join(assignments, materialize(centroids), ["segment"]).selectExpr(
        *LISTING_KEY, "segment", f"sqrt({squared_distance}) AS distance"
    )


def _standardize_columns(df: DataFrame, columns: list[str]) -> dict[str, Column]:
    """Return a z-score expression per column, omitting constant columns as they do not affect distance."""
    stat_exprs = (
        f"if(min({c}) < max({c}), array(avg({c}), stddev_pop({c})), NULL)"
        for c in columns
    )
    column_stats = zip(columns, df.selectExpr(*stat_exprs).first())
    return {
        name: (F.col(name) - mean_std[0]) / mean_std[1]
        for name, mean_std in column_stats
        if mean_std
    }


def _build_listing_features(sources: Sources, new_since: datetime) -> DataFrame:
    """Return located listings with cleaned scores, categorical features (``traits``) and an ``is_new`` flag."""
    is_new = (F.min("crawled_at") >= F.lit(new_since)).alias("is_new")
    new_listing_flags = sources.listings.groupBy(LISTING_KEY).agg(is_new)
    listings = with_service_columns(
        located_listings(sources).drop("address").join(new_listing_flags, LISTING_KEY),
        service_scores(sources),
        [*AMENITY_FLAGS, *QUALITY_SCORES],
    ).withColumn("star_number", clean_star_rating())
    categorical_cols = ["province_id", "domain_id", "star_number", *AMENITY_FLAGS]
    categorical_features = F.concat(
        F.array(
            *(F.expr(f"concat_ws('=', '{name}', {name})") for name in categorical_cols)
        ),
        F.coalesce(
            F.array_intersect(words(standard_name("name")), F.lit(_LODGING_WORDS)),
            F.array(),
        ),
    )
    scores = (
        clean_guest_score(name).alias(name)
        for name in ("overall_score", *QUALITY_SCORES)
    )
    return listings.select(
        *LISTING_KEY, "is_new", categorical_features.alias("traits"), *scores
    )


def _with_estimates(
    listings: DataFrame, score_cols: list[str], defaults: dict[str, float]
) -> DataFrame:
    """Add ``<target>_estimate`` for each target in ``defaults``, training on listings that are not new.

    The features are ``traits``, the ``score_cols`` and a missing-value indicator for each score.
    Estimates are clipped to the target's range in the training data.
    """
    numeric_features_sql = ", ".join(
        f"zeroifnull({name}), double({name} IS NULL)" for name in score_cols
    )
    df = materialize(listings).withColumn(
        "numbers", array_to_vector(F.expr(f"array({numeric_features_sql})"))
    )
    train_df = df.where("NOT is_new")
    target_ranges = train_df.selectExpr(
        *(f"array(min({name}), max({name})) AS {name}" for name in defaults)
    ).first()
    trainable_targets = [
        name for name in defaults if target_ranges[name][0] is not None
    ]
    estimates = {
        f"{name}_estimate": F.lit(default) for name, default in defaults.items()
    }
    if trainable_targets:
        vectorizer = CountVectorizer(
            inputCol="traits", outputCol="indicators", vocabSize=_MAX_FEATURES
        )
        vectorizer_model = vectorizer.fit(train_df)
        assembler = VectorAssembler(
            inputCols=["indicators", "numbers"], outputCol="features"
        )
        df = assembler.transform(vectorizer_model.transform(df))
        fit_tasks = [
            partial(_fit_regression, df.where("NOT is_new"), name)
            for name in trainable_targets
        ]
        for name, model in zip(
            trainable_targets, run_concurrently(df.sparkSession, *fit_tasks)
        ):
            df = model.transform(df)
            lower_bound, upper_bound = map(F.lit, target_ranges[name])
            estimates[f"{name}_estimate"] = F.least(
                F.greatest(f"{name}_estimate", lower_bound), upper_bound
            )
    return df.withColumns(estimates)


def _fit_regression(examples: DataFrame, target: str) -> LinearRegressionModel:
    regression = LinearRegression(
        labelCol=target, predictionCol=f"{target}_estimate", regParam=_REGULARIZATION
    )
    return regression.fit(examples.dropna(subset=target))
