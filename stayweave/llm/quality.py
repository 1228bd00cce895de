"""Document quality filters: a positive-unlabelled classifier, and rules with anomaly detection."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.llm.corpus import materialize_table
from stayweave.llm.isolation_forest import IsolationForest
from stayweave.llm.positive_unlabelled import LogisticModel, fit_positive_unlabelled
from stayweave.llm.rule_statistics import RATIO_FIELDS, ratios, compute_rule_counts
from stayweave.operators.joins import salted_join

_ANOMALY_BINS = 1000


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression on a text's standardised rule ratios."""

    centres: list[float]
    scales: list[float]
    model: LogisticModel

    @classmethod
    def fit(
        cls, documents: DataFrame, trusted_df: DataFrame, prior: float | None = None
    ) -> "QualityClassifier":
        """Fit on all ``documents``, using those whose ``doc_id`` is in ``trusted_df`` as positives.

        No sampling is applied. The fraction of good documents is estimated unless ``prior`` is given.
        Null, duplicate and unmatched ids in ``trusted_df`` have no effect; if no id matches, all scores
        are 0.5. Documents with a null id are unlabelled, duplicate documents count once per row, and
        scores depend only on the ``text`` column.
        """
        ratios_df = documents.select(
            "doc_id", ratios(compute_rule_counts("text")).alias("ratios")
        )
        labels_df = trusted_df.select("doc_id", F.lit(True).alias("trusted")).distinct()
        train_df = materialize_table(
            salted_join(ratios_df, materialize_table(labels_df), ["doc_id"], "left")
            .drop("doc_id")
            .fillna(False)
        )
        ratio_cols = [F.col("ratios")[index] for index in range(len(RATIO_FIELDS))]
        means, stddevs = train_df.agg(
            F.array(*(F.coalesce(F.avg(ratio), F.lit(0.0)) for ratio in ratio_cols)),
            F.array(
                *(F.greatest(F.stddev_pop(ratio), F.lit(0.01)) for ratio in ratio_cols)
            ),
        ).first()
        train_df = train_df.select(
            "trusted",
            _standardize_features(F.col("ratios"), means, stddevs).alias("features"),
        )
        return cls(
            means,
            stddevs,
            fit_positive_unlabelled(train_df, len(RATIO_FIELDS) + 1, prior),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good quality. Null is scored as an empty string."""
        return self.model.probability(
            _standardize_features(
                ratios(compute_rule_counts(text)), self.centres, self.scales
            )
        )

    def keep_good(self, documents: DataFrame) -> DataFrame:
        """Filter to rows scoring at least 0.5, preserving all columns and duplicates. The result may be empty."""
        return documents.where(self.score("text") >= 0.5)


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    n_trees: int = 100,
    sample_size: int = 256,
) -> DataFrame:
    """Return ``doc_id``, the rule counts, ``base_failed``, ``anomaly`` and ``kept`` for each row.

    A text fails the base rules if it is too short (including null or empty) or too repetitive. Other
    texts are kept unless an isolation forest flags their ratios as anomalous. ``labels`` has a
    ``doc_id`` and a ``quality`` of 1 (good) or 0 (bad). Each tree is trained on ``sample_size`` good
    documents, and the anomaly threshold minimises misclassifications over all labelled documents.

    Null labels are ignored and conflicting labels cancel out. Without bad labels the forest rejects nothing.
    Duplicate rows get identical results, other columns are ignored, and empty input produces empty output.
    """
    counts = F.col("counts")
    too_repetitive = 100 * counts.n_repeat_words > max_repeat_percent * counts.n_words
    stats_df = materialize_table(
        documents.select("doc_id", compute_rule_counts("text").alias("counts"))
    )
    stats_df = stats_df.withColumn(
        "base_failed", (counts.n_words < min_words) | too_repetitive
    )
    valid_labels_df = materialize_table(
        labels.where("quality IN (0, 1)").select("doc_id", "quality").distinct()
    )
    # The square root stabilises variance, so small and large ratios have similar sampling noise.
    features = F.transform(ratios(counts), lambda ratio: F.sqrt(ratio)).alias("point")
    labelled_df = salted_join(
        stats_df.where("NOT base_failed"), valid_labels_df, ["doc_id"]
    )
    labelled_df = materialize_table(labelled_df.select(features, "quality"))
    positives_df = labelled_df.where("quality = 1").select("point")
    forest = IsolationForest.fit(positives_df, len(RATIO_FIELDS), n_trees, sample_size)
    threshold = _calibrate_threshold(
        labelled_df.withColumn("anomaly", forest.anomaly(F.col("point")))
    )
    stats_df = stats_df.withColumn("anomaly", forest.anomaly(features))
    passes_rules = ~F.col("base_failed") & (F.col("anomaly") < threshold)
    return stats_df.select(
        "doc_id", "counts.*", "base_failed", "anomaly", passes_rules.alias("kept")
    )


def _standardize_features(
    values: Column, means: list[float], stddevs: list[float]
) -> Column:
    centred = F.zip_with(values, F.lit(means), lambda value, mean: value - mean)
    return F.array_append(
        F.zip_with(centred, F.lit(stddevs), lambda value, stddev: value / stddev), 1.0
    )


def _calibrate_threshold(labelled_df: DataFrame) -> float:
    """Return the ``anomaly`` threshold that misclassifies the fewest labelled rows, taking the median of ties."""
    bins = labelled_df.groupBy(F.floor(F.col("anomaly") * _ANOMALY_BINS))
    gains = np.zeros(_ANOMALY_BINS + 1)
    for bin_index, net_positives in bins.agg(F.sum(2 * F.col("quality") - 1)).collect():
        gains[bin_index] = net_positives
    gains = np.cumsum(gains)
    best_bins = np.flatnonzero(gains == gains.max())
    return (
        np.inf
        if best_bins[-1] == _ANOMALY_BINS
        else float(best_bins[len(best_bins) // 2] + 1) / _ANOMALY_BINS
    )
