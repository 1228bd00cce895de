"""Logistic regression with positive-unlabelled (PU) learning.

If a fraction ``prior`` of the unlabelled rows is positive, the loss on negatives can be estimated
without negative labels: it is the loss on the unlabelled rows minus ``prior`` times the loss on the
positives. Overfitting can make this estimate negative, so it is clipped at zero (Kiryo et al.,
"Positive-unlabeled learning with non-negative risk estimator", NeurIPS 2017).

With logistic loss, the clipped risk is the maximum of two convex functions, which Newton's method
minimises in a few iterations. Each iteration aggregates all rows in Spark and collects one small matrix.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.llm.batches import to_matrix, map_arrow_batches

_MAX_ITERATIONS = 30
_SCORE_BINS = 10_000


@dataclass(frozen=True)
class LogisticModel:
    """Feature weights and the positive class prior used to fit them."""

    weights: np.ndarray
    prior: float

    def probability(self, features: Column) -> Column:
        """Return the predicted probability of the positive class."""
        terms = F.zip_with(
            features, F.lit(self.weights.tolist()), lambda value, weight: value * weight
        )
        return 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term))
        )


def fit_positive_unlabelled(
    df: DataFrame, n_features: int, prior: float | None = None
) -> LogisticModel:
    """Fit a model on ``features``, using all rows as unlabelled and ``trusted`` rows as positive.

    Features should be roughly unit scale and include an intercept term. If ``prior`` is omitted, it is
    estimated from the scores of a coarse initial fit. With no trusted rows, every probability is 0.5.
    """
    n_rows, n_trusted = df.agg(F.count("*"), F.count_if("trusted")).first()
    model = LogisticModel(np.zeros(n_features), prior or 0.5)
    if not n_trusted:
        return model
    optimizer = _RiskMinimizer(df, n_rows, n_trusted)
    if prior is None:
        coarse_model = optimizer.minimise(model, tolerance=1e-2)
        model = LogisticModel(
            coarse_model.weights,
            estimate_prior(df, coarse_model.probability(F.col("features"))),
        )
    return optimizer.minimise(model, tolerance=1e-3)


def estimate_prior(df: DataFrame, score: Column) -> float:
    """Estimate the fraction of positives in ``df`` from a score in [0, 1] that ranks them highest.

    Rows above a high score cutoff are assumed positive, so the prior is the fraction of all rows above
    the cutoff divided by the fraction of trusted rows above it. The cutoff is chosen with an upper
    confidence bound (Garg et al., NeurIPS 2021). The estimate is then reduced by one standard error,
    because overestimating the prior hurts the fit far more than underestimating it.
    """
    histogram_df = df.groupBy(F.floor(score * _SCORE_BINS)).agg(
        F.count("*"), F.count_if("trusted")
    )
    _, n_rows, n_trusted = np.cumsum(
        sorted(histogram_df.collect(), reverse=True), axis=0
    ).T
    n_rows = n_rows[n_trusted > 0]
    n_trusted = n_trusted[n_trusted > 0]
    row_fraction = n_rows / n_rows[-1]
    trusted_fraction = n_trusted / n_trusted[-1]
    cutoff = np.argmin((row_fraction + 2 / np.sqrt(n_trusted[-1])) / trusted_fraction)
    relative_error = np.sqrt(n_trusted[-1] - n_trusted[cutoff] + 1) / n_trusted[cutoff]
    return float(row_fraction[cutoff] / trusted_fraction[cutoff] / (1 + relative_error))


@dataclass(frozen=True)
class _RiskEstimate:
    """Values, gradients and Hessians of the regularised positive risk and the estimated negative risk."""

    values: np.ndarray
    slopes: np.ndarray
    curvatures: np.ndarray

    @property
    def non_negative(self) -> float:
        return self.values[0] + max(self.values[1], 0)

    def newton_step(self) -> np.ndarray:
        """Return the step that minimises the clipped risk under the quadratic approximations.

        Clipping is equivalent to maximising over a coefficient in [0, 1] on the negative risk, so the
        minimum clipped risk is the largest of the minimum weighted risks.
        """
        coefficients = np.stack([np.ones(1001), np.linspace(0, 1, 1001)], axis=1)
        gradients = coefficients @ self.slopes
        steps = -np.linalg.solve(
            np.tensordot(coefficients, self.curvatures, 1), gradients[..., None]
        )[..., 0]
        return steps[
            np.argmax(coefficients @ self.values + (gradients * steps).sum(axis=1) / 2)
        ]


@dataclass(frozen=True)
class _RiskMinimizer:
    rows: DataFrame
    n_rows: int
    n_trusted: int

    def minimise(self, model: LogisticModel, tolerance: float) -> LogisticModel:
        """Run Newton's method with step halving until the risk changes by less than ``tolerance``."""
        risk = self._risk(model)
        step = risk.newton_step()
        for _ in range(_MAX_ITERATIONS):
            candidate = LogisticModel(model.weights + step, model.prior)
            new_risk = self._risk(candidate)
            improvement = risk.non_negative - new_risk.non_negative
            if improvement > 0:
                model = candidate
                risk = new_risk
                step = new_risk.newton_step()
            else:
                step = step / 2
            if abs(improvement) < tolerance:
                break
        return model

    def _risk(self, model: LogisticModel) -> _RiskEstimate:
        weights, dim = model.weights, len(model.weights)
        row_weight = 1 / self.n_rows
        trusted_weight = model.prior / self.n_trusted

        def compute_partial_sums(batches):
            sums = np.zeros((2, 1 + dim + dim**2))
            for batch in batches:
                features = to_matrix(batch["features"], dim).astype(float)
                positive_weights = trusted_weight * batch["trusted"].to_numpy(
                    zero_copy_only=False
                )
                sums[0] += _logistic_loss(features, weights, positive_weights)
                sums[1] += _logistic_loss(
                    -features, weights, row_weight - positive_weights
                )
            yield pa.record_batch({"sums": [sums.ravel()]})

        sums_df = map_arrow_batches(
            self.rows.select("features", "trusted"),
            compute_partial_sums,
            "sums array<double>",
        )
        total = (
            sums_df.agg(Summarizer.sum(array_to_vector(F.col("sums"))))
            .first()[0]
            .toArray()
            .reshape(2, -1)
        )
        # The L2 penalty must outweigh the sampling error of the positives, so it decays at the same rate.
        reg_param = 0.1 / np.sqrt(self.n_trusted)
        penalty = reg_param * np.hstack(
            [weights @ weights / 2, weights, np.eye(dim).ravel()]
        )
        total = total + np.outer([1, 0], penalty)
        return _RiskEstimate(
            total[:, 0], total[:, 1 : 1 + dim], total[:, 1 + dim :].reshape(2, dim, dim)
        )


def _logistic_loss(
    features: np.ndarray, weights: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Return the weighted loss for positive labels, its gradient and its Hessian as one flat array."""
    losses = np.logaddexp(0, -features @ weights)
    probs = np.exp(-losses)
    hessian = features.T * (sample_weights * probs * (1 - probs)) @ features
    return np.hstack(
        [
            sample_weights @ losses,
            sample_weights * (probs - 1) @ features,
            hessian.ravel(),
        ]
    )
