"""Distributed ridge regression for data with few columns and any number of rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def fit_ridge(observations: DataFrame, penalty: float) -> tuple[int, list[float]]:
    """Regress the last column on the others, all of type double; the intercept is not penalised.

    Returns the row count and the coefficients, intercept first. The list is empty if there are no rows.

    Uses tall-skinny QR: each task computes a small R factor, and those are combined (Demmel et al.,
    "Communication-optimal parallel and sequential QR and LU factorizations", 2012). Unlike the normal
    equations this never squares the inputs, so it stays numerically stable with extreme outliers.
    """
    n_cols = len(observations.columns) + 1

    def compute_r_factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_rows, r_factor = 0, np.zeros((n_cols, n_cols))
        for batch in batches:
            matrix = np.column_stack([np.ones(batch.num_rows), *batch.columns])
            n_rows = n_rows + len(matrix)
            r_factor = np.linalg.qr(np.vstack([r_factor, matrix]), mode="r")
        yield pa.record_batch({"n_rows": [n_rows], "factor": [r_factor.ravel()]})

    partials = observations.mapInArrow(
        compute_r_factor, "n_rows bigint, factor array<double>"
    ).collect()
    n_rows = sum(row.n_rows for row in partials)
    if not n_rows:
        return 0, []
    penalty_rows = np.sqrt(penalty) * np.eye(n_cols)[1:-1]
    stacked = np.vstack(
        [*(np.reshape(row.factor, (n_cols, n_cols)) for row in partials), penalty_rows]
    )
    r_factor = np.linalg.qr(stacked, mode="r")
    return n_rows, np.linalg.solve(r_factor[:-1, :-1], r_factor[:-1, -1]).tolist()
