import random
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayweave import rules
from stayweave.functions import formats, scores


def evaluate(spark, column, values):
    df = spark.createDataFrame(list(enumerate(values)), "number int, x double")
    return [result for _, result in sorted(df.select("number", column).collect())]


def test_service_score_treats_unknown_as_zero_and_propagates_nulls(spark):
    inputs = [
        (1, 1, -1, 0, 9, 9),
        (1, 1, 1, 1, 10, 10),
        (-1,) * 6,
        (1, 1, 1, 1, None, 9),
    ]
    df = spark.createDataFrame(
        inputs, ", ".join(f"{name} int" for name in rules.SERVICE_INPUTS)
    )
    results = [row[0] for row in df.select(scores.service_score()).collect()]
    assert results == pytest.approx([0.660756, 0.689974, 0.5, None], abs=1e-6)


def test_price_score_increases_from_half_to_one(spark):
    results = evaluate(spark, scores.price_score("x"), [0.0, 1e6, 2e6, 1e300])
    assert results == pytest.approx([0.5, 0.622459, 0.731059, 1], abs=1e-6)


def test_is_valid_price_accepts_only_finite_positive_amounts(spark):
    results = evaluate(
        spark, scores.is_valid_price("x"), [0.1, 0.0, -1.0, nan, inf, None]
    )
    assert results == [True, False, False, False, False, None]


def test_price_text_rounds_half_to_even(spark):
    results = evaluate(
        spark, formats.price_text("x"), [1_250_000.5, 2.5, 3.5, 0.5, 16_777_217.0]
    )
    assert results == ["1,250,000", "2", "4", "0", "16,777,217"]


def test_format_decimal_returns_shortest_round_trip_string(spark):
    rng = random.Random(2)
    values = [8.0, 7.3, 0.0, -0.0, 0.1 + 0.2, 1e7, 12345678.9, -1e-7, 2e23, 1e-300]
    values += [
        float(f"{rng.uniform(-9, 9):.{n % 12}f}e{n % 61 - 30}") for n in range(2000)
    ]
    results = evaluate(
        spark, formats.format_decimal(F.col("x")), [*values, nan, inf, -inf, None]
    )
    expected = [np.format_float_positional(value, trim="0") for value in values]
    assert results == [*expected, "NaN", "Infinity", "-Infinity", None]
