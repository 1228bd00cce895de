"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayweave.sources.scratch import materialize

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "document",
    "count",
    "score",
    "kept",
    "words",
    "rules",
    "leaks",
    "path",
    "_salt",
    "a.b c",
]

_SYLLABLES = "ka lo mi nu pe ra si to vé wu zan ber".split()


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate mostly unique random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(n_words)
    ]


def text(*parts: list[str]) -> str:
    """Join the words of all parts into one space-separated string."""
    return " ".join(word for part in parts for word in part)


def replace_words(words: list[str], positions) -> list[str]:
    """Return a copy of ``words`` with an "x" appended to the words at the given positions."""
    return [f"{word}x" if i in positions else word for i, word in enumerate(words)]


def table(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame materialized as two files, with ``CONFLICTING_COLUMNS`` added."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)
    return materialize(
        df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
    )
