"""Skew-resistant joins for data in which one key holds a large share of the rows.

When a side is too large to broadcast, rows are counted per key, each hot key is spread over
several salts, and only the other side's rows for those keys are replicated to every salt. A row's
salt is a hash of its values and its input partition ID, so it also spreads duplicate rows and is
deterministic across task retries.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.sources.scratch import materialize, materialize_all

BROADCAST_BYTES_CONF = "spark.stayweave.broadcastBytes"
ROWS_PER_SALT_CONF = "spark.stayweave.rowsPerSalt"
BYTES_PER_TASK_CONF = "spark.stayweave.bytesPerTask"

_CONF_DEFAULTS = {
    BROADCAST_BYTES_CONF: 10 * 2**20,
    ROWS_PER_SALT_CONF: 10_000,
    BYTES_PER_TASK_CONF: 4 * 2**20,
}

# At most this many keys are salted. Any other key holds under a ten-thousandth of the rows.
_MAX_HOT_KEYS = 10_000

# Salts are hash-partitioned across tasks, so several per task are needed to balance the load.
_SALTS_PER_TASK = 4

# The optimizer's default size for a source without statistics.
_UNKNOWN_SIZE = 2**63 - 1

# Column types included in the salt hash. A computed float may differ in its last digit on a task retry.
_EXACT_TYPES = ("string", "int", "bigint", "date", "timestamp")


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, derived from its files without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_task_count(df: DataFrame) -> int:
    """Return the number of tasks that keeps the input per task bounded as the source files grow."""
    spark = df.sparkSession
    sizes = _get_source_sizes(df)
    if _UNKNOWN_SIZE in sizes:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        sum(sizes) // _get_int_conf(df, BYTES_PER_TASK_CONF),
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold."""
    return estimate_size_in_bytes(df) <= _get_int_conf(df, BROADCAST_BYTES_CONF)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small and its size estimate is reliable, which ``explode`` can prevent."""
    plan = df._jdf.queryExecution().optimizedPlan()
    patterns = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    return is_small(df) and not (
        plan.containsPattern(patterns.GENERATE()) and _get_source_sizes(df)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise fall back to a shuffle join.

    Data from a source without size statistics, such as a database, is materialized to measure it.
    """
    if not is_small(df) and _UNKNOWN_SIZE in _get_source_sizes(df):
        df = materialize(df)
    return F.broadcast(df) if can_broadcast(df) else df


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    costly: bool = False,
    counts: DataFrame | None = None,
    grouped: bool = False,
) -> DataFrame:
    """Equi-join a skewed ``df`` to an unskewed ``lookup`` (inner, left, semi or anti).

    Counting the keys scans ``df`` a second time; set ``costly`` to materialize an expensive input first.
    Pass ``counts``, with the row ``count`` per key, to skip that scan.
    Set ``grouped`` if ``lookup`` was just grouped by the join key, so it is reshuffled only for hot keys.
    """
    on = list(on)
    if is_small(df):
        return df.join(lookup, on, how)
    if can_broadcast(lookup):
        return df.join(F.broadcast(lookup), on, how)
    df = materialize(df) if costly else df
    counts = df.groupBy(on).count() if counts is None else counts
    if grouped and not _may_have_hot_keys(df, on):
        return df.join(lookup.hint("merge"), on, how)
    return salted_shuffle_join(df, lookup, on, counts, how)


def salted_shuffle_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    counts: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Run a salted sort-merge join, for a ``lookup`` that grows with ``df`` and must not be broadcast."""
    df, lookup = _salt_and_replicate(df, lookup, on, counts, "_salt")
    return df.join(lookup.hint("merge"), [*on, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run an inner equi-join that handles hot keys on either or both sides."""
    if is_small(left) or is_small(right):
        return left.join(right, list(on))
    left, right = materialize_all(left, right)
    return tiled_join(
        left, right, on, left.groupBy(*on).count(), right.groupBy(*on).count()
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_counts: DataFrame,
    right_counts: DataFrame,
) -> DataFrame:
    """Run an inner shuffle join that salts both sides to split a hot key's cross product across tasks.

    ``left_counts`` and ``right_counts`` hold the row ``count`` per key and may omit rare keys.
    """
    salt_cols = ["_row", "_column"]
    left, right = _salt_and_replicate(left, right, on, left_counts, salt_cols[0])
    right, left = _salt_and_replicate(right, left, on, right_counts, salt_cols[1])
    return left.hint("merge").join(right, [*on, *salt_cols]).drop(*salt_cols)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _salt_and_replicate(
    skewed_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    counts: DataFrame,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    # Cast first, because equal keys only hash to the same value if their types match.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(skewed_df.schema[name].dataType) for name in on)
    )
    hot_keys = F.broadcast(_get_hot_key_salts(counts.withColumn("_key", key_hash)))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = df.withColumn("_key", key_hash).join(
            hot_keys, "_key", "left"
        )
        return with_salt_counts.selectExpr(*df.columns, f"{salt_expr} AS {salt_col}")

    hash_inputs = [
        "spark_partition_id()",
        *(name for name, dtype in skewed_df.dtypes if dtype in _EXACT_TYPES),
    ]
    return (
        add_salt(
            skewed_df,
            f"int(pmod(xxhash64({', '.join(hash_inputs)}), nvl(_n_salts, 1)))",
        ),
        add_salt(other_df, "explode(sequence(0, nvl(_n_salts, 1) - 1))"),
    )


def _may_have_hot_keys(df: DataFrame, on: Sequence[str]) -> bool:
    """Check for skew with a small shuffle: a hash bucket's row count is an upper bound for its keys."""
    rows_per_salt = _get_int_conf(df, ROWS_PER_SALT_CONF)
    n_buckets = 1 + 4 * df.count() // rows_per_salt
    bucket_counts = df.groupBy(F.pmod(F.xxhash64(*on), n_buckets)).count()
    return not bucket_counts.where(F.col("count") > rows_per_salt).isEmpty()


def _get_hot_key_salts(counts: DataFrame) -> DataFrame:
    """Return up to ``_MAX_HOT_KEYS`` distinct hot key hashes with the number of salts each needs."""
    rows_per_salt = _get_int_conf(counts, ROWS_PER_SALT_CONF)
    max_salts = _SALTS_PER_TASK * int(
        counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        counts.where(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), "_key")
        .limit(_MAX_HOT_KEYS)
        .groupBy("_key")
        .agg(
            F.expr(
                f"int(least(ceil(sum(count) / {rows_per_salt}), {max_salts})) AS _n_salts"
            )
        )
    )


def _get_source_sizes(df: DataFrame) -> list[int]:
    """Return the size in bytes of each source table of ``df``; empty if it is built from literals."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    tables = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() != "OneRowRelation"
    )
    return [int(str(table.stats().sizeInBytes())) for table in tables]


def _get_int_conf(df: DataFrame, key: str) -> int:
    return int(df.sparkSession.conf.get(key, str(_CONF_DEFAULTS[key])))
