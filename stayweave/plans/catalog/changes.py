"""Compare two builds of the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave import rules
from stayweave.functions.formats import get_matching_condition_names
from stayweave.plans.catalog.offers import CATALOG_COLUMNS


def diff_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the hotels that were added, removed or changed, with the columns that differ."""
    joined = _to_comparable_struct(old, "old").join(
        _to_comparable_struct(new, "new"), "id", "full"
    )
    changed_columns = get_matching_condition_names(
        {
            name: F.expr(f"old.{name} IS DISTINCT FROM new.{name}")
            for name in CATALOG_COLUMNS
        }
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return joined.where("old IS DISTINCT FROM new").select(
        "id",
        change_type.alias("change"),
        F.when(change_type == "changed", changed_columns)
        .otherwise(F.array())
        .alias("changed_columns"),
        F.col("old.price").alias("old_price"),
        F.col("new.price").alias("new_price"),
    )


def _to_comparable_struct(catalog: DataFrame, alias: str) -> DataFrame:
    rounded = catalog.withColumn("rank", F.round("rank", rules.RANK_DECIMALS))
    return rounded.select("id", F.struct(*CATALOG_COLUMNS).alias(alias))
