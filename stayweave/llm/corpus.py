"""Helpers for reading corpus tables, building document keys and materialising intermediate results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayweave.session import configured
from stayweave.sources.scratch import materialize

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a table from its Parquet file or directory."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def build_document_key(documents: DataFrame) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    doc_id = documents["doc_id"].cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(documents["text"]).alias("text_hash"))


def select_keyed_text(documents: DataFrame) -> DataFrame:
    """Select only the document key, aliased as ``document``, and the ``text`` column."""
    return documents.select(
        build_document_key(documents).alias("document"), F.col("text").cast("string")
    )


def held_out() -> Column:
    """Check whether ``doc_id`` is in the holdout set, the third of ids whose labels must not be trained on."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, source_dir, "labels").where(~held_out())


def materialize_table(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and clean up its shuffle files to free disk space."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)
