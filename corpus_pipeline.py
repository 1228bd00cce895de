"""Pipeline that turns crawled documents into token ids for training.

Quality filtering runs first, so deduplication never drops a good document in favour of a low-quality copy.
Deduplication and decontamination run before pseudonymisation modifies the text. Every stage but the last
preserves its input schema. Each is checkpointed to Parquet, so executor loss recomputes at most part of
one stage.

All stages process texts without truncation, treat null text as empty, accept null ids, pass extra columns
through regardless of name, and return no rows for empty input. Duplicate rows remain until the second stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayweave.llm.corpus import read_table, read_training_labels
from stayweave.llm.decontamination import drop_contaminated
from stayweave.llm.near_duplicates import drop_near_duplicates
from stayweave.llm.pseudonyms import get_configured_key, pseudonymise
from stayweave.llm.quality import QualityClassifier
from stayweave.llm.tokens import encode
from stayweave.sources.scratch import new_scratch_location, scratch_scope


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the positive labels; keep all if there are none."""
    positive_labels = read_training_labels(spark, sf_dir).where("quality = 1")
    return QualityClassifier.fit(docs, positive_labels).keep_good(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the first document of each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise each document's text and adjust ``n_chars``, if present, by the change in length."""
    if "n_chars" not in docs.columns:
        return pseudonymise(docs, get_configured_key())
    text_length = F.zeroifnull(F.length("text"))
    masked_df = pseudonymise(
        docs.withColumn("n_chars", F.col("n_chars") - text_length), get_configured_key()
    )
    return masked_df.withColumn("n_chars", F.col("n_chars") + text_length)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token ids (null for null text) and a flag for whether they decode to the text."""
    return encode(docs, verify=True)


STAGES = [
    ("quality_classifier", keep_good),
    ("near_dedup", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("pseudonyms", replace_personal_data),
    ("sentence_pieces", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which also has ``labels`` and ``benchmark``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_location(spark, name).uri
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(output_path)
        docs = spark.read.schema(result.schema).parquet(output_path)
    return docs
