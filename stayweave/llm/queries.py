"""Queries that run each corpus operator, with default parameters, on the full tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayweave.llm.corpus import held_out, read_table, read_training_labels
from stayweave.llm.decontamination import find_leaks
from stayweave.llm.main_text import extract_main_text
from stayweave.llm.near_duplicates import cluster_near_duplicates
from stayweave.llm.pseudonyms import PII_TYPES, get_configured_key, pseudonymise
from stayweave.llm.quality import QualityClassifier, apply_quality_rules
from stayweave.llm.sparse_suffixes import remove_repeated_passages
from stayweave.llm.super_kmers import remove_repeated_windows
from stayweave.llm.tokens import encode
from stayweave.llm.words import normalize_whitespace
from stayweave.sources.scratch import new_scratch_location


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove windows seen in earlier documents; return total and removed word counts and a hash of the rest."""
    deduped_df = remove_repeated_windows(read_table(spark, source_dir, "documents"))
    digest = F.sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality with a classifier fitted on the positive labels outside the holdout set."""
    documents = read_table(spark, source_dir, "documents")
    classifier = QualityClassifier.fit(
        documents, read_training_labels(spark, source_dir).where("quality = 1")
    )
    scored_df = documents.select(
        "doc_id", held_out().alias("held_out"), classifier.score("text").alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def sentence_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    documents = read_table(spark, source_dir, "documents")
    return encode(documents, verify=True).select(
        "doc_id", "token_ids", "n_tokens", "round_trip"
    )


def pseudonymised_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document with its PII pseudonymised, plus total and per-type replacement counts."""
    documents = pseudonymise(
        read_table(spark, source_dir, "documents"),
        get_configured_key(),
        counts="replaced",
    )
    count_cols = {
        f"n_{pii_type}": F.coalesce(F.col("replaced")[pii_type], F.lit(0))
        for pii_type in PII_TYPES
    }
    counts_df = documents.withColumns(
        {"n_replaced": sum(count_cols.values()), **count_cols}
    )
    return counts_df.select("doc_id", "text", "n_replaced", *count_cols)


def near_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's distinct shingle count, near-duplicate cluster and whether it is kept."""
    return cluster_near_duplicates(read_table(spark, source_dir, "documents"))


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's base rule counts, ``base_failed`` and ``kept`` flags, and anomaly score."""
    documents = read_table(spark, source_dir, "documents")
    results_df = apply_quality_rules(documents, read_training_labels(spark, source_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results_df.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and best alignment."""
    leaks_df = find_leaks(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )
    best_match = F.get("leaks", 0)
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        *(
            F.coalesce(best_match[name], F.lit(0)).alias(name)
            for name in ("score", "similarity")
        ),
        *(best_match[name].alias(name) for name in ("item_id", "start", "stop")),
    )


def suffix_array_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, source_dir, "documents"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extract_main_text(read_table(spark, source_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )
