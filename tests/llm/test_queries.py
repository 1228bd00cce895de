"""Test the predefined corpus queries and the pipeline on the sample tables."""

import html
import re
from concurrent.futures import ThreadPoolExecutor
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stayweave.llm import queries
from stayweave.llm.tokens import decode
from tests.llm.support import CONFLICTING_COLUMNS

QUERY_NAMES = [
    "near_dedup",
    "quality_scores",
    "substring_dedup",
    "suffix_array_dedup",
    "benchmark_leaks",
    "quality_rules",
    "secret_findings",
    "sentence_pieces",
    "pseudonymised_documents",
    "page_texts",
]


@pytest.fixture(scope="module")
def database(spark, data_dir):
    """Return a DuckDB connection with the sample tables and each query's result registered by name."""
    sample_dir = str(data_dir / "sf0.01")
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda name: getattr(queries, name)(spark, sample_dir).toArrow(),
            QUERY_NAMES,
        )
        for name, arrow_table in zip(QUERY_NAMES, results):
            connection.register(name, arrow_table)
    return connection


@pytest.fixture(scope="module")
def ask(database):
    return lambda sql: database.sql(sql).fetchall()


def write_corpus(rows, sample_dir, output_dir):
    """Copy the sample labels and benchmark, and write ``rows`` as documents with ``CONFLICTING_COLUMNS``."""
    for name in ("labels", "benchmark"):
        pq.write_table(
            pq.read_table(sample_dir / f"{name}.parquet"),
            output_dir / f"{name}.parquet",
        )
    extra_fields = ((name, pa.string()) for name in CONFLICTING_COLUMNS)
    schema = pa.schema(
        [*pq.read_schema(sample_dir / "documents.parquet"), *extra_fields]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / "documents.parquet")
    return str(output_dir)


def test_pipeline_returns_no_rows_for_empty_corpus(spark, data_dir, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus([], data_dir / "sf0.001", tmp_path)
    ).isEmpty()
