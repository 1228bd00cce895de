from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from stayweave.functions.scores import is_finite
from stayweave.operators.joins import can_broadcast
from stayweave.plans.prepare.enrich import with_provider
from stayweave.plans.prepare.ingest import ingest, read_snapshot_sources
from stayweave.sources import scratch
from stayweave.sources.database import Database
from stayweave.sources.raw import SOURCE_TABLES, Sources, get_built_in_aliases
from stayweave.sources.schemas import SchemaError
from tests.support import assert_same_rows, plan_of, collect_sorted_rows


def test_sources_cast_values_and_drop_unknown_columns(spark):
    raw_df = spark.sql(
        "VALUES ('7', 1, 'x'), ('seven', 2, 'y') AS raw(ID, name, remark)"
    )
    providers = Sources(spark, lambda _: raw_df).providers
    assert providers.dtypes == [("id", "bigint"), ("name", "string")]
    assert collect_sorted_rows(providers) == [(None, "2"), (7, "1")]


def test_star_number_is_parsed_from_decimal_strings(example):
    stars = F.explode(F.lit(["4.0", "4.5", "3", "many", "NaN"]))
    masters = example.replacing(
        masters=example.masters.limit(1).withColumn("star_number", stars)
    ).masters
    assert collect_sorted_rows(masters, "star_number") == [
        (None,),
        (None,),
        (3,),
        (4,),
        (4,),
    ]


def test_exploded_rows_are_broadcastable_only_after_materialization(spark, example):
    exploded = example.masters.select(F.explode(F.split("name", " ")))
    assert not can_broadcast(exploded)
    assert can_broadcast(scratch.materialize(exploded)) and can_broadcast(
        get_built_in_aliases(spark)
    )


def test_ingest_fails_on_missing_column_before_writing(make_sources, store):
    sources = make_sources()
    with pytest.raises(SchemaError, match="quality lacks column meal_score"):
        ingest(sources.replacing(quality=sources.quality.drop("meal_score")), store)
    assert not store.location.exists()


def test_ingest_error_includes_missing_table_name(spark, tmp_path, store):
    with pytest.raises(SchemaError, match="table listings"):
        ingest(Sources.from_files(spark, str(tmp_path)), store)


def test_from_files_reads_orc(spark, tmp_path):
    spark.sql("SELECT 'alpha' AS name, 1 AS id").write.orc(
        str(tmp_path / "providers.orc")
    )
    assert collect_sorted_rows(
        Sources.from_files(spark, str(tmp_path), "orc").providers
    ) == [(1, "alpha")]


def test_from_files_detects_schema_change(spark, tmp_path):
    path = str(tmp_path / "providers.parquet")
    spark.sql("SELECT 1 id, 'alpha' name").write.parquet(path)
    assert collect_sorted_rows(Sources.from_files(spark, str(tmp_path)).providers) == [
        (1, "alpha")
    ]
    spark.sql("SELECT 1 id").write.parquet(path, mode="overwrite")
    with pytest.raises(SchemaError, match="name"):
        Sources.from_files(spark, str(tmp_path)).table("providers")


def test_ingest_is_lossless_and_idempotent(spark, odd_dir, store):
    sources = Sources.from_files(spark, odd_dir)
    for _ in range(2):
        ingest(sources, store)
    for name in (*SOURCE_TABLES, "locality_aliases"):
        assert_same_rows(read_snapshot_sources(store).table(name), sources.table(name))


def load_into_derby(df, url, table):
    """Write a DataFrame to an embedded Derby database and return the rows as written.

    NaN, infinity and null string IDs are replaced first because they cannot be written to Derby.
    """
    double_columns = [column for column, dtype in df.dtypes if dtype == "double"]
    df = df.withColumns(
        {name: F.when(is_finite(name), F.col(name)) for name in double_columns}
    )
    df, options = df.toDF(*map(str.upper, df.columns)), {}
    first_column, dtype = df.dtypes[0]
    if dtype == "string":
        df, options = df.fillna("", first_column), {
            "createTableColumnTypes": f"{first_column} VARCHAR(40)"
        }
    df.write.jdbc(f"{url};create=true", table, properties=options)
    return df


def test_jdbc_snapshot_matches_file_sources(spark, odd_dir, store, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:sources"
    file_sources = Sources.from_files(spark, odd_dir)
    loaded = {}
    for name in SOURCE_TABLES:
        loaded[name] = load_into_derby(file_sources.table(name), url, f"crawl_{name}")
    database = Database(
        url, table_names={name: f"crawl_{name}" for name in SOURCE_TABLES}, parts=4
    )
    sources = Sources.from_database(spark, database)
    ingest(sources, store)
    for name in SOURCE_TABLES:
        assert collect_sorted_rows(
            read_snapshot_sources(store).table(name)
        ) == collect_sorted_rows(loaded[name])
    for name, n_partitions in {"prices": 4, "urls": 4, "masters": 4}.items():
        assert sources.table(name).rdd.getNumPartitions() == n_partitions
    with pytest.raises(SchemaError, match="table requests"):
        sources.table("requests")
    assert sources.locality_aliases.count() == 37
    custom_aliases = load_into_derby(
        file_sources.locality_aliases, url, "locality_aliases"
    )
    assert collect_sorted_rows(
        Sources.from_database(spark, database).locality_aliases
    ) == collect_sorted_rows(custom_aliases)
    assert "BroadcastHashJoin" in plan_of(
        with_provider(sources.listings, sources.providers)
    )


def test_database_repr_omits_connection_details():
    # The URL and password are dummy values.
    database = Database("jdbc:example://db.invalid/hotels", {"password": "made-up"})
    assert "made-up" not in repr(database) and "db.invalid" not in repr(database)


def test_legacy_aliases_differ_for_two_localities(spark):
    default, legacy = (
        set(collect_sorted_rows(get_built_in_aliases(spark, use_legacy)))
        for use_legacy in (False, True)
    )
    assert len(default) == 37
    assert legacy - default == {("hoi an", "ninh binh"), ("phu quoc", "kien gian")}


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        (scoped_df,) = scratch.materialize_all(spark.range(3))
        file = Path(urlparse(scoped_df.inputFiles()[0]).path)
        assert file.is_file() and file.is_relative_to(
            urlparse(scratch.get_shared_folder(spark)).path
        )
    assert not file.exists()
    assert unscoped_df.count() == 3


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
