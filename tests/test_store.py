from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stayweave.sources import store as store_module
from stayweave.sources.schemas import SchemaError
from stayweave.sources.store import TableLayout
from tests.support import recorded_writes, collect_sorted_rows

UNPARTITIONED_LAYOUT = TableLayout("plain", ["key"])
PARTITIONED_LAYOUT = TableLayout("by_area", ["key"], partition_by="value")


@pytest.fixture
def frame(spark):
    def make_df(*rows: str):
        values = ", ".join("('{}', '{}')".format(*row.split("=", 1)) for row in rows)
        return spark.sql(f"VALUES {values} AS rows(key, value)")

    return make_df


def format_key_value_pairs(df):
    return ["=".join(row) for row in collect_sorted_rows(df)]


def test_upsert_replaces_by_key_and_is_idempotent(store, frame):
    table = store[UNPARTITIONED_LAYOUT].upsert(frame("a=1", "b=2"))
    for _ in range(2):
        assert format_key_value_pairs(table.upsert(frame("b=3", "c=4")).read()) == [
            "a=1",
            "b=3",
            "c=4",
        ]


def test_upsert_writes_once_and_preserves_metadata(store, frame):
    store[UNPARTITIONED_LAYOUT].noting(rules="old").upsert(frame("a=1", "b=2"))
    with recorded_writes() as written:
        table = store[UNPARTITIONED_LAYOUT].upsert(frame("b=3"))
    assert len(written) == 1 and table.notes() == {"rules": "old"}


def test_upsert_removes_moved_row_from_old_partition(store, frame):
    table = (
        store[PARTITIONED_LAYOUT]
        .upsert(frame("a=north", "b=", "c=007", "d=x/y=z"))
        .upsert(frame("a=south"))
    )
    assert format_key_value_pairs(table.read()) == ["a=south", "b=", "c=007", "d=x/y=z"]
    (folder,) = map(Path, table.folders())
    assert (folder / "value=south").is_dir() and not (folder / "value=north").exists()


def test_patches_replace_and_delete_by_key_and_are_compacted_at_limit(
    store, frame, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 3)
    table = store[UNPARTITIONED_LAYOUT].patch(frame("a=1", "a=2", "b=1", "c=1"))
    table.patch(frame("a=3", "a=4"), retract=frame("a=", "b="))
    assert format_key_value_pairs(table.read()) == ["a=3", "a=4", "c=1"]
    assert format_key_value_pairs(table.patch(frame("a=5", "b=6")).read()) == [
        "a=5",
        "b=6",
        "c=1",
    ]
    assert len(table.folders()) == 3
    assert format_key_value_pairs(table.delete(frame("c=")).read()) == ["a=5", "b=6"]
    assert len(table.folders()) == 1


@pytest.mark.parametrize("method", ["overwrite", "append", "upsert", "patch"])
def test_writes_are_idempotent_per_run_id(store, frame, method):
    write = getattr(store[UNPARTITIONED_LAYOUT], method)
    write(frame("a=1"), run=0)
    stored = format_key_value_pairs(write(frame("b=2"), run=1).read())
    assert "b=2" in stored
    assert [
        format_key_value_pairs(write(frame("c=3"), run=run_id).read())
        for run_id in (0, 1)
    ] == [stored, stored]


def test_append_compacts_folders_at_limit(store, frame, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    rows = ["a=1", "b=2", "c=3"]
    table = store[UNPARTITIONED_LAYOUT]
    assert [len(table.append(frame(row)).folders()) for row in rows] == [1, 2, 1]
    assert format_key_value_pairs(table.read()) == rows


def test_failed_write_leaves_table_unchanged(spark, store, frame):
    table = store[UNPARTITIONED_LAYOUT].upsert(frame("a=1"))
    failing_df = spark.range(4).select(
        F.col("id").cast("string").alias("key"),
        F.when(F.col("id") < 3, "x").otherwise(F.raise_error("lost")).alias("value"),
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df)
    assert format_key_value_pairs(table.read()) == ["a=1"]


def test_overwrite_retains_old_snapshot_for_existing_readers(store, frame):
    table = store[UNPARTITIONED_LAYOUT].overwrite(frame("a=1"))
    snapshot_df = table.read()
    old_folders = table.folders()
    assert format_key_value_pairs(table.overwrite(frame("b=2")).read()) == ["b=2"]
    assert format_key_value_pairs(snapshot_df) == ["a=1"]
    assert table.obsolete_folders() == old_folders


def test_read_error_includes_missing_table_name(store):
    with pytest.raises(SchemaError, match="plain"):
        store[UNPARTITIONED_LAYOUT].read()
