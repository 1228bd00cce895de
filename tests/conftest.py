import os
from pathlib import Path

import pytest

from stayweave.operators.joins import BROADCAST_BYTES_CONF, ROWS_PER_SALT_CONF
from stayweave.session import build_session, configured
from stayweave.sources.raw import Sources, get_built_in_aliases
from stayweave.sources.store import Store
from tests import tables

pytest.register_assert_rewrite("tests.support")

# Force small inputs through the large-table code paths: salting, no broadcasts, no partition coalescing.
LARGE_SCALE_SETTINGS = {
    BROADCAST_BYTES_CONF: "-1",
    ROWS_PER_SALT_CONF: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    # A half-hour UTC offset and a DST transition in March expose results that depend on the time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", {**settings, "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_huge(spark):
    with configured(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def many_slices(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_dir, tmp_path_factory) -> str:
    """Write the smallest sample tables plus edge-case and random rows, and return the directory."""
    extra_rows = tables.make_edge_case_rows(), tables.make_random_rows(seed=0)
    return tables.write(
        tmp_path_factory.mktemp("odd"), *extra_rows, on_top_of=data_dir / "sf0.001"
    )


@pytest.fixture
def make_sources(spark, tmp_path_factory):
    def _make_sources(**rows_by_table) -> Sources:
        return Sources.from_files(
            spark, tables.write(tmp_path_factory.mktemp("sources"), rows_by_table)
        )

    return _make_sources


@pytest.fixture
def example(spark, make_sources) -> Sources:
    sources = make_sources(**tables.make_worked_example())
    return sources.replacing(locality_aliases=get_built_in_aliases(spark))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
