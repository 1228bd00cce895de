import json
import shutil

import pytest

from stayweave.cli import main
from stayweave.streaming.crawls import LATEST_PRICES
from tests import tables


@pytest.fixture
def source_dir(spark, tmp_path_factory):
    aliases = {"locality_aliases": [{"locality": "da lat", "province": "lam dong"}]}
    return tables.write(
        tmp_path_factory.mktemp("cli"), tables.make_worked_example(), aliases
    )


def test_ingest_prepare_publish_and_search_run_as_separate_commands(
    source_dir, store, capsys
):
    store_args = ["--store", store.location.uri]
    main(["ingest", "--sources", source_dir, *store_args])
    main(["prepare", *store_args])
    main(["publish", *store_args])
    capsys.readouterr()
    main(["search", "Lâm Đồng", "0", *store_args])
    (hotel,) = json.loads(capsys.readouterr().out)
    assert (hotel["id"], hotel["price"], len(hotel["suggest"])) == ("101", "800,000", 2)


def test_stream_command_processes_available_files_and_stops(
    source_dir, store, tmp_path
):
    (tmp_path / "prices").mkdir()
    shutil.copy(f"{source_dir}/prices.parquet", tmp_path / "prices")
    main(
        [
            "stream",
            "latest-prices",
            "--inbox",
            str(tmp_path),
            "--store",
            store.location.uri,
        ]
    )
    assert store[LATEST_PRICES].read().count() == 5


def test_query_command_does_not_overwrite_existing_output(spark, source_dir, tmp_path):
    command = [
        "query",
        "review_counts",
        source_dir,
        "--output",
        str(tmp_path / "counts"),
    ]
    main(command)
    with pytest.raises(Exception, match="already exists"):
        main(command)
    assert spark.read.parquet(command[-1]).count() == 2


def test_queries_command_lists_names_and_descriptions(capsys):
    main(["queries"])
    assert "stale_offers: Find offers" in capsys.readouterr().out
