"""Run a Stayweave job."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stayweave.plans.catalog.corrections import apply_verdicts, merge_duplicates
from stayweave.plans.catalog.feed import export_masters
from stayweave.plans.catalog.incremental import apply_batch
from stayweave.plans.catalog.job import publish_catalog, refresh
from stayweave.plans.catalog.retire import retire_listings
from stayweave.plans.prepare.ingest import ingest, read_snapshot_sources
from stayweave.plans.prepare.job import prepare
from stayweave.plans.quality.validation import validate
from stayweave.plans.search.pages import export_pages, search_json
from stayweave.plans.search.requests import answer_requests
from stayweave.registry import discover_queries
from stayweave.session import build_session
from stayweave.sources.database import Database
from stayweave.sources.raw import Sources, get_built_in_aliases
from stayweave.sources.store import Store
from stayweave.streaming import crawls, searches
from stayweave.streaming.plumbing import read_stream

_MAX_DISPLAY_ROWS = 50

# How each streaming job is put together from the command line.
_STREAMING_JOBS = {
    "latest-prices": lambda run: crawls.maintain_latest_prices(
        run.inbox("prices"), run.store
    ),
    "review-counts": lambda run: crawls.maintain_review_counts(
        run.inbox("reviews"), run.store
    ),
    "links": lambda run: crawls.maintain_listing_links(
        run.inbox("listings"), run.sources, run.store
    ),
    "best-offers": lambda run: crawls.maintain_best_offers(
        run.inbox("prices"), run.sources, run.store
    ),
    "first-prices": lambda run: crawls.maintain_first_prices(
        run.inbox("listings"), run.inbox("prices"), run.store
    ),
    "answers": lambda run: searches.maintain_search_answers(
        run.inbox("requests"), run.store
    ),
    "demand": lambda run: searches.maintain_search_demand(
        run.inbox("requests"), run.sources.provinces, run.store
    ),
    "sessions": lambda run: searches.maintain_sessions(
        run.inbox("requests"), run.store
    ),
}


class _Run:
    """One invocation; its public methods without parameters are the commands."""

    def __init__(self, options: Namespace):
        self.options = options

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @cached_property
    def store(self) -> Store:
        return Store(self.spark, self.options.store)

    @cached_property
    def sources(self) -> Sources:
        aliases = self.options.aliases
        if aliases is None:
            return self._origin()
        if aliases in ("built-in", "legacy"):
            rows = get_built_in_aliases(self.spark, legacy=aliases == "legacy")
        else:
            rows = self.spark.read.parquet(aliases)
        return self._origin().replacing(locality_aliases=rows)

    def _origin(self) -> Sources:
        undated = getattr(self.options, "undated", False)
        if self.options.database:
            description = json.loads(self.options.database.read_text(encoding="utf-8"))
            return Sources.from_database(self.spark, Database(**description), undated)
        if self.options.sources:
            return Sources.from_files(self.spark, self.options.sources, undated=undated)
        return read_snapshot_sources(self.store)

    def inbox(self, table: str) -> DataFrame:
        folder = f"{self.options.inbox}/{table}"
        return read_stream(
            self.spark, folder, table, maxBytesPerTrigger=self.options.batch_bytes
        )

    def ingest(self) -> None:
        """Land the sources as a typed snapshot in the store."""
        ingest(self.sources, self.store).show(_MAX_DISPLAY_ROWS)

    def validate(self) -> None:
        """Check the sources and quarantine faulty rows."""
        validate(self.sources, self.store).show()

    def prepare(self) -> None:
        """Upsert the five prepared tables."""
        prepare(self.sources, self.store, self.options.run)

    def publish(self) -> None:
        """Match the prepared tables and upsert the catalogue."""
        publish_catalog(self.store, self.options.run, self.options.legacy)

    def refresh(self) -> None:
        """Prepare, then publish."""
        refresh(self.sources, self.store, self.options.run, self.options.legacy)

    def update(self) -> None:
        """Apply the rows crawled in a period to the catalogue."""
        batch = self.sources.crawled(self.options.since, self.options.before)
        apply_batch(batch, self.store, self.options.batch)

    def retire(self) -> None:
        """Delete the listings that were not crawled lately, and repair their hotels."""
        repaired = retire_listings(
            self.store, self.sources.listings, self.options.unseen_since
        )
        repaired.groupBy("action").count().show()

    def apply_verdicts(self) -> None:
        """Correct the catalogue's offers by the hand-made verdicts."""
        apply_verdicts(self.store, self.sources.match_labels).groupBy(
            "action"
        ).count().show()

    def merge_duplicates(self) -> None:
        """Merge the masters that share a name and a street, and redirect the ids given up."""
        merge_duplicates(self.store).show(_MAX_DISPLAY_ROWS)

    def search(self) -> None:
        """Print one page of a province's hotels as JSON."""
        print(search_json(self.store, self.options.key, self.options.page))

    def answer(self) -> None:
        """Store an answer for every logged request."""
        answer_requests(self.sources.requests, self.store).groupBy(
            "status"
        ).count().show()

    def export_pages(self) -> None:
        """Export all result pages as JSON lines and print their folder."""
        print(export_pages(self.store))

    def export_masters(self) -> None:
        """Export the masters as CSV and print their folder."""
        print(export_masters(self.sources.masters, self.store))

    def stream(self) -> None:
        """Keep a stored table current from arriving files."""
        writer = _STREAMING_JOBS[self.options.job](self)
        every = self.options.every
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer.trigger(**trigger).start().awaitTermination()

    def query(self) -> None:
        """Run a ready-made query."""
        result = discover_queries()[self.options.name](
            self.spark, self.options.source_dir
        )
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(_MAX_DISPLAY_ROWS)

    def queries(self) -> None:
        """List the ready-made queries."""
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = _build_parser().parse_args(arguments)
    options.command(_Run(options))


def _instant(text: str) -> datetime:
    """An ISO date or time, in UTC unless it says otherwise."""
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)


def _build_parser() -> ArgumentParser:
    store, sources, undated, run, legacy = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    store.add_argument("--store", required=True, help="folder of the stored tables")
    origin = sources.add_mutually_exclusive_group()
    origin.add_argument(
        "--sources", help="folder of <table>.parquet; default: the stored snapshot"
    )
    origin.add_argument(
        "--database", type=Path, help="JSON file with a JDBC url and options"
    )
    sources.add_argument(
        "--aliases",
        help='other locality aliases: "built-in", "legacy" or a Parquet path',
    )
    undated.add_argument(
        "--undated",
        action="store_true",
        help="the sources have no times or review scores",
    )
    run.add_argument(
        "--run", type=int, help="rising number that lets a restart skip finished work"
    )
    legacy.add_argument(
        "--legacy", action="store_true", help="use the legacy match and price rules"
    )

    parser = ArgumentParser(prog="stayweave", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(method, *shared: ArgumentParser) -> ArgumentParser:
        name = method.__name__.replace("_", "-")
        subparser = commands.add_parser(name, help=method.__doc__, parents=shared)
        subparser.set_defaults(command=method)
        return subparser

    for method in (
        _Run.ingest,
        _Run.validate,
        _Run.apply_verdicts,
        _Run.answer,
        _Run.export_masters,
    ):
        command(method, store, sources)
    command(_Run.prepare, store, sources, undated, run)
    command(_Run.publish, store, run, legacy)
    command(_Run.refresh, store, sources, undated, run, legacy)
    command(_Run.merge_duplicates, store)
    command(_Run.export_pages, store)
    command(_Run.queries)

    update = command(_Run.update, store, sources)
    update.add_argument(
        "--batch", type=int, required=True, help="rising number of the batch"
    )
    update.add_argument("--since", type=_instant)
    update.add_argument("--before", type=_instant)

    retire = command(_Run.retire, store, sources)
    retire.add_argument("--unseen-since", type=_instant, required=True)

    search = command(_Run.search, store)
    search.add_argument(
        "key", help="a province, in any case and with or without accents"
    )
    search.add_argument("page", type=int, help="counted from 0")

    stream = command(_Run.stream, store, sources)
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="folder with one folder per raw table"
    )
    stream.add_argument(
        "--every", help='such as "1 minute"; default: stop when all files are read'
    )
    stream.add_argument(
        "--batch-bytes", default=str(2**36), help="most input bytes in one batch"
    )

    query = command(_Run.query)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("source_dir")
    query.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )
    return parser
