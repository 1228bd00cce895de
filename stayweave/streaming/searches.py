"""Streaming jobs on the search log. Each job deduplicates redelivered requests by request ID."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stayweave.functions.times import microseconds, shift_timestamp
from stayweave.operators.joins import broadcast_if_small, salted_join, union_all
from stayweave.plans.catalog.job import read_catalog
from stayweave.plans.search.pages import page_places
from stayweave.plans.search.requests import answers, with_normalized_key
from stayweave.sources.scratch import materialize
from stayweave.sources.store import TableLayout, Store
from stayweave.streaming.plumbing import handle_batches, overlapping, upsert_changes

LIVE_ANSWERS = TableLayout("live_answers", ["request_id"])
SEARCH_DEMAND = TableLayout("search_demand", ["province", "hour_start"])
VISITOR_ACTIVITY = TableLayout("visitor_activity")
SEARCH_SESSIONS = TableLayout("search_sessions", ["visitor_id", "session_start"])

# Maximum inactivity gap within a session.
SESSION_GAP = timedelta(minutes=30)


def maintain_search_answers(requests: DataFrame, store: Store) -> DataStreamWriter:
    """Append an answer for every new request, using the catalog snapshot taken at job start."""
    catalog = read_catalog(store)
    places = materialize(page_places(catalog))

    def append_answers(batch_df: DataFrame, batch_id: int) -> None:
        store[LIVE_ANSWERS].append(answers(batch_df, places, catalog), batch_id)

    return handle_batches(
        _deduplicate_request_stream(requests), store, LIVE_ANSWERS, append_answers
    )


def maintain_search_demand(
    requests: DataFrame, provinces: DataFrame, store: Store
) -> DataStreamWriter:
    """Upsert search counts per province and UTC hour. Keys that match no province are counted under ""."""
    province_names = broadcast_if_small(provinces.select("name_no_accent").distinct())
    joined = _deduplicate_request_stream(requests).join(
        province_names, F.expr("normalized_key = name_no_accent"), "left"
    )
    province = F.expr("coalesce(name_no_accent, '') AS province")
    hourly_groups = joined.groupBy(province, F.window("requested_at", "1 hour"))
    counts = hourly_groups.agg(
        F.count("*").alias("n_requests"), F.expr("count_if(page = 0) AS n_first_page")
    )
    demand = counts.selectExpr(
        "province", "window.start AS hour_start", "n_requests", "n_first_page"
    )
    return upsert_changes(demand, store, SEARCH_DEMAND)


def maintain_sessions(
    requests: DataFrame, store: Store, gap: timedelta = SESSION_GAP
) -> DataStreamWriter:
    """Incrementally sessionize each visitor's requests, including sessions that are still open.

    A late request can merge two sessions, and Spark's session windows cannot retract emitted rows.
    Each micro-batch therefore appends to an activity log, and the affected sessions are recomputed
    from that log. Both tables are read only from the batch's oldest request on, to skip old history.
    """
    sessions_table = store[SEARCH_SESSIONS]

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        activity = (
            store[VISITOR_ACTIVITY]
            .append(aggregate_activity_by_slot(batch_df, gap), batch_id)
            .read()
        )
        if not sessions_table.exists():
            sessions_table.overwrite(sessions(activity, gap))
            return
        new_periods = batch_df.selectExpr(
            "visitor_id", "requested_at AS session_start", "requested_at AS session_end"
        )
        stale_sessions = materialize(
            _filter_near_periods(
                sessions_table.read(), "session_start", "session_end", new_periods, gap
            )
        )
        affected_activity = _filter_near_periods(
            activity,
            "first_at",
            "last_at",
            union_all([new_periods, stale_sessions]),
            timedelta(),
        )
        sessions_table.patch(
            sessions(materialize(affected_activity), gap), retract=stale_sessions
        )

    visitor_requests = _deduplicate_request_stream(
        requests.where("visitor_id IS NOT NULL")
    )
    return handle_batches(visitor_requests, store, SEARCH_SESSIONS, update_sessions)


def aggregate_activity_by_slot(requests: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate requests by visitor, normalized key and slot (a tumbling window of length ``gap``)."""
    slot = F.window("requested_at", f"{microseconds(gap)} microseconds")["start"].alias(
        "slot"
    )
    return requests.groupBy("visitor_id", slot, "normalized_key").agg(
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        F.count("*").alias("n_requests"),
        F.expr("max(if(page >= 0, page, NULL)) AS max_page"),
    )


def sessions(activity: DataFrame, gap: timedelta) -> DataFrame:
    """Build sessions from per-slot activity.

    A slot never spans two sessions, so the gap-detection window needs only one row per slot. This
    limits skew: even a continuously active bot's partition is bounded by the number of time slots.
    """
    slots = activity.groupBy("visitor_id", "slot").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    visitor_window = Window.partitionBy("visitor_id").orderBy("slot")
    idle_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(visitor_window)
    )
    slot_sessions = slots.withColumn(
        "is_break", idle_micros > microseconds(gap)
    ).select(
        "visitor_id",
        "slot",
        F.count_if("is_break").over(visitor_window).alias("session"),
    )
    return (
        salted_join(activity, slot_sessions, ["visitor_id", "slot"])
        .groupBy("visitor_id", "session")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            F.sum("n_requests").alias("n_requests"),
            F.count_distinct("normalized_key").alias("n_keys"),
            F.max("max_page").alias("max_page"),
        )
        .drop("session")
    )


def _filter_near_periods(
    df: DataFrame, start_col: str, end_col: str, periods: DataFrame, reach: timedelta
) -> DataFrame:
    """Return rows that overlap the time range of their visitor's ``periods``, padded by ``reach``."""
    time_ranges = periods.groupBy("visitor_id").agg(
        shift_timestamp(F.min("session_start"), -reach).alias("earliest"),
        shift_timestamp(F.max("session_end"), reach).alias("latest"),
    )
    return overlapping(df, ["visitor_id"], start_col, end_col, time_ranges).select(
        df.columns
    )


def _deduplicate_request_stream(requests: DataFrame) -> DataFrame:
    return with_normalized_key(requests.dropDuplicates(["request_id"]))
