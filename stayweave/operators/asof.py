"""As-of join that finds the nearest event in time without a per-key cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.operators.joins import union_all
from stayweave.operators.ordering import max_before, min_after, with_running_aggregates


def asof_join(
    df: DataFrame,
    events: DataFrame,
    join_keys: Sequence[str],
    row_time: str,
    event_time: str,
    forward: bool = False,
) -> DataFrame:
    """Join each row to the latest event with the same key at or before ``row_time``.

    With ``forward``, use the earliest event at or after that time. Event columns are null when
    there is no match. ``events`` must be unique by key and timestamp.

    Both inputs are unioned into one timeline that is scanned in slices. For a key that is hot on
    both sides, the work is distributed and grows with the sum of the row counts, not their product.
    """
    payload_columns = [
        name for name in events.columns if name not in (*join_keys, event_time)
    ]
    timeline = union_all(
        [
            df.withColumns(
                {
                    "_time": F.col(row_time),
                    "_turn": F.lit(-1 if forward else 1),
                    "_spread": F.xxhash64(*df.columns),
                }
            ),
            events.select(
                *join_keys,
                F.col(event_time).alias("_time"),
                F.lit(0).alias("_turn"),
                F.struct(event_time, *payload_columns).alias("_event"),
            ),
        ]
    )
    nearest_event = (min_after if forward else max_before)(F.col("_event"))
    scanned_df = with_running_aggregates(
        timeline, join_keys, ["_time", "_turn", "_spread"], _nearest=nearest_event
    )
    return scanned_df.where("_turn <> 0").select(*df.columns, "_nearest.*")
