"""Build event timelines for a process, such as an order, without joins between event types."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.unions import union_by_name


def build_event_timelines(events: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per non-null key, with an array of each landing day's earliest event per type.

    Each DataFrame has the key, dt, ts, seq and its own payload columns. Events are deduplicated
    before the shuffle, so an array holds at most one event per day however often the key was sent.
    """
    event_dfs = []
    for name, df in events.items():
        payload_cols = [
            column for column in df.columns if column not in (key, "dt", "ts", "seq")
        ]
        event_dfs.append(
            df.select(key, "dt", F.struct("dt", "ts", "seq", *payload_cols).alias(name))
        )
    daily = (
        union_by_name(event_dfs)
        .filter(F.col(key).isNotNull())
        .groupBy(key, "dt")
        .agg(*(F.min(name).alias(name) for name in events))
    )
    return daily.groupBy(key).agg(
        *(F.collect_list(name).alias(name) for name in events)
    )


def first_landed_event(
    timeline_col: str, start: Column, end: Column | None = None
) -> Column:
    """Return the earliest event that landed from `start` to `end`; a null `end` is unbounded."""

    def is_in_range(event: Column) -> Column:
        day = event["dt"]
        return day >= start if end is None else day.between(start, F.coalesce(end, day))

    return F.array_min(F.filter(timeline_col, is_in_range))
