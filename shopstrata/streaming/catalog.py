"""Registry of standalone streaming jobs, with their source topics and lookup tables."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.days import Days
from shopstrata.dimensions.products import build_labelled_skus, with_spu_name
from shopstrata.sinks.files import Folder
from shopstrata.sources.feeds import CHANGE_TOPIC, LOG_TOPIC
from shopstrata.sources.parsing import LOADED, parse_change_lines, parse_log_lines
from shopstrata.sources.raw import RawTables
from shopstrata.streaming import (
    arrivals,
    lateness,
    orders,
    trade_windows,
    traffic_windows,
)
from shopstrata.streaming.jobs import StreamJob
from shopstrata.streaming.payments import PaymentMatching

LOG_JOBS = (
    traffic_windows.TrafficWindows,
    traffic_windows.KeywordWindows,
    arrivals.PageVisitorWindows,
    arrivals.UserReturnWindows,
)
CHANGE_JOBS = (
    lateness.LatenessClassifier,
    orders.OrderLineAssembly,
    PaymentMatching,
    trade_windows.UserTradeWindows,
    trade_windows.ProvinceOrderWindows,
    trade_windows.SkuOrderWindows,
)
JOBS = {job_class.name: job_class for job_class in (*LOG_JOBS, *CHANGE_JOBS)}

_LABEL_LOOKUPS: dict[type[StreamJob], Callable[[RawTables, Days], DataFrame]] = {
    PaymentMatching: lambda raw, day: raw.snapshot("base_dic", day),
    trade_windows.ProvinceOrderWindows: lambda raw, day: raw.snapshot(
        "base_province", day
    ),
    trade_windows.SkuOrderWindows: lambda raw, day: with_spu_name(
        build_labelled_skus(raw, day), raw, day
    ),
}


def create_job[Job: StreamJob](
    job_class: type[Job], root: Folder, raw: RawTables, snapshot_date: date
) -> Job:
    """Create a job, loading its lookup table, if any, from the `snapshot_date` snapshots."""
    if job_class not in _LABEL_LOOKUPS:
        return job_class(root)
    return job_class(
        root, _LABEL_LOOKUPS[job_class](raw, Days.only(snapshot_date)).drop("dt")
    )


def make_snapshot_reader(
    raw: RawTables, snapshot_date: date
) -> Callable[[str], DataFrame]:
    """Return a function that reads a feed's snapshot for the given date."""
    return lambda feed: raw.snapshot(feed, Days.only(snapshot_date)).drop("dt")


def parse_job_messages(
    job_class: type[StreamJob], read_topic: Callable[[str], DataFrame]
) -> DataFrame:
    """Parse the job's source topic and return the successfully loaded, typed messages."""
    if job_class in LOG_JOBS:
        messages = parse_log_lines(read_topic(LOG_TOPIC))
    else:
        messages = parse_change_lines(read_topic(CHANGE_TOPIC))
    return messages.filter(F.col("status") == LOADED).drop("status", "line")
