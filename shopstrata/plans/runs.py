"""Daily run and backfill orchestration: build all layers in order and checkpoint progress.

Every step is idempotent, so an interrupted run can safely be restarted.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date
from itertools import batched

from shopstrata.days import Days
from shopstrata.dimensions import provinces, skus
from shopstrata.facts.orders import order_lines
from shopstrata.plans import layers
from shopstrata.plans.layout import landing_area, loaded_tables
from shopstrata.serving.bulk import CANCELLED, LoadResult
from shopstrata.serving.delivery import load_report_files, write_report_files
from shopstrata.sinks.ledger import Ledger
from shopstrata.summaries import EVENT_DAY_SUMMARIES
from shopstrata.summaries.to_date import correct_order_totals
from shopstrata.tables import EventTable
from shopstrata.warehouse import Warehouse

logger = logging.getLogger(__name__)

DAYS_PER_RUN = 30

Step = tuple[str, Callable[[Warehouse, Days], object]]


class ReportsCancelled(Exception):
    """Raised when some reports exceed the bad-row threshold. The other reports are still loaded."""


def load_logs(warehouse: Warehouse, days: Days) -> None:
    loaded_tables(warehouse.folder).load_logs(landing_area(warehouse.folder), days)


def load_business_feeds(warehouse: Warehouse, days: Days) -> None:
    loaded_tables(warehouse.folder).load_business_feeds(
        landing_area(warehouse.folder), days
    )


def restate_earlier_days(warehouse: Warehouse, days: Days) -> None:
    """Rebuild the summaries for the event dates of late-arriving facts.

    Later rolling and cumulative totals depend on those summaries. Published reports are unchanged.
    """
    # A bootstrapped history has no dimension snapshots, so build those that late order lines need.
    late_order_days = _get_late_data_days(warehouse, order_lines, days)
    for dimension in (skus, provinces):
        for date_range in Days.stretches(
            late_order_days - dimension.stored_days(warehouse)
        ):
            warehouse.build([dimension], date_range)
    stale_summaries = defaultdict(list)
    for fact, summaries in EVENT_DAY_SUMMARIES.items():
        for date_range in Days.stretches(_get_late_data_days(warehouse, fact, days)):
            stale_summaries[date_range] += summaries
    for date_range, summaries in stale_summaries.items():
        warehouse.build(summaries, date_range)
    correct_order_totals(warehouse, days)


def serve_reports(warehouse: Warehouse, days: Days) -> list[LoadResult]:
    """Export each day's reports and load them into serving tables; raise if any is cancelled."""
    results = []
    for day in days:
        write_report_files(warehouse, day)
        results += load_report_files(warehouse, day)
    if cancelled := [result.label for result in results if result.status == CANCELLED]:
        raise ReportsCancelled(
            f"too many bad rows, so not loaded: {', '.join(cancelled)}"
        )
    return results


BUILD_STEPS: tuple[Step, ...] = (
    ("load-logs", load_logs),
    ("load-business-feeds", load_business_feeds),
    ("dimensions", layers.DIMENSIONS.build),
    ("facts", layers.FACTS.build),
    ("restate-earlier-days", restate_earlier_days),
    ("daily-summaries", layers.DAILY_SUMMARIES.build),
    ("rolling-summaries", layers.ROLLING_SUMMARIES.build),
    ("to-date-summaries", layers.TO_DATE_SUMMARIES.build),
    ("reports", layers.REPORTS.build),
)
DAILY_STEPS: tuple[Step, ...] = (*BUILD_STEPS, ("serve-reports", serve_reports))


def run_day(warehouse: Warehouse, day: date) -> None:
    """Run the pipeline for one business day, from the landing area to the serving tables."""
    run_steps(warehouse, Days.only(day), DAILY_STEPS)


def backfill(
    warehouse: Warehouse, days: Days, days_per_run: int = DAYS_PER_RUN
) -> None:
    """Build unfinished days in chronological order, in batches of `days_per_run`.

    Each batch is scanned once regardless of size, so larger batches are faster and smaller ones
    lose less work on failure.
    """
    for date_range in Days.stretches(set(days) - finished_days(warehouse)):
        for batch in batched(date_range, days_per_run):
            run_steps(warehouse, Days(batch[0], batch[-1]), BUILD_STEPS)


def run_steps(warehouse: Warehouse, days: Days, steps: Sequence[Step]) -> None:
    """Run the steps in order, stopping at the first failure.

    An interrupted run for the same date range resumes from its first incomplete step. If the
    previous run completed, all steps are rerun.
    """
    run_ledger = _get_finished_run_ledger(warehouse)
    range_key = f"{days.first}_{days.last}"
    run_name = f"{range_key}_{1 + sum(name.startswith(range_key) for name in run_ledger.names())}"
    step_ledger = Ledger(warehouse.folder / "runs" / "steps" / run_name)
    completed_steps = step_ledger.names()
    for name, step in steps:
        if name not in completed_steps:
            logger.info("run %s: %s", run_name, name)
            step(warehouse, days)
            step_ledger.record(name)
    run_ledger.record(run_name)


def finished_days(warehouse: Warehouse) -> set[date]:
    date_ranges = (
        name.split("_")[:2] for name in _get_finished_run_ledger(warehouse).names()
    )
    return {
        day for bounds in date_ranges for day in Days(*map(date.fromisoformat, bounds))
    }


def _get_finished_run_ledger(warehouse: Warehouse) -> Ledger:
    return Ledger(warehouse.folder / "runs" / "finished")


def _get_late_data_days(
    warehouse: Warehouse, fact: EventTable, landing_days: Days
) -> set[date]:
    return {
        day
        for day in fact.days_touched(warehouse, landing_days)
        if day < landing_days.first
    }
