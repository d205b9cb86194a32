"""CLI command handlers. Function names become subcommands, and docstrings become help text."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from shopstrata.catalog import QUERIES
from shopstrata.cli.invocation import ALL_TABLES, Invocation
from shopstrata.days import Days
from shopstrata.dimensions import calendar
from shopstrata.ingest.extract import extract_snapshots, union_shards
from shopstrata.ingest.loaded import BUSINESS_TABLES
from shopstrata.plans import layers, runs, shortcuts
from shopstrata.plans.database_sync import export_report
from shopstrata.plans.inventory import compute_control_totals
from shopstrata.plans.layout import (
    landing_area,
    loaded_tables,
    realtime_folder,
    streams_folder,
)
from shopstrata.plans.views import register_views
from shopstrata.serving.targets import TargetTables, export_reports
from shopstrata.sinks.versioned import find_unused_folders
from shopstrata.sources.feeds import SNAPSHOT_FEEDS
from shopstrata.streaming.catalog import (
    JOBS,
    make_snapshot_reader,
    parse_job_messages,
    create_job,
)
from shopstrata.streaming.realtime import LayeredWarehouse
from shopstrata.tables import StatefulTable


def extract(ctx: Invocation) -> None:
    """Extract the day's full table snapshots from a database, a dump or the archive."""
    sources = ctx.sources
    options = ctx.options
    landing = landing_area(ctx.root)
    if not sources:
        feeds = options.tables or SNAPSHOT_FEEDS
        read_archived = partial(ctx.archive.snapshot, days=ctx.days)
        extract_snapshots(read_archived, landing, options.day, feeds)
        return
    shards_by_table = {names[0]: names for names in options.shards}
    secondary_shards = {name for names in options.shards for name in names[1:]}

    def read_source(table: str) -> DataFrame:
        names = shards_by_table.get(table, [table])
        return union_shards([source.read(name) for source in sources for name in names])

    tables = [
        name
        for name in options.tables or sources[0].table_names()
        if name not in secondary_shards
    ]
    extract_snapshots(read_source, landing, options.day, tables)


def receive(ctx: Invocation) -> None:
    """Copy the day's unparsed lines from the archive to the landing area."""
    landing_area(ctx.root).receive(ctx.archive.lines(ctx.days))


def load_logs(ctx: Invocation) -> None:
    """Load the day's behaviour log from the landing area."""
    runs.load_logs(ctx.warehouse, ctx.days)


def load_business_feeds(ctx: Invocation) -> None:
    """Load the day's snapshots and CDC feeds from the landing area."""
    tables = ctx.chosen(BUSINESS_TABLES)
    loaded_tables(ctx.root).load_business_feeds(
        landing_area(ctx.root), ctx.days, tables
    )


def build_layer(ctx: Invocation) -> None:
    """Build this layer for the given day."""
    table = None if ctx.options.table == ALL_TABLES else ctx.options.table
    ctx.options.layer.build(ctx.warehouse, ctx.days, table)


def restate_earlier_days(ctx: Invocation) -> None:
    """Restate earlier daily summaries with late-arriving facts ingested on the given day."""
    runs.restate_earlier_days(ctx.warehouse, ctx.days)


def serve_reports(ctx: Invocation) -> None:
    """Load the day's reports into their serving tables, once per load label."""
    for result in runs.serve_reports(ctx.warehouse, ctx.days):
        print(result)


def export(ctx: Invocation) -> None:
    """Upsert each report's history into the database table of the same name."""
    reports = layers.REPORTS.by_name
    days = Days(first=ctx.options.since)
    for database in ctx.databases:
        for name in ctx.options.tables or sorted(
            reports.keys() & database.table_names()
        ):
            export_report(ctx.warehouse, reports[name], days, database)


def export_to_folder(ctx: Invocation) -> None:
    """Export report history to keyed tables in a folder, creating one per report if none exist."""
    targets = TargetTables(ctx.folder(ctx.options.path))
    days = Days(first=ctx.options.since)
    if not targets.table_names():
        targets.create_for_reports()
    for result in export_reports(ctx.warehouse, targets, ctx.options.tables, days):
        print(result)


def run_day(ctx: Invocation) -> None:
    """Run the full pipeline for one business date, or resume an interrupted run."""
    runs.run_day(ctx.warehouse, ctx.options.day)


def backfill(ctx: Invocation) -> None:
    """Backfill a date range, skipping completed days."""
    runs.backfill(ctx.warehouse, ctx.span, ctx.options.days_per_run)


def take_over_history(ctx: Invocation) -> None:
    """Bootstrap the state that later daily runs need from history through the given day."""
    shortcuts.bootstrap_from_history(ctx.warehouse, ctx.options.day)


def draft_calendar(ctx: Invocation) -> None:
    """Write a calendar text file with the archive's holidays, for review before loading."""
    calendar.write_calendar_file(
        ctx.archive.holidays(), ctx.span, ctx.folder(ctx.options.path)
    )


def load_calendar(ctx: Invocation) -> None:
    """Load the calendar dimension from tab-separated text."""
    calendar.load_calendar(ctx.warehouse, ctx.folder(ctx.options.path))


def realtime(ctx: Invocation) -> None:
    """Run the full streaming pipeline with the archive's routing rules and the day's snapshots."""
    rules = ctx.archive.route_rules
    read_snapshot = make_snapshot_reader(ctx.warehouse.raw, ctx.options.day)
    pipeline = LayeredWarehouse(
        realtime_folder(ctx.root), rules, read_snapshot, ctx.options.every
    )
    pipeline.run(ctx.topic_stream)


def stream(ctx: Invocation) -> None:
    """Run one streaming job on its topic, using the day's snapshots for dimension lookups."""
    options = ctx.options
    job_cls = JOBS[ctx.options.job]
    job = create_job(job_cls, streams_folder(ctx.root), ctx.warehouse.raw, options.day)
    job_with_trigger = replace(job, every=options.every)
    job_with_trigger.start(
        parse_job_messages(job_cls, ctx.topic_stream)
    ).awaitTermination()


def check_day(ctx: Invocation) -> None:
    """Show the day's row count and control total for every table in the daily run."""
    tables = [table for layer in layers.LAYERS for table in layer.tables]
    totals = compute_control_totals(ctx.warehouse, tables, ctx.days)
    totals.orderBy("table_name").show(len(tables), truncate=False)


def sql(ctx: Invocation) -> None:
    """Run Spark SQL on the warehouse tables and write the result to a new folder as Parquet."""
    register_views(ctx.warehouse)
    ctx.root.spark.sql(ctx.options.statement).write.parquet(ctx.options.path)


def query(ctx: Invocation) -> None:
    """Run a standalone query on the archive and write the result to a new folder as Parquet."""
    result_df = QUERIES[ctx.options.name](ctx.root.spark, ctx.archive.folder.path)
    result_df.write.parquet(ctx.options.path)


def unused_folders(ctx: Invocation) -> None:
    """List stateful and streaming table folders that are referenced only by older versions."""
    stateful_tables = [
        table.name for table in layers.ALL_TABLES if isinstance(table, StatefulTable)
    ]
    streaming_roots = realtime_folder(ctx.root), streams_folder(ctx.root)
    for root in (*(ctx.root / name for name in stateful_tables), *streaming_roots):
        for path in find_unused_folders(root, ctx.options.keep):
            print(path)
