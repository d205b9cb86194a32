"""Expose warehouse tables as Spark SQL temporary views."""

from shopstrata.dimensions.calendar import CALENDAR_TABLE, read_calendar
from shopstrata.ingest.loaded import CHANGE_TABLES, LOG_TABLE, SNAPSHOT_TABLES
from shopstrata.plans.layers import ALL_TABLES
from shopstrata.warehouse import Warehouse


def register_views(warehouse: Warehouse) -> None:
    """Register a temporary view over the current contents of each raw and stored table."""
    raw = warehouse.raw
    views = {
        LOG_TABLE: raw.log(),
        **{name: raw.changes(feed) for feed, name in CHANGE_TABLES.items()},
        **{name: raw.snapshot(feed) for feed, name in SNAPSHOT_TABLES.items()},
        **{
            table.name: warehouse.read(table)
            for table in filter(warehouse.stores, ALL_TABLES)
        },
    }
    if (warehouse.folder / CALENDAR_TABLE).exists():
        views[CALENDAR_TABLE] = read_calendar(warehouse)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
