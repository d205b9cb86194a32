"""Standalone extract and load jobs that run against a data directory."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.days import ALL_DAYS, Days
from shopstrata.ingest.extract import extract_snapshots, profile_landed_table
from shopstrata.operators.unions import union_by_name
from shopstrata.schemas import conform_to_schema, format_date_columns
from shopstrata.session import run_in_parallel, scratch_folder
from shopstrata.sinks.files import Folder
from shopstrata.sources.feeds import (
    CHANGE_TOPIC,
    LOG_MESSAGE,
    LOG_TOPIC,
    SNAPSHOT_FEEDS,
)
from shopstrata.sources.tables import ParquetTables
from shopstrata.standalone import REPORT_DAY, open_archive

# Wholesale source tables whose schemas are not declared in the warehouse.
WHOLESALE_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
)
