"""Standalone entry points that run each serving job on a data directory."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.days import ALL_DAYS, Days
from shopstrata.facts.interactions import cart_adds
from shopstrata.facts.orders import read_lines_by_order_date, order_lines
from shopstrata.operators.unions import union_by_name
from shopstrata.plans.shortcuts import store_report_inputs
from shopstrata.reports import REPORTS
from shopstrata.schemas import conform_to_schema, format_date_columns, create_empty_df
from shopstrata.serving.bulk import LabelledTable, LoadResult, day_label
from shopstrata.serving.delivery import (
    export_by_key,
    load_report_files,
    write_report_files,
)
from shopstrata.serving.history import MergeMode, merge_report
from shopstrata.session import run_in_parallel, materialize, scratch_folder
from shopstrata.sinks.keyed import KeyedTable
from shopstrata.sinks.versioned import VersionedTable
from shopstrata.sources.feeds import SNAPSHOT_FEEDS, snapshot_columns
from shopstrata.sources.parsing import parse_snapshot_lines
from shopstrata.standalone import REPORT_DAY, open_archive, create_scratch_warehouse
from shopstrata.summaries.daily import aggregate_cart_adds, user_sku_orders
from shopstrata.summaries.to_date import user_login_totals

LOAD_RESULT_COLUMNS = """
    label string, attempt int, status string, line_count bigint, bad_count bigint,
    stored_count bigint
"""
EXPORT_RESULT_COLUMNS = """
    table_name string, attempt int, added_count bigint, replaced_count bigint, stored_count bigint,
    control_total decimal(28,2)
"""
CART_EXPORT_COLUMNS = """
    dt date, user_id string, cart_add_count bigint, cart_add_num bigint, export_no int
"""
PROVINCE_REPORT_COLUMNS = """
    dt date, province_id string, order_count bigint, order_total_amount decimal(16,2)
"""


def export_report_replace_by_key(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Export cart additions per day and user as of noon on `day`, then upsert updated totals."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    cart_adds_df = warehouse.read(cart_adds).filter("user_id IS NOT NULL")
    versioned_table = VersionedTable(
        warehouse.folder / "cart_adds", CART_EXPORT_COLUMNS, "dt"
    )
    target = KeyedTable(versioned_table, keys=("dt", "user_id"))
    export_filters = {
        1: F.col("create_time") < f"{day} 12:00:00",
        2: F.col("date_id") >= day,
    }
    for export_no, condition in export_filters.items():
        totals_df = aggregate_cart_adds(cart_adds_df.filter(condition)).withColumn(
            "export_no", F.lit(export_no)
        )
        summary_df = totals_df.toDF(
            *(name.removesuffix("_1d") for name in totals_df.columns)
        )
        export_by_key(summary_df, warehouse.folder / f"export_{export_no}", target)
    return format_date_columns(conform_to_schema(target.read(), CART_EXPORT_COLUMNS))


def merge_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the initial daily province order report and a rerun with late data, in both modes."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    lines_df = read_lines_by_order_date(warehouse, ALL_DAYS)
    on_time_df = lines_df.filter("landed_on <= dt")
    report_dfs = run_in_parallel(
        spark,
        lambda df: materialize(_build_province_report(df)),
        [on_time_df, lines_df],
    )

    def build_history(mode: MergeMode) -> DataFrame:
        history_table = VersionedTable(
            warehouse.folder / mode, PROVINCE_REPORT_COLUMNS, "dt"
        )
        for report_df in report_dfs:
            merge_report(history_table, report_df, mode)
        history_df = conform_to_schema(history_table.read(), PROVINCE_REPORT_COLUMNS)
        return history_df.select(F.lit(mode.value).alias("mode"), "*")

    return format_date_columns(
        union_by_name(run_in_parallel(spark, build_history, MergeMode))
    )


def _build_province_report(lines: DataFrame) -> DataFrame:
    return lines.groupBy("dt", "province_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("split_total_amount").alias("order_total_amount"),
    )
