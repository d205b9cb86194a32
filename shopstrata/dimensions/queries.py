"""Standalone queries that build each dimension from a data directory, for all dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopstrata.days import Days
from shopstrata.dimensions import calendar, places, products, promotions, users
from shopstrata.functions.masking import mask_contacts
from shopstrata.standalone import (
    HISTORY,
    build_single_table,
    build_and_union_tables,
    build_stateful_table,
    open_archive,
    create_scratch_warehouse,
)

CALENDAR_DAYS = Days(date(2026, 1, 1), date(2027, 12, 31))


def dim_user_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of masked profiles, merging the last day incrementally."""
    return build_stateful_table(spark, data_dir, users.user_history, HISTORY.last)


def mask_user_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the masked name, phone number and email address for each user CDC record."""
    changes = open_archive(spark, data_dir).changes("user_info").select("seq", "data.*")
    return mask_contacts(changes.select("seq", "id", "name", "phone_num", "email"))


def dim_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SKU dimension with SPU, categories, brand and attributes."""
    return build_single_table(spark, data_dir, products.skus)


def dim_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the province dimension with region names."""
    return build_single_table(spark, data_dir, places.provinces)


def dim_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the coupon dimension with decoded type and range and a benefit description."""
    return build_single_table(spark, data_dir, promotions.coupons)


def dim_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build activity rules with activity details, decoded type and a benefit description."""
    return build_single_table(spark, data_dir, promotions.activities)


def dim_promotion_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union promotion positions and referral channels; `table_name` identifies the source."""
    tables = (promotions.promotion_positions, promotions.promotion_channels)
    df = build_and_union_tables(
        spark, data_dir, {table.name: table for table in tables}, "table_name"
    )
    table_specific_columns = (
        "pos_location",
        "pos_type",
        "promotion_type",
        "refer_name",
    )
    return df.select(
        "table_name", "dt", "id", *table_specific_columns, "create_time", "operate_time"
    )


def dim_date(
    spark: SparkSession, data_dir: str, days: Days = CALENDAR_DAYS
) -> DataFrame:
    """Build the calendar with ISO weeks, workdays and holidays, staged through a TSV file."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    staging_dir = warehouse.folder / "calendar_file"
    calendar.write_calendar_file(
        open_archive(spark, data_dir).holidays(), days, staging_dir
    )
    calendar.load_calendar(warehouse, staging_dir)
    return calendar.read_calendar(warehouse)
