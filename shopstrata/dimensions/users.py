"""The user dimension, with SCD Type 2 profile history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.days import Days
from shopstrata.functions.masking import mask_contacts
from shopstrata.operators.history import merge_versions
from shopstrata.operators.picks import get_latest_by_key
from shopstrata.tables import PreviousState, StatefulTable
from shopstrata.warehouse import Warehouse

PROFILE_FIELDS = (
    "name phone_num email user_level birthday gender create_time operate_time".split()
)


@StatefulTable.declare(
    "dim_user_zip",
    """id string, name string, phone_num string, email string, user_level string, birthday string,
    gender string, create_time string, operate_time string, start_date date, end_date date""",
    day_column="end_date",
)
def user_history(
    warehouse: Warehouse, days: Days, previous_state: PreviousState
) -> DataFrame:
    """Build one masked profile version per user for each day with a CDC record.

    Values come from the day's latest record. Bootstrap rows and deletes are treated like any other
    change.
    """
    changes = warehouse.raw.changes("user_info", days).select(
        "data.*", "ts", "seq", F.col("dt").alias("start_date")
    )
    profiles = changes.filter("id IS NOT NULL").select(
        "id", "start_date", "ts", "seq", *PROFILE_FIELDS
    )
    latest_per_day = get_latest_by_key(
        profiles, ["id", "start_date"], ["ts", "seq"]
    ).drop("ts", "seq")
    return merge_versions(previous_state.open, mask_contacts(latest_per_day), "id")
