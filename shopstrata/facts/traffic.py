"""Behaviour log facts, all partitioned by ingestion date because device clocks are unreliable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.days import Days
from shopstrata.functions.numbers import integer_from_text
from shopstrata.functions.times import (
    extract_date,
    seconds_from_millis,
    utc_day,
    utc_text,
)
from shopstrata.operators.joins import left_join_all
from shopstrata.operators.picks import get_earliest_by_key
from shopstrata.sources import events
from shopstrata.tables import DayTable
from shopstrata.warehouse import Warehouse

# Maps the fields common to all log messages to their warehouse column names.
COMMON_FIELDS = {
    "ar": "province_id",
    "ba": "brand",
    "ch": "channel",
    "is_new": "is_new",
    "md": "model",
    "mid": "mid_id",
    "os": "operate_system",
    "sid": "session_id",
    "uid": "user_id",
    "vc": "version_code",
}

_CLIENT_FIELDS = (
    "channel",
    "province_id",
    "version_code",
    "mid_id",
    "brand",
    "model",
    "operate_system",
)
_CLIENT_COLUMNS = ", ".join(f"{column} string" for column in _CLIENT_FIELDS)
_VISIT_COLUMNS = "mid_id string, user_id string, session_id string, page_id string"
_SENDER_COLUMNS = (
    "seq bigint, ts bigint, mid_id string, channel string, version_code string"
)


def with_common_fields(log_df: DataFrame) -> DataFrame:
    """Flatten the `common` struct of each log message into top-level columns."""
    return log_df.selectExpr(
        "*", *(f"common.{field} AS {alias}" for field, alias in COMMON_FIELDS.items())
    )


def page_duration() -> Column:
    """Parse time on page in milliseconds; null unless it is an integer of at most 15 digits."""
    return integer_from_text(F.col("page.during_time"), most_digits=15)


@DayTable.declare(
    "dwd_page_view",
    """dt date, province_id string, brand string, channel string, is_new string, model string,
    mid_id string, operate_system string, user_id string, version_code string, page_item string,
    page_item_type string, last_page_id string, page_id string, from_pos_id string,
    from_pos_seq string, refer_id string, date_id date, view_time string, session_id string,
    during_time bigint""",
    internal="ts bigint, seq bigint",
    row_by_row=True,
)
def page_views(warehouse: Warehouse, days: Days) -> DataFrame:
    """Extract page views from the log. ts and seq are kept to order views within a second."""
    epoch_seconds = seconds_from_millis(F.col("ts"))
    return (
        _messages(warehouse, days)
        .filter("page IS NOT NULL")
        .select("*", "page.*")
        .withColumnsRenamed({"item": "page_item", "item_type": "page_item_type"})
        .withColumns(
            {
                "during_time": page_duration(),
                "date_id": utc_day(epoch_seconds),
                "view_time": utc_text(epoch_seconds),
            }
        )
    )


@DayTable.declare(
    "dwd_user_login",
    f"""dt date, session_id string, user_id string, date_id date, login_time string,
    {_CLIENT_COLUMNS}""",
)
def logins(warehouse: Warehouse, days: Days) -> DataFrame:
    """Return the first signed-in page view per session and day; null timestamps sort last."""
    signed_in_views = _messages(warehouse, days).filter(
        "page IS NOT NULL AND user_id IS NOT NULL"
    )
    first_views = get_earliest_by_key(
        signed_in_views, ["session_id", "dt"], ["ts", "seq"]
    )
    epoch_seconds = seconds_from_millis(F.col("ts"))
    return first_views.withColumns(
        {"date_id": utc_day(epoch_seconds), "login_time": utc_text(epoch_seconds)}
    )


@DayTable.declare(
    "dwd_user_register",
    f"dt date, user_id string, date_id date, create_time string, {_CLIENT_COLUMNS}",
)
def registrations(warehouse: Warehouse, days: Days) -> DataFrame:
    """Left join new users to their register page views ingested the same day, one row per view."""
    users = events.USER_REGISTERED.read(warehouse.raw, days).select(
        "dt",
        F.col("id").alias("user_id"),
        "create_time",
        extract_date("create_time").alias("date_id"),
    )
    views = _messages(warehouse, days).filter("page.page_id = 'register'")
    return left_join_all(
        users, [(views.select("user_id", "dt", *_CLIENT_FIELDS), ["user_id", "dt"])]
    )


@DayTable.declare(
    "dwd_log_actions",
    f"""dt date, seq bigint, action_no int, {_VISIT_COLUMNS}, action_id string, item string,
    item_type string, action_ts bigint""",
    row_by_row=True,
)
def actions(warehouse: Warehouse, days: Days) -> DataFrame:
    """Explode log messages into one row per user action."""
    exploded = _explode_elements(_messages(warehouse, days), "actions", "action_no")
    return (
        exploded.drop("ts")
        .select("*", "element.*")
        .withColumnRenamed("ts", "action_ts")
    )


@DayTable.declare(
    "dwd_log_displays",
    f"""dt date, seq bigint, display_no int, {_VISIT_COLUMNS}, display_type string, item string,
    item_type string, pos_seq string, pos_id string, ts bigint""",
    row_by_row=True,
)
def displays(warehouse: Warehouse, days: Days) -> DataFrame:
    """Explode log messages into one row per product impression."""
    return _explode_elements(
        _messages(warehouse, days), "displays", "display_no"
    ).select("*", "element.*")


@DayTable.declare(
    "dwd_app_start",
    f"""dt date, {_SENDER_COLUMNS}, entry string, first_open bigint, loading_time bigint,
    open_ad_id bigint, open_ad_ms bigint, open_ad_skip_ms bigint""",
    row_by_row=True,
)
def app_starts(warehouse: Warehouse, days: Days) -> DataFrame:
    """Extract app start events from the log."""
    return _messages(warehouse, days).filter("start IS NOT NULL").select("*", "start.*")


@DayTable.declare(
    "dwd_client_error",
    f"dt date, {_SENDER_COLUMNS}, error_code bigint, msg string",
    row_by_row=True,
)
def client_errors(warehouse: Warehouse, days: Days) -> DataFrame:
    """Extract client errors from the log, keeping the full error message."""
    return _messages(warehouse, days).filter("err IS NOT NULL").select("*", "err.*")


def _messages(warehouse: Warehouse, days: Days) -> DataFrame:
    return with_common_fields(warehouse.raw.log(days))


def _explode_elements(
    messages: DataFrame, array_column: str, position_column: str
) -> DataFrame:
    """Explode an array into one row per `element`, adding its 1-based position and page_id."""
    exploded = messages.select(
        "*", F.posexplode(array_column).alias("place", "element")
    )
    return exploded.withColumns(
        {position_column: F.col("place") + 1, "page_id": F.col("page.page_id")}
    )
