"""Business events, defined as filters on the CDC feeds.

Batch and streaming jobs share these definitions to identify events such as payments consistently.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.days import ALL_DAYS, Days
from shopstrata.sources import codes
from shopstrata.sources.raw import RawTables


@dataclass(frozen=True)
class Event:
    """A CDC insert or, if `changed` is set, an update of that field (optionally to value `to`)."""

    feed: str
    changed: str | None = None
    to: str | None = None
    time_field: str = "create_time"

    def occurs(self) -> Column:
        """Return a predicate matching this event. An update from null counts as a change."""
        condition = F.col("feed") == self.feed
        if self.changed is None:
            return condition & (F.col("type") == "insert")
        condition &= (F.col("type") == "update") & F.map_contains_key(
            "old", self.changed
        )
        if self.to is not None:
            condition &= F.col(f"data.{self.changed}") == self.to
        return condition

    def read(self, raw: RawTables, days: Days = ALL_DAYS) -> DataFrame:
        """Read dt, ts, seq and the row fields of events ingested on `days`, keeping duplicates."""
        return (
            raw.changes(self.feed, days)
            .filter(self.occurs())
            .select("dt", "ts", "seq", "data.*")
        )


CART_ADDED = Event("cart_info")
FAVOR_ADDED = Event("favor_info")
USER_REGISTERED = Event("user_info")
ORDER_PLACED = Event("order_info")
LINE_ORDERED = Event("order_detail")
ACTIVITY_APPLIED = Event("order_detail_activity")
COUPON_APPLIED = Event("order_detail_coupon")
STATUS_LOGGED = Event("order_status_log")
COMMENTED = Event("comment_info")
REFUND_REQUESTED = Event("order_refund_info")
COUPON_USED = Event("coupon_use", changed="used_time", time_field="used_time")
PAID = Event("payment_info", "payment_status", codes.PAYMENT_SUCCEEDED, "callback_time")
REFUNDED = Event("refund_payment", "refund_status", codes.REFUND_PAID, "callback_time")
