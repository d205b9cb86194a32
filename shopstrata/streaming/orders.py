"""Streaming join of order lines with their related change messages."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstrata.facts.orders import line_amounts
from shopstrata.functions.times import floor_to_multiple, utc_day
from shopstrata.operators.joins import semi_join
from shopstrata.operators.picks import get_earliest_by_key
from shopstrata.operators.spans import get_time_ranges
from shopstrata.operators.unions import union_by_name
from shopstrata.schemas import conform_to_schema
from shopstrata.session import run_in_parallel
from shopstrata.sinks.keyed import KeyedTable
from shopstrata.sinks.versioned import VersionedTable
from shopstrata.sources import events
from shopstrata.streaming.jobs import StreamJob, cached

# A short window is enough because an order's messages are committed together.
JOIN_WINDOW_SECONDS = 60

# Feeds joined to an order line: feed -> (the line's join key, the fields the feed provides).
JOINED_FEEDS = {
    events.ORDER_PLACED.feed: ("order_id", ("user_id", "province_id")),
    events.ACTIVITY_APPLIED.feed: ("id", ("activity_id", "activity_rule_id")),
    events.COUPON_APPLIED.feed: ("id", ("coupon_id",)),
}

_LINE_COLUMNS = """seq bigint, ts bigint, dt date, id string, order_id string, sku_id string,
    create_time string, sku_num bigint, order_price decimal(16,2),
    split_activity_amount decimal(16,2), split_coupon_amount decimal(16,2),
    split_total_amount decimal(16,2)"""
_JOINED_COLUMNS = ", ".join(
    f"{name} string" for _, names in JOINED_FEEDS.values() for name in names
)
_MESSAGE_COLUMNS = f"feed string, link string, {_LINE_COLUMNS}, {_JOINED_COLUMNS}"


@dataclass(frozen=True)
class OrderLineAssembly(StreamJob):
    """Joins order lines from typed change messages to their order, activity and coupon records.

    A stream-stream outer join would delay a line until the watermark passed and drop late matches.
    Instead, a line is written immediately and updated when a related record arrives, however late.
    Messages are stored sorted by ts, and a batch reads only those within two minutes of its own.
    """

    name = "order_lines"
    stored_by_day = True
    columns = """
        seq bigint, id string, order_id string, user_id string, sku_id string, province_id string,
        activity_id string, activity_rule_id string, coupon_id string, create_time string,
        sku_num bigint, split_original_amount decimal(16,2), split_activity_amount decimal(16,2),
        split_coupon_amount decimal(16,2), split_total_amount decimal(16,2), dt date
    """

    def start(self, source: DataFrame) -> StreamingQuery:
        is_relevant = F.col("feed").isin(events.LINE_ORDERED.feed, *JOINED_FEEDS)
        messages = source.filter(is_relevant & (F.col("type") == "insert")).select(
            "seq",
            "ts",
            "feed",
            "data.*",
            utc_day(F.col("ts")).alias("dt"),
            F.expr("IF(feed = 'order_info', data.id, data.order_detail_id) AS link"),
        )
        return self.launch_batches(
            conform_to_schema(messages, _MESSAGE_COLUMNS), self._assemble
        )

    def read(self) -> DataFrame:
        return conform_to_schema(self._output.read(), self.columns)

    def _assemble(self, batch_df: DataFrame, batch_id: int) -> None:
        is_line = F.col("feed") == events.LINE_ORDERED.feed
        with cached(batch_df.distinct()) as incoming:
            # Search two join windows: from a new record to its line, then to that line's other records.
            time_ranges = get_time_ranges(
                incoming, 2 * JOIN_WINDOW_SECONDS, 2 * JOIN_WINDOW_SECONDS
            )
            stored = self._messages.table.search({"ts": time_ranges})
            new_join_keys = incoming.filter(~is_line).select("feed", "link")
            affected_lines = semi_join(
                _explode_join_keys(stored.filter(is_line)), new_join_keys
            )
            joined = _join_related_records(
                lines=conform_to_schema(
                    union_by_name([incoming.filter(is_line), affected_lines]),
                    _LINE_COLUMNS,
                ),
                partners=union_by_name([incoming, stored]).filter(~is_line),
            )
            writes = {self._output: joined, self._messages: incoming}
            run_in_parallel(
                batch_df.sparkSession,
                lambda table: table.upsert(writes[table], batch_id),
                writes,
            )

    @property
    def _messages(self) -> KeyedTable:
        table = VersionedTable(
            self.folder / "messages", _MESSAGE_COLUMNS, "dt", spanned_by=("ts",)
        )
        return KeyedTable(table, ("seq",))

    @property
    def _output(self) -> KeyedTable:
        return KeyedTable(
            VersionedTable(self.folder / "output", self.columns, "dt"), ("seq",)
        )


def _time_bounds(seconds: int) -> list[Column]:
    return [F.try_add("ts", F.lit(offset)) for offset in (-seconds, seconds)]


def _explode_join_keys(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per joined feed, with that feed's join key in `link`."""
    stack_args = ", ".join(
        f"'{feed}', {column}" for feed, (column, _) in JOINED_FEEDS.items()
    )
    return lines.drop("feed", "link").selectExpr(
        "*", f"stack({len(JOINED_FEEDS)}, {stack_args}) AS (feed, link)"
    )


def _join_related_records(lines: DataFrame, partners: DataFrame) -> DataFrame:
    """Join each distinct line to the matching record with the lowest seq from each feed.

    Related records are deduplicated to one per join key and second, then joined within time buckets,
    so a line has a bounded number of candidates no matter how often its id occurs.
    """
    bucket_seconds = 2 * JOIN_WINDOW_SECONDS
    bounds = _time_bounds(JOIN_WINDOW_SECONDS)
    joined_columns = [name for _, names in JOINED_FEEDS.values() for name in names]
    related = semi_join(partners, _explode_join_keys(lines).select("feed", "link"))
    payloads = related.select(
        "feed", "link", "ts", F.struct("seq", *joined_columns).alias("partner")
    )
    bucketed = get_earliest_by_key(
        payloads, ["link", "feed", "ts"], ["partner.seq"]
    ).select(
        "feed",
        "link",
        "partner",
        F.col("ts").alias("partner_ts"),
        F.explode(
            F.array(*(floor_to_multiple(bound, bucket_seconds) for bound in bounds))
        ).alias("slot"),
    )
    candidates = (
        _explode_join_keys(lines)
        .withColumn("slot", floor_to_multiple(F.col("ts"), bucket_seconds))
        .join(bucketed, ["feed", "link", "slot"])
        .filter(F.col("partner_ts").between(*bounds))
        .select("seq", "feed", "partner")
    )
    line_structs = lines.select(
        "seq", F.struct(*lines.drop("seq").columns).alias("line")
    )
    first_matches = [
        F.min(F.when(F.col("feed") == feed, F.col("partner"))).alias(feed)
        for feed in JOINED_FEEDS
    ]
    fields = [
        f"{feed}.{name}" for feed, (_, names) in JOINED_FEEDS.items() for name in names
    ]
    matched = (
        union_by_name([line_structs, candidates])
        .groupBy("seq")
        .agg(F.min("line").alias("line"), *first_matches)
    )
    return matched.select("seq", "line.*", *fields).withColumns(line_amounts())
