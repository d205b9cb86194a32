"""Split the two raw streams into one output per event type."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstrata.sources import events, feeds
from shopstrata.sources.parsing import REJECTED, parse_log_lines
from shopstrata.streaming.jobs import AppendOnlyJob

# Maps each log split output to its payload column.
LOG_OUTPUTS = {
    "page": "page",
    "start": "start",
    "action": "action",
    "display": "display",
    "error": "err",
    "dirty": "line",
}

BUSINESS_PROCESSES = {
    "cart_add": events.CART_ADDED,
    "order_line": events.LINE_ORDERED,
    "favor_add": events.FAVOR_ADDED,
    "register": events.USER_REGISTERED,
    "comment": events.COMMENTED,
    "refund_request": events.REFUND_REQUESTED,
    "coupon_used": events.COUPON_USED,
    "payment": events.PAID,
    "refund_paid": events.REFUNDED,
}

# CDC row fields retained in facts. Excludes PII such as names and addresses.
FACT_FIELDS = """id user_id sku_id order_id order_detail_id province_id activity_id activity_rule_id
    coupon_id create_time used_time callback_time payment_type payment_status refund_status sku_num
    refund_num order_price split_activity_amount split_coupon_amount split_total_amount total_amount
    refund_amount""".split()


@dataclass(frozen=True)
class LogSplit(AppendOnlyJob):
    """Splits log lines into page, start, action, display and error outputs.

    Malformed lines go to 'dirty'. Each output is a separate partition with all fields of its event
    type. Each line is parsed only once.
    """

    name = "log_split"
    partition_by = ("sink",)
    columns = f"""
        sink string, seq bigint, element_no int, dt date, ts bigint, common {feeds.LOG_COMMON},
        page {feeds.LOG_PAGE}, start {feeds.LOG_START}, action {feeds.LOG_ACTION},
        display {feeds.LOG_DISPLAY}, err {feeds.LOG_ERROR}, line string
    """

    def start(self, source: DataFrame) -> StreamingQuery:
        return self.launch_distinct(
            source.select("seq", "dt", "line"), ["seq"], self._split
        )

    def _split(self, lines: DataFrame, batch_id: int) -> None:
        messages = parse_log_lines(lines)
        routes = F.expr(f"""concat(
                IF(status = '{REJECTED}', array(('dirty', 0)), array()),
                IF(page IS NOT NULL, array(('page', 0)), array()),
                IF(start IS NOT NULL, array(('start', 0)), array()),
                IF(err IS NOT NULL, array(('error', 0)), array()),
                transform(coalesce(actions, array()), (element, place) -> ('action', place + 1)),
                transform(coalesce(displays, array()), (element, place) -> ('display', place + 1))
            )""")
        exploded = messages.select(
            "*", F.inline(routes).alias("sink", "element_no")
        ).withColumns(
            {
                kind: F.get(f"{kind}s", F.col("element_no") - 1)
                for kind in ("action", "display")
            }
        )
        sink = F.col("sink")
        payloads = {
            col: F.when(sink == name, F.col(col)) for name, col in LOG_OUTPUTS.items()
        }
        self.output.append(exploded.withColumns(payloads), batch_id)


@dataclass(frozen=True)
class FactSplit(AppendOnlyJob):
    """Splits typed CDC messages into one partition per business process, dropping PII.

    Facts keep the CDC message structure, so downstream jobs can read this output or the topic.
    """

    name = "fact_split"
    partition_by = ("fact",)
    processes: ClassVar[Mapping[str, events.Event]] = BUSINESS_PROCESSES
    columns = f"""
        seq bigint, fact string, event_time string, dt date, ts bigint, feed string, type string,
        data {feeds.row_type(FACT_FIELDS)}, old map<string,string>
    """

    def start(self, source: DataFrame) -> StreamingQuery:
        return self.launch_distinct(self._facts(source), ["seq"], self.output.append)

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Append the facts from messages already deduplicated against earlier batches."""
        self.output.append(self._facts(messages), batch_id)

    def _facts(self, messages: DataFrame) -> DataFrame:
        event_exprs = [
            F.when(
                event.occurs(),
                F.expr(f"('{fact}' fact, data.{event.time_field} event_time)"),
            )
            for fact, event in self.processes.items()
        ]
        facts = messages.withColumn("event", F.coalesce(*event_exprs)).filter(
            "event IS NOT NULL"
        )
        return facts.select(
            *("seq", "event.*", "dt", "ts", "feed", "type"),
            F.struct(*(f"data.{name}" for name in FACT_FIELDS)).alias("data"),
            F.map_filter("old", lambda name, _: name.isin(FACT_FIELDS)).alias("old"),
        )


@dataclass(frozen=True)
class OrderPartSplit(FactSplit):
    """Extracts order headers and the links from order lines to activities and coupons."""

    name = "order_part_split"
    processes = {
        "order": events.ORDER_PLACED,
        "activity_link": events.ACTIVITY_APPLIED,
        "coupon_link": events.COUPON_APPLIED,
    }
