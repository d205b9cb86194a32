"""Streaming join of payments with order lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstrata.functions.times import SECONDS_PER_DAY, utc_day
from shopstrata.operators.lookups import decode
from shopstrata.operators.spans import get_time_ranges, get_min_max_range
from shopstrata.schemas import conform_to_schema
from shopstrata.session import run_in_parallel
from shopstrata.sinks.keyed import KeyedTable
from shopstrata.sinks.versioned import VersionedTable
from shopstrata.sources import codes, events
from shopstrata.streaming.jobs import StreamJob, cached

# An order is paid within two days or not at all.
PAYMENT_WINDOW_SECONDS = 2 * SECONDS_PER_DAY

_SHARED_COLUMNS = "seq bigint, ts bigint, dt date, order_id string"
_JOIN_SIDE_COLUMNS = {
    "lines": f"""{_SHARED_COLUMNS}, id string, sku_id string, sku_num bigint,
        split_total_amount decimal(16,2)""",
    "payments": f"{_SHARED_COLUMNS}, user_id string, callback_time string, payment_type string",
}


@dataclass(frozen=True)
class PaymentMatching(StreamJob):
    """Joins successful payments to lines ordered in the preceding two days, in any arrival order.

    A stream-stream join would either keep unbounded state or drop late rows, and would send a hot
    order to a single task. Instead, both sides are stored, and each batch is joined to the stored
    rows in its ts and order_id ranges, which lets Spark split a skewed order across tasks.
    """

    name = "paid_lines"
    stored_by_day = True
    columns = """
        payment_seq bigint, line_seq bigint, id string, order_id string, user_id string,
        sku_id string, payment_type_code string, payment_type_name string, callback_time string,
        sku_num bigint, split_payment_amount decimal(16,2)
    """

    dictionary: DataFrame

    def start(self, source: DataFrame) -> StreamingQuery:
        is_line = events.LINE_ORDERED.occurs()
        messages = source.filter(is_line | events.PAID.occurs()).select(
            "seq",
            "ts",
            "data.*",
            utc_day(F.col("ts")).alias("dt"),
            is_line.alias("is_line"),
        )
        return self.launch_batches(messages.filter("order_id IS NOT NULL"), self._match)

    def read(self) -> DataFrame:
        return conform_to_schema(self._output.read(), self.columns)

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(
                conform_to_schema(
                    batch_df.filter("is_line"), _JOIN_SIDE_COLUMNS["lines"]
                ).distinct()
            ) as lines,
            cached(
                conform_to_schema(
                    batch_df.filter("NOT is_line"), _JOIN_SIDE_COLUMNS["payments"]
                ).distinct()
            ) as payments,
        ):
            stored_lines = self._in_reach(
                "lines", payments, before=PAYMENT_WINDOW_SECONDS
            )
            stored_payments = self._in_reach(
                "payments", lines, after=PAYMENT_WINDOW_SECONDS
            )
            matched = _join_payments(lines.unionByName(stored_lines), payments)
            matched = matched.union(_join_payments(lines, stored_payments)).distinct()
            lookup_columns = ("payment_type_code", "payment_type_name")
            writes = {
                self._output: decode(
                    matched, self.dictionary, codes.PAYMENT_TYPES, *lookup_columns
                ),
                self._store("lines"): lines,
                self._store("payments"): payments,
            }
            run_in_parallel(
                batch_df.sparkSession,
                lambda table: table.upsert(writes[table], batch_id),
                writes,
            )

    def _in_reach(
        self, side: str, df: DataFrame, before: int = 0, after: int = 0
    ) -> DataFrame:
        ranges = {
            "ts": get_time_ranges(df, before, after),
            "order_id": get_min_max_range(df, "order_id"),
        }
        return self._store(side).table.search(ranges)

    def _store(self, side: str) -> KeyedTable:
        range_columns = ("order_id", "ts")
        table = VersionedTable(
            self.folder / side, _JOIN_SIDE_COLUMNS[side], "dt", spanned_by=range_columns
        )
        return KeyedTable(table, ("seq",))

    @property
    def _output(self) -> KeyedTable:
        table = VersionedTable(self.folder / "output", f"{self.columns}, dt date", "dt")
        return KeyedTable(table, ("payment_seq", "line_seq"))


def _join_payments(lines: DataFrame, payments: DataFrame) -> DataFrame:
    renamed_lines = lines.drop("dt").withColumnsRenamed(
        {
            "seq": "line_seq",
            "ts": "line_ts",
            "split_total_amount": "split_payment_amount",
        }
    )
    renamed_payments = payments.withColumnsRenamed(
        {"seq": "payment_seq", "payment_type": "payment_type_code"}
    )
    joined = renamed_lines.join(renamed_payments, "order_id")
    within_window = joined.filter(
        F.try_subtract("ts", "line_ts").between(0, PAYMENT_WINDOW_SECONDS)
    )
    return within_window.select(*sorted(joined.columns))
