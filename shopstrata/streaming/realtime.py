"""End-to-end streaming pipeline, from the two raw topics to the live dashboard metrics."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstrata.functions.times import seconds_from_millis
from shopstrata.operators.unions import union_by_name
from shopstrata.session import run_in_parallel
from shopstrata.sinks.files import Folder
from shopstrata.sources.feeds import CHANGE_TOPIC, LOG_TOPIC
from shopstrata.sources.parsing import parse_envelopes, with_typed_data
from shopstrata.streaming import arrivals, trade_windows, traffic_windows
from shopstrata.streaming.enrichment import PRODUCT_LABELS, ProductHistoryCache
from shopstrata.streaming.jobs import StreamJob, await_all, cached, running_together
from shopstrata.streaming.orders import OrderLineAssembly
from shopstrata.streaming.payments import PaymentMatching
from shopstrata.streaming.routing import DimensionSync, FactRouting
from shopstrata.streaming.splits import FACT_FIELDS, FactSplit, LogSplit, OrderPartSplit
from shopstrata.streaming.windows import WindowJob

# A job downstream of the fact layer, paired with its input stream.
DownstreamJob = tuple[StreamJob, DataFrame]


@dataclass(frozen=True)
class ChangeIngestion(StreamJob):
    """Reads, deduplicates and parses the CDC topic once, then fans out to all consuming jobs."""

    name = "change_intake"

    routers: Sequence[DimensionSync | FactRouting]
    splits: Sequence[FactSplit]

    def start(self, source: DataFrame) -> StreamingQuery:
        return self.launch_distinct(
            source.select("seq", "dt", "line"), ["seq"], self._hand_on
        )

    def _hand_on(self, lines: DataFrame, batch_id: int) -> None:
        with cached(parse_envelopes(lines)) as envelopes:
            typed_messages = with_typed_data(envelopes, FACT_FIELDS)

            def apply_job(job: DimensionSync | FactRouting | FactSplit) -> None:
                job.apply(
                    typed_messages if isinstance(job, FactSplit) else envelopes,
                    batch_id,
                )

            run_in_parallel(
                lines.sparkSession, apply_job, [*self.routers, *self.splits]
            )


@dataclass(frozen=True)
class DashboardWindows(WindowJob):
    """Aggregates the stream of facts and page views into the shop's hourly KPIs."""

    name = "board_windows"
    columns = """
        dt date, window_start string, page_views bigint, visitors bigint, registrations bigint,
        cart_adds bigint, order_count bigint, order_amount decimal(16,2), payment_count bigint,
        payment_amount decimal(16,2)
    """

    def marks(self, source: DataFrame) -> DataFrame:
        fact_by_metric = {
            "page_views": "page_view",
            "registrations": "register",
            "cart_adds": "cart_add",
            "order_count": "order",
            "payment_count": "payment",
        }
        sums = {
            metric: F.when(F.col("fact") == fact, 1)
            for metric, fact in fact_by_metric.items()
        }
        for fact in ("order", "payment"):
            sums[f"{fact}_amount"] = F.when(
                F.col("fact") == fact, F.col("data.total_amount")
            )
        dashboard_facts = source.filter(F.col("fact").isin(*fact_by_metric.values()))
        return self.window_marks(
            dashboard_facts, F.col("ts"), sums, {"visitors": F.col("mid_id")}
        )


class RealtimeWarehouse:
    """Runs the dimension layer, fact layer and live dashboard under one root directory.

    Only the fact layer reads the topics; all downstream jobs consume its outputs. `every` is the
    trigger interval, as for a single job.
    """

    def __init__(
        self,
        root: Folder,
        current_rules: Callable[[], DataFrame],
        every: str | None = None,
    ) -> None:
        self.dimensions = DimensionSync(
            root, current_rules, with_history=PRODUCT_LABELS
        )
        self.routed_facts = FactRouting(root, current_rules)
        self.facts = FactSplit(root)
        self.order_parts = OrderPartSplit(root)
        routers = [self.dimensions, self.routed_facts]
        splits = [self.facts, self.order_parts]
        self._intake = ChangeIngestion(root, routers, splits, every=every)
        self.log = LogSplit(root, every=every)
        self.board = DashboardWindows(root, every=every, distinct_source=True)

    def run(self, topic_stream: Callable[[str], DataFrame]) -> None:
        """Run all layers until they have caught up or, if `every` is set, until a query fails."""
        with running_together() as queries:
            queries.append(self._intake.start(topic_stream(CHANGE_TOPIC)))
            queries.append(self.log.start(topic_stream(LOG_TOPIC)))
            pages = self.log.output.read_stream().filter("sink = 'page'")
            facts = union_by_name(
                split.output.read_stream() for split in self._intake.splits
            )
            if self._intake.every is None:
                await_all(queries)
            for job, source in self._followers(pages, facts):
                queries.append(job.start(source))

    def _followers(self, pages: DataFrame, facts: DataFrame) -> Iterator[DownstreamJob]:
        page_views = pages.select(
            *("seq", "dt"),
            F.lit("page_view").alias("fact"),
            seconds_from_millis(F.col("ts")).alias("ts"),
            F.col("common.mid").alias("mid_id"),
        )
        yield self.board, union_by_name([page_views, facts])


class LayeredWarehouse(RealtimeWarehouse):
    """Extends `RealtimeWarehouse` with order assembly, payment matching and all window jobs.

    `read_lookup` loads a small lookup feed, such as base_province. Product attributes come from
    the streaming dimension tables.
    """

    def __init__(
        self,
        root: Folder,
        current_rules: Callable[[], DataFrame],
        read_lookup: Callable[[str], DataFrame],
        every: str | None = None,
    ) -> None:
        super().__init__(root, current_rules, every)
        options = {"every": every, "distinct_source": True}
        self._products = ProductHistoryCache(self.dimensions)
        self.order_lines = OrderLineAssembly(root, every=every)
        self.paid_lines = PaymentMatching(root, read_lookup("base_dic"), every=every)
        self.user_trade = trade_windows.UserTradeWindows(root, **options)
        self.provinces = trade_windows.ProvinceOrderWindows(
            root, read_lookup("base_province"), **options
        )
        self.skus = trade_windows.LiveSkuWindows(
            root, self._products, read_lookup, **options
        )
        self.traffic = traffic_windows.TrafficWindows(root, **options)
        self.keywords = traffic_windows.KeywordWindows(root, **options)
        self.page_visitors = arrivals.PageVisitorWindows(root, **options)
        self.user_returns = arrivals.UserReturnWindows(root, **options)

    def run(self, topic_stream: Callable[[str], DataFrame]) -> None:
        with self._products:
            super().run(topic_stream)
            self.skus.update_labels()

    def _followers(self, pages: DataFrame, facts: DataFrame) -> Iterator[DownstreamJob]:
        yield from super()._followers(pages, facts)
        for job in (
            self.skus,
            self.order_lines,
            self.paid_lines,
            self.user_trade,
            self.provinces,
        ):
            yield job, facts
        for job in (self.traffic, self.keywords, self.page_visitors, self.user_returns):
            yield job, pages
