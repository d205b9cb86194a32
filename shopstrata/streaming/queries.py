"""Run each streaming job standalone over a data directory and return its final output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.functions.numbers import CONTROL_TOTAL_TYPE, sum_numeric_columns
from shopstrata.operators.unions import union_by_name
from shopstrata.schemas import format_date_columns
from shopstrata.session import scratch_folder
from shopstrata.sources.feeds import CHANGE_TOPIC, LOG_TOPIC
from shopstrata.sources.parsing import parse_change_lines
from shopstrata.standalone import HISTORY, open_archive
from shopstrata.streaming.arrivals import PageVisitorWindows, UserReturnWindows
from shopstrata.streaming.catalog import make_snapshot_reader, create_job
from shopstrata.streaming.enrichment import (
    PRODUCT_LABELS,
    LiveEnrichment,
    ProductHistoryCache,
)
from shopstrata.streaming.jobs import running_together
from shopstrata.streaming.lateness import LatenessClassifier
from shopstrata.streaming.orders import OrderLineAssembly
from shopstrata.streaming.payments import PaymentMatching
from shopstrata.streaming.realtime import LayeredWarehouse, RealtimeWarehouse
from shopstrata.streaming.routing import DimensionSync, FactRouting, build_rule_versions
from shopstrata.streaming.splits import FactSplit, LogSplit
from shopstrata.streaming.trade_windows import (
    ProvinceOrderWindows,
    SkuOrderWindows,
    UserTradeWindows,
)
from shopstrata.streaming.traffic_windows import KeywordWindows, TrafficWindows


def realtime_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both topics through all streaming layers and return the hourly dashboard metrics."""
    archive = open_archive(spark, data_dir)
    warehouse = RealtimeWarehouse(scratch_folder(spark), archive.route_rules)
    warehouse.run(archive.topic_stream)
    return warehouse.board.read().drop("dt")


def realtime_layered_run(
    spark: SparkSession, data_dir: str, snapshot_date: date = HISTORY.last
) -> DataFrame:
    """Run both topics through every job and return control totals per table and window."""
    archive = open_archive(spark, data_dir)
    read_lookup = make_snapshot_reader(archive, snapshot_date)
    warehouse = LayeredWarehouse(
        scratch_folder(spark), archive.route_rules, read_lookup
    )
    warehouse.run(archive.topic_stream)
    tables = {
        "stream_log_split": _read_log_outputs(warehouse.log),
        "stream_change_routing": warehouse.routed_facts.read(),
        "stream_dim_upsert": _read_dimension_rows(warehouse.dimensions),
        "stream_fact_split": _facts(warehouse.facts),
        "stream_order_detail": warehouse.order_lines.read(),
        "stream_pay_detail": warehouse.paid_lines.read(),
        "stream_traffic_windows": warehouse.traffic.read(),
        "stream_page_visitor_windows": warehouse.page_visitors.read(),
        "stream_user_return_windows": warehouse.user_returns.read(),
        "stream_user_trade_windows": warehouse.user_trade.read(),
        "stream_province_order_windows": warehouse.provinces.read(),
        "stream_sku_order_windows": warehouse.skus.read(),
    }
    terms = union_by_name(_control_terms(name, df) for name, df in tables.items())
    return terms.groupBy("table_name", "window_start").agg(
        F.count("*").alias("row_count"),
        F.sum("numbers").cast(CONTROL_TOTAL_TYPE).alias("control_total"),
        F.sum(F.length("labels")).alias("label_length"),
    )


def stream_log_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all log split outputs, each with an identifying `detail` value."""
    lines = open_archive(spark, data_dir).topic_stream(LOG_TOPIC)
    return _read_log_outputs(LogSplit(scratch_folder(spark)).catch_up(lines))


def stream_change_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CDC messages that match a fact rule, projected to that rule's fields."""
    archive = open_archive(spark, data_dir)
    job = FactRouting(scratch_folder(spark), archive.route_rules)
    return job.catch_up(archive.topic_stream(CHANGE_TOPIC)).read()


def stream_live_route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each CDC message using the fact rules in effect at its commit time."""
    archive = open_archive(spark, data_dir)
    job = FactRouting(
        scratch_folder(spark), lambda: build_rule_versions(archive.route_changes())
    )
    return job.catch_up(archive.topic_stream(CHANGE_TOPIC)).read()


def stream_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rows of all dimension tables defined by the routing rules."""
    archive = open_archive(spark, data_dir)
    job = DimensionSync(scratch_folder(spark), archive.route_rules)
    return _read_dimension_rows(job.catch_up(archive.topic_stream(CHANGE_TOPIC)))


def stream_live_dimension_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order lines from product dimensions that a second stream populates concurrently."""
    archive = open_archive(spark, data_dir)
    root = scratch_folder(spark)
    dimensions = DimensionSync(root, archive.route_rules, with_history=PRODUCT_LABELS)
    lines = archive.topic_stream(CHANGE_TOPIC)
    with ProductHistoryCache(dimensions) as product_cache:
        enrichment = LiveEnrichment(root, product_cache)
        with running_together() as queries:
            queries.append(dimensions.start(lines))
            queries.append(enrichment.start(parse_change_lines(lines)))
        enrichment.update_labels()
    return format_date_columns(enrichment.read())


def stream_fact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated events of the nine business processes."""
    changes = open_archive(spark, data_dir).change_stream()
    return _facts(FactSplit(scratch_folder(spark)).catch_up(changes))


def stream_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order lines to the order, activity and coupon committed within a minute of them."""
    changes = open_archive(spark, data_dir).change_stream()
    return OrderLineAssembly(scratch_folder(spark)).catch_up(changes).read().drop("dt")


def stream_pay_detail(
    spark: SparkSession, data_dir: str, snapshot_date: date = HISTORY.last
) -> DataFrame:
    """Join successful payments to order lines placed up to two days earlier."""
    archive = open_archive(spark, data_dir)
    job = create_job(PaymentMatching, scratch_folder(spark), archive, snapshot_date)
    return job.catch_up(archive.change_stream()).read()


def stream_late_and_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, duplicate and late CDC messages per ingestion date and feed."""
    changes = open_archive(spark, data_dir).change_stream()
    return format_date_columns(
        LatenessClassifier(scratch_folder(spark)).catch_up(changes).account()
    )


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by ten-minute window, channel and new-visitor flag."""
    log = open_archive(spark, data_dir).log_stream()
    return TrafficWindows(scratch_folder(spark)).catch_up(log).read().drop("dt")


def stream_keyword_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches and distinct devices per hour and keyword."""
    log = open_archive(spark, data_dir).log_stream()
    return KeywordWindows(scratch_folder(spark)).catch_up(log).read().drop("dt")


def stream_page_visitor_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and visitors' first visits of the day per hour and page."""
    log = open_archive(spark, data_dir).log_stream()
    return PageVisitorWindows(scratch_folder(spark)).catch_up(log).read().drop("dt")


def stream_user_return_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and returning users by the hour of their first view of the day."""
    log = open_archive(spark, data_dir).log_stream()
    return UserReturnWindows(scratch_folder(spark)).catch_up(log).read().drop("dt")


def stream_user_trade_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart, order and payment totals per hour and user."""
    changes = open_archive(spark, data_dir).change_stream()
    return UserTradeWindows(scratch_folder(spark)).catch_up(changes).read().drop("dt")


def stream_province_order_windows(
    spark: SparkSession, data_dir: str, snapshot_date: date = HISTORY.last
) -> DataFrame:
    """Return order count, buyer count and order amount per hour and province."""
    archive = open_archive(spark, data_dir)
    job = create_job(
        ProvinceOrderWindows, scratch_folder(spark), archive, snapshot_date
    )
    return format_date_columns(job.catch_up(archive.change_stream()).read())


def stream_sku_order_windows(
    spark: SparkSession, data_dir: str, snapshot_date: date = HISTORY.last
) -> DataFrame:
    """Return order totals per hour and SKU, enriched with SPU, brand and categories."""
    archive = open_archive(spark, data_dir)
    job = create_job(SkuOrderWindows, scratch_folder(spark), archive, snapshot_date)
    return job.catch_up(archive.change_stream()).read().drop("dt")


def _read_log_outputs(job: LogSplit) -> DataFrame:
    error = F.col("err.error_code").cast("string")
    detail = F.coalesce(
        "page.page_id", "start.entry", "action.action_id", "display.item", error
    )
    device_id = F.col("common.mid").alias("mid_id")
    return job.read().select(
        "sink", "seq", "element_no", device_id, "ts", detail.alias("detail")
    )


def _read_dimension_rows(job: DimensionSync) -> DataFrame:
    return job.read().select(
        "sink_table", "row_id", "seq", "ts", "field_names", "payload"
    )


def _facts(job: FactSplit) -> DataFrame:
    user_id_expr = "IF(fact = 'register', data.id, data.user_id) AS user_id"
    id_exprs = ("data.id", user_id_expr, "data.sku_id", "data.order_id")
    return job.read().selectExpr("seq", "fact", *id_exprs, "event_time")


def _control_terms(table_name: str, df: DataFrame) -> DataFrame:
    name_columns = [column for column in df.columns if column.endswith("_name")]
    return df.select(
        F.lit(table_name).alias("table_name"),
        *{"window_start"}.intersection(df.columns),
        sum_numeric_columns(df.schema).alias("numbers"),
        F.concat_ws("", *name_columns).alias("labels"),
    )
