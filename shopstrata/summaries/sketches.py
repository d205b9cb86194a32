"""Daily HyperLogLog sketches for approximate distinct counts over any date range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.days import Days
from shopstrata.facts.traffic import page_views
from shopstrata.tables import DayTable
from shopstrata.warehouse import Warehouse

# 2^15 buckets: at most 32 KiB per sketch, and a standard error near 0.6%.
SKETCH_BITS = 15


@DayTable.declare(
    "dws_channel_visitor_sketch_1d",
    "dt date, channel string, view_count bigint, visitors binary",
)
def visitor_sketches(warehouse: Warehouse, days: Days) -> DataFrame:
    """Count page views and build a HyperLogLog sketch of device IDs by day and channel."""
    # Hash the ID first, because sketches ignore empty strings.
    device_hash = F.when(F.col("mid_id").isNotNull(), F.xxhash64("mid_id"))
    return (
        warehouse.read(page_views, days)
        .groupBy("dt", "channel")
        .agg(
            F.count("*").alias("view_count"),
            F.hll_sketch_agg(device_hash, SKETCH_BITS).alias("visitors"),
        )
    )
