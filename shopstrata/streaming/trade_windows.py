"""Streaming hourly trade metrics from typed CDC messages, windowed by commit time."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.dimensions.products import (
    CATEGORY_COLUMNS,
    SKU_LABELS,
    with_brand_and_categories,
)
from shopstrata.facts.orders import line_amounts
from shopstrata.operators.lookups import lookup
from shopstrata.sinks.keyed import KeyedTable
from shopstrata.sources import events
from shopstrata.streaming.enrichment import ProductVersions, ProductHistoryCache
from shopstrata.streaming.windows import WindowJob


@dataclass(frozen=True)
class UserTradeWindows(WindowJob):
    """Aggregates cart additions, orders and payments per user."""

    name = "user_trade_windows"
    keys = ("user_id",)
    columns = """
        dt date, window_start string, user_id string, cart_add_count bigint, cart_add_num bigint,
        order_count bigint, order_amount decimal(16,2), payment_count bigint,
        payment_amount decimal(16,2)
    """

    def marks(self, source: DataFrame) -> DataFrame:
        is_cart_add = events.CART_ADDED.occurs()
        is_order = events.ORDER_PLACED.occurs()
        is_payment = events.PAID.occurs()
        return self.window_marks(
            source.filter(is_cart_add | is_order | is_payment).select(
                "*", "data.user_id"
            ),
            F.col("ts"),
            sums={
                "cart_add_count": F.when(is_cart_add, 1),
                "cart_add_num": F.when(is_cart_add, F.col("data.sku_num")),
                "order_amount": F.when(is_order, F.col("data.total_amount")),
                "payment_amount": F.when(is_payment, F.col("data.total_amount")),
            },
            distinct={
                "order_count": F.when(is_order, F.col("data.id")),
                "payment_count": F.when(is_payment, F.col("data.order_id")),
            },
        )


@dataclass(frozen=True)
class ProvinceOrderWindows(WindowJob):
    """Aggregates orders, buyers and order amount per province. `provinces` has one name per ID."""

    name = "province_order_windows"
    keys = ("province_id",)
    columns = """
        dt date, window_start string, province_id string, province_name string, order_count bigint,
        buyer_count bigint, order_amount decimal(16,2)
    """

    provinces: DataFrame

    def marks(self, source: DataFrame) -> DataFrame:
        return self.window_marks(
            source.filter(events.ORDER_PLACED.occurs()).select("*", "data.province_id"),
            F.col("ts"),
            sums={"order_amount": F.col("data.total_amount")},
            distinct={
                "order_count": F.col("data.id"),
                "buyer_count": F.col("data.user_id"),
            },
        )

    def label(self, totals: DataFrame) -> DataFrame:
        return lookup(totals, self.provinces, "province_id", province_name="name")


@dataclass(frozen=True)
class SkuWindows(WindowJob):
    """Aggregates order line counts, quantities and amounts per SKU."""

    keys = ("sku_id",)
    columns = f"""
        dt date, window_start string, sku_id string, sku_name string, spu_id string,
        spu_name string, tm_id string, tm_name string, {CATEGORY_COLUMNS}, line_count bigint,
        order_num bigint, original_amount decimal(16,2), activity_amount decimal(16,2),
        coupon_amount decimal(16,2), total_amount decimal(16,2)
    """

    def marks(self, source: DataFrame) -> DataFrame:
        order_lines = source.filter(events.LINE_ORDERED.occurs()).select(
            "seq", "dt", "ts", "data.*"
        )
        return self.window_marks(
            order_lines.withColumns(line_amounts()),
            F.col("ts"),
            sums={
                "line_count": F.lit(1),
                "order_num": F.col("sku_num"),
                "original_amount": F.col("split_original_amount"),
                "activity_amount": F.col("split_activity_amount"),
                "coupon_amount": F.col("split_coupon_amount"),
                "total_amount": F.col("split_total_amount"),
            },
        )


@dataclass(frozen=True)
class SkuOrderWindows(SkuWindows):
    """Enriches SKU windows from `products`, a static lookup of each SKU's attributes and SPU."""

    name = "sku_order_windows"

    products: DataFrame

    def label(self, totals: DataFrame) -> DataFrame:
        return lookup(
            totals, self.products, "sku_id", "spu_id", "spu_name", *SKU_LABELS
        )


@dataclass(frozen=True)
class LiveSkuWindows(SkuWindows):
    """Enriches SKU windows with product attributes as of each window's latest order line.

    That line's ts is stored with the window. `lists` loads a brand or category lookup feed.
    """

    name = "live_sku_windows"

    products: ProductHistoryCache
    lists: Callable[[str], DataFrame]

    def totals(self) -> list[Column]:
        return [*super().totals(), F.max("ts").alias("ts")]

    def store(self, totals: DataFrame, batch_id: int) -> None:
        self.table.upsert(self._labelled(totals, self.update_labels()), batch_id)

    def update_labels(self) -> ProductVersions:
        """Apply late-arriving product changes to stored windows. Runs before each batch upsert."""

        def refresh_attributes(
            windows: DataFrame, versions: ProductVersions
        ) -> DataFrame:
            latest = windows.groupBy(*self.table.keys).agg(F.max("ts").alias("ts"))
            zero_increments = dict.fromkeys(self.table.summed, F.lit(0))
            return self._labelled(latest.withColumns(zero_increments), versions)

        return self.products.update(self.table, refresh_attributes)

    @property
    def table(self) -> KeyedTable:
        base = super().table
        with_ts = replace(
            base.table, columns=f"{self.columns}, ts bigint", spanned_by=("ts",)
        )
        return replace(base, table=with_ts, newest_by=("ts",))

    def _labelled(self, totals: DataFrame, versions: ProductVersions) -> DataFrame:
        return with_brand_and_categories(versions.label(totals), self.lists)
