"""The product dimension."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.days import Days
from shopstrata.operators.lookups import lookup
from shopstrata.operators.unions import union_by_name
from shopstrata.sources.raw import RawTables
from shopstrata.tables import DayTable
from shopstrata.warehouse import Warehouse

BRAND_LABELS = ("tm_id", "tm_name")
CATEGORY_LABELS = tuple(
    f"category{level}_{suffix}" for level in "123" for suffix in ("id", "name")
)
SKU_LABELS = ("sku_name", *CATEGORY_LABELS, *BRAND_LABELS)

CATEGORY_COLUMNS = ", ".join(f"{label} string" for label in CATEGORY_LABELS)
SKU_LABEL_COLUMNS = ", ".join(f"{label} string" for label in SKU_LABELS)

# Maps each attribute array column to its source table.
ATTRIBUTE_SETS = {
    "sku_attr_values": "sku_attr_value",
    "sku_sale_attr_values": "sku_sale_attr_value",
}


@DayTable.declare(
    "dim_sku",
    """dt date, id string, price decimal(16,2), sku_name string, sku_desc string,
    weight decimal(16,2), is_sale boolean, spu_id string, spu_name string, category3_id string,
    category3_name string, category2_id string, category2_name string, category1_id string,
    category1_name string, tm_id string, tm_name string,
    sku_attr_values array<struct<attr_id:string, value_id:string, attr_name:string,
        value_name:string>>,
    sku_sale_attr_values array<struct<sale_attr_id:string, sale_attr_value_id:string,
        sale_attr_name:string, sale_attr_value_name:string>>,
    create_time string""",
)
def skus(warehouse: Warehouse, days: Days) -> DataFrame:
    """Build daily SKU snapshots with SPU, categories, brand and both attribute sets."""
    raw = warehouse.raw
    products = with_spu_name(build_labelled_skus(raw, days), raw, days)
    products = lookup(
        products, _aggregate_attribute_sets(raw, days), "id", *ATTRIBUTE_SETS
    )
    return products.withColumn(
        "is_sale", F.expr("IF(is_sale IN ('0', '1'), is_sale = '1', NULL)")
    )


def get_sku_labels(warehouse: Warehouse, days: Days) -> DataFrame:
    """Return dt, id and `SKU_LABELS`, skipping attribute aggregation if the dimension is a view."""
    is_materialized = warehouse.stores(skus)
    products = (
        warehouse.read(skus, days)
        if is_materialized
        else build_labelled_skus(warehouse.raw, days)
    )
    return products.select("dt", "id", *SKU_LABELS)


def build_labelled_skus(raw: RawTables, days: Days) -> DataFrame:
    """Join SKU snapshots to the brand and category snapshots for the same date."""
    products = raw.snapshot("sku_info", days)
    return with_brand_and_categories(products, lambda table: raw.snapshot(table, days))


def with_brand_and_categories(
    products: DataFrame, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Add the brand name and category hierarchy, loading lookup tables with `read_table`."""
    products = lookup(products, read_table("base_trademark"), "tm_id", tm_name="name")
    for level in (3, 2, 1):
        column_mapping = {f"category{level}_name": "name"}
        if level > 1:
            column_mapping[f"category{level - 1}_id"] = "parent_id"
        categories = read_table(f"base_category{level}")
        products = lookup(products, categories, f"category{level}_id", **column_mapping)
    return products


def with_spu_name(products: DataFrame, raw: RawTables, days: Days) -> DataFrame:
    return lookup(products, raw.snapshot("spu_info", days), "spu_id", "spu_name")


def _aggregate_attribute_sets(raw: RawTables, days: Days) -> DataFrame:
    """Collect both sets of distinct attributes per SKU, sorted so reruns are deterministic."""
    attribute = F.struct("attr_id", "value_id", "attr_name", "value_name")
    attributes = union_by_name(
        raw.snapshot(table, days).select(
            F.col("sku_id").alias("id"), "dt", attribute.alias(name)
        )
        for name, table in ATTRIBUTE_SETS.items()
    )
    attribute_sets = attributes.groupBy("id", "dt").agg(
        *(F.sort_array(F.collect_set(name)).alias(name) for name in ATTRIBUTE_SETS)
    )
    return attribute_sets.withColumns(
        {
            name: F.when(F.size(name) > 0, attribute_sets[name])
            for name in ATTRIBUTE_SETS
        }
    )
