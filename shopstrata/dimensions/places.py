"""The province dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.days import Days
from shopstrata.operators.lookups import lookup
from shopstrata.tables import DayTable
from shopstrata.warehouse import Warehouse

PROVINCE_LABELS = ("province_name", "area_code", "iso_code", "iso_3166_2")
PROVINCE_LABEL_COLUMNS = ", ".join(f"{label} string" for label in PROVINCE_LABELS)


@DayTable.declare(
    "dim_province",
    f"dt date, id string, {PROVINCE_LABEL_COLUMNS}, region_id string, region_name string",
)
def provinces(warehouse: Warehouse, days: Days) -> DataFrame:
    """Build daily province snapshots enriched with the region name.

    The region table has no primary key, so it is deduplicated before the join, keeping the minimum
    name per id and date.
    """
    regions = warehouse.raw.snapshot("base_region", days)
    deduped_regions = regions.groupBy("dt", "id").agg(
        F.min("region_name").alias("region_name")
    )
    province_snapshots = warehouse.raw.snapshot(
        "base_province", days
    ).withColumnsRenamed({"name": "province_name", "parent_id": "region_id"})
    return lookup(province_snapshots, deduped_regions, "region_id", "region_name")
