"""Promotion dimensions: coupons, activities, on-site positions and referral channels."""

from pyspark.sql import DataFrame

from shopstrata.days import Days
from shopstrata.functions.text import fill_template_by_code
from shopstrata.operators.lookups import decode, lookup
from shopstrata.sources import codes
from shopstrata.tables import DayTable
from shopstrata.warehouse import Warehouse

# Customer-facing description templates, keyed by coupon or activity type code.
COUPON_RULE_TEMPLATES = {
    "3201": "满{condition_amount}元减{benefit_amount}元",
    "3202": "满{condition_num}件打{benefit_discount}折",
    "3203": "减{benefit_amount}元",
}
ACTIVITY_RULE_TEMPLATES = {
    "3101": "满{condition_amount}元减{benefit_amount}元",
    "3102": "满{condition_num}件打{benefit_discount}折",
    "3103": "打{benefit_discount}折",
}


@DayTable.declare(
    "dim_coupon",
    """dt date, id string, coupon_name string, coupon_type_code string, coupon_type_name string,
    condition_amount decimal(16,2), condition_num bigint, activity_id string,
    benefit_amount decimal(16,2), benefit_discount decimal(16,2), benefit_rule string,
    create_time string, range_type_code string, range_type_name string, limit_num bigint,
    taken_count bigint, start_time string, end_time string, operate_time string,
    expire_time string""",
)
def coupons(warehouse: Warehouse, days: Days) -> DataFrame:
    """Build daily coupon snapshots with decoded type and range and a benefit description."""
    code_lookup = warehouse.raw.snapshot("base_dic", days)
    df = warehouse.raw.snapshot("coupon_info", days).withColumnsRenamed(
        {
            "name": "coupon_name",
            "type_code": "coupon_type_code",
            "range_type": "range_type_code",
        }
    )
    df = decode(
        df, code_lookup, codes.COUPON_TYPES, "coupon_type_code", "coupon_type_name"
    )
    df = decode(
        df, code_lookup, codes.COUPON_RANGES, "range_type_code", "range_type_name"
    )
    return df.withColumn(
        "benefit_rule", fill_template_by_code("coupon_type_code", COUPON_RULE_TEMPLATES)
    )


@DayTable.declare(
    "dim_activity",
    """dt date, activity_rule_id string, activity_id string, activity_name string,
    activity_type_code string, activity_type_name string, activity_desc string, start_time string,
    end_time string, create_time string, condition_amount decimal(16,2), condition_num bigint,
    benefit_amount decimal(16,2), benefit_discount decimal(16,2), benefit_rule string,
    benefit_level string""",
)
def activities(warehouse: Warehouse, days: Days) -> DataFrame:
    """Build daily activity rule snapshots. activity_id is null if no activity matches the rule."""
    rules = warehouse.raw.snapshot("activity_rule", days).withColumnsRenamed(
        {
            "id": "activity_rule_id",
            "activity_id": "part_of",
            "type_code": "activity_type_code",
        }
    )
    df = lookup(
        rules.drop("create_time"),
        warehouse.raw.snapshot("activity_info", days),
        "part_of",
        "start_time",
        "end_time",
        "create_time",
        activity_id="id",
        activity_name="name",
        activity_desc="description",
    )
    code_lookup = warehouse.raw.snapshot("base_dic", days)
    df = decode(
        df,
        code_lookup,
        codes.ACTIVITY_TYPES,
        "activity_type_code",
        "activity_type_name",
    )
    return df.withColumn(
        "benefit_rule",
        fill_template_by_code("activity_type_code", ACTIVITY_RULE_TEMPLATES),
    )


@DayTable.declare(
    "dim_promotion_pos",
    """dt date, id string, pos_location string, pos_type string, promotion_type string,
    create_time string, operate_time string""",
)
def promotion_positions(warehouse: Warehouse, days: Days) -> DataFrame:
    """Build daily snapshots of on-site promotion positions."""
    return warehouse.raw.snapshot("promotion_pos", days).withColumnRenamed(
        "name", "pos_location"
    )


@DayTable.declare(
    "dim_promotion_refer",
    "dt date, id string, refer_name string, create_time string, operate_time string",
)
def promotion_channels(warehouse: Warehouse, days: Days) -> DataFrame:
    """Build daily snapshots of external referral channels."""
    return warehouse.raw.snapshot("promotion_refer", days).withColumnRenamed(
        "name", "refer_name"
    )
