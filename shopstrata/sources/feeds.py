"""Schemas of the behaviour log, the 13 CDC feeds and the 17 snapshot feeds."""

from collections.abc import Iterable

LOG_TOPIC = "topic_log"
CHANGE_TOPIC = "topic_db"

# Behaviour-log message schema; ts is the device timestamp in epoch milliseconds.
LOG_COMMON = """struct<ar:string, ba:string, ch:string, is_new:string, md:string, mid:string,
    os:string, sid:string, uid:string, vc:string>"""
LOG_PAGE = """struct<during_time:string, item:string, item_type:string, last_page_id:string,
    page_id:string, from_pos_id:string, from_pos_seq:string, refer_id:string>"""
LOG_ACTION = "struct<action_id:string, item:string, item_type:string, ts:bigint>"
LOG_DISPLAY = """struct<display_type:string, item:string, item_type:string, pos_seq:string,
    pos_id:string>"""
LOG_START = """struct<entry:string, first_open:bigint, loading_time:bigint, open_ad_id:bigint,
    open_ad_ms:bigint, open_ad_skip_ms:bigint>"""
LOG_ERROR = "struct<error_code:bigint, msg:string>"
LOG_MESSAGE = f"""
    common {LOG_COMMON}, page {LOG_PAGE}, actions array<{LOG_ACTION}>,
    displays array<{LOG_DISPLAY}>, start {LOG_START}, err {LOG_ERROR}, ts bigint
"""
LOG_COLUMNS = f"seq bigint, dt date, {LOG_MESSAGE}"

# An unparsed line with its source offset and ingestion date.
LINE_COLUMNS = "seq bigint, dt date, feed string, line string"

# Row fields of the CDC feeds: three shared by all feeds, plus those specific to each.
SHARED_CHANGE_FIELDS = "id create_time operate_time"
CHANGE_FEEDS = {
    "cart_info": """user_id sku_id cart_price sku_num img_url sku_name is_checked is_ordered
        order_time""",
    "comment_info": "user_id nick_name head_img sku_id spu_id order_id appraise comment_txt",
    "coupon_use": """coupon_id user_id order_id coupon_status get_time using_time used_time
        expire_time""",
    "favor_info": "user_id sku_id spu_id is_cancel",
    "order_detail": """order_id sku_id sku_name img_url order_price sku_num source_type source_id
        split_total_amount split_activity_amount split_coupon_amount""",
    "order_detail_activity": "order_id order_detail_id activity_id activity_rule_id sku_id",
    "order_detail_coupon": "order_id order_detail_id coupon_id coupon_use_id sku_id",
    "order_info": """user_id province_id order_status total_amount original_total_amount
        activity_reduce_amount coupon_reduce_amount freight_fee freight_fee_reduce consignee
        consignee_tel payment_way delivery_address order_comment out_trade_no trade_body
        expire_time process_status tracking_no parent_order_id img_url refundable_time""",
    "order_refund_info": """user_id order_id sku_id refund_type refund_num refund_amount
        refund_reason_type refund_reason_txt refund_status""",
    "order_status_log": "order_id order_status",
    "payment_info": """out_trade_no order_id user_id payment_type trade_no total_amount subject
        payment_status callback_time callback_content""",
    "refund_payment": """out_trade_no order_id sku_id payment_type trade_no total_amount subject
        refund_status callback_time callback_content""",
    "user_info": """login_name nick_name passwd name phone_num email head_img user_level birthday
        gender status""",
}

# Fields that are spelled differently in the source database, and therefore in the CDC topic.
SOURCE_FIELD_ALIASES = {
    "freight_fee": "feight_fee",
    "freight_fee_reduce": "feight_fee_reduce",
}

# The fields of each snapshot feed, in file column order.
SNAPSHOT_FEEDS = {
    "activity_info": "id name type_code description start_time end_time create_time operate_time",
    "activity_rule": """id activity_id type_code condition_amount condition_num benefit_amount
        benefit_discount benefit_level create_time operate_time""",
    "base_category1": "id name create_time operate_time",
    "base_category2": "id name parent_id create_time operate_time",
    "base_category3": "id name parent_id create_time operate_time",
    "base_dic": "id name parent_id create_time operate_time",
    "base_province": "id name parent_id area_code iso_code iso_3166_2 create_time operate_time",
    "base_region": "id region_name create_time operate_time",
    "base_trademark": "id name logo_url create_time operate_time",
    "cart_info": """id user_id sku_id cart_price sku_num img_url sku_name is_checked create_time
        operate_time is_ordered order_time""",
    "coupon_info": """id name type_code condition_amount condition_num activity_id benefit_amount
        benefit_discount create_time range_type limit_num taken_count start_time end_time
        operate_time expire_time description""",
    "promotion_pos": "id name pos_type promotion_type create_time operate_time",
    "promotion_refer": "id name create_time operate_time",
    "sku_attr_value": "id attr_id value_id sku_id attr_name value_name create_time operate_time",
    "sku_info": """id spu_id price sku_name sku_desc weight tm_id category3_id sku_default_img
        is_sale create_time operate_time""",
    "sku_sale_attr_value": """id sku_id spu_id value_id attr_id attr_name value_name create_time
        operate_time""",
    "spu_info": "id spu_name description category3_id tm_id create_time operate_time",
}

# A field name has the same type in every feed; fields not listed here are strings.
INTEGER_FIELDS = frozenset(
    "condition_num limit_num refund_num sku_num taken_count".split()
)
DECIMAL_FIELDS = frozenset(
    """activity_reduce_amount benefit_amount benefit_discount cart_price condition_amount
    coupon_reduce_amount freight_fee freight_fee_reduce order_price original_total_amount price
    refund_amount split_activity_amount split_coupon_amount split_total_amount total_amount
    weight""".split()
)


def field_type(name: str) -> str:
    if name in INTEGER_FIELDS:
        return "bigint"
    return "decimal(16,2)" if name in DECIMAL_FIELDS else "string"


def snapshot_fields(feed: str) -> list[str]:
    return SNAPSHOT_FEEDS[feed].split()


def snapshot_columns(feed: str) -> str:
    """Return the DDL schema of a snapshot feed, excluding the dt column."""
    return ", ".join(f"{name} {field_type(name)}" for name in snapshot_fields(feed))


def change_fields(feeds: Iterable[str] = CHANGE_FEEDS) -> list[str]:
    """Return the distinct field names across the given CDC feeds."""
    all_fields = " ".join(
        [SHARED_CHANGE_FIELDS, *(CHANGE_FEEDS[feed] for feed in feeds)]
    )
    return list(dict.fromkeys(all_fields.split()))


def row_type(fields: Iterable[str]) -> str:
    """Return the DDL struct type of a CDC row with the given fields."""
    return f"struct<{', '.join(f'{name}:{field_type(name)}' for name in fields)}>"


def change_columns(feeds: Iterable[str] = CHANGE_FEEDS) -> str:
    """Return the DDL schema of the feeds' CDC messages; ts is the commit time in epoch seconds."""
    return f"""
        seq bigint, dt date, feed string, type string, ts bigint,
        data {row_type(change_fields(feeds))}, old map<string,string>
    """
