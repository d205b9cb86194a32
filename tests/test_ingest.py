"""Tests for parsing, landing and loading raw data. The malformed lines are synthetic."""

import gzip
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from shopstrata.ingest.extract import union_shards
from shopstrata.sources import feeds, parsing
from tests.support import assert_rows, frame, june

CART_INSERT = '{"table":"cart_info","type":"insert","ts":1,"data":{"id":1}}'


def make_lines(spark, feed, *lines, day=1):
    rows = ((seq, june(day), feed, line) for seq, line in enumerate(lines))
    return frame(spark, feeds.LINE_COLUMNS, *rows)


def test_log_line_must_be_single_json_object_with_integer_timestamp(spark):
    valid = ['{"ts":1}', ' {"unknown":[1],"ts":-1}\n', '{"page":5,"actions":{},"ts":1}']
    invalid = [
        *(
            None,
            "",
            "null",
            "5",
            '[{"ts":1}]',
            '{"ts":1',
            "{'ts':1}",
            '{"ts":1,"x":NaN}',
        ),
        *('{"ts":1} x', '{"ts":1},{"ts":2}', '{"ts":1}]', '{"ts":1},{}]'),
        '{"ts":1},{"end_of_parsed_text":true}] junk',
        *(
            '{"ts":1.5}',
            '{"ts":"1"}',
            '{"page":{},"ts":null}',
            '{"ts":99999999999999999999}',
        ),
    ]
    parsed_df = parsing.parse_log_lines(
        make_lines(spark, feeds.LOG_TOPIC, *valid, *invalid)
    )
    assert_rows(
        parsed_df.select("line", "status", "page", "actions"),
        *((line, "loaded", None, None) for line in valid),
        *((line, "rejected", None, None) for line in invalid),
    )


def test_type_mismatch_nulls_only_affected_value(spark):
    line = r"""{"actions":[5,{"item":7,"ts":"3"},null,{"ts":4}],"displays":[],
        "start":{"entry":{"a":true},"first_open":"1","loading_time":2},
        "err":{"msg":"中\n"},"ts":1}"""
    parsed_df = parsing.parse_log_lines(make_lines(spark, feeds.LOG_TOPIC, line))
    actions = [None, (None, "7", None, None), None, (None, None, None, 4)]
    start = ('{"a":true}', None, 2, None, None, None)
    fields_df = parsed_df.select("actions", "displays", "start", "err.msg")
    assert_rows(fields_df, (actions, [], start, "中\n"))


def test_change_lines_use_feed_schema_and_preserve_nulls_in_old_values(spark):
    update = """{"table":"order_info","type":"update","ts":1,"old":{"a":null,"b":2},
        "data":{"id":12,"feight_fee":2.5,"total_amount":"1.5"}}"""
    unknown = CART_INSERT.replace("cart_info", "Cart_info")
    invalid = [
        CART_INSERT.replace('"insert"', "1"),
        CART_INSERT.replace('{"id":1}', "[]"),
    ]
    parsed_df = parsing.parse_change_lines(
        make_lines(spark, feeds.CHANGE_TOPIC, update, unknown, *invalid)
    )
    fields = ("data.id", "data.freight_fee", "data.total_amount", F.to_json("old"))
    assert_rows(
        parsed_df.select("status", "feed", *fields),
        ("loaded", "order_info", "12", Decimal("2.50"), None, '{"a":null,"b":"2"}'),
        ("other_table", "Cart_info", None, None, None, None),
        *[("rejected", None, None, None, None, None)] * 2,
    )


def test_id_is_null_unless_string_or_number(spark):
    cases = {
        "7": "7",
        "9" * 30: "9" * 30,
        '"[x]"': "[x]",
        "true": None,
        "[7]": None,
        "null": None,
    }
    lines = [CART_INSERT.replace('"id":1', f'"id":{raw_id}') for raw_id in cases]
    parsed_df = parsing.parse_change_lines(
        make_lines(spark, feeds.CHANGE_TOPIC, *lines)
    )
    assert_rows(parsed_df.select("seq", "data.id"), *enumerate(cases.values()))


def test_union_shards_matches_columns_by_name_and_widens_types(spark):
    schema = "n int, price decimal(8,2), ratio float, dt date"
    df = frame(spark, schema, (1, Decimal(2), 0.5, june(1)))
    other_shards = [
        df.select(*reversed(df.columns)).withColumn("extra", F.lit(1)),
        df.limit(0),
    ]
    union_df = union_shards([df, *other_shards])
    assert [data_type for _, data_type in union_df.dtypes] == [
        "bigint",
        "string",
        "float",
        "string",
    ]
    assert_rows(union_df, *[(1, "2.00", 0.5, "2026-06-01")] * 2)
