"""Edge-case tests for column expressions. All names, numbers and addresses are synthetic."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from shopstrata.functions import masking, numbers, times
from tests.support import assert_rows, frame


def assert_maps(spark, data_type, column_fn, cases):
    df = frame(spark, f"value {data_type}", *((value,) for value in cases))
    assert_rows(df.select("value", column_fn(df.value)), *cases.items())


def test_mask_name_keeps_first_unicode_character(spark):
    cases = {"Ann": "A*", "𠮷田": "𠮷*", "": "*", None: None}
    assert_maps(spark, "string", masking.mask_name, cases)


def test_masks_valid_contacts_and_returns_null_for_invalid(spark):
    invalid = dict.fromkeys(
        ["15400000000", "130000000000", "13000000000\n", "1300000000٣", None]
    )
    assert_maps(spark, "string", masking.mask_phone, {"13000000000": "130*", **invalid})
    invalid = dict.fromkeys(
        ["a.b@shop.example", "a@example", "a@shop.example ", "@a.b", None]
    )
    valid = {"a_-1@eu.shop.example": "*@eu.shop.example"}
    assert_maps(spark, "string", masking.mask_email, valid | invalid)


def test_numeric_parsing_returns_null_on_invalid_format_or_overflow(spark):
    invalid = dict.fromkeys(["", " 1", "+1", "1e3", "٣", "1\n", "9" * 19, None])
    integers = {"-007": -7, "9" * 18: 10**18 - 1, "1.0": None}
    assert_maps(spark, "string", numbers.integer_from_text, integers | invalid)
    amounts = {
        "-1.5": Decimal("-1.50"),
        "3": Decimal(3),
        "1.005": None,
        ".5": None,
        "1.": None,
    }
    assert_maps(spark, "string", numbers.money_from_text, amounts | invalid)


def test_ratios_round_half_away_from_zero_without_precision_loss(spark):
    cases = {
        (201, 200): (Decimal("1.01"), 1),
        (-201, 200): (Decimal("-1.01"), -1),
        (1, 201): (Decimal("0.00"), 0),
        (2 * 10**17 + 10**15 - 1, 2 * 10**17): (Decimal("1.00"), 1),
        (1, 0): (None, None),
    }
    df = frame(spark, "n bigint, d bigint", *cases)
    n = F.col("n")
    d = F.col("d")
    ratios_df = df.select(
        "*", numbers.rounded_ratio(n, d), numbers.truncated_ratio(n, d)
    )
    assert_rows(
        ratios_df, *((*operands, *expected) for operands, expected in cases.items())
    )


def test_timestamps_are_floored_in_utc_and_null_when_out_of_range(spark):
    def from_millis(column_fn):
        return lambda millis: column_fn(times.seconds_from_millis(millis))

    invalid = dict.fromkeys([2**63 - 1, -(2**63), None])
    timestamps = {86_399_999: "1970-01-01 23:59:59", -1: "1969-12-31 23:59:59"}
    assert_maps(spark, "bigint", from_millis(times.utc_text), timestamps | invalid)
    dates = {86_399_999: date(1970, 1, 1), -1: date(1969, 12, 31)}
    assert_maps(spark, "bigint", from_millis(times.utc_day), dates | invalid)
