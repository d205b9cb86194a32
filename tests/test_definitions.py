"""Edge-case tests for metric definitions, using synthetic rows and hand-calculated results."""

from decimal import Decimal

import pytest

from shopstrata import dimensions
from shopstrata.analyses import carts, health, visitors
from shopstrata.days import ALL_DAYS, Days
from shopstrata.facts.orders import order_flow, paid_lines
from shopstrata.facts.traffic import registrations
from shopstrata.reports import audience, trade, visits
from shopstrata.warehouse import Warehouse
from tests.inbox import epoch_seconds_at
from tests.support import InMemoryRawTables, assert_rows, june


@pytest.fixture
def figures(folder):
    def compute(table, day, rows):
        warehouse = Warehouse(folder, InMemoryRawTables(folder.spark, rows), stored=())
        return warehouse.read(table, Days.only(june(day))).drop("dt")

    return compute


def view(day, session_id, page_id="home", user=None, millis=None):
    common = {"sid": session_id, "uid": user, "mid": "device"}
    return {
        "dt": june(day),
        "common": common,
        "page": {"page_id": page_id, "during_time": millis},
    }


def make_logins(**days_by_user):
    return [
        view(day, user, user=user)
        for user, days in days_by_user.items()
        for day in days
    ]


def make_insert(day, feed, at="12:00:00", **data):
    payload = {"create_time": f"{june(day)} {at}", **data}
    return {"dt": june(day), "feed": feed, "type": "insert", "data": payload}


def order(day, user, *skus, at="12:00:00"):
    order_id = f"{user}-{day}"
    lines = [
        make_insert(day, "order_detail", at, order_id=order_id, sku_id=sku)
        for sku in skus
    ]
    return [make_insert(day, "order_info", at, id=order_id, user_id=user), *lines]


def make_payment(day, order_id, at):
    payment = {
        "order_id": order_id,
        "payment_status": "1602",
        "callback_time": f"{june(day)} {at}",
    }
    return make_insert(day, "payment_info", **payment) | {
        "type": "update",
        "old": {"payment_status": None},
    }


def test_churn_requires_seven_days_since_login_and_reactivation_eight(figures):
    rows = make_logins(
        lost=[13, 21], long_lost=[12], never_lost=[13, 20], back=[12, 20], new=[20]
    )
    assert_rows(figures(audience.lost_and_returned_users, 20, rows), (1, 1))


def test_retention_covers_cohorts_from_previous_seven_days(figures):
    rows = make_logins(
        a=[13, 20], b=[13, 20], c=[13, 19], too_old=[12, 20], d=[19], too_new=[20]
    )
    assert_rows(
        figures(audience.retention, 20, rows),
        (june(13), 7, 2, 3, Decimal("66.67")),
        (june(19), 1, 0, 1, Decimal("0.00")),
    )


def test_session_averages_are_truncated_and_ignore_null_durations(figures):
    rows = [
        view(20, "a", millis="1999"),
        view(20, "a", millis="1000"),
        view(14, "b", millis="?"),
    ]
    assert_rows(
        figures(
            visits.traffic_by_channel,
            20,
            [*rows, view(13, "c", millis="0"), view(21, "d")],
        ),
        (1, None, 1, 2, 2, 1, Decimal("0.00")),
        (7, None, 1, 2, 1, 2, Decimal("0.50")),
        (30, None, 1, 1, 1, 3, Decimal("0.67")),
    )


def test_page_paths_end_in_null_and_sort_null_timestamps_last(figures):
    rows = [
        view(20, "a", "cart") | {"ts": None},
        view(20, "a", "home"),
        view(20, "b", "home"),
    ]
    assert_rows(
        figures(visits.page_paths, 20, rows),
        ("step-1:home", "step-2:cart", 1),
        ("step-2:cart", "null", 1),
        ("step-1:home", "null", 1),
    )


def test_three_day_buyers_counts_distinct_users_with_streak_in_week(figures):
    days_by_user = {
        "four": [14, 15, 16, 17],
        "too_early": [13, 14, 15],
        "gap": [17, 18, 20],
    }
    rows = [
        row
        for user, days in days_by_user.items()
        for d in days
        for row in order(d, user, "1")
    ]
    assert_rows(figures(audience.three_day_buyers, 20, rows), (7, 1))


def test_next_day_payment_matches_no_order_lines_but_has_time_to_pay(figures):
    rows = [*order(19, "a", "1", at="23:59:00"), make_payment(20, "a-19", "00:00:30")]
    assert_rows(
        figures(paid_lines, 20, rows).select("order_id", "sku_id"), (None, None)
    )
    assert_rows(figures(trade.time_to_pay, 20, rows), (90,))


def test_order_flow_ignores_payment_arriving_after_completion(figures):
    completion = make_insert(
        19, "order_status_log", order_id="a-18", order_status="1004"
    )
    rows = [*order(18, "a", "1"), completion, make_payment(20, "a-18", "10:00:00")]
    assert_rows(
        figures(order_flow, 19, rows).select("order_id", "payment_time"), ("a-18", None)
    )


def listed(feed, row_id, day=20, **fields):
    return {"listed_in": feed, "dt": june(day), "id": row_id, **fields}


def test_skus_tolerate_missing_lookups_and_deduplicate_attributes(figures):
    rows = [
        listed(
            "sku_info", "1", spu_id="2", category3_id="3", tm_id="gone", is_sale="1"
        ),
        listed("sku_info", "bare", is_sale="yes"),
        listed("spu_info", "2", spu_name="lamps"),
        listed("base_category3", "3", name="desk", parent_id="4"),
        listed("base_category2", "4", day=19, name="yesterday's"),
        *(
            listed("sku_attr_value", row_id, sku_id="1", value_name="red")
            for row_id in "56"
        ),
    ]
    columns = (
        "id",
        "is_sale",
        "spu_name",
        "category3_name",
        "category2_id",
        "category2_name",
    )
    assert_rows(
        figures(dimensions.skus, 20, rows).select(
            *columns, "tm_name", "sku_attr_values.value_name"
        ),
        ("1", True, "lamps", "desk", "4", None, None, ["red"]),
        ("bare", *[None] * 7),
    )


def test_coupon_rule_requires_all_fields_and_code_lookup_matches_parent(figures):
    rows = [
        listed(
            "coupon_info", "1", type_code="3201", condition_amount=99, benefit_amount=5
        ),
        listed("coupon_info", "2", type_code="3203", range_type="3201"),
        listed("base_dic", "3201", name="threshold", parent_id="32"),
    ]
    coupons_df = figures(dimensions.coupons, 20, rows)
    assert_rows(
        coupons_df.select("coupon_type_name", "range_type_name", "benefit_rule"),
        *[("threshold", None, "满99.00元减5.00元"), (None, None, None)],
    )


def test_activity_rule_without_matching_activity_keeps_benefit_rule(figures):
    rule = {"type_code": "3102", "condition_num": 2, "benefit_discount": Decimal("8.5")}
    rows = [
        listed("activity_rule", row_id, activity_id=row_id, **rule) for row_id in "12"
    ]
    rules_df = figures(
        dimensions.activities, 20, [*rows, listed("activity_info", "1", name="sale")]
    )
    assert_rows(
        rules_df.select(
            "activity_rule_id", "activity_id", "activity_name", "benefit_rule"
        ),
        *[("1", "1", "sale", "满2件打8.50折"), ("2", None, None, "满2件打8.50折")],
    )


def test_registration_has_one_row_per_same_day_register_page_view(figures):
    rows = [make_insert(20, "user_info", id=user) for user in ("twice", "early", None)]
    rows += [view(20, "s", "register", user) for user in ("twice", "twice", None)]
    rows += [view(19, "s", "register", "early"), view(20, "s", "home", "early")]
    assert_rows(
        figures(registrations, 20, rows).select("user_id", "mid_id"),
        *[("twice", "device"), ("twice", "device"), ("early", None), (None, None)],
    )


def test_funnel_counts_are_distinct_and_page_counts_are_null_without_logs(figures):
    rows = [
        view(20, "a"),
        view(20, "b"),
        *order(20, "a", "1", "2"),
        *order(20, "b", "1"),
    ]
    rows += [
        *[make_insert(20, "cart_info", user_id="a")] * 2,
        make_payment(20, "a-20", "13:00:00"),
    ]
    assert_rows(figures(audience.funnel, 20, rows), (1, 0, 1, 2, 1))
    assert_rows(figures(audience.funnel, 19, rows), (None, None, 0, 0, 0))


def test_province_stats_count_distinct_orders_and_add_zero_outside_window(figures):
    rows = [
        make_insert(day, "order_info", id=str(day), province_id=str(day))
        for day in (13, 14)
    ]
    rows += [
        make_insert(13, "order_detail", order_id="13", split_total_amount=n)
        for n in (2, 3)
    ]
    rows += [make_insert(14, "order_detail", order_id="14")]
    stats_df = figures(trade.orders_by_province, 20, rows)
    assert_rows(
        stats_df.select(
            "province_id", "recent_days", "order_count", "order_total_amount"
        ),
        *[("13", 7, 0, 0), ("13", 30, 1, 5), ("14", 7, 1, None), ("14", 30, 1, None)],
    )


def test_cart_mismatches_persist_until_late_change_arrives(spark):
    rows = [
        listed("cart_info", cart, day, sku_num=2)
        for cart in ("1", "lost")
        for day in (19, 20)
    ]
    rows += [
        make_insert(19, "cart_info", id=cart, sku_num=1) for cart in ("1", "removed")
    ]
    rows += [make_insert(20, "cart_info", id="1", sku_num=2) | {"type": "update"}]
    rows += [make_insert(20, "cart_info", id="removed") | {"type": "delete"}]
    assert_rows(
        carts.find_cart_mismatches(InMemoryRawTables(spark, rows)),
        *[
            (june(19), "1", "differs", 2, 1),
            (june(19), "removed", "only_in_changes", None, 1),
        ],
        *((june(day), "lost", "only_in_snapshot", 2, None) for day in (19, 20)),
    )


def test_session_is_attributed_to_first_channel_even_with_null_id(folder):
    rows = [
        view(20, "a"),
        view(20, "a"),
        view(20, "a", "register"),
        view(20, None),
        view(20, "b"),
    ]
    for row, channel in zip(
        rows, (None, "first", "second", "first", None), strict=True
    ):
        row["page"]["refer_id"] = channel
    warehouse = Warehouse(folder, InMemoryRawTables(folder.spark, rows), stored=())
    assert_rows(
        visitors.aggregate_referral_sessions(warehouse),
        (june(20), "first", None, 2, 4, 0, 1),
    )


def test_arrival_delays_use_event_date_and_count_duplicates_separately(spark):
    message = {"feed": "cart_info", "ts": epoch_seconds_at(18, hour=23)}
    rows = [*[{**message, "dt": june(20), "seq": 7}] * 3, {**message, "dt": june(17)}]
    raw = InMemoryRawTables(spark, [*rows, view(20, "a") | {"ts": None}])
    assert_rows(
        health.compute_arrival_delays(
            raw.log(ALL_DAYS), raw.changes("cart_info", ALL_DAYS)
        ).drop("dt"),
        *[("cart_info", 2, 1, 2), ("cart_info", -1, 1, 0), ("app_log", None, 1, 0)],
    )


def test_version_error_rate_is_percentage_of_devices_with_errors(spark):
    rows = [
        {"common": {"mid": "a"}, "err": {}, "start": {"loading_time": ms}}
        for ms in (1, 2)
    ]
    rows += [{"common": {"mid": device}, "start": {}} for device in ("b", "c", None)]
    raw = InMemoryRawTables(spark, [row | {"dt": june(20)} for row in rows])
    assert_rows(
        health.aggregate_health_by_version(raw),
        (june(20), None, 3, 5, 1, 2, Decimal("33.33")),
    )
