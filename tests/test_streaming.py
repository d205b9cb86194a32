"""Tests of streaming jobs across micro-batches, with synthetic input and hand-computed results."""

from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from shopstrata.sinks.versioned import VersionedTable
from shopstrata.sources import feeds
from shopstrata.sources.archive import RULE_COLUMNS
from shopstrata.sources.kafka import lines_from_records
from shopstrata.sources.parsing import parse_change_lines, parse_log_lines
from shopstrata.streaming import arrivals, jobs, memory, trade_windows
from shopstrata.streaming.arrivals import (
    PERIOD_DAYS,
    PageVisitorWindows,
    UserReturnWindows,
)
from shopstrata.streaming.enrichment import (
    PRODUCT_LABELS,
    LiveEnrichment,
    ProductHistoryCache,
)
from shopstrata.streaming.lateness import LatenessClassifier
from shopstrata.streaming.orders import OrderLineAssembly
from shopstrata.streaming.payments import PaymentMatching
from shopstrata.streaming.routing import DimensionSync, FactRouting
from shopstrata.streaming.splits import FactSplit, LogSplit
from shopstrata.streaming.traffic_windows import KeywordWindows, TrafficWindows
from tests.inbox import (
    DIMENSION_RULES,
    make_change_line,
    make_insert_message,
    make_payment_message,
    epoch_seconds_at,
)
from tests.support import assert_rows, frame, june

LOOKUP_COLUMNS = "id string, name string, parent_id string"


@pytest.fixture
def dimensions(spark, folder):
    rules_df = frame(spark, RULE_COLUMNS, *DIMENSION_RULES)
    return DimensionSync(folder, lambda: rules_df, with_history=PRODUCT_LABELS)


def test_rule_changes_apply_to_later_messages_without_restart(spark, folder, inbox):
    rules_table = VersionedTable(folder / "rules", RULE_COLUMNS)
    rules_table.commit(frame(spark, RULE_COLUMNS, ("old", "fact", "a", None, None)))
    job = FactRouting(folder, rules_table.read, every="50 milliseconds")
    query = job.start(
        inbox.send_lines(
            make_change_line("a", id=1), make_change_line("b", id=2), "no message"
        )
    )
    try:
        query.processAllAvailable()
        rules_table.commit(
            frame(spark, RULE_COLUMNS, ("new", "fact", "b", None, "x")),
            replacing={None},
        )
        inbox.send_lines(
            make_change_line("a", id=3), make_change_line("b", id=4, x=None)
        )
        # Wait twice: the first call can return after a poll that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()

    routed_df = job.read().select("sink_table", "row_id", "payload")
    assert_rows(routed_df, ("old", "1", '{"id":1}'), ("new", "4", '{"x":null}'))
    assert_rows(job.quarantined().select("line"), ("no message",))


def test_downstream_job_can_start_on_empty_fact_output(folder, inbox):
    fact_job = FactSplit(folder)
    job = trade_windows.UserTradeWindows(
        folder, every="50 milliseconds", distinct_source=True
    )
    query = job.start(fact_job.output.read_stream().filter("fact = 'cart_add'"))
    try:
        query.processAllAvailable()
        fact_job.catch_up(
            inbox.send_changes(
                make_insert_message("cart_info", 1, user_id="a", sku_num=3)
            )
        )
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.read().select("user_id", "cart_add_num"), ("a", 3))


def test_stale_change_does_not_restore_deleted_row(dimensions, inbox):
    dimensions.catch_up(
        inbox.send_lines(make_change_line("sku_info", "delete", ts=5, id=1))
    )
    dimensions.catch_up(
        inbox.send_lines(
            *(make_change_line("sku_info", ts=4, id=row_id) for row_id in (1, 2))
        )
    )
    assert_rows(dimensions.read().select("row_id"), ("2",))


def test_batch_and_stream_validate_change_lines_consistently(
    spark, folder, dimensions, inbox
):
    duplicate_key_line = (
        '{"table":"sku_info","type":"insert","ts":1,"data":{"id":1,"x":{"a":1,"a":2}}}'
    )
    injected_sentinel_line = (
        make_change_line("sku_info", id=2) + ',{"end_of_parsed_text":true}] junk'
    )
    lines_df = inbox.send_lines(duplicate_key_line, injected_sentinel_line)
    statuses_df = parse_change_lines(inbox.archive.lines()).select("line", "status")
    assert_rows(
        statuses_df,
        (duplicate_key_line, "other_table"),
        (injected_sentinel_line, "rejected"),
    )

    rules_df = frame(spark, RULE_COLUMNS, ("skus", "fact", "sku_info", None, None))
    routing_job = FactRouting(folder, lambda: rules_df)
    for job in (dimensions, routing_job):
        assert_rows(
            job.catch_up(lines_df).read().select("payload"), ('{"id":1,"x":{"a":2}}',)
        )
    assert_rows(routing_job.quarantined().select("line"), (injected_sentinel_line,))


def test_batch_and_stream_parse_log_elements_consistently(folder, inbox):
    lines_df = inbox.send_lines(
        '{"ts":1,"actions":[{"item":"a","item":"b"},{"action_id":"ok"}]}',
        '{"ts":1,"page":{"page_id":10.0},"displays":[{"item":10.0},"{\\"item\\":1}"]}',
        '{"ts":1},{"end_of_parsed_text":true}] junk',
        topic=feeds.LOG_TOPIC,
    )
    assert_rows(
        parse_log_lines(inbox.archive.lines()).select(
            "status", "actions.item", "displays.item"
        ),
        ("loaded", ["b", None], None),
        ("loaded", None, ["10.0", None]),
        ("rejected", None, None),
    )
    assert_rows(
        LogSplit(folder)
        .catch_up(lines_df)
        .read()
        .selectExpr(
            "sink",
            "element_no",
            "coalesce(action.action_id, page.page_id, display.item)",
        ),
        *[("action", 1, None), ("action", 2, "ok"), ("page", 0, "10.0")],
        *[("display", 1, "10.0"), ("display", 2, None), ("dirty", 0, None)],
    )


def test_late_arriving_dimensions_backfill_labels_as_of_event_time(
    spark, folder, dimensions, inbox
):
    order_lines_df = inbox.send_changes(
        *(make_insert_message("order_detail", ts, sku_id="7") for ts in (10, 20, 3600))
    )
    sku_rename = make_change_line(
        "sku_info", "update", ts=15, id=7, spu_id=8, sku_name="light", tm_id=1
    )
    with ProductHistoryCache(dimensions) as product_cache:
        brands_df = frame(spark, LOOKUP_COLUMNS, ("1", "brand", None))
        enrichment_job = LiveEnrichment(folder, product_cache).catch_up(order_lines_df)
        window_job = trade_windows.LiveSkuWindows(
            folder, product_cache, lambda _: brands_df
        ).catch_up(order_lines_df)
        assert_rows(enrichment_job.read().select("sku_name"), *[(None,)] * 3)
        for changes in (
            [
                sku_rename,
                make_change_line(
                    "sku_info", "bootstrap-insert", 12, id=7, spu_id=8, sku_name="lamp"
                ),
            ],
            [
                make_change_line("spu_info", id=8, spu_name="lamps"),
                make_change_line("sku_info", "delete", 99, id=7),
            ],
        ):
            dimensions.catch_up(inbox.send_lines(*changes))
            enrichment_job.update_labels()
            window_job.update_labels()
    assert_rows(
        enrichment_job.read().select("ts", "sku_name", "spu_name"),
        *[(10, "lamp", "lamps"), (20, "light", "lamps"), (3600, None, None)],
    )
    assert_rows(
        window_job.read().select("line_count", "sku_name", "spu_name", "tm_name"),
        *[(2, "light", "lamps", "brand"), (1, None, None, None)],
    )


@pytest.mark.parametrize(
    ("kind", "counts"),
    [
        (TrafficWindows, ["page_count", "visitor_count"]),
        (PageVisitorWindows, ["view_count", "first_visitor_count"]),
    ],
)
def test_state_eviction_does_not_lose_or_duplicate_rows(
    spark, folder, inbox, monkeypatch, kind, counts
):
    def make_view(seq, epoch_seconds, device_id="1"):
        payload = {"page": {"page_id": "home"}, "common": {"mid": device_id}}
        return {"seq": seq, "ts": epoch_seconds * 1000, **payload}

    first_view = make_view(1, epoch_seconds_at(1))
    future_view = make_view(2, 4_102_444_800)
    invalid_ts_view = make_view(3, 10**15)
    job = kind(folder)
    for processing_day, views in (
        (1, [first_view, future_view, invalid_ts_view]),
        (12, [make_view(4, epoch_seconds_at(12))]),
        (
            13,
            [
                first_view,
                future_view,
                invalid_ts_view,
                make_view(5, epoch_seconds_at(1)),
                make_view(6, epoch_seconds_at(1), "2"),
            ],
        ),
        (27, [make_view(7, epoch_seconds_at(27))]),
        (28, [make_view(7, epoch_seconds_at(27))]),
    ):
        for module in (memory, jobs, arrivals):
            now = F.timestamp_seconds(F.lit(epoch_seconds_at(processing_day)))
            monkeypatch.setattr(module, "batch_time", lambda now=now: now)
        job.catch_up(inbox.send_views(*views))

    later_day_rows = [(day, 1, 1) for day in (june(12), june(27), date(2100, 1, 1))]
    assert_rows(job.read().select("dt", *counts), (june(1), 3, 2), *later_day_rows)
    assert_rows(job.quarantined().select("seq"), (3,))
    state_df = spark.read.format("statestore").load((job.folder / "checkpoint").path)
    assert_rows(state_df.select("key.dt").distinct(), (june(27),))


def test_payment_matches_order_lines_from_preceding_two_days_inclusive(
    spark, folder, inbox
):
    job = PaymentMatching(folder, frame(spark, LOOKUP_COLUMNS, ("1101", "card", "11")))
    payment_delays = {"early": -1, "at once": 0, "last": 172_800, "late": 172_801}
    order_lines = [
        make_insert_message("order_detail", epoch_seconds_at(1), order_id=order_id)
        for order_id in payment_delays
    ]
    payments = [
        make_payment_message(
            epoch_seconds_at(1) + delay, order_id=order_id, payment_type="1101"
        )
        | {"seq": 1000 + delay}
        for order_id, delay in payment_delays.items()
    ]
    for messages in (
        [*order_lines[:2], *payments[2:]],
        [*order_lines[2:], *payments[:2]],
        payments,
    ):
        job.catch_up(inbox.send_changes(*messages))
    matched_df = job.read().select("order_id", "payment_type_name")
    assert_rows(matched_df, ("at once", "card"), ("last", "card"))


def test_trade_windows_count_distinct_orders_and_sum_all_amounts(spark, folder, inbox):
    order = {"id": "1", "user_id": "a", "province_id": "9", "total_amount": Decimal(5)}
    changes_df = inbox.send_changes(
        *(make_insert_message("order_info", ts, **order) for ts in (0, 3599, 3600)),
        *(
            make_payment_message(ts, user_id="a", order_id="1", total_amount=Decimal(4))
            for ts in (1, 2)
        ),
        make_insert_message("cart_info", 3, sku_num=2),
        make_insert_message(
            "order_detail", 4, sku_id="7", sku_num=3, order_price=Decimal(2)
        ),
        make_insert_message(
            "order_detail", 5, sku_id="7", split_coupon_amount=Decimal(1)
        ),
    )
    user_windows_df = trade_windows.UserTradeWindows(folder).catch_up(changes_df).read()
    assert_rows(
        user_windows_df.drop("dt", "window_start"),
        *[("a", 0, 0, 1, 10, 1, 8), ("a", 0, 0, 1, 5, 0, 0), (None, 1, 2, 0, 0, 0, 0)],
    )
    lookup_df = frame(spark, LOOKUP_COLUMNS, ("9", "north", None))
    province_windows_df = (
        trade_windows.ProvinceOrderWindows(folder, lookup_df)
        .catch_up(changes_df)
        .read()
    )
    assert_rows(
        province_windows_df.drop("dt", "province_id"),
        *[
            ("1970-01-01 00:00:00", "north", 1, 1, 10),
            ("1970-01-01 01:00:00", "north", 1, 1, 5),
        ],
    )
    with ProductHistoryCache(
        DimensionSync(folder, current_rules=None)
    ) as product_cache:
        sku_job = trade_windows.LiveSkuWindows(
            folder, product_cache, lambda _: lookup_df
        ).catch_up(changes_df)
    assert_rows(
        sku_job.read().select("sku_id", *sku_job.table.summed), ("7", 2, 3, 6, 0, 1, 0)
    )


def test_keywords_are_lowercased_and_trimmed(folder, inbox):
    def make_search_view(item, device_id, item_type="keyword"):
        return {
            "ts": 0,
            "page": {"item": item, "item_type": item_type},
            "common": {"mid": device_id},
        }

    views = (
        make_search_view(" Lamp", "1"),
        make_search_view("lamp", "1"),
        make_search_view(" ", "2"),
        make_search_view("lamp", "3", "sku"),
    )
    job = KeywordWindows(folder).catch_up(inbox.send_views(*views))
    assert_rows(job.read().drop("dt", "window_start"), ("lamp", 2, 1))


def test_late_views_update_first_visit_and_retract_returning_user_count(folder, inbox):
    def make_view(day, hour):
        return {
            "ts": epoch_seconds_at(day, hour) * 1000,
            "common": {"uid": "1"},
            "page": {},
        }

    job = UserReturnWindows(folder)
    job.catch_up(inbox.send_views(make_view(2, 9), make_view(10, 9)))
    assert_rows(
        job.read().drop("dt"),
        ("2026-06-02 09:00:00", 1, 1, 0),
        ("2026-06-10 09:00:00", 1, 0, 1),
    )
    job.catch_up(
        inbox.send_views(
            make_view(1, 9), make_view(5, 9), make_view(10, 8), make_view(10, 9)
        )
    )
    assert_rows(
        job.read().drop("dt"),
        ("2026-06-01 09:00:00", 1, 1, 0),
        ("2026-06-02 09:00:00", 1, 0, 0),
        ("2026-06-05 09:00:00", 1, 0, 0),
        ("2026-06-10 08:00:00", 1, 0, 0),
    )


def test_returning_user_counts_are_independent_of_arrival_order_and_period(
    folder, inbox
):
    rng = Random(0)
    visits = [
        (str(rng.randrange(12)), rng.randrange(-50 * 24, 70 * 24)) for _ in range(240)
    ]
    # Boundary cases: gaps of seven and eight days, each ending on the first day of a period.
    visits += [
        (f"gap {gap}", (PERIOD_DAYS - days_before) * 24)
        for gap in (7, 8)
        for days_before in (0, gap)
    ]
    job = UserReturnWindows(folder)
    for batch_id in range(3):
        views = [
            {"ts": hour * 3_600_000, "common": {"uid": user_id}, "page": {}}
            for user_id, hour in visits[batch_id::3]
        ]
        job.catch_up(inbox.send_views(*views))

    active_counts = Counter()
    new_counts = Counter()
    returning_counts = Counter()
    last_active_day = {}
    for user_id, hour in sorted(visits):
        window_start = f"{datetime.fromtimestamp(hour * 3600, UTC):%F %T}"
        day = hour // 24
        active_counts[window_start] += day != last_active_day.get(user_id)
        new_counts[window_start] += user_id not in last_active_day
        returning_counts[window_start] += day - last_active_day.get(user_id, day) >= 8
        last_active_day[user_id] = day
    expected = [
        (start, count, new_counts[start], returning_counts[start])
        for start, count in active_counts.items()
        if count
    ]
    assert_rows(job.read().drop("dt"), *expected)


def test_updated_order_line_keeps_coupon_joined_across_midnight(folder, inbox):
    order_line = make_insert_message(
        "order_detail", epoch_seconds_at(2) - 40, id="1", order_id="2"
    )
    coupon = make_insert_message(
        "order_detail_coupon",
        epoch_seconds_at(2) + 10,
        order_detail_id="1",
        coupon_id="3",
    )
    order = make_insert_message(
        "order_info", epoch_seconds_at(2) - 90, id="2", user_id="4"
    )
    job = OrderLineAssembly(folder)
    for messages in ([order_line, coupon], [order]):
        job.catch_up(inbox.send_changes(*messages))
    assert_rows(job.read().select("coupon_id", "user_id"), ("3", "4"))


def test_lateness_classifier_deduplicates_and_separates_late_messages(folder, inbox):
    def make_message(seq, day, ts):
        return {
            "seq": seq,
            "dt": june(day),
            "ts": ts,
            "feed": "cart_info",
            "type": "insert",
        }

    job = LatenessClassifier(folder)
    for messages in (
        [make_message(1, 1, 10_000), make_message(2, 1, 0)],
        [
            make_message(1, 1, 10_000),
            make_message(3, 2, 6_400),
            *[make_message(4, 2, 6_399)] * 2,
        ],
    ):
        job.catch_up(inbox.send_changes(*messages))
    assert_rows(job.read().select("seq"), (1,), (2,), (3,))
    assert_rows(job.late().select("seq", "copies"), (4, 2))


def test_late_duplicates_across_batches_keep_full_payload(folder, inbox):
    def make_message(seq, day, ts):
        return make_payment_message(ts, id=str(seq)) | {"seq": seq, "dt": june(day)}

    job = LatenessClassifier(folder)
    for messages in (
        [make_message(1, 2, 0)],
        [make_message(2, 1, 10_000), make_message(3, 2, 0)],
        [make_message(1, 2, 0), *[make_message(3, 2, 0)] * 2],
    ):
        job.catch_up(inbox.send_changes(*messages))
    assert_rows(
        job.late().select("seq", "type", "data.id", "old.payment_status", "copies"),
        (1, "update", "1", "1601", 1),
        (3, "update", "3", "1601", 1),
        (3, "update", "3", "1601", 2),
    )


def test_kafka_records_convert_to_lines_with_offsets_unique_across_partitions(spark):
    sent_at = datetime(2026, 6, 1, 23, 59, tzinfo=UTC)
    schema = (
        "topic string, partition int, offset bigint, timestamp timestamp, value binary"
    )
    records_df = frame(
        spark, schema, ("t", 0, 1, sent_at, "é".encode()), ("t", 1, 1, sent_at, None)
    )
    lines_df = lines_from_records(records_df)
    assert_rows(lines_df, (65_536, june(1), "t", "é"), (65_537, june(1), "t", None))
