"""Generate a small shop dataset that covers the edge cases the feeds allow.

All data is synthetic, including names, phone numbers, addresses and malformed lines. Values have
very low cardinality so that nulls, ties, duplicates and key collisions occur frequently.
"""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from random import Random
from typing import Any

import pyarrow.parquet as pq

from shopstrata.sources import feeds
from shopstrata.sources.archive import (
    HOLIDAY_COLUMNS,
    RULE_CHANGE_COLUMNS,
    RULE_COLUMNS,
    SNAPSHOT_TABLE_BY_FEED,
)
from tests.support import to_arrow_table, june

# A few dates, with gaps, on both sides of the 7- and 30-day window start boundaries.
LOADED_DAYS = (
    date(2026, 5, 20),
    date(2026, 5, 21),
    *map(june, (12, 13, 17, 18, 19, 20)),
)
UNPARSED_DAYS = (june(21), june(22))

SAMPLE_IDS = ("1", "1", "2", "3", "4", "5", "", " 1")
TEXTS = (
    "plain",
    "Plain",
    "plain ",
    "",
    "\\N",
    'a "quote" \\',
    "tab\there",
    "two\nlines",
    "𠮷田",
)
DICTIONARY = {
    "11": "1101 1102",
    "12": "1201 1203",
    "13": "1301",
    "31": "3101 3102 3103",
}
DICTIONARY |= {"32": "3201 3202 3203", "33": "3301"}
CODES = [code for group in DICTIONARY.values() for code in group.split()]

# Candidate values for fields that the jobs interpret. Other fields are generated by name suffix.
FIELD_CHOICES = {
    "appraise": ("1201", "1203", "1101"),
    "during_time": (
        "1500",
        "70000",
        "-2600",
        "0",
        "",
        "1.5",
        " 7",
        "9" * 15,
        "9" * 16,
        "٣",
    ),
    "email": (
        "someone@shop.example",
        "someone@shop.example\n",
        "no.dots@shop.example",
        "a@b",
    ),
    "gender": ("F", "M"),
    "is_new": ("0", "1"),
    "is_ordered": ("0", "0", "0", "1", "0 "),
    "is_sale": ("0", "1", "true", " 1"),
    "order_status": ("1002", "1004", "1004"),
    "page_id": ("home", "home", "good_detail", "register", "Home", "home ", "null"),
    "payment_status": ("1601", "1602", "1602"),
    "payment_type": ("1101", "1102", "1201"),
    "phone_num": ("13000000000", "15400000000", "13000000000\n", "1300000000"),
    "range_type": ("3301", "3201"),
    "refund_reason_type": ("1301", "1101"),
    "refund_status": ("0701", "0705"),
    "type_code": (*CODES[5:11], "9999"),
    "user_level": ("1", "2"),
}

RULES = (
    ("dim_sku", "dim", "sku_info", None, "id,sku_name, spu_id ,tm_id,category3_id"),
    ("dim_spu", "dim", "spu_info", None, None),
    ("dim user/new", "dim", "user_info", "insert", "gender,gender,,unknown"),
    ("dim_absent", "dim", "depot_info", None, "id"),
    ("fact_cart", "fact", "cart_info", None, "sku_num,cart_price"),
    ("fact_cart_drop", "fact", "cart_info", "delete", None),
    ("fact_blank", "fact", "favor_info", "insert", ""),
    ("fact_no_source", "fact", None, None, None),
    ("no_kind", None, "cart_info", None, None),
)
NOON = int(datetime(2026, 6, 21, 12, tzinfo=UTC).timestamp())
RULE_CHANGES = (
    *((seq, "insert", 0, june(1), *rule) for seq, rule in enumerate(RULES)),
    *[(21, "update", NOON, june(21), "fact_cart", "fact", "order_info", None, "id")]
    * 2,
    (20, "delete", NOON, june(22), *RULES[4]),
    (22, "delete", NOON, june(21), *RULES[6]),
    (23, "insert", NOON + 43_261, june(21), *RULES[6]),
    (24, "delete", NOON, june(21), "never_inserted", "fact", "cart_info", None, None),
)
HOLIDAYS = (
    (june(19), "b"),
    (june(19), "a"),
    (june(19), "a"),
    (june(18), None),
    (None, "c"),
)
MALFORMED_LINES = (
    None,
    "",
    "null",
    "[]",
    "{}",
    '{"ts":"soon"}',
    "plain\ntext\\n",
    '{"ts":1} {',
)


def write_synthetic_shop(output_dir: Path, seed: int = 1) -> None:
    generator = _ShopGenerator(seed)
    tables = {
        "app_log": (feeds.LOG_COLUMNS, generator.log(LOADED_DAYS)),
        "db_changes": (feeds.change_columns(), generator.changes(LOADED_DAYS)),
        "landing_lines": (feeds.LINE_COLUMNS, generator.lines()),
        "route_config": (RULE_COLUMNS, _rows_to_dicts(RULE_COLUMNS, RULES)),
        "route_changes": (
            RULE_CHANGE_COLUMNS,
            _rows_to_dicts(RULE_CHANGE_COLUMNS, RULE_CHANGES),
        ),
        "holidays": (HOLIDAY_COLUMNS, _rows_to_dicts(HOLIDAY_COLUMNS, HOLIDAYS)),
    }
    for table, table_feeds in snapshot_tables().items():
        rows = [
            row
            for feed in table_feeds
            for day in LOADED_DAYS
            for row in generator.listed(feed, day)
        ]
        tables[table] = (_snapshot_table_columns(table_feeds), rows)
    for name, (schema, records) in tables.items():
        generator.random.shuffle(records)
        pq.write_table(to_arrow_table(schema, records), output_dir / f"{name}.parquet")


def snapshot_tables() -> dict[str, list[str]]:
    """Map each snapshot table in a data directory to the feeds it contains."""
    tables: dict[str, list[str]] = {}
    for feed in feeds.SNAPSHOT_FEEDS:
        tables.setdefault(SNAPSHOT_TABLE_BY_FEED.get(feed, feed), []).append(feed)
    return tables


def _snapshot_table_columns(table_feeds: list[str]) -> str:
    names = dict.fromkeys(
        name for feed in table_feeds for name in feeds.snapshot_fields(feed)
    )
    columns = ["dt date", *(f"{name} {feeds.field_type(name)}" for name in names)]
    return ", ".join([*columns, "feed string"] if len(table_feeds) > 1 else columns)


def _rows_to_dicts(schema: str, rows: tuple[tuple, ...]) -> list[dict]:
    names = [column.split()[0] for column in schema.split(",")]
    return [dict(zip(names, row, strict=True)) for row in rows]


class _ShopGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self._offsets = count()

    def log(self, days: tuple[date, ...]) -> list[dict]:
        return self._sent([self._log_message(day) for day in days for _ in range(70)])

    def changes(self, days: tuple[date, ...]) -> list[dict]:
        high_volume_feeds = (
            "order_info",
            "order_detail",
            "order_detail",
            "payment_info",
            "cart_info",
        )
        weighted_feeds = (*feeds.CHANGE_FEEDS, *high_volume_feeds) * 7
        return self._sent(
            [self._change(feed, day) for day in days for feed in weighted_feeds]
        )

    def listed(self, feed: str, day: date) -> list[dict]:
        """Generate one day's snapshot rows. Only regions may have duplicate or null IDs."""
        ids = CODES if feed == "base_dic" else list(dict.fromkeys(SAMPLE_IDS))
        if feed == "base_region":
            ids = [*SAMPLE_IDS, "2", None]
        elif feed.startswith("sku_") and feed != "sku_info":
            ids = list(map(str, range(12)))
        rows = [
            {
                **self._row(feeds.snapshot_fields(feed), day),
                "id": row_id,
                "dt": day,
                "feed": feed,
            }
            for row_id in ids
            if self.random.random() < 0.85
        ]
        if feed == "base_dic":
            for row in rows:
                row["parent_id"] = self._pick([row["id"][:2]] * 5 + ["11"])
        return rows

    def lines(self) -> list[dict]:
        product_changes = [
            self._change(feed, day)
            for day in UNPARSED_DAYS
            for feed in ("sku_info", "spu_info") * 6
        ]
        topics = {
            feeds.LOG_TOPIC: self.log(UNPARSED_DAYS),
            feeds.CHANGE_TOPIC: [
                *self.changes(UNPARSED_DAYS),
                *self._sent(product_changes),
            ],
        }
        lines = [
            {"dt": message["dt"], "feed": topic, "line": self._json_line(message)}
            for topic, messages in topics.items()
            for message in messages
        ]
        day = UNPARSED_DAYS[0]
        lines += [
            {"dt": day, "feed": t, "line": text}
            for t in topics
            for text in MALFORMED_LINES
        ]
        for feed in set(feeds.SNAPSHOT_FEEDS) - {"promotion_refer"}:
            rows = self.listed(feed, day)
            rows += self.listed(feed, day)[:2]
            lines += [
                {"dt": day, "feed": feed, "line": self._tab_line(row)} for row in rows
            ]
        return self._sent(
            sorted(lines, key=lambda line: (line["feed"], line["line"] or ""))
        )

    def _sent(self, messages: list[dict]) -> list[dict]:
        """Assign offsets out of event-time order, adding duplicates at the same or a new offset."""
        messages = [*messages, *self.random.sample(messages, len(messages) // 15)]
        self.random.shuffle(messages)
        with_offsets = [{**message, "seq": next(self._offsets)} for message in messages]
        return [
            *with_offsets,
            *self.random.choices(with_offsets, k=len(with_offsets) // 10),
        ]

    def _log_message(self, day: date) -> dict:
        def make_struct(names: str, **overrides: Any) -> dict | None:
            return self._pick([{**self._row(names.split(), day), **overrides}])

        def make_struct_array(names: str, **overrides: Any) -> list | None:
            return self._pick(
                [
                    [
                        make_struct(names, **overrides)
                        for _ in range(self.random.randrange(4))
                    ]
                ]
            )

        ts_ms = self._seconds(day) * 1000 + self.random.choice((0, 0, 999))
        user = self._pick([*SAMPLE_IDS[:3], *map(str, range(2, 40))])
        device = self._pick(["mid_0"] * 30 + [f"mid_{user}"] * 60 + [user, ""])
        common = {
            "uid": user,
            "mid": device,
            "sid": self._pick([device, device, user, "shared"]),
        }
        common |= {name: self._pick("aab") for name in ("ba", "md", "os", "vc", "ar")}
        start = make_struct("entry", first_open=self._pick((0, 1)), loading_time=900)
        page_overrides = {"item_type": "keyword" if ts_ms % 1000 else "sku_id"}
        return {
            "dt": day,
            "ts": self._pick([ts_ms] * 30 + [-1, 4_102_444_800_000]),
            "common": make_struct("ch is_new", **common),
            "page": make_struct(
                "during_time item last_page_id page_id from_pos_id refer_id",
                **page_overrides,
            ),
            "actions": make_struct_array("action_id item", ts=ts_ms),
            "displays": make_struct_array("display_type item pos_id"),
            "start": self._pick([start, None, None, None]),
            "err": self._pick(
                [make_struct("msg", error_code=self._pick((7, -1))), None, None, None]
            ),
        }

    def _change(self, feed: str, day: date) -> dict:
        is_change_feed = feed in feeds.CHANGE_FEEDS
        names = (
            feeds.change_fields([feed])
            if is_change_feed
            else feeds.snapshot_fields(feed)
        )
        data = self._row(names, day)
        # Draw order and order line IDs from a small range that shifts daily so join keys match.
        for name in ("id", "order_id", "order_detail_id"):
            if name in data and (name != "id" or feed.startswith("order")):
                data[name] = self._pick(
                    [str(day.toordinal() * 2 + n) for n in range(-3, 4)]
                )
        change_types = ["insert"] * 5 + ["update", "delete", "bootstrap-insert"]
        if feed in ("payment_info", "refund_payment", "coupon_use"):
            change_types += ["update"] * 12
        change_type = self.random.choice(change_types)
        tracked_fields = [
            name for name in names if name.endswith("_status") or name == "used_time"
        ]
        old = {
            name: self._pick(TEXTS)
            for name in (*tracked_fields, "id")
            if self.random.random() < 0.8
        }
        return {
            "dt": day,
            "feed": feed,
            "type": change_type,
            "ts": self._seconds(day),
            "data": self._pick([data], nulls=0.02),
            "old": self._pick([old]) if change_type == "update" else None,
        }

    def _row(self, names: list[str], day: date) -> dict:
        return {name: self._value(name, day) for name in names}

    def _value(self, name: str, day: date) -> Any:
        if name in FIELD_CHOICES:
            return self._pick(FIELD_CHOICES[name])
        if name in feeds.INTEGER_FIELDS:
            return self._pick((0, 1, 2, 3, -1), nulls=0.2)
        if name in feeds.DECIMAL_FIELDS:
            return self._pick(
                [Decimal(n) for n in ("0.00", "0.05", "19.99", "-3.50")], nulls=0.2
            )
        if name.endswith("_time"):
            return self._pick(
                [f"{datetime.fromtimestamp(self._seconds(day), UTC):%F %T}"]
            )
        return self._pick(SAMPLE_IDS if name.endswith("id") else TEXTS)

    def _seconds(self, day: date) -> int:
        """Return epoch seconds at or near a window boundary on `day`, or sometimes a nearby day."""
        day += timedelta(days=self.random.choice([0] * 12 + [-2, -1, -1, 1]))
        midnight = int(datetime(day.year, day.month, day.day, tzinfo=UTC).timestamp())
        return midnight + self.random.choice(
            (0, 60, 61, 599, 600, 3600, 43_200, 86_399)
        )

    def _json_line(self, message: dict) -> str:
        payload = {
            name: value for name, value in message.items() if name not in ("dt", "seq")
        }
        if "feed" in payload:
            payload["table"] = payload.pop("feed")
            payload["data"] = payload["data"] and {
                feeds.SOURCE_FIELD_ALIASES.get(name, name): value
                for name, value in payload["data"].items()
            }
        line = json.dumps(
            payload, default=float, ensure_ascii=self.random.random() < 0.5
        )
        return self.random.choice([line] * 25 + [f" {line}\n", line[: len(line) // 2]])

    def _tab_line(self, row: dict) -> str | None:
        values = [row[name] for name in feeds.snapshot_fields(row["feed"])]
        fields = [
            "" if value is None else str(value).replace("\t", " ") for value in values
        ]
        return self._pick(
            ["\t".join(f) for f in [fields] * 25 + [fields[:4], fields * 2]], 0.02
        )

    def _pick(self, choices: Any, nulls: float = 0.08) -> Any:
        return None if self.random.random() < nulls else self.random.choice(choices)
