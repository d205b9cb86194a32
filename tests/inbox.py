"""Helpers for sending synthetic messages to streaming sources in tests."""

import json
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq

from shopstrata.sources import feeds
from shopstrata.sources.archive import Archive
from tests.support import to_arrow_table, june

DIMENSION_RULES = (
    ("dim_sku", "dim", "sku_info", None, None),
    ("dim_spu", "dim", "spu_info", None, None),
)


class Inbox:
    """A file-based test source that writes each batch of records as one Parquet file."""

    def __init__(self, folder):
        self.archive = Archive(folder / "inbox")
        self._numbers = count()

    def send(self, table, schema, *records):
        table_dir = Path(self.archive.folder.path) / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        temp_path = table_dir / "_draft"
        pq.write_table(to_arrow_table(schema, records), temp_path)
        temp_path.rename(table_dir / f"{next(self._numbers)}.parquet")

    def send_lines(self, *lines, topic=feeds.CHANGE_TOPIC):
        records = self._numbered({"feed": topic, "line": line} for line in lines)
        self.send("landing_lines", feeds.LINE_COLUMNS, *records)
        return self.archive.topic_stream(topic)

    def send_changes(self, *messages):
        self.send("db_changes", feeds.change_columns(), *self._numbered(messages))
        return self.archive.change_stream()

    def send_views(self, *messages):
        self.send("app_log", feeds.LOG_COLUMNS, *self._numbered(messages))
        return self.archive.log_stream()

    def _numbered(self, messages):
        return [
            {"seq": next(self._numbers), "dt": june(1), **message}
            for message in messages
        ]


def epoch_seconds_at(day, hour=0):
    """Return the epoch seconds for the given day and hour (UTC) in June 2026."""
    return int(datetime(2026, 6, day, hour, tzinfo=UTC).timestamp())


def make_change_line(table, change_type="insert", ts=1, **data):
    return json.dumps({"table": table, "type": change_type, "ts": ts, "data": data})


def make_insert_message(feed, ts, **data):
    return {"feed": feed, "type": "insert", "ts": ts, "data": data}


def make_payment_message(ts, **data):
    message = make_insert_message("payment_info", ts, payment_status="1602", **data)
    return message | {"type": "update", "old": {"payment_status": "1601"}}
