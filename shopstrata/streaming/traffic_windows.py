"""Streaming traffic metrics from typed log messages, windowed by client-side event time."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.facts.traffic import page_duration, with_common_fields
from shopstrata.functions.times import seconds_from_millis
from shopstrata.streaming.windows import WindowJob


@dataclass(frozen=True)
class TrafficWindows(WindowJob):
    """Views, visitors, sessions and duration by ten-minute window, channel and new-visitor flag."""

    name = "traffic_windows"
    seconds = 600
    keys = ("channel", "is_new")
    columns = """
        dt date, window_start string, channel string, is_new string, page_count bigint,
        visitor_count bigint, session_count bigint, during_time bigint
    """

    def marks(self, source: DataFrame) -> DataFrame:
        return self.window_marks(
            with_common_fields(source.filter("page IS NOT NULL")),
            seconds_from_millis(F.col("ts")),
            sums={"page_count": F.lit(1), "during_time": page_duration()},
            distinct={
                "visitor_count": F.col("mid_id"),
                "session_count": F.col("session_id"),
            },
        )


@dataclass(frozen=True)
class KeywordWindows(WindowJob):
    """Counts searches and distinct devices per hour and keyword (trimmed and lowercased)."""

    name = "keyword_windows"
    keys = ("keyword",)
    columns = """
        dt date, window_start string, keyword string, search_count bigint, visitor_count bigint
    """

    def marks(self, source: DataFrame) -> DataFrame:
        searches = source.filter("page.item_type = 'keyword' AND trim(page.item) != ''")
        return self.window_marks(
            searches.withColumn("keyword", F.lower(F.trim("page.item"))),
            seconds_from_millis(F.col("ts")),
            sums={"search_count": F.lit(1)},
            distinct={"visitor_count": F.col("common.mid")},
        )
