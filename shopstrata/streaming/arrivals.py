"""Streaming hourly visitor and user counts, attributed to each one's first active hour of the day.

A late view can move a user to an earlier hour, but a streaming aggregation cannot retract a count.
The state therefore records the batch in which each hour was first seen. This gives a user's
contribution before and after the current batch, and the delta is added to the stored counts. A
batch only touches its own users and never reads previous output.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstrata.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    seconds_from_millis,
)
from shopstrata.operators.unions import union_by_name
from shopstrata.reports.audience import CHURN_DAYS
from shopstrata.streaming.jobs import cached
from shopstrata.streaming.memory import batch_time
from shopstrata.streaming.windows import WindowJob

# Length of the periods that group a user's active hours. Existing checkpoints depend on this value.
PERIOD_DAYS = 28

# Bit width of a batch timestamp in milliseconds; sufficient until the year 2248.
_TIME_BITS = 43


@dataclass(frozen=True)
class RetractableCounts(WindowJob):
    """Hourly counts that support retractions. Rows whose counts are all 0 are omitted on read."""

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .filter(" OR ".join(f"{name} != 0" for name in self.table.summed))
        )

    def quarantined(self) -> DataFrame:
        return super().quarantined().distinct()


@dataclass(frozen=True)
class PageVisitorWindows(RetractableCounts):
    """Hourly counts per page of views and of visitors viewing it for the first time that day."""

    name = "page_visitor_windows"
    keys = ("page_id",)
    columns = """
        dt date, window_start string, page_id string, view_count bigint, first_visitor_count bigint
    """

    def marks(self, source: DataFrame) -> DataFrame:
        return self.window_marks(
            source.select("*", "page.page_id").filter("page_id IS NOT NULL"),
            seconds_from_millis(F.col("ts")),
            sums={"view_count": F.lit(1)},
            distinct={"first_visitor_count": F.col("common.mid")},
        )

    def start(self, source: DataFrame) -> StreamingQuery:
        marks = self.marks(source)
        is_passthrough = (
            F.isnull("window") | (F.col("mark") == "message") & self.distinct_source
        )
        first_seen_by_hour = [
            F.expr(
                f"min(IF(pmod(window, {SECONDS_PER_DAY}) = {start}, noted_at, NULL))"
            )
            for start in range(0, SECONDS_PER_DAY, SECONDS_PER_HOUR)
        ]
        by_day = self.memory.grouped(
            marks.filter(~is_passthrough), "value", "mark", "page_id"
        )
        first_hours = by_day.agg(
            F.array(first_seen_by_hour).alias("noted")
        ).withColumns(
            {
                "now": _first_hour(F.transform("noted", F.isnotnull)),
                "before": _first_hour(
                    F.transform("noted", lambda seen_at: seen_at != batch_time())
                ),
            }
        )
        stream = union_by_name(
            [first_hours.drop("noted"), marks.filter(is_passthrough)]
        )
        return self.launch_batches(stream, self._move)

    def _move(self, batch_df: DataFrame, batch_id: int) -> None:
        """Count each mark in its first hour of the day and retract it from its previous first hour."""
        key_columns = ["dt", "value", "mark", "page_id"]
        with cached(batch_df):
            first_hours = batch_df.filter("term IS NOT NULL").select(
                *key_columns, "term", "now", "before"
            )
            state = first_hours.drop("before")
            stored = (
                self.memory.recall(state)
                .groupBy(*key_columns)
                .agg(F.min("now").alias("earlier"))
            )
            changes = first_hours.join(stored, key_columns, "left").selectExpr(
                *key_columns,
                "stack(2, least(now, earlier), 1, least(before, earlier), -1) AS (window, sign)",
            )
            deltas = changes.filter("window IS NOT NULL").selectExpr(
                "window",
                "page_id",
                "IF(mark = 'message', sign, 0) AS view_count",
                "IF(mark = 'message', 0, sign) AS first_visitor_count",
            )
            self.memory.keep(state, batch_id)
            self.publish(
                union_by_name([deltas, batch_df.filter("term IS NULL")]), batch_id
            )


@dataclass(frozen=True)
class UserReturnWindows(RetractableCounts):
    """Hourly counts of active, new and returning users.

    A late view can change a user's first hour of the day, their first active day, and whether their
    next active day is a return. This is therefore the only job that keeps state indefinitely, in
    rows of bounded size. One row per user and period holds the active hours of that period and the
    preceding week, and counts every visit after an inactive week as a return. One row per user holds
    their first-ever active hour and reclassifies that return as a new user.
    """

    name = "user_return_windows"
    columns = """
        dt date, window_start string, active_user_count bigint, new_user_count bigint,
        back_user_count bigint
    """

    def marks(self, source: DataFrame) -> DataFrame:
        views = source.filter("page IS NOT NULL AND common.uid IS NOT NULL")
        seconds = seconds_from_millis(F.col("ts"))
        return self.window_marks(
            views, seconds, sums={}, distinct={"user": F.col("common.uid")}
        )

    def start(self, source: DataFrame) -> StreamingQuery:
        marks = self.marks(source)
        # Deduplication limits the collect_list input to 24 rows per user per day.
        active_hours = _deduplicate_two_stage(
            marks.filter("mark = 'user'").select("value", "window").dropna()
        )
        hour = F.col("window")
        is_lifetime = F.isnull("period")
        periods = F.array(
            F.lit(None),
            _period_index(hour),
            _period_index(hour + CHURN_DAYS * SECONDS_PER_DAY),
        )
        user_state = (
            active_hours.withColumn("noted_at", batch_time())
            .withColumn("period", F.explode(F.array_distinct(periods)))
            .groupBy("value", "period")
            .agg(
                F.collect_list(F.when(~is_lifetime, F.struct(hour, "noted_at"))).alias(
                    "seen"
                ),
                F.min(F.when(is_lifetime, hour)).alias("first"),
                _min_before_batch(F.when(is_lifetime, hour)).alias("former_first"),
            )
            .withColumn("seen", F.sort_array("seen"))
            .withColumn(
                "earlier",
                F.filter("seen", lambda entry: entry["noted_at"] != batch_time()),
            )
        )
        deltas = (
            user_state.withColumn(
                "now", _user_activity_counts(F.col("seen"), F.col("first"))
            )
            .withColumn(
                "before", _user_activity_counts(F.col("earlier"), F.col("former_first"))
            )
            .selectExpr(
                "array_except(now, before) AS gained",
                "array_except(before, now) AS lost",
            )
            .selectExpr("stack(2, 1, gained, -1, lost) AS (sign, changed)")
            .select("sign", F.inline("changed"))
            .selectExpr(
                "window",
                "sign * active AS active_user_count",
                "sign * new AS new_user_count",
                "sign * back AS back_user_count",
            )
        )
        return self.launch_batches(
            union_by_name([deltas, marks.filter("window IS NULL")]), self._add
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.publish(batch_df, batch_id)


def _deduplicate_two_stage(df: DataFrame) -> DataFrame:
    """Deduplicate per input partition and then globally, to avoid skew from hot keys."""
    salted = df.withColumns({"task": F.spark_partition_id(), "read_at": batch_time()})
    partially_deduplicated = salted.withWatermark("read_at", "1 hour").dropDuplicates()
    return partially_deduplicated.select(*df.columns).dropDuplicates()


def _first_hour(hourly_flags: Column) -> Column:
    """Return the start of dt's first flagged hour in epoch seconds, or null if none is flagged."""
    position = F.nullif(F.array_position(hourly_flags, True), F.lit(0))
    return (
        F.unix_date("dt").cast("bigint") * SECONDS_PER_DAY
        + (position - 1) * SECONDS_PER_HOUR
    )


def _min_before_batch(value: Column) -> Column:
    """Return the minimum value seen in previous batches, using fixed-size state.

    Any earlier timestamp has a 0 in some bit where the current batch's timestamp has a 1. It is
    therefore enough to keep one minimum per bit, over the rows whose `noted_at` has that bit unset.
    """

    def get_bit(timestamp: Column, position: int) -> Column:
        return F.getbit(F.unix_millis(timestamp), F.lit(position))

    def min_for_bit(position: int) -> Column:
        min_value = F.min(F.when(get_bit(F.col("noted_at"), position) == 0, value))
        return F.when(get_bit(batch_time(), position) == 1, min_value)

    return F.least(*map(min_for_bit, range(_TIME_BITS)))


def _period_index(seconds: Column) -> Column:
    return F.floor(seconds / (PERIOD_DAYS * SECONDS_PER_DAY))


def _user_activity_counts(active_hours: Column, first: Column) -> Column:
    """Return a user's hourly counts from a period's sorted `active_hours` or their first-ever hour."""

    def build_counts(window: Column, **counts: int | Column) -> Column:
        fields = (
            F.lit(count).cast("int").alias(name) for name, count in counts.items()
        )
        return F.struct(window.alias("window"), *fields)

    def epoch_day(hour: Column) -> Column:
        return F.floor(hour["window"] / SECONDS_PER_DAY)

    def counts_for_hour(hour: Column, index: Column) -> Column:
        gap_days = epoch_day(hour) - epoch_day(F.get(active_hours, index - 1))
        should_count = ~gap_days.eqNullSafe(0) & (
            _period_index(hour["window"]) == F.col("period")
        )
        is_returning = F.coalesce(gap_days > CHURN_DAYS, F.lit(True))
        return F.when(
            should_count,
            build_counts(hour["window"], active=1, new=0, back=is_returning),
        )

    new_user_adjustment = F.when(
        first.isNotNull(), build_counts(first, active=0, new=1, back=-1)
    )
    return F.array_compact(
        F.array_append(F.transform(active_hours, counts_for_hour), new_user_adjustment)
    )
