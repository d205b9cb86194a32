"""Trailing periods, such as the 7 or 30 days ending on each report day.

Each daily row is exploded to the report days it contributes to, so any range of report days needs
one scan and no join. The explode is skipped for a single report day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.days import Days

REPORT_PERIODS = (1, 7, 30)
LONGEST_PERIOD = max(REPORT_PERIODS)


def explode_report_days(
    daily: DataFrame, days: Days, period: int = LONGEST_PERIOD
) -> DataFrame:
    """Repeat each row for every report day whose trailing `period` days include the row's dt.

    dt becomes the report day, and `age` is the number of days since the original dt.
    """
    min_age, max_age = (F.datediff(F.lit(day), "dt") for day in days.bounds())
    ages = F.sequence(
        F.greatest(min_age, F.lit(0)), F.least(max_age, F.lit(period - 1))
    )
    return (
        daily.filter(days.reaching_back(period - 1).covers("dt"))
        .withColumn("age", max_age if days.is_single else F.explode(ages))
        .withColumn("dt", F.date_add("dt", "age"))
    )


def explode_periods(
    df: DataFrame, periods: Sequence[int] = REPORT_PERIODS
) -> DataFrame:
    """Repeat each row once per period, with the period length in `recent_days`."""
    return df.withColumn("recent_days", F.explode(F.lit(list(periods))))


def unpivot_periods(
    daily: DataFrame, rolling: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot a daily summary and its rolling totals to dt, `keys`, recent_days and `measures`."""

    def unpivot(df: DataFrame, periods: Sequence[int]) -> DataFrame:
        values = [
            f"{n}, {', '.join(f'{measure}_{n}d' for measure in measures)}"
            for n in periods
        ]
        aliases = ", ".join(["recent_days", *measures])
        return df.selectExpr(
            "dt", *keys, f"stack({len(periods)}, {', '.join(values)}) ({aliases})"
        )

    return unpivot(daily, REPORT_PERIODS[:1]).union(
        unpivot(rolling, REPORT_PERIODS[1:])
    )


def compute_rolling_totals(
    daily: DataFrame,
    days: Days,
    keys: Sequence[str],
    measures: Sequence[str],
    periods: Sequence[int] = (7, 30),
) -> DataFrame:
    """Sum each `<measure>_1d` into `<measure>_<n>d`, grouped by report day and `keys`.

    Rows outside a shorter period contribute 0 to it, so a group with no recent rows is 0, not null.
    """
    sum_exprs = [
        F.expr(
            f"sum(CASE WHEN age < {period} THEN {measure}_1d ELSE 0 END) {measure}_{period}d"
        )
        for period in periods
        for measure in measures
    ]
    return (
        explode_report_days(daily, days, max(periods))
        .groupBy("dt", *keys)
        .agg(*sum_exprs)
    )


def fill_missing_days(df: DataFrame, days: Days, *fill_cols: str) -> DataFrame:
    """Add a row for each missing report day and fill nulls in `fill_cols` with 0."""
    return (
        days.frame(df.sparkSession)
        .join(df, "dt", "left")
        .fillna(0, subset=list(fill_cols))
    )
