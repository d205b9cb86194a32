"""Proportional allocation of integer quotas using the Sainte-Lague method."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def allocate_sainte_lague(
    df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    weight_col: str,
    total_col: str,
) -> DataFrame:
    """Add a `quota` column that splits each group's `total_col` units among its keys by weight.

    Units go to the highest quotients weight / 1, weight / 3, weight / 5 and so on, with ties going
    to the smaller key. Rounding changes a share by at most half a unit, so only a few quotients
    per key are undecided. Only those are generated and ranked, regardless of the total.
    """
    group_window = Window.partitionBy(*group_cols)
    share = F.coalesce(
        F.try_divide(weight_col, F.sum(weight_col).over(group_window)), F.lit(0)
    )
    margin = F.count("*").over(group_window) / 2 + 1
    bounds_df = df.withColumns(
        {
            "certain": F.floor(
                share * F.greatest(F.col(total_col) - margin, F.lit(0)) + 0.5
            ),
            "possible": F.floor(share * (F.col(total_col) + margin) + 0.5),
        }
    )
    candidates_df = bounds_df.withColumn(
        "open_seats", F.col(total_col) - F.sum("certain").over(group_window)
    ).withColumn("held", F.explode(F.sequence("certain", "possible")))

    quotient = F.col(weight_col) / (2 * F.col("held") + 1)
    rank = F.row_number().over(group_window.orderBy(quotient.desc(), key_col))
    extra_units = F.count_if("wins").over(Window.partitionBy(*group_cols, key_col))
    return (
        candidates_df.withColumn(
            "wins", (rank <= F.col("open_seats")) & (F.col(weight_col) > 0)
        )
        .withColumn("quota", F.col("certain") + extra_units)
        .filter(F.col("held") == F.col("certain"))
        .select(*df.columns, "quota")
    )
