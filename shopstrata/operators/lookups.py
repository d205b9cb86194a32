"""Enrich rows with columns from lookup tables.

No broadcast hint is used. Spark broadcasts a side that is below its size threshold, and otherwise
shuffles and lets adaptive query execution split skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame, table: DataFrame, key: str, *columns: str, **aliases: str
) -> DataFrame:
    """Add columns from the `table` row whose id equals `key`, or nulls if there is no match.

    A table with a dt column is a daily snapshot and is also joined on dt. `columns` keep their
    names, and `new="old"` adds the column `old` as `new`.
    """
    date_keys = ["dt"] if "dt" in table.columns else []
    exprs = [f"`{old}` AS `{new}`" for new, old in {key: "id", **aliases}.items()]
    joined = df.join(
        table.selectExpr(*date_keys, *columns, *exprs), [key, *date_keys], "left"
    )
    return joined.selectExpr(
        *(f"`{name}`" for name in (*df.columns, *columns, *aliases))
    )


def decode(
    df: DataFrame, dictionary: DataFrame, group: str, code_col: str, output_col: str
) -> DataFrame:
    """Look up `code_col` in one code group of the dictionary and add its label as `output_col`."""
    return lookup(
        df,
        dictionary.filter(F.col("parent_id") == group),
        code_col,
        **{output_col: "name"},
    )
