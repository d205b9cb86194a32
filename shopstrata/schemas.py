"""Helpers for parsing DDL schemas and conforming DataFrames to them."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType


@cache
def struct_of(ddl: str) -> StructType:
    """Parse a DDL string such as 'id string, price decimal(16,2)' into a StructType."""
    return StructType.fromDDL(ddl)


def conform_to_schema(df: DataFrame, ddl: str) -> DataFrame:
    """Select only the schema's columns by name and cast them to their declared types."""
    cast_exprs = [
        f"CAST(`{f.name}` AS {f.dataType.simpleString()})" for f in struct_of(ddl)
    ]
    return df.selectExpr(*cast_exprs)


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any query plan."""
    null_exprs = [
        f"CAST(NULL AS {f.dataType.simpleString()}) `{f.name}`" for f in struct_of(ddl)
    ]
    return spark.range(0).filter("false").selectExpr(*null_exprs)


def format_date_columns(df: DataFrame) -> DataFrame:
    """Cast date columns to yyyy-MM-dd strings, the format used in published results."""
    return df.selectExpr(
        *(
            (
                f"CAST(`{f.name}` AS string)"
                if isinstance(f.dataType, DateType)
                else f"`{f.name}`"
            )
            for f in df.schema
        )
    )
