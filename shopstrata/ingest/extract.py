"""Full snapshot extraction from source tables."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shopstrata.functions.numbers import sum_or_zero
from shopstrata.functions.times import utc_text
from shopstrata.operators.unions import union_by_name
from shopstrata.schemas import conform_to_schema
from shopstrata.session import run_in_parallel
from shopstrata.sinks.files import Folder
from shopstrata.sinks.partitioned import PartitionedTable
from shopstrata.sources.feeds import SNAPSHOT_FEEDS, snapshot_fields
from shopstrata.sources.landing import LandingArea

PROFILE_COLUMNS = """
    table_name string, column_name string, position int, landing_type string, row_count bigint,
    empty_count bigint, control_total double
"""


def extract_snapshots(
    read_source: Callable[[str], DataFrame],
    landing: LandingArea,
    day: date,
    tables: Iterable[str] = SNAPSHOT_FEEDS,
) -> None:
    """Write each table's current contents to the landing area as the TSV snapshot for `day`.

    Tables keep their source columns and column order, regardless of column names. If a table has
    every field of its declared feed by name, only those fields are selected, in load order.
    """

    def extract_table(table: str) -> None:
        df = read_source(table)
        if table in SNAPSHOT_FEEDS and set(snapshot_fields(table)) <= set(df.columns):
            df = df.select(*snapshot_fields(table))
        line = F.concat_ws("\t", *map(_format_tsv_field, df.schema))
        landing.put(table, day, df.select(line.alias("line")))

    run_in_parallel(landing.folder.spark, extract_table, tables)


def profile_landed_table(
    lines_df: DataFrame, table: str, schema: StructType
) -> DataFrame:
    """Profile each column of a landed table for reconciliation against the source.

    The control total sums lengths for string columns and finite absolute values for numeric ones.
    """

    def profile_column(index: int, field: StructField) -> Column:
        text = F.get("fields", index)
        dtype = get_landing_type(field.dataType)
        size = (
            F.length(text)
            if dtype == "string"
            else F.abs(text.try_cast(dtype).cast("double"))
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(index + 1).alias("position"),
            F.lit(dtype).alias("landing_type"),
            F.count_if(text == "").alias("empty_count"),
            sum_or_zero(F.when(size < float("inf"), size))
            .cast("double")
            .alias("control_total"),
        )

    profiles = F.array(
        [profile_column(index, field) for index, field in enumerate(schema)]
    )
    fields_df = lines_df.select(F.split("line", "\t").alias("fields"))
    totals_df = fields_df.agg(
        F.count("*").alias("row_count"), profiles.alias("profiles")
    )
    profile_df = totals_df.select(
        F.lit(table).alias("table_name"), "row_count", F.inline("profiles")
    )
    return conform_to_schema(profile_df, PROFILE_COLUMNS)


def get_landing_type(source_type: DataType) -> str:
    """Return a lossless landing type: bigint for integers, floats unchanged, otherwise string."""
    if isinstance(source_type, IntegralType):
        return "bigint"
    is_floating = isinstance(source_type, FloatType | DoubleType)
    return source_type.simpleString() if is_floating else "string"


def build_landing_schema(source_df: DataFrame) -> str:
    return ", ".join(
        f"`{f.name}` {get_landing_type(f.dataType)}" for f in source_df.schema
    )


def union_shards(shards: Sequence[DataFrame]) -> DataFrame:
    """Union the shards by column name, conforming each to the first shard's landing schema."""

    def conform_shard(shard_df: DataFrame) -> DataFrame:
        formatted_df = shard_df.select(
            *(_format_if_timestamp(f).alias(f.name) for f in shard_df.schema)
        )
        return conform_to_schema(formatted_df, build_landing_schema(shards[0]))

    return union_by_name(map(conform_shard, shards))


def extract_shards(shards: Sequence[DataFrame], folder: Folder, day: date) -> DataFrame:
    """Write all shards to the `day` partition of one landing table and return that snapshot."""
    schema_ddl = f"{build_landing_schema(shards[0])}, extracted_on date"
    table = PartitionedTable(folder, schema_ddl, ("extracted_on",))
    table.overwrite(
        union_shards(shards).withColumn("extracted_on", F.lit(day)), extracted_on={day}
    )
    return table.read(extracted_on={day}).drop("extracted_on")


def _format_tsv_field(field: StructField) -> Column:
    """Format a TSV value: nulls become empty strings, and tabs and line breaks become spaces."""
    text = F.coalesce(_format_if_timestamp(field).cast("string"), F.lit(""))
    return F.regexp_replace(text, r"[\t\r\n]", " ")


def _format_if_timestamp(field: StructField) -> Column:
    """Format timestamps to the second (in UTC unless NTZ); leave other types unchanged."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, TimestampType):
        return utc_text(F.unix_seconds(value))
    is_ntz = isinstance(field.dataType, TimestampNTZType)
    return F.substring_index(value.cast("string"), ".", 1) if is_ntz else value
