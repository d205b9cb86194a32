"""Parse raw lines into typed rows for batch and streaming jobs. Parsing never drops a line."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.functions import json_values
from shopstrata.functions.numbers import integer_from_text, money_from_text
from shopstrata.schemas import struct_of
from shopstrata.sources import feeds

LOADED = "loaded"
REJECTED = "rejected"
OTHER_TABLE = "other_table"


def parse_log_lines(lines_df: DataFrame) -> DataFrame:
    """Parse log lines into seq, dt, line, status and the message fields.

    A line is loaded if it is a JSON object with an integer ts. Others are rejected, with null for
    all message fields.
    """
    parsed_df = _parse_json(
        lines_df, feeds.LOG_MESSAGE, lambda message: message["ts"].isNotNull()
    )
    schema = struct_of(feeds.LOG_MESSAGE)
    raw_cols = {name: F.col(name) for name in schema.names}
    for name in ("actions", "displays"):
        raw_cols[name] = json_values.nullify_string_elements(
            raw_cols[name], F.col("line"), name
        )
    typed_cols = {
        f.name: json_values.cast_parsed_field(raw_cols[f.name], f.dataType)
        for f in schema
    }
    status = F.when(F.isnull("ts"), REJECTED).otherwise(LOADED)
    return parsed_df.withColumns({**typed_cols, "status": status})


def parse_envelopes(
    lines_df: DataFrame, data_type: str = "map<string,variant>"
) -> DataFrame:
    """Parse CDC lines from any source table into seq, dt, line, feed, type, ts, data and old.

    A line is valid if it is a JSON object with string table and type, integer ts and object data.
    For invalid lines, feed and all subsequent columns are null.
    """

    def is_valid(message: Column) -> Column:
        names = [
            json_values.extract_string(message[field]) for field in ("table", "type")
        ]
        return (
            F.concat(*names).isNotNull()
            & ~F.isnull(message["ts"])
            & ~F.isnull(message["data"])
        )

    schema_ddl = f"table variant, type variant, ts bigint, data {data_type}, old map<string,string>"
    return _parse_json(lines_df, schema_ddl, is_valid).selectExpr(
        "seq",
        "dt",
        "line",
        "string(table) AS feed",
        "string(type) AS type",
        "ts",
        "data",
        "old",
    )


def parse_change_lines(lines_df: DataFrame) -> DataFrame:
    """Parse CDC envelopes and add a status. Only the 13 declared feeds get typed data and old."""
    source_fields, typed_cols = [], []
    for field in struct_of(feeds.row_type(feeds.change_fields())):
        source_name = feeds.SOURCE_FIELD_ALIASES.get(field.name, field.name)
        raw_col = F.col(f"data.{source_name}")
        is_id = _is_id_field(field.name)
        value = (
            json_values.extract_identifier(raw_col)
            if is_id
            else json_values.cast_parsed_field(raw_col, field.dataType)
        )
        source_fields.append(
            f"{source_name}:{'variant' if is_id else field.dataType.simpleString()}"
        )
        typed_cols.append(value.alias(field.name))
    envelopes_df = parse_envelopes(lines_df, f"struct<{', '.join(source_fields)}>")
    is_declared = F.col("feed").isin(*feeds.CHANGE_FEEDS)
    status = F.when(is_declared, LOADED).when(F.col("feed").isNotNull(), OTHER_TABLE)
    return envelopes_df.withColumns(
        {
            "status": status.otherwise(REJECTED),
            "data": F.when(is_declared, F.struct(*typed_cols)),
            "old": F.when(is_declared, F.col("old")),
        }
    )


def with_typed_data(envelopes_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Filter to the declared feeds and cast the given data fields without reparsing the JSON."""
    typed_cols = []
    for field in struct_of(feeds.row_type(fields)):
        raw_col = F.col("data")[feeds.SOURCE_FIELD_ALIASES.get(field.name, field.name)]
        is_id = _is_id_field(field.name)
        data_type = field.dataType
        value = (
            json_values.extract_identifier(raw_col)
            if is_id
            else json_values.scalar(raw_col, data_type)
        )
        typed_cols.append(value.alias(field.name))
    declared_df = envelopes_df.filter(F.col("feed").isin(*feeds.CHANGE_FEEDS))
    return declared_df.withColumn("data", F.struct(*typed_cols))


def parse_snapshot_lines(lines_df: DataFrame, feed: str) -> DataFrame:
    """Parse snapshot lines into seq, dt, the feed's fields and a `malformed` flag.

    A line is malformed if it is null or has the wrong number of fields. Lines are split on every
    tab, with no quoting or trimming. Empty fields, missing fields and invalid numbers become null,
    and extra fields are ignored.
    """
    field_names = feeds.snapshot_fields(feed)
    typed_cols = [
        _cast_field(F.expr(f"nullif(get(fields, {index}), '')"), name).alias(name)
        for index, name in enumerate(field_names)
    ]
    malformed = ~F.array_size("fields").eqNullSafe(len(field_names))
    split_df = lines_df.withColumn("fields", F.split("line", "\t"))
    return split_df.select("seq", "dt", *typed_cols, malformed.alias("malformed"))


def _is_id_field(field: str) -> bool:
    return field.split("_")[-1] == "id"


def _cast_field(raw_col: Column, field: str) -> Column:
    if field in feeds.INTEGER_FIELDS:
        return integer_from_text(raw_col)
    return money_from_text(raw_col) if field in feeds.DECIMAL_FIELDS else raw_col


def _parse_json(
    lines_df: DataFrame, schema_ddl: str, is_valid: Callable[[Column], Column]
) -> DataFrame:
    """Return seq, dt, line and the parsed JSON fields, which are null unless `is_valid` passes."""
    message = json_values.parse_json_object(
        F.col("line"), struct_of(schema_ddl), is_valid
    )
    return lines_df.select("seq", "dt", "line", F.inline_outer(message)).drop(
        json_values.END_SENTINEL
    )
