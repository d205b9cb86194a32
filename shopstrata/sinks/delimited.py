r"""Tab-separated exchange files: one line per row, `\N` for null, backslash escapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopstrata.functions.escapes import NULL_MARK, escape, unescape
from shopstrata.schemas import struct_of
from shopstrata.sinks.files import Folder


def to_delimited_lines(df: DataFrame) -> DataFrame:
    """Serialize each row as a tab-separated line in the `value` column."""
    fields = [
        (
            escape(F.col(column.name))
            if isinstance(column.dataType, StringType)
            else F.coalesce(F.col(column.name).cast("string"), F.lit(NULL_MARK))
        )
        for column in df.schema
    ]
    return df.select(F.concat_ws("\t", *fields).alias("value"))


def write_delimited(df: DataFrame, folder: Folder) -> None:
    """Write the DataFrame as tab-separated text files. The folder must not already exist."""
    to_delimited_lines(df).write.text(folder.path)


def read_delimited(folder: Folder, schema_ddl: str) -> DataFrame:
    """Read tab-separated files with the given schema and add a `malformed` flag.

    A line is malformed if it has the wrong number of fields or a value of the wrong type.
    """
    schema = struct_of(schema_ddl)
    lines_df = folder.spark.read.text(folder.path, lineSep="\n")
    fields = F.col("fields")
    parsed_cols = []
    malformed = F.size(fields) != len(schema)
    for index, column in enumerate(schema):
        raw_value = F.get(fields, index)
        if isinstance(column.dataType, StringType):
            value = unescape(raw_value)
        else:
            value = raw_value.try_cast(column.dataType.simpleString())
            malformed |= value.isNull() & (raw_value != NULL_MARK)
        parsed_cols.append(value.alias(column.name))
    return lines_df.select(F.split("value", "\t").alias("fields")).select(
        *parsed_cols, malformed.alias("malformed")
    )


def read_delimited_strict(folder: Folder, schema_ddl: str) -> DataFrame:
    """The declared columns of every line. A job that meets a malformed line fails."""
    assertion = F.assert_true(
        ~F.col("malformed"), f"{folder.path} has a malformed line"
    )
    return (
        read_delimited(folder, schema_ddl).filter(assertion.isNull()).drop("malformed")
    )
