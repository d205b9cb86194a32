"""Strict, single-pass JSON parsing and type casting.

Spark's JSON reader has three behaviours that matter for raw feeds: it ignores text after the
closing brace, accepts "12.5" as a number, and discards a whole array if one element is mistyped.
These functions reject lines with trailing text and set only the mistyped value to null.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_SENTINEL = "end_of_parsed_text"


def parse_json_object(
    text: Column, schema: StructType, is_valid: Callable[[Column], Column]
) -> Column:
    """Parse a JSON object into a single-element array.

    The array is empty unless the entire text is one object that satisfies `is_valid`. Exploding
    the array keeps the optimizer from duplicating the parse in each downstream filter. Decimals
    and array elements still need to be converted with `cast_parsed_field`.
    """
    # Wrap the text in an array and append a sentinel, which the reader only reaches if the text is
    # one complete value. The sentinel is the text's hash, so the text itself cannot contain it.
    sentinel = F.xxhash64(text)
    suffix = F.lit(f',{{"{END_SENTINEL}":'), sentinel.cast("string"), F.lit("}]")
    wrapped_json = F.concat(F.lit("["), text, *suffix)
    parsing_schema = StructType(
        [*_to_parsing_type(schema), StructField(END_SENTINEL, LongType())]
    )
    accepted = F.filter(
        F.array(
            F.from_json(wrapped_json, ArrayType(parsing_schema), STRICT_JSON_OPTIONS)
        ),
        lambda arr: (F.size(arr) == 2)
        & (F.get(arr, 1)[END_SENTINEL] == sentinel)
        & is_valid(arr[0]),
    )
    return F.transform(accepted, lambda arr: arr[0])


def cast_parsed_field(value: Column, data_type: DataType) -> Column:
    """Cast a field of a parsed object to its declared type."""
    if _to_parsing_type(data_type) == data_type:
        return value
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _parse_struct(element, data_type.elementType)
        )
    if isinstance(data_type, DecimalType):
        return scalar(value, data_type)
    fields = (
        cast_parsed_field(value[f.name], f.dataType).alias(f.name) for f in data_type
    )
    return F.when(value.isNotNull(), F.struct(*fields))


def scalar(value: Column, data_type: DataType) -> Column:
    """Cast a variant to a string or number, returning null on a type mismatch.

    "7" and true are rejected as numbers, and 7.5 is rejected as an integer.
    """
    source_type = F.schema_of_variant(value)
    converted = value.try_cast(data_type.simpleString())
    if isinstance(data_type, DecimalType):
        return F.when(~source_type.isin("STRING", "BOOLEAN"), converted)
    return (
        F.when(source_type == "BIGINT", converted)
        if isinstance(data_type, LongType)
        else converted
    )


def nullify_string_elements(elements: Column, text: Column, field_name: str) -> Column:
    """Null out the JSON strings in a parsed array field, as they could be mistaken for objects."""
    needs_check = text.contains('"{') | text.contains('"\\u007')
    raw_elements = F.try_variant_get(
        F.try_parse_json(text), f"$.{field_name}", "array<variant>"
    )
    cleaned = F.zip_with(
        elements,
        raw_elements,
        lambda element, raw: F.when(F.isnull(extract_string(raw)), element),
    )
    return F.coalesce(F.when(needs_check, cleaned), elements)


def extract_string(value: Column) -> Column:
    """Return a variant as text if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def extract_identifier(value: Column) -> Column:
    """Return a variant as text if it is a JSON string, integer or decimal, otherwise null."""
    is_id_type = F.schema_of_variant(value).rlike("^(STRING|BIGINT|DECIMAL)")
    return F.when(is_id_type, value.cast("string"))


def _to_parsing_type(data_type: DataType) -> DataType:
    """Replace types that the JSON reader handles unreliably with variants or strings."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _to_parsing_type(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(StringType())
    return VariantType() if isinstance(data_type, DecimalType) else data_type


def _parse_struct(element: Column, record: StructType) -> Column:
    """Parse an array element's JSON text into a flat struct, or null if it is not an object."""
    return F.when(element.startswith("{"), F.from_json(element, record))
