"""Regex matching and string templating."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike `$`, this rejects a trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def fill_template(template: str) -> Column:
    """Replace each `{column}` placeholder with its value; return null if any value is null."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if column:
            parts.append(F.col(column).cast("string"))
    return F.concat(*parts)


def fill_template_by_code(code_col: str, templates: Mapping[str, str]) -> Column:
    """Fill the template selected by the value of `code_col`; return null for unknown codes."""
    return F.coalesce(
        *(
            F.when(F.col(code_col) == code, fill_template(text))
            for code, text in templates.items()
        )
    )
