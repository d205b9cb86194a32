"""PII masking. Invalid phone numbers and email addresses become null so they are not exposed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.text import is_full_match

# Validation patterns for mainland China mobile numbers and email addresses.
MOBILE_NUMBER_PATTERN = (
    r"(13[0-9]|14[01456879]|15[0-35-9]|16[2567]|17[0-8]|18[0-9]|19[0-35-9])[0-9]{8}"
)
EMAIL_PATTERN = r"[a-zA-Z0-9_-]+@[a-zA-Z0-9_-]+(\.[a-zA-Z0-9_-]+)+"


def mask_name(name: Column) -> Column:
    """Keep the first character and replace the rest with an asterisk."""
    return F.concat(F.substring(name, 1, 1), F.lit("*"))


def mask_phone(phone: Column) -> Column:
    """Keep the three-digit carrier prefix and replace the rest with an asterisk."""
    return F.when(
        is_full_match(phone, MOBILE_NUMBER_PATTERN), F.overlay(phone, F.lit("*"), 4, 8)
    )


def mask_email(email: Column) -> Column:
    """Replace the local part of the address with an asterisk."""
    return F.when(
        is_full_match(email, EMAIL_PATTERN), F.regexp_replace(email, "^[^@]+", "*")
    )


def mask_contacts(users_df: DataFrame) -> DataFrame:
    """Mask the name, phone_num and email columns."""
    masks = {"name": mask_name, "phone_num": mask_phone, "email": mask_email}
    return users_df.withColumns(
        {column: mask(F.col(column)) for column, mask in masks.items()}
    )
