"""Normalise codes, names and identifiers without validating them. Empty results become null."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from policyloom import rules
from policyloom.functions.columns import ColumnOrName, as_column

PHONE_DIGITS = 10


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null, since all source systems use them for missing values."""
    return F.nullif(text, F.lit(""))


def is_digits(text: ColumnOrName) -> Column:
    """Check whether a string is non-empty and contains only ASCII digits."""
    return as_column(text).rlike(r"\A[0-9]+\z")


def code_as_number(code: ColumnOrName) -> Column:
    """Cast a code of 1 to 18 ASCII digits to bigint. Anything else returns null."""
    return F.when(
        is_digits(code) & (F.length(code) <= 18), as_column(code).try_cast("bigint")
    )


def pad_code(code: ColumnOrName, width: int = rules.AGENT_NUMBER_WIDTH) -> Column:
    """Zero-pad a code shorter than `width`, or return null if it is not numeric. Other codes are unchanged."""
    code = as_column(code)
    return F.when(F.length(code) >= width, code).when(
        is_digits(code), F.lpad(code, width, "0")
    )


def clean_phone(phone: ColumnOrName) -> Column:
    """Keep at most the last ten ASCII digits of a phone number, dropping any country or trunk prefix."""
    return null_if_empty(
        F.substring(F.regexp_replace(phone, "[^0-9]", ""), -PHONE_DIGITS, PHONE_DIGITS)
    )


def clean_tax_id(tax_id: ColumnOrName) -> Column:
    """Keep only the ASCII letters and digits of a tax ID and convert them to upper case."""
    alphanumeric = F.regexp_replace(tax_id, "[^0-9A-Za-z]", "")
    return null_if_empty(F.translate(alphanumeric, ascii_lowercase, ascii_uppercase))


def clean_email(email: ColumnOrName) -> Column:
    """Remove spaces from an email address and convert it to upper case."""
    return null_if_empty(F.upper(F.replace(email, F.lit(" "))))


def full_name(given_name: ColumnOrName, surname: ColumnOrName) -> Column:
    """Concatenate the trimmed given name and surname. A non-null given name is always followed by a space."""
    return null_if_empty(
        F.concat_ws("", F.concat(F.trim(given_name), F.lit(" ")), F.trim(surname))
    )


def comparable_name(name: ColumnOrName) -> Column:
    """Trim a name or address line and convert it to upper case, preserving accents."""
    return null_if_empty(F.upper(F.trim(name)))
