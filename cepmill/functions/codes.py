"""Expressions for Brazilian postal codes (CEP): eight digits with significant leading zeros."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    lpad,
    regexp_extract_all,
    regexp_replace,
    substring,
    transform,
)

CODE_LENGTH = 8
SECTOR_LENGTH = 5

# No valid code starts with this prefix.
ZERO_PREFIX = "00000"
# Placeholders that exports use for a missing code.
SENTINELS = ("\\N", "00000000")

CODE_PATTERN = r"(?<![0-9])[0-9]{2}\.?[0-9]{3}-?[0-9]{3}(?![0-9])"


def digits_of(value: Column) -> Column:
    """Extract the ASCII digits from a string or integer column."""
    return regexp_replace(value.cast("string"), "[^0-9]", "")


def normalize_code(value: Column) -> Column:
    """Return the digits of `value`, left-padded with zeros or truncated to the first eight."""
    return lpad(digits_of(value), CODE_LENGTH, "0")


def has_zero_prefix(code: Column) -> Column:
    """Check a normalized code for `ZERO_PREFIX`, which blank and non-numeric inputs also get."""
    return code.startswith(ZERO_PREFIX)


def is_sentinel(value: Column) -> Column:
    """Check whether a raw value is null or a missing-code placeholder. Never returns null."""
    return value.isNull() | value.isin(*SENTINELS)


def is_well_formed(code: Column) -> Column:
    """Check whether a string is exactly eight ASCII digits."""
    return code.rlike(rf"\A[0-9]{{{CODE_LENGTH}}}\z")


def get_sector(code: Column) -> Column:
    """Return the five-digit sector prefix, shared by at most 1,000 neighbouring codes."""
    return substring(code, 1, SECTOR_LENGTH)


def extract_codes(text: Column) -> Column:
    """Extract codes formatted as 01310100, 01310-100 or 01.310-100 from free text, in order."""
    matches = transform(regexp_extract_all(text, lit(CODE_PATTERN), 0), digits_of)
    return F.filter(matches, lambda code: ~has_zero_prefix(code))
