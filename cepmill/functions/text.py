"""Expressions for cleaning and comparing address text."""

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    translate,
    trim,
    try_divide,
    when,
)

# A missing value that an upstream Python program serialized as a string.
NULL_TOKEN = "None"

# Unicode has no precomposed letters with diacritics beyond its first two planes.
_LAST_CODE_POINT = 0x1FFFF


def null_if_token(text: Column, token: str = NULL_TOKEN) -> Column:
    """Replace exact matches of `token` with null. Empty strings are preserved."""
    return nullif(text, lit(token))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def is_non_empty(text: Column) -> Column:
    """Check whether a string is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def fold(text: Column) -> Column:
    """Normalize a name for matching: lowercase, strip diacritics, collapse whitespace and trim."""
    accented, unaccented = _diacritic_table()
    lowered = lower(text)
    stripped = when(octet_length(text) == length(text), lowered).otherwise(
        regexp_replace(translate(lowered, accented, unaccented), r"\p{M}+", "")
    )
    return trim(regexp_replace(stripped, r"\s+", " "))


def edit_similarity(left: Column, right: Column) -> Column:
    """Compute normalized Levenshtein similarity: 1 for equal strings, null if both are empty."""
    max_length = greatest(length(left), length(right))
    return 1 - try_divide(levenshtein(left, right), max_length)


def geocode_query(code: Column, street: Column, city: Column) -> Column:
    """Build the geocoder query string. Null parts become empty but keep their separator."""
    return concat_ws(" ", *(coalesce(part, lit("")) for part in (code, street, city)))


@functools.cache
def _diacritic_table() -> tuple[str, str]:
    """Return all lowercase characters with diacritics and their base characters, in order."""
    bases = {}
    for character in filter(
        unicodedata.decomposition, map(chr, range(_LAST_CODE_POINT))
    ):
        base, *marks = unicodedata.normalize("NFD", character)
        if (
            marks
            and unicodedata.category(marks[0]).startswith("M")
            and not character.isupper()
        ):
            bases[character] = base
    return "".join(bases), "".join(bases.values())
