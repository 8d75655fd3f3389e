"""PII detection for email addresses, IP addresses, card numbers, phone numbers and listed names."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from cepmill.llm.spans import find_spans


class _IdentifierRule(NamedTuple):
    """A detection rule. `mark` is a substring prefilter; `key` maps a match to its entity key."""

    name: str
    pattern: str
    mark: str
    key: Callable[[Column], Column]
    is_valid: Callable[[Column], Column] = isnotnull


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    luhn_values = transform(split(reverse(_digits(value)), ""), to_luhn_value)
    luhn_sum = aggregate(luhn_values, lit(0), lambda acc, x: acc + x)
    return length(_digits(value)).between(12, 19) & (luhn_sum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return length(_digits(value)).between(9, 15)


# The possessive quantifiers and lookbehinds do not change what matches. They keep the search linear
# and prevent stack overflows on long runs of letters or digits.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IDENTIFIER_RULES = (
    _IdentifierRule("email", _EMAIL_PATTERN, "@", lower),
    _IdentifierRule(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", ".", lower, _is_ip_address
    ),
    _IdentifierRule("card", r"[0-9](?:[\x20-]?[0-9])++", "", _digits, _is_card_number),
    _IdentifierRule(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", _digits, _is_phone_number
    ),
)
IDENTIFIER_KINDS = tuple(rule.name for rule in _IDENTIFIER_RULES)


def find_identifiers(text: Column, names: Sequence[str] = ()) -> Column:
    """Return identifier spans (start, rank, end, kind, entity), sorted by start, then rule order.

    `names` are matched case-insensitively as whole words, with kind "name". Each rule is applied
    independently, so spans may overlap. Matches that fail their rule's validation are dropped.
    """
    rules = list(_IDENTIFIER_RULES)
    if sorted_names := sorted(filter(None, names), key=len, reverse=True):
        word_char = r"[\p{L}\p{N}]"
        names_pattern = "|".join(map(re.escape, sorted_names))
        pattern = f"(?iu)(?<!{word_char})(?:{names_pattern})(?!{word_char})"
        rules.append(_IdentifierRule("name", pattern, "", lower))
    return sort_array(
        concat(
            *(
                _find_identifier_spans(text, rule, rank)
                for rank, rule in enumerate(rules)
            )
        )
    )


def _find_identifier_spans(text: Column, rule: _IdentifierRule, rank: int) -> Column:
    def to_span(match: Column) -> Column:
        return struct(
            match.start.alias("start"),
            lit(rank).alias("rank"),
            match.end.alias("end"),
            lit(rule.name).alias("kind"),
            concat(lit(f"{rule.name}:"), rule.key(match.value)).alias("entity"),
        )

    valid = F.filter(
        find_spans(text, rule.pattern), lambda match: rule.is_valid(match.value)
    )
    return when(text.contains(rule.mark), transform(valid, to_span)).otherwise(array())
