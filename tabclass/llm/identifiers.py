"""Pattern-based detection of personal identifiers (PII) using Spark SQL."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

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
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tabclass.llm.expressions import bind, find_match_spans


@dataclass(frozen=True)
class Identifier:
    """Detection rule for one `kind`: leftmost matches of Java regex `pattern` that pass `is_valid`.

    `canonical` normalises different formats of the same identifier to one value. Every match
    contains `marker`, so texts without it are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull
    canonical: Callable[[Column], Column] = lower
    marker: str = ""


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            digit = substring(digits, -position, lit(1)).cast("int") * (
                2 - position % 2
            )
            return acc + when(digit > 9, digit - 9).otherwise(digit)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return when(length(digits).between(14, 19), checksum % 10 == 0)

    return bind(_extract_digits(value), passes_luhn)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).isin(*range(10, 16))


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on long
# runs of letters or digits. They do not change what is matched.
EMAIL = Identifier(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    marker="@",
)
IP_ADDRESS = Identifier(
    "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address
)
CARD = Identifier("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number, _extract_digits)
PHONE = Identifier(
    "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, _extract_digits, marker="+"
)
STANDARD_IDENTIFIERS = (EMAIL, IP_ADDRESS, CARD, PHONE)


def find_identifiers(text: Column, identifiers: Sequence[Identifier]) -> Column:
    """Return an array of (`start`, `rank`, `end`, `kind`, canonical `value`) structs.

    Matches are sorted by start, then by rank, which is the rule's index in `identifiers`. Each kind
    is matched independently, so spans can overlap.
    """

    def find_spans(rank: int, identifier: Identifier) -> Column:
        def to_span(match: Column) -> Column:
            value = identifier.canonical(match.value)
            return span(match, rank, identifier.kind, value)

        matches = find_match_spans(text, identifier.pattern)
        matches = when(text.contains(identifier.marker), matches).otherwise(array())
        return transform(
            F.filter(matches, lambda m: identifier.is_valid(m.value)), to_span
        )

    return sort_array(concat(*[find_spans(*entry) for entry in enumerate(identifiers)]))


def span(match: Column, rank: int, kind: str, value: Column) -> Column:
    """Build a `find_identifiers` result struct from the `start` and `end` of `match`."""
    return struct(
        match.start.alias("start"),
        lit(rank).alias("rank"),
        match.end.alias("end"),
        lit(kind).alias("kind"),
        value.alias("value"),
    )
