"""Regex rules and validators for well-formed PII, which is always redacted.

The patterns use possessive quantifiers and only start matching at the beginning of a character run. They match the same
text as their backtracking equivalents, but avoid quadratic time and stack overflows in Java's regex engine on long runs.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from forecourt.llm.expressions import let, total
from forecourt.llm.findings import RegexRule

DIGITS = tuple("0123456789")
EMAIL_LOCAL_PART = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def weight_digit(digit: Column, i: Column) -> Column:
        product = digit.cast("int") * (1 + i % 2)
        return when(product > 9, product - 9).otherwise(product)

    def passes_luhn(digits: Column) -> Column:
        checksum = total(transform(split(reverse(digits), ""), weight_digit))
        return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)

    return let(extract_digits(value), passes_luhn)


def has_octets(value: Column) -> Column:
    """Check that every dot-separated part is an integer no greater than 255."""
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def is_iban(value: Column) -> Column:
    """Check that the value matches the IBAN format and has a valid mod-97 checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    def passes_mod97(iban: Column) -> Column:
        remainder = aggregate(
            split(regexp_replace(iban, "^(.{4})(.*)", "$2$1"), ""),
            lit(0),
            update_remainder,
        )
        return when(
            iban.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}$"), remainder == 1
        ).otherwise(False)

    return let(replace(value, lit(" ")), passes_mod97)


RULES = (
    RegexRule(
        "email",
        EMAIL_LOCAL_PART + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        marks=("@",),
    ),
    RegexRule("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", has_octets, DIGITS),
    RegexRule("card", r"[0-9](?:[\x20-]?[0-9])++", is_card_number, DIGITS),
    RegexRule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(extract_digits(value)).between(9, 15),
        ("+",),
    ),
)
