"""Checksum and range validators for regex matches. They never raise, even on malformed input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    substring,
    transform,
    when,
)

from dustline.llm.frames import let

# The digit sum of 2 * d for each digit d.
LUHN_DOUBLED_DIGITS = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]


def digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def has_digit_count(value: Column, min_digits: int, max_digits: int) -> Column:
    return let(
        length(digits(value)),
        lambda count: (count >= min_digits) & (count <= max_digits),
    )


def passes_luhn(value: Column, min_digits: int, max_digits: int) -> Column:
    """Check that the value has ``min_digits`` to ``max_digits`` digits and a valid Luhn checksum."""
    reversed_digits = transform(
        split(reverse(digits(value)), ""), lambda digit: digit.try_cast("int")
    )
    weighted_digits = transform(
        reversed_digits,
        lambda digit, i: when(i % 2 == 1, lit(LUHN_DOUBLED_DIGITS)[digit]).otherwise(
            digit
        ),
    )
    checksum = aggregate(weighted_digits, lit(0), lambda acc, digit: acc + digit)
    return when(
        has_digit_count(value, min_digits, max_digits), checksum % 10 == 0
    ).otherwise(False)


def passes_mod97(value: Column) -> Column:
    """Check that the value has a valid IBAN length and mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).try_cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    def is_valid_iban(iban: Column) -> Column:
        rotated_chars = split(concat(substring(iban, 5, 30), substring(iban, 1, 4)), "")
        return (
            (length(iban) >= 15)
            & (length(iban) <= 34)
            & (aggregate(rotated_chars, lit(0), update_remainder) == 1)
        )

    return let(regexp_replace(value, "[^A-Z0-9]", ""), is_valid_iban)


def is_ip_address(value: Column) -> Column:
    """Check that every octet is at most 255, ignoring leading zeros."""
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"),
    )


def is_social_security_number(value: Column) -> Column:
    """Check that the SSN's area, group and serial numbers are in valid ranges."""
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")
