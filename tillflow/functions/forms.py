"""Expressions for parsing, validating and deriving order form fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.rules import DEFAULT_RULES, FormRules

# An ASCII decimal number, optionally padded with spaces. Groups: sign, integer digits, fraction digits, exponent.
_NUMBER_PATTERN = (
    r"\A *+([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\z"
)
_INT_DIGITS = 10

_MIN_ORDER_ID = 100_000
_MAX_ORDER_ID = 999_999


def parse_quantity(text: Column) -> Column:
    """Parse a quantity, truncating toward zero. Return 0 for null input and null for invalid input.

    Valid input is an ASCII decimal number that fits in 32 bits after truncation.
    Nearly all values are plain integers, which take a fast path that skips the regex.
    """
    int_value = text.try_cast("int")
    return (
        F.when(text.isNull(), 0)
        .when(int_value.cast("string") == text, int_value)
        .when(text.rlike(_NUMBER_PATTERN), _truncate_decimal(text))
    )


def _truncate_decimal(text: Column) -> Column:
    """Truncate a decimal using string operations, because a cast to double would round 0.99999999999999999 up."""
    sign, integer, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(integer, fraction), F.lit("0"))
    num_int_digits = (
        F.length(digits)
        - F.length(fraction)
        + F.coalesce(exponent.try_cast("double"), F.lit(0))
    )
    width = F.greatest(F.least(num_int_digits, F.lit(_INT_DIGITS + 1)), F.lit(0)).cast(
        "int"
    )
    return F.concat(sign, F.lit("0"), F.rpad(digits, width, "0")).try_cast("int")


def party_size(guests: Column, rules: FormRules = DEFAULT_RULES) -> Column:
    """Return the party size, or null if it is outside the allowed range."""
    return F.when(guests.between(*rules.party_range), guests)


def derive_order_id(key: Column) -> Column:
    """Hash the key to a uniformly distributed six-digit order ID, so that task retries send the same ID."""
    num_ids = _MAX_ORDER_ID - _MIN_ORDER_ID + 1
    return (F.pmod(F.xxhash64(key), F.lit(num_ids)) + _MIN_ORDER_ID).cast("int")
