"""Expressions for token amounts, stored as exact 38-digit integers in a token's base units.

Addition and subtraction are exact. Division and multiplication use doubles, because Spark keeps
only six decimal places when dividing two high-precision decimals, which rounds small prices
to zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    lit,
    regexp_extract,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, DecimalType

AMOUNT = DecimalType(38, 0)

_AMOUNT_PATTERN = r"\A[0-9]{1,38}\z"
_HEX_PATTERN = r"\A-?(?:0[xX])?0*([0-9a-fA-F]{1,16})\z"


def as_double(value: Column | str) -> Column:
    """Cast a column, given as a Column or by name, to double."""
    return (col(value) if isinstance(value, str) else value).cast("double")


def parse_amount(text: Column) -> Column:
    """Parse a string of 1 to 38 ASCII digits as an amount; return null for any other input."""
    return when(text.rlike(_AMOUNT_PATTERN), text.try_cast(AMOUNT))


def parse_hex(text: Column) -> Column:
    """Parse a `[-][0x]digits` hex string as a bigint; return null if invalid or out of range."""
    magnitude = conv(regexp_extract(text, _HEX_PATTERN, 1), 16, 10)
    sign = when(text.startswith("-"), "-").otherwise("")
    return concat(sign, magnitude).try_cast("bigint")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return zero_if_null(F.sum(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return try_divide(as_double(numerator), as_double(denominator))


def to_whole_tokens(amount: Column | str, decimals: Column | str | int) -> Column:
    """Convert base units to whole tokens as a double; return null if `decimals` is null."""
    return try_divide(as_double(amount), F.pow(10.0, decimals))


def round_to_whole_tokens(amount: Column | str, decimals: int) -> Column:
    """Convert base units to whole tokens with a single exact rounding, half away from zero.

    Rounding before dividing avoids double rounding: decimal division also rounds, so 10.499999999
    would otherwise become 11.
    """
    return (F.round(amount, -decimals) / lit(10**decimals)).cast(AMOUNT)


def round_to_amount(value: Column, kind: DataType | str = AMOUNT) -> Column:
    """Round a double to the nearest integer, half away from zero, and cast it to `kind`."""
    # Spark rounds doubles and casts them to decimal via strings; most values can use a long instead.
    truncated = value.try_cast("bigint")
    rounded = truncated + ((value - truncated) * 2).try_cast("bigint")
    return when(F.abs(value) < 2.0**52, rounded.cast(kind)).otherwise(value.cast(kind))


def unit_price(
    price_raw: Column | str, decimals: Column | str, native_decimals: int
) -> Column:
    """Convert a price in base units to whole native tokens per whole token.

    Null `decimals` defaults to `native_decimals`. Negative powers of ten are inexact, so the price
    is always multiplied or divided by a non-negative power.
    """
    exponent = zero_if_null(as_double(decimals) - native_decimals)
    price = as_double(price_raw)
    scale = F.pow(10.0, F.abs(exponent))
    return when(exponent < 0, price / scale).otherwise(price * scale)
