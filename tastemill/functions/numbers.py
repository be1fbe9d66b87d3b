"""Number parsing and formatting. Unparseable text yields null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_finite(number: Column) -> Column:
    """Return false for infinities and NaN, which Spark orders above infinity. Supports Parquet predicate pushdown."""
    return (number > -math.inf) & (number < math.inf)


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a bigint."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def is_decimal(text: Column) -> Column:
    """Check whether the text is a decimal number with an optional sign, decimal point and exponent."""
    return text.rlike(_DECIMAL)


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number. Stricter than a cast, which also accepts '1d', 'inf' and hexadecimal."""
    number = text.try_cast("double")
    return F.when(is_decimal(text) & is_finite(number), number)


def parse_whole(text: Column) -> Column:
    """Parse a 64-bit integer in any decimal notation: '12', '12.0' and '1.2e1' all yield 12."""
    digits = F.btrim(F.regexp_replace(text, r"[eE].*|[^0-9]", ""), F.lit("0"))
    decimal_value = text.try_cast("decimal(38,19)")
    is_representable = (F.length(digits) <= 19) & F.abs(
        text.try_cast("double")
    ).between(1.0, 1e19)
    return (
        F.when(text.rlike(_INTEGER), text.try_cast("bigint"))
        .when(~is_decimal(text), None)
        .when(digits == "", 0)
        .when(
            is_representable & (decimal_value % 1 == 0),
            decimal_value.try_cast("bigint"),
        )
    )


def first_decimal(text: Column) -> Column:
    """Extract the first unsigned decimal number from free text as a string, or '' if there is none."""
    return F.regexp_extract(text, r"[0-9]+(?:\.[0-9]+)?", 0)


def parse_stars(text: Column) -> Column:
    """Parse the star rating from free text such as 'Rated 4.5 of 5'. Zero means unrated and yields null."""
    stars = first_decimal(text).try_cast("double")
    return F.when((stars > 0) & is_finite(stars), stars)


def parse_count(text: Column) -> Column:
    """All digits of a text as one number, so that '1,234 ratings' gives 1234."""
    return F.regexp_replace(text, "[^0-9]", "").try_cast("bigint")


def round_significant(decimal_text: Column) -> Column:
    """Round a positive decimal string to one significant figure using half-even rounding.

    Operating on the digits treats 0.35 as an exact tie, which it is not in binary floating point.
    """
    digits = F.replace(decimal_text, F.lit("."))
    significant = F.regexp_replace(digits, "^0+", "")
    exponent = (
        F.length(F.substring_index(decimal_text, ".", 1))
        - F.length(digits)
        + F.length(significant)
        - 1
    )
    leading_digit = F.left(significant, F.lit(1)).try_cast("int")
    rounds_up = significant.rlike(r"\A(?:.[6-9]|.50*+[1-9]|[13579]5)")
    return F.concat(
        leading_digit + rounds_up.cast("int"), F.lit("E"), exponent
    ).try_cast("double")


def plain_decimal(number: Column) -> Column:
    """Format a finite double without scientific notation and with at least one decimal place."""
    text = number.cast("string")
    sign = F.when(number < 0, "-").otherwise("")
    digits = F.btrim(F.regexp_replace(text, r"E.*|[-.]", ""), F.lit("0"))
    point_position = F.substring_index(text, "E", -1).try_cast("int") + 1
    zeros = F.repeat(F.lit("0"), -point_position)
    fraction = F.when(
        F.length(digits) > point_position, F.substr(digits, point_position + 1)
    ).otherwise("0")
    return (
        F.when(~is_finite(number), None)
        .when(~text.contains("E"), text)
        .when(point_position <= 0, F.concat(sign, F.lit("0."), zeros, digits))
        .otherwise(
            F.concat(sign, F.rpad(digits, point_position, "0"), F.lit("."), fraction)
        )
    )


def shortest_decimal(number: Column) -> Column:
    """Format like `plain_decimal`, but omit a trailing '.0': '4', '0.3'."""
    return F.regexp_replace(plain_decimal(number), r"\.0$", "")


def clamp(number: Column, low: Column, high: Column) -> Column:
    """Clamp a non-null number to the range [`low`, `high`]."""
    return F.least(F.greatest(number, low), high)
