"""Numeric parsing and formatting with the rules of the delivered text files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign and digits, spaces allowed around it.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
# A decimal field: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# Floating amounts from here on are summed and printed as whole numbers: they have no digits that six decimals show.
WHOLE_FROM = 1e15


def nan_to_null(c: Column) -> Column:
    """Turn NaN into null so that min and max skip it."""
    return F.when(~F.isnan(c), c)


def parse_integer(text: Column, type_name: str) -> Column:
    """Strictly parsed integer, or null when the text is not one or overflows."""
    return F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast(type_name))


def parse_decimal_float(text: Column) -> Column:
    """Finite float from decimal text (exponent allowed), else null."""
    value = F.trim(text).try_cast("float")
    return F.when(text.rlike(DECIMAL_PATTERN) & ~F.isnan(value)
                  & (F.abs(value) < F.lit(float("inf"))), value)


def parse_amount(text: Column) -> Column:
    """Finite double from decimal text, or NaN where the text says so, else null."""
    value = F.trim(text).try_cast("double")
    return F.when(F.trim(text) == "NaN", F.lit(float("nan"))).when(
        text.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def shortest_float_text(value: Column) -> Column:
    """Shortest decimal text that reads back to the same float, in plain notation.

    Always has a point and at least one digit after it (``2682.17``,
    ``100.0``); NaN prints as ``NaN``. Very large or small magnitudes that the
    default text writes with an exponent are expanded to plain digits.
    """
    text = value.cast("string")
    part = lambda i: F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)\z", i)
    rest, power = F.regexp_replace(part(3), r"0+\z", ""), part(4).try_cast("int")
    digits = F.concat(part(2), rest)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, "0")
    after = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(whole, F.lit("."), F.when(after == "", "0").otherwise(after))
    return F.when(text.contains("E"), F.concat(part(1), F.when(power < 0, small).otherwise(large))).otherwise(text)


def six_decimals(value: Column) -> Column:
    """Text with exactly six digits after the point, rounded half-even.

    Decimal input is rounded as it stands; floating input is first taken to
    decimal through its shortest text. NaN prints as ``NaN``. An amount with
    more than 32 digits before the point cannot be printed and raises an error.
    """
    number = value.cast("double")
    rounded = F.when(F.abs(number) < WHOLE_FROM, F.bround(value.try_cast("decimal(38,18)"), 6).cast("decimal(38,6)")
                     ).otherwise(value.try_cast("decimal(38,6)"))
    text = F.coalesce(rounded.cast("string"), F.raise_error(F.concat(F.lit("amount too large: "), value.cast("string"))))
    return F.when(F.isnan(number), F.lit("NaN")).when(value.isNotNull(), text)
