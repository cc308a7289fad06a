"""Parsing of Vietnamese-formatted numbers, plus range checks and rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftally.functions.text import remove
from rooftally.settings import Bounds

# Spark's cast also accepts "5f", "0x1p3", "inf" and "nan", so validate the text before casting.
_DECIMAL_NUMBER = (
    r"\A\p{IsWhite_Space}*+"
    r"([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"
    r"\p{IsWhite_Space}*+\z"
)

# Price units: billions of dong, millions of dong, and dong, each per square metre.
BILLIONS = "tỷ/m²"
MILLIONS = "triệu/m²"
DONG = "đ/m²"


def parse_decimal(text: Column) -> Column:
    """Parse a number with a decimal comma or point, returning null for any other text."""
    normalized = F.replace(text, F.lit(","), F.lit("."))
    return F.nullif(
        F.regexp_extract(normalized, _DECIMAL_NUMBER, 1), F.lit("")
    ).try_cast("double")


def _null_if_infinite(number: Column) -> Column:
    # Unlike `when`, `nullif` evaluates its expensive argument only once.
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def parse_quantity(text: Column, unit: str) -> Column:
    """Parse a count or size such as "46,5 m²". A dot is treated as a decimal separator."""
    return _null_if_infinite(parse_decimal(remove(text, unit)))


def parse_unit_price(text: Column) -> Column:
    """Parse a price such as "0,12 tỷ/m²" into millions per square metre. Dots are thousands separators."""
    lowered = F.lower(text)
    factor = (
        F.when(lowered.contains(BILLIONS), 1e3)
        .when(lowered.contains(DONG), 1e-6)
        .otherwise(1)
    )
    return _null_if_infinite(
        parse_decimal(remove(lowered, BILLIONS, MILLIONS, DONG, ".")) * factor
    )


def is_within_bounds(number: Column, bounds: Bounds) -> Column:
    """Check whether the number is within the inclusive bounds. Returns false for null."""
    lower, upper = bounds
    in_bounds = number.isNotNull()
    if lower is not None:
        in_bounds &= number >= lower
    if upper is not None:
        in_bounds &= number <= upper
    return in_bounds


def round_to_int(number: Column) -> Column:
    """Round half to even and cast to int, returning null on overflow."""
    return F.rint(number).try_cast("int")
