"""Numeric helpers and strict parsing of numbers from untrusted text."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, when

# A decimal number with optional sign, exponent and surrounding spaces. A plain cast would also accept
# "NaN", "Infinity", "12f" and hexadecimal.
DECIMAL_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = col(number) if isinstance(number, str) else number
    return when(F.abs(number) < math.inf, number)


def parse_decimal(text: Column, data_type: str = "double") -> Column:
    """Parse a decimal string as ``float`` or ``double``; return null if it is malformed or overflows that type."""
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast(data_type)))


def parse_reading(text: Column) -> Column:
    """Parse a sensor reading as a 32-bit float, since sensors use single precision."""
    return parse_decimal(text, "float")


def parse_int(text: Column) -> Column:
    """Parse a string as a 32-bit integer; return null if it is invalid."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def clamp(number: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a number to ``[low, high]``. Null values stay null, and null bounds are ignored."""
    return when(number < low, low).when(number > high, high).otherwise(number)


def root_mean_square(error: Column) -> Column:
    """Return an aggregate expression for the root mean squared error (RMSE)."""
    return sqrt(avg(error * error))
