"""Strict number and date parsing, and null-safe aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from formguide.schemas import BIGINT, DATE, DOUBLE, INT, STRING, TIMESTAMP

JSON_NUMBER = r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"

# Spark's casts also accept strings such as ' 1 ', '1d' or '2021', so validate the format first.
_INTEGER = r"[+-]?[0-9]++"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TYPE_PATTERNS = {
    INT: _INTEGER,
    BIGINT: _INTEGER,
    DOUBLE: r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    DATE: _DATE,
    TIMESTAMP: _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < float("inf")


def parse(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null for malformed or non-finite values."""
    if data_type == STRING:
        return text
    value = text.try_cast(data_type.simpleString())
    is_well_formed = text.rlike(rf"\A{TYPE_PATTERNS[data_type]}\z")
    return F.when(
        is_well_formed & is_finite(value) if data_type == DOUBLE else is_well_formed,
        value,
    )


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null in a double column."""
    return F.expr(f"nanvl(`{col_name}`, NULL)")


def total(col_name: str) -> Column:
    """Sum a double column, ignoring null and NaN. Return 0 if no values remain."""
    return F.coalesce(F.sum(nan_to_null(col_name)), F.lit(0.0))


def sum_or_zero(col_name: str) -> Column:
    """Sum an integer column, ignoring nulls. Return 0 if no values remain."""
    return F.coalesce(F.sum(col_name), F.lit(0))


def varies(col_name: str) -> Column:
    """Check whether a group has more than one distinct value.

    Standard deviation is unreliable here: floating-point error can make it nonzero for constant values.
    """
    return F.min(col_name) < F.max(col_name)
