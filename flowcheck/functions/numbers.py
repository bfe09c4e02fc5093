"""Number parsing and unit conversion as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowcheck.functions.text import strip_ws

# Optional sign, digits with optional fraction (or a leading point), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The same with nothing behind it: '$' would let a line break pass.
_BARE_DECIMAL = DECIMAL_PATTERN[:-1] + r"\z"

# Cubic metres to barrels.
BARRELS_PER_M3 = 6.2898

_INF = float("inf")


def parse_decimal(col: Column) -> Column:
    """Finite number from text, else NULL.

    Blank, NaN, infinity, thousands separators, suffixes ('1d') and hex give NULL;
    surrounding white space is ignored. The pattern guard keeps ``try_cast`` from
    accepting Java-only forms such as '1d' or '0x1p3'. White space is looked for only
    where a cell is not a number as it stands.
    """
    def finite(text: Column) -> Column:
        value = text.try_cast("double")
        return F.when(F.abs(value) < F.lit(_INF), value)

    text = strip_ws(col)
    return F.when(col.rlike(_BARE_DECIMAL), finite(col)).when((col != "") & text.rlike(DECIMAL_PATTERN), finite(text))


def nonnegative(value: Column) -> Column:
    return F.coalesce(value >= 0, F.lit(False))


def positive(value: Column) -> Column:
    return F.coalesce(value > 0, F.lit(False))


def thousand_m3_to_m3(x: Column) -> Column:
    return x * F.lit(1000.0)


def thousand_m3_to_barrels(x: Column) -> Column:
    """(x * 6.2898) * 1000, multiplied in that order in double precision."""
    return (x * F.lit(BARRELS_PER_M3)) * F.lit(1000.0)


def m3_to_barrels(x: Column) -> Column:
    return x * F.lit(BARRELS_PER_M3)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is NULL or 0."""
    return F.when(denominator != 0, numerator / denominator)
