"""Numbers typed as text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from crewbook.functions.text import unicode_trim

# Optional sign and ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Optional sign, digits with an optional fraction, optional exponent.
# nan, inf, underscores, commas and currency signs do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_integer(col: Column, to: str = "int") -> Column:
    """The integer of trimmed text of sign and digits, else null (also on overflow)."""
    t = unicode_trim(col)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(to))


def parse_decimal(col: Column, precision: int, scale: int) -> Column:
    """The decimal of trimmed number text, rounded to ``scale`` places, else null."""
    t = unicode_trim(col)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(f"decimal({precision},{scale})"))
