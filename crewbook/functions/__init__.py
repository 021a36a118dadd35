"""Column expressions shared by the operators.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation with no Python on the executors.
"""

from crewbook.functions.text import lower_key, title_case, unicode_trim
from crewbook.functions.clock import clock_minutes
from crewbook.functions.numbers import parse_decimal, parse_integer

__all__ = ["lower_key", "title_case", "unicode_trim", "clock_minutes",
            "parse_decimal",
           "parse_integer"]
