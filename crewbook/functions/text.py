"""Text normalisation: trimming, case folding and title case."""

from __future__ import annotations

import sys

from pyspark.sql import Column, functions as F

# Every character Python's str.isspace() accepts, derived from the Unicode
# database rather than listed by hand: tabs, line breaks, the information
# separators, no-break and ideographic spaces and the rest.
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())

# A run of letters, or a run of anything else.
_RUNS = r"(\p{L}+|\P{L}+)"
_MAX_LEN = 2**31 - 1


def unicode_trim(col: Column) -> Column:
    """Remove surrounding whitespace of any kind (tabs and no-break spaces too)."""
    return F.trim(col, F.lit(WHITESPACE))


def lower_key(col: Column) -> Column:
    """Unicode lower case, untrimmed: the key projects are matched on."""
    return F.lower(col)


def title_case(col: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Other characters stay as they are and nothing is trimmed, so
    ``o'neil's flat 4b`` becomes ``O'Neil'S Flat 4B`` (``initcap`` would
    give ``O'neil's Flat 4b``).
    """
    runs = F.regexp_extract_all(col, F.lit(_RUNS), 1)
    cased = F.transform(
        runs,
        lambda run: F.when(run.rlike(r"^\p{L}"),
                           F.concat(F.upper(F.substring(run, 1, 1)),
                                    F.lower(F.substring(run, 2, _MAX_LEN))))
        .otherwise(run))
    return F.when(col.isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))
