"""Predicates over crash columns.

All comparisons are exact and case-sensitive unless a function says
otherwise.  SQL three-valued logic is kept: a predicate that is NULL drops the
row in ``where``; use :func:`is_true` where NULL must count as false.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Contributing-factor columns of a unit and the words that mark alcohol.
CONTRIBUTING_FACTORS = ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID")
ALCOHOL_WORDS = ("ALCOHOL", "DRINKING")

# Sentinel values that the analyses exclude.
BODY_STYLE_SENTINELS = ("NA", "NOT REPORTED", "UNKNOWN")
ETHNICITY_SENTINELS = ("NA", "UNKNOWN")
UNLICENSED_ENDORSEMENTS = ("UNKNOWN", "UNLICENSED", "NONE")
LICENSED_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")

# Vehicle damage scales at level 4 and above, and strictly above 4.
DAMAGE_LEVEL_4_UP = ("DAMAGED 4", "DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST")
DAMAGE_ABOVE_4 = ("DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST")
DAMAGE_SCALES = ("VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID")
LIABILITY_PROOF = "PROOF OF LIABILITY INSURANCE"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def any_of(conditions: Iterable[Column]) -> Column:
    """OR of the conditions."""
    return reduce(lambda a, b: a | b, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """AND of the conditions."""
    return reduce(lambda a, b: a & b, conditions)


def is_true(condition: Column) -> Column:
    """``condition`` with NULL read as false."""
    return F.coalesce(condition, F.lit(False))


def contains_any(columns: Sequence[str | Column], words: Sequence[str],
                 ignore_case: bool = False) -> Column:
    """True when any column contains any word; one match is enough.

    With ``ignore_case`` both sides are upper-cased.  NULL columns simply do
    not match; the result is NULL only if no column matches and one is NULL.
    """
    checks = []
    for c in columns:
        text = F.upper(_col(c)) if ignore_case else _col(c)
        for w in words:
            checks.append(text.contains(w.upper() if ignore_case else w))
    return any_of(checks)


def cites_alcohol(ignore_case: bool = False) -> Column:
    """A unit whose contributing factors mention alcohol or drinking."""
    return contains_any(CONTRIBUTING_FACTORS, ALCOHOL_WORDS, ignore_case)


def equals_any(columns: Sequence[str | Column], values: Sequence[str]) -> Column:
    """True when any of ``columns`` equals any of ``values``."""
    return any_of(_col(c).isin(list(values)) for c in columns)


def not_in(column: str | Column, values: Sequence[str]) -> Column:
    """Excludes sentinel values; NULL is dropped as well."""
    return ~_col(column).isin(list(values))


def present_and_not(column: str | Column, values: Sequence[str]) -> Column:
    """Not NULL and not exactly one of ``values`` (explicit about NULL)."""
    c = _col(column)
    return c.isNotNull() & ~c.isin(list(values))
