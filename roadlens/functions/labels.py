"""Derived labels: age bands, damage levels, typed blood-alcohol results and
offence categories.  All are built-in Spark expressions, so they compile into
the surrounding whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands as (label, lowest age, highest age); other ages are "unknown".
AGE_BANDS = (
    ("0-14", 0, 14), ("15-24", 15, 24), ("25-34", 25, 34), ("35-44", 35, 44),
    ("45-54", 45, 54), ("55-64", 55, 64), ("65-74", 65, 74), ("75-120", 75, 120),
)
UNKNOWN_BAND = "unknown"

# Vehicle damage scale text and its level; any other text has no level.
DAMAGE_LEVELS = (
    ("NO DAMAGE", 0), ("DAMAGED 1 MINIMUM", 1), ("DAMAGED 2", 2), ("DAMAGED 3", 3),
    ("DAMAGED 4", 4), ("DAMAGED 5", 5), ("DAMAGED 6", 6), ("DAMAGED 7 HIGHEST", 7),
)

# Offence categories in priority order: the first whose words occur wins.
CHARGE_CATEGORIES = (
    ("speed", ("SPEED",)),
    ("alcohol", ("INTOX", "DWI", "OPEN CONTAINER")),
    ("insurance", ("INSURANCE", "FINANCIAL")),
    ("licence", ("LICENSE",)),
)

# Blood-alcohol legal limit.
BAC_LIMIT = "0.080"

# Surrounding white space, as a Java regular expression.
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def age_band(age: str | Column = "PRSN_AGE") -> Column:
    """Age band label; NULL and ages outside 0..120 are "unknown"."""
    a = _col(age)
    expr = None
    for label, low, high in AGE_BANDS:
        cond = a.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(UNKNOWN_BAND)


def damage_level(scale: str | Column) -> Column:
    """Level 0..7 of one damage-scale value, NULL when it has none."""
    s = _col(scale)
    expr = None
    for text, level in DAMAGE_LEVELS:
        cond = s == text
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr.cast("int")


def max_damage_level(scale_1: str = "VEH_DMAG_SCL_1_ID",
                     scale_2: str = "VEH_DMAG_SCL_2_ID") -> Column:
    """The worse of two damage levels; ``greatest`` skips NULL."""
    return F.greatest(damage_level(scale_1), damage_level(scale_2))


def bac_decimal(text: str | Column = "PRSN_BAC_TEST_RSLT") -> Column:
    """Blood-alcohol text as decimal(4,3), NULL unless it reads as 0..9.999.

    The trimmed text must be digits with an optional point and at most three
    fraction digits (``.08`` reads as 0.080); NA, PENDING, empty and NULL
    give NULL.
    """
    t = strip(text)
    shaped = t.rlike(r"^[0-9]*\.?[0-9]{0,3}$") & t.rlike(r"[0-9]")
    value = t.try_cast("decimal(7,3)")
    return F.when(shaped & (value >= 0) & (value < 10), value.cast("decimal(4,3)"))


def charge_category(charge: str | Column = "CHARGE") -> Column:
    """Offence category of free-text charge, ignoring case and padding."""
    t = F.upper(strip(charge))
    expr = F.when(t.isNull() | (t == ""), "missing")
    for label, words in CHARGE_CATEGORIES:
        cond = None
        for w in words:
            cond = t.contains(w) if cond is None else cond | t.contains(w)
        expr = expr.when(cond, label)
    return expr.otherwise("other")
