"""Derived labels on hand-made values, including odd spellings."""

from __future__ import annotations

from decimal import Decimal


from roadlens.functions import labels as L
from roadlens.functions import predicates as P


def _one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_bac_decimal(spark):
    values = ["0.123", ".08", "0.1", "0.15 ", " 0.080", "NA", "", "PENDING", None, "10.0", "-0.1",
              "0.1234", "1.", "9.999", "abc", "."]
    got = [r[0] for r in _one_column(spark, values).select(L.bac_decimal("v")).collect()]
    assert got == [Decimal("0.123"), Decimal("0.080"), Decimal("0.100"), Decimal("0.150"), Decimal("0.080"),
                   None, None, None, None, None, None, None, Decimal("1.000"), Decimal("9.999"), None, None]


def test_charge_category(spark):
    values = ["  speeding in school zone ", "DWI", "Public Intoxication", "open container",
              "NO INSURANCE", "failure to maintain financial responsibility", "NO DRIVERS LICENSE",
              "RAN RED LIGHT", "", "   ", None, "DWI - SPEEDING"]
    got = [r[0] for r in _one_column(spark, values).select(L.charge_category("v")).collect()]
    assert got == ["speed", "alcohol", "alcohol", "alcohol", "insurance", "insurance", "licence", "other",
                   "missing", "missing", "missing", "speed"]


def test_damage_levels(spark):
    rows = [("NO DAMAGE", "DAMAGED 3"), ("damaged 5", "NA"), (None, None), ("DAMAGED 7 HIGHEST", None),
            ("INVALID VALUE", "DAMAGED 1 MINIMUM")]
    df = spark.createDataFrame(rows, "VEH_DMAG_SCL_1_ID string, VEH_DMAG_SCL_2_ID string")
    assert [r[0] for r in df.select(L.max_damage_level()).collect()] == [3, None, None, 7, 1]


def test_age_bands(spark):
    ages = [0, 14, 15, 24, 74, 75, 120, 121, -1, 999, None]
    got = [r[0] for r in _one_column(spark, ages, "int").select(L.age_band("v")).collect()]
    assert got == ["0-14", "0-14", "15-24", "15-24", "65-74", "75-120", "75-120", "unknown", "unknown",
                   "unknown", "unknown"]


def test_contains_any_with_nulls(spark):
    df = spark.createDataFrame([("UNDER INFLUENCE - ALCOHOL", None, None), (None, None, "HAD BEEN DRINKING"),
                                (None, None, None), ("had been drinking", "NONE", "NA")],
                               "CONTRIB_FACTR_1_ID string, CONTRIB_FACTR_2_ID string, CONTRIB_FACTR_P1_ID string")
    exact = [r[0] for r in df.select(P.is_true(P.cites_alcohol())).collect()]
    any_case = [r[0] for r in df.select(P.is_true(P.cites_alcohol(ignore_case=True))).collect()]
    assert exact == [True, True, False, False]
    assert any_case == [True, True, False, True]
