"""The eight analyses and their question-as-asked variants against DuckDB SQL
over the same tables, plus hand-worked cases for NULLs, sentinels, ties and
join fan-out."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from roadlens.plans import analyses as A
from tests.conftest import assert_same

CASES = [
    (A.male_fatality_count_from, A.MALE_FATALITY_COUNT_SQL),
    (A.male_fatality_crashes_asked_from, A.MALE_FATALITY_CRASHES_ASKED_SQL),
    (A.motorcycle_unit_count_from, A.MOTORCYCLE_UNIT_COUNT_SQL),
    (A.top_female_licence_state_from, A.TOP_FEMALE_LICENCE_STATE_SQL),
    (A.top_female_licence_state_asked_from, A.TOP_FEMALE_LICENCE_STATE_ASKED_SQL),
    (A.casualty_make_band_from, A.CASUALTY_MAKE_BAND_SQL),
    (A.casualty_make_band_asked_from, A.CASUALTY_MAKE_BAND_ASKED_SQL),
    (A.ethnicity_by_body_style_from, A.ETHNICITY_BY_BODY_STYLE_SQL),
    (A.top_ethnicity_per_body_style_from, A.TOP_ETHNICITY_PER_BODY_STYLE_SQL),
    (A.top_alcohol_zips_from, A.TOP_ALCOHOL_ZIPS_SQL),
    (A.top_alcohol_zips_asked_from, A.TOP_ALCOHOL_ZIPS_ASKED_SQL),
    (A.insured_undamaged_crash_count_from, A.INSURED_UNDAMAGED_CRASH_COUNT_SQL),
    (A.severe_insured_undamaged_crashes_from, A.SEVERE_INSURED_UNDAMAGED_CRASHES_SQL),
    (A.top_speeding_makes_from, A.TOP_SPEEDING_MAKES_SQL),
    (A.top_speeding_makes_asked_from, A.TOP_SPEEDING_MAKES_ASKED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, query, sql):
    from tests.conftest import data_root
    import os
    odd = os.path.join(data_root(), "odd")
    assert_same(query(spark, odd), odd, sql)


PERSON_SCHEMA = T.StructType([
    T.StructField("CRASH_ID", T.LongType()), T.StructField("UNIT_NBR", T.IntegerType()),
    T.StructField("PRSN_NBR", T.IntegerType()), T.StructField("PRSN_GNDR_ID", T.StringType()),
    T.StructField("DEATH_CNT", T.IntegerType()), T.StructField("DRVR_LIC_STATE_ID", T.StringType()),
    T.StructField("PRSN_ETHNICITY_ID", T.StringType()), T.StructField("DRVR_ZIP", T.StringType()),
    T.StructField("DRVR_LIC_TYPE_ID", T.StringType()),
])

UNIT_SCHEMA = T.StructType([
    T.StructField("CRASH_ID", T.LongType()), T.StructField("UNIT_NBR", T.IntegerType()),
    T.StructField("VEH_BODY_STYL_ID", T.StringType()), T.StructField("VEH_MAKE_ID", T.StringType()),
    T.StructField("VEH_COLOR_ID", T.StringType()), T.StructField("VEH_LIC_STATE_ID", T.StringType()),
    T.StructField("TOT_INJRY_CNT", T.IntegerType()), T.StructField("DEATH_CNT", T.IntegerType()),
    T.StructField("CONTRIB_FACTR_1_ID", T.StringType()), T.StructField("CONTRIB_FACTR_2_ID", T.StringType()),
    T.StructField("CONTRIB_FACTR_P1_ID", T.StringType()),
    T.StructField("VEH_DMAG_SCL_1_ID", T.StringType()), T.StructField("VEH_DMAG_SCL_2_ID", T.StringType()),
    T.StructField("FIN_RESP_TYPE_ID", T.StringType()),
])


# The hand-worked rows below are made up for the tests.
def person(spark, rows):
    full = [tuple(list(r) + [None] * (len(PERSON_SCHEMA) - len(r))) for r in rows]
    return spark.createDataFrame(full, PERSON_SCHEMA)


def unit(spark, rows):
    full = [tuple(list(r) + [None] * (len(UNIT_SCHEMA) - len(r))) for r in rows]
    return spark.createDataFrame(full, UNIT_SCHEMA)


def test_male_grain_and_equality(spark):
    p = person(spark, [(1, 1, 1, "MALE", 1), (1, 2, 1, "MALE", 1), (2, 1, 1, "MALE", 2),
                       (3, 1, 1, "Male", 1), (4, 1, 1, None, 1), (5, 1, 1, "MALE", None)])
    assert A.male_fatality_count(p).first().n == 2
    assert A.male_fatality_crashes_asked(p).first().n == 2


def test_motorcycle_substring(spark):
    u = unit(spark, [(1, 1, "MOTORCYCLE"), (1, 2, "POLICE MOTORCYCLE"), (2, 1, "motorcycle"), (3, 1, None)])
    assert A.motorcycle_unit_count(u).first().n == 2


def test_female_state_missing_values(spark):
    rows = [(i, 1, 1, "FEMALE", 0, None) for i in range(4)]
    rows += [(10 + i, 1, 1, "FEMALE", 0, "NA") for i in range(3)]
    rows += [(20 + i, 1, 1, "FEMALE", 0, "Ohio") for i in range(2)]
    p = person(spark, rows)
    assert tuple(A.top_female_licence_state(p).first()) == ("NA", 3)
    assert tuple(A.top_female_licence_state_asked(p).first()) == ("Ohio", 2)


def test_female_state_empty(spark):
    p = person(spark, [(1, 1, 1, "MALE", 0, "Texas")])
    assert A.top_female_licence_state(p).count() == 0


def test_make_band_sizes(spark):
    rows = []
    cid = 0
    for m in range(16):
        for _ in range(m + 1):
            cid += 1
            rows.append((cid, 1, "CAR", f"M{m:02d}", None, None, 1, 0))
    u = unit(spark, rows)
    coded = A.casualty_make_band(u).collect()
    asked = A.casualty_make_band_asked(u).collect()
    assert len(coded) == 10 and coded[0].VEH_MAKE_ID == "M10"
    assert len(asked) == 11 and asked[0].VEH_MAKE_ID == "M11"
    few = unit(spark, [(i, 1, "CAR", f"M{i}", None, None, 1, 0) for i in range(5)])
    assert A.casualty_make_band(few).count() == 0
    assert A.casualty_make_band_asked(few).count() == 1


def test_make_band_null_counts(spark):
    u = unit(spark, [(1, 1, "CAR", "X", None, None, None, 1)])
    assert A.casualty_make_band(u.union(u)).count() == 0
    assert A.casualty_make_band_asked(u, first=1).first().VEH_MAKE_COUNT == 1


def test_body_style_window(spark):
    u = unit(spark, [(i, 1, "VAN") for i in range(4)])
    p = person(spark, [(0, 1, 1, None, 0, None, "A"), (1, 1, 1, None, 0, None, "A"),
                       (2, 1, 1, None, 0, None, "A"), (3, 1, 1, None, 0, None, "B")])
    assert A.ethnicity_by_body_style(u, p).count() == 2
    assert [r.PRSN_ETHNICITY_ID for r in A.top_ethnicity_per_body_style(u, p).collect()] == ["A"]
    tie = person(spark, [(0, 1, 1, None, 0, None, "A"), (1, 1, 1, None, 0, None, "A"),
                         (2, 1, 1, None, 0, None, "B"), (3, 1, 1, None, 0, None, "B")])
    assert A.top_ethnicity_per_body_style(u, tie).count() == 2


def test_alcohol_zip_fan_out(spark):
    u = unit(spark, [(1, 1, "CAR", "X", None, None, 0, 0, "UNDER INFLUENCE - ALCOHOL"),
                     (1, 2, "CAR", "X", None, None, 0, 0, None, "HAD BEEN DRINKING"),
                     (1, 3, "CAR", "X", None, None, 0, 0, "NONE")])
    p = person(spark, [(1, 1, 1, None, 0, None, None, "z1"), (1, 2, 1, None, 0, None, None, "z2"),
                       (1, 3, 1, None, 0, None, None, "z3")])
    coded = {r.DRVR_ZIP: r.count_column for r in A.top_alcohol_zips(u, p).collect()}
    asked = {r.DRVR_ZIP: r.count_column for r in A.top_alcohol_zips_asked(u, p).collect()}
    assert coded == {"z1": 2, "z2": 2, "z3": 2}
    assert asked == {"z1": 1, "z2": 1}


def test_insured_boundary(spark):
    u = unit(spark, [(1, 1, "CAR", "X", None, None, 0, 0, None, None, None, "DAMAGED 4", None,
                      "PROOF OF LIABILITY INSURANCE"),
                     (2, 1, "CAR", "X", None, None, 0, 0, None, None, None, None, "DAMAGED 5",
                      "PROOF OF LIABILITY INSURANCE"),
                     (3, 1, "CAR", "X", None, None, 0, 0, None, None, None, "DAMAGED 6", None,
                      "PROOF OF LIABILITY INSURANCE")])
    d = spark.createDataFrame([(1, "NONE"), (2, "NONE"), (2, "NONE")], "CRASH_ID long, DAMAGED_PROPERTY string")
    assert A.insured_undamaged_crash_count(d, u).first().n == 2
    assert A.severe_insured_undamaged_crashes(d, u).first().n == 1
    assert A.insured_undamaged_crash_rows(d, u).count() == 2


def test_speeding_fan_out(spark):
    u = unit(spark, [(1, 1, "CAR", "MK", "RED", "TX"), (1, 2, "CAR", "MK", "RED", "TX")])
    c = spark.createDataFrame([(1, 1, 1, "SPEEDING", None), (1, 1, 1, "SPEEDING", None)],
                              "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, CHARGE string, CITATION_NBR string")
    e = spark.createDataFrame([(1, 1, "A"), (1, 1, "B"), (1, 2, "C")],
                              "CRASH_ID long, UNIT_NBR int, DRVR_LIC_ENDORS_ID string")
    p = person(spark, [(1, 1, 1, None, 0, None, None, None, "DRIVER LICENSE")])
    assert A.top_speeding_makes(c, e, u).first()["count"] == 12
    assert A.top_speeding_makes_asked(u, c, p).first()["count"] == 1
