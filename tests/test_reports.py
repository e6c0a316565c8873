"""Report-log queries against DuckDB SQL, plus hand-worked version cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from roadlens.plans import reports as R
from roadlens.streaming.sinks import read_batches
from tests.conftest import assert_same, data_root

CASES = [
    (R.report_current_versions_from, R.REPORT_CURRENT_VERSIONS_SQL),
    (R.merged_current_reports, R.REPORT_CURRENT_VERSIONS_SQL),
    (R.report_lateness_profile_from, R.REPORT_LATENESS_PROFILE_SQL),
    (R.county_monthly_crashes_from, R.COUNTY_MONTHLY_CRASHES_SQL),
    (R.provisional_count_revisions_from, R.PROVISIONAL_COUNT_REVISIONS_SQL),
    (R.hour_of_day_alcohol_crashes_from, R.HOUR_OF_DAY_ALCOHOL_CRASHES_SQL),
    (R.speed_limit_fatal_crashes_from, R.SPEED_LIMIT_FATAL_CRASHES_SQL),
    (R.weather_light_fatal_crashes_from, R.WEATHER_LIGHT_FATAL_CRASHES_SQL),
    (R.rolling_30day_county_crashes_from, R.ROLLING_30DAY_COUNTY_CRASHES_SQL),
    (R.report_version_gaps_from, R.REPORT_VERSION_GAPS_SQL),
    (R.weekday_hour_crash_counts_from, R.WEEKDAY_HOUR_CRASH_COUNTS_SQL),
    (R.county_rank_by_year_from, R.COUNTY_RANK_BY_YEAR_SQL),
    (R.crash_grid_hotspots_from, R.CRASH_GRID_HOTSPOTS_SQL),
    (R.county_late_report_share_from, R.COUNTY_LATE_REPORT_SHARE_SQL),
    (R.night_crash_fatality_by_light_from, R.NIGHT_CRASH_FATALITY_BY_LIGHT_SQL),
    (R.restraint_use_trend_from, R.RESTRAINT_USE_TREND_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, query, sql):
    odd = os.path.join(data_root(), "odd")
    assert_same(query(spark, odd), odd, sql)


SCHEMA = ("SUBMISSION_ID long, CRASH_ID long, RPT_VERSION int, RPT_STATUS string, "
          "CRASH_TS timestamp_ntz, RECEIVED_TS timestamp_ntz, CNTY_NAME string, LATITUDE double, LONGITUDE double")


def test_current_version_rules(spark):
    t = dt.datetime(2024, 1, 1)
    later = dt.datetime(2024, 2, 1)
    rows = [
        (1, 10, 1, "ORIGINAL", t, t, "A", None, None),
        (2, 10, 2, "AMENDED", t, later, "B", None, None),
        (3, 10, 1, "ORIGINAL", t, later, "C", None, None),      # old version arriving late
        (4, 20, 1, "ORIGINAL", t, t, "A", None, None),
        (5, 20, 2, "void", t, later, "A", None, None),          # void in lower case removes it
        (6, 30, 2, "AMENDED", t, t, "X", None, None),
        (7, 30, 2, "amended", t, later, "Y", None, None),       # same version: later arrival wins
        (7, 30, 2, "amended", t, later, "Y", None, None),       # resent copy
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.CRASH_ID: (r.SUBMISSION_ID, r.CNTY_NAME) for r in R.current_reports(df).collect()}
    assert got == {10: (2, "B"), 30: (7, "Y")}


def test_last_revision_is_the_current_count(spark, sf_dir):
    rows = R.provisional_count_revisions_from(spark, sf_dir).collect()
    last = max(r.known_by for r in rows)
    monthly = R.county_monthly_crashes_from(spark, sf_dir).groupBy("month").sum("crashes").collect()
    assert {r.crash_month: r.crashes for r in rows if r.known_by == last} == dict(map(tuple, monthly))


def test_revisions_follow_amendments_and_voids(spark):
    day = dt.datetime
    rows = [
        (1, 10, 1, "ORIGINAL", day(2024, 1, 5), day(2024, 1, 9), "A", None, None),
        (2, 10, 3, "AMENDED", day(2023, 12, 31), day(2024, 2, 1), "A", None, None),    # arrives as March's count begins
        (3, 10, 2, "AMENDED", day(2024, 1, 6), day(2024, 3, 9), "A", None, None),      # an old version, late
        (4, 20, 1, "ORIGINAL", day(2024, 1, 7), day(2024, 1, 31, 23), "A", None, None),
        (5, 20, 2, "Void", day(2024, 1, 7), day(2024, 4, 2), "A", None, None),
        (5, 20, 2, "Void", day(2024, 1, 7), day(2024, 4, 2), "A", None, None),
    ]
    got = R.provisional_count_revisions(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.crash_month, r.known_by.month, r.crashes, r.change) for r in got) == [
        ("2023-12", 3, 1, 1), ("2023-12", 4, 1, 0), ("2023-12", 5, 1, 0),
        ("2024-01", 2, 2, 2), ("2024-01", 3, 1, -1), ("2024-01", 4, 1, 0)]
    assert R.provisional_count_revisions(spark.createDataFrame([], SCHEMA)).count() == 0


def test_merge_into_current_table_is_idempotent_and_order_free(spark, scratch_dir):
    t = dt.datetime(2024, 1, 1)
    later = dt.datetime(2024, 2, 1)
    first = spark.createDataFrame([(1, 10, 1, "ORIGINAL", t, t, "A", None, None),
                                   (2, 20, 1, "ORIGINAL", t, t, "A", None, None)], SCHEMA)
    second = spark.createDataFrame([(3, 10, 2, "AMENDED", t, later, "B", None, None),
                                    (4, 20, 2, "VOID", t, later, "A", None, None)], SCHEMA)
    table = os.path.join(scratch_dir, "current")
    R.merge_into_current_table(second, table)
    R.merge_into_current_table(first, table)          # an older log merged later changes nothing
    once = sorted(tuple(r) for r in R.read_current_table(spark, table).collect())
    R.merge_into_current_table(second, table)         # re-merging the same log leaves it unchanged
    assert sorted(tuple(r) for r in R.read_current_table(spark, table).collect()) == once
    assert [(r[0], r[1], r[5]) for r in once] == [(10, 3, "B")]
    assert read_batches(spark, table).count() == 2    # only the first merge had rows that beat the stored ones


def test_null_crash_id_fails_the_load(spark):
    from roadlens.plans.linkage import extract_quality_report
    from roadlens.sources.tables import RECORD_TABLES, read_table
    from tests.conftest import data_root
    tables = {n: read_table(spark, os.path.join(data_root(), "sf0.001"), n) for n in RECORD_TABLES}
    tables["crash_damages"] = spark.createDataFrame([(None, "NONE")], "CRASH_ID long, DAMAGED_PROPERTY string")
    with pytest.raises(Exception, match="NULL in key column CRASH_ID"):
        extract_quality_report(tables).collect()


def test_current_table_after_compaction(spark, scratch_dir):
    table = os.path.join(scratch_dir, "current")
    day = dt.datetime(2024, 1, 1)
    schema = ("CRASH_ID long, RPT_VERSION int, RECEIVED_TS timestamp_ntz, SUBMISSION_ID long, RPT_STATUS string, "
              "CRASH_TS timestamp_ntz, CNTY_NAME string, LATITUDE double, LONGITUDE double")
    log = lambda *rows: spark.createDataFrame([(c, v, day, s, status, day, "A", 1.0, 2.0) for c, v, s, status in rows], schema)
    current = lambda: {r.CRASH_ID: r.SUBMISSION_ID for r in R.read_current_table(spark, table).collect()}
    R.merge_into_current_table(log((1, 1, 1, "ORIGINAL"), (2, 1, 2, "ORIGINAL")), table)
    R.merge_into_current_table(log((1, 2, 3, "AMENDED"), (2, 3, 4, "Void")), table)
    before = current()
    R.compact_current_table(spark, table)
    assert current() == before == {1: 3}
    assert read_batches(spark, table).count() == 2
    R.merge_into_current_table(log((2, 2, 5, "AMENDED"), (1, 1, 1, "ORIGINAL"), (3, 1, 6, "ORIGINAL")), table)
    assert current() == {1: 3, 3: 6}                                   # the void still counts
    os.makedirs(os.path.join(table, "batch_id=99", "attempt=snapshot-unfinished"))
    assert current() == {1: 3, 3: 6}
