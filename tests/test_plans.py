"""Plan properties: building a query runs nothing, no plan evaluates Python
per row or pairs rows without a key, filters reach the scan, and results do
not depend on how the input is partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadlens.plans import analyses, estimates, linkage, profiles, reports
from roadlens.sources.tables import CHARGES, ENDORSEMENTS, UNITS, read_table

LAZY = [getattr(m, n) for m in (analyses, profiles, linkage, reports, estimates)
        for n in dir(m) if n.endswith("_from") and n != "vehicle_linked_crash_groups_from"]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_building_runs_no_job(spark, sf_dir, monkeypatch):
    # Opening a Parquet file reads its footer (a small job), so tables are
    # opened first; building the queries on them must then run nothing.
    opened = {}

    def cached(spark_, tables_dir, name):
        if name not in opened:
            opened[name] = read_table(spark_, tables_dir, name)
        return opened[name]

    for module in (analyses, profiles, linkage, reports, estimates):
        monkeypatch.setattr(module, "read_table", cached)
    for query in LAZY:
        query(spark, sf_dir)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("build-only", "building plans")
    for query in LAZY:
        query(spark, sf_dir)
    assert tracker.getJobIdsForGroup("build-only") == []
    spark.sparkContext.setJobGroup("", "")


@pytest.mark.parametrize("query", LAZY, ids=[q.__name__ for q in LAZY])
def test_no_python_or_unkeyed_pairs(spark, sf_dir, query):
    plan = _plan(query(spark, sf_dir))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_filters_reach_the_scan(spark, sf_dir):
    plan = _plan(analyses.top_speeding_makes_from(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(VEH_MAKE_ID), Not(EqualTo(VEH_MAKE_ID,NA))" in plan
    simple = _plan(analyses.male_fatality_count_from(spark, sf_dir))
    assert "EqualTo(PRSN_GNDR_ID,MALE)" in simple and "EqualTo(DEATH_CNT,1)" in simple


def test_result_ignores_partitioning(spark, sf_dir):
    units = read_table(spark, sf_dir, UNITS)
    charges = read_table(spark, sf_dir, CHARGES)
    endorsements = read_table(spark, sf_dir, ENDORSEMENTS)
    base = analyses.top_speeding_makes(charges, endorsements, units).collect()
    shuffled = analyses.top_speeding_makes(charges.repartition(13), endorsements.repartition(3, "DRVR_LIC_ENDORS_ID"),
                                           units.orderBy(F.rand(5)).repartition(7)).collect()
    assert base == shuffled
    band = analyses.casualty_make_band(units).collect()
    assert band == analyses.casualty_make_band(units.repartition(11, "VEH_COLOR_ID")).collect()


@pytest.mark.parametrize("query,columns", [
    (analyses.male_fatality_count_from, {"PRSN_GNDR_ID", "DEATH_CNT"}),
    (analyses.motorcycle_unit_count_from, {"VEH_BODY_STYL_ID"}),
    (profiles.casualties_by_make_from, {"CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID", "TOT_INJRY_CNT", "DEATH_CNT"}),
    (reports.county_monthly_crashes_from,
     {"SUBMISSION_ID", "CRASH_ID", "RPT_VERSION", "RPT_STATUS", "CRASH_TS", "RECEIVED_TS", "CNTY_NAME"}),
], ids=["male_fatality_count", "motorcycle_unit_count", "casualties_by_make", "county_monthly_crashes"])
def test_scans_read_only_needed_columns(spark, sf_dir, query, columns):
    import re
    plan = _plan(query(spark, sf_dir))
    outputs = re.findall(r"FileScan \w+ \[([^\]]*)\]", plan)
    assert outputs
    for output in outputs:
        read = {field.split("#")[0] for field in output.split(",") if field}
        assert read <= columns, read - columns


def test_filters_pass_copy_removal(spark, sf_dir):
    rate = profiles.motorcycle_helmet_fatality_rate_from(spark, sf_dir)
    plan = rate._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(VEH_BODY_STYL_ID,MOTORCYCLE)" in plan and "SortAggregate" not in plan
