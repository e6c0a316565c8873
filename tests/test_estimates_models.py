"""Sketch-based estimates within their error bounds of exact counts, connected
components against a brute-force union-find, models against held-out quality,
and clustering output shape."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from roadlens.plans import estimates as S
from roadlens.plans import linkage, models
from roadlens.sources.tables import PERSONS, REPORTS, UNITS, read_table
from tests.conftest import duck_rows


def test_distinct_crash_estimates_within_bounds(spark, sf_dir):
    got = {r[0]: r[1] for r in S.approx_distinct_crashes_by_licence_state_from(spark, sf_dir).collect()}
    _, exact = duck_rows(sf_dir, "SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID) FROM crash_persons GROUP BY 1")
    assert set(got) == {r[0] for r in exact}
    for state, n in exact:
        allowed = 50 if n < 1000 else 0.05 * n
        assert abs(got[state] - n) <= max(allowed, 0.05 * n)


def test_distinct_vin_estimates_within_bounds(spark, sf_dir):
    got = {r[0]: r[1] for r in S.approx_distinct_vins_by_make_from(spark, sf_dir).collect()}
    _, exact = duck_rows(sf_dir, "SELECT VEH_MAKE_ID, count(DISTINCT VIN) FROM crash_units "
                                 "WHERE VIN IS NOT NULL AND VEH_MAKE_ID IS NOT NULL GROUP BY 1")
    for make, n in exact:
        assert abs(got[make] - n) <= (50 if n < 1000 else 0.05 * n)


def test_age_quantiles_rank_bounds(spark, sf_dir):
    got = {r.VEH_BODY_STYL_ID: r for r in S.approx_age_quantiles_by_body_style_from(spark, sf_dir).collect()}
    _, ages = duck_rows(sf_dir, """
        WITH u AS (SELECT DISTINCT * FROM crash_units), p AS (SELECT DISTINCT * FROM crash_persons)
        SELECT u.VEH_BODY_STYL_ID, list(p.PRSN_AGE ORDER BY p.PRSN_AGE)
        FROM u JOIN p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
        WHERE p.PRSN_AGE BETWEEN 0 AND 120 AND u.VEH_BODY_STYL_ID IS NOT NULL GROUP BY 1""")
    for style, values in ages:
        n = len(values)
        row = got[style]
        assert row.persons == n
        for q, v in ((0.5, row.median_age), (0.9, row.p90_age)):
            ranks = [i for i, a in enumerate(values, start=1) if a == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_frequent_makes(spark, sf_dir):
    got = {r[0]: r[1] for r in S.frequent_makes_approx_from(spark, sf_dir).collect()}
    _, exact = duck_rows(sf_dir, "SELECT VEH_MAKE_ID, count(*), (SELECT count(*) FROM crash_units) "
                                 "FROM crash_units WHERE VEH_MAKE_ID IS NOT NULL GROUP BY 1")
    for make, n, total in exact:
        if n >= 0.02 * total:
            assert abs(got[make] - n) <= 0.01 * n
        if n < 0.018 * total:
            assert make not in got


def test_sample_is_repeatable_and_scaled(spark, sf_dir):
    a = S.sampled_casualty_estimate_from(spark, sf_dir).orderBy("VEH_MAKE_ID").collect()
    b = S.sampled_casualty_estimate_from(spark, sf_dir).orderBy("VEH_MAKE_ID").collect()
    assert a == b
    total = sum(r.sampled_units for r in a)
    n = read_table(spark, sf_dir, UNITS).count()
    assert 0.005 * n < total < 0.02 * n


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_vin = {}
    for crash, vin in pairs:
        by_vin.setdefault(vin, []).append(crash)
    for crashes in by_vin.values():
        for c in crashes[1:]:
            a, b = find(crashes[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for crashes in by_vin.values():
        if len(set(crashes)) > 1:
            for c in crashes:
                groups.setdefault(find(c), set()).add(c)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def test_components_match_union_find(spark):
    # A chain 1-2-3-4 through three vehicles, a pair 10-11, a lone crash and a repeated edge.
    pairs = [(1, "A"), (2, "A"), (2, "B"), (3, "B"), (3, "C"), (4, "C"), (10, "D"), (11, "D"),
             (11, "D"), (20, "E")]
    units = spark.createDataFrame(pairs, "CRASH_ID long, VIN string").withColumn("UNIT_NBR", F.lit(1))
    got = {r.CRASH_ID: (r.group_id, r.group_size) for r in linkage.vehicle_linked_crash_groups(units).collect()}
    assert got == _union_find(pairs)


def test_vehicle_groups_on_tables(spark, sf_dir):
    units = read_table(spark, sf_dir, UNITS)
    pairs = [tuple(r) for r in units.where(F.col("VIN").isNotNull()).select("CRASH_ID", "VIN").distinct().collect()]
    got = {r.CRASH_ID: (r.group_id, r.group_size) for r in linkage.vehicle_linked_crash_groups(units).collect()}
    assert got == _union_find(pairs)


def test_injury_model_quality(spark, sf_dir, scratch_dir):
    path = os.path.join(scratch_dir, "model")
    fitted = models.fit_injury_severity_model(read_table(spark, sf_dir, UNITS), read_table(spark, sf_dir, PERSONS),
                                              path)
    assert fitted.auc >= 0.75
    assert os.path.isdir(path)
    saved = spark.read.json(models.metrics_path(path)).first()
    assert saved.metric == "areaUnderROC" and abs(saved.value - fitted.auc) < 1e-12
    scored = fitted.scored
    assert scored.where((F.col("CRASH_ID") % 5) != 0).count() == 0
    assert scored.where(~F.col("probability").between(0, 1)).count() == 0
    assert scored.count() == scored.select("CRASH_ID", "UNIT_NBR", "PRSN_NBR").distinct().count()


def test_location_clusters(spark, sf_dir):
    out = models.crash_location_clusters(read_table(spark, sf_dir, REPORTS), k=5)
    assert out.select("cluster").distinct().count() <= 5
    assert out.count() == out.select("CRASH_ID").distinct().count()


def test_agency_latency_rank_bounds(spark, sf_dir):
    got = {r.AGENCY_NAME: r for r in S.agency_report_latency_from(spark, sf_dir).collect()}
    _, lat = duck_rows(sf_dir, """
        SELECT AGENCY_NAME, list(date_diff('second', CRASH_TS, RECEIVED_TS) / 3600.0 ORDER BY 1)
        FROM (SELECT DISTINCT * FROM crash_reports) GROUP BY 1""")
    for agency, values in lat:
        values = sorted(values)
        n = len(values)
        row = got[agency]
        assert row.submissions == n
        for q, v in ((0.5, row.median_hours), (0.9, row.p90_hours)):
            ranks = [i for i, a in enumerate(values, start=1) if abs(a - v) < 1e-9]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
