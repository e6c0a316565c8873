"""Secondary crashes against all pairs, factor sets against full enumeration."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from itertools import combinations
from math import asin, cos, radians, sin, sqrt

import pytest

from roadlens.plans import patterns
from roadlens.sources.tables import UNITS, read_table
from tests.conftest import assert_same, data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_secondary_crashes_match_sql(spark, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(patterns.secondary_crashes_from(spark, tables), tables, patterns.SECONDARY_CRASHES_SQL)


def distance(a, b):
    (lat, lon), (lat2, lon2) = ([radians(x) for x in p] for p in (a, b))
    return 2 * 6371 * asin(min(1, sqrt(sin((lat2 - lat) / 2) ** 2 + cos(lat) * cos(lat2) * sin((lon2 - lon) / 2) ** 2)))


@pytest.mark.parametrize("dense", [1000, 5])
def test_secondary_crashes_equal_all_pairs(spark, dense):
    """Crowded places at the equator, a pole and the date line, some crashes at one place and time."""
    choose = random.Random(4)
    start, rows = dt.datetime(2024, 3, 31), []
    for centre, spread in (((0.0, 0.0), 0.05), ((89.99, 0.0), 0.02), ((45.0, 180.0), 0.05), ((30.0, -97.0), 0.0)):
        for _ in range(150):
            lat = min(90.0, centre[0] + choose.uniform(-spread, spread))
            lon = choose.uniform(-180, 180) if lat > 80 else centre[1] + choose.uniform(-spread, spread)
            rows.append((len(rows), start + dt.timedelta(minutes=choose.randrange(900)), lat, lon - 360 if lon > 180 else lon))
    odd = [(9001, start, None, 0.0), (9002, start, float("nan"), 0.0), (9003, start, 0.0, 181.0)]
    table = spark.createDataFrame(rows + odd, "CRASH_ID long, CRASH_TS timestamp_ntz, LATITUDE double, LONGITUDE double")
    expected = {}
    for i, at, *place in rows:
        near = [(before, -j, j) for j, before, *other in rows
                if dt.timedelta(0) < at - before <= dt.timedelta(hours=2) and distance(place, other) <= 3.2]
        if near:
            before, _, j = max(near)
            expected[i] = (j, round((at - before).total_seconds() / 60, 6), round(distance(place, rows[j][2:]), 6))
    got = patterns.secondary_crashes(table, dense=dense).collect()
    assert len(got) == len(expected) > 300
    assert {r.CRASH_ID: (r.primary_crash_id, round(r.minutes_after, 6), round(r.distance_km, 6)) for r in got} == expected
    assert patterns.secondary_crashes(table.where("false")).count() == 0


def enumerated(rows, one_in=200):
    """Expected {factors: (crashes, fatal crashes)} by counting every combination of frequent factors."""
    held, fatal = defaultdict(set), set()
    for crash, deaths, *factors in rows:
        held[crash] |= {f.upper() for f in factors if f is not None} - {"NONE", "NA", "UNKNOWN"}
        if deaths:
            fatal.add(crash)
    having = defaultdict(set)
    for crash, factors in held.items():
        for factor in factors:
            having[factor].add(crash)
    frequent = sorted(f for f, crashes in having.items() if len(crashes) * one_in >= len(held))
    found = {}
    for size in range(2, len(frequent) + 1):
        sets = {s: set.intersection(*(having[f] for f in s)) for s in combinations(frequent, size)}
        sets = {s: (len(c), len(c & fatal)) for s, c in sets.items() if len(c) * one_in >= len(held)}
        if not sets:
            break
        found |= sets
    return found


def as_sets(df):
    rows = df.collect()
    assert all(r.fatal_share == r.fatal_crashes / r.crashes for r in rows)
    assert len({tuple(r.factors) for r in rows}) == len(rows)
    return {tuple(r.factors): (r.crashes, r.fatal_crashes) for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_factor_sets_of_the_extract(spark, folder):
    units = read_table(spark, os.path.join(data_root(), folder), UNITS)
    rows = [tuple(r) for r in units.select("CRASH_ID", "DEATH_CNT", *patterns.FACTOR_COLUMNS).collect()]
    assert as_sets(patterns.contributing_factor_sets(units)) == enumerated(rows)


def test_factor_sets_of_any_size(spark):
    choose = random.Random(2)
    labels = [*"abcdefg", "A", "none", None, "NA"]
    rows = [(choose.randrange(60), choose.choice([None, 0, 0, 1]), *choose.choices(labels, k=3)) for _ in range(150)]
    units = spark.createDataFrame(rows, "CRASH_ID long, DEATH_CNT int, " + ", ".join(f"{c} string" for c in patterns.FACTOR_COLUMNS))
    got = as_sets(patterns.contributing_factor_sets(units, one_in=12))
    assert got == enumerated(rows, 12) and max(map(len, got)) >= 4
    assert all(part in got for s in got for part in combinations(s, len(s) - 1) if len(part) > 1)
    assert patterns.contributing_factor_sets(units.where("false")).count() == 0
