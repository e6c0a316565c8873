"""The store by crash month, and the person records for publication."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from roadlens.plans import release, store
from roadlens.sources.tables import DAMAGES, RECORD_TABLES, REPORTS, UNITS, read_table
from tests.conftest import assert_same, data_root


def files_below(folder):
    return sorted((path, name) for path, _, names in os.walk(folder) for name in names)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_store_holds_every_row_and_loads_once(spark, scratch_dir, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(store.crash_store_by_month(spark, tables, scratch_dir), tables, store.CRASH_STORE_BY_MONTH_SQL)
    before = files_below(scratch_dir)
    store.load_store(spark, tables, scratch_dir)
    assert files_below(scratch_dir) == before
    for name in RECORD_TABLES:
        given, kept = read_table(spark, tables, name), store.read_store(spark, scratch_dir, name).drop("crash_month")
        assert kept.dtypes == given.dtypes
        assert given.exceptAll(kept).isEmpty() and kept.exceptAll(given).isEmpty()


def test_wide_rows_find_their_month_without_a_merge(spark, sf_dir):
    months = store.crash_months(read_table(spark, sf_dir, REPORTS))
    plan = store.with_crash_month(read_table(spark, sf_dir, UNITS), months)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan and "SortMergeJoin" not in plan


def test_fingerprint_tells_rows_and_months_apart(spark):
    rows = spark.createDataFrame([(1, "A"), (1, "A"), (1, None), (2, "B"), (3, "B")], "CRASH_ID bigint, VIN string")
    months = spark.createDataFrame([(1, "2024-01"), (2, "2024-02"), (9, "2024-03")], "CRASH_ID bigint, crash_month string")
    base = store._fingerprint(rows, months)
    assert store._fingerprint(rows.orderBy("VIN").repartition(3), months.where("CRASH_ID < 9")) == base
    others = [store._fingerprint(rows.distinct(), months), store._fingerprint(rows, months.where("CRASH_ID = 1")),
              store._fingerprint(rows.fillna("A"), months)]
    assert len({base, *others}) == 4


def test_a_month_is_read_alone(spark, sf_dir, scratch_dir):
    store.load_store(spark, sf_dir, scratch_dir)
    units = store.read_store(spark, scratch_dir, UNITS)
    month = units.where("crash_month <> 'unknown'").first().crash_month
    one = units.where(units.crash_month == month)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(crash_month" in plan
    opened = {r[0] for r in one.selectExpr("input_file_name()").distinct().collect()}
    assert opened and all(f"crash_month={month}/" in path for path in opened)


def test_a_changed_extract_is_loaded_anew(spark, small_dir, scratch_dir):
    tables, kept = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "store")
    for name in (*RECORD_TABLES, "crash_reports"):
        read_table(spark, small_dir, name).write.parquet(os.path.join(tables, f"{name}.parquet"))
    store.load_store(spark, tables, kept)
    rows = store.read_store(spark, kept, DAMAGES).count()
    read_table(spark, small_dir, DAMAGES).limit(1).write.mode("append").parquet(os.path.join(tables, f"{DAMAGES}.parquet"))
    store.load_store(spark, tables, kept)
    assert store.read_store(spark, kept, DAMAGES).count() == rows + 1
    assert len(os.listdir(os.path.join(kept, UNITS))) == 1 and len(os.listdir(os.path.join(kept, DAMAGES))) == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_release_has_no_rare_combination(spark, folder):
    tables = os.path.join(data_root(), folder)
    released = release.public_person_release_from(spark, tables)
    assert_same(released, tables, release.PUBLIC_PERSON_RELEASE_SQL)
    shown = Counter(tuple(row)[:4] for row in released.collect())
    assert shown and min(shown.values()) >= 5
