"""Every SQL-backed batch query on tables where one row of each extract is
repeated thousands of times (a hot group of copies), against its DuckDB
statement on the same files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roadlens.sources.tables import CHARGE_LINES, RECORD_TABLES, REPORTS, read_table
from tests.conftest import assert_same, data_root
from tests.test_analyses import CASES as ANALYSIS_CASES
from tests.test_profiles import CASES as PROFILE_CASES
from tests.test_reports import CASES as REPORT_CASES

COPIES = 3000


@pytest.fixture(scope="module")
def hot_dir(spark):
    import tempfile
    out = tempfile.mkdtemp(prefix="roadlens-hot-")
    src = os.path.join(data_root(), "sf0.001")
    for name in (*RECORD_TABLES, REPORTS, CHARGE_LINES):
        df = read_table(spark, src, name)
        hot = df.orderBy(*df.columns).limit(1)
        repeated = hot.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(COPIES)))).drop("_k")
        df.unionByName(repeated).repartition(4).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


CASES = ANALYSIS_CASES + PROFILE_CASES + REPORT_CASES


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_hot_copy_group(spark, hot_dir, query, sql):
    assert_same(query(spark, hot_dir), hot_dir, sql)
