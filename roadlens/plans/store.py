"""A typed store of the record extracts, split by crash month.

``load_store`` writes every extract below ``<store>/<extract>/load=<n>-<fingerprint>``
with one partition per crash month; ``read_store`` reads the newest finished load.
A filter on ``crash_month`` then opens only the folders of its months.  The
fingerprint is a sum over all rows, so loading the same extracts again finds that
nothing changed and writes nothing.  A changed extract becomes a load of its own;
readers see the old load until the new one is complete.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roadlens.plans.reports import CURRENT_SQL, current_reports
from roadlens.session import scratch_folder
from roadlens.sources.tables import RECORD_TABLES, REPORTS, read_table

UNKNOWN_MONTH = "unknown"


def crash_months(reports: DataFrame) -> DataFrame:
    """The month of each crash's current report, one row per crash."""
    return current_reports(reports, ["CRASH_TS"]).select("CRASH_ID", F.date_format("CRASH_TS", "yyyy-MM").alias("crash_month"))


def with_crash_month(rows: DataFrame, months: DataFrame) -> DataFrame:
    """``rows`` with the month of their crash, ``unknown`` where it has none."""
    # Rows meet a hash table of their partition's months, so wide rows need no sort that may spill.
    return (rows.join(months.hint("shuffle_hash"), "CRASH_ID", "left").select(*rows.columns, "crash_month")
                .fillna(UNKNOWN_MONTH, ["crash_month"]))


def _loads(spark: SparkSession, folder: str) -> list[str]:
    """The finished loads of one extract, oldest first."""
    markers = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/load=*/_SUCCESS")
    found = markers.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(markers)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def _fingerprint(rows: DataFrame, months: DataFrame) -> str:
    """The same text for the same rows and months in any order, repeated rows counted.

    Rows are summed up by crash before they meet their month, so only sums cross the network.
    """
    def sums(df: DataFrame) -> list[Column]:
        # A hash passes over NULLs, so where they stand is hashed too.
        values = [*df.columns, *map(F.isnull, df.columns)]
        return [F.count(F.lit(1)).alias("_n"), *(F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")).alias(f"_sum_{seed}")
                                                 for seed in (1, 2))]

    crashes = with_crash_month(rows.groupBy("CRASH_ID").agg(*sums(rows)), months)
    return crashes.agg(*sums(crashes)).select(F.sha2(F.concat_ws(",", "_n", "_sum_1", "_sum_2"), 256)).first()[0][:32]


def load_store(spark: SparkSession, tables_dir: str, store: str) -> None:
    """Load the six record extracts into ``store``, each only if it changed."""
    months = crash_months(read_table(spark, tables_dir, REPORTS)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name in RECORD_TABLES:
            folder, rows = f"{store.rstrip('/')}/{name}", read_table(spark, tables_dir, name)
            loads, fingerprint = _loads(spark, folder), _fingerprint(rows, months)
            if loads and loads[-1].endswith(fingerprint):
                continue
            # Rebalancing splits a month with many rows over several tasks and keeps small ones in one file.
            (with_crash_month(rows, months).hint("rebalance", "crash_month").write.partitionBy("crash_month")
                 .parquet(f"{folder}/load={len(loads) + 1:06d}-{fingerprint}"))
    finally:
        months.unpersist()


def read_store(spark: SparkSession, store: str, name: str) -> DataFrame:
    """One extract from the store, with its ``crash_month`` as text."""
    path = _loads(spark, f"{store.rstrip('/')}/{name}")[-1]
    found = spark.read.parquet(path).schema
    schema = StructType([StructField(f.name, StringType()) if f.name == "crash_month" else f for f in found])
    return spark.read.schema(schema).parquet(path)


def crash_store_by_month(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Load the store; rows per extract and crash month."""
    store = store or scratch_folder(spark, "crash_store")
    load_store(spark, tables_dir, store)
    counts = [read_store(spark, store, name).groupBy("crash_month").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name.removeprefix("crash_")).alias("table_name"), "crash_month", "rows")
              for name in RECORD_TABLES]
    return reduce(DataFrame.unionAll, counts)


def _month_counts_sql(name: str) -> str:
    return f"""SELECT '{name.removeprefix("crash_")}' AS table_name,
       coalesce(strftime(current.CRASH_TS, '%Y-%m'), '{UNKNOWN_MONTH}') AS crash_month, count(*) AS rows
FROM {name} LEFT JOIN current USING (CRASH_ID) GROUP BY 1, 2"""


CRASH_STORE_BY_MONTH_SQL = f"WITH {CURRENT_SQL}\n" + "\nUNION ALL ".join(map(_month_counts_sql, RECORD_TABLES))
