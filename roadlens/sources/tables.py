"""Crash extracts: names, keys, loading and copy removal.

Tables are stored one per Parquet dataset named ``<table>.parquet`` below a
folder.  Loading is lazy: a DataFrame is created on first use and nothing is
read until an action runs, so each query scans only the tables and columns it
needs (Catalyst prunes columns and pushes filters into the Parquet reader).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNITS = "crash_units"
PERSONS = "crash_persons"
CHARGES = "crash_charges"
ENDORSEMENTS = "crash_endorsements"
RESTRICTIONS = "crash_restrictions"
DAMAGES = "crash_damages"
REPORTS = "crash_reports"
CHARGE_LINES = "charge_lines"

# The six record extracts a crash analysis run loads.
RECORD_TABLES = (UNITS, PERSONS, CHARGES, ENDORSEMENTS, RESTRICTIONS, DAMAGES)

# Columns that identify a row; rows equal on these are exact copies of one
# another, so distinct rows of the key and any other columns are the distinct
# rows of the table.
COPY_KEYS: dict[str, tuple[str, ...]] = {
    UNITS: ("CRASH_ID", "UNIT_NBR"),
    PERSONS: ("CRASH_ID", "UNIT_NBR", "PRSN_NBR"),
    REPORTS: ("SUBMISSION_ID",),
}

# Columns that may never be NULL in each extract.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    UNITS: ("CRASH_ID", "UNIT_NBR"),
    PERSONS: ("CRASH_ID", "UNIT_NBR", "PRSN_NBR"),
    CHARGES: ("CRASH_ID", "UNIT_NBR", "PRSN_NBR"),
    ENDORSEMENTS: ("CRASH_ID", "UNIT_NBR"),
    RESTRICTIONS: ("CRASH_ID", "UNIT_NBR"),
    DAMAGES: ("CRASH_ID",),
    REPORTS: ("SUBMISSION_ID", "CRASH_ID", "RPT_VERSION", "RPT_STATUS",
              "CRASH_TS", "RECEIVED_TS"),
    CHARGE_LINES: ("FILE_NAME", "LINE_NBR", "LINE", "RECEIVED_TS"),
}


def table_path(tables_dir: str, name: str) -> str:
    """Where extract ``name`` lives below ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read one extract stored as Parquet."""
    return spark.read.parquet(table_path(tables_dir, name))


def require_not_null(df: DataFrame, columns: Iterable[str], table: str) -> DataFrame:
    """Make the plan fail at run time when a key column holds NULL.

    The check is a ``raise_error`` expression evaluated inside the scan's
    code-generated stage, so it costs no extra pass over the data.
    """
    replaced = {}
    for name in columns:
        if name in df.columns:
            replaced[name] = F.when(
                F.col(name).isNull(),
                F.raise_error(F.lit(f"{table}: NULL in key column {name}")),
            ).otherwise(F.col(name))
    return df.withColumns(replaced) if replaced else df


def distinct_rows(df: DataFrame, table: str | None = None, *columns: str) -> DataFrame:
    """Remove exact repeated rows.

    For a table with a copy key, name the ``columns`` that the query needs: the
    result has them and the key.  As all of them are grouping columns,
    later filters reach the scan and no column needs a sort to be carried along.
    Other tables compare whole rows.
    """
    keys = COPY_KEYS.get(table or "")
    return df.select(*dict.fromkeys((*keys, *columns))).distinct() if keys else df.distinct()


class CrashTables(Mapping[str, DataFrame]):
    """Lazy name -> DataFrame mapping over a folder or explicit paths.

    ``CrashTables(spark, tables_dir)`` reads ``<tables_dir>/<name>.parquet``;
    ``CrashTables(spark, paths={name: path}, fmt="csv")`` binds configured
    files instead.  A table is opened on first access only.
    """

    def __init__(self, spark: SparkSession, tables_dir: str | None = None,
                 paths: Mapping[str, str] | None = None, fmt: str = "parquet",
                 validate: bool = False):
        if tables_dir is None and paths is None:
            raise ValueError("give tables_dir or paths")
        self.spark = spark
        self.tables_dir = tables_dir
        self.paths = dict(paths or {})
        self.fmt = fmt
        self.validate = validate
        self._cache: dict[str, DataFrame] = {}

    def _names(self) -> list[str]:
        if self.paths:
            return list(self.paths)
        return list(RECORD_TABLES) + [REPORTS, CHARGE_LINES]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.paths:
                if name not in self.paths:
                    raise KeyError(name)
                path = self.paths[name]
            else:
                path = table_path(self.tables_dir, name)
            if self.fmt == "csv":
                from roadlens.sources.csv_io import read_crash_csv
                df = read_crash_csv(self.spark, path, name)
            else:
                df = self.spark.read.format(self.fmt).load(path)
            if self.validate:
                df = require_not_null(df, REQUIRED_COLUMNS.get(name, ()), name)
            self._cache[name] = df
        return self._cache[name]

    def __iter__(self):
        return iter(self._names())

    def __len__(self) -> int:
        return len(self._names())
