"""The batch job: run one crash analysis by key, or all eight, from a config.

Config (JSON)::

    {
      "tables": {"crash_units": "path", "crash_persons": "path", ...},
      "format": "parquet" | "csv",
      "output_file_path": {"count_male": "out/count_male_crash.csv", ...},
      "if_exists": "replace" | "reject"
    }

Keys are the established analysis keys.  A run replaces the results of earlier
runs in the same folders; their files are kept in ``_earlier`` inside each
folder.  Unknown keys, two keys sharing an output folder and output folders that
hold anything else are rejected before any table is read; with ``"if_exists":
"reject"`` so is every folder that exists.  Every analysis writes its result as
CSV with a header and prints its answer, and any failure makes the process exit
non-zero.  Usage::

    python -m roadlens.plans.job --config conf.json --key top_5_vehicle_brand
    spark-submit --py-files roadlens.zip roadlens/plans/job.py --config conf.json --all
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from roadlens.operators.joins import join_growing
from roadlens.plans import analyses as A
from roadlens.plans.reports import CURRENT_SQL, voided_crashes
from roadlens.session import build_session, scratch_folder
from roadlens.sources.csv_io import is_replaceable, read_result, replace_csv, write_csv
from roadlens.sources.tables import (
    CHARGES, DAMAGES, ENDORSEMENTS, PERSONS, RECORD_TABLES, REPORTS, RESTRICTIONS, UNITS, CrashTables, read_table,
    table_path,
)


@dataclass(frozen=True)
class Analysis:
    """One analysis: how to build its result table and derive its answer."""
    key: str
    build: Callable[[Mapping[str, DataFrame]], DataFrame]
    answer: Callable[[DataFrame], object]
    question: str


def _count(df: DataFrame) -> int:
    return df.count()


def _first_value(column: str):
    def pick(df: DataFrame):
        row = df.select(column).first()
        return None if row is None else row[0]
    return pick


def _values(column: str):
    # Bounded results (at most 15 rows) are collected for printing.
    return lambda df: [r[0] for r in df.select(column).collect()]


def _rows(df: DataFrame):
    return [tuple(r) for r in df.collect()]


ANALYSES: dict[str, Analysis] = {a.key: a for a in (
    Analysis("count_male", lambda t: A.male_fatality_rows(t[PERSONS]), _count,
             "Person rows of males killed (DEATH_CNT exactly 1)"),
    Analysis("count_2_wheeler_crash", lambda t: A.motorcycle_unit_rows(t[UNITS]), _count,
             "Unit rows whose body style is a motorcycle"),
    Analysis("state_with_highest_female_accident", lambda t: A.top_female_licence_state(t[PERSONS]),
             _first_value("DRVR_LIC_STATE_ID"), "Licence state appearing most among female persons"),
    Analysis("top_vehicle_contributing_to_injuries", lambda t: A.casualty_make_band(t[UNITS]),
             _values("VEH_MAKE_ID"), "Makes ranked 6th to 15th by units with injuries or deaths"),
    Analysis("top_ethnic_user_group_crash_for_each_body_style",
             lambda t: A.ethnicity_by_body_style(t[UNITS], t[PERSONS]), _rows,
             "Body style and ethnicity pairs meeting in a crash"),
    Analysis("top_5_zip_codes_with_alcohols_as_reason_for_crash",
             lambda t: A.top_alcohol_zips(t[UNITS], t[PERSONS]), _values("DRVR_ZIP"),
             "Driver zips with most unit-person pairs in alcohol crashes"),
    Analysis("crash_ids_with_no_damage", lambda t: A.insured_undamaged_crash_rows(t[DAMAGES], t[UNITS]), _count,
             "Crashes with an insured unit at damage level 4+ and no property damage"),
    Analysis("top_5_vehicle_brand", lambda t: A.top_speeding_makes(t[CHARGES], t[ENDORSEMENTS], t[UNITS]),
             _values("VEH_MAKE_ID"), "Makes with most speeding combinations in top colours and states"),
)}


class JobError(RuntimeError):
    pass


# Flat config keys naming one extract each, as existing job configs write
# them; such configs point at CSV files.
FLAT_TABLE_KEYS = {
    "charge_use": CHARGES, "damages_use": DAMAGES, "endorse_use": ENDORSEMENTS,
    "primary_person_use": PERSONS, "restrict_use": RESTRICTIONS, "units_use": UNITS,
}


def normalise_config(config: Mapping) -> dict:
    """Accept ``{"tables": {...}}`` or the flat per-extract keys (CSV)."""
    if "tables" in config:
        return dict(config)
    tables = {FLAT_TABLE_KEYS[k]: v for k, v in config.items() if k in FLAT_TABLE_KEYS}
    return {"tables": tables, "format": config.get("format", "csv"),
            "output_file_path": dict(config.get("output_file_path", {})), "if_exists": config.get("if_exists", "replace")}


def check_plan(keys: list[str], outputs: Mapping[str, str]) -> None:
    """Reject unknown keys, missing outputs and shared output folders, before any read."""
    unknown = [k for k in keys if k not in ANALYSES]
    if unknown:
        raise JobError(f"unknown analysis key(s): {', '.join(unknown)}; known: {', '.join(ANALYSES)}")
    missing = [k for k in keys if k not in outputs]
    if missing:
        raise JobError(f"no output folder configured for: {', '.join(missing)}")
    seen: dict[str, str] = {}
    for key in keys:
        path = outputs[key].rstrip("/")
        if path in seen:
            raise JobError(f"keys {seen[path]} and {key} share the output folder {path}")
        seen[path] = key
    for key, path in outputs.items():
        p = path.rstrip("/")
        if key not in keys and p in seen:
            raise JobError(f"keys {seen[p]} and {key} share the output folder {p}")


def run_analysis(tables: Mapping[str, DataFrame], key: str, output_path: str,
                 write: Callable[[DataFrame, str], object] = write_csv) -> tuple[object, int]:
    """Write one analysis's result table and return (answer, rows written).

    The result is persisted while it is written and the answer derived, so
    the analysis runs once.
    """
    analysis = ANALYSES[key]
    result = analysis.build(tables).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write(result, output_path)
        rows = result.count()
        return analysis.answer(result), rows
    finally:
        result.unpersist()


def _existing(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def run_job(spark: SparkSession, config: Mapping, keys: list[str], echo: bool = True) -> dict[str, int]:
    """Run ``keys`` from ``config``; return rows written per key.

    Output folders that may not be written to are named in one error before any
    table is read.
    """
    config = normalise_config(config)
    outputs = config.get("output_file_path", {})
    check_plan(keys, outputs)
    replace = config.get("if_exists", "replace") == "replace"
    taken = [outputs[k] for k in keys
             if (not is_replaceable(spark, outputs[k]) if replace else _existing(spark, outputs[k]))]
    if taken:
        raise JobError(f"output folder(s) already exist, choose new ones: {', '.join(taken)}")
    tables = CrashTables(spark, paths=config["tables"], fmt=config.get("format", "parquet"))
    for name in RECORD_TABLES:
        if name not in config["tables"]:
            raise JobError(f"table {name} is not configured")
        tables[name]  # bind all six extracts, restrictions included
    return write_results(tables, outputs, keys, replace_csv if replace else write_csv, echo)


def write_results(tables: Mapping[str, DataFrame], outputs: Mapping[str, str], keys: Iterable[str],
                  write: Callable[[DataFrame, str], object] = replace_csv, echo: bool = False) -> dict[str, int]:
    """Run analyses over ``tables`` into their folders; return rows written per key."""
    written = {}
    for key in keys:
        answer, written[key] = run_analysis(tables, key, outputs[key], write)
        if echo:
            print(f"{ANALYSES[key].question}: {answer}")
    return written


def folder_config(tables_dir: str, output_root: str) -> dict:
    """A config reading the Parquet extracts of a folder and writing below ``output_root``."""
    return {
        "tables": {n: table_path(tables_dir, n) for n in RECORD_TABLES},
        "format": "parquet",
        "output_file_path": {k: f"{output_root}/{k}.csv" for k in ANALYSES},
    }


def all_analyses_run(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Run all eight analyses into one output folder each; rows written per key."""
    root = output_root or scratch_folder(spark, "analyses")
    written = run_job(spark, folder_config(tables_dir, root), list(ANALYSES), echo=False)
    return spark.createDataFrame([(k, int(v)) for k, v in written.items()], "analysis string, result_rows bigint")


def analysis_by_key(spark: SparkSession, tables_dir: str, key: str = "top_5_vehicle_brand",
                    output_root: str | None = None) -> DataFrame:
    """Run one analysis by key and return its result table as written."""
    root = output_root or scratch_folder(spark, "analysis")
    config = folder_config(tables_dir, root)
    run_job(spark, config, [key], echo=False)
    return spark.read.option("header", "true").csv(config["output_file_path"][key])


def live_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The record extracts without the rows of voided crashes."""
    voided = voided_crashes(read_table(spark, tables_dir, REPORTS))
    return {name: join_growing(read_table(spark, tables_dir, name), voided, "CRASH_ID", "left_anti") for name in RECORD_TABLES}


def corrected_extract_rerun(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Run all analyses, then again without voided crashes into the same folders.

    Returns the rows found in each result folder after the first and after the
    second run.
    """
    root = output_root or scratch_folder(spark, "corrected")
    config = folder_config(tables_dir, root)
    outputs = config["output_file_path"]

    def found() -> dict[str, int]:
        return {key: read_result(spark, folder).count() for key, folder in outputs.items()}

    run_job(spark, config, list(ANALYSES), echo=False)
    first = found()
    write_results(live_tables(spark, tables_dir), outputs, ANALYSES)
    final = found()
    return spark.createDataFrame([(key, first[key], final[key]) for key in ANALYSES],
                                 "analysis string, first_rows bigint, final_rows bigint")


def _rows_of(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


# Rows each analysis writes: the selected rows, the one-row or banded tables,
# and one row per qualifying crash for the damage count.
ALL_ANALYSES_RUN_SQL = f"""
SELECT 'count_male' AS analysis, (SELECT n FROM ({A.MALE_FATALITY_COUNT_SQL})) AS result_rows
UNION ALL SELECT 'count_2_wheeler_crash', (SELECT n FROM ({A.MOTORCYCLE_UNIT_COUNT_SQL}))
UNION ALL SELECT 'state_with_highest_female_accident', {_rows_of(A.TOP_FEMALE_LICENCE_STATE_SQL)}
UNION ALL SELECT 'top_vehicle_contributing_to_injuries', {_rows_of(A.CASUALTY_MAKE_BAND_SQL)}
UNION ALL SELECT 'top_ethnic_user_group_crash_for_each_body_style', {_rows_of(A.ETHNICITY_BY_BODY_STYLE_SQL)}
UNION ALL SELECT 'top_5_zip_codes_with_alcohols_as_reason_for_crash', {_rows_of(A.TOP_ALCOHOL_ZIPS_SQL)}
UNION ALL SELECT 'crash_ids_with_no_damage', (SELECT n FROM ({A.INSURED_UNDAMAGED_CRASH_COUNT_SQL}))
UNION ALL SELECT 'top_5_vehicle_brand', {_rows_of(A.TOP_SPEEDING_MAKES_SQL)}
"""



def _without_voided(sql: str) -> str:
    """``sql`` over the record tables without the rows of voided crashes."""
    for name in RECORD_TABLES:
        sql = sql.replace(name, f"live_{name}")
    live = ", ".join(f"live_{name} AS (SELECT * FROM {name} WHERE CRASH_ID NOT IN (SELECT CRASH_ID FROM voided))"
                     for name in RECORD_TABLES)
    return f"WITH {CURRENT_SQL}, voided AS (SELECT CRASH_ID FROM cur WHERE upper(RPT_STATUS) = 'VOID'), {live} {sql}"


CORRECTED_EXTRACT_RERUN_SQL = f"""
SELECT analysis, f.result_rows AS first_rows, s.result_rows AS final_rows
FROM ({ALL_ANALYSES_RUN_SQL}) f JOIN ({_without_voided(ALL_ANALYSES_RUN_SQL)}) s USING (analysis)
"""


def all_analyses_run_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_analyses_run(spark, tables_dir)


def analysis_by_key_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis_by_key(spark, tables_dir)


def main(argv: list[str] | None = None) -> int:
    """Command line: exit 0 on success, 2 on a configuration error, 1 when an analysis fails."""
    parser = argparse.ArgumentParser(description="Run crash analyses from a config file.")
    parser.add_argument("-i", "--config", "--inp_config", dest="config", default="config/config.json",
                        help="JSON config with tables and output folders")
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("-k", "--key", action="append", help="analysis key (repeatable)")
    group.add_argument("--all", action="store_true", help="run all eight analyses")
    args = parser.parse_args(argv)
    with open(args.config) as fh:
        config = normalise_config(json.load(fh))
    keys = list(ANALYSES) if args.all else args.key
    try:
        check_plan(keys, config.get("output_file_path", {}))
    except JobError as err:
        print(f"error: {err}", file=sys.stderr)
        return 2
    spark = build_session("roadlens-job")
    try:
        run_job(spark, config, keys)
        return 0
    except JobError as err:
        print(f"error: {err}", file=sys.stderr)
        return 2
    except Exception as err:
        print(f"error: analysis failed: {err}", file=sys.stderr)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
