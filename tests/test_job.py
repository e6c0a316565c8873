"""The batch job: config checks before any read, per-key output folders,
rows written, CSV round trips and malformed-record handling."""

from __future__ import annotations

import json
import os

import pytest

from roadlens.plans import job
from roadlens.sources.csv_io import read_crash_csv, read_csv, replace_csv, write_csv
from tests.conftest import assert_same, duck_rows


def test_all_analyses_write_their_rows(spark, small_dir, scratch_dir):
    out = job.all_analyses_run(spark, small_dir, output_root=scratch_dir)
    got = {r.analysis: r.result_rows for r in out.collect()}
    assert set(got) == set(job.ANALYSES)
    _, male = duck_rows(small_dir, "SELECT count(*) FROM crash_persons WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT = 1")
    assert got["count_male"] == male[0][0]
    assert got["top_5_vehicle_brand"] <= 5 and got["state_with_highest_female_accident"] <= 1
    for key in job.ANALYSES:
        folder = os.path.join(scratch_dir, f"{key}.csv")
        back = spark.read.option("header", "true").csv(folder)
        assert back.count() == got[key]


def test_unknown_key_rejected_before_reading(spark):
    config = {"tables": {"crash_units": "/does/not/exist"}, "output_file_path": {"count_male": "/x"}}
    with pytest.raises(job.JobError, match="unknown"):
        job.run_job(spark, config, ["count_male_crash"])


def test_shared_output_folder_rejected(spark):
    outputs = {"count_2_wheeler_crash": "out/a.csv", "crash_ids_with_no_damage": "out/a.csv"}
    with pytest.raises(job.JobError, match="share"):
        job.check_plan(["count_2_wheeler_crash"], outputs)


def test_cli_exit_codes(tmp_path):
    conf = tmp_path / "c.json"
    conf.write_text(json.dumps({"tables": {}, "output_file_path": {}}))
    assert job.main(["--config", str(conf), "--key", "no_such_key"]) == 2


def test_failure_raises(spark, scratch_dir):
    config = job.folder_config("/does/not/exist", scratch_dir)
    with pytest.raises(Exception):
        job.run_job(spark, config, ["count_male"], echo=False)


def test_csv_round_trip_keeps_text(spark, scratch_dir):
    df = spark.createDataFrame(
        [(1, "01234", "04:43:00", "NA", "POLE, UTILITY", " padded "), (2, None, None, "3", "", "x")],
        "CRASH_ID long, DRVR_ZIP string, PRSN_DEATH_TIME string, DEATH_CNT string, DAMAGED_PROPERTY string, "
        "CHARGE string")
    path = os.path.join(scratch_dir, "persons.csv")
    write_csv(df, path)
    back = read_crash_csv(spark, path).orderBy("CRASH_ID").collect()
    assert back[0].DRVR_ZIP == "01234" and back[0].PRSN_DEATH_TIME == "04:43:00"
    assert back[0].DEATH_CNT is None and back[1].DEATH_CNT == 3      # NA is not a count
    assert back[0].DAMAGED_PROPERTY == "POLE, UTILITY" and back[0].CHARGE == " padded "
    assert back[1].DRVR_ZIP is None
    with pytest.raises(Exception, match="already exists"):
        write_csv(df.limit(1), path)                                    # an existing folder is kept
    assert read_crash_csv(spark, path).count() == 2
    empty = os.path.join(scratch_dir, "empty.csv")
    write_csv(df.limit(0), empty)                                       # empty result still has a header
    assert read_csv(spark, empty).count() == 0
    assert any(open(os.path.join(empty, f)).read().startswith("CRASH_ID") for f in os.listdir(empty)
               if f.endswith(".csv"))


def test_malformed_records_dropped_whatever_is_read(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad.csv")
    with open(path, "w") as fh:
        fh.write("A,B,C\n1,x,2\n2,y\n3,z,4\n4,w,5,6\n5,v,6\n")
    df = read_csv(spark, path)
    assert df.count() == 3
    assert len(df.collect()) == 3
    assert df.select("A").count() == 3


def test_job_from_csv_extracts(spark, small_dir, scratch_dir):
    """The whole job from CSV extracts to CSV results, compared with Parquet."""
    from roadlens.sources.tables import RECORD_TABLES, read_table
    csv_paths = {}
    for name in RECORD_TABLES:
        path = os.path.join(scratch_dir, "in", f"{name}.csv")
        write_csv(read_table(spark, small_dir, name), path)
        csv_paths[name] = path
    from_csv = {"tables": csv_paths, "format": "csv",
                "output_file_path": {k: os.path.join(scratch_dir, "csv_out", k) for k in job.ANALYSES}}
    from_parquet = job.folder_config(small_dir, os.path.join(scratch_dir, "pq_out"))
    assert job.run_job(spark, from_csv, list(job.ANALYSES), echo=False) == \
        job.run_job(spark, from_parquet, list(job.ANALYSES), echo=False)


def test_flat_config_keys_read_csv(spark, small_dir, scratch_dir):
    from roadlens.sources.tables import read_table
    flat = {}
    for key, name in job.FLAT_TABLE_KEYS.items():
        path = os.path.join(scratch_dir, "in", f"{name}.csv")
        write_csv(read_table(spark, small_dir, name), path)
        flat[key] = path
    flat["output_file_path"] = {"count_male": os.path.join(scratch_dir, "out", "count_male_crash.csv")}
    _, male = duck_rows(small_dir, "SELECT count(*) FROM crash_persons WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT = 1")
    assert job.run_job(spark, flat, ["count_male"], echo=False) == {"count_male": male[0][0]}


def test_cli_short_flags(tmp_path):
    conf = tmp_path / "c.json"
    conf.write_text(json.dumps({"units_use": "u.csv", "output_file_path": {}}))
    assert job.main(["-i", str(conf), "-k", "count_male"]) == 2      # no output folder configured


def test_existing_output_folder_is_kept(spark, small_dir, scratch_dir):
    config = job.folder_config(small_dir, scratch_dir) | {"if_exists": "reject"}
    job.run_job(spark, config, ["count_male"], echo=False)
    with pytest.raises(job.JobError, match="already exist"):
        job.run_job(spark, config, ["count_male"], echo=False)


def test_validated_tables_fail_on_null_keys(spark, scratch_dir):
    from roadlens.sources.tables import CrashTables
    path = os.path.join(scratch_dir, "crash_damages.parquet")
    spark.createDataFrame([(1, "NONE"), (None, "FENCE")], "CRASH_ID long, DAMAGED_PROPERTY string").write.parquet(path)
    tables = CrashTables(spark, scratch_dir, validate=True)
    with pytest.raises(Exception, match="NULL in key column CRASH_ID"):
        tables["crash_damages"].collect()
    assert CrashTables(spark, scratch_dir)["crash_damages"].count() == 2


def test_a_second_run_replaces_the_result(spark, small_dir, scratch_dir):
    config = job.folder_config(small_dir, scratch_dir)
    key = "top_vehicle_contributing_to_injuries"
    folder = config["output_file_path"][key]
    for _ in range(2):
        job.run_job(spark, config, [key], echo=False)
        assert spark.read.option("header", "true").csv(folder).count() == 10


def test_no_old_row_is_left_after_an_empty_result(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "result.csv")
    plain = spark.read.option("header", "true")
    replace_csv(spark.range(100).repartition(4), folder)
    replace_csv(plain.csv(folder).where("id < 7"), folder)             # reads what it replaces
    assert sorted(int(r.id) for r in plain.csv(folder).collect()) == list(range(7))
    replace_csv(spark.range(100).where("id < 0"), folder)
    assert plain.csv(folder).columns == ["id"] and plain.csv(folder).count() == 0
    assert os.path.exists(os.path.join(folder, "_SUCCESS"))
    earlier = os.path.join(folder, "_earlier")
    assert sorted(plain.csv(os.path.join(earlier, run)).count() for run in os.listdir(earlier)
                  if os.listdir(os.path.join(earlier, run))) == [7, 100]


def test_a_folder_with_other_files_is_refused(spark, small_dir, scratch_dir):
    config = job.folder_config(small_dir, scratch_dir)
    folder = config["output_file_path"]["count_male"]
    write_csv(spark.range(3), folder)
    with pytest.raises(job.JobError, match="already exist"):
        job.run_job(spark, config, ["count_male"], echo=False)
    with pytest.raises(FileExistsError):
        replace_csv(spark.range(5), folder)
    assert read_csv(spark, folder).count() == 3


def test_rerun_on_corrected_extracts(spark, sf_dir):
    out = job.corrected_extract_rerun(spark, sf_dir)
    assert_same(out, sf_dir, job.CORRECTED_EXTRACT_RERUN_SQL)
    assert any(row.final_rows < row.first_rows for row in out.collect())
