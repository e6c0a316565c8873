"""Charge-file line parsing: DuckDB SQL over the delivered lines, hand-made
dirty lines, and the write of charges plus quarantine."""

from __future__ import annotations

import datetime as dt
import os

from roadlens.sources import charge_files as C
from tests.conftest import assert_same, data_root

SCHEMA = "FILE_NAME string, LINE_NBR long, LINE string, RECEIVED_TS timestamp_ntz"


def test_matches_sql(spark, sf_dir):
    assert_same(C.charge_file_parse_from(spark, sf_dir), sf_dir, C.CHARGE_FILE_PARSE_SQL)


def test_matches_sql_on_odd_rows(spark):
    odd = os.path.join(data_root(), "odd")
    assert_same(C.charge_file_parse_from(spark, odd), odd, C.CHARGE_FILE_PARSE_SQL)


def test_dirty_lines(spark, scratch_dir):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 5)
    # Lines made up for the test, several deliberately malformed.
    lines = [
        "﻿crash_id,unit_nbr,prsn_nbr,charge,citation_nbr",       # header with byte-order mark
        '14000001,1,1,"SPEEDING, 15 OVER",C1',                         # quoted comma
        '14000002,2,1,"DISPLAYED ""FICTITIOUS"" PLATE",',              # doubled quotes, empty citation
        " 14000003 ,1,1,DWI,C3",                                       # spaces around a number
        "",                                                            # empty line: skipped
        "14000004,1,1",                                                # too few fields
        "14000005,1,1,A,B,C",                                          # too many fields
        "CR123,1,1,DWI,C6",                                            # non-numeric crash id
        '14000007,1,1,"UNTERMINATED,C7',                               # unterminated quote
        "99999999999999999999,1,1,X,C8",                               # does not fit 64 bits
        "14000009,1,1,,C9",                                            # empty charge is NULL
        '14000010,1,1,DROVE "FAST" TODAY,C1',                          # balanced quotes within a field
        '14000011,1,1,DROVE "FAST TODAY,C1',                           # unbalanced quote within a field
    ]
    rows = [("f.csv", i + 1, text, t1) for i, text in enumerate(lines)]
    rows += [("f.csv", i + 1, text, t2) for i, text in enumerate(lines)]   # redelivered file
    df = spark.createDataFrame(rows, SCHEMA)
    classified = C.classify_lines(df)
    good = {r.LINE_NBR: r for r in C.parsed_charges(classified).collect()}
    bad = {r.LINE_NBR for r in C.quarantined_lines(classified).collect()}
    assert set(good) == {2, 3, 4, 11, 12}
    assert good[12].CHARGE == 'DROVE "FAST" TODAY'
    assert bad == {6, 7, 8, 9, 10, 13}
    assert good[2].CHARGE == "SPEEDING, 15 OVER"
    assert good[3].CHARGE == 'DISPLAYED "FICTITIOUS" PLATE' and good[3].CITATION_NBR is None
    assert good[4].CRASH_ID == 14000003
    assert good[11].CHARGE is None

    counts = C.write_parsed_charges(df, os.path.join(scratch_dir, "charges"), os.path.join(scratch_dir, "quarantine"))
    assert counts == {"charges": 5, "quarantined": 6}
    assert spark.read.parquet(os.path.join(scratch_dir, "quarantine")).count() == 6


def test_long_quoted_narrative(spark):
    narrative = "FAILED TO CONTROL SPEED, " + "DEBRIS FENCE POLE " * 3000
    df = spark.createDataFrame([("g.csv", 2, f'14000001,1,1,"{narrative}",C1', dt.datetime(2024, 1, 1))], SCHEMA)
    out = C.charge_file_parse(df).collect()
    assert len(out) == 1 and out[0].CHARGE == narrative
