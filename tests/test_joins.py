"""Joins of growing tables stay spread over the cluster: none is broadcast
through the driver, however small Spark takes the compressed tables to be."""

from __future__ import annotations

import pytest

from roadlens.plans import analyses, estimates, job, linkage, models, profiles, reports
from roadlens.sources.tables import PERSONS, UNITS, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    estimates.approx_age_quantiles_by_body_style_from,
    linkage.endorsement_mix_by_licence_type_from,
    reports.restraint_use_trend_from,
    profiles.unit_severity_by_damage_level_from,
    profiles.zip_alcohol_share_from,
    profiles.licence_class_by_body_style_from,
    analyses.ethnicity_by_body_style_from,
], ids=lambda q: q.__name__)
def test_nothing_is_broadcast(spark, sf_dir, query):
    plan = _plan(query(spark, sf_dir))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_rows_of_voided_crashes_go_without_a_broadcast(spark, sf_dir):
    for rows in job.live_tables(spark, sf_dir).values():
        plan = _plan(rows)
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_model_rows_are_joined_without_a_broadcast(spark, sf_dir):
    plan = _plan(models.severe_injury_rows(read_table(spark, sf_dir, UNITS), read_table(spark, sf_dir, PERSONS)))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
