"""Profile and linkage queries against DuckDB SQL over the same tables, on
regular and odd (NULLs, repeats, repeated keys) inputs."""

from __future__ import annotations

import os

import pytest

from roadlens.plans import linkage as K
from roadlens.plans import profiles as R
from tests.conftest import assert_same, data_root

CASES = [
    (R.casualties_by_make_from, R.CASUALTIES_BY_MAKE_SQL),
    (R.motorcycle_units_by_make_from, R.MOTORCYCLE_UNITS_BY_MAKE_SQL),
    (R.makes_without_casualties_from, R.MAKES_WITHOUT_CASUALTIES_SQL),
    (R.make_frequency_rank_from, R.MAKE_FREQUENCY_RANK_SQL),
    (R.top_colour_per_make_from, R.TOP_COLOUR_PER_MAKE_SQL),
    (R.colour_frequency_top10_from, R.COLOUR_FREQUENCY_TOP10_SQL),
    (R.vin_repeat_vehicles_from, R.VIN_REPEAT_VEHICLES_SQL),
    (R.body_style_fatality_rank_from, R.BODY_STYLE_FATALITY_RANK_SQL),
    (R.max_damage_level_histogram_from, R.MAX_DAMAGE_LEVEL_HISTOGRAM_SQL),
    (R.insured_damage_crashes_by_level_from, R.INSURED_DAMAGE_CRASHES_BY_LEVEL_SQL),
    (R.person_bac_typed_from, R.PERSON_BAC_TYPED_SQL),
    (R.restraint_severity_matrix_from, R.RESTRAINT_SEVERITY_MATRIX_SQL),
    (R.age_band_casualties_from, R.AGE_BAND_CASUALTIES_SQL),
    (R.alcohol_result_by_age_band_from, R.ALCOHOL_RESULT_BY_AGE_BAND_SQL),
    (R.bac_over_limit_persons_from, R.BAC_OVER_LIMIT_PERSONS_SQL),
    (R.female_driver_crashes_by_state_from, R.FEMALE_DRIVER_CRASHES_BY_STATE_SQL),
    (R.motorcycle_helmet_fatality_rate_from, R.MOTORCYCLE_HELMET_FATALITY_RATE_SQL),
    (R.zip_alcohol_share_from, R.ZIP_ALCOHOL_SHARE_SQL),
    (R.licence_class_by_body_style_from, R.LICENCE_CLASS_BY_BODY_STYLE_SQL),
    (R.make_adjusted_deaths_from, R.MAKE_ADJUSTED_DEATHS_SQL),
    (R.unit_person_pairs_from, R.UNIT_PERSON_PAIRS_SQL),
    (R.charge_category_counts_from, R.CHARGE_CATEGORY_COUNTS_SQL),
    (R.citation_reuse_from, R.CITATION_REUSE_SQL),
    (R.plate_state_offence_rank_from, R.PLATE_STATE_OFFENCE_RANK_SQL),
    (R.unit_severity_by_damage_level_from, R.UNIT_SEVERITY_BY_DAMAGE_LEVEL_SQL),
    (R.make_speeding_share_from, R.MAKE_SPEEDING_SHARE_SQL),
    (R.helmet_use_by_age_band_from, R.HELMET_USE_BY_AGE_BAND_SQL),
    (R.multi_offence_drivers_from, R.MULTI_OFFENCE_DRIVERS_SQL),
    (R.vin_make_conflicts_from, R.VIN_MAKE_CONFLICTS_SQL),
    (K.crash_summary_from, K.CRASH_SUMMARY_SQL),
    (K.crash_size_distribution_from, K.CRASH_SIZE_DISTRIBUTION_SQL),
    (K.orphan_person_rows_from, K.ORPHAN_PERSON_ROWS_SQL),
    (K.unit_charge_counts_from, K.UNIT_CHARGE_COUNTS_SQL),
    (K.alcohol_units_without_dwi_charge_from, K.ALCOHOL_UNITS_WITHOUT_DWI_CHARGE_SQL),
    (K.restricted_driver_charges_from, K.RESTRICTED_DRIVER_CHARGES_SQL),
    (K.endorsement_mix_by_licence_type_from, K.ENDORSEMENT_MIX_BY_LICENCE_TYPE_SQL),
    (K.extract_quality_report_from, K.EXTRACT_QUALITY_REPORT_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, query, sql):
    odd = os.path.join(data_root(), "odd")
    assert_same(query(spark, odd), odd, sql)
