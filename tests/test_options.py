"""Test jobs with non-default parameters against hand-calculated results."""

from collections import Counter
from datetime import date

import pytest

from tests.support import (
    run_job_with_sql_parameters,
    at,
    cause,
    certificate,
    place,
    collect_row_counts,
)
from vitalsheets.indicators.causes import cause_combinations, leading_causes
from vitalsheets.indicators.groups import monthly_group_deaths
from vitalsheets.indicators.hospitals import deaths_after_discharge
from vitalsheets.periods import Period
from vitalsheets.plans.catalogues import HOSPITAL_CATALOGUE, prefix_rules
from vitalsheets.quality.catalogues import catalogue_overlap
from vitalsheets.registry.clinics import clinic_at_death


@pytest.fixture
def three_deaths(extract_of):
    death_dates = {1: "2023-01-10", 2: "2024-01-10", 3: "2024-01-20"}
    codes = [(1, "J44.1"), (1, "I21.0"), (2, "J44.1"), (2, "I21.0"), (3, "J45")]
    return extract_of(
        cert=[
            certificate(cert_id, date_death=at(day))
            for cert_id, day in death_dates.items()
        ],
        death_cause=[cause(cert_id, 1, mkb) for cert_id, mkb in codes],
        death_content=[place(cert_id) for cert_id in death_dates],
        registration=[
            {
                "pid": 1,
                "register_purpose_id": 100961855,
                "lpu_reg_name": "Участок",
                "begin_date": at("2020-01-01"),
                "end_date": at("2025-06-01"),
            }
        ],
        medcard=[{"id": 1, "agent": 1}],
        hosp_history=[
            {
                "id": 7,
                "patient": 1,
                "hosp_result": 92094101,
                "date_out": at("2022-11-01"),
            }
        ],
    )


def test_monthly_deaths_with_custom_catalogue_and_period(spark, three_deaths):
    period = Period(date(2023, 1, 1), date(2024, 2, 29))
    monthly_df = run_job_with_sql_parameters(
        monthly_group_deaths,
        spark,
        three_deaths,
        catalogue={"lungs": prefix_rules("J")},
        period=period,
    )
    actual = sorted(monthly_df.drop("report_id").collect())
    assert len(actual) == 14
    assert actual[-2:] == [
        (date(2024, 1, 1), 2, 2, 1, 2.0),
        (date(2024, 2, 1), 0, 2, 1, 2.0),
    ]


def test_empty_period_returns_no_months(spark, three_deaths):
    empty_period = Period.default(date(2024, 1, 15))
    assert run_job_with_sql_parameters(
        monthly_group_deaths,
        spark,
        three_deaths,
        catalogue=HOSPITAL_CATALOGUE,
        period=empty_period,
    ).isEmpty()


def test_catalogue_overlap_for_standard_groups(spark, three_deaths):
    result_df = catalogue_overlap(spark, three_deaths, catalogue=HOSPITAL_CATALOGUE)
    assert collect_row_counts(result_df, "report_a", "report_b", "jaccard") == Counter(
        [
            ("I21_stac_pd", "J00-J98_stac_pd", 2 / 3),
            ("I21_stac_pd", "J44,J47_stac_pd", 1),
            ("J00-J98_stac_pd", "J44,J47_stac_pd", 2 / 3),
            ("J00-J98_stac_pd", "J45,J46_stac_pd", 1 / 3),
        ]
    )


def test_leading_causes_break_ties_by_lowest_category(spark, three_deaths):
    actual = collect_row_counts(
        leading_causes(spark, three_deaths, top=1),
        "death_year",
        "category",
        "proportion",
    )
    assert actual == Counter([(2023, "J44", 1), (2024, "J44", 0.5)])


def test_cause_combinations_with_lower_threshold(spark, three_deaths):
    (row,) = cause_combinations(spark, three_deaths, at_least=2).collect()
    assert tuple(row) == ("I21+J44", 2, 2, pytest.approx(1.5))


def test_registration_is_included_once_end_date_is_reached(spark, three_deaths):
    for run_day, clinic in ((date(2025, 5, 31), None), (date(2025, 6, 1), "Участок")):
        result_df = run_job_with_sql_parameters(
            clinic_at_death, spark, three_deaths, run_day=run_day
        ).where("cert_id = 1")
        assert collect_row_counts(result_df, "clinic") == Counter([(clinic,)])


def test_deaths_after_discharge_with_longer_window(spark, three_deaths):
    result_df = deaths_after_discharge(spark, three_deaths, within_days=90)
    assert collect_row_counts(result_df) == Counter([(1, 7, None, 70)])
