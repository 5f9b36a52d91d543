"""Test line list output using certificates that each exercise one business rule."""

from collections import Counter
from dataclasses import replace
from datetime import date

import pytest

from tests.support import (
    RUN_DAY,
    run_job_with_sql_parameters,
    at,
    cause,
    certificate,
    place,
    write_extract,
)
from vitalsheets.periods import Period
from vitalsheets.plans.catalogues import Rule, as_labelled, condition, prefix_rules
from vitalsheets.plans.columns import COMMON_COLUMNS, STANDARD_LABELS
from vitalsheets.plans.forms import HOSPITAL_FORM, STANDARD_FORMS
from vitalsheets.plans.line_lists import format_dates, build_line_lists
from vitalsheets.plans.populations import Population
from vitalsheets.reports.ad_hoc import diagnosis_line_list
from vitalsheets.sources.extract import Extract

STROKE = "I63,I65,I66_stac_pd"
LABELLED_FORM = replace(
    HOSPITAL_FORM, name="labelled", catalogue=as_labelled(HOSPITAL_FORM.catalogue)
)

CERTIFICATES = [
    *(
        certificate(number)
        for number in (1, 2, 3, 4, 5, 10, 11, 12, 13, 20, 40, 41, 42)
    ),
    certificate(21, c_num_char="N20", agent=20),
    certificate(22, c_num_char="N20", agent=20, date_death=at("2024-03-10 13:00")),
    certificate(30, sex=None),
    certificate(31, sex=0, birthdate=at("1969-03-11")),
    certificate(32, sex=0, birthdate=at("1969-03-10")),
    certificate(33, birthdate=at("1964-03-11"), full_years=60),
    certificate(50, date_death=at("2024-11-30 23:59:59")),
    certificate(51, date_death=at("2024-12-01")),
    certificate(52, c_kind=3),
]
CAUSES = [
    *(
        cause(number, 1, mkb)
        for number, mkb in enumerate(["I60", "I60.0", "I66.9", "I67", "i60.1"], 1)
    ),
    cause(10, 1, "I63.1"),
    cause(10, 2, "J10"),
    cause(11, 1, "J10"),
    cause(11, 4, "I65.2"),
    cause(12, 4, "I65.0"),
    cause(13, 1, None),
    cause(13, 9, "I66.0"),
    cause(20, 1, "K70.3", disease="б", period_text="10"),
    cause(21, 1, "K70.1", disease="а", period_text="9"),
    cause(21, 5, "E11"),
    cause(22, 1, "K70.0"),
    *(cause(number, 2, "J44.1") for number in (30, 31, 32, 33, 41, 42, 50, 51, 52)),
    cause(40, 1, "I21.0"),
    cause(40, 2, "J45"),
]
REGISTRATIONS = [
    ("open", "2020-01-01", None),
    ("closed five days before", "2020-01-01", "2024-03-05 00:00"),
    ("closed six days before", "2020-01-01", "2024-03-04 23:59"),
    ("closed on the run day", "2020-01-01", "2024-12-16 23:00"),
    ("closing in the future", "2020-01-01", "2024-12-17 00:00"),
    ("begun just before", "2024-03-10 11:59", None),
    ("begun at the death", "2024-03-10 12:00", None),
]
ADDRESSES = [
    (0, None, None, "oldest"),
    (0, date(2020, 1, 1), date(2024, 3, 10), "a"),
    (0, date(2020, 1, 1), None, "b"),
    (0, date(2023, 1, 1), date(2024, 3, 9), "ended"),
    (1, date(2024, 3, 10), None, "moved"),
    (1, date(2024, 3, 11), None, "too late"),
]


@pytest.fixture(scope="module")
def cases(tmp_path_factory):
    return write_extract(
        tmp_path_factory.mktemp("cases"),
        cert=CERTIFICATES,
        death_cause=CAUSES,
        death_content=[*(place(row["id"]) for row in CERTIFICATES), place(33, "4")],
        facility=[{"id": 1, "fullname": "Первая"}, {"id": 2, "fullname": "Вторая"}],
        registration=[
            {
                "pid": 41,
                "register_purpose_id": 100961855,
                "lpu_reg_name": name,
                "begin_date": at(begin),
                "end_date": end and at(end),
            }
            for name, begin, end in REGISTRATIONS
        ],
        address=[
            {
                "agent": 42,
                "kind": kind,
                "begin_date": begin,
                "end_date": end,
                "short_text": text,
                "full_text": text.upper(),
            }
            for kind, begin, end, text in ADDRESSES
        ],
        medcard=[{"id": 7, "agent": 40}],
        hosp_history=[
            {"id": stay_id, "patient": 7, "lpu": lpu, "hosp_result": 92094160}
            for stay_id, lpu in enumerate([2, 2, 99])
        ],
    )


@pytest.fixture(scope="module")
def listed(spark, cases):
    """Return a helper that selects the given columns from one sheet's rows as a multiset."""
    forms = [*STANDARD_FORMS, LABELLED_FORM]
    period = Period.default(RUN_DAY)
    rows = format_dates(
        build_line_lists(Extract(spark, cases), forms, period, RUN_DAY)
    ).collect()

    def select_sheet_rows(
        report_id, *columns, form="hospstat", sheet="all", number=None
    ):
        return Counter(
            (
                tuple(row[name] for name in columns)
                if len(columns) > 1
                else row[columns[0]]
            )
            for row in rows
            if (row.form, row.report_id, row.sheet) == (form, report_id, sheet)
            and number in (None, row.c_num_char)
        )

    return select_sheet_rows


def test_range_excludes_lower_bound_category_without_subcode(listed):
    subcodes = ["I60.0", "I63.1", "I66.9"]
    assert listed("I60-I66_stac_pd", "mkb_1") == Counter(subcodes)
    assert listed("I60-I66_stac_pd", "mkb_1", form="labelled") == Counter(
        ["I60", *subcodes]
    )


def test_line_scope_returns_only_matching_cause_lines(listed):
    columns = ("c_num_char", "mkb_1", "mkb_2", "mkb_4")
    chain_matches = [("N3", "I66.9", None, None), ("N10", "I63.1", "J10", None)]
    non_chain_matches = [("N11", None, None, "I65.2"), ("N13", None, None, None)]
    assert listed(STROKE, *columns) == Counter(chain_matches + non_chain_matches)
    assert listed(STROKE, *columns, form="labelled") == Counter(chain_matches)


def test_duplicates_merge_per_column_unless_timestamps_differ(listed):
    rows = listed(
        "K70-K76_stac_pd", "date_death", "disease_1", "period_1", "mkb_1", "mkb_5"
    )
    assert rows == Counter(
        [
            ("10.03.2024", "б", "9", "K70.3", "E11"),
            ("10.03.2024", None, None, "K70.0", None),
        ]
    )


def test_includes_period_end_date_and_only_death_certificates(listed):
    assert {"N50", "N51", "N52"} & set(listed("J44,J47_stac_pd", "c_num_char")) == {
        "N50"
    }


def test_null_sex_defaults_to_male_but_is_excluded_from_working_age_sheets(listed):
    assert listed("J44,J47_stac_pd", "sex", number="N30") == Counter([1])
    assert not listed(
        "J44,J47_stac_pd", "sex", form="trudstat", sheet="мужчины", number="N30"
    )


def test_working_age_uses_computed_age_and_includes_all_places_of_death(listed):
    female_rows = listed(
        "J44,J47_stac_pd", "c_num_char", "sex", form="trudstat", sheet="женщины"
    )
    assert female_rows == Counter([("N31", 2)])
    male_rows = listed(
        "J44,J47_stac_pd",
        "full_years",
        "dir_place",
        form="trudstat",
        sheet="мужчины",
        number="N33",
    )
    assert male_rows == Counter([(60, "3"), (60, "4")])


def test_outcome_join_fans_out_only_in_coronary_hospital_reports(listed):
    assert listed("I21_stac_pd", "outcome_facility") == Counter(["Вторая", None])
    assert listed("J45,J46_stac_pd", "outcome_facility") == Counter([None])
    assert listed(
        "I21_stac_pd", "outcome_facility", form="trudstat", sheet="мужчины"
    ) == Counter([None])


def test_returns_one_row_per_serving_clinic(listed):
    assert listed("J44,J47_stac_pd", "clinic", number="N41") == Counter(
        [
            "open",
            "closed five days before",
            "closed on the run day",
            "begun just before",
        ]
    )


def test_selects_latest_address_valid_on_death_date(listed):
    addresses = listed(
        "J44,J47_stac_pd", "address_registered", "address_actual", number="N42"
    )
    assert addresses == Counter([("b", "MOVED")])


def test_ad_hoc_list_applies_population_filters_and_labels(spark, cases):
    home_deaths = Population(places=("4",), ages=range(50, 70), where="lpu = 1")
    labels = STANDARD_LABELS[:-1]
    result_df = run_job_with_sql_parameters(
        diagnosis_line_list,
        spark,
        cases,
        diagnoses=prefix_rules("J"),
        population=home_deaths,
        labels=labels,
    )
    assert result_df.columns == list(labels)
    assert [row["Номер"] for row in result_df.collect()] == ["N33"]


def test_ad_hoc_list_is_ordered_by_facility_with_nulls_last(spark, odd):
    result_df = run_job_with_sql_parameters(diagnosis_line_list, spark, odd)
    assert result_df.columns == list(COMMON_COLUMNS)
    facilities = [row.facility for row in result_df.collect()]
    assert facilities[-1] is None
    assert facilities == sorted(facilities, key=lambda name: (name is None, name))


@pytest.mark.parametrize("diagnoses", [None, []])
def test_ad_hoc_list_rejects_empty_diagnoses(spark, cases, diagnoses):
    with pytest.raises(ValueError, match="diagnosis rule"):
        run_job_with_sql_parameters(
            diagnosis_line_list, spark, cases, diagnoses=diagnoses
        )


def test_diagnoses_argument_is_required(spark, cases):
    with pytest.raises(TypeError, match="diagnoses"):
        diagnosis_line_list(spark, cases, run_day=RUN_DAY)


@pytest.mark.parametrize(
    "text",
    [
        None,
        " ",
        "@",
        "cc1.mkb",
        "cc1.disease = 'a'",
        "cc1.mkb LIKE 'I2",
        "cc1.mkb = 'a' AND",
        "cc1.mkb = 'a' cc.mkb = 'b'",
        "cc1.mkb = 'a') OR (cc1.mkb = 'b'",
        "cc1.mkb = current_user()",
    ],
)
def test_rejects_malformed_conditions(text):
    with pytest.raises(ValueError, match="not a usable rule"):
        condition(text)


@pytest.mark.parametrize(
    "change",
    [
        {"catalogue": {}},
        {"sheets": ()},
        {"sheets": HOSPITAL_FORM.sheets * 2},
        {"labels": STANDARD_LABELS[:-1]},
        {"labels": (*STANDARD_LABELS, "one more")},
        {"labels": ("sheet", *STANDARD_LABELS[1:])},
    ],
)
def test_rejects_invalid_forms(change):
    with pytest.raises(ValueError):
        replace(HOSPITAL_FORM, **change)


@pytest.mark.parametrize("fields", [("like", "I2%"), ("range", "I20"), ("prefix", "")])
def test_rejects_invalid_rules(fields):
    with pytest.raises(ValueError):
        Rule(*fields)


def test_condition_matches_high_cardinality_codes_without_cross_join(spark, extract_of):
    causes = [cause(1, 5, f"Z{i}") for i in range(3000)]
    causes += [
        cause(1, 1, "I21"),
        cause(1, 2, None, disease="uncoded"),
        cause(1, 3, "Z"),
    ]
    predicate = "cc.mkb IS NULL OR cc.mkb LIKE 'Z_%' AND cc.mkb != 'Z999'"
    source = extract_of(cert=[certificate(1)], death_cause=causes)
    (row,) = diagnosis_line_list(
        spark, source, diagnoses=condition(predicate), run_day=RUN_DAY
    ).collect()
    assert (row.mkb_1, row.disease_2, row.mkb_3, row.mkb_5) == (
        None,
        "uncoded",
        None,
        "Z998",
    )
