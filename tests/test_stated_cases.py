"""Each job on a few rows about its ties, nulls and boundaries, worked out by hand."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import count
from math import exp, sqrt

import pytest

from tests.support import (
    run_job_with_sql_parameters,
    assert_same_rows,
    at,
    cause,
    certificate,
    place,
    write_extract,
)
from vitalsheets.codes import STAY_DIED, STAY_DISCHARGED, STAY_TRANSFERRED
from vitalsheets.jobs import JOBS

# By job: the tables, the columns to compare (all if empty), a filter on the result, and its rows.
CASES = {}

HEART = [
    {"rule_id": 1, "report_id": "heart", "op": "prefix", "lo": "I2"},
    {"rule_id": 2, "report_id": "heart", "op": "range", "lo": "I21", "hi": "I50"},
]
_ids = count(1)


def register_case(job, rows, columns="", where="true", **tables):
    CASES[job] = (tables, columns.split(), where, rows)


def parse_day(text):
    return text and date.fromisoformat(text)


def moment(text):
    return text and at(text)


def certificates(*numbers):
    return [certificate(number) for number in numbers]


def make_facilities(*names):
    return [{"id": number, "fullname": name} for number, name in enumerate(names, 1)]


def make_cards(*agents):
    return [{"id": agent, "agent": agent} for agent in agents]


def make_address(agent, text, begin=None, end=None, kind=0):
    texts = {"short_text": text, "full_text": text and text.upper()}
    return {
        "agent": agent,
        "kind": kind,
        "begin_date": parse_day(begin),
        "end_date": parse_day(end),
        **texts,
    }


def make_registration(agent, clinic, begin="2020-01-01", end=None, purpose=100961855):
    times = {"begin_date": moment(begin), "end_date": moment(end)}
    return {
        "pid": agent,
        "lpu_reg_name": clinic,
        "register_purpose_id": purpose,
        **times,
    }


def stay(
    card, lpu=1, result=STAY_DIED, begin="2024-03-01", end="2024-03-10 23:00", mkb="I21"
):
    times = {"date_in": moment(begin), "date_out": moment(end)}
    return {
        "id": next(_ids),
        "patient": card,
        "lpu": lpu,
        "hosp_result": result,
        "mkb": mkb,
        **times,
    }


def make_request(
    number, asked, start=None, finish=None, hospital="y", working_age=None
):
    texts = {"start_text": start, "finish_text": finish}
    wants = {"want_hospital": hospital, "want_working_age": working_age}
    return {"request_id": number, "requested_at": at(asked), **texts, **wants}


def residents(district, band, number, sex=1):
    stratum = {"report_year": 2024, "sex": sex, "age_band": band}
    return {"id": next(_ids), "district": district, "residents": number, **stratum}


register_case(
    "address_timeline",
    [
        (1, 0, 1, None, parse_day("2019-12-31"), "old"),
        (1, 0, 2, parse_day("2020-01-01"), parse_day("2020-02-10"), "b"),
        (1, 0, 3, parse_day("2020-02-11"), parse_day("2020-12-31"), "old"),
        (1, 0, 4, parse_day("2021-01-02"), None, "old"),
        (1, 1, 1, None, None, "ACTUAL"),
    ],
    address=[
        *[make_address(1, "old")] * 2,
        make_address(1, "a", "2020-01-01", "2020-01-31"),
        make_address(1, "b", "2020-01-01", "2020-01-31"),
        make_address(1, "b", "2020-02-01", "2020-02-10"),
        make_address(1, "", "2021-01-01", "2021-01-01"),
        make_address(1, "never", "2022-01-02", "2022-01-01"),
        make_address(1, "actual", kind=1),
        make_address(1, "other kind", kind=2),
    ],
)
register_case(
    "address_at_death",
    [(1, "b", "ENDS THAT DAY"), (2, None, None), (3, None, None), (4, None, None)],
    cert=[
        *certificates(1, 2),
        certificate(3, agent=None),
        certificate(4, agent=1, date_death=None),
    ],
    address=[
        make_address(1, "z"),
        make_address(1, "a", "2024-03-10"),
        make_address(1, "b", "2024-03-10"),
        make_address(1, "later", "2024-03-11"),
        make_address(1, "ends that day", end="2024-03-10", kind=1),
        make_address(2, "older"),
        make_address(2, "", "2020-01-01"),
    ],
)
register_case(
    "outcome_reconciliation",
    [
        (1, 1, 0, "no_stay"),
        (2, 0, 1, "no_certificate"),
        (3, 0, 1, "other_place"),
        (4, 1, 2, "agree"),
        (5, 1, 1, "other_facility"),
        (6, 1, 2, "other_day"),
    ],
    cert=[
        *certificates(1, 3, 4, 6, 7),
        certificate(2, c_kind=3),
        certificate(5, lpu=None),
    ],
    death_content=[place(3, "03"), *map(place, (1, 1, 2, 4, 5, 6))],
    medcard=make_cards(1, 2, 3, 4, 5, 6),
    hosp_history=[
        stay(1, result=STAY_DISCHARGED),
        *map(stay, (2, 3, 4)),
        stay(4, lpu=2),
        stay(5, lpu=None),
        stay(6, end="2024-03-11"),
        stay(6, end=None),
    ],
)
register_case(
    "missing_clinic_reasons",
    [
        (1, "no_registration"),
        (2, "other_purpose"),
        (3, "not_begun"),
        (4, "ended_before"),
        (5, "ends_in_future"),
        (6, "unnamed"),
    ],
    cert=[
        certificate(1, agent=None),
        *certificates(2, 3, 4, 5, 6, 7),
        certificate(8, date_death=None),
    ],
    registration=[
        make_registration(2, "A", purpose=None),
        make_registration(3, "A", begin="2024-03-10 12:00"),
        make_registration(3, "A", begin=None),
        make_registration(4, "A", end="2024-03-04 23:59"),
        make_registration(5, "A", end="2024-03-04"),
        make_registration(5, "A", end="2024-12-17"),
        make_registration(6, ""),
        make_registration(7, "A", end="2024-03-05"),
    ],
)
register_case(
    "report_revisions",
    [("I21_stac_pd", 2, 4, 3, 1)],
    where="rows_before + rows_after > 0",
    cert=[
        *certificates(1, 2),
        certificate(3, entered_at=at("2024-12-01")),
        certificate(
            4, c_num_char="N1", date_death=at("2024-03-10"), entered_at=at("2024-12-05")
        ),
    ],
    death_cause=[
        *(cause(number, 1, "I21") for number in (1, 2, 3, 4)),
        cause(2, 5, "E11", entered_at=at("2024-12-02")),
    ],
    death_content=map(place, (1, 2, 3, 4)),
)
register_case(
    "request_periods",
    [
        (1, parse_day("2024-01-01"), parse_day("2023-12-31"), "default", "default", 0),
        (2, parse_day("2024-02-28"), parse_day("2024-02-29"), "given", "ignored", 2),
        (3, None, None, "invalid", "invalid", None),
    ],
    report_request=[
        make_request(1, "2024-01-31", ""),
        make_request(2, "2024-03-01", "28-02.2024", " 01.03.2024"),
        make_request(3, "2024-03-01", "29.02.2023", "01.03.2024 "),
    ],
)
register_case(
    "request_population_counts",
    [(1, "hospital", 1), (1, "men", 1), (1, "women", 0), (2, "hospital", 0)],
    cert=[certificate(1), certificate(2, birthdate=None), certificate(3, c_kind=3)],
    death_content=[place(1), place(1), place(2, "3 "), place(3)],
    report_request=[
        make_request(1, "2024-01-05", "10.03.2024", "10.03.2024", working_age="y"),
        make_request(2, "2024-03-31", working_age="Y"),
        make_request(3, "2024-06-01", "31.04.2024"),
        make_request(4, "2024-06-01", hospital="y "),
    ],
)
register_case(
    "sorted_line_lists",
    [
        (1, "Ёлка", "N2"),
        (2, "Аист", "N1"),
        (3, "Аист", None),
        (4, "аист", "N3"),
        (5, None, "N4"),
    ],
    "row_no facility c_num_char",
    where="report_id = 'J45,J46_stac_pd'",
    facility=make_facilities("Аист", "Ёлка", "аист", ""),
    cert=[
        *(certificate(n, lpu=n) for n in (1, 2, 3, 4)),
        certificate(5, c_num_char=""),
    ],
    death_cause=[cause(number, 3, "J45") for number in range(1, 6)],
)
register_case(
    "diagnosis_line_list_outcome",
    [("N1", "A"), ("N1", None), ("N2", None)],
    "c_num_char outcome_facility",
    cert=certificates(1, 2, 3),
    death_cause=[
        cause(1, 1, "I25.9"),
        cause(2, 1, "I20.0"),
        cause(3, 1, "I20"),
        cause(3, 4, "I21"),
    ],
    facility=make_facilities("A", "A"),
    medcard=make_cards(1, 2),
    hosp_history=[stay(1), stay(1, lpu=2), stay(1, lpu=9), stay(2, result=None)],
)
register_case(
    "corrected_hospital_reports",
    [
        ("I21_stac_pd", "N2", "I21.0"),
        ("K00-K92_stac_pd", "N3", "K25"),
        ("K25-K26_stac_pd", "N3", "K25"),
    ],
    "report_id c_num_char mkb_1",
    cert=[certificate(1), certificate(2, prev_id=1), certificate(3, prev_id=3)],
    death_cause=[cause(1, 1, "I22"), cause(2, 1, "i21,0"), cause(3, 1, "K25")],
    death_content=map(place, (1, 2, 3)),
)
register_case(
    "condition_text_reports",
    [
        ("pattern", "N1", "I26.0", "F10"),
        ("mixed", "N1", None, "F10"),
        ("uncoded", "N2", None, "F1"),
        ("excluding", "N4", "I21.9", None),
        ("unspecified", "N4", "I21.9", None),
    ],
    "report_id c_num_char mkb_1 mkb_5",
    cert=certificates(1, 2, 3, 4, 5),
    death_cause=[
        *(
            cause(number, 1, mkb)
            for number, mkb in ((1, "I26.0"), (2, ""), (4, "I21.9"), (5, "C44.9"))
        ),
        *(cause(number, 5, mkb) for number, mkb in ((1, "F10"), (2, "F1"), (3, "F10"))),
    ],
)
register_case(
    "cause_pivot",
    [(1, "б", "9", "I50"), (2, None, None, None)],
    "cert_id disease_1 period_1 mkb_1",
    cert=[certificate(1), certificate(2, c_kind=3)],
    death_cause=[
        cause(1, 1, "I21", disease="б", period_text="10"),
        cause(1, 1, "I50", disease="", period_text="9"),
        cause(2, None, "Z00"),
        cause(9, 1, "Z00"),
    ],
)
register_case(
    "cause_interval_check",
    [
        (1, 60.0, 60.0, None, True),
        (2, 6.0, None, 6.0, False),
        (3, None, 0.0, 1e40, False),
        (4, 1e20, 1e20, None, True),
    ],
    death_cause=[
        cause(pid, line, None, period_text=text)
        for pid, texts in {
            1: ["1,0000000000000001 ч", "1 ч"],
            2: ["0.100000000000000000000 Ч", "10", " 006 мин"],
            3: ["около часа", "0,0 сут", f"{10**40} мин"],
            4: [f"{10**20 + 1} мин", f"{10**20} мин"],
        }.items()
        for line, text in enumerate(texts, 1)
    ],
)
register_case(
    "population_tags",
    [(1, "hospital", 44), (1, "men", 44), (2, "women", 54), (4, "hospital", None)],
    cert=[
        certificate(1, full_years=99),
        certificate(2, sex=0, birthdate=at("1968-02-29"), date_death=at("2023-02-28")),
        certificate(3, sex=0, birthdate=at("1968-02-29"), date_death=at("2023-03-01")),
        certificate(4, birthdate=at("2024-03-11")),
    ],
    death_content=[place(1), place(1), place(2, "03"), place(4)],
)
register_case(
    "diagnosis_group_members",
    [("heart", 1, 2, 2)],
    cert=[certificate(1, c_kind=3), certificate(2)],
    death_cause=[
        *(
            cause(1, line, mkb)
            for line, mkb in ((1, "I50"), (2, "I21"), (3, "I21"), (3, "I49.9"))
        ),
        *(
            cause(pid, line, mkb)
            for pid, line, mkb in ((2, 4, "I21"), (2, 1, " I21"), (9, 1, "I21"))
        ),
    ],
    report_rule=HEART,
)
register_case(
    "alphabetical_death_index",
    list(enumerate([4, 5, 6, 3, 2, 1, 7], 1)),
    "row_no cert_id",
    cert=[
        certificate(number, surname=name)
        for number, name in enumerate([" ", "Жук", "Ёж", "ЕЯ", " ея", "Еяа", None], 1)
    ],
)
register_case(
    "orphan_references",
    [
        ("death_cause.pid", 4, 0, 3, 2),
        ("cert.prev_id", 2, 1, 0, 0),
        ("cert.lpu", 2, 0, 2, 1),
    ],
    where="total_rows > 0",
    cert=[certificate(1), certificate(2, prev_id=2)],
    death_cause=[cause(pid, 1, "I21") for pid in (1, 8, 8, 9)],
)
register_case(
    "stroke_report_scope_diff",
    [(1, "same", 2, 2), (2, "truncated", 1, 2), (3, "extra", 0, 0)],
    cert=certificates(1, 2, 3, 4),
    death_cause=[
        *(
            cause(1, line, mkb)
            for line, mkb in ((1, "I63"), (1, "I65"), (5, None), (9, "I66"))
        ),
        *(cause(2, line, mkb) for line, mkb in ((2, "I66.0"), (4, "I63"))),
        *(cause(3, line, mkb) for line, mkb in ((1, None), (None, "I65"))),
        cause(4, 5, "I65"),
    ],
)
register_case(
    "range_boundary_losses",
    [("I60-I66", 1, 2, 1), ("I60-I70", 1, 3, 2)],
    where="as_written + as_labelled > 0",
    cert=certificates(1, 2, 3),
    death_cause=[
        cause(n, 1, mkb)
        for n, mkb in ((1, "I60"), (2, "I60"), (2, "I60.1"), (3, "I70.9"))
    ],
)
register_case(
    "merged_certificates",
    [(1, 1, 2), (2, 1, 2)],
    cert=[
        certificate(1, c_num_char="", lpu=8),
        certificate(2, c_num_char=None, lpu=None, sex=None),
        certificate(3, c_num_char=None, date_out=at("2024-03-11 09:00:01")),
        certificate(4, c_num_char=None, c_kind=3),
    ],
)
register_case(
    "mixed_cause_slots",
    [(1, 1, 2, "б", None, "I50", True), (1, 2, 2, "а", None, "I21", False)],
    death_cause=[
        cause(1, line, mkb, disease=text)
        for line, versions in {
            1: [("I21", "б"), ("I50", "а")],
            2: [("I21", "а"), (None, "а")],
            3: [("I21", ""), ("I21", None)],
            6: [("I21", "а"), ("I22", "а")],
        }.items()
        for mkb, text in versions
    ],
)
register_case(
    "line_list_fanout",
    [(1, 2, 3, 2, 12)],
    cert=certificates(1, 2),
    death_content=[place(1), place(1, ""), place(1, None), place(2), place(2)],
    registration=[
        *(make_registration(1, name) for name in ("A", "A", "A ", None)),
        make_registration(2, "A"),
    ],
    facility=make_facilities("A", "A"),
    medcard=make_cards(1, 2),
    hosp_history=[stay(1), stay(1, lpu=9), stay(1, lpu=None), stay(2), stay(2, lpu=2)],
)
register_case(
    "unlisted_certificates",
    [(1, "no_cause", None), (2, "no_code", None), (3, "no_rule", "I50;i21")],
    cert=certificates(1, 2, 3, 4),
    death_cause=[
        cause(1, 4, "I21"),
        *(cause(2, 1, mkb) for mkb in ("", None)),
        *(cause(3, 2, mkb) for mkb in ("i21", "I50", "I50", None)),
        *(cause(4, 3, mkb) for mkb in ("I50", "I2")),
    ],
    report_rule=HEART,
)
register_case(
    "fatal_outcome_facilities",
    [("A", "A", 1), ("A", None, 2), (None, None, 1)],
    cert=[certificate(1), certificate(2, lpu=2, agent=None), certificate(3, lpu=3)],
    facility=make_facilities("A", "A", ""),
    medcard=[*make_cards(1), {"id": 2, "agent": None}],
    hosp_history=[stay(1), stay(1, lpu=2), stay(1, lpu=3), stay(2)],
)
register_case(
    "facility_place_summary",
    [
        ("heart", "facility_place", 1, True, 1, 1, 44.0),
        ("heart", "facility_place", None, False, 2, 1, None),
        ("heart", "facility", 1, None, 1, 1, 44.0),
        ("heart", "facility", None, None, 2, 1, None),
        ("heart", "place", None, True, 1, 1, 44.0),
        ("heart", "place", None, False, 2, 1, None),
        ("heart", "total", None, None, 3, 1, 44.0),
    ],
    cert=[
        certificate(1),
        *(
            certificate(n, agent=agent, lpu=None, full_years=None)
            for n, agent in ((2, 1), (3, None))
        ),
    ],
    death_cause=[cause(number, 1, "I21") for number in (1, 1, 2, 3)],
    death_content=[place(1), place(1, "4")],
    report_rule=HEART,
)
register_case(
    "working_years_lost",
    [("heart", 2024, 1, 1, 16, 16 / 17), ("heart", 2024, 0, 1, 11, 1.0)],
    cert=[
        certificate(1),
        certificate(2, sex=0),
        certificate(3, birthdate=at("1964-03-10")),
        certificate(4, birthdate=at("1964-03-11")),
    ],
    death_cause=[cause(number, 1, "I21") for number in (1, 1, 2, 3)],
    report_rule=HEART,
)
register_case(
    "hospital_case_fatality",
    [
        ("heart", 2024, 1, "A", 3, 2, 2 / 3, 0.0),
        ("heart", 2024, 2, None, 1, 0, 0.0, 2 / 3),
        ("heart", 2023, 1, "A", 1, 1, 1.0, None),
    ],
    facility=make_facilities("A"),
    hosp_history=[
        *(
            stay(1, end=end)
            for end in ("2024-01-01", "2024-01-01", "2023-12-31 23:59", None)
        ),
        *(stay(None, lpu, STAY_DISCHARGED) for lpu in (1, 2, None)),
        stay(1, result=None),
    ],
    report_rule=HEART,
)
register_case(
    "clinic_mortality",
    [("A", 2023, 1, 0, 0.0), ("A", 2024, 2, 1, 500.0)],
    cert=[certificate(1), certificate(5, agent=1), certificate(2, c_kind=3)],
    registration=[
        *[make_registration(1, "A", "2024-01-01 23:00", "2030-01-01")] * 2,
        make_registration(2, "A", "2022-01-02", "2024-01-01"),
        make_registration(3, "A", begin=None),
        make_registration(4, ""),
    ],
)
register_case(
    "deaths_by_district",
    [("Юг", 2024, 1, 1), ("unknown", 2024, 3, 0)],
    cert=[*certificates(1, 2, 3, 4), certificate(5, date_death=None)],
    address=[
        make_address(1, " Юг , 1, 2"),
        make_address(1, " Север, 1"),
        make_address(2, "Юг"),
        make_address(3, " , 1"),
    ],
    death_content=[place(1), place(1)],
)
register_case(
    "reporting_delay_triangle",
    [
        (parse_day("2024-10-01"), *row)
        for row in ((0, 2, 2, 0.5), (1, 0, 2, 0.5), (2, 1, 3, 0.75))
    ],
    cert=[
        certificate(number, date_death=at("2024-10-31"), entered_at=at(entered))
        for number, entered in enumerate(
            ["2024-09-01", "2024-10-31", "2024-12-01", "2025-01-01"]
        )
    ],
)
register_case(
    "facility_tree_deaths",
    [(1, 3, 1, 2, 1), (2, 3, 0, 2, 1), (3, 1, 1, 1, 1), (4, 1, 0, 0, 0)],
    facility=[
        {"id": number, "parent_id": parent}
        for number, parent in enumerate([2, 1, 2, 9], 1)
    ],
    cert=[certificate(number, lpu=number) for number in (1, 3, 9)],
    death_content=[place(3), place(3)],
)
register_case(
    "replacement_chains",
    [(1, 1, 0, False), (2, 1, 1, False), (3, 1, 2, False), (4, 4, 0, False)]
    + [(number, None, None, True) for number in (5, 6, 7)],
    cert=[
        certificate(n, prev_id=before)
        for n, before in enumerate([1, 1, 2, 99, 6, 5, 6], 1)
    ],
)
register_case(
    "duplicate_person_pairs",
    [(1, 2, 0), (1, 3, 2), (2, 3, 2), (2, 4, 0), (3, 4, 2)],
    cert=[
        certificate(1, surname="Ёлкин"),
        certificate(2, surname=" ЕЛКИН", date_death=at("2024-03-10 23:59")),
        certificate(3, surname="Белкина"),
        certificate(4, surname="Елкин", agent=1),
        certificate(5, surname="Елкинских"),
        certificate(6, surname="Елкин", agent=None),
    ],
)
register_case(
    "person_clusters",
    [(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4), (5, 5, 1), (6, 6, 1)],
    cert=[
        certificate(1, surname="Ёж"),
        certificate(2, surname="еж "),
        certificate(3, surname="Иной", c_num_char="N2"),
        certificate(4, surname="", c_num_char="", prev_id=3),
        certificate(5, surname="", c_num_char=""),
        certificate(6, surname="Ёж", birthdate=at("1980-01-02"), prev_id=1),
        certificate(7, birthdate=None),
    ],
)
register_case(
    "standardised_district_rates",
    [
        (
            "Юг",
            2024,
            1,
            None,
            200,
            2,
            100_000 * 7 / 8 * 0.02,
            100_000 * 7 / 8 * sqrt(2) / 100,
            0.5,
            4.0,
        ),
        ("Юг", 2024, 1, "heart", 200, 1, 875.0, 875.0, 0.25, 4.0),
        ("Север", 2024, 1, None, 300, 0, 0.0, 0.0, 1.5, 0.0),
        ("Север", 2024, 1, "heart", 300, 0, 0.0, 0.0, 0.75, 0.0),
    ],
    cert=[*certificates(1, 2), certificate(3, full_years=45)],
    address=[make_address(agent, "Юг, 1") for agent in (1, 2, 3)],
    death_cause=[cause(1, 1, "I21")],
    report_rule=HEART,
    resident=[
        *(
            residents("Юг", *band)
            for band in ((40, 60), (40, 40), (40, -1), (45, 0), (85, 100))
        ),
        residents("Север", 40, 300),
    ],
)
register_case(
    "life_tables",
    [
        (None, 80, 1, 1.0, (1 - exp(-0.5)) / 0.1 + exp(-0.5) * 5),
        (None, 85, 2, exp(-0.5), 5.0),
        ("heart", 80, 1, 1.0, None),
        ("heart", 85, 0, exp(-0.5), None),
    ],
    "without_group age_band deaths surviving life_expectancy",
    where="age_band >= 80",
    cert=[
        certificate(number, full_years=age)
        for number, age in enumerate([84, 85, 104], 1)
    ],
    death_cause=[
        *(cause(number, 1, "I21") for number in (1, 2, 3)),
        cause(1, 2, "E11"),
    ],
    report_rule=HEART,
    resident=[
        *(residents(None, band, 10) for band in range(0, 90, 5)),
        residents("Юг", 85, 9, sex=0),
    ],
)
register_case(
    "hospital_episodes",
    [
        (1, 1, at("2024-01-01"), at("2024-01-12"), None, None, 3, 5, 3, False),
        (1, 2, at("2024-01-12 00:00:01"), at("2024-01-13"), 1, "I21", 1, 1, 1, True),
    ],
    medcard=[*make_cards(1), {"id": 2, "agent": 1}],
    hosp_history=[
        stay(1, None, None, "2024-01-01", "2024-01-01", mkb=""),
        stay(1, 1, STAY_TRANSFERRED, "2024-01-01", "2024-01-10"),
        stay(2, 1, STAY_DISCHARGED, "2024-01-03", "2024-01-04"),
        stay(1, 2, STAY_DISCHARGED, "2024-01-11", "2024-01-12"),
        stay(1, 3, STAY_DISCHARGED, "2024-01-12", "2024-01-12"),
        stay(2, 1, STAY_DIED, "2024-01-12 00:00:01", "2024-01-13"),
        stay(1, 1, STAY_DIED, "2024-01-05", "2024-01-02"),
    ],
)
register_case(
    "survival_after_admission",
    [
        ("heart", 0, 4, 1, 0, 0.75),
        ("heart", 5, 3, 0, 2, 0.75),
        ("heart", 9, 1, 1, 0, 0.0),
    ],
    cert=[*certificates(1, 2, 5), certificate(3, date_death=at("2024-12-16"))],
    medcard=make_cards(1, 2, 3, 4, 5),
    hosp_history=[
        stay(1, begin="2024-03-10 20:00"),
        *(stay(2, begin=begin) for begin in ("2021-12-31", "2024-03-01", "2024-03-05")),
        *(stay(card, begin="2024-12-10") for card in (3, 4, 5)),
    ],
    report_rule=HEART,
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """The pending rows of each selected case. On small data they run best side by side."""
    jobs = {job.__name__: job for job in JOBS}

    def run(name, folder):
        tables, columns, where, _ = CASES[name]
        result = run_job_with_sql_parameters(
            jobs[name], spark, write_extract(folder, **tables)
        )
        return result.where(where).select(columns or "*").collect()

    selected = [item for item in request.session.items if item.module is request.module]
    names = [item.callspec.params["name"] for item in selected]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(run, name, tmp_path_factory.mktemp(name))
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_a_job_gives_the_stated_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name][-1])
