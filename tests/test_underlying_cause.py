"""Test the underlying cause selection rules against manually coded certificates."""

import pytest

from tests.support import cause, certificate, collect_row_counts, run_sql, write_extract
from vitalsheets.models.underlying_cause import (
    select_causes,
    underlying_cause_selection,
)
from vitalsheets.sources.extract import Extract
from vitalsheets.sources.schemas import SCHEMAS

# Case name -> (codes on lines 1-5, expected underlying cause, selection rule, modification rules).
CASES = {
    "plain sequence": (["I50.9", "I21.0"], "I21.0", "general_principle", None),
    "mistyped code": (["I50.9", "i21,0"], "I21.0", "general_principle", None),
    "cancer is not due to a heart disease": (
        ["K56.6", "C18.7", "I25.1"],
        "C18.7",
        "rule_1",
        None,
    ),
    "no sequence at all": (["C34.1", "J44.9"], "C34.1", "rule_2", None),
    "diabetes can be due to pancreatitis": (
        ["E13.9", "K86.1"],
        "K86.1",
        "general_principle",
        None,
    ),
    "a symptom is passed over": (["J44.1", "R54"], "J44.1", "general_principle", None),
    "only symptoms in the chain": (
        ["I46.9", None, None, None, "E11.5"],
        "E11.5",
        "rule_a",
        None,
    ),
    "nothing but symptoms": (["R99", "R54"], "R99", "only_ill_defined", None),
    "pneumonia follows cancer": (
        ["J18.9", None, None, None, "C34.1"],
        "C34.1",
        "general_principle",
        "rule_3",
    ),
    "the first partner links": (
        ["I21.0", "I20.0", "I10"],
        "I21.0",
        "general_principle",
        "linkage",
    ),
    "a combination links again": (
        ["I50.9", "N18.5", "I10"],
        "I13.2",
        "general_principle",
        "linkage,linkage",
    ),
    "three modifications": (
        ["I65.2", "I10", None, "I64", "I63.3"],
        "I63.3",
        "general_principle",
        "linkage,linkage,specificity",
    ),
    "the lowest line explains all": (
        ["C46.0", "J18.9", "B20.7"],
        "B20.7",
        "general_principle",
        None,
    ),
    "acne is trivial": (["I21.0", "L70.0"], "I21.0", "general_principle", None),
    "myopia is trivial": (["K70.3", "H52.1"], "K70.3", "general_principle", None),
    "only a trivial chain": (
        ["H52.1", None, None, None, "J44.1"],
        "J44.1",
        "rule_b",
        None,
    ),
    "a more exact term": (
        ["I64", None, None, None, "I63.3"],
        "I63.3",
        "general_principle",
        "specificity",
    ),
    "several codes on a line": (
        ["E13.9", "I25.1 K86.1 M54.5"],
        "K86.1",
        "rule_1",
        None,
    ),
    "one code above is unexplained": (
        ["J44.1 Q21.0", "J45.0"],
        "J45.0",
        "rule_1",
        None,
    ),
    "combination code": (
        ["K74.6", None, None, None, "F10.2"],
        "K70.3",
        "general_principle",
        "linkage",
    ),
    "injury with its cause": (
        ["S72.0", None, None, "W19"],
        "W19",
        "general_principle",
        "external_cause",
    ),
    "injury without one": (["S06.5"], "X59.9", "general_principle", "external_cause"),
    "no usable code": (["?"], None, None, None),
}


@pytest.fixture(scope="module")
def selected(spark, tmp_path_factory):
    source = write_extract(
        tmp_path_factory.mktemp("coded"),
        cert=[certificate(cert_id) for cert_id in range(len(CASES))],
        death_cause=[
            cause(cert_id, line, mkb)
            for cert_id, (codes, *_) in enumerate(CASES.values())
            for line, raw_codes in enumerate(codes, start=1)
            for mkb in (raw_codes or "").split(" ")
        ],
    )
    return dict(
        zip(
            CASES,
            sorted(underlying_cause_selection(spark, source).collect()),
            strict=True,
        )
    )


@pytest.mark.parametrize("name", CASES)
def test_selects_expected_underlying_cause(selected, name):
    row = selected[name]
    assert (row.underlying_mkb, row.selected_by, row.modified_by) == CASES[name][1:]


@pytest.mark.parametrize(
    ("name", "wrong", "missed"),
    [
        ("plain sequence", None, None),
        ("no usable code", None, None),
        ("mistyped code", None, "I20-I25_trud_pd;I21_stac_pd"),
        (
            "pneumonia follows cancer",
            "J00-J98_stac_pd;J12-J16,J18_stac_pd",
            "C00-C98_trud_pd",
        ),
    ],
)
def test_flags_wrong_and_missed_groups_for_underlying_cause(
    selected, name, wrong, missed
):
    row = selected[name]
    assert (
        row.wrong_groups,
        row.missed_groups,
        row.misfiled,
    ) == (wrong, missed, bool(wrong or missed))


def test_returns_one_row_per_death_with_malformed_causes(spark, odd):
    _, deaths = run_sql(odd, "SELECT id FROM cert WHERE c_kind = 2")
    assert sorted(
        row[:1] for row in underlying_cause_selection(spark, odd).collect()
    ) == sorted(deaths)


def test_applies_custom_rules_with_conflicts_and_cycles(spark, extract_of):
    rules = [
        ("due_to", "A", "B0", None),
        ("link", "B01", "C", "D01"),
        ("link", "B", "C01", "D02"),
        ("specific", "D01", "B", None),
        ("link", "A", None, "Z99"),
        ("withdrawn", "A", "B1", None),
    ]
    cause_rows = [
        (1, 1, "A01"),
        (1, 2, "B01"),
        (1, 5, "C01"),
        (2, 1, "A01"),
        (2, 2, "B11"),
    ]
    source = extract_of(
        death_cause=[cause(*row) for row in cause_rows],
        cause_rule=[
            dict(zip(SCHEMAS["cause_rule"], (n, *rule))) for n, rule in enumerate(rules)
        ],
    )
    extract = Extract(spark, source)
    assert set(
        collect_row_counts(select_causes(extract.death_cause, extract.cause_rule))
    ) == {
        (1, "B01", "general_principle", "D01", "linkage"),
        (2, "A01", "rule_2", "A01", None),
    }
