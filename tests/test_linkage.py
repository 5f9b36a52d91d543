"""Linkage against a comparison of all pairs. All persons and slips are made up for the tests."""

import random
from datetime import date, timedelta

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.support import at, certificate, count_shuffled_rows
from vitalsheets.linkage import blocks, probabilistic
from vitalsheets.linkage.blocks import BLOCKING_RULES
from vitalsheets.linkage.comparison import (
    DATE_FIELDS,
    EQUAL,
    FIELDS,
    MISSING,
    NAME_FIELDS,
)
from vitalsheets.operators import joins
from vitalsheets.operators.frames import create_constant_table


def make_random_person(draw):
    texts = {
        name: "".join(draw.choices("абвгдежзиклмн", k=8))
        for name in (*NAME_FIELDS, "address")
    }
    return texts | {
        "birth_day": date(1930, 1, 1) + timedelta(draw.randrange(20000)),
        "death_day": date(2022, 1, 1) + timedelta(draw.randrange(1000)),
    }


def add_typo(draw, value):
    if isinstance(value, date):
        return value + timedelta(draw.choice([-3, 1, 4, 10, 365]))
    for _ in range(draw.randint(1, 3)):
        place = draw.randrange(len(value) + 1)
        value = (
            value[:place] + draw.choice(["", "я"]) + value[place + draw.randrange(2) :]
        )
    return value


def compare_all(people):
    """Both indexes and the levels of every pair."""
    levels = []
    for name in FIELDS:
        a, b = f"a.{name}", f"b.{name}"
        near = f"levenshtein({a}, {b}) <= 2"
        if name in DATE_FIELDS:
            near = f"levenshtein({a}, {b}) <= 1 OR abs({a}::date - {b}::date) <= 3"
        levels.append(
            f"CASE WHEN {a} = {b} THEN 2 WHEN {near} THEN 1 WHEN {a} <> {b} THEN 0 END"
        )
    # DuckDB counts edits in bytes.
    latin = str.maketrans("абвгдежзиклмня", "abvgdejziklmny")
    rows = [
        {name: value and str(value).translate(latin) for name, value in person.items()}
        | {"id": n}
        for n, person in enumerate(people)
    ]
    with duckdb.connect() as database:
        database.register("people", pa.Table.from_pylist(rows))
        columns = ", ".join(f"coalesce({level}, 3)" for level in levels)
        pairs = (
            f"SELECT a.id, b.id, {columns} FROM people a, people b WHERE a.id < b.id"
        )
        found = np.array(database.sql(pairs).fetchall())
    return found[:, 0], found[:, 1], found[:, 2:]


def get_distinct_profiles(people):
    """Each profile once. Without a day of death, no address applies."""
    people = [
        person if person["death_day"] else person | {"address": None}
        for person in people
    ]
    return list({tuple(map(person.get, FIELDS)): person for person in people}.values())


@pytest.fixture
def link(spark, extract_of, monkeypatch):
    """Link one certificate per person given. Returns the rows, the fit's counts and the model."""

    def run(people):
        fit, seen = probabilistic.fit, []

        def watched(counts, *others):
            seen.extend([counts, fit(counts, *others)])
            return seen[-1]

        monkeypatch.setattr(probabilistic, "fit", watched)
        certs, addresses = [], []
        for number, person in enumerate(people):
            born, died = (
                person[name] and at(person[name].isoformat()) for name in DATE_FIELDS
            )
            certs.append(certificate(number, **person, birthdate=born, date_death=died))
            addresses.append(
                {"agent": number, "kind": 0, "short_text": person["address"]}
            )
        source = extract_of(cert=certs, address=addresses)
        return (
            sorted(probabilistic.probabilistic_person_linkage(spark, source).collect()),
            *seen,
        )

    return run


def test_hundreds_of_namesakes_are_linked_as_by_comparing_all_their_pairs(link):
    draw = random.Random(3)
    common = {
        "firstname": "аааааа",
        "lastname": "бббббб",
        "death_day": date(2023, 5, 5),
    }
    first = (
        make_random_person(draw)
        | common
        | {"birth_day": date(1931, 7, 7), "address": None}
    )
    second = first | {"surname": first["surname"][1:], "birth_day": date(1981, 7, 7)}
    people = [make_random_person(draw) for _ in range(1200)]
    people += [make_random_person(draw) | common for _ in range(300)]
    people += [
        make_random_person(draw) | {"surname": "вввввв", "address": "гггггг"}
        for _ in range(110)
    ]
    people += [
        make_random_person(draw) | dict.fromkeys(NAME_FIELDS, "дддддд")
        for _ in range(20)
    ]
    for person in people[::6]:
        wrong = draw.sample(FIELDS, 2)
        slips = {
            name: draw.choice([None, *[add_typo(draw, person[name])] * 3])
            for name in wrong
        }
        people += [person | slips, person | {wrong[0]: slips[wrong[0]]}]
    people = get_distinct_profiles([first, second, *people])

    found, counts, model = link(people)
    assert found[1].person_id == 0
    assert len({row.person_id for row in found[1202:1502]}) >= 295

    a, b, levels = compare_all(people)
    patterns = np.ravel_multi_index(levels.T, [4] * len(FIELDS))
    weights = np.zeros(len(a))
    for fields in reversed(BLOCKING_RULES):
        shared = (levels[:, np.isin(FIELDS, fields)] == EQUAL).all(axis=1)
        members = 1 + np.bincount([*a[shared], *b[shared]], minlength=len(people))
        weights[shared] = 2 / members[a[shared]]
    assert counts == pytest.approx(
        np.bincount(patterns, weights, len(counts)), abs=1e-9
    )

    chances = model.match_probabilities()[patterns]
    persons = np.arange(len(people))
    best = np.zeros(len(people))
    for pair in np.flatnonzero((weights > 0) & (chances >= 0.9)):
        ends = [a[pair], b[pair]]
        persons[persons == persons[ends].max()] = persons[ends].min()
        best[ends] = np.maximum(best[ends], chances[pair])
    assert [row.person_id for row in found] == persons.tolist()
    assert [row.match_probability or 0 for row in found] == pytest.approx(best.tolist())


@pytest.mark.parametrize("small_block", [100, 2_000], ids=["by groups", "pair by pair"])
def test_namesakes_are_linked_alike_when_their_values_are_hot(
    link, monkeypatch, small_block
):
    forced = {"UNSPLIT_BYTES": 0, "HOT_ROWS": 30, "MEASURED_SHARE": 1.0, "SALTS": 4}
    for name, value in forced.items():
        monkeypatch.setattr(joins, name, value)
    monkeypatch.setattr(blocks, "MEASURED_SHARE", 1.0)
    monkeypatch.setattr(blocks, "SMALL_BLOCK", small_block)
    test_hundreds_of_namesakes_are_linked_as_by_comparing_all_their_pairs(link)


def test_a_profile_is_not_shuffled_once_per_block(spark):
    draw = random.Random(5)
    fields = ", ".join(
        f"{name}: {'date' if name in DATE_FIELDS else 'string'}" for name in FIELDS
    )
    rows = [(number, make_random_person(draw)) for number in range(2000)]
    profiles = create_constant_table(
        spark, rows, f"cert_id long, profile struct<{fields}>"
    )
    assert count_shuffled_rows(spark, lambda: blocks.BlockPairs(profiles)) < 4 * len(
        rows
    )


def test_the_rates_by_chance_are_those_of_all_pairs(link):
    draw, people = random.Random(4), []
    for length in [1, 2, 3, 5, 6, 7, 11, 20, 41, 90] * 5:
        texts = {
            name: "".join(draw.choices("абвг", k=length))
            for name in (*NAME_FIELDS, "address")
        }
        person = make_random_person(draw) | texts
        people.append(person)
        for _ in range(9):
            slips = {
                name: add_typo(draw, person[name]) or None
                for name in draw.sample(FIELDS, 5)
            }
            people.append(person | slips | {draw.choice(FIELDS): None})
    people = get_distinct_profiles(people)

    *_, model = link(people + people[:5])
    *_, levels = compare_all(people)
    counts = np.array([np.bincount(field)[:MISSING] for field in levels.T]) + 0.5
    assert model.by_chance == pytest.approx(
        counts / counts.sum(axis=1, keepdims=True), rel=1e-12
    )
