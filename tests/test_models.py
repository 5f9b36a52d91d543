"""Compare the models with NumPy reference solutions, simple baselines and held-out labels."""

import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from string import ascii_uppercase

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    run_job_with_sql_parameters,
    at,
    cause,
    certificate,
    place,
    collect_row_counts,
    run_sql,
)
from vitalsheets.definitions import load_job_sql
from vitalsheets.linkage.probabilistic import probabilistic_person_linkage
from vitalsheets.models.cause_coder import CauseCoder, cause_code_model
from vitalsheets.models.cause_profiles import cause_profile_clusters
from vitalsheets.models.excess_deaths import weekly_excess_deaths
from vitalsheets.models.place_of_death import hospital_death_model
from vitalsheets.operators.frames import create_constant_table
from vitalsheets.streaming.daily_deaths import stream_daily_deaths


def read_table_rows(source, table):
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


def get_first_letters(source, cause_lines):
    letters = defaultdict(set)
    for row in read_table_rows(source, "death_cause"):
        if (
            row["code"] in cause_lines
            and row["mkb"]
            and row["mkb"][0] in ascii_uppercase
        ):
            letters[row["pid"]].add(row["mkb"][0])
    return letters


def test_excess_deaths_match_least_squares_fit(spark, source):
    first_day = date(2022, 1, 3)
    counts = defaultdict(lambda: np.zeros(152))
    for report_id, day, deaths, _ in run_sql(source, load_job_sql(stream_daily_deaths))[
        1
    ]:
        if 0 <= (week := (day - first_day).days // 7) < 152:
            counts[report_id][week] += deaths
    weeks = np.arange(152)
    angle = 2 * np.pi * weeks / 52.18
    design_matrix = np.column_stack([weeks**0, weeks, np.sin(angle), np.cos(angle)])

    expected = {}
    for report_id, observed in counts.items():
        if observed[:104].any():
            fitted = (
                design_matrix @ np.linalg.lstsq(design_matrix[:104], observed[:104])[0]
            )
            threshold = fitted + 2 * np.sqrt(
                ((observed - fitted)[:104] ** 2).sum() / 100
            )
            for week in range(104, 152):
                values = (
                    observed[week],
                    fitted[week],
                    threshold[week],
                    observed[week] > threshold[week],
                )
                expected[report_id, first_day + timedelta(weeks=week)] = list(
                    map(float, values)
                )
    actual = run_job_with_sql_parameters(weekly_excess_deaths, spark, source).collect()
    assert sorted(row[:2] for row in actual) == sorted(expected)
    for row in actual:
        assert list(map(float, row[2:])) == pytest.approx(expected[row[:2]], abs=1e-9)


def test_hospital_probabilities_match_l2_logistic_regression(spark, source):
    letters = get_first_letters(source, (1, 2, 3))
    places = defaultdict(set)
    for row in read_table_rows(source, "death_content"):
        places[row["pid"]] |= {row["dir_place"]} & set("12345")
    deaths = [
        row
        for row in read_table_rows(source, "cert")
        if row["c_kind"] == 2
        and row["sex"] in (0, 1)
        and row["full_years"] in range(121)
    ]
    labels = ["3" in places[row["id"]] if places[row["id"]] else None for row in deaths]
    features = np.array(
        [
            [
                1,
                row["full_years"] / 100,
                row["sex"],
                *(x in letters[row["id"]] for x in "CIJKRST"),
            ]
            for row in deaths
        ]
    )
    x_train = features[[label is not None for label in labels]]
    y_train = np.array([label for label in labels if label is not None])
    weights = np.zeros(10)
    ridge = np.diag([0] + [0.001] * 9)
    for _ in range(30):
        y_prob = 1 / (1 + np.exp(-x_train @ weights))
        gradient = x_train.T @ (y_prob - y_train) / len(x_train) + ridge @ weights
        weights -= np.linalg.solve(
            x_train.T * (y_prob * (1 - y_prob)) @ x_train / len(x_train) + ridge,
            gradient,
        )

    actual = {row.cert_id: row for row in hospital_death_model(spark, source).collect()}
    assert len(actual) == len(deaths)
    assert [actual[row["id"]].in_hospital for row in deaths] == labels
    probabilities = [actual[row["id"]].probability for row in deaths]
    assert probabilities == pytest.approx(
        1 / (1 + np.exp(-features @ weights)), abs=1e-7
    )


def test_probability_is_null_unless_both_classes_are_present(spark, extract_of):
    source = extract_of(cert=[certificate(1), certificate(2)], death_content=[place(1)])
    assert collect_row_counts(hospital_death_model(spark, source)) == Counter(
        [(1, True, None), (2, None, None)]
    )


def test_clusters_converge_and_fit_no_worse_than_most_common_profiles(spark, source):
    letters = get_first_letters(source, (1, 2, 3, 4, 5))
    death_ids = [
        row["id"] for row in read_table_rows(source, "cert") if row["c_kind"] == 2
    ]
    actual = cause_profile_clusters(spark, source).collect()
    profiles = [
        (cert_id, "".join(sorted(letters[cert_id])))
        for cert_id in death_ids
        if letters[cert_id]
    ]
    assert sorted(row[:2] for row in actual) == sorted(profiles)
    assert len({row[1:] for row in actual}) == len({row.letters for row in actual})

    def vectorize(texts):
        return np.array(
            [[letter in text for letter in ascii_uppercase] for text in texts], float
        )

    points = vectorize(row.letters for row in actual)
    cluster_ids, labels = np.unique(
        [row.cluster_no for row in actual], return_inverse=True
    )
    assert set(cluster_ids) <= set(range(1, 9))
    centroids = np.array(
        [points[labels == index].mean(axis=0) for index in range(len(cluster_ids))]
    )
    baseline = vectorize(
        text for text, _ in Counter(row.letters for row in actual).most_common(8)
    )
    centroid_distances, baseline_distances = (
        ((points[:, None] - centres) ** 2).sum(axis=2)
        for centres in (centroids, baseline)
    )
    assigned_distances = centroid_distances[np.arange(len(points)), labels]
    assert np.mean(assigned_distances <= centroid_distances.min(axis=1) + 1e-9) >= 0.99
    assert assigned_distances.sum() <= baseline_distances.min(axis=1).sum()


def test_coder_outperforms_text_lookup_baseline(spark, sample):
    rows = [row for row in read_table_rows(sample, "death_cause") if row["disease"]]
    new_rows = [row for row in rows if row["entered_at"].year >= 2024]
    counts_by_text = defaultdict(Counter)
    category_counts = Counter()
    held_out = []
    for row in rows:
        if re.match("[A-Z][0-9]{2}", row["mkb"] or ""):
            if row["entered_at"].year >= 2024:
                held_out.append((row["disease"], row["mkb"][:3]))
            else:
                counts_by_text[row["disease"]][row["mkb"][:3]] += 1
                category_counts[row["mkb"][:3]] += 1

    actual = run_job_with_sql_parameters(cause_code_model, spark, sample).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        Counter(row["disease"] for row in new_rows).items()
    )
    suggested = {row.disease: row.suggested_category for row in actual}
    assert set(suggested.values()) <= set(category_counts)
    assert len({(text.lower(), code) for text, code in suggested.items()}) == len(
        set(map(str.lower, suggested))
    )
    baseline_correct = sum(
        (counts_by_text[text] or category_counts).most_common(1)[0][0] == code
        for text, code in held_out
    )
    assert (
        sum(suggested[text] == code for text, code in held_out) > 1.2 * baseline_correct
    )


def test_saved_coder_classifies_unseen_texts(spark, extract_of, tmp_path):
    examples = (
        [("острый инфаркт", "I21.0")] * 3
        + [("острый панкреатит", "K85")] * 2
        + [("шум", "?")] * 9
    )
    rows = [
        cause(1, 1, mkb, disease=text, entered_at=at("2023-01-01"))
        for text, mkb in examples
    ]
    run_job_with_sql_parameters(
        cause_code_model, spark, extract_of(death_cause=rows), output=str(tmp_path)
    )
    expected = {"ПАНКРЕАТИТ, острый (2 ст.)": "K85", "шум": "I21", "...": "I21"}
    texts_df = create_constant_table(
        spark, [(text,) for text in expected], "disease string"
    )
    assert (
        dict(CauseCoder.load(spark, str(tmp_path)).suggest(texts_df).collect())
        == expected
    )


def test_coder_returns_null_without_training_rows(spark, extract_of):
    source = extract_of(death_cause=[cause(1, 1, "I21", disease="инфаркт")])
    assert collect_row_counts(
        run_job_with_sql_parameters(cause_code_model, spark, source)
    ) == Counter([("инфаркт", 1, None)])


def test_coder_prefers_exact_text_match_over_frequent_words(spark, extract_of):
    rare_text = "повторный острый инфаркт миокарда"
    examples = [("острый инфаркт миокарда", "I21")] * 200 + [(rare_text, "I22")] * 5
    rows = [
        cause(1, 1, mkb, disease=text, entered_at=at("2023-01-01"))
        for text, mkb in examples
    ]
    source = extract_of(death_cause=[*rows, cause(2, 1, None, disease=rare_text)])
    assert collect_row_counts(
        run_job_with_sql_parameters(cause_code_model, spark, source)
    ) == Counter([(rare_text, 1, "I22")])


def test_linkage_matches_duplicate_persons_with_differing_fields(spark, extract_of):
    rng = random.Random(5)

    def generate_person():
        return {
            "surname": f"Фамилия{rng.randrange(2000)}",
            "firstname": f"Имя{rng.randrange(100)}",
            "lastname": f"Отчество{rng.randrange(100)}",
            "birthdate": at("1930-01-01") + timedelta(days=rng.randrange(20000)),
            "date_death": at("2022-01-01") + timedelta(days=rng.randrange(1000)),
            "short_text": f"Улица {rng.randrange(3000)}",
        }

    # Duplicate every tenth person under a new id, with one or two fields wrong or missing.
    records = list(enumerate(generate_person() for _ in range(1500)))
    for person_id, fields in records[::10]:
        corrupted = rng.sample(sorted(fields), rng.choice([1, 1, 2]))
        records.append(
            (
                person_id,
                fields
                | {
                    name: rng.choice([generate_person()[name], None])
                    for name in corrupted
                },
            )
        )
    # Duplicate others with no address and two typos, then add many exact copies of one record.
    for person_id, fields in records[5:1500:20]:
        typo_options = {
            "firstname": fields["firstname"] + "а",
            "birthdate": fields["birthdate"] + timedelta(1),
        }
        typos = dict(
            [rng.choice(sorted(typo_options.items()))], surname=fields["surname"][1:]
        )
        records.append((person_id, fields | typos | {"short_text": None}))
    records += [records[3]] * 800
    source = extract_of(
        cert=[
            certificate(cert_id, **fields)
            for cert_id, (_, fields) in enumerate(records)
        ],
        address=[
            {"agent": cert_id, "kind": 0, **fields}
            for cert_id, (_, fields) in enumerate(records)
        ],
    )
    actual = probabilistic_person_linkage(spark, source).collect()
    assert len(actual) == len(records)
    predicted_links = {
        (row.cert_id, row.person_id) for row in actual if row.cert_id != row.person_id
    }
    true_links = {
        (cert_id, person_id)
        for cert_id, (person_id, _) in enumerate(records)
        if cert_id != person_id
    }
    assert len(predicted_links ^ true_links) <= 0.02 * (len(true_links) - 800)
    assert all(
        (row.certificates > 1) == (row.match_probability is not None) for row in actual
    )
