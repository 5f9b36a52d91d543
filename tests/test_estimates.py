"""Validate approximate aggregations and sampling against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from math import ceil, sqrt

from tests.support import cause, collect_row_counts, run_sql, settings
from vitalsheets.definitions import expand
from vitalsheets.indicators.causes import WORDING_COUNTS_SQL, approx_frequent_diagnoses
from vitalsheets.indicators.groups import SORTED_AGES_SQL, approx_age_quantiles
from vitalsheets.indicators.hospitals import (
    EXACT_PATIENTS_SQL,
    approx_distinct_patients,
)
from vitalsheets.quality.audit import ELIGIBLE_DEATHS_SQL, audit_sample


def test_patient_estimates_are_within_five_percent(spark, source):
    _, exact_rows = run_sql(source, expand(EXACT_PATIENTS_SQL))
    approx_rows = sorted(approx_distinct_patients(spark, source).collect())
    for (*key, exact_count), (*estimated_key, estimate) in zip(
        sorted(exact_rows), approx_rows, strict=True
    ):
        assert key == estimated_key
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_age_quantile_rank_error_is_within_one_percent(spark, source):
    _, exact_rows = run_sql(source, expand(SORTED_AGES_SQL))
    ages_by_group = {(report_id, sex): ages for report_id, sex, ages in exact_rows}
    approx_rows = approx_age_quantiles(spark, source).collect()
    expected_keys = [
        (*group, pct) for group in sorted(ages_by_group) for pct in (10, 25, 50, 75, 90)
    ]
    assert sorted(row[:3] for row in approx_rows) == expected_keys
    for report_id, sex, pct, deaths, age in approx_rows:
        ages = ages_by_group[report_id, sex]
        assert deaths == len(ages) and age in ages
        assert bisect_left(ages, age) <= (pct + 1) / 100 * deaths
        assert bisect_right(ages, age) >= (pct - 1) / 100 * deaths


def test_finds_all_frequent_diagnoses_with_exact_counts(spark, source):
    _, counts = run_sql(source, expand(WORDING_COUNTS_SQL))
    total = sum(count for _, count in counts)
    expected = Counter((text, count) for text, count in counts if count * 1000 >= total)
    assert collect_row_counts(approx_frequent_diagnoses(spark, source)) == expected


def test_finds_frequent_diagnosis_interleaved_with_rare_values(spark, extract_of):
    texts = ["частый" if i % 10 == 9 else f"редкий {i}" for i in range(2000)]
    source = extract_of(death_cause=[cause(1, 1, None, disease=text) for text in texts])
    assert collect_row_counts(
        approx_frequent_diagnoses(spark, source, one_in=10)
    ) == Counter([("частый", 200)])


def test_audit_sample_meets_facility_quotas_without_year_bias(spark, source):
    _, eligible = run_sql(source, expand(ELIGIBLE_DEATHS_SQL))
    stratum_sizes = Counter(lpu for _, lpu, _ in eligible)
    quotas = {
        lpu: min(size, max(5, ceil(size / 20))) for lpu, size in stratum_sizes.items()
    }
    sample = collect_row_counts(audit_sample(spark, source))
    assert sample <= Counter(
        (cert_id, lpu, stratum_sizes[lpu]) for cert_id, lpu, _ in eligible
    )
    assert Counter(lpu for _, lpu, _ in sample) == quotas

    for year in {year for _, _, year in eligible}:
        deaths = [
            (cert_id, lpu)
            for cert_id, lpu, death_year in eligible
            if death_year == year
        ]
        expected = sum(quotas[lpu] / stratum_sizes[lpu] for _, lpu in deaths)
        actual = sum(
            sample[cert_id, lpu, stratum_sizes[lpu]] for cert_id, lpu in deaths
        )
        assert abs(actual - expected) <= 3 + 3 * sqrt(expected)


def test_audit_sample_depends_on_seed_not_partitioning(spark, odd):
    baseline = collect_row_counts(audit_sample(spark, odd, seed=1))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_row_counts(audit_sample(spark, odd, seed=1)) == baseline
    assert collect_row_counts(audit_sample(spark, odd, seed=2)) != baseline
