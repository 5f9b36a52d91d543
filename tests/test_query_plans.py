"""Test physical plan properties that cannot be verified from query results alone."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    RUN_DAY,
    run_job_with_sql_parameters,
    assert_same_rows,
    cause,
    certificate,
    run_sql,
    settings,
    count_shuffled_rows,
)
from vitalsheets.definitions import load_job_sql
from vitalsheets.operators import joins
from vitalsheets.operators.joins import (
    broadcast_if_small,
    hot_keys,
    build_key_prefilter,
    skew_join,
    tiled_join,
    with_group_totals,
)
from vitalsheets.operators.spans import aggregate_covering_spans
from vitalsheets.periods import Period
from vitalsheets.plans import line_lists as line_lists_module
from vitalsheets.plans import persons
from vitalsheets.plans.deaths import deaths
from vitalsheets.plans.forms import STANDARD_FORMS, WORKING_AGE_FORM
from vitalsheets.plans.groups import DiagnosisGroups
from vitalsheets.plans.increments import restrict_to_certificates
from vitalsheets.plans.line_lists import build_line_lists
from vitalsheets.registry.clinics import clinic_at_death
from vitalsheets.reports.forms import hospital_reports
from vitalsheets.sources.extract import Extract

# Make Spark plan queries on small test tables as it would on large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    with settings(spark, LARGE_TABLE_CONF):
        df = spark.range(90_000, numPartitions=8)
        yield df.selectExpr("xxhash64(id) AS id", "if(id % 3 = 0, 0, id) AS key")


def test_skew_join_splits_hot_key_when_joined_to_aggregate(skewed, plan_of):
    totals_df = skewed.groupBy("key").count()
    plain_join_df, skew_join_df = (
        joined_df.agg(F.max("id"), F.sum("count"))
        for joined_df in (
            skewed.join(totals_df, "key"),
            skew_join(skewed, totals_df, ["key"]),
        )
    )
    assert skew_join_df.collect() == plain_join_df.collect()
    assert "skew=true" in plan_of(skew_join_df)


def test_skew_join_salts_hot_key_with_identical_rows(skewed, monkeypatch):
    assert hot_keys(skewed, "key") == [], "a table this small is not worth measuring"
    monkeypatch.setattr(joins, "UNSPLIT_BYTES", 0)
    keys_df = skewed.select("key")
    totals_df = keys_df.groupBy("key").agg(F.count("*").alias("size"))
    joined_df = skew_join(keys_df, totals_df, ["key"], hot=hot_keys(keys_df, "key"))
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("size"))
        .collect()
    )
    assert sum(size_sum for _, _, size_sum in partition_stats) == 60_000 + 30_000**2
    assert max(row_count for _, row_count, _ in partition_stats) < 90_000 / 6
    assert hot_keys(skewed, "id") == []


def test_group_totals_distribute_hot_key_across_partitions(skewed):
    totals_df = with_group_totals(
        skewed, ["key"], {"size": F.count("*")}, spread_by="id"
    )
    task_counts_df = (
        totals_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert max(row_count for _, row_count in task_counts_df.collect()) < 90_000 / 16


def test_covering_spans_avoid_cross_product_on_hot_key(spark):
    # A naive join would pair 30,000 distinct days with 300,000 spans.
    origin = date(1950, 1, 1)
    df = spark.range(300_000).selectExpr(
        "1 AS key", "1 AS n", "int(id % 30000) AS offset"
    )
    df = df.withColumn("day", F.date_add(F.lit(origin), "offset"))
    spans_df = df.selectExpr("key", "n", "day AS first_day", "day + 9999 AS last_day")
    result_df = aggregate_covering_spans(
        df.select("key", "day"), spans_df, ["key"], {"n": F.sum}
    )
    expected = {
        origin + timedelta(days=n): 10 * min(n + 1, 10_000) for n in range(30_000)
    }
    assert dict(result_df.select("day", "n").collect()) == expected


@pytest.mark.parametrize(("limit", "broadcast"), [(10_000, True), (100, False)])
def test_broadcasts_only_tables_within_size_limit(
    spark, skewed, plan_of, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    names_df = spark.range(3).selectExpr("id AS key", "repeat('x', 100) AS name")
    assert (
        "BroadcastHashJoin" in plan_of(skewed.join(broadcast_if_small(names_df), "key"))
    ) == broadcast


def test_certificate_kind_and_period_filters_are_pushed_down(spark, sample, plan_of):
    plan = plan_of(deaths(Extract(spark, sample).cert, Period.default(RUN_DAY)))
    for predicate in (
        "EqualTo(c_kind,2)",
        "GreaterThanOrEqual(date_death",
        "LessThan(date_death",
    ):
        assert predicate in plan


def test_diagnosis_grouping_prunes_free_text_columns(spark, sample, plan_of):
    plan = plan_of(DiagnosisGroups(Extract(spark, sample)).by_certificate())
    assert "ReadSchema: struct<pid:bigint,code:int,mkb:string>" in plan
    assert "NestedLoop" not in plan


@pytest.mark.parametrize(
    "forms", [STANDARD_FORMS, [WORKING_AGE_FORM]], ids=["both", "working_age"]
)
def test_line_lists_use_equi_joins_and_scan_stays_only_if_needed(
    spark, sample, plan_of, forms
):
    period = Period.default(RUN_DAY)
    plan = plan_of(build_line_lists(Extract(spark, sample), forms, period, RUN_DAY))
    for slow_operator in ("CartesianProduct", "NestedLoop", "EvalPython"):
        assert slow_operator not in plan
    assert ("hosp_result" in plan) == (forms is STANDARD_FORMS)


def test_line_lists_scan_causes_twice_and_limit_shuffles(spark, sample, monkeypatch):
    plans = []
    materialize = line_lists_module.materialize
    find_hottest = joins._hottest

    def capture_plan(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    monkeypatch.setattr(joins, "UNSPLIT_BYTES", 0)
    monkeypatch.setattr(joins, "_hottest", capture_plan(find_hottest))
    monkeypatch.setattr(line_lists_module, "materialize", capture_plan(materialize))
    with settings(spark, LARGE_TABLE_CONF):
        lines_df = build_line_lists(
            Extract(spark, sample), STANDARD_FORMS, Period.default(RUN_DAY), RUN_DAY
        )
        plan = "".join(
            [*plans, lines_df._jdf.queryExecution().executedPlan().toString()]
        )
    assert plan.count("ReadSchema: struct<pid:bigint,code:int") == 2
    # Two of the shuffles come from sampling to detect hot keys.
    assert plan.count("Exchange hashpartitioning") <= 15 + 2


def test_line_lists_do_not_shuffle_text_of_excluded_deaths(
    spark, extract_of, monkeypatch
):
    monkeypatch.setattr(joins, "UNSPLIT_BYTES", 0)
    source = extract_of(
        cert=[certificate(0)],
        death_cause=[cause(n, 1, "Z00" if n else "I21") for n in range(5000)],
        address=[
            {"agent": n, "kind": 0, "short_text": f"home {n}"} for n in range(5000)
        ],
    )

    def build_and_check_lists():
        lines_df = build_line_lists(
            Extract(spark, source), STANDARD_FORMS, Period.default(RUN_DAY), RUN_DAY
        )
        assert {(row.mkb_1, row.address_registered) for row in lines_df.collect()} == {
            ("I21", "home 0")
        }

    with settings(spark, LARGE_TABLE_CONF):
        assert count_shuffled_rows(spark, build_and_check_lists) < 1000


@pytest.mark.parametrize(
    ("limit", "most"), [(10_000, 1_300), (160, 20_000)], ids=["roomy", "full"]
)
def test_key_prefilter_keeps_each_matching_row_once(spark, monkeypatch, limit, most):
    monkeypatch.setattr(joins, "UNSPLIT_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    df = spark.range(-10_000, 10_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.where("key IS NULL OR key % 20 = 0")
    filtered_rows = build_key_prefilter(keys_df, "key")(df).collect()
    assert set(keys_df.collect()) <= set(filtered_rows)
    assert len(set(filtered_rows)) == len(filtered_rows) <= most


@pytest.mark.parametrize("most_salted", [1, 200], ids=["everyone", "the crowded"])
def test_lookups_match_sql_when_hot_keys_are_salted(
    spark, odd, monkeypatch, most_salted
):
    overrides = {"UNSPLIT_BYTES": 0, "HOT_ROWS": 30, "MEASURED_SHARE": 1.0, "SALTS": 4}
    for name, value in {**overrides, "MOST_SALTED_KEYS": most_salted}.items():
        monkeypatch.setattr(joins, name, value)
    monkeypatch.setattr(line_lists_module, "MEASURED_SHARE", 1.0)
    monkeypatch.setattr(persons, "MOST_SALTED_KEYS", most_salted)
    for job in (hospital_reports, clinic_at_death):
        assert_same_rows(
            run_job_with_sql_parameters(job, spark, odd).collect(),
            run_sql(odd, load_job_sql(job))[1],
        )


def test_tiled_join_distributes_hot_key_across_tasks(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 20)
    left_df, right_df = (
        spark.range(300).selectExpr("greatest(id, 199) AS key", f"id AS {n}")
        for n in "ab"
    )
    pairs = (
        tiled_join(left_df, right_df, ["key"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len(pairs) == len({row[:3] for row in pairs}) == 200**2 + 100
    assert max(Counter(row.task for row in pairs).values()) < len(pairs) / 8


def test_batch_reads_only_stays_linked_to_its_medical_cards(spark, odd):
    extract = Extract(spark, odd)
    stays_df = restrict_to_certificates(
        extract, extract.cert.where("agent = 1")
    ).hosp_history
    reference_sql = "SELECT h.id FROM hosp_history h JOIN medcard m ON m.id = patient WHERE agent = 1"
    assert_same_rows(stays_df.select("id").collect(), run_sql(odd, reference_sql)[1])
