"""Tests for versioned folders, keyed tables, the workspace and persisted job outputs."""

import hmac
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    run_job_with_sql_parameters,
    at,
    certificate,
    collect_row_counts,
    run_sql,
)
from vitalsheets.definitions import expand
from vitalsheets.files import Folder
from vitalsheets.operators.frames import create_constant_table
from vitalsheets.quality.causes import cause_code_cleanup
from vitalsheets.quality.certificates import certificate_validation
from vitalsheets.registry.pseudonymised import (
    MASKED_DEATHS_SQL,
    person_token,
    pseudonymised_extract,
)
from vitalsheets.registry.register import Register, certificate_register_merge
from vitalsheets.sinks import keyed_table
from vitalsheets.sinks.keyed_table import KeyedTable
from vitalsheets.sinks.versions import VersionedFolder
from vitalsheets.sources.extract import Extract
from vitalsheets.workspace import materialize, get_shared_folder, short_lived_tables

# Dummy value for tests only.
SECRET = "not-a-real-secret"


def test_folder_lists_entries_and_rejects_overwrite_by_default(spark, tmp_path):
    folder = Folder(spark, f"{tmp_path}/отчёты [2024] {{a,b}}")
    assert folder.names() == []
    for name in ("b", "_a", "sub/c"):
        folder.write_empty(name)
    assert folder.names() == ["_a", "b", "sub"]
    assert folder.names("*/c") == ["sub/c"]
    with pytest.raises(FileExistsError):
        folder.receive(f"{folder.path}/_a", "b")


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.current()
    with folder.new_version() as version:
        version.write("numbers", spark.range(2))
    with pytest.raises(InterruptedError), folder.new_version() as version:
        version.write("numbers", spark.range(5))
        raise InterruptedError
    assert folder.current().read("numbers").count() == 2


def test_keyed_table_upsert_is_idempotent_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FAN_IN", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"], {"total": F.sum})
    expected = Counter()
    for batch_id in range(1, 8):
        rows = [(None, 1), (batch_id % 3, batch_id), (batch_id % 3, 10)]
        for _ in range(2):
            table.upsert(
                f"batch-{batch_id}",
                create_constant_table(spark, rows, "key int, total bigint"),
            )
        for key, amount in rows:
            expected[key] += amount
        assert collect_row_counts(table.read()) == Counter(expected.items())
        assert len(table.live_folders()) == batch_id.bit_count()


def test_failed_upsert_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], {"total": F.sum})
    with pytest.raises(PySparkException):
        table.upsert(
            "first",
            spark.range(3).selectExpr("id", "if(id = 2, raise_error('x'), 1) AS total"),
        )
    table.upsert("first", spark.range(1).selectExpr("id", "1 AS total"))
    assert collect_row_counts(table.read()) == Counter([(0, 1)])


def test_materialize_uses_shared_folder_and_only_short_lived_tables_are_deleted(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_tables():
        (file_path,) = materialize(retained_df.coalesce(1)).inputFiles()
        folder = Folder(spark, file_path.rpartition("/")[0])
        assert get_shared_folder(spark) in file_path and folder.names()
    assert not folder.names()
    assert retained_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_every_certificate_is_either_accepted_or_quarantined(spark, odd, tmp_path):
    violations_df = run_job_with_sql_parameters(
        certificate_validation, spark, odd, output=str(tmp_path)
    )
    version = VersionedFolder(spark, str(tmp_path)).current()
    accepted_df = version.read("accepted")
    quarantined_df = version.read("quarantine")
    assert not accepted_df.isEmpty()
    assert collect_row_counts(accepted_df) + collect_row_counts(
        quarantined_df.drop("faults")
    ) == collect_row_counts(Extract(spark, odd).cert)
    assert set(collect_row_counts(quarantined_df, "id")) == set(
        collect_row_counts(violations_df, "cert_id")
    )


def test_every_cause_row_is_either_accepted_or_quarantined(spark, odd, tmp_path):
    codes_df = cause_code_cleanup(spark, odd, output=str(tmp_path))
    version = VersionedFolder(spark, str(tmp_path)).current()
    accepted_df = version.read("death_cause")
    quarantined_df = version.read("quarantine")
    assert collect_row_counts(
        accepted_df.union(quarantined_df).drop("clean_mkb")
    ) == collect_row_counts(Extract(spark, odd).death_cause)
    assert set(collect_row_counts(quarantined_df, "mkb")) == set(
        collect_row_counts(codes_df.where("verdict = 'unusable'"), "mkb")
    )


def test_register_merge_resumes_and_excludes_late_superseded_certificate(
    spark, extract_of, tmp_path
):
    initial_certs = [
        certificate(1, entered_at=at("2022-05-01")),
        certificate(2, prev_id=3, entered_at=at("2022-06-01")),
    ]
    new_certs = [
        certificate(3, entered_at=at("2023-01-01")),
        certificate(4, prev_id=1, entered_at=at("2023-02-01")),
    ]
    first_df = certificate_register_merge(
        spark, extract_of(cert=initial_certs), output=str(tmp_path)
    )
    assert collect_row_counts(first_df, "cert_id") == Counter([(1,), (2,)])
    second_df = certificate_register_merge(
        spark, extract_of(cert=initial_certs + new_certs), output=str(tmp_path)
    )
    assert collect_row_counts(second_df, "cert_id", "batch_year") == Counter(
        [(2, 2022), (4, 2023)]
    )
    assert len(VersionedFolder(spark, str(tmp_path)).history()) == 2
    live_paths = [
        f"{folder}/rows.parquet"
        for folder in Register(spark, str(tmp_path)).table.live_folders()
    ]
    assert collect_row_counts(
        spark.read.parquet(*live_paths).where("own IS NOT NULL"), "cert_id"
    ) == {(2,): 1, (4,): 1}

    same_count_certs = initial_certs + [
        new_certs[0],
        certificate(5, entered_at=at("2023-02-01")),
    ]
    third_df = certificate_register_merge(
        spark, extract_of(cert=same_count_certs), output=str(tmp_path)
    )
    assert collect_row_counts(third_df, "cert_id") == Counter([(2,), (4,), (5,)])


def test_pseudonymised_extract_uses_hmac_tokens_and_masks_rare_rows(
    spark, source, tmp_path
):
    _, rows = run_sql(source, expand(MASKED_DEATHS_SQL))
    expected = Counter(
        (
            agent
            and hmac.new(SECRET.encode(), str(agent).encode(), "sha256").hexdigest(),
            *rest,
        )
        for agent, *rest in rows
    )
    assert (
        collect_row_counts(
            pseudonymised_extract(spark, source, secret=SECRET, output=str(tmp_path))
        )
        == expected
    )
    files = filter(Path.is_file, tmp_path.rglob("*"))
    assert not any(SECRET.encode() in path.read_bytes() for path in files)


def test_secret_is_not_exposed_in_query_plan(spark, capsys):
    spark.range(1).select(person_token(F.col("id"), SECRET)).explain("extended")
    assert SECRET not in capsys.readouterr().out
