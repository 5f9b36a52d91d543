"""Test the headers, row order and contents of written sheets, including reruns and restarts."""

from collections import Counter
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    RUN_DAY,
    run_job_with_sql_parameters,
    at,
    cause,
    certificate,
    place,
    collect_row_counts,
    run_sql,
    settings,
    count_shuffled_rows,
    read_written_sheets,
)
from vitalsheets.definitions import load_job_sql
from vitalsheets.periods import Period
from vitalsheets.plans.catalogues import prefix_rules
from vitalsheets.plans.columns import STANDARD_LABELS
from vitalsheets.plans.forms import STANDARD_FORMS
from vitalsheets.reports.delivery import finish_run, report_files_readback
from vitalsheets.reports.forms import custom_catalogue_reports, hospital_reports
from vitalsheets.reports.run import ReportRun, full_report_run
from vitalsheets.reports.updates import hospital_reports_refresh
from vitalsheets.sinks.manifests import ManifestLog
from vitalsheets.sinks.sheets import read_sheets
from vitalsheets.sources.extract import Extract

SMALL_FORMS = [
    replace(form, catalogue={"heart": prefix_rules("I21"), "lungs": prefix_rules("J")})
    for form in STANDARD_FORMS
]


@pytest.fixture
def two_years(extract_of):
    return extract_of(
        cert=[certificate(1, date_death=at("2023-05-05")), certificate(2)],
        death_cause=[cause(1, 1, "J18"), cause(1, 2, "I21"), cause(2, 1, "I21")],
        death_content=[place(1), place(2)],
    )


def test_sheets_preserve_rows_and_order_across_part_files(spark, odd, tmp_path):
    labels = [f'Графа "{number}", мес.' for number in range(31)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        lines_df = run_job_with_sql_parameters(
            custom_catalogue_reports, spark, odd, labels=labels, output=str(tmp_path)
        )
    sheets = read_written_sheets(tmp_path)
    assert len(sheets) == 7 * 3
    assert max(map(len, sheets.values())) > 1
    assert sheets["nothing", "men"] == [[labels[:30]]]

    written = Counter()
    for (report_id, sheet), files in sheets.items():
        has_extra_column = sheet == "hospital" and report_id in (
            "heart, acute",
            "ends at I24",
        )
        assert all(records[0] == labels[: 30 + has_extra_column] for records in files)
        rows = [row for records in files for row in records[1:]]
        facilities = [row[0] for row in rows]
        assert facilities == sorted(facilities, key=lambda name: (not name, name))
        written.update(
            (report_id, sheet, *row, *[""] * (not has_extra_column)) for row in rows
        )
    expected = (
        tuple("" if cell is None else str(cell) for cell in row)
        for row in lines_df.collect()
    )
    assert written == Counter(expected)
    assert collect_row_counts(
        read_sheets(spark, str(tmp_path)), *lines_df.columns
    ) == collect_row_counts(lines_df)


def test_sheet_rows_are_merged_and_sorted_in_one_shuffle(spark, extract_of, tmp_path):
    source = extract_of(
        cert=[
            *map(certificate, range(200)),
            certificate(200, agent=0, c_num_char="N0"),
        ],
        death_cause=[cause(cert_id, 1, "I21") for cert_id in range(201)],
        death_content=map(place, range(201)),
    )
    form = replace(
        STANDARD_FORMS[0], catalogue={f"r{n}": prefix_rules("I21") for n in range(50)}
    )

    def write_reports():
        manifest = run_job_with_sql_parameters(
            full_report_run, spark, source, forms=[form], output=str(tmp_path)
        )
        assert collect_row_counts(manifest, "row_count") == {(200,): 50}

    assert count_shuffled_rows(spark, write_reports) < 1.5 * 200 * 50


def test_control_characters_round_trip_through_both_readers(
    spark, extract_of, tmp_path
):
    # These corrupted strings are synthetic test data.
    texts = [
        "a\rb",
        "\r",
        "a\r",
        "\ufeffa",
        "a\x00b",
        "\x00",
        "a\u2028b",
        '""',
        "\\",
        "\n",
    ]
    source = extract_of(
        cert=[certificate(cert_id) for cert_id in range(len(texts))],
        death_cause=[cause(n, 1, "I21", disease=text) for n, text in enumerate(texts)],
        death_content=[place(cert_id) for cert_id in range(len(texts))],
    )
    run_job_with_sql_parameters(
        full_report_run, spark, source, forms=SMALL_FORMS[:1], output=str(tmp_path)
    )
    ((header, *rows),) = read_written_sheets(tmp_path / "hospstat")["heart", "all"]
    assert [row[header.index("Причина А")] for row in rows] == texts
    readback_df = read_sheets(spark, str(tmp_path / "hospstat")).orderBy("c_num_char")
    assert [row.disease_1 for row in readback_df.collect()] == texts


def test_readback_statistics_match_line_lists(spark, source):
    _, lines = run_sql(source, load_job_sql(hospital_reports))
    expected = Counter()
    for report_id in STANDARD_FORMS[0].catalogue:
        rows = [row[1:] for row in lines if row[0] == report_id]
        for index, label in enumerate(
            STANDARD_LABELS[: 30 + report_id.startswith("I2")]
        ):
            cells = [str(row[index]) for row in rows if row[index] is not None]
            expected[
                report_id, index + 1, label, len(rows), len(cells), sum(map(len, cells))
            ] += 1
    assert (
        collect_row_counts(
            run_job_with_sql_parameters(report_files_readback, spark, source)
        )
        == expected
    )


def test_rerun_overwrites_sheets_and_preserves_unrelated_files(
    spark, two_years, tmp_path
):
    run_options = {"forms": SMALL_FORMS[:1], "output": str(tmp_path)}
    run_job_with_sql_parameters(
        full_report_run,
        spark,
        two_years,
        start_text="01.01.2023",
        finish_text="31.12.2023",
        **run_options,
    )
    folder = tmp_path / "hospstat"
    sheet_dir = folder / "report_id=heart" / "sheet=all"
    note = sheet_dir / "note.csv"
    second_part = sheet_dir / "part-00001.csv"
    other_report = folder / "report_id=other" / "sheet=all" / "part-00000.csv"
    other_report.parent.mkdir(parents=True)
    for unrelated_file in (note, other_report):
        unrelated_file.write_text("kept")
    second_part.write_bytes((sheet_dir / "part-00000.csv").read_bytes())

    manifest = run_job_with_sql_parameters(
        full_report_run,
        spark,
        two_years,
        start_text="2023",
        finish_text=None,
        **run_options,
    )
    assert collect_row_counts(
        manifest, "report_id", "period_start", "column_count", "row_count"
    ) == Counter(
        [("heart", date(2024, 1, 1), 31, 1), ("lungs", date(2024, 1, 1), 30, 0)]
    )
    assert collect_row_counts(read_sheets(spark, str(folder)), "c_num_char") == Counter(
        [("N2",)]
    )
    assert read_written_sheets(folder)["lungs", "all"] == [[list(STANDARD_LABELS[:30])]]
    assert note.read_text() == other_report.read_text() == "kept"
    assert second_part.read_bytes() == b""
    assert not list(folder.glob("_incoming*"))
    assert not (tmp_path / "trudstat").exists()


def test_interrupted_run_resumes_without_rewriting_sheets(
    spark, two_years, tmp_path, monkeypatch
):
    folders = {form.name: str(tmp_path / form.name) for form in SMALL_FORMS}
    period = Period.default(RUN_DAY)
    run = ReportRun(Extract(spark, two_years), SMALL_FORMS, period, RUN_DAY, folders)
    replace(run, period=Period(date(2023, 1, 1), date(2023, 12, 31))).write()

    original_finish = ManifestLog.finish

    def interrupt_second_form(log, parameters, manifest):
        if manifest.first().form == "trudstat":
            raise InterruptedError
        original_finish(log, parameters, manifest)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ManifestLog, "finish", interrupt_second_form)
        run.resume()
    with pytest.raises(FileNotFoundError, match="has not finished"):
        run.manifest()

    hospital_files = set((tmp_path / "hospstat").rglob("*"))
    death_date = date(2024, 3, 10)
    assert collect_row_counts(finish_run(run)) == Counter(
        [
            ("hospstat", "heart", "all", 1, death_date, death_date, 1),
            ("hospstat", "lungs", "all", 0, None, None, 1),
            ("trudstat", "heart", "мужчины", 1, death_date, death_date, 2),
            ("trudstat", "heart", "женщины", 0, None, None, 2),
            ("trudstat", "lungs", "мужчины", 0, None, None, 2),
            ("trudstat", "lungs", "женщины", 0, None, None, 2),
        ]
    )
    assert set((tmp_path / "hospstat").rglob("*")) == hospital_files


def test_invalid_date_fails_before_writing_output(spark, two_years, tmp_path):
    with pytest.raises(ValueError, match="calendar day"):
        run_job_with_sql_parameters(
            full_report_run,
            spark,
            two_years,
            start_text="31.02.2024",
            output=str(tmp_path),
        )
    assert not list(tmp_path.iterdir())


def test_forms_cannot_share_a_folder(spark, two_years, tmp_path):
    with pytest.raises(ValueError, match="folder of its own"):
        run_job_with_sql_parameters(
            full_report_run,
            spark,
            two_years,
            folders=dict.fromkeys(["hospstat", "trudstat"], str(tmp_path)),
        )


def test_rejects_empty_rule_table(spark, two_years):
    with pytest.raises(ValueError, match="needs reports"):
        run_job_with_sql_parameters(custom_catalogue_reports, spark, two_years)


def test_refresh_merges_late_arriving_rows_idempotently(spark, extract_of, tmp_path):
    late_ts = at("2024-11-01")
    source = extract_of(
        cert=[
            certificate(1),
            certificate(2, agent=1, c_num_char="N1", entered_at=late_ts),
        ],
        death_cause=[
            cause(1, 1, "I22"),
            cause(2, 2, "I22.1"),
            cause(1, 3, "I24", entered_at=late_ts),
        ],
        death_content=[place(1), place(2)],
    )
    columns = ("report_id", "mkb_1", "mkb_2", "mkb_3")
    expected = Counter(
        [("I22_stac_pd", "I22", "I22.1", "I24"), ("I24_stac_pd", "I22", None, "I24")]
    )
    assert (
        collect_row_counts(
            run_job_with_sql_parameters(
                hospital_reports_refresh, spark, source, output=str(tmp_path)
            ),
            *columns,
        )
        == expected
    )
    paths_before_rerun = set(tmp_path.rglob("*"))
    assert (
        collect_row_counts(
            run_job_with_sql_parameters(
                hospital_reports_refresh, spark, source, output=str(tmp_path)
            ),
            *columns,
        )
        == expected
    )
    assert set(tmp_path.rglob("*")) == paths_before_rerun


def test_refresh_detects_new_rows_regardless_of_entry_timestamp(
    spark, extract_of, tmp_path
):
    default_ts = certificate(0)["entered_at"]
    timestamps = [at("2042-01-01"), default_ts, at("1900-01-01"), default_ts]
    # In the last extract, one entry date has different rows but the same row count.
    for cert_ids in ([0], [0, 1, 2], [0, 2, 3]):
        source = extract_of(
            cert=[certificate(n, entered_at=timestamps[n]) for n in cert_ids],
            death_cause=[
                cause(n, 1, "I21", entered_at=timestamps[n]) for n in cert_ids
            ],
            death_content=map(place, cert_ids),
        )
        result_df = hospital_reports_refresh(
            spark, source, run_day=RUN_DAY, output=str(tmp_path)
        )
        assert collect_row_counts(result_df, "c_num_char") == Counter(
            (f"N{n}",) for n in range(max(cert_ids) + 1)
        )


def test_smaller_catalogue_clears_stale_rows_in_default_folder(
    spark, two_years, caplog
):
    folder = (
        Path(spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")) / "custom"
    )
    run_reports = partial(
        custom_catalogue_reports, spark, two_years, sheets=SMALL_FORMS[0].sheets
    )
    run_reports(catalogue=SMALL_FORMS[0].catalogue, run_day=date(2023, 12, 1))
    with caplog.at_level("INFO", "vitalsheets"):
        run_reports(catalogue={"heart": prefix_rules("I21")}, run_day=RUN_DAY)
    assert str(folder) in caplog.text
    assert read_written_sheets(folder)["lungs", "all"] == [[]]
    assert collect_row_counts(read_sheets(spark, str(folder)), "c_num_char") == Counter(
        [("N2",)]
    )
