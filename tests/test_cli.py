"""Tests for the command-line interface."""

import re

import pytest

from tests.support import cause, certificate, place, read_written_sheets
from vitalsheets import cli
from vitalsheets.jobs import JOBS


@pytest.fixture
def one_death(spark, extract_of, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    certificates = [certificate(1, full_years=45)]
    return extract_of(
        cert=certificates, death_cause=[cause(1, 1, "K85")], death_content=[place(1)]
    )


def test_reports_writes_selected_form_and_prints_manifest(one_death, tmp_path, capsys):
    options = ["--run-day", "2024-04-02", "--forms", "hospital", "--as-labelled"]
    cli.main(["reports", one_death, "--output", str(tmp_path), *options])
    sheets = read_written_sheets(tmp_path / "hospstat")
    assert len(sheets) == 15
    non_empty_reports = {
        report_id for (report_id, _), (records,) in sheets.items() if records[1:]
    }
    assert non_empty_reports == {"K00-K92_stac_pd", "K85-K86_stac_pd"}
    assert capsys.readouterr().out.count("2024-03-31") == 15


def test_invalid_date_exits_with_error_message(one_death, capsys):
    with pytest.raises(SystemExit):
        cli.main(["reports", one_death, "--finish", "31.02.2024"])
    assert "'31.02.2024' is not a calendar day" in capsys.readouterr().err


def test_jobs_are_listed_with_descriptions(capsys):
    cli.main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == [job.__name__ for job in JOBS]
    assert all(line.endswith(".") for line in lines)


def test_reports_uses_form_output_folder_and_derives_period_from_run_day(
    one_death, tmp_path, capsys
):
    options = ["--run-day", "2026-03-10", "--forms", "working-age"]
    cli.main(["reports", one_death, "--working-age-folder", str(tmp_path), *options])
    assert len(read_written_sheets(tmp_path)) == 34
    assert len(re.findall(r"2026-01-01 *\|2026-02-28", capsys.readouterr().out)) == 34


def test_ad_hoc_list_reads_diagnosis_and_period_from_arguments(one_death, capsys):
    command = ["job", "diagnosis_line_list", one_death, "--start", "10.03.2024"]
    with pytest.raises(SystemExit):
        cli.main(command)
    assert "needs --diagnosis" in capsys.readouterr().err
    cli.main([*command, "--finish", "10.03.2024", "--diagnosis", "cc1.mkb LIKE 'K_5'"])
    assert "K85" in capsys.readouterr().out
