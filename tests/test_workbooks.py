"""Tests for writing, reading and profiling XLSX workbooks."""

import io
from xml.etree import ElementTree
from xml.parsers.expat import ExpatError
from zipfile import ZipFile

import pyarrow as pa
import pytest

from tests.support import (
    run_job_with_sql_parameters,
    cause,
    certificate,
    collect_row_counts,
    collect_stage_metrics,
)
from vitalsheets.plans.catalogues import prefix_rules
from vitalsheets.plans.columns import STANDARD_LABELS
from vitalsheets.plans.forms import WORKING_AGE_FORM, Form
from vitalsheets.reports.workbooks import report_workbooks
from vitalsheets.sinks import xlsx
from vitalsheets.sinks.xlsx import Worksheet, read_workbook, write_workbook


def read_workbook_rows(file):
    return {name: list(rows) for name, rows in read_workbook(file)}


def test_arbitrary_text_round_trips_in_well_formed_package():
    # The malformed strings are synthetic test data.
    row = [
        " a ",
        "=1+1",
        "007",
        'a\r\n\t"<&>',
        "\x00\x0b",
        "_x0041_",
        "_x005F\r",
        -5,
        *"z" * 30,
    ]
    buffer = io.BytesIO()
    write_workbook(
        buffer,
        [Worksheet("один & два", [row, [None, 0]]), Worksheet("empty", [], 10**6)],
    )
    assert read_workbook_rows(buffer) == {"один & два": [row, [0]], "empty": []}
    with ZipFile(buffer) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    declared_parts = {part.get("PartName") for part in parts["[Content_Types].xml"]}
    assert declared_parts - {None} == {
        f"/{name}" for name in parts if name.endswith(".xml") and "/" in name
    }
    assert all(
        f"xl/{rel.get('Target')}" in parts
        for rel in parts["xl/_rels/workbook.xml.rels"]
    )
    cell_refs = [
        cell.get("r") for cell in parts["xl/worksheets/sheet1.xml"].iterfind(".//{*}c")
    ]
    assert cell_refs[25:27] + cell_refs[-1:] == ["Z1", "AA1", "B2"]


def test_record_batches_are_written_and_profiled_like_individual_rows(monkeypatch):
    # The malformed strings are synthetic test data.
    texts = [
        " я😀 ",
        None,
        "",
        "007",
        'a\r\n\t"<&>',
        "\x00\ufffe",
        "_x0041_",
        "_x00",
        "41_",
        "&lt;",
    ]
    texts += [
        "</row><v>1</v>",
        'xml:space="preserve">',
        "\uffff",
        "_x005F\r",
        "\x85\u2028",
    ]
    rows = [
        [a, n - 9 if n % 3 else None, b] for n, a in enumerate(texts) for b in texts
    ]
    header = ["one", "number", "other"]
    batch = pa.record_batch(list(map(list, zip(*rows))), header)
    row_buffer = io.BytesIO()
    batch_buffer = io.BytesIO()
    write_workbook(row_buffer, [Worksheet("all", [header, *rows])])
    write_workbook(
        batch_buffer, [Worksheet("all", [header, batch[:0], batch[:37], batch[37:]])]
    )
    assert (
        len(
            {
                ZipFile(buffer).read("xl/worksheets/sheet1.xml")
                for buffer in (row_buffer, batch_buffer)
            }
        )
        == 1
    )

    numbers = [cell for row in rows for cell in row if isinstance(cell, int)]
    text_lengths = [len(cell) for row in rows for cell in row if isinstance(cell, str)]
    expected = (
        3,
        len(rows),
        len(numbers),
        len(text_lengths),
        sum(numbers),
        sum(text_lengths),
    )
    for chunk_size in (7, 1000, 10**6):
        monkeypatch.setattr(xlsx, "_READ_BYTES", chunk_size)
        assert dict(xlsx.profile_workbook(batch_buffer)) == {"all": expected}


def test_profile_workbook_rejects_truncated_worksheet():
    valid_buffer = io.BytesIO()
    truncated_buffer = io.BytesIO()
    write_workbook(valid_buffer, [Worksheet("all", [["label"], ["text"]])])
    with ZipFile(valid_buffer) as valid_archive, ZipFile(
        truncated_buffer, "w"
    ) as truncated_archive:
        for name in valid_archive.namelist():
            truncated_archive.writestr(
                name, valid_archive.read(name).removesuffix(b"</worksheet>")
            )
    with pytest.raises(ExpatError):
        list(xlsx.profile_workbook(truncated_buffer))


def test_each_workbook_is_read_back_in_separate_task(spark, extract_of, tmp_path):
    source = extract_of(cert=[certificate(1)], death_cause=[cause(1, 1, "I21")])
    form = Form(
        "own",
        {f"r{n}": prefix_rules("I21") for n in range(11)},
        WORKING_AGE_FORM.sheets,
    )
    stats_df = run_job_with_sql_parameters(
        report_workbooks, spark, source, forms=[form], output=str(tmp_path)
    )
    assert (
        max(
            stage.numTasks() for stage in collect_stage_metrics(spark, stats_df.collect)
        )
        == 11
    )


def test_long_report_splits_into_worksheets_and_volumes_overwritten_on_rerun(
    spark, extract_of, tmp_path
):
    source = extract_of(
        cert=[certificate(n, lpu=n) for n in range(3)],
        death_cause=[cause(n, 1, "I21") for n in range(3)],
        facility=[{"id": 1, "fullname": "Б"}, {"id": 2, "fullname": "А"}],
    )
    form = Form("own", {"heart/acute": prefix_rules("I21")}, WORKING_AGE_FORM.sheets)
    job_kwargs = {"forms": [form], "folders": {"own": str(tmp_path)}}
    stats_df = run_job_with_sql_parameters(
        report_workbooks,
        spark,
        source,
        worksheet_rows=1,
        worksheets_per_volume=2,
        **job_kwargs,
    )
    assert set(collect_row_counts(stats_df, "sheet", "row_count")) == {
        ("мужчины", 3),
        ("женщины", 0),
    }
    first_volume = tmp_path / "heart%2Facute.xlsx"
    second_volume = tmp_path / "heart%2Facute (2).xlsx"
    assert read_workbook_rows(first_volume)["женщины"] == [list(STANDARD_LABELS[:30])]
    leading_cells = [
        {
            name: [row[0] for row in rows]
            for name, rows in read_workbook_rows(volume).items()
        }
        for volume in (first_volume, second_volume)
    ]
    assert leading_cells == [
        {"мужчины": ["ЛПУ", "А"], "мужчины (2)": ["ЛПУ", "Б"], "женщины": ["ЛПУ"]},
        {"мужчины": ["ЛПУ", "N0"], "женщины": ["ЛПУ"]},
    ]

    run_job_with_sql_parameters(report_workbooks, spark, source, **job_kwargs)
    assert (
        len(read_workbook_rows(first_volume)["мужчины"]) == 4
        and second_volume.read_bytes() == b""
    )
