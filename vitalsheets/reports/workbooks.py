"""Export forms as spreadsheet workbooks: one per report, with a worksheet for each of its sheets.

A sheet that exceeds the worksheet row limit is paginated into additional worksheets, ``NAME (2)``
and so on. Past the page limit, the report is split into additional workbooks or *volumes*,
``ID (2).xlsx`` and so on. This bounds the amount of data that a single task writes.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from functools import partial
from itertools import chain, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalsheets.files import Folder, TaskFolder, escape_file_name
from vitalsheets.operators.frames import union_by_name
from vitalsheets.operators.ordering import number_ordered_rows
from vitalsheets.periods import Period
from vitalsheets.plans.columns import ALL_COLUMNS
from vitalsheets.plans.forms import SHEET_COLUMNS, SHEET_KEY, STANDARD_FORMS, Form
from vitalsheets.plans.line_lists import format_dates, build_sorted_sheets
from vitalsheets.reports.run import resolve_form_folders
from vitalsheets.sinks import xlsx
from vitalsheets.sources.extract import Extract
from vitalsheets.workspace import materialize, ship_library

log = logging.getLogger(__name__)

# Worksheet name used for single-sheet forms.
SINGLE_WORKSHEET_NAME = "Sheet1"

_WORKBOOK_KEY = ("form", "report_id", "volume")
_WORKSHEET_KEY = (*_WORKBOOK_KEY, "sheet_no", "page", "column_count", "group_size")
_STATS_COLUMNS = (
    "row_count",
    "number_cells",
    "text_cells",
    "number_sum",
    "total_chars",
)


class _WorksheetChunk(NamedTuple):
    """Consecutive rows of one worksheet.

    ``book`` holds the ``_WORKBOOK_KEY`` values and ``worksheet`` the rest of ``_WORKSHEET_KEY``.
    """

    book: tuple
    worksheet: tuple
    cells: pa.RecordBatch


def report_workbooks(
    spark: SparkSession,
    source: str,
    *,
    run_day: date,
    period: Period | None = None,
    forms: Sequence[Form] = STANDARD_FORMS,
    output: str | None = None,
    folders: Mapping[str, str] | None = None,
    worksheet_rows: int = xlsx.MAX_ROWS - 1,
    worksheets_per_volume: int = 4,
) -> DataFrame:
    """Write the forms as workbooks, read them back and return statistics for each sheet.

    A rerun overwrites the workbooks of its reports and truncates stale volumes to empty files.
    """
    if not 0 < worksheet_rows < xlsx.MAX_ROWS:
        raise ValueError(
            f"a worksheet takes a header and up to {xlsx.MAX_ROWS - 1} rows"
        )
    titles = {form.name: _worksheet_titles(form) for form in forms}
    period = period or Period.default(run_day)
    lines_df = build_sorted_sheets(
        Extract(spark, source, period), forms, period, run_day
    )
    paths = resolve_form_folders(spark, forms, output, folders)
    task_folders = {
        name: Folder(spark, path).for_tasks() for name, path in paths.items()
    }
    labels = {form.name: form.headers for form in forms}

    ship_library(spark)
    workbooks_df = materialize(
        _paginate_into_volumes(
            lines_df, forms, worksheet_rows, worksheets_per_volume
        ).mapInArrow(
            partial(
                _write_workbooks, titles=titles, labels=labels, folders=task_folders
            ),
            "form string, report_id string, volume long",
        )
    )
    for name, path in paths.items():
        log.info("the workbooks of %s are in %s", name, path)
    last_volumes_df = workbooks_df.groupBy("form", "report_id").agg(F.max("volume"))
    last_volumes_df.foreach(partial(_truncate_stale_volumes, folders=task_folders))

    worksheet_schema = (
        "form string, report_id string, sheet string, sheet_no long, column_count long"
    )
    # Repartition explicitly: each tiny row represents a whole workbook, so size-based partitioning
    # would assign them all to one task.
    stats_df = workbooks_df.repartitionByRange(
        workbooks_df.count(), *_WORKBOOK_KEY
    ).mapInArrow(
        partial(_profile_workbooks, folders=task_folders),
        ", ".join([worksheet_schema, *(f"{name} long" for name in _STATS_COLUMNS)]),
    )
    int_cols = (
        F.col(name).cast("int").alias(name) for name in ("sheet_no", "column_count")
    )
    return stats_df.groupBy(*SHEET_KEY, *int_cols).agg(
        *(F.sum(name).alias(name) for name in _STATS_COLUMNS)
    )


def _worksheet_titles(form: Form) -> list[str]:
    titles = (
        [sheet.name for sheet in form.sheets]
        if len(form.sheets) > 1
        else [SINGLE_WORKSHEET_NAME]
    )
    for title in titles:
        if len(_add_number_suffix(title, 99)) > xlsx.MAX_SHEET_NAME_LENGTH or re.search(
            r"[][:*?/\\]", title
        ):
            raise ValueError(f"{title!r} cannot be the name of a worksheet")
    return titles


def _paginate_into_volumes(
    lines_df: DataFrame, forms: Sequence[Form], size: int, pages_per_volume: int
) -> DataFrame:
    """Split sheets into pages of ``size`` rows, partitioned by volume and sorted within each.

    A sheet's marker row (``row_no`` 0) is replicated to every volume of its report.
    """
    numbered_df = format_dates(number_ordered_rows(lines_df, SHEET_KEY)).withColumns(
        {name: F.col(name) - 1 for name in ("row_no", "group_size")}
    )
    paginated_df = numbered_df.where("is_line").selectExpr(
        "*",
        f"(row_no - 1) DIV {size * pages_per_volume} + 1 AS volume",
        f"(row_no - 1) DIV {size} % {pages_per_volume} + 1 AS page",
    )
    markers_df = (
        numbered_df.where("is_line IS NULL")
        .select(*SHEET_COLUMNS, "row_no", "group_size")
        .withColumn(
            "longest", F.max("group_size").over(Window.partitionBy("form", "report_id"))
        )
        .withColumn(
            "volumes",
            F.expr(f"greatest(longest - 1, 0) DIV {size * pages_per_volume} + 1"),
        )
        .selectExpr("*", "explode(sequence(1, volumes)) AS volume", "1L AS page")
    )
    sheet_no = F.coalesce(
        *(
            F.when(
                (F.col("form") == form.name) & (F.col("sheet") == sheet.name),
                sheet_index,
            )
            for form in forms
            for sheet_index, sheet in enumerate(form.sheets)
        )
    )
    return (
        union_by_name([paginated_df, markers_df])
        .withColumn("sheet_no", sheet_no)
        .select(*_WORKSHEET_KEY, "row_no", *ALL_COLUMNS)
        .repartition(*_WORKBOOK_KEY)
        .sortWithinPartitions(*_WORKBOOK_KEY, "sheet_no", "row_no")
    )


def _add_number_suffix(name: str, number: int) -> str:
    return name if number == 1 else f"{name} ({number})"


def _workbook_file_name(report_id: str, volume: int) -> str:
    # Escape "(" so that a report's file name cannot collide with another report's later volume.
    return (
        _add_number_suffix(escape_file_name(report_id).replace("(", "%28"), volume)
        + ".xlsx"
    )


def _write_workbooks(
    batches: Iterator[pa.RecordBatch],
    titles: Mapping[str, Sequence[str]],
    labels: Mapping[str, Sequence[str]],
    folders: Mapping[str, TaskFolder],
) -> Iterator[pa.RecordBatch]:
    def iter_worksheets(
        form_name: str, chunks: Iterator[_WorksheetChunk]
    ) -> Iterator[xlsx.Worksheet]:
        for (sheet_no, page, column_count, row_count), worksheet_chunks in groupby(
            chunks, attrgetter("worksheet")
        ):
            content = chain(
                [labels[form_name][:column_count]],
                (chunk.cells for chunk in worksheet_chunks),
            )
            yield xlsx.Worksheet(
                _add_number_suffix(titles[form_name][sheet_no], page),
                content,
                row_count,
            )

    for workbook_key, chunks in groupby(
        _split_by_worksheet(batches), attrgetter("book")
    ):
        with folders[workbook_key[0]].writing(
            _workbook_file_name(*workbook_key[1:])
        ) as file:
            xlsx.write_workbook(file, iter_worksheets(workbook_key[0], chunks))
        yield pa.RecordBatch.from_pylist([dict(zip(_WORKBOOK_KEY, workbook_key))])


def _split_by_worksheet(batches: Iterator[pa.RecordBatch]) -> Iterator[_WorksheetChunk]:
    """Split record batches at worksheet boundaries. Sheet marker rows contribute no cells."""
    for batch in batches:
        run_ends = (
            pc.run_end_encode(batch[name]).run_ends.to_pylist()
            for name in _WORKSHEET_KEY
        )
        for start, stop in pairwise(sorted({0, *chain(*run_ends)})):
            key_values = {name: batch[name][start].as_py() for name in _WORKSHEET_KEY}
            data_start = start + (batch["row_no"][start].as_py() == 0)
            cells = batch.select(ALL_COLUMNS[: key_values["column_count"]])[
                data_start:stop
            ]
            yield _WorksheetChunk(
                tuple(map(key_values.pop, _WORKBOOK_KEY)),
                tuple(key_values.values()),
                cells,
            )


def _truncate_stale_volumes(
    book: tuple[str, str, int], folders: Mapping[str, TaskFolder]
) -> None:
    form_name, report_id, volume = book
    non_empty_files = set(folders[form_name].filled_files())
    while (
        file_name := _workbook_file_name(report_id, volume := volume + 1)
    ) in non_empty_files:
        folders[form_name].write_empty(file_name)


def _profile_workbooks(
    batches: Iterator[pa.RecordBatch], folders: Mapping[str, TaskFolder]
) -> Iterator[pa.RecordBatch]:
    for workbook in (row for batch in batches for row in batch.to_pylist()):
        file_name = _workbook_file_name(workbook["report_id"], workbook.pop("volume"))
        sheet_names = []
        page = 0
        with folders[workbook["form"]].reading(file_name) as file:
            for title, stats in xlsx.profile_workbook(file):
                page = (
                    page + 1
                    if sheet_names
                    and title == _add_number_suffix(sheet_names[-1], page + 1)
                    else 1
                )
                if page == 1:
                    sheet_names.append(title)
                sheet = {"sheet": sheet_names[-1], "sheet_no": len(sheet_names)}
                yield pa.RecordBatch.from_pylist([workbook | sheet | stats._asdict()])
