"""Read and write report sheets as UTF-8 CSV files.

Each sheet is written to ``report_id=ID/sheet=NAME/part-00000.csv``. Large sheets continue in
higher-numbered part files, each with its own header. Tasks write directly to these paths, so a
rerun overwrites them. Spark's overwrite mode would delete entire folders, including any unrelated
files stored there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from fnmatch import fnmatch
from functools import partial
from itertools import groupby
from posixpath import dirname

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalsheets.files import Folder, TaskFolder, escape_file_name
from vitalsheets.operators.frames import create_constant_table, union_by_name
from vitalsheets.operators.joins import broadcast_if_small
from vitalsheets.plans.columns import ALL_COLUMNS, COMMON_COLUMNS, NUMBER_COLUMNS
from vitalsheets.plans.forms import SHEET_COLUMNS
from vitalsheets.sinks.manifests import ManifestLog
from vitalsheets.workspace import materialize, ship_library

SHEET_PARTITION_COLUMNS = ("report_id", "sheet")

# RFC 4180 quoting with no whitespace trimming, so strings round-trip unchanged.
CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_PART_FILE_GLOB = "part-[0-9][0-9][0-9][0-9]*[0-9].csv"
# Empty marker file that lets later runs identify our sheet folders, even after an interruption.
_OWN = "_sheet"
_PARTS_SCHEMA = "form string, report_id string, sheet string, column_count int, file string, row_count long"


def write_sheets(
    lines: DataFrame, labels: Mapping[str, Sequence[str]], folders: Mapping[str, str]
) -> DataFrame:
    """Write the sheets of all forms in one pass, and return each ``file`` with its ``row_count``.

    Stale part files from earlier runs are truncated. All other files are left untouched.

    Args:
        lines: the formatted rows, sorted by sheet with ``sort_with_position``. Each sheet starts
            with a sentinel row whose ``is_line`` is null, so that empty sheets are written too.
        labels: column headers, keyed by form name.
        folders: output folders, keyed by form name.
    """
    spark = lines.sparkSession
    ship_library(spark)
    output_folders = {form: Folder(spark, folder) for form, folder in folders.items()}
    existing_sheets = [
        (form, dirname(marker))
        for form, folder in output_folders.items()
        for marker in folder.names(f"report_id=*/sheet=*/{_OWN}")
    ]
    task_folders = {form: folder.for_tasks() for form, folder in output_folders.items()}
    wide_csv, narrow_csv = (
        F.to_csv(F.struct(*columns), CSV_OPTIONS)
        for columns in (ALL_COLUMNS, COMMON_COLUMNS)
    )
    record = F.when(F.col("column_count") == len(ALL_COLUMNS), wide_csv).otherwise(
        narrow_csv
    )
    records = lines.select(
        *SHEET_COLUMNS, F.when(F.col("is_line"), record).alias("record")
    )
    parts = materialize(
        records.mapInArrow(
            partial(_write_parts, labels=labels, folders=task_folders), _PARTS_SCHEMA
        )
    )
    if existing_sheets:
        _truncate_stale_parts(
            create_constant_table(spark, existing_sheets, "form string, path string"),
            parts,
            task_folders,
        )
    return parts


def read_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the data rows of the sheets in a folder's manifest. Narrow sheets are null-padded."""
    column_types = {
        name: "int" if name in NUMBER_COLUMNS else "string" for name in ALL_COLUMNS
    }
    return _read_parts(spark, folder, column_types, header=True).drop("position")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read each sheet's header as rows of report_id, sheet, column_no (1-based) and label."""
    records = _read_parts(
        spark, folder, dict.fromkeys(ALL_COLUMNS, "string"), header=False
    )
    # Multiline CSV files are not split on read, so the first record of a sheet is a header.
    header = F.min_by(F.array(*ALL_COLUMNS), "position")
    return (
        records.groupBy(*SHEET_PARTITION_COLUMNS)
        .agg(header.alias("labels"))
        .select(
            *SHEET_PARTITION_COLUMNS, F.posexplode("labels").alias("index", "label")
        )
        .where("label IS NOT NULL")
        .selectExpr(*SHEET_PARTITION_COLUMNS, "index + 1 AS column_no", "label")
    )


def _write_parts(
    batches: Iterator[pa.RecordBatch],
    labels: Mapping[str, Sequence[str]],
    folders: Mapping[str, TaskFolder],
) -> Iterator[pa.RecordBatch]:
    """Write one part file per sheet in this partition and yield its metadata.

    The part number is 0 if the sheet starts in this partition, and the partition ID otherwise.
    """
    for (sheet, part_number), chunks in groupby(
        _split_by_sheet(batches), key=lambda chunk: chunk[:2]
    ):
        folder, row_count = folders[sheet["form"]], 0
        path = "/".join(
            f"{name}={escape_file_name(sheet[name])}"
            for name in SHEET_PARTITION_COLUMNS
        )
        part_path = f"{path}/part-{part_number:05d}.csv"
        folder.write_empty(f"{path}/{_OWN}")
        with folder.writing(part_path) as file:
            header = map(_quote_label, labels[sheet["form"]][: sheet["column_count"]])
            file.write(f"{','.join(header)}\n".encode())
            for *_, records in chunks:
                file.write(b"\n".join([*records, b""]))
                row_count += len(records)
        column_count = pa.scalar(sheet["column_count"], pa.int32())
        yield pa.RecordBatch.from_pylist(
            [
                sheet
                | {
                    "column_count": column_count,
                    "file": part_path,
                    "row_count": row_count,
                }
            ]
        )


def _split_by_sheet(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, int, Sequence[bytes]]]:
    """Split batches at sheet boundaries, yielding (sheet, part number, records) chunks."""
    part_number = TaskContext.get().partitionId()
    for batch in batches:
        records = batch["record"].cast(pa.large_binary())
        boundaries = sorted(
            {0, *pc.indices_nonzero(records.is_null()).to_pylist(), len(records)}
        )
        for start, stop in zip(boundaries, boundaries[1:]):
            part_number = part_number if records[start].is_valid else 0
            sheet = {name: batch[name][start].as_py() for name in SHEET_COLUMNS}
            yield sheet, part_number, records[start:stop].drop_null().to_numpy(
                zero_copy_only=False
            )


def _quote_label(label: str) -> str:
    return (
        '"' + label.replace('"', '""') + '"' if re.search('[",\r\n]', label) else label
    )


def _truncate_stale_parts(
    existing_sheets: DataFrame, parts: DataFrame, folders: Mapping[str, TaskFolder]
) -> None:
    def truncate_sheet_parts(sheet: tuple[str, str, list[str]]) -> None:
        form, path, written_files = sheet
        for name in folders[form].filled_files(path):
            if fnmatch(name, _PART_FILE_GLOB) and f"{path}/{name}" not in written_files:
                folders[form].write_empty(f"{path}/{name}")

    current_parts = parts.select(
        "form", F.substring_index("file", "/", 2).alias("path"), "file"
    )
    union_by_name([existing_sheets, current_parts]).groupBy("form", "path").agg(
        F.collect_list("file")
    ).foreach(truncate_sheet_parts)


def _read_parts(
    spark: SparkSession, folder: str, column_types: dict[str, str], header: bool
) -> DataFrame:
    fields = {**column_types, **dict.fromkeys(SHEET_PARTITION_COLUMNS, "string")}
    schema = ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
    reader = spark.read.schema(schema).options(
        header=header, multiLine=True, **CSV_OPTIONS
    )
    records = reader.option("pathGlobFilter", _PART_FILE_GLOB).csv(folder)
    manifest_keys = broadcast_if_small(
        ManifestLog(spark, folder).read().select(*SHEET_PARTITION_COLUMNS)
    )
    indexed_records = records.withColumn("position", F.monotonically_increasing_id())
    return indexed_records.join(
        manifest_keys, list(SHEET_PARTITION_COLUMNS), "left_semi"
    )
