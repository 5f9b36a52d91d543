"""Intermediate results, kept on the shared storage that ``spark.checkpoint.dir`` names.

Nothing here depends on an executor's memory or disk, so a job survives the loss of any executor.
"""

from __future__ import annotations

import io
import logging
import re
import tempfile
import zipfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from vitalsheets.files import ScratchFolder

log = logging.getLogger(__name__)

# Sentinel value for a job's ``output`` that requests a new folder on shared storage.
NEW_FOLDER = "<new folder>"

_scoped_scratch_folders: ContextVar[list[ScratchFolder]] = ContextVar("short_lived")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    It must be configured except in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="vitalsheets-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return the requested output folder, defaulting to a new one on shared storage."""
    if output and output != NEW_FOLDER:
        return output
    folder = f"{get_shared_folder(spark)}/vitalsheets/{job_name}-{uuid4().hex}"
    log.info("the output goes to %s", folder)
    return folder


def resolve_persistent_folder(
    spark: SparkSession, output: str | None, name: str = ""
) -> str:
    """Return the requested folder, defaulting to a Spark warehouse folder shared across runs."""
    if output:
        return resolve_output_folder(spark, output, name or "reports")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}".rstrip("/")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and ordering."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table that is removed on application exit.

    Unlike a checkpoint, a table supports column pruning and gives the optimizer accurate size
    statistics for choosing between broadcast and shuffle joins.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark, f"{get_shared_folder(spark)}/vitalsheets")
    _scoped_scratch_folders.get([]).append(folder)
    rows.write.parquet(folder.path, partitionBy=list(partition_by) or None)
    folder.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Remove tables materialized in this context on exit, so a stream does not accumulate them."""
    folders: list[ScratchFolder] = []
    token = _scoped_scratch_folders.set(folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in folders:
            folder.remove()


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors, in case it is installed only on the driver."""
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        # The package was imported from an archive, which spark-submit has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = ScratchFolder(spark, f"{get_shared_folder(spark)}/vitalsheets")
    archive_name = f"vitalsheets-{uuid4().hex}.zip"
    folder.write(archive_name, buffer.getvalue())
    folder.remove_at_exit()
    spark.sparkContext.addPyFile(f"{folder.path}/{archive_name}")
