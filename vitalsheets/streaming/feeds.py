"""Input feeds for new source table rows, and the base class for jobs that consume them.

A feed is a folder named after its table. Each delivery is a subfolder of Parquet files.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vitalsheets.files import Folder, ScratchFolder
from vitalsheets.operators.frames import row_hash, union_by_name
from vitalsheets.sources.extract import Extract, conform_to_schema
from vitalsheets.sources.schemas import get_ddl

# Default number of deliveries that a backfill splits the source rows into.
NUM_DELIVERIES = 3


def write_delivery(df: DataFrame, feed_path: str, name: str) -> None:
    """Write a delivery to a feed, skipping it if one with the same name already exists.

    The data is staged in a hidden folder and then renamed. Where folder renames are atomic, as on
    HDFS or a mounted file system, a stream never reads a partial delivery.
    """
    if not re.fullmatch(r"[^\W_][\w.-]*", name):
        raise ValueError(
            f"a delivery needs a plain name that starts with a letter or digit: {name}"
        )
    folder = Folder(df.sparkSession, feed_path)
    if name not in folder.names():
        with ScratchFolder(df.sparkSession, feed_path, prefix="_incoming") as staging:
            df.write.parquet(staging.path)
            folder.receive(staging.path, name)


def read_deliveries(spark: SparkSession, feed_path: str, schema: str) -> DataFrame:
    """Read a feed as a streaming DataFrame."""
    Folder(spark, feed_path).create()
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(feed_path)
    )


class FeedJob(ABC):
    """A streaming job that reads feeds and stores its output and checkpoints in one folder.

    Every row is processed exactly once, even if the job is stopped at any point and restarted on
    the same folder.
    """

    # The source tables to read from feeds.
    tables: tuple[str, ...]

    def __init__(self, spark: SparkSession, feeds_root: str, folder: str) -> None:
        self.spark = spark
        self.feeds = feeds_root
        self.folder = folder

    @abstractmethod
    def stages(self) -> Iterator[DataStreamWriter]:
        """Yield the stream writers, upstream first. Each is started before the next is built."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def drain(self) -> None:
        """Process all available data and stop. Suitable for scheduled jobs."""
        for query in self._start(availableNow=True):
            query.awaitTermination()

    def keep_running(self, every: str = "1 minute") -> list[StreamingQuery]:
        """Process new data at a fixed trigger interval until the returned queries are stopped."""
        return list(self._start(processingTime=every))

    def backfill(
        self, extract: Extract, num_deliveries: int = NUM_DELIVERIES
    ) -> DataFrame:
        """Replay an extract's rows in ``entered_at`` order and return the job's output.

        Each delivery is fully processed before the next is written. An interrupted backfill
        resumes where it stopped.
        """
        source_dfs = {table: getattr(extract, table) for table in self.tables}
        hashes_df = union_by_name(
            df.select("entered_at", row_hash(df)) for df in source_dfs.values()
        )
        digest, start, end = hashes_df.agg(
            F.sum("digest"), F.min("entered_at"), F.max("entered_at")
        ).first()
        prefix = f"backfill-{digest}-in-{num_deliveries}-"
        self._refuse_other_backfill(prefix)
        for index, time_filter in enumerate(
            _split_time_range(start, end, num_deliveries)
        ):
            for table, df in source_dfs.items():
                write_delivery(
                    df.where(time_filter), f"{self.feeds}/{table}", f"{prefix}{index}"
                )
            self.drain()
        return self.read()

    def feed(self, table: str) -> DataFrame:
        """Read a source table's feed as a stream conforming to its declared schema."""
        return conform_to_schema(
            table, read_deliveries(self.spark, f"{self.feeds}/{table}", get_ddl(table))
        )

    def _start(self, **trigger: str | bool) -> Iterator[StreamingQuery]:
        for index, writer in enumerate(self.stages()):
            checkpoint_path = f"{self.folder}/progress/{index}"
            yield writer.option("checkpointLocation", checkpoint_path).trigger(
                **trigger
            ).start()

    def _refuse_other_backfill(self, prefix: str) -> None:
        for table in self.tables:
            for name in Folder(self.spark, f"{self.feeds}/{table}").names():
                if name.startswith("backfill-") and not name.startswith(prefix):
                    raise ValueError(
                        f"the {table} feed holds {name}; rows would arrive twice"
                    )


def _split_time_range(
    start: datetime | None, end: datetime | None, num_splits: int
) -> list[Column]:
    """Return ``entered_at`` predicates that split the time range into equal intervals."""
    cutoffs = [
        start + (end - start) * i / num_splits
        for i in range(1, num_splits)
        if start is not None
    ]
    before_cutoffs = [
        F.col("entered_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
        for cutoff in cutoffs
    ]
    return [
        ~before_lower & before_upper
        for before_lower, before_upper in pairwise(
            [F.lit(False), *before_cutoffs, F.lit(True)]
        )
    ]
