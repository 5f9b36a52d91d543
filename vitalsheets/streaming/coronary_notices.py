"""Emit notices of acute coronary deaths by joining the certificate and cause line streams."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitalsheets.files import Folder
from vitalsheets.functions.dates import to_event_time
from vitalsheets.operators.frames import union_by_name
from vitalsheets.operators.joins import broadcast_if_small
from vitalsheets.plans.catalogues import ACUTE_CORONARY, matches_any
from vitalsheets.plans.causes import get_causes, in_chain
from vitalsheets.plans.deaths import deaths
from vitalsheets.sources.extract import Extract
from vitalsheets.streaming.feeds import (
    NUM_DELIVERIES,
    FeedJob,
    write_delivery,
    read_deliveries,
)
from vitalsheets.workspace import materialize, resolve_output_folder, short_lived_tables

# A cause line matches only if it was entered within this window around its certificate's entry.
HOURS_BEFORE = 24
HOURS_AFTER = 720

_EVENT_SCHEMA = (
    "cert_id bigint, mkb string, lpu bigint, date_death timestamp_ntz, time timestamp"
)
_NOTICE_SCHEMA = "cert_id bigint, mkb string, lpu bigint, date_death timestamp_ntz"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MICROSECOND = timedelta(microseconds=1)


class CoronaryNoticeStream(FeedJob):
    """Joins the two feeds and emits one notice per certificate and coronary code.

    The first stage converts both feeds to *events*, pre-aggregated so that no single certificate
    can bloat the join state. The second is a stream-stream join with a watermark delay of
    ``disorder``. The first stage records certificates with rows behind the watermark, and
    ``catch_up`` reprocesses them from the stored events, so out-of-order data never loses a notice.
    """

    tables = ("cert", "death_cause")

    def __init__(
        self,
        spark: SparkSession,
        feeds_folder: str,
        folder: str,
        state_partitions: int | None = None,
        disorder: timedelta = timedelta(days=1),
    ) -> None:
        super().__init__(spark, feeds_folder, folder)
        self._events = f"{folder}/events"
        self._late = f"{folder}/late"
        self._notices = f"{folder}/notices"
        self._caught_up = f"{folder}/caught_up"
        self._state_partitions = state_partitions or spark.conf.get(
            _SHUFFLE_PARTITIONS_KEY
        )
        self._disorder = disorder // _MICROSECOND

    def stages(self) -> Iterator[DataStreamWriter]:
        is_coronary = in_chain() & matches_any(ACUTE_CORONARY, F.col("mkb"))
        cause_lines = (
            get_causes(self.feed("death_cause"))
            .where(is_coronary)
            .select("cert_id", "mkb", "entered_at")
        )
        certificates = deaths(self.feed("cert")).select(
            "cert_id", "lpu", "date_death", "entered_at"
        )
        yield union_by_name([cause_lines, certificates]).writeStream.foreachBatch(
            self._store_events
        )
        with _shuffle_partitions(self.spark, self._state_partitions):
            matches = self._matches(
                read_deliveries(self.spark, self._events, _EVENT_SCHEMA)
            )
            yield matches.writeStream.format("parquet").option("path", self._notices)

    def drain(self) -> None:
        super().drain()
        self.catch_up()

    def catch_up(self) -> None:
        """Emit notices missed due to late rows. Call periodically when using ``keep_running``."""
        if not Folder(self.spark, self._late).names():
            return
        delivery_name = f"after-{len(Folder(self.spark, self._events).names())}-batches"
        late_ids = broadcast_if_small(
            self._stored(self._late, "cert_id bigint").distinct()
        )
        events = self._stored(self._events, _EVENT_SCHEMA).join(
            late_ids, "cert_id", "left_semi"
        )
        missing_notices = self._matches(events).join(
            self.read(), ["cert_id", "mkb"], "left_anti"
        )
        write_delivery(missing_notices, self._caught_up, delivery_name)

    def read(self) -> DataFrame:
        # Deduplicate: an on-time line can repeat the code of a late one already handled by catch_up.
        streamed_notices = self.spark.read.schema(_NOTICE_SCHEMA).parquet(self._notices)
        return streamed_notices.union(
            self._stored(self._caught_up, _NOTICE_SCHEMA)
        ).distinct()

    def _stored(self, path: str, schema: str) -> DataFrame:
        Folder(self.spark, path).create()
        return self.spark.read.schema(schema).parquet(path, recursiveFileLookup=True)

    def _store_events(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store each certificate, plus the first and last cause line per certificate, code and day.

        The join window is longer than a day, so if it contains any of a day's lines it also
        contains the first or the last. Each delivery's name ends with its maximum event time,
        which later batches use to compute the watermark.
        """
        event_time = to_event_time("entered_at")
        with short_lived_tables():
            events = materialize(
                batch_df.groupBy(
                    "cert_id", "mkb", "lpu", "date_death", F.to_date("entered_at")
                )
                .agg(
                    F.array_distinct(
                        F.array(F.min(event_time), F.max(event_time))
                    ).alias("times")
                )
                .select(
                    "cert_id",
                    "mkb",
                    "lpu",
                    "date_death",
                    F.explode("times").alias("time"),
                )
            )
            event_micros = F.unix_micros("time")
            min_time, max_time = events.agg(
                F.min(event_micros), F.max(event_micros)
            ).first()
            if max_time is None:
                return
            name_parts = (
                name.split("-") for name in Folder(self.spark, self._events).names()
            )
            previous_max_time = max(
                (int(until) for _, n, _, until in name_parts if int(n) < batch_id),
                default=0,
            )
            if min_time <= (watermark := previous_max_time - self._disorder):
                write_delivery(
                    events.where(event_micros <= watermark).select("cert_id"),
                    self._late,
                    f"batch-{batch_id}",
                )
            write_delivery(events, self._events, f"batch-{batch_id}-until-{max_time}")

    def _matches(self, events: DataFrame) -> DataFrame:
        """Join certificate and cause line events into notices. Accepts streaming or batch input."""
        delay = f"{self._disorder} microseconds"
        certificates = (
            events.where("mkb IS NULL").drop("mkb").withWatermark("time", delay)
        )
        cause_lines = events.where("mkb IS NOT NULL").selectExpr(
            "cert_id AS pid", "mkb", "time AS line_time"
        )
        # An interval literal would add calendar days in the session time zone, whose offset can
        # change (e.g. for daylight saving time).
        before, after = (
            F.make_interval(hours=F.lit(n)) for n in (HOURS_BEFORE, HOURS_AFTER)
        )
        in_window = F.col("line_time").between(
            F.col("time") - before, F.col("time") + after
        )
        join_condition = (F.col("pid") == F.col("cert_id")) & in_window
        return (
            certificates.join(
                cause_lines.withWatermark("line_time", delay), join_condition
            )
            .select("cert_id", "mkb", "lpu", "date_death", "time")
            .dropDuplicates(["cert_id", "mkb", "time"])
            .drop("time")
        )


def stream_coronary_notices(
    spark: SparkSession,
    source: str,
    *,
    deliveries: int = NUM_DELIVERIES,
    state_partitions: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Stream an extract's certificates and cause lines, and return the emitted coronary notices."""
    folder = resolve_output_folder(spark, output, "coronary-notices")
    job = CoronaryNoticeStream(spark, f"{folder}/feeds", folder, state_partitions)
    return job.backfill(Extract(spark, source), deliveries)


@contextmanager
def _shuffle_partitions(spark: SparkSession, partitions: int | str) -> Iterator[None]:
    """Temporarily override the session's shuffle partition count.

    A streaming query reads this setting when it first starts and keeps it permanently.
    """
    previous_value = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, partitions)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, previous_value)
