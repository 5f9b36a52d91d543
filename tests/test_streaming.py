"""Tests for streaming jobs using manual deliveries, restarts and batch replays."""

from collections import Counter
from datetime import date, timedelta

import pytest

from tests.support import (
    RUN_DAY,
    to_arrow_table,
    at,
    cause,
    certificate,
    place,
    collect_row_counts,
    settings,
)
from vitalsheets.periods import Period
from vitalsheets.plans.forms import HOSPITAL_FORM
from vitalsheets.sources.extract import Extract
from vitalsheets.sources.schemas import get_ddl
from vitalsheets.streaming.cause_table import CausePivotStream, stream_cause_pivot
from vitalsheets.streaming.coronary_notices import CoronaryNoticeStream
from vitalsheets.streaming.daily_deaths import DailyDeathsStream
from vitalsheets.streaming.feeds import write_delivery
from vitalsheets.streaming.hospital_lists import LineListStream
from vitalsheets.streaming.overdue import OverdueStream

START = at("2024-03-01 12:00")


def after_start(**offset):
    return START + timedelta(**offset)


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "feeds"), str(tmp_path / "job")


@pytest.fixture
def send(spark, folders):
    delivery_counts = Counter()

    def send_rows(table, *rows):
        delivery_counts[table] += 1
        df = spark.createDataFrame(
            to_arrow_table(table, rows), get_ddl(table)
        ).coalesce(1)
        write_delivery(
            df, f"{folders[0]}/{table}", f"delivery-{delivery_counts[table]}"
        )

    return send_rows


@pytest.fixture
def lose_last_commit(tmp_path):
    """Simulate a crash after the last batch is written but before its checkpoint commit."""

    def delete_last_commit():
        commits_dir = tmp_path / "job" / "progress" / "0" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    return delete_last_commit


def test_daily_counts_include_late_certificates_and_ignore_replayed_batch(
    spark, extract_of, folders, send, lose_last_commit
):
    rule = {"rule_id": 1, "report_id": "heart", "op": "prefix", "lo": "I"}
    source = extract_of(
        death_cause=[cause(n, 1, "I21") for n in (1, 1, 2, 3)], report_rule=[rule]
    )
    job = DailyDeathsStream(Extract(spark, source), *folders)
    send("cert", certificate(1), certificate(2, date_death=at("2034-01-01")))
    job.drain()
    send("cert", certificate(3, entered_at=at("2024-04-10")))
    job.drain()
    lose_last_commit()
    job.drain()
    assert collect_row_counts(job.read()) == Counter(
        [("heart", date(2024, 3, 10), 2, 1), ("heart", date(2034, 1, 1), 1, 0)]
    )


def test_line_list_merges_duplicate_certificates_across_batches(
    spark, extract_of, folders, send
):
    source = extract_of(
        death_cause=[cause(1, 1, "I22"), cause(2, 2, "I22.1")],
        death_content=[place(1), place(2)],
    )
    period = Period.default(RUN_DAY)
    job = LineListStream(
        Extract(spark, source), *folders, HOSPITAL_FORM, period, RUN_DAY
    )
    for cert_id in (2, 1):
        send("cert", certificate(cert_id, c_num_char="twin"))
        job.drain()
    assert collect_row_counts(job.read(), "c_num_char", "mkb_1", "mkb_2") == Counter(
        [("twin", "I22", "I22.1")]
    )


def test_write_delivery_rejects_hidden_name(spark, tmp_path):
    with pytest.raises(ValueError, match="delivery"):
        write_delivery(spark.range(1), str(tmp_path), "_hidden")


def test_running_stream_updates_cause_table(spark, folders, send):
    job = CausePivotStream(spark, *folders)
    (query,) = job.keep_running(every="200 milliseconds")
    try:
        for cause_row in (
            cause(1, 1, "I50", entered_at=after_start(days=90)),
            cause(1, 1, "", entered_at=START),
        ):
            send("death_cause", cause_row, cause_row)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_row_counts(
        job.read(), "mkb_1", "cause_rows", "last_entered_at"
    ) == Counter([("I50", 4, after_start(days=90))])


def test_backfill_is_idempotent_and_rejects_different_extract(
    spark, extract_of, tmp_path
):
    job_kwargs = {"deliveries": 1, "output": str(tmp_path)}
    source = extract_of(death_cause=[cause(1, 1, "I50")])
    for _ in range(2):
        assert collect_row_counts(
            stream_cause_pivot(spark, source, **job_kwargs), "cause_rows"
        ) == Counter([(1,)])
    with pytest.raises(ValueError, match="twice"):
        stream_cause_pivot(
            spark, extract_of(death_cause=[cause(1, 1, "I51")]), **job_kwargs
        )


@pytest.fixture
def clock_change(spark):
    """Use a session time zone where daylight saving time starts on 31 March 2024."""
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        yield


def test_expired_rows_are_evicted_from_state(spark, folders, send):
    job = CoronaryNoticeStream(spark, *folders, state_partitions=1)
    queries = job.keep_running(every="200 milliseconds")
    try:
        for cert_id in range(2):
            entered_at = after_start(days=100 * cert_id)
            send("cert", certificate(cert_id, entered_at=entered_at))
            send("death_cause", *[cause(cert_id, 1, "I21", entered_at=entered_at)] * 50)
            for query in queries:
                query.processAllAvailable()
        stateful_progress = [
            progress
            for progress in queries[-1].recentProgress
            if progress.stateOperators
        ]
    finally:
        for query in queries:
            query.stop()
    assert job.read().count() == 2
    # State retains the last certificate, one of its cause rows and its notice's deduplication key.
    assert (
        sum(state.numRowsTotal for state in stateful_progress[-1].stateOperators) == 3
    )


def test_notices_are_emitted_once_regardless_of_arrival_order(
    spark, folders, send, clock_change
):
    job = CoronaryNoticeStream(spark, *folders, state_partitions=2)
    send("cert", certificate(1, entered_at=START))
    send(
        "death_cause",
        cause(1, 1, "I21.0", entered_at=START),
        cause(2, 1, "I22", entered_at=START),
    )
    job.drain()
    assert collect_row_counts(job.read(), "cert_id", "mkb") == Counter([(1, "I21.0")])

    send(
        "cert",
        certificate(2, entered_at=after_start(hours=24)),
        certificate(3, entered_at=after_start(days=90)),
    )
    job.drain()
    send(
        "death_cause",
        cause(1, 2, "I21.0", entered_at=after_start(hours=700)),
        cause(1, 3, "I24.8", entered_at=after_start(hours=720)),
        cause(1, 3, "I20.0", entered_at=after_start(hours=720, seconds=1)),
    )
    job.drain()
    assert collect_row_counts(job.read(), "cert_id", "mkb") == Counter(
        [(1, "I21.0"), (1, "I24.8"), (2, "I22")]
    )


def test_late_rows_behind_watermark_are_still_matched(spark, folders, send):
    job = CoronaryNoticeStream(
        spark, *folders, state_partitions=1, disorder=timedelta(hours=1)
    )
    send(
        "cert",
        certificate(1, entered_at=after_start(days=-90)),
        certificate(2, entered_at=after_start(days=9)),
    )
    send("death_cause", cause(2, 1, "I21", entered_at=after_start(days=9)))
    job.drain()
    send("cert", certificate(3, entered_at=START))
    send("death_cause", cause(1, 1, "I22", entered_at=after_start(days=-89)))
    job.drain()
    send("death_cause", cause(3, 1, "I24", entered_at=after_start(days=10)))
    job.drain()
    assert collect_row_counts(job.read(), "cert_id", "mkb") == Counter(
        [(1, "I22"), (2, "I21"), (3, "I24")]
    )


def test_placeholder_entry_timestamp_is_not_treated_as_late(spark, folders, send):
    job = CoronaryNoticeStream(spark, *folders, state_partitions=1)
    send("cert", certificate(1, entered_at=at("1900-01-01")))
    send("death_cause", cause(1, 1, "I21", entered_at=at("1900-01-01")))
    job.drain()
    assert job.read().count() == 1


def test_alerts_fire_after_event_time_deadline_and_are_never_retracted(
    spark, folders, send, lose_last_commit
):
    job = OverdueStream(spark, *folders)
    send("cert", certificate(10, prev_id=1, entered_at=after_start(days=-400)))
    job.drain()
    preliminary_certs = [
        certificate(n, status="предварительное", entered_at=START) for n in (1, 2, 3)
    ]
    send("cert", *preliminary_certs, certificate(11, entered_at=after_start(days=45)))
    job.drain()
    assert not collect_row_counts(job.read())

    on_time_replacement = certificate(12, prev_id=2, entered_at=after_start(days=45))
    late_replacement = certificate(
        13, prev_id=3, entered_at=after_start(days=45, seconds=1)
    )
    send("cert", on_time_replacement, late_replacement)
    job.drain()
    lose_last_commit()
    job.drain()
    assert collect_row_counts(job.read()) == Counter([(3, 1, after_start(days=45))])
