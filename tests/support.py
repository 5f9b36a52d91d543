"""Helpers for building small extracts and comparing results. All test data is synthetic."""

import csv
import inspect
import tempfile
from collections import Counter
from contextlib import contextmanager, suppress
from datetime import date, datetime
from pathlib import Path
from urllib.parse import unquote
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from vitalsheets.periods import Period
from vitalsheets.plans.catalogues import RANGES, exact_rules, prefix_rules
from vitalsheets.session import build_session
from vitalsheets.sources.schemas import SCHEMAS
from vitalsheets.workspace import NEW_FOLDER

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Test queries are short, so favour fast JIT compilation over fully optimised code.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

RUN_DAY = date(2024, 12, 16)
ALL_DAYS = Period.recent_days(RUN_DAY)

# Job parameters, other than the run day, that each job's reference SQL assumes.
SQL_PARAMETERS = {
    "full_report_run": {"start_text": "01.01.2022", "finish_text": "15-12-2024"},
    "hospital_reports_refresh": {"first_made_on": date(2024, 10, 1)},
    "diagnosis_line_list": {
        "diagnoses": exact_rules("I50.9") + RANGES["J12-J16"] + prefix_rules("J18"),
        "period": ALL_DAYS,
    },
    "diagnosis_line_list_outcome": {"diagnoses": RANGES["I20-I25"], "period": ALL_DAYS},
    "condition_text_reports": {
        "conditions": {
            "pattern": "cc1.MKB like 'I2_.0'",
            "excluding": "cc1.mkb LIKE 'I2%' AND NOT (cc1.mkb LIKE 'I25%'"
            " OR cc1.mkb IN ('I26.0', 'I26.9'))",
            "unspecified": "cc1.mkb LIKE '%.9' AND cc1.mkb != 'I50.9'"
            " AND cc1.mkb NOT BETWEEN 'C00%' AND 'C44.9'",
            "uncoded": "cc1.mkb IS NULL",
            "mixed": "cc1.mkb LIKE 'K70%' OR CC.mkb LIKE 'F1_%'",
        },
        "period": ALL_DAYS,
    },
}

at = datetime.fromisoformat


def run_job_with_sql_parameters(job, spark, source, **overrides):
    """Run a job with the parameters its reference SQL assumes, applying any overrides."""
    defaults = {"run_day": RUN_DAY, "output": NEW_FOLDER}
    job_kwargs = {
        name: defaults[name]
        for name in defaults.keys() & inspect.signature(job).parameters
    }
    return job(
        spark, source, **job_kwargs | SQL_PARAMETERS.get(job.__name__, {}) | overrides
    )


def start_spark():
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="warehouse-"),
            "spark.sql.ui.explainMode": "simple",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def collect_stage_metrics(spark, action):
    """Run an action and return the metrics of its stages from Spark's status store."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {}
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        job_stages = {}
        for stage_id in job.stageIds:
            # In a long session Spark evicts stage data, starting with skipped stages.
            with suppress(Py4JJavaError):
                job_stages[stage_id] = store.lastStageAttempt(stage_id)
        num_completed = sum(
            stage.status().name() == "COMPLETE" for stage in job_stages.values()
        )
        assert (
            num_completed >= store.job(job.jobId).numCompletedStages()
        ), "a stage that ran is missing"
        stages |= job_stages
    return [stages[stage_id] for stage_id in sorted(stages)]


def count_shuffled_rows(spark, action):
    """Return the total number of shuffle records written by an action."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def certificate(number, **fields):
    """Build a valid certificate row for a working-age man, with optional field overrides."""
    return {
        "id": number,
        "agent": number,
        "lpu": 1,
        "c_kind": 2,
        "c_num_char": f"N{number}",
        "status": "окончательное",
        "date_out": at("2024-03-11 09:00"),
        "sex": 1,
        "birthdate": at("1980-01-01"),
        "date_death": at("2024-03-10 12:00"),
        "full_years": 44,
        "surname": "Образцов",
        "firstname": "Тест",
        "lastname": "Тестович",
        "entered_at": at("2024-03-11 10:00"),
        **fields,
    }


def cause(pid, code, mkb, **fields):
    return {
        "pid": pid,
        "code": code,
        "mkb": mkb,
        "entered_at": at("2024-03-11 10:00"),
        **fields,
    }


def place(pid, dir_place="3"):
    return {"pid": pid, "dir_place": dir_place}


def to_arrow_table(table_name, rows):
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[table_name].items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_extract(folder, **tables):
    for table_name in SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            f"{folder}/{table_name}.parquet",
        )
    return str(folder)


def run_sql(source, query):
    """Run a DuckDB query against an extract and return its column names and rows."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(f"{source}/{table_name}.parquet").create_view(table_name)
        result = conn.sql(query)
        return result.columns, result.fetchall()


def collect_row_counts(df, *columns):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def assert_same_rows(actual, expected):
    """Assert that rows are equal, ignoring order and allowing a small tolerance for floats."""
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=_exact_part), sorted(expected, key=_exact_part)
    ):
        assert list(row) == [
            pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
            for value in expected_row
        ]


def _exact_part(row):
    return repr([0.0 if isinstance(value, float) else value for value in row])


def read_written_sheets(folder):
    """Read each sheet's part files in order with Python's CSV reader and return their records."""
    sheets = {}
    for path in sorted(Path(folder).glob("report_id=*/sheet=*/part-*.csv")):
        key = tuple(unquote(part.partition("=")[2]) for part in path.parts[-3:-1])
        with path.open(encoding="utf-8", newline="") as file:
            sheets.setdefault(key, []).append(list(csv.reader(file)))
    return sheets
