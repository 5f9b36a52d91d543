"""The command line: pull an extract, write the report forms, or run any other job."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentError, ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from vitalsheets.jobs import JOBS
from vitalsheets.periods import Period, PeriodError
from vitalsheets.plans.catalogues import as_labelled, condition
from vitalsheets.plans.forms import HOSPITAL_FORM, SHEET_KEY, WORKING_AGE_FORM
from vitalsheets.reports.run import full_report_run
from vitalsheets.session import build_session
from vitalsheets.sinks.versions import VersionedFolder
from vitalsheets.sources.database import Server, extract_period
from vitalsheets.sources.extract import ScopeError, check_tables
from vitalsheets.sources.mapping import SourceNames
from vitalsheets.sources.schemas import SchemaError

FORMS = {"hospital": HOSPITAL_FORM, "working-age": WORKING_AGE_FORM}
JOBS_BY_NAME = {job.__name__: job for job in JOBS}

# Read the pseudonymisation secret from the environment, since arguments show in process lists.
SECRET_ENV_VAR = "VITALSHEETS_SECRET"

_SOURCE_HELP = "folder of the source tables, or of snapshots of them"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("vitalsheets").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (ArgumentError, PeriodError, SchemaError, ScopeError) as error:
        parser.error(str(error))


def _build_parser() -> ArgumentParser:
    period_parser = ArgumentParser(add_help=False)
    period_parser.add_argument(
        "--run-day",
        type=date.fromisoformat,
        default=date.today(),
        help="YYYY-MM-DD; default today",
    )
    period_parser.add_argument(
        "--start", help="DD.MM.YYYY; default 1 January of the run day's year"
    )
    period_parser.add_argument(
        "--finish", help="DD.MM.YYYY; default the end of the previous month"
    )

    parser = ArgumentParser(prog="vitalsheets", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    pull_parser = subparsers.add_parser(
        "pull", parents=[period_parser], help="copy a period from a database"
    )
    pull_parser.add_argument(
        "servers", help="TOML file that describes the database servers"
    )
    pull_parser.add_argument("output", help="folder of snapshots")
    pull_parser.add_argument(
        "--server", default="test", help="section of that file; default test"
    )
    pull_parser.set_defaults(command=_pull)

    reports_parser = subparsers.add_parser(
        "reports", parents=[period_parser], help="write the report forms"
    )
    reports_parser.add_argument("source", help=_SOURCE_HELP)
    reports_parser.add_argument(
        "--output", default=".", help="where hospstat and trudstat are created"
    )
    for name, form in FORMS.items():
        reports_parser.add_argument(
            f"--{name}-folder", dest=form.name, help="another folder for that form"
        )
    reports_parser.add_argument(
        "--names", help="TOML file with the source's own table and column names"
    )
    reports_parser.add_argument(
        "--forms", nargs="+", choices=FORMS, default=list(FORMS)
    )
    reports_parser.add_argument(
        "--resume", action="store_true", help="keep the finished sheets"
    )
    reports_parser.add_argument(
        "--as-labelled",
        action="store_true",
        help="select exactly the codes that report ids name",
    )
    reports_parser.set_defaults(command=_reports)

    job_parser = subparsers.add_parser(
        "job", parents=[period_parser], help="run one job"
    )
    job_parser.add_argument(
        "name", choices=JOBS_BY_NAME, metavar="name", help="as listed by 'jobs'"
    )
    job_parser.add_argument("source", help=_SOURCE_HELP)
    job_parser.add_argument(
        "--diagnosis", type=condition, help="such as \"cc1.mkb LIKE 'I2_.0'\""
    )
    job_parser.add_argument(
        "--condition",
        nargs=2,
        action="append",
        metavar=("REPORT", "TEXT"),
        help="may be repeated",
    )
    job_parser.add_argument(
        "--output", help="folder for what the job stores, if it stores anything"
    )
    job_parser.add_argument(
        "--result", help="new folder for the result; without it, some rows are shown"
    )
    job_parser.set_defaults(command=_job)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _pull(options: Namespace) -> None:
    server = Server.from_file(options.servers, options.server)
    print(extract_period(build_session(), server, _period(options), options.output))


def _reports(options: Namespace) -> None:
    forms = [form for name, form in FORMS.items() if name in options.forms]
    if options.as_labelled:
        forms = [replace(form, catalogue=as_labelled(form.catalogue)) for form in forms]
    spark = build_session()
    manifest_df = full_report_run(
        spark,
        _resolve_source_folder(spark, options.source),
        run_day=options.run_day,
        start_text=options.start,
        finish_text=options.finish,
        forms=forms,
        names=SourceNames.from_file(options.names) if options.names else SourceNames(),
        output=options.output,
        folders={form.name: getattr(options, form.name) for form in forms},
        resume=options.resume,
    )
    sheet_count = sum(len(form.catalogue) * len(form.sheets) for form in forms)
    manifest_df.orderBy(*SHEET_KEY).show(sheet_count, truncate=False)


def _job(options: Namespace) -> None:
    job = JOBS_BY_NAME[options.name]
    parameters = inspect.signature(job).parameters
    period_specified = options.start or options.finish
    if period_specified and not parameters.keys() & {"period", "start_text"}:
        raise ArgumentError(None, f"{options.name} takes no period")
    available_kwargs = {
        "run_day": options.run_day,
        "start_text": options.start,
        "finish_text": options.finish,
        "period": period_specified and _period(options),
        "diagnoses": options.diagnosis,
        "conditions": options.condition and dict(options.condition),
        "names": SourceNames(),
        "output": options.output,
        "secret": os.environ.get(SECRET_ENV_VAR),
    }
    job_kwargs = {
        name: available_kwargs[name]
        for name in parameters
        if available_kwargs.get(name) is not None
    }
    for name, option in (("diagnoses", "--diagnosis"), ("conditions", "--condition")):
        if (name in parameters) != bool(available_kwargs[name]):
            verb = "needs" if name in parameters else "takes no"
            raise ArgumentError(None, f"{options.name} {verb} {option}")
    spark = build_session()
    source = _resolve_source_folder(spark, options.source)
    if "names" not in parameters:
        check_tables(spark, source)
    result_df = job(spark, source, **job_kwargs)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show()


def _list_jobs(options: Namespace) -> None:
    for name, job in JOBS_BY_NAME.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _period(options: Namespace) -> Period:
    return Period.from_texts(options.start, options.finish, options.run_day)


def _resolve_source_folder(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest snapshot, or the folder itself if it has no snapshots."""
    snapshots = VersionedFolder(spark, folder).history()
    return snapshots[-1].path if snapshots else folder
