"""Merge late-arriving records into stored line lists and measure their impact."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalsheets.functions.dates import start_of_day
from vitalsheets.operators.frames import row_hash, union_by_name
from vitalsheets.operators.joins import broadcast_if_small, hot_keys, skew_join
from vitalsheets.periods import Period
from vitalsheets.plans.columns import ALL_COLUMNS, CAUSE_COLUMNS
from vitalsheets.plans.forms import HOSPITAL_FORM, Form
from vitalsheets.plans.increments import restrict_to_certificates
from vitalsheets.plans.line_lists import LINE_KEY, format_dates, build_line_lists
from vitalsheets.sinks.keyed_table import KeyedTable
from vitalsheets.sinks.versions import VersionedFolder
from vitalsheets.sources.extract import Extract
from vitalsheets.workspace import materialize, resolve_output_folder, short_lived_tables


class LineListTable:
    """A table of a form's line lists, updated incrementally with new certificates and cause rows.

    Each cause column is a max over cause rows, and new data only appends rows. An update therefore
    only needs to build the lines of the affected certificates and upsert them with the same max
    aggregation. Merges are idempotent and independent of batch order.

    Places, addresses, registrations and stays are assumed not to change. Each combination of period
    and run day is stored in a separate table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        form: Form,
        period: Period,
        run_day: date,
    ) -> None:
        self._form = form
        self._period = period
        self._run_day = run_day
        table_name = f"{form.name}_{period.start}_{period.finish}_on_{run_day}_{form.fingerprint()[:8]}"
        self.path = f"{folder}/{table_name}"
        self._table = KeyedTable(
            spark, self.path, LINE_KEY, dict.fromkeys(CAUSE_COLUMNS, F.max)
        )
        self._ledger = VersionedFolder(spark, f"{self.path}/_entry_days")

    def merge(self, batch_id: str, extract: Extract) -> None:
        """Upsert the lines for an extract's certificates, unless the batch is already merged."""
        if not self._table.has(batch_id):
            with short_lived_tables():
                lines_df = build_line_lists(
                    extract, [self._form], self._period, self._run_day
                )
                self._table.upsert(batch_id, lines_df)

    def refresh(self, extract: Extract) -> None:
        """Upsert certificates entered, or with a cause entered, on a day whose data has changed.

        A ledger stores each entry day's row count and digest as of the last merge, so new records
        are detected regardless of their timestamp. The ledger is committed after the batch. If a
        refresh fails between the two commits, the retry skips the already merged batch.
        """
        with short_lived_tables():
            stats = F.struct(
                F.count("*").alias("rows"), F.sum("digest").alias("digest")
            )
            daily_stats_df = materialize(
                _get_entries(extract).groupBy("day").agg(stats.alias("figures"))
            )
            row_count, digest = daily_stats_df.agg(
                F.sum("figures.rows"), F.sum("figures.digest")
            ).first()
            batch_id = f"rows-{row_count}-digest-{digest}"
            if self._ledger.has(batch_id):
                return
            if self.has_been_refreshed():
                changed_days_df = daily_stats_df.subtract(
                    self._ledger.current().read("days")
                ).select("day")
                entries_df = _get_entries(extract).join(
                    broadcast_if_small(changed_days_df), "day"
                )
                extract = restrict_to_certificates(
                    extract,
                    materialize(_get_affected_certificates(entries_df, extract)),
                )
            self.merge(batch_id, extract)
            with self._ledger.new_version(batch_id) as version:
                version.write("days", daily_stats_df)

    def has_been_refreshed(self) -> bool:
        """Return whether at least one refresh has completed."""
        return bool(self._ledger.history())

    def read(self) -> DataFrame:
        """Return the stored lines with dates formatted for display."""
        return format_dates(self._table.read())


def filter_entered_before(cutoff_date: date, extract: Extract) -> Extract:
    """Filter the extract to the certificates and cause rows entered before ``cutoff_date``."""
    is_before_cutoff = F.col("entered_at") < start_of_day(cutoff_date)
    return extract.replacing(
        cert=extract.cert.where(is_before_cutoff),
        death_cause=extract.death_cause.where(is_before_cutoff),
    )


def hospital_reports_refresh(
    spark: SparkSession,
    source: str,
    *,
    run_day: date,
    first_made_on: date | None = None,
    period: Period | None = None,
    output: str | None = None,
) -> DataFrame:
    """Merge new and late-arriving records into the stored hospital line lists and return the lists.

    Each run processes only the certificates affected since the last run, and none if there is no
    new data. If ``first_made_on`` is set and the table has never been refreshed, an initial load of
    the records entered before that date runs first.
    """
    extract = Extract(spark, source)
    folder = resolve_output_folder(spark, output, "stored-lists")
    table = LineListTable(
        spark, folder, HOSPITAL_FORM, period or Period.default(run_day), run_day
    )
    if first_made_on is not None and not table.has_been_refreshed():
        table.refresh(filter_entered_before(first_made_on, extract))
    table.refresh(extract)
    return table.read().select("report_id", *ALL_COLUMNS)


def report_revisions(
    spark: SparkSession,
    source: str,
    *,
    submitted_on: date | None = None,
    run_day: date,
    period: Period | None = None,
) -> DataFrame:
    """Count the rows added to and removed from each hospital report since it was submitted.

    ``submitted_on`` defaults to the first of the run day's month. A changed row counts as one
    removal and one addition, and duplicate rows are counted individually. Only rows that a later
    entry could have affected are built in both versions and compared; the rest are just counted.
    """
    extract = Extract(spark, source)
    period = period or Period.default(run_day)
    submitted_on = submitted_on or run_day.replace(day=1)

    # An output row and all the certificates merged into it share the same hash key.
    hash_key = F.xxhash64("c_num_char", "date_death")
    late_entries_df = _get_entries(extract).where(
        F.col("entered_at") >= start_of_day(submitted_on)
    )
    changed_certs_df = _get_affected_certificates(late_entries_df, extract)
    changed_keys_df = materialize(
        changed_certs_df.select(hash_key.alias("stamp")).distinct()
    )
    keyed_certs_df = extract.cert.withColumn("stamp", hash_key)
    affected_certs_df = skew_join(
        keyed_certs_df,
        changed_keys_df,
        ["stamp"],
        hot=hot_keys(keyed_certs_df, "stamp"),
    )
    submitted_extract = filter_entered_before(
        submitted_on, restrict_to_certificates(extract, materialize(affected_certs_df))
    )

    before_df, after_df = (
        build_line_lists(snapshot, [HOSPITAL_FORM], period, run_day).withColumn(
            "stamp", hash_key
        )
        for snapshot in (submitted_extract, extract)
    )
    after_df = skew_join(
        after_df, changed_keys_df.withColumn("compared", F.lit(True)), ["stamp"], "left"
    )
    line_struct = F.struct(*ALL_COLUMNS)
    is_compared = F.col("compared")
    version_dfs = [
        format_dates(before_df).select(
            "report_id", line_struct.alias("line"), F.lit(1).alias("before")
        ),
        format_dates(after_df).select(
            "report_id",
            F.when(is_compared, line_struct).alias("line"),
            F.when(is_compared.isNull(), 1).alias("before"),
            F.lit(1).alias("after"),
        ),
        HOSPITAL_FORM.sheet_table(spark).select("report_id"),
    ]
    return (
        union_by_name(version_dfs)
        .groupBy("report_id", "line")
        .agg(F.count("before").alias("before"), F.count("after").alias("after"))
        .groupBy("report_id")
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
            F.expr("sum(greatest(after - before, 0))").alias("rows_added"),
            F.expr("sum(greatest(before - after, 0))").alias("rows_removed"),
        )
    )


def _get_entries(extract: Extract) -> DataFrame:
    """Return the certificate ``id``, entry time and ``digest`` of each certificate and cause."""
    source_dfs = extract.cert, extract.death_cause.withColumnRenamed("pid", "id")
    entries_df = union_by_name(
        df.select("id", "entered_at", row_hash(df)) for df in source_dfs
    )
    return entries_df.withColumn("day", F.to_date("entered_at"))


def _get_affected_certificates(entries_df: DataFrame, extract: Extract) -> DataFrame:
    return extract.cert.join(entries_df.select("id").distinct(), "id")
