"""Register of active certificates, where replacements supersede earlier certificates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalsheets.operators.frames import row_hash, union_by_name
from vitalsheets.plans.deaths import get_replacements
from vitalsheets.sinks.keyed_table import KeyedTable
from vitalsheets.sources.extract import Extract
from vitalsheets.workspace import materialize, resolve_output_folder, short_lived_tables

_FIELDS = ("agent", "c_num_char", "status", "date_death")


class Register:
    """A persistent table with one row per certificate id ingested or referenced by a replacement.

    A superseded id is kept only as a tombstone, which suppresses an original that arrives after its
    replacement.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        merge_aggs = {"own": _max_unless_superseded, "superseded": F.max}
        self.table = KeyedTable(spark, folder, ["cert_id"], merge_aggs)

    def merge(self, batch_id: str, cert_df: DataFrame, purge: bool = True) -> None:
        """Upsert a batch of certificates and mark those they replace as superseded.

        ``purge`` rewrites the register to remove previously stored fields of superseded
        certificates. When merging several batches, only the last one needs to purge.
        """
        # The batch sequence number is the first struct field, so the latest version wins the max.
        batch_seq = F.lit(len(self.table.batches())).alias("arrival")
        payload = F.struct(
            batch_seq, *_FIELDS, F.year("entered_at").alias("batch_year")
        )
        records_df = cert_df.select(F.col("id").alias("cert_id"), payload.alias("own"))
        tombstones_df = get_replacements(cert_df).selectExpr(
            "prev_id AS cert_id", "true AS superseded"
        )
        self.table.upsert(
            batch_id, union_by_name([records_df, tombstones_df]), rewrite=purge
        )

    def read(self) -> DataFrame:
        """Return the certificates that have not been superseded."""
        active_df = self.table.read().where("superseded IS NULL")
        return active_df.select("cert_id", "own.*").drop("arrival")


def certificate_register_merge(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Upsert certificates into the register, one batch per entry year, and return the active ones.

    A rerun into the same folder skips years that are unchanged since they were merged.
    """
    cert_df = Extract(spark, source).cert.select(
        "id", "prev_id", "entered_at", *_FIELDS
    )
    cert_df = cert_df.withColumn("year", F.year("entered_at"))
    register = Register(spark, resolve_output_folder(spark, output, "register"))
    # Safe to collect: one row per calendar year.
    year_digests = sorted(
        cert_df.groupBy("year").agg(F.sum(row_hash(cert_df))).collect()
    ) or [(0, 0)]
    batch_ids = {year: f"year-{year}-digest-{digest}" for year, digest in year_digests}
    pending_years = [
        year for year, batch_id in batch_ids.items() if not register.table.has(batch_id)
    ]
    with short_lived_tables():
        staged_df = materialize(
            cert_df.where(F.col("year").isin(pending_years)), partition_by=["year"]
        )
        for year in pending_years:
            register.merge(
                batch_ids[year],
                staged_df.where(F.col("year") == year),
                year == pending_years[-1],
            )
    return register.read()


def _max_unless_superseded(name: str) -> Column:
    return F.when(F.max("superseded").isNull(), F.max(name))
