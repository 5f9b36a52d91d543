"""Classify certificates and hospital stays into the diagnosis groups of a catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalsheets.operators.rules import match_rules
from vitalsheets.plans.catalogues import (
    Catalogue,
    build_rule_table,
    get_custom_conditions,
)
from vitalsheets.plans.causes import get_chain_causes
from vitalsheets.sources.extract import Extract


class DiagnosisGroups:
    """Diagnosis groups from a catalogue, which defaults to the extract's ``report_rule`` table.

    A certificate belongs to a group if any code in its causal chain matches. Rule scope is ignored
    because it only applies to line lists.
    """

    def __init__(self, extract: Extract, catalogue: Catalogue | None = None) -> None:
        if catalogue is not None and get_custom_conditions(catalogue):
            raise ValueError("only line lists take typed conditions")
        self._extract = extract
        rules_df = build_rule_table(
            extract.spark, extract.report_rule if catalogue is None else catalogue
        )
        self._rules = rules_df.drop("scope")

    def names(self) -> DataFrame:
        """Return the distinct ``report_id`` values."""
        return self._rules.select("report_id").distinct()

    def for_each_and_all(self, df: DataFrame) -> DataFrame:
        """Replicate each summary row per ``report_id``, plus once with null for the total."""
        report_ids = F.array_append(
            F.collect_set("report_id"), F.lit(None).cast("string")
        )
        with_ids_df = df.withColumn("report_id", self._rules.agg(report_ids).scalar())
        return with_ids_df.withColumn("report_id", F.explode("report_id"))

    def of_codes(self, df: DataFrame) -> DataFrame:
        """Return each row once per group (``report_id``) that its ``mkb`` code matches."""
        return match_rules(df, self._rules)

    def by_certificate(self) -> DataFrame:
        """Collect ``report_ids`` per matched ``cert_id``. Set size is bounded by the catalogue."""
        matches_df = self.of_codes(get_chain_causes(self._extract.death_cause))
        return matches_df.groupBy("cert_id").agg(
            F.collect_set("report_id").alias("report_ids")
        )

    def of_certificates(self, df: DataFrame) -> DataFrame:
        """Return each certificate once per group (``report_id``) that it belongs to."""
        return (
            df.join(self.by_certificate(), "cert_id")
            .withColumn("report_id", F.explode("report_ids"))
            .drop("report_ids")
        )
