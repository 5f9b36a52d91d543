"""Prefilter source tables to a batch of certificates to reduce shuffle in incremental updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalsheets.operators.joins import BROADCAST_BYTES
from vitalsheets.sources.extract import Extract

_BYTES_PER_ID = 16


class BatchIds:
    """The id columns of a batch, with their row count and min/max bounds computed once."""

    def __init__(self, batch_df: DataFrame, *id_cols: str) -> None:
        self._batch = batch_df
        min_max_aggs = (F.array(F.min(id_col), F.max(id_col)) for id_col in id_cols)
        row_count, *bounds = batch_df.agg(F.count("*"), *min_max_aggs).first()
        self._bounds = dict(zip(id_cols, bounds, strict=True))
        self._few = row_count * _BYTES_PER_ID <= BROADCAST_BYTES

    def narrow(self, df: DataFrame, join_key: str, id_col: str) -> DataFrame:
        """Prefilter to rows whose ``join_key`` is in the batch's ``id_col``, without a shuffle.

        A min/max filter lets the scan skip files. If the ids are small enough to broadcast, a semi
        join keeps only matching rows; otherwise the downstream join must drop the rest.
        """
        in_range_df = df.where(
            F.col(join_key).between(*map(F.lit, self._bounds[id_col]))
        )
        if not self._few:
            return in_range_df
        ids_df = F.broadcast(self._batch.select(F.col(id_col).alias("_id")))
        return in_range_df.join(ids_df, F.col(join_key) == F.col("_id"), "left_semi")


def restrict_to_certificates(extract: Extract, cert: DataFrame) -> Extract:
    """Return an extract for ``cert`` with related tables prefiltered. Unrelated rows may remain."""
    batch_ids = BatchIds(cert, "id", "agent")
    cards_df = batch_ids.narrow(extract.medcard, "agent", "agent")
    return extract.replacing(
        cert=cert,
        death_cause=batch_ids.narrow(extract.death_cause, "pid", "id"),
        death_content=batch_ids.narrow(extract.death_content, "pid", "id"),
        registration=batch_ids.narrow(extract.registration, "pid", "agent"),
        address=batch_ids.narrow(extract.address, "agent", "agent"),
        medcard=cards_df,
        hosp_history=BatchIds(cards_df, "id").narrow(
            extract.hosp_history, "patient", "id"
        ),
    )
