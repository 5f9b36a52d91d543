"""As-of join: find the latest event per key at or before a timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalsheets.operators.frames import union_by_name


def get_latest_events(
    query_times: DataFrame, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest event at or before each query timestamp ``at``, per key.

    Both inputs have the ``keys`` and a timestamp ``at``; rows with a null in these are ignored.
    Timestamp ties are broken by the greatest values of the other columns, in column order. The
    result has one row per distinct key and query time with a match, held in the struct ``event``.

    Queries and events are unioned into one timeline rather than joined. Events are forward-filled
    within each day, starting from the latest event of earlier days. Even for a hot key, a window
    partition therefore holds either one row per day or one row per distinct timestamp in a day.
    """
    payload_cols = [name for name in events.columns if name not in (*keys, "at")]
    latest_event = F.max("event")
    agg_exprs = [latest_event.alias("event"), F.bool_or("asked").alias("asked")]
    inputs = [
        events.select(*keys, "at", F.struct("at", *payload_cols).alias("event")),
        query_times.select(*keys, "at", F.lit(True).alias("asked")),
    ]
    timeline = (
        union_by_name(inputs)
        .dropna(subset=[*keys, "at"])
        .groupBy(*keys, "at")
        .agg(*agg_exprs)
        .withColumn("day", F.to_date("at"))
    )

    daily_window = Window.partitionBy(*keys).orderBy("day")
    prior_days_window = daily_window.rowsBetween(Window.unboundedPreceding, -1)
    carried_forward = (
        timeline.groupBy(*keys, "day")
        .agg(*agg_exprs)
        .withColumn("event", latest_event.over(prior_days_window))
        .where("asked")
        .drop("asked")
    )

    intraday_window = Window.partitionBy(*keys, "day").orderBy(F.asc_nulls_first("at"))
    return (
        union_by_name([timeline, carried_forward])
        .withColumn("event", latest_event.over(intraday_window))
        .where(F.col("asked") & F.col("event").isNotNull())
        .select(*keys, "at", "event")
    )
