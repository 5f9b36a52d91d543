"""Read and validate extracts: folders that store each source table as ``NAME.parquet``."""

from __future__ import annotations

from copy import copy
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vitalsheets.files import Folder
from vitalsheets.periods import Period
from vitalsheets.sources.schemas import SCHEMAS, check_schema, get_ddl

_SCOPE_MARKER_PREFIX = "_only_deaths_"


class ScopeError(ValueError):
    """Raised when a job needs rows outside the scope of an extract."""


def record_scope(spark: SparkSession, folder: str, period: Period) -> None:
    """Mark a folder as containing only the deaths in a period and their related rows."""
    Folder(spark, folder).write_empty(
        f"{_SCOPE_MARKER_PREFIX}{period.start}_{period.finish}"
    )


def check_tables(spark: SparkSession, folder: str) -> None:
    """Validate each source table in a folder against its declared schema."""
    for name in Folder(spark, folder).names("*.parquet"):
        if (table := name.removesuffix(".parquet")) in SCHEMAS:
            check_schema(table, spark.read.parquet(f"{folder}/{name}"))


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Select the declared columns and convert empty strings to null. Other values are unchanged."""
    return df.selectExpr(
        *(
            f"nullif({column}, '') AS {column}" if dtype == "string" else column
            for column, dtype in SCHEMAS[table].items()
        )
    )


class Extract:
    """Exposes the source tables as attributes, each loaded lazily with its declared schema.

    Jobs that read only the deaths in a period and their related rows pass it as ``death_period``.
    An extract scoped to a period raises ``ScopeError`` if the job needs data outside that period.
    """

    cert: DataFrame
    death_cause: DataFrame
    death_content: DataFrame
    facility: DataFrame
    registration: DataFrame
    address: DataFrame
    medcard: DataFrame
    hosp_history: DataFrame
    report_rule: DataFrame
    report_request: DataFrame
    cause_rule: DataFrame
    resident: DataFrame

    def __init__(
        self, spark: SparkSession, folder: str, death_period: Period | None = None
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._tables: dict[str, DataFrame] = {}
        for marker in Folder(spark, self.folder).names(f"{_SCOPE_MARKER_PREFIX}*"):
            scope = Period(
                *map(
                    date.fromisoformat,
                    marker.removeprefix(_SCOPE_MARKER_PREFIX).split("_"),
                )
            )
            if death_period is None or not scope.covers(death_period):
                raise ScopeError(
                    f"{self.folder} holds only the deaths from {scope.start} through {scope.finish},"
                    " and this job needs more"
                )

    def __getattr__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise AttributeError(table)
        if table not in self._tables:
            raw_df = self.spark.read.schema(get_ddl(table)).parquet(self.path_of(table))
            self._tables[table] = conform_to_schema(table, raw_df)
        return self._tables[table]

    def replacing(self, **tables: DataFrame) -> Extract:
        """Return a copy of this extract with the given tables overridden."""
        extract_copy = copy(self)
        extract_copy._tables = {**self._tables, **tables}
        return extract_copy

    def check(self, table: str) -> None:
        """Validate a table's files against its declared schema.

        A normal read would silently fill missing columns with nulls.
        """
        check_schema(table, self.spark.read.parquet(self.path_of(table)))

    def path_of(self, table: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{table}.parquet"
