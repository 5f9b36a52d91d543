"""Helpers for building DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from constant rows and a DDL schema.

    Passing the data through Arrow embeds it in the query plan with a known size. Reading it takes
    a single task and no Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).coalesce(1)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row. Summing the hashes gives an order-independent checksum."""
    # xxhash64 skips nulls, so include a null flag for each column.
    null_flags = (df[name].isNull() for name in df.columns)
    return F.xxhash64(*df.columns, *null_flags).cast("decimal(20, 0)").alias("digest")
