"""Run this package's NumPy code in Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitalsheets.workspace import ship_library

# Working memory is tens of times the batch size. A text over this limit gets its own batch.
SLICE_BYTES = 1 << 20
MAX_BATCH_ROWS = 1024

# Maps each output column name to an Arrow array, a NumPy array or a list.
Columns = dict[str, object]
Batches = Iterator[pa.RecordBatch]


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batch iterator. It may keep state across batches."""
    arrow_schema = _ddl_to_arrow_schema(df.sparkSession, schema)

    def run(batches: Batches) -> Batches:
        for columns in func(part for batch in batches for part in _split_batch(batch)):
            yield _batch(columns, arrow_schema)

    return df.mapInArrow(run, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Transform each batch of rows with ``func``."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Transform each group with ``func``. The caller must keep group sizes bounded."""
    arrow_schema = _ddl_to_arrow_schema(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_batches([_batch(func(group), arrow_schema)]), schema
    )


def with_text_columns(
    df: DataFrame, text_col: str, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns that ``func`` derives from ``text_col``, replacing any with the same name."""
    arrow_schema = _ddl_to_arrow_schema(df.sparkSession, schema)

    def run(texts: pa.Array) -> pa.Array:
        batches = _split_batch(pa.record_batch({text_col: texts}))
        arrays = [
            _batch(func(part[text_col]), arrow_schema).to_struct_array()
            for part in batches
        ]
        return pa.concat_arrays(arrays)

    derived = F.arrow_udf(run, StructType.fromDDL(schema))(text_col)
    passthrough_cols = [
        name for name in df.columns if name.lower() not in arrow_schema.names
    ]
    combined = df.select(F.struct("*").alias("row"), derived.alias("made"))
    return combined.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), "made.*"
    )


def _ddl_to_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    ship_library(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values: object, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns[f.name], f.type) for f in arrow_schema], schema=arrow_schema
    )


def _split_batch(batch: pa.RecordBatch) -> Batches:
    row_bytes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    end_offsets = np.cumsum(row_bytes)
    start = 0
    while start < batch.num_rows:
        end = np.searchsorted(
            end_offsets, end_offsets[start] - row_bytes[start] + SLICE_BYTES, "right"
        )
        n_rows = int(np.clip(end - start, 1, MAX_BATCH_ROWS))
        yield batch.slice(start, n_rows)
        start += n_rows
