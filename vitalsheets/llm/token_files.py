"""Read and write token ids, compressed with one Re-Pair grammar per shard.

A token folder holds two Parquet tables. Spark commits both, so failed tasks leave no partial output:

- ``shards``: one row per shard of consecutive documents, with their ids and lengths, the shard's
  token offset within its partition (``part``), and the serialised fields of its ``Grammar``;
- ``parts``: the token offset of each partition. It is written last and marks the folder complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalsheets.llm.arrays import lengths_to_offsets
from vitalsheets.llm.grammar import Grammar, compress
from vitalsheets.llm.rows import with_running_total
from vitalsheets.llm.tasks import Columns, Batches, map_partitions
from vitalsheets.llm.tokenizing import encode, to_id_column, read_tokenizer
from vitalsheets.operators.joins import broadcast_if_small

_SHARD_SCHEMA = (
    "start_in_part long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    + ", ".join(f"{name} binary" for name in Grammar._fields)
)
# Rows are large, so keep row groups small and check their size after every row.
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 500_000,
) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write them to a new token folder in id order.

    ``end_id`` is appended to every document, so a null or empty text yields only that token. A
    shard is closed once it reaches ``shard_tokens`` tokens, and documents never span shards. Null
    ids sort last. Rows with duplicate ids are all written, ordered by a hash of their text. Other
    columns are ignored, and empty input produces a folder that reads back empty.
    """
    sorted_docs = docs.select(F.col("doc_id").cast("long"), "text").orderBy(
        F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
    )
    encode_fn = partial(
        _encode_shards,
        tokenizer=read_tokenizer(tokenizer_path),
        end_id=end_id,
        size=shard_tokens,
    )
    shards = map_partitions(sorted_docs, encode_fn, _SHARD_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )
    shards.write.options(**_ROW_GROUP_OPTIONS).parquet(f"{folder}/shards")

    written_shards = docs.sparkSession.read.parquet(f"{folder}/shards")
    partition_sizes = written_shards.groupBy("part").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    running_totals = with_running_total(partition_sizes, "n_tokens", order=["part"])
    running_totals.selectExpr(
        "part", "running_total - n_tokens AS start"
    ).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (token offset), ``n_tokens`` and binary ``ids``."""
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(
        _read_shards_with_offsets(spark, folder), _decode_documents, schema
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read token ids at offsets ``[start, stop)``, as one row (``start``, ``ids``) per shard."""
    shards = _read_shards_with_offsets(spark, folder).withColumns(
        {
            "first": F.greatest(start - F.col("start"), F.lit(0)),
            "stop": F.least(stop - F.col("start"), F.col("n_tokens")),
        }
    )
    return map_partitions(
        shards.where("first < stop"), _decode_ranges, "start long, ids binary"
    )


def _read_shards_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    partition_offsets = broadcast_if_small(spark.read.parquet(f"{folder}/parts"))
    shards = spark.read.parquet(f"{folder}/shards").join(partition_offsets, "part")
    return shards.withColumn("start", F.col("start") + F.col("start_in_part"))


def _encode_shards(
    slices: Batches, tokenizer: str, end_id: int, size: int
) -> Iterator[Columns]:
    shard_offset = 0
    while True:
        doc_ids, lengths, sequences = [], [], []
        for batch in slices:
            ids, offsets = encode(tokenizer, batch["text"], end_id)
            doc_ids += batch["doc_id"].to_pylist()
            lengths += np.diff(offsets).tolist()
            sequences.append(ids)
            if sum(map(len, sequences)) >= size:
                break
        if not doc_ids:
            return
        grammar_fields = compress(np.concatenate(sequences)).to_bytes()
        metadata = dict(
            start_in_part=shard_offset,
            n_tokens=sum(lengths),
            doc_ids=doc_ids,
            doc_lengths=lengths,
        )
        yield {name: [value] for name, value in (metadata | grammar_fields).items()}
        shard_offset += sum(lengths)


def _decode_documents(slices: Batches) -> Iterator[Columns]:
    for shard in (row for batch in slices for row in batch.to_pylist()):
        offsets = lengths_to_offsets(shard["doc_lengths"])
        yield {
            "doc_id": shard["doc_ids"],
            "start": shard["start"] + offsets[:-1],
            "n_tokens": shard["doc_lengths"],
            "ids": to_id_column(
                Grammar.from_bytes(shard).expand(0, shard["n_tokens"]), offsets
            ),
        }


def _decode_ranges(slices: Batches) -> Iterator[Columns]:
    for shard in (row for batch in slices for row in batch.to_pylist()):
        ids = Grammar.from_bytes(shard).expand(shard["first"], shard["stop"])
        yield {"start": [shard["start"] + shard["first"]], "ids": [ids.tobytes()]}
