"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory. All
stages except the last return unmodified rows of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalsheets.llm.exact_dedup import drop_exact_duplicates
from vitalsheets.llm.mixing import mix_sources, cyclic_weights
from vitalsheets.llm.near_dedup import drop_near_duplicates
from vitalsheets.llm.packing import pack_chunks
from vitalsheets.llm.queries import (
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    fit_corpus_tagger,
    read_table,
    build_sequence_chunks,
)
from vitalsheets.llm.toxicity import drop_toxic
from vitalsheets.workspace import materialize


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a tagger trained on the corpus labels."""
    return drop_toxic(docs, fit_corpus_tagger(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by case-insensitive text, keeping the one with the largest ID."""
    return drop_exact_duplicates(docs, keep="largest")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled rows keep their IDs."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return all document chunks, including repeats, with their token IDs and sequence positions."""
    return pack_chunks(build_sequence_chunks(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed_to_weights),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing intermediate results as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
