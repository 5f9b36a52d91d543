"""Queries that run each operator on a full corpus table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalsheets.llm.exact_dedup import find_exact_duplicates
from vitalsheets.llm.extraction import extract_main_text
from vitalsheets.llm.language import fit_text_model, identify_languages
from vitalsheets.llm.mixing import plan_mix, cyclic_weights
from vitalsheets.llm.near_dedup import find_near_duplicates
from vitalsheets.llm.packing import chunk_documents, pack_chunks
from vitalsheets.llm.quality import LINE_VIOLATIONS, apply_quality_rules
from vitalsheets.llm.suffix_dedup import remove_repeated_passages
from vitalsheets.llm.token_files import read_token_files, write_token_files
from vitalsheets.llm.token_labels import label_tokens, sample_labelled_docs
from vitalsheets.llm.toxicity import (
    SpanTagger,
    calibrate,
    fit_span_tagger,
    score_toxicity,
)
from vitalsheets.operators.frames import union_by_name
from vitalsheets.workspace import materialize, resolve_output_folder

SOURCE_WEIGHTS = (1, 2, 3)
SEQUENCE_TOKENS = 1024

# Tokenizer file and end-of-document token id for token files and for packed sequences.
FILE_TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 1
SEQUENCE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_END_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling 1, 2, 3."""
    plan = plan_mix(
        read_table(spark, folder, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to its canonical record: the latest with the same text, ignoring case."""
    return find_exact_duplicates(
        read_table(spark, folder, "documents"), keep="largest"
    ).drop("row_key")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics from removing all repeated 200-byte passages."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, line removal statistics and ``kept`` flag."""
    return apply_quality_rules(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_share",
        *(f"n_{violation}_lines" for violation in LINE_VIOLATIONS),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical record."""
    return find_near_duplicates(read_table(spark, folder, "documents")).drop("row_key")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each page (``page_id``) and each document (``doc_id``).

    The text model is trained on the documents' language labels. Documents have no markup, and their
    source is used as the host.
    """
    docs = read_table(spark, folder, "documents")
    pages = extract_main_text(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    texts = union_by_name([pages, docs.selectExpr("doc_id", "source AS url", "text")])
    return identify_languages(texts, fit_text_model(docs), ids=("doc_id", "page_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, toxic spans and whether its label was held out."""
    scored = score_toxicity(
        read_table(spark, folder, "documents"), fit_corpus_tagger(spark, folder)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "spans"
    )


def fit_corpus_tagger(spark: SparkSession, folder: str) -> SpanTagger:
    """Train and calibrate a span tagger on the corpus labels, holding out a quarter of them."""
    labels = read_table(spark, folder, "labels").where(~_is_held_out())
    sample = materialize(
        sample_labelled_docs(read_table(spark, folder, "documents"), labels)
    )
    return calibrate(fit_span_tagger(label_tokens(sample)), sample)


def token_file_contents(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as compressed token files, then read them back and checksum the ids."""
    output_dir = resolve_output_folder(spark, output_dir, "tokens")
    docs = read_table(spark, folder, "documents")
    write_token_files(
        docs, output_dir, _tokenizer_path(tokenizer_dir, FILE_TOKENIZER), FILE_END_ID
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    chunks = build_sequence_chunks(
        read_table(spark, folder, "documents"), tokenizer_dir
    )
    return pack_chunks(chunks.drop("ids"), SEQUENCE_TOKENS)


def build_sequence_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks that fit a training sequence, each with a token id checksum."""
    path = _tokenizer_path(tokenizer_dir, SEQUENCE_TOKENIZER)
    chunks = chunk_documents(docs, path, SEQUENCE_END_ID, SEQUENCE_TOKENS)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _tokenizer_path(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
