"""Derive token-level labels for the span tagger from document-level labels.

All tokens in a clean document are labelled clean. In a toxic document, a token is labelled toxic
if its stem is significantly overrepresented in toxic documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalsheets.llm.arrays import segment_ids, concat_ranges
from vitalsheets.llm.tasks import Columns, map_batches
from vitalsheets.llm.toxicity import PASSAGE_TOKENS, STEM_LENGTHS, split_tokens
from vitalsheets.operators.frames import union_by_name
from vitalsheets.operators.joins import broadcast_if_small
from vitalsheets.workspace import materialize

# Training tokens are truncated to this many characters to bound the size of a passage.
MAX_TOKEN_LENGTH = 64


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, rows_per_class: int = 1_500
) -> DataFrame:
    """Sample up to ``rows_per_class`` documents per class, returning ``text`` and ``toxic``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels and labels without a document are
    dropped, and an id with conflicting labels counts as toxic. Sampling is by a hash of the id.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max("toxic").cast("int") == 1).alias("toxic")
    )
    doc_labels = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = union_by_name(
        doc_labels.where(F.col("toxic") == is_toxic)
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows_per_class)
        for is_toxic in (False, True)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return (
        sample.groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
    )


def label_tokens(
    sample: DataFrame, min_lift: float = 10, min_llr: float = 9
) -> DataFrame:
    """Split documents (``text``, ``toxic``) into passages of ``tokens`` and ``toxic`` flags.

    A stem, or a whole word, has *high lift* (``leans``) if its rate in toxic documents is at least
    ``min_lift`` times its rate in clean ones. It is *significant* (``telling``) if it also occurs
    in at least two toxic documents and its log-likelihood ratio against chance reaches ``min_llr``.
    A word is toxic if it has a significant stem and all its longer stems have high lift.
    """
    passages = materialize(
        map_batches(
            sample.select("text", "toxic", F.xxhash64("text").alias("doc")),
            _split_passages,
            "doc long, start long, toxic boolean, tokens array<string>",
        )
    )
    tokens = passages.select("*", F.posexplode("tokens").alias("place", "word"))
    toxic_tokens = tokens.where("toxic").join(
        broadcast_if_small(materialize(_find_toxic_words(tokens, min_lift, min_llr))),
        "word",
    )
    toxic_positions = toxic_tokens.groupBy("doc", "start", "toxic").agg(
        F.collect_set("place").alias("places")
    )
    flags = F.transform(
        "tokens", lambda _, i: F.array_contains("places", i).eqNullSafe(True)
    )
    joined = passages.join(toxic_positions, ["doc", "start", "toxic"], "left")
    return joined.select("tokens", flags.alias("toxic"))


def _find_toxic_words(tokens: DataFrame, min_lift: float, min_llr: float) -> DataFrame:
    # Count a word once per pair of neighbours, so duplicate documents do not inflate the counts.
    context_hash = F.xxhash64(
        *(F.get("tokens", F.col("place") + offset) for offset in (-1, 1))
    )
    toxic_doc = F.when(F.col("toxic"), F.col("doc"))
    word_counts = materialize(
        tokens.groupBy("word", "toxic", context_hash)
        .agg(F.min("doc").alias("doc"))
        .groupBy("word")
        .agg(
            F.count_if("toxic").alias("bad"),
            F.count_if(~F.col("toxic")).alias("good"),
            F.min(toxic_doc).alias("first_doc"),
            F.max(toxic_doc).alias("last_doc"),
        )
    )
    toxic_total, clean_total = (
        n or 1 for n in word_counts.agg(F.sum("bad"), F.sum("good")).first()
    )
    toxic_count = F.sum("bad")
    clean_count = F.sum("good")

    def llr_term(observed: Column, class_total: int) -> Column:
        expected = (toxic_count + clean_count) * (
            class_total / (toxic_total + clean_total)
        )
        return F.coalesce(observed * F.log(observed / expected), F.lit(0))

    # Append a space as an end-of-word marker, so the last stem matches only the whole word.
    terminated_word = F.concat("word", F.lit(" "))
    stems = F.array(
        *(F.left(terminated_word, F.lit(length)) for length in STEM_LENGTHS),
        terminated_word,
    )
    word_stems = word_counts.withColumn("stem", F.explode(F.array_distinct(stems)))
    has_high_lift = toxic_count / toxic_total >= min_lift * clean_count / clean_total
    has_high_llr = (
        llr_term(toxic_count, toxic_total) + llr_term(clean_count, clean_total)
        >= min_llr
    )
    stem_flags = word_stems.groupBy("stem").agg(
        has_high_lift.alias("leans"),
        (has_high_lift & has_high_llr & (F.min("first_doc") < F.max("last_doc"))).alias(
            "telling"
        ),
    )

    def max_stem_length(condition: Column) -> Column:
        return F.max(F.when(condition, F.length("stem")).otherwise(0))

    return (
        word_stems.where("bad > 0")
        .join(stem_flags, "stem")
        .groupBy("word")
        .agg(
            (
                max_stem_length(F.col("telling")) > max_stem_length(~F.col("leans"))
            ).alias("offends")
        )
        .where("offends")
        .select("word")
    )


def _split_passages(batch: pa.RecordBatch) -> Columns:
    tokens = split_tokens(batch["text"])
    passage_counts = -(-np.diff(tokens.offsets) // PASSAGE_TOKENS)
    row_indices = segment_ids(passage_counts)
    starts = concat_ranges(0, passage_counts) * PASSAGE_TOKENS
    passage_offsets = np.append(
        tokens.offsets[row_indices] + starts, len(tokens.entries)
    )
    words = pc.utf8_slice_codeunits(tokens.vocabulary, 0, MAX_TOKEN_LENGTH).take(
        tokens.entries
    )
    return {
        "doc": batch["doc"].take(row_indices),
        "start": starts,
        "toxic": batch["toxic"].take(row_indices),
        "tokens": pa.LargeListArray.from_arrays(passage_offsets, words),
    }
