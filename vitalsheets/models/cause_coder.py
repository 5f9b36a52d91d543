"""Suggest a category for a free-text diagnosis, using a model trained on coded diagnoses."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalsheets.functions.dates import start_of_day
from vitalsheets.functions.diagnoses import extract_category
from vitalsheets.operators.frames import union_by_name
from vitalsheets.operators.joins import hot_keys, skew_join
from vitalsheets.sinks.versions import VersionedFolder
from vitalsheets.sources.extract import Extract
from vitalsheets.workspace import materialize, resolve_output_folder

# A feature's weight is its precision to this power, so one strong feature beats several weak ones.
VOTE_EXPONENT = 4

# A full-text feature with precision above this threshold overrides the unigram and bigram votes.
DECISIVE_PRECISION = 0.5

# Prefix that identifies a full-text feature.
_FULL_TEXT_MARKER = "="
# Sentinel feature that stores the most frequent category. No text produces it.
_FALLBACK_FEATURE = "*"


@dataclass(frozen=True)
class CauseCoder:
    """A weighted decision list.

    A text's features are its unigrams, its bigrams and the full text. For each feature (``clue``)
    seen in training, ``votes`` stores its most frequent category and a precision-based weight. It
    is an ordinary table, so the vocabulary size is unbounded, and inference costs one lookup per
    feature regardless of the number of categories.
    """

    votes: DataFrame

    @classmethod
    def fit(cls, death_cause: DataFrame) -> CauseCoder:
        """Train on the cause rows that have both a text and a parseable code."""
        labelled = death_cause.select(
            "disease", extract_category(F.col("mkb")).alias("category")
        ).dropna()
        texts = materialize(labelled.groupBy("disease", "category").count())
        feature_counts = (
            union_by_name(
                [
                    _extract_features(texts, "category", "count"),
                    texts.withColumn("clue", F.lit(_FALLBACK_FEATURE)),
                ]
            )
            .groupBy("clue", "category")
            .agg(F.sum("count").alias("rows"))
        )
        # Add one to the denominator to down-weight rare features.
        precision = F.max("rows") / (F.sum("rows") + 1)
        is_decisive = F.col("clue").startswith(_FULL_TEXT_MARKER) & (
            precision > DECISIVE_PRECISION
        )
        return cls(
            feature_counts.groupBy("clue").agg(
                F.min_by("category", F.struct(-F.col("rows"), "category")).alias(
                    "category"
                ),
                F.pow(precision, VOTE_EXPONENT).cast("decimal(18, 17)").alias("weight"),
                is_decisive.alias("decisive"),
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> CauseCoder:
        """Load the latest model version from ``folder``."""
        return cls(VersionedFolder(spark, folder).current().read("votes"))

    def save(self, folder: str) -> CauseCoder:
        """Save a new model version and return a model backed by the saved table."""
        with VersionedFolder(self.votes.sparkSession, folder).new_version() as version:
            return CauseCoder(version.write("votes", self.votes))

    def suggest(self, texts: DataFrame) -> DataFrame:
        """Add a ``suggested_category`` to distinct rows that have a ``disease``."""
        texts_with_id = texts.withColumn("text_id", F.unhex(F.md5("disease")))
        features = materialize(_extract_features(texts_with_id, "text_id"))
        predictions = (
            skew_join(features, self.votes, ["clue"], hot=hot_keys(features, "clue"))
            .groupBy("text_id", "category")
            .agg(
                F.bool_or("decisive").alias("decisive"), F.sum("weight").alias("score")
            )
            .groupBy("text_id")
            .agg(F.expr("min_by(category, (NOT decisive, -score, category)) AS chosen"))
        )
        fallback = (
            self.votes.where(F.col("clue") == _FALLBACK_FEATURE)
            .agg(F.max("category"))
            .scalar()
        )
        return texts_with_id.join(predictions, "text_id", "left").select(
            *texts.columns, F.coalesce("chosen", fallback).alias("suggested_category")
        )


def cause_code_model(
    spark: SparkSession,
    source: str,
    *,
    run_day: date,
    new_since: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Train on causes entered before a cutoff, save the model, and classify newer distinct texts.

    The cutoff, ``new_since``, defaults to 1 January of the year of ``run_day``.
    """
    death_cause = Extract(spark, source).death_cause
    is_new = F.col("entered_at") >= start_of_day(new_since or date(run_day.year, 1, 1))
    folder = resolve_output_folder(spark, output, "cause-coder")
    coder = CauseCoder.fit(death_cause.where(~is_new)).save(folder)
    grouped_by_text = death_cause.where(is_new & F.col("disease").isNotNull()).groupBy(
        "disease"
    )
    return coder.suggest(grouped_by_text.agg(F.count("*").alias("cause_rows")))


def _extract_features(texts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per text and distinct feature, ignoring case, spacing and punctuation."""
    words = F.regexp_extract_all(F.lower("disease"), F.lit(r"[\p{L}\p{N}]+"), 0)
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.zip_with(
        "words",
        next_words,
        lambda word, next_word: F.concat(word, F.lit(" "), next_word),
    )
    full_text = F.concat(F.lit(_FULL_TEXT_MARKER), F.array_join("words", " "))
    features = F.array_distinct(F.concat("words", bigrams, F.array(full_text)))
    return (
        texts.withColumn("words", words)
        .select(*passthrough_cols, F.explode(features).alias("clue"))
        .where("clue IS NOT NULL")
    )
