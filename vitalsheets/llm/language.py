"""Identify the language of web pages by Bayesian fusion of four kinds of evidence.

    P(language | page)  ∝  P(text | language) · P(declaration | language) · P(language | URL)

The text likelihood comes from a byte trigram model. The accuracy of declared languages is estimated
from the corpus. The URL prior uses hierarchical smoothing: corpus, top-level domain (TLD),
registered domain, host. Each level combines its own language counts with its parent's prior, so a
large host is dominated by its own counts and an unseen host backs off to its domain or TLD.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalsheets.llm.arrays import lengths_to_offsets, concat_ranges, to_utf8_buffers
from vitalsheets.llm.rows import let, skew_aware_join
from vitalsheets.llm.tasks import Columns, Batches, map_partitions, with_text_columns
from vitalsheets.workspace import materialize

SLOT_BITS = 16
MAX_LANGUAGES = 256

# The dominant language of each country-code TLD that has a clear one.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

# Patterns that extract the host from a URL and the registered domain from a host.
_HOST = r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]+?)\.?(?::\d*)?(?:[?#]|/(?!/)|$)"
_DOMAIN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)|^[^.]+)$"


@dataclass(frozen=True)
class TextModel:
    """Per-language log probabilities of hashed byte trigrams."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> Columns:
        """Compute each text's log likelihood per language, divided by 3 as trigrams overlap."""
        slots, offsets = _hash_trigrams(texts)
        scores = np.zeros((len(texts), len(self.languages)))
        nonempty = np.flatnonzero(np.diff(offsets))
        for lang_idx, log_probs in enumerate(self.log_probabilities):
            scores[nonempty, lang_idx] = (
                np.add.reduceat(log_probs[slots], offsets[nonempty], dtype=float) / 3
            )
        return {"log_likelihoods": list(scores), "has_text": np.diff(offsets) > 0}


def fit_text_model(docs: DataFrame, smoothing_mass: float = 0.01) -> TextModel:
    """Fit a trigram model on ``docs`` (``text``, ``lang``), ignoring rows missing either value.

    Counts are pre-aggregated per task, so the driver collects at most one row per language and hash
    slot. ``smoothing_mass`` of each language's probability is spread uniformly over all slots.
    """
    labelled = docs.select("text", "lang").where(F.col("lang") != "")
    partial_counts = map_partitions(
        labelled, _count_trigrams, "lang string, slot int, count long"
    )
    totals = materialize(
        partial_counts.groupBy("lang", "slot").agg(F.sum("count").alias("count"))
    )
    languages = sorted(
        row.lang for row in totals.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the documents name more than {MAX_LANGUAGES} languages")
    table = totals.toArrow()
    lang_indices = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.zeros((len(languages), 1 << SLOT_BITS))
    counts[lang_indices, table["slot"].to_numpy()] = table["count"].to_numpy()
    discounted = (1 - smoothing_mass) * counts / counts.sum(axis=1, keepdims=True)
    return TextModel(
        tuple(languages),
        np.log(discounted + smoothing_mass / (1 << SLOT_BITS), dtype="f4"),
    )


def identify_languages(
    pages: DataFrame,
    model: TextModel,
    ids: Sequence[str] = ("page_id",),
    smoothing: float = 4.0,
    suffix_odds: float = 20.0,
    suffix_languages: Mapping[str, str] = SUFFIX_LANGUAGES,
) -> DataFrame:
    """Predict the language of each page (``ids``, ``url``, ``text``, ``declared_language``).

    At each level of the URL hierarchy, the parent prior has a pseudo-count of ``smoothing`` pages.
    A country-code TLD multiplies the initial odds of its language by ``suffix_odds``. Priors are
    leave-one-out: no page, host or domain contributes to its own.

    Returns one row per input row: ``ids``, ``host``, ``lang``, its posterior ``confidence``, and
    the per-signal predictions ``text_lang``, ``declared_lang`` and ``address_lang``. Missing
    signals (null or empty text, an unparseable URL, a declared language unknown to the model) are
    skipped. Ties are broken alphabetically. A model with no languages yields nulls. Duplicate rows
    count as separate pages, extra columns are ignored, and empty input yields empty output.
    """
    # Use a null placeholder when the model has no languages, so the arrays are never empty.
    languages = F.lit(list(model.languages) or [None]).cast("array<string>")
    num_languages = max(len(model.languages), 1)
    evidence = materialize(_build_page_evidence(pages, ids, model, num_languages))

    def sum_arrays(col_name: str) -> Column:
        return F.array(*(F.sum(F.col(col_name)[i]) for i in range(num_languages)))

    hosts = materialize(
        evidence.groupBy("suffix", "domain", "host").agg(
            sum_arrays("own").alias("of_host")
        )
    )
    domains = materialize(
        hosts.groupBy("suffix", "domain").agg(sum_arrays("of_host").alias("of_domain"))
    )
    suffixes = domains.groupBy("suffix").agg(sum_arrays("of_domain").alias("of_suffix"))
    parent_counts = skew_aware_join(domains, suffixes, "suffix").drop("suffix")
    level_counts = (
        skew_aware_join(hosts, parent_counts, "domain")
        .where("host <> ''")
        .drop("suffix", "domain")
    )

    declared_pos = F.array_position(languages, F.col("declared_lang")).cast("int")
    is_verifiable = F.col("has_text") & (declared_pos > 0)
    corpus_counts, expected_correct, num_verifiable = evidence.agg(
        sum_arrays("own"),
        F.sum(F.when(is_verifiable, F.get("own", declared_pos - 1))),
        F.count_if(is_verifiable),
    ).first()
    # Smooth the estimate with a prior of four correct declarations out of five.
    declared_accuracy = ((expected_correct or 0) + 4) / (num_verifiable + 5)

    base_counts = F.lit([1.0 + (count or 0) for count in corpus_counts])
    suffix_map = F.create_map(
        *(F.lit(item) for pair in suffix_languages.items() for item in pair)
    )
    suffix_lang = suffix_map.cast("map<string, string>")[F.col("suffix")]
    boosts = F.transform(
        languages, lambda lang: F.when(lang == suffix_lang, suffix_odds).otherwise(1.0)
    )
    prior = _normalise(
        _elementwise_product(
            _leave_one_out(base_counts, F.coalesce("of_suffix", "own")), boosts
        )
    )
    for level_col, child_col in (
        ("of_suffix", "of_domain"),
        ("of_domain", "of_host"),
        ("of_host", "own"),
    ):
        counts = _leave_one_out(
            F.coalesce(level_col, "own"), F.coalesce(child_col, "own")
        )
        prior = _normalise(
            F.zip_with(
                counts, prior, lambda n, parent_prob: n + smoothing * parent_prob
            )
        )
    mismatch_prob = (1 - declared_accuracy) / max(num_languages - 1, 1)
    declared_likelihoods = F.transform(
        languages,
        lambda lang: F.when(
            lang == F.col("declared_lang"), declared_accuracy
        ).otherwise(mismatch_prob),
    )

    scored = skew_aware_join(evidence, level_counts, "host", "left").withColumn(
        "prior", prior
    )
    scored = scored.withColumn(
        "posterior",
        _normalise(
            _elementwise_product(
                _elementwise_product("prior", declared_likelihoods), "text"
            )
        ),
    )

    def argmax_language(col_name: str) -> Column:
        return languages[
            (F.array_position(col_name, F.array_max(col_name)) - 1).cast("int")
        ]

    return scored.select(
        *ids,
        F.nullif("host", F.lit("")).alias("host"),
        argmax_language("posterior").alias("lang"),
        F.when(F.lit(bool(model.languages)), F.array_max("posterior")).alias(
            "confidence"
        ),
        F.when(F.col("has_text"), argmax_language("text")).alias("text_lang"),
        "declared_lang",
        argmax_language("prior").alias("address_lang"),
    )


def _build_page_evidence(
    pages: DataFrame, ids: Sequence[str], model: TextModel, size: int
) -> DataFrame:
    """Derive URL parts, declared language, likelihoods (``text``) and soft counts (``own``)."""
    scored = with_text_columns(
        pages.select(*ids, "url", "text", "declared_language"),
        "text",
        model.log_likelihoods,
        "log_likelihoods array<double>, has_text boolean",
    )
    url = F.lower(F.trim(F.coalesce("url", F.lit(""))))
    lang_code = F.regexp_extract(
        F.lower("declared_language"), r"^\s*([a-z]{2,3})(?![a-z])", 1
    )
    likelihoods = let(
        F.array_max("log_likelihoods"),
        lambda max_value: F.transform(
            "log_likelihoods", lambda value: F.exp(value - max_value)
        ),
    )
    text_probs = F.when(
        F.col("has_text") & bool(model.languages), _normalise(likelihoods)
    )
    return scored.select(
        *ids,
        "has_text",
        F.regexp_extract(url, _HOST, 1).alias("host"),
        F.nullif(lang_code, F.lit("")).alias("declared_lang"),
        text_probs.otherwise(F.lit([1 / size] * size)).alias("text"),
        text_probs.otherwise(F.lit([0.0] * size)).alias("own"),
    ).withColumns(
        {
            "domain": F.regexp_extract("host", _DOMAIN, 1),
            "suffix": F.substring_index("host", ".", -1),
        }
    )


def _normalise(values: Column) -> Column:
    def divide_by_sum(array: Column) -> Column:
        total = F.aggregate(array, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            total, lambda divisor: F.transform(array, lambda value: value / divisor)
        )

    return let(values, divide_by_sum)


def _elementwise_product(left: Column | str, right: Column | str) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _leave_one_out(totals: Column, held_out: Column) -> Column:
    return F.zip_with(totals, held_out, lambda a, b: F.greatest(a - b, F.lit(0.0)))


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the byte trigrams of lowercased texts, returning hash slots and per-text offsets."""
    data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
    data_u32 = data.astype(np.uint32)
    trigrams = data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:]
    slots = trigrams * np.uint32(0x9E3779B1) >> (32 - SLOT_BITS)
    counts = np.maximum(np.diff(offsets) - 2, 0)
    return slots[concat_ranges(offsets[:-1], counts)], lengths_to_offsets(counts)


def _count_trigrams(slices: Batches) -> Iterator[Columns]:
    counts = defaultdict(lambda: np.zeros(1 << SLOT_BITS, np.int64))
    for batch in slices:
        for language in batch["lang"].unique():
            slots, _ = _hash_trigrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            counts[language] += np.bincount(slots, minlength=1 << SLOT_BITS)
    for language, slot_counts in counts.items():
        slots = np.flatnonzero(slot_counts)
        yield {
            "lang": pa.repeat(language, len(slots)),
            "slot": slots,
            "count": slot_counts[slots],
        }
