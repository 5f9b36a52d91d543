"""Tag toxic spans with a linear-chain CRF, and score documents by its marginals."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalsheets.llm import crf
from vitalsheets.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    split_words,
    to_utf8_buffers,
)
from vitalsheets.llm.logistic import fit_weights, probability
from vitalsheets.llm.tasks import Columns, map_groups, with_text_columns

# A token's features are the token itself, its prefixes (stems shared by inflected forms), its
# suffix and its neighbours.
STEM_LENGTHS = (3, 4, 5, 6)
SUFFIX_LENGTH = 3
# For each feature template, the offset of its input token relative to the current token.
_TEMPLATE_OFFSETS = (0, 0, *(0 for _ in STEM_LENGTHS), 0, -1, 1)

# Maximum number of tokens in a training passage.
PASSAGE_TOKENS = 64

# A document's *burst* is the highest expected toxic token count in a sliding window of this size.
BURST_TOKENS = 256

_NEGLIGIBLE_WEIGHT = 0.005


@dataclass(frozen=True)
class SpanTagger:
    """A fitted CRF: feature values and weights per template, and the coupling of adjacent labels.

    ``document_weights`` are the logistic regression coefficients for the intercept, burst and toxic
    token density. With the uncalibrated defaults, a single toxic word does not flag a long text.
    """

    values: tuple[pa.Array, ...]
    weights: tuple[np.ndarray, ...]
    coupling: float
    document_weights: tuple[float, float, float] = (-4.0, 4.0, 2.0)

    def marginals(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return each token's probability of being toxic, or 0 if no training token was toxic."""
        if not self.values or not len(tokens.entries):
            return np.zeros(len(tokens.entries))
        has_previous = _has_previous_token(tokens.offsets)
        scores = 0
        for features, known_values, weights, offset in zip(
            _extract_template_features(tokens.vocabulary),
            self.values,
            self.weights,
            _TEMPLATE_OFFSETS,
        ):
            word_weights = np.append(weights, 0)[
                pc.index_in(features, known_values).fill_null(-1).to_numpy()
            ]
            scores = scores + _get_neighbour_values(
                word_weights[tokens.entries], offset, has_previous
            )
        return crf.marginals(scores, self.coupling, has_previous)


def split_tokens(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens."""
    words = split_words(texts, _is_token_byte)
    return words._replace(vocabulary=pc.utf8_lower(words.vocabulary))


def fit_span_tagger(
    labelled_tokens: DataFrame,
    max_passages: int = 6_000,
    penalty: float = 0.3,
    steps: int = 50,
) -> SpanTagger:
    """Fit the CRF to sequences of labelled tokens.

    ``labelled_tokens`` has the array columns ``tokens`` (from ``split_tokens``) and ``toxic``. They
    are split into passages of ``PASSAGE_TOKENS``, and up to ``max_passages`` are sampled by hash
    for training in a single task. Rows with null, empty or unequal-length arrays are dropped, and
    a null label counts as clean.
    """
    start = F.explode(F.sequence(F.lit(1), F.size("tokens"), F.lit(PASSAGE_TOKENS)))
    sample = (
        labelled_tokens.where(
            (F.size("tokens") > 0) & (F.size("tokens") == F.size("toxic"))
        )
        .select("tokens", "toxic", start.alias("start"))
        .select(
            *(
                F.slice(name, "start", PASSAGE_TOKENS).alias(name)
                for name in ("tokens", "toxic")
            )
        )
        .orderBy(F.xxhash64("tokens", "toxic"))
        .limit(max_passages)
    )
    fit_fn = partial(_fit_crf, penalty=penalty, steps=steps)
    schema = "values array<string>, weights array<double>, coupling double"
    templates = map_groups(
        sample.withColumn("whole", F.lit(0)), ["whole"], fit_fn, schema
    ).collect()
    return SpanTagger(
        tuple(pa.array(template.values, pa.large_string()) for template in templates),
        tuple(np.array(template.weights) for template in templates),
        templates[0].coupling if templates else 0.0,
    )


def calibrate(
    tagger: SpanTagger, docs: DataFrame, max_rows: int = 100_000
) -> SpanTagger:
    """Fit the document weights on at most ``max_rows`` rows of ``docs`` (``text``, ``toxic``)."""

    def extract_features(texts: pa.Array) -> Columns:
        tokens = split_tokens(texts)
        return {
            "features": list(
                _compute_document_features(tagger.marginals(tokens), tokens.offsets)
            )
        }

    labelled_docs = docs.dropna(subset="toxic").selectExpr(
        "text", "toxic AS label", "hash(text) AS draw"
    )
    examples = with_text_columns(
        labelled_docs, "text", extract_features, "features array<double>"
    ).drop("text")
    weights = fit_weights(examples, tagger.document_weights, max_rows)
    return replace(tagger, document_weights=tuple(weights))


def score_toxicity(
    docs: DataFrame, tagger: SpanTagger, threshold: float = 0.3
) -> DataFrame:
    """Score the full ``text`` of every row and tag its toxic spans.

    Adds or replaces these columns:

    - ``score``: the probability that the text is toxic, computed from the token marginals. The
      burst feature is not diluted by clean text around a toxic passage;
    - ``predicted``: 1 if the score reaches ``threshold``, else 0;
    - ``spans``: runs of tokens whose marginals reach ``threshold``, as ``begin`` and ``end`` code
      point offsets (end exclusive) with their maximum ``probability``.

    A null or empty text scores 0. Scores depend only on the text, so duplicate rows get the same
    score. Empty input produces empty output.
    """
    return with_text_columns(
        docs,
        "text",
        partial(_score_texts, tagger=tagger, threshold=threshold),
        "score double, predicted int, "
        "spans array<struct<begin: long, end: long, probability: double>>",
    )


def drop_toxic(
    docs: DataFrame, tagger: SpanTagger, threshold: float = 0.3
) -> DataFrame:
    """Filter out rows that ``score_toxicity`` predicts to be toxic, leaving the rest unchanged."""
    scored = score_toxicity(
        docs.select(F.struct("*").alias("doc"), "text"), tagger, threshold
    )
    return scored.where("predicted = 0").select("doc.*")


def _fit_crf(sample: pa.Table, penalty: float, steps: int) -> Columns:
    """Fit the CRF and return one row per feature template, or no rows if no token is toxic."""
    labels = pc.list_flatten(sample["toxic"]).fill_null(False).to_numpy()
    if not labels.any():
        return {"values": [], "weights": [], "coupling": []}
    tokens = (
        pc.list_flatten(sample["tokens"])
        .fill_null("")
        .combine_chunks()
        .dictionary_encode()
    )
    has_previous = _has_previous_token(
        lengths_to_offsets(pc.list_value_length(sample["tokens"]).to_numpy())
    )
    templates = [
        values.dictionary_encode()
        for values in _extract_template_features(tokens.dictionary)
    ]
    base_indices = (
        lengths_to_offsets([len(template.dictionary) for template in templates]) + 1
    ).tolist()
    features = [
        _get_neighbour_values(
            template.indices.take(tokens.indices).to_numpy() + base_index,
            offset,
            has_previous,
        )
        for template, base_index, offset in zip(
            templates, base_indices, _TEMPLATE_OFFSETS
        )
    ]
    flat_weights, coupling = crf.fit(
        np.array(features, np.intp), labels, has_previous, penalty, steps
    )
    template_weights = np.split(
        np.pad(flat_weights, (0, base_indices[-1] - len(flat_weights))),
        base_indices[:-1],
    )[1:]
    keep_masks = [np.abs(weights) > _NEGLIGIBLE_WEIGHT for weights in template_weights]
    return {
        "values": [
            template.dictionary.filter(mask).to_pylist()
            for template, mask in zip(templates, keep_masks)
        ],
        "weights": [
            weights[mask] for weights, mask in zip(template_weights, keep_masks)
        ],
        "coupling": [coupling] * len(templates),
    }


def _score_texts(texts: pa.Array, tagger: SpanTagger, threshold: float) -> Columns:
    tokens = split_tokens(texts)
    marginals = tagger.marginals(tokens)
    scores = probability(
        _compute_document_features(marginals, tokens.offsets) @ tagger.document_weights
    )
    scores *= np.diff(tokens.offsets) > 0

    is_toxic = marginals >= threshold
    continues_span = (
        is_toxic & np.roll(is_toxic, 1) & _has_previous_token(tokens.offsets)
    )
    span_starts = np.flatnonzero(is_toxic & ~continues_span)
    span_ends = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
    data, offsets = to_utf8_buffers(texts)
    continuation_offsets = np.flatnonzero(data >> 6 == 0b10)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = to_char_offsets(
        offsets[np.searchsorted(tokens.offsets, span_starts, "right") - 1]
    )
    spans = pa.StructArray.from_arrays(
        [
            to_char_offsets(tokens.starts[span_starts]) - text_starts,
            to_char_offsets(tokens.ends[span_ends]) - text_starts,
            np.maximum.reduceat(marginals, span_starts),
        ],
        ["begin", "end", "probability"],
    )
    return {
        "score": scores,
        "predicted": (scores >= threshold).astype(np.int32),
        "spans": pa.LargeListArray.from_arrays(
            np.searchsorted(span_starts, tokens.offsets), spans
        ),
    }


def _compute_document_features(
    marginals: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each text's features: intercept, log1p(burst) and log1p(toxic tokens per 50)."""
    sizes = np.diff(offsets)
    prefix_sums = np.concatenate([[0], np.cumsum(marginals)])
    window_ends = np.minimum(
        np.arange(len(marginals)) + BURST_TOKENS, np.repeat(offsets[1:], sizes)
    )
    window_sums = np.append(prefix_sums[window_ends] - prefix_sums[:-1], 0)
    bursts = np.maximum.reduceat(window_sums, offsets[:-1]) * (sizes > 0)
    densities = np.diff(prefix_sums[offsets]) / np.maximum(sizes, 1)
    features = np.column_stack(
        [np.ones(len(sizes)), np.log1p(bursts), np.log1p(50 * densities)]
    )
    # Round off the floating-point error that other texts in the batch add to the prefix sums.
    return features.round(7)


def _extract_template_features(words: pa.Array) -> list[pa.Array]:
    """Return each template's feature value per word. The first is empty and acts as the bias."""
    words = words.cast(pa.large_string())
    stems = [pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS]
    suffix = pc.utf8_slice_codeunits(words, -SUFFIX_LENGTH)
    return [pc.utf8_slice_codeunits(words, 0, 0), words, *stems, suffix, words, words]


def _has_previous_token(offsets: np.ndarray) -> np.ndarray:
    has_previous = np.ones(offsets[-1] + 1, bool)
    has_previous[offsets] = False
    return has_previous[:-1]


def _get_neighbour_values(
    values: np.ndarray, offset: int, has_previous: np.ndarray
) -> np.ndarray:
    """Return the value of each token's neighbour at ``offset``, or 0 across a text boundary."""
    if not offset:
        return values
    return np.roll(values, -offset) * (
        has_previous if offset < 0 else np.roll(has_previous, -1)
    )


def _is_token_byte(data: np.ndarray) -> np.ndarray:
    lowercased = data | 0x20
    is_token = (data >= 0x80) | ((lowercased >= ord("a")) & (lowercased <= ord("z")))
    is_token |= (data >= ord("0")) & (data <= ord("9"))
    # Exclude by UTF-8 prefix: Latin-1 signs, general punctuation and symbols, CJK punctuation, emoji.
    for first_byte, second_byte, size in (
        (0xC2, None, 2),
        (0xE2, None, 3),
        (0xE3, 0x80, 3),
        (0xF0, 0x9F, 4),
    ):
        symbol_starts = np.flatnonzero(data[: len(data) - size + 1] == first_byte)
        if second_byte is not None:
            symbol_starts = symbol_starts[data[symbol_starts + 1] == second_byte]
        is_token[symbol_starts[:, None] + np.arange(size)] = False
    return is_token
