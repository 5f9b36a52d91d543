"""Line-level quality filtering using only built-in DataFrame functions.

Lines that violate the punctuation, navigation or boilerplate rules are removed, and documents that
lose too much text as a result are rejected. All metrics are computed per row, so no shuffle is
required.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalsheets.llm.rows import WORD_PATTERN, let, text_or_empty

SYMBOL = r"[#*$%&|<>]"
LINE_VIOLATIONS = ("boilerplate", "navigation", "punctuation")

# Lowercase phrases from legal, consent and browser notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "©",
    "licensed under",
    "released under the",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "lorem ipsum",
)

# Lowercase link and button labels.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "follow us",
    "log in",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to",
    "subscribe",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for quality filtering."""

    # Minimum word count per document, and the maximum percentage of words in repeated n-grams.
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    # Maximum fraction of a document's line characters that cleaning may remove.
    max_lost_share: float = 0.4
    # A line without terminal punctuation must be this long and contain a sentence boundary. In any
    # line, punctuation beyond ``free_marks`` may make up at most ``max_mark_share`` of its length.
    min_open_line_chars: int = 80
    free_marks: int = 3
    max_mark_share: float = 0.2
    # A line is a menu if it has two or more separators and its average item is at most this long.
    max_menu_item_chars: int = 30
    # Phrase rules apply only up to these line lengths; matches in longer lines are incidental.
    max_navigation_chars: int = 40
    max_boilerplate_chars: int = 200
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Clean each row's ``text`` line by line and flag whether the document passes the rules.

    Adds or replaces these columns:

    - input metrics: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an
      earlier line), ``n_repeat_words`` (words in an n-gram that occurs more than once) and
      ``base_failed`` (too few words, or too many repeated words);
    - cleaning results: ``clean_text``, ``n_boilerplate_lines``, ``n_navigation_lines``,
      ``n_punctuation_lines`` and ``lost_share``;
    - ``kept``: ``base_failed`` is false and ``lost_share`` is within the limit.

    Lines without words are dropped and excluded from the metrics. Null or empty text has zero
    counts and is not kept. Each row is evaluated independently on ``text`` alone, so duplicate rows
    get the same result. Empty input produces empty output.
    """
    words = F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)
    lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics = F.struct(
        let(words, lambda values: _word_metrics(values, rules.repeat_window)).alias(
            "words"
        ),
        let(lines, lambda values: _line_metrics(values, rules)).alias("lines"),
    )
    # Use a generator to evaluate the metrics once, however many columns and filters reference them.
    with_metrics = docs.select(F.struct("*").alias("row"), F.inline(F.array(metrics)))
    n_words = F.col("words.n_words")
    n_repeated = F.col("words.n_repeat_words")
    failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    evaluated = with_metrics.select(
        "row",
        "words.*",
        F.regexp_count(text_or_empty("row.text"), F.lit(SYMBOL))
        .cast("long")
        .alias("n_symbols"),
        "lines.*",
        failed.alias("base_failed"),
        (~failed & (F.col("lines.lost_share") <= rules.max_lost_share)).alias("kept"),
    )
    new_cols = evaluated.columns[1:]
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_cols
    ]
    return evaluated.select(*passthrough_cols, *new_cols)


def first_line_violation(line: Column, rules: QualityRules) -> Column:
    """Return the first of ``LINE_VIOLATIONS`` that applies to the line, or null if none does."""
    n_chars = F.length(line)

    def matches_phrase(phrases: tuple[str, ...], max_chars: int, prefix: str) -> Column:
        pattern = "|".join(rf"\Q{phrase}\E" for phrase in phrases) or "(?!)"
        return (n_chars <= max_chars) & line.rlike(
            rf"(?iu){prefix}(?:{pattern})(?!\p{{L}})"
        )

    n_separators = F.regexp_count(line, F.lit(r" [|>»›·•/] "))
    is_menu = let(
        n_separators,
        lambda n: (n >= 2) & (n_chars <= (n + 1) * rules.max_menu_item_chars),
    )
    has_terminal_punct = F.right(F.btrim(line, F.lit(" \t\r")), F.lit(4)).rlike(
        r"""[.!?:…。！？]["'”’»)\]]*$"""
    )
    is_prose = (n_chars >= rules.min_open_line_chars) & line.rlike(r"[.!?] |[。！？]")
    n_punct = F.regexp_count(line, F.lit(r"\p{Punct}"))
    has_excess_punct = n_punct > rules.free_marks + rules.max_mark_share * n_chars
    return (
        F.when(
            matches_phrase(rules.boilerplate_phrases, rules.max_boilerplate_chars, ""),
            "boilerplate",
        )
        .when(
            matches_phrase(
                rules.navigation_phrases, rules.max_navigation_chars, r"^\W*"
            )
            | is_menu,
            "navigation",
        )
        .when(~(has_terminal_punct | is_prose) | has_excess_punct, "punctuation")
    )


def _line_metrics(lines: Column, rules: QualityRules) -> Column:
    def build_metrics(violations: Column) -> Column:
        valid_lines = F.filter(lines, lambda _, i: violations[i].isNull())
        retained_share = F.try_divide(
            F.length(F.concat_ws("", valid_lines)), F.length(F.concat_ws("", lines))
        )
        return F.struct(
            (F.size(lines) - F.size(F.array_distinct(lines)))
            .cast("long")
            .alias("n_dup_lines"),
            F.concat_ws("\n", valid_lines).alias("clean_text"),
            *(
                _count_occurrences(violations, name).alias(f"n_{name}_lines")
                for name in LINE_VIOLATIONS
            ),
            F.coalesce(1 - retained_share, F.lit(0.0)).alias("lost_share"),
        )

    return let(
        F.transform(lines, lambda line: first_line_violation(line, rules)),
        build_metrics,
    )


def _count_occurrences(values: Column, target: str) -> Column:
    return F.size(F.filter(values, lambda value: value == target)).cast("long")


def _word_metrics(words: Column, width: int) -> Column:
    ngrams = F.transform(
        F.sequence(F.lit(1), F.size(words) - width + 1),
        lambda start: F.concat_ws(" ", F.slice(words, start, width)),
    )
    n_repeated = F.when(
        F.size(words) > width, let(ngrams, lambda x: _count_words_in_repeats(x, width))
    )
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
        F.coalesce(n_repeated, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _count_words_in_repeats(ngrams: Column, width: int) -> Column:
    """Count the words covered by repeated n-grams, or return null if there are none.

    Sorting makes duplicates adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def has_adjacent_duplicate(entry: Column, i: Column) -> Column:
            before = F.get(sorted_ngrams, i - 1)
            after = F.get(sorted_ngrams, i + 1)
            return (entry.window == before.window) | (entry.window == after.window)

        return F.sort_array(F.filter(sorted_ngrams, has_adjacent_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda s, i: F.least(s - F.get(starts, i - 1), F.lit(width))
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed = F.transform(
        ngrams, lambda x, i: F.struct(x.alias("window"), i.alias("start"))
    )
    return F.when(
        F.size(F.array_distinct(ngrams)) < F.size(ngrams),
        let(let(F.sort_array(indexed), find_repeat_starts), count_covered_words),
    )
