"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from roofatlas.llm.frames import bind_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]+"
_UPPERCASE_PATTERN = r"\p{Lu}+"
_BULLET_LINE_PATTERN = r"\A\s*[-*•‣◦]\s"
_REPEAT_WINDOW = 8

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by this at are from have not
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par au sur pas avec
    de la que el en y a los se del las un por con no una su para es al lo
    """.split())


class Threshold(NamedTuple):
    """A text of `from_words` words or more fails if `measure` lies below `least` or above `most`."""

    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


BASE_THRESHOLDS = (
    Threshold("n_words", least=20),
    Threshold("repeat_word_ratio", most=0.3),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", least=3, most=10),
    Threshold("symbol_ratio", most=0.1),
    Threshold("capital_ratio", most=0.4),
    Threshold("stop_word_ratio", least=0.02, from_words=50),
    Threshold("duplicate_line_ratio", most=0.5),
    Threshold("bullet_line_ratio", most=0.9, from_words=50),
    Threshold("ellipsis_line_ratio", most=0.3, from_words=50),
)

# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def _find_repeat_positions(windows: Column) -> Column:
    """The ascending places of the windows that equal another one."""

    def has_equal_neighbour(ordered: Column) -> Column:
        def is_repeated(item: Column, i: Column) -> Column:
            return item["window"].isin(
                get(ordered, i - 1)["window"], get(ordered, i + 1)["window"]
            )

        return F.filter(ordered, is_repeated)["place"]

    placed = transform(
        windows, lambda window, i: struct(window.alias("window"), i.alias("place"))
    )
    return sort_array(bind_once(sort_array(placed), has_equal_neighbour))


def _count_repeated_words(words: Column) -> Column:
    """The number of words in windows that occur twice or more."""

    def covered(places: Column) -> Column:
        added = transform(
            places,
            lambda place, i: F.least(place - get(places, i - 1), lit(_REPEAT_WINDOW)),
        )
        return aggregate(added, lit(0), lambda total, n: total + n)

    def count(windows: Column) -> Column:
        has_repeats = size(array_distinct(windows)) < size(windows)
        return when(
            has_repeats, bind_once(_find_repeat_positions(windows), covered)
        ).otherwise(0)

    firsts = sequence(lit(1), size(words) - _REPEAT_WINDOW + 1)
    windows = transform(
        firsts, lambda first: array_join(F.slice(words, first, _REPEAT_WINDOW), " ")
    )
    return when(size(words) > _REPEAT_WINDOW, bind_once(windows, count)).otherwise(0)


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    """A struct of everything that is counted in a text. Only lines with a word count as lines."""
    spellings = sorted(
        {
            spelling
            for word in stop_words
            for spelling in (word, word.capitalize(), word.upper())
        }
    )

    def characters(pattern: str) -> Column:
        return length(array_join(regexp_extract_all(text, lit(pattern), 0), ""))

    def trails_off(line: Column) -> Column:
        trimmed = rtrim(line, lit(" \t\r"))
        return trimmed.endswith("...") | trimmed.endswith("…")

    def count(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": characters(_SYMBOL_PATTERN),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": characters(_UPPERCASE_PATTERN),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": size(F.filter(lines, trails_off)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        all_words, lambda words: bind_once(all_lines, lambda lines: count(words, lines))
    )


def failed_rules(thresholds: Sequence[Threshold]) -> Column:
    """Over the columns of `assess_quality`: the measures that break their threshold, in the table's order."""

    def failure(rule: Threshold) -> Column:
        value = col(rule.measure)
        is_outside = (value < lit(rule.least)) | (value > lit(rule.most))
        return when((col("n_words") >= rule.from_words) & is_outside, rule.measure)

    return array_compact(array(*map(failure, thresholds)).cast("array<string>"))


def _apply_quality_rules(
    docs: DataFrame,
    carried: Column,
    rules: Sequence[Threshold],
    stop_words: Collection[str],
) -> DataFrame:
    # As a generator, the counts are not copied into each later use of them.
    counts = docs.select(
        carried,
        inline(array(_compute_text_counts(coalesce("text", lit("")), stop_words))),
    )
    measured = counts.withColumns(
        {name: try_divide(*parts) for name, parts in RATIOS.items()}
    )
    return measured.withColumn("failed_rules", failed_rules(rules)).withColumn(
        "kept", size("failed_rules") == 0
    )


def assess_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Each row's ``doc_id``, counts and `RATIOS`, its ``failed_rules``, and whether it is ``kept``. Nothing shuffles.

    A value that equals its threshold passes. A null text counts as empty: its counts are 0, and its ratios are null
    and break no rule. Texts of any length are measured whole. Every row gives one row, whatever its id; no rows give
    no rows, and other columns are ignored.
    """
    return _apply_quality_rules(docs, col("doc_id"), thresholds, stop_words)


def drop_low_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that `assess_quality` keeps, with all their columns unchanged, whatever those are named."""
    return (
        _apply_quality_rules(docs, struct("*").alias("row"), thresholds, stop_words)
        .where("kept")
        .select("row.*")
    )
