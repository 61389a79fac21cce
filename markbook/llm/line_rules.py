"""Line-first cleaning: remove the lines that are not prose, then judge what each document lost.

Everything is an expression over one row, so the corpus is scanned once and never shuffled.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.llm.arrays import (
    bind,
    count_where,
    merge_spans,
    index_range,
    span,
    sum_span_lengths,
)
from markbook.llm.documents import text_or_empty, unwrap_rows, wrap_rows

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
SENTENCE_END = "[.!?…。！？؟।]"

_DECORATION = "[#*$%&<>!?^~=_]"
_MAX_DECORATION_RATIO = 0.15
_MENU_SEPARATOR = "[|»›•·]| > "
_MENU_ENTRY_CHARS = 30
_NOTICE_CHARS = 200
_REPEAT_NGRAM_SIZE = 8

# Labels of links and buttons, which make up a whole line.
_NAVIGATION_LABELS = (
    "home|menu|search|next|previous|next page|previous page|back to top|skip to (main )?content"
    "|read more|learn more|show more|click here|log ?(in|out)|sign (in|up|out)|register|share"
    r"|subscribe|about us|contact us|page \d+( of \d+)?"
)
# Phrases of legal and technical notices, anywhere in a short line.
_NOTICE_PHRASES = (
    r"all rights reserved|(copyright|©|\(c\)) ?\d{4}|licensed under|released under .* licen[cs]e"
    "|spdx-license-identifier|terms of (use|service)|(privacy|cookie) policy|uses? cookies"
    "|enable javascript|javascript is (disabled|required)|lorem ipsum"
)


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def is_navigation(line: Column) -> Column:
    """A menu or trail of short entries between separators, or the label of a link."""
    separators = _count_matches(line, _MENU_SEPARATOR)
    is_menu = (separators >= 2) & (
        F.length(line) <= _MENU_ENTRY_CHARS * (separators + 1)
    )
    return is_menu | line.rlike(rf"(?iU)^\W*+({_NAVIGATION_LABELS})\W*+$")


def is_boilerplate(line: Column) -> Column:
    """A short legal or technical notice. A paragraph that mentions one is prose."""
    return (F.length(line) <= _NOTICE_CHARS) & line.rlike(f"(?i){_NOTICE_PHRASES}")


def is_badly_punctuated(line: Column) -> Column:
    """No sentence ends in the second half of the line, or it is littered with decoration."""
    second_half = F.substr(line, (F.length(line) / 2).cast("int") + 1)
    allowed = F.greatest(F.lit(3), _MAX_DECORATION_RATIO * F.length(line))
    return ~second_half.rlike(SENTENCE_END) | (
        _count_matches(line, _DECORATION) > allowed
    )


LINE_RULES = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": is_badly_punctuated,
}


@dataclass(frozen=True)
class QualityThresholds:
    """A document needs ``min_words``, and may repeat and lose at most these shares of them."""

    min_words: int = 20
    max_repeated_percent: int = 30
    max_lost_percent: int = 40


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more."""
    starts = index_range(F.size(words) - _REPEAT_NGRAM_SIZE + 1)

    def window(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start + 1, _REPEAT_NGRAM_SIZE))

    def covered(ordered: Column) -> Column:
        def has_twin(entry: Column, index: Column) -> Column:
            before = F.get(ordered, index - 1)
            after = F.get(ordered, index + 1)
            return (entry["window"] == before["window"]) | (
                entry["window"] == after["window"]
            )

        return sum_span_lengths(merge_spans(F.filter(ordered, has_twin)["words"]))

    def entry(start: Column) -> Column:
        extent = span(start, start + _REPEAT_NGRAM_SIZE)
        return F.struct(window(start).alias("window"), extent.alias("words"))

    # Most texts repeat nothing, which their hashes prove without a sort.
    hashes = F.transform(starts, lambda start: F.xxhash64(window(start)))
    all_differ = F.size(F.array_distinct(hashes)) == F.size(starts)
    return F.when(all_differ, 0).otherwise(
        bind(F.sort_array(F.transform(starts, entry)), covered)
    )


def _word_metrics(words: Column) -> Column:
    return F.struct(
        F.size(words).cast("bigint").alias("count"),
        F.length(F.concat_ws("", words)).cast("bigint").alias("chars"),
        _count_repeated_words(words).alias("repeated"),
    )


def _evaluate_lines(
    text: Column, rules: Mapping[str, Callable[[Column], Column]]
) -> Column:
    """Each line's ``text``, its ``words`` and the first rule that it ``failed``, if any."""

    def first_failure(line: Column) -> Column:
        failures = (F.when(fails(line), name) for name, fails in rules.items())
        return F.when(line != "", F.coalesce(*failures, F.lit(None).cast("string")))

    def judge(line: Column) -> Column:
        return F.struct(
            line.alias("text"),
            F.regexp_extract_all(line, F.lit(WORD), 0).alias("words"),
            bind(F.btrim(line, F.lit(" \t\v\f\r")), first_failure).alias("failed"),
        )

    return F.transform(F.split(text, "\n"), judge)


def _document_metrics(lines: Column, rule_names: list[str]) -> Column:
    failed = F.filter(lines, lambda line: line["failed"].isNotNull())
    passed = F.filter(lines, lambda line: line["failed"].isNull())
    with_words = F.filter(lines, lambda line: F.size(line["words"]) > 0)["text"]
    names = F.lit(rule_names).cast("array<string>")
    failures = F.transform(
        names, lambda name: count_where(lines["failed"], lambda f: f == name)
    )
    return F.struct(
        bind(F.flatten(lines["words"]), _word_metrics).alias("words"),
        (F.size(with_words) - F.size(F.array_distinct(with_words))).alias("dup_lines"),
        F.size(F.flatten(failed["words"])).cast("bigint").alias("lost_words"),
        F.map_from_arrays(names, failures).alias("removed_lines"),
        F.array_join(passed["text"], "\n").alias("clean_text"),
    )


def clean_lines(
    docs: DataFrame,
    rules: Mapping[str, Callable[[Column], Column]] = LINE_RULES,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add each document's ``clean_text``, its measures and the verdict ``kept``.

    A rule tells whether a trimmed line fails; blank lines always stay. ``removed_lines`` counts the
    lines by the first rule they failed, and ``n_lost_words`` their words. The other measures are of
    the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` (words in 8-word windows that recur).
    ``base_failed`` marks a text that is too short or too repetitive, which is never kept.

    A null or empty text has no words and fails. A share exactly at its limit passes. Each row is
    judged alone and whole, and other columns pass through unless a result replaces them.
    """
    text = text_or_empty()
    measures = bind(
        _evaluate_lines(text, rules),
        lambda lines: _document_metrics(lines, list(rules)),
    )
    words = F.col("words.count")
    lost = F.col("lost_words")
    too_repetitive = 100 * F.col("words.repeated") > limits.max_repeated_percent * words
    base_failed = (words < limits.min_words) | too_repetitive
    # As a generator, the measures are computed once even if the caller filters on a verdict.
    return unwrap_rows(
        wrap_rows(docs, F.inline(F.array(measures))),
        n_words=words,
        word_chars=F.col("words.chars"),
        n_symbols=_count_matches(text_or_empty("row.text"), SYMBOL).cast("bigint"),
        n_dup_lines=F.col("dup_lines").cast("bigint"),
        n_repeat_words=F.col("words.repeated"),
        base_failed=base_failed,
        kept=~base_failed & (100 * lost <= limits.max_lost_percent * words),
        n_lost_words=lost,
        removed_lines=F.col("removed_lines"),
        clean_text=F.col("clean_text"),
    )
