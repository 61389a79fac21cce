"""Deduplicate passages across the corpus using sliding windows of sentences."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.llm.arrays import (
    bind,
    find_span_gaps,
    merge_spans,
    index_range,
    span,
    sum_span_lengths,
)
from markbook.llm.documents import document_key, text_or_empty, unwrap_rows, wrap_rows
from markbook.scaling.joins import SaltedTable, prepare_join_side
from markbook.scaling.scratch import staging_area

# A sentence ends at terminal punctuation or a newline and includes trailing whitespace, so
# concatenating the sentences reproduces the original text.
_SENTENCE = r"""(?s).+?(?:[.!?…]["'”’»)\]]{0,3}\s|[。！？\n]|\z)\s*+"""


@dataclass(frozen=True)
class SpanConfig:
    """Window size and length thresholds for sentence deduplication.

    A span is any window of ``sentences`` consecutive sentences. Shorter windows also count if they
    have at least ``long_bytes`` bytes, so passages of one or two long sentences are detected too.
    Overlapping or adjacent duplicate spans are merged into a passage. Passages under ``min_bytes``,
    such as "Yes. No. Why?", are kept because they repeat by chance.
    """

    sentences: int = 3
    long_bytes: int = 200
    min_bytes: int = 50


def split_sentences(text: Column) -> Column:
    """Split text into sentences, preserving every character."""
    return F.regexp_extract_all(text, F.lit(_SENTENCE), 0)


def _sentence_windows(
    sentences: Column, window_size: int, min_bytes: int = 0
) -> Column:
    def build_window(start: Column) -> Column:
        window_text = F.concat_ws(" ", F.slice(sentences, start + 1, window_size))
        return span(start, start + window_size).withField("wording", window_text)

    windows = F.transform(
        index_range(F.size(sentences) - window_size + 1), build_window
    )
    return F.filter(
        windows, lambda window: F.octet_length(window["wording"]) >= min_bytes
    )


def _hash_spans(docs: DataFrame, config: SpanConfig) -> DataFrame:
    """Return each span's ``doc``, ``start``, ``end`` and 96-bit fingerprint (``hash``, ``check``)."""

    def build_all_windows(sentences: Column) -> Column:
        short_windows = (
            _sentence_windows(sentences, size, config.long_bytes)
            for size in range(1, config.sentences)
        )
        return F.concat(_sentence_windows(sentences, config.sentences), *short_windows)

    trimmed = F.transform(
        split_sentences(text_or_empty()), lambda s: F.btrim(s, F.lit(" \t\n\v\f\r"))
    )
    return (
        docs.select(document_key(), "text")
        .select("doc", F.inline(bind(trimmed, build_all_windows)))
        .selectExpr(
            "xxhash64(wording) AS hash", "hash(wording) AS check", "doc", "start", "end"
        )
    )


def _find_repeated_passages(docs: DataFrame, config: SpanConfig) -> DataFrame:
    """Return the duplicate ``passages`` of each ``doc`` that has any, excluding first occurrences.

    First occurrences are found with map-side aggregation, and frequent spans are salted to avoid
    join skew.
    """
    join_keys = ["hash", "check"]
    position = F.struct("doc", "start")
    with staging_area(docs.sparkSession) as stage:
        hashed_spans = stage(_hash_spans(docs, config))
        duplicates = stage(
            hashed_spans.groupBy(*join_keys)
            .agg(F.count("*").alias("row_count"), F.min(position).alias("earliest"))
            .where("row_count > 1")
        )
        return prepare_join_side(
            SaltedTable(hashed_spans, join_keys, counts=duplicates)
            .join(duplicates)
            .where(position != F.col("earliest"))
            .groupBy("doc")
            .agg(merge_spans(F.collect_set(F.struct("start", "end"))).alias("passages"))
        )


def remove_repeated_spans(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove duplicate sentence spans from ``text``, keeping the first occurrence.

    Occurrences are ordered by ``doc_id`` and then by position in the document. Duplicates are
    detected on the original input, ignoring whitespace between sentences. Adds ``n_sentences``,
    ``n_removed_sentences`` and ``n_removed_chars``.

    Null text stays null, and fully duplicated text becomes empty. Null ids sort last, and different
    texts with the same id are ordered by hash. Duplicate rows count as one document and get the
    same result. Other columns are preserved unless an output column has the same name.
    """
    sentences = F.col("sentences")
    removed = F.col("removed")

    def extract_text(passage: Column) -> Column:
        return F.array_join(
            F.slice(sentences, passage["start"] + 1, passage["end"] - passage["start"]),
            "",
        )

    def meets_min_bytes(passage: Column) -> Column:
        return F.octet_length(extract_text(passage)) >= config.min_bytes

    deduplicated_text = F.array_join(
        F.transform(find_span_gaps(removed, F.size(sentences)), extract_text), ""
    )
    return unwrap_rows(
        wrap_rows(docs, document_key())
        .join(_find_repeated_passages(docs, config), "doc", "left")
        .withColumn(
            "sentences", F.explode(F.array(split_sentences(text_or_empty("row.text"))))
        )
        .withColumn(
            "removed", F.filter(F.coalesce("passages", F.array()), meets_min_bytes)
        ),
        text=F.when(F.size(removed) > 0, deduplicated_text).otherwise(
            F.col("row.text")
        ),
        n_sentences=F.size(sentences).cast("bigint"),
        n_removed_sentences=sum_span_lengths(removed),
        n_removed_chars=F.length(
            F.array_join(F.transform(removed, extract_text), "")
        ).cast("bigint"),
    )
