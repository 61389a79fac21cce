"""Select documents that match a target distribution using importance resampling.

The corpus and the target are each modelled as a bag of hashed word n-grams. A document's weight is
its log likelihood ratio of target to corpus. Adding Gumbel noise and taking the top-k scores samples
without replacement in proportion to that ratio (Xie, Santurkar, Ma and Liang, "Data selection for
language models via importance resampling", 2023).

Log values are stored as fixed-point integers scaled by 1000, so sums are order-independent. Texts
are scanned twice and never shuffled; only a fixed number of bucket counts leave the executors.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.llm.documents import text_or_empty, unwrap_rows, wrap_rows
from markbook.llm.kernels.batches import split_batches
from markbook.llm.kernels.ngram_table import (
    NgramTable,
    NgramOccurrences,
    iter_ngram_occurrences,
)
from markbook.scaling.ranking import with_row_number
from markbook.scaling.scratch import staged

_SCALE = 1000
_METRIC_COLUMNS = ["n_words", "n_features", "weight"]


@dataclass(frozen=True)
class FeatureConfig:
    """Settings for hashing space-joined n-grams of 1 to ``max_words`` words into ``buckets``.

    The hash is CRC-32. A word is a sequence of ASCII letters, digits and non-ASCII characters, with
    A-Z lowercased. Text is interned in blocks of ``block_bytes``, which does not affect the result.
    """

    max_words: int = 1
    buckets: int = 10_000
    block_bytes: int = 1 << 19

    def interned(
        self, texts: pa.Array
    ) -> Iterator[tuple[NgramOccurrences, NgramTable]]:
        """Yield the n-gram occurrences and interned n-gram table for each block of a batch."""
        for occurrences in iter_ngram_occurrences(
            texts, self.max_words, self.block_bytes
        ):
            yield occurrences, NgramTable(occurrences.ngrams, self.buckets)


@dataclass(frozen=True)
class SamplingConfig:
    """Sample ``percent`` of the documents with at least ``min_words`` words, rounded down."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios of target probability to corpus probability, scaled by 1000."""

    features: FeatureConfig
    gains: np.ndarray


def _text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("text")


def count_features_by_bucket(
    docs: DataFrame, feature_config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Return the feature ``count`` for each non-empty ``bucket`` across the ``text`` column."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(feature_config.buckets, np.int64)
        for chunk in split_batches(batches, "text"):
            for _, table in feature_config.interned(chunk["text"]):
                np.add.at(totals, table.buckets, table.counts)
        nonempty_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            [nonempty_buckets, totals[nonempty_buckets]], ["bucket", "count"]
        )

    partial_counts = docs.select(_text_bytes()).mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    return partial_counts.groupBy("bucket").agg(F.sum("count").alias("count"))


def fit_importance(
    docs: DataFrame, target: DataFrame, feature_config: FeatureConfig = FeatureConfig()
) -> ImportanceModel:
    """Fit an importance model on the feature counts of both tables, including duplicate texts.

    Counts use add-one smoothing, so a table with no rows or words gets a uniform distribution.
    """

    def collect_smoothed_counts(df: DataFrame) -> np.ndarray:
        counts = np.ones(feature_config.buckets)
        for bucket, count in count_features_by_bucket(df, feature_config).collect():
            counts[bucket] += count
        return counts

    corpus_counts = collect_smoothed_counts(docs)
    target_counts = collect_smoothed_counts(target)
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return ImportanceModel(
        feature_config, np.array([math.floor(_SCALE * math.log(r)) for r in ratios])
    )


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(digest.substr(1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-_SCALE * F.ln(-F.ln(uniform)))


def with_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the sum of the features' scaled log ratios.

    All three are 0 for a text that is null or has no words. Each text is scored independently and
    in full. Other columns are preserved unless an output column has the same name.
    """

    def compute_metrics(texts: pa.Array) -> np.ndarray:
        n_words, n_features, weights = metrics = np.zeros((3, len(texts)), np.int64)
        for occurrences, table in model.features.interned(texts):
            n_words += np.bincount(
                occurrences.rows[: occurrences.words], minlength=len(texts)
            )
            n_features += np.bincount(occurrences.rows, minlength=len(texts))
            np.add.at(
                weights, occurrences.rows, model.gains[table.buckets[table.slots]]
            )
        return metrics

    @F.arrow_udf(", ".join(f"{name} bigint" for name in _METRIC_COLUMNS))
    def metrics_udf(texts: pa.Array) -> pa.Array:
        chunks = split_batches([pa.record_batch([texts], ["text"])], "text")
        columns = np.hstack([compute_metrics(chunk["text"]) for chunk in chunks])
        return pa.StructArray.from_arrays(list(columns), _METRIC_COLUMNS)

    weighted_docs = wrap_rows(docs, metrics_udf(_text_bytes()).alias("measures"))
    return unwrap_rows(
        weighted_docs, **{name: F.col("measures")[name] for name in _METRIC_COLUMNS}
    )


def sample_documents(
    weighted_docs: DataFrame, draw: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Add a Gumbel-perturbed ``score`` to every document and a 1-based ``rank`` to sampled ones.

    Ties are broken by ascending id, nulls last. Every row counts as a document, so duplicates get
    the same score and consecutive ranks. Other columns are preserved unless an output column has
    the same name. They go through a range-partitioned sort, so drop the text column first.
    """
    row = F.col("row")
    score = F.col("weight") + _gumbel_noise(F.col("doc_id"), draw.seed)
    scored = staged(wrap_rows(weighted_docs, score.alias("score")))
    is_eligible = row["n_words"] >= draw.min_words
    sample_size = draw.percent * scored.where(is_eligible).count() // 100
    order = [is_eligible.desc(), F.desc("score"), row["doc_id"].asc_nulls_last()]
    rank = F.when(F.col("rank") <= sample_size, F.col("rank"))
    return unwrap_rows(
        with_row_number(scored, order, "rank"), score=F.col("score"), rank=rank
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    feature_config: FeatureConfig = FeatureConfig(),
    draw: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the rows that `sample_documents` selects, unchanged.

    The result is empty if too few rows are eligible. Rows are staged with their scores and filtered
    by the sort key of the last sampled row, so no text is joined or shuffled. Ties on both score
    and id go to the earlier row.
    """
    model = fit_importance(docs, target, feature_config)
    sort_key = F.struct(
        (-F.col("weight") - _gumbel_noise(F.col("doc_id"), draw.seed)).alias(
            "negated_score"
        ),
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.monotonically_increasing_id().alias("row_no"),
    )
    weighted_docs = with_importance_weights(
        wrap_rows(docs, F.col("doc_id"), F.col("text")), model
    )
    staged_docs = staged(
        weighted_docs.select("row", "n_words", sort_key.alias("place"))
    )
    eligible = staged_docs.where(F.col("n_words") >= draw.min_words)
    ranked = with_row_number(eligible.select("place"), [F.col("place")], "rank")
    last_sampled = ranked.where(
        F.col("rank") == draw.percent * eligible.count() // 100
    ).first()
    if last_sampled is None:
        return docs.limit(0)
    cutoff = F.struct(*map(F.lit, last_sampled.place)).cast(
        staged_docs.schema["place"].dataType
    )
    return unwrap_rows(eligible.where(F.col("place") <= cutoff))
