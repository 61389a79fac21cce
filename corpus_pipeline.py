"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but
the last return exactly their input columns, regardless of column names. Every stage processes the
full text, treats null text as empty, and returns empty output for empty input. Stages that fit
models or broadcast tables first release unused resources so that memory usage does not accumulate.
"""

from pyspark.sql import DataFrame, SparkSession

from markbook.llm.decontamination import drop_contaminated
from markbook.llm.documents import read_corpus_table
from markbook.llm.near_dedup import drop_near_duplicates
from markbook.llm.packing import pack_documents
from markbook.llm.queries import (
    packing_encoder,
    password_words,
    piece_digests,
    training_labels,
)
from markbook.llm.rule_ensemble import drop_low_quality, fit_rule_ensemble
from markbook.llm.secret_scan import mask_secrets
from markbook.scaling.scratch import release_unused, new_scratch_folder, staged


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit quality rules on the labelled documents and drop documents classified as low quality.

    Rows are classified by text only. If no document is labelled low quality, nothing is dropped.
    """
    release_unused(spark)
    return drop_low_quality(
        docs, fit_rule_ensemble(docs, training_labels(spark, sf_dir))
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each cluster.

    Null IDs sort last and identical rows are kept once. Texts with no words are never treated as
    near-duplicates.
    """
    release_unused(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Rows are matched by text only, and rows with no words are kept.
    """
    release_unused(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the credentials in every text and update its ``n_chars``; no row is dropped."""
    return mask_secrets(docs, password_words(), length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into pieces packed into source-balanced sequences.

    Every row is packed, including duplicates and rows with a missing ID, text or source.
    """
    release_unused(spark)
    return piece_digests(pack_documents(docs, packing_encoder(spark)), "token_ids")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage's output is written as Parquet under ``output_dir`` and read back as the next stage's
    input. ``output_dir`` defaults to a new directory in shared scratch storage.
    """
    output_dir = output_dir or new_scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
