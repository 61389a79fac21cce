"""Predefined queries that run the operators on a data directory and hash large outputs."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.llm.arrays import count_where
from markbook.llm.chat_layouts import extract_canonical_turns
from markbook.llm.chat_template import format_chats, parse_turns, extract_loss_texts
from markbook.llm.decontamination import find_contamination
from markbook.llm.documents import read_corpus_table
from markbook.llm.importance import (
    sample_documents,
    fit_importance,
    with_importance_weights,
)
from markbook.llm.infilling import fill_in_middle, restore_text
from markbook.llm.kernels.candidates import STRICT_PII_TYPES
from markbook.llm.line_rules import clean_lines
from markbook.llm.near_dedup import find_near_duplicates
from markbook.llm.packing import pack_documents
from markbook.llm.personal_data import find_personal_data, fit_span_model
from markbook.llm.personal_examples import generate_synthetic_examples
from markbook.llm.rule_ensemble import fit_rule_ensemble, score_quality
from markbook.llm.secret_scan import FIXED_PATTERNS, find_secrets, load_vocabulary_words
from markbook.llm.sentence_dedup import remove_repeated_spans
from markbook.llm.suffix_dedup import remove_repeated_strings
from markbook.llm.token_store import TokenStore
from markbook.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path
from markbook.scaling.scratch import new_scratch_folder


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the quality labels; 25% of ids are held out for testing."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.where(~_is_held_out()).selectExpr("doc_id", "quality AS label")


def packing_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> DocumentEncoder:
    """Return the byte-level BPE encoder used for sequence packing."""
    return DocumentEncoder(
        spark, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=1
    )


def password_words(tokenizer_dir: str | None = None) -> list[str]:
    """Load the ranked word list used to estimate credential strength."""
    return load_vocabulary_words(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark 10-grams and summarize the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and whether it passes cleaning."""
    return clean_lines(_read_texts(spark, data_dir)).drop(
        "text", "clean_text", "removed_lines"
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as seekable token files and read back each document's offset and checksum."""
    encoder = DocumentEncoder(
        spark, resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=2
    )
    store = TokenStore(spark, output_dir or new_scratch_folder(spark, "token-store"))
    store.write(_read_texts(spark, data_dir), encoder)
    return store.read().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def sentence_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-sentence spans across the corpus, keeping the first occurrence."""
    return remove_repeated_spans(_read_texts(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a rule ensemble and flag the held-out documents."""
    docs = _read_texts(spark, data_dir)
    ensemble = fit_rule_ensemble(docs, training_labels(spark, data_dir))
    held_out = _is_held_out().alias("held_out")
    return score_quality(docs, ensemble).select(
        "doc_id", held_out, "score", "predicted"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and return the removed spans and remaining text."""
    return remove_repeated_strings(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "removed_spans",
        "make_valid_utf8(string(kept_bytes)) AS text",
    )


def piece_digests(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Summarize each packed piece by its position and a checksum of its token ids."""
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        *extra_columns,
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the pieces packed into 2,048-token sequences, each with the corpus's source mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return piece_digests(pack_documents(docs, packing_encoder(spark, tokenizer_dir)))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by five-word shingles with Jaccard similarity >= 0.75."""
    return find_near_duplicates(_read_texts(spark, data_dir))


def _span_digests(
    findings: Column, fixed_findings: Column, kinds: Iterable[str]
) -> list[Column]:
    """Return per-kind counts and a digest of ``fixed_findings``, plus all findings serialized."""

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_kind(kind: str) -> Column:
        count = count_where(
            fixed_findings["kind"], lambda finding_kind: finding_kind == kind
        )
        return count.cast("bigint").alias(f"n_{kind}")

    digest = F.sha2(serialize_spans(fixed_findings), 256).alias("base_sha256")
    return [*map(count_kind, kinds), digest, serialize_spans(findings).alias("spans")]


def secret_spans(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of fixed-pattern matches."""
    docs = _read_texts(spark, data_dir)
    findings = F.col("secrets")
    fixed_findings = F.filter(
        findings, lambda finding: finding["kind"].isin(*FIXED_PATTERNS)
    )
    scanned = find_secrets(docs, password_words(tokenizer_dir), whole_matches=True)
    return scanned.select(
        "doc_id", *_span_digests(findings, fixed_findings, FIXED_PATTERNS)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of fixed-pattern matches."""
    docs = _read_texts(spark, data_dir)
    findings = F.col("personal_data")
    fixed_findings = F.filter(findings, lambda finding: finding["probability"].isNull())
    scanned = find_personal_data(
        docs, fit_span_model(generate_synthetic_examples(docs))
    )
    return scanned.select(
        "doc_id", *_span_digests(findings, fixed_findings, STRICT_PII_TYPES)
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fill-in-the-middle transform and return digests of the output and restored text."""
    output = F.col("output")
    return fill_in_middle(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(restore_text(output, F.col("form")), 256).alias("restored_sha256"),
    )


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to the benchmark and rank those in the 10% sample."""
    docs = _read_texts(spark, data_dir)
    model = fit_importance(docs, read_corpus_table(spark, data_dir, "benchmark"))
    ranked = sample_documents(with_importance_weights(docs, model).drop("text"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def turn_records(conversations: DataFrame) -> DataFrame:
    """Convert each row of the conversations table to a chat record."""
    return conversations.select(
        "conv_id", F.struct("turn", "role", "text").alias("record")
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation in the corpus and summarize the turns parsed back from it."""
    return chat_digests(
        turn_records(read_corpus_table(spark, data_dir, "conversations"))
    )


def chat_digests(records: DataFrame) -> DataFrame:
    """Format chat records, parse them back, and return counts and digests per conversation."""
    formatted = F.col("formatted")
    parsed = format_chats(extract_canonical_turns(records)).select(
        "conv_id",
        "formatted",
        parse_turns(formatted).alias("turns"),
        F.array_join(extract_loss_texts(formatted, F.col("loss_spans")), "").alias(
            "trained"
        ),
    )
    transcript = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({transcript}, 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )
