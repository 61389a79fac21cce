"""Sequence packing: build training sequences that each hold a configured mixture of sources.

Each source is a queue of its documents' tokens, with the documents shuffled deterministically.
Deficit round-robin scheduling over the queues fills the sequences, for any number of sources:

1. A prefix sum gives each document's offset in its queue, which determines its round-robin turns.
2. A prefix sum over all turns, ordered by round and source, gives each turn's output offset.
3. Only then are the token ids joined to the schedule and split into pieces.

Both prefix sums are computed in two levels, so even the largest source or round is distributed
across all tasks.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.llm.kernels import round_robin
from markbook.llm.kernels.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    split_batches,
)
from markbook.llm.tokenizing import TOKEN_TYPE, DocumentEncoder, encodable_text
from markbook.scaling.partitioning import shuffle_partition_count
from markbook.scaling.scratch import Stage, staged, staging_area

_PIECES_SCHEMA = (
    "doc_id bigint, source string, doc_tokens bigint, start bigint, length bigint,"
    " sequence_id bigint, offset bigint, token_ids binary"
)
_BLOCKS_PER_TASK = 16
# Share for unlisted sources when the configured shares sum to 1, so they are scheduled last.
_MIN_REMAINING_SHARE = 1e-6

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class Mixture:
    """Each source's target share of a sequence.

    Sources in ``shares`` get their configured share, and the others split the remainder in
    proportion to their token counts. By default, every sequence therefore matches the corpus
    distribution. When a source is exhausted, its share is redistributed to the others. Documents
    with a null source are treated as one additional source.

    A source is scheduled only once it has accrued credit for ``packet`` tokens. A larger packet
    splits documents less often, but the mixture then holds over a few sequences, not within each.
    """

    shares: Mapping[str, float] = field(default_factory=dict)
    packet: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.shares.values(), default=1) <= 0
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError("shares must be positive and add up to at most 1")

    def share(self, docs: DataFrame) -> Column:
        """Return the target share of each ``source`` in ``docs``, given its ``queue_tokens``."""
        source = F.col("source")
        by_source = docs.groupBy(F.when(source.isin(*self.shares), source))
        token_counts = dict(by_source.sum("doc_tokens").collect())
        remainder = max(
            1 - sum(self.shares.get(name, 0) for name in token_counts),
            _MIN_REMAINING_SHARE,
        )
        configured = (
            F.when(source == name, share) for name, share in self.shares.items()
        )
        return F.coalesce(
            *configured, F.col("queue_tokens") / token_counts.get(None, 1) * remainder
        )


def _encode_documents(
    docs: DataFrame, encoder: DocumentEncoder, seed: int
) -> DataFrame:
    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            yield batch.drop_columns("text").append_column(
                "ids", encoder.encode(batch["text"])
            )

    return (
        docs.selectExpr("bigint(doc_id) AS doc_id", "string(source) AS source", "text")
        .withColumn("text", encodable_text())
        .withColumn("lot", F.xxhash64(F.lit(seed), "doc_id", "text"))
        .mapInArrow(
            encode_batches, "doc_id bigint, source string, lot bigint, ids binary"
        )
        .withColumn("doc_tokens", F.expr(f"length(ids) DIV {encoder.id_type.itemsize}"))
        .withColumn("number", F.monotonically_increasing_id())
    )


def _preceding_tokens(*order_by: str, within: list) -> Column:
    window = (
        Window.partitionBy(*within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("tokens").over(window) - F.col("tokens")


def _with_queue_offsets(docs: DataFrame) -> DataFrame:
    """Add each document's token offset (``first``) and its source's total (``queue_tokens``).

    Within a source, documents are ordered by the seeded hash ``lot``.
    """
    block_bits = (
        _BLOCKS_PER_TASK * shuffle_partition_count(docs.sparkSession)
    ).bit_length()
    # Wrap the source in a struct to make the join key null-safe.
    keyed_docs = docs.withColumnRenamed("doc_tokens", "tokens").withColumns(
        {"queue": F.struct("source"), "block": F.shiftright("lot", 64 - block_bits)}
    )
    block_offsets = (
        keyed_docs.groupBy("queue", "block")
        .agg(F.sum("tokens").alias("tokens"))
        .select(
            "queue",
            "block",
            _preceding_tokens("block", within=["queue"]).alias("block_first"),
            F.sum("tokens").over(Window.partitionBy("queue")).alias("queue_tokens"),
        )
    )
    offset_in_block = _preceding_tokens(
        "lot", "doc_id", "number", within=["queue", "block"]
    )
    joined = keyed_docs.join(block_offsets, ["queue", "block"])
    return joined.withColumn("first", F.col("block_first") + offset_in_block)


def _schedule_rounds(
    queued_docs: DataFrame, quantum: Column, packet_size: int
) -> DataFrame:
    """Return the ``start`` and ``length`` of the tokens each document emits in each ``round``."""

    def split_into_turns(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "tokens", 1 << 20):
            inputs = (batch[name].to_numpy() for name in ("first", "tokens", "quantum"))
            doc_indices, *columns = round_robin.turns(*inputs, packet_size)
            passthrough = batch.select(["number", "source", "first"]).take(doc_indices)
            names = [*passthrough.schema.names, "start", "length", "round"]
            yield pa.record_batch([*passthrough.columns, *columns], names)

    # Round the quantum to single precision so its multiples are exact in double precision.
    rounded_quantum = quantum.cast("float").cast("double").alias("quantum")
    schema = (
        "number long, source string, first long, start long, length long, round long"
    )
    return queued_docs.select(
        "number", "source", "first", "tokens", rounded_quantum
    ).mapInArrow(split_into_turns, schema)


def _placed(turns: DataFrame, stage: Stage) -> DataFrame:
    """Collect each document's ``turns``: ``start``, ``length`` and global offset (``place``)."""

    def add_local_offsets(batches: Batches) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            offsets = running_total + sizes_to_offsets(batch["length"].to_numpy())
            yield batch.append_column("place", pa.array(offsets[:-1]))
            running_total = offsets[-1]

    sort_cols = ["round", "source", "first"]
    partitioned = stage(
        turns.repartitionByRange(
            shuffle_partition_count(turns.sparkSession), *sort_cols
        )
        .sortWithinPartitions(*sort_cols)
        .select("number", "start", "length", F.spark_partition_id().alias("range"))
        .mapInArrow(
            add_local_offsets,
            "number long, start long, length long, range int, place long",
        )
    )
    # One row per partition, so the global window below is cheap.
    totals = partitioned.groupBy("range").agg(F.sum("length").alias("tokens"))
    base_offsets = totals.select(
        "range", _preceding_tokens("range", within=[F.lit(0)]).alias("shift")
    )
    turn = F.expr("struct(start, length, place + shift AS place)")
    by_document = partitioned.join(F.broadcast(base_offsets), "range").groupBy("number")
    return by_document.agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    sequence_length: int = 2048,
    mixture: Mixture = Mixture(),
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents with a ``source`` column and split them into pieces that fill sequences.

    Each piece has its document's ``doc_id``, ``source`` and ``doc_tokens``, its ``start`` and
    ``length`` within the document, its target ``sequence_id`` and ``offset``, and its ``token_ids``
    (little-endian uint32). Only the last sequence may be short. The result is independent of the
    input partitioning.

    Every token belongs to exactly one piece. Null or empty text encodes to just the end token, long
    text spans multiple sequences, and rows with null or duplicate ids are packed normally. Other
    columns are ignored.
    """
    encoded = staged(_encode_documents(docs, encoder, seed))
    id_type = encoder.id_type
    doc_sizes = encoded.drop("ids")
    with staging_area(docs.sparkSession) as stage:
        turns = _schedule_rounds(
            _with_queue_offsets(doc_sizes),
            mixture.share(doc_sizes) * sequence_length,
            mixture.packet,
        )
        schedule = staged(_placed(stage(turns), stage))

    def split_into_pieces(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids"):
            token_ids = np.frombuffer(flatten_bytes(batch["ids"])[0], id_type).astype(
                TOKEN_TYPE
            )
            start, length, global_offset = map(
                np.asarray, batch["turns"].flatten().flatten()
            )
            turn_idx, turn_offset, lengths, sequence_ids = (
                round_robin.split_at_window_boundaries(
                    global_offset, length, sequence_length
                )
            )
            doc_indices = np.repeat(
                np.arange(len(batch)), pc.list_value_length(batch["turns"])
            )
            yield (
                batch.select(["doc_id", "source", "doc_tokens"])
                .take(doc_indices[turn_idx])
                .append_column("start", pa.array(start[turn_idx] + turn_offset))
                .append_column("length", pa.array(lengths))
                .append_column("sequence_id", pa.array(sequence_ids))
                .append_column(
                    "offset",
                    pa.array((global_offset[turn_idx] + turn_offset) % sequence_length),
                )
                .append_column(
                    "token_ids", to_binary_array(token_ids, sizes_to_offsets(lengths))
                )
            )

    return encoded.join(schedule.hint("merge"), "number").mapInArrow(
        split_into_pieces, _PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with its ``token_ids`` and ``pieces``.

    Pieces are sorted by offset, length, document id and token ids, with nulls first. Duplicate
    pieces are retained, pieces with a null sequence id form one group, and null token ids are
    skipped.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "token_ids"))
    )
    token_ids = F.array_join(F.col("pieces.token_ids").cast("array<string>"), "").cast(
        "binary"
    )
    piece_metadata = F.transform("pieces", lambda piece: piece.dropFields("token_ids"))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id", token_ids.alias("token_ids"), piece_metadata.alias("pieces")
        )
    )
