"""Compressed storage for a tokenized corpus, with random access to individual documents.

See `markbook.llm.kernels.seekable` for the file format. Executors read and write the files directly
on any shared file system that pyarrow supports. Each task attempt uses unique file names, and only
files from successful attempts are committed to the ``manifest`` table, so a lost executor leaves
at worst an orphan file that is never read.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markbook.llm.kernels.batches import split_batches
from markbook.llm.kernels.seekable import TokenFileReader, TokenFileWriter
from markbook.llm.tokenizing import TOKEN_TYPE, DocumentEncoder, encodable_text
from markbook.scaling.partitioning import shuffle_partition_count
from markbook.scaling.scratch import staging_area
from markbook.sources.folder import Folder

_WRITE_STATS_SCHEMA = "file string, documents bigint, tokens bigint, bytes bigint"
_LISTING_SCHEMA = "file string, first_token bigint, frame bigint, doc_id bigint"
_READ_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
_BATCH_TOKENS = 1 << 20


@dataclass(frozen=True)
class _TokenFileIO:
    """Executor-side I/O for the token files under a base URI."""

    uri: str

    def _open(self, name: str, to_write: bool = False) -> BinaryIO:
        file_system, root = FileSystem.from_uri(self.uri.replace("s3a://", "s3://", 1))
        if not to_write:
            return file_system.open_input_file(f"{root}/{name}")
        file_system.create_dir(root)
        return file_system.open_output_stream(
            f"{root}/{name}", None, buffer_size=1 << 20
        )

    def write(
        self,
        documents: Iterator[tuple],
        id_bytes: int,
        compression_level: int,
        file_tokens: int,
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid4().hex[:12]
        for file_index, first_doc in enumerate(documents):
            entry = {
                "file": f"{partition_id:07d}-{file_index:05d}-{attempt_id}.zst",
                "documents": 0,
                "tokens": 0,
            }
            with self._open(entry["file"], to_write=True) as stream:
                writer = TokenFileWriter(stream, id_bytes, compression_level)
                for doc_id, ids in chain([first_doc], documents):
                    writer.add(doc_id, ids)
                    entry["documents"] += 1
                    entry["tokens"] += len(ids) // id_bytes
                    if entry["tokens"] >= file_tokens:
                        break
                writer.finish()
                entry["bytes"] = stream.tell()
            yield pa.RecordBatch.from_pylist([entry])

    def _readers(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[dict, TokenFileReader]]:
        for batch in batches:
            for row_index in range(len(batch)):
                (entry,) = batch.slice(row_index, 1).to_pylist()
                with self._open(entry["file"]) as stream:
                    yield entry, TokenFileReader(stream)

    def list_frames(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for entry, reader in self._readers(batches):
            columns = {
                name: pa.repeat(value, reader.documents)
                for name, value in entry.items()
            }
            columns["frame"] = pa.array(range(reader.documents), pa.int64())
            yield pa.record_batch(
                columns | {"doc_id": pa.array(reader.doc_ids, pa.int64())}
            )

    def read_frames(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for entry, reader in self._readers(batches):
            frames, token_count = [], 0
            requested_frames = entry.get("frames", range(reader.documents))
            for frame in requested_frames:
                frames.append(frame)
                token_count += (
                    reader.token_offsets[frame + 1] - reader.token_offsets[frame]
                )
                if token_count >= _BATCH_TOKENS or frame == requested_frames[-1]:
                    yield self._documents(reader, frames, entry["first_token"])
                    frames, token_count = [], 0

    @staticmethod
    def _documents(
        reader: TokenFileReader, frames: list[int], first_token: int
    ) -> pa.RecordBatch:
        documents = [reader.read(frame) for frame in frames]
        columns = {
            "doc_id": pa.array([reader.doc_ids[frame] for frame in frames], pa.int64()),
            "start": first_token + reader.token_offsets[frames],
            "n_tokens": [len(ids) for ids in documents],
            "token_ids": [ids.astype(TOKEN_TYPE).tobytes() for ids in documents],
        }
        return pa.record_batch(columns)


class TokenStore:
    """A directory of token files and their manifest."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._manifest = Folder(spark, path) / "manifest"
        self._files = _TokenFileIO((Folder(spark, path) / "tokens").uri())

    def write(
        self,
        docs: DataFrame,
        encoder: DocumentEncoder,
        compression_level: int = 3,
        file_tokens: int = 1 << 27,
    ) -> None:
        """Encode the documents and store them in ascending order of ``doc_id``.

        Files roll over at ``file_tokens`` tokens; documents are never split. The store is
        write-once. Null or empty text encodes to just the end token. Null IDs sort last, ties are
        broken by a hash of the text, and duplicate rows are retained. Other columns are ignored.
        """
        if self._manifest.exists():
            raise FileExistsError(f"{self._manifest.path} exists already")
        file_io = self._files

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            documents = chain.from_iterable(
                zip(
                    batch["doc_id"].to_pylist(),
                    encoder.encode(batch["text"]).to_pylist(),
                )
                for batch in split_batches(batches, "text")
            )
            return file_io.write(
                documents, encoder.id_type.itemsize, compression_level, file_tokens
            )

        texts = docs.select(F.col("doc_id").cast("bigint"), encodable_text())
        sorted_texts = texts.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
        with staging_area(self._spark) as stage:
            # The unpartitioned window is safe because there is only one row per file.
            token_offset = F.sum("tokens").over(Window.orderBy("file")) - F.col(
                "tokens"
            )
            write_stats = stage(
                sorted_texts.mapInArrow(write_partition, _WRITE_STATS_SCHEMA)
            )
            write_stats.withColumn("first_token", token_offset).write.parquet(
                self._manifest.path
            )

    def manifest(self) -> DataFrame:
        """Return ``documents``, ``tokens``, ``bytes`` and ``first_token`` for each ``file``."""
        reader = self._spark.read.schema(f"{_WRITE_STATS_SCHEMA}, first_token bigint")
        return reader.parquet(self._manifest.path)

    def read(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Read all documents, or decompress only those whose ``doc_id`` is in ``doc_ids``.

        Returns ``doc_id``, ``start`` (the document's token offset in the store), ``n_tokens`` and
        ``token_ids`` (little-endian uint32 values). A corrupt frame fails the read.
        """
        num_partitions = shuffle_partition_count(self._spark)
        files = (
            self.manifest().select("file", "first_token").repartition(num_partitions)
        )
        if doc_ids is not None:
            files = (
                files.mapInArrow(self._files.list_frames, _LISTING_SCHEMA)
                .join(doc_ids.select("doc_id"), "doc_id", "left_semi")
                .repartition(num_partitions, "file")
                .groupBy("file", "first_token")
                .agg(F.sort_array(F.collect_list("frame")).alias("frames"))
            )
        return files.mapInArrow(self._files.read_frames, _READ_SCHEMA)
