"""Write individually named files instead of Spark's folders of part files.

Tasks concatenate their lines into chunks, and a running sum of the chunk sizes gives each chunk its
file offset. On a mounted file system, any number of tasks then write to one file concurrently, and
task retries are idempotent. On an append-only file system that supports concat, such as HDFS, tasks
write the pieces of a large file in parallel. On storage that supports neither, such as S3, a single
task streams each file. In every case the tasks commit the finished files by renaming them, so each
file is replaced as a whole and the commit is distributed just like the write.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions import file_chunks
from markbook.scaling.joins import prepare_join_side
from markbook.scaling.partitioning import shuffle_partition_count
from markbook.scaling.scratch import materialize
from markbook.session import small_arrow_batches, small_splits
from markbook.settings import PIECE_BYTES
from markbook.sources.folder import Folder


def _takes_offsets(folder: Folder) -> bool:
    return folder.uri().startswith("file:")


def _run_on_executors(df: DataFrame, task: Callable, **arguments: str) -> None:
    result_df = df.mapInArrow(partial(task, **arguments), "done int")
    with small_arrow_batches(df.sparkSession):
        result_df.write.format("noop").mode("append").save()


def _build_chunks(
    lines: DataFrame, piece_bytes: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: the ``content`` of each ``chunk``, and its byte range in its file.

    For files larger than ``piece_bytes``, each byte range also has a ``piece`` number.
    """
    chunks_df = materialize(
        lines.selectExpr(
            "path",
            r"concat(header, '\n') AS header",
            r"nvl(concat(line, '\n'), '') AS line",
        )
        .sortWithinPartitions("path")
        .mapInArrow(
            file_chunks.join_lines, "path string, header string, content binary"
        )
        .withColumn("chunk", F.monotonically_increasing_id())
    )
    file_window = Window.partitionBy("path").orderBy("chunk")
    file_size = F.sum("size").over(Window.partitionBy("path"))
    piece = F.when(
        file_size > F.lit(piece_bytes), F.floor(F.col("offset") / F.lit(piece_bytes))
    )
    extents_df = (
        chunks_df.selectExpr(
            "path", "chunk", "octet_length(header) AS top", "length(content) AS size"
        )
        .withColumn("end", F.col("top") + F.sum("size").over(file_window))
        .withColumn("offset", F.lag("end", default=0).over(file_window))
    )
    return chunks_df, prepare_join_side(
        extents_df.select("path", "chunk", "offset", "end", piece.alias("piece"))
    )


def _concat_pieces(extents_df: DataFrame, pending_dir: Folder) -> None:
    """Concatenate each large file's pieces natively, without collecting content to the driver."""
    piece_numbers = F.sort_array(F.collect_set("piece"))
    large_files_df = (
        extents_df.dropna(subset="piece").groupBy("path").agg(piece_numbers)
    )
    for path, pieces in large_files_df.toLocalIterator():
        parts = [
            pending_dir / file_chunks.get_pending_path(path, piece) for piece in pieces
        ]
        (pending_dir / file_chunks.get_pending_path(path)).concatenate(parts)


@contextmanager
def pending_files(lines: DataFrame, folder: Folder) -> Iterator[Folder]:
    """Write like `write_files`, but let a ``with`` block validate the files before the commit.

    Yields a hidden staging folder that holds each file under its path plus ``.pending``. If the
    block raises, no file in ``folder`` is modified.
    """
    piece_bytes = PIECE_BYTES.of(folder.spark) if folder.can_concatenate() else None
    with small_splits(folder.spark):
        chunks_df, extents_df = _build_chunks(lines, piece_bytes)
    content_expr = "if(offset = 0, concat(binary(header), content), content) AS content"
    joined_df = chunks_df.join(extents_df, ["path", "chunk"]).selectExpr(
        "path", "piece", "offset", content_expr
    )
    num_partitions = shuffle_partition_count(folder.spark)
    with folder.work_area("_pending-") as staging_dir:
        pending_dir = staging_dir / "files"
        if _takes_offsets(folder):
            _run_on_executors(
                joined_df, file_chunks.write_at_offsets, address=pending_dir.uri()
            )
        else:
            repartitioned_df = joined_df.repartition(num_partitions, "path", "piece")
            sorted_df = repartitioned_df.sortWithinPartitions("path", "offset")
            _run_on_executors(
                sorted_df, file_chunks.write_in_order, address=pending_dir.uri()
            )
            _concat_pieces(extents_df, pending_dir)
        yield pending_dir
        by_file = extents_df.repartition(num_partitions, "path").groupBy("path")
        sizes_df = by_file.agg(F.max("end").alias("size_bytes"))
        _run_on_executors(
            sizes_df,
            file_chunks.move_into_place,
            address=pending_dir.uri(),
            target=folder.uri(),
        )


def write_files(lines: DataFrame, folder: Folder) -> None:
    """Write one UTF-8 file per ``path`` under ``folder``: its ``header``, then each ``line``.

    Every line ends in a line feed, and line order is not guaranteed. A null line only ensures that
    its file exists. Existing files with the same path are overwritten; all others are unchanged.
    """
    with pending_files(lines, folder):
        pass
