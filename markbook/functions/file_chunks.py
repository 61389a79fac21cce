"""Executor-side helpers for plain file output: join lines into chunks, write and commit files."""

import os
import posixpath
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

PENDING_SUFFIX = ".pending"


def get_pending_path(path: str, part_number: int | None = None) -> str:
    """Return the temporary path used for a file, or one of its parts, until it is committed."""
    return path + (PENDING_SUFFIX if part_number is None else f".piece-{part_number}")


def join_lines(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive ``line`` values with the same ``path`` into ``content``.

    Processes each batch separately, for use with ``mapInArrow``.
    """
    for batch in filter(len, batches):
        run_ends = pc.run_end_encode(batch["path"]).run_ends
        offsets = pa.concat_arrays([pa.array([0], run_ends.type), run_ends])
        content = pc.binary_join(pa.ListArray.from_arrays(offsets, batch["line"]), "")
        first_rows = batch.select(["path", "header"]).take(offsets[:-1])
        yield first_rows.append_column("content", content.cast(pa.binary()))


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _prepare_output_path(fs: FileSystem, root: str, path: str) -> str:
    """Validate a path relative to ``root``, create its parent directory and return the full path."""
    if {"", ".", ".."} & set(path.split("/")):
        raise ValueError(f"{path!r} is no path of a file below a folder")
    fs.create_dir(posixpath.dirname(f"{root}/{path}"))
    return f"{root}/{path}"


def write_at_offsets(batches: Batches, address: str) -> Iterator[pa.RecordBatch]:
    """Write each ``content`` at its ``offset`` in a pending file shared with other tasks."""
    fs, root = FileSystem.from_uri(address)
    for path, chunks in groupby(_rows(batches), itemgetter("path")):
        pending_path = get_pending_path(_prepare_output_path(fs, root, path))
        with open(os.open(pending_path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as file:
            for chunk in chunks:
                file.seek(chunk["offset"])
                file.write(chunk["content"])
    yield from ()


def write_in_order(batches: Batches, address: str) -> Iterator[pa.RecordBatch]:
    """Stream ``content`` to a new file per ``path`` and ``piece``. Input must already be sorted."""
    fs, root = FileSystem.from_uri(address)
    for (path, part_number), chunks in groupby(
        _rows(batches), itemgetter("path", "piece")
    ):
        with fs.open_output_stream(
            get_pending_path(_prepare_output_path(fs, root, path), part_number)
        ) as file:
            for chunk in chunks:
                file.write(chunk["content"])
    yield from ()


def move_into_place(
    batches: Batches, address: str, target: str
) -> Iterator[pa.RecordBatch]:
    """Move each pending file to its ``path`` under ``target``, unless a prior task attempt did."""
    (fs, root), (_, target_root) = FileSystem.from_uri(address), FileSystem.from_uri(
        target
    )
    for row in _rows(batches):
        pending_path = get_pending_path(f"{root}/{row['path']}")
        final_path = _prepare_output_path(fs, target_root, row["path"])
        if fs.get_file_info(pending_path).type == FileType.File:
            fs.move(pending_path, final_path)
        if fs.get_file_info(final_path).size != row["size_bytes"]:
            raise OSError(
                f"{final_path} is incomplete; is its folder shared by all executors?"
            )
    yield from ()
