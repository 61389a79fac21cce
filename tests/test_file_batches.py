"""Tests that plain file chunks are passed to writer tasks in small batches."""

from pathlib import Path

from pyspark.sql import functions as F

from markbook.functions import file_chunks
from markbook.scaling.scratch import staged
from markbook.session import temporary_setting
from markbook.sources.single_files import write_files


def test_writer_task_batch_size_is_bounded(spark, warehouse, monkeypatch):
    original_write = file_chunks.write_at_offsets

    def write_with_size_check(batches, uri):
        for batch in batches:
            if batch.nbytes > 4 << 20:
                raise ValueError(f"a batch of {batch.nbytes} bytes")
            yield from original_write([batch], uri)

    monkeypatch.setattr(file_chunks, "write_at_offsets", write_with_size_check)
    lines_df = spark.range(100_000, numPartitions=1).selectExpr(
        "'a.csv' AS path", "'h' AS header", "lpad(id, 99, '0') AS line"
    )
    write_files(lines_df, warehouse.exports)
    assert Path(warehouse.exports.path, "a.csv").stat().st_size == 10_000_002


def test_large_scan_is_sorted_by_multiple_tasks(spark, warehouse):
    # Synthetic, incompressible lines: about 20 MB in total.
    payload_expr = "array_join(transform(sequence(1, 100), n -> md5(concat(id, ':', n))), '') AS noise"
    staged_df = staged(
        spark.range(12_000, numPartitions=6).selectExpr("'a.csv' AS path", payload_expr)
    )
    line = F.concat_ws(",", F.spark_partition_id(), "noise")
    with temporary_setting(spark, "spark.sql.files.minPartitionNum", "1"):
        write_files(
            staged_df.withColumns({"header": F.lit("h"), "line": line}),
            warehouse.exports,
        )
    _, *lines = Path(warehouse.exports.path, "a.csv").read_text().splitlines()
    assert len(set(lines)) == len(lines) == 12_000
    assert len({line.split(",")[0] for line in lines}) >= 3
