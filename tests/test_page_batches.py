"""Tests that the HTML parser receives and emits pages in small batches."""

import pyarrow as pa
from pyspark.sql import functions as F

from markbook.functions.html_table import replace_html_with_rows
from markbook.operators import extraction
from tests.support import make_attempt, list_page, make_pages_df, collect_sorted_values


def test_large_batch_is_parsed_in_slices():
    pages = [list_page(f"Runner {i}") + " " * 400_000 for i in range(10)]
    batch = pa.record_batch({"page_id": range(11), "html": [*pages, None]})
    slices = list(replace_html_with_rows([batch]))
    assert max(map(len, slices)) == 3
    rows = pa.Table.from_batches(slices).to_pylist()
    names_by_page = {
        row["page_id"]: [cells[3] for cells in row["table_rows"]] for row in rows
    }
    assert names_by_page == {i: [f"Runner {i}"] for i in range(10)} | {10: []}


def test_parser_receives_large_pages_in_small_batches(spark, monkeypatch):
    def emit_batch_size_as_row_count(batches):
        for batch in batches:
            tables = pa.array([[[""] * 11] * len(batch)] * len(batch))
            yield batch.drop_columns("html").append_column("table_rows", tables)

    monkeypatch.setattr(
        extraction, "replace_html_with_rows", emit_batch_size_as_row_count
    )
    pages_df = make_pages_df(make_attempt("2025-01-01", *[" "] * 12)).coalesce(1)
    parsed_df = extraction.read_fetches(
        pages_df.withColumn("html", F.repeat("html", 1 << 20))
    ).pages
    batch_sizes = collect_sorted_values(parsed_df, "usable_rows")
    assert len(batch_sizes) == 12 and max(batch_sizes) <= 3
