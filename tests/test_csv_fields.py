"""Test that the CSV parsing fast path matches field-by-field parsing."""

from itertools import product

from pyspark.sql import functions as F

from markbook.functions.csv_text import field_text, parse_fields, split_fields
from markbook.schema import build_schema
from tests.support import table


def test_fast_path_matches_field_by_field_parsing_for_all_short_records(spark):
    records = (
        "".join(chars)
        for length in range(8)
        for chars in product('é,"\r', repeat=length)
    )
    df = table(build_schema(["record"]), ({"record": r} for r in records))
    record_col = F.col("record")
    expected = F.transform(split_fields(record_col), field_text)
    assert df.where(~parse_fields(record_col).eqNullSafe(expected)).collect() == []
