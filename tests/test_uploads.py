"""Tests for parsing uploaded CSV result lists. The malformed files are synthetic test data."""

import csv
import io
import random

import pytest

from markbook.operators import uploads
from markbook.sources.datasets import dataset_folder
from markbook.sources.folder import Folder
from markbook.sources.raw_lists import read_upload
from tests.support import (
    assert_same_rows,
    countries,
    collect_sorted_rows,
    make_raw_files_df,
    collect_sorted_values,
)

pytestmark = pytest.mark.usefixtures("spark")

PATH = "seasons/2024/male/2024_sprints_100-metres_senior.csv"


def test_parser_matches_stdlib_csv_reader_on_random_input():
    rng = random.Random(7)
    tokens = ['"', '""', ",", ",", "\n", "\r\n", "a", "é", " ", "\\"]
    texts = [
        "rank,mark,wind\n" + "".join(rng.choices(tokens, k=12)) for _ in range(1500)
    ]
    expected = []
    for file_id, text in enumerate(texts):
        # The sentinel line parses as a separate record unless the text has an unclosed quote.
        _, *records, last_record = filter(
            None, csv.reader(io.StringIO(text + "\nlast", newline=""))
        )
        if last_record == ["last"] and all(len(fields) <= 3 for fields in records):
            padded_records = (
                [field or None for field in [*fields, "", ""][:3]] for fields in records
            )
            expected += [
                (file_id, row_no, *fields)
                for row_no, fields in enumerate(padded_records, start=1)
            ]
    rows_df = uploads.file_rows(
        uploads.parse_files(make_raw_files_df(*((PATH, text) for text in texts))), []
    )
    assert len(expected) > 1000
    assert_same_rows(
        rows_df.select("file_id", "row_no", "rank", "mark", "wind"), expected
    )


def test_long_quoted_field_is_not_truncated():
    venue = 'a "b",\n' * 50_000
    content = 'venue\n"' + venue.replace('"', '""') + '"\n'
    rows_df = uploads.file_rows(
        uploads.parse_files(make_raw_files_df((PATH, content))), []
    )
    assert collect_sorted_values(rows_df, "venue") == [venue]


def test_columns_resolve_to_first_exact_header_match():
    files_df = make_raw_files_df((PATH, "note,mark,Rank,mark,wind\nx,NA,1,second\n"))
    rows_df = uploads.file_rows(uploads.parse_files(files_df), [])
    assert collect_sorted_rows(rows_df, "mark", "rank", "wind") == [("NA", None, None)]


def test_parse_lists_extracts_path_keys_and_flags_invalid_paths():
    expected_by_path = {
        "seasons/007/female/1999_throws_hammer_u20_u20.csv": (
            7,
            "female",
            "throws",
            "hammer_u20",
        ),
        "all-time/Mixed/relays_4x400_senior.csv": (None, "Mixed", "relays", "4x400"),
        "all-time/male/__.csv": (None, "male", "", ""),
    }
    invalid_paths = [
        PATH.replace("male", "mixed"),
        PATH.replace("male", "male/saved"),
        PATH.replace("2024/", "1234567890/"),
        PATH.replace(".csv", ".CSV"),
        PATH + "\n",
        "seasons/2024/male/sprints_100-metres_senior.csv",
        "all-time/male/sprints_all.csv",
    ]
    parsed_df = uploads.parse_lists(
        make_raw_files_df(
            *((path, "mark") for path in [*expected_by_path, *invalid_paths])
        )
    )
    valid_paths_df = parsed_df.where("status != 'bad_path'").select(
        "path", *uploads.PATH_KEY[1:]
    )
    assert {row.path: row[1:] for row in valid_paths_df.collect()} == expected_by_path


def test_read_upload_loads_folder_with_raw_files_schema(spark, tmp_path):
    relative_path = "all-time/male/off_trail run+é_senior.csv"
    file_path = tmp_path / "my upload" / relative_path
    file_path.parent.mkdir(parents=True)
    file_path.write_text("mark\n1:00\n")
    files_df = read_upload(Folder(spark, str(tmp_path / "my upload")))
    assert files_df.dtypes == make_raw_files_df().dtypes
    assert collect_sorted_rows(files_df, "path", "content") == [
        (relative_path, "mark\n1:00\n")
    ]
