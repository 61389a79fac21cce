"""Tests for published datasets. The fuzzed strings and malformed files are synthetic."""

import random
from pathlib import Path

import pytest
from markbook.schema import RAW_COLUMNS
from markbook.sources import datasets
from markbook.sources.raw_lists import read_raw_lists, write_raw_lists
from tests.support import (
    ALL_TIME_LIST,
    assert_same_rows,
    make_cleaned_df,
    countries,
    csv_records,
    file_states,
    make_raw_df,
    work_done,
)

RELAY = {"type": "relays", "discipline": "4x100"}


def yearly_dataset_folder(warehouse, year: int):
    name = f"{year}_track_field_performances.csv"
    return datasets.dataset_folder(warehouse.datasets / "seasons", name)


def edge_case_rows() -> list[dict]:
    rng = random.Random(3)
    tokens = [*"\"',\\\n\r \t#aé𝔸﻿ ", "\r\n"]

    def make_random_text() -> str:
        return "".join(rng.choices(tokens, k=rng.randint(1, 5)))

    fuzzed_rows = [
        {
            "rank": make_random_text(),
            "venue": make_random_text(),
            "age_cat": make_random_text(),
        }
        for _ in range(1500)
    ]
    boundary_rows = [
        {"mark": "DNF"},
        {"mark": "1e-30", "dob": "01 JAN 0001"},
        {"discipline": "-u18"},
    ]
    boundary_rows.append({"venue": "\uffff"})
    return [
        *fuzzed_rows,
        *boundary_rows,
        dict.fromkeys(RAW_COLUMNS),
        {"venue": "long " * 50_000},
    ]


def test_read_cleaned_tree_skips_malformed_files_entirely(warehouse):
    folder = warehouse.exports / "tree"
    assert datasets.read_cleaned_tree(folder).rows.isEmpty()
    folder.add_file("notes.txt", "mark\n1\n")
    assert datasets.read_cleaned_tree(folder).rows.isEmpty()

    cleaned_df = make_cleaned_df({"mark": "DNF"}, {"mode": "a b/c"}, ALL_TIME_LIST)
    datasets.write_cleaned_tree(cleaned_df, folder)
    assert {record["age_at_event"] for record in csv_records(folder)} == {"24.0"}
    malformed_files = {
        "zero.csv": "",
        "long.csv": "mark\n1\n1,2\n",
        "open.csv": 'mark,dob\n1,\n2,"\n',
    }
    for name, text in malformed_files.items():
        (folder / "mode=seasons/list_year=2024").add_file(name, text)
    scan = datasets.read_cleaned_tree(folder)
    assert_same_rows(scan.rows, cleaned_df.drop("source_id"))
    assert {
        file.rsplit("/", 1)[1]: error for file, *error in scan.skipped.collect()
    } == {
        "zero.csv": ["no_header", None],
        "long.csv": ["bad_record", 3],
        "open.csv": ["open_quote", 3],
    }


def test_reexporting_a_list_overwrites_only_its_file(warehouse):
    folder = warehouse.exports / "raw_lists"
    unusual_key_rows = [
        {"sex": ".."},
        ALL_TIME_LIST | {"type": ".x", "source_id": None},
        {"list_year": -5},
    ]
    unusual_key_rows += [ALL_TIME_LIST, {"mode": "all-time"}]
    u20_rows = [
        row | {"age_cat": "u20"} for row in edge_case_rows() if "sex" not in row
    ]
    write_raw_lists(make_raw_df({}, {}, *unusual_key_rows, *u20_rows), folder)
    states_before = file_states(folder.path)
    write_raw_lists(make_raw_df({"mark": "9.99"}), folder)
    changed_files = dict(file_states(folder.path).items() ^ states_before.items())
    assert [*changed_files] == [
        "source_id=1/seasons/2024/male/2024_sprints_100-metres_senior.csv"
    ]
    assert_same_rows(
        read_raw_lists(folder),
        make_raw_df({"mark": "9.99"}, *unusual_key_rows, *u20_rows),
    )


LONG_TEXTS = ["x" * 300, "x" * 301, "é" * 150, "%" * 100]
LONG_NAME_ROWS = [
    {key: text} for key in ("sex", "type", "discipline") for text in LONG_TEXTS
]


def test_rows_read_are_independent_of_schema_count(spark, warehouse):
    def count_rows_read(num_schemas: int) -> int:
        folder = warehouse.exports / f"tree{num_schemas}"
        for number in range(6):
            header = f"mark,note{number % num_schemas}\n"
            folder.add_file(f"all-time/{number}.csv", header + "9.9,x\n" * 500)
        with work_done(spark) as metrics:
            assert datasets.read_cleaned_tree(folder).rows.count() == 3000
        return metrics["read"]

    assert count_rows_read(num_schemas=6) == count_rows_read(num_schemas=1)
