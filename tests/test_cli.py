import json
from pathlib import Path

import pytest

from markbook import cli
from markbook.queries.sql import build_statement
from markbook.sources.folder import Folder
from markbook.sources.raw_lists import write_raw_lists
from tests.support import assert_same_rows, connect_duckdb, csv_records, make_raw_df


@pytest.fixture
def command(warehouse, data_root):
    path_args = [
        "--warehouse",
        warehouse.root.path,
        "--data-dir",
        str(data_root / "sf0.001"),
    ]
    return lambda *args: cli.main([*args, *path_args, "--as-of", "2026-06-30"])


def test_all_stages_run_against_page_store(command, warehouse, data_root, tmp_path):
    def run_without_input(*args):
        cli.main(
            [*args, "--warehouse", warehouse.root.path, "--data-dir", str(tmp_path)]
        )

    conn = connect_duckdb(data_root / "sf0.001")
    command("add-pages")
    run_without_input("archive")
    run_without_input("extract", "--from-store")
    expected = conn.sql(build_statement("extract_performances")).fetchall()
    assert_same_rows(warehouse.raw.read(), expected)
    command("deliver")
    run_without_input("compact")
    assert_same_rows(warehouse.raw.read(), expected)
    assert not list(Path(warehouse.raw.folder.path).rglob("layer=*"))
    command("link")
    assert (warehouse.tables / "linked").names()


def test_imports_user_files_and_packages_release(command, warehouse, tmp_path, capsys):
    cleaned_dir = Folder(warehouse.spark, str(tmp_path / "cleaned"))
    cleaned_dir.add_file(
        "seasons/2019/_jumps.csv", "sex,type,mark,wind\nmale,jumps,7.10,NWI\n"
    )
    command("import", "--cleaned-dir", cleaned_dir.path)
    assert "[NWI]" in capsys.readouterr().out
    command("publish")
    command("adopt")
    cleaned_dir.add_file("seasons/2020/jumps.csv", "mark\n7.20\n")
    command("publish-tree", "--cleaned-dir", cleaned_dir.path, "--year", "2020")
    command("update")
    command("package", "--delivery-dir", str(tmp_path / "out"))
    combined = tmp_path / "out/seasons/combined_track_field_performances_2019_2020.csv"
    assert sorted(line[1:5] for line in combined.read_text().splitlines()[1:]) == [
        "7.10",
        "7.20",
    ]


def test_clean_export_processes_exported_list_files(command, warehouse):
    write_raw_lists(make_raw_df({}), warehouse.exports / "raw_lists")
    command("clean-export")
    (record,) = csv_records(warehouse.exports / "uploaded_groups")
    assert record["mark_numeric"] == "10.0"


@pytest.mark.parametrize(
    "words",
    [
        ["run", "--mode", "Seasons"],
        ["reset"],
        ["follow"],
        ["fly"],
        ["import"],
        ["package"],
    ],
)
def test_invalid_arguments_are_rejected_before_any_writes(command, warehouse, words):
    with pytest.raises(SystemExit):
        command(*words)
    assert not warehouse.root.exists()
