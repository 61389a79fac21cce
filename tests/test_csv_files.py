"""Tests for reading and writing plain CSV files. The malformed files are synthetic."""

import csv
import io
import random
import re
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from markbook.functions.csv_text import format_csv_record
from markbook.schema import build_schema
from markbook.session import temporary_setting
from markbook.settings import PIECE_BYTES
from markbook.sources import single_files
from markbook.sources.cleaned_files import scan_cleaned_csv
from markbook.sources.csv_files import parse_csv_files, require_no_skipped_files
from markbook.sources.folder import Folder
from markbook.sources.raw_lists import read_upload
from markbook.sources.text_files import find_text_files, relative_file_path
from tests.support import assert_same_rows, file_states, collect_sorted_rows, table


@contextmanager
def ranges_of(spark, size: int):
    with (
        temporary_setting(spark, "spark.sql.files.maxPartitionBytes", str(size)),
        temporary_setting(spark, "spark.sql.files.maxPartitionNum", "12"),
    ):
        yield


@pytest.fixture
def lay_out(spark, tmp_path):
    """Return a helper that writes a name-to-content mapping and discovers the CSV files."""

    def write_and_discover(files: dict[str, str | bytes]):
        for name, content in files.items():
            (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / name).write_bytes(
                content.encode() if isinstance(content, str) else content
            )
        return find_text_files(spark, [Folder(spark, str(tmp_path))], ".csv")

    return write_and_discover


def with_file_names(df) -> list[tuple]:
    """Collect sorted rows, replacing the file URI in the first column with the file name."""
    return collect_sorted_rows(
        (unquote(row[0].rsplit("/", 1)[1]), *row[1:]) for row in df.collect()
    )


def parse_with_stdlib(text: str) -> list[tuple] | tuple[str, int]:
    """Parse with the csv module; return line-numbered data records, or an error and its line."""
    reader = csv.reader(io.StringIO(f"{text}\nend", newline=""))
    records = []
    line_no = 1
    for fields in reader:
        if fields:
            records.append((line_no, *fields))
        line_no = reader.line_num + 1
    last_line, *last_fields = records.pop()
    if last_fields != ["end"]:
        return "open_quote", last_line
    return next(
        (("bad_record", number) for number, *fields in records if len(fields) != 2),
        records[1:],
    )


@contextmanager
def executed_plans(spark):
    """Yield a list that is filled on exit with the physical plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(1).collect()
    baseline_id = get_last_execution_id()
    with temporary_setting(spark, "spark.sql.ui.explainMode", "formatted"):
        yield plans
    execution_ids = range(baseline_id + 1, get_last_execution_id() + 1)
    plans += (
        status_store.execution(i).get().physicalPlanDescription() for i in execution_ids
    )


@pytest.mark.parametrize("range_bytes", [23, 1 << 20])
def test_parser_matches_stdlib_on_random_files(spark, lay_out, range_bytes):
    rng = random.Random(5)
    fields = ["", "x", '5"', '""', '"a""\n,"', '"\r\n\n"y"', '"\n"', '",\n"']
    fields.append('"' + "line\n" * 12 + '"')

    def make_random_csv() -> str:
        choices = fields + ['"', ","] * (rng.random() < 0.3)
        line_endings = rng.choices(["\n", "\r\n", "\n\r\n"], k=rng.randrange(5))
        records = (
            ending + ",".join(rng.choices(choices, k=2)) for ending in line_endings
        )
        return (
            rng.choice(["a,b", '\n\n"a",b']) + "".join(records) + rng.choice(["", "\n"])
        )

    files = {f"{number}.csv": make_random_csv() for number in range(40)}
    with ranges_of(spark, range_bytes):
        parsed = parse_csv_files(lay_out(files))
    expected = {name: parse_with_stdlib(content) for name, content in files.items()}
    errors = {
        name: result for name, result in expected.items() if isinstance(result, tuple)
    }
    assert with_file_names(parsed.skipped()) == collect_sorted_rows(
        (name, *error) for name, error in errors.items()
    )
    assert {reason for reason, _ in errors.values()} == {"open_quote", "bad_record"}
    records_df = parsed.numbered_rows(["a", "b"], file=F.col("file")).fillna("")
    assert with_file_names(records_df) == collect_sorted_rows(
        (name, *record) for name in files.keys() - errors for record in expected[name]
    )


@pytest.mark.usefixtures("either_scale")
def test_large_files_are_read_in_parallel_or_skipped_entirely(spark, lay_out):
    rows = [(str(i), f'Hall "{i}",\r\n\nnorth') for i in range(200)]
    rows += [("long", "line\n" * 900), ("empty", "")]
    body = "".join(
        '"{}",{}\r\n'.format(venue.replace('"', '""'), mark) for mark, venue in rows
    )
    files = {
        "large.csv": f"﻿venue,mark\r\n{body},last",
        "small.csv": "mark\nsmall\n",
        "damaged.csv": f"venue,mark\n{body}short\n",
        "headless.csv": body,
    }
    with ranges_of(spark, 1000):
        text_files = lay_out(files)
        large_file_df = text_files.lines.where(F.col("file").endswith("large.csv"))
        assert large_file_df.select("start").distinct().count() > 5
        assert large_file_df.select(F.spark_partition_id()).distinct().count() > 2
        scan = scan_cleaned_csv(text_files)
    assert_same_rows(
        scan.rows.select("mark", "venue"), [*rows, ("last", None), ("small", None)]
    )
    assert with_file_names(scan.skipped) == [
        ("damaged.csv", "bad_record", files["damaged.csv"].count("\n")),
        ("headless.csv", "no_header", 1),
    ]


def test_reports_all_unreadable_files_without_python_udfs(spark, lay_out):
    files = {
        "open.csv": 'mark,competitor\n1,A\n2,"OPEN\n3,C\n4,D\n',
        "latin.csv": "mark,competitor\n1,Zoë\n".encode("latin-1"),
        "zero.csv": "",
        "blank.csv": "\r\n\n",
        "returns.csv": "mark,competitor\r1,A\r",
        "header.csv": "mark,competitor",
        "twice.csv": 'mark,"no\nte",mark\n1,x,2\n',
    }
    with executed_plans(spark) as plans:
        scan = scan_cleaned_csv(lay_out(files))
        assert collect_sorted_rows(scan.rows, "mark") == [("1",)]
        assert with_file_names(scan.skipped) == [
            ("blank.csv", "no_header", None),
            ("latin.csv", "bad_encoding", 2),
            ("open.csv", "open_quote", 3),
            ("returns.csv", "no_header", 1),
            ("zero.csv", "no_header", None),
        ]
    plan = "".join(plans)
    assert "Scan text" in plan and not re.search("EvalPython|MapInArrow|Pandas", plan)
    with pytest.raises(ValueError, match=r"open\.csv: open_quote at line 3"):
        require_no_skipped_files(scan.skipped.where("line_no = 3"))


def test_single_line_record_text_is_not_shuffled(spark, lay_out):
    with ranges_of(spark, 100), executed_plans(spark) as plans:
        parsed = parse_csv_files(
            lay_out({"a.csv": "a,b\n" + '1,"x,y"\n' * 50 + '2,"x\ny"\n'})
        )
    assert_same_rows(parsed.rows(["a", "b"]), [("1", "x,y")] * 50 + [("2", "x\ny")])
    shuffled_columns = " ".join(
        re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans))
    )
    assert "flips#" in shuffled_columns and not re.search(
        r"\b(line|text|fields)#", shuffled_columns
    )


def test_discovers_files_with_underscore_or_dot_prefix(spark, lay_out, tmp_path):
    names = [
        "_a.csv",
        ".a.csv",
        ".csv",
        "_k=v.csv",
        "deep/er/_é %20#[1]+$.csv",
        "plain.csv",
    ]
    ignored_names = ["_a.txt", "_temporary/0/part.csv", ".staging/_b.csv"]
    files = {name: "venue,mark\n" + '"A\nB",1\n' * 30 for name in names + ignored_names}
    with ranges_of(spark, 100):
        text_files = lay_out(files | {"_empty.csv": "", ".open.csv": 'mark\n"'})
        states_before = file_states(tmp_path)
        scan = scan_cleaned_csv(text_files, origin=F.col("file"))
    counts = with_file_names(scan.rows.groupBy("origin", "venue").count())
    assert counts == sorted((Path(name).name, "A\nB", 30) for name in names)
    expected_skipped = [
        (".open.csv", "open_quote", 2),
        ("_empty.csv", "no_header", None),
    ]
    assert with_file_names(scan.skipped) == expected_skipped
    assert file_states(tmp_path) == states_before
    single_file = find_text_files(
        spark, [Folder(spark, str(tmp_path / "_a.csv"))], ".csv"
    )
    assert single_file.lines.count() == 61


@pytest.mark.parametrize(
    "root", ["lists", "lists [1]", "{lists,other}", "lists*", "at 12:30"]
)
def test_paths_with_special_characters_are_read_exactly_once(
    spark, lay_out, tmp_path, root
):
    names = [
        "a.csv",
        "a 12:30.csv",
        "_b:c.csv",
        "9:15/d.csv",
        "9:15/.e.csv",
        "_k=v/_f.csv",
    ]
    names += ["_metadata.csv", "_common_metadata_old.csv", "g[1].csv"]
    files = {f"{root}/{name}": "mark\n1\n2\n" for name in names}
    unrelated_files = dict.fromkeys(
        ["lists 1/x.csv", "other/x.csv", f"{root}/notes 12:30.txt"], "mark\n3\n"
    )
    lay_out(files | unrelated_files)
    folder = Folder(spark, str(tmp_path / root))
    scan = scan_cleaned_csv(
        find_text_files(spark, [folder], ".csv"), path=relative_file_path(folder)
    )
    assert_same_rows(
        scan.rows.select("path", "mark"), [(n, mark) for n in names for mark in "12"]
    )
    uploaded_df = read_upload(folder).select("path", "content")
    assert_same_rows(uploaded_df, [(name, "mark\n1\n2\n") for name in names])
    explicit_files = find_text_files(spark, [folder / name for name in names], ".csv")
    assert explicit_files.lines.count() == 3 * len(names)


def test_missing_upload_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_upload(Folder(spark, str(tmp_path / "missing")))


def test_uncastable_values_become_null_and_are_reported(lay_out):
    header = "competitor,wind,dob,result_score,mark_numeric\n"
    records = "A,NWI,1999,912.5,DNF\nB,NA,1999-05-04 00:00:00,912.0,inf\nC,+1.5,1999-02-30,-,nan\n"
    scan = scan_cleaned_csv(lay_out({"cells.csv": header + records}))
    typed_df = scan.rows.selectExpr(
        "wind", "string(dob)", "result_score", "string(mark_numeric)"
    )
    expected_rows = [(1.5, None, None, None), (None, "1999-05-04", 912, "Infinity")]
    assert collect_sorted_rows(typed_df) == [*expected_rows, (None,) * 4]
    assert collect_sorted_rows(
        scan.rejected, "line_no", "competitor", "column_name", "text"
    ) == [
        (2, "A", "dob", "1999"),
        (2, "A", "mark_numeric", "DNF"),
        (2, "A", "result_score", "912.5"),
        (2, "A", "wind", "NWI"),
        (4, "C", "dob", "1999-02-30"),
        (4, "C", "result_score", "-"),
    ]


def make_csv_lines_df(*records: tuple):
    df = table(
        build_schema(["path", "a", "b"]),
        (dict(zip(["path", "a", "b"], r)) for r in records),
    )
    return df.select(
        "path",
        F.lit("a,b").alias("header"),
        format_csv_record(["a", "b"]).alias("line"),
    )


@pytest.fixture(params=["mounted", "append_only", "concatenating"])
def store(request, spark, monkeypatch):
    """Simulate each storage type locally; Hadoop's RawLocalFileSystem provides concat support."""
    monkeypatch.setattr(
        single_files, "_takes_offsets", lambda folder: request.param == "mounted"
    )
    if request.param == "concatenating":
        raw_fs = spark._jvm.org.apache.hadoop.fs.RawLocalFileSystem()
        original_locate = Folder._locate
        raw_fs.initialize(
            raw_fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()
        )
        monkeypatch.setattr(
            Folder, "_locate", lambda folder: (raw_fs, original_locate(folder)[1])
        )
    with temporary_setting(spark, PIECE_BYTES.name, "700"):
        yield


@pytest.mark.usefixtures("store")
def test_parallel_write_overwrites_only_the_target_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "a b%é"))
    large_path = "x/large.csv"
    single_files.write_files(
        make_csv_lines_df((large_path, "old" * 9999, ""), ("other.csv", None, "")),
        folder,
    )
    records = [(large_path, str(i), f'é"{i}",\r\n') for i in range(500)]
    with temporary_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "30"):
        single_files.write_files(make_csv_lines_df(*records).repartition(5), folder)
    assert set(file_states(folder.path)) == {large_path, "other.csv"}
    assert Path(folder.path, "other.csv").read_text() == 'a,b\n,""\n'
    with Path(folder.path, large_path).open(newline="") as file:
        header, *rows = csv.reader(file)
    assert header == ["a", "b"] and collect_sorted_rows(rows) == collect_sorted_rows(
        record[1:] for record in records
    )


@pytest.mark.parametrize("store", ["concatenating"], indirect=True)
def test_only_large_files_are_concatenated_from_size_limited_parts(
    spark, tmp_path, store
):
    records = [("large.csv", str(i), "x" * 9) for i in range(900)] + [
        ("small.csv", "1", "2")
    ]
    with (
        temporary_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "10"),
        single_files.pending_files(
            make_csv_lines_df(*records), Folder(spark, str(tmp_path))
        ) as pending,
    ):
        sizes = {name: size for name, (size, _) in file_states(pending.path).items()}
    large_size = sizes.pop("large.csv.pending")
    small_size = sizes.pop("small.csv.pending")
    assert len(sizes) > 10 and max(sizes.values()) < 700 + 140
    assert (sum(sizes.values()), small_size) == (large_size, len("a,b\n1,2\n"))
    header, *lines = (tmp_path / "large.csv").read_text().splitlines()
    assert (header, sorted(lines)) == (
        "a,b",
        sorted(f"{a},{b}" for _, a, b in records[:-1]),
    )


def test_write_rejects_path_traversal(spark, tmp_path):
    lines_df = make_csv_lines_df(("../../out.csv", "1", "2"))
    with pytest.raises(Exception, match="no path of a file below"):
        single_files.write_files(lines_df, Folder(spark, str(tmp_path)))
    assert not file_states(tmp_path)
