"""Test data builders and assertion helpers. All people and places are fictional."""

import csv
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from html import escape
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from markbook import schema
from markbook.analytics.performances import valid_performances
from markbook.operators.cleaning import clean
from markbook.scaling.scratch import materialize
from markbook.sources.folder import Folder
from markbook.sources.tables import INPUT_SCHEMAS

DEFAULT_LIST = {
    "source_id": 1,
    "mode": "seasons",
    "list_year": 2024,
    "sex": "male",
    "age_cat": "senior",
    "type": "sprints",
    "discipline": "100-metres",
}
DEFAULT_RESULT = {
    "rank": "1",
    "mark": "10.00",
    "wind": "+0.9",
    "competitor": "Test RUNNER",
    "dob": "21 AUG 2000",
    "nationality": "AAA",
    "position": "1",
    "venue": "Main Stadium, Town (BBB)",
    "date": "16 AUG 2024",
    "result_score": "1200",
}
ALL_TIME_LIST = {"mode": "all-time", "list_year": None}


def table(columns: StructType, rows: Iterable[dict]) -> DataFrame:
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(columns))
    return SparkSession.active().createDataFrame(arrow_table, columns)


def countries() -> DataFrame:
    labels = {"aaa": "Aland", "bbb": "Beland"}
    rows = ({"code": code, "label": label} for code, label in labels.items())
    return table(schema.build_schema(["code", "label"]), rows)


def make_raw_df(*overrides: dict) -> DataFrame:
    """Build a raw performances DataFrame with one row per dict of overrides to the defaults."""
    return table(
        schema.RAW_PERFORMANCES,
        (DEFAULT_LIST | DEFAULT_RESULT | override for override in overrides),
    )


def make_cleaned_df(*overrides: dict) -> DataFrame:
    return materialize(clean(make_raw_df(*overrides), countries()))


def make_valid_df(*overrides: dict) -> DataFrame:
    return materialize(valid_performances(make_cleaned_df(*overrides)))


def format_list_date(day: date) -> str:
    return day.strftime("%d %b %Y").upper()


def list_page(*competitors: str) -> str:
    """Render an HTML page with one result row per competitor. An empty page ends pagination."""

    def render_row(competitor: str) -> str:
        texts = list((DEFAULT_RESULT | {"competitor": competitor}).values())
        cells = "".join(
            f"<td>{escape(text)}</td>" for text in [*texts[:7], "", *texts[7:]]
        )
        return f"<tr>{cells}</tr>"

    return f'<table class="records-table"><tbody>{"".join(map(render_row, competitors))}</tbody></table>'


def make_attempt(fetched_at: str, *pages: str | None, **list_key) -> list[dict]:
    """Build the page rows for one fetch attempt, numbered from 1. None marks a failed page."""
    timestamp = datetime.fromisoformat(fetched_at)
    base_row = (
        DEFAULT_LIST | list_key | {"fetched_at": timestamp, "stored_at": timestamp}
    )
    return [
        base_row | {"page": page_number, "ok": html is not None, "html": html}
        for page_number, html in enumerate(pages, start=1)
    ]


def make_complete_attempt(fetched_at: str, *competitors: str, **list_key) -> list[dict]:
    """Build a complete fetch attempt with one competitor per page and an empty final page."""
    return make_attempt(
        fetched_at, *map(list_page, competitors), list_page(), **list_key
    )


def make_pages_df(*attempts: list[dict]) -> DataFrame:
    pages = (page for attempt in attempts for page in attempt)
    return table(
        schema.RESULT_PAGES, (page | {"page_id": i} for i, page in enumerate(pages))
    )


def make_raw_files_df(*files: tuple[str, str | None]) -> DataFrame:
    """Build the ``raw_files`` table from (path, content) pairs, with file IDs starting at 0."""
    base_row = {"upload_id": 1, "modified_at": datetime(2026, 1, 1)}
    rows = (
        base_row | {"file_id": file_id, "path": path, "content": content}
        for file_id, (path, content) in enumerate(files)
    )
    return table(schema.RAW_FILES, rows)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for name in INPUT_SCHEMAS:
        conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return conn


def _sort_key(row: tuple) -> list:
    rounded = (
        float(f"{value:.7g}") if isinstance(value, float) else value for value in row
    )
    return [(value is None, value) for value in rounded]


def collect_sorted_rows(
    rows: DataFrame | Iterable[tuple], *columns: str
) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls last."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or "*").collect()
    return sorted(map(tuple, rows), key=_sort_key)


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, with a tolerance for floating-point summation error."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert matches, f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def data_files(folder: Folder) -> list[Path]:
    """List a folder's part files recursively, sorted by path. Rewrites produce new file names."""
    return sorted(Path(folder.path).rglob("part-*"))


def file_states(folder: str | Path) -> dict[str, tuple[int, int]]:
    """Return the size and mtime of every file under a folder, keyed by relative path."""
    files = ((path, path.stat()) for path in Path(folder).rglob("*") if path.is_file())
    return {
        str(path.relative_to(folder)): (stat.st_size, stat.st_mtime_ns)
        for path, stat in files
    }


@contextmanager
def stopped_at(owner: object, step: str) -> Iterator[None]:
    """Patch ``step`` on ``owner`` to simulate a crash, and assert that the block triggers it."""

    def simulate_crash(*args, **kwargs):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, simulate_crash)
        yield


def csv_records(folder: Folder) -> list[dict[str, str]]:
    """Read the records under a folder with Python's CSV reader, independently of Spark."""
    records = []
    for path in data_files(folder):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records.extend(csv.DictReader(csv_file))
    return records


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Collect the block's stage metrics: rows ``read`` and ``written``, and ``shuffled_bytes``."""
    sc = spark.sparkContext

    def list_stages() -> Iterator:
        """Return the stages recorded so far, newest first."""
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        stages = (
            sc._jsc.sc()
            .statusStore()
            .stageList(
                None, False, False, sc._gateway.new_array(sc._jvm.double, 0), None
            )
        )
        return map(stages.apply, range(stages.size()))

    metrics = Counter()
    baseline_stage_id = next((stage.stageId() for stage in list_stages()), -1)
    yield metrics
    for stage in takewhile(
        lambda stage: stage.stageId() > baseline_stage_id, list_stages()
    ):
        metrics.update(read=stage.inputRecords(), written=stage.outputRecords())
        metrics.update(shuffled_bytes=stage.shuffleWriteBytes())
