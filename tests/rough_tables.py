"""Copies of the sample tables with synthetic nulls, duplicates, skew and invalid values."""

from pathlib import Path

from markbook.schema import RAW_COLUMNS
from markbook.sources.tables import INPUT_SCHEMAS
from tests.support import connect_duckdb


def _inject_nulls_sql(table: str, *columns: str) -> str:
    exprs = ", ".join(
        f"if(hash(t, '{name}') % 50 = 0, NULL, {name}) AS {name}" for name in columns
    )
    return f"SELECT * REPLACE ({exprs}) FROM {table} t"


_DIRTY_TABLE_SQL = {
    "raw_performances": f"""
        {_inject_nulls_sql("raw_performances", "list_year", *RAW_COLUMNS)}
        UNION ALL (SELECT * REPLACE ('indoor' AS mode) FROM raw_performances LIMIT 40)
        UNION ALL (SELECT * REPLACE (2020 AS list_year) FROM raw_performances
                   WHERE mode = 'all-time' LIMIT 40)
        UNION ALL SELECT copied.* FROM range(5000),
            (FROM raw_performances WHERE discipline = '100-metres' AND rank = '1'
                                     AND list_year = 2024 LIMIT 1) copied
    """,
    "result_pages": f"""
        {_inject_nulls_sql("result_pages", "list_year", "html")}
        UNION ALL SELECT * REPLACE (-page_id AS page_id, if(page = 1, 0, page) AS page)
                  FROM result_pages WHERE hash(page_id) % 20 = 0
    """,
    "raw_files": _inject_nulls_sql("raw_files", "content"),
    "run_requests": f"SELECT r.* FROM ({_inject_nulls_sql('run_requests', 'mode')}) r, range(2)",
    "dataset_listing": _inject_nulls_sql("dataset_listing", "size_bytes"),
}


def write_dirty_tables(source_dir: Path, target_dir: Path) -> None:
    conn = connect_duckdb(source_dir)
    for table in INPUT_SCHEMAS:
        query = _DIRTY_TABLE_SQL.get(table, f"FROM {table}")
        conn.execute(f"COPY ({query}) TO '{target_dir / table}.parquet'")
