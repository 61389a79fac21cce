"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from markbook.llm.documents import TABLE_SCHEMAS

_SYLLABLES = "ka lo mi ne su ta ri ö ben dor fé gul".split()

# Names that collide with the operators' intermediate and output columns.
_CONFLICTING_COLUMNS = """
    row doc words matches places score kept n_words n_hit sentences removed secrets size node label
    start end ids queue statistics _shard count N_REMOVED n_sentences draws cuts form output
    measures weight rank findings _range _id
""".split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_prose(seed: int, num_sentences: int) -> str:
    """Generate a single line of eight-word sentences."""
    tokens = words(seed, 8 * num_sentences)
    return " ".join(
        " ".join(tokens[i : i + 8]).capitalize() + "." for i in range(0, len(tokens), 8)
    )


def make_dataframe(columns: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return SparkSession.active().createDataFrame(arrow_table, schema)


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (ID, text) tuples with optional language and source."""
    return make_dataframe(TABLE_SCHEMAS["documents"], rows)


def edge_case_rows(first_id: int = 900) -> list[tuple]:
    """Return rows with null, blank and very long text, null and duplicate IDs, and a duplicate row."""
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \n\t "),
        (first_id + 3, make_prose(first_id, 2500)),
        (None, make_prose(first_id + 1, 9)),
        (None, None),
        (first_id + 4, make_prose(first_id + 2, 9)),
        (first_id + 4, make_prose(first_id + 3, 9)),
        (first_id + 5, make_prose(first_id + 4, 9)),
        (first_id + 5, make_prose(first_id + 4, 9)),
        (-first_id, "\ufeff😀 ΟΔΟΣ\x00語\u00a0 e\u0301"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*_CONFLICTING_COLUMNS, "a.b"]}
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as tuples, sorted so the order is independent of the plan."""
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
