"""Column names, keys and explicit schemas shared by all jobs."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# A list holds the results one site publishes for one event; an attempt is one fetch of a list.
ORIGIN_COLUMNS = ["source_id", "mode", "list_year"]
CATALOG_KEY = ["sex", "age_cat", "type", "discipline"]
LIST_KEY = [*ORIGIN_COLUMNS, *CATALOG_KEY]
ATTEMPT_KEY = [*LIST_KEY, "fetched_at"]

# A group combines one event's lists across all sources, age categories and implements.
GROUP_KEY = ["mode", "list_year", "sex", "type", "normalized_discipline"]

RESULT_COLUMNS = [
    "mark",
    "wind",
    "competitor",
    "dob",
    "nationality",
    "position",
    "venue",
    "date",
    "result_score",
]
RAW_COLUMNS = ["rank", *RESULT_COLUMNS, "discipline", "type", "sex", "age_cat"]
CLEANED_COLUMNS = [
    *RAW_COLUMNS,
    "normalized_discipline",
    "track_field",
    "mark_numeric",
    "nat_full",
    "venue_country",
    "age_at_event",
    "season",
]

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

_KEY_TYPES = {"source_id": BIGINT, "list_year": INT, "fetched_at": TIMESTAMP}


def build_schema(columns: Iterable[str], **types: DataType) -> StructType:
    """Build a schema of string columns, except for typed key columns and those in ``types``."""
    column_types = _KEY_TYPES | types
    return StructType(
        [StructField(name, column_types.get(name, TEXT)) for name in columns]
    )


RAW_PERFORMANCES = build_schema([*ORIGIN_COLUMNS, *RAW_COLUMNS])

CLEANED_PERFORMANCES = build_schema(
    [*ORIGIN_COLUMNS, *CLEANED_COLUMNS],
    wind=DOUBLE,
    dob=DATE,
    date=DATE,
    result_score=INT,
    mark_numeric=DOUBLE,
    age_at_event=INT,
    season=INT,
)

RESULT_PAGES = build_schema(
    ["page_id", *ATTEMPT_KEY, "page", "ok", "html", "stored_at"],
    page_id=BIGINT,
    page=INT,
    ok=BOOLEAN,
    stored_at=TIMESTAMP,
)

# The page store also records the number of the delivery in which each page was ingested.
STORED_PAGES = StructType([*RESULT_PAGES, StructField("delivery", INT)])

RAW_FILES = build_schema(
    ["file_id", "upload_id", "path", "modified_at", "content"],
    file_id=BIGINT,
    upload_id=BIGINT,
    modified_at=TIMESTAMP,
)

RUN_REQUESTS = build_schema(
    ["request_id", *ORIGIN_COLUMNS, "requested_at"],
    request_id=BIGINT,
    requested_at=TIMESTAMP,
)

DATASET_LISTING = build_schema(
    ["entry_id", "release_id", "path", "size_bytes", "modified_at"],
    entry_id=BIGINT,
    release_id=BIGINT,
    size_bytes=BIGINT,
    modified_at=TIMESTAMP,
)

CONFIG_FILES = build_schema(["file_name", "body"])

EXTRA_ALIASES = build_schema(["alias_no", "alias_slug", "target_slug"], alias_no=BIGINT)

BACKFILL_QUEUE = build_schema(
    [*LIST_KEY, "status", "settled_at", "tries", "row_count"],
    settled_at=TIMESTAMP,
    tries=BIGINT,
    row_count=BIGINT,
)
