"""Normalize chat records with different layouts into canonical turns.

A record is a struct, a variant or a JSON string. Its *fingerprint* is a hash of its nested field
paths, independent of field order and values. For structs, the paths come from the schema, excluding
null fields. Each distinct fingerprint is matched once against a list of declarative layouts, and
every record is then converted using the layout matched to its fingerprint.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NullType,
    StringType,
    StructType,
    VariantType,
)

from markbook.llm.arrays import bind
from markbook.scaling.joins import join_summary

# ``parse_json`` rejects longer strings, whereas the limit of ``from_json`` is configurable.
_MAX_JSON_STRING_LENGTH = 20_000_000


@dataclass(frozen=True)
class Nested:
    """Path-based accessor for a struct or variant column. Missing paths resolve to null."""

    value: Column
    kind: DataType

    def _at(self, path: str, target_type: DataType) -> "Nested":
        if isinstance(self.kind, VariantType):
            return Nested(
                F.try_variant_get(self.value, f"$.{path}", target_type.simpleString()),
                target_type,
            )
        name, _, subpath = path.partition(".")
        if not isinstance(self.kind, StructType) or name not in self.kind.names:
            return Nested(F.lit(None), NullType())
        child = Nested(self.value[name], self.kind[name].dataType)
        return child._at(subpath, target_type) if subpath else child

    def text(self, path: str) -> Column:
        """Return the value at ``path`` as a string."""
        return self._at(path, StringType()).value.cast("string")

    def each(self, path: str, func: Callable[["Nested"], Column]) -> Column:
        """Apply ``func`` to each element of the array at ``path``."""
        array_type = ArrayType(VariantType())
        elements = self._at(path, array_type)
        if not isinstance(elements.kind, ArrayType):
            elements = Nested(F.lit(None).cast(array_type), array_type)
        return F.transform(
            elements.value, lambda item: func(Nested(item, elements.kind.elementType))
        )


def _build_turn(role: Column, text: Column, number: Column | None = None) -> Column:
    """Build a turn struct. Turns without a ``number`` are later numbered by position in the record."""
    return F.struct(
        role.alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
        F.lit(number is not None).alias("is_numbered"),
        F.lit(number).cast("bigint").alias("number"),
    )


@dataclass(frozen=True)
class Field:
    """Maps the text at ``path`` to one turn with a fixed role.

    Any text at ``addition`` is appended after a blank line. An ``optional`` turn is omitted if its
    text is empty.
    """

    role: str
    path: str
    addition: str | None = None
    optional: bool = False

    def required_paths(self) -> list[str]:
        """Return the field paths a record must contain."""
        return [] if self.optional else [self.path]

    def turns(self, record: Nested) -> Column:
        """Return the array of turns for this layout component."""
        paths = [self.path, self.addition] if self.addition else [self.path]
        text = F.concat_ws(
            "\n\n", *(F.nullif(record.text(p), F.lit("")) for p in paths)
        )
        turns = F.array(_build_turn(F.lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """Maps each array element at ``path`` to a turn; ``role`` and ``text`` name its source fields.

    ``renamed`` maps layout-specific roles to canonical roles. If ``part_text`` is set, the text may
    also be an array of content parts, whose ``part_text`` fields are concatenated.
    """

    path: str
    role: str
    text: str
    renamed: Mapping[str, str] = field(default_factory=dict)
    part_text: str | None = None

    def required_paths(self) -> list[str]:
        """Return the field paths a record must contain."""
        text_path = f"{self.text}[].{self.part_text}" if self.part_text else self.text
        return [f"{self.path}[].{self.role}", f"{self.path}[].{text_path}"]

    def turns(self, record: Nested) -> Column:
        """Return the array of turns for this layout component."""

        def convert_message(message: Nested) -> Column:
            text = message.text(self.text)
            if self.part_text:
                parts = message.each(self.text, lambda part: part.text(self.part_text))
                text = F.coalesce(F.array_join(parts, ""), text)
            role = message.text(self.role)
            mapped_roles = (
                F.when(role == alias, canonical)
                for alias, canonical in self.renamed.items()
            )
            return _build_turn(F.coalesce(*mapped_roles, role), text)

        return record.each(self.path, convert_message)


@dataclass(frozen=True)
class SingleTurn:
    """Maps a record to one turn using the ``number``, ``role`` and ``text`` field paths."""

    number: str
    role: str
    text: str

    def required_paths(self) -> list[str]:
        """Return the field paths a record must contain."""
        return [self.number, self.role, self.text]

    def turns(self, record: Nested) -> Column:
        """Return the array of turns for this layout component."""
        number = record.text(self.number).try_cast("bigint")
        return F.array(
            _build_turn(record.text(self.role), record.text(self.text), number)
        )


Layout = Sequence[Field | Messages | SingleTurn]
Layouts = Mapping[str, Layout]

_SYSTEM_FIELD = Field("system", "system", optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

# Order matters: a record matches the first layout whose required paths are all present.
LAYOUTS: Layouts = {
    "message_parts": [
        _SYSTEM_FIELD,
        Messages("messages", "role", "content", part_text="text"),
    ],
    "messages": [_SYSTEM_FIELD, Messages("messages", "role", "content")],
    "content_parts": [
        Messages("contents", "role", "parts", _ROLE_ALIASES, part_text="text")
    ],
    "speakers": [
        _SYSTEM_FIELD,
        Messages("conversations", "from", "value", _ROLE_ALIASES),
    ],
    "instruction": [
        _SYSTEM_FIELD,
        Field("user", "instruction", "input"),
        Field("assistant", "output"),
    ],
    "task": [
        _SYSTEM_FIELD,
        Field("user", "instruction", "context"),
        Field("assistant", "response"),
    ],
    "completion": [
        _SYSTEM_FIELD,
        Field("user", "prompt"),
        Field("assistant", "completion"),
    ],
    "response": [
        _SYSTEM_FIELD,
        Field("user", "prompt"),
        Field("assistant", "response"),
    ],
    "question": [
        _SYSTEM_FIELD,
        Field("user", "question"),
        Field("assistant", "answer"),
    ],
    "turn_rows": [SingleTurn("turn", "role", "text")],
}


def _get_required_paths(layout: Layout) -> list[str]:
    return [path for component in layout for path in component.required_paths()]


def _iter_schema_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    if isinstance(data_type, StructType):
        for struct_field in data_type:
            yield from _iter_schema_paths(
                struct_field.dataType, f"{path}.{struct_field.name}".removeprefix(".")
            )
    elif isinstance(data_type, ArrayType):
        yield from _iter_schema_paths(data_type.elementType, f"{path}[]")
    else:
        yield path


def _iter_struct_paths(record: Nested, path: str = "") -> Iterator[Column]:
    """Yield each schema path as a column that is null where its value or array is null."""
    if isinstance(record.kind, StructType):
        for struct_field in record.kind:
            child = Nested(record.value[struct_field.name], struct_field.dataType)
            yield from _iter_struct_paths(
                child, f"{path}.{struct_field.name}".removeprefix(".")
            )
    else:
        is_present = record.value.isNotNull()
        yield from (
            F.when(is_present, leaf) for leaf in _iter_schema_paths(record.kind, path)
        )


def _get_variant_paths(record: Column, max_depth: int) -> Column:
    """Return a variant's leaf paths, such as ``messages[].role``, up to ``max_depth``."""

    def build_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        members = F.map_entries(value.try_cast("map<string, variant>"))
        elements = value.try_cast("array<variant>")
        return F.coalesce(
            F.transform(
                members,
                lambda m: build_node(F.concat_ws(".", path, m["key"]), m["value"]),
            ),
            F.transform(
                elements,
                lambda element: build_node(F.concat(path, F.lit("[]")), element),
            ),
            F.array(parent),
        )

    nodes = F.array(build_node(F.lit(None).cast("string"), record))
    for _ in range(max_depth):
        nodes = F.flatten(F.transform(nodes, expand_node))
    return nodes["path"]


def _parse_record(records_df: DataFrame) -> Nested:
    """Wrap the ``record`` column, parsing it if it is a JSON string. Malformed JSON becomes null."""
    record = F.col("record")
    data_type = records_df.schema["record"].dataType
    if not isinstance(data_type, StringType):
        return Nested(record, data_type)
    is_oversized = F.octet_length(record) > _MAX_JSON_STRING_LENGTH
    members = F.from_json(
        record, "map<string, variant>", {"maxStringLen": str(2**31 - 1)}
    )
    fallback = F.to_variant_object(members)
    return Nested(
        F.coalesce(F.try_parse_json(record), F.when(is_oversized, fallback)),
        VariantType(),
    )


def _get_compatible_layouts(record: Nested, layouts: Layouts) -> Layouts:
    """Return the layouts compatible with the record's data type."""
    if isinstance(record.kind, VariantType):
        return layouts
    schema_paths = set(_iter_schema_paths(record.kind))
    return {
        name: layout
        for name, layout in layouts.items()
        if schema_paths >= set(_get_required_paths(layout))
    }


def _with_fingerprint(records_df: DataFrame, layouts: Layouts) -> DataFrame:
    def build_fingerprint(paths: Column) -> Column:
        return F.array(
            F.struct(paths.alias("paths"), F.xxhash64(paths).alias("fingerprint"))
        )

    record = _parse_record(records_df)
    if isinstance(record.kind, VariantType):
        # Traverse one level past the deepest layout path to check whether it ends in a leaf.
        required_paths = (
            path for layout in layouts.values() for path in _get_required_paths(layout)
        )
        max_depth = max(
            (len(re.split(r"\.|\[\]", path)) for path in required_paths), default=0
        )
        raw_paths = _get_variant_paths(record.value, max_depth + 1)
    else:
        raw_paths = F.array(*_iter_struct_paths(record))
    paths = F.sort_array(F.array_distinct(F.array_compact(raw_paths)))
    return records_df.select("conv_id", "record").select(
        "*", F.inline(bind(paths, build_fingerprint))
    )


def profile_schemas(records_df: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Return one row per ``fingerprint`` with its ``paths``, ``records`` count and ``layout``.

    The layout is null if none matches. Null and malformed records have no paths. If a struct schema
    is compatible with exactly one layout, all records use it, regardless of null fields.
    """
    compatible_layouts = _get_compatible_layouts(_parse_record(records_df), layouts)
    layout_matches = (
        F.when(
            F.size(F.array_except(F.lit(_get_required_paths(layout)), "paths")) == 0,
            name,
        )
        for name, layout in compatible_layouts.items()
    )
    has_single_layout = (
        isinstance(records_df.schema["record"].dataType, StructType)
        and len(compatible_layouts) == 1
    )
    default_layout = F.lit(
        next(iter(compatible_layouts)) if has_single_layout else None
    ).cast("string")
    return (
        _with_fingerprint(records_df, layouts)
        .groupBy("fingerprint")
        .agg(F.first("paths").alias("paths"), F.count("*").alias("records"))
        .withColumn("layout", F.coalesce(*layout_matches, default_layout))
    )


def _convert_records(records_df: DataFrame, layouts: Layouts) -> DataFrame:
    """Return every record with its ``layout`` and ``turns``, either of which may be null."""
    record = _parse_record(records_df)
    layout_lookup_df = profile_schemas(records_df, layouts).select(
        "fingerprint", "layout"
    )
    conversions = (
        F.when(
            F.col("layout") == name,
            F.concat(*(component.turns(record) for component in layout)),
        )
        for name, layout in (
            _get_compatible_layouts(record, layouts) or layouts
        ).items()
    )
    joined_df = join_summary(
        _with_fingerprint(records_df, layouts), layout_lookup_df, ["fingerprint"]
    )
    turns = F.when(F.col("record").isNotNull(), F.coalesce(*conversions))
    return joined_df.select("conv_id", "record", "layout", turns.alias("turns"))


def extract_canonical_turns(
    records_df: DataFrame, layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Explode each ``record`` into rows of ``conv_id``, ``layout``, ``turn``, ``role``, ``text``.

    Every record, including duplicates and those with a null ID, either produces turns or is
    reported by `find_unmatched_records`. Null text becomes empty, null roles stay null, and unknown
    fields and other columns are ignored. Text is never truncated: structs may be any size, and a
    JSON string fails the job only if it exceeds the 128 MiB variant size limit.
    """
    return (
        _convert_records(records_df, layouts)
        .select("conv_id", "layout", F.posexplode("turns").alias("place", "said"))
        .selectExpr(
            "conv_id",
            "layout",
            "if(said.is_numbered, said.number, place) AS turn",
            "said.role",
            "said.text",
        )
    )


def find_unmatched_records(
    records_df: DataFrame, layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Return ``conv_id``, ``record`` and ``reason`` for each record that produces no turns.

    The reason is ``unreadable`` for null or malformed records, else ``no_layout`` or ``no_turns``.
    """
    reason = (
        F.when(_parse_record(records_df).value.isNull(), "unreadable")
        .when(F.col("layout").isNull(), "no_layout")
        .otherwise("no_turns")
    )
    unmatched_df = _convert_records(records_df, layouts).where(
        "(size(turns) > 0) IS NOT TRUE"
    )
    return unmatched_df.select("conv_id", "record", reason.alias("reason"))
