"""Column expressions for parsing and serializing CSV text.

A field that starts with a double quote is quoted and escapes inner quotes by doubling them; other
quotes and backslashes are literal. Records end at LF or CRLF outside quotes. All regex quantifiers
are possessive, so matching takes linear time and constant stack space for any input.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"(?:\A\x{{FEFF}})?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)
_UNTERMINATED_RECORD_PATTERN = rf'^(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_ENDS_OUTSIDE_QUOTES_PATTERN = rf'(?:[^"]++|(?<=[^,])"|"{_QUOTED_CONTENT_PATTERN}")*+\z'
_QUOTED_FIELD_PATTERN = rf'(?s)^"({_QUOTED_CONTENT_PATTERN})"(.*)'


def split_records(content: Column) -> Column:
    """Split file content into records, dropping the byte-order mark and empty lines."""
    return F.array_remove(F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 1), "")


def ends_inside_quotes(record: Column) -> Column:
    """Check whether the last field of a record has an unterminated quote."""
    return record.rlike(_UNTERMINATED_RECORD_PATTERN)


def line_ends_inside_quotes(line: Column, open_before: bool) -> Column:
    """Check whether a line ends inside a quoted field, given whether it starts inside one."""
    prefix_pattern = f'{_QUOTED_CONTENT_PATTERN}"' if open_before else ""
    return ~line.rlike(rf"\A{prefix_pattern}{_ENDS_OUTSIDE_QUOTES_PATTERN}")


def split_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them; see `field_value`."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    unquoted = F.concat(unescaped, F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 2))
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def field_value(field: Column) -> Column:
    """Return the unquoted value of a field, or null if it is empty."""
    return F.when(~field.isin("", '""'), _unquote(field))


def field_text(field: Column) -> Column:
    """Like `field_value`, but parse a quoted empty field as an empty string instead of null."""
    return F.when(field != "", _unquote(field))


def parse_fields(record: Column) -> Column:
    """Parse a record into an array of `field_text` values.

    Most records have at most one quoted field and no escaped quotes. A fast path splits those on
    commas, which is cheaper than matching each field with a regex.
    """

    def split_on_commas(text: Column) -> Column:
        return F.transform(F.split(text, ","), lambda field: F.when(field != "", field))

    quote_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit('"')))
    prefix = F.substring_index(record, '"', 1)
    suffix = F.substring_index(record, '"', -1)
    fast_path_fields = F.concat(
        split_on_commas(F.substr(prefix, F.lit(1), F.length(prefix) - 1)),
        F.array(F.substring_index(F.substring_index(record, '"', 2), '"', -1)),
        split_on_commas(F.substr(suffix, F.lit(2))),
    )
    return (
        F.when(~record.contains('"'), split_on_commas(record))
        .when(
            (quote_count == 2) & prefix.endswith(",") & suffix.startswith(","),
            fast_path_fields,
        )
        .otherwise(F.transform(split_fields(record), field_text))
    )


def csv_field(name: str) -> Column:
    """Format a string column as a CSV field, quoting only if needed. Inverse of `field_text`."""
    quoted = f"""concat('"', replace(`{name}`, '"', '""'), '"')"""
    special_char_checks = (
        f"contains(`{name}`, '{char}')" for char in (",", '"', r"\r", r"\n")
    )
    needs_quotes = " OR ".join([f"`{name}` = ''", *special_char_checks])
    return F.expr(f"if({needs_quotes}, {quoted}, nvl(`{name}`, ''))")


def format_csv_record(columns: Iterable[str]) -> Column:
    """Format string columns as a CSV record with no trailing newline."""
    return F.concat_ws(",", *map(csv_field, columns))
