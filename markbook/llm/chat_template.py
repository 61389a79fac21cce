r"""Render conversations as training text with a loss mask, and parse them back into turns.

Each turn is rendered as::

    ### role
    text</turn>

Within a role or text, ``\``, ``###`` and ``</turn>`` are escaped as ``\b``, ``\h`` and ``\e``, and
a newline in a role as ``\n``. Escaping is lossless and keeps content from acting as a delimiter.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.llm.arrays import span, slice_text

_OPENING, _CLOSING = "### ", "</turn>\n"
_TEXT_ESCAPES = (("\\", r"\b"), ("###", r"\h"), ("</turn>", r"\e"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", r"\n"))

Escapes = Sequence[tuple[str, str]]


def _escape(text: Column, escapes: Escapes = _TEXT_ESCAPES) -> Column:
    for raw, escaped in escapes:
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: Escapes = _TEXT_ESCAPES) -> Column:
    for raw, escaped in reversed(escapes):
        text = F.replace(text, F.lit(escaped), F.lit(raw))
    return text


def format_chats(
    turns_df: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per conversation.

    Returns ``conv_id``, the ``formatted`` text and ``loss_spans``, the code point ranges of the
    text from ``trained_roles``. Each conversation is one training example and must fit in a row.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Null turn numbers sort last, ties are broken by role and text, and duplicate rows are kept.
    Other columns are ignored.
    """
    role, text = F.col("role"), F.col("text")
    header = F.concat(F.lit(_OPENING), _escape(role, _ROLE_ESCAPES), F.lit("\n"))
    rendered_turn = F.concat("head", _escape(text), F.lit(_CLOSING))
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), role, text
    )
    end_offset = F.sum(F.length("written")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    text_span = span(
        F.expr("end - length(written) + length(head)"), F.col("end") - len(_CLOSING)
    )
    loss_span = F.when(role.isin(*trained_roles), text_span).alias("loss")
    return (
        turns_df.select("conv_id", "turn", "role", "text")
        .fillna("", ["role", "text"])
        .withColumn("head", header)
        .withColumn("written", rendered_turn)
        .withColumn("end", end_offset.cast("int"))
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("end", "written", loss_span))).alias(
                "turns"
            )
        )
        .select(
            "conv_id",
            F.array_join("turns.written", "").alias("formatted"),
            F.array_compact("turns.loss").alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of structs with ``role`` and ``text``."""

    def parse_turn(rendered_turn: Column) -> Column:
        parts = F.split(F.substr(rendered_turn, F.lit(len(_OPENING) + 1)), "\n", 2)
        role = _unescape(parts[0], _ROLE_ESCAPES)
        text = _unescape(parts[1])
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(F.array_remove(F.split(formatted, _CLOSING), ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the original, unescaped text for each span of the loss mask."""
    return F.transform(slice_text(formatted, loss_spans), lambda text: _unescape(text))
