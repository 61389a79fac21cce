"""Fill-in-the-middle (FIM) transformation for training autoregressive models to infill.

Each text is split at two random unit boundaries and its middle is moved to the end (Bavarian et
al., "Efficient training of language models to fill in the middle", 2022). Random values are hashes
of the document id, so splits are deterministic across task retries. No shuffle is required.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.llm.documents import text_or_empty, unwrap_rows, wrap_rows
from markbook.llm.kernels.batches import flatten_bytes, split_batches
from markbook.llm.kernels.fenwick import CODE_POINTS, UNITS, UnitIndex

PLAIN = "plain"
# The sentinel token that precedes each segment, and the segment order of each FIM format.
SENTINEL_TOKENS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
SEGMENT_ORDERS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}

_SPLIT_FIELDS = [
    "n_units",
    "prefix_bytes",
    "middle_bytes",
    "prefix_chars",
    "middle_chars",
]


@dataclass(frozen=True)
class InfillingConfig:
    """Transform ``percent`` of the documents, using suffix-first order for ``spm_percent`` of those.

    Change ``seed`` to get different splits, e.g. for each epoch. ``block_bytes`` is the block size
    used to count units and does not affect the result.
    """

    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    block_bytes: int = 128


def find_split_points(batch: pa.RecordBatch, block_bytes: int) -> pa.StructArray:
    """Locate each ``text``'s splits after ``first`` and ``second`` units, modulo ``n_units + 1``."""
    data, offsets = flatten_bytes(batch["text"])
    index = UnitIndex(data, offsets, block_bytes)
    cumulative_counts = index.counts_before(offsets)
    n_units = np.diff(cumulative_counts[:, UNITS])
    split_units = np.sort(
        np.array([batch["first"], batch["second"]]) % (n_units + 1), axis=0
    )
    byte_offsets, char_offsets = zip(
        *(
            index.boundaries(cumulative_counts[:-1, UNITS] + units)
            for units in split_units
        )
    )
    byte_lengths = np.diff([offsets[:-1], *byte_offsets], axis=0)
    char_lengths = np.diff([cumulative_counts[:-1, CODE_POINTS], *char_offsets], axis=0)
    return pa.StructArray.from_arrays(
        [n_units, *byte_lengths, *char_lengths], _SPLIT_FIELDS
    )


def _generate_random_ints(seed: int) -> Column:
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    return F.array(
        *(F.conv(digest.substr(1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4))
    )


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add each document's FIM format, ``form``, and formatted text, ``output``; see `restore_text`.

    Also adds ``n_units``, plus ``prefix_chars`` and ``middle_chars`` (in code points, null for the
    plain format). A unit is a sequence of ASCII letters or any other single code point, and is never
    split. Texts that are null, empty or contain a sentinel token stay plain; long texts can be split
    anywhere along their length. Random values depend only on the id (null is treated as an empty
    string), so duplicate rows get the same result. Other columns are preserved unless an output
    column has the same name.
    """

    @F.arrow_udf(", ".join(f"{name} bigint" for name in _SPLIT_FIELDS))
    def split_points_udf(
        texts: pa.Array, first: pa.Array, second: pa.Array
    ) -> pa.Array:
        batch = pa.record_batch([texts, first, second], ["text", "first", "second"])
        chunks = split_batches([batch], "text")
        return pa.concat_arrays(
            [find_split_points(chunk, config.block_bytes) for chunk in chunks]
        )

    text, random_ints, fim_format, splits = map(
        F.col, ("text", "draws", "form", "cuts")
    )
    text_bytes = text.cast("binary")
    has_sentinel = F.greatest(
        *(text.contains(sentinel) for sentinel in SENTINEL_TOKENS.values())
    )
    selected_format = (
        F.when(
            (text == "") | has_sentinel | (random_ints[2] % 100 >= config.percent),
            PLAIN,
        )
        .when(random_ints[3] % 100 < config.spm_percent, "spm")
        .otherwise("psm")
    )
    segments = {
        "prefix": F.substr(text_bytes, F.lit(1), splits["prefix_bytes"]),
        "middle": F.substr(
            text_bytes, splits["prefix_bytes"] + 1, splits["middle_bytes"]
        ),
        "suffix": F.substr(
            text_bytes, splits["prefix_bytes"] + splits["middle_bytes"] + 1
        ),
    }
    tagged_segments = {
        name: F.concat(F.lit(SENTINEL_TOKENS[name]), segments[name].cast("string"))
        for name in segments
    }
    outputs = (
        F.when(
            fim_format == name,
            F.concat(*map(tagged_segments.get, SEGMENT_ORDERS[name])),
        )
        for name in SEGMENT_ORDERS
    )
    valid_text = F.make_valid_utf8(text_or_empty()).alias("text")
    return unwrap_rows(
        wrap_rows(
            docs, valid_text, _generate_random_ints(config.seed).alias("draws")
        ).withColumns(
            {
                "form": selected_format,
                "cuts": split_points_udf(text_bytes, random_ints[0], random_ints[1]),
            }
        ),
        n_units=splits["n_units"],
        form=fim_format,
        prefix_chars=F.when(fim_format != PLAIN, splits["prefix_chars"]),
        middle_chars=F.when(fim_format != PLAIN, splits["middle_chars"]),
        output=F.coalesce(*outputs, text),
    )


def restore_text(output: Column, fim_format: Column) -> Column:
    """Reconstruct the original text from the output of `fill_in_middle`."""
    segments = F.split(output, "|".join(SENTINEL_TOKENS.values()))

    def reassemble_segments(order: tuple[str, ...]) -> Column:
        return F.concat(
            *(
                segments[1 + order.index(name)]
                for name in ("prefix", "middle", "suffix")
            )
        )

    texts = (
        F.when(fim_format == name, reassemble_segments(order))
        for name, order in SEGMENT_ORDERS.items()
    )
    return F.coalesce(*texts, output)
