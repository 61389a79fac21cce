"""Exact substring deduplication across a corpus using suffix arrays.

A suffix array of the whole corpus does not fit on one machine, so the data is sharded such that
identical substrings are always co-located:

1. Each fixed-length window gets a content-defined anchor. A window with a unique anchor cannot be
   a duplicate, which prunes most of the corpus without shuffling its text.
2. Each remaining anchor is assigned an owner: one text block that contains it. Adjacent windows
   usually share an owner and are merged into a *stretch*; stretches are counted and deduplicated.
3. Stretches are partitioned by owner, and each shard's suffix array finds its duplicate windows.
4. Skewed owners that exceed the per-task size, such as a passage found in a third of all texts, are
   salted across shards. Each shard emits its distinct windows, which repeat steps 1 to 3 with the
   whole window as the anchor, so identical windows still end up in the same suffix array.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from markbook.llm.arrays import (
    slice_bytes,
    find_span_gaps,
    merge_spans,
    span,
    sum_span_lengths,
)
from markbook.llm.documents import document_key, text_or_empty, unwrap_rows, wrap_rows
from markbook.llm.kernels.repeats import BLOCK_WINDOWS, anchored_segments, search_shards
from markbook.scaling.joins import SaltedTable, prepare_join_side, join_summary
from markbook.scaling.partitioning import shuffle_partition_count
from markbook.scaling.scratch import Stage, materialize_with_metrics, staging_area

_SEGMENTS_SCHEMA = "anchor bigint, recurs boolean, start bigint, end bigint"
_FINDINGS_SCHEMA = "spans array<struct<start: int, end: int>>, excerpts array<struct<start: int, text: binary>>"


def _shift_spans(spans_col: str, offset_col: str) -> Column:
    """Add an offset to substring-relative spans to make them relative to the full text."""
    return F.transform(
        spans_col,
        lambda s: span(s["start"] + F.col(offset_col), s["end"] + F.col(offset_col)),
    )


def _collect_merged_spans(spans: Column) -> Column:
    return merge_spans(F.flatten(F.collect_set(spans)))


def _merge_segments(segments: DataFrame) -> DataFrame:
    """Merge each ``doc``'s segments into ``ranges`` of windows that share an ``owner``."""
    return (
        segments.groupBy("doc", "block", "owner")
        .agg(F.collect_set(span(F.col("start"), F.col("end"))).alias("segments"))
        .select("doc", "owner", F.inline(merge_spans(F.col("segments"))))
        .groupBy("doc")
        .agg(
            F.expr(
                "collect_list(struct(owner, int(start) start, int(end) end)) AS ranges"
            )
        )
    )


def _exact_duplicate_spans(stretches: DataFrame) -> DataFrame:
    full_span = F.array(span(F.lit(0), F.length("bytes"))).alias("spans")
    return stretches.where("copies > 1").select("stretch", full_span)


@dataclass(frozen=True)
class _RepeatFinder:
    """Finds duplicate substrings in DataFrames with a ``doc`` key and a binary ``text`` column."""

    length: int
    shard_bytes: int
    tasks: int
    stage: Stage

    def repeats(self, texts: DataFrame) -> DataFrame:
        """Return the ``repeated`` byte spans for each ``doc`` that contains duplicates."""
        stretches = self.stage(self._stretches(texts, self._suspect_windows(texts)))
        return (
            join_summary(stretches, self._repeats_in(stretches), ["stretch"])
            .groupBy("doc")
            .agg(
                _collect_merged_spans(_shift_spans("spans", "start")).alias("repeated")
            )
        )

    def _segments(self, texts: DataFrame, choices: int) -> DataFrame:
        segment_fn = partial(anchored_segments, length=self.length, choices=choices)
        schema = StructType(
            [texts.schema["doc"], *StructType.fromDDL(_SEGMENTS_SCHEMA)]
        )
        block_expr = f"xxhash64(doc, start DIV {BLOCK_WINDOWS}) AS block"
        return texts.mapInArrow(segment_fn, schema).selectExpr("*", block_expr)

    def _suspect_windows(self, texts: DataFrame) -> DataFrame:
        """Return the ``ranges`` of candidate duplicate windows for each ``doc``."""
        segments = self.stage(
            self._segments(texts, choices=max(1, self.length * 3 // 8))
        )
        duplicate_anchors = self.stage(
            segments.groupBy("anchor")
            .agg(
                F.expr("sum(1 + int(recurs)) AS row_count"),
                F.min("block").alias("owner"),
            )
            .where("row_count > 1")
        )
        return self.stage(
            _merge_segments(
                SaltedTable(segments, ["anchor"], counts=duplicate_anchors).join(
                    duplicate_anchors
                )
            )
        )

    def _stretches(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Extract the ``bytes`` of each window range, with their SHA-256 digest as ``stretch``."""
        byte_spans = F.transform(
            "ranges", lambda r: span(r["start"], r["end"] + self.length - 1)
        )
        slices = F.arrays_zip(
            "ranges", slice_bytes(F.col("text"), byte_spans).alias("bytes")
        )
        return (
            texts.join(candidates, "doc")
            .select("doc", F.inline(slices))
            .select("doc", "ranges.owner", "ranges.start", "bytes")
            .withColumn("stretch", F.unhex(F.sha2("bytes", 256)))
        )

    def _sorted(self, stretches: DataFrame) -> DataFrame:
        """Search the suffix array of each ``group`` of stretches; see `search_shards`."""
        schema = StructType(
            [stretches.schema["stretch"], *StructType.fromDDL(_FINDINGS_SCHEMA)]
        )
        shards = stretches.repartition(self.tasks, "group").sortWithinPartitions(
            "group"
        )
        search_fn = partial(
            search_shards, length=self.length, shard_bytes=self.shard_bytes
        )
        return shards.mapInArrow(
            partial(search_fn, result=to_arrow_schema(schema)), schema
        )

    def _repeats_in(self, stretches: DataFrame) -> DataFrame:
        """Return the duplicate byte ``spans`` for each distinct ``stretch`` that has any."""
        unique_stretches = self.stage(
            stretches.groupBy("stretch").agg(
                *map(
                    F.expr,
                    ["first(owner) owner", "first(bytes) bytes", "count(*) copies"],
                )
            )
        )
        owner_sizes, (total_bytes, max_splittable_bytes) = materialize_with_metrics(
            unique_stretches.groupBy("owner").agg(
                F.expr("sum(length(bytes)) load"), F.expr("count(*) n")
            ),
            "nvl(sum(load), 0)",
            "nvl(max(if(n > 1, load, 0)), 0)",
        )
        target_bytes = min(self.shard_bytes, 1 + total_bytes // self.tasks)
        salt_counts = owner_sizes.selectExpr(
            "owner", f"least(ceil(load / {target_bytes}), n) AS parts"
        )
        salted_key = "xxhash64(owner, pmod(xxhash64(stretch), parts)) AS group"
        with_salt_counts = unique_stretches.join(
            salt_counts.where("parts > 1"), "owner", "left"
        )
        search_results = self.stage(
            self._sorted(
                with_salt_counts.selectExpr(
                    salted_key, "parts IS NOT NULL divided", "stretch", "bytes"
                )
            )
        )
        matches = search_results.drop("excerpts").union(
            _exact_duplicate_spans(unique_stretches)
        )
        if max_splittable_bytes > target_bytes:
            matches = matches.union(self._between_shards(search_results))
        by_stretch = matches.where("size(spans) > 0").groupBy("stretch")
        return by_stretch.agg(_collect_merged_spans(F.col("spans")).alias("spans"))

    def _between_shards(self, search_results: DataFrame) -> DataFrame:
        """Find ``spans`` duplicated across shards. Each key has at most one row per shard."""
        excerpts = search_results.select("stretch", F.inline("excerpts"))
        excerpts = excerpts.select(F.struct("stretch", "start").alias("doc"), "text")
        anchor_window = Window.partitionBy("anchor")
        candidates = (
            self._segments(excerpts, choices=1)
            .withColumns(
                {
                    "n": F.count("*").over(anchor_window),
                    "owner": F.min("block").over(anchor_window),
                }
            )
            .where("n > 1")
        )
        location_expr = (
            "struct(doc.stretch AS within, doc.start + start AS start) AS stretch"
        )
        stretch_window = Window.partitionBy("stretch")
        stretches = self._stretches(
            excerpts, _merge_segments(candidates.repartition("doc"))
        ).select(
            F.count("*").over(stretch_window).alias("copies"),
            F.row_number().over(stretch_window.orderBy("doc", "start")).alias("copy"),
            *map(
                F.expr, [location_expr, "owner AS group", "false AS divided", "bytes"]
            ),
        )
        matches = self._sorted(stretches.where("copy = 1")).drop("excerpts")
        spans = _shift_spans("spans", "stretch.start")
        return matches.union(_exact_duplicate_spans(stretches)).select(
            "stretch.within", spans
        )


def remove_repeated_strings(
    docs: DataFrame, length: int = 400, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    Duplicates are detected on the original input, and all occurrences are removed, including those
    that overlap or share a document. Matches never cross document boundaries. Adds ``n_bytes``,
    ``removed_spans`` (maximal removed ranges), ``n_removed`` and ``kept_bytes``, which may contain
    partial characters. ``shard_bytes`` limits per-task memory and does not affect the result.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. IDs are ignored,
    so repeated rows count as duplicates. Other columns pass through unless an output column
    overwrites them.
    """
    texts = docs.where(F.octet_length("text") >= length).select(
        document_key(), F.col("text").cast("binary")
    )
    with staging_area(docs.sparkSession) as stage:
        finder = _RepeatFinder(
            length, shard_bytes, shuffle_partition_count(docs.sparkSession), stage
        )
        duplicates = prepare_join_side(finder.repeats(texts))
    text_bytes = text_or_empty("row.text").cast("binary")
    removed_spans = F.coalesce("repeated", F.array())
    retained_slices = slice_bytes(
        text_bytes, find_span_gaps(removed_spans, F.length(text_bytes))
    )
    return unwrap_rows(
        wrap_rows(docs, document_key()).join(duplicates, "doc", "left"),
        n_bytes=F.length(text_bytes).cast("bigint"),
        removed_spans=removed_spans,
        n_removed=sum_span_lengths(removed_spans),
        kept_bytes=F.array_join(retained_slices.cast("array<string>"), "").cast(
            "binary"
        ),
    )
