"""Near-duplicate detection using HyperMinHash LSH, with exact verification on full shingle sets.

Documents with identical shingle sets are first collapsed into one *node*. Nodes that match on a
whole band of registers share a *bucket*. Buckets are neither expanded into all pairs nor capped:

1. Each member is compared with the bucket's most central node, which resolves clusters of copies
   of a single document.
2. If a bucket still spans several components, its members are joined on their rarest shingles
   (prefix filtering). The position of the first shared shingle gives an exact upper bound on the
   overlap of two sets (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
   detection", 2008), which leaves few cross-component pairs to compare.
3. Templated texts have no rare shingles. They are compared in a tiled join using bit signatures
   (``outline``) of under 200 bytes, and full sets are fetched only for the pairs that pass this
   cheap bitwise filter.

The result is the same as an all-pairs comparison within every bucket.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from markbook.llm.arrays import count_where
from markbook.llm.documents import document_key, unwrap_rows, wrap_rows
from markbook.llm.kernels.hyperminhash import MANTISSA_BITS, REGISTERS, describe_texts
from markbook.scaling.graph import connected_components
from markbook.scaling.joins import SaltedTable, prepare_join_side, join_summary
from markbook.scaling.partitioning import shuffle_partition_count
from markbook.scaling.scratch import (
    Stage,
    materialize_with_metrics,
    staged,
    staging_area,
)
from markbook.settings import TILE_ROWS

_SKETCH_SCHEMA = "size bigint, registers array<smallint>"
_TILE_JOIN_KEY = ["shingle", "a_tile", "b_tile"]

# Skip exact verification if a pair's estimate is this many standard errors below the threshold.
_ESTIMATE_MARGIN = 5

# A bit signature packs these bits of every register (64 registers per word), then parity words.
_REGISTER_BITS = ("r > 0", *(f"r > 0 AND getbit(r, {bit}) = 1" for bit in range(3)))
_REGISTER_WORDS = REGISTERS // 64
_PARITY_WORDS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. With the defaults, LSH banding misses about one in
    a million pairs exactly at the threshold; reduce ``band_registers`` when using a lower
    threshold.
    """

    percent: int = 75
    shingle_words: int = 5
    band_registers: int = 5

    def least_overlap(self, total_size: Column) -> Column:
        """Return the minimum overlap two sets need to match, given the sum of their sizes."""
        return F.ceil(self.percent * total_size / (100 + self.percent))


def _count_occupied_registers(left: Column, right: Column) -> Column:
    occupancy = F.zip_with(
        left["registers"], right["registers"], lambda a, b: (a > 0) | (b > 0)
    )
    return count_where(occupancy, lambda is_occupied: is_occupied)


def estimated_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two sets from their ``size`` and ``registers``.

    Short registers can match by chance, so the expected number of collisions is subtracted. The
    minimum hash in a bucket is approximately exponentially distributed, and two minima collide if
    they fall in the same mantissa step.
    """
    match_flags = F.zip_with(
        left["registers"], right["registers"], lambda a, b: (a > 0) & (a == b)
    )
    load_a = left["size"] / REGISTERS
    load_b = right["size"] / REGISTERS
    load = load_a + load_b
    relative_step = 2.0**-MANTISSA_BITS / (2 * math.log(2))
    collision_prob = (
        relative_step * load_a * load_b / load**2 * (1 - F.exp(-load) * (1 + load))
    )
    matches = (
        count_where(match_flags, lambda is_match: is_match) - REGISTERS * collision_prob
    )
    return F.greatest(matches, F.lit(0)) / _count_occupied_registers(left, right)


def _bit_signature() -> Column:
    """Pack a few bits of each of the ``registers``, plus the parity of ``shingles`` by residue."""
    register_words = (
        f"""aggregate(slice(registers, {1 + 64 * word}, 64), 0L,
            (bits, r) -> shiftleft(bits, 1) | bigint({predicate})) AS r{word}_{plane}"""
        for word in range(_REGISTER_WORDS)
        for plane, predicate in enumerate(_REGISTER_BITS)
    )
    parity_words = (
        f"""aggregate(filter(shingles, s -> pmod(shiftright(s, 6), {_PARITY_WORDS}) = {word}), 0L,
            (bits, s) -> bits ^ shiftleft(1L, int(s & 63))) AS p{word}"""
        for word in range(_PARITY_WORDS)
    )
    return F.struct(*map(F.expr, [*register_words, *parity_words]))


def _passes_signature_filter(similarity: SimilarityConfig) -> Column:
    """Return false only if sets ``a`` and ``b`` would fail the estimated or exact Jaccard check.

    Differing signature bits imply differing registers, and each differing parity bit implies a
    shingle that is in only one of the sets (Sandes, Teodoro and Melo, "Bitmap filter", 2017).
    """

    def count_diff_bits(*words: str) -> Column:
        return F.bit_count(
            F.expr(" | ".join(f"(a.outline.{w} ^ b.outline.{w})" for w in words))
        )

    words = range(_REGISTER_WORDS)
    planes = range(len(_REGISTER_BITS))
    occupied = sum(
        F.expr(f"bit_count(a.outline.r{w}_0 | b.outline.r{w}_0)") for w in words
    )
    mismatches = sum(
        count_diff_bits(*(f"r{word}_{plane}" for plane in planes)) for word in words
    )
    threshold = similarity.percent / 100
    total_size = F.expr("a.size + b.size")
    std_error = F.sqrt(threshold * (1 - threshold) * occupied)
    parity_distance = sum(count_diff_bits(f"p{word}") for word in range(_PARITY_WORDS))
    passes_parity = parity_distance <= total_size - 2 * similarity.least_overlap(
        total_size
    )
    return passes_parity & (
        mismatches <= (1 - threshold) * occupied + _ESTIMATE_MARGIN * std_error
    )


def _with_labels(df: DataFrame, labels: DataFrame, node_col: str = "node") -> DataFrame:
    """Add the ``label`` of the node in ``node_col``, defaulting to the node's own id."""
    joined = df.join(labels.toDF(node_col, "label"), node_col, "left")
    return joined.withColumn("label", F.coalesce("label", node_col))


def _filter_multi_label_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key has more than one distinct label, and add the key's ``row_count``."""
    key_stats = df.groupBy(key).agg(
        F.expr("min(label) != max(label) AS spans"), F.count("*").alias("row_count")
    )
    return join_summary(
        df, key_stats.where("spans").drop("spans"), [key], has_counts=True
    )


@dataclass(frozen=True)
class _ComponentFinder:
    """The steps of one deduplication run. Nodes sharing a ``label`` are known to be connected."""

    texts: DataFrame
    similarity: SimilarityConfig
    stage: Stage

    def groups(self) -> DataFrame:
        """Return each row's ``doc`` key, shingle set ``size`` and its component's ``first`` key."""
        sketches = self._described(self.texts, f"digest binary, {_SKETCH_SCHEMA}")
        nodes = self.stage(
            sketches.where("size > 0")
            .groupBy("digest")
            .agg(
                *map(
                    F.expr,
                    [
                        "min(doc) doc",
                        "first(registers) registers",
                        "count(*) row_count",
                    ],
                )
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        labelled = self._with_components(nodes)
        agg_exprs = F.min("doc").alias("first"), F.sum("row_count").alias("docs")
        canonical = labelled.groupBy("label").agg(*agg_exprs).where("docs > 1")
        by_digest = join_summary(labelled, canonical, ["label"]).select(
            "digest", "first", "row_count"
        )
        doc_digests = sketches.drop("registers")
        joined = join_summary(
            doc_digests, by_digest, ["digest"], "left", has_counts=True
        )
        return joined.selectExpr("doc", "size", "coalesce(first, doc) AS first")

    def _described(self, texts: DataFrame, fields_ddl: str) -> DataFrame:
        schema = StructType(
            [*texts.drop("text").schema, *StructType.fromDDL(fields_ddl)]
        )
        shingle_size = self.similarity.shingle_words
        sketch_batches = partial(
            describe_texts, width=shingle_size, columns=schema.names
        )
        return self.stage(texts.mapInArrow(sketch_batches, schema))

    def _with_components(self, nodes: DataFrame) -> DataFrame:
        """Assign the same ``label`` to all nodes in a connected component."""
        members = self._bucket_members(nodes)
        sets = self._full_sets(nodes, members)
        pivot_pairs = sets.selectExpr("*", "explode(pivots) pivot").selectExpr(
            "*", "pivot.node other"
        )
        pivot_matches = self.stage(
            self._confirmed(pivot_pairs, sets)
            .groupBy("node")
            .agg(
                F.max("pivot")["node"].alias("hub"),
                F.collect_list("other").alias("others"),
            )
        )
        hubs = pivot_matches.select("node", "hub")
        labels = prepare_join_side(
            _with_labels(hubs, hubs, "hub").select("node", "label")
        )

        unresolved = _filter_multi_label_keys(
            _with_labels(members.where("node != pivot.node"), labels), "bucket"
        )
        candidate_pairs = self._remaining_pairs(self._prefixes(sets, unresolved), sets)
        prefix_matches = self._confirmed(
            sets.join(prepare_join_side(candidate_pairs), "node"), sets
        )
        edges = prefix_matches.select("node", "other").union(
            pivot_matches.select("node", F.explode("others"))
        )
        src_labelled = _with_labels(edges, labels).selectExpr("label AS a", "other")
        label_edges = _with_labels(src_labelled, labels, "other").selectExpr(
            "a", "label AS b"
        )
        labelled = _with_labels(nodes.drop("registers"), labels).withColumnRenamed(
            "label", "star"
        )
        return _with_labels(
            labelled, prepare_join_side(connected_components(label_edges)), "star"
        )

    def _bucket_members(self, nodes: DataFrame) -> DataFrame:
        """Return each ``node`` in each multi-node ``bucket``, with the ``pivot`` to compare it to.

        A node's ``centrality`` is the sum of its bucket sizes, so it is highest for the original
        text that the others were copied from.
        """
        band_size = self.similarity.band_registers
        band_starts = (
            f"explode(sequence(1, {REGISTERS - band_size + 1}, {band_size})) AS first"
        )
        bucket_expr = f"xxhash64(first, slice(registers, first, {band_size})) AS bucket"
        banded = nodes.selectExpr("*", band_starts).selectExpr("node", bucket_expr)
        bucket_sizes = banded.groupBy("bucket").agg(F.count("*").alias("row_count"))
        members = self.stage(
            join_summary(
                banded, bucket_sizes.where("row_count > 1"), ["bucket"], has_counts=True
            )
            .withColumn(
                "centrality", F.sum("row_count").over(Window.partitionBy("node"))
            )
            .drop("row_count")
        )
        most_central = F.max(F.struct("centrality", "node")).alias("pivot")
        pivots = members.groupBy("bucket").agg(
            most_central, F.count("*").alias("row_count")
        )
        return join_summary(members, pivots, ["bucket"], has_counts=True).drop(
            "row_count"
        )

    def _full_sets(self, nodes: DataFrame, members: DataFrame) -> DataFrame:
        """Return the sketch, ``shingles`` and ``pivots`` of each ``node`` that shares a bucket."""
        pivots = F.expr("collect_set(if(node = pivot.node, NULL, pivot)) AS pivots")
        candidates = nodes.select("node", "doc").join(
            members.groupBy("node").agg(pivots), "node"
        )
        texts = (
            self.texts.join(prepare_join_side(candidates), "doc")
            .drop("doc")
            .dropDuplicates(["node"])
        )
        return self._described(texts, f"{_SKETCH_SCHEMA}, shingles array<bigint>")

    def _confirmed(self, candidates: DataFrame, sets: DataFrame) -> DataFrame:
        """Keep candidates matching node ``other``, intersecting sets only if the estimate passes."""
        set_struct = F.struct("size", "registers", "shingles")
        left, right = F.col("first"), F.col("second")
        threshold = self.similarity.percent / 100
        std_error = F.sqrt(
            threshold * (1 - threshold) / _count_occupied_registers(left, right)
        )
        passes_estimate = (
            estimated_jaccard(left, right) >= threshold - _ESTIMATE_MARGIN * std_error
        )
        overlap = F.size(F.array_intersect(left["shingles"], right["shingles"]))
        is_match = overlap >= self.similarity.least_overlap(
            left["size"] + right["size"]
        )
        return (
            SaltedTable(candidates, ["other"])
            .join(sets.select(F.col("node").alias("other"), set_struct.alias("second")))
            .withColumn("first", set_struct)
            .where(F.when(passes_estimate, is_match))
        )

    def _prefixes(self, sets: DataFrame, unresolved: DataFrame) -> DataFrame:
        """Return each node's rarest shingles shared with other labels; a match must share one.

        ``overlap`` is an upper bound on the overlap with any node that shares no rarer shingle.
        """
        nodes = prepare_join_side(
            unresolved.select("node", "label", "centrality").distinct()
        )
        shingles = sets.join(nodes, "node").select(
            *nodes.columns, "size", F.explode_outer("shingles").alias("shingle")
        )
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("row_count"), "shingle"
        )
        return self.stage(
            _filter_multi_label_keys(shingles, "shingle")
            .withColumn("overlap", F.row_number().over(frequency_window).cast("bigint"))
            .where(f"100 * overlap >= {self.similarity.percent} * size")
        )

    def _remaining_pairs(self, prefixes: DataFrame, sets: DataFrame) -> DataFrame:
        """Generate candidate pairs for the nodes outside each shingle's main label."""
        spark = sets.sparkSession
        min_overlap = self.similarity.least_overlap
        shingle_stats = prefixes.groupBy("shingle").agg(
            F.min("size").alias("smallest"),
            F.max_by("label", "centrality").alias("main"),
        )
        candidates = self.stage(
            join_summary(prefixes, shingle_stats, ["shingle"])
            .where(F.col("overlap") >= min_overlap(F.expr("size + smallest")))
            .selectExpr(
                "shingle", "node", "label", "size", "overlap", "label = main AS is_main"
            )
        )
        count_exprs = F.count("*").alias("row_count"), F.expr(
            "count_if(NOT is_main) AS outsiders"
        )
        shared_shingles, (total_rows,) = materialize_with_metrics(
            candidates.groupBy("shingle")
            .agg(*count_exprs)
            .where("outsiders > 0 AND row_count > 1"),
            "nvl(sum(row_count), 0)",
        )
        # Cap tiles at one task's share of rows so even a single hot shingle spreads over all tasks.
        tile_rows = min(
            TILE_ROWS.of(spark), 1 + total_rows // shuffle_partition_count(spark)
        )
        shared_shingles = shared_shingles.selectExpr(
            "*",
            f"ceil(outsiders / {tile_rows}) a_tiles",
            f"ceil(row_count / {tile_rows}) b_tiles",
        )
        candidate_sets = sets.join(
            prepare_join_side(candidates.select("node").distinct()), "node"
        )
        members = join_summary(
            candidates, shared_shingles, ["shingle"], has_counts=True
        ).join(
            prepare_join_side(
                candidate_sets.select("node", _bit_signature().alias("outline"))
            ),
            "node",
        )

        def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
            tiled = df.selectExpr(
                "shingle",
                f"pmod(xxhash64(node), {side}_tiles) AS {side}_tile",
                f"explode(sequence(0, {other_side}_tiles - 1)) AS {other_side}_tile",
                f"struct(node, label, size, overlap, is_main, outline) AS {side}",
            )
            return tiled.repartition(shuffle_partition_count(spark), *_TILE_JOIN_KEY)

        return (
            assign_tiles(members.where("NOT is_main"), "a", "b")
            .join(assign_tiles(members, "b", "a").hint("merge"), _TILE_JOIN_KEY)
            .where("b.is_main OR a.label < b.label")
            .where(
                F.least("a.overlap", "b.overlap")
                >= min_overlap(F.expr("a.size + b.size"))
            )
            .where(_passes_signature_filter(self.similarity))
            .selectExpr("a.node AS node", "b.node AS other")
            .distinct()
        )


def _find_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(document_key(), F.col("text").cast("binary"))
    with staging_area(docs.sparkSession) as stage:
        return staged(_ComponentFinder(texts, similarity, stage).groups())


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Null
    or blank text never matches. Null ids sort last, different texts with the same id are ordered by
    hash, and duplicate rows get the same result. Other columns are ignored.
    """
    return _find_components(docs, similarity).selectExpr(
        "doc.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "doc = first AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unmodified row for each document that `find_near_duplicates` marks as kept."""
    by_document = _find_components(docs, similarity).groupBy(
        "doc", F.expr("doc = first AS kept")
    )
    duplicates = by_document.agg(F.count("*").alias("row_count")).where(
        "NOT kept OR row_count > 1"
    )
    rows = wrap_rows(docs, document_key())
    unique_rows = join_summary(rows, duplicates, ["doc"], "left_anti", has_counts=True)
    repeated_rows = join_summary(
        rows, duplicates.where("kept"), ["doc"], "left_semi", has_counts=True
    )
    return unwrap_rows(unique_rows.unionByName(repeated_rows.dropDuplicates(["doc"])))
