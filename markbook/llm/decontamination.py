"""Detect benchmark contamination in training documents with a positional inverted index.

A *window* is a sequence of consecutive words in a benchmark item. The posting lists of its rarest
terms are shifted by their offsets in the window and intersected, so the long posting lists of its
other terms are never shuffled. The few remaining candidates are then verified word by word.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.llm.arrays import bind, merge_spans, index_range, sum_span_lengths
from markbook.llm.documents import text_or_empty, unwrap_rows, wrap_rows
from markbook.scaling.joins import prepare_join_side, join_summary
from markbook.scaling.scratch import materialize, with_unique_id, staged, staging_area

# Matches anything but ASCII controls, spaces and punctuation. Java tests the ranges in order.
_WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"


@dataclass(frozen=True)
class MatchConfig:
    """Phrase matching settings.

    A window has ``window_words`` words; a shorter item forms a single window. A window matches when
    its words appear in order with at most ``slop`` extra words in between, so 0 requires an exact
    phrase match. ``rarest_terms`` is the number of posting lists intersected per window and affects
    only performance.
    """

    window_words: int = 10
    slop: int = 0
    rarest_terms: int = 2


def _lowercase_ascii(text: Column) -> Column:
    """Lowercase A-Z only. For pure ASCII text, ``lower`` is equivalent and much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def _split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def tokenize_words(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters only."""
    return _split_words(_lowercase_ascii(text))


def _posting_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("doc")


def _explode_postings(docs: DataFrame) -> DataFrame:
    return (
        docs.select(_posting_key(), "text")
        .select(
            "doc", F.posexplode(_split_words(F.col("text"))).alias("position", "word")
        )
        .select(
            F.xxhash64(_lowercase_ascii(F.col("word"))).alias("term"), "doc", "position"
        )
    )


def build_inverted_index(docs: DataFrame) -> DataFrame:
    """Build an inverted index with one (``term``, ``doc``, ``position``) row per word.

    Each task indexes its own partition, so there is no shuffle and no skew from frequent terms.
    Persist the index to reuse it across benchmarks. Terms and documents are hashed; a collision can
    only add a candidate to verify.
    """
    return _explode_postings(docs).sortWithinPartitions("term")


def _build_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each distinct ``window`` with its ``words`` and the ``item_ids`` that contain it."""

    def sliding_windows(words: Column) -> Column:
        n_windows = F.greatest(
            F.size(words) - width + 1, F.least(F.size(words), F.lit(1))
        )
        return F.transform(
            index_range(n_windows), lambda start: F.slice(words, start + 1, width)
        )

    window_words = F.explode(
        bind(tokenize_words(text_or_empty()), sliding_windows)
    ).alias("words")
    by_words = benchmark.select("item_id", window_words).groupBy("words")
    return with_unique_id(
        by_words.agg(F.collect_set("item_id").alias("item_ids")), "window"
    )


def _select_probes(windows: DataFrame, postings: DataFrame, n_probes: int) -> DataFrame:
    """Select each window's ``probes``: ``term`` and ``offset`` of its rarest words, rarest first."""
    terms = windows.select(
        "window", F.posexplode("words").alias("offset", "word")
    ).select("window", "offset", F.xxhash64("word").alias("term"))
    term_counts = (
        postings.groupBy("term").count().join(terms.select("term").distinct(), "term")
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "offset", "term")))
    probes = (
        F.element_at("ranked", F.least(F.lit(i + 1), F.size("ranked")))
        for i in range(n_probes)
    )
    return materialize(
        terms.join(term_counts, "term", "left")
        .groupBy("window")
        .agg(by_frequency.alias("ranked"))
        .where("ranked[0].count IS NOT NULL")
        .select(
            "window",
            F.array(*(probe.dropFields("count") for probe in probes)).alias("probes"),
        )
    )


def _fetch_posting_lists(postings: DataFrame, probes: DataFrame) -> DataFrame:
    """Fetch the posting lists of all probe terms in a single index scan."""
    terms = probes.select(F.explode("probes.term").alias("term")).distinct()
    return postings.join(prepare_join_side(terms), "term", "left_semi")


def _intersect_postings(
    postings: DataFrame, probes: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the (``doc``, ``start``, ``window``) candidates that match all of a window's probes."""

    def expand_by_slop(df: DataFrame) -> DataFrame:
        shifted_position = F.explode(
            F.sequence(F.col("position") - config.slop, "position")
        )
        return df.withColumn("position", shifted_position) if config.slop else df

    rarest_postings = join_summary(
        postings, probes.selectExpr("probes[0].term AS term", "*"), ["term"]
    )
    candidates = expand_by_slop(rarest_postings).selectExpr(
        "*", "position - probes[0].offset AS start"
    )
    for rank in range(1, config.rarest_terms):
        probe = F.col("probes")[rank]
        terms = probes.select(probe["term"].alias("term")).distinct()
        join_keys = {
            "term": probe["term"],
            "position": F.col("start") + probe["offset"],
        }
        probe_postings = expand_by_slop(join_summary(postings, terms, ["term"]))
        candidates = candidates.withColumns(join_keys).join(
            probe_postings, ["doc", "position", "term"], "left_semi"
        )
    return candidates.where("start >= 0").select("doc", "start", "window").distinct()


def _confirmed(candidates: Column, words: Column, slop: int) -> Column:
    """Verify each candidate word by word and keep those that match their entire window."""

    def match_candidate(candidate: Column) -> Column:
        start = candidate["start"]
        window = candidate["words"]

        def consume_word(state: Column, word: Column) -> Column:
            remaining = state["missing"]
            is_expected = word == F.get(window, F.size(window) - remaining)
            next_state = state.withField("end", state["end"] + 1)
            return F.when(remaining == 0, state).otherwise(
                next_state.withField("missing", remaining - is_expected.cast("int"))
            )

        initial_state = F.struct(
            start.alias("start"),
            start.alias("end"),
            F.sort_array(candidate["item_ids"]).alias("item_ids"),
            F.size(window).alias("missing"),
        )
        candidate_words = F.slice(words, start + 1, F.size(window) + slop)
        return F.when(
            F.get(words, start) == window[0],
            F.aggregate(candidate_words, initial_state, consume_word),
        )

    full_matches = F.filter(
        F.transform(candidates, match_candidate), lambda state: state["missing"] == 0
    )
    return F.sort_array(
        F.transform(full_matches, lambda state: state.dropFields("missing"))
    )


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig,
    postings: DataFrame | None,
) -> DataFrame:
    with staging_area(docs.sparkSession) as stage:
        # Sorting shrinks the index, but is not worth the cost when it is queried only once.
        postings = stage(_explode_postings(docs)) if postings is None else postings
        windows = _build_windows(benchmark, config.window_words)
        probes = _select_probes(windows, postings, config.rarest_terms)
        candidates = _intersect_postings(
            stage(_fetch_posting_lists(postings, probes)), probes, config
        )
        candidates_by_doc = staged(
            join_summary(stage(candidates), windows, ["window"])
            .groupBy("doc")
            .agg(F.collect_list(F.struct("start", "words", "item_ids")).alias("places"))
        )
    matches = bind(
        tokenize_words(text_or_empty("row.text")),
        lambda words: _confirmed(F.col("places"), words, config.slop),
    )
    # Force a sort-merge join: the candidates repeat the same few words, so their size on disk is
    # a poor estimate of their broadcast size.
    return (
        wrap_rows(docs, _posting_key())
        .join(candidates_by_doc.hint("merge"), "doc", "left")
        .select(
            "row",
            F.when(F.isnull("places"), F.array()).otherwise(matches).alias("matches"),
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    postings: DataFrame | None = None,
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of ``item_id`` and ``text``.

    Adds ``matches`` (``start`` and ``end`` word offsets, and ``item_ids``), ``n_words``, ``n_hit``
    (words covered by a match), ``item_ids`` and ``contaminated``. ``postings`` is the persisted
    `build_inverted_index` output for these documents; if omitted, an index is built for this call.

    Texts and items that are null or have no words never match. An item with a null id still flags
    a document but is not listed, and duplicate items count once. Each row is checked against its
    own full text, regardless of its id. Other columns are preserved unless an output column has
    the same name.
    """
    matches = F.col("matches")
    return unwrap_rows(
        _with_matches(docs, benchmark, config, postings),
        matches=matches,
        n_words=F.regexp_count(text_or_empty("row.text"), F.lit(_WORD_PATTERN)).cast(
            "bigint"
        ),
        n_hit=sum_span_lengths(merge_spans(matches)),
        item_ids=F.sort_array(F.array_distinct(F.flatten(matches["item_ids"]))),
        contaminated=F.size(matches) > 0,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    postings: DataFrame | None = None,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags and return the rest unchanged."""
    return unwrap_rows(
        _with_matches(docs, benchmark, config, postings).where("size(matches) = 0")
    )
