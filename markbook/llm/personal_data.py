"""Finding and redacting personal data.

Well-formed e-mail and IP addresses, card numbers and international telephone numbers are always
reported. Beyond them, loose generators propose overlapping spans of nine kinds, gradient-boosted
trees judge each by its format and context, and a threshold per kind on the calibrated probability
selects the redactions. Documents are scanned alone and whole, without a shuffle.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from markbook.llm.arrays import bind, find_span_gaps, merge_spans, slice_text
from markbook.llm.documents import text_or_empty, unwrap_rows, wrap_rows
from markbook.llm.kernels.candidates import (
    PII_PREFILTER_PATTERN,
    PII_TYPES,
    SpanFeatures,
    Span,
    extract_features,
    find_strict_spans,
    find_candidate_spans,
)
from markbook.llm.trees import Node, read_tree_nodes
from markbook.scaling.scratch import materialize

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "probability": pa.float64(),
        }
    )
)
_SCORING_BATCH_SIZE = 4096


@dataclass(frozen=True)
class BoostingConfig:
    """How a model is fitted, on at most ``max_candidates`` proposals that a hash picks.

    A quarter of the examples is held out from the trees to calibrate them. There, each kind gets
    the threshold with the best F-measure, in which recall counts ``recall_weight`` times as much as
    precision.
    """

    max_candidates: int = 50_000
    trees: int = 16
    depth: int = 9
    step: float = 0.3
    recall_weight: float = 2.0
    seed: int = 1


@dataclass(frozen=True)
class SpanModel:
    """Weighted ``trees``, the curve from their margin to a probability, and the ``thresholds``.

    A kind without a threshold is never selected, so the empty model finds the fixed forms only.
    """

    trees: Sequence[tuple[float, Sequence[Node]]] = ()
    curve: tuple[Sequence[float], Sequence[float]] = ((0.0,), (0.0,))
    thresholds: Mapping[str, float] | None = None

    def probabilities(self, features: Sequence[SpanFeatures]) -> np.ndarray:
        """The calibrated probability that each proposal is personal data of its kind."""
        inputs = np.array(features, float)
        rows = np.arange(len(features))
        margins = np.zeros(len(features))
        for weight, nodes in self.trees:
            feature, threshold, left, right, prediction = map(np.array, zip(*nodes))
            at = np.zeros(len(features), np.int64)
            while (is_inner := left[at] >= 0).any():
                goes_left = inputs[rows, feature[at]] <= threshold[at]
                at = np.where(is_inner, np.where(goes_left, left[at], right[at]), at)
            margins += weight * prediction[at]
        return np.interp(margins, *self.curve)

    def accepted(self, texts: Mapping[int, str]) -> Iterator[tuple[int, Span, float]]:
        """The key of the text, the span and the probability of each proposal at its threshold."""
        least = self.thresholds or {}
        proposed = (
            (key, span)
            for key, text in texts.items()
            for span in find_candidate_spans(text)
        )
        for chunk in batched(
            (one for one in proposed if one[1].kind in least), _SCORING_BATCH_SIZE
        ):
            judged = self.probabilities(
                [extract_features(texts[key], span) for key, span in chunk]
            )
            for (key, span), probability in zip(chunk, judged.tolist()):
                if probability >= least[span.kind]:
                    yield key, span, probability


def labelled_candidates(examples: DataFrame) -> DataFrame:
    """The ``kind``, ``features`` and ``label`` of each proposal that touches an example's span.

    The label is 1 only for the very span and kind, so the trees also learn where a value ends.
    """

    def propose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (
                    lot,
                    span.kind,
                    float(span == (kind, start, end)),
                    extract_features(text, span),
                )
                for lot, text, kind, start, end in zip(*batch.to_pydict().values())
                for span in find_candidate_spans(text)
                if span.start < end and start < span.end
            ]
            if found:
                *columns, features = map(list, zip(*found))
                names = ["lot", "kind", "label", "features"]
                yield pa.record_batch(
                    [*columns, np.array(features, float).tolist()], names
                )

    usable = examples.dropna(subset=["text", "start", "end"]).selectExpr(
        "xxhash64(text) AS lot", "make_valid_utf8(text) AS text", "kind", "start", "end"
    )
    return usable.mapInArrow(
        propose, "lot long, kind string, label double, features array<double>"
    )


def _select_thresholds(calibrated: DataFrame, recall_weight: float) -> dict[str, float]:
    """For each kind with a true span, the ``probability`` from which the F-measure is highest.

    A threshold lies halfway to the next lower probability, as any between the two does as well.
    """
    of_kind = Window.partitionBy("kind")
    at_or_above = of_kind.orderBy(F.desc("probability"))
    hits = F.sum("hits").over(at_or_above)
    selected = F.sum("proposals").over(at_or_above)
    merit = hits / (recall_weight**2 * F.sum("hits").over(of_kind) + selected)
    halfway = (
        F.col("probability") + F.lead("probability", default=0.0).over(at_or_above)
    ) / 2
    best = (
        calibrated.groupBy("kind", "probability")
        .agg(F.sum("label").alias("hits"), F.count("*").alias("proposals"))
        .withColumns({"merit": merit, "threshold": halfway})
        .where("merit > 0")
        .groupBy("kind")
        .agg(F.max(F.struct("merit", "threshold"))["threshold"])
    )
    return dict(best.collect())


def fit_span_model(
    examples: DataFrame, boosting: BoostingConfig = BoostingConfig()
) -> SpanModel:
    """Learn from rows of ``text``, ``start``, ``end`` and ``kind``, which is null if harmless.

    The rows may be reviewed spans, `personal_examples.planted_examples`, or both. Those without a
    text or a place are passed over, and repeated ones weigh more. Too few examples to both fit and
    calibrate give the empty model.
    """
    sample = materialize(
        labelled_candidates(examples)
        .orderBy("lot", "features")
        .limit(boosting.max_candidates)
    ).withColumn("features", array_to_vector("features"))
    is_held_out = F.pmod("lot", F.lit(4)) == 0
    shown = sample.where(~is_held_out)
    held_out = sample.where(is_held_out)
    if shown.isEmpty() or held_out.isEmpty():
        return SpanModel()
    boosted = GBTClassifier(
        maxIter=boosting.trees,
        maxDepth=boosting.depth,
        stepSize=boosting.step,
        minInstancesPerNode=5,
        seed=boosting.seed,
    ).fit(shown)
    margin = vector_to_array("rawPrediction")[1].alias("margin")
    judged = materialize(boosted.transform(held_out).select("kind", "label", margin))
    calibration = IsotonicRegression(
        featuresCol="margin", predictionCol="probability"
    ).fit(judged)
    return SpanModel(
        list(zip(boosted.treeWeights, read_tree_nodes(examples.sparkSession, boosted))),
        (calibration.boundaries.toArray(), calibration.predictions.toArray()),
        _select_thresholds(calibration.transform(judged), boosting.recall_weight),
    )


def select_spans(text: str, accepted: Iterable[tuple[Span, float]]) -> list[tuple]:
    """All fixed forms, and the accepted spans that add to them, by start and then by kind.

    Of accepted spans that overlap, the likelier one stays, and then the longer one.
    """
    free, fixed, chosen = b"\0", b"\1", b"\2"
    marks, findings = bytearray(len(text)), []
    for span in find_strict_spans(text):
        marks[span.start : span.end] = fixed * (span.end - span.start)
        findings.append((*span, None))
    for span, probability in sorted(
        accepted, key=lambda one: (-one[1], one[0].start - one[0].end)
    ):
        under = marks[span.start : span.end]
        if free in under and chosen not in under:
            marks[span.start : span.end] = chosen * len(under)
            findings.append((*span, probability))
    return sorted(
        findings,
        key=lambda finding: (finding[1], PII_TYPES.index(finding[0]), finding[2]),
    )


def _scan_documents(docs: DataFrame, model: SpanModel) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan(batch: pa.Array) -> pa.Array:
        rows = pc.indices_nonzero(
            pc.match_substring_regex(batch, PII_PREFILTER_PATTERN)
        )
        texts = dict(zip(rows.to_pylist(), batch.take(rows).to_pylist()))
        accepted: dict[int, list] = {row: [] for row in texts}
        for row, span, probability in model.accepted(texts):
            accepted[row].append((span, probability))
        findings = {
            row: select_spans(text, accepted[row]) for row, text in texts.items()
        }
        return pa.array(
            [findings.get(row, []) for row in range(len(batch))], _FINDINGS_TYPE
        )

    # As a generator, the scan runs once even if the caller filters on its findings.
    findings = scan(F.make_valid_utf8(text_or_empty()))
    return wrap_rows(docs, F.explode(F.array(findings)).alias("findings"))


def find_personal_data(docs: DataFrame, model: SpanModel = SpanModel()) -> DataFrame:
    """Add ``personal_data``: the ``kind``, ``start``, ``end`` and ``probability`` of each finding.

    Places count code points. The fixed forms have no probability, and those of different kinds may
    overlap. A null or empty text has no findings, a long one is scanned whole, and ids play no
    part, so repeated rows get the same result. Other columns pass through unless the result
    replaces them.
    """
    return unwrap_rows(_scan_documents(docs, model), personal_data=F.col("findings"))


def redact_personal_data(
    docs: DataFrame, model: SpanModel = SpanModel(), mask: str = "[PERSONAL]"
) -> DataFrame:
    """Replace in ``text`` each run of characters that `find_personal_data` reports.

    In ``mask``, ``{kind}`` stands for the kind of a run's first finding, so that a model can still
    learn what belongs there. Rows without a finding, those with a null text too, stay exactly as
    they are.
    """
    text = F.make_valid_utf8(F.col("row.text"))
    findings = F.col("findings")

    def masks(ends: Column) -> Column:
        opening = F.filter(
            findings, lambda one, i: (i == 0) | (F.get(ends, i - 1) < one.start)
        )
        return F.transform(
            opening, lambda one: F.replace(F.lit(mask), F.lit("{kind}"), one.kind)
        )

    def masked(hidden: Column) -> Column:
        kept = slice_text(text, find_span_gaps(hidden, F.length(text)))
        stand_ins = bind(F.sort_array(findings["end"]), masks)
        return F.array_join(
            F.zip_with(kept, stand_ins, lambda a, b: F.concat_ws("", a, b)), ""
        )

    redacted = F.when(F.size(findings) > 0, bind(merge_spans(findings), masked))
    return unwrap_rows(
        _scan_documents(docs, model), text=redacted.otherwise(F.col("row.text"))
    )
