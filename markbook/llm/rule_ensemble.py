"""A quality classifier that is a short, readable list of weighted rules.

The paths of a random forest over text statistics propose the rules, and a lasso logistic regression
weighs them, giving most of them no weight (Friedman and Popescu, "Predictive learning via rule
ensembles", 2008). The rest are compiled into one column expression, so scoring needs no Python, no
model file and no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import inf
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.llm.arrays import bind, count_where
from markbook.llm.documents import text_or_empty, unwrap_rows, wrap_rows
from markbook.llm.line_rules import SENTENCE_END, SYMBOL, WORD
from markbook.llm.trees import Node, read_tree_nodes
from markbook.scaling.scratch import materialize, materialize_with_metrics


def text_statistics(text: Column) -> Column:
    """A struct of the numbers that rules may test. All of them are 0 for an empty text."""

    def ratio(part: Column, whole: Column) -> Column:
        return part / F.greatest(whole, F.lit(1))

    def share(characters: str) -> Column:
        return ratio(F.regexp_count(text, F.lit(characters)), F.length(text))

    def repeats(values: Column) -> Column:
        return ratio(F.size(values) - F.size(F.array_distinct(values)), F.size(values))

    def describe(words: Column, lines: Column) -> Column:
        stutters = F.filter(words, lambda word, index: word == F.get(words, index - 1))
        finished = count_where(
            lines, lambda line: F.right(line, F.lit(3)).rlike(SENTENCE_END)
        )
        return F.struct(
            F.size(words).cast("double").alias("words"),
            ratio(F.length(F.concat_ws("", words)), F.size(words)).alias("word_length"),
            ratio(F.size(words), F.size(lines)).alias("words_per_line"),
            repeats(words).alias("repeated_word_share"),
            ratio(F.size(stutters), F.size(words)).alias("stutter_share"),
            repeats(lines).alias("repeated_line_share"),
            ratio(finished, F.size(lines)).alias("finished_line_share"),
            share(SYMBOL).alias("symbol_share"),
            share(SENTENCE_END).alias("sentence_end_share"),
            share(r"\p{Lu}").alias("capital_share"),
            share("[0-9]").alias("digit_share"),
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return bind(
        all_words, lambda words: bind(all_lines, lambda lines: describe(words, lines))
    )


class Bound(NamedTuple):
    """The condition ``above < statistic <= up_to``."""

    statistic: str
    above: float = -inf
    up_to: float = inf


Rule = tuple[Bound, ...]


def _rule_to_sql(rule: Rule, prefix: str = "") -> str:
    lower = [f"{prefix}{name} > {above}D" for name, above, _ in rule if above > -inf]
    upper = [f"{prefix}{name} <= {up_to}D" for name, _, up_to in rule if up_to < inf]
    return " AND ".join(lower + upper)


def _rule_to_column(rule: Rule) -> Column:
    return F.expr(_rule_to_sql(rule, "statistics."))


@dataclass(frozen=True)
class RuleEnsemble:
    """The log odds of good quality are the intercept plus the weights of the rules that hold."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Compile the rules into the probability of good quality, given a column ``statistics``."""
        terms = (
            _rule_to_column(rule).cast("double") * weight
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        lines = (
            f"{weight:+.3f} if {_rule_to_sql(rule)}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


@dataclass(frozen=True)
class TrainingConfig:
    """How an ensemble is fitted.

    At most ``max_examples`` labelled documents are used, picked by a hash of their id. A greater
    ``lasso`` penalty leaves fewer rules. Each example is shown with its statistics lowered and
    raised by the share ``margin``, so that a rule gains nothing from separating by a hair.
    """

    max_examples: int = 20_000
    trees: int = 12
    depth: int = 4
    lasso: float = 0.002
    margin: float = 0.05
    seed: int = 1


def _sample_examples(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    """The ``label`` and ``statistics`` of a bounded sample, in an order that the data fixes."""
    lot = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(training.seed)), 1) / 2.0**63
    pick = [lot, "label"]
    usable = labels.where("label IN (0, 1)").select(
        "doc_id", F.col("label").cast("double")
    )
    with_text = usable.distinct().join(docs.select("doc_id").distinct(), "doc_id")
    present, (count,) = materialize_with_metrics(with_text, "count(*)")
    # Only about twice as many labels as are wanted reach the task that picks the lowest lots.
    likely = present.where(lot * count <= 2 * training.max_examples)
    chosen = F.broadcast(likely.orderBy(*pick).limit(training.max_examples))
    described = (
        docs.select("doc_id", "text")
        .join(chosen, "doc_id")
        .select("doc_id", "label", text_statistics(text_or_empty()).alias("statistics"))
        .distinct()
    )
    return materialize(
        described.orderBy(*pick, "statistics").limit(training.max_examples)
    )


def tree_paths(
    nodes: Sequence[Node], statistics: Sequence[str], at: int = 0, so_far: Rule = ()
) -> Iterator[Rule]:
    """The rule that leads to each node below node ``at`` of a tree."""
    node = nodes[at]
    if node.is_leaf:
        return
    name = statistics[node.feature]
    bounds = {bound.statistic: bound for bound in so_far}
    for child, side in ((node.left, "up_to"), (node.right, "above")):
        narrowed = bounds.get(name, Bound(name))._replace(**{side: node.threshold})
        rule = tuple(sorted((bounds | {name: narrowed}).values()))
        yield rule
        yield from tree_paths(nodes, statistics, child, rule)


def fit_rule_ensemble(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> RuleEnsemble:
    """Learn rules from the texts whose ``doc_id`` has a ``label`` of 1 (good) or 0 in ``labels``.

    Null ids and labels are passed over and repeated rows count once. An id with both labels is an
    example of each. Without a bad example there is no ground to reject anything, so every text
    scores 1; with only bad ones every text scores 0.
    """
    examples = _sample_examples(docs, labels, training)
    worst, best = examples.agg(F.min("label"), F.max("label")).first()
    if worst == best:
        return RuleEnsemble(-inf if best == 0 else inf, {})

    statistics = F.col("statistics")
    names = examples.schema["statistics"].dataType.names
    shifted = (
        F.struct(*((factor * statistics[name]).alias(name) for name in names))
        for factor in (1 - training.margin, 1 + training.margin)
    )
    shown = examples.withColumn("statistics", F.explode(F.array(*shifted)))

    def design(inputs: Iterable[Column]) -> DataFrame:
        features = array_to_vector(F.array(*(value.cast("double") for value in inputs)))
        return shown.select("label", features.alias("features"))

    forest = RandomForestClassifier(
        numTrees=training.trees,
        maxDepth=training.depth,
        maxBins=256,
        seed=training.seed,
    ).fit(design(statistics[name] for name in names))
    trees = read_tree_nodes(docs.sparkSession, forest)
    rules = sorted({rule for nodes in trees for rule in tree_paths(nodes, names)})
    lasso = LogisticRegression(regParam=training.lasso, elasticNetParam=1.0, maxIter=60)
    fitted = lasso.fit(design([_rule_to_column(rule) for rule in rules] or [F.lit(0)]))
    weights = zip(rules, fitted.coefficients.toArray().tolist())
    return RuleEnsemble(
        fitted.intercept, {rule: weight for rule, weight in weights if weight}
    )


def _score_documents(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    # As a generator, the statistics are computed once however many rules and filters use them.
    statistics = F.explode(F.array(text_statistics(text_or_empty()))).alias(
        "statistics"
    )
    return wrap_rows(docs, statistics).withColumn("score", ensemble.score())


def score_quality(
    docs: DataFrame, ensemble: RuleEnsemble, threshold: float = 0.7
) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``: 1 from ``threshold`` upwards, else 0.

    The score depends on the whole text and on nothing else; a null text scores as an empty one.
    Other columns pass through unless a result replaces them.
    """
    score = F.col("score")
    predicted = (score >= threshold).cast("int")
    return unwrap_rows(
        _score_documents(docs, ensemble), score=score, predicted=predicted
    )


def drop_low_quality(
    docs: DataFrame, ensemble: RuleEnsemble, threshold: float = 0.7
) -> DataFrame:
    """Keep, unchanged, the rows that `score_quality` predicts to be good."""
    return unwrap_rows(
        _score_documents(docs, ensemble).where(F.col("score") >= threshold)
    )
