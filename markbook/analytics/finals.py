"""Win and medal probabilities for a hypothetical final between a season's top athletes.

Each athlete's result is drawn from their own marks, and the probabilities are computed without
simulation. Every mark gets a uniform tiebreaker (``lot``) between 0 and 1. Conditional on a mark
and tiebreaker, each rival independently finishes behind with a known probability. The probability
that at most two finish ahead follows from a few sums over the rivals. These change only at the
rivals' own marks, so they can be computed as running sums. The result is a polynomial in the
tiebreaker, which is integrated by Gaussian quadrature. This avoids a pairwise join of athletes.
"""

from numpy.polynomial.legendre import leggauss
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.analytics.rankings import SCORING_PLACES, SEASON_EVENT_KEY
from markbook.functions.disciplines import mark_sort_key
from markbook.scaling.joins import join_summary
from markbook.scaling.scratch import materialize, staged

_FINALIST_KEY = [*SEASON_EVENT_KEY, "competitor", "dob"]
_MARK_KEY = ["final", "merit"]
# Quadrature with n nodes is exact for up to 2n athletes tied on the same mark.
_QUADRATURE_NODES = 8

# A rival's contribution to each sum, given their probability of finishing behind. Rivals certain to
# finish ahead have infinite odds, so they are counted separately in "sure".
_TERM_TEMPLATES = {
    "sure": "int({behind} = 0)",
    "log": "if({behind} = 0, 0, ln({behind}))",
    "odds": "if({behind} = 0, 0, 1 / {behind} - 1)",
    "squares": "if({behind} = 0, 0, pow(1 / {behind} - 1, 2))",
}
_WIN_PROBABILITY_SQL = "if(sure = 0, exp(log), 0)"
_MEDAL_PROBABILITY_SQL = """
    exp(log) * CASE sure WHEN 0 THEN 1 + odds + (odds * odds - squares) / 2
                         WHEN 1 THEN 1 + odds
                         WHEN 2 THEN 1
                         ELSE 0 END
"""


def _build_term(name: str, prob_behind_sql: str) -> Column:
    return F.expr(_TERM_TEMPLATES[name].format(behind=prob_behind_sql))


def _select_finalists(marks_df: DataFrame, places: int) -> DataFrame:
    """Select athletes ranked in the top ``places`` and assign ``finalist`` and ``final`` IDs."""
    event_window = Window.partitionBy(*SEASON_EVENT_KEY)
    return materialize(
        marks_df.groupBy(*_FINALIST_KEY)
        .agg(F.min("merit").alias("best"), F.sum("count").alias("performances"))
        .withColumn("place", F.rank().over(event_window.orderBy("best")))
        .where(F.col("place") <= places)
        .withColumn("finalist", F.monotonically_increasing_id())
        .withColumn("final", F.min("finalist").over(event_window))
        .withColumn("finalists", F.count("*").over(event_window))
    )


def _build_tiebreak_nodes(tie_count: Column) -> Column:
    """Build an array of quadrature nodes, each with a tiebreaker ``lot`` and a ``weight``.

    With many ties, the integrand is concentrated near 0. In that case the range is repeatedly
    bisected towards 0, and each subinterval gets its own nodes.
    """
    num_intervals = F.when(tie_count <= 2 * _QUADRATURE_NODES, 1).otherwise(
        F.ceil(F.log2(tie_count))
    )

    def build_interval_nodes(interval_index: Column) -> Column:
        upper = F.pow(0.5, interval_index - 1)
        width = F.when(interval_index == num_intervals, upper).otherwise(upper / 2)
        return F.array(
            *(
                F.struct(
                    (upper - width * (1 + x) / 2).alias("lot"),
                    (width * w / 2).alias("weight"),
                )
                for x, w in zip(
                    *(values.tolist() for values in leggauss(_QUADRATURE_NODES))
                )
            )
        )

    return F.flatten(
        F.transform(F.sequence(F.lit(1), num_intervals), build_interval_nodes)
    )


def compute_medal_probabilities(
    valid_df: DataFrame, places: int = SCORING_PLACES
) -> DataFrame:
    """Compute each finalist's probability of winning and of finishing in the top three.

    A final consists of the top ``places`` athletes of a season and event, including ties. Each
    result is drawn uniformly from the athlete's wind-legal marks that season, and ties are broken
    at random.
    """
    sort_key = mark_sort_key().alias("merit")
    marks_df = staged(
        valid_df.where("wind_legal").groupBy(*_FINALIST_KEY, sort_key).count()
    )
    finalists_df = _select_finalists(marks_df, places)
    cumulative_count = F.sum("count").over(
        Window.partitionBy("finalist").orderBy("merit")
    )
    mark_distribution_df = materialize(
        join_summary(marks_df, finalists_df, _FINALIST_KEY).select(
            "finalist",
            *_MARK_KEY,
            F.expr("count / performances AS equal"),
            (1 - cumulative_count / F.col("performances")).alias("worse"),
        )
    )
    term_deltas = (
        F.sum(_build_term(n, "worse") - _build_term(n, "(worse + equal)")).alias(n)
        for n in _TERM_TEMPLATES
    )
    cumulative_window = Window.partitionBy("final").orderBy("merit")
    cumulative_terms_df = (
        mark_distribution_df.groupBy(*_MARK_KEY)
        .agg(F.count("*").alias("ties"), *term_deltas)
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in _TERM_TEMPLATES}
        )
    )

    def sum_rival_terms(name: str) -> Column:
        node_term = _build_term(name, "(worse + equal * (1 - lot))")
        tie_adjustment = F.sum(node_term - _build_term(name, "worse")).over(
            Window.partitionBy(*_MARK_KEY, "lot")
        )
        return F.col(name) + tie_adjustment - node_term

    def integrate_probability(conditional_prob_sql: str) -> Column:
        return F.expr(f"least(sum(equal * weight * ({conditional_prob_sql})), 1)")

    probabilities_df = (
        mark_distribution_df.join(cumulative_terms_df, _MARK_KEY)
        .select("*", F.inline(_build_tiebreak_nodes(F.col("ties"))))
        .withColumns({name: sum_rival_terms(name) for name in _TERM_TEMPLATES})
        .groupBy("finalist")
        .agg(
            integrate_probability(_WIN_PROBABILITY_SQL).alias("win_chance"),
            integrate_probability(_MEDAL_PROBABILITY_SQL).alias("medal_chance"),
        )
    )
    return finalists_df.join(probabilities_df, "finalist").select(
        *_FINALIST_KEY,
        "place",
        "performances",
        "finalists",
        "win_chance",
        F.greatest("win_chance", "medal_chance").alias("medal_chance"),
    )
