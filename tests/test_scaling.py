"""Test the skew-handling utilities against simple reference implementations."""

import itertools
import math
import random
import statistics
from collections import Counter
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from markbook.scaling import graph, joins, ranking, scratch
from markbook.scaling.partitioning import range_partition_and_sort
from markbook.schema import BIGINT, DOUBLE, build_schema
from markbook.session import run_concurrently, temporary_setting
from markbook.settings import HOT_KEY_ROWS
from markbook.sources.folder import Folder
from tests.support import assert_same_rows, collect_sorted_rows, table

pytestmark = pytest.mark.usefixtures("spark")


def make_key_value_df(pairs):
    rows = ({"key": key, "value": value} for key, value in pairs)
    return table(build_schema(["key", "value"], value=DOUBLE), rows)


def skewed_pairs(values, count=400):
    rng = random.Random(1)
    keys = ["hot"] * 5 + ["a", "b", None]
    return [(rng.choice(keys), rng.choice(values)) for _ in range(count)]


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("either_scale")
def test_group_rank_matches_window_rank():
    clustered_values = [10 + step / 1000 for step in range(40)]
    edge_cases = [None, math.inf, -math.inf, 0.0, -0.0, 5e-324, 1e308, -1e308, -7.5]
    df = make_key_value_df(skewed_pairs(clustered_values + edge_cases))
    window_rank = F.rank().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("value"))
    )
    ranked_df = ranking.with_group_rank(df, ["key"], F.col("value"), "rank")
    assert_same_rows(ranked_df, df.withColumn("rank", window_rank))


def test_quantiles_and_top_values_are_exact():
    pairs = skewed_pairs([float(score) for score in range(900, 1000, 3)], count=101)
    groups = {key: sorted(value for k, value in pairs if k == key) for key, _ in pairs}
    positions = ranking.value_positions(
        make_key_value_df(pairs), ["key"], "value"
    ).groupBy("key")
    quartiles = (
        ranking.quantile("value", probability) for probability in (0.25, 0.5, 0.75)
    )
    assert_same_rows(
        positions.agg(
            ranking.value_at("value", 3), ranking.value_at("value", 999), *quartiles
        ),
        [
            (k, v[2], None, *statistics.quantiles(v, method="inclusive"))
            for k, v in groups.items()
        ],
    )
    assert_same_rows(
        ranking.top_values_per_group(
            make_key_value_df([*pairs, ("none", None)]), ["key"], "value", 5
        ),
        [("none", 1, []), *((k, len(v), v[::-1][:5]) for k, v in groups.items())],
    )


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_summary_join_matches_null_safe_join(how):
    df = make_key_value_df(skewed_pairs([1.0, 2.0]))
    summary_df = make_key_value_df([("hot", 7.0), (None, 8.0), ("unused", 9.0)]).toDF(
        "key", "extra"
    )
    joined_df = joins.join_summary(df, summary_df, ["key"], how)
    assert_same_rows(joined_df, joins.null_safe_join(df, summary_df, ["key"], how))


def test_row_numbers_are_consecutive_across_partitions_and_ties():
    pairs = skewed_pairs([1.0, 2.0, 3.0])
    numbered_df = ranking.with_row_number(
        make_key_value_df(pairs), [F.desc("value")], "number"
    )
    expected = enumerate(sorted((value for _, value in pairs), reverse=True), start=1)
    assert_same_rows(numbered_df.select("number", "value"), expected)


def test_duplicate_rows_do_not_skew_partitions(spark):
    df = spark.range(0, 9000, 1, 16).selectExpr("if(id % 2 = 0, -1, id) AS key")
    with (
        temporary_setting(spark, HOT_KEY_ROWS.name, "100"),
        temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        temporary_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        summary_df = scratch.materialize(df.distinct())
        assert (
            largest_partition_fraction(joins.null_safe_join(df, summary_df, ["key"]))
            > 0.5
        )
        assert (
            largest_partition_fraction(joins.SaltedTable(df, ["key"]).join(summary_df))
            < 0.3
        )
        assert (
            largest_partition_fraction(range_partition_and_sort(df, [], F.col("key")))
            < 0.3
        )


def test_salting_distributes_hot_key_from_single_input_partition(spark):
    df = spark.range(0, 9000, 1, 1).selectExpr("'hot' AS key", "id")
    with temporary_setting(spark, HOT_KEY_ROWS.name, "100"):
        assert (
            largest_partition_fraction(joins.SaltedTable(df, ["key"]).clustered()) < 0.3
        )


@pytest.mark.usefixtures("either_scale")
def test_tiled_join_returns_each_matching_pair_once():
    members = [
        (key, float(i)) for i, (key, _) in enumerate(skewed_pairs([0], count=40))
    ]
    pairs_df = joins.find_matching_pairs(
        make_key_value_df(members), ["key"], F.expr("a_value < b_value")
    )
    expected = [
        (a[0], a[1], b[1])
        for a, b in itertools.combinations(members, 2)
        if a[0] == b[0]
    ]
    assert_same_rows(pairs_df, expected)


def make_edges_df(edges):
    return table(
        build_schema("ab", a=BIGINT, b=BIGINT), ({"a": a, "b": b} for a, b in edges)
    )


def test_connected_components_of_long_chain_star_and_pair():
    chain = [(node, node + 1) for node in range(199)]
    star = [(1000, leaf) for leaf in range(1001, 1100)]
    labels = collect_sorted_rows(
        graph.connected_components(make_edges_df([*chain, *star, (2001, 2000)] * 2))
    )
    sizes = Counter((node // 1000, component) for node, component in labels)
    assert sorted(sizes.values()) == [2, 100, 200]
    assert len({component for _, component in sizes}) == 3
    assert graph.connected_components(make_edges_df([])).isEmpty()


def make_stub_session(settings: dict[str, str]):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_folder_uses_configured_checkpoint_dir():
    session = make_stub_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch.new_scratch_folder(session, "job").startswith("hdfs:///shared/job-")


def test_checkpoint_root_falls_back_to_sql_warehouse_dir(spark, tmp_path):
    session = make_stub_session({"spark.sql.warehouse.dir": str(tmp_path)})
    session.sparkContext._jvm, session.sparkContext._jsc = spark._jvm, spark._jsc
    assert scratch.checkpoint_root(session).startswith(f"{tmp_path}/scratch/")


def test_metrics_are_collected_during_materialization(spark):
    materialized_df, metrics = scratch.materialize_with_metrics(
        spark.range(5).distinct(), "count(*)", "sum(id)"
    )
    assert metrics == [5, 10] and materialized_df.count() == 5
    assert scratch.materialize_with_metrics(
        materialized_df.where("false"), "count(*)", "sum(id)"
    )[1] == [0, None]


def test_staging_area_deletes_files_on_exit(spark):
    with scratch.staging_area(spark) as stage:
        staged_df = stage(spark.range(10))
        part_file = Folder(spark, staged_df.inputFiles()[0])
        assert staged_df.count() == 10 and part_file.exists()
    assert not part_file.exists()


def test_run_concurrently_waits_for_other_steps_before_raising(spark):
    start_barrier = Barrier(2, timeout=30)
    results = []

    def fail():
        start_barrier.wait()
        raise InterruptedError

    def succeed():
        start_barrier.wait()
        results.append(spark.range(3).count())

    with pytest.raises(InterruptedError):
        run_concurrently(spark, fail, succeed)
    assert results == [3]
