"""Test that the head-to-head task count scales with the number of athlete pairs."""

from pyspark.sql import functions as F

from markbook.analytics.rivalry import head_to_head
from markbook.session import temporary_setting
from markbook.settings import TASK_ROWS
from tests.support import make_valid_df, collect_sorted_values


def test_pairs_per_partition_are_bounded(spark):
    valid_df = make_valid_df(
        *({"competitor": f"R{i}", "position": str(i)} for i in range(60))
    )
    with temporary_setting(spark, TASK_ROWS.name, "100"):
        partition_sizes = collect_sorted_values(
            head_to_head(valid_df).groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 60 * 59 // 2 and max(partition_sizes) < 150


def test_tiled_join_reuses_partitioning_without_extra_shuffle(spark, capsys):
    head_to_head(make_valid_df({}, {"competitor": "Other", "position": "2"})).explain()
    assert "ENSURE_REQUIREMENTS" not in capsys.readouterr().out
