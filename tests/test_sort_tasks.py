"""Test that the sort task count scales with the number of rows."""

from pyspark.sql import functions as F
from markbook.scaling.partitioning import range_partition_and_sort
from markbook.session import temporary_setting
from markbook.settings import TASK_ROWS
from tests.support import collect_sorted_values


def test_rows_per_sort_partition_are_bounded(spark):
    with temporary_setting(spark, TASK_ROWS.name, "100"):
        sorted_df = range_partition_and_sort(spark.range(4000), [], -F.col("id"))
    assert [row.id for row in sorted_df.collect()] == list(range(3999, -1, -1))
    assert (
        max(
            collect_sorted_values(
                sorted_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        )
        < 200
    )
