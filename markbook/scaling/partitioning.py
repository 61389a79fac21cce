"""Helpers for partition sizing and repartitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.settings import TASK_ROWS


def shuffle_partition_count(spark: SparkSession, per_core: int = 1) -> int:
    """Return the partition count for a shuffle whose cost is not proportional to its data size."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, per_core * spark.sparkContext.defaultParallelism)


def partition_count_for_rows(
    spark: SparkSession, row_count: float, per_core: int = 1
) -> int:
    """Return `shuffle_partition_count`, increased if needed to limit the rows per partition."""
    return max(
        shuffle_partition_count(spark, per_core),
        math.ceil(row_count / TASK_ROWS.of(spark)),
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle; return large scans unchanged.

    Pages and lists compress so well that a single file split can take minutes to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def repartition_for_write(
    df: DataFrame, keys: Sequence[str], shard: Column, row_count: int
) -> DataFrame:
    """Hash-partition by ``keys`` for writing, placing a key's shards in consecutive partitions.

    The partition count scales with ``row_count``, the number of rows that will be written.
    """
    num_partitions = partition_count_for_rows(df.sparkSession, row_count, per_core=2)
    return df.repartitionById(
        num_partitions, F.pmod(F.hash(*keys), F.lit(num_partitions)) + shard
    )


def range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], order_by: Column, tasks_per_core: int = 1
) -> DataFrame:
    """Sort by ``keys``, then ``order_by`` (nulls last); large groups span consecutive partitions.

    ``df`` is counted and sampled first, so it should be materialized. Ties are broken by source
    partition ID, which spreads even large numbers of identical rows and, unlike a random salt,
    is stable across task retries.
    """
    sort_keys = [*keys, F.asc_nulls_last("_order")]
    num_partitions = partition_count_for_rows(
        df.sparkSession, df.count(), tasks_per_core
    )
    return (
        df.withColumns({"_order": order_by, "_came_from": F.spark_partition_id()})
        .repartitionByRange(num_partitions, *sort_keys, "_came_from")
        .sortWithinPartitions(*sort_keys)
        .drop("_order", "_came_from")
    )
