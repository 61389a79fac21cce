"""Exact ranks, quantiles and lag/lead values without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.scaling.joins import null_safe_join, join_summary
from markbook.scaling.partitioning import shuffle_partition_count
from markbook.scaling.scratch import staged

# Slices (log-scale buckets) per natural-log unit of the value; each spans less than 1%.
_SLICE_DENSITY = 128


def value_positions(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Rank each distinct number in ``value_col`` within its group, ascending with nulls last.

    Returns ``group_cols`` and ``value_col`` with the row counts ``tied`` (rows with that value),
    ``ahead`` (rows sorted before it) and ``total`` (rows in the group).

    Rows are first counted per value with map-side aggregation. Cumulative sums are then computed
    at two levels, within narrow slices of the value range and across the slice totals, so the only
    window that spans a whole group processes one row per slice.
    """
    value = F.col(value_col)
    slice_id = F.rint(F.signum(value) * F.log1p(F.abs(value)) * _SLICE_DENSITY)
    counts = (
        df.groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("tied"))
        .withColumn("_slice", slice_id)
    )

    group_window = Window.partitionBy(*group_cols)
    slice_window = group_window.orderBy(F.asc_nulls_last("_slice"))
    slice_offsets = (
        counts.groupBy(*group_cols, "_slice")
        .agg(F.sum("tied").alias("rows"))
        .select(
            *group_cols,
            "_slice",
            (F.sum("rows").over(slice_window) - F.col("rows")).alias("_before_slice"),
            F.sum("rows").over(group_window).alias("total"),
        )
    )

    value_window = Window.partitionBy(*group_cols, "_slice").orderBy(value_col)
    preceding_count = (
        F.col("_before_slice") + F.sum("tied").over(value_window) - F.col("tied")
    )
    return null_safe_join(counts, slice_offsets, [*group_cols, "_slice"]).select(
        *group_cols, value_col, "tied", preceding_count.alias("ahead"), "total"
    )


def with_group_rank(
    df: DataFrame, group_cols: Sequence[str], order_by: Column, output_col: str
) -> DataFrame:
    """Add each row's 1-based rank in its group by ``order_by``, with gaps after ties, nulls last.

    ``df`` is scanned more than once, but only the final join reads all of its columns.
    """
    keyed = df.withColumn("_order", order_by)
    ranks = value_positions(keyed, group_cols, "_order").select(
        *group_cols, "_order", (F.col("ahead") + 1).alias(output_col)
    )
    return join_summary(keyed, ranks, [*group_cols, "_order"], "left").drop("_order")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in the given order; tied rows get consecutive numbers.

    Each range partition is numbered independently, then offset using a cumulative sum of the
    per-partition row counts. ``df`` is scanned twice and should be materialized.
    """
    sorted_df = staged(
        df.withColumn("_range", F.spark_partition_id())
        .repartitionByRange(
            shuffle_partition_count(df.sparkSession), *order_by, "_range"
        )
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("rows").over(
        Window.partitionBy(F.lit(0)).orderBy("_range")
    )
    offsets = (
        sorted_df.groupBy("_range")
        .agg(F.count("*").alias("rows"), F.max("_id").alias("last_id"))
        .select("_range", (cumulative_count - F.col("last_id")).alias("_shift"))
    )
    numbered = sorted_df.join(F.broadcast(offsets), "_range").withColumn(
        output_col, F.expr("_id + _shift")
    )
    return numbered.drop("_range", "_id", "_shift")


def value_at(value_col: str, position: int | str) -> Column:
    """Aggregate `value_positions` to the value at a 1-based position, or null if out of range.

    ``position`` may be a SQL expression that references ``total``.
    """
    return F.expr(
        f"max(if(({position}) BETWEEN ahead + 1 AND ahead + tied, {value_col}, NULL))"
    )


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate `value_positions` to an exact quantile, using linear interpolation."""
    rank = f"1 + {probability}D * (total - 1)"
    lower = value_at(value_col, f"floor({rank})")
    upper = value_at(value_col, f"ceil({rank})")
    weight = F.expr(f"max(({rank}) % 1)")
    return lower * (1 - weight) + upper * weight


def top_values_per_group(
    df: DataFrame, group_cols: Sequence[str], value_col: str, n: int
) -> DataFrame:
    """Return each group's ``row_count`` and ``n`` ``largest`` non-null values, keeping duplicates.

    Equal values are counted on the map side, so a group's task processes each distinct value once.
    """
    desc_window = Window.partitionBy(*group_cols).orderBy(F.desc_nulls_last(value_col))
    top_values = F.array(
        *(value_at(value_col, position) for position in range(1, n + 1))
    )
    return (
        df.groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("tied"))
        .withColumn("ahead", F.sum("tied").over(desc_window) - F.col("tied"))
        .groupBy(*group_cols)
        .agg(
            F.sum("tied").alias("row_count"),
            F.array_compact(top_values).alias("largest"),
        )
    )


def with_neighbours(
    df: DataFrame, group_cols: Sequence[str], time: str, key: str
) -> DataFrame:
    """Add ``previous_<key>`` and ``next_<key>`` within each group, ordered by ``time``.

    Lag and lead are computed within each day and then across the group's days, so a skewed group
    is not sorted in one task. ``key`` breaks ties, and ``df`` is scanned twice.
    """
    dated_df = df.withColumn("_day", F.col(time).cast("date"))
    sort_key = F.struct(F.col(time).alias("time"), key)
    group_window = Window.partitionBy(*group_cols)
    day_boundaries = (
        dated_df.groupBy(*group_cols, "_day")
        .agg(
            F.min_by(key, sort_key).alias("first"),
            F.max_by(key, sort_key).alias("last"),
        )
        .select(
            *group_cols,
            "_day",
            F.lag("last").over(group_window.orderBy("_day")).alias("_day_before"),
            F.lead("first").over(group_window.orderBy("_day")).alias("_day_after"),
        )
    )
    day_window = Window.partitionBy(*group_cols, "_day").orderBy(time, key)
    return null_safe_join(dated_df, day_boundaries, [*group_cols, "_day"]).select(
        *df.columns,
        F.coalesce(F.lag(key).over(day_window), "_day_before").alias(f"previous_{key}"),
        F.coalesce(F.lead(key).over(day_window), "_day_after").alias(f"next_{key}"),
    )
