"""Joins for nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField

from markbook.scaling.partitioning import (
    repartition_for_write,
    shuffle_partition_count,
    partition_count_for_rows,
)
from markbook.scaling.scratch import materialize, materialize_with_metrics
from markbook.settings import BROADCAST_BYTES, HOT_KEY_ROWS, TILE_ROWS

# A key is hot if its row count exceeds this fraction of the target rows per task.
_HOT_KEY_TASK_FRACTION = 0.25
_SHARD_COUNT_SQL = "coalesce(_shards, 1)"


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on null-safe equality, keeping one copy of each key column.

    Join strategy and skew handling are left to adaptive query execution; see also `join_summary`.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def _field_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, StringType
    ):
        return "8L"
    return f"16L + coalesce(octet_length(CAST(`{field.name}` AS string)), 0)"


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    materialized, (size_bytes,) = materialize_with_metrics(
        df, f"sum({' + '.join(map(_field_size_sql, df.schema))})"
    )
    return materialized, (size_bytes or 0) <= BROADCAST_BYTES.of(df.sparkSession)


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and hint a broadcast join if it is small, otherwise a sort-merge join."""
    materialized, can_broadcast = _materialize_and_check_size(df)
    return materialized.hint("broadcast" if can_broadcast else "merge")


def max_rows_per_shard(spark: SparkSession, total_rows: int) -> int:
    """Return the maximum rows one key may send to a task, given the table's ``total_rows``."""
    return max(
        HOT_KEY_ROWS.of(spark),
        int(
            total_rows
            / partition_count_for_rows(spark, total_rows)
            * _HOT_KEY_TASK_FRACTION
        ),
    )


def shard_id_sql(columns: Sequence[str], num_shards: str) -> str:
    """Build SQL that assigns a row to one of ``num_shards`` shards, consistently across retries.

    Hashing the column values spreads rows from the same partition; including the partition ID
    spreads identical rows from different partitions.
    """
    cols = ", ".join(f"`{name}`" for name in columns)
    return f"if({num_shards} = 1, 0, int(pmod(xxhash64({cols}, spark_partition_id()), {num_shards})))"


class SaltedTable:
    """A large table in which the rows of each hot key are salted across multiple shards.

    Rows per key are counted once, unless ``counts`` provides a materialized ``row_count``. A hot
    key exceeds a fixed fraction of a task's rows, so there are at most a few per task. This bounds
    the size of the broadcast hot-key table.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], counts: DataFrame | None = None
    ) -> None:
        self._keys = list(keys)
        self._total, self._hot_keys = self._count_keys(df, counts)
        self._rows = self._with_shard(df, shard_id_sql(df.columns, _SHARD_COUNT_SQL))

    def join(
        self, other: DataFrame, how: str = "inner", strategy: str | None = None
    ) -> DataFrame:
        """Join a table with few rows per key, replicating its hot-key rows to every shard."""
        replicated = self._with_shard(
            other, f"explode(sequence(0, {_SHARD_COUNT_SQL} - 1))"
        )
        hinted = replicated.hint(strategy) if strategy else replicated
        return null_safe_join(self._rows, hinted, self._shuffle_keys(), how).drop(
            "_shard"
        )

    def clustered(self) -> DataFrame:
        """Repartition by key for writing, spreading each hot key over several partitions."""
        shard = F.lit(0) if self._hot_keys is None else F.col("_shard")
        return repartition_for_write(self._rows, self._keys, shard, self._total).drop(
            "_shard"
        )

    def _shuffle_keys(self) -> list[str]:
        return self._keys if self._hot_keys is None else [*self._keys, "_shard"]

    def _count_keys(
        self, df: DataFrame, counts: DataFrame | None
    ) -> tuple[int, DataFrame | None]:
        """Return the total row count and the hot keys (``None`` if no key is hot)."""
        aggregates = "sum(row_count)", "max(row_count)"
        if counts is None:
            key_counts = df.groupBy(*self._keys).agg(F.count("*").alias("row_count"))
            counts, (total_rows, max_key_rows) = materialize_with_metrics(
                key_counts, *aggregates
            )
        else:
            total_rows, max_key_rows = counts.selectExpr(*aggregates).first()
        threshold = max_rows_per_shard(counts.sparkSession, total_rows or 0)
        if (max_key_rows or 0) <= threshold:
            return total_rows or 0, None
        shard_count_sql = f"int(ceil(row_count / {threshold})) AS _shards"
        hot_keys = counts.where(f"row_count > {threshold}").selectExpr(
            *self._keys, shard_count_sql
        )
        return total_rows, F.broadcast(hot_keys)

    def _with_shard(self, df: DataFrame, shard_sql: str) -> DataFrame:
        if self._hot_keys is None:
            return df
        joined = null_safe_join(df, self._hot_keys, self._keys, "left")
        return joined.withColumn("_shard", F.expr(shard_sql)).drop("_shards")


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    has_counts: bool = False,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Join a large, possibly skewed table to a summary with one row per key.

    The summary is materialized once. If it is small, it is broadcast to avoid shuffling ``df``;
    otherwise hot keys are salted. Detecting them takes an extra scan of ``df``, unless
    ``has_counts`` indicates that the summary has per-key counts in ``row_count``. If that scan
    would recompute an upstream join, pass a cheaper table with the same keys as ``counted_in``.
    """
    summary, can_broadcast = _materialize_and_check_size(summary)
    if can_broadcast:
        return null_safe_join(df, F.broadcast(summary), keys, how)
    counts = summary if has_counts else None
    if counted_in is not None:
        counts = materialize(
            counted_in.groupBy(*keys).agg(F.count("*").alias("row_count"))
        )
    return SaltedTable(df, keys, counts).join(summary, how, strategy="merge")


def find_matching_pairs(
    df: DataFrame,
    keys: Sequence[str],
    condition: Column,
    num_partitions: int | None = None,
) -> DataFrame:
    """Self-join ``df`` on ``keys`` and return the row pairs that satisfy ``condition``.

    Non-key columns are renamed to ``a_<name>`` and ``b_<name>``. Large groups are split into tiles
    and each tile pair gets its own join key, which limits a key to about one tile per side without
    losing any pairs. Single-row groups are excluded. ``df`` is scanned more than once and should
    be cheap to compute. Tile pairs are distributed over ``num_partitions`` partitions.
    """
    value_cols = [name for name in df.columns if name not in keys]
    tile_count_sql = f"int(ceil(count / {TILE_ROWS.of(df.sparkSession)})) AS _tiles"
    tile_counts = (
        df.groupBy(*keys).count().where("count > 1").selectExpr(*keys, tile_count_sql)
    )
    tiled = materialize(join_summary(df, tile_counts, keys))
    join_keys = [*keys, "_a_tile", "_b_tile"]
    # A nullable tile ID on one side would make the join cast its keys and reshuffle both sides.
    tile_id = F.coalesce(F.pmod(F.hash(*value_cols), "_tiles"), F.lit(0))

    def tile_side(prefix: str, other_prefix: str) -> DataFrame:
        replicated = tiled.select(
            *keys,
            tile_id.alias(f"_{prefix}_tile"),
            F.explode(F.expr("sequence(0, _tiles - 1)")).alias(f"_{other_prefix}_tile"),
            *(F.col(name).alias(f"{prefix}_{name}") for name in value_cols),
        )
        # A few rows can produce many pairs, so AQE must not coalesce these small partitions.
        keyed = replicated.withColumn("_meeting", F.struct(*join_keys)).drop(*join_keys)
        return keyed.repartition(
            num_partitions or shuffle_partition_count(df.sparkSession), "_meeting"
        )

    pairs = (
        tile_side("a", "b")
        .join(tile_side("b", "a").hint("merge"), "_meeting")
        .where(condition)
    )
    return pairs.select(*(f"_meeting.{name}" for name in keys), *pairs.columns[1:])
