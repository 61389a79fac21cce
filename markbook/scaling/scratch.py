"""Checkpoint and stage intermediate results on shared storage so they survive executor loss."""

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.session import temporary_setting
from markbook.sources.folder import Folder, literal_path_reader

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Stage = Callable[[DataFrame], DataFrame]


def checkpoint_root(spark: SparkSession) -> str:
    """Return this application's folder below ``spark.checkpoint.dir``.

    Where that is unset, the application gets a new folder in the session's SQL warehouse, which
    executors share as well. That folder is removed when the process ends.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    current = sc.getCheckpointDir()
    if configured:
        if current is None or not urlparse(current).path.startswith(
            urlparse(configured).path
        ):
            sc.setCheckpointDir(configured)
    elif current is None:
        scratch_root = (
            Folder(spark, spark.conf.get("spark.sql.warehouse.dir")) / "scratch"
        )
        sc.setCheckpointDir(scratch_root.process_area().path)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path on shared storage."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid4().hex}"


def _checkpoint(single_use_df: DataFrame) -> DataFrame:
    checkpoint_root(single_use_df.sparkSession)
    with temporary_setting(
        single_use_df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"
    ):
        return single_use_df.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint and clean up the upstream shuffle files."""
    return _checkpoint(rows.select("*"))


def materialize_with_metrics(
    rows: DataFrame, *aggregates: str
) -> tuple[DataFrame, list]:
    """Materialize ``rows`` and also return numeric SQL aggregates computed in the same pass.

    The metrics are read from the executed plan. In Spark 4.1, an ``Observation`` would make the
    session unserializable, after which fitted logistic regression models could not be applied.
    """
    observation_name = uuid4().hex
    metric_cols = (
        F.expr(sql).alias(f"_{index}") for index, sql in enumerate(aggregates)
    )
    observed = rows.observe(observation_name, *metric_cols)
    materialized = _checkpoint(observed)
    metrics = observed._jdf.queryExecution().observedMetrics().apply(observation_name)
    return materialized, [metrics.get(index) for index in range(len(aggregates))]


def staged(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table, in scratch storage by default, and read it back.

    Unlike a checkpoint, the table is compact and supports column pruning.
    """
    spark = rows.sparkSession
    path = path or new_scratch_folder(spark, "table")
    with temporary_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(path, compression="zstd")
    return literal_path_reader(spark).schema(rows.schema).parquet(path)


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `staged` whose tables are deleted when the ``with`` block exits."""
    with Folder(spark, checkpoint_root(spark)).work_area() as temp_folder:
        yield lambda rows: staged(rows, (temp_folder / uuid4().hex).path)


def release_unused(spark: SparkSession) -> None:
    """Run garbage collection to free unreferenced plans, broadcasts and models.

    Spark cleans them up only after both Python and JVM garbage collection, and its periodic GC
    runs only every 30 minutes. This also lets the JVM release the heap allocated for them.
    """
    gc.collect()
    spark._jvm.System.gc()


def with_unique_id(rows: DataFrame, output_col: str) -> DataFrame:
    """Add a unique ID column, checkpointed so that task retries cannot change the IDs."""
    return materialize(
        rows.selectExpr("*", f"monotonically_increasing_id() AS {output_col}")
    )


def scalar(rows: DataFrame, aggregate: Column) -> Column:
    """Eagerly evaluate an aggregate and return it as a literal, which enables data skipping.

    The value is collected as a string so that Python's time zone cannot shift a timestamp.
    """
    agg_df = rows.agg(aggregate.alias("value"))
    value_str = agg_df.selectExpr("CAST(value AS string)").first()[0]
    return F.lit(value_str).cast(agg_df.schema["value"].dataType)
