"""Spark session tuning and execution helpers. None of them affect job results."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so whole-stage codegen is slower past this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs run many small steps, whose generated code would thrash a smaller cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Per session and setting: the original value, followed by the value of each active override.
_active_overrides: dict[tuple[int, str], dict[object, str | None]] = {}
_settings_lock = Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("markbook").config(map=conf).getOrCreate()


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override one SQL setting for the duration of a ``with`` block.

    Blocks may overlap across threads; the original value is restored when the last one exits.
    """
    token = object()
    with _settings_lock:
        values = _active_overrides.setdefault(
            (id(spark), name), {None: spark.conf.get(name, None)}
        )
        values[token] = value
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            del values[token]
            if len(values) == 1:
                del _active_overrides[id(spark), name]
            previous = next(reversed(values.values()))
            if previous is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batches sent to Python to about 2 MiB within a ``with`` block.

    Spark's defaults suit small rows; with large rows, a batch can reach tens of megabytes.
    """
    return temporary_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(2 << 20)
    )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Use input splits of about 8 MiB within a ``with`` block, so tasks can sort in memory.

    As text, rows take roughly twenty times their compressed size.
    """
    with (
        temporary_setting(spark, "spark.sql.files.maxPartitionBytes", str(8 << 20)),
        temporary_setting(spark, "spark.sql.files.openCostInBytes", str(256 << 10)),
    ):
        yield


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps concurrently and re-raise the first error in argument order, if any.

    One step's tasks can use the cores that another leaves idle while it plans or commits.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    for future in futures:
        future.result()
