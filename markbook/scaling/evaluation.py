"""Optimizer and codegen barriers that use ``explode`` to keep long parsing chains fast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_computed(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without recomputing them.

    Catalyst pushes a regular filter below a projection by inlining each column's expression once
    per reference. Exploding an array of zero or one elements avoids this predicate pushdown.
    """
    filter_barrier = F.explode(F.when(condition, F.expr("array(1)")))
    return rows.select("*", filter_barrier.alias("_kept")).drop("_kept")


def compile_apart(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged, letting codegen start a new method for downstream operators.

    Whole-stage codegen fuses consecutive projections into one method. The JVM does not JIT-compile
    methods larger than 8,000 bytes, which makes them several times slower.
    """
    return rows.selectExpr("*", "explode(array(1)) AS _once").drop("_once")
