"""Node extraction from fitted Spark ML tree models, for inference without ``transform``."""

from itertools import groupby
from typing import NamedTuple

from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from markbook.scaling.scratch import checkpoint_root
from markbook.sources.folder import Folder


class Node(NamedTuple):
    """A tree node. Inputs go ``left`` if ``feature`` is at most ``threshold``, else ``right``."""

    feature: int
    threshold: float
    left: int
    right: int
    prediction: float

    @property
    def is_leaf(self) -> bool:
        """Whether this node has no children."""
        return self.left < 0


def read_tree_nodes(spark: SparkSession, ensemble: MLWritable) -> list[list[Node]]:
    """Return each tree's nodes, root first, by saving the model and reading its Parquet data."""
    with Folder(spark, checkpoint_root(spark)).work_area() as temp_dir:
        ensemble.save(temp_dir.path)
        nodes_df = spark.read.parquet((temp_dir / "data").path).select(
            "treeID", "nodeData.*"
        )
        rows = nodes_df.selectExpr(
            "treeID",
            "id",
            "split.featureIndex",
            "nvl(get(split.leftCategoriesOrThreshold, 0), 0)",
            "leftChild",
            "rightChild",
            "prediction",
        ).collect()
    by_tree = groupby(sorted(rows), lambda row: row.treeID)
    return [[Node(*row[2:]) for row in nodes] for _, nodes in by_tree]
