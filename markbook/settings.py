"""Library tuning settings. They affect query plans and storage layouts, never results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer setting in the Spark configuration."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default."""
        return int(spark.conf.get(self.name, str(self.default)))


# Broadcast threshold: a table is broadcast only if its size was measured and is at most this.
BROADCAST_BYTES = Setting("spark.markbook.broadcastBytes", 48 << 20)

# A join key with fewer rows than this is never salted.
HOT_KEY_ROWS = Setting("spark.markbook.hotKeyRows", 50_000)

# Rows per tile when a group is split up for pairwise comparison.
TILE_ROWS = Setting("spark.markbook.tileRows", 500)

# A keyed store increases a section's bucket count when the average bucket size exceeds this.
BUCKET_BYTES = Setting("spark.markbook.bucketBytes", 32 << 20)

# A bucket is compacted when more layers than this have been appended to it.
BUCKET_LAYERS = Setting("spark.markbook.bucketLayers", 8)

# Target bytes per task when writing a plain file to storage that supports concatenation.
PIECE_BYTES = Setting("spark.markbook.pieceBytes", 1 << 30)

# The splits of a dataset with more rows than this are stored as gzipped CSV part files.
PLAIN_SPLIT_ROWS = Setting("spark.markbook.plainSplitRows", 1_000_000)

# The combined dataset is stored as gzipped CSV part files if the yearly datasets exceed this size.
PLAIN_COMBINED_BYTES = Setting("spark.markbook.plainCombinedBytes", 192 << 20)

# Events with up to this many race entries are rated in a single task; larger ones use joins.
EVENT_ROWS = Setting("spark.markbook.eventRows", 4_000_000)

# Target rows per task for sorts and pairwise joins of known size.
TASK_ROWS = Setting("spark.markbook.taskRows", 250_000)
