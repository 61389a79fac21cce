"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from markbook.plans.warehouse import Warehouse


class StreamJob(ABC):
    """A job that streams one input table and maintains a result in a warehouse.

    Progress is checkpointed in ``state/<name>``, and every sink is idempotent, so replaying a batch
    after a restart creates no duplicates. There are no watermarks: lists are corrected years later,
    and late rows are never dropped.
    """

    name: ClassVar[str]
    table: ClassVar[str]

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.state = warehouse.state / self.name

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer that applies incoming rows to the stored result."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every ``interval`` if set, or run until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream_df).trigger(**trigger)
        return writer.option(
            "checkpointLocation", (self.state / "checkpoint").path
        ).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df).awaitTermination()
