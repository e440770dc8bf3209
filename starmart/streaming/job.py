"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.storage.location import Location


class StreamingJob(ABC):
    """A resumable streaming job that stores its checkpoint and state tables in one folder.

    On restart, Spark replays the unfinished batch with the same id. To guarantee exactly-once
    results, `apply` reads the state from before that batch and writes its changes under the
    batch id.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the persisted result with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the persisted result as of the last completed batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that triggers every `interval` or, if unset, stops after the available data."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream.writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all rows that have arrived since the last run and return the result."""
        self.start(stream).awaitTermination()
        return self.result()
