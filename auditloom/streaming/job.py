"""The base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ALERT_INTERVAL = "400 milliseconds"
TABLE_INTERVAL = "1 minute"


class StreamJob(ABC):
    """A streaming query that keeps its checkpoint and outputs in one directory.

    Spark may replay the last micro-batch on restart, so :meth:`update` must be idempotent.
    """

    interval = TABLE_INTERVAL
    output_mode = "append"

    def __init__(self, folder: str, streamable: bool = True):
        """If ``streamable`` is false, :meth:`prepare` runs on each micro-batch, not the stream."""
        self._checkpoint = f"{folder}/_checkpoint"
        self._streamable = streamable

    def prepare(self, events: DataFrame) -> DataFrame:
        """Transform the input events. If streamable, this is planned once as part of the query."""
        return events

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one prepared micro-batch to the outputs."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Run until stopped, triggering every ``interval`` or at the job's default interval."""
        return (
            self._writer(events)
            .trigger(processingTime=interval or self.interval)
            .start()
        )

    def drain(self, events: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the result."""
        self._writer(events).trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def _writer(self, events: DataFrame) -> DataStreamWriter:
        if self._streamable:
            writer = self.prepare(events).writeStream.foreachBatch(self.update)
        else:
            writer = events.writeStream.foreachBatch(
                lambda batch_df, batch_id: self.update(self.prepare(batch_df), batch_id)
            )
        return writer.outputMode(self.output_mode).option(
            "checkpointLocation", self._checkpoint
        )
