"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lateline.storage.scratch import short_lived_scratch
from lateline.storage.store import Store


class StreamJob(Store, ABC):
    """A store updated by a streaming query. Starting a job on the same path resumes it.

    After a restart, Spark replays the last batch whether or not it was committed, so every
    `absorb` implementation must be idempotent.
    """

    output_mode: ClassVar[str] = "append"

    def transform(self, source: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `absorb`."""
        return source

    @abstractmethod
    def absorb(self, batch: DataFrame) -> None:
        """Apply one micro-batch to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the latest commit. Safe to read while the stream runs."""

    def start(self, source: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute", or run it until caught up."""

        def process_batch(batch: DataFrame, _batch_id: int) -> None:
            with short_lived_scratch():
                self.absorb(batch)

        writer = (
            self.transform(source)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/_checkpoint")
            .foreachBatch(process_batch)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return writer.trigger(**trigger).start()

    def run(self, source: DataFrame, every: str | None = None) -> DataFrame:
        """Like `start`, but wait for the query to terminate and return the result."""
        self.start(source, every).awaitTermination()
        return self.result()
