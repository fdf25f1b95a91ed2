"""Streaming sink that updates stored tables with exactly-once semantics.

A jury may correct a result days later and no message may be dropped, so no watermark can be used
to evict state. State that grows with every message is therefore kept in the stored tables rather
than on the executors, and each micro-batch reads only the races it affects.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from velotally.sources.scratch import scratch_scope
from velotally.sources.store import Commit, Store


@dataclass(frozen=True)
class StreamingJob:
    """A stream and the function that applies each of its micro-batches to the stored tables.

    For a source that maintains its own journal, ``stream`` is a function that takes the journal's
    folder and returns the stream.
    """

    name: str
    stream: DataFrame | Callable[[str], DataFrame]
    fold: Callable[[DataFrame, Commit], object]

    def start(
        self, store: Store, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process all available data and stop, or keep running at a ``trigger_interval`` such as "10 seconds"."""
        writer = (
            self._open(store)
            .writeStream.option(
                "checkpointLocation", store.folder.path(f"_streams/{self.name}")
            )
            .foreachBatch(lambda batch, batch_id: self.apply(store, batch, batch_id))
        )
        if trigger_interval:
            return writer.trigger(processingTime=trigger_interval).start()
        if isinstance(self.stream, DataFrame):
            return writer.trigger(availableNow=True).start()
        # With the availableNow trigger, Spark would run only one batch for a Python data source.
        query = writer.start()
        query.processAllAvailable()
        query.stop()
        return query

    def apply(self, store: Store, batch: DataFrame, batch_id: int) -> None:
        """Commit a batch's changes together with its batch ID, so that retries are idempotent."""
        last_batch_id = store.snapshot().marks.get(self._mark, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the checkpoint of {self.name} is older than its tables"
            )
        if batch_id == last_batch_id:
            # A stateful query advances only after its batch has been fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(), store.commit() as commit:
            self.fold(batch, commit)
            commit.marks[self._mark] = batch_id

    def ensure_tables(self, store: Store) -> None:
        """Create empty output tables if no batch has been committed yet."""
        if self._mark not in store.snapshot().marks:
            with store.commit() as commit:
                self.fold(
                    store.spark.createDataFrame([], self._open(store).schema), commit
                )

    def _open(self, store: Store) -> DataFrame:
        if isinstance(self.stream, DataFrame):
            return self.stream
        return self.stream(store.folder.path(f"_streams/{self.name}/journal"))

    @property
    def _mark(self) -> str:
        return f"last_batch.{self.name}"
