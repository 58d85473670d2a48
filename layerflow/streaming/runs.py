"""Starting and finishing streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Run until every available input is processed, in as many batches as the caps allow.
DRAIN = {"availableNow": True}

# File streams skip files much older than the newest one they saw, unless told otherwise.
# A file that arrives late keeps its old date, so every stream here accepts any age.
ANY_AGE = {"maxFileAge": "36500d"}


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments, e.g. ``{"processingTime": "15 seconds"}``."""
    return writer.trigger(**trigger) if trigger else writer


def finish(*queries: StreamingQuery) -> None:
    """Wait for queries started with the draining trigger and surface their failures."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")


def rows_processed(query: StreamingQuery) -> int:
    """Input rows of the triggers that the query still remembers, ``spark.sql.streaming.numRecentProgressUpdates`` of them."""
    return sum(p.get("numInputRows", 0) for p in query.recentProgress)
