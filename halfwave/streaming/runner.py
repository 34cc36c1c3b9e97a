"""Shared trigger and checkpoint setup for streaming queries."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query that writes its tables under ``output``.

    The checkpoint is stored alongside the tables, since neither is valid without the other. With
    an ``interval`` such as "1 minute", the query runs until stopped; without one, it processes
    all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )
