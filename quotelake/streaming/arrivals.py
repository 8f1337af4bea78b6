"""Helpers for reading incoming files as a stream and starting streaming queries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotelake.sources.location import Location
from quotelake.sources.schemas import source_schema


def read_inbox_stream(
    inbox: Location, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a table's row versions from the Parquet files arriving under ``<inbox>/<table>``."""
    reader = inbox.spark.readStream.schema(source_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet((inbox / table).path)


def start_streaming_query(
    writer: DataStreamWriter, folder: Location, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``folder``, so it resumes after a restart.

    With a ``trigger_interval`` such as '1 minute', the query runs until stopped. Otherwise it processes
    all available data and terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", (folder / "_progress").path)
        .trigger(**trigger)
        .start()
    )
