"""Maintain a current-state table by upserting a stream of row versions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotelake.sources.control import Journal, Record
from quotelake.sources.keyed_table import KeyedTable
from quotelake.sources.location import Location
from quotelake.sources.schemas import source_schema
from quotelake.streaming.arrivals import read_inbox_stream, start_streaming_query

# Rows with the same id and version are duplicates, so the version alone is enough to detect a change.
VERSION_ORDER = ("row_version",)


class CurrentStateStream:
    """Keeps the latest version of each id, regardless of batching, arrival order, duplicates or replays."""

    def __init__(self, folder: Location, table: str):
        self.folder = folder
        self.table = table
        self._state = KeyedTable(folder / "rows", source_schema(table))
        self._log = Journal(folder / "_batches")

    def start(
        self,
        inbox: Location,
        trigger_interval: str | None = None,
        max_files_per_trigger: int | None = None,
    ) -> StreamingQuery:
        stream_df = read_inbox_stream(inbox, self.table, max_files_per_trigger)
        return start_streaming_query(
            stream_df.writeStream.foreachBatch(self.apply_batch),
            self.folder,
            trigger_interval,
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert = self._state.upsert(batch_df, VERSION_ORDER)
        self._log.append({"batch_id": batch_id, **vars(upsert.counts)})

    def read(self) -> DataFrame:
        """Return the latest row for each id."""
        return self._state.read()

    def batch_log(self) -> list[Record]:
        """Return the number of ids received, inserted and updated in each applied micro-batch."""
        return self._log.records()
