"""Stream row versions into an append-only bronze history table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.columns import aliased_exprs
from quotelake.functions.dates import year_month
from quotelake.sources.location import Location
from quotelake.sources.schemas import source_schema
from quotelake.sources.table_folder import COMPRESSION
from quotelake.streaming.arrivals import read_inbox_stream, start_streaming_query


class HistoryStream:
    """Appends every incoming row unchanged and exactly once, including duplicates and late-arriving versions.

    The file sink commits a batch's files to its metadata log only once they are complete. Readers use
    that log, so an interrupted batch is invisible until it has been rewritten.
    """

    def __init__(self, folder: Location, table: str):
        self.folder = folder
        self.table = table

    def start(
        self,
        inbox: Location,
        trigger_interval: str | None = None,
        max_files_per_trigger: int | None = None,
    ) -> StreamingQuery:
        writer = read_inbox_stream(
            inbox, self.table, max_files_per_trigger
        ).writeStream.format("parquet")
        return start_streaming_query(
            writer.options(path=self._rows_path, compression=COMPRESSION),
            self.folder,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return self.folder.spark.read.schema(source_schema(self.table)).parquet(
            self._rows_path
        )

    def monthly_account(self) -> DataFrame:
        """Return row count, distinct version count and version range per load month, for source reconciliation."""
        by_month = self.read().groupBy(
            *aliased_exprs(load_month=year_month("loaded_at"))
        )
        return by_month.agg(
            *aliased_exprs(
                row_count="count(*)",
                version_count="count(DISTINCT id, row_version)",
                lowest_version="min(row_version)",
                highest_version="max(row_version)",
            )
        )

    @property
    def _rows_path(self) -> str:
        return (self.folder / "rows").path
