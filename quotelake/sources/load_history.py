"""An append-only history of a table, with one partition per load."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from quotelake.operators.sieves import split_duplicate_candidates
from quotelake.operators.versions import current_rows
from quotelake.sources.location import Location
from quotelake.sources.table_folder import PARQUET_WRITE_OPTIONS
from quotelake.sources.tables import create_literal_df

LOAD_COLUMN = "load_name"


def get_latest_records(rows: DataFrame) -> DataFrame:
    """Return the highest-version record for each id, breaking ties by the latest load.

    Only duplicate candidates are deduplicated, so the remaining rows aren't shuffled.
    """
    candidates_df, unique_df = split_duplicate_candidates(rows, "id")
    return unique_df.unionByName(current_rows(candidates_df, tie_breaker=LOAD_COLUMN))


class LoadHistory:
    """Loads stored as ``load_name=<name>`` partitions and read with a single declared schema.

    Columns are matched by name, so the schema may evolve between loads. A column missing from a load
    is read as null, or as its value in ``defaults``.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        defaults: Mapping[str, str] | None = None,
    ):
        self.folder = folder
        self.schema = schema
        self._defaults = dict(defaults or {})

    def load_names(self) -> list[str]:
        """Return the names of completed loads, oldest first."""
        folders = self.folder.folders_holding("_SUCCESS", f"{LOAD_COLUMN}=*")
        return [name.removeprefix(f"{LOAD_COLUMN}=") for name in folders]

    def append(self, load_name: str, rows: DataFrame) -> None:
        """Write a new load. Loads are immutable, so reusing a name raises an error."""
        writer = rows.write.options(**PARQUET_WRITE_OPTIONS)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(self._path(load_name))

    def read(self, load_names: Sequence[str] | None = None) -> DataFrame:
        """Read the given loads, or all completed loads by default, including the load name column."""
        names = self.load_names() if load_names is None else load_names
        schema = StructType(
            [*self.schema.fields, StructField(LOAD_COLUMN, StringType())]
        )
        if not names:
            return create_literal_df(self.folder.spark, [], schema)
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        rows = reader.parquet(*map(self._path, names))
        return rows.fillna(self._defaults) if self._defaults else rows

    def current(self) -> DataFrame:
        """Return the latest record for each id, with the name of the load it came from."""
        return get_latest_records(self.read())

    def _path(self, load_name: str) -> str:
        return (self.folder / f"{LOAD_COLUMN}={load_name}").path
