"""A directory of Parquet tables overwritten in full or by year partition: the silver, gold and serving layers."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from quotelake.concurrency import map_concurrently
from quotelake.functions.columns import literal, aliased_exprs
from quotelake.sources.location import Location
from quotelake.sources.tables import LazyTables, Tables, union_all

COMPRESSION = "zstd"
YEAR_COLUMN = "fact_year"

# The Parquet v2 writer delta-encodes ascending ids, versions and timestamps.
PARQUET_WRITE_OPTIONS = {"compression": COMPRESSION, "parquet.writer.version": "v2"}

# Sentinel year used in row counts for tables that aren't partitioned by year.
UNPARTITIONED_YEAR = 0

_SCHEMA_FILE = "_schema.json"


class TableFolder:
    """Stores each table in its own subdirectory, partitioned by ``fact_year`` if it has that column.

    A schema file is written after the data. It avoids schema inference, keeps empty tables readable,
    and acts as a success marker: a partially written table isn't listed.
    """

    def __init__(self, root: Location):
        self.root = root

    def names(self) -> list[str]:
        """List the fully written tables, skipping underscore-prefixed metadata directories."""
        return self.root.folders_holding(_SCHEMA_FILE, "[!_]*")

    def has(self, name: str) -> bool:
        return (self.root / name / _SCHEMA_FILE).exists()

    def size(self, name: str) -> int:
        """Return the table's size in bytes."""
        return (self.root / name).size()

    def read(self, name: str) -> DataFrame:
        return self.root.spark.read.schema(self._schema(name)).parquet(
            (self.root / name).path
        )

    def tables(self) -> Tables:
        """Return a lazy mapping of the currently stored tables."""
        return LazyTables(self.names(), self.read)

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table, including all of its year partitions."""
        self._claim(name)
        self._writer(df, "static").parquet((self.root / name).path)
        (self.root / name / _SCHEMA_FILE).create_text(df.schema.json())

    def replace_all(self, tables: Tables, names: Iterable[str] | None = None) -> None:
        """Overwrite the named tables concurrently, or all of ``tables`` if ``names`` is None."""
        selected_names = tables if names is None else names
        map_concurrently(
            self.root.spark,
            lambda name: self.replace(name, tables[name]),
            selected_names,
        )

    def years(self, name: str) -> set[int]:
        """Return the years for which the table has a partition."""
        return {
            int(partition_dir.partition("=")[2])
            for partition_dir in (self.root / name).names(f"{YEAR_COLUMN}=*")
        }

    def has_columns_of(self, name: str, df: DataFrame) -> bool:
        """Return whether the table exists with the same column names and types as ``df``."""
        return self.has(name) and {
            f.name: f.dataType.simpleString() for f in self._schema(name)
        } == dict(df.dtypes)

    def replace_years(self, name: str, df: DataFrame) -> None:
        """Overwrite the year partitions present in ``df``, leaving other partitions untouched."""
        if self.has_columns_of(name, df):
            self._writer(df, "dynamic").parquet((self.root / name).path)
        elif self.has(name):
            raise ValueError(
                f"the columns of {name} have changed, so it must be replaced for all years"
            )
        else:
            self.replace(name, df)

    def _claim(self, name: str) -> None:
        """Write an ownership marker for the table, so a misconfigured root can't overwrite unrelated files."""
        marker = self.root / "_tables" / name
        if not marker.exists():
            if (self.root / name).exists():
                raise FileExistsError(
                    f"{self.root / name} wasn't written by this library, and won't be replaced"
                )
            marker.create_text("")

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(
            json.loads((self.root / name / _SCHEMA_FILE).read_text())
        )

    @staticmethod
    def _writer(df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        # Years are few and skewed, so don't repartition by year: that would send each year through a single task.
        writer = df.write.mode("overwrite").options(
            compression=COMPRESSION, partitionOverwriteMode=overwrite_mode
        )
        return writer.partitionBy(YEAR_COLUMN) if YEAR_COLUMN in df.columns else writer


def count_by_year(tables: Tables) -> dict[tuple[str, int], int]:
    """Count rows per table and year in a single job, without reading any data columns.

    A table that isn't partitioned by year is reported under ``UNPARTITIONED_YEAR``, even if it is empty.
    """
    year_exprs = {
        name: YEAR_COLUMN if YEAR_COLUMN in df.columns else UNPARTITIONED_YEAR
        for name, df in tables.items()
    }
    table_years_df = union_all(
        tables[name].selectExpr(
            f"{literal(name)} AS table_name", f"{year_expr} AS {YEAR_COLUMN}"
        )
        for name, year_expr in year_exprs.items()
    )
    row_counts = (
        table_years_df.groupBy("table_name", YEAR_COLUMN)
        .agg(*aliased_exprs(row_count="count(*)"))
        .collect()
    )
    zero_counts = {
        (name, UNPARTITIONED_YEAR): 0
        for name, year_expr in year_exprs.items()
        if year_expr == UNPARTITIONED_YEAR
    }
    return dict(
        sorted(
            (
                zero_counts | {(name, year): count for name, year, count in row_counts}
            ).items()
        )
    )
