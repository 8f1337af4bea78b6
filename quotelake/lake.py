"""Lake directory layout and input resolution for queries.

    <root>/staging/<table>/              mirror of the source, one row per id
    <root>/bronze/<table>/load_name=*/   all ingested row versions, partitioned by load
    <root>/silver/<table>/               current rows with rule columns
    <root>/gold/<table>/[fact_year=*/]   the star schema
    <root>/reports/<report>/<table>/     audits and evaluations
    <root>/<area>/_control/              watermarks, logs and manifests

A query's ``folder`` is either a lake, in which case its persisted layers are read, or an export of the
source tables, from which the layers are derived on the fly.
"""

from pyspark.sql import SparkSession

from quotelake.plans.current import Current
from quotelake.plans.silver import DerivedSilver, Silver
from quotelake.plans.star import build_star_schema
from quotelake.sources.control import Journal, Watermarks
from quotelake.sources.keyed_table import KeyedTable
from quotelake.sources.load_history import LOAD_COLUMN, LoadHistory, get_latest_records
from quotelake.sources.location import Location
from quotelake.sources.schemas import DEFAULT_SOURCE_NAME, TABLE_NAMES, staged_schema
from quotelake.sources.table_folder import TableFolder
from quotelake.sources.tables import (
    LazyTables,
    Tables,
    read_source_files,
    register_views,
)


class Lake:
    """Persisted layers under one root path, on any file system accessible to all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self.silver = TableFolder(self.root / "silver")
        self.gold = TableFolder(self.root / "gold")

    def staging_table(self, name: str) -> KeyedTable:
        return KeyedTable(self.root / "staging" / name, staged_schema(name))

    def bronze_history(self, name: str) -> LoadHistory:
        return LoadHistory(
            self.root / "bronze" / name,
            staged_schema(name),
            {"source_name": DEFAULT_SOURCE_NAME},
        )

    def report_folder(self, report: str) -> TableFolder:
        return TableFolder(self.root / "reports" / report)

    def marks(self, area: str) -> Watermarks:
        return Watermarks(self.root / area / "_control" / "marks")

    def manifests(self, area: str, job: str = "runs") -> Journal:
        """Return the job's manifest journal, which has one record per run."""
        return Journal(self.root / area / "_control" / job)

    def staged(self) -> Current:
        """Return the staging tables."""
        tables = LazyTables(TABLE_NAMES, lambda name: self.staging_table(name).read())
        return Current(tables, settled=tables)

    def bronze_versions(self) -> Tables:
        """Return the bronze tables with all row versions."""
        return LazyTables(TABLE_NAMES, lambda name: self.bronze_history(name).read())

    def bronze_current(self) -> Current:
        """Return the bronze tables deduplicated to the latest version of each id."""
        return Current(
            self.bronze_versions(), lambda df: get_latest_records(df).drop(LOAD_COLUMN)
        )

    def stored_silver(self) -> Silver:
        return Silver(self.silver.names(), self.silver.read)

    def approved_silver(self) -> Silver:
        """Return the persisted silver layer, raising unless its last build completed and passed validation."""
        manifests = self.manifests("silver")
        if not (manifests.latest() or {}).get("approved"):
            raise RuntimeError(
                f"the last silver build was not approved; its manifest is in {manifests.folder}"
            )
        return self.stored_silver()

    def register_views(self) -> None:
        """Expose the layers to ``spark.sql``: ``bronze_<table>``, ``silver_<table>``, ``dim_*`` and ``fact_*``."""
        register_views(self.bronze_current(), "bronze_")
        register_views(self.approved_silver(), "silver_")
        register_views(self.gold.tables())

    def has(self, layer: str) -> bool:
        return (self.root / layer).exists()


def open_current(spark: SparkSession, folder: str) -> Current:
    """Read the current rows from a lake or an export."""
    lake = Lake(spark, folder)
    return (
        lake.bronze_current()
        if lake.has("bronze")
        else Current(read_source_files(spark, folder))
    )


def open_versions(spark: SparkSession, folder: str) -> Tables:
    """Read all row versions from a lake or an export."""
    return open_current(spark, folder).versions


def open_silver(spark: SparkSession, folder: str) -> Silver:
    """Return the silver layer of a lake or an export, deriving it if it is not persisted."""
    lake = Lake(spark, folder)
    return (
        lake.approved_silver()
        if lake.has("silver")
        else DerivedSilver(open_current(spark, folder))
    )


def open_star(spark: SparkSession, folder: str) -> Tables:
    """Return the star schema of a lake or an export, deriving it if it is not persisted."""
    lake = Lake(spark, folder)
    return (
        lake.gold.tables()
        if lake.has("gold")
        else build_star_schema(spark, open_silver(spark, folder))
    )
