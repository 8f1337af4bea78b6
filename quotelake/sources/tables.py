"""Mappings of table names to DataFrames, and conversions between small Python datasets and DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake.functions.columns import literal
from quotelake.sources.schemas import TABLE_NAMES, source_schema

Tables = Mapping[str, DataFrame]


class LazyTables(Mapping[str, DataFrame]):
    """A mapping that loads each table on first access, so a query touches only the tables it needs.

    Thread-safe: each table is loaded once, and concurrent callers block until it is ready.
    """

    def __init__(self, names: Iterable[str], open_table: Callable[[str], DataFrame]):
        self._names = tuple(names)
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}
        self._opening = {name: Lock() for name in self._names}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(
                f"no table {name!r}; there are: {', '.join(self._names) or 'none'}"
            )
        with self._opening[name]:
            if name not in self._opened:
                self._opened[name] = self._open_table(name)
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_source_files(spark: SparkSession, export_dir: str) -> Tables:
    """Read all row versions of the source tables from ``<export_dir>/<table>.parquet``."""
    return LazyTables(
        TABLE_NAMES,
        lambda name: spark.read.schema(source_schema(name)).parquet(
            f"{export_dir}/{name}.parquet"
        ),
    )


def register_views(tables: Tables, prefix: str = "") -> None:
    """Make the tables available to ``spark.sql`` as temporary views."""
    for name, df in tables.items():
        df.createOrReplaceTempView(prefix + name)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def stack_tables(tables: Tables, *expressions: str) -> DataFrame:
    """Union the same projection of every table, tagged with ``table_name``, so one job can aggregate them all."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS table_name", *expressions)
        for name, df in tables.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows. They are inlined in the plan, so Spark knows their exact size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def records_to_df(
    spark: SparkSession, records: Iterable[object], schema: str
) -> DataFrame:
    """Convert a job's report records to a DataFrame, one row each, using the attributes named in ``schema``."""
    struct_type = StructType.fromDDL(schema)
    return create_literal_df(
        spark,
        ([getattr(record, name) for name in struct_type.names] for record in records),
        struct_type,
    )


def collect_report(summary_df: DataFrame) -> list[dict[str, Any]]:
    """Collect a small summary (one row per table, year or check) as dicts to store in a manifest."""
    return [row.asDict() for row in summary_df.collect()]
