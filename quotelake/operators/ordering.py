"""Range partitioning and ranking for distributed processing of ordered data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_range_slices(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add ``slice_no``, which splits each key's ordered rows into contiguous, task-sized slices.

    Range partitioning adapts the boundaries to the data: a typical key falls in one slice and a hot
    key spans many, even if all its rows share a timestamp. Aggregate per key and slice, then combine
    the aggregates in slice order. Use the result only once: boundaries may change on re-evaluation.
    """
    return rows.repartitionByRange(key, *order_by).withColumn(
        "slice_no", F.spark_partition_id()
    )


def with_rank(
    summary: DataFrame, order_by: Sequence[Column], limit: int | None = None
) -> DataFrame:
    """Add a 1-based row number, ``rank_no``, to a small DataFrame.

    The window runs in a single partition, so the input must be small: either bounded by ``limit``,
    which each task applies locally first, or an aggregate over master data such as staff.
    """
    if limit is not None:
        summary = summary.orderBy(*order_by).limit(limit)
    return summary.withColumn("rank_no", F.row_number().over(Window.orderBy(*order_by)))
