"""Per-key deduplication and row version filtering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: str, limit: int, rank_column: str
) -> DataFrame:
    """Return the top ``limit`` rows per key by ``order_by`` (a SQL ORDER BY list), ranked from 1.

    Spark applies the limit in each task before the shuffle, so even a heavily skewed key
    shuffles at most ``limit`` rows per task.
    """
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS {rank_column}"
    return rows.selectExpr("*", rank).filter(f"{rank_column} <= {limit}")


def first_per_key(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per key by ``order_by``, with all its columns."""
    return top_per_key(rows, keys, order_by, 1, "_place").drop("_place")


def current_rows(
    versions: DataFrame,
    key: str = "id",
    version: str = "row_version",
    tie_breaker: str | None = None,
) -> DataFrame:
    """Return the latest version of each key, regardless of duplicate rows or arrival order."""
    order_by = (
        f"{version} DESC"
        if tie_breaker is None
        else f"{version} DESC, {tie_breaker} DESC"
    )
    return first_per_key(versions, [key], order_by)


def versions_between(
    versions: DataFrame, watermark: int | None, upper_bound: int | None = None
) -> DataFrame:
    """Return rows with ``watermark < row_version <= upper_bound``; None leaves that side unbounded.

    The filter is pushed down to the scan, where Parquet statistics or a database index skip older rows.
    """
    if watermark is not None:
        versions = versions.filter(f"row_version > {watermark:d}")
    if upper_bound is not None:
        versions = versions.filter(f"row_version <= {upper_bound:d}")
    return versions
