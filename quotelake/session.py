"""Spark session setup for the CLI. The library itself works with any session it is given."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

# None of these settings affects results.
RECOMMENDED_SETTINGS = {
    # Splitting a skewed join partition is worth an extra shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark reports only average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A refresh compiles far more classes than the default cache size of 100, and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Compressed Parquet expands about 8x in memory, so a task can sort this much without spilling.
_STORED_BYTES_PER_PARTITION = 32 * 2**20
_MAX_PARTITIONS = 200_000


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Raise the initial shuffle partition count to fit the on-disk input size, unless it is already set.

    Adaptive query execution coalesces small partitions, but it can't split those of a sort or
    an aggregation, so too few partitions cost more than too many.
    """
    num_partitions = min(
        math.ceil(input_bytes / _STORED_BYTES_PER_PARTITION), _MAX_PARTITIONS
    )
    is_unset = spark.conf.get(_INITIAL_PARTITIONS_KEY, None) is None
    if is_unset and num_partitions > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, num_partitions)
