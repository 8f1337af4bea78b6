"""Exact percentiles that, unlike Spark's built-in aggregate, avoid collecting a series in one task."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.columns import aliased_exprs
from quotelake.sources.tables import create_literal_df

# Order-preserving logarithmic bins, about 0.1% wide. The full range of a money type fits in 57,000 bins.
_BIN = "CAST(sign(value) * floor(log1p(abs(CAST(value AS DOUBLE))) * 1024) AS INT)"


def exact_percentiles(
    values: DataFrame, percentiles: Mapping[str, tuple[str, float]]
) -> DataFrame:
    """Return linearly interpolated percentiles as rows of ``label`` and ``percentile``.

    ``values`` has the columns ``series``, a numeric ``value`` and ``weight``, the value's frequency.
    ``percentiles`` maps each label to a series and a fraction. Null values are ignored,
    and an empty series produces no row.

    A histogram locates the bins containing the two ranks on either side of each percentile, and only
    the distinct values in those bins are sorted.
    """
    targets = create_literal_df(
        values.sparkSession,
        [
            (label, series, fraction)
            for label, (series, fraction) in percentiles.items()
        ],
        "label string, series string, fraction double",
    )
    # Both passes use the same filter, so they share one scan and one shuffle of the input.
    value_counts = (
        values.filter("series IS NOT NULL AND value IS NOT NULL")
        .groupBy("series", "value")
        .agg(*aliased_exprs(weight="sum(weight)"))
        .selectExpr("*", f"coalesce({_BIN}, 0) AS bin")
    )
    histogram = (
        value_counts.groupBy("series", "bin")
        .agg(*aliased_exprs(in_bin="sum(weight)"))
        .selectExpr(
            "*",
            "sum(in_bin) OVER (PARTITION BY series ORDER BY bin) - in_bin AS below_bin",
            "sum(in_bin) OVER (PARTITION BY series) AS in_series",
        )
    )
    target_bins = (
        histogram.join(F.broadcast(targets), "series")
        .selectExpr("*", "fraction * (in_series - 1) AS position")
        .filter("below_bin <= ceil(position) AND floor(position) < below_bin + in_bin")
    )
    # At most two bins per label are broadcast.
    candidates = value_counts.join(
        F.broadcast(target_bins), ["series", "bin"]
    ).selectExpr(
        "label",
        "position",
        "CAST(value AS DOUBLE) AS number",
        "below_bin + sum(weight) OVER (PARTITION BY label, bin ORDER BY value) AS reached",
    )
    bounds = candidates.groupBy("label", "position").agg(
        *aliased_exprs(
            lower="min(IF(reached > floor(position), number, NULL))",
            upper="min(IF(reached > ceil(position), number, NULL))",
        )
    )
    return bounds.selectExpr(
        "label", "lower + (position - floor(position)) * (upper - lower) AS percentile"
    )
