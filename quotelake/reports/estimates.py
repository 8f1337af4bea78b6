"""Approximate aggregates from fixed-size sketches, for dashboards where exact results are too expensive."""

from pyspark.sql import DataFrame

from quotelake.functions.columns import aliased_exprs
from quotelake.plans.silver import Silver
from quotelake.reports.cuts import SEGMENTS, quotes_in_scope
from quotelake.settings.bands import ALL_YEARS


def estimate_ticket_percentiles(silver: Silver, accuracy: int = 2000) -> DataFrame:
    """Estimate the median and 90th percentile of positive gross values, per registration year and overall.

    The rank error is at most the number of quotes divided by ``accuracy``.
    """
    gross_values = (
        quotes_in_scope(silver)
        .filter("gross > 0")
        .selectExpr(
            "gross",
            f"explode(array(year(registered_at), {ALL_YEARS})) AS registered_year",
        )
    )
    percentiles_expr = (
        f"percentile_approx(CAST(gross AS DOUBLE), array(0.5, 0.9), {accuracy:d})"
    )
    yearly_stats = gross_values.groupBy("registered_year").agg(
        *aliased_exprs(quote_count="count(*)", gross=percentiles_expr)
    )
    return yearly_stats.selectExpr(
        "registered_year",
        "quote_count",
        "gross[0] AS gross_median",
        "gross[1] AS gross_p90",
    )


def estimate_distinct_customers(silver: Silver, lg_config_k: int = 15) -> DataFrame:
    """Estimate each channel's distinct customer count, per registration year and overall.

    The overall estimate merges the yearly HyperLogLog sketches, so the quotes are scanned once. The
    standard error is about ``1.04 / sqrt(2 ** lg_config_k)``, or 0.6% by default.
    """
    yearly_sketches = (
        quotes_in_scope(silver)
        .groupBy(
            *aliased_exprs(channel_key=SEGMENTS["channel"], year="year(registered_at)")
        )
        .agg(
            *aliased_exprs(
                quotes="count(*)",
                sketch=f"hll_sketch_agg(customer_id, {lg_config_k:d})",
            )
        )
    )
    exploded = yearly_sketches.selectExpr(
        "*", f"explode(array(year, {ALL_YEARS})) AS registered_year"
    )
    return exploded.groupBy("channel_key", "registered_year").agg(
        *aliased_exprs(
            quote_count="sum(quotes)",
            customer_estimate="hll_sketch_estimate(hll_union_agg(sketch))",
        )
    )
