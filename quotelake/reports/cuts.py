"""Shared report helpers: quote scope filters, and the segments and periods that reports group by."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotelake.domain import IS_WON
from quotelake.functions.keys import dimension_key, value_band_key
from quotelake.plans.facts import SEGMENT_KEYS
from quotelake.plans.rollups import with_closing
from quotelake.plans.silver import Rollup, Silver

# Maps each segment to the SQL expression for a quote's dimension key in that segment.
SEGMENTS = {
    "all": "0",
    "unit": SEGMENT_KEYS["unit_key"],
    "seller": SEGMENT_KEYS["seller_key"],
    "channel": SEGMENT_KEYS["channel_key"],
    "partner": SEGMENT_KEYS["partner_key"],
    "customer": dimension_key("customer_key"),
    "value_band": value_band_key("gross"),
}
PERIODS = ("week", "month", "year")


def quotes_in_scope(silver: Silver, *rollups: Rollup) -> DataFrame:
    """Return the quotes included in reports: sales proposals that weren't cancelled."""
    return silver.quotes(*rollups).filter("in_scope")


def get_sales_with_won_date(silver: Silver, *rollups: Rollup) -> DataFrame:
    """Return won quotes that have a closing date in their phase history, adding it as ``won_on``."""
    sales = quotes_in_scope(silver, with_closing, *rollups).filter(
        f"{IS_WON} AND closed_at IS NOT NULL"
    )
    return sales.selectExpr("*", "CAST(closed_at AS DATE) AS won_on")


def explode_by_segment(
    silver: Silver, quotes: DataFrame, segments: Sequence[str]
) -> DataFrame:
    """Return one row per quote and segment, with ``cut_name`` and ``member_key``, so one aggregation covers them all.

    In the customer segment, a quote with a missing customer maps to the unknown member, so all
    segments have the same totals.
    """
    if "customer" in segments:
        quotes = silver.with_customer_key(quotes, "left")
    stack_args = ", ".join(
        f"'{segment}', CAST({SEGMENTS[segment]} AS BIGINT)" for segment in segments
    )
    return quotes.selectExpr(
        "*", f"stack({len(segments)}, {stack_args}) AS (cut_name, member_key)"
    )


def explode_by_period(df: DataFrame, date_column: str) -> DataFrame:
    """Repeat each row per period type, adding ``period_kind`` and ``period_start``. Weeks start on Monday."""
    stack_args = ", ".join(
        f"'{period}', trunc({date_column}, '{period}')" for period in PERIODS
    )
    return df.selectExpr(
        "*", f"stack({len(PERIODS)}, {stack_args}) AS (period_kind, period_start)"
    )
