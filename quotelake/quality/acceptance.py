"""Acceptance checks that validate a source's volume, funnel, value, defect and integrity metrics.

Each check family computes metrics over the current rows and returns ``check_name``, ``check_year`` and ``observed``.
The acceptance bands define which checks exist, so a check with missing data fails instead of being skipped.
"""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame

from quotelake import domain
from quotelake.domain import IN_SCOPE, IS_CLOSED, IS_OPEN, IS_WON
from quotelake.functions.columns import literal, aliased_exprs
from quotelake.functions.dates import days_between
from quotelake.functions.numbers import safe_divide, fraction_where
from quotelake.operators.joins import lookup, with_child_aggregates
from quotelake.operators.measures import aggregate_to_rows
from quotelake.operators.percentiles import exact_percentiles
from quotelake.plans.current import Current, business_time, registry_rows
from quotelake.quality.profile import (
    DIFFERS_FROM_ITEMS,
    PROFILED_CHILDREN,
    profiled_quotes,
)
from quotelake.settings.bands import ALL_YEARS, AcceptanceBand
from quotelake.sources.location import materialize
from quotelake.sources.tables import Tables, create_literal_df, union_all

CHECKED_TABLES = ("registry", "quote_headers", "quote_audit", *PROFILED_CHILDREN)

# The last year of the business plan. Its conversion band accounts for recent quotes that haven't settled yet.
YEAR_IN_PROGRESS = 2026

# Expected maximum days for a quote to close, for work on a sale to start, and for its commission to be assessed.
DAYS_TO_SETTLE = 180
DAYS_TO_START_WORK = 60
DAYS_TO_ASSESS = 45


def _older_than(time_column: str, days: int) -> str:
    return f"({time_column} <= now - INTERVAL {days} DAYS)"


# Aggregate over quotes; requires a ``now`` column. Wins close sooner than losses,
# so including recent quotes would inflate a past year's conversion rate.
SETTLED_CONVERSION = fraction_where(
    IS_WON,
    f"{IS_CLOSED} AND (year(registered_at) >= {YEAR_IN_PROGRESS} OR {_older_than('registered_at', DAYS_TO_SETTLE)})",
)


def _with_business_time(df: DataFrame, current: Tables) -> DataFrame:
    return df.withColumn("now", business_time(current["quote_headers"]))


def _measure_overall(df: DataFrame, **aggregates: str) -> DataFrame:
    return aggregate_to_rows(df, aggregates, "check_name", "observed").selectExpr(
        "*", f"{ALL_YEARS} AS check_year"
    )


def measure_yearly(quotes: DataFrame, /, **aggregates: str) -> DataFrame:
    """Compute each aggregate per registration year and across all years."""
    by_year = quotes.selectExpr("*", "year(registered_at) AS registered_year").rollup(
        "registered_year"
    )
    stack_args = ", ".join(
        f"{literal(name)}, CAST({name} AS DOUBLE)" for name in aggregates
    )
    return by_year.agg(*aliased_exprs(**aggregates)).selectExpr(
        f"coalesce(registered_year, {ALL_YEARS}) AS check_year",
        f"stack({len(aggregates)}, {stack_args}) AS (check_name, observed)",
    )


def measure_volume(current: Current) -> DataFrame:
    """Count quotes and active sellers per year, and the rows in the two largest tables."""
    quotes = current["quote_headers"].filter(IN_SCOPE)
    return union_all(
        [
            measure_yearly(
                quotes, quotes="count(*)", sellers="count(DISTINCT seller_id)"
            ),
            _measure_overall(current.id_count("quote_items"), items="max(id_count)"),
            _measure_overall(
                current.id_count("quote_audit"), audit_rows="max(id_count)"
            ),
        ]
    )


def measure_funnel(current: Tables) -> DataFrame:
    """Compute the conversion rate, share of open quotes, channel mix and high-to-low season ratio."""
    channels = registry_rows(current, "channel").selectExpr(
        "id AS channel_id", "subtype", "true AS has_channel"
    )
    quotes = lookup(
        current["quote_headers"].filter(IN_SCOPE), channels, "channel_id", "left"
    )
    in_full_year = f"year(registered_at) BETWEEN {domain.CALENDAR_START.year} AND {YEAR_IN_PROGRESS - 1}"
    return measure_yearly(
        _with_business_time(quotes, current),
        conversion=SETTLED_CONVERSION,
        open_share=fraction_where(IS_OPEN),
        partner_share=fraction_where("partner_id IS NOT NULL"),
        architect_share=fraction_where("subtype = 'ARQUITETOS'", "has_channel"),
        own_channel_share=fraction_where("subtype = 'CANAL_PROPRIO'", "has_channel"),
        seasonality=safe_divide(
            f"count_if({in_full_year} AND month(registered_at) BETWEEN 8 AND 11)",
            f"count_if({in_full_year} AND month(registered_at) <= 2)",
        ),
    )


def measure_value(current: Tables) -> DataFrame:
    """Compute exact deal size and days-to-close percentiles, plus discount, seller fee and repeat customer rates."""
    # Materialize once: three metrics read different columns, so each would repeat the version deduplication.
    required_columns = (
        "id",
        "customer_id",
        "phase",
        "registered_at",
        "gross",
        "net",
        "seller_fee",
    )
    quotes = materialize(
        current["quote_headers"].filter(IN_SCOPE).select(*required_columns),
        "valued-quotes",
    )
    deal_sizes = quotes.selectExpr(
        f"stack(2, 'gross', gross, 'won_net', IF({IS_WON}, net, NULL)) AS (series, value)",
        "1L AS weight",
    ).filter("value > 0")
    close_events = (
        current["quote_phases"]
        .filter(IS_CLOSED)
        .groupBy(
            *aliased_exprs(
                id="quote_id",
                series=f"IF({IS_WON}, 'to_win', 'to_lose')",
                day="CAST(entered_at AS DATE)",
            )
        )
        .agg(*aliased_exprs(weight="count(*)"))
    )
    durations = close_events.join(quotes, "id").selectExpr(
        "series", f"{days_between('registered_at', 'day')} AS value", "weight"
    )
    percentile_specs = {
        "gross_median": ("gross", 0.5),
        "gross_p90": ("gross", 0.9),
        "won_net_median": ("won_net", 0.5),
        "days_to_win": ("to_win", 0.5),
        "days_to_lose": ("to_lose", 0.5),
    }
    percentiles = exact_percentiles(deal_sizes.unionByName(durations), percentile_specs)
    won_totals = {
        column: f"sum(IF({IS_WON}, {column}, NULL))"
        for column in ("gross", "net", "seller_fee")
    }
    shares = _measure_overall(
        quotes.groupBy("customer_id").agg(
            *aliased_exprs(quote_count="count(*)", **won_totals)
        ),
        discount=safe_divide("sum(gross) - sum(net)", "sum(gross)"),
        seller_fee_share=safe_divide("sum(seller_fee)", "sum(net)"),
        recurrent_share=fraction_where("quote_count > 1"),
    )
    return shares.union(percentiles.selectExpr("label", "percentile", str(ALL_YEARS)))


def measure_dirt(current: Tables) -> DataFrame:
    """Compute the rates of known data quality defects. Unusually low rates are as suspicious as high ones."""
    quotes = profiled_quotes(current, "follow_ups", "quote_stages").filter(IN_SCOPE)
    return _measure_overall(
        _with_business_time(quotes, current),
        sentinel_close=fraction_where(domain.CLOSED_AT_PLACEHOLDER, IS_CLOSED),
        early_close=fraction_where(domain.CLOSED_BEFORE_REGISTERED, IS_CLOSED),
        zero_value=fraction_where("gross = 0"),
        no_follow_up=fraction_where("follow_up_rows IS NULL"),
        won_without_stages=fraction_where(
            "stage_rows IS NULL",
            f"{IS_WON} AND {_older_than('registered_at', DAYS_TO_START_WORK)}",
        ),
    )


def measure_integrity(current: Tables) -> DataFrame:
    """Measure integrity beyond foreign keys: item totals, missing child rows and consistency with phase history."""
    wins_due_commission = _with_business_time(current["quote_phases"], current).filter(
        f"{IS_WON} AND {_older_than('entered_at', DAYS_TO_ASSESS)}"
    )
    quotes = profiled_quotes(
        current, "quote_items", "quote_phases", "instalments", "commissions"
    )
    is_sale = f"{IN_SCOPE} AND {IS_WON}"
    return _measure_overall(
        with_child_aggregates(
            quotes, wins_due_commission, "quote_id", old_wins="count(*)"
        ),
        item_mismatch=fraction_where(DIFFERS_FROM_ITEMS, "cancelled_at IS NULL"),
        close_date_coherent=fraction_where(
            f"(finished_at IS NOT NULL) = {IS_CLOSED}", "cancelled_at IS NULL"
        ),
        no_items=fraction_where("item_total IS NULL"),
        won_without_receipt=fraction_where("instalment_rows IS NULL", is_sale),
        won_without_commission=safe_divide(
            f"sum(IF({is_sale} AND commission_rows IS NULL, coalesce(old_wins, 0), 0))",
            f"sum(IF({is_sale}, old_wins, 0))",
        ),
        phase_matches_trail=fraction_where(
            "phase = trail_phase", "trail_phase IS NOT NULL"
        ),
    )


CHECK_FAMILIES = {
    "volume": measure_volume,
    "funnel": measure_funnel,
    "value": measure_value,
    "dirt": measure_dirt,
    "integrity": measure_integrity,
}


def check_against_bands(
    metrics: DataFrame, bands: Sequence[AcceptanceBand]
) -> DataFrame:
    """Return one row per band with the observed value and whether it is in range. A missing value fails."""
    expected = create_literal_df(
        metrics.sparkSession,
        map(astuple, bands),
        "family string, check_name string, check_year int, band_low double, band_high double",
    )
    return expected.join(metrics, ["check_name", "check_year"], "left").selectExpr(
        *("family", "check_name", "check_year", "observed", "band_low", "band_high"),
        "coalesce(observed BETWEEN band_low AND band_high, false) AS ok",
    )


def run_family_checks(
    current: Current, family: str, bands: Sequence[AcceptanceBand]
) -> DataFrame:
    """Run the acceptance checks for one check family."""
    return check_against_bands(
        CHECK_FAMILIES[family](current),
        [band for band in bands if band.family == family],
    )
