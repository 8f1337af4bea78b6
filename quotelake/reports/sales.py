"""Sales totals, rankings and year-over-year comparisons. Sale dates come from the phase history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.domain import TOTAL_FEE, UNKNOWN_KEY, UNREGISTERED_PARTNER_KEY
from quotelake.functions.columns import aliased_exprs, is_in
from quotelake.functions.dates import month_and_day, years_before
from quotelake.functions.numbers import (
    to_money_total,
    safe_divide,
    rounded_ratio,
    total,
)
from quotelake.operators.ordering import with_rank
from quotelake.operators.versions import top_per_key
from quotelake.plans.calendar import calendar_days
from quotelake.plans.current import business_date
from quotelake.plans.dimensions import dim_partner
from quotelake.plans.rollups import with_item_totals
from quotelake.plans.silver import Silver
from quotelake.reports.cuts import (
    get_sales_with_won_date,
    explode_by_segment,
    explode_by_period,
)

_VOLUME_AGGREGATES = {"sale_count": "count(*)", "net_total": total("net")}


def sales_by_period(
    silver: Silver, segments: Sequence[str] = ("all", "seller", "channel", "partner")
) -> DataFrame:
    """Aggregate weekly, monthly and yearly sales per segment member, with largest sale, net margin and mean ticket.

    Zero-value sales are counted but excluded from the mean ticket. Sales are pre-aggregated by day, so
    exploding by period type replicates daily totals rather than individual sales.
    """
    daily_totals = (
        explode_by_segment(silver, get_sales_with_won_date(silver), segments)
        .groupBy("cut_name", "member_key", "won_on")
        .agg(
            *aliased_exprs(
                sales="count(*)",
                gross="sum(gross)",
                net="sum(net)",
                largest="max(net)",
                tickets="count_if(NOT is_zero_value)",
                ticket_net="sum(IF(is_zero_value, NULL, net))",
            )
        )
    )
    by_period = explode_by_period(daily_totals, "won_on").groupBy(
        "period_kind", "period_start", "cut_name", "member_key"
    )
    return by_period.agg(
        *aliased_exprs(
            sale_count="sum(sales)",
            gross_total=total("gross"),
            net_total=total("net"),
            largest_net="max(largest)",
            net_margin=safe_divide("sum(net)", "sum(gross)"),
            mean_ticket=safe_divide("sum(ticket_net)", "sum(tickets)"),
        )
    )


def top_partners(silver: Silver, years: Sequence[int], limit: int = 12) -> DataFrame:
    """Return the top registered partners by net sales in ``years``, merging partners with the same name and type."""
    sales = get_sales_with_won_date(silver).filter(is_in("year(won_on)", years))
    partners = dim_partner(silver).filter(
        f"NOT {is_in('partner_key', (UNKNOWN_KEY, UNREGISTERED_PARTNER_KEY))}"
    )
    partner_totals = (
        sales.groupBy(*aliased_exprs(partner_key="partner_id"))
        .agg(*aliased_exprs(sales="count(*)", net="sum(net)", fees="sum(partner_fee)"))
        .join(partners, "partner_key")
        .groupBy("partner_type", *aliased_exprs(partner_title="title"))
        .agg(
            *aliased_exprs(
                sale_count="sum(sales)", net_total=total("net"), fee_total=total("fees")
            )
        )
    )
    return with_rank(
        partner_totals,
        [F.desc("net_total"), F.asc("partner_title"), F.asc("partner_type")],
        limit,
    ).selectExpr(
        "partner_type",
        "partner_title",
        "rank_no",
        "sale_count",
        "net_total",
        "fee_total",
    )


def top_by_volume(
    silver: Silver,
    segments: Sequence[str] = ("seller", "customer", "channel", "partner"),
    limit: int = 10,
) -> DataFrame:
    """Return the top members by sale count per segment and year, breaking ties by higher net value.

    If ``segments`` includes customer, sales with a missing customer are excluded, as in the sales fact table.
    """
    sales = explode_by_segment(silver, get_sales_with_won_date(silver), segments)
    if "customer" in segments:
        sales = sales.filter("customer_key IS NOT NULL")
    member_totals = sales.groupBy(
        "cut_name", "member_key", *aliased_exprs(won_year="year(won_on)")
    ).agg(*aliased_exprs(**_VOLUME_AGGREGATES))
    order_by = "sale_count DESC, net_total DESC, member_key"
    return top_per_key(
        member_totals, ["cut_name", "won_year"], order_by, limit, "rank_no"
    ).selectExpr(
        "cut_name", "won_year", "rank_no", "member_key", "sale_count", "net_total"
    )


def sales_for_month(silver: Silver, years: Sequence[int], month: int) -> DataFrame:
    """Aggregate sales and fees for ``month`` in each of the given years."""
    sales = get_sales_with_won_date(silver).filter(
        f"{is_in('year(won_on)', years)} AND month(won_on) = {month:d}"
    )
    return sales.groupBy(*aliased_exprs(won_year="year(won_on)")).agg(
        *aliased_exprs(**_VOLUME_AGGREGATES, fee_total=total(TOTAL_FEE))
    )


def sales_for_years(silver: Silver, years: Sequence[int]) -> DataFrame:
    """Aggregate sales and fees per year, with the margin after discounts and the margin after cost."""
    sales = get_sales_with_won_date(silver, with_item_totals).filter(
        is_in("year(won_on)", years)
    )
    return sales.groupBy(*aliased_exprs(won_year="year(won_on)")).agg(
        *aliased_exprs(
            sale_count="count(*)",
            gross_total=total("gross"),
            net_total=total("net"),
            fee_total=total(TOTAL_FEE),
            net_margin=rounded_ratio("sum(net)", "sum(gross)", 20, 3),
            cost_margin=rounded_ratio("sum(margin_amount)", "sum(net)", 20, 3),
        )
    )


def year_to_date(silver: Silver) -> DataFrame:
    """Compare each year's sales up to the business date's month and day with the same period of the prior two years."""
    ytd_sales = (
        get_sales_with_won_date(silver)
        .withColumn("today", business_date(silver.quotes()))
        .filter(f"{month_and_day('won_on')} <= {month_and_day('today')}")
    )
    ytd_totals = ytd_sales.groupBy(*aliased_exprs(won_year="year(won_on)")).agg(
        *aliased_exprs(**_VOLUME_AGGREGATES)
    )

    def build_prior_net_expr(years_back: int) -> str:
        window_frame = (
            f"RANGE BETWEEN {years_back} PRECEDING AND {years_back} PRECEDING"
        )
        return to_money_total(f"max(net_total) OVER (ORDER BY won_year {window_frame})")

    # The unpartitioned window is safe because there is only one row per year.
    comparison = ytd_totals.select(
        "*",
        *aliased_exprs(
            prior_year_net=build_prior_net_expr(1),
            two_years_net=build_prior_net_expr(2),
        ),
    )
    return comparison.select(
        "*",
        *aliased_exprs(
            growth=safe_divide("net_total - prior_year_net", "prior_year_net")
        ),
    )


def daily_vs_prior_years(silver: Silver) -> DataFrame:
    """Return daily sales up to the business date, with the same day one and two years earlier and a YTD running total."""
    daily_totals = (
        get_sales_with_won_date(silver)
        .groupBy("won_on")
        .agg(*aliased_exprs(sales="count(*)", net="sum(net)"))
    )
    date_spine = (
        calendar_days(daily_totals.sparkSession)
        .withColumn("today", business_date(silver.quotes()))
        .filter("calendar_date <= today")
        .selectExpr("calendar_date", "explode(array(0, 1, 2)) AS years_back")
        .selectExpr("*", f"{years_before('calendar_date', 'years_back')} AS won_on")
    )
    comparison = (
        date_spine.join(daily_totals, "won_on", "left")
        .groupBy("calendar_date")
        .agg(
            *aliased_exprs(
                sale_count="coalesce(sum(IF(years_back = 0, sales, NULL)), 0)",
                net_total=total("net", "years_back = 0"),
                prior_year_net=total("net", "years_back = 1"),
                two_years_net=total("net", "years_back = 2"),
            )
        )
    )
    running_total = to_money_total(
        "sum(net_total) OVER (PARTITION BY year(calendar_date) ORDER BY calendar_date)"
    )
    return comparison.select("*", *aliased_exprs(running_net=running_total))
