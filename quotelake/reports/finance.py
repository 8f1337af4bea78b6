"""Finance reports: commissions, receivables, margins and renegotiations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotelake.domain import IS_NET_REVISION, IS_WON
from quotelake.functions.columns import flag, aliased_exprs
from quotelake.functions.dates import seconds_between, year_month
from quotelake.functions.keys import dimension_key
from quotelake.functions.numbers import mean, safe_divide, total
from quotelake.operators.ordering import with_range_slices
from quotelake.plans.silver import Silver
from quotelake.reports.cuts import explode_by_segment, quotes_in_scope

_COMMISSION_TOTALS = {
    "commission_count": "count(*)",
    "base_total": total("base_amount"),
    "assessed_total": total("amount"),
    "paid_total": total("amount", "is_paid"),
}


def commissions_by_competence(silver: Silver) -> DataFrame:
    """Sum assessed and paid commission per accrual month (``competence``) and type. Malformed months get their own rows."""
    by_month = (
        silver["commissions"]
        .filter("in_scope")
        .groupBy("competence", "commission_type")
    )
    return by_month.agg(*aliased_exprs(**_COMMISSION_TOTALS))


def commissions_by_cut(
    silver: Silver, segments: Sequence[str] = ("unit", "seller", "channel", "partner")
) -> DataFrame:
    """Sum assessed and paid commission per accrual month, type and segment member of the related quote."""
    quotes = explode_by_segment(silver, quotes_in_scope(silver), segments).selectExpr(
        "id AS quote_id", "cut_name", "member_key"
    )
    commissions = silver.children_of(quotes, "commissions")
    by_member = commissions.groupBy(
        "competence", "commission_type", "cut_name", "member_key"
    )
    return by_member.agg(*aliased_exprs(**_COMMISSION_TOTALS))


def receivables(silver: Silver) -> DataFrame:
    """Return amounts due, received and overdue, and mean days late, per due month and payment method."""
    quote_ids = quotes_in_scope(silver).selectExpr("id AS quote_id")
    instalments = silver.children_of(quote_ids, "instalments").filter(
        "cancelled_on IS NULL"
    )
    return instalments.groupBy(
        *aliased_exprs(due_month=year_month("due_on")), "payment_form_id"
    ).agg(
        *aliased_exprs(
            instalment_count="count(*)",
            due_total=total("amount"),
            received_total=total("paid_total"),
            overdue_count="count_if(is_overdue)",
            overdue_total=total("amount", "is_overdue"),
            mean_days_late=mean("days_late"),
        )
    )


def category_margins(silver: Silver) -> DataFrame:
    """Return quoted value, sold value and margin over cost per year, category and room, before quote discounts."""
    quotes = quotes_in_scope(silver).selectExpr(
        "id AS quote_id", "phase", "year(registered_at) AS registered_year"
    )
    items = silver.children_of(quotes, "quote_items").filter("NOT is_cancelled")
    keys = aliased_exprs(
        category_key=dimension_key("category_id"), room_key=dimension_key("room_id")
    )
    totals = items.groupBy("registered_year", *keys).agg(
        *aliased_exprs(
            item_count="count(*)",
            quoted_total=total("line_total"),
            sold_total=total("line_total", IS_WON),
            sold_cost=total("line_cost", IS_WON),
        )
    )
    return totals.select(
        "*",
        *aliased_exprs(cost_margin=safe_divide("sold_total - sold_cost", "sold_total")),
    )


def renegotiations(silver: Silver) -> DataFrame:
    """Summarize each quote's net value revisions: count, longest gap, first and last amount, and price reductions.

    Automated repricing can skew the audit log towards one quote, so no window spans all of a quote's
    revisions. Each revision starts as its own run; runs are merged within range slices, then across them.
    """
    revisions = (
        silver["quote_audit"]
        .filter(IS_NET_REVISION)
        .select("quote_id", "changed_at", "id", "new_amount")
    )
    runs = with_range_slices(revisions, "quote_id", ["changed_at", "id"]).selectExpr(
        *("quote_id", "slice_no", "id"),
        "changed_at AS first_at",
        "changed_at AS last_at",
        "1L AS revision_count",
        "CAST(NULL AS BIGINT) AS longest_gap_seconds",
        "new_amount AS first_amount",
        "new_amount AS last_amount",
        "0L AS cut_count",
    )
    slice_aggregates = _merge_revision_runs(
        runs, ["quote_id", "slice_no"], "first_at, id"
    )
    return _merge_revision_runs(slice_aggregates, ["quote_id"], "slice_no").drop(
        "first_at", "last_at"
    )


def _merge_revision_runs(runs: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """Merge revision runs into one per key, accounting for time gaps and price reductions between adjacent runs."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {order_by}"
    runs_with_previous = runs.selectExpr(
        "*",
        f"row_number() OVER ({window_spec}) AS place",
        f"lag(last_at) OVER ({window_spec}) AS previous_at",
        f"lag(last_amount) IGNORE NULLS OVER ({window_spec}) AS previous_amount",
    )
    position_if_priced = "IF(first_amount IS NULL, NULL, place)"
    return runs_with_previous.groupBy(*keys).agg(
        *aliased_exprs(
            first_at="min(first_at)",
            last_at="max(last_at)",
            revision_count="sum(revision_count)",
            longest_gap_seconds=f"max(greatest(longest_gap_seconds, {seconds_between('previous_at', 'first_at')}))",
            first_amount=f"min_by(first_amount, {position_if_priced})",
            last_amount=f"max_by(last_amount, {position_if_priced})",
            cut_count=f"sum(cut_count + {flag('first_amount < previous_amount')})",
        )
    )
