"""Quote-level rollups of child tables. Each function adds columns to quotes and preserves every row."""

from pyspark.sql import DataFrame

from quotelake.domain import (
    IS_CLOSED,
    IS_NET_REVISION,
    IS_WON,
    ITEM_TOLERANCE,
    NO_WORK_STATUS,
)
from quotelake.functions.dates import days_between
from quotelake.functions.numbers import to_money_total
from quotelake.operators.joins import lookup, with_child_count, with_child_aggregates
from quotelake.plans.current import Current, registry_rows


def with_closing(quotes: DataFrame, current: Current) -> DataFrame:
    """Add ``closed_at`` and ``days_to_close`` for closed quotes.

    Uses the first transition into a closed phase, because the manually entered close time is unreliable.
    """
    closing_entries = current["quote_phases"].filter(IS_CLOSED)
    closed_at = f"IF({IS_CLOSED}, first_closing, NULL)"
    return with_child_aggregates(
        quotes, closing_entries, "quote_id", first_closing="min(entered_at)"
    ).selectExpr(
        "* EXCEPT (first_closing)",
        f"{closed_at} AS closed_at",
        f"{days_between('registered_at', closed_at)} AS days_to_close",
    )


def with_item_totals(quotes: DataFrame, current: Current) -> DataFrame:
    """Add totals of non-cancelled items and flag header mismatches. Header amounts remain the source of truth."""
    items = current["quote_items"].filter("cancelled_at IS NULL")
    aggregated = with_child_aggregates(
        quotes,
        items,
        "quote_id",
        lines="count(*)",
        price="sum(line_total)",
        cost="sum(line_cost)",
    )
    return aggregated.selectExpr(
        "* EXCEPT (lines, price, cost)",
        "coalesce(lines, 0) AS item_count",
        f"{to_money_total('price')} AS item_gross",
        f"{to_money_total('cost')} AS item_cost",
        f"abs(gross - coalesce(price, 0)) > {ITEM_TOLERANCE} AS is_item_mismatch",
        f"{to_money_total('net - coalesce(cost, 0)')} AS margin_amount",
    )


def with_follow_up_count(quotes: DataFrame, current: Current) -> DataFrame:
    """Add the number of customer follow-ups for each quote."""
    return with_child_count(
        quotes, current["follow_ups"], "quote_id", "follow_up_count"
    )


def with_revision_count(quotes: DataFrame, current: Current) -> DataFrame:
    """Add the number of revisions to each quote's net amount."""
    revisions = current.with_columns(
        "quote_audit", f"{IS_NET_REVISION} AS is_revision"
    ).filter("is_revision")
    return with_child_count(quotes, revisions, "quote_id", "revision_count")


def with_work_status(quotes: DataFrame, current: Current) -> DataFrame:
    """Add the title of the latest non-cancelled work stage, and flag won quotes that have none."""
    stage_titles = registry_rows(current, "stage").selectExpr("id AS stage_id", "title")
    stages = lookup(
        current["quote_stages"].filter("cancelled_at IS NULL"), stage_titles, "stage_id"
    )
    return with_child_aggregates(
        quotes,
        stages,
        "quote_id",
        last_stage="max_by(title, struct(registered_at, id))",
    ).selectExpr(
        "* EXCEPT (last_stage)",
        f"coalesce(last_stage, '{NO_WORK_STATUS}') AS work_status",
        f"{IS_WON} AND last_stage IS NULL AS won_without_stages",
    )


def with_receipt_flag(quotes: DataFrame, current: Current) -> DataFrame:
    """Flag won quotes for which no instalment was ever issued."""
    return with_child_aggregates(
        quotes, current["instalments"], "quote_id", issued="count(*)"
    ).selectExpr(
        "* EXCEPT (issued)", f"{IS_WON} AND issued IS NULL AS won_without_receipt"
    )
