"""Fact tables, limited to in-scope quotes and their child rows. Flags are 1 or 0 so they can be summed."""

from pyspark.sql import DataFrame

from quotelake.domain import IS_CLOSED, IS_LOST, IS_OPEN, IS_WON, PHASE_GROUP, TOTAL_FEE
from quotelake.functions.columns import flag, aliased_exprs
from quotelake.functions.dates import parse_year_month, date_key, year_key
from quotelake.functions.keys import dimension_key, partner_key, value_band_key
from quotelake.functions.numbers import to_money_total, safe_divide
from quotelake.operators.joins import with_child_aggregates
from quotelake.plans.funnel import funnel_positions
from quotelake.plans.rollups import with_closing, with_item_totals, with_receipt_flag
from quotelake.plans.silver import QUOTE_ROLLUPS, Silver

# Dimension keys used to segment quote metrics in reports.
SEGMENT_KEYS = {
    "unit_key": dimension_key("unit_id"),
    "seller_key": dimension_key("seller_id"),
    "channel_key": dimension_key("channel_id"),
    "partner_key": partner_key(),
}

# Columns shared by fact_quotes and fact_won_quotes.
_QUOTE_COLUMNS = {
    "quote_id": "id",
    "quote_no": "quote_no",
    "registered_key": date_key("registered_at"),
    "closed_key": date_key("closed_at"),
    "customer_key": "customer_key",
    **SEGMENT_KEYS,
    "loss_reason_key": dimension_key("loss_reason_id"),
    "designer_key": dimension_key("designer_id"),
    "value_band_key": value_band_key("gross"),
    "gross": "gross",
    "discount": "discount",
    "discount_pct": "discount_pct",
    "net": "net",
    "seller_fee": "coalesce(seller_fee, 0)",
    "partner_fee": "coalesce(partner_fee, 0)",
    "designer_fee": "coalesce(designer_fee, 0)",
    "item_count": "item_count",
    "item_cost": "item_cost",
    "margin_amount": "margin_amount",
    "days_to_close": "days_to_close",
    "is_zero_value": flag("is_zero_value"),
    "has_partner": flag("partner_id IS NOT NULL"),
    "won_without_receipt": flag("won_without_receipt"),
    "registered_at": "registered_at",
    "closed_at": "closed_at",
}


def _select_parent_quotes(quotes: DataFrame, *columns: str) -> DataFrame:
    """Select ``quote_id``, the segment keys and ``columns`` from in-scope quotes, for joining to a child table."""
    return quotes.filter("in_scope").select(
        *aliased_exprs(quote_id="id", **SEGMENT_KEYS), *columns
    )


def _get_first_quote_ids(quotes: DataFrame) -> DataFrame:
    """Return the ``id`` of each canonical customer's first quote.

    Uses a ``min`` aggregate to avoid skew: a ``row_number`` window would sort all of a walk-in
    customer's quotes in a single task.
    """
    earliest = quotes.groupBy("customer_key").agg(
        *aliased_exprs(earliest="min(struct(registered_at, id))")
    )
    return earliest.selectExpr("earliest.id", "true AS is_first")


def fact_quotes(silver: Silver) -> DataFrame:
    """Build the quote fact: one row per quote in its current state, partitioned by registration year."""
    quotes = silver.customer_quotes(*QUOTE_ROLLUPS).join(
        _get_first_quote_ids(silver.customer_quotes()), "id", "left"
    )
    return quotes.select(
        *aliased_exprs(
            **_QUOTE_COLUMNS,
            phase="phase",
            phase_group="phase_group",
            work_status="work_status",
            item_gross="item_gross",
            follow_up_count="follow_up_count",
            revision_count="revision_count",
            is_won=flag(IS_WON),
            is_lost=flag(IS_LOST),
            is_open=flag(IS_OPEN),
            is_closed=flag(IS_CLOSED),
            is_item_mismatch=flag("is_item_mismatch"),
            won_without_stages=flag("won_without_stages"),
            is_date_fixed=flag("is_sentinel OR is_early_close"),
            is_returning=flag("is_first IS NULL"),
            fact_year=year_key("registered_at"),
        )
    )


def fact_won_quotes(silver: Silver) -> DataFrame:
    """Build the sales fact: one row per won quote, partitioned by the year it was won.

    Includes margins, fees and the amount collected on non-cancelled receipts.
    """
    sales = with_child_aggregates(
        silver.customer_quotes(
            with_closing, with_item_totals, with_receipt_flag
        ).filter(IS_WON),
        silver["instalments"].filter("receipt_cancelled_on IS NULL"),
        "quote_id",
        instalment_count="count(*)",
        received="sum(paid_total)",
        first_paid_on="min(first_paid_on)",
        overdue_count="count_if(is_overdue)",
    )
    return sales.select(
        *aliased_exprs(
            **_QUOTE_COLUMNS,
            won_key=date_key("closed_at"),
            payment_form_key=dimension_key("payment_form_id"),
            first_payment_key=date_key("first_paid_on"),
            net_margin=f"IF(gross > 0, {safe_divide('net', 'gross')}, NULL)",
            cost_margin=f"IF(net > 0, {safe_divide('margin_amount', 'net')}, NULL)",
            fee_total=to_money_total(TOTAL_FEE),
            instalment_count="coalesce(instalment_count, 0)",
            received=to_money_total("received"),
            overdue_count="coalesce(overdue_count, 0)",
            sale_count="1",
            fact_year=year_key("closed_at"),
        )
    )


def fact_commissions(silver: Silver) -> DataFrame:
    """Build the commission fact: one row per commission, dated by its accrual month (``competence``).

    Rows with a malformed month go to the unknown-year partition.
    """
    commissions = (
        silver["commissions"]
        .filter("in_scope")
        .selectExpr("*", f"{parse_year_month('competence')} AS month")
    )
    return commissions.select(
        *aliased_exprs(
            commission_id="id",
            quote_id="quote_id",
            competence="competence",
            competence_key=date_key("month"),
            assessed_key=date_key("assessed_on"),
            paid_key=date_key("paid_on"),
            seller_key=dimension_key("staff_id"),
            partner_key=dimension_key("partner_id"),
            unit_key=dimension_key("unit_id"),
            channel_key=dimension_key("channel_id"),
            commission_type="commission_type",
            pct="pct",
            expected_pct="expected_pct",
            base_amount="base_amount",
            amount="amount",
            amount_gap="amount_gap",
            is_divergent=flag("is_divergent"),
            is_paid=flag("is_paid"),
            fact_year=year_key("month"),
        )
    )


def fact_funnel_position(silver: Silver) -> DataFrame:
    """Build month-end snapshots of quote counts and amounts by unit, seller, channel, partner and phase."""
    quotes = (
        silver.quotes()
        .filter("in_scope")
        .select("id", "registered_at", "gross", "net", *aliased_exprs(**SEGMENT_KEYS))
    )
    return funnel_positions(silver, quotes, [*SEGMENT_KEYS, "phase"]).selectExpr(
        f"{date_key('position_date')} AS position_key",
        "*",
        f"{PHASE_GROUP} AS phase_group",
        f"{year_key('position_date')} AS fact_year",
    )


def fact_quote_items(silver: Silver) -> DataFrame:
    """Build the item fact: one row per item, including cancelled ones, partitioned by quote registration year."""
    return silver.children_of(
        _select_parent_quotes(silver.quotes(), "registered_at", "phase"), "quote_items"
    ).select(
        *aliased_exprs(
            item_id="id",
            quote_id="quote_id",
            registered_key=date_key("registered_at"),
            unit_key="unit_key",
            seller_key="seller_key",
            channel_key="channel_key",
            phase="phase",
            product_key="product_id",
            category_key="category_id",
            room_key=dimension_key("room_id"),
            quantity="quantity",
            unit_price="unit_price",
            line_total="line_total",
            line_cost="coalesce(line_cost, 0)",
            margin_amount="margin_amount",
            is_cancelled=flag("is_cancelled"),
            is_won=flag(IS_WON),
            fact_year=year_key("registered_at"),
        )
    )


def fact_instalments(silver: Silver) -> DataFrame:
    """Build the instalment fact: one row per non-cancelled instalment, partitioned by due year."""
    quotes = _select_parent_quotes(silver.customer_quotes(), "customer_key")
    return (
        silver.children_of(quotes, "instalments")
        .filter("cancelled_on IS NULL")
        .select(
            *aliased_exprs(
                instalment_id="id",
                quote_id="quote_id",
                due_key=date_key("due_on"),
                paid_key=date_key("first_paid_on"),
                customer_key="customer_key",
                seller_key="seller_key",
                unit_key="unit_key",
                payment_form_key=dimension_key("payment_form_id"),
                instalment_no="instalment_no",
                receipt_instalments="receipt_instalments",
                amount="amount",
                paid_total=to_money_total("paid_total"),
                is_paid=flag("is_paid"),
                is_overdue=flag("is_overdue"),
                days_late="coalesce(days_late, 0)",
                fact_year=year_key("due_on"),
            )
        )
    )


def fact_follow_ups(silver: Silver) -> DataFrame:
    """Build the follow-up fact: one row per contact, partitioned by contact year.

    ``seller_key`` identifies the staff member who made the contact, not the quote's seller.
    """
    return silver.children_of(
        _select_parent_quotes(silver.quotes()), "follow_ups"
    ).select(
        *aliased_exprs(
            follow_up_id="id",
            quote_id="quote_id",
            contact_key=date_key("contacted_at"),
            seller_key=dimension_key("staff_id"),
            unit_key="unit_key",
            channel_key="channel_key",
            contact_type="contact_type",
            has_next_contact=flag("next_contact_on IS NOT NULL"),
            contact_count="1",
            fact_year=year_key("contacted_at"),
        )
    )
