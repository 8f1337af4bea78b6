"""Diagnostic queries for known defects in the source data. Each shows where a defect is concentrated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake import domain
from quotelake.domain import IN_SCOPE, IS_CLOSED, IS_LOST, IS_OPEN, IS_WON
from quotelake.functions.columns import literal, aliased_exprs, is_in
from quotelake.functions.dates import days_between
from quotelake.functions.numbers import rounded_ratio, fraction_where
from quotelake.operators.joins import lookup, salted_lookup, with_child_aggregates
from quotelake.operators.ordering import with_range_slices
from quotelake.plans.current import Current, business_date, registry_rows
from quotelake.plans.members import UNKNOWN_CODE
from quotelake.plans.silver import normalize_customer_names
from quotelake.quality.profile import DIFFERS_FROM_ITEMS, profiled_quotes

# A payment within this many days of its due date doesn't count as late.
GRACE_DAYS = 5

IS_MONEY_CHANGE = is_in("field_name", (domain.NET_FIELD, domain.DISCOUNT_FIELD))
IS_PAST_DUE = "(NOT is_paid AND due_on < today)"

_SPELLING_SEPARATOR = " | "


def sentinel_closes(current: Current) -> DataFrame:
    """Count closed quotes with the 1900 sentinel as their close timestamp, per phase."""
    closed_quotes = current["quote_headers"].filter(f"{IN_SCOPE} AND {IS_CLOSED}")
    return closed_quotes.groupBy("phase").agg(
        *aliased_exprs(
            quote_count="count(*)",
            sentinel_count=f"count_if({domain.CLOSED_AT_PLACEHOLDER})",
        )
    )


def earliest_closes(current: Current, limit: int = 15) -> DataFrame:
    """Return the quotes whose manually entered close timestamp precedes registration by the most days."""
    early_closes = current["quote_headers"].filter(
        f"{IN_SCOPE} AND {IS_CLOSED} AND {domain.CLOSED_BEFORE_REGISTERED}"
    )
    day_gap = days_between("registered_at", "finished_at")
    quotes_with_gap = early_closes.selectExpr(
        "id AS quote_id",
        "quote_no",
        "registered_at",
        "finished_at",
        f"{day_gap} AS day_gap",
    )
    return quotes_with_gap.orderBy("day_gap", "quote_id").limit(limit)


def funnel_portrait(current: Current) -> DataFrame:
    """Summarize outcomes, conversion rate, net value and zero-value quotes per registration year."""
    by_year = (
        current["quote_headers"]
        .filter(IN_SCOPE)
        .groupBy(*aliased_exprs(registered_year="year(registered_at)"))
    )
    return by_year.agg(
        *aliased_exprs(
            quote_count="count(*)",
            won_count=f"count_if({IS_WON})",
            lost_count=f"count_if({IS_LOST})",
            open_count=f"count_if({IS_OPEN})",
            zero_value_count="count_if(gross = 0)",
            conversion=rounded_ratio(
                f"count_if({IS_WON})", f"count_if({IS_CLOSED})", 5, 3
            ),
            net_millions=rounded_ratio("sum(net)", "1000000", 20, 1),
        )
    )


def header_vs_items(current: Current) -> DataFrame:
    """Count mismatches between header and active item totals per year, and those explained by cancelled items."""
    quotes = profiled_quotes(current, "quote_items").filter("cancelled_at IS NULL")
    matches_all_items = (
        f"abs(gross - coalesce(item_total, 0)) <= {domain.ITEM_TOLERANCE}"
    )
    return quotes.groupBy(*aliased_exprs(registered_year="year(registered_at)")).agg(
        *aliased_exprs(
            quote_count="count(*)",
            mismatch_count=f"count_if({DIFFERS_FROM_ITEMS})",
            explained_count=f"count_if({DIFFERS_FROM_ITEMS} AND {matches_all_items})",
        )
    )


def spelling_duplicates(current: Current, limit: int = 15) -> DataFrame:
    """Return the most duplicated customer names, each with all its spellings in id order.

    Ranking needs only the counts, so spellings are collected for just the top ``limit`` names. They are sorted
    and concatenated within each range slice, so the final aggregation only has to merge the partial results.
    """
    customers = normalize_customer_names(current)
    top_duplicates = (
        customers.groupBy("normalized_name")
        .agg(*aliased_exprs(record_count="count(*)"))
        .filter("record_count > 1")
        .orderBy(F.desc("record_count"), "normalized_name")
        .limit(limit)
    )
    duplicate_records = customers.join(F.broadcast(top_duplicates), "normalized_name")
    sliced = with_range_slices(
        duplicate_records.select("normalized_name", "id", "full_name"),
        "normalized_name",
        ["id"],
    )
    separator = literal(_SPELLING_SEPARATOR)
    partial_aggregates = sliced.groupBy("normalized_name", "slice_no").agg(
        *aliased_exprs(
            records="count(*)",
            piece=f"listagg(full_name, {separator}) WITHIN GROUP (ORDER BY id)",
        )
    )
    return partial_aggregates.groupBy("normalized_name").agg(
        *aliased_exprs(
            record_count="sum(records)",
            spellings=f"listagg(piece, {separator}) WITHIN GROUP (ORDER BY slice_no)",
        )
    )


def address_gaps(current: Current) -> DataFrame:
    """Count missing postcodes and districts per address type."""
    by_type = current["customer_addresses"].groupBy("address_type")
    return by_type.agg(
        *aliased_exprs(
            address_count="count(*)",
            no_postcode="count_if(postcode IS NULL)",
            no_district="count_if(district IS NULL)",
        )
    )


def free_text_partners(current: Current) -> DataFrame:
    """Count quotes whose objective starts with a free-text partner note, per channel code."""
    channels = registry_rows(current, "channel").selectExpr(
        "id AS channel_id", f"coalesce(code, '{UNKNOWN_CODE}') AS channel_code"
    )
    quotes = lookup(current["quote_headers"].filter(IN_SCOPE), channels, "channel_id")
    return quotes.groupBy("channel_code").agg(
        *aliased_exprs(
            quote_count="count(*)",
            free_text_count=f"count_if({domain.HAS_PARTNER_NOTE})",
        )
    )


def missing_follow_ups(current: Current, least_quotes: int = 100) -> DataFrame:
    """Compute the share of quotes with no recorded follow-up, per seller name.

    Sellers with fewer than ``least_quotes`` quotes are excluded because the sample is too small.
    """
    staff = registry_rows(current, "staff").selectExpr(
        "id AS seller_id", "title AS seller_title"
    )
    quotes = lookup(
        profiled_quotes(current, "follow_ups").filter(IN_SCOPE), staff, "seller_id"
    )
    no_follow_up_share = rounded_ratio(
        "count_if(follow_up_rows IS NULL)", "count(*)", 5, 3
    )
    seller_stats = quotes.groupBy("seller_title").agg(
        *aliased_exprs(quote_count="count(*)", no_follow_up_share=no_follow_up_share)
    )
    return seller_stats.filter(f"quote_count >= {least_quotes:d}")


def out_of_scope(current: Current) -> DataFrame:
    """Count active and cancelled quotes per type. Only active sales quotes are in scope for reporting."""
    by_type = current["quote_headers"].groupBy("quote_type")
    return by_type.agg(
        *aliased_exprs(
            active_count="count_if(cancelled_at IS NULL)",
            cancelled_count="count(cancelled_at)",
        )
    )


def phase_vs_trail(current: Current) -> DataFrame:
    """Count how often an active header's phase and close timestamp match its latest phase history entry."""
    quotes = profiled_quotes(current, "quote_phases").filter("cancelled_at IS NULL")
    return quotes.agg(
        *aliased_exprs(
            phase_agrees="count_if(phase = trail_phase)",
            phase_differs="count_if(phase <> trail_phase)",
            date_agrees=f"count_if({IS_CLOSED} AND finished_at = trail_entered_at)",
            date_differs=f"count_if({IS_CLOSED} AND finished_at <> trail_entered_at)",
        )
    )


def won_gaps(current: Current) -> DataFrame:
    """Count won quotes with missing work stages, receipts or commissions, per registration year."""
    won_quotes = profiled_quotes(
        current, "quote_stages", "instalments", "commissions"
    ).filter(f"{IN_SCOPE} AND {IS_WON}")
    return won_quotes.groupBy(
        *aliased_exprs(registered_year="year(registered_at)")
    ).agg(
        *aliased_exprs(
            won_count="count(*)",
            without_stages="count_if(stage_rows IS NULL)",
            without_receipt="count_if(instalment_rows IS NULL)",
            without_commission="count_if(commission_rows IS NULL)",
        )
    )


def commissions_with_terms(current: Current) -> DataFrame:
    """Inner join commissions to their quotes and add the quote's ``agreed_pct`` for the commission type."""
    terms = current["quote_headers"].selectExpr(
        "id AS quote_id", "seller_pct", "partner_pct", "designer_pct"
    )
    commissions = salted_lookup(
        current["commissions"], terms, "quote_id", current.versions["commissions"]
    )
    return commissions.selectExpr("*", f"{domain.AGREED_PCT} AS agreed_pct")


def commission_rates(current: Current) -> DataFrame:
    """Count commissions whose assessed rate differs from the quote's agreed rate, per commission type."""
    by_type = commissions_with_terms(current).groupBy("commission_type")
    return by_type.agg(
        *aliased_exprs(
            commission_count="count(*)", divergent_count="count_if(pct <> agreed_pct)"
        )
    )


def overdue_instalments(current: Current) -> DataFrame:
    """Count overdue instalments and those with a late payment, per due year."""
    instalments = with_child_aggregates(
        current["instalments"],
        current["payments"],
        "instalment_id",
        last_paid_on="max(paid_on)",
    )
    with_business_date = instalments.withColumn(
        "today", business_date(current["quote_headers"])
    )
    return with_business_date.groupBy(*aliased_exprs(due_year="year(due_on)")).agg(
        *aliased_exprs(
            instalment_count="count(*)",
            overdue_count=f"count_if({IS_PAST_DUE})",
            paid_late_count=f"count_if(datediff(last_paid_on, due_on) > {GRACE_DAYS})",
        )
    )


def money_as_text(current: Current) -> DataFrame:
    """Return the change count and the min and max string values for each monetary field.

    The min and max show that amounts stored as strings sort lexicographically, not numerically.
    """
    by_field = current["quote_audit"].filter(IS_MONEY_CHANGE).groupBy("field_name")
    return by_field.agg(
        *aliased_exprs(
            change_count="count(*)",
            lowest_text="min(new_text)",
            highest_text="max(new_text)",
        )
    )


def site_work_issues(measurements: DataFrame, installations: DataFrame) -> DataFrame:
    """Count site measurements that were never carried out and installations with problems.

    ``measurements`` requires a ``done_at`` column; ``installations`` requires ``finished_at`` and ``has_problem``.
    ``problem_share`` includes only finished installations, whose outcome is known.
    """
    measurement_stats = measurements.selectExpr(
        "'measurement' AS work_kind",
        "count(*) AS total_count",
        "count_if(done_at IS NULL) AS issue_count",
        "CAST(NULL AS DOUBLE) AS problem_share",
    )
    installation_stats = installations.selectExpr(
        "'installation' AS work_kind",
        "count(*) AS total_count",
        "count_if(has_problem) AS issue_count",
        f"coalesce({fraction_where('has_problem', 'finished_at IS NOT NULL')}, 0) AS problem_share",
    )
    return measurement_stats.unionByName(installation_stats)
