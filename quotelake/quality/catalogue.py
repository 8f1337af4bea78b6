"""Catalogue of data quality findings: each known defect, its frequency and how the silver layer handles it."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quotelake import domain
from quotelake.domain import IN_SCOPE, IS_CLOSED, IS_WON
from quotelake.functions.columns import is_in
from quotelake.functions.numbers import (
    format_brazilian_number,
    format_brazilian_percent,
    safe_divide,
)
from quotelake.operators.joins import lookup
from quotelake.operators.measures import aggregate_to_rows
from quotelake.plans.current import Current, business_date, registry_rows
from quotelake.plans.silver import normalize_customer_names
from quotelake.quality import findings
from quotelake.quality.profile import (
    DIFFERS_FROM_ITEMS,
    PROFILED_CHILDREN,
    profiled_quotes,
)
from quotelake.sources.tables import union_all


@dataclass(frozen=True)
class Finding:
    """A known data quality defect. Its metric is a fraction of rows, or a row count if ``is_count`` is set."""

    title: str
    evidence: Callable[[Current], DataFrame]
    rule: str
    is_count: bool = False


FINDINGS = {
    1: Finding(
        "Closed quotes with the 1900 placeholder as closing time",
        findings.sentinel_closes,
        "closed_at comes from the trail; is_sentinel flags the typed time, which is kept.",
    ),
    2: Finding(
        "Quotes closed before they were registered",
        findings.earliest_closes,
        "closed_at comes from the trail; is_early_close flags the typed time.",
    ),
    3: Finding(
        "Quotes without value",
        findings.funnel_portrait,
        "is_zero_value; they count as quotes but stay out of the mean ticket.",
    ),
    4: Finding(
        "Headers that disagree with their items",
        findings.header_vs_items,
        "The header's gross stands; item_gross and is_item_mismatch show the difference.",
    ),
    5: Finding(
        "Customers registered again under another spelling",
        findings.spelling_duplicates,
        "canonical_id points to the oldest record with the same normalized name; is_duplicate flags the others.",
    ),
    6: Finding(
        "Addresses without postcode or district",
        findings.address_gaps,
        "lacks_postcode and lacks_district; nothing is filled in.",
    ),
    7: Finding(
        "Partners named only in free text",
        findings.free_text_partners,
        "free_text_partner holds the name; facts point to the member for unregistered partners.",
    ),
    8: Finding(
        "Sales without work stages",
        findings.won_gaps,
        f"work_status is '{domain.NO_WORK_STATUS}' and won_without_stages is set.",
    ),
    9: Finding(
        "Quotes without any follow-up",
        findings.missing_follow_ups,
        "follow_up_count is 0; it measures a seller's habit of recording, not the absence of contact.",
    ),
    10: Finding(
        "Quotes that are cancelled or no sales",
        findings.out_of_scope,
        "in_scope is false; they stay in silver and out of the facts.",
    ),
    11: Finding(
        "Headers whose phase agrees with their trail",
        findings.phase_vs_trail,
        "The trail is the truth for dates; the header is the truth for values and the current phase.",
    ),
    12: Finding(
        "Commissions at another percentage than agreed",
        findings.commission_rates,
        "The assessed amount stands; expected_pct, is_divergent and amount_gap show the difference.",
    ),
    13: Finding(
        "Instalments unpaid past their due day",
        findings.overdue_instalments,
        "is_overdue, judged by the business date; days_late comes from the first payment.",
    ),
    14: Finding(
        "Money changes that the audit log keeps as text",
        findings.money_as_text,
        "old_amount and new_amount hold the exact numbers; junk gives null.",
        is_count=True,
    ),
    15: Finding(
        "Sales without a receipt",
        findings.won_gaps,
        "won_without_receipt; the sale counts, with nothing received.",
    ),
}

_FUNNEL_CHILDREN = ("quote_items", "quote_phases", "quote_stages", "follow_ups")


def _build_count_exprs(
    condition: str, population_filter: str = "true"
) -> tuple[str, str]:
    return (
        f"count_if({population_filter})",
        f"count_if(({population_filter}) AND ({condition}))",
    )


def _count_findings(
    df: DataFrame, count_exprs: Mapping[int, tuple[str, str]]
) -> DataFrame:
    """Compute the population and affected row counts for each finding in a single pass."""
    struct_exprs = {
        finding_no: f"struct({population}, {affected})"
        for finding_no, (population, affected) in count_exprs.items()
    }
    counts = aggregate_to_rows(
        df,
        struct_exprs,
        "finding_no",
        "tally",
        "STRUCT<population: BIGINT, affected: BIGINT>",
    )
    return counts.selectExpr("finding_no", "tally.*")


def _with_metric(*count_dfs: DataFrame) -> DataFrame:
    is_count = is_in(
        "finding_no",
        [finding_no for finding_no, finding in FINDINGS.items() if finding.is_count],
    )
    metric = f"IF({is_count}, affected, coalesce({safe_divide('affected', 'population')}, 0))"
    metric_text = f"IF({is_count}, {format_brazilian_number('affected')}, {format_brazilian_percent('metric')})"
    return (
        union_all(count_dfs)
        .selectExpr("*", f"{metric} AS metric")
        .selectExpr("*", f"{metric_text} AS metric_text")
    )


def funnel_metrics(current: Current) -> DataFrame:
    """Compute metrics for the master data and funnel findings."""
    channels = registry_rows(current, "channel").selectExpr(
        "id AS channel_id", "subtype AS channel_group"
    )
    quotes = profiled_quotes(current, *_FUNNEL_CHILDREN)
    is_closed_in_scope = f"{IN_SCOPE} AND {IS_CLOSED}"
    quote_count_exprs = {
        1: _build_count_exprs(domain.CLOSED_AT_PLACEHOLDER, is_closed_in_scope),
        2: _build_count_exprs(domain.CLOSED_BEFORE_REGISTERED, is_closed_in_scope),
        3: _build_count_exprs("gross = 0", IN_SCOPE),
        4: _build_count_exprs(DIFFERS_FROM_ITEMS, "cancelled_at IS NULL"),
        7: _build_count_exprs(
            domain.HAS_PARTNER_NOTE,
            f"{IN_SCOPE} AND partner_id IS NULL AND channel_group = 'OUTROS'",
        ),
        8: _build_count_exprs("stage_rows IS NULL", f"{IN_SCOPE} AND {IS_WON}"),
        9: _build_count_exprs("follow_up_rows IS NULL", IN_SCOPE),
        10: _build_count_exprs(f"NOT {IN_SCOPE}"),
        11: _build_count_exprs("phase = trail_phase", "trail_phase IS NOT NULL"),
    }
    return _with_metric(
        _count_findings(
            lookup(quotes, channels, "channel_id", "left"), quote_count_exprs
        ),
        _count_findings(
            normalize_customer_names(current),
            {5: ("count(*)", "count(*) - count(DISTINCT normalized_name)")},
        ),
        _count_findings(
            current["customer_addresses"],
            {6: _build_count_exprs("postcode IS NULL OR district IS NULL")},
        ),
    )


def finance_metrics(current: Current) -> DataFrame:
    """Compute metrics for the findings on commissions, instalments and monetary values."""
    instalments = current["instalments"].withColumn(
        "today", business_date(current["quote_headers"])
    )
    audit_log = current.with_columns(
        "quote_audit",
        f"{findings.IS_MONEY_CHANGE} AS is_money",
        f"new_text <> '{domain.CREATION_TEXT}' AS is_change",
    )
    unbilled_sale_exprs = _build_count_exprs(
        "instalment_rows IS NULL", f"{IN_SCOPE} AND {IS_WON}"
    )
    rate_mismatch_exprs = _build_count_exprs(
        "pct <> agreed_pct", f"NOT {domain.IS_SUPERVISION}"
    )
    return _with_metric(
        _count_findings(
            findings.commissions_with_terms(current), {12: rate_mismatch_exprs}
        ),
        _count_findings(instalments, {13: _build_count_exprs(findings.IS_PAST_DUE)}),
        _count_findings(audit_log, {14: _build_count_exprs("is_change", "is_money")}),
        _count_findings(
            profiled_quotes(current, "instalments"), {15: unbilled_sale_exprs}
        ),
    )


@dataclass(frozen=True)
class Audit:
    """A group of findings reported together, and the quote child tables they read."""

    title: str
    finding_numbers: range
    metrics: Callable[[Current], DataFrame]
    children: tuple[str, ...]


AUDITS = {
    "funnel": Audit(
        "Master data and funnel", range(1, 12), funnel_metrics, PROFILED_CHILDREN
    ),
    "finance": Audit(
        "Finance",
        range(12, 16),
        finance_metrics,
        ("quote_stages", "instalments", "commissions"),
    ),
}
