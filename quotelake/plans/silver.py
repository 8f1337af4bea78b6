"""Silver layer: current rows enriched with columns derived from the data quality rules.

Rows with quality issues are flagged rather than dropped, and missing values are not imputed.
The quote header is the source of truth for amounts, and the phase history for dates.
Only three foreign keys must resolve for a row to be kept: an item's product, a work stage's
registry entry, and a commission's quote.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from quotelake import domain
from quotelake.functions.columns import is_in
from quotelake.functions.numbers import parse_brazilian_amount, to_money_total
from quotelake.functions.text import normalize_name, extract_partner_name
from quotelake.operators.joins import lookup, salted_lookup, with_child_aggregates
from quotelake.plans import rollups
from quotelake.plans.current import Current, business_date, registry_rows
from quotelake.plans.customers import with_canonical_id, with_main_address
from quotelake.sources.schemas import TABLE_NAMES
from quotelake.sources.tables import LazyTables

Rollup = Callable[[DataFrame, Current], DataFrame]

QUOTE_ROLLUPS: tuple[Rollup, ...] = (
    rollups.with_closing,
    rollups.with_item_totals,
    rollups.with_follow_up_count,
    rollups.with_revision_count,
    rollups.with_work_status,
    rollups.with_receipt_flag,
)


def normalize_customer_names(current: Current) -> DataFrame:
    """Return customers with a ``normalized_name`` column for matching spelling variants."""
    return current.with_columns(
        "customer_records", f"{normalize_name('full_name')} AS normalized_name"
    )


def clean_customers(current: Current) -> DataFrame:
    """Return customers with their main address and one canonical ID per normalized name."""
    return with_main_address(
        with_canonical_id(normalize_customer_names(current)),
        current["customer_addresses"],
    )


def clean_addresses(current: Current) -> DataFrame:
    """Flag addresses with a null postcode or district. Empty strings are not treated as missing."""
    return current["customer_addresses"].selectExpr(
        "*", "postcode IS NULL AS lacks_postcode", "district IS NULL AS lacks_district"
    )


def clean_quotes(
    current: Current, wanted: tuple[Rollup, ...] = QUOTE_ROLLUPS
) -> DataFrame:
    """Return quotes with scope, invalid date and amount flags, free-text partner and the ``wanted`` rollups."""
    quotes = current.with_columns(
        "quote_headers", f"{extract_partner_name('objective')} AS free_text_partner"
    ).selectExpr(
        "*",
        f"{domain.PHASE_GROUP} AS phase_group",
        f"{domain.IN_SCOPE} AS in_scope",
        f"{domain.CLOSED_AT_PLACEHOLDER} AS is_sentinel",
        f"{domain.CLOSED_BEFORE_REGISTERED} AS is_early_close",
        "gross = 0 AS is_zero_value",
    )
    for rollup in wanted:
        quotes = rollup(quotes, current)
    return quotes


def clean_items(current: Current) -> DataFrame:
    """Return items with their product category, cancellation flag and margin over cost."""
    items = current["quote_items"]
    products = registry_rows(current, "product").selectExpr(
        "id AS product_id", "category_id"
    )
    return lookup(items, products, "product_id").selectExpr(
        *items.columns,
        "category_id",
        "cancelled_at IS NOT NULL AS is_cancelled",
        f"{to_money_total('line_total - coalesce(line_cost, 0)')} AS margin_amount",
    )


def clean_stages(current: Current) -> DataFrame:
    """Add titles to work stages, and flag those that finished late or are still open past their due date.

    ``is_late`` is null for a non-cancelled stage with no due date, as lateness is undefined.
    """
    stages = current["quote_stages"]
    stage_types = registry_rows(current, "stage").selectExpr(
        "id AS stage_id", "title", "sort_order"
    )
    enriched = lookup(stages, stage_types, "stage_id").withColumn(
        "today", business_date(current["quote_headers"])
    )
    return enriched.selectExpr(
        *stages.columns,
        "title AS stage_title",
        "sort_order AS stage_order",
        "cancelled_at IS NULL AND due_on < coalesce(CAST(finished_at AS DATE), today) AS is_late",
    )


def clean_audit(current: Current) -> DataFrame:
    """Return audit rows with the old and new values of monetary fields parsed as decimals."""
    is_money_field = is_in(
        "field_name", (domain.NET_FIELD, domain.DISCOUNT_FIELD, domain.GROSS_FIELD)
    )
    return current["quote_audit"].selectExpr(
        "*",
        f"IF({is_money_field}, {parse_brazilian_amount('old_text')}, NULL) AS old_amount",
        f"IF({is_money_field}, {parse_brazilian_amount('new_text')}, NULL) AS new_amount",
    )


def clean_instalments(current: Current) -> DataFrame:
    """Return instalments with total paid, first payment date, overdue flag and days late."""
    instalments = with_child_aggregates(
        current["instalments"],
        current["payments"],
        "instalment_id",
        first_paid_on="min(paid_on)",
        paid_total="sum(amount)",
    )
    return instalments.withColumn(
        "today", business_date(current["quote_headers"])
    ).selectExpr(
        "* EXCEPT (today)",
        "coalesce(NOT is_paid AND cancelled_on IS NULL AND due_on < today, false) AS is_overdue",
        "IF(first_paid_on < due_on, 0, datediff(first_paid_on, due_on)) AS days_late",
    )


def clean_commissions(current: Current) -> DataFrame:
    """Reconcile commissions against the percentage agreed on their quote.

    Also denormalizes the quote's scope, unit and channel so downstream queries don't repeat the join.
    """
    commissions = current["commissions"]
    quote_terms = current["quote_headers"].selectExpr(
        "id AS quote_id",
        f"{domain.IN_SCOPE} AS in_scope",
        *("unit_id", "channel_id", "seller_pct", "partner_pct", "designer_pct"),
    )
    owed_pct = f"IF({domain.HAS_AGREED_PCT}, coalesce({domain.AGREED_PCT}, 0.00), pct)"
    return salted_lookup(
        commissions, quote_terms, "quote_id", current.versions["commissions"]
    ).selectExpr(
        *commissions.columns,
        *("in_scope", "unit_id", "channel_id"),
        f"{domain.AGREED_PCT} AS expected_pct",
        f"NOT {domain.IS_SUPERVISION} AND pct <> {domain.AGREED_PCT} AS is_divergent",
        f"CAST(amount - base_amount * {owed_pct} * 0.01 AS DECIMAL(24, 6)) AS amount_gap",
    )


# Transforms by table name. The current rows of unlisted tables pass through unchanged.
TRANSFORMS: dict[str, Callable[[Current], DataFrame]] = {
    "customer_records": clean_customers,
    "customer_addresses": clean_addresses,
    "quote_headers": clean_quotes,
    "quote_items": clean_items,
    "quote_stages": clean_stages,
    "quote_audit": clean_audit,
    "instalments": clean_instalments,
    "commissions": clean_commissions,
}


class Silver(LazyTables):
    """The twelve materialized silver tables, including all derived columns."""

    def quotes(self, *required_rollups: Rollup) -> DataFrame:
        """Return quotes with at least the columns added by ``required_rollups``."""
        return self["quote_headers"]

    def named_customers(self) -> DataFrame:
        """Return customers with at least the ``normalized_name`` column added."""
        return self["customer_records"]

    def customer_keys(self) -> DataFrame:
        """Map each ``customer_id`` to the ``customer_key`` of its canonical record."""
        return self._canonical_customers().selectExpr(
            "id AS customer_id", "canonical_id AS customer_key"
        )

    def with_customer_key(self, quotes: DataFrame, how: str = "inner") -> DataFrame:
        """Add the canonical ``customer_key``. The join type ``how`` controls whether unmatched quotes are kept."""
        return salted_lookup(
            quotes,
            self.customer_keys(),
            "customer_id",
            self._census("quote_headers"),
            how,
        )

    def customer_quotes(self, *required_rollups: Rollup) -> DataFrame:
        """Return in-scope quotes that have a matching customer, with ``customer_key``."""
        return self.with_customer_key(self.quotes(*required_rollups).filter("in_scope"))

    def children_of(self, quotes: DataFrame, table: str) -> DataFrame:
        """Join a child table to ``quotes`` on ``quote_id``, returning matched rows with their quote's columns."""
        return salted_lookup(self[table], quotes, "quote_id", self._census(table))

    def _canonical_customers(self) -> DataFrame:
        return self["customer_records"]

    def _census(self, table: str) -> DataFrame:
        return self[table]


class DerivedSilver(Silver):
    """Silver tables derived lazily from current rows. A query joins only the child tables it requests."""

    def __init__(self, current: Current):
        super().__init__(
            TABLE_NAMES,
            lambda name: (
                TRANSFORMS[name](current) if name in TRANSFORMS else current[name]
            ),
        )
        self._current = current

    def quotes(self, *required_rollups: Rollup) -> DataFrame:
        return clean_quotes(self._current, required_rollups)

    def named_customers(self) -> DataFrame:
        return normalize_customer_names(self._current)

    def _canonical_customers(self) -> DataFrame:
        # Filter up front: joins would push this predicate down to only some branches, preventing shuffle reuse.
        return with_canonical_id(self.named_customers().filter("id IS NOT NULL"))

    def _census(self, table: str) -> DataFrame:
        return self._current.versions[table]
