"""Queries for silver tables, the star schema and point-in-time snapshots, over a lake or export in ``folder``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake.lake import open_current, open_silver, open_star
from quotelake.plans import snapshots
from quotelake.plans.dimensions import LOOKUP_DIMENSIONS
from quotelake.plans.rollups import with_closing
from quotelake.sources.tables import union_all


def _select_columns(table: DataFrame, columns: str) -> DataFrame:
    """Select the whitespace-separated ``columns``. Spark prunes any rollup joins they don't need."""
    return table.selectExpr(*columns.split())


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer records with their canonical ID and main address location."""
    return _select_columns(
        open_silver(spark, folder)["customer_records"],
        "id full_name normalized_name canonical_id is_duplicate district city state_code lacks_district",
    )


def silver_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return addresses with flags for a missing postcode or district."""
    return _select_columns(
        open_silver(spark, folder)["customer_addresses"],
        "id customer_id address_type district city postcode is_main lacks_postcode lacks_district",
    )


def silver_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quote's scope, close date from phase history, date and amount flags, and free-text partner."""
    return _select_columns(
        open_silver(spark, folder).quotes(with_closing),
        """id phase_group in_scope finished_at is_sentinel is_early_close closed_at days_to_close is_zero_value
        free_text_partner""",
    )


def silver_quote_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-quote rollups of items, follow-ups, revisions, stages and receipts, with inconsistency flags."""
    return _select_columns(
        open_silver(spark, folder)["quote_headers"],
        """id item_count item_gross item_cost is_item_mismatch margin_amount follow_up_count revision_count
        work_status won_without_stages won_without_receipt""",
    )


def silver_quote_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return items that match a known product, with category, cancellation flag and margin."""
    return _select_columns(
        open_silver(spark, folder)["quote_items"],
        "id quote_id product_id category_id line_total line_cost is_cancelled margin_amount",
    )


def silver_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Return work stages with their title and late flag."""
    return _select_columns(
        open_silver(spark, folder)["quote_stages"],
        "id quote_id stage_title stage_order due_on is_late",
    )


def silver_audit_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return audit rows with monetary strings parsed as decimals."""
    return _select_columns(
        open_silver(spark, folder)["quote_audit"],
        "id quote_id field_name old_amount new_amount",
    )


def silver_instalments(spark: SparkSession, folder: str) -> DataFrame:
    """Return instalments with payment aggregates, overdue flag and days late."""
    return _select_columns(
        open_silver(spark, folder)["instalments"],
        "id quote_id due_on amount first_paid_on paid_total is_overdue days_late",
    )


def silver_commissions(spark: SparkSession, folder: str) -> DataFrame:
    """Return commissions reconciled against the percentage agreed on their quote."""
    return _select_columns(
        open_silver(spark, folder)["commissions"],
        "id quote_id commission_type pct amount expected_pct is_divergent amount_gap",
    )


def dim_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the calendar dimension, with flags relative to the business date."""
    return open_star(spark, folder)["dim_calendar"]


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return canonical customers with location, first channel and repeat-customer status."""
    return open_star(spark, folder)["dim_customer"].drop(
        "person_type_title", "unit_key", "registered_at"
    )


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Return sellers, supervisors and designers with their unit."""
    return open_star(spark, folder)["dim_seller"]


def dim_partner(spark: SparkSession, folder: str) -> DataFrame:
    """Return partners, including the special members for no partner and unregistered partners."""
    return open_star(spark, folder)["dim_partner"]


def dim_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return channels with their consolidated groups."""
    return open_star(spark, folder)["dim_channel"]


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return products with their category and supplier."""
    return open_star(spark, folder)["dim_product"]


def dim_code_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the seven small lookup dimensions."""
    star = open_star(spark, folder)
    return union_all(
        star[name].selectExpr(
            f"'{name}' AS dimension_name",
            "registry_id",
            f"CAST({dimension.key_column} AS BIGINT) AS member_key",
            "title",
            "sort_order",
        )
        for name, dimension in LOOKUP_DIMENSIONS.items()
    )


def fact_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys, amounts and outcome flags of each in-scope quote."""
    return _select_columns(
        open_star(spark, folder)["fact_quotes"],
        """quote_id fact_year registered_key closed_key customer_key partner_key unit_key seller_key channel_key
        loss_reason_key designer_key value_band_key phase gross discount net is_won is_lost is_open is_date_fixed
        is_returning""",
    )


def fact_won_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return won quotes with their win date, margins, fees and amount received."""
    return _select_columns(
        open_star(spark, folder)["fact_won_quotes"],
        """quote_id fact_year won_key customer_key unit_key seller_key channel_key payment_form_key gross net item_cost
        net_margin cost_margin fee_total instalment_count received first_payment_key overdue_count""",
    )


def fact_commissions(spark: SparkSession, folder: str) -> DataFrame:
    """Return commissions with their accrual month, payee and percentage mismatch flag."""
    return _select_columns(
        open_star(spark, folder)["fact_commissions"],
        """commission_id fact_year competence_key assessed_key paid_key seller_key partner_key unit_key channel_key
        commission_type pct expected_pct base_amount amount is_divergent is_paid""",
    )


def fact_funnel_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month-end funnel snapshots."""
    return _select_columns(
        open_star(spark, folder)["fact_funnel_position"],
        "position_key unit_key seller_key channel_key partner_key phase fact_year quote_count gross net",
    )


def fact_quote_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return line items of in-scope quotes, with product, room, cost and margin."""
    return _select_columns(
        open_star(spark, folder)["fact_quote_items"],
        """item_id quote_id fact_year registered_key unit_key seller_key channel_key phase product_key category_key
        room_key quantity unit_price line_total line_cost margin_amount is_cancelled is_won""",
    )


def fact_instalments(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-cancelled instalments with due date, amounts due and paid, overdue flag and days late."""
    return _select_columns(
        open_star(spark, folder)["fact_instalments"],
        """instalment_id quote_id fact_year due_key paid_key customer_key seller_key unit_key payment_form_key
        instalment_no receipt_instalments amount paid_total is_paid is_overdue days_late""",
    )


def fact_follow_ups(spark: SparkSession, folder: str) -> DataFrame:
    """Return follow-up contacts for in-scope quotes."""
    return _select_columns(
        open_star(spark, folder)["fact_follow_ups"],
        """follow_up_id quote_id fact_year contact_key seller_key unit_key channel_key contact_type has_next_contact
        contact_count""",
    )


def quotes_as_of(
    spark: SparkSession, folder: str, instant: datetime = datetime(2025, 6, 30, 18)
) -> DataFrame:
    """Return a snapshot of quotes as of ``instant``, which defaults to the close of the first half of 2025."""
    return snapshots.quotes_as_of(open_current(spark, folder), instant)


def changes_between_instants(
    spark: SparkSession,
    folder: str,
    earlier: datetime = datetime(2026, 8, 30, 18),
    later: datetime = datetime(2026, 9, 4, 18),
) -> DataFrame:
    """Return the rows inserted or updated between ``earlier`` and ``later``, in event time."""
    return snapshots.changes_between(open_current(spark, folder), earlier, later)
