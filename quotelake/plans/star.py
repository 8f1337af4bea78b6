"""Star schema definition: tables, dimension keys and fact-to-dimension foreign keys."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from quotelake.plans import dimensions, facts
from quotelake.plans.calendar import dim_calendar
from quotelake.plans.silver import Silver
from quotelake.settings.bands import ServiceLevel, load_service_levels
from quotelake.sources.tables import LazyTables, Tables

DIMENSION_KEYS = {
    "dim_calendar": ("date_key",),
    "dim_customer": ("customer_key",),
    "dim_seller": ("seller_key",),
    "dim_partner": ("partner_key",),
    "dim_channel": ("channel_key",),
    "dim_product": ("product_key",),
    **{
        name: (dimension.key_column,)
        for name, dimension in dimensions.LOOKUP_DIMENSIONS.items()
    },
    "dim_value_band": ("value_band_key",),
    "dim_sla_band": ("rate", "band_no"),
}

FACTS = {
    "fact_quotes": facts.fact_quotes,
    "fact_won_quotes": facts.fact_won_quotes,
    "fact_commissions": facts.fact_commissions,
    "fact_funnel_position": facts.fact_funnel_position,
    "fact_quote_items": facts.fact_quote_items,
    "fact_instalments": facts.fact_instalments,
    "fact_follow_ups": facts.fact_follow_ups,
}

STAR_TABLES = (*FACTS, *DIMENSION_KEYS)

# Foreign keys checked for orphan rows, as {fact table: {key column: dimension table}}.
FOREIGN_KEYS = {
    "fact_quotes": {
        "registered_key": "dim_calendar",
        "closed_key": "dim_calendar",
        "unit_key": "dim_unit",
        "seller_key": "dim_seller",
        "customer_key": "dim_customer",
        "channel_key": "dim_channel",
        "partner_key": "dim_partner",
        "phase": "dim_phase",
        "loss_reason_key": "dim_loss_reason",
        "value_band_key": "dim_value_band",
    },
    "fact_won_quotes": {
        "won_key": "dim_calendar",
        "payment_form_key": "dim_payment_form",
    },
    "fact_commissions": {
        "competence_key": "dim_calendar",
        "partner_key": "dim_partner",
    },
    "fact_funnel_position": {"position_key": "dim_calendar", "phase": "dim_phase"},
    "fact_quote_items": {"product_key": "dim_product", "room_key": "dim_room"},
    "fact_instalments": {"due_key": "dim_calendar"},
    "fact_follow_ups": {"seller_key": "dim_seller"},
}


def build_star_schema(
    spark: SparkSession, silver: Silver, levels: Sequence[ServiceLevel] | None = None
) -> Tables:
    """Return the seven fact tables and fifteen dimensions, built lazily from the silver layer."""
    builders = {
        **FACTS,
        "dim_calendar": dim_calendar,
        "dim_customer": dimensions.dim_customer,
        "dim_seller": dimensions.dim_seller,
        "dim_partner": dimensions.dim_partner,
        "dim_channel": dimensions.dim_channel,
        "dim_product": dimensions.dim_product,
        **dimensions.LOOKUP_DIMENSIONS,
        "dim_value_band": lambda _: dimensions.dim_value_band(spark),
        "dim_sla_band": lambda _: dimensions.dim_sla_band(
            spark, levels or load_service_levels()
        ),
    }
    return LazyTables(STAR_TABLES, lambda name: builders[name](silver))
