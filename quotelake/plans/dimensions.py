"""The conformed dimensions other than the calendar. Keys are the source's ids, which are stable."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession

from quotelake.domain import (
    NO_WORK_STATUS,
    OPEN_GROUP,
    UNKNOWN_KEY,
    UNREGISTERED_PARTNER_KEY,
    WON_GROUP,
)
from quotelake.functions.columns import map_codes, aliased_exprs, is_in
from quotelake.functions.keys import VALUE_BANDS
from quotelake.operators.joins import lookup, with_child_count
from quotelake.plans.current import registry_rows
from quotelake.plans.customers import with_main_address
from quotelake.plans.members import (
    UNKNOWN_CODE,
    UNKNOWN_LABEL,
    UNKNOWN_NAME,
    UNKNOWN_NAME_FEMININE,
    append_special_members,
)
from quotelake.plans.silver import Silver
from quotelake.settings.bands import ServiceLevel
from quotelake.sources.tables import create_literal_df

# Staff roles involved in a sale.
SELLING_ROLES = ("VENDEDOR", "SUPERVISOR", "PROJETISTA_3D")

# Channel group labels for board reporting, in display order. Any other group sorts last.
CHANNEL_GROUPS = {
    "ARQUITETOS": "Arquitetos",
    "CONSTRUTORAS": "Construtoras",
    "INDICACAO_CLIENTE": "Indicação de clientes",
    "CANAL_PROPRIO": "Canais próprios",
}
OTHER_CHANNELS = "Outros"
PARTNERSHIP_GROUPS = ("ARQUITETOS", "CONSTRUTORAS")

# Special members sort after all regular members.
_LAST_SORT_ORDER = 9


def dim_customer(silver: Silver) -> DataFrame:
    """Build one member per canonical customer, with that record's attributes and counts that include its duplicates."""
    quotes = silver.quotes().filter("in_scope")
    records = with_child_count(
        silver.named_customers(), quotes, "customer_id", "quote_count"
    )
    attributes = "id, full_name, person_type, registered_at, unit_id, channel_id, referrer_id, partner_id"
    oldest_record = f"min_by(struct({attributes}), id)"
    canonical = (
        records.groupBy("normalized_name")
        .agg(
            *aliased_exprs(
                oldest=oldest_record,
                record_count="count(*)",
                quote_count="sum(quote_count)",
            )
        )
        .selectExpr("oldest.*", "record_count", "quote_count")
    )
    with_address = with_main_address(canonical, silver["customer_addresses"])
    channels = registry_rows(silver, "channel").selectExpr(
        "id AS channel_id", "title", "subtype"
    )
    null_defaults = {
        "district": UNKNOWN_NAME,
        "city": UNKNOWN_NAME_FEMININE,
        "state_code": UNKNOWN_CODE,
        "channel_title": UNKNOWN_NAME,
        "channel_group": UNKNOWN_CODE,
    }
    members = lookup(with_address, channels, "channel_id", "left").selectExpr(
        "id AS customer_key",
        "full_name",
        "person_type",
        "IF(person_type = 'PJ', 'Pessoa jurídica', 'Pessoa física') AS person_type_title",
        "unit_id AS unit_key",
        "registered_at",
        "year(registered_at) AS registered_year",
        "district",
        "city",
        "state_code",
        "title AS channel_title",
        "subtype AS channel_group",
        "referrer_id IS NOT NULL AS by_customer",
        "partner_id IS NOT NULL AS by_partner",
        "record_count",
        "quote_count",
        "quote_count > 1 AS is_recurrent",
    )
    unknown_member = {
        "customer_key": UNKNOWN_KEY,
        "full_name": UNKNOWN_NAME,
        "person_type": UNKNOWN_CODE,
        "person_type_title": UNKNOWN_CODE,
        "unit_key": UNKNOWN_KEY,
        "registered_year": UNKNOWN_KEY,
        "by_customer": False,
        "by_partner": False,
        "record_count": 0,
        "quote_count": 0,
        "is_recurrent": False,
    }
    return append_special_members(
        members.fillna(null_defaults), unknown_member | null_defaults
    )


def dim_seller(silver: Silver) -> DataFrame:
    """Build the dimension of sellers, supervisors and designers with their unit. Staff with no end date are active."""
    staff = registry_rows(silver, "staff").filter(is_in("subtype", SELLING_ROLES))
    units = registry_rows(silver, "unit").selectExpr(
        "id AS unit_id", "code AS unit_code"
    )
    members = staff.join(units, "unit_id").selectExpr(
        "id AS seller_key",
        "title",
        "code AS login",
        "subtype AS job_role",
        "unit_id AS unit_key",
        "unit_code",
        "started_on",
        "ended_on",
        "year(started_on) AS start_year",
        "ended_on IS NULL AS is_active",
    )
    unknown_member = {
        "seller_key": UNKNOWN_KEY,
        "title": UNKNOWN_NAME,
        "login": UNKNOWN_LABEL,
        "job_role": UNKNOWN_CODE,
        "unit_key": UNKNOWN_KEY,
        "unit_code": UNKNOWN_CODE,
        "start_year": UNKNOWN_KEY,
        "is_active": False,
    }
    return append_special_members(members, unknown_member)


def dim_partner(silver: Silver) -> DataFrame:
    """Build the partner dimension, with special members for no partner and for unregistered (free-text) partners."""
    contacts = registry_rows(silver, "staff").selectExpr(
        "id AS seller_id", "title AS seller_title"
    )
    partners = registry_rows(silver, "partner").join(contacts, "seller_id", "left")
    members = partners.selectExpr(
        "id AS partner_key",
        "IF(subtype = 'ESCRITORIO', 'Escritório de arquitetura', 'Construtora') AS partner_type",
        "title",
        "district",
        "default_pct",
        "started_on",
        "year(started_on) AS start_year",
        "is_active",
        "seller_title",
    )
    titles = {
        UNKNOWN_KEY: "Sem parceiro",
        UNREGISTERED_PARTNER_KEY: "Outros / não cadastrado",
    }
    special_members = [
        {
            "partner_key": key,
            "partner_type": title,
            "title": title,
            "start_year": UNKNOWN_KEY,
            "is_active": False,
        }
        for key, title in titles.items()
    ]
    return append_special_members(members, *special_members)


def dim_channel(silver: Silver) -> DataFrame:
    """Build the contact channel dimension, with the consolidated groups used in board reporting."""
    sort_orders = {group: position for position, group in enumerate(CHANNEL_GROUPS, 1)}
    members = registry_rows(silver, "channel").selectExpr(
        "id AS channel_key",
        "code",
        "title",
        "subtype AS channel_group",
        f"{map_codes('subtype', CHANNEL_GROUPS, OTHER_CHANNELS)} AS group_title",
        f"{map_codes('subtype', sort_orders, len(sort_orders) + 1)} AS group_order",
        f"{is_in('subtype', PARTNERSHIP_GROUPS)} AS is_partnership",
    )
    unknown_member = {
        "channel_key": UNKNOWN_KEY,
        "code": UNKNOWN_CODE,
        "title": UNKNOWN_NAME,
        "channel_group": UNKNOWN_CODE,
        "group_title": UNKNOWN_NAME,
        "group_order": _LAST_SORT_ORDER,
        "is_partnership": False,
    }
    return append_special_members(members, unknown_member)


def dim_product(silver: Silver) -> DataFrame:
    """Build the product dimension, denormalized with category and supplier. Products without a category are dropped."""
    categories = registry_rows(silver, "category").selectExpr(
        "id AS category_id", "title AS category_title", "is_service"
    )
    suppliers = registry_rows(silver, "supplier").selectExpr(
        "id AS supplier_id", "title AS supplier_title"
    )
    products = registry_rows(silver, "product").drop("is_service")
    return (
        products.join(categories, "category_id")
        .join(suppliers, "supplier_id", "left")
        .selectExpr(
            "id AS product_key",
            "code",
            "title",
            "category_id AS category_key",
            "category_title",
            "is_service",
            "subtype AS measure_unit",
            "list_price",
            "list_cost",
            "supplier_title",
        )
    )


@dataclass(frozen=True)
class LookupDimension:
    """A small dimension built from one registry kind, with an unknown member if the key is optional in facts."""

    kind: str
    key_column: str
    key_source: str = "id"
    attributes: Mapping[str, str] = field(default_factory=dict)
    unknown: Mapping[str, object] | None = None

    def __call__(self, silver: Silver) -> DataFrame:
        columns = {
            self.key_column: self.key_source,
            "registry_id": "id",
            "title": "title",
            "sort_order": "sort_order",
        }
        members = registry_rows(silver, self.kind).select(
            *aliased_exprs(**columns, **self.attributes)
        )
        if self.unknown is None:
            return members
        return append_special_members(
            members,
            {self.key_column: UNKNOWN_KEY, "registry_id": UNKNOWN_KEY, **self.unknown},
        )


LOOKUP_DIMENSIONS = {
    "dim_unit": LookupDimension(
        "unit",
        "unit_key",
        attributes={
            "code": "code",
            "district": "district",
            "city": "city",
            "started_on": "started_on",
            "start_year": "year(started_on)",
            "is_active": "is_active",
        },
        unknown={
            "title": UNKNOWN_NAME_FEMININE,
            "code": UNKNOWN_CODE,
            "start_year": UNKNOWN_KEY,
            "is_active": False,
        },
    ),
    "dim_phase": LookupDimension(
        "phase",
        "phase",
        key_source="sort_order",
        attributes={
            "phase_group": "subtype",
            "group_title": map_codes(
                "subtype", {OPEN_GROUP: "Em aberto", WON_GROUP: "Ganho"}, "Perdido"
            ),
        },
    ),
    "dim_loss_reason": LookupDimension(
        "loss_reason", "loss_reason_key", unknown={"title": "Não se aplica"}
    ),
    "dim_stage": LookupDimension(
        "stage",
        "stage_key",
        attributes={"code": "code", "limit_days": "limit_days"},
        unknown={"title": NO_WORK_STATUS, "sort_order": 0, "limit_days": 0},
    ),
    "dim_category": LookupDimension(
        "category", "category_key", attributes={"is_service": "is_service"}
    ),
    "dim_room": LookupDimension("room", "room_key", unknown={"title": UNKNOWN_NAME}),
    "dim_payment_form": LookupDimension(
        "payment_form", "payment_form_key", unknown={"title": UNKNOWN_NAME_FEMININE}
    ),
}


def dim_value_band(spark: SparkSession) -> DataFrame:
    """Build the gross value band dimension, with a special member for quotes without a value."""
    bands = [
        (key, title, Decimal(lower), Decimal(upper), key)
        for key, title, lower, upper in VALUE_BANDS
    ]
    return create_literal_df(
        spark,
        [*bands, (UNKNOWN_KEY, "Sem valor", None, None, _LAST_SORT_ORDER)],
        "value_band_key int, title string, above decimal(24, 2), up_to decimal(24, 2), sort_order int",
    )


def dim_sla_band(spark: SparkSession, levels: Sequence[ServiceLevel]) -> DataFrame:
    """Build the SLA bands, numbered in ascending order per rate. The composite key is ``(rate, band_no)``."""
    by_rate = groupby(
        sorted(levels, key=attrgetter("rate", "above")), attrgetter("rate")
    )
    rows = [
        (rate, band_no, level.title, level.above, level.up_to)
        for rate, rate_levels in by_rate
        for band_no, level in enumerate(rate_levels, 1)
    ]
    return create_literal_df(
        spark,
        rows,
        "rate string, band_no int, title string, above decimal(7, 4), up_to decimal(7, 4)",
    )
