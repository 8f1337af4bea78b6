"""Business constants and predicates shared by all layers.

Predicates are Spark SQL strings over source column names, so they work in ``where``, ``selectExpr``
and ``spark.sql``. Codes and labels are in Portuguese to match the quoting system.
"""

from datetime import date

from quotelake.functions.columns import is_in

SALE_TYPE = 1
WON_PHASE = 6
LOST_PHASE = 7

OPEN_GROUP = "ABERTO"
WON_GROUP = "GANHO"
LOST_GROUP = "PERDIDO"

# Keys for special dimension members. Source ids start at 1, so these never collide with them.
UNKNOWN_KEY = -1
UNREGISTERED_PARTNER_KEY = -2

# Date range of the calendar dimension.
CALENDAR_START = date(2021, 1, 1)
CALENDAR_END = date(2027, 12, 31)

# Default work status for a quote with no active stage.
NO_WORK_STATUS = "NÃO DEFINIDO"

# Prefix that sellers use in a quote's objective to name an unregistered partner.
PARTNER_NOTE_PREFIX = "Indicação:"

# Sentinel that the quoting system stores when no closing time was entered.
PLACEHOLDER_TIME = "TIMESTAMP_NTZ '1900-01-01 00:00:00'"

# Tolerance for reconciling a header's gross amount with the sum of its line items.
ITEM_TOLERANCE = "0.05"

# Monetary field names in the audit log, and the marker it writes when a field is created.
NET_FIELD = "vl_total_liquido"
DISCOUNT_FIELD = "vl_desconto"
GROSS_FIELD = "vl_total_bruto"
CREATION_TEXT = "(criação)"

# Predicates for rows with a phase column: quotes and their phase history.
IS_WON = f"(phase = {WON_PHASE})"
IS_LOST = f"(phase = {LOST_PHASE})"
IS_CLOSED = f"(phase IN ({WON_PHASE}, {LOST_PHASE}))"
IS_OPEN = f"(NOT {IS_CLOSED})"
PHASE_GROUP = f"CASE WHEN {IS_WON} THEN '{WON_GROUP}' WHEN {IS_LOST} THEN '{LOST_GROUP}' ELSE '{OPEN_GROUP}' END"

# Quote-level predicates and amounts. Reports include only in-scope quotes.
IN_SCOPE = f"(quote_type = {SALE_TYPE} AND cancelled_at IS NULL)"
CLOSED_AT_PLACEHOLDER = f"(finished_at = {PLACEHOLDER_TIME})"
CLOSED_BEFORE_REGISTERED = (
    f"(finished_at > {PLACEHOLDER_TIME} AND finished_at < registered_at)"
)
HAS_PARTNER_NOTE = f"startswith(objective, '{PARTNER_NOTE_PREFIX}')"
TOTAL_FEE = (
    "(coalesce(seller_fee, 0) + coalesce(partner_fee, 0) + coalesce(designer_fee, 0))"
)

# Matches audit rows that record a change to a quote's net value after creation.
IS_NET_REVISION = f"(field_name = '{NET_FIELD}' AND new_text <> '{CREATION_TEXT}')"

# The quote's agreed percentage for each beneficiary type. Requires commissions joined to their quotes.
_AGREED_PCT_COLUMNS = {
    "VENDEDOR": "seller_pct",
    "PARCEIRO": "partner_pct",
    "3D": "designer_pct",
}
AGREED_PCT = "CASE commission_type {} END".format(
    " ".join(
        f"WHEN '{commission_type}' THEN {column}"
        for commission_type, column in _AGREED_PCT_COLUMNS.items()
    )
)
HAS_AGREED_PCT = is_in("commission_type", list(_AGREED_PCT_COLUMNS))
IS_SUPERVISION = "(commission_type = 'SUPERVISOR')"
