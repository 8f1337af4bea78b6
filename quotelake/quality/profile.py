"""Enrich quotes with aggregates of their raw child tables, for the findings and acceptance checks.

This is deliberately separate from the silver rules: it profiles the source before any cleaning.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from quotelake.domain import ITEM_TOLERANCE
from quotelake.operators.joins import with_child_aggregates
from quotelake.plans.current import Current
from quotelake.sources.location import temporary_scratch
from quotelake.sources.table_folder import TableFolder
from quotelake.sources.tables import Tables

# Aggregate columns per child table. They are null for a quote with no rows in that table.
_CHILD_AGGREGATES = {
    "quote_items": {
        "item_total": "sum(line_total)",
        "live_item_total": "sum(IF(cancelled_at IS NULL, line_total, NULL))",
    },
    "quote_phases": {
        "trail_phase": "max_by(phase, struct(entered_at, id))",
        "trail_entered_at": "max(entered_at)",
    },
    "quote_stages": {"stage_rows": "count(*)"},
    "follow_ups": {"follow_up_rows": "count(*)"},
    "instalments": {"instalment_rows": "count(*)"},
    "commissions": {"commission_rows": "count(*)"},
}
PROFILED_CHILDREN = tuple(_CHILD_AGGREGATES)

DIFFERS_FROM_ITEMS = f"(abs(gross - coalesce(live_item_total, 0)) > {ITEM_TOLERANCE})"


def profiled_quotes(current: Tables, *children: str) -> DataFrame:
    """Return quotes with the aggregates of the given child tables, joining only those not already present."""
    quotes = current["quote_headers"]
    for table in children:
        if not _CHILD_AGGREGATES[table].keys() <= set(quotes.columns):
            quotes = with_child_aggregates(
                quotes, current[table], "quote_id", **_CHILD_AGGREGATES[table]
            )
    return quotes


@contextmanager
def stored_profile(current: Current, *children: str) -> Iterator[Current]:
    """Yield ``current`` with the profiled quotes materialized in temporary storage, to avoid recomputing them."""
    quotes = profiled_quotes(current, *children)
    with temporary_scratch(quotes.sparkSession, "profile") as scratch:
        store = TableFolder(scratch)
        store.replace("quote_headers", quotes)
        yield current.overlaid(store.tables())
