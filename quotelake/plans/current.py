"""The current state of the source tables, and the business time derived from them."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from quotelake.functions.columns import literal
from quotelake.operators.measures import count_ids
from quotelake.operators.versions import current_rows
from quotelake.sources.tables import LazyTables, Tables


class Current(LazyTables):
    """Tables deduplicated to the latest version of each id.

    ``deduplicate`` selects those rows from a table's ``versions``. Tables in ``settled`` are
    already unique by id and are used as is.
    """

    def __init__(
        self,
        versions: Tables,
        deduplicate: Callable[[DataFrame], DataFrame] = current_rows,
        settled: Tables | None = None,
    ):
        super().__init__(versions, self.with_columns)
        self.versions = versions
        self._reduce = deduplicate
        self._settled = settled or {}

    def with_columns(self, name: str, *expressions: str) -> DataFrame:
        """Return a table with derived columns, which must depend only on their own row.

        They are computed before the deduplication shuffle, so a large text column that is not
        otherwise needed is never shuffled.
        """
        is_deduplicated = name in self._settled
        rows = self._settled[name] if is_deduplicated else self.versions[name]
        if expressions:
            rows = rows.selectExpr("*", *expressions)
        return rows if is_deduplicated else self._reduce(rows)

    def id_count(self, name: str) -> DataFrame:
        """Return one row with a table's ``id_count``. Counting distinct ids needs no deduplication, so it is skipped."""
        return count_ids(self.versions[name])

    def overlaid(self, materialized: Tables) -> Current:
        """Return the same tables, read from ``materialized`` where available."""
        return Current(
            self.versions, self._reduce, ChainMap(materialized, self._settled)
        )


def registry_rows(tables: Tables, kind: str) -> DataFrame:
    """Return the registry's master data of one ``kind``. A foreign key resolves only against the kind it references."""
    return tables["registry"].filter(f"kind = {literal(kind)}")


def business_time(quotes: DataFrame) -> Column:
    """Return the latest quote registration timestamp as a scalar subquery.

    Using it in place of the wall clock makes every result reproducible from the data alone.
    """
    return quotes.selectExpr("max(registered_at)").scalar()


def business_date(quotes: DataFrame) -> Column:
    """Return :func:`business_time` as a date."""
    return business_time(quotes).cast("date")
