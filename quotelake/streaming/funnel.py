"""Incrementally maintain each seller's sales funnel from the quote stream."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotelake.domain import IN_SCOPE, PHASE_GROUP
from quotelake.functions.columns import aliased_exprs
from quotelake.functions.numbers import MONEY_TOTAL, total
from quotelake.sources.keyed_table import KeyedTable, Snapshot
from quotelake.sources.location import Location
from quotelake.sources.schemas import source_columns
from quotelake.sources.tables import create_literal_df, union_all
from quotelake.streaming.arrivals import read_inbox_stream, start_streaming_query
from quotelake.streaming.current_state import VERSION_ORDER

_QUOTE_STATE_SCHEMA = source_columns(
    "quote_headers", "seller_id", "quote_type", "phase", "cancelled_at", "gross", "net"
)
_TOTALS_SCHEMA = f"seller_id bigint, phase_group string, quote_count bigint, gross_total {MONEY_TOTAL}, net_total {MONEY_TOTAL}"


class FunnelStream:
    """Maintains the count and value of open, won and lost quotes per seller as quotes change.

    Each new quote version is added to the totals and the previous version is retracted, so a full
    recompute is never needed. The totals are committed atomically with the quote state, so a failure
    or replay can't double-count a change.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self._quotes = KeyedTable(folder / "quotes", _QUOTE_STATE_SCHEMA)

    def start(
        self,
        inbox: Location,
        trigger_interval: str | None = None,
        max_files_per_trigger: int | None = None,
    ) -> StreamingQuery:
        stream_df = read_inbox_stream(
            inbox, "quote_headers", max_files_per_trigger
        ).select(*_QUOTE_STATE_SCHEMA.names)
        return start_streaming_query(
            stream_df.writeStream.foreachBatch(self.apply_batch),
            self.folder,
            trigger_interval,
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert = self._quotes.prepare(batch_df, VERSION_ORDER)
        if not upsert.counts.changed:
            return
        totals_and_deltas = [
            self._totals_of(upsert.before),
            _to_signed_deltas(self._quotes.changed_rows(upsert), "+"),
            _to_signed_deltas(self._quotes.replaced_rows(upsert), "-"),
        ]
        agg_exprs = aliased_exprs(
            quote_count="sum(quote_count)",
            gross_total=total("gross_total"),
            net_total=total("net_total"),
        )
        totals_df = (
            union_all(totals_and_deltas)
            .groupBy("seller_id", "phase_group")
            .agg(*agg_exprs)
            .filter("quote_count > 0")
        )
        totals_dir = f"batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        totals_df.write.parquet((self.folder / "totals" / totals_dir).path)
        self._quotes.commit(upsert, totals=totals_dir)

    def read(self) -> DataFrame:
        """Return the totals as of the last committed micro-batch."""
        return self._totals_of(self._quotes.snapshot())

    def _totals_of(self, snapshot: Snapshot) -> DataFrame:
        spark = self.folder.spark
        if "totals" not in snapshot.notes:
            return create_literal_df(spark, [], _TOTALS_SCHEMA)
        return spark.read.schema(_TOTALS_SCHEMA).parquet(
            (self.folder / "totals" / snapshot.notes["totals"]).path
        )


def _to_signed_deltas(quotes_df: DataFrame, sign: str) -> DataFrame:
    return quotes_df.filter(IN_SCOPE).select(
        "seller_id",
        *aliased_exprs(
            phase_group=PHASE_GROUP,
            quote_count=f"{sign}1L",
            gross_total=f"{sign}gross",
            net_total=f"{sign}net",
        ),
    )
