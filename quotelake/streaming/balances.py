"""Maintain each instalment's outstanding balance from the instalment and payment streams."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quotelake.concurrency import run_concurrently
from quotelake.functions.numbers import MONEY, MONEY_TOTAL, to_money_total
from quotelake.operators.joins import with_child_aggregates
from quotelake.sources.keyed_table import KeyedTable, UpsertResult
from quotelake.sources.location import Location
from quotelake.sources.schemas import source_columns
from quotelake.streaming.arrivals import read_inbox_stream, start_streaming_query
from quotelake.streaming.current_state import VERSION_ORDER

_INSTALMENTS_SCHEMA = source_columns(
    "instalments", "quote_id", "due_on", "amount", "cancelled_on"
)
_PAYMENTS_SCHEMA = source_columns("payments", "instalment_id", "paid_on", "amount")
_LEDGER_SCHEMA = f"entry string, row_version bigint, instalment_id bigint, paid_on date, amount {MONEY}, is_valid boolean"
_BALANCES_SCHEMA = (
    f"instalment_id bigint, quote_id bigint, due_on date, amount {MONEY}, payment_count bigint,"
    f" paid_total {MONEY_TOTAL}, first_paid_on date, balance {MONEY_TOTAL}, cancelled_on date"
)


class BalanceStream:
    """Maintains each instalment's paid and outstanding amounts, whether it or its payments arrive first.

    Payments are stored twice: keyed by payment id, to look up the row a correction replaces, and in a
    ledger bucketed by instalment, so a micro-batch reads only the buckets of the affected instalments.

    The ledger and balances are committed before the state they are derived from. If the job fails in
    between, the replayed batch detects the same changes and writes the same values, so it is idempotent.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self._instalments = KeyedTable(folder / "instalments", _INSTALMENTS_SCHEMA)
        self._payments = KeyedTable(folder / "payments", _PAYMENTS_SCHEMA)
        self._ledger = KeyedTable(
            folder / "ledger",
            StructType.fromDDL(_LEDGER_SCHEMA),
            "entry",
            bucket_by="instalment_id",
        )
        self._balances = KeyedTable(
            folder / "balances",
            StructType.fromDDL(_BALANCES_SCHEMA),
            "instalment_id",
            version=None,
        )

    def start(
        self,
        inbox: Location,
        trigger_interval: str | None = None,
        max_files_per_trigger: int | None = None,
    ) -> StreamingQuery:
        instalments_df = read_inbox_stream(
            inbox, "instalments", max_files_per_trigger
        ).selectExpr(*_INSTALMENTS_SCHEMA.names)
        payments_df = read_inbox_stream(
            inbox, "payments", max_files_per_trigger
        ).selectExpr(*_PAYMENTS_SCHEMA.names, "true AS is_payment")
        combined_df = instalments_df.unionByName(payments_df, allowMissingColumns=True)
        return start_streaming_query(
            combined_df.writeStream.foreachBatch(self.apply_batch),
            self.folder,
            trigger_interval,
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        instalment_upsert, (payment_upsert, entries_df) = run_concurrently(
            self.folder.spark,
            lambda: self._instalments.prepare(
                batch_df.filter("is_payment IS NULL"), VERSION_ORDER
            ),
            lambda: self._post_payments(batch_df.filter("is_payment")),
        )
        max_affected = (
            instalment_upsert.counts.changed
            + payment_upsert.counts.changed
            + payment_upsert.counts.updated
        )
        if not max_affected:
            return
        affected_ids_df = (
            self._instalments.changed_rows(instalment_upsert)
            .select("id")
            .union(entries_df.select("instalment_id"))
        )
        instalments_df = self._instalments.find(
            affected_ids_df, max_affected, instalment_upsert.after
        )
        payments_df = self._ledger.find(affected_ids_df, max_affected).filter(
            "is_valid"
        )
        self._balances.upsert(_balances(instalments_df, payments_df))
        self._instalments.commit(instalment_upsert)
        self._payments.commit(payment_upsert)

    def read(self) -> DataFrame:
        """Return the balances of instalments that haven't been cancelled."""
        return self._balances.read().filter("cancelled_on IS NULL").drop("cancelled_on")

    def _post_payments(self, payments_df: DataFrame) -> tuple[UpsertResult, DataFrame]:
        """Prepare the payments upsert and write the resulting entries to the ledger.

        A corrected payment voids its previous entry. If its instalment is unchanged, the new entry has
        the same key and a higher version, so it supersedes the voided one.
        """
        upsert = self._payments.prepare(payments_df, VERSION_ORDER)
        posted_df = self._payments.changed_rows(upsert).selectExpr(
            "*", "true AS is_valid"
        )
        voided_df = self._payments.replaced_rows(upsert).selectExpr(
            "*", "false AS is_valid"
        )
        entries_df = posted_df.unionByName(voided_df).selectExpr(
            "*", "concat(instalment_id, '/', id) AS entry"
        )
        self._ledger.upsert(entries_df)
        return upsert, entries_df


def _balances(instalments_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    payment_totals_df = with_child_aggregates(
        instalments_df,
        payments_df,
        "instalment_id",
        payments="count(*)",
        paid="sum(amount)",
        first_paid_on="min(paid_on)",
    )
    return payment_totals_df.selectExpr(
        *(
            "id AS instalment_id",
            "quote_id",
            "due_on",
            "amount",
            "first_paid_on",
            "cancelled_on",
        ),
        "coalesce(payments, 0) AS payment_count",
        f"{to_money_total('paid')} AS paid_total",
        f"{to_money_total('amount - coalesce(paid, 0)')} AS balance",
    )
