"""Point-in-time snapshots, reconstructed from the event timestamps on current rows."""

from datetime import datetime

from pyspark.sql import DataFrame

from quotelake.domain import IS_CLOSED
from quotelake.functions.columns import literal
from quotelake.operators.joins import with_child_aggregates
from quotelake.operators.merge import INSERT, UPDATE
from quotelake.sources.tables import Tables, union_all


def _timestamp_as_of(time_column: str, as_of: datetime) -> str:
    """Return a SQL expression for ``time_column`` that is null when the timestamp is later than ``as_of``."""
    return f"IF({time_column} <= {literal(as_of)}, {time_column}, NULL)"


def _phase_as_of(as_of: datetime) -> str:
    """Return a SQL aggregate over the phase history for the latest phase entered at or before ``as_of``."""
    return f"max_by(phase, struct(entered_at, id)) FILTER (WHERE entered_at <= {literal(as_of)})"


def quotes_as_of(current: Tables, as_of: datetime) -> DataFrame:
    """Return quotes registered at or before ``as_of``, with their phase at that time.

    A quote whose phase history starts later falls back to its first phase. Closing details are null
    unless the quote was closed at the time. Amounts have no history, so current values are used.
    """
    quotes = (
        current["quote_headers"]
        .filter(f"registered_at <= {literal(as_of)}")
        .drop("phase")
    )
    phase = f"coalesce({_phase_as_of(as_of)}, min_by(phase, struct(entered_at, id)))"
    return with_child_aggregates(
        quotes, current["quote_phases"], "quote_id", phase=phase
    ).selectExpr(
        "id AS quote_id",
        "registered_at",
        "phase",
        f"IF({IS_CLOSED}, finished_at, NULL) AS finished_at",
        f"IF({IS_CLOSED}, loss_reason_id, NULL) AS loss_reason_id",
        f"{_timestamp_as_of('cancelled_at', as_of)} AS cancelled_at",
        "gross",
        "net",
    )


def changes_between(current: Tables, earlier: datetime, later: datetime) -> DataFrame:
    """Return the quotes, phase history entries and work stages inserted or updated in ``(earlier, later]``.

    Equivalent to diffing two snapshots, but evaluates each row at both timestamps in a single pass,
    which avoids building the snapshots and self-joining.
    """
    if earlier > later:
        raise ValueError(f"{earlier} lies after {later}")

    def any_in_interval(*time_columns: str) -> str:
        return " OR ".join(
            f"({name} > {literal(earlier)} AND {name} <= {literal(later)})"
            for name in time_columns
        )

    def select_changes(
        table: str, df: DataFrame, created_at_column: str, has_changed: str
    ) -> DataFrame:
        is_new = f"{created_at_column} > {literal(earlier)}"
        return df.filter(
            f"{created_at_column} <= {literal(later)} AND ({is_new} OR {has_changed})"
        ).selectExpr(
            f"'{table}' AS table_name",
            "id",
            f"IF({is_new}, '{INSERT}', '{UPDATE}') AS change_type",
        )

    phase_history = current["quote_phases"]
    stages = current["quote_stages"]
    phase_changed = f"NOT ({_phase_as_of(earlier)} <=> {_phase_as_of(later)})"
    quotes = with_child_aggregates(
        current["quote_headers"], phase_history, "quote_id", has_moved=phase_changed
    )
    return union_all(
        [
            select_changes(
                "quote_headers",
                quotes,
                "registered_at",
                f"has_moved OR {any_in_interval('cancelled_at')}",
            ),
            select_changes(
                "quote_phases", phase_history, "entered_at", any_in_interval("left_at")
            ),
            select_changes(
                "quote_stages",
                stages,
                "registered_at",
                any_in_interval("finished_at", "cancelled_at"),
            ),
        ]
    )
