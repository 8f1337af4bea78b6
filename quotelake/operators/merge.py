"""Null-safe merge used by all upserts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from quotelake.operators.versions import current_rows, first_per_key

ACTION_COLUMN = "merge_action"
INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"
STALE = "stale"
KEPT = "kept"
IS_CHANGE = f"{ACTION_COLUMN} IN ('{INSERT}', '{UPDATE}')"


def merge_rows(
    target: DataFrame | None,
    delta: DataFrame,
    key: str = "id",
    version: str | None = "row_version",
    compared: Sequence[str] | None = None,
    partitioner: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Upsert ``delta`` into ``target`` (None on the initial load) and tag each key with its merge action.

    The action is the first that applies: ``insert`` for a new key, ``kept`` for a key missing from the
    delta, ``stale`` if the delta's version is lower, ``unchanged`` if the ``compared`` columns
    (by default all) match under null-safe equality, and otherwise ``update``. Inserts and updates
    take the entire delta row; all other rows are left as they are, so the merge is idempotent.

    With a ``version`` column the delta may contain duplicate keys, and the highest version is used.
    Without one its keys must be unique. Keys must not be null.

    ``partitioner`` adds columns, which must be constant per key, and repartitions by them. That is then
    the merge's only shuffle, and the result includes those columns and is sorted by them and the key.
    """
    columns = delta.columns
    rows = current_rows(delta, key, version) if version and not partitioner else delta
    if target is not None:
        rows = rows.selectExpr("*", "false AS _is_old").unionByName(
            target.selectExpr(*columns, "true AS _is_old")
        )
    partitioned = partitioner(rows) if partitioner else rows
    partition_columns = [
        name for name in partitioned.columns if name not in rows.columns
    ]
    if target is None:
        latest = (
            first_per_key(partitioned, [*partition_columns, key], f"{version} DESC")
            if version and partitioner
            else partitioned
        )
        return latest.selectExpr("*", f"'{INSERT}' AS {ACTION_COLUMN}")

    # Within each key, the target row (if any) sorts first, followed by the latest delta version.
    order_by = f"_is_old DESC, {version} DESC" if version else "_is_old DESC"
    window = f"OVER (PARTITION BY {', '.join([*partition_columns, key])} ORDER BY {order_by})"
    lead_exprs = (f"lead({name}) {window} AS _new_{name}" for name in columns)
    pairs = partitioned.selectExpr(
        "*", *lead_exprs, f"lag(false, 1, true) {window} AS _is_first"
    ).filter("_is_first")
    is_equal = " AND ".join(f"{name} <=> _new_{name}" for name in compared or columns)
    is_stale = f"_new_{version} < {version}" if version else "false"
    action = f"""CASE
        WHEN NOT _is_old THEN '{INSERT}'
        WHEN _new_{key} IS NULL THEN '{KEPT}'
        WHEN {is_stale} THEN '{STALE}'
        WHEN {is_equal} THEN '{UNCHANGED}'
        ELSE '{UPDATE}' END"""
    output_exprs = {
        name: f"IF({ACTION_COLUMN} = '{UPDATE}', _new_{name}, {name}) AS {name}"
        for name in columns
    }
    classified = pairs.selectExpr("*", f"{action} AS {ACTION_COLUMN}")
    return classified.selectExpr(
        *(output_exprs | {key: key}).values(), *partition_columns, ACTION_COLUMN
    )
