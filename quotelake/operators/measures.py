"""Compute multiple metrics in a single pass over a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from quotelake.functions.columns import literal, aliased_exprs


def aggregate_to_rows(
    rows: DataFrame,
    aggregates: Mapping[str | int, str],
    label_column: str,
    value_column: str,
    value_type: str = "DOUBLE",
) -> DataFrame:
    """Aggregate ``rows`` in one pass and unpivot the results into ``label_column`` and ``value_column``.

    Every aggregate produces one row, even for an empty table, so checks are still reported when there is no data.
    """
    stack_args = ", ".join(
        f"{literal(name)}, CAST({sql} AS {value_type})"
        for name, sql in aggregates.items()
    )
    return rows.selectExpr(
        f"stack({len(aggregates)}, {stack_args}) AS ({label_column}, {value_column})"
    )


def count_ids(
    versions: DataFrame, group_columns: Sequence[str] = (), **conditions: str
) -> DataFrame:
    """Return ``row_count``, the exact distinct ``id_count``, and the number of rows matching each condition.

    Ids are counted with a bitmap of 64-bit words. Source ids are sequential, so a task shuffles
    up to 64 times fewer rows than for a distinct count, and never more.
    """
    counts = {"row_count": "count(*)"} | {
        name: f"count_if({condition})" for name, condition in conditions.items()
    }
    bitmap = versions.groupBy(
        *group_columns, *aliased_exprs(word="shiftright(id, 6)")
    ).agg(*aliased_exprs(bits="bit_or(shiftleft(1L, CAST(id & 63 AS INT)))", **counts))
    totals = {name: f"coalesce(sum({name}), 0)" for name in counts}
    return bitmap.groupBy(*group_columns).agg(
        *aliased_exprs(id_count="coalesce(sum(bit_count(bits)), 0)", **totals)
    )
