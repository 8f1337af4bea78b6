"""Month-end positions from a log of state changes.

A naive approach joins every month to all earlier changes. Here each change becomes a span of months,
each span emits a positive delta at its start and a negative one at its end, and running sums give the
totals. The cost scales with the changes and the output, not with entities times months.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from quotelake.functions.columns import aliased_exprs
from quotelake.operators.versions import first_per_key


def build_month_spans(
    changes: DataFrame, key: str, latest_first_order: str
) -> DataFrame:
    """Return the changes in effect at any month end, with ``from_month`` and ``until_month``.

    ``changes`` must have an integer ``month`` column. ``until_month`` is exclusive, and is null
    while the change is still in effect. Only the latest change per key and month is kept, so the
    window holds at most one row per month, even for a hot key.
    """
    month_end_changes = first_per_key(changes, [key, "month"], latest_first_order)
    until_month_expr = (
        f"lead(month) OVER (PARTITION BY {key} ORDER BY month) AS until_month"
    )
    return month_end_changes.selectExpr(
        "* EXCEPT (month)", "month AS from_month", until_month_expr
    )


def monthly_totals(
    spans: DataFrame,
    group_columns: Sequence[str],
    amounts: Sequence[str],
    last_month: Column,
) -> DataFrame:
    """Return ``span_count`` and the sum of each amount per group and ``month``, up to ``last_month``.

    Months in which a group has no active span are omitted. No span may start after ``last_month``.
    """
    deltas = (
        spans.filter("until_month IS NULL OR from_month < until_month")
        .selectExpr(
            *group_columns,
            *amounts,
            "stack(2, from_month, 1, until_month, -1) AS (month, step)",
        )
        .filter("month IS NOT NULL")
        .groupBy(*group_columns, "month")
        .agg(
            *aliased_exprs(
                span_count="sum(step)",
                **{name: f"sum(IF(step > 0, {name}, -{name}))" for name in amounts},
            )
        )
    )
    measures = ["span_count", *amounts]
    window = f"PARTITION BY {', '.join(group_columns)} ORDER BY month"
    running_totals = deltas.selectExpr(
        *group_columns,
        "month",
        f"lead(month) OVER ({window}) AS next_step",
        *(
            f"sum({name}) OVER ({window} ROWS UNBOUNDED PRECEDING) AS {name}"
            for name in measures
        ),
    )
    return (
        running_totals.filter("span_count > 0")
        .withColumn("last_month", last_month)
        .selectExpr(
            *group_columns,
            *measures,
            "explode(sequence(month, coalesce(next_step - 1, last_month))) AS month",
        )
    )
