"""Month-end funnel snapshots, reconstructed from the phase history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotelake.domain import CALENDAR_START, PHASE_GROUP
from quotelake.functions.dates import month_number, month_number_of, month_start
from quotelake.operators.positions import build_month_spans, monthly_totals
from quotelake.plans.current import business_date
from quotelake.plans.silver import Silver


def funnel_positions(
    silver: Silver, quotes: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Aggregate ``quote_count``, ``gross`` and ``net`` by ``position_date`` and ``group_columns``.

    Snapshot dates are the month ends since the calendar start; the current month uses the business
    date. A quote is counted in its latest phase as of each date, once it is registered and has entered
    a phase. ``group_columns`` may include columns of ``quotes`` and the point-in-time ``phase`` and
    ``phase_group``. Only the phase is historical: keys and amounts come from the current quote header.
    """
    all_quotes = silver.quotes()
    today = business_date(all_quotes)
    current_month = all_quotes.selectExpr(month_number("max(registered_at)")).scalar()

    phase_entries = (
        silver["quote_phases"]
        .withColumn("today", today)
        .filter(f"greatest(CAST(entered_at AS DATE), DATE '{CALENDAR_START}') <= today")
        .selectExpr(
            *("id", "quote_id", "phase", "entered_at"),
            f"greatest({month_number('entered_at')}, {month_number_of(CALENDAR_START)}) AS month",
        )
    )
    phase_spans = build_month_spans(
        phase_entries, "quote_id", "entered_at DESC, id DESC"
    ).selectExpr(
        "quote_id AS id",
        "phase",
        f"{PHASE_GROUP} AS phase_group",
        "from_month",
        "until_month",
    )
    quote_spans = phase_spans.join(
        quotes.drop("phase", "phase_group"), "id"
    ).selectExpr(
        *group_columns,
        "gross",
        "net",
        f"greatest(from_month, {month_number('registered_at')}) AS from_month",
        "until_month",
    )
    return (
        monthly_totals(quote_spans, group_columns, ["gross", "net"], current_month)
        .withColumn("today", today)
        .selectExpr(
            f"least(last_day({month_start('month')}), today) AS position_date",
            *group_columns,
            "span_count AS quote_count",
            "CAST(gross AS DECIMAL(24, 2)) AS gross",
            "CAST(net AS DECIMAL(24, 2)) AS net",
        )
    )
