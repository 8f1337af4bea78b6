"""Profile a built star schema and reconcile it against metrics computed directly from the source."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from quotelake.domain import CALENDAR_START, IN_SCOPE, IS_WON, PHASE_GROUP
from quotelake.functions.columns import flag, literal, aliased_exprs
from quotelake.functions.dates import parse_year_month, year_key
from quotelake.functions.numbers import MONEY, to_money_total
from quotelake.operators.joins import lookup, salted_lookup, with_child_aggregates
from quotelake.operators.measures import aggregate_to_rows
from quotelake.plans.current import Current, business_date, registry_rows
from quotelake.plans.star import DIMENSION_KEYS
from quotelake.sources.table_folder import UNPARTITIONED_YEAR
from quotelake.sources.tables import Tables, union_all

# Extra measures for each evaluated dimension, in addition to its total and special member counts.
_DIMENSION_MEASURES = {
    "dim_customer": {"recurrent": "count_if(is_recurrent)"},
    "dim_partner": {},
    "dim_seller": {"active": "count_if(is_active)"},
    "dim_channel": {},
    "dim_calendar": {"workdays": "count_if(is_workday)"},
}
_QUOTE_GRAIN_FACTS = ("fact_quotes", "fact_won_quotes")

INDICATORS = {
    1: "quotes per year of registration",
    2: "gross value quoted per year of registration",
    3: "sales per year won",
    4: "net value sold per year won",
    5: "commissions per year of competence",
    6: "largest sale per year won",
    7: "quotes per phase group",
    8: "quotes per channel group",
    9: "net value sold per seller",
    10: "overdue instalments per due year",
}
_LARGEST_SALE_INDICATOR = 6
_INDICATOR_TOLERANCE = "0.01"


def evaluate_model(star: Tables) -> DataFrame:
    """Return counts per table, measure and year, covering dimension sizes, fact grain and dangling calendar keys."""

    def profile_table(
        table: str, df: DataFrame, measures: Mapping[str, str]
    ) -> DataFrame:
        return aggregate_to_rows(
            df, measures, "measure", "amount", "BIGINT"
        ).selectExpr(
            f"{literal(table)} AS table_name",
            "measure",
            f"{UNPARTITIONED_YEAR} AS fact_year",
            "amount",
        )

    def measure_grain(fact_table: str) -> DataFrame:
        yearly_counts = (
            star[fact_table]
            .groupBy("fact_year")
            .agg(*aliased_exprs(rows="count(*)", keys="count(DISTINCT quote_id)"))
        )
        measures = yearly_counts.unpivot(
            "fact_year", ["rows", "keys"], "measure", "amount"
        )
        return measures.selectExpr("*", f"{literal(fact_table)} AS table_name")

    dimension_counts = [
        profile_table(
            dim,
            star[dim],
            {
                "members": "count(*)",
                "special": f"count_if({DIMENSION_KEYS[dim][0]} < 0)",
                **measures,
            },
        )
        for dim, measures in _DIMENSION_MEASURES.items()
    ]
    # Skip the first two years, whose lookback keys can legitimately predate the calendar.
    calendar = star["dim_calendar"]
    dangling_keys = (
        calendar.filter(f"year_no >= {CALENDAR_START.year + 2}")
        .selectExpr(
            "stack(2, 1, prior_year_key, 2, two_years_key) AS (years_back, date_key)"
        )
        .join(calendar.select("date_key"), "date_key", "left_anti")
    )
    lookback_measures = {
        "no_prior_year": "count_if(years_back = 1)",
        "no_two_years": "count_if(years_back = 2)",
    }
    return union_all(
        [
            *dimension_counts,
            profile_table("dim_calendar", dangling_keys, lookback_measures),
            *map(measure_grain, _QUOTE_GRAIN_FACTS),
        ]
    )


def _compute_contributions(
    df: DataFrame, indicators: Mapping[int, tuple[str, str]]
) -> DataFrame:
    """Unpivot each row into one row per indicator using its (group, value) expressions. Null groups are dropped."""
    stack_args = ", ".join(
        f"{indicator_no}, string({group}), CAST({value} AS {MONEY})"
        for indicator_no, (group, value) in indicators.items()
    )
    stacked = df.selectExpr(
        f"stack({len(indicators)}, {stack_args}) AS (test_no, group_key, value)"
    )
    return stacked.filter("group_key IS NOT NULL")


def _aggregate_indicators(output_column: str, *contributions: DataFrame) -> DataFrame:
    agg_expr = f"IF(test_no = {_LARGEST_SALE_INDICATOR}, max(value), sum(value))"
    return (
        union_all(contributions)
        .groupBy("test_no", "group_key")
        .agg(*aliased_exprs(**{output_column: agg_expr}))
    )


def _compute_star_indicators(star: Tables) -> DataFrame:
    channels = star["dim_channel"].select("channel_key", "channel_group")
    return _aggregate_indicators(
        "star_value",
        _compute_contributions(
            lookup(star["fact_quotes"], channels, "channel_key", "left"),
            {
                1: ("fact_year", "1"),
                2: ("fact_year", "gross"),
                7: (PHASE_GROUP, "1"),
                8: ("channel_group", "1"),
            },
        ),
        _compute_contributions(
            star["fact_won_quotes"],
            {
                3: ("fact_year", "1"),
                4: ("fact_year", "net"),
                6: ("fact_year", "net"),
                9: ("seller_key", "net"),
            },
        ),
        _compute_contributions(star["fact_commissions"], {5: ("fact_year", "amount")}),
        _compute_contributions(
            star["fact_instalments"], {10: ("fact_year", "is_overdue")}
        ),
    )


def _compute_source_indicators(current: Current) -> DataFrame:
    """Compute the indicators independently of silver and gold, so an error in either layer causes a mismatch."""
    quotes = current["quote_headers"].filter(IN_SCOPE)

    def get_in_scope_children(table: str) -> DataFrame:
        return salted_lookup(
            current[table],
            quotes.selectExpr("id AS quote_id"),
            "quote_id",
            current.versions[table],
        )

    quotes_with_first_win = with_child_aggregates(
        quotes,
        current["quote_phases"].filter(IS_WON),
        "quote_id",
        first_win="min(entered_at)",
    )
    channels = registry_rows(current, "channel").selectExpr(
        "id AS channel_id", "subtype"
    )
    instalments = get_in_scope_children("instalments").filter("cancelled_on IS NULL")
    won_year = f"IF({IS_WON}, year(first_win), NULL)"
    return _aggregate_indicators(
        "source_value",
        _compute_contributions(
            lookup(quotes_with_first_win, channels, "channel_id", "left"),
            {
                1: ("year(registered_at)", "1"),
                2: ("year(registered_at)", "gross"),
                3: (won_year, "1"),
                4: (won_year, "net"),
                6: (won_year, "net"),
                7: (PHASE_GROUP, "1"),
                8: ("subtype", "1"),
                9: (f"IF({IS_WON}, seller_id, NULL)", "net"),
            },
        ),
        _compute_contributions(
            get_in_scope_children("commissions"),
            {5: (year_key(parse_year_month("competence")), "amount")},
        ),
        _compute_contributions(
            instalments.withColumn("today", business_date(current["quote_headers"])),
            {10: ("year(due_on)", flag("NOT is_paid AND due_on < today"))},
        ),
    )


def compare_indicators(star: Tables, current: Current) -> DataFrame:
    """Reconcile the :data:`INDICATORS` per group between the star schema and the source. Missing values count as 0."""
    joined = _compute_star_indicators(star).join(
        _compute_source_indicators(current), ["test_no", "group_key"], "full"
    )
    return joined.select(
        "test_no",
        "group_key",
        *aliased_exprs(
            star_value=to_money_total("star_value"),
            source_value=to_money_total("source_value"),
        ),
    ).selectExpr("*", f"abs(star_value - source_value) < {_INDICATOR_TOLERANCE} AS ok")
