"""Data quality checks that reconcile the star schema with silver and validate its internal consistency."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from quotelake.domain import (
    IS_OPEN,
    IS_WON,
    LOST_GROUP,
    OPEN_GROUP,
    PHASE_GROUP,
    UNKNOWN_KEY,
    WON_GROUP,
)
from quotelake.functions.columns import literal, aliased_exprs, is_in
from quotelake.functions.numbers import MONEY_TOTAL, total
from quotelake.operators.joins import with_child_aggregates
from quotelake.operators.measures import aggregate_to_rows
from quotelake.plans.calendar import DAY_COUNT
from quotelake.plans.current import business_date, business_time
from quotelake.plans.rollups import with_item_totals
from quotelake.plans.silver import Silver
from quotelake.plans.star import DIMENSION_KEYS, FOREIGN_KEYS
from quotelake.quality.acceptance import (
    SETTLED_CONVERSION,
    check_against_bands,
    measure_yearly,
)
from quotelake.settings.bands import AcceptanceBand
from quotelake.sources.table_folder import YEAR_COLUMN
from quotelake.sources.tables import Tables, create_literal_df, union_all

RECONCILIATIONS = {
    1: "fact_quotes has every quote in scope",
    2: "fact_won_quotes has every sale",
    3: "the net total of sales agrees",
    4: "the gross total of quotes agrees",
    5: "the total of commissions agrees",
    6: "the total of live items agrees",
    7: "fact_instalments has every live instalment",
    8: "fact_quotes has each key once",
    9: "fact_won_quotes has each key once",
    10: "dim_customer has each key once",
    11: "dim_calendar has each key once",
    12: "no open quote has a closing date",
    13: "every closed quote has a closing date",
    14: "neighbouring service levels meet without gap or overlap",
    15: "the latest funnel position has every open quote",
    16: "the latest funnel position has every won quote",
    17: "the calendar has every day and its unknown member",
}
_MONEY_CHECKS = (3, 4, 5, 6)
_MONEY_TOLERANCE = "0.5"


def reconcile(silver: Silver, star: Tables) -> DataFrame:
    """Return observed and expected values for each check in :data:`RECONCILIATIONS`, scanning each table once."""

    def compute_metrics(
        df: DataFrame, observed: Mapping[int, str], expected: Mapping[int, str]
    ) -> DataFrame:
        pairs = {
            check_no: f"struct({observed.get(check_no, '0')}, {expected.get(check_no, '0')})"
            for check_no in {*observed, *expected}
        }
        pair_type = f"STRUCT<observed: {MONEY_TOTAL}, expected: {MONEY_TOTAL}>"
        return aggregate_to_rows(df, pairs, "check_no", "figure", pair_type).selectExpr(
            "check_no", "figure.*"
        )

    def count_duplicates(key: str) -> str:
        return f"count(*) - count(DISTINCT {key})"

    quotes = silver.quotes(with_item_totals).filter("in_scope")
    quotes = with_child_aggregates(
        quotes, silver["commissions"], "quote_id", assessed="sum(amount)"
    )
    quotes = with_child_aggregates(
        quotes,
        silver["instalments"],
        "quote_id",
        billed="count_if(cancelled_on IS NULL)",
    )
    silver_aggregates = {
        1: "count(*)",
        2: f"count_if({IS_WON})",
        3: total("net", IS_WON),
        4: "sum(gross)",
        5: "sum(assessed)",
        6: "sum(item_gross)",
        7: "sum(billed)",
    }
    quote_fact_aggregates = {
        1: "count(*)",
        4: "sum(gross)",
        8: count_duplicates("quote_id"),
        12: f"count_if(is_open = 1 AND closed_key <> {UNKNOWN_KEY})",
        13: f"count_if(is_closed = 1 AND closed_key = {UNKNOWN_KEY})",
    }
    positions = star["fact_funnel_position"].groupBy("position_key")
    positions = positions.agg(
        *aliased_exprs(
            open=total("quote_count", IS_OPEN), won=total("quote_count", IS_WON)
        )
    )
    sla_bands = star["dim_sla_band"].selectExpr(
        "up_to", "lead(above) OVER (PARTITION BY rate ORDER BY band_no) AS next"
    )

    metric_dfs = [
        compute_metrics(quotes, {}, silver_aggregates),
        compute_metrics(
            star["fact_quotes"],
            quote_fact_aggregates,
            {15: "sum(is_open)", 16: "sum(is_won)"},
        ),
        compute_metrics(
            star["fact_won_quotes"],
            {2: "count(*)", 3: "sum(net)", 9: count_duplicates("quote_id")},
            {},
        ),
        compute_metrics(star["fact_commissions"], {5: "sum(amount)"}, {}),
        compute_metrics(
            star["fact_quote_items"], {6: total("line_total", "is_cancelled = 0")}, {}
        ),
        compute_metrics(star["fact_instalments"], {7: "count(*)"}, {}),
        compute_metrics(
            star["dim_customer"], {10: count_duplicates("customer_key")}, {}
        ),
        compute_metrics(
            star["dim_calendar"],
            {11: count_duplicates("date_key"), 17: "count(*)"},
            {17: str(DAY_COUNT + 1)},
        ),
        compute_metrics(sla_bands, {14: "count_if(up_to <> next)"}, {}),
        compute_metrics(
            positions,
            {15: "max_by(open, position_key)", 16: "max_by(won, position_key)"},
            {},
        ),
    ]
    checks = union_all(metric_dfs).groupBy("check_no")
    tolerance = f"IF({is_in('check_no', _MONEY_CHECKS)}, {_MONEY_TOLERANCE}, 0)"
    return checks.agg(
        *aliased_exprs(observed=total("observed"), expected=total("expected"))
    ).selectExpr("*", f"abs(observed - expected) <= {tolerance} AS ok")


def find_orphans(star: Tables) -> DataFrame:
    """Count the fact rows with no matching dimension row, per foreign key.

    Each fact table is scanned once for all its foreign keys. Keys are aggregated before the join,
    so the heavily referenced unknown member is reduced to one row and doesn't cause skew.
    """
    relations = [
        (fact, column) for fact, columns in FOREIGN_KEYS.items() for column in columns
    ]
    dimensions = sorted(
        {
            dimension
            for columns in FOREIGN_KEYS.values()
            for dimension in columns.values()
        }
    )

    def unpivot_foreign_keys(fact: str) -> DataFrame:
        stack_rows = [
            f"{relations.index((fact, column))}, {dimensions.index(dimension)}, CAST({column} AS BIGINT)"
            for column, dimension in FOREIGN_KEYS[fact].items()
        ]
        return star[fact].selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (relation, dimension, member)"
        )

    def select_dimension_keys(index: int, dimension: str) -> DataFrame:
        [key] = DIMENSION_KEYS[dimension]
        return star[dimension].select(
            *aliased_exprs(
                dimension=str(index), member=f"CAST({key} AS BIGINT)", is_member="true"
            )
        )

    dimension_keys = union_all(
        select_dimension_keys(*entry) for entry in enumerate(dimensions)
    ).distinct()
    orphan_counts = (
        union_all(map(unpivot_foreign_keys, FOREIGN_KEYS))
        .groupBy("relation", "dimension", "member")
        .count()
        .join(dimension_keys, ["dimension", "member"], "left")
        .groupBy("relation")
        .agg(
            *aliased_exprs(
                fact_rows="sum(count)", orphan_rows="sum(IF(is_member, 0, count))"
            )
        )
    )
    relation_rows = [(index, *relation) for index, relation in enumerate(relations)]
    checks = create_literal_df(
        orphan_counts.sparkSession,
        relation_rows,
        "relation int, fact_name string, key_column string",
    )
    return (
        checks.join(orphan_counts, "relation", "left")
        .fillna(0)
        .selectExpr("* EXCEPT (relation)", "orphan_rows = 0 AS ok")
    )


def check_conversion(star: Tables, bands: Sequence[AcceptanceBand]) -> DataFrame:
    """Check the star schema's yearly conversion rate against the source's acceptance bands."""
    quotes = star["fact_quotes"]
    metrics = measure_yearly(
        quotes.withColumn("now", business_time(quotes)), conversion=SETTLED_CONVERSION
    )
    return check_against_bands(
        metrics, [band for band in bands if band.check_name == "conversion"]
    ).drop("family")


def compare_funnel_to_headers(silver: Silver) -> DataFrame:
    """Compare quote counts per phase group between the phase history as of the business date and the headers."""
    quotes = silver.quotes()
    phases_to_date = (
        silver["quote_phases"]
        .withColumn("today", business_date(quotes))
        .filter("to_date(entered_at) <= today")
    )
    quotes_with_phase = with_child_aggregates(
        quotes.filter("in_scope"),
        phases_to_date,
        "quote_id",
        trail_group=f"max_by({PHASE_GROUP}, struct(entered_at, id))",
    )
    counts = {
        group: f"array(count_if(trail_group = '{group}'), count_if(phase_group = '{group}'))"
        for group in (OPEN_GROUP, WON_GROUP, LOST_GROUP)
    }
    return aggregate_to_rows(
        quotes_with_phase, counts, "phase_group", "counts", "ARRAY<BIGINT>"
    ).selectExpr(
        "phase_group",
        "counts[0] AS position_count",
        "counts[1] AS current_count",
        "counts[0] - counts[1] AS difference",
    )


def validate_serving_tables(gold: Tables, serving: Tables) -> DataFrame:
    """Validate the serving tables against gold, returning one row per table and ``subject`` with its ``served_rows``.

    A subject is a fact table year, ``all`` for a dimension, or a foreign key column. Years and dimensions must
    match gold's row count and checksum, and foreign keys must have no orphans in the serving layer. A year left
    stale by a partial reload therefore fails even if its row count still matches.
    """

    def compute_signed_checksums(name: str, df: DataFrame, sign: int) -> DataFrame:
        subject = f"string({YEAR_COLUMN})" if YEAR_COLUMN in df.columns else "'all'"
        # xxhash64 ignores nulls, so also hash a null indicator for each column.
        hash_inputs = ", ".join(
            f"{column}, {column} IS NULL" for column in sorted(df.columns)
        )
        checksum = f"{sign} * CAST(xxhash64({hash_inputs}) AS DECIMAL(20))"
        return df.select(
            *aliased_exprs(
                table_name=literal(name),
                subject=subject,
                sign=str(sign),
                checksum=checksum,
            )
        )

    checksum_dfs = (
        compute_signed_checksums(name, tables[name], sign)
        for name in gold
        for tables, sign in ((serving, 1), (gold, -1))
    )
    content_checks = union_all(checksum_dfs).groupBy("table_name", "subject")
    content_checks = content_checks.agg(
        *aliased_exprs(
            served_rows="count_if(sign > 0)", ok="sum(sign) = 0 AND sum(checksum) = 0"
        )
    )
    return content_checks.union(
        find_orphans(serving).select("fact_name", "key_column", "fact_rows", "ok")
    )


def compare_serving_to_gold(
    gold_quotes: DataFrame, serving_quotes: DataFrame
) -> DataFrame:
    """Compare a gold quote fact table with its serving copy per year, to show drift in years that weren't reloaded."""
    dfs_by_flag = {"true": gold_quotes, "false": serving_quotes}
    combined = union_all(
        df.selectExpr("fact_year", "phase", "net", f"{flag} AS in_gold")
        for flag, df in dfs_by_flag.items()
    )
    return combined.groupBy("fact_year").agg(
        *aliased_exprs(
            gold_rows="count_if(in_gold)",
            gold_net=total("net", "in_gold"),
            served_rows="count_if(NOT in_gold)",
            served_won=f"count_if(NOT in_gold AND {IS_WON})",
            served_net=total("net", "NOT in_gold"),
        )
    )
