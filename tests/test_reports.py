from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from quotelake.plain_sql import PlainSql
from quotelake.reports import queries
from quotelake.reports.win_score import evaluate_scores, score_quotes
from quotelake.sources.table_folder import TableFolder
from quotelake.sources.tables import create_literal_df
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.rows import collect_by_key, make_silver

CUTOFF = datetime(2025, 1, 1)


def make_closed_quotes(year, won_count, lost_count, **columns):
    return [
        dict(registered_at=f"{year}-06-01", phase=phase, **columns)
        for phase in [6] * won_count + [7] * lost_count
    ]


def scoped_quotes(export):
    return run_sql(PlainSql().statement("scoped_quotes"), export).to_pandas()


def roc_area(scores, is_won):
    ranks = pd.Series(np.asarray(scores)).rank()
    won_mask = np.asarray(is_won)
    return (ranks[won_mask].sum() - won_mask.sum() * (won_mask.sum() + 1) / 2) / (
        won_mask.sum() * (~won_mask).sum()
    )


@pytest.mark.parametrize("slices", ["1", "61"])
def test_renegotiations_are_independent_of_partition_count(
    spark, settings, odd_export, slices
):
    settings(
        {
            "spark.sql.shuffle.partitions": slices,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    expected = run_sql(PlainSql().statement("renegotiation_by_quote"), odd_export)
    assert_same_rows(
        queries.renegotiation_by_quote(spark, odd_export).toArrow(), expected
    )


@pytest.mark.parametrize("export", ["large_export", "odd_export"])
def test_approx_percentile_rank_error_is_within_half_a_percent(spark, request, export):
    export = request.getfixturevalue(export)
    tickets = scoped_quotes(export).astype({"gross": float}).query("gross > 0")
    estimates = queries.approx_ticket_percentiles(spark, export).collect()
    assert {row.registered_year for row in estimates} == {0, *tickets.registered_year}
    for year, count, median, p90 in estimates:
        values = np.sort(tickets.gross[(tickets.registered_year == year) | (year == 0)])
        assert count == len(values)
        for quantile, estimate in ((0.5, median), (0.9, p90)):
            min_rank, max_rank = np.clip(
                [
                    np.floor((quantile - 0.005) * count),
                    np.ceil((quantile + 0.005) * count),
                ],
                1,
                count,
            )
            assert values[int(min_rank) - 1] <= estimate <= values[int(max_rank) - 1]


@pytest.mark.parametrize("export", ["large_export", "odd_export"])
def test_approx_distinct_customers_error_is_within_five_percent(spark, request, export):
    export = request.getfixturevalue(export)
    quotes = scoped_quotes(export)
    groups = pd.concat([quotes, quotes.assign(registered_year=0)]).groupby(
        ["channel_key", "registered_year"]
    )
    exact_counts = groups.customer_id.agg(["size", "nunique"])
    estimates = queries.approx_distinct_customers(spark, export).collect()
    assert {row[:2] for row in estimates} == set(exact_counts.index)
    for row in estimates:
        assert row.quote_count == exact_counts.loc[row[:2], "size"]
        assert row.customer_estimate == pytest.approx(
            exact_counts.loc[row[:2], "nunique"], rel=0.05
        )


def test_win_scores_outperform_channel_baseline_on_holdout(spark, large_export):
    scores_df = queries.quote_win_score(spark, large_export)
    quotes = scoped_quotes(large_export).assign(is_won=lambda q: q.phase == 6)
    train_quotes = quotes[(quotes.registered_at < CUTOFF) & (quotes.phase >= 6)]
    scored_quotes = quotes[quotes.registered_at >= CUTOFF].merge(
        scores_df.toPandas(), "outer", left_on="id", right_on="quote_id"
    )
    assert (
        scored_quotes.id.notna().all() and scored_quotes.win_score.between(0, 1).all()
    )

    holdout = scored_quotes[scored_quotes.phase >= 6]
    baseline_scores = holdout.channel_id.map(
        train_quotes.groupby("channel_id").is_won.mean()
    ).fillna(train_quotes.is_won.mean())
    auc = roc_area(holdout.win_score, holdout.is_won)
    assert auc > roc_area(baseline_scores, holdout.is_won) + 0.01
    assert evaluate_scores(scores_df).first().roc_area == pytest.approx(auc, abs=1e-12)


@pytest.mark.parametrize("slices", ["1", "4"])
def test_stored_score_metrics_match_hand_calculated_values(
    spark, settings, folder, slices
):
    settings(
        {
            "spark.sql.shuffle.partitions": slices,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = [(0.9, 1), (0.5 + 1e-9, 1), (0.5, 0), (0.2, 1), (0.2, 0), (0.7, None)]
    TableFolder(folder).replace(
        "scores", create_literal_df(spark, rows, "win_score double, outcome int")
    )
    # ROC AUC: of the six won/lost pairs, the won quote scores higher in four and ties in one.
    brier_score = (0.01 + 0.25 + 0.25 + 0.64 + 0.04) / 5
    metrics = queries.win_score_quality(
        spark, "no tables are read", scores=folder.path
    ).first()
    assert tuple(metrics) == pytest.approx((3, 2, 4.5 / 6, brier_score))


def test_win_scores_avoid_label_leakage_and_handle_unseen_categories(spark):
    train_quotes = make_closed_quotes(2024, 8, 2, channel_id=1) + make_closed_quotes(
        2024, 2, 8, channel_id=2
    )
    holdout = [
        dict(id=101, phase=6, channel_id=1),
        dict(id=102, phase=7, channel_id=1),
        dict(id=103, phase=6, channel_id=2),
        dict(id=104, phase=1, channel_id=99, seller_id=99, gross=-5),
    ]
    holdout = [quote | dict(registered_at="2025-01-01") for quote in holdout]
    scores = collect_by_key(
        score_quotes(make_silver(spark, quote_headers=train_quotes + holdout), CUTOFF),
        "quote_id",
        "win_score",
    )
    assert scores[101] == scores[102] > scores[103]
    assert 0 <= scores[104] <= 1

    single_class_silver = make_silver(
        spark, quote_headers=make_closed_quotes(2024, 0, 3) + holdout
    )
    assert collect_by_key(
        score_quotes(single_class_silver, CUTOFF), "quote_id", "win_score"
    ) == dict.fromkeys(scores, 0.5)
