"""Predict quote win probability with a model trained on earlier closed quotes."""

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from quotelake.domain import IS_LOST, IS_WON
from quotelake.functions.columns import flag, literal, aliased_exprs, sum_columns
from quotelake.functions.dates import days_between
from quotelake.functions.keys import dimension_key
from quotelake.functions.numbers import safe_divide
from quotelake.operators.ordering import with_range_slices
from quotelake.plans.silver import Silver
from quotelake.reports.cuts import quotes_in_scope
from quotelake.sources.control import Journal
from quotelake.sources.location import Location, materialize, new_scratch_location
from quotelake.sources.table_folder import TableFolder

log = logging.getLogger(__name__)

_CATEGORICAL_FEATURES = ("unit_id", "seller_id", "channel_id", "designer_id")
_NUM_HASH_FEATURES = 2**15

# L2 regularization shrinks the weights of rare categories towards 0, to avoid overfitting small samples.
_RIDGE_PENALTY = 1e-3

# Gross amounts are scaled by this value, which keeps the log size feature near 0.
_TYPICAL_GROSS = 80_000


def score_quotes(silver: Silver, cutoff: datetime) -> DataFrame:
    """Return a ``win_score`` for each quote registered at or after ``cutoff``, with its ``outcome`` if closed.

    A logistic regression is trained on the closed quotes registered before the cutoff. It uses only
    features known at quote creation: staff, channel, partner presence, size and date. Categorical
    features are hashed, so no vocabulary is collected and unseen categories simply have no weight yet.
    If the training set doesn't contain both classes, no model is fitted and every score is 0.5.
    """
    numeric_features = {
        "log_size": f"IF(gross > 0, ln(CAST(gross AS DOUBLE) / {_TYPICAL_GROSS}), 0)",
        "has_partner": flag("partner_id IS NOT NULL"),
        "has_no_value": flag("gross <= 0"),
        "years_since_cutoff": f"{days_between(literal(cutoff), 'registered_at')} / 365.25D",
    }
    features_df = quotes_in_scope(silver).select(
        *aliased_exprs(
            quote_id="id",
            is_earlier=f"registered_at < {literal(cutoff)}",
            outcome=f"CASE WHEN {IS_WON} THEN 1 WHEN {IS_LOST} THEN 0 END",
            **{
                name: f"string({dimension_key(name)})" for name in _CATEGORICAL_FEATURES
            },
            **numeric_features,
        )
    )
    # Training makes many passes, so materialize the features to read them from a few well-filled partitions.
    features_df = materialize(features_df, "features")
    training_df = features_df.filter("is_earlier AND outcome IS NOT NULL")
    scoring_df = features_df.filter("NOT is_earlier")
    if not training_df.selectExpr("min(outcome) < max(outcome)").first()[0]:
        return scoring_df.selectExpr("quote_id", "0.5D AS win_score", "outcome")

    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES,
        inputCols=[*_CATEGORICAL_FEATURES, *numeric_features],
        outputCol="features",
    )
    estimator = LogisticRegression(
        labelCol="outcome", regParam=_RIDGE_PENALTY, standardization=False, tol=1e-4
    )
    model_path = new_scratch_location(features_df.sparkSession, "model").path
    estimator.fit(hasher.transform(training_df)).save(model_path)
    # Reload the model: a freshly fitted one references the session via its summary and can't be serialized to tasks.
    scored_df = LogisticRegressionModel.load(model_path).transform(
        hasher.transform(scoring_df)
    )
    return scored_df.select(
        "quote_id", vector_to_array("probability")[1].alias("win_score"), "outcome"
    )


def evaluate_scores(scores_df: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics for the closed quotes, including ROC AUC and Brier score.

    AUC is the probability that a won quote scores above a lost one, with ties counting as half. It is
    computed exactly: pairs are counted within each score range slice, then across the slice totals.
    """
    score_totals_df = (
        scores_df.filter("outcome IS NOT NULL")
        .groupBy("win_score")
        .agg(
            *aliased_exprs(
                won="sum(outcome)",
                lost="sum(1 - outcome)",
                error="sum(pow(win_score - outcome, 2))",
            )
        )
    )
    ties_df = with_range_slices(score_totals_df, "win_score", []).selectExpr(
        "*", "won * (lost / 2) AS pairs"
    )
    slice_totals_df = _merge_score_ranges(
        ties_df, "PARTITION BY slice_no ORDER BY win_score", "slice_no"
    )
    return _merge_score_ranges(slice_totals_df, "ORDER BY slice_no").select(
        *aliased_exprs(
            won_count="coalesce(won, 0)",
            lost_count="coalesce(lost, 0)",
            roc_area=safe_divide("pairs", "CAST(won AS DOUBLE) * lost"),
            brier_score=safe_divide("error", "won + lost"),
        )
    )


def _merge_score_ranges(
    ranges_df: DataFrame, window_spec: str, *group_keys: str
) -> DataFrame:
    """Aggregate consecutive score ranges, adding to ``pairs`` each won/lost pair whose loss is in a lower range."""
    cross_range_pairs = (
        f"won * CAST(sum(lost) OVER ({window_spec}) - lost AS DOUBLE) AS crossing"
    )
    agg_exprs = [
        *sum_columns(["won", "lost", "error"]),
        *aliased_exprs(pairs="sum(pairs + crossing)"),
    ]
    return (
        ranges_df.selectExpr("*", cross_range_pairs)
        .groupBy(*group_keys)
        .agg(*agg_exprs)
    )


def publish_scores(silver: Silver, cutoff: datetime, folder: Location) -> TableFolder:
    """Write the ``scores`` table to ``folder`` and append its evaluation metrics to the journal there."""
    tables = TableFolder(folder)
    tables.replace("scores", score_quotes(silver, cutoff))
    metrics = evaluate_scores(tables.read("scores")).first().asDict()
    Journal(folder / "_quality").append({"cutoff": cutoff, **metrics})
    log.info("win scores on the quotes closed since %s: %s", cutoff, metrics)
    return tables
