"""Score toxicity by the likelihood ratio of a text under toxic and non-toxic language models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.columns import aliased_exprs
from quotelake.llm.batches import Batches, map_batches, split_text_batches
from quotelake.llm.documents import select_texts, deduplicate_texts
from quotelake.llm.kneser_ney import train_class_models
from quotelake.operators.joins import size_aware_lookup
from quotelake.sources.location import Location, materialize, temporary_scratch

# Smoothing term added to the token count, so that one unusual word doesn't dominate a very short text's score.
_PRIOR_TOKENS = 10
_LOG_LIKELIHOOD_RATIO_PER_TOKEN = (
    f"(toxic_log_likelihood - ordinary_log_likelihood) / (n_tokens + {_PRIOR_TOKENS})"
)


@dataclass(frozen=True)
class ToxicityModel:
    """The broadcast class models, and the logistic calibration from per-token log-likelihood ratio to probability."""

    class_models: Broadcast
    slope: float
    intercept: float


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    most_rows: int,
    most_bytes: int,
    scratch: Location,
) -> DataFrame:
    """Return a deterministic sample of distinct labelled texts, within the row and byte limits."""
    texts = deduplicate_texts(docs)
    labels = (
        labels.groupBy("doc_id")
        .agg(*aliased_exprs(toxic="max(CAST(toxic AS INT)) = 1"))
        .filter("toxic IS NOT NULL")
    )
    sample = (
        labels.join(texts, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(most_rows)
    )
    sample = size_aware_lookup(
        texts, materialize(sample, "drawn", scratch), "doc_id", most_rows
    )
    sizes = sample.selectExpr("doc_id", "toxic", "octet_length(text) AS size").filter(
        F.col("size") <= most_bytes
    )
    sizes = sizes.orderBy(F.xxhash64("doc_id")).limit(most_rows)
    cumulative_sizes = sizes.selectExpr(
        "*", "sum(size) OVER (ORDER BY xxhash64(doc_id)) AS filled"
    )
    examples = size_aware_lookup(
        texts,
        cumulative_sizes.filter(F.col("filled") <= most_bytes),
        "doc_id",
        most_rows,
    )
    return materialize(examples.select("text", "toxic").distinct(), "examples", scratch)


def _compute_likelihoods(df: DataFrame, class_models: Broadcast) -> DataFrame:
    """Replace ``text`` with its token count and its log-likelihood under each class model."""

    def score_batches(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            log_probs, counts = class_models.value.log_likelihoods(batch["text"])
            score_columns = {
                "n_tokens": counts,
                "toxic_log_likelihood": log_probs[:, 0],
                "ordinary_log_likelihood": log_probs[:, 1],
            }
            yield pa.record_batch(
                {name: batch[name] for name in batch.schema.names if name != "text"}
                | score_columns
            )

    score_schema = (
        "n_tokens long, toxic_log_likelihood double, ordinary_log_likelihood double"
    )
    return map_batches(
        df, score_batches, f"{df.drop('text').schema.toDDL()}, {score_schema}"
    )


def fit_logistic(values: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept for Platt scaling, using Newton's method with step halving."""
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    if not positives or not negatives:
        return 0.0, np.inf if positives else -np.inf
    targets = np.where(
        is_positive, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    inputs = np.stack([values, np.ones_like(values)], axis=1)

    def loss(weights: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, inputs @ weights) - targets * (inputs @ weights))

    weights = np.array([0.0, np.log(positives / negatives)])
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -(inputs @ weights)))
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-12 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (probs - targets))
        new_weights = next(
            (
                weights - step / 2**n
                for n in range(30)
                if loss(weights - step / 2**n) < loss(weights)
            ),
            None,
        )
        if new_weights is None:
            break
        weights = new_weights
    return float(weights[0]), float(weights[1])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    order: int = 3,
    most_rows: int = 20_000,
    most_bytes: int = 40 * 2**20,
) -> ToxicityModel:
    """Train the model on documents labelled 0 or 1 in the ``toxic`` column of ``labels``.

    Training uses a reproducible sample of at most ``most_rows`` documents and ``most_bytes`` of total text, which
    bounds the broadcast size. Null labels are ignored, and a document with both labels is toxic. If the sample has
    no toxic texts, every score is 0; if it has only toxic texts, every score is 1.
    """
    with temporary_scratch(docs.sparkSession, "toxicity") as scratch:
        examples = _sample_training_examples(
            docs, labels, most_rows, most_bytes, scratch
        )
        class_models = docs.sparkSession.sparkContext.broadcast(
            train_class_models(examples, order, scratch)
        )
        scored = (
            _compute_likelihoods(examples, class_models)
            .selectExpr(_LOG_LIKELIHOOD_RATIO_PER_TOKEN, "toxic")
            .toArrow()
        )
    return ToxicityModel(
        class_models, *fit_logistic(*(column.to_numpy() for column in scored.columns))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Score the full text of each document in one pass, without a shuffle. Scores depend only on the text.

    Returns ``doc_id``, ``n_tokens``, both natural log-likelihoods, a ``score`` from 0 to 1, and ``is_toxic``
    (``score >= threshold``). Every row is scored, even if its ``doc_id`` is null or duplicated. A null or empty
    text is scored on its end token alone, and empty input returns no rows.
    """
    score = 1 / (
        1
        + F.exp(
            -(model.slope * F.expr(_LOG_LIKELIHOOD_RATIO_PER_TOKEN) + model.intercept)
        )
    )
    scored = _compute_likelihoods(select_texts(docs), model.class_models).withColumn(
        "score", score
    )
    return scored.withColumn("is_toxic", F.col("score") >= threshold)
