"""Shared helpers for document tables: deduplicating by id, dropping documents and joining spans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.joins import size_aware_lookup
from quotelake.sources.location import materialize


def quoted_columns(df: DataFrame) -> list[str]:
    """Return all column names, backtick-quoted so that they are safe to pass to ``select``."""
    return ["`{}`".format(name.replace("`", "``")) for name in df.columns]


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` value per non-null ``key``, breaking ties deterministically.

    Detecting duplicates shuffles only the keys, and resolving them shuffles only the rows with duplicate keys.
    """
    df = df.filter(f"{key} IS NOT NULL")
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    duplicate_key_count = duplicate_keys.count()
    if not duplicate_key_count:
        return df
    duplicates = size_aware_lookup(
        df, duplicate_keys, key, duplicate_key_count, "left_semi"
    )
    row_struct = F.struct(*quoted_columns(df))
    deduplicated = (
        duplicates.groupBy(key)
        .agg(
            F.max_by(row_struct, F.struct(order_by, F.to_json(row_struct))).alias("row")
        )
        .select("row.*")
    )
    return deduplicated.unionByName(
        size_aware_lookup(df, duplicate_keys, key, duplicate_key_count, "left_anti")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "CAST(doc_id AS LONG) AS doc_id", "coalesce(CAST(text AS STRING), '') AS text"
    )


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Keep the lexicographically greatest text per ``doc_id``, dropping rows with a null id."""
    return deduplicate_by_key(select_texts(docs))


def drop_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` appears in ``rejected``."""
    rejected_ids = materialize(rejected.select("doc_id"), "rejected")
    return size_aware_lookup(
        docs, rejected_ids, "doc_id", rejected_ids.count(), "left_anti"
    ).select(quoted_columns(docs))


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Left-join the array column of the materialized ``spans`` table on ``doc_id``. Unmatched documents get null.

    The texts are shuffled only if there are too many spans to broadcast.
    """
    [spans_column] = set(spans.columns) - {"doc_id"}
    span_count = spans.select(F.sum(F.size(spans_column))).first()[0] or 0
    return size_aware_lookup(docs, spans, "doc_id", span_count, "left")
