"""Exact Jaccard similarity self-join on word shingles, using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

Text is split on ASCII whitespace, with A-Z lower-cased. Each document becomes a set of distinct ``width``-word
shingles, or a single shingle if it has fewer words. Two documents match if the Jaccard similarity of their
sets is at least ``threshold_pct`` percent. Shingles are compared by 56-bit hashes.

Text that is null or has no words gives an empty set and matches nothing. Rows with a null ``doc_id`` are
dropped, duplicate ids keep the lexicographically greatest text, and empty input returns no rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.columns import aliased_exprs
from quotelake.llm.batches import Batches, map_batches
from quotelake.llm.components import connected_components
from quotelake.llm.documents import deduplicate_texts
from quotelake.llm.shingle_sets import build_shingle_sets
from quotelake.operators.joins import salted_lookup
from quotelake.sources.location import Location, materialize, temporary_scratch

# The self-join of each token's postings is split into tiles with about this many postings per side.
POSTINGS_PER_TILE_SIDE = 1_000

_SUFFIX_FILTER_DEPTH = 2


def _prefix_postings(records: DataFrame, threshold_pct: int) -> DataFrame:
    """Return a posting for each prefix ``token``, with the number of tokens remaining from that position.

    Any two matching sets share at least one prefix token.
    """
    min_overlap = f"({threshold_pct} * size + 99) DIV 100"
    prefixes = records.selectExpr(
        "id",
        "size",
        "CAST(size(tokens) AS LONG) AS shared",
        f"posexplode(slice(tokens, 1, size(tokens) - {min_overlap} + 1)) AS (position, token)",
    )
    return prefixes.selectExpr("token", "id", "size", "shared - position AS rest")


def _overlap_bound_predicate(
    max_overlap: str, size: str, other_size: str, threshold_pct: int
) -> str:
    return f"{100 + threshold_pct} * {max_overlap} >= {threshold_pct} * ({size} + {other_size})"


def _filter_candidate_pairs(posting_pairs: DataFrame, threshold_pct: int) -> DataFrame:
    """Apply the length and positional filters to pairs of postings ``x`` and ``y``, then deduplicate by id pair."""
    return (
        posting_pairs.filter(
            f"100 * least(x.size, y.size) >= {threshold_pct} * greatest(x.size, y.size)"
        )
        .filter(
            _overlap_bound_predicate(
                "least(x.rest, y.rest)", "x.size", "y.size", threshold_pct
            )
        )
        .groupBy(*aliased_exprs(a="least(x.id, y.id)", b="greatest(x.id, y.id)"))
        .agg(*aliased_exprs(token="min(token)"))
    )


def _pivot_pairs(postings: DataFrame, threshold_pct: int) -> DataFrame:
    """Pair each posting with its token's pivot: the posting with the earliest relative position in its set."""
    pivots = postings.groupBy("token").agg(
        *aliased_exprs(y="min(struct(-rest / size AS rank, id, size, rest))")
    )
    posting_pairs = salted_lookup(postings, pivots, "token", postings).filter(
        "id != y.id"
    )
    return _filter_candidate_pairs(
        posting_pairs.selectExpr("token", "struct(id, size, rest) AS x", "y"),
        threshold_pct,
    )


def _cross_component_pairs(
    postings: DataFrame, skew_source: DataFrame, threshold_pct: int, scratch: Location
) -> DataFrame:
    """Return all candidate pairs whose sets are in different ``component``s.

    Postings in a token's largest component are never joined to each other. Postings that fail the overlap
    bound even against the token's smallest set are pruned before the join.
    """
    in_index_prefix = _overlap_bound_predicate("rest", "size", "size", threshold_pct)
    token_stats = (
        postings.groupBy("token", "component")
        .agg(
            *aliased_exprs(
                count="count(*)", least_size=f"min(IF({in_index_prefix}, size, NULL))"
            )
        )
        .groupBy("token")
        .agg(
            *aliased_exprs(
                largest="max(struct(count, component)).component",
                least_size="min(least_size)",
                tile_rows=f"ceil((sum(count) - max(count)) / {POSTINGS_PER_TILE_SIDE})",
                tile_columns=f"ceil(sum(count) / {POSTINGS_PER_TILE_SIDE})",
            )
        )
        .filter("tile_rows > 0")
    )
    eligible = salted_lookup(postings, token_stats, "token", skew_source)
    eligible = materialize(
        eligible.filter(
            _overlap_bound_predicate("rest", "size", "least_size", threshold_pct)
        ),
        "postings",
        scratch,
    )
    posting_expr = "struct(id, size, rest, component, component = largest AS is_inside)"
    outside_largest = eligible.filter("component != largest").selectExpr(
        "token",
        "pmod(xxhash64(id), tile_rows) AS tile_row",
        "explode(sequence(0, tile_columns - 1)) AS tile_column",
        f"{posting_expr} AS x",
    )
    all_eligible = eligible.selectExpr(
        "token",
        "explode(sequence(0, tile_rows - 1)) AS tile_row",
        "pmod(xxhash64(id), tile_columns) AS tile_column",
        f"{posting_expr} AS y",
    )
    posting_pairs = outside_largest.join(
        all_eligible, ["token", "tile_row", "tile_column"]
    )
    return _filter_candidate_pairs(
        posting_pairs.filter(
            "x.component != y.component AND (y.is_inside OR x.id < y.id)"
        ),
        threshold_pct,
    )


def hamming_lower_bound(
    x: np.ndarray, y: np.ndarray, allowed: int, depth: int = _SUFFIX_FILTER_DEPTH
) -> int:
    """Return a lower bound on the symmetric difference size of two sorted token arrays (the suffix filter).

    Both arrays are split at the middle token of ``y``. Corresponding parts differ by at least their
    difference in length.
    """
    if not depth or not len(x) or not len(y):
        return abs(len(x) - len(y))
    mid = len(y) // 2
    split = int(x.searchsorted(y[mid]))
    is_shared = int(split < len(x) and x[split] == y[mid])
    right = x[split + is_shared :], y[mid + 1 :]
    right_diff = abs(len(right[0]) - len(right[1]))
    bound = (
        1
        - is_shared
        + hamming_lower_bound(x[:split], y[:mid], allowed - right_diff, depth - 1)
    )
    return bound + (
        right_diff
        if bound + right_diff > allowed
        else hamming_lower_bound(*right, allowed - bound, depth - 1)
    )


def _verify_pairs(
    pairs: DataFrame, records: DataFrame, threshold_pct: int, scratch: Location
) -> DataFrame:
    """Return the candidate pairs that meet the threshold, as a materialized table of ``a``, ``b`` and ``jaccard``.

    ``pairs`` should already be materialized.
    """

    def compute_jaccard(
        token: int, x: np.ndarray, x_size: int, y: np.ndarray, y_size: int
    ) -> float | None:
        min_overlap = -(-threshold_pct * (x_size + y_size) // (100 + threshold_pct))
        x_pos = int(x.searchsorted(token))
        y_pos = int(y.searchsorted(token))
        max_distance = len(x) + len(y) - 2 * min_overlap - abs(x_pos - y_pos)
        if (
            hamming_lower_bound(x[x_pos + 1 :], y[y_pos + 1 :], max_distance)
            > max_distance
        ):
            return None
        overlap = len(np.intersect1d(x, y, assume_unique=True))
        return overlap / (x_size + y_size - overlap) if overlap >= min_overlap else None

    def verify_pairs(batches: Batches) -> Batches:
        for batch in batches:
            xs, ys = (
                [tokens.values.to_numpy() for tokens in batch[f"{side}_tokens"]]
                for side in "ab"
            )
            tokens, x_sizes, y_sizes = (
                batch[name].to_pylist() for name in ("token", "a_size", "b_size")
            )
            similarities = pa.array(
                map(compute_jaccard, tokens, xs, x_sizes, ys, y_sizes), pa.float64()
            )
            yield pa.record_batch(
                {"a": batch["a"], "b": batch["b"], "jaccard": similarities}
            ).drop_null()

    pairs_with_sets = pairs
    for side, other_side in ("ab", "ba"):
        sets = records.selectExpr(
            f"id AS {side}", f"size AS {side}_size", f"tokens AS {side}_tokens"
        )
        pairs_with_sets = salted_lookup(
            pairs_with_sets, sets, side, pairs, spread=other_side
        )
    return materialize(
        map_batches(pairs_with_sets, verify_pairs, "a long, b long, jaccard double"),
        "links",
        scratch,
    )


def jaccard_similarity_join(
    docs: DataFrame, threshold_pct: int = 80, width: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Find all matching pairs of distinct shingle sets, and group documents that have identical sets.

    Returns the matches between representatives (``a``, ``b``, ``jaccard``, with ``a < b``) and the membership
    table (``doc_id``, ``n_shingles``, ``representative``). A near-duplicate cluster has quadratically many
    matches; use :func:`jaccard_components` to avoid that cost when only the clusters are needed.
    """
    with temporary_scratch(docs.sparkSession, "jaccard") as scratch:
        members, records = build_shingle_sets(
            deduplicate_texts(docs), width, threshold_pct, scratch
        )
        postings = _prefix_postings(records, threshold_pct).withColumn(
            "component", F.col("id")
        )
        pairs = materialize(
            _cross_component_pairs(postings, postings, threshold_pct, scratch),
            "pairs",
            scratch,
        )
        return materialize(
            _verify_pairs(pairs, records, threshold_pct, scratch), "links"
        ), materialize(members, "members")


def jaccard_components(
    docs: DataFrame, threshold_pct: int = 80, width: int = 5
) -> DataFrame:
    """Each ``doc_id`` with its ``n_shingles`` and its ``component_id``, the smallest id that links lead to.

    Sets are first tried against one pivot for each prefix token, which connects most of a group of near copies
    in linear time. Then every candidate pair that is still unconnected is tried, so the components are those of
    the whole join, and no pair is verified twice.
    """
    with temporary_scratch(docs.sparkSession, "jaccard") as scratch:
        members, records = build_shingle_sets(
            deduplicate_texts(docs), width, threshold_pct, scratch
        )
        postings = materialize(
            _prefix_postings(records, threshold_pct), "postings", scratch
        )

        pivot_pairs = materialize(
            _pivot_pairs(postings, threshold_pct), "pairs", scratch
        )
        components = connected_components(
            _verify_pairs(pivot_pairs, records, threshold_pct, scratch), scratch
        )

        labelled_postings = postings.join(components, "id", "left").withColumn(
            "component", F.coalesce("component", "id")
        )
        remaining_pairs = _cross_component_pairs(
            labelled_postings, postings, threshold_pct, scratch
        ).join(pivot_pairs, ["a", "b"], "left_anti")
        new_edges = _verify_pairs(
            materialize(remaining_pairs, "pairs", scratch),
            records,
            threshold_pct,
            scratch,
        ).select("a", "b")
        if not new_edges.isEmpty():
            components = connected_components(new_edges.union(components), scratch)

        components = components.withColumnRenamed("id", "representative")
        labelled = salted_lookup(
            members, components, "representative", members, "left", spread="doc_id"
        )
        labelled = labelled.selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, representative) AS component_id",
        )
        return materialize(labelled, "components")
