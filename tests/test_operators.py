import random
from decimal import Decimal

import numpy as np
import pytest

from quotelake.operators.chains import trace_roots
from quotelake.operators.measures import count_ids
from quotelake.operators.merge import merge_rows
from quotelake.operators.percentiles import exact_percentiles
from quotelake.operators.versions import current_rows
from quotelake.sources.tables import create_literal_df
from tests.support.rows import collect_by_key

VERSIONS_SCHEMA = "id bigint, row_version bigint, note string"


def test_current_rows_takes_all_columns_from_latest_version(spark):
    rows = [(1, 5, "old"), (1, 9, None), (1, 9, None), (1, 7, "late"), (2, -3, "only")]
    versions_df = create_literal_df(spark, rows, VERSIONS_SCHEMA)
    assert collect_by_key(current_rows(versions_df), "id", "row_version", "note") == {
        1: (9, None),
        2: (-3, "only"),
    }


def test_merge_is_null_safe_and_idempotent(spark):
    target = [
        (2, 10, "a"),
        (3, 10, "a"),
        (4, 10, None),
        (5, 10, None),
        (6, 10, "a"),
        (7, 10, "a"),
    ]
    delta = [
        (1, 20, "new"),
        (3, 5, "b"),
        (4, 20, None),
        (5, 20, "b"),
        (6, 15, "b"),
        (6, 20, None),
        (7, 20, "A"),
    ]
    delta = create_literal_df(spark, delta, VERSIONS_SCHEMA)
    merged_df = merge_rows(
        create_literal_df(spark, target, VERSIONS_SCHEMA), delta, compared=["note"]
    )
    assert collect_by_key(merged_df, "id", "merge_action", "row_version", "note") == {
        1: ("insert", 20, "new"),
        2: ("kept", 10, "a"),
        3: ("stale", 10, "a"),
        4: ("unchanged", 10, None),
        5: ("update", 20, "b"),
        6: ("update", 20, None),
        7: ("update", 20, "A"),
    }
    remerged_df = merge_rows(merged_df.drop("merge_action"), delta, compared=["note"])
    assert set(collect_by_key(remerged_df, "id", "merge_action").values()) == {
        "kept",
        "stale",
        "unchanged",
    }


def test_count_ids_is_exact_across_bigint_range(spark):
    ids = [*range(-130, 130), *range(0, 200, 7), 2**63 - 1, -(2**63), 2**40, 2**40]
    counts = count_ids(
        create_literal_df(spark, zip(ids), "id bigint"), negative="id < 0"
    ).first()
    assert counts.asDict() == {
        "id_count": len(set(ids)),
        "row_count": len(ids),
        "negative": 131,
    }


def test_exact_percentiles_match_numpy_quantiles(spark):
    rng = random.Random(1)
    series = {
        "wide": [
            (Decimal(rng.randrange(-(10**6), 10**12)) / 100, rng.randint(1, 3))
            for _ in range(500)
        ],
        "one_bin": [(Decimal(10**9 + rng.randrange(50)) / 100, 1) for _ in range(101)],
        "mostly_zero": [(Decimal(0), 1000), (Decimal(-1), 3), (Decimal(1), 112)],
        "two_far_apart": [(Decimal(1), 1), (Decimal(1000), 1)],
        "single": [(Decimal(7), 1), (None, 5)],
    }
    rows = [
        (name, value, weight)
        for name, values in series.items()
        for value, weight in values
    ]
    percentile_specs = {
        f"{name} {p}": (name, p)
        for name in (*series, "absent")
        for p in (0.0, 0.5, 0.9, 1.0)
    }
    result = exact_percentiles(
        create_literal_df(
            spark, rows, "series string, value decimal(14, 2), weight bigint"
        ),
        percentile_specs,
    )
    assert collect_by_key(result, "label", "percentile") == pytest.approx(
        {
            label: np.quantile(
                [
                    float(v)
                    for v, weight in series[name]
                    if v is not None
                    for _ in range(weight)
                ],
                p,
            )
            for label, (name, p) in percentile_specs.items()
            if name in series
        },
        rel=1e-12,
    )


def walk_to_root(parents, node):
    for depth in range(len(parents)):
        if parents[node] not in parents:
            return node, depth
        node = parents[node]
    return None, None


def test_trace_roots_matches_naive_traversal(spark):
    rng = random.Random(2)
    long_chain = {node: node - 1 for node in range(1, 301)}
    cycle_with_tail = {1000 + node: 1000 + (node + 1) % 7 for node in range(7)} | {
        1007: 1000,
        1008: 1007,
    }
    edge_cases = {2000: 2000, 2001: None, 2002: 2001, 2003: 2004, 2004: 2003}
    random_graph = {
        node: rng.choice([None, *range(3000, 3205)]) for node in range(3000, 3200)
    }
    parents = long_chain | cycle_with_tail | edge_cases | random_graph
    roots_df = trace_roots(
        create_literal_df(spark, parents.items(), "id bigint, parent_id bigint"),
        "parent_id",
    )
    expected = {
        node: walk_to_root(parents, node)
        for node, parent in parents.items()
        if parent in parents
    }
    assert collect_by_key(roots_df, "id", "root_id", "depth") == expected
