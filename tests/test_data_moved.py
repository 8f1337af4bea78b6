"""Test that loads avoid unnecessary shuffles, sorts and rewrites."""

import re

import pytest

from quotelake.operators import joins, sieves
from quotelake.quality.late_versions import compare_mirrors
from quotelake.sources import keyed_table, load_history
from quotelake.sources.keyed_table import Bucketing, KeyedTable, UpsertCounts
from quotelake.sources.schemas import parse_schema
from quotelake.sources.tables import create_literal_df
from tests.support.comparison import get_physical_plan
from tests.support.rows import collect_by_key

NOTES_SCHEMA = parse_schema("id bigint, row_version bigint, note nvarchar(40)")


def notes(spark, keys, version):
    return create_literal_df(
        spark, [(key, version, f"note {key}") for key in keys], NOTES_SCHEMA
    )


def spy_on_argument(monkeypatch, target, name, position=0):
    """Patch a function and return a list that captures the argument at `position` on each call."""
    captured, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        captured.append(args[position])
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return captured


def test_upsert_shuffles_and_sorts_once_with_bounded_partition_size(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(keyed_table, "ROWS_PER_TASK", 10_000)
    written_dfs = spy_on_argument(monkeypatch, KeyedTable, "_write", 1)
    table = KeyedTable(
        folder, NOTES_SCHEMA, bucketing=Bucketing(ids_per_block=50_000, bucket_count=4)
    )
    table.upsert(
        spark.range(99_000).selectExpr("id", "1L AS row_version", "'old' AS note")
    )
    upsert = table.prepare(
        notes(spark, [7, 7, 99_500], 2), note="concat('at ', row_version)"
    )

    assert collect_by_key(table.changed_rows(upsert), "id", "note") == {
        7: "at 2",
        99_500: "at 2",
    }
    assert [
        re.findall(r"- (Exchange|Sort) ", get_physical_plan(df)) for df in written_dfs
    ] == [["Sort", "Exchange"]] * 2
    assert (
        written_dfs[0]
        .selectExpr("spark_partition_id() AS task")
        .toPandas()
        .task.value_counts()
        .max()
        < 20_000
    )


def test_hot_key_is_deduplicated_before_repartitioning(spark, folder, monkeypatch):
    repartition_inputs = spy_on_argument(monkeypatch, KeyedTable, "_dealt", 1)
    table = KeyedTable(folder, NOTES_SCHEMA, bucketing=Bucketing(ids_per_block=100))
    table.upsert(
        spark.range(1_000).selectExpr("7L AS id", "id AS row_version", "'hot' AS note")
    )
    assert [df.count() for df in repartition_inputs] == [1]
    assert collect_by_key(table.read(), "id", "row_version") == {7: 999}


def test_large_patches_are_applied_without_shuffling_base_rows(
    spark, folder, monkeypatch
):
    table = KeyedTable(folder, NOTES_SCHEMA)
    table.upsert(notes(spark, range(500), 1))
    table.upsert(notes(spark, range(490, 520), 2))
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 5)
    join_inputs = spy_on_argument(monkeypatch, joins, "lookup")
    assert collect_by_key(table.read(), "id", "row_version") == {
        key: 1 if key < 490 else 2 for key in range(520)
    }
    assert [df.count() for df in join_inputs] == [10]


@pytest.mark.parametrize("key", ["id", "note"])
def test_key_filters_are_exact_despite_bitmap_collisions(spark, monkeypatch, key):
    monkeypatch.setattr(sieves, "MOST_WORDS", 1)
    ids = [*range(-130, 130), 2**63 - 1, -(2**63), None]
    filter_ids = [-1, 0, 63, 63, 999, -(2**63)]
    df = notes(spark, ids, 1)
    keys_df = notes(spark, filter_ids, 1).select(key)
    matched_ids, unmatched_ids = (
        [row.id for row in filter_fn(df, keys_df, 10**9).collect()]
        for filter_fn in (joins.keep_keys, joins.drop_keys)
    )
    assert sorted(matched_ids) == [-(2**63), -1, 0, 63]
    assert sorted(matched_ids + unmatched_ids, key=str) == sorted(ids, key=str)


def test_mirror_comparison_avoids_shuffling_by_individual_id(spark):
    before = {"notes": notes(spark, range(-40, 70), 1), "empty": notes(spark, [], 1)}
    after = before | {
        "notes": notes(spark, range(-38, 66), 1).union(
            notes(spark, [-40, 69, 70, 200, 2**62], 2)
        )
    }
    comparison_df = compare_mirrors(before, after)
    assert not re.search(
        r"Exchange hashpartitioning\(.*\bid#", get_physical_plan(comparison_df)
    )
    counts = collect_by_key(
        comparison_df,
        "table_name",
        "rows_before",
        "rows_after",
        "ids_added",
        "ids_refreshed",
    )
    assert counts == {"notes": (110, 109, 3, 2), "empty": (0, 0, 0, 0)}


def test_large_delta_shuffles_only_matching_target_rows(spark, folder, monkeypatch):
    table = KeyedTable(folder, NOTES_SCHEMA)
    table.upsert(notes(spark, range(500), 1))
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 5)
    join_inputs = spy_on_argument(monkeypatch, joins, "lookup")
    counts = table.upsert(notes(spark, range(490, 520), 2)).counts
    assert counts == UpsertCounts(
        rows_read=30, inserted=20, updated=10, highest_version=2
    )
    assert [df.count() for df in join_inputs] == [10]


def test_rebucketing_rewrites_only_split_buckets(spark, folder):
    table = KeyedTable(
        folder, NOTES_SCHEMA, bucketing=Bucketing(ids_per_block=10, bucket_count=4)
    )
    old_snapshot = table.upsert(notes(spark, [*range(38), 75], 1)).after
    new_snapshot = table.upsert(notes(spark, range(37, 50), 2)).after
    assert new_snapshot.bucketing.bucket_count == 16
    assert [
        name
        for name, [base] in old_snapshot.buckets.items()
        if base.folder not in new_snapshot.folders
    ] == ["bucket=3"]
    expected = dict.fromkeys([*range(37), 75], 1) | dict.fromkeys(range(37, 50), 2)
    assert collect_by_key(table.read(), "id", "row_version") == expected


def test_load_history_shuffles_only_duplicate_ids(spark, folder, monkeypatch):
    history = load_history.LoadHistory(folder, NOTES_SCHEMA)
    expected = {}
    for version, keys in enumerate(
        [[*range(-64, 500), 2**62], [-1, 5, 63, 2**62], [2**62, 600]]
    ):
        history.append(f"v{version}", notes(spark, keys, version))
        expected |= dict.fromkeys(keys, version)
    dedup_inputs = spy_on_argument(monkeypatch, load_history, "current_rows")
    assert sorted(history.current().select("id", "row_version").collect()) == sorted(
        expected.items()
    )
    assert [df.count() for df in dedup_inputs] == [9]
