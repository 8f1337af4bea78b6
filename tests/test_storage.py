import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.types import DecimalType, StringType, TimestampNTZType

from quotelake.operators import joins
from quotelake.sources import keyed_table
from quotelake.sources.control import Journal, Watermarks
from quotelake.sources.keyed_table import (
    Bucketing,
    KeyedTable,
    UpsertCounts,
    list_superseded_folders,
)
from quotelake.sources.load_history import LoadHistory
from quotelake.sources.location import (
    materialize,
    new_scratch_location,
    temporary_scratch,
)
from quotelake.sources.schemas import (
    TABLE_NAMES,
    source_schema,
    parse_schema,
    to_spark_type,
)
from quotelake.sources.table_folder import TableFolder, count_by_year
from quotelake.sources.tables import create_literal_df
from tests.support.rows import collect_by_key

NOTES_SCHEMA = parse_schema("id bigint, row_version bigint, note nvarchar(40)")


def notes(spark, *rows):
    return create_literal_df(spark, rows, NOTES_SCHEMA)


def test_source_types_map_to_spark_types():
    assert to_spark_type("NUMERIC(12, 3)") == DecimalType(12, 3)
    assert to_spark_type("decimal") == DecimalType(18, 0)
    assert to_spark_type("datetime2(0)") == TimestampNTZType()
    assert to_spark_type("nvarchar(max)") == StringType()
    with pytest.raises(ValueError, match="geography"):
        to_spark_type("geography")


@pytest.mark.parametrize("table", TABLE_NAMES)
def test_declared_schemas_match_export(spark, sample_export, table):
    assert spark.read.parquet(
        f"{sample_export}/{table}.parquet"
    ).schema == source_schema(table)


def test_journal_preserves_order_and_rejects_conflicting_append(folder):
    journal = Journal(folder / "journal")
    assert journal.latest() is None
    for number in range(11):
        journal.append({"number": number, "text": "ação"})
    assert [record["number"] for record in journal.records()] == list(range(11))
    with pytest.raises(FileExistsError):
        journal.append({"number": "rival"}, after=10)
    assert journal.latest() == {"number": 10, "text": "ação"}


def test_watermarks_persist_per_table_and_can_be_cleared(folder):
    watermarks = Watermarks(folder)
    watermarks.save("a", 2**62 + 1, "run")
    watermarks.save("b", 5, "run")
    watermarks.save("b", None, "run")
    assert [Watermarks(folder).get(table) for table in "abc"] == [2**62 + 1, None, None]


def test_upsert_patches_only_affected_buckets(spark, folder):
    table = KeyedTable(
        folder / "notes",
        NOTES_SCHEMA,
        bucketing=Bucketing(ids_per_block=10, bucket_count=8),
    )
    table.upsert(notes(spark, *((key, 1, "old") for key in range(-5, 45))))
    files_before = set(table.read().inputFiles())

    upsert = KeyedTable(folder / "notes", NOTES_SCHEMA).upsert(
        notes(spark, (3, 2, "new"), (4, 0, "stale"), (87, 3, "new"))
    )

    assert upsert.counts == UpsertCounts(
        rows_read=3, inserted=1, updated=1, highest_version=3
    )
    assert upsert.after.row_count == 51
    actions = collect_by_key(
        table.read_with_actions(upsert), "id", "merge_action", "note"
    )
    expected_changes = {
        3: ("update", "new"),
        4: ("stale", "old"),
        87: ("insert", "new"),
    }
    assert actions == dict.fromkeys(range(-5, 45), ("kept", "old")) | expected_changes
    assert {
        Path(file).parent.name for file in files_before ^ set(table.read().inputFiles())
    } == {"bucket=0"}
    assert list_superseded_folders(folder) == []


def count_stored_rows(folder):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder.path).rglob("*.parquet")
    )


def test_upsert_writes_only_changed_rows_and_replay_writes_no_files(spark, folder):
    table = KeyedTable(
        folder, NOTES_SCHEMA, bucketing=Bucketing(ids_per_block=1_000, bucket_count=8)
    )
    table.upsert(notes(spark, *((key, 1, "old") for key in range(7_500))))
    sparse_updates_df = notes(
        spark,
        *((key, 2, "new") for key in range(0, 8_000, 100)),
        (1, 1, "old"),
        (2, 0, "stale"),
    )

    assert table.upsert(sparse_updates_df).counts == UpsertCounts(
        rows_read=82, inserted=5, updated=75, highest_version=2
    )
    assert count_stored_rows(folder) == 7_500 + 80
    files_before_replay = set(Path(folder.path).rglob("*.parquet"))
    assert table.upsert(sparse_updates_df).counts.changed == 0
    assert set(Path(folder.path).rglob("*.parquet")) == files_before_replay
    assert dict(table.read().groupBy("note").count().collect()) == {
        "old": 7_425,
        "new": 80,
    }

    incremental_df = table.read_above(1, table.snapshot())
    assert incremental_df.count() == 80 and all(
        "write-000000000002" in file for file in incremental_df.inputFiles()
    )
    assert table.read_above(2, table.snapshot()) is None


def test_compaction_merges_excess_patches_and_rewrites_bucket_for_large_patches(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MOST_PATCHES", 2)
    table = KeyedTable(
        folder / "notes",
        NOTES_SCHEMA,
        bucketing=Bucketing(ids_per_block=20, bucket_count=4),
    )
    expected, part_sizes = {}, []
    for version, keys in enumerate([range(40), [1], [1, 2], [2, 3], range(3, 12)]):
        upsert = table.upsert(notes(spark, *((key, version, None) for key in keys)))
        expected |= dict.fromkeys(keys, version)
        assert collect_by_key(table.read(), "id", "row_version") == expected
        part_sizes.append([part.most_rows for part in upsert.after.buckets["bucket=0"]])
    assert part_sizes == [[20], [20, 1], [20, 1, 2], [20, 3], [20]]
    assert collect_by_key(table.read_with_actions(upsert), "id", "merge_action") == {
        key: "update" if key in keys else "kept" for key in expected
    }
    assert {Path(path).name for path in list_superseded_folders(folder)} == {"bucket=0"}


def test_growing_table_is_rebucketed_without_losing_rows(spark, folder, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 5)
    table = KeyedTable(folder, NOTES_SCHEMA, bucketing=Bucketing(ids_per_block=8))
    rng, expected, bucket_counts = random.Random(3), {}, []
    for version, batch_size in enumerate([6, 20, 4, 40, 9]):
        keys = rng.sample([*range(-10, 60), 2**62], batch_size)
        upsert = table.upsert(notes(spark, *((key, version, None) for key in keys)))
        replaced_versions = collect_by_key(
            table.replaced_rows(upsert), "id", "row_version"
        )
        assert replaced_versions == {
            key: expected[key] for key in keys if key in expected
        }
        expected |= dict.fromkeys(keys, version)
        bucket_counts.append(upsert.after.bucketing.bucket_count)
    assert collect_by_key(table.read(), "id", "row_version") == expected
    assert (table.snapshot().row_count, bucket_counts) == (
        len(expected),
        [1, 4, 4, 16, 16],
    )


def test_lookup_by_non_key_bucket_column_prunes_buckets(spark, folder):
    table = KeyedTable(
        folder,
        NOTES_SCHEMA,
        key="note",
        bucket_by="id",
        bucketing=Bucketing(ids_per_block=10, bucket_count=8),
    )
    table.upsert(notes(spark, *((key // 2, 1, f"note {key}") for key in range(80))))
    matched_df = table.find(
        create_literal_df(spark, [[12], [12], [35], [999]], "wanted bigint"),
        most_wanted=4,
    )
    assert collect_by_key(matched_df, "note", "id") == {
        "note 24": 12,
        "note 25": 12,
        "note 70": 35,
        "note 71": 35,
    }
    assert {Path(file).parent.name for file in matched_df.inputFiles()} == {
        "bucket=1",
        "bucket=3",
    }


def test_bucket_count_is_capped():
    assert Bucketing().grown_for(10**12) == Bucketing(
        ids_per_block=2**28, bucket_count=4096
    )


def test_uncommitted_upsert_is_invisible_and_conflicting_commit_fails(spark, folder):
    table = KeyedTable(folder, NOTES_SCHEMA)
    table.upsert(notes(spark, (1, 1, "first")))
    pending_upsert = table.prepare(notes(spark, (1, 2, "stopped")))
    assert collect_by_key(table.read(), "id", "note") == {1: "first"}
    assert table.superseded_folders() == []

    table.upsert(notes(spark, (2, 3, "rival")))
    with pytest.raises(FileExistsError):
        table.commit(pending_upsert)
    assert collect_by_key(table.read(), "id", "note") == {1: "first", 2: "rival"}


def test_retried_task_writes_and_counts_rows_exactly_once(spark, folder):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    source_df = spark.range(50_000, numPartitions=2).selectExpr(
        "id", "id AS row_version", "'text' AS note"
    )
    table = KeyedTable(folder, NOTES_SCHEMA, version=None)
    upsert = table.upsert(
        source_df.mapInArrow(fail_at_end_of_first_attempt, source_df.schema)
    )
    assert upsert.counts.inserted == table.read().count() == 50_000


def test_history_matches_columns_by_name_and_skips_incomplete_loads(spark, folder):
    history = LoadHistory(folder, NOTES_SCHEMA, defaults={"note": "none"})
    assert history.current().count() == 0
    history.append(
        "001",
        create_literal_df(spark, [(1, 1), (2, 2)], "id bigint, row_version bigint"),
    )
    history.append(
        "002", notes(spark, (2, 2, "again")).select("note", "row_version", "id")
    )
    incomplete_writer = notes(spark, (1, 9, "torn")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    incomplete_writer.parquet((folder / "load_name=003").path)
    assert collect_by_key(history.current(), "id", "note", "load_name") == {
        1: ("none", "001"),
        2: ("again", "002"),
    }


def test_table_folder_overwrites_full_tables_or_year_partitions(spark, folder):
    def make_fact_df(*years):
        return create_literal_df(spark, enumerate(years), "id int, fact_year int")

    store = TableFolder(folder)
    store.replace("fact", make_fact_df(-1, 2024, 2025))
    store.replace("empty_fact", make_fact_df())
    store.replace("empty_dim", notes(spark))
    store.replace("_control", notes(spark))
    store.replace_years("fact", make_fact_df(2025, 2025))
    assert count_by_year(store.tables()) == {
        ("empty_dim", 0): 0,
        ("fact", -1): 1,
        ("fact", 2024): 1,
        ("fact", 2025): 2,
    }

    with pytest.raises(ValueError, match="columns"):
        store.replace_years("fact", make_fact_df(2025).selectExpr("*", "1 AS extra"))
    store.replace("fact", make_fact_df(2026))
    assert store.years("fact") == {2026}


def test_table_folder_does_not_overwrite_unmanaged_files(spark, folder):
    (folder / "letters" / "letter.txt").create_text("keep me")
    with pytest.raises(FileExistsError):
        TableFolder(folder).replace("letters", notes(spark))
    assert (folder / "letters" / "letter.txt").read_text() == "keep me"


def test_scratch_location_uses_configured_checkpoint_dir(spark, settings, tmp_path):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": str(tmp_path)})
    with temporary_scratch(spark, "test") as scratch_dir:
        (scratch_dir / "file").create_text("text")
    assert list(tmp_path.iterdir()) == []
    assert all(
        str(tmp_path) in file
        for file in materialize(spark.range(3), "test").inputFiles()
    )


def test_scratch_location_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_location(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )
