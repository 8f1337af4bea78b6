"""Crash-safe, merge-on-read upserts on plain Parquet.

Parquet files are immutable, so an upsert writes changed rows to a new folder, as one patch per affected
bucket, and then publishes them by appending a small commit record. Readers see the snapshot before or
after an upsert, never a partial write. A bucket is compacted only once its patches exceed a set
fraction of its base, which keeps write volume proportional to the amount of changed data.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quotelake.functions.columns import aliased_exprs
from quotelake.operators.joins import drop_keys, keep_keys
from quotelake.operators.merge import (
    ACTION_COLUMN,
    INSERT,
    IS_CHANGE,
    KEPT,
    STALE,
    UNCHANGED,
    UPDATE,
    merge_rows,
)
from quotelake.operators.sieves import numeric_key
from quotelake.operators.versions import current_rows
from quotelake.sources.control import Journal, Record
from quotelake.sources.location import Location
from quotelake.sources.table_folder import PARQUET_WRITE_OPTIONS
from quotelake.sources.tables import create_literal_df

log = logging.getLogger(__name__)

MAX_BUCKETS = 4096
_BUCKET_GROWTH_FACTOR = 4
_COMMITS_DIR = "_commits"

# Compaction thresholds: rewrite a bucket above this patch-to-base ratio, and merge its patches above this count.
MAX_PATCH_RATIO = 0.5
MOST_PATCHES = 16

# A task can sort this many rows without spilling. Runs of consecutive keys are colocated to compress well.
ROWS_PER_TASK = 250_000
_KEYS_PER_RUN = 1024

# A delta with more rows than this per id in a block may be skewed, so it is deduplicated before repartitioning.
_MAX_ROWS_PER_ID = 4

# Metadata stored with each row: the number of the commit that wrote it, and the merge action.
_COMMIT_COLUMN = "commit_no"
_METADATA_FIELDS = (
    StructField(_COMMIT_COLUMN, LongType()),
    StructField(ACTION_COLUMN, StringType()),
)


@dataclass(frozen=True)
class Bucketing:
    """Round-robin assignment of blocks of consecutive ids to buckets, whose count scales with the table.

    New and recently changed rows have nearby ids, so a daily delta affects only a few buckets.
    Hash bucketing would spread every delta across all of them.
    """

    ids_per_block: int = 2**20
    bucket_count: int = 1

    def of(self, key: str) -> str:
        return f"CAST(pmod({key} DIV {self.ids_per_block}, {self.bucket_count}) AS INT)"

    def grown_for(self, row_count: int) -> Bucketing:
        """Return a bucketing that fits ``row_count`` rows, adding buckets up to the limit, then enlarging blocks."""
        if row_count <= self.ids_per_block * self.bucket_count:
            return self
        if self.bucket_count < MAX_BUCKETS:
            return replace(
                self, bucket_count=self.bucket_count * _BUCKET_GROWTH_FACTOR
            ).grown_for(row_count)
        return replace(
            self, ids_per_block=self.ids_per_block * _BUCKET_GROWTH_FACTOR
        ).grown_for(row_count)


class BucketPart(NamedTuple):
    """The output of one write to one bucket, with upper bounds on its row count and row versions."""

    folder: str
    most_rows: int
    highest_version: int | None


# Maps each bucket to its base part followed by its patches, oldest first.
Buckets = Mapping[str, Sequence[BucketPart]]


@dataclass(frozen=True)
class Snapshot:
    """The state of a table at one commit: the parts of each bucket and the writer's commit metadata."""

    number: int
    bucketing: Bucketing
    row_count: int = 0
    buckets: Buckets = field(default_factory=dict)
    notes: Record = field(default_factory=dict)

    @property
    def folders(self) -> set[str]:
        return {part.folder for part in _flatten_parts(self.buckets)}

    @property
    def highest_version(self) -> int:
        """The highest row version. Requires a versioned, non-empty table."""
        return max(part.highest_version for part in _flatten_parts(self.buckets))

    def only(self, buckets: Iterable[str]) -> Buckets:
        return {
            bucket: self.buckets[bucket] for bucket in buckets if bucket in self.buckets
        }


@dataclass(frozen=True)
class UpsertCounts:
    """Upsert metrics: rows read, inserted and updated, and the highest version seen."""

    rows_read: int = 0
    inserted: int = 0
    updated: int = 0
    highest_version: int | None = None

    @property
    def changed(self) -> int:
        return self.inserted + self.updated


@dataclass(frozen=True)
class UpsertResult:
    """A written upsert: its delta, the snapshots before and after it, and the patches it produced."""

    delta: DataFrame
    before: Snapshot
    after: Snapshot
    counts: UpsertCounts = UpsertCounts()
    patches: Sequence[BucketPart] = ()


class KeyedTable:
    """A single-writer table with one row per key. A concurrent writer fails on commit.

    ``version`` names the column that orders a key's rows, or is None if the delta always takes precedence.
    Rows are bucketed by their key, or by the integer column ``bucket_by``, which must never change for a key.
    ``bucketing`` is the initial layout; buckets are split each time the table quadruples in size.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        key: str = "id",
        version: str | None = "row_version",
        bucket_by: str | None = None,
        bucketing: Bucketing | None = None,
    ):
        self.folder = folder
        self.schema = schema
        self.key = key
        self._version = version
        self._bucket_by = bucket_by or key
        self._first_bucketing = bucketing or Bucketing()
        self._commits = Journal(folder / _COMMITS_DIR)

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        record = self._commits.latest()
        if record is None:
            return Snapshot(0, self._first_bucketing)
        buckets = {
            bucket: [BucketPart(*part) for part in parts]
            for bucket, parts in record["buckets"].items()
        }
        return Snapshot(
            **record
            | {"bucketing": Bucketing(**record["bucketing"]), "buckets": buckets}
        )

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read a snapshot, by default the latest. Later upserts don't affect the returned DataFrame."""
        return _drop_metadata_columns(
            self._patched((snapshot or self.snapshot()).buckets)
        )

    def read_above(self, mark: int | None, snapshot: Snapshot) -> DataFrame | None:
        """Read rows above the version watermark ``mark``, pruning older parts. Return None if no parts remain."""
        newer_parts = {
            bucket: [
                part for part in parts if mark is None or part.highest_version > mark
            ]
            for bucket, parts in snapshot.buckets.items()
        }
        if not any(newer_parts.values()):
            return None
        rows = _drop_metadata_columns(self._patched(newer_parts))
        return rows if mark is None else rows.filter(f"{self._version} > {mark:d}")

    def find(
        self, lookup_df: DataFrame, most_wanted: int, snapshot: Snapshot | None = None
    ) -> DataFrame:
        """Return the rows whose bucketing column matches a value in ``lookup_df``, using bucket pruning.

        ``lookup_df`` must have one column and at most ``most_wanted`` rows.
        """
        target_snapshot = snapshot or self.snapshot()
        values_df = lookup_df.toDF(self._bucket_by)
        buckets = (
            self._rows_per_bucket(values_df, target_snapshot.bucketing)
            if len(target_snapshot.buckets) > 1
            else target_snapshot.buckets
        )
        return self._matching(
            target_snapshot.only(buckets), values_df.distinct(), most_wanted
        )

    def read_with_actions(self, upsert: UpsertResult) -> DataFrame:
        """Read the table after an upsert, with that upsert's merge action for each row."""
        version = self._version or "0"
        delta_versions_df = upsert.delta.groupBy(self.key).agg(
            *aliased_exprs(offered_version=f"max({version})")
        )
        action_expr = f"""CASE
            WHEN {_COMMIT_COLUMN} > {upsert.before.number} THEN {ACTION_COLUMN}
            WHEN offered_version IS NULL THEN '{KEPT}'
            WHEN offered_version < {version} THEN '{STALE}'
            ELSE '{UNCHANGED}' END AS {ACTION_COLUMN}"""
        return (
            self._patched(upsert.after.buckets)
            .join(delta_versions_df, self.key, "left")
            .selectExpr(*self.schema.names, action_expr)
        )

    def changed_rows(self, upsert: UpsertResult) -> DataFrame:
        """Return the post-images of the rows inserted or updated by an upsert."""
        return _drop_metadata_columns(self._stored(upsert.patches))

    def replaced_rows(self, upsert: UpsertResult) -> DataFrame:
        """Return the pre-images of the rows updated by an upsert."""
        patches = upsert.patches if upsert.counts.updated else ()
        keys_df = (
            self._stored(patches)
            .filter(f"{ACTION_COLUMN} = '{UPDATE}'")
            .select(self.key)
        )
        return self._matching(
            upsert.before.only(map(_get_bucket, patches)),
            keys_df,
            upsert.counts.updated,
        )

    def upsert(
        self, delta: DataFrame, compared: Sequence[str] | None = None
    ) -> UpsertResult:
        """Merge a delta into the table and commit the result."""
        upsert = self.prepare(delta, compared)
        self.commit(upsert)
        return upsert

    def prepare(
        self,
        delta: DataFrame,
        compared: Sequence[str] | None = None,
        **audit_columns: str,
    ) -> UpsertResult:
        """Write the changed rows without committing them. See :func:`merge_rows` for the merge rules.

        ``audit_columns`` are SQL expressions for columns the delta omits, added at write time to avoid shuffling them.
        """
        before = self.snapshot()
        delta = delta.selectExpr(
            *(name for name in self.schema.names if name not in audit_columns)
        )
        bucketing = before.bucketing
        per_bucket = self._rows_per_bucket(delta, bucketing)
        delta_row_count = sum(per_bucket.values())
        if not delta_row_count:
            return UpsertResult(delta, before, before)
        required_bucketing = bucketing.grown_for(before.row_count + delta_row_count)
        if required_bucketing != bucketing:
            before = self._rebucketed(before, required_bucketing)
            bucketing, per_bucket = required_bucketing, self._rows_per_bucket(
                delta, required_bucketing
            )

        affected_buckets = before.only(per_bucket)
        target_df = (
            self._matching(affected_buckets, delta.select(self.key), delta_row_count)
            if affected_buckets
            else None
        )
        commit_number = before.number + 1
        is_skewed = (
            self._version
            and max(per_bucket.values()) > _MAX_ROWS_PER_ID * bucketing.ids_per_block
        )
        source_df = current_rows(delta, self.key, self._version) if is_skewed else delta
        repartition = partial(self._dealt, bucketing=bucketing, per_bucket=per_bucket)
        merged_df = merge_rows(
            target_df, source_df, self.key, self._version, compared, repartition
        )
        merged_df = merged_df.select(
            "*",
            *aliased_exprs(**audit_columns, **{_COMMIT_COLUMN: f"{commit_number}L"}),
        )
        # Collect metrics in the write stage, where retried tasks aren't double-counted.
        observation = Observation()
        folders = self._write(
            merged_df.observe(observation, *self._measures()).filter(IS_CHANGE),
            commit_number,
        )
        counts = UpsertCounts(**observation.get)
        if not folders.keys() <= per_bucket.keys():
            raise RuntimeError(
                f"the delta for {self.folder} changed while it was read; nothing was published"
            )
        if not counts.changed:
            return UpsertResult(delta, before, before, counts)

        patches = [
            BucketPart(
                folder, min(per_bucket[bucket], counts.changed), counts.highest_version
            )
            for bucket, folder in folders.items()
        ]
        patched_buckets = {
            _get_bucket(patch): [*before.buckets.get(_get_bucket(patch), ()), patch]
            for patch in patches
        }
        after = Snapshot(
            commit_number,
            bucketing,
            before.row_count + counts.inserted,
            {**before.buckets, **patched_buckets},
        )
        return UpsertResult(delta, before, self._compacted(after), counts, patches)

    def commit(self, upsert: UpsertResult, **notes: object) -> None:
        """Atomically commit a prepared upsert, with ``notes`` as commit metadata."""
        if upsert.counts.changed:
            self._commits.append(
                replace(upsert.after, notes=notes), after=upsert.before.number
            )
        log.info(
            "%s: %d rows inserted, %d updated",
            self.folder,
            upsert.counts.inserted,
            upsert.counts.updated,
        )

    def clear(self) -> None:
        """Truncate the table by committing an empty snapshot."""
        last_commit = self._commits.last_number()
        self._commits.append(
            Snapshot(last_commit + 1, self._first_bucketing), after=last_commit
        )

    def superseded_folders(self) -> list[str]:
        """List the bucket folders that the latest snapshot no longer references, for a retention job to expire."""
        snapshot = self.snapshot()
        past_write_dirs = [
            name
            for name in self.folder.names("write-*")
            if int(name.split("-")[1]) <= snapshot.number
        ]
        bucket_dirs = {
            f"{name}/{bucket}"
            for name in past_write_dirs
            for bucket in (self.folder / name).names("bucket=*")
        }
        return [
            (self.folder / name).path for name in sorted(bucket_dirs - snapshot.folders)
        ]

    def _rows_per_bucket(self, rows: DataFrame, bucketing: Bucketing) -> dict[str, int]:
        counts_df = rows.groupBy(
            *aliased_exprs(bucket=bucketing.of(self._bucket_by))
        ).count()
        return {
            f"bucket={bucket_id}": count for bucket_id, count in counts_df.collect()
        }

    def _stored(self, parts: Sequence[BucketPart]) -> DataFrame:
        schema = StructType([*self.schema.fields, *_METADATA_FIELDS])
        if not parts:
            return create_literal_df(self.folder.spark, [], schema)
        return self.folder.spark.read.schema(schema).parquet(
            *((self.folder / part.folder).path for part in parts)
        )

    def _newest(self, rows: DataFrame, buckets: Buckets) -> DataFrame:
        """Deduplicate ``rows`` read from ``buckets``, keeping the row from the latest commit for each key."""
        may_have_duplicates = any(len(parts) > 1 for parts in buckets.values())
        return (
            current_rows(rows, self.key, _COMMIT_COLUMN)
            if may_have_duplicates
            else rows
        )

    def _patched(self, buckets: Buckets) -> DataFrame:
        """Read the base parts and apply their patches. Unpatched rows aren't shuffled."""
        base_df = self._stored([parts[0] for parts in buckets.values() if parts])
        patches_by_bucket = {bucket: parts[1:] for bucket, parts in buckets.items()}
        if not (parts := _flatten_parts(patches_by_bucket)):
            return base_df
        patches_df = self._stored(parts)
        unpatched_df = drop_keys(
            base_df, patches_df.select(self.key), _max_row_count(parts)
        )
        return unpatched_df.unionByName(
            self._newest(patches_df, patches_by_bucket)
        ).select(base_df.columns)

    def _matching(
        self, buckets: Buckets, values_df: DataFrame, max_values: int
    ) -> DataFrame:
        """Return the rows matching ``values_df``, a single column of keys or bucketing column values."""
        return _drop_metadata_columns(
            self._newest(
                keep_keys(self._stored(_flatten_parts(buckets)), values_df, max_values),
                buckets,
            )
        )

    def _measures(self) -> list[Column]:
        return aliased_exprs(
            rows_read="count(*)",
            inserted=f"count_if({ACTION_COLUMN} = '{INSERT}')",
            updated=f"count_if({ACTION_COLUMN} = '{UPDATE}')",
            highest_version=f"max({self._version or 'CAST(NULL AS BIGINT)'})",
        )

    def _dealt(
        self, rows: DataFrame, bucketing: Bucketing, per_bucket: Mapping[str, int]
    ) -> DataFrame:
        """Add ``bucket`` and ``_task``, then repartition. Small buckets share a task; large ones span several."""
        bucket_sizes = [
            per_bucket.get(f"bucket={bucket_id}", 0)
            for bucket_id in range(bucketing.bucket_count)
        ]
        first_tasks = [
            row_offset // ROWS_PER_TASK
            for row_offset in accumulate(bucket_sizes[:-1], initial=0)
        ]
        task_counts = [max(round(size / ROWS_PER_TASK), 1) for size in bucket_sizes]
        first_task, task_count = (
            f"array({', '.join(map(str, values))})[bucket]"
            for values in (first_tasks, task_counts)
        )
        task_expr = f"{first_task} + pmod(hash({numeric_key(rows, self.key)} DIV {_KEYS_PER_RUN}), {task_count})"
        rows = rows.selectExpr(
            "*", f"{bucketing.of(self._bucket_by)} AS bucket"
        ).selectExpr("*", f"{task_expr} AS _task")
        return rows.repartitionById(
            max(map(sum, zip(first_tasks, task_counts))), "_task"
        )

    def _write(self, partitioned_df: DataFrame, number: int) -> dict[str, str]:
        """Write the rows for commit ``number`` and return the output folder of each non-empty bucket."""
        write_dir = f"write-{number:012d}-{uuid.uuid4().hex[:8]}"
        partitioned_df.drop("_task").write.options(**PARQUET_WRITE_OPTIONS).partitionBy(
            "bucket"
        ).parquet((self.folder / write_dir).path)
        return {
            bucket: f"{write_dir}/{bucket}"
            for bucket in (self.folder / write_dir).names("bucket=*")
        }

    def _compacted(self, snapshot: Snapshot) -> Snapshot:
        """Compact a snapshot: rewrite buckets above the patch ratio, and merge patches above the count limit."""
        to_compact = {}
        for bucket, (base, *patches) in snapshot.buckets.items():
            if _max_row_count(patches) > MAX_PATCH_RATIO * base.most_rows:
                to_compact[bucket] = [base, *patches]
            elif len(patches) > MOST_PATCHES:
                to_compact[bucket] = patches
        if not to_compact:
            return snapshot
        compacted_buckets = {
            bucket: [*snapshot.buckets[bucket][: -len(to_compact[bucket])], part]
            for bucket, part in self._rewrite(
                to_compact, snapshot.bucketing, snapshot.number
            ).items()
        }
        return replace(snapshot, buckets={**snapshot.buckets, **compacted_buckets})

    def _rebucketed(self, snapshot: Snapshot, bucketing: Bucketing) -> Snapshot:
        """Rebucket a snapshot into a larger layout for the next commit, reusing buckets whose rows don't move."""
        to_rewrite = snapshot.buckets
        if to_rewrite and bucketing.ids_per_block == snapshot.bucketing.ids_per_block:
            bucket_changed = f"{bucketing.of(self._bucket_by)} <> {snapshot.bucketing.of(self._bucket_by)}"
            to_rewrite = snapshot.only(
                self._rows_per_bucket(
                    self._stored(_flatten_parts(to_rewrite)).filter(bucket_changed),
                    snapshot.bucketing,
                )
            )
        new_bases = (
            self._rewrite(to_rewrite, bucketing, snapshot.number + 1)
            if to_rewrite
            else {}
        )
        unchanged_buckets = {
            bucket: parts
            for bucket, parts in snapshot.buckets.items()
            if bucket not in to_rewrite
        }
        return replace(
            snapshot,
            bucketing=bucketing,
            buckets=unchanged_buckets
            | {bucket: [base] for bucket, base in new_bases.items()},
        )

    def _rewrite(
        self, buckets: Buckets, bucketing: Bucketing, number: int
    ) -> dict[str, BucketPart]:
        """Merge the given parts and write the result as one new part per bucket."""
        rows = self._patched(buckets)
        counts = self._rows_per_bucket(rows, bucketing)
        folders = self._write(
            self._dealt(rows, bucketing, counts).sortWithinPartitions(
                "bucket", self.key
            ),
            number,
        )
        highest_version = (
            max(part.highest_version for part in _flatten_parts(buckets))
            if self._version
            else None
        )
        return {
            bucket: BucketPart(folder, counts[bucket], highest_version)
            for bucket, folder in folders.items()
        }


def list_superseded_folders(parent: Location) -> list[str]:
    """List the superseded folders of all keyed tables in ``parent``, such as a staging or streaming state folder."""
    tables = (
        KeyedTable(parent / name, StructType())
        for name in parent.folders_holding(_COMMITS_DIR)
    )
    return [folder for table in tables for folder in table.superseded_folders()]


def _get_bucket(part: BucketPart) -> str:
    return part.folder.rpartition("/")[2]


def _flatten_parts(buckets: Buckets) -> list[BucketPart]:
    return [part for parts in buckets.values() for part in parts]


def _max_row_count(parts: Iterable[BucketPart]) -> int:
    return sum(part.most_rows for part in parts)


def _drop_metadata_columns(rows: DataFrame) -> DataFrame:
    return rows.drop(_COMMIT_COLUMN, ACTION_COLUMN)
