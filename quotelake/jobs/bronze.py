"""Incremental, append-only load from staging to bronze. Existing loads are never rewritten."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from quotelake.concurrency import map_concurrently
from quotelake.functions.columns import literal
from quotelake.jobs.runs import Run
from quotelake.lake import Lake
from quotelake.operators.measures import count_ids
from quotelake.operators.versions import versions_between
from quotelake.sources.control import Record
from quotelake.sources.load_history import LOAD_COLUMN, LoadHistory
from quotelake.sources.schemas import TABLE_NAMES
from quotelake.sources.tables import Tables


@dataclass(frozen=True)
class BronzeLoad:
    """Load metrics for one table in one run, with post-load totals. A watermark of 0 means none is set.

    ``ok`` means that bronze has the same number of distinct ids as staging and at least as many rows.
    """

    table_name: str
    rows_written: int
    mark_before: int
    mark_after: int
    mark_moves: bool
    staged_rows: int
    load_count: int
    bronze_rows: int
    bronze_ids: int
    ok: bool


def load_bronze(lake: Lake, staged_tables: Tables | None = None) -> list[BronzeLoad]:
    """Append each staged table's rows above its bronze watermark, advance the watermark and write a manifest.

    ``staged_tables`` defaults to the lake's staging layer. If that is unchanged, only control records are read.
    """
    run = Run()
    last_manifest = lake.manifests("bronze").latest()

    def load_table(table_name: str) -> BronzeLoad:
        load = write_load(
            lake,
            table_name,
            None if staged_tables is None else staged_tables[table_name],
            run,
            last_manifest,
        )
        if load.mark_moves:
            lake.marks("bronze").save(table_name, load.mark_after, run.id)
        return load

    loads = map_concurrently(
        lake.spark, load_table, TABLE_NAMES if staged_tables is None else staged_tables
    )
    run.record(
        lake.manifests("bronze"), ok=all(load.ok for load in loads), tables=loads
    )
    return loads


def write_load(
    lake: Lake,
    table_name: str,
    staged_df: DataFrame | None,
    run: Run,
    last_manifest: Record | None = None,
) -> BronzeLoad:
    """Write and verify one table's load without advancing its watermark. An empty delta creates no folder.

    Loads newer than the watermark come from a run that stopped before saving it. Their row versions
    are skipped, so retries are idempotent. If there is no watermark, as after a staging reset, the delta
    is deduplicated against all loads, so only the versions missing from bronze are appended.
    """
    history = lake.bronze_history(table_name)
    load_ids = history.load_names()
    watermark, watermark_run_id = lake.marks("bronze").get_with_run(table_name)

    staged_count, delta_df, delta_count, max_version = _get_delta_stats(
        lake, table_name, staged_df, watermark
    )
    rows_read = delta_count
    overlapping_load_ids = [
        load_id
        for load_id in load_ids
        if watermark is None or load_id > watermark_run_id
    ]
    if delta_count and overlapping_load_ids:
        delta_df = delta_df.join(
            history.read(overlapping_load_ids), ["id", "row_version"], "left_anti"
        )
        rows_read = delta_df.count()

    if rows_read:
        fields = [field for field in history.schema if field.name in delta_df.columns]
        history.append(
            run.id,
            delta_df.selectExpr(
                *(f"CAST({c.name} AS {c.dataType.simpleString()})" for c in fields)
            ),
        )
        load_ids.append(run.id)

    bronze_rows, bronze_ids = _get_verified_counts(
        last_manifest, table_name, load_ids
    ) or _verify_load(history, load_ids, run, rows_read)
    return BronzeLoad(
        table_name=table_name,
        rows_written=rows_read,
        mark_before=watermark or 0,
        mark_after=(max_version if delta_count else watermark) or 0,
        mark_moves=delta_count > 0,
        staged_rows=staged_count,
        load_count=len(load_ids),
        bronze_rows=bronze_rows,
        bronze_ids=bronze_ids,
        ok=bronze_rows >= staged_count and bronze_ids == staged_count,
    )


class _DeltaStats(NamedTuple):
    """The total staging row count, plus the rows above the watermark and their statistics."""

    staged_count: int
    rows: DataFrame | None = None
    row_count: int = 0
    highest_version: int | None = None


def _get_delta_stats(
    lake: Lake, table_name: str, staged_df: DataFrame | None, watermark: int | None
) -> _DeltaStats:
    """Return the delta and its statistics, using staging commit metadata where available to avoid a full scan."""
    if staged_df is None:
        table = lake.staging_table(table_name)
        snapshot = table.snapshot()
        staged_count = snapshot.row_count
        delta_df = table.read_above(watermark, snapshot)
        if delta_df is None:
            return _DeltaStats(staged_count)
        if watermark is None:
            return _DeltaStats(
                staged_count, delta_df, staged_count, snapshot.highest_version
            )
    else:
        staged_count = staged_df.count()
        delta_df = versions_between(staged_df, watermark)
    return _DeltaStats(
        staged_count,
        delta_df,
        *delta_df.selectExpr("count(*)", "max(row_version)").first(),
    )


def _get_verified_counts(
    manifest: Record | None, table_name: str, load_ids: list[str]
) -> tuple[int, int] | None:
    """Reuse the manifest's row and id counts if it covers exactly these loads, since loads are immutable."""
    for entry in manifest["tables"] if manifest else ():
        has_same_loads = (
            entry["load_count"] == len(load_ids)
            and max(load_ids, default="") <= manifest["run_id"]
        )
        if entry["table_name"] == table_name and has_same_loads:
            return entry["bronze_rows"], entry["bronze_ids"]
    return None


def _verify_load(
    history: LoadHistory, load_ids: list[str], run: Run, rows_read: int
) -> tuple[int, int]:
    """Return bronze row and distinct id counts, raising if this run did not write exactly ``rows_read`` rows."""
    counts = count_ids(
        history.read(load_ids), written=f"{LOAD_COLUMN} = {literal(run.id)}"
    ).first()
    if counts.written != rows_read:
        raise RuntimeError(
            f"load {run.id} of {history.folder} read {rows_read} rows but holds {counts.written}"
        )
    return counts.row_count, counts.id_count
