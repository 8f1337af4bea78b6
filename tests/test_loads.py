"""Test staging, bronze, silver and warehouse loads across multiple runs, with failures at critical points."""

from dataclasses import replace

import pytest

from quotelake.jobs.bronze import load_bronze, write_load
from quotelake.jobs.runs import Run
from quotelake.sources.load_history import LoadHistory
from tests.support.rows import collect_by_key, make_df

INITIAL_ROWS = [dict(id=1, row_version=10), dict(id=2, row_version=20)]
CHANGED_ROWS = [
    dict(id=2, row_version=30, amount="0.07"),
    dict(id=3, row_version=40),
    dict(id=3, row_version=50),
]
LATE_ROWS = [dict(id=1, row_version=15), dict(id=4, row_version=16)]


def run_bronze_load(lake, rows=None, **options):
    staged_df = (
        lake.staged()["payments"]
        if rows is None
        else make_df(lake.spark, "payments", rows)
    )
    [load] = load_bronze(lake, {"payments": staged_df}, **options)
    return load.rows_written, load.load_count, load.mark_after, load.ok


def stop(*args):
    raise InterruptedError


def test_bronze_check_fails_when_new_staged_id_is_below_watermark(lake):
    run_bronze_load(lake, INITIAL_ROWS)
    assert run_bronze_load(lake, [*INITIAL_ROWS, LATE_ROWS[1]]) == (0, 1, 20, False)


def test_bronze_writes_no_duplicates_after_failure_before_watermark_commit(spark, lake):
    run_bronze_load(lake, INITIAL_ROWS)
    write_load(
        lake,
        "payments",
        make_df(spark, "payments", [INITIAL_ROWS[0], *CHANGED_ROWS[:2]]),
        Run(),
    )
    assert lake.marks("bronze").get("payments") == 20

    assert run_bronze_load(
        lake, [INITIAL_ROWS[0], CHANGED_ROWS[0], CHANGED_ROWS[2]]
    ) == (1, 3, 50, True)
    assert sorted(
        collect_by_key(lake.bronze_versions()["payments"], "row_version", "id")
    ) == [10, 20, 30, 40, 50]
    assert [manifest["ok"] for manifest in lake.manifests("bronze").records()] == [
        True,
        True,
    ]


def test_bronze_does_not_advance_watermark_after_partial_write(lake, monkeypatch):
    original_append = LoadHistory.append
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="read 2 rows but holds 1"
    ):
        patch.setattr(
            LoadHistory,
            "append",
            lambda history, name, df: original_append(history, name, df.limit(1)),
        )
        run_bronze_load(lake, INITIAL_ROWS)
    assert run_bronze_load(lake, INITIAL_ROWS) == (1, 2, 20, True)
