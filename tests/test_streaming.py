from datetime import date
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotelake.cli import main
from quotelake.plain_sql import PlainSql
from quotelake.sources import keyed_table
from quotelake.sources.keyed_table import Bucketing, KeyedTable
from quotelake.streaming.balances import BalanceStream
from quotelake.streaming.current_state import CurrentStateStream
from quotelake.streaming.funnel import FunnelStream
from quotelake.streaming.history import HistoryStream
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.rows import make_arrow_table, collect_by_key
from tests.support.samples import make_edge_case_source


@pytest.fixture
def run(folder):
    """Return a function that writes one input file per table, (re)starts a job and waits for it to process all input."""
    inbox, file_counter = folder / "inbox", count()

    def write_inputs_and_run(job, **tables):
        for table, rows in tables.items():
            Path(inbox.path, table).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(table, rows),
                Path(inbox.path, table, f"{next(file_counter)}.parquet"),
            )
        job.start(inbox).awaitTermination()
        return job.read()

    return write_inputs_and_run


def make_failing_commit(table_name):
    original_commit = KeyedTable.commit

    def commit_or_fail(table, *args, **kwargs):
        if table.folder.path.endswith(table_name):
            raise InterruptedError
        original_commit(table, *args, **kwargs)

    return commit_or_fail


def test_history_retains_duplicates_and_restart_is_idempotent(folder, run):
    job = HistoryStream(folder / "job", "payments")
    run(job, payments=[dict(id=1, row_version=5), dict(id=1, row_version=5)])
    files_before_restart = run(job, payments=[dict(id=1, row_version=2)]).inputFiles()
    assert run(job).inputFiles() == files_before_restart
    assert [tuple(row) for row in job.monthly_account().collect()] == [
        ("2024-03", 3, 2, 2, 5)
    ]


def test_current_state_ignores_replays_and_stale_versions(folder, run):
    job = CurrentStateStream(folder / "job", "quote_headers")
    changes = [
        dict(id=1, row_version=20, channel_id=8),
        dict(id=1, row_version=30),
        dict(id=2, row_version=1),
    ]
    run(
        job,
        quote_headers=[
            dict(id=1, row_version=10, channel_id=7),
            dict(id=2, row_version=11, channel_id=7),
        ],
    )
    run(job, quote_headers=changes)
    assert collect_by_key(
        run(job, quote_headers=changes), "id", "row_version", "channel_id"
    ) == {1: (30, None), 2: (11, 7)}
    assert [(batch["inserted"], batch["updated"]) for batch in job.batch_log()] == [
        (2, 0),
        (0, 1),
        (0, 0),
    ]


def test_funnel_retracts_superseded_versions_after_failed_commit(
    folder, run, monkeypatch
):
    def collect_totals(df):
        return sorted(
            (row.seller_id, row.phase_group, row.quote_count, row.net_total)
            for row in df.collect()
        )

    job = FunnelStream(folder / "job")
    initial_quotes = [dict(id=1), dict(id=2), dict(id=3, seller_id=9)]
    assert collect_totals(run(job, quote_headers=initial_quotes)) == [
        (2, "ABERTO", 2, 200),
        (9, "ABERTO", 1, 100),
    ]

    changes = [
        dict(id=1, row_version=11, phase=6, net=80),
        dict(id=2, row_version=0, phase=7),
        dict(id=3, row_version=13, seller_id=9, cancelled_at="2024-04-01"),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "commit", make_failing_commit("quotes"))
        run(job, quote_headers=changes)
    assert collect_totals(job.read()) == [(2, "ABERTO", 2, 200), (9, "ABERTO", 1, 100)]
    assert collect_totals(run(job, quote_headers=changes)) == [
        (2, "ABERTO", 1, 100),
        (2, "GANHO", 1, 80),
    ]


def test_balances_reflect_early_and_corrected_payments_after_failed_commit(
    folder, run, monkeypatch
):
    def collect_balances(df):
        return collect_by_key(
            df, "instalment_id", "payment_count", "first_paid_on", "balance"
        )

    job = BalanceStream(folder / "job")
    early_payments = [
        dict(instalment_id=1, amount=30, paid_on="2024-01-05"),
        dict(instalment_id=1),
        dict(instalment_id=99),
    ]
    assert collect_balances(run(job, instalments=[], payments=early_payments)) == {}
    assert collect_balances(run(job, instalments=[dict(), dict(), dict()])) == {
        1: (2, date(2024, 1, 5), -30),
        2: (0, None, 100),
        3: (0, None, 100),
    }

    reassigned_payment = dict(
        id=1, row_version=9, instalment_id=2, amount=40, paid_on="2024-01-06"
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "commit", make_failing_commit("payments"))
        run(
            job,
            instalments=[dict(id=3, row_version=9, cancelled_on="2024-02-01")],
            payments=[reassigned_payment],
        )
    assert collect_balances(run(job)) == {
        1: (1, date(2024, 3, 1), 0),
        2: (1, date(2024, 1, 6), 60),
    }


@pytest.mark.parametrize(
    ("command", "job", "statement"),
    [
        ("funnel", FunnelStream, "funnel_totals"),
        ("balances", BalanceStream, "open_balances"),
    ],
)
def test_stream_matches_sql_with_out_of_order_batches_and_many_buckets(
    folder, odd_export, monkeypatch, command, job, statement
):
    monkeypatch.setattr(keyed_table, "Bucketing", partial(Bucketing, ids_per_block=200))
    inbox = Path(folder.path, "inbox")
    for table, rows in make_edge_case_source().items():
        (inbox / table).mkdir(parents=True)
        for batch_index, batch_rows in enumerate(
            [rows[:100], rows[100:-20], rows[-20:]]
        ):
            pq.write_table(
                make_arrow_table(table, batch_rows),
                inbox / table / f"{batch_index}.parquet",
            )
    path_args = ["--inbox", str(inbox), "--folder", (folder / "job").path]
    assert (
        main(["stream", command, *path_args, "--files-per-batch", "1"], folder.spark)
        == 0
    )
    assert_same_rows(
        job(folder / "job").read().toArrow(),
        run_sql(PlainSql().statement(statement), odd_export),
    )
