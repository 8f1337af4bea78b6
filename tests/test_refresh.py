"""End-to-end CLI tests of the pipeline from source to warehouse."""

import json
from collections import Counter
from datetime import datetime

import pytest

from quotelake.cli import main
from quotelake.jobs import refresh
from quotelake.sources.tables import create_literal_df
from tests.support.rows import make_df

BANDS_CSV = "family,check_name,check_year,low,high\nvolume,quotes,2024,2,2\nfunnel,conversion,2024,0.5,0.5\n"


@pytest.fixture
def command(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code and report."""

    def run(*args):
        capsys.readouterr()
        exit_code = main([str(arg) for arg in args], spark)
        return exit_code, json.loads(capsys.readouterr().out)["report"]

    return run


@pytest.fixture(scope="module")
def extracts():
    """Provide a counter of source extractions per table during the full refresh."""
    return Counter()


def test_site_problem_rate_counts_only_finished_installations(
    spark, command, lake, tmp_path
):
    finished_at = datetime(2024, 3, 1)
    installation_rows = [(finished_at, True), (finished_at, False), (None, True)]
    tables = {
        "measurements": ([[finished_at], [None]], "done_at timestamp_ntz"),
        "installations": (
            installation_rows,
            "finished_at timestamp_ntz, has_problem boolean",
        ),
    }
    for name, table in tables.items():
        create_literal_df(spark, *table).write.parquet(str(tmp_path / name))
    _, report = command(
        "audit-site-work",
        "--lake",
        lake.root,
        *(f"--{name}={tmp_path / name}" for name in tables),
    )
    assert {tuple(row.values()) for row in report} == {
        ("measurement", 2, 1, None),
        ("installation", 3, 2, 0.5),
    }


def test_unapproved_silver_exits_with_code_1_and_blocks_downstream_commands(
    spark, command, lake
):
    lake.bronze_history("quote_headers").append(
        "1", make_df(spark, "quote_headers", [dict(phase=6)])
    )
    exit_code, report = command("silver", "--lake", lake.root)
    assert exit_code == 1
    failed_checks = [check["title"] for check in report["checks"] if not check["ok"]]
    assert failed_checks == ["every closed quote has a closing date"]
    for downstream_args in (["gold", "--lake"], ["query", "annual_review", "--folder"]):
        with pytest.raises(RuntimeError, match="not approved"):
            command(*downstream_args, lake.root)
