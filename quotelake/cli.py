"""Command-line interface for the end-to-end refresh and for individual jobs, streams and queries.

Each job prints its report as JSON and exits with status 1 if its checks fail.
"""

import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from quotelake.jobs.acceptance import run_acceptance
from quotelake.jobs.audits import (
    run_audit,
    run_evaluation,
    run_indicator_tests,
    run_site_audit,
)
from quotelake.jobs.bronze import load_bronze
from quotelake.jobs.gold import build_gold, check_gold
from quotelake.jobs.refresh import OK, Refresh
from quotelake.jobs.silver import build_silver
from quotelake.jobs.staging import load_staging, read_load_log
from quotelake.jobs.warehouse import check_warehouse, load_warehouse, served_star
from quotelake.lake import Lake
from quotelake.plans.current import Current
from quotelake.quality.catalogue import AUDITS
from quotelake.query_index import describe_queries, discover_queries, parse_parameters
from quotelake.session import build_session, tune_shuffle_partitions
from quotelake.settings.bands import load_acceptance_bands, load_service_levels
from quotelake.sources.control import to_json
from quotelake.sources.database import Database, DatabaseSource
from quotelake.sources.feeds import Source, TableSource, all_versions
from quotelake.sources.keyed_table import list_superseded_folders
from quotelake.sources.location import Location
from quotelake.sources.schemas import DEFAULT_SOURCE_NAME, TABLE_NAMES
from quotelake.sources.tables import Tables, collect_report, read_source_files
from quotelake.sources.warehouses import DatabaseWarehouse, FolderWarehouse, Warehouse
from quotelake.streaming.balances import BalanceStream
from quotelake.streaming.current_state import CurrentStateStream
from quotelake.streaming.funnel import FunnelStream
from quotelake.streaming.history import HistoryStream

# Whether a command succeeded, and the report to print.
CommandResult = tuple[bool, object]
Command = Callable[[SparkSession, Namespace], CommandResult]


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name.strip(), value.strip()


def _build_database(spark: SparkSession, options: Namespace, role: str) -> Database:
    url, properties_file, schema = (
        getattr(options, role + suffix) for suffix in ("", "_properties", "_schema")
    )
    lines = (
        Path(properties_file).read_text(encoding="utf-8").splitlines()
        if properties_file
        else []
    )
    properties = dict(
        _setting(line) for line in lines if line.strip() and not line.startswith("#")
    )
    return Database(
        spark, url, properties, schema, getattr(options, f"{role}_connections")
    )


def _build_source(spark: SparkSession, options: Namespace) -> Source:
    if options.source.startswith("jdbc:"):
        return DatabaseSource(
            _build_database(spark, options, "source"),
            options.source_name,
            options.upper_bound,
        )
    return TableSource(
        read_source_files(spark, options.source),
        options.source_name,
        options.upper_bound,
    )


def _warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    if options.warehouse.startswith("jdbc:"):
        database = _build_database(spark, options, "warehouse")
        database.create_missing_schema()
        return DatabaseWarehouse(database)
    return FolderWarehouse(Location(spark, options.warehouse))


def _load_star_schema(lake: Lake, options: Namespace) -> Tables:
    """Load the star schema from the warehouse if one is specified, otherwise from gold."""
    return (
        served_star(lake, _warehouse(lake.spark, options))
        if options.warehouse
        else lake.gold.tables()
    )


def refresh(spark: SparkSession, options: Namespace) -> CommandResult:
    """Run every job from the source to the warehouse, stopping at the first failure."""
    stages = Refresh(
        Lake(spark, options.lake),
        _build_source(spark, options),
        _warehouse(spark, options),
        years=options.years,
        gate_on_conversion=options.gate_on_conversion,
        full=options.full,
        bands=load_acceptance_bands(options.bands),
        levels=load_service_levels(options.service_levels),
    ).run()
    return all(stage.status == OK for stage in stages), stages


def staging(spark: SparkSession, options: Namespace) -> CommandResult:
    """Sync the staging tables with the source."""
    return True, load_staging(
        Lake(spark, options.lake), _build_source(spark, options), reset=options.reset
    )


def load_log(spark: SparkSession, options: Namespace) -> CommandResult:
    """Print the log of reads and changes for each staging run."""
    return True, collect_report(read_load_log(Lake(spark, options.lake)))


def superseded(spark: SparkSession, options: Namespace) -> CommandResult:
    """List the folders superseded by upserts so that a retention job can expire them."""
    return True, list_superseded_folders(Location(spark, options.tables))


def bronze(spark: SparkSession, options: Namespace) -> CommandResult:
    """Append new and changed staging rows to the bronze history."""
    loads = load_bronze(Lake(spark, options.lake))
    return all(load.ok for load in loads), loads


def silver(spark: SparkSession, options: Namespace) -> CommandResult:
    """Rebuild silver from bronze and validate the result."""
    report = build_silver(Lake(spark, options.lake))
    return report.approved, report


def gold(spark: SparkSession, options: Namespace) -> CommandResult:
    """Rebuild the star schema from silver."""
    return True, build_gold(
        Lake(spark, options.lake), load_service_levels(options.service_levels)
    )


def gold_checks(spark: SparkSession, options: Namespace) -> CommandResult:
    """Reconcile the star schema with silver and check referential integrity."""
    bands = load_acceptance_bands(options.bands) if options.gate_on_conversion else ()
    report = check_gold(Lake(spark, options.lake), bands)
    return report.failed_count == 0, report


def warehouse(spark: SparkSession, options: Namespace) -> CommandResult:
    """Load the star schema into the warehouse and reconcile every partition."""
    report = load_warehouse(
        Lake(spark, options.lake), _warehouse(spark, options), options.years
    )
    return report.ok, report


def warehouse_checks(spark: SparkSession, options: Namespace) -> CommandResult:
    """Compare warehouse table contents with gold and check their referential integrity."""
    checks = check_warehouse(Lake(spark, options.lake), _warehouse(spark, options))
    return all(check["ok"] for check in checks), checks


def accept_source(spark: SparkSession, options: Namespace) -> CommandResult:
    """Run the acceptance checks on the source."""
    current_tables = Current(all_versions(_build_source(spark, options)))
    report = run_acceptance(
        Lake(spark, options.lake),
        "source",
        current_tables,
        load_acceptance_bands(options.bands),
    )
    return report.approved, report


def accept_staging(spark: SparkSession, options: Namespace) -> CommandResult:
    """Run the acceptance checks on the staging tables."""
    lake = Lake(spark, options.lake)
    report = run_acceptance(
        lake, "staging", lake.staged(), load_acceptance_bands(options.bands)
    )
    return report.approved, report


def audit(spark: SparkSession, options: Namespace) -> CommandResult:
    """Run the data quality audits on bronze and save the reports."""
    lake = Lake(spark, options.lake)
    return True, {
        name: collect_report(run_audit(lake, name, lake.bronze_current()))
        for name in AUDITS
    }


def audit_site_work(spark: SparkSession, options: Namespace) -> CommandResult:
    """Audit missed measurements and faulty installations and save the report."""
    measurements_df = spark.read.schema("done_at timestamp_ntz").parquet(
        options.measurements
    )
    installations_df = spark.read.schema(
        "finished_at timestamp_ntz, has_problem boolean"
    ).parquet(options.installations)
    return True, collect_report(
        run_site_audit(Lake(spark, options.lake), measurements_df, installations_df)
    )


def evaluate(spark: SparkSession, options: Namespace) -> CommandResult:
    """Evaluate the star schema and save the report."""
    lake = Lake(spark, options.lake)
    return True, collect_report(run_evaluation(lake, _load_star_schema(lake, options)))


def indicators(spark: SparkSession, options: Namespace) -> CommandResult:
    """Reconcile the star schema's indicators with the source."""
    lake = Lake(spark, options.lake)
    report = run_indicator_tests(
        lake,
        _load_star_schema(lake, options),
        Current(all_versions(_build_source(spark, options))),
    )
    return report.ok, report.verdicts


def stream(spark: SparkSession, options: Namespace) -> CommandResult:
    """Run a streaming job on files arriving in the input directory."""
    folder = Location(spark, options.folder)
    job_factories = {
        "history": lambda: HistoryStream(folder, options.table),
        "current-state": lambda: CurrentStateStream(folder, options.table),
        "funnel": lambda: FunnelStream(folder),
        "balances": lambda: BalanceStream(folder),
    }
    streaming_query = job_factories[options.job]().start(
        Location(spark, options.inbox), options.interval, options.files_per_batch
    )
    streaming_query.awaitTermination()
    return True, {"folder": folder.path}


def query(spark: SparkSession, options: Namespace) -> CommandResult:
    """Run a predefined query and show the first rows or write the full result as Parquet."""
    query_fn = discover_queries()[options.name]
    result_df = query_fn(
        spark, options.folder, **parse_parameters(query_fn, dict(options.set))
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)
    return True, {"output": options.output} if options.output else None


_OPTIONS = {
    "--conf": dict(
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    ),
    "--lake": dict(required=True, help="root folder of the lake"),
    "--source": dict(required=True, help="folder of exported tables, or a JDBC URL"),
    "--source-properties": dict(
        metavar="FILE", help="name=value lines for the connection, such as credentials"
    ),
    "--source-schema": dict(help="database schema of the source tables"),
    "--source-connections": dict(
        type=int, default=Database.connections_per_table, help="most for each table"
    ),
    "--source-name": dict(
        default=DEFAULT_SOURCE_NAME, help="name stamped on the staged rows"
    ),
    "--upper-bound": dict(type=int, help="read no version above this one"),
    "--warehouse": dict(required=True, help="folder to serve to, or a JDBC URL"),
    "--warehouse-properties": dict(
        metavar="FILE", help="name=value lines for the connection, such as credentials"
    ),
    "--warehouse-schema": dict(
        help="database schema for the served tables; created if missing"
    ),
    "--warehouse-connections": dict(
        type=int, default=Database.connections_per_table, help="most for each table"
    ),
    "--served": dict(
        dest="warehouse",
        help="measure this warehouse, a folder or JDBC URL, in place of gold",
    ),
    "--years": dict(type=int, nargs="+", help="serve only these years of the facts"),
    "--bands": dict(
        metavar="CSV", help="acceptance bands in place of the default ones"
    ),
    "--service-levels": dict(
        metavar="CSV", help="service levels in place of the default ones"
    ),
    "--gate-on-conversion": dict(
        action="store_true",
        help="also check gold's yearly conversion against the bands",
    ),
    "--full": dict(
        action="store_true",
        help="add the source checks before, and audits and indicator tests after",
    ),
    "--reset": dict(
        action="store_true",
        help="empty staging, its marks and its log, then load in full",
    ),
    "--measurements": dict(required=True, help="Parquet table with a done_at time"),
    "--installations": dict(
        required=True, help="Parquet table with finished_at and has_problem"
    ),
    "--tables": dict(
        required=True, help="a lake's staging folder, or the folder of a stream"
    ),
    "job": dict(choices=["history", "current-state", "funnel", "balances"]),
    "--inbox": dict(
        required=True, help="folder in which files arrive, in one subfolder per table"
    ),
    "--table": dict(
        choices=TABLE_NAMES,
        default="quote_headers",
        help="table for history and current-state",
    ),
    "--interval": dict(
        help="keep running, with a batch at this interval, such as '1 minute'"
    ),
    "--files-per-batch": dict(type=int, help="most files to take into one batch"),
    "name": dict(
        choices=discover_queries(), metavar="NAME", help="see the command 'queries'"
    ),
    "--folder": dict(
        required=True,
        help="for a query, a lake or an export; for a stream, where it keeps its tables",
    ),
    "--set": dict(
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    ),
    "--output": dict(help="new folder to write the result to, as Parquet"),
    "--rows": dict(type=int, default=50, help="rows to show"),
}
_SOURCE_DATABASE_OPTIONS = (
    "--source-properties",
    "--source-schema",
    "--source-connections",
)
_WAREHOUSE_DATABASE_OPTIONS = (
    "--warehouse-properties",
    "--warehouse-schema",
    "--warehouse-connections",
)
_SOURCE_OPTIONS = (
    "--source",
    *_SOURCE_DATABASE_OPTIONS,
    "--source-name",
    "--upper-bound",
)
_WAREHOUSE_OPTIONS = ("--warehouse", *_WAREHOUSE_DATABASE_OPTIONS, "--years")

_COMMANDS: dict[Command, tuple[str, ...]] = {
    refresh: (
        "--lake",
        *_SOURCE_OPTIONS,
        *_WAREHOUSE_OPTIONS,
        "--full",
        "--gate-on-conversion",
        "--bands",
        "--service-levels",
    ),
    staging: ("--lake", *_SOURCE_OPTIONS, "--reset"),
    bronze: ("--lake",),
    silver: ("--lake",),
    gold: ("--lake", "--service-levels"),
    gold_checks: ("--lake", "--gate-on-conversion", "--bands"),
    warehouse: ("--lake", *_WAREHOUSE_OPTIONS),
    warehouse_checks: ("--lake", "--warehouse", *_WAREHOUSE_DATABASE_OPTIONS),
    accept_source: ("--lake", *_SOURCE_OPTIONS, "--bands"),
    accept_staging: ("--lake", "--bands"),
    audit: ("--lake",),
    audit_site_work: ("--lake", "--measurements", "--installations"),
    evaluate: ("--lake", "--served", *_WAREHOUSE_DATABASE_OPTIONS),
    indicators: ("--lake", *_SOURCE_OPTIONS, "--served", *_WAREHOUSE_DATABASE_OPTIONS),
    load_log: ("--lake",),
    superseded: ("--tables",),
    stream: (
        "job",
        "--inbox",
        "--folder",
        "--table",
        "--interval",
        "--files-per-batch",
    ),
    query: ("name", "--folder", "--set", "--output", "--rows"),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="quotelake", description=__doc__)
    parser.add_argument("--conf", **_OPTIONS["--conf"])
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, option_names in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        command_parser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        command_parser.set_defaults(command=command)
        for option in option_names:
            command_parser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def _start_session(options: Namespace) -> SparkSession:
    """Start a Spark session with shuffle partitions sized for the command's largest input."""
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"quotelake {options.command.__name__}", dict(options.conf))
    option_values = vars(options)
    paths = [
        option_values.get("source"),
        option_values.get("folder"),
        option_values.get("lake") and f"{options.lake}/bronze",
    ]
    inputs = [
        Location(spark, path) for path in paths if path and not path.startswith("jdbc:")
    ]
    tune_shuffle_partitions(
        spark,
        max((location.size() for location in inputs if location.exists()), default=0),
    )
    return spark


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, starting a Spark session if none is provided."""
    options = build_parser().parse_args(argv)
    if options.command is None:
        print(describe_queries())
        return 0
    spark = spark or _start_session(options)
    start_time = time.perf_counter()
    succeeded, report = options.command(spark, options)
    if report is not None:
        print(
            to_json(
                {
                    "ok": succeeded,
                    "seconds": time.perf_counter() - start_time,
                    "report": report,
                }
            )
        )
    return 0 if succeeded else 1
