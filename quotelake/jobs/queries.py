"""Dry runs: run a job end to end on the source export in ``folder`` and return its report.

A dry run shows how an export would affect a lake without modifying a real one. Layers are written to a
temporary lake in the shared checkpoint folder. Layer checks always run against persisted tables: those
in ``folder`` if it is a lake containing that layer, otherwise those built by the dry run.
"""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.concurrency import run_concurrently
from quotelake.jobs.acceptance import AcceptanceReport, run_acceptance
from quotelake.jobs.audits import run_audit, run_evaluation, run_indicator_tests
from quotelake.jobs.refresh import Refresh
from quotelake.lake import Lake, open_current, open_versions
from quotelake.quality import gold_checks
from quotelake.quality.acceptance import CHECKED_TABLES, CHECK_FAMILIES
from quotelake.settings.bands import load_acceptance_bands
from quotelake.sources.location import (
    materialize,
    new_scratch_location,
    temporary_scratch,
)
from quotelake.sources.tables import create_literal_df, records_to_df


@contextmanager
def throwaway_lake(spark: SparkSession) -> Iterator[Lake]:
    """Yield an empty temporary lake and delete it on exit."""
    with temporary_scratch(spark, "lake") as root:
        yield Lake(spark, root.path)


def _create_report_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_scratch_location(spark, "report").path)


def quality_audit_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Audit master and funnel data, returning the metric for findings 1 to 11."""
    return run_audit(
        _create_report_lake(spark), "funnel", open_current(spark, folder)
    ).select("finding_no", "metric")


def quality_audit_finance(spark: SparkSession, folder: str) -> DataFrame:
    """Audit finance data, returning checked and affected row counts and the metric for findings 12 to 15."""
    return run_audit(
        _create_report_lake(spark), "finance", open_current(spark, folder)
    ).drop("metric_text")
