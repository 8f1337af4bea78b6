"""Acceptance checks that a source or its staging tables must pass before downstream processing."""

from collections.abc import Sequence
from dataclasses import dataclass

from quotelake.concurrency import map_concurrently
from quotelake.jobs.runs import Run
from quotelake.lake import Lake
from quotelake.plans.current import Current
from quotelake.quality.acceptance import CHECK_FAMILIES, run_family_checks
from quotelake.quality.profile import PROFILED_CHILDREN, stored_profile
from quotelake.settings.bands import AcceptanceBand
from quotelake.sources.control import Record
from quotelake.sources.tables import collect_report


@dataclass(frozen=True)
class AcceptanceReport:
    """The value, acceptance band and result of each check. The target is ``approved`` only if all checks pass."""

    target: str
    checks: list[Record]
    approved: bool


def run_acceptance(
    lake: Lake, target: str, current_tables: Current, bands: Sequence[AcceptanceBand]
) -> AcceptanceReport:
    """Validate the target's current rows against the acceptance bands and save the report to the lake."""
    run = Run()
    families = list(dict.fromkeys(band.family for band in bands))
    if not families or not set(families) <= CHECK_FAMILIES.keys():
        raise ValueError(
            f"bands must belong to the families {', '.join(CHECK_FAMILIES)}; found {families}"
        )
    with stored_profile(current_tables, *PROFILED_CHILDREN) as profiled_tables:
        results = map_concurrently(
            lake.spark,
            lambda family: collect_report(
                run_family_checks(profiled_tables, family, bands)
            ),
            families,
        )
    checks = [check for family_checks in results for check in family_checks]
    report = AcceptanceReport(
        target, checks, approved=all(check["ok"] for check in checks)
    )
    run.record(lake.manifests("reports", "acceptance"), **vars(report))
    return report
