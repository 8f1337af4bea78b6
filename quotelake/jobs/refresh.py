"""Daily refresh pipeline: run every job in order, from source to warehouse, stopping at the first failure."""

import time
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field, replace

from quotelake.jobs.acceptance import run_acceptance
from quotelake.jobs.audits import run_audit, run_evaluation, run_indicator_tests
from quotelake.jobs.bronze import load_bronze
from quotelake.jobs.gold import build_gold, check_gold
from quotelake.jobs.runs import Run
from quotelake.jobs.silver import build_silver
from quotelake.jobs.staging import load_staging
from quotelake.jobs.warehouse import load_warehouse, served_star
from quotelake.lake import Lake
from quotelake.plans.current import Current
from quotelake.quality.catalogue import AUDITS
from quotelake.settings.bands import (
    AcceptanceBand,
    ServiceLevel,
    load_acceptance_bands,
    load_service_levels,
)
from quotelake.sources.feeds import ExtractedOnce, Source, all_versions
from quotelake.sources.warehouses import Warehouse

OK = "ok"
FAILED = "failed"
SKIPPED = "skipped"

# (passed, row_count), where row_count is the number of rows in a layer or the number of failed checks.
StageOutcome = tuple[bool, int]


@dataclass(frozen=True)
class StageResult:
    """Result of one refresh stage. Skipped stages have no row count or duration."""

    stage_no: int
    stage: str
    status: str
    row_count: int | None = None
    seconds: float | None = None


@dataclass(frozen=True)
class Refresh:
    """Pipeline that refreshes a lake and warehouse from a single source.

    ``years`` limits which fact years are loaded into the warehouse. ``gate_on_conversion`` adds the yearly
    conversion bands to the gold checks. ``full`` also runs source acceptance checks before the daily
    stages, and the audits and warehouse indicator tests after them. Each table is fully extracted
    at most once per run.
    """

    lake: Lake
    source: Source
    warehouse: Warehouse
    years: Collection[int] | None = None
    gate_on_conversion: bool = False
    full: bool = False
    bands: Sequence[AcceptanceBand] = field(default_factory=load_acceptance_bands)
    levels: Sequence[ServiceLevel] = field(default_factory=load_service_levels)

    def run(self) -> list[StageResult]:
        """Run the stages and write a manifest. To recover from an interruption at any point, simply rerun.

        A stage that raises is recorded as failed before the exception propagates.
        """
        run = Run()
        stages = replace(self, source=ExtractedOnce(self.source))._stages()
        results = [
            StageResult(stage_no, name, SKIPPED)
            for stage_no, name in enumerate(stages, 1)
        ]
        try:
            for index, (name, stage) in enumerate(stages.items()):
                start_time = time.perf_counter()
                passed, row_count = False, None
                try:
                    passed, row_count = stage()
                finally:
                    seconds = time.perf_counter() - start_time
                    results[index] = StageResult(
                        index + 1, name, OK if passed else FAILED, row_count, seconds
                    )
                if not passed:
                    break
        finally:
            run.record(self.lake.manifests("reports", "refresh"), stages=results)
        return results

    def _stages(self) -> dict[str, Callable[[], StageOutcome]]:
        daily = {
            "staging": self._staging,
            "bronze": self._bronze,
            "silver": self._silver,
            "gold": self._gold,
            "gold_checks": self._gold_checks,
            "warehouse": self._warehouse,
        }
        if not self.full:
            return daily
        return {
            "source_checks": self._source_checks,
            **daily,
            "audits": self._audits,
            "indicators": self._indicators,
        }

    def _source_checks(self) -> StageOutcome:
        report = run_acceptance(
            self.lake, "source", Current(all_versions(self.source)), self.bands
        )
        return report.approved, sum(not check["ok"] for check in report.checks)

    def _staging(self) -> StageOutcome:
        return True, sum(
            load.staged_rows for load in load_staging(self.lake, self.source)
        )

    def _bronze(self) -> StageOutcome:
        loads = load_bronze(self.lake)
        return all(load.ok for load in loads), sum(load.bronze_ids for load in loads)

    def _silver(self) -> StageOutcome:
        report = build_silver(self.lake)
        return report.approved, sum(table.silver_rows for table in report.tables)

    def _gold(self) -> StageOutcome:
        return True, sum(
            partition.row_count for partition in build_gold(self.lake, self.levels)
        )

    def _gold_checks(self) -> StageOutcome:
        failed_count = check_gold(
            self.lake, self.bands if self.gate_on_conversion else ()
        ).failed_count
        return failed_count == 0, failed_count

    def _warehouse(self) -> StageOutcome:
        report = load_warehouse(self.lake, self.warehouse, self.years)
        return report.ok, sum(table.row_count for table in report.tables)

    def _audits(self) -> StageOutcome:
        return True, sum(
            run_audit(self.lake, name, self.lake.bronze_current()).count()
            for name in AUDITS
        )

    def _indicators(self) -> StageOutcome:
        star = served_star(self.lake, self.warehouse)
        run_evaluation(self.lake, star)
        report = run_indicator_tests(
            self.lake, star, Current(all_versions(self.source))
        )
        return report.ok, sum(not result["ok"] for result in report.verdicts)
