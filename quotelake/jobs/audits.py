"""Report jobs: bronze data quality audits, star schema evaluation and indicator tests."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from quotelake.functions.columns import aliased_exprs
from quotelake.jobs.runs import Run, with_titles
from quotelake.lake import Lake
from quotelake.plans.current import Current
from quotelake.quality.catalogue import AUDITS, FINDINGS
from quotelake.quality.evaluation import INDICATORS, compare_indicators, evaluate_model
from quotelake.quality.findings import site_work_issues
from quotelake.quality.profile import stored_profile
from quotelake.sources.control import Record
from quotelake.sources.tables import LazyTables, Tables, collect_report


@dataclass(frozen=True)
class IndicatorReport:
    """The saved comparison, a pass/fail result per indicator, and whether all indicators match."""

    comparison: DataFrame
    verdicts: list[Record]
    ok: bool


def _evidence_table_name(finding_no: int) -> str:
    return f"evidence_{FINDINGS[finding_no].evidence.__name__}"


def run_audit(lake: Lake, name: str, current_tables: Current) -> DataFrame:
    """Run one of the :data:`AUDITS`, write its report to ``reports/audit_<name>`` and return its metrics.

    The report contains a metrics table, an evidence table per finding, and a Markdown summary that
    lists the silver rule for each finding.
    """
    run = Run()
    audit = AUDITS[name]
    folder = lake.report_folder(f"audit_{name}")
    builders = {"metrics": audit.metrics} | {
        _evidence_table_name(no): FINDINGS[no].evidence for no in audit.finding_numbers
    }
    with stored_profile(current_tables, *audit.children) as profiled_tables:
        folder.replace_all(
            LazyTables(builders, lambda table: builders[table](profiled_tables))
        )

    metrics_df = folder.read("metrics")
    results = with_titles(
        collect_report(metrics_df),
        "finding_no",
        {no: finding.title for no, finding in FINDINGS.items()},
    )
    for result in results:
        result.update(
            rule=FINDINGS[result["finding_no"]].rule,
            evidence=_evidence_table_name(result["finding_no"]),
        )
    (folder.root / f"summary-{run.id}.md").create_text(
        _format_summary(audit.title, results)
    )
    run.record(lake.manifests("reports", f"audit_{name}"), findings=results)
    return metrics_df


def run_site_audit(
    lake: Lake, measurements_df: DataFrame, installations_df: DataFrame
) -> DataFrame:
    """Audit site work records, which come from outside the quoting system, then save and return the evidence."""
    run = Run()
    folder = lake.report_folder("audit_site_work")
    folder.replace(
        "evidence_site_work", site_work_issues(measurements_df, installations_df)
    )
    evidence_df = folder.read("evidence_site_work")
    run.record(
        lake.manifests("reports", "audit_site_work"),
        evidence=collect_report(evidence_df),
    )
    return evidence_df


def _format_summary(title: str, results: list[Record]) -> str:
    lines = [
        f"# Quality audit: {title}",
        "",
        "| No. | Finding | Metric | Evidence | Silver rule |",
        "|---" * 5 + "|",
    ]
    lines += [
        "| {finding_no} | {title} | {metric_text} | `{evidence}` | {rule} |".format(
            **result
        )
        for result in results
    ]
    return "\n".join(lines) + "\n"


def run_evaluation(lake: Lake, star_tables: Tables) -> DataFrame:
    """Evaluate a materialized star schema, write the result to ``reports/model`` and return it."""
    run = Run()
    folder = lake.report_folder("model")
    folder.replace("evaluation", evaluate_model(star_tables))
    evaluation_df = folder.read("evaluation").select(
        "table_name", "measure", "fact_year", "amount"
    )
    run.record(
        lake.manifests("reports", "evaluation"), measures=collect_report(evaluation_df)
    )
    return evaluation_df


def run_indicator_tests(
    lake: Lake, star_tables: Tables, current_tables: Tables
) -> IndicatorReport:
    """Reconcile a materialized star schema's indicators with the source and write the result to ``reports/model``."""
    run = Run()
    folder = lake.report_folder("model")
    folder.replace("indicator_tests", compare_indicators(star_tables, current_tables))
    comparison_df = folder.read("indicator_tests")
    summary_df = comparison_df.groupBy("test_no").agg(
        *aliased_exprs(
            group_count="count(*)", differing_groups="count_if(NOT ok)", ok="every(ok)"
        )
    )
    default_results = {
        no: {"test_no": no, "group_count": 0, "differing_groups": 0, "ok": True}
        for no in INDICATORS
    }
    results_by_test = default_results | {
        result["test_no"]: result for result in collect_report(summary_df)
    }
    results = with_titles(results_by_test.values(), "test_no", INDICATORS)
    run.record(lake.manifests("reports", "indicator_tests"), verdicts=results)
    return IndicatorReport(
        comparison_df, results, ok=all(result["ok"] for result in results)
    )
