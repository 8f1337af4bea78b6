"""Data quality findings and checks. Each query reads the lake or source export in ``folder``."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.lake import Lake, open_current, open_silver, open_star, open_versions
from quotelake.quality import findings, gold_checks
from quotelake.quality.acceptance import run_family_checks
from quotelake.quality.constraints import MASTER_DATA_CONSTRAINTS, check_constraints
from quotelake.quality.late_versions import audit_late_versions
from quotelake.settings.bands import load_acceptance_bands


def funnel_portrait(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize outcomes, conversion rate, value and zero-value quotes per registration year."""
    return findings.funnel_portrait(open_current(spark, folder))


def finding_sentinel_close(spark: SparkSession, folder: str) -> DataFrame:
    """Count closed quotes whose closing time is the 1900 sentinel value, per phase."""
    return findings.sentinel_closes(open_current(spark, folder))


def finding_early_close(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 quotes whose closing time precedes their registration by the most."""
    return findings.earliest_closes(open_current(spark, folder))


def finding_header_vs_items(spark: SparkSession, folder: str) -> DataFrame:
    """Count mismatches between header and item totals per year, and those explained by cancelled items."""
    return findings.header_vs_items(open_current(spark, folder))


def finding_spelling_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 most duplicated customer names with all their spelling variants."""
    return findings.spelling_duplicates(open_current(spark, folder))


def finding_address_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing postcodes and districts per address type."""
    return findings.address_gaps(open_current(spark, folder))


def finding_free_text_partner(spark: SparkSession, folder: str) -> DataFrame:
    """Report quotes with a free-text partner name, per channel."""
    return findings.free_text_partners(open_current(spark, folder))


def finding_no_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of quotes without any follow-up, for sellers with at least 100 quotes."""
    return findings.missing_follow_ups(open_current(spark, folder))


def finding_out_of_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Count active and cancelled quotes per type."""
    return findings.out_of_scope(open_current(spark, folder))


def finding_phase_vs_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often a header's phase and closing time match its phase history."""
    return findings.phase_vs_trail(open_current(spark, folder))


def finding_won_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report sales missing work stages, a receipt or a commission, per year."""
    return findings.won_gaps(open_current(spark, folder))


def finding_commission_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Report commissions whose rate differs from the agreed rate, per type."""
    return findings.commission_rates(open_current(spark, folder))


def finding_overdue_instalments(spark: SparkSession, folder: str) -> DataFrame:
    """Report instalments that are overdue or were paid late, per due year."""
    return findings.overdue_instalments(open_current(spark, folder))


def finding_money_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Report monetary changes stored as text in the audit log, per field."""
    return findings.money_as_text(open_current(spark, folder))


def _run_acceptance_checks(spark: SparkSession, folder: str, family: str) -> DataFrame:
    return run_family_checks(
        open_current(spark, folder), family, load_acceptance_bands()
    ).drop("family")


def source_volume_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check yearly quote volumes, team size and table totals against their acceptance bands."""
    return _run_acceptance_checks(spark, folder, "volume")


def source_funnel_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check yearly conversion rate, open share, channel mix and seasonality against their acceptance bands."""
    return _run_acceptance_checks(spark, folder, "funnel")


def source_value_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check exact ticket percentiles, discount, fees, closing times and recurrence against their acceptance bands."""
    return _run_acceptance_checks(spark, folder, "value").drop("check_year")


def source_dirt_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check the rates of known data quality defects against their acceptance bands."""
    return _run_acceptance_checks(spark, folder, "dirt").drop("check_year")


def source_integrity_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check totals, missing child rows and header/phase history mismatches against their acceptance bands."""
    return _run_acceptance_checks(spark, folder, "integrity").drop("check_year")


def declared_constraint_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Report violations of the source's foreign key, allowed-value and uniqueness constraints."""
    return check_constraints(open_current(spark, folder))


def master_data_constraint_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check master data foreign keys, allowed values and unique codes, plus other foreign keys referencing it."""
    return check_constraints(open_current(spark, folder), MASTER_DATA_CONSTRAINTS)


def late_version_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the versions a watermark-based extract would skip, per table and load. Requires a source export."""
    if Lake(spark, folder).has("bronze"):
        raise ValueError(
            "a lake never received the versions that were skipped; audit an export of the source"
        )
    return audit_late_versions(open_versions(spark, folder))


def gold_conversion_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check the star schema's yearly conversion rate against the business plan's acceptance bands."""
    return gold_checks.check_conversion(
        open_star(spark, folder), load_acceptance_bands()
    )


def funnel_position_vs_current(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the latest funnel position from the phase history with the one from the quote headers."""
    return gold_checks.compare_funnel_to_headers(open_silver(spark, folder))
