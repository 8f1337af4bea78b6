"""Board reports with their default reporting periods. Each query reads the lake or source export in ``folder``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake.lake import open_silver
from quotelake.reports import estimates, finance, lineage, sales, win_score
from quotelake.settings.bands import load_service_levels
from quotelake.sources.location import Location, new_scratch_location
from quotelake.sources.table_folder import TableFolder

REVIEW_YEAR = 2026
TRAINING_CUTOFF = datetime(2025, 1, 1)


def _years_up_to(year: int, count: int = 3) -> range:
    return range(year - count + 1, year + 1)


def _to_single_segment(report: DataFrame, key: str) -> DataFrame:
    return report.drop("cut_name").withColumnRenamed("member_key", key)


def sold_by_period_and_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales per week, month and year, overall and per seller, channel and partner."""
    return sales.sales_by_period(open_silver(spark, folder))


def sold_by_period_and_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales per week, month and year for each canonical customer."""
    return _to_single_segment(
        sales.sales_by_period(open_silver(spark, folder), ["customer"]), "customer_key"
    )


def top_partners(
    spark: SparkSession, folder: str, year: int = REVIEW_YEAR
) -> DataFrame:
    """Return the top 12 registered partners by net sales across the given year and the previous one."""
    return sales.top_partners(open_silver(spark, folder), _years_up_to(year, 2))


def top_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return each year's top 10 sellers, customers, channels and partners by sale count."""
    return sales.top_by_volume(open_silver(spark, folder))


def monthly_review(
    spark: SparkSession, folder: str, year: int = REVIEW_YEAR, month: int = 8
) -> DataFrame:
    """Compare a month's sales (August by default) with the same month of the previous two years."""
    return sales.sales_for_month(open_silver(spark, folder), _years_up_to(year), month)


def annual_review(
    spark: SparkSession, folder: str, year: int = REVIEW_YEAR - 1
) -> DataFrame:
    """Return sales, net and cost margins, and fees for three completed years."""
    return sales.sales_for_years(open_silver(spark, folder), _years_up_to(year))


def year_to_date_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each year's year-to-date sales with the same period of the previous two years."""
    return sales.year_to_date(open_silver(spark, folder))


def daily_sales_vs_prior_years(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily sales with the same day one and two years earlier, and add a running total."""
    return sales.daily_vs_prior_years(open_silver(spark, folder))


def commissions_by_competence(spark: SparkSession, folder: str) -> DataFrame:
    """Sum assessed and paid commission by accrual month and type."""
    return finance.commissions_by_competence(open_silver(spark, folder))


def commissions_by_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Sum commission by accrual month and type, per unit, seller, channel and partner of the related quote."""
    return finance.commissions_by_cut(open_silver(spark, folder))


def receivables_by_due_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sum amounts due, received and overdue by due month and payment method."""
    return finance.receivables(open_silver(spark, folder))


def category_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Return quoted value, sold value and margin over cost by category, room and year."""
    return finance.category_margins(open_silver(spark, folder))


def renegotiation_by_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each quote's net value revisions from the ordered audit log."""
    return finance.renegotiations(open_silver(spark, folder))


def quote_revision_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each quote to the root of its revision chain."""
    return lineage.revision_roots(open_silver(spark, folder))


def customer_referral_value(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate referred customers and their sales per root referrer."""
    return lineage.referral_value(open_silver(spark, folder))


def approx_ticket_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and 90th percentile ticket size, per year and overall."""
    return estimates.estimate_ticket_percentiles(open_silver(spark, folder))


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each channel's distinct customer count, per year and overall."""
    return estimates.estimate_distinct_customers(open_silver(spark, folder))


def quote_win_score(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = TRAINING_CUTOFF,
    scores: str | None = None,
) -> DataFrame:
    """Train on older closed quotes, predict win probabilities for newer ones and write them to the ``scores`` folder."""
    target = (
        Location(spark, scores) if scores else new_scratch_location(spark, "scores")
    )
    return win_score.publish_scores(open_silver(spark, folder), cutoff, target).read(
        "scores"
    )


def win_score_quality(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = TRAINING_CUTOFF,
    scores: str | None = None,
) -> DataFrame:
    """Evaluate how well win scores rank closed quotes. Scores are read from ``scores``, or computed if it is omitted."""
    scores_df = (
        TableFolder(Location(spark, scores)).read("scores")
        if scores
        else quote_win_score(spark, folder, cutoff)
    )
    return win_score.evaluate_scores(scores_df)
