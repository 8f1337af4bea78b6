"""Reports that traverse parent-child hierarchies: quote revisions and customer referrals."""

from pyspark.sql import DataFrame

from quotelake.domain import IS_WON
from quotelake.functions.columns import aliased_exprs
from quotelake.functions.numbers import total
from quotelake.operators.chains import trace_roots
from quotelake.operators.joins import salted_lookup, with_child_aggregates
from quotelake.plans.silver import Silver
from quotelake.reports.cuts import quotes_in_scope


def revision_roots(silver: Silver) -> DataFrame:
    """Return each quote's root quote, revision depth and revision tree size, so a deal can be counted once.

    A quote whose revision chain contains a cycle has no root and is flagged as circular.
    """
    quotes = silver.quotes().select("id", "revises_id")
    revisions = trace_roots(quotes, "revises_id")
    quotes_with_root = quotes.join(
        revisions.selectExpr("*", "true AS is_revision"), "id", "left"
    ).selectExpr(
        "id",
        "IF(is_revision, root_id, id) AS root_id",
        "IF(is_revision, depth, 0) AS depth",
    )
    revision_counts = revisions.groupBy("root_id").agg(
        *aliased_exprs(revisions="count(*)")
    )
    return salted_lookup(
        quotes_with_root, revision_counts, "root_id", revisions, "left"
    ).selectExpr(
        "id AS quote_id",
        "root_id AS original_id",
        "depth AS revision_depth",
        "IF(root_id IS NULL, NULL, coalesce(revisions, 0) + 1) AS family_size",
        "root_id IS NULL AS is_circular",
    )


def referral_value(silver: Silver) -> DataFrame:
    """Aggregate directly and indirectly referred customers and their sales per root referrer.

    The root referrer's own purchases and customers in a referral cycle are excluded.
    """
    referrals = trace_roots(
        silver.named_customers().select("id", "referrer_id"), "referrer_id"
    )
    sales = quotes_in_scope(silver).filter(IS_WON)
    referral_sales = with_child_aggregates(
        referrals.filter("root_id IS NOT NULL"),
        sales,
        "customer_id",
        sales="count(*)",
        net="sum(net)",
    )
    return referral_sales.groupBy("root_id").agg(
        *aliased_exprs(
            direct_count="count_if(depth = 1)",
            descendant_count="count(*)",
            longest_chain="max(depth)",
            sale_count="coalesce(sum(sales), 0)",
            net_total=total("net"),
        )
    )
