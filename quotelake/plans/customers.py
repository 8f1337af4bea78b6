"""Customer identity resolution and address enrichment. Each function adds columns and keeps every row."""

from pyspark.sql import DataFrame

from quotelake.functions.columns import aliased_exprs
from quotelake.operators.joins import salted_lookup
from quotelake.operators.versions import first_per_key


def with_canonical_id(customers: DataFrame) -> DataFrame:
    """Point all records with the same ``normalized_name`` to the smallest id among them.

    Names are grouped and joined back, since a window would put a walk-in name's records in one task.
    Only shared names take part in the join.
    """
    duplicate_names = (
        customers.groupBy("normalized_name")
        .agg(*aliased_exprs(first_id="min(id)", record_count="count(*)"))
        .filter("record_count > 1")
        .drop("record_count")
    )
    return salted_lookup(
        customers, duplicate_names, "normalized_name", customers, "left"
    ).selectExpr(
        *customers.columns,
        "coalesce(first_id, id) AS canonical_id",
        "coalesce(first_id, id) <> id AS is_duplicate"
    )


def with_main_address(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add location columns from the main address, falling back to the oldest, and flag missing districts."""
    main_addresses = first_per_key(addresses, ["customer_id"], "is_main DESC, id")
    locations = main_addresses.selectExpr(
        "customer_id AS id", "district", "city", "state_code"
    )
    return customers.join(locations, "id", "left").selectExpr(
        "*", "district IS NULL AS lacks_district"
    )
