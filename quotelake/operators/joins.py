"""Parent-child joins that handle skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.columns import aliased_exprs
from quotelake.operators.sieves import split_by_key_membership

# Maximum number of keys to broadcast (tens of megabytes).
MAX_BROADCAST_KEYS = 1_000_000

# A key with more rows than this is hot, and is split into salt buckets of about this size.
ROWS_PER_SALT = 100_000

# Smaller tables fit easily in one task, so hot key detection is skipped for them.
LEAST_BYTES_TO_SALT = 8 * 2**20


def lookup(
    rows: DataFrame, parents: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` many-to-one to ``parents`` on the shared column ``key``.

    Spark broadcasts the parents if they are small enough. Otherwise it shuffles, and adaptive query
    execution (AQE) splits skewed partitions, but only if both sides come directly from a shuffle.
    Parents that were just grouped or deduplicated by this key would reuse their partitioning and
    disable that optimization, so the key is rewritten as an equivalent expression to force a shuffle.
    """
    return rows.join(
        parents.withColumn(key, F.expr(f"greatest({key}, {key})")), key, how
    )


def salted_lookup(
    rows: DataFrame,
    parents: DataFrame,
    key: str,
    frequency_source: DataFrame,
    how: str = "inner",
    spread: str = "id",
    weight: str = "1",
) -> DataFrame:
    """Run a :func:`lookup` between two large tables, salting the hot keys.

    Rows with a hot key are salted by the column ``spread``, and only their parents are replicated, once
    per salt. Rows with a null key never match, so each gets its own salt. This works regardless of the
    session configuration, and leaves only minor skew to AQE.

    Key frequencies are estimated from ``frequency_source``, which should be cheap to scan and have about
    the same key counts as ``rows`` when each of its rows is weighted by ``weight``. It affects only the
    partitioning, never the result.
    """
    if _estimated_bytes(frequency_source) < LEAST_BYTES_TO_SALT:
        return lookup(rows, parents, key, how)
    salt_counts = F.broadcast(_find_hot_keys(frequency_source, key, weight))
    salted_rows = rows.join(salt_counts, key, "left").withColumn(
        "_salt",
        F.expr(
            f"IF({key} IS NULL, hash({spread}), pmod(hash({spread}), coalesce(_salts, 1)))"
        ),
    )
    replicated_parents = parents.join(salt_counts, key, "left").withColumn(
        "_salt", F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    )
    return (
        salted_rows.drop("_salts")
        .join(replicated_parents.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(frequency_source: DataFrame, key: str, weight: str) -> DataFrame:
    """Return the keys that exceed one salt bucket, with the number of salts each needs.

    The bucket size is at least ``1 / MAX_BROADCAST_KEYS`` of all rows, so the hot keys fit the broadcast limit.
    """
    bucket_size = frequency_source.selectExpr(
        f"greatest({ROWS_PER_SALT}, sum({weight}) / {MAX_BROADCAST_KEYS})"
    ).scalar()
    key_counts = (
        frequency_source.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(*aliased_exprs(_rows=f"sum({weight})"))
    )
    return key_counts.select(
        key, F.ceil(F.col("_rows") / bucket_size).cast("int").alias("_salts")
    ).filter("_salts > 1")


def _estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is the size of its files."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def size_aware_lookup(
    rows: DataFrame, parents: DataFrame, key: str, max_parents: int, how: str = "inner"
) -> DataFrame:
    """Run a :func:`lookup` against a narrow ``parents`` table known to have at most ``max_parents`` rows.

    Uses a broadcast join within the broadcast limit, and a shuffle join above it.
    """
    return lookup(
        rows,
        F.broadcast(parents) if max_parents <= MAX_BROADCAST_KEYS else parents,
        key,
        how,
    )


def keep_keys(rows: DataFrame, keys: DataFrame, most_keys: int) -> DataFrame:
    """Semi-join ``rows`` to ``keys``, a single-column DataFrame known to have at most ``most_keys`` rows."""
    [key] = keys.columns
    if most_keys > MAX_BROADCAST_KEYS:
        rows, _ = split_by_key_membership(rows, keys)
    return size_aware_lookup(rows, keys, key, most_keys, "left_semi")


def drop_keys(rows: DataFrame, keys: DataFrame, most_keys: int) -> DataFrame:
    """Anti-join ``rows`` to ``keys``. As in :func:`keep_keys`, definite non-matches are not shuffled."""
    [key] = keys.columns
    if most_keys <= MAX_BROADCAST_KEYS:
        return size_aware_lookup(rows, keys, key, most_keys, "left_anti")
    candidates, unmatched = split_by_key_membership(rows, keys)
    return unmatched.unionByName(
        size_aware_lookup(candidates, keys, key, most_keys, "left_anti")
    )


def with_child_aggregates(
    parents: DataFrame, children: DataFrame, foreign_key: str, **aggregates: str
) -> DataFrame:
    """Add aggregates over each parent's children; they are null for a parent with no children.

    ``foreign_key`` is the child column that references the parent's ``id``. Children are partially
    aggregated in each task and then reduced to one row per parent, so the join itself is not skewed.
    """
    return parents.join(
        children.groupBy(*aliased_exprs(id=foreign_key)).agg(
            *aliased_exprs(**aggregates)
        ),
        "id",
        "left",
    )


def with_child_count(
    parents: DataFrame, children: DataFrame, foreign_key: str, column: str
) -> DataFrame:
    """Add each parent's child count as ``column``, defaulting to 0."""
    with_counts = with_child_aggregates(
        parents, children, foreign_key, **{column: "count(*)"}
    )
    return with_counts.withColumn(column, F.expr(f"coalesce({column}, 0)"))
