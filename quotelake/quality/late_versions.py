"""Detect late-arriving row versions that watermark-based incremental loads miss.

The source assigns a row version at write time, but the row only becomes visible on commit. If a
load advances the watermark past that version in between, no later incremental load will read it.
"""

from pyspark.sql import DataFrame

from quotelake.functions.columns import map_codes, aliased_exprs
from quotelake.sources.location import materialize
from quotelake.sources.tables import Tables, create_literal_df, stack_tables, union_all

_LOAD_KEYS = ["table_no", "loaded_at"]
_IS_LATE = "row_version <= mark_before"


def audit_late_versions(versions: Tables) -> DataFrame:
    """Count total, late and lost versions per table and load. Late versions are at or below the previous watermark.

    A late version is lost if it is the highest for its id, because no later change supersedes it.
    """
    table_names = dict(enumerate(versions))
    all_versions = union_all(
        versions[name].selectExpr(
            f"{table_no} AS table_no", "id", "row_version", "loaded_at"
        )
        for table_no, name in table_names.items()
    )
    prior_loads_window = "PARTITION BY table_no ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    loads = all_versions.groupBy(*_LOAD_KEYS).agg(
        *aliased_exprs(highest="max(row_version)")
    )
    # The initial full load holds most rows. Materializing lets Spark broadcast the watermarks and avoid a skewed shuffle.
    watermarks = materialize(
        loads.selectExpr(
            *_LOAD_KEYS, f"max(highest) OVER ({prior_loads_window}) AS mark_before"
        ),
        "marks",
    )

    load_counts = (
        all_versions.distinct()
        .join(watermarks, _LOAD_KEYS)
        .groupBy(*_LOAD_KEYS, "mark_before")
        .agg(
            *aliased_exprs(
                version_count="count(*)", late_versions=f"count_if({_IS_LATE})"
            )
        )
    )
    lost_counts = (
        all_versions.groupBy("table_no", "id")
        .agg(
            *aliased_exprs(
                loaded_at="max_by(loaded_at, row_version)",
                row_version="max(row_version)",
            )
        )
        .join(watermarks, _LOAD_KEYS)
        .filter(_IS_LATE)
        .groupBy(*_LOAD_KEYS)
        .count()
    )
    return load_counts.join(lost_counts, _LOAD_KEYS, "left").selectExpr(
        f"{map_codes('table_no', table_names)} AS table_name",
        *(
            "loaded_at",
            "version_count",
            "mark_before",
            "late_versions",
            "coalesce(count, 0) AS lost_versions",
        ),
    )


def _group_versions_by_block(mirror: Tables, prefix: str) -> DataFrame:
    """Pack each block of 32 consecutive ids into an id bitmap and a version array to reduce shuffle and sort cost."""
    stacked = stack_tables(
        mirror,
        "shiftright(id, 5) AS block",
        "CAST(id & 31 AS INT) AS place",
        "row_version",
    )
    version_exprs = ", ".join(
        f"max(row_version) FILTER (WHERE place = {offset})" for offset in range(32)
    )
    return stacked.groupBy("table_name", "block").agg(
        *aliased_exprs(
            **{
                f"{prefix}_ids": "bit_or(shiftleft(1L, place))",
                f"{prefix}_versions": f"array({version_exprs})",
            }
        )
    )


def compare_mirrors(before: Tables, after: Tables) -> DataFrame:
    """Compare a mirror before and after a full reload, counting added ids and changed versions per table."""
    old = _group_versions_by_block(before, "old")
    new = _group_versions_by_block(after, "new")
    diff_counts = (
        old.join(new, ["table_name", "block"], "full")
        .selectExpr("*", "explode(sequence(0, 31)) AS place")
        .filter("getbit(old_ids, place) = 1 OR getbit(new_ids, place) = 1")
        .selectExpr(
            "table_name",
            "old_versions[place] AS old_version",
            "new_versions[place] AS new_version",
        )
        .groupBy("table_name")
        .agg(
            *aliased_exprs(
                rows_before="count(old_version)",
                rows_after="count(new_version)",
                ids_added="count_if(old_version IS NULL)",
                ids_refreshed="count_if(old_version <> new_version)",
            )
        )
    )
    table_names = create_literal_df(
        new.sparkSession, [[name] for name in after], "table_name string"
    )
    return table_names.join(diff_counts, "table_name", "left").fillna(0)
