"""Test physical plan properties that matter at scale but are not apparent on small tables."""

import re

import pytest

from quotelake.lake import open_silver
from quotelake.operators import chains, joins
from quotelake.operators.ordering import with_range_slices
from quotelake.plain_sql import PlainSql
from quotelake.plans.customers import with_canonical_id
from quotelake.plans.facts import fact_follow_ups
from quotelake.query_index import discover_queries
from quotelake.session import tune_shuffle_partitions
from tests.support.comparison import assert_same_rows, get_physical_plan, run_sql

QUERIES = discover_queries()


def get_executed_plan(df):
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@pytest.fixture
def as_if_large(settings):
    """Simulate large tables by disabling automatic broadcast joins and lowering the AQE skew join thresholds."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


def test_hot_parent_key_triggers_skew_join(spark, odd_export, as_if_large):
    assert "SortMergeJoin(skew=true)" in get_executed_plan(
        fact_follow_ups(open_silver(spark, odd_export))
    )


def test_frequent_customer_name_triggers_skew_join(spark, as_if_large):
    customers_df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 'walk-in', string(id)) AS normalized_name"
    )
    assert "SortMergeJoin(skew=true)" in get_executed_plan(
        with_canonical_id(customers_df)
    )


@pytest.fixture
def salting_early(monkeypatch):
    monkeypatch.setattr(joins, "LEAST_BYTES_TO_SALT", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)


def test_salting_balances_partitions_without_aqe(
    spark, settings, as_if_large, salting_early
):
    settings({"spark.sql.adaptive.enabled": "false"})
    child_df = spark.range(8000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 1 THEN id END AS key"
    )
    parent_df = spark.range(7000).selectExpr("id AS key", "true AS has_parent")
    joined_df = joins.salted_lookup(child_df, parent_df, "key", child_df, "left")
    joined_pdf = joined_df.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert sorted(joined_pdf.id) == list(range(8000))
    assert joined_pdf.has_parent.isna().sum() == 501
    assert joined_pdf.task.value_counts().max() < 1500


@pytest.mark.parametrize(
    "name",
    [
        *(
            "silver_customers",
            "fact_quotes",
            "fact_instalments",
            "fact_commissions",
            "category_margins",
        ),
        *(
            "commissions_by_cut",
            "finding_commission_rate",
            "quote_revision_roots",
            "sold_by_period_and_customer",
        ),
    ],
)
def test_salting_preserves_query_results(spark, odd_export, salting_early, name):
    result = QUERIES[name](spark, odd_export)
    assert "_salt" in get_physical_plan(result)
    assert_same_rows(result.toArrow(), run_sql(PlainSql().statement(name), odd_export))


def compute_skew_ratio(df):
    partition_ids = df.selectExpr("*", "spark_partition_id() AS task").toPandas().task
    return partition_ids.value_counts().max() / (
        len(partition_ids)
        / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def test_null_join_keys_are_distributed_across_partitions(
    spark, settings, as_if_large, salting_early
):
    settings({"spark.sql.adaptive.enabled": "false"})
    child_df = spark.range(8000).selectExpr("id", "IF(id % 2 = 0, id, NULL) AS key")
    joined_df = joins.salted_lookup(
        child_df,
        spark.range(8000).selectExpr("id AS key", "1 AS x"),
        "key",
        child_df,
        "left",
    )
    assert compute_skew_ratio(joined_df) < 2


def test_all_hot_keys_are_salted_regardless_of_key_count(
    spark, settings, as_if_large, salting_early
):
    settings({"spark.sql.adaptive.enabled": "false"})
    child_df = spark.range(20_000).selectExpr("id", "id % 200 AS key")
    joined_df = joins.salted_lookup(
        child_df, spark.range(200).toDF("key"), "key", child_df
    )
    joined_pdf = joined_df.selectExpr("key", "spark_partition_id() AS task").toPandas()
    assert joined_pdf.groupby("key").task.nunique().min() > 1


def test_trace_roots_avoids_skew_when_nodes_share_a_root(
    spark, settings, as_if_large, monkeypatch
):
    settings({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(joins, "LEAST_BYTES_TO_SALT", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    skew_ratios = []

    def lookup_and_record_skew(*args):
        joined_df = joins.salted_lookup(*args)
        skew_ratios.append(compute_skew_ratio(joined_df))
        return joined_df

    monkeypatch.setattr(chains, "salted_lookup", lookup_and_record_skew)
    tree_df = spark.range(10_000).selectExpr(
        "id", "CASE WHEN id > 500 THEN id % 500 + 1 WHEN id > 0 THEN 0 END AS link"
    )
    depth_counts_df = (
        chains.trace_roots(tree_df, "link")
        .where("root_id = 0")
        .groupBy("depth")
        .count()
    )
    assert dict(depth_counts_df.collect()) == {1: 500, 2: 9_499}
    assert len(skew_ratios) == 3 and max(skew_ratios) < 2


def test_range_partitioning_balances_hot_key_with_identical_timestamps(
    spark, as_if_large
):
    df = spark.range(8000).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS key", "0 AS instant"
    )
    slice_sizes_df = (
        with_range_slices(df, "key", ["instant", "id"])
        .groupBy("key", "slice_no")
        .count()
    )
    assert slice_sizes_df.selectExpr("max(count)").first()[0] < 2000


def test_versions_are_deduplicated_before_shuffle_and_columns_are_pruned(
    spark, odd_export, as_if_large
):
    plan = get_physical_plan(QUERIES["finding_out_of_scope"](spark, odd_export))
    assert re.search(
        r"Exchange hashpartitioning\(id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert (
        "ReadSchema: struct<id:bigint,quote_type:smallint,cancelled_at:timestamp_ntz,row_version:bigint>"
        in plan
    )


def test_initial_shuffle_partitions_scale_with_input_size(spark):
    session = spark.newSession()
    config_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    tune_shuffle_partitions(session, 2**20)
    assert session.conf.get(config_key, None) is None
    tune_shuffle_partitions(session, 2**40)
    assert session.conf.get(config_key) == "32768"


def test_unused_rollups_are_not_read(spark, odd_export):
    tables = {
        file.rsplit("/", 1)[1]
        for file in QUERIES["fact_quotes"](spark, odd_export).inputFiles()
    }
    assert tables == {
        "quote_headers.parquet",
        "quote_phases.parquet",
        "customer_records.parquet",
    }
