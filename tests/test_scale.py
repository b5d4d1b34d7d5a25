"""Scalability tests: skew handling, scan counts, and avoiding single-partition bottlenecks."""

import re

import pytest
from pyspark.sql import functions as F

from demand_signals.operators import joins, merging
from demand_signals.operators.merging import ProductLookups
from demand_signals.operators.repeats import deduplicate
from demand_signals.plans import (
    health,
    health_sql,
    market,
    preparation,
    preparation_sql,
    revisions,
    revisions_sql,
    themes,
    trends,
    trends_sql,
)
from demand_signals.sources.inputs import read_stream
from tests.awkward import edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    append_parquet_files,
    get_executed_plan,
    collect_rows,
)


@pytest.fixture
def nothing_is_small(settings, monkeypatch):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)


@pytest.fixture
def skewed_facts(spark):
    """Return a skewed fact table in which half of the rows are exact duplicates with key 0."""
    return spark.range(0, 6000, numPartitions=40).selectExpr(
        "IF(id % 2 = 0, 0, nullif(id % 101, 100)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed_facts, table, nothing_is_small, how):
    labels = [
        (0, "hot"),
        (0, "hot again"),
        (1, "cold"),
        (None, "lost"),
        (999, "unused"),
    ]
    lookup_df = table("key bigint, label string", *labels)
    salted_df = joins.salted_join(
        skewed_facts, lookup_df, ["key"], how, rows_per_task=100
    )
    assert_rows(salted_df, collect_rows(skewed_facts.join(lookup_df, "key", how)))


def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed_facts, nothing_is_small
):
    joined_df = joins.salted_join(
        skewed_facts, spark.range(101).toDF("key"), ["key"], rows_per_task=100
    )
    hot_key_df = joined_df.select("key", F.spark_partition_id().alias("task")).filter(
        "key = 0"
    )
    assert (
        max(row["count"] for row in hot_key_df.groupBy("task").count().collect()) < 1200
    )


def test_aqe_splits_skewed_theme_partition_in_lookup_join(
    spark, nothing_is_small, settings
):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    products_df = spark.range(0, 40_000, numPartitions=10)
    lookups = ProductLookups(
        products_df.selectExpr("id AS product_id", "'A' AS vendor"),
        products_df.selectExpr(
            "id AS product_id", "IF(id % 4 = 0, id % 97, 0) AS theme_id"
        ),
        spark.range(97).selectExpr("id AS theme_id", "string(id) AS theme_name"),
    )
    assert "skew=true" in get_executed_plan(lookups.labels())


def test_row_loss_salts_theme_join_when_lookup_is_large(
    spark, awkward_dir, nothing_is_small
):
    counts_df = health.row_loss(spark, awkward_dir)
    assert re.search(
        r"hashpartitioning\(theme_id#\d+L, _salt", get_executed_plan(counts_df)
    )
    assert_matches_sql(counts_df, health_sql.ROW_LOSS, awkward_dir)


def test_stream_partially_deduplicates_before_shuffle(spark, tmp_path):
    data_dir = append_parquet_files(
        tmp_path, social_posts=[(1, "1/2/2024", 5), (None, None, None)] * 25_000
    )
    deduped_df = deduplicate(
        read_stream(spark, data_dir, "social_posts", files_per_batch=1)
    )
    query = (
        deduped_df.writeStream.format("noop")
        .trigger(availableNow=True)
        .start(checkpointLocation=f"{data_dir}/log")
    )
    query.awaitTermination()
    assert query.lastProgress.sink.numOutputRows == 2
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 100
    )


def test_lookup_is_broadcast_only_below_size_threshold(
    skewed_facts, table, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    for text, is_salted in (("short", False), ("long" * 300, True)):
        lookup = joins.Lookup.of(table("key bigint, label string", (0, text)))
        assert (
            "_salt" in get_executed_plan(lookup.join(skewed_facts, ["key"]))
        ) == is_salted


def test_jobs_match_sql_with_broadcast_disabled(spark, awkward_dir, nothing_is_small):
    assert_matches_sql(
        preparation.merge_sales(spark, awkward_dir),
        preparation_sql.MERGED_SALES,
        awkward_dir,
    )
    assert_matches_sql(
        preparation.clean_sales(spark, awkward_dir),
        preparation_sql.CLEAN_SALES,
        awkward_dir,
    )
    assert_matches_sql(
        trends.align_signals(spark, awkward_dir),
        trends_sql.ALIGNED_SIGNALS,
        awkward_dir,
    )
    refreshed_df = revisions.refresh_theme_sales(spark, awkward_dir)
    assert_matches_sql(
        refreshed_df, revisions_sql.THEME_SALES_BEFORE_AND_AFTER, awkward_dir
    )


@pytest.mark.parametrize(
    "query",
    [
        market.client_share,
        market.close_competitors,
        market.client_theme_positioning,
        themes.emerging_theme_history,
        themes.top_theme_shares,
        trends.product_moving_trend,
        trends.seasonal_decompose,
        trends.trend_flow,
        health.variable_summary,
        health.health_summary,
        health.imputation_audit,
    ],
)
def test_query_at_scale_scans_each_table_once_without_python_udfs(
    spark, small_dir, nothing_is_small, query
):
    plan = get_executed_plan(query(spark, small_dir))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert sum("system_calendar_key_n" in columns for columns in scans) == 1
    assert sum("search_date" in columns for columns in scans) <= 1
    assert sum("published_date" in columns for columns in scans) <= 1
    assert not re.search("Broadcast|CartesianProduct|EvalPython", plan)
    single_partition_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert all(
        "Aggregate(key" in node and "partial_" in node
        for node in single_partition_inputs
    )


@pytest.mark.parametrize("query", [trends.seasonal_decompose, trends.best_lag])
@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_time_series_query_scans_sales_once_and_partitions_by_theme_once(
    spark, small_dir, monkeypatch, query, broadcast_bytes
):
    prior_plans, checkpoint = [], merging.checkpoint
    monkeypatch.setattr(
        merging,
        "checkpoint",
        lambda df: prior_plans.append(get_executed_plan(df)) or checkpoint(df),
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    plan = get_executed_plan(query(spark, small_dir))
    assert (
        "".join([plan, *prior_plans]).count("FileScan parquet [system_calendar_key_n")
        == 1
    )
    assert re.fullmatch(
        r"Exchange hashpartitioning\(theme_name#\d+, \d+\)",
        re.search(r"\bExchange [^)]*\)", plan)[0],
    )
    assert "month_end" not in "".join(re.findall(r"Exchange [^)]*", plan))


def test_sales_are_shuffled_once_when_labels_exceed_broadcast_threshold(
    spark, awkward_dir, nothing_is_small
):
    decomposed_df = trends.seasonal_decompose(spark, awkward_dir)
    shuffles = re.findall(
        r"Exchange hashpartitioning\((product_id[^)]*)",
        get_executed_plan(decomposed_df),
    )
    assert all("theme_id" in keys for keys in shuffles if "sale_date" in keys)
    assert_matches_sql(decomposed_df, trends_sql.SEASONAL_DECOMPOSITION, awkward_dir)


def test_sales_join_avoids_sort_when_labels_exceed_broadcast_threshold(
    spark, awkward_dir, nothing_is_small
):
    strengths_df = trends.seasonality_strength(spark, awkward_dir)
    plan_above_sales_scan = get_executed_plan(strengths_df).partition(
        "FileScan parquet [system_calendar_key_n"
    )[0]
    assert re.findall(r"\w+Join .*|\bSort .*", plan_above_sales_scan)[-1].endswith(
        "Inner, BuildRight"
    )
    assert_matches_sql(strengths_df, trends_sql.SEASONALITY_STRENGTH, awkward_dir)


def test_vendor_fan_out_does_not_inflate_seasonality_label_lookup(
    spark, tmp_path, monkeypatch
):
    tables = edge_case_tables()
    vendors = [
        (row[0], f"vendor {number}")
        for row in tables["product_vendors"]
        for number in range(200)
    ]
    data_dir = append_parquet_files(tmp_path, **tables | {"product_vendors": vendors})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100 * len(tables["product_themes"]))
    strengths_df = trends.seasonality_strength(spark, data_dir)
    assert "system_calendar_key_n" not in get_executed_plan(strengths_df)
    assert_matches_sql(strengths_df, trends_sql.SEASONALITY_STRENGTH, data_dir)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_executed_plan(themes.themes_per_platform(spark, small_dir))
    assert "PushedFilters: [IsNotNull(platform)" in plan
    assert (
        "ReadSchema: struct<search_date:string,platform:string,claim_id:bigint>" in plan
    )
