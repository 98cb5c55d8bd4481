"""Physical-plan checks: pushdown, pruning, broadcast of the catalog, no Python UDFs."""

import pytest
from pyspark.sql import functions as F

from cinerank.plans import evaluation, quality, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_file_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(reports.weekday_rating_counts(spark, sf001))
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file,ratings_1.txt)" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(reports.most_rated_titles(spark, sf001))
    assert "ReadSchema: struct<movie_id:int>" in plan


def test_catalog_join_is_broadcast(spark, sf001):
    plan = plan_text(reports.movie_rating_stats(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "job",
    [reports.most_rated_titles, reports.top_titles_per_star, reports.customer_activity_stats,
     evaluation.standin_prediction_density
     ],
)
def test_no_python_udf(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(reports.top_titles_per_star(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "WindowGroupLimit" in plan


def test_partitioned_export_prunes_partitions(spark, sf001):
    back = quality.export_enriched_partitioned(spark, sf001)
    plan = plan_text(back.where((F.col("source_file") == "ratings_2.txt") & (F.col("rated_year") == 2004)))
    assert "PartitionFilters: [isnotnull(source_file" in plan and "rated_year" in plan.split("PartitionFilters:")[1]
