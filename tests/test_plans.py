"""Physical plans: pruning, pushdown, per-partition limits and where Python runs."""

from __future__ import annotations

import re

import pytest

from quarry.plans import (forecast, incident_intake, incident_stats, incidents, mail, ngrams,
                          ratings, songs, trades)

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "FlatMapCoGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(plan: str) -> list[list[str]]:
    return [re.findall(r"(\w+):", s) for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan)]


@pytest.mark.parametrize("job,columns", [
    (incidents.incidents_by_month, {"id", "date", "updated_on"}),
    (incidents.top_blocks_job, {"id", "block", "year", "updated_on"}),
    (incidents.yearly_counts_by_area, {"id", "beat", "year", "updated_on"}),
    (incident_intake.incident_latest_revision, {"id", "updated_on", "arrest", "primary_type"}),
])
def test_incident_scans_read_only_needed_columns(spark, sf0001, job, columns):
    schemas = read_schemas(plan_of(job(spark, sf0001)))
    assert schemas and all(set(s) == columns for s in schemas)


def test_rating_filters_reach_the_scan(spark, sf0001):
    plan = plan_of(ratings.ratings_load(spark, sf0001))
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual(rating,1), LessThanOrEqual(rating,5)]" in plan


def test_latest_revision_limits_before_the_shuffle(spark, sf0001):
    plan = plan_of(incidents.incidents_by_month(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_k_is_taken_per_partition(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_of(incidents.top_blocks_job(spark, sf0001))
    assert "TakeOrderedAndProject" in plan_of(ratings.recommend_items_for_user(spark, sf0001))


@pytest.mark.parametrize("job", [
    incidents.incidents_by_month, incidents.weekly_counts_by_area, incident_stats.area_period_change,
    incident_stats.approx_top_blocks, forecast.weekly_lag_features, trades.backtest_feature_table,
    mail.mail_ingest, mail.word_count_job, ngrams.ngram_substring_average, songs.longest_song_by_artist,
    ratings.similar_users_job,
])
def test_no_python_in_the_plan(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_trade_chain_shuffles_once(spark, sf0001):
    plan = plan_of(trades.backtest_feature_table(spark, sf0001))
    assert plan.count("Exchange hashpartitioning") == 1


def test_mail_lookup_prunes_month_partitions(spark, odd, scratch):
    mail.run_ingest(spark, odd, scratch)
    stored = spark.read.parquet(f"{scratch}/messages")
    plan = plan_of(mail.by_sender_month(stored, mail.DEFAULT_SENDER, mail.DEFAULT_MONTH))
    assert "PartitionFilters: [isnotnull(month" in plan
    assert "PushedFilters: [IsNotNull(sender), EqualTo(sender," in plan
