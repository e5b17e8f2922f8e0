"""Weekly panel, lags, splits, forecasts and the fairness audit."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans import forecast as fc
from tests.oracle import check_against_sql

CASES = [
    (fc.weekly_incident_panel, fc.WEEKLY_INCIDENT_PANEL_SQL),
    (fc.weekly_lag_features, fc.WEEKLY_LAG_FEATURES_SQL),
    (fc.naive_weekly_forecast_metrics, fc.NAIVE_WEEKLY_FORECAST_METRICS_SQL),
    (fc.area_profile_unprotected, fc.AREA_PROFILE_UNPROTECTED_SQL),
    (fc.fairness_feature_table, fc.FAIRNESS_FEATURE_TABLE_SQL),
    (fc.naive_error_by_education_group, fc.NAIVE_ERROR_BY_EDUCATION_GROUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert check_against_sql(job(spark, data_dir), data_dir, sql) > 0


def test_split_is_reproducible_and_near_share(spark, sf001):
    a = fc.incident_panel_split(spark, sf001)
    b = fc.incident_panel_split(spark, sf001).repartition(7)
    rows_a = {(r.area, r.week_start): r.side for r in a.collect()}
    rows_b = {(r.area, r.week_start): r.side for r in b.collect()}
    assert rows_a == rows_b
    assert len(rows_a) >= 10_000
    share = sum(1 for s in rows_a.values() if s == "test") / len(rows_a)
    assert abs(share - 0.3) <= 0.02


def test_unknown_protected_column_is_an_error(spark, sf001):
    from quarry.sources.tables import read_table
    with pytest.raises(ValueError):
        fc.unprotected_profile(read_table(spark, sf001, "area_profiles"), ["no_such_column"])


def test_forecast_predictions_within_label_range(spark, sf001):
    data = fc.model_input(spark, sf001)
    preds = fc.weekly_violent_forecast(spark, sf001)
    split = fc.incident_panel_split(spark, sf001)
    train = data.join(split.where("side = 'train'"), ["area", "week_start"])
    lo, hi = train.agg(F.min("violent"), F.max("violent")).first()
    stats = preds.agg(F.min("prediction"), F.max("prediction"), F.count("*")).first()
    assert lo <= stats[0] and stats[1] <= hi
    assert stats[2] == split.where("side = 'test'").count()
    m = fc.regression_metrics(preds).first()
    assert m.rows == stats[2] and m.mae >= 0


def test_fairness_gap_rows_sum_to_table(spark, sf001):
    gap = fc.fairness_error_gap(spark, sf001).collect()
    assert sum(r.rows for r in gap) == fc.fairness_feature_table(spark, sf001).count()
    assert {r.group for r in gap} <= {"high", "low"}


def test_error_by_education_group(spark):
    scored = spark.createDataFrame([(70.0, 3, 1.0), (61.0, 0, 1.0), (60.0, 2, 2.5), (10.0, 4, 2.0), (5.0, 1, 1.5)],
                                   "percent_bachelors double, violent long, prediction double")
    got = {r.group: (r.rows, r.mae) for r in fc.error_by_group(scored, "violent", "prediction").collect()}
    assert got == {"high": (2, 1.5), "low": (3, 1.0)}


def test_forecast_of_other_codes_and_features(spark, sf001):
    features = ["lag1", "area_index", "iso_week"]
    usual = fc.weekly_violent_forecast(spark, sf001).agg(F.sum("violent"), F.sum("prediction")).first()
    fewer = fc.weekly_violent_forecast(spark, sf001, features=features).agg(F.sum("violent"), F.sum("prediction")).first()
    other = fc.weekly_violent_forecast(spark, sf001, codes=("0110",)).agg(F.sum("violent")).first()
    assert fewer[0] == usual[0] > other[0] and fewer[1] != usual[1]


def test_metrics_equal_mllib_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator
    rows = [(3, 2.5), (0, 0.0), (5, 7.0), (1, 2.0), (2, 2.0), (4, 1.0)]
    df = spark.createDataFrame(rows, "violent long, prediction double")
    df = df.withColumn("label", F.col("violent").cast("double"))
    got = fc.regression_metrics(df).first()
    for name, value in [("mae", got.mae), ("mse", got.mse), ("rmse", got.rmse), ("r2", got.r2)]:
        want = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName=name).evaluate(df)
        assert value == pytest.approx(want)


def test_area_index_equals_string_indexer(spark, sf001):
    from pyspark.ml.feature import StringIndexer
    from quarry.plans.incidents import area_index_by_frequency, load_current
    ours = {r.area: r.area_index for r in area_index_by_frequency(spark, sf001).collect()}
    areas = load_current(spark, sf001).where("area IS NOT NULL").select(F.col("area").cast("string").alias("a"))
    model = StringIndexer(inputCol="a", outputCol="i", stringOrderType="frequencyDesc").fit(areas)
    theirs = {int(label): i for i, label in enumerate(model.labels)}
    assert ours == theirs


def test_fairness_test_only_scoring(spark, sf001):
    table = fc.fairness_feature_table(spark, sf001)
    scored = fc.fairness_scores(table, trees=5, score="test")
    assert scored.where("side = 'train'").count() == 0 and scored.count() > 0


def test_next_week_forecast(spark, sf001):
    panel = fc.weekly_incident_panel(spark, sf001)
    counts = {(r.area, r.week_start): r.violent for r in panel.collect()}
    last = max(week for _, week in counts)
    got = fc.next_week_violent_forecast(spark, sf001).collect()
    assert sorted(r.area for r in got) == sorted({area for area, _ in counts})
    back = lambda area, weeks: counts[area, last - dt.timedelta(weeks=weeks)]
    assert all((r.week_start, r.lag1, r.lag4) == (last + dt.timedelta(weeks=1), back(r.area, 0), back(r.area, 3)) for r in got)
    labels = [r.violent for r in fc.weekly_lag_features(spark, sf001).collect()]
    assert all(min(labels) <= r.prediction <= max(labels) for r in got)


@pytest.mark.parametrize("weeks", [0, 4, 5])
def test_next_week_forecast_needs_five_weeks(spark, weeks):
    rows = [(area, dt.date(2020, 1, 6) + dt.timedelta(weeks=w), 3, 1) for area in (1, 2) for w in range(weeks)]
    counts = spark.createDataFrame(rows, "area int, week_start date, incidents long, violent long")
    assert fc.next_week_forecast(counts, trees=2).count() == (2 if weeks == 5 else 0)


def test_groups_weigh_the_same_in_the_reweighted_audit(spark, sf001):
    table = fc.fairness_feature_table(spark, sf001).persist()
    got = {r.group: r for r in fc.reweighted_error_gap(table, trees=5).collect()}
    assert sum(r.rows for r in got.values()) == table.count()
    assert got["high"].rows * got["high"].weight == pytest.approx(got["low"].rows * got["low"].weight)
    plain = {r.group: r.mae for r in fc.error_by_group(fc.fairness_scores(table, trees=5), "violent", "prediction").collect()}
    assert {g: r.mae_plain for g, r in got.items()} == pytest.approx(plain)
    assert all(r.mae_weighted != r.mae_plain for r in got.values())


def test_feature_sets_are_scored_on_the_same_rows(spark, sf001):
    got = {r.features: r for r in fc.forecast_feature_comparison(spark, sf001).collect()}
    assert set(got) == {"short", "full", "last_week"}
    split = fc.incident_panel_split(spark, sf001).where("side = 'test'")
    assert {r.test_rows for r in got.values()} == {split.count()}
    whole = fc.weekly_violent_forecast_metrics(spark, sf001).first()
    assert got["full"].mae == pytest.approx(whole.mae, rel=0.02)
    naive = fc.lagged_panel(spark, sf001).join(split, ["area", "week_start"]).agg(F.avg(F.abs(F.col("violent") - F.col("lag1")))).first()[0]
    assert got["last_week"].mae == pytest.approx(naive)
