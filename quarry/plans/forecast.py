"""Weekly violent-incident panel, lag features, forecasts and a fairness audit.

One pass over the current incidents yields counts per (area, Monday-start week) with the
violent subset alongside. That aggregate is small (areas x weeks), is persisted, and
feeds everything else: the zero-filled panel (each area's row exploded over the week
range, with no cross join), the frequency index of areas, the lags and the model input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.datetime import iso_week, iso_year, week_start
from quarry.plans.incidents import CURRENT_INCIDENTS_SQL, index_areas_by_frequency, load_current
from quarry.sources.sinks import stored
from quarry.sources.tables import read_table

# Offence codes counted as violent (text, leading zeros kept).
VIOLENT_CODES = ("0110", "0130", "0261", "0262", "0263", "0264", "0265", "0266", "0281", "0291",
                 "1753", "1754")

# Area-profile columns removed before any modelling: age bands, race counts and shares,
# income, food stamps and self-employment.
PROTECTED = ["age_0_4", "age_5_21", "age_22_64", "age_65_84", "age_85_plus", "young_pop",
             "white", "black", "hispanic", "asian", "other_race", "percent_white",
             "percent_black", "percent_hispanic", "percent_asian", "percent_other_race",
             "med_income", "pop_food_stamps", "percent_on_fs", "total_se", "percent_se"]
PROFILE_KEPT = ["population", "square_mileage", "households", "bachelors", "high_school",
                "no_high_school", "percent_bachelors", "percent_high_school",
                "percent_no_high_school"]

FORECAST_FEATURES = ["lag1", "lag4", "area_index", "iso_week", "iso_year"]
FAIRNESS_FEATURES = ["lag1", "lag4", "iso_week", "iso_year", *PROFILE_KEPT]
EDUCATION_THRESHOLD = 60.0


def area_week_counts(current: DataFrame, codes: tuple[str, ...] = VIOLENT_CODES) -> DataFrame:
    """Per (area, week_start): all incidents and violent ones. week_start is null for
    incidents whose date does not parse (they still count for the area's frequency)."""
    return (current.where(F.col("area").isNotNull())
            .groupBy("area", week_start("occurred").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.count(F.when(F.col("iucr").isin(*codes), 1)).alias("violent")))


def weekly_panel(counts: DataFrame) -> DataFrame:
    """Every area with a dated incident x every week from the first to the last, zero-filled."""
    dated = counts.where(F.col("week_start").isNotNull())
    lo = dated.select(F.min("week_start")).scalar()
    hi = dated.select(F.max("week_start")).scalar()
    weeks = F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS"))
    grid = dated.select("area").distinct().select("area", F.explode(weeks).alias("week_start"))
    violent = dated.select("area", "week_start", "violent")
    panel = grid.join(violent, ["area", "week_start"], "left")
    return panel.select("area", "week_start", iso_year("week_start").alias("iso_year"),
                        iso_week("week_start").alias("iso_week"),
                        F.coalesce("violent", F.lit(0)).cast("long").alias("violent"))


def lag_features(panel: DataFrame) -> DataFrame:
    """Counts one and four weeks earlier; each area's first four weeks are dropped."""
    w = Window.partitionBy("area").orderBy("week_start")
    return (panel.withColumns({"lag1": F.lag("violent", 1).over(w),
                               "lag4": F.lag("violent", 4).over(w),
                               "_pos": F.row_number().over(w)})
            .where(F.col("_pos") > 4).drop("_pos"))


def area_frequency(counts: DataFrame) -> DataFrame:
    return counts.groupBy("area").agg(F.sum("incidents").alias("incidents"))


def hash_split(df: DataFrame, keys: list[str], test_share: float, seed: int) -> DataFrame:
    """Add ``side``: 'test' for about ``test_share`` of rows, decided by a hash of the keys
    and the seed only, so reruns and repartitioning never move a row."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(1_000_000))
    return df.withColumn("side", F.when(bucket < int(test_share * 1_000_000), "test")
                         .otherwise("train"))


def forest(features: list[str], label: str, trees: int, depth: int = 5, seed: int = 42,
           weight: str | None = None) -> Pipeline:
    """A random forest on ``features``; ``weight`` names a column that says how much a row counts."""
    regressor = RandomForestRegressor(featuresCol="_features", labelCol=label, predictionCol="prediction",
                                      numTrees=trees, maxDepth=depth, seed=seed, maxMemoryInMB=256,
                                      cacheNodeIds=True)
    if weight:
        regressor.setWeightCol(weight)
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="_features"), regressor])


def regression_metrics(scored: DataFrame, label: str = "violent",
                       prediction: str = "prediction") -> DataFrame:
    """rows, MAE, MSE, RMSE and R-squared (null when the label is constant) in one pass."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    agg = scored.agg(F.count(F.lit(1)).alias("rows"), F.avg(F.abs(err)).alias("mae"),
                     F.avg(err * err).alias("mse"), F.var_pop(F.col(label).cast("double")).alias("_var"))
    return agg.select("rows", "mae", "mse", F.sqrt("mse").alias("rmse"),
                      F.when(F.col("_var") > 0, 1 - F.col("mse") / F.col("_var")).alias("r2"))


def unprotected_profile(profiles: DataFrame, protected: list[str] = PROTECTED) -> DataFrame:
    """Profiles without the protected columns; naming a column that is absent is an error."""
    missing = [c for c in protected if c not in profiles.columns]
    if missing:
        raise ValueError(f"protected columns not in the profile table: {missing}")
    kept = profiles.drop(*protected)
    return kept.select(F.col("beat").alias("area"), *PROFILE_KEPT)


def education_group(threshold: float = EDUCATION_THRESHOLD):
    return F.when(F.col("percent_bachelors") > threshold, "high").otherwise("low")


def error_by_group(scored: DataFrame, label: str, prediction: str,
                   threshold: float = EDUCATION_THRESHOLD) -> DataFrame:
    err = F.abs(F.col(label).cast("double") - F.col(prediction).cast("double"))
    return scored.groupBy(education_group(threshold).alias("group")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(err).alias("mae"))


# --------------------------------------------------------------------------------------
# Building blocks over a data folder


def _counts(spark: SparkSession, data_dir: str, codes: tuple[str, ...] = VIOLENT_CODES) -> DataFrame:
    # Small aggregate (areas x weeks); persisted because panel bounds, areas, counts and
    # the area index are all read from it.
    return area_week_counts(load_current(spark, data_dir), codes).persist()


def lagged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return lag_features(weekly_panel(_counts(spark, data_dir)))


def model_input(spark: SparkSession, data_dir: str, codes: tuple[str, ...] = VIOLENT_CODES) -> DataFrame:
    counts = _counts(spark, data_dir, codes)
    index = index_areas_by_frequency(area_frequency(counts)).select("area", "area_index")
    lags = lag_features(weekly_panel(counts))
    return lags.join(F.broadcast(index), "area")


def fairness_table(spark: SparkSession, data_dir: str) -> DataFrame:
    lags = lagged_panel(spark, data_dir)
    prof = unprotected_profile(read_table(spark, data_dir, "area_profiles"))
    joined = lags.join(F.broadcast(prof.withColumn("area", F.col("area").cast("int"))), "area")
    cols = ["area", "week_start", "iso_year", "iso_week", "violent", "lag1", "lag4", *PROFILE_KEPT]
    return joined.select(*cols).na.drop()


# --------------------------------------------------------------------------------------
# Jobs


def weekly_incident_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_panel(_counts(spark, data_dir))


def weekly_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return lagged_panel(spark, data_dir)


def incident_panel_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return hash_split(lagged_panel(spark, data_dir), ["area", "week_start"], 0.3, 42) \
        .select("area", "week_start", "side")


def forecast_predictions(data: DataFrame, trees: int = 20,
                         features: list[str] = FORECAST_FEATURES) -> DataFrame:
    split = hash_split(data, ["area", "week_start"], 0.3, 42).persist()
    model = forest(features, "violent", trees).fit(split.where(F.col("side") == "train"))
    return model.transform(split.where(F.col("side") == "test")) \
        .select("area", "week_start", "violent", "prediction")


def weekly_violent_forecast(spark: SparkSession, data_dir: str, codes: tuple[str, ...] = VIOLENT_CODES,
                            features: list[str] = FORECAST_FEATURES) -> DataFrame:
    """Forecasts of the weekly incidents with one of ``codes``, from ``features`` of the lagged panel."""
    return forecast_predictions(model_input(spark, data_dir, codes), features=features)


def weekly_violent_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows, MAE, MSE, RMSE and R-squared of the weekly forest forecast."""
    return regression_metrics(weekly_violent_forecast(spark, data_dir))


def compare_features(data: DataFrame, sets: dict[str, list[str]], trees: int = 20) -> DataFrame:
    """``features, test_rows, mae, r2``: the forest's test error for each named set of columns.

    All are scored on the same test rows, as is ``last_week``, which takes last week's count as the forecast.
    """
    test = hash_split(data, ["area", "week_start"], 0.3, 42).where(F.col("side") == "test")
    scored = {name: forecast_predictions(data, trees, columns) for name, columns in sets.items()}
    scored["last_week"] = test.withColumn("prediction", F.col("lag1"))
    rows = [regression_metrics(found).select(F.lit(name).alias("features"), F.col("rows").alias("test_rows"), "mae", "r2")
            for name, found in scored.items()]
    return reduce(DataFrame.unionByName, rows)


def forecast_feature_comparison(spark: SparkSession, data_dir: str, codes: tuple[str, ...] = VIOLENT_CODES,
                                sets: dict[str, list[str]] | None = None) -> DataFrame:
    """Whether the weekly forecast gains from calendar features, and from a model at all."""
    sets = sets or {"short": ["lag1", "lag4", "area_index"], "full": FORECAST_FEATURES}
    return compare_features(stored(model_input(spark, data_dir, codes), "forecast-input"), sets)


def next_week_forecast(counts: DataFrame, trees: int = 20) -> DataFrame:
    """Every area's violent incidents in the week after the panel ends: ``area, week_start, lag1, lag4,
    prediction``.

    The forest learns from all weeks of ``area_week_counts`` that have both lags. The coming week has
    no row in the panel; its lags are the counts of the last week and of three weeks before that.
    A panel of four weeks or fewer gives no rows.
    """
    index = index_areas_by_frequency(area_frequency(counts)).select("area", "area_index")
    panel = weekly_panel(counts)
    last = panel.select(F.max("week_start")).scalar()
    coming = F.date_add(last, 7)
    # The week that lies n weeks before the coming one.
    back = lambda n: F.max(F.when(F.col("week_start") == F.date_sub(coming, 7 * n), F.col("violent")))
    due = (panel.groupBy("area").agg(back(1).alias("lag1"), back(4).alias("lag4"), F.count(F.lit(1)).alias("weeks"))
           .where("weeks > 4").withColumn("week_start", coming).withColumns(
               {"iso_week": iso_week("week_start"), "iso_year": iso_year("week_start")}).join(F.broadcast(index), "area"))
    past = lag_features(panel).join(F.broadcast(index), "area").persist()
    found = None
    if not past.isEmpty():
        found = forest(FORECAST_FEATURES, "violent", trees).fit(past).transform(due)
    past.unpersist()
    return (found or due.withColumn("prediction", F.lit(None).cast("double"))).select(
        "area", "week_start", "lag1", "lag4", "prediction")


def next_week_violent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violent incidents to expect per area in the week after the data ends."""
    return next_week_forecast(_counts(spark, data_dir))


def forecast_report_lines(predictions: DataFrame) -> DataFrame:
    m = regression_metrics(predictions)
    return m.select(F.explode(F.array(
        F.format_string("test rows %d", "rows"),
        F.format_string("MAE %s", F.col("mae").cast("string")),
        F.format_string("R2 %s", F.coalesce(F.col("r2").cast("string"), F.lit("null"))))).alias("line"))


def naive_weekly_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_metrics(lagged_panel(spark, data_dir), "violent", "lag1")


def area_profile_unprotected(spark: SparkSession, data_dir: str) -> DataFrame:
    return unprotected_profile(read_table(spark, data_dir, "area_profiles"))


def fairness_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fairness_table(spark, data_dir)


def fairness_scores(table: DataFrame, trees: int = 100, score: str = "all") -> DataFrame:
    """Fit on an 80% hash split and score every row (``score="all"``) or only the held-out
    20% (``score="test"``). Only unprotected columns are features."""
    assert not set(FAIRNESS_FEATURES) & set(PROTECTED)
    if score not in ("all", "test"):
        raise ValueError("score must be 'all' or 'test'")
    split = hash_split(table, ["area", "week_start"], 0.2, 42).persist()
    model = forest(FAIRNESS_FEATURES, "violent", trees).fit(split.where(F.col("side") == "train"))
    scored = split if score == "all" else split.where(F.col("side") == "test")
    return model.transform(scored)


def fairness_error_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_by_group(fairness_scores(fairness_table(spark, data_dir)), "violent", "prediction")


def reweighted_error_gap(table: DataFrame, trees: int = 100, threshold: float = EDUCATION_THRESHOLD) -> DataFrame:
    """Per education group, the mean absolute error of a forest that counts all training rows alike
    and of one that gives both groups the same total weight.

    Columns: ``group, rows, weight, mae_plain, mae_weighted``. Rows times weight is the same for
    every group present. Features, label and split are those of ``fairness_scores``.
    """
    assert not set(FAIRNESS_FEATURES) & set(PROTECTED)
    grouped = table.withColumn("group", education_group(threshold))
    # At most two rows.
    sizes = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("rows"))
    present = sizes.agg(F.sum("rows").alias("all_rows"), F.count(F.lit(1)).alias("groups"))
    weights = sizes.join(F.broadcast(present)).select(
        "group", "rows", (F.col("all_rows") / (F.col("groups") * F.col("rows"))).alias("weight"))
    split = hash_split(grouped.join(F.broadcast(weights), "group"), ["area", "week_start"], 0.2, 42).persist()
    training = split.where(F.col("side") == "train")
    scored = split
    for name, weight in (("plain", None), ("weighted", "weight")):
        model = forest(FAIRNESS_FEATURES, "violent", trees, weight=weight).fit(training)
        scored = model.transform(scored).withColumnRenamed("prediction", name).drop("_features")
    error = lambda name: F.avg(F.abs(F.col("violent") - F.col(name))).alias(f"mae_{name}")
    return scored.groupBy("group", "rows", "weight").agg(error("plain"), error("weighted"))


def fairness_reweighted_error_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether equal weight for both education groups narrows the gap between their errors."""
    return reweighted_error_gap(fairness_table(spark, data_dir))


def naive_error_by_education_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_by_group(fairness_table(spark, data_dir), "violent", "lag1")


# --------------------------------------------------------------------------------------
# The same results as DuckDB SQL, over tables registered under their names (used by the tests).

_CODES_SQL = ", ".join(f"'{c}'" for c in VIOLENT_CODES)

WEEKLY_INCIDENT_PANEL_SQL = f"""
WITH cur AS ({CURRENT_INCIDENTS_SQL}),
k AS (SELECT area, iucr, CAST(date_trunc('week', occurred) AS DATE) AS wk FROM cur
      WHERE occurred IS NOT NULL AND area IS NOT NULL),
b AS (SELECT min(wk) AS lo, max(wk) AS hi FROM k),
w AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS week_start FROM b),
a AS (SELECT DISTINCT area FROM k),
v AS (SELECT area, wk AS week_start, count(*) AS n FROM k WHERE iucr IN ({_CODES_SQL}) GROUP BY 1, 2)
SELECT a.area, w.week_start, CAST(isoyear(w.week_start) AS INTEGER) AS iso_year,
       CAST(week(w.week_start) AS INTEGER) AS iso_week, coalesce(v.n, 0) AS violent
FROM a CROSS JOIN w LEFT JOIN v ON v.area = a.area AND v.week_start = w.week_start
"""

WEEKLY_LAG_FEATURES_SQL = f"""
SELECT area, week_start, iso_year, iso_week, violent, lag1, lag4 FROM (
  SELECT *, lag(violent, 1) OVER (PARTITION BY area ORDER BY week_start) AS lag1,
            lag(violent, 4) OVER (PARTITION BY area ORDER BY week_start) AS lag4,
            row_number() OVER (PARTITION BY area ORDER BY week_start) AS pos
  FROM ({WEEKLY_INCIDENT_PANEL_SQL})) WHERE pos > 4
"""

NAIVE_WEEKLY_FORECAST_METRICS_SQL = f"""
SELECT count(*) AS rows, avg(abs(violent - lag1)) AS mae, avg((violent - lag1) ^ 2) AS mse,
       sqrt(avg((violent - lag1) ^ 2)) AS rmse,
       CASE WHEN var_pop(violent) > 0 THEN 1 - avg((violent - lag1) ^ 2) / var_pop(violent) END AS r2
FROM ({WEEKLY_LAG_FEATURES_SQL})
"""

AREA_PROFILE_UNPROTECTED_SQL = f"""
SELECT beat AS area, {', '.join(PROFILE_KEPT)} FROM area_profiles
"""

FAIRNESS_FEATURE_TABLE_SQL = f"""
SELECT * FROM (
  SELECT l.area, l.week_start, l.iso_year, l.iso_week, l.violent, l.lag1, l.lag4,
         {', '.join('p.' + c for c in PROFILE_KEPT)}
  FROM ({WEEKLY_LAG_FEATURES_SQL}) l JOIN area_profiles p ON p.beat = l.area)
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in ['area', 'week_start', 'iso_year', 'iso_week', 'violent', 'lag1', 'lag4', *PROFILE_KEPT])}
"""

NAIVE_ERROR_BY_EDUCATION_GROUP_SQL = f"""
SELECT CASE WHEN percent_bachelors > 60 THEN 'high' ELSE 'low' END AS "group", count(*) AS rows,
       avg(abs(violent - lag1)) AS mae
FROM ({FAIRNESS_FEATURE_TABLE_SQL}) GROUP BY 1
"""
