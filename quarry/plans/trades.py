"""Intraday trade bars: bar intake, bucket profits, walk-forward folds and a linear backtest.

Every per-trade step (repeat collapsing, ten-bar buckets, running means, gaps) is keyed
by ``trade_id``. The bars are hash-partitioned on ``trade_id`` once; aggregations keyed by
``(trade_id, ...)`` and windows partitioned by ``trade_id`` reuse that partitioning, so
the whole chain costs one shuffle. Trades are short (hundreds of bars), so the key
cannot skew.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.datetime import bucket_index, year_month
from quarry.functions.stats import abs_pct_error
from quarry.operators.sketches import approx_quantiles
from quarry.sources.tables import read_table

# The 28 pairwise signals var12 ... var78, for 1 <= i < j <= 8.
SIGNALS = [f"var{i}{j}" for i in range(1, 9) for j in range(i + 1, 9)]
# Model inputs of the backtest, in order.
FEATURES = ["bucket", "direction", *SIGNALS, "profit_lag"]

BUCKET_WIDTH = 10
# Walk-forward fold lengths: 182.5 days of training, then 365/12 days of testing.
TRAIN_SECONDS = 15_768_000
CYCLE_SECONDS = 18_396_000


def unique_bars(bars: DataFrame) -> DataFrame:
    """Bars hash-partitioned by trade, one row per (trade_id, bar_num)."""
    return bars.repartition("trade_id").dropDuplicates(["trade_id", "bar_num"])


def bar_intake(bars: DataFrame) -> DataFrame:
    """One row per bar with the number of bars missing just before it."""
    w = Window.partitionBy("trade_id").orderBy("bar_num")
    prev = F.lag("bar_num").over(w)
    return unique_bars(bars).select(
        "trade_id", "bar_num", "time_stamp", "profit",
        (F.col("bar_num") - F.coalesce(prev, F.lit(0)) - 1).cast("int").alias("missing_before"))


def repeat_summary(bars: DataFrame) -> DataFrame:
    """rows, distinct bars and repeated rows of the raw bar table, in one row."""
    return bars.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_distinct("trade_id", "bar_num").alias("bars")) \
        .withColumn("repeats", F.col("rows") - F.col("bars"))


def bucket_profit(unique: DataFrame, width: int = BUCKET_WIDTH) -> DataFrame:
    """Mean profit per trade and bucket of ``width`` bars; null mean when no profit is known."""
    return (unique.groupBy("trade_id", bucket_index("bar_num", width).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("bars"), F.avg("profit").alias("avg_profit")))


def running_profit(buckets: DataFrame) -> DataFrame:
    """Expanding mean of bucket means within each trade, current bucket included."""
    w = (Window.partitionBy("trade_id").orderBy("bucket")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return buckets.select("trade_id", "bucket", "avg_profit",
                          F.avg("avg_profit").over(w).alias("running_avg"))


def prior_running_profit(unique: DataFrame, width: int = BUCKET_WIDTH) -> DataFrame:
    """Each bar with the running mean of bucket means up to the previous bucket (0 if none).

    Computed with windows over the trade partitioning instead of joining bucket rows back
    to bars: each bucket's mean is counted once (on its first bar), and the mean of earlier
    buckets' means is a range frame ending one bucket before the bar's own.
    """
    with_bucket = unique.withColumn("bucket", bucket_index("bar_num", width))
    in_bucket = Window.partitionBy("trade_id", "bucket")
    first = F.row_number().over(in_bucket.orderBy("bar_num")) == 1
    staged = with_bucket.withColumns({
        "_mean": F.avg("profit").over(in_bucket),
        "_first": first,
    })
    earlier = (Window.partitionBy("trade_id").orderBy("bucket")
               .rangeBetween(Window.unboundedPreceding, -1))
    known = F.col("_first") & F.col("_mean").isNotNull()
    total = F.sum(F.when(known, F.col("_mean"))).over(earlier)
    count = F.count(F.when(known, 1)).over(earlier)
    lag = F.when(count > 0, total / count).otherwise(F.lit(0.0))
    return staged.withColumn("profit_lag", lag).drop("_mean", "_first")


def feature_table(bars: DataFrame) -> DataFrame:
    """Backtest input: bucket, direction, signals and prior running profit, nulls as 0."""
    bars_lagged = prior_running_profit(unique_bars(bars))
    return bars_lagged.select(
        "trade_id", "bar_num", "time_stamp", year_month("time_stamp").alias("month"), "bucket",
        "direction", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in SIGNALS],
        F.coalesce("profit_lag", F.lit(0.0)).alias("profit_lag"),
        F.coalesce("profit", F.lit(0.0)).alias("profit"))


def with_folds(df: DataFrame, times: DataFrame, cutoff: Column | None = None) -> DataFrame:
    """Add ``fold`` and ``side`` to bars (rows outside every kept fold are dropped).

    Folds run back to back from the first timestamp: training then test. A fold exists
    while its training end is at or before ``cutoff`` (default: the last timestamp); folds
    lacking a train or a test bar are dropped, keeping their numbers. Bounds and the folds'
    sides come from ``times`` (a one-column scan of the bar table; repeats change neither),
    so the bars themselves are never joined or shuffled for this.
    """
    t0 = times.select(F.min("time_stamp")).scalar()
    last = cutoff if cutoff is not None else times.select(F.max("time_stamp")).scalar()
    micros = F.timestamp_diff("MICROSECOND", t0, F.col("time_stamp"))
    cycle = F.lit(CYCLE_SECONDS * 1_000_000)
    fold = F.floor(micros / cycle).cast("int")
    offset = micros - fold.cast("long") * cycle
    side = F.when(offset < TRAIN_SECONDS * 1_000_000, "train").otherwise("test")
    train_end = F.timestamp_add("SECOND", F.col("fold").cast("long") * CYCLE_SECONDS + TRAIN_SECONDS, t0)

    def place(frame: DataFrame) -> DataFrame:
        return frame.withColumns({"fold": fold, "side": side}).where(train_end <= last)

    # One row per fold with both sides: bounded by the span / cycle length.
    sides = (place(times.select("time_stamp")).groupBy("fold")
             .agg(F.count(F.when(F.col("side") == "train", 1)).alias("_train"),
                  F.count(F.when(F.col("side") == "test", 1)).alias("_test"))
             .where((F.col("_train") > 0) & (F.col("_test") > 0)).select("fold"))
    return place(df).join(F.broadcast(sides), "fold", "left_semi")


def assign_folds(unique: DataFrame, cutoff: Column | None = None,
                 raw: DataFrame | None = None) -> DataFrame:
    """Walk-forward fold and side of every bar inside a kept fold (see ``with_folds``)."""
    times = (raw if raw is not None else unique).select("time_stamp")
    return (with_folds(unique, times, cutoff)
            .select("trade_id", "bar_num", "time_stamp", "fold", "side"))


def fold_months(folds: DataFrame) -> DataFrame:
    """First and last month of each fold's training and test bars, for reports."""
    return folds.groupBy("fold").agg(
        F.min(F.when(F.col("side") == "train", year_month("time_stamp"))).alias("train_from"),
        F.max(F.when(F.col("side") == "train", year_month("time_stamp"))).alias("train_to"),
        F.min(F.when(F.col("side") == "test", year_month("time_stamp"))).alias("test_from"),
        F.max(F.when(F.col("side") == "test", year_month("time_stamp"))).alias("test_to"))


# --------------------------------------------------------------------------------------
# Least squares per fold, all folds at once


def _merge_moments(n_a, mean_a, m2_a, n_b, mean_b, m2_b):
    """Combine (count, mean, centred co-moment matrix) of two row sets (Chan et al.)."""
    n = n_a + n_b
    delta = mean_b - mean_a
    mean = mean_a + delta * (n_b / n)
    m2 = m2_a + m2_b + np.outer(delta, delta) * (n_a * n_b / n)
    return n, mean, m2


# Partial moments are merged in two levels: by (fold, slot) and then by fold, so no group
# holds more than about this many partial rows whatever the number of input partitions.
MERGE_SLOTS = 1024


def _partition_moments(columns: list[str]):
    """Per partition and fold: count, mean and centred co-moments of ``columns``."""
    def run(batches):
        from pyspark import TaskContext

        slot = TaskContext.get().partitionId() % MERGE_SLOTS
        acc: dict[int, tuple] = {}
        for pdf in batches:
            for fold, part in pdf.groupby("fold"):
                x = part[columns].to_numpy(dtype=float)
                mean = x.mean(axis=0)
                centred = x - mean
                cur = (len(x), mean, centred.T @ centred)
                acc[fold] = cur if fold not in acc else _merge_moments(*acc[fold], *cur)
        if acc:
            yield pd.DataFrame({
                "fold": [int(f) for f in acc],
                "slot": [slot] * len(acc),
                "n": [int(v[0]) for v in acc.values()],
                "mean": [v[1].tolist() for v in acc.values()],
                "m2": [v[2].ravel().tolist() for v in acc.values()],
            })
    return run


def _merged(pdf: pd.DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    k = len(pdf["mean"].iloc[0])
    n, mean, m2 = 0, np.zeros(k), np.zeros((k, k))
    for row in pdf.itertuples(index=False):
        cur = (row.n, np.asarray(row.mean, dtype=float),
               np.asarray(row.m2, dtype=float).reshape(k, k))
        n, mean, m2 = cur if n == 0 else _merge_moments(n, mean, m2, *cur)
    return n, mean, m2


def _merge_slot(pdf: pd.DataFrame) -> pd.DataFrame:
    n, mean, m2 = _merged(pdf)
    return pd.DataFrame({"fold": [int(pdf["fold"].iloc[0])], "n": [int(n)],
                         "mean": [mean.tolist()], "m2": [m2.ravel().tolist()]})


def _solve_fold(pdf: pd.DataFrame) -> pd.DataFrame:
    """Merge one fold's moments and solve least squares with an intercept.

    The features' co-moment matrix is scaled to unit diagonal before solving; features
    without variance get a zero coefficient.
    """
    k = len(pdf["mean"].iloc[0])
    n, mean, m2 = _merged(pdf)
    sxx, sxy = m2[:-1, :-1], m2[:-1, -1]
    scale = np.sqrt(np.clip(np.diag(sxx), 0.0, None))
    live = scale > 0
    beta = np.zeros(k - 1)
    rank = 1
    if live.any():
        d = scale[live]
        a = sxx[np.ix_(live, live)] / np.outer(d, d)
        coef, *_ = np.linalg.lstsq(a, sxy[live] / d, rcond=None)
        beta[live] = coef / d
        rank += int(np.linalg.matrix_rank(a))
    intercept = float(mean[-1] - beta @ mean[:-1])
    return pd.DataFrame({"fold": [int(pdf["fold"].iloc[0])], "intercept": [intercept],
                         "beta": [beta.tolist()], "rank": [rank]})


def fit_least_squares_by_fold(train: DataFrame, features: list[str], label: str) -> DataFrame:
    """Ordinary least squares with intercept for every fold in one pass over ``train``.

    Each task reduces its rows to per-fold centred moments with NumPy; only one
    (features + 1)^2 matrix per task and fold is shuffled, merged in two levels and solved
    per fold.
    """
    cols = [*features, label]
    staged = train.select("fold", *[F.col(c).cast("double").alias(c) for c in cols])
    moments = "fold int, n long, mean array<double>, m2 array<double>"
    partials = staged.mapInPandas(_partition_moments(cols), f"{moments}, slot int")
    slots = partials.groupBy("fold", "slot").applyInPandas(_merge_slot, moments)
    return slots.groupBy("fold").applyInPandas(
        _solve_fold, "fold int, intercept double, beta array<double>, rank int")


def backtest_mape(data: DataFrame, features: list[str] = FEATURES,
                  label: str = "profit") -> DataFrame:
    """Per fold: train and test rows and the fitted model's test MAPE over rows with a
    non-zero label. ``data`` holds model inputs with ``fold`` and ``side`` (``with_folds``)."""
    data = data.persist()
    train = data.where(F.col("side") == "train")
    test = data.where(F.col("side") == "test")
    models = fit_least_squares_by_fold(train, features, label)
    scored = test.join(F.broadcast(models), "fold")
    prediction = F.col("intercept") + F.aggregate(
        F.zip_with(F.array(*[F.col(c).cast("double") for c in features]), F.col("beta"),
                   lambda x, b: x * b), F.lit(0.0), lambda acc, v: acc + v)
    err = abs_pct_error(F.col(label), prediction)
    per_fold = scored.groupBy("fold").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count(F.when(F.col(label) != 0, 1)).alias("scored"),
        F.avg(F.when(F.col(label) != 0, err)).alias("mape"))
    train_rows = train.groupBy("fold").agg(F.count(F.lit(1)).alias("train_rows"))
    return (train_rows.join(per_fold, "fold")
            .select("fold", "train_rows", "test_rows", "scored", "mape"))


def feature_drift(data: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per fold and feature: rows, mean and sample deviation on each side, and the shift of the mean.

    ``shift`` is the test mean's distance from the training mean in training deviations, null where
    those are 0 or unknown. One aggregation per fold and side gives all features' moments, so bars
    are not multiplied by the number of features.
    """
    moments = [F.struct(F.lit(c).alias("feature"), F.avg(c).alias("mean"),
                        F.stddev_samp(c).alias("sd")) for c in features]
    sides = data.groupBy("fold", "side").agg(F.count(F.lit(1)).alias("rows"), F.array(*moments).alias("_m"))
    flat = sides.select("fold", "side", "rows", F.inline("_m"))
    on = lambda side, column: F.max(F.when(F.col("side") == side, F.col(column))).alias(f"{side}_{column}")
    return (flat.groupBy("fold", "feature")
            .agg(on("train", "rows"), on("test", "rows"),
                 *[on(side, c) for side in ["train", "test"] for c in ["mean", "sd"]])
            .withColumn("shift", F.when(F.col("train_sd") != 0,
                                        (F.col("test_mean") - F.col("train_mean")) / F.col("train_sd"))))


def mape_summary(per_fold: DataFrame) -> DataFrame:
    """Maximum, minimum and unweighted mean of the per-fold MAPE."""
    return per_fold.agg(F.max("mape").alias("max_mape"), F.min("mape").alias("min_mape"),
                        F.avg("mape").alias("mean_mape"))


def backtest_report_lines(per_fold: DataFrame, months: DataFrame) -> DataFrame:
    """Report text: one line per fold with its months, then the summary line (column ``line``, ``pos``)."""
    fold_lines = per_fold.join(months, "fold").select(
        F.col("fold").cast("long").alias("pos"),
        F.format_string("fold %d train %s..%s test %s..%s mape %s", "fold", "train_from",
                        "train_to", "test_from", "test_to",
                        F.coalesce(F.col("mape").cast("string"), F.lit("null"))).alias("line"))
    summary = mape_summary(per_fold).select(
        F.lit(1 << 40).cast("long").alias("pos"),
        F.format_string("max %s min %s mean %s", F.col("max_mape").cast("string"),
                        F.col("min_mape").cast("string"), F.col("mean_mape").cast("string"))
        .alias("line"))
    return fold_lines.unionByName(summary)


def naive_mape_by_month(features_df: DataFrame) -> DataFrame:
    """MAPE of the prior running mean profit as a forecast of bar profit, per month."""
    err = abs_pct_error("profit", "profit_lag")
    return features_df.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("profit") != 0, 1)).alias("scored"),
        F.avg(F.when(F.col("profit") != 0, err)).alias("mape"))


def profit_quantiles_by_month(unique: DataFrame) -> DataFrame:
    """Approximate quartiles and 99th percentile of bar profit per month (rank error 1e-4 n)."""
    q = approx_quantiles("profit", [0.25, 0.5, 0.75, 0.99], 10000)
    return (unique.where(F.col("profit").isNotNull())
            .groupBy(year_month("time_stamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("bars"), q.alias("_q"))
            .select("month", "bars", *[F.col("_q")[i].alias(n) for i, n in
                                        enumerate(["p25", "p50", "p75", "p99"])]))


# --------------------------------------------------------------------------------------
# Jobs


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_bars")


def trade_bar_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return bar_intake(read_bars(spark, data_dir))


def trade_bucket_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return bucket_profit(unique_bars(read_bars(spark, data_dir)))


def trade_running_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_profit(bucket_profit(unique_bars(read_bars(spark, data_dir))))


def trade_prior_running_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    out = prior_running_profit(unique_bars(read_bars(spark, data_dir)))
    return out.select("trade_id", "bar_num", "bucket", "profit", "profit_lag")


def _moment(cutoff: str | None) -> Column | None:
    return None if cutoff is None else F.lit(cutoff).cast("timestamp_ntz")


def walk_forward_folds(spark: SparkSession, data_dir: str, cutoff: str | None = None) -> DataFrame:
    """Folds whose training ends by ``cutoff`` (such as ``2014-12-31 00:00:00``), or all."""
    bars = read_bars(spark, data_dir)
    return assign_folds(unique_bars(bars), _moment(cutoff), raw=bars)


def backtest_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_table(read_bars(spark, data_dir))


def backtest_input(bars: DataFrame, cutoff: Column | None = None) -> DataFrame:
    """The feature table with each bar's walk-forward fold and side."""
    return with_folds(feature_table(bars), bars.select("time_stamp"), cutoff)


def walk_forward_mape(spark: SparkSession, data_dir: str, cutoff: str | None = None) -> DataFrame:
    """Test error per fold, over the folds whose training ends by ``cutoff``, or all."""
    bars = read_bars(spark, data_dir)
    return backtest_mape(backtest_input(bars, _moment(cutoff)))


def trade_fold_feature_drift(spark: SparkSession, data_dir: str, cutoff: str | None = None) -> DataFrame:
    """How far each model feature moves from training to test bars, to explain folds with high error."""
    return feature_drift(backtest_input(read_bars(spark, data_dir), _moment(cutoff)))


def prior_profit_mape_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return naive_mape_by_month(feature_table(read_bars(spark, data_dir)))


def trade_bar_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct bars and repeated rows of the raw bar table (the intake's repeat count)."""
    return repeat_summary(read_bars(spark, data_dir))


def walk_forward_mape_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum, minimum and mean test MAPE over the walk-forward folds."""
    return mape_summary(walk_forward_mape(spark, data_dir))


def approx_trade_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit_quantiles_by_month(unique_bars(read_bars(spark, data_dir)))


# --------------------------------------------------------------------------------------
# The same results as DuckDB SQL, over tables registered under their names (used by the tests).

TRADE_BAR_REPEATS_SQL = """
SELECT count(*) AS rows, count(DISTINCT (trade_id, bar_num)) AS bars,
       count(*) - count(DISTINCT (trade_id, bar_num)) AS repeats
FROM trade_bars
"""

UNIQUE_BARS_SQL = """
SELECT * FROM trade_bars QUALIFY row_number() OVER (PARTITION BY trade_id, bar_num) = 1
"""

TRADE_BAR_INTAKE_SQL = f"""
SELECT trade_id, bar_num, time_stamp, profit,
       CAST(bar_num - coalesce(lag(bar_num) OVER (PARTITION BY trade_id ORDER BY bar_num), 0) - 1 AS INTEGER)
         AS missing_before
FROM ({UNIQUE_BARS_SQL})
"""

BUCKETS_SQL = f"""
SELECT trade_id, CAST(floor((bar_num - 1) / 10) AS INTEGER) AS bucket, count(*) AS bars,
       avg(profit) AS avg_profit
FROM ({UNIQUE_BARS_SQL}) GROUP BY 1, 2
"""

TRADE_BUCKET_PROFIT_SQL = BUCKETS_SQL

TRADE_RUNNING_PROFIT_SQL = f"""
SELECT trade_id, bucket, avg_profit,
       avg(avg_profit) OVER (PARTITION BY trade_id ORDER BY bucket
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_avg
FROM ({BUCKETS_SQL})
"""

PRIOR_SQL = f"""
SELECT b.trade_id, b.bar_num, CAST(floor((b.bar_num - 1) / 10) AS INTEGER) AS bucket, b.profit,
       coalesce(p.profit_lag, 0.0) AS profit_lag, b.time_stamp, b.direction,
       {', '.join('b.' + s for s in SIGNALS)}
FROM ({UNIQUE_BARS_SQL}) b
LEFT JOIN (SELECT trade_id, bucket,
                  lag(running_avg) OVER (PARTITION BY trade_id ORDER BY bucket) AS profit_lag
           FROM ({TRADE_RUNNING_PROFIT_SQL})) p
  ON p.trade_id = b.trade_id AND p.bucket = CAST(floor((b.bar_num - 1) / 10) AS INTEGER)
"""

TRADE_PRIOR_RUNNING_PROFIT_SQL = f"""
SELECT trade_id, bar_num, bucket, profit, profit_lag FROM ({PRIOR_SQL})
"""

BACKTEST_FEATURE_TABLE_SQL = f"""
SELECT trade_id, bar_num, time_stamp, strftime(time_stamp, '%Y-%m') AS month, bucket, direction,
       {', '.join(f'coalesce({s}, 0.0) AS {s}' for s in SIGNALS)},
       profit_lag, coalesce(profit, 0.0) AS profit
FROM ({PRIOR_SQL})
"""

WALK_FORWARD_FOLDS_SQL = f"""
WITH u AS ({UNIQUE_BARS_SQL}),
b AS (SELECT min(time_stamp) AS t0, max(time_stamp) AS t1 FROM u),
p AS (SELECT u.trade_id, u.bar_num, u.time_stamp,
             CAST(floor(epoch_us(u.time_stamp - b.t0) / {CYCLE_SECONDS * 1_000_000}) AS INTEGER) AS fold,
             epoch_us(u.time_stamp - b.t0) AS us, b.t0, b.t1
      FROM u, b),
q AS (SELECT trade_id, bar_num, time_stamp, fold,
             CASE WHEN us - CAST(fold AS BIGINT) * {CYCLE_SECONDS * 1_000_000} < {TRAIN_SECONDS * 1_000_000}
                  THEN 'train' ELSE 'test' END AS side
      FROM p WHERE t0 + to_microseconds(CAST(fold AS BIGINT) * {CYCLE_SECONDS * 1_000_000} + {TRAIN_SECONDS * 1_000_000}) <= t1),
k AS (SELECT fold FROM q GROUP BY fold
      HAVING count(*) FILTER (WHERE side = 'train') > 0 AND count(*) FILTER (WHERE side = 'test') > 0)
SELECT trade_id, bar_num, time_stamp, fold, side FROM q WHERE fold IN (SELECT fold FROM k)
"""

PRIOR_PROFIT_MAPE_BY_MONTH_SQL = f"""
SELECT month, count(*) AS rows, count(*) FILTER (WHERE profit <> 0) AS scored,
       avg(abs((profit - profit_lag) / profit)) FILTER (WHERE profit <> 0) AS mape
FROM ({BACKTEST_FEATURE_TABLE_SQL}) GROUP BY month
"""

TRADE_FOLD_FEATURE_DRIFT_SQL = f"""
WITH d AS (SELECT k.fold, k.side, f.* FROM ({BACKTEST_FEATURE_TABLE_SQL}) f
           JOIN ({WALK_FORWARD_FOLDS_SQL}) k ON k.trade_id = f.trade_id AND k.bar_num = f.bar_num),
v AS (UNPIVOT (SELECT fold, side, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in FEATURES)} FROM d)
      ON {', '.join(FEATURES)} INTO NAME feature VALUE x),
m AS (SELECT fold, feature, count(*) FILTER (WHERE side = 'train') AS train_rows,
             count(*) FILTER (WHERE side = 'test') AS test_rows,
             avg(x) FILTER (WHERE side = 'train') AS train_mean,
             stddev_samp(x) FILTER (WHERE side = 'train') AS train_sd,
             avg(x) FILTER (WHERE side = 'test') AS test_mean,
             stddev_samp(x) FILTER (WHERE side = 'test') AS test_sd
      FROM v GROUP BY 1, 2)
SELECT *, CASE WHEN train_sd <> 0 THEN (test_mean - train_mean) / train_sd END AS shift FROM m
"""
