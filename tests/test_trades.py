"""Trade bars: buckets, running means, folds and the per-fold least squares."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.plans import trades as tr
from tests.oracle import check_against_sql, duck

CASES = [
    (tr.trade_bar_intake, tr.TRADE_BAR_INTAKE_SQL),
    (tr.trade_bucket_profit, tr.TRADE_BUCKET_PROFIT_SQL),
    (tr.trade_running_profit, tr.TRADE_RUNNING_PROFIT_SQL),
    (tr.trade_prior_running_profit, tr.TRADE_PRIOR_RUNNING_PROFIT_SQL),
    (tr.backtest_feature_table, tr.BACKTEST_FEATURE_TABLE_SQL),
    (tr.walk_forward_folds, tr.WALK_FORWARD_FOLDS_SQL),
    (tr.prior_profit_mape_by_month, tr.PRIOR_PROFIT_MAPE_BY_MONTH_SQL),
    (tr.trade_fold_feature_drift, tr.TRADE_FOLD_FEATURE_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert check_against_sql(job(spark, data_dir), data_dir, sql) > 0


def test_bucket_example(spark):
    bars = spark.createDataFrame([(1, 1, 10.0), (1, 2, 20.0), (1, 11, 30.0), (1, 21, 60.0), (1, 21, 60.0)],
                                 "trade_id long, bar_num int, profit double")
    unique = tr.unique_bars(bars)
    running = sorted((r.bucket, r.avg_profit, r.running_avg)
                     for r in tr.running_profit(tr.bucket_profit(unique)).collect())
    assert running == [(0, 15.0, 15.0), (1, 30.0, 22.5), (2, 60.0, 35.0)]
    prior = sorted((r.bar_num, r.profit_lag) for r in tr.prior_running_profit(unique).collect())
    assert prior == [(1, 0.0), (2, 0.0), (11, 15.0), (21, 22.5)]


def test_repeat_summary(spark, odd):
    from quarry.sources.tables import read_table
    row = tr.repeat_summary(read_table(spark, odd, "trade_bars")).first()
    assert row.repeats == row.rows - row.bars and row.repeats > 0


def test_least_squares_matches_numpy(spark):
    import os
    sf01 = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    feats = tr.backtest_feature_table(spark, sf01)
    folds = tr.walk_forward_folds(spark, sf01)
    got = {r.fold: r for r in tr.walk_forward_mape(spark, sf01).collect()}
    pdf = feats.join(folds.drop("time_stamp"), ["trade_id", "bar_num"]).toPandas()
    assert len(got) == pdf.fold.nunique() > 3
    for fold, part in pdf.groupby("fold"):
        train = part[part.side == "train"]
        test = part[part.side == "test"]
        x = np.column_stack([np.ones(len(train)), train[tr.FEATURES].to_numpy(float)])
        beta, *_ = np.linalg.lstsq(x, train.profit.to_numpy(float), rcond=None)
        if np.linalg.matrix_rank(x) < x.shape[1]:
            continue
        xt = np.column_stack([np.ones(len(test)), test[tr.FEATURES].to_numpy(float)])
        pred = xt @ beta
        mask = test.profit.to_numpy() != 0
        want = np.mean(np.abs((test.profit.to_numpy()[mask] - pred[mask]) / test.profit.to_numpy()[mask]))
        r = got[fold]
        assert (r.train_rows, r.test_rows, r.scored) == (len(train), len(test), int(mask.sum()))
        assert r.mape == pytest.approx(want, rel=1e-6)


def test_quantiles_within_rank_bounds(spark, sf001):
    got = {r.month: r for r in tr.approx_trade_profit_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    pdf = con.execute(f"SELECT strftime(time_stamp, '%Y-%m') m, profit FROM ({tr.UNIQUE_BARS_SQL}) "
                      "WHERE profit IS NOT NULL").fetchdf()
    for month, part in pdf.groupby("m"):
        vals = np.sort(part.profit.to_numpy())
        n = len(vals)
        r = got[month]
        assert r.bars == n
        assert r.p25 <= r.p50 <= r.p75 <= r.p99
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)]:
            lo = np.searchsorted(vals, v, "left") + 1
            hi = np.searchsorted(vals, v, "right")
            assert v in vals
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_repeats_match_sql(spark, odd):
    check_against_sql(tr.trade_bar_repeats(spark, odd), odd, tr.TRADE_BAR_REPEATS_SQL)


def test_mape_summary_is_over_folds(spark):
    import os
    sf01 = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    per_fold = [r.mape for r in tr.walk_forward_mape(spark, sf01).collect() if r.mape is not None]
    s = tr.walk_forward_mape_summary(spark, sf01).first()
    assert s.max_mape == pytest.approx(max(per_fold))
    assert s.min_mape == pytest.approx(min(per_fold))
    assert s.mean_mape == pytest.approx(sum(per_fold) / len(per_fold))


def test_naive_mape_skips_zero_labels(spark):
    df = spark.createDataFrame([("2010-01", 10.0, 5.0), ("2010-01", 0.0, 3.0), ("2010-01", -4.0, -8.0)],
                               "month string, profit double, profit_lag double")
    r = tr.naive_mape_by_month(df).first()
    assert (r.rows, r.scored) == (3, 2) and r.mape == pytest.approx(0.75)


def test_mape_summary_weighs_folds_alike(spark):
    df = spark.createDataFrame([(0, 1.5), (1, 0.5), (2, 4.0), (4, None)], "fold int, mape double")
    assert tuple(tr.mape_summary(df).first()) == (4.0, 0.5, 2.0)


def test_cutoff_ends_the_folds(spark, scratch):
    spark.range(1000).selectExpr("id AS trade_id", "1 AS bar_num",
                                 "timestamp_ntz'2010-01-01' + make_dt_interval(CAST(id AS INT)) AS time_stamp") \
        .write.parquet(f"{scratch}/trade_bars.parquet")
    folds = [{r.fold for r in tr.walk_forward_folds(spark, scratch, cutoff).collect()}
             for cutoff in (None, "2011-03-01 00:00:00", "2011-01-01 00:00:00")]
    assert folds == [{0, 1, 2, 3}, {0, 1}, {0}]
