"""Exit rules against SQL, and on trades made up so that the best rule is known."""

from __future__ import annotations

from quarry.plans import trade_exits
from tests.conftest import data_root
from tests.oracle import check_against_sql


def test_same_as_sql(spark, odd):
    for data_dir in (odd, f"{data_root()}/sf0.1"):
        job = trade_exits.trade_exit_walk_forward(spark, data_dir)
        assert check_against_sql(job, data_dir, trade_exits.TRADE_EXIT_WALK_FORWARD_SQL) > 0


def test_best_rule(spark):
    roles = spark.createDataFrame(
        [(1, 0, "train", [10.0, 60.0, 120.0, -300.0]), (2, 0, "train", [-60.0, 210.0]), (3, 0, "test", [-99.0, 150.0, 90.0, -500.0]),
         (4, 1, "test", [1.0]), (5, 2, "train", [5.0])], "trade_id long, fold int, side string, profits array<double>")
    got = sorted(tuple(r) for r in trade_exits.exit_rules_by_fold(roles).collect())
    # Fold 0: a stop of 100 rides out the dip of trade 2, a target of 100 takes the best of trade 1.
    assert got == [(0, 100, 100, 2, 1, 150.0, -500.0), (2, 50, 50, 1, 0, 0.0, 0.0)]


def test_trades_that_cross_folds_or_have_no_profit(spark):
    bars = spark.createDataFrame([(1, 1, 5.0), (1, 2, None), (1, 3, 7.0), (2, 1, 1.0), (2, 2, 2.0), (3, 1, None), (4, 1, 3.0), (4, 2, 4.0)],
                                 "trade_id long, bar_num int, profit double")
    folds = spark.createDataFrame([(1, 1, 0, "train"), (1, 2, 0, "train"), (1, 3, 0, "train"), (2, 1, 0, "train"), (2, 2, 0, "test"),
                                   (3, 1, 0, "train"), (4, 1, 0, "test"), (4, 2, 1, "train")], "trade_id long, bar_num int, fold int, side string")
    got = sorted(tuple(r) for r in trade_exits.trade_roles(bars, folds).collect())
    assert got == [(1, 0, "train", [5.0, 7.0]), (4, 0, "test", [3.0, 4.0])]
