"""Exit rules for trades: a stop loss and a profit target, chosen on past trades and tested on later ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.trades import WALK_FORWARD_FOLDS_SQL, assign_folds, unique_bars
from quarry.sources.tables import read_table

LEVELS = (50, 100, 200, 400)


def trade_roles(unique: DataFrame, folds: DataFrame) -> DataFrame:
    """``trade_id, fold, side, profits``: trades that train or test a fold, with their known profits in order.

    A trade trains a fold if all its bars are on the fold's train side, and tests it if its first bar
    is on the test side. Trades without a known profit are left out. A trade has a few hundred bars.
    """
    known = F.collect_list(F.when(F.col("profit").isNotNull(), F.struct("bar_num", "profit")))
    trades = unique.groupBy("trade_id").agg(F.count(F.lit(1)).alias("bars"), F.min("bar_num").alias("first_bar"),
                                            F.array_sort(known)["profit"].alias("profits"))
    placed = folds.groupBy("trade_id", "fold").agg(
        F.count(F.when(F.col("side") == "train", 1)).alias("train_bars"),
        F.min(F.when(F.col("side") == "test", F.col("bar_num"))).alias("first_test_bar"))
    side = (F.when(F.col("train_bars") == F.col("bars"), "train")
            .when(F.col("first_test_bar") == F.col("first_bar"), "test"))
    return (trades.join(placed, "trade_id").select("trade_id", "fold", side.alias("side"), "profits")
            .where(F.col("side").isNotNull() & (F.size("profits") > 0)))


def earned(profits: Column, stop: int, target: int) -> Column:
    """The first profit at or beyond a limit, else the last one."""
    ends = F.filter(profits, lambda p: (p <= -stop) | (p >= target))
    return F.coalesce(F.get(ends, F.lit(0)), F.element_at(profits, -1))


def exit_rules_by_fold(roles: DataFrame, levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """Per fold with training trades, the stop and target that earned these most, and what they earn in the test.

    Totals are compared in whole cents; ties go to the smaller stop, then to the smaller target.
    """
    rules = [(stop, target) for stop in levels for target in levels]
    train, test = F.col("side") == "train", F.col("side") == "test"
    total = lambda side, value: F.coalesce(F.sum(F.when(side, value)), F.lit(0.0))
    tried = [F.struct(F.round(total(train, earned(F.col("profits"), s, t)), 2).alias("train_profit"), F.lit(-s).alias("less_stop"),
                      F.lit(-t).alias("less_target"), total(test, earned(F.col("profits"), s, t)).alias("test_profit"))
             for s, t in rules]
    return (roles.groupBy("fold")
            .agg(F.array_max(F.array(*tried)).alias("best"), F.count(F.when(train, 1)).alias("train_trades"),
                 F.count(F.when(test, 1)).alias("test_trades"),
                 total(test, F.element_at("profits", -1)).alias("held_profit"))
            .where("train_trades > 0")
            .select("fold", (-F.col("best.less_stop")).alias("stop"), (-F.col("best.less_target")).alias("target"),
                    "train_trades", "test_trades", "best.test_profit", "held_profit"))


def trade_exit_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exit rules chosen on each fold's past trades, against holding every trade to its end."""
    bars = read_table(spark, data_dir, "trade_bars")
    unique = unique_bars(bars)
    return exit_rules_by_fold(trade_roles(unique, assign_folds(unique, raw=bars)))


TRADE_EXIT_WALK_FORWARD_SQL = f"""
WITH bars AS (SELECT DISTINCT ON (trade_id, bar_num) trade_id, bar_num, profit FROM trade_bars),
placed AS (SELECT b.*, f.fold, f.side, first_value(f.fold) OVER w AS first_fold, first_value(f.side) OVER w AS first_side
           FROM bars b LEFT JOIN ({WALK_FORWARD_FOLDS_SQL}) f USING (trade_id, bar_num)
           WINDOW w AS (PARTITION BY trade_id ORDER BY bar_num)),
role AS (SELECT trade_id, any_value(first_fold) AS fold, any_value(first_side) AS side FROM placed GROUP BY 1
         HAVING any_value(first_side) = 'test' OR bool_and(coalesce(side = 'train' AND fold = first_fold, false))),
rule AS (SELECT s.v AS stop, t.v AS target FROM (SELECT unnest({list(LEVELS)}) AS v) s, (SELECT unnest({list(LEVELS)}) AS v) t),
result AS (SELECT fold, side, stop, target, trade_id, arg_max(profit, bar_num) AS held,
                  coalesce(arg_min(profit, bar_num) FILTER (profit <= -stop OR profit >= target), arg_max(profit, bar_num)) AS earned
           FROM role JOIN bars USING (trade_id) CROSS JOIN rule WHERE profit IS NOT NULL GROUP BY ALL),
total AS (SELECT fold, stop, target, count(*) FILTER (side = 'train') AS train_trades, count(*) FILTER (side = 'test') AS test_trades,
                 round(sum(earned) FILTER (side = 'train'), 2) AS train_profit,
                 coalesce(sum(earned) FILTER (side = 'test'), 0) AS test_profit, coalesce(sum(held) FILTER (side = 'test'), 0) AS held_profit
          FROM result GROUP BY 1, 2, 3)
SELECT fold, stop, target, train_trades, test_trades, test_profit, held_profit FROM total WHERE train_trades > 0
QUALIFY row_number() OVER (PARTITION BY fold ORDER BY train_profit DESC, stop, target) = 1
"""
