"""Statistics over areas: yearly co-movement, era comparison and sketch-based summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.stats import student_t_two_sided_p
from quarry.functions.text import normalize_spaces
from quarry.operators.ranking import rank_bounded, rank_global
from quarry.operators.sketches import approx_distinct
from quarry.plans.incidents import (CURRENT_INCIDENTS_SQL, area_of, count_by_area_year,
                                    load_current)
from quarry.sources.tables import read_table

def yearly_vectors(yearly: DataFrame, years: list[int]) -> DataFrame:
    """Per area a zero-filled vector of counts aligned on ``years``, with its sums."""
    lo, hi = min(years), max(years)
    per_area = (yearly.where(F.col("year").between(lo, hi))
                .groupBy("area")
                .agg(F.map_from_entries(F.collect_list(F.struct("year", "incidents"))).alias("m")))
    vec = F.transform(F.array(*[F.lit(y) for y in years]),
                      lambda y: F.coalesce(F.col("m")[y], F.lit(0).cast("long")))
    return (per_area.select("area", vec.alias("v"))
            .withColumn("sx", F.aggregate("v", F.lit(0).cast("long"), lambda acc, x: acc + x))
            .withColumn("sxx", F.aggregate("v", F.lit(0).cast("long"), lambda acc, x: acc + x * x)))


def _pearson(n: int, sxy: Column) -> Column:
    """Pearson r of two series of ``n`` values from their sums; null when either is constant."""
    num = (F.lit(n) * sxy - F.col("sx") * F.col("sx_b")).cast("double")
    den_a = (F.lit(n) * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double")
    den_b = (F.lit(n) * F.col("sxx_b") - F.col("sx_b") * F.col("sx_b")).cast("double")
    return F.when((den_a != 0) & (den_b != 0),
                  F.greatest(F.lit(-1.0), F.least(F.lit(1.0), num / (F.sqrt(den_a) * F.sqrt(den_b)))))


def correlation_by_window(yearly: DataFrame, length: int = 5) -> DataFrame:
    """Pearson r of area pairs in every run of ``length`` years, beside the run a year earlier.

    A run counts if each of its years has an incident somewhere; it holds the areas with an incident
    in it. The result grows with areas and years, not with incidents.
    """
    runs = F.explode(F.sequence(F.col("year") - length + 1, F.col("year"))).alias("first_year")
    whole = (yearly.select("year").distinct().select(runs).groupBy("first_year").count()
             .where(F.col("count") == length))
    placed = yearly.select("area", "year", "incidents", runs).join(whole, "first_year", "left_semi")
    at = [F.sum(F.when(F.col("year") == F.col("first_year") + i, F.col("incidents")).otherwise(0)) for i in range(length)]
    series = placed.groupBy("first_year", "area").agg(
        F.array(*at).alias("v"), F.sum("incidents").alias("sx"),
        F.sum(F.col("incidents") * F.col("incidents")).alias("sxx"))
    other = series.select("first_year", *[F.col(c).alias(f"{c}_b") for c in ["area", "v", "sx", "sxx"]])
    sxy = sum((F.col("v")[i] * F.col("v_b")[i] for i in range(length)), F.lit(0))
    pairs = series.join(other, "first_year").where(F.col("area") < F.col("area_b")).select(
        "first_year", (F.col("first_year") + length - 1).alias("last_year"), F.col("area").alias("area_a"),
        "area_b", F.round(_pearson(length, sxy), 9).alias("r"))
    earlier = (Window.partitionBy("area_a", "area_b").orderBy("first_year").rangeBetween(-1, -1))
    return pairs.withColumn("previous_r", F.max("r").over(earlier))


def pair_correlations(yearly: DataFrame, years: list[int]) -> DataFrame:
    """Pearson r of every pair of areas' yearly counts; null when either series is constant.

    Pairs meet on the year; every area has a count, 0 at least, for each.
    """
    n = len(years)
    flat = yearly_vectors(yearly, years).select("area", "sx", "sxx", F.posexplode("v").alias("at", "x"))
    other = flat.select("at", *[F.col(c).alias(f"{c}_b") for c in ["area", "x", "sx", "sxx"]])
    pairs = (flat.join(other, "at").where(F.col("area") < F.col("area_b"))
             .groupBy("area", "area_b", "sx", "sxx", "sx_b", "sxx_b")
             .agg(F.sum(F.col("x") * F.col("x_b")).alias("sxy")))
    return pairs.select(F.col("area").alias("area_a"), F.col("area_b"), _pearson(n, F.col("sxy")).alias("r"))


def pairwise_correlation(yearly: DataFrame, years: list[int]) -> DataFrame:
    """``pair_correlations``, strongest first, whatever the sign. Correlations that are equal but for
    rounding share a place in the order, which then goes by area."""
    return rank_global(pair_correlations(yearly, years), [F.round(F.abs("r"), 12).desc_nulls_last(), F.col("area_a"), F.col("area_b")])


def adjacent_areas(boundaries: DataFrame) -> DataFrame:
    """Pairs of areas, ``area_a < area_b``, whose borders have an edge in common.

    A border is a ring of corners; an edge joins two different corners that follow each other, the
    last being followed by the first. Where a ring starts, which way it runs and whether it repeats
    its first corner make no difference. A border that is null, or holds a null corner or
    coordinate, has no edges.
    """
    known = ~F.exists("border", lambda p: p.isNull() | p["x"].isNull() | p["y"].isNull())
    following = F.concat(F.slice("border", 2, F.size("border")), F.slice("border", 1, 1))
    edges = F.zip_with("border", following, lambda p, q: F.struct(F.least(p, q).alias("p"), F.greatest(p, q).alias("q")))
    sides = (boundaries.where(known & (F.size("border") > 0))
             .select(F.col("beat").cast("int").alias("area"), F.explode(edges).alias("edge")).where("edge.p != edge.q"))
    other = sides.select(F.col("area").alias("area_b"), "edge")
    return (sides.withColumnRenamed("area", "area_a").join(other, "edge").where("area_a < area_b")
            .select("area_a", "area_b").distinct())


def adjacent_correlation(correlations: DataFrame, adjacent: DataFrame) -> DataFrame:
    """The correlations of adjacent areas, strongest first; at most a few neighbours per area."""
    near = correlations.join(adjacent, ["area_a", "area_b"]).select("area_a", "area_b", F.round("r", 9).alias("r"))
    return rank_bounded(near, [F.abs("r").desc_nulls_last(), F.col("area_a"), F.col("area_b")]) \
        .withColumn("rank", F.col("rank").cast("long"))


def welch_by_key(yearly: DataFrame, period_a: tuple[int, int], period_b: tuple[int, int],
                 alpha: float = 0.05) -> DataFrame:
    """Welch's unequal-variance t-test per area on yearly counts of two (overlapping) eras.

    Years without incidents are not samples; an area needs both samples to appear. With a
    single observation on a side the test is undefined (null, 'No'); with both variances
    zero the answer is 'Yes' exactly when the means differ.
    """
    in_a = F.col("year").between(*period_a)
    in_b = F.col("year").between(*period_b)
    x = F.col("incidents").cast("double")
    stats = (yearly.where(in_a | in_b).groupBy("area").agg(
        F.count(F.when(in_a, 1)).alias("n_a"), F.count(F.when(in_b, 1)).alias("n_b"),
        F.avg(F.when(in_a, x)).alias("mean_a"), F.avg(F.when(in_b, x)).alias("mean_b"),
        F.var_samp(F.when(in_a, x)).alias("var_a"), F.var_samp(F.when(in_b, x)).alias("var_b"))
        .where((F.col("n_a") > 0) & (F.col("n_b") > 0)))
    u = F.col("var_a") / F.col("n_a")
    v = F.col("var_b") / F.col("n_b")
    single = (F.col("n_a") < 2) | (F.col("n_b") < 2)
    flat = (F.col("var_a") == 0) & (F.col("var_b") == 0)
    undefined = single | flat
    t = F.when(~undefined, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(u + v))
    dof = F.when(~undefined, (u + v) * (u + v) /
                 (u * u / (F.col("n_a") - 1) + v * v / (F.col("n_b") - 1)))
    tested = stats.withColumns({"t": t, "dof": dof}).withColumn(
        "p", student_t_two_sided_p(F.col("t"), F.col("dof")))
    changed = (F.when(single, F.lit("No"))
               .when(flat, F.when(F.col("mean_a") != F.col("mean_b"), "Yes").otherwise("No"))
               .when(F.col("p") <= alpha, "Yes").otherwise("No"))
    return tested.select("area", "n_a", "n_b", "mean_a", "mean_b", "t", "dof", "p",
                         changed.alias("changed"))


def distinct_blocks_by_area(raw: DataFrame) -> DataFrame:
    """Estimated distinct normalised blocks per area, over all raw rows."""
    return (raw.select(area_of("beat").alias("area"), normalize_spaces("block").alias("block"))
            .where(F.col("area").isNotNull())
            .groupBy("area").agg(approx_distinct("block").alias("blocks")))


def heavy_blocks(current: DataFrame, support: float = 0.001) -> DataFrame:
    """Blocks holding at least ``support`` of current incidents, with their counts."""
    blocks = current.select(normalize_spaces("block").alias("block")).where(F.col("block").isNotNull())
    counts = blocks.groupBy("block").agg(F.count(F.lit(1)).alias("incidents"))
    total = blocks.agg(F.count(F.lit(1)).alias("total"))
    return (counts.crossJoin(F.broadcast(total)).where(F.col("incidents") >= support * F.col("total"))
            .drop("total"))


# --------------------------------------------------------------------------------------
# Jobs

CORRELATION_YEARS = [2016, 2017, 2018, 2019, 2020]


def area_count_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    yearly = count_by_area_year(load_current(spark, data_dir))
    return pairwise_correlation(yearly, CORRELATION_YEARS)


def adjacent_area_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where neighbouring areas move together: correlation of their yearly counts, strongest first."""
    yearly = count_by_area_year(load_current(spark, data_dir))
    return adjacent_correlation(pair_correlations(yearly, CORRELATION_YEARS),
                                adjacent_areas(read_table(spark, data_dir, "area_boundaries")))


def area_count_correlation_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """When areas start or stop moving together, over five years at a time."""
    return correlation_by_window(count_by_area_year(load_current(spark, data_dir)))


def area_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    yearly = count_by_area_year(load_current(spark, data_dir))
    return welch_by_key(yearly, (2011, 2019), (1989, 2011))


def approx_distinct_blocks_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_blocks_by_area(read_table(spark, data_dir, "incidents"))


def approx_top_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_blocks(load_current(spark, data_dir))


AREA_COUNT_CORRELATION_SQL = f"""
WITH cur AS ({CURRENT_INCIDENTS_SQL}),
c AS (SELECT area, year, count(*) AS n FROM cur
      WHERE area IS NOT NULL AND year BETWEEN 2016 AND 2020 GROUP BY 1, 2),
grid AS (SELECT a.area, y.year, coalesce(c.n, 0) AS n
         FROM (SELECT DISTINCT area FROM c) a CROSS JOIN range(2016, 2021) y(year)
         LEFT JOIN c ON c.area = a.area AND c.year = y.year),
s AS (SELECT area, sum(n) AS sx, sum(n * n) AS sxx FROM grid GROUP BY 1),
p AS (SELECT x.area AS area_a, y.area AS area_b, sum(x.n * y.n) AS sxy
      FROM grid x JOIN grid y ON x.year = y.year AND x.area < y.area GROUP BY 1, 2),
r AS (SELECT p.area_a, p.area_b,
             CASE WHEN 5 * sa.sxx - sa.sx * sa.sx = 0 OR 5 * sb.sxx - sb.sx * sb.sx = 0 THEN NULL
                  ELSE greatest(-1, least(1, CAST(5 * p.sxy - sa.sx * sb.sx AS DOUBLE)
                       / (sqrt(CAST(5 * sa.sxx - sa.sx * sa.sx AS DOUBLE))
                          * sqrt(CAST(5 * sb.sxx - sb.sx * sb.sx AS DOUBLE))))) END AS r
      FROM p JOIN s sa ON sa.area = p.area_a JOIN s sb ON sb.area = p.area_b)
SELECT area_a, area_b, r, row_number() OVER (ORDER BY round(abs(r), 12) DESC NULLS LAST, area_a, area_b) AS rank
FROM r
"""

ADJACENT_AREA_CORRELATION_SQL = f"""
WITH b AS (SELECT beat AS area, border, len(border) AS n FROM area_boundaries
           WHERE len(list_filter(border, lambda p: p IS NULL OR p.x IS NULL OR p.y IS NULL)) = 0),
i AS (SELECT area, border, n, unnest(range(1, n + 1)) AS k FROM b),
s AS (SELECT area, border[k] AS p, border[k % n + 1] AS q FROM i),
e AS (SELECT DISTINCT area, least((p.x, p.y), (q.x, q.y)) AS p, greatest((p.x, p.y), (q.x, q.y)) AS q FROM s
      WHERE p.x != q.x OR p.y != q.y),
a AS (SELECT DISTINCT a.area AS area_a, b.area AS area_b FROM e a JOIN e b ON a.p = b.p AND a.q = b.q AND a.area < b.area),
c AS (SELECT area_a, area_b, round(r, 9) AS r FROM ({AREA_COUNT_CORRELATION_SQL}) JOIN a USING (area_a, area_b))
SELECT area_a, area_b, r, row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, area_a, area_b) AS rank FROM c
"""

AREA_COUNT_CORRELATION_BY_WINDOW_SQL = f"""
WITH cur AS ({CURRENT_INCIDENTS_SQL}),
c AS (SELECT area, year, count(*) AS n FROM cur WHERE area IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2),
y AS (SELECT DISTINCT year FROM c),
w AS (SELECT a.year AS first_year FROM y a JOIN y b ON b.year BETWEEN a.year AND a.year + 4
      GROUP BY 1 HAVING count(*) = 5),
g AS (SELECT m.first_year, m.area, y.year, coalesce(c.n, 0) AS n
      FROM (SELECT DISTINCT first_year, area FROM w JOIN c ON year BETWEEN first_year AND first_year + 4) m
      JOIN y ON y.year BETWEEN m.first_year AND m.first_year + 4
      LEFT JOIN c ON c.area = m.area AND c.year = y.year),
p AS (SELECT a.first_year, a.area AS area_a, b.area AS area_b,
             CASE WHEN min(a.n) < max(a.n) AND min(b.n) < max(b.n) THEN round(corr(a.n, b.n), 9) END AS r
      FROM g a JOIN g b ON a.first_year = b.first_year AND a.year = b.year AND a.area < b.area GROUP BY 1, 2, 3)
SELECT p.first_year, p.first_year + 4 AS last_year, p.area_a, p.area_b, p.r, q.r AS previous_r
FROM p LEFT JOIN p q ON q.first_year = p.first_year - 1 AND q.area_a = p.area_a AND q.area_b = p.area_b
"""
