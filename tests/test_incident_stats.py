"""Area correlation, Welch test and sketch-based summaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions.stats import student_t_two_sided_p
from quarry.plans import incident_stats as st
from quarry.plans.incidents import CURRENT_INCIDENTS_SQL, count_by_area_year, load_current
from quarry.sources.tables import read_table
from tests.oracle import check_against_sql, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_correlation_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(st.area_count_correlation(spark, data_dir), data_dir,
                      st.AREA_COUNT_CORRELATION_SQL)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_correlation_by_window_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(st.area_count_correlation_by_window(spark, data_dir), data_dir,
                      st.AREA_COUNT_CORRELATION_BY_WINDOW_SQL)


def test_correlation_small_case(spark):
    yearly = spark.createDataFrame(
        [(a, 2016 + i, n) for a, series in [(1, [1, 2, 3]), (2, [6, 4, 2]), (3, [5, 5, 5])]
         for i, n in enumerate(series)], "area int, year int, incidents long")
    got = {(r.area_a, r.area_b): r.r for r in st.pairwise_correlation(yearly, [2016, 2017, 2018]).collect()}
    assert got[(1, 2)] == pytest.approx(-1.0)
    assert got[(1, 3)] is None and got[(2, 3)] is None


def test_student_t_p_values(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (2.228138852, 10.0)], "t double, dof double")
    got = [r[0] for r in df.select(student_t_two_sided_p(F.col("t"), F.col("dof"))).collect()]
    assert got == pytest.approx([0.5, 0.183503, 0.05], abs=1e-6)


def test_welch_small_case(spark):
    rows = [(7, 2012 + i, n) for i, n in enumerate([1, 2, 3, 4, 5])] + \
           [(7, 1995 + i, n) for i, n in enumerate([2, 4, 6, 8, 10])] + \
           [(8, 2012, 3), (8, 1990, 4), (8, 1991, 5)] + \
           [(9, 2012, 3), (9, 2013, 3), (9, 1990, 4), (9, 1991, 4)]
    yearly = spark.createDataFrame(rows, "area int, year int, incidents long")
    got = {r.area: r for r in st.welch_by_key(yearly, (2011, 2019), (1989, 2011)).collect()}
    a = got[7]
    assert (a.n_a, a.n_b) == (5, 5)
    assert a.t == pytest.approx(-1.897367, abs=1e-6)
    assert a.dof == pytest.approx(5.882353, abs=1e-6)
    assert a.p == pytest.approx(0.107531, abs=1e-6)
    assert a.changed == "No"
    assert got[8].t is None and got[8].changed == "No"
    assert got[9].p is None and got[9].changed == "Yes"


def test_welch_matches_sql_statistics(spark, sf001):
    got = {r.area: r for r in st.area_period_change(spark, sf001).collect()}
    con = duck(sf001)
    sql = f"""
    WITH cur AS ({CURRENT_INCIDENTS_SQL}),
    c AS (SELECT area, year, count(*) AS n FROM cur WHERE area IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2)
    SELECT area, count(*) FILTER (WHERE year BETWEEN 2011 AND 2019) AS n_a,
           count(*) FILTER (WHERE year BETWEEN 1989 AND 2011) AS n_b,
           avg(n) FILTER (WHERE year BETWEEN 2011 AND 2019) AS mean_a,
           avg(n) FILTER (WHERE year BETWEEN 1989 AND 2011) AS mean_b
    FROM c GROUP BY 1 HAVING n_a > 0 AND n_b > 0"""
    want = con.execute(sql).fetchall()
    assert len(want) == len(got) > 0
    for area, n_a, n_b, mean_a, mean_b in want:
        r = got[area]
        assert (r.n_a, r.n_b) == (n_a, n_b)
        assert r.mean_a == pytest.approx(mean_a) and r.mean_b == pytest.approx(mean_b)
        assert r.changed in ("Yes", "No")


def test_distinct_blocks_within_bounds(spark, sf001):
    raw = read_table(spark, sf001, "incidents")
    got = {r.area: r.blocks for r in st.distinct_blocks_by_area(raw).collect()}
    con = duck(sf001)
    exact = dict(con.execute("""
        SELECT TRY_CAST(beat AS INTEGER) a,
               count(DISTINCT regexp_replace(regexp_replace(block, '^\\s+|\\s+$', '', 'g'), ' {2,}', ' ', 'g'))
        FROM incidents WHERE TRY_CAST(beat AS INTEGER) IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for area, n in exact.items():
        if n < 100:
            assert got[area] == n
        else:
            assert abs(got[area] - n) <= 0.05 * n


def test_heavy_blocks_within_bounds(spark, sf001):
    got = {r.block: r.incidents for r in st.approx_top_blocks(spark, sf001).collect()}
    con = duck(sf001)
    exact = dict(con.execute(f"""
        WITH cur AS ({CURRENT_INCIDENTS_SQL})
        SELECT regexp_replace(regexp_replace(block, '^\\s+|\\s+$', '', 'g'), ' {{2,}}', ' ', 'g'), count(*)
        FROM cur GROUP BY 1""").fetchall())
    n = sum(exact.values())
    for block, c in exact.items():
        if c >= 0.001 * n:
            assert block in got
    for block, est in got.items():
        assert exact[block] >= 0.0005 * n
        assert abs(est - exact[block]) <= 0.0005 * n


def _student_t_two_sided(t: float, dof: float) -> float:
    """2 * P(T > |t|) by integrating the density numerically (no special functions)."""
    import math

    import numpy as np
    u = np.linspace(0.0, 1.0, 400_001)[:-1]
    x = abs(t) + u / (1.0 - u)
    log_c = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - 0.5 * math.log(dof * math.pi)
    dens = np.exp(log_c - (dof + 1) / 2 * np.log1p(x * x / dof)) / (1.0 - u) ** 2
    return float(2 * np.trapezoid(dens, u))


def test_welch_against_brute_force(spark, sf001):
    import math

    import numpy as np
    rows = st.area_period_change(spark, sf001).collect()
    yearly = {}
    for r in count_by_area_year(load_current(spark, sf001)).collect():
        yearly.setdefault(r.area, {})[r.year] = r.incidents
    checked = 0
    for r in rows:
        a = np.array([n for y, n in yearly[r.area].items() if 2011 <= y <= 2019], dtype=float)
        b = np.array([n for y, n in yearly[r.area].items() if 1989 <= y <= 2011], dtype=float)
        assert (r.n_a, r.n_b) == (len(a), len(b))
        if len(a) < 2 or len(b) < 2 or (a.var() == 0 and b.var() == 0):
            assert r.t is None and r.p is None
            continue
        u, v = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
        t = (a.mean() - b.mean()) / math.sqrt(u + v)
        dof = (u + v) ** 2 / (u * u / (len(a) - 1) + v * v / (len(b) - 1))
        p = _student_t_two_sided(t, dof)
        assert r.t == pytest.approx(t) and r.dof == pytest.approx(dof)
        # The truncated integral misses up to ~2e-6 of tail mass at one degree of freedom.
        assert r.p == pytest.approx(p, abs=1e-5)
        assert r.changed == ("Yes" if r.p <= 0.05 else "No")
        checked += 1
    assert checked > 10
