"""Ratings load, similar users and recommendations."""

from __future__ import annotations

import pytest

from quarry.plans import ratings as rt
from tests.oracle import check_against_sql, duck

CASES = [
    (rt.ratings_load, rt.RATINGS_LOAD_SQL),
    (rt.similar_users_job, rt.SIMILAR_USERS_SQL),
    (rt.recommend_items_for_user, rt.RECOMMEND_ITEMS_FOR_USER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), data_dir, sql)


def test_recommend_example(spark):
    rows = [(1, 10, 5), (1, 20, 2), (2, 10, 4), (2, 20, 5), (2, 30, 4), (3, 10, 5), (3, 30, 5),
            (3, 30, 4), (4, 10, 3), (4, 40, 5)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating int")
    got = [(r.rank, r.movie_id, r.frequency) for r in rt.recommend_for_user(ratings, 1).orderBy("rank").collect()]
    assert got == [(1, 30, 3), (2, 20, 1)]
    sim = sorted(tuple(r) for r in rt.similar_users(ratings, 1).collect())
    assert sim == [(2, 1), (3, 1)]
    assert [tuple(r) for r in rt.similar_users(ratings, 1, threshold=4).collect()] == [(3, 1)]


def test_load_replaces_and_sets_rejects_aside(spark, odd, scratch):
    rt.run_ratings_load(spark, odd, scratch)
    rt.run_ratings_load(spark, odd, scratch)
    kept = spark.read.parquet(f"{scratch}/ratings").count()
    rejected = spark.read.parquet(f"{scratch}/ratings_rejected").count()
    total = duck(odd).execute("SELECT count(*) FROM ratings").fetchone()[0]
    assert kept + rejected == total and rejected > 0


def test_distinct_raters_within_bounds(spark, sf001):
    got = {r.movie_id: r.raters for r in rt.approx_distinct_raters_by_movie(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "SELECT movie_id, count(DISTINCT user_id) FROM ratings GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for movie, n in exact.items():
        assert got[movie] == n if n < 100 else abs(got[movie] - n) <= 0.05 * n
