"""Learned recommendations: every law of the result, and the fit of the model."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import recommendations as rec
from quarry.sources.tables import read_table


@pytest.fixture(scope="module")
def learned(spark, sf001):
    ratings = read_table(spark, sf001, "ratings")
    pairs = rec.mean_ratings(ratings).persist()
    return ratings, pairs, rec.fit_factors(pairs)


def test_model_is_better_than_the_mean_rating(learned):
    _, pairs, model = learned
    row = rec.model_error(pairs, model).first()
    assert row.pairs == pairs.count() and row.model_mse < 0.5 * row.mean_rating_mse


@pytest.mark.parametrize("block", [10 ** 5, 700])
def test_best_movies_of_every_user(learned, block):
    ratings, pairs, model = learned
    got: dict[int, list] = {}
    for r in sorted(rec.recommend_for_all(ratings, model, block=block).collect()):
        got.setdefault(r.user_id, []).append((r.rank, r.movie_id, r.predicted))
    users = {r.user_id: np.array(r.factors) for r in model.users.collect()}
    movies = {r.movie_id: np.array(r.factors) for r in model.movies.collect()}
    assert set(users) == set(got) == {r.user_id for r in pairs.select("user_id").distinct().collect()}
    liked: dict[int, set] = {}
    for r in ratings.where("rating > 3 and rating <= 5").collect():
        liked.setdefault(r.user_id, set()).add(r.movie_id)
    for user, found in got.items():
        assert [f[0] for f in found] == list(range(1, 11))
        best = sorted((-float(users[user] @ v), m) for m, v in movies.items() if m not in liked.get(user, ()))[:10]
        assert np.allclose([f[2] for f in found], [-b[0] for b in best], atol=1e-5)
        assert len({f[1] for f in found} - liked.get(user, set())) == 10


def test_users_who_like_nearly_everything(spark):
    rows = [(10 ** 12, m, 5) for m in range(4)] + [(2, m, 4) for m in range(3)] + [(3, 3, 1), (3, 0, 0), (4, 1, None)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating int")
    got = rec.recommend_for_all(ratings, rec.fit_factors(rec.mean_ratings(ratings))).groupBy("user_id").agg(
        F.sort_array(F.collect_list("movie_id"))).collect()
    assert {tuple(r)[0]: tuple(r)[1] for r in got} == {2: [3], 3: [0, 1, 2, 3]}


def test_no_ratings(spark):
    none = spark.createDataFrame([], "user_id long, movie_id long, rating int")
    assert rec.recommend_for_all(none, rec.fit_factors(rec.mean_ratings(none))).count() == 0
