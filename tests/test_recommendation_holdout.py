"""The test of recommendations: hidden movies and both lists against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

from quarry.plans import recommendation_holdout as holdout
from quarry.plans import recommendations
from quarry.sources.tables import read_table


def test_against_plain_python(spark, odd):
    ratings = read_table(spark, odd, "ratings")
    liked, latest = defaultdict(set), {}
    for r in ratings.where("rating > 3").collect():
        liked[r.user_id].add(r.movie_id)
        if r.time_stamp.strip().isdigit():
            latest[r.user_id] = max(latest.get(r.user_id, (0, 0)), (int(r.time_stamp), r.movie_id))
    hidden = {u: movie for u, (_, movie) in latest.items() if len(liked[u]) > 1}
    for user, movie in hidden.items():
        liked[user].discard(movie)
    fans = Counter(m for movies in liked.values() for m in movies)
    popular = sorted(fans, key=lambda m: (-fans[m], m))
    want = {}
    for user, movie in hidden.items():
        shown = [m for m in popular if m not in liked[user]][:10]
        want[user] = (movie, shown.index(movie) + 1 if movie in shown else None)

    result = holdout.holdout_test(ratings).persist()
    got = {r.user_id: (r.movie_id, r.popular_rank) for r in result.collect()}
    assert got == want and result.count() == len(want) > 50

    rest = ratings.join(spark.createDataFrame(list(hidden.items()), "user_id long, movie_id long"), ["user_id", "movie_id"], "left_anti")
    lists = recommendations.recommend_for_all(rest, recommendations.fit_factors(recommendations.mean_ratings(rest)))
    learned = {(r.user_id, r.movie_id): r.rank for r in lists.collect()}
    same = sum(r.learned_rank == learned.get((r.user_id, r.movie_id)) for r in result.collect())
    # Sums of floating point numbers in another order may swap movies that are predicted nearly alike.
    assert same >= 0.98 * len(want)
    shares = holdout.found_shares(result).first()
    assert shares.popular_found == sum(rank is not None for _, rank in want.values()) / len(want)


def test_users_without_a_hidden_movie(spark):
    rows = [(1, 5, 5, "9"), (1, 5, 4, "10"), (2, 5, 5, "x"), (2, 6, 5, None), (3, 5, 5, " 7 "), (3, 6, 4, "7"), (3, 9, 3, "8"), (4, 1, None, "3")]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, time_stamp string")
    assert [tuple(r) for r in holdout.last_liked(ratings).collect()] == [(3, 6)]
    assert holdout.holdout_test(ratings.limit(0)).count() == 0
