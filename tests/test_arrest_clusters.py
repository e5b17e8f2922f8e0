"""k-means laws: nearest centre, centre = mean, sizes, examples and category counts."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.plans import arrest_clusters as ac
from quarry.plans.incidents import load_current


@pytest.fixture(scope="module")
def clustered(spark, sf001):
    points = ac.arrest_points(load_current(spark, sf001)).persist()
    centres = ac.fit_centres(points)
    return points, centres, ac.assign(points, centres).toPandas()


def test_centres_are_means_and_points_nearest(clustered):
    _, centres, pdf = clustered
    c = np.array(centres)
    assert len(c) == 5 and list(map(tuple, c)) == sorted(map(tuple, c))
    x = pdf[ac.AXES].to_numpy(float)
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
    assert (d[np.arange(len(x)), pdf.cluster.to_numpy()] <= d.min(1) + 1e-9).all()
    for k in range(5):
        members = x[pdf.cluster.to_numpy() == k]
        assert np.allclose(members.mean(0), c[k], atol=1e-6)


def test_summary_examples_categories(spark, clustered):
    points, centres, pdf = clustered
    assigned = ac.assign(points, centres)
    summary = {r.cluster: r for r in ac.cluster_summary(assigned).collect()}
    assert sum(r.size for r in summary.values()) == len(pdf)
    for r in summary.values():
        assert 0 <= r.hour <= 23 and 1 <= r.weekday <= 7 and 1 <= r.month <= 12
    ex = ac.cluster_examples(assigned).toPandas()
    for k, part in ex.groupby("cluster"):
        want = sorted(pdf[pdf.cluster == k].id)[:5]
        assert sorted(part.id) == want
    cats = ac.cluster_categories(assigned).toPandas()
    for k, part in cats.groupby("cluster"):
        assert part.arrests.sum() == summary[k].size
        ordered = part.sort_values("rank")
        assert list(ordered["rank"]) == list(range(1, len(part) + 1))
        assert (ordered.arrests.diff().fillna(0) <= 0).all()


def test_ties_go_to_smaller_cluster(spark):
    df = spark.createDataFrame([(1, 1, 1)], "hour int, weekday int, month int")
    got = df.select(ac.nearest([(0.0, 1.0, 1.0), (2.0, 1.0, 1.0)])).first()[0]
    assert got == 0
