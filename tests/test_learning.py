"""Route ranking and learned models against brute-force checks."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from linewise.operators.graph import pagerank
from linewise.operators.inner_product import best_unseen_items
from linewise.plans import flights, inputs, learning


def numpy_pagerank(edges, d=0.85):
    nodes = sorted({s for s, _, _ in edges} | {t for _, t, _ in edges})
    ix = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for s, t, x in edges:
        w[ix[s], ix[t]] += x
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    n = len(nodes)
    r = np.full(n, 1 / n)
    for _ in range(3000):
        r = (1 - d) / n + d * (r @ p + r[out == 0].sum() / n)
    return {k: r[i] for k, i in ix.items()}


def test_pagerank_small_graph_with_dangling_node_and_loop(spark):
    # Made-up graph for the test: D has no out-edges, C links to itself.
    edges = [("A", "B", 3), ("A", "C", 1), ("B", "C", 2), ("C", "A", 1), ("C", "C", 4), ("B", "D", 1)]
    df = spark.createDataFrame(edges, "src STRING, dst STRING, weight BIGINT")
    got = {r.node: r for r in pagerank(df).collect()}
    exp = numpy_pagerank(edges)
    assert math.isclose(sum(r["rank"] for r in got.values()), 1.0, rel_tol=1e-9)
    for k, v in exp.items():
        assert abs(got[k]["rank"] - v) <= 1e-6 * v
    assert got["D"]["out_weight"] == 0 and got["C"]["in_weight"] == 7


def test_airport_rank_matches_power_iteration(spark, sf0001):
    fl = inputs.flights(spark, sf0001)
    edges = [(r[0], r[1], r[2]) for r in fl.groupBy("origin", "dest").count().collect()]
    exp = numpy_pagerank(edges)
    got = {r.airport: r for r in flights.airport_route_rank(fl).collect()}
    assert set(got) == set(exp)
    for k, v in exp.items():
        assert abs(got[k]["rank"] - v) <= 1e-6 * v
    assert sum(r.n_out for r in got.values()) == fl.count() == sum(r.n_in for r in got.values())


def test_hotspots_assign_points_to_nearest_centre(spark, sf0001):
    inc = inputs.incidents(spark, sf0001)
    points = learning.incident_points(inc)
    model = learning.fit_hotspots(points, k=5)
    centers = np.array(model.clusterCenters())
    coords = np.array([(r.lat, r.lon) for r in points.collect()])
    nearest = np.argmin(((coords[:, None, :] - centers[None, :, :]) ** 2).sum(2), axis=1)
    summary = learning.incident_hotspot_clusters(inc, k=5).collect()
    assert sorted(r.n_incidents for r in summary) == sorted(np.bincount(nearest, minlength=5).tolist())
    assert sum(r.n_incidents for r in summary) == len(coords)


def test_delay_classifier_uses_every_flight(spark, sf0001):
    r = learning.flight_delay_classifier_at(spark, sf0001).first()
    assert r.n_train + r.n_test == inputs.flights(spark, sf0001).count()


def test_recommendations_are_unseen_and_ranked(spark, sf001):
    rt, mv = inputs.ratings(spark, sf001), inputs.movies(spark, sf001)
    recs = learning.rating_prediction_model(rt, mv, n=5)
    seen = rt.select("user_id", "movie_id").distinct()
    assert recs.join(seen, ["user_id", "movie_id"]).count() == 0
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("m"))
    assert per_user.where("n != m or n > 5").count() == 0
    quality = learning.rating_model_quality(rt).first()
    assert quality.n_test > 0 and math.isfinite(quality.rmse) and quality.rmse < 1.1 * quality.baseline_rmse


@pytest.fixture(scope="module")
def factors(spark):
    """Made-up factors of 60 users and 3,000 items, and what each user has seen."""
    rng = np.random.default_rng(2)
    tastes = rng.gamma(1.0, 1.0, (25, 8))
    users = (tastes[rng.integers(0, 25, 60)] * rng.uniform(0.5, 1.5, (60, 8))).astype(np.float32)
    items = (tastes[rng.integers(0, 25, 3000)] * rng.uniform(0.2, 1.8, (3000, 8))).astype(np.float32)
    seen = {u: set(rng.choice(3000, 2995 if u == 0 else 5 * u, replace=False).tolist()) for u in range(60)}
    tables = [spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(m)], "id INT, features ARRAY<FLOAT>")
              for m in (users, items)]
    pairs = spark.createDataFrame([(u, i) for u, s in seen.items() for i in s], "user_id INT, item_id INT")
    scores = users @ items.T
    best = {u: sorted(set(range(3000)) - seen[u], key=lambda i: (-scores[u, i], i))[:10] for u in seen}
    return *tables, pairs, best


@pytest.mark.parametrize("margin, recall", [(20, 0.9), (10_000, 1.0)])
def test_index_finds_the_best_unseen_items(factors, margin, recall):
    users, items, seen, best = factors
    got = {}
    for row in best_unseen_items(users, items, seen, 10, margin=margin).orderBy("rank").collect():
        got.setdefault(row.user_id, []).append(row.item_id)
    assert {u: len(found) for u, found in got.items()} == {u: len(want) for u, want in best.items()}
    hits = [len(set(got[u]) & set(want)) / len(want) for u, want in best.items()]
    assert sum(hits) / len(hits) >= recall


def test_rating_model_finds_planted_tastes(spark):
    # Made-up ratings: users like the movies of their own kind.
    rows = [(u, m, 5.0 if u % 2 == m % 2 else 1.0) for u in range(60) for m in range(40)]
    quality = learning.rating_model_quality(spark.createDataFrame(rows, "user_id INT, movie_id INT, rating DOUBLE")).first()
    assert quality.n_test > 300 and quality.rmse < 0.5 < 1.5 < quality.baseline_rmse
