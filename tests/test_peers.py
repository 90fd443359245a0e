import random

import numpy as np

from tickerlake.operators.peers import CLUSTER_FEATURES, fundamentals_clusters, nearest_peers


def brute_force(points, k):
    names = [p[0] for p in points]
    vecs = np.array([p[1] for p in points])
    out = set()
    for i, name in enumerate(names):
        d = np.sqrt(((vecs - vecs[i]) ** 2).sum(axis=1))
        others = [(float(d[j]), names[j]) for j in range(len(names)) if j != i]
        for dist, peer in others:
            rank = 1 + sum(1 for o, _ in others if o < dist)
            if rank <= k:
                out.add((name, peer, round(dist, 9), rank))
    return out


def test_grid_search_equals_brute_force(spark):
    rng = random.Random(3)
    pts = [(f"T{i:03d}", [rng.gauss(0, 1) for _ in range(4)]) for i in range(120)]
    pts += [("FAR1", [9.0, -9.0, 9.0, 9.0]), ("DUP1", pts[0][1]), ("DUP2", pts[0][1])]
    df = spark.createDataFrame(pts, "ticker string, z array<double>")
    got = {(r.ticker, r.peer, round(r.distance, 9), r.rank) for r in nearest_peers(df, 5).collect()}
    assert got == brute_force(pts, 5)


def test_every_ticker_gets_a_cluster(spark):
    rows = [(f"LOW{i}", *[1.0 + i / 100] * 8) for i in range(6)] + [(f"HIGH{i}", *[90.0 + i / 100] * 8) for i in range(6)]
    rows += [("HALF", None, None, *[90.0] * 6), ("NONE", *[None] * 8)]
    schema = "ticker string, " + ", ".join(f"{name} double" for name in CLUSTER_FEATURES)
    found = {r.ticker: r.cluster for r in fundamentals_clusters(spark.createDataFrame(rows, schema), k=2).collect()}
    assert set(found) == {r[0] for r in rows}
    assert len({found[f"LOW{i}"] for i in range(6)}) == 1
    assert {found[f"HIGH{i}"] for i in range(6)} == {found["HALF"]} != {found["LOW0"]}
