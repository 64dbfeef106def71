"""Clusters of vectors against plain whole-number arithmetic, on small made-up vectors."""

from __future__ import annotations

import hashlib
import math
import random

from trafficlens.llm import centroids


def plain_clusters(rows, clusters, rounds, seed):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    centres = [v for _, v in sorted(kept, key=lambda r: (digest(f"{seed}:{r[0]}"), r[1]))[:clusters]]
    far = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    nearest = lambda v: min(range(len(centres)), key=lambda c: (far(v, centres[c]), c))
    for _ in range(rounds):
        homes = [nearest(v) for _, v in kept]
        for c in range(len(centres)):
            own = [v for (_, v), home in zip(kept, homes) if home == c]
            centres[c] = [sum(x) // len(own) for x in zip(*own)] if own else centres[c]
    found = [(i, nearest(v), far(v, centres[nearest(v)])) for i, v in kept]
    inertia = [sum(d for _, home, d in found if home == c) for c in range(len(centres))]
    return sorted((i, c, d, inertia[c], sum(inertia), digest(",".join(map(str, centres[c])))) for i, c, d in found)


def test_clusters_as_by_plain_arithmetic(spark):
    rng = random.Random(7)
    rows = [(i, [rng.gauss(i % 5, 0.7) for _ in range(4)]) for i in range(400)]
    # Made-up odd rows: copies, ties, and vectors that can't be used.
    rows += [(500 + i, [0.5, 0.5, 0.5, 0.5]) for i in range(200)] + [rows[0], (700, None), (701, []), (702, [1.0] * 3), (703, [1.0, None, 1.0, 1.0]), (704, [math.nan] * 4), (705, [math.inf, 0.0, 0.0, 0.0])]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, cluster int, vector string").repartition(4)
    for clusters, rounds in ((6, 4), (8, 0), (1, 3)):
        found = centroids.cluster(df, clusters, rounds, dimensions=4)
        assert sorted(map(tuple, found.collect())) == plain_clusters(rows, clusters, rounds, 3)
    few = df.where("vec_id IN (1, 2, 700)")
    assert sorted(map(tuple, centroids.cluster(few, 8, 10, dimensions=4).collect())) == plain_clusters([r for r in rows if r[0] in (1, 2)], 8, 10, 3)
    assert centroids.cluster(df.where("vec_id >= 700"), dimensions=4).count() == 0
