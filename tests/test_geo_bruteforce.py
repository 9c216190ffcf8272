"""Grid-based neighbour searches agree with brute force over all pairs."""

from __future__ import annotations

import math
import random

import pytest

from wxarchive.operators import geo

R = 6373.0


def haversine(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    h = min(h, 1.0)
    return 2 * R * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def make_points(seed: int, n: int = 120):
    """Random positions with clusters, co-located stations, the poles and the date line."""
    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        kind = rnd.random()
        if kind < 0.3:
            lat, lon = rnd.uniform(-90, 90), rnd.uniform(-180, 180)
        elif kind < 0.8:
            lat, lon = 45 + rnd.gauss(0, 0.3), 170 + rnd.gauss(0, 8)
            lon = (lon + 180) % 360 - 180
        else:
            lat, lon = rnd.choice([(89.99, 10.0), (-89.5, 3.0), (0.0, 179.99), (0.0, -179.99)])
        pts.append((f"S{i:04d}", round(lat, 4), round(lon, 4)))
    pts += [("S9000", pts[5][1], pts[5][2]), ("S9001", pts[5][1], pts[5][2]), ("A0000", pts[7][1], pts[7][2])]
    return pts


def frame(spark, pts):
    return spark.createDataFrame(pts, "id string, latitude double, longitude double")


@pytest.mark.parametrize("seed", [1, 2])
def test_nearest_neighbours(spark, seed):
    pts = make_points(seed)
    got = {r.id: (r.neighbour_id, r.distance) for r in geo.nearest_neighbours(frame(spark, pts)).collect()}
    assert len(got) == len(pts)
    for p in pts:
        best = min(((haversine(p[1:], q[1:]), q[0]) for q in pts if q[0] != p[0]))
        assert got[p[0]][0] == best[1], p
        assert math.isclose(got[p[0]][1], best[0], rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("k", [1, 4])
def test_closest_pairs(spark, k):
    pts = make_points(3)
    rows = geo.closest_pairs(frame(spark, pts), k).collect()
    pairs = sorted((haversine(a[1:], b[1:]), a[0], b[0]) for a in pts for b in pts if a[0] < b[0])
    assert [(r.rank, r.id1, r.id2) for r in rows] == [(i + 1, p[1], p[2]) for i, p in enumerate(pairs[:k])]


@pytest.mark.parametrize("radius", [25.0, 300.0])
def test_pairs_within_and_clusters(spark, radius):
    pts = make_points(4)
    got = {(r.id1, r.id2) for r in geo.pairs_within(frame(spark, pts), radius).collect()}
    want = {(a[0], b[0]) for a in pts for b in pts if a[0] < b[0] and haversine(a[1:], b[1:]) <= radius}
    assert got == want
    parent = {p[0]: p[0] for p in pts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in want:
        parent[find(a)] = find(b)
    groups = {}
    for p in pts:
        groups.setdefault(find(p[0]), []).append(p[0])
    expected = {i: (min(g), len(g)) for g in groups.values() for i in g}
    stations = spark.createDataFrame(
        [(i, str(la), str(lo), "", "", "", "", "", "") for i, la, lo in pts],
        "id string, latitude string, longitude string, elevation string, state string, name string, "
        "gsn_flag string, hcn_crn_flag string, wmo_id string")
    clusters = {r.id: (r.cluster_id, r.cluster_size) for r in geo.proximity_clusters(stations, radius).collect()}
    assert clusters == expected
