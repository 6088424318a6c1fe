"""Clustering and vector codes against plain whole-number versions."""

from __future__ import annotations

import hashlib

import numpy as np

from ledgerwatch.llm import pivot_clusters, vector_codes

# Made up for the tests: vectors that can't take part.
UNUSABLE = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1e30] * 8]


def table(spark, vectors, unusable=UNUSABLE):
    """Rows of (vec_id, embedding, label) with ids 0, 3, 6, ... and the unusable ones after them."""
    rows = [(3 * i, None if v is None else [None if x is None else float(x) for x in v], i % 3 or None)
            for i, v in enumerate([*vectors, *unusable])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)


def whole(vectors):
    return np.floor(np.float32(vectors).astype(float) * 1024).astype(np.int64)


def squares(points, others):
    return ((points[:, None, :] - others[None]) ** 2).sum(2)


def mixed_vectors(seed, n=300):
    """Clustered, unclustered and repeated vectors of 8 components."""
    rng = np.random.default_rng(seed)
    middles = rng.normal(size=(5, 8))
    return np.concatenate([middles[rng.integers(0, 5, n)] + rng.normal(size=(n, 8)) * 0.05,
                           rng.normal(size=(n, 8)), np.repeat(middles[:1], n, axis=0)])


def test_clusters_equal_plain_rounds(spark):
    vectors = mixed_vectors(1)
    got = {r["vec_id"]: r for r in pivot_clusters.cluster(table(spark, vectors), 6, 4, length=8).collect()}
    points = whole(vectors)
    assert got.keys() == {3 * i for i in range(len(points))}
    order = sorted(range(len(points)), key=lambda i: hashlib.sha256(f"3:{3 * i}".encode()).hexdigest())
    centroids = points[order[:6]]
    for _ in range(4):
        nearest = squares(points, centroids).argmin(1)
        centroids = np.array([points[nearest == c].sum(0) // max((nearest == c).sum(), 1) if (nearest == c).any() else m
                              for c, m in enumerate(centroids)])
    apart = squares(points, centroids)
    nearest, least = apart.argmin(1), apart.min(1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    for i, c in enumerate(nearest):
        want = (c, least[i], least[nearest == c].sum(), least.sum(), digests[c])
        assert tuple(got[3 * i])[1:] == want


def test_bounds_hold_and_spare_comparisons():
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(6, 8)) * 2000
    points = np.int64(middles[rng.integers(0, 6, 500)] + rng.normal(size=(500, 8)) * 20)
    pivots, centroids = np.int64(middles), np.int64(middles + rng.normal(size=(6, 8)) * 20)
    bounds = pivot_clusters.lower_bounds(pivot_clusters.distances(points, pivots), centroids, pivots)
    exact = np.sqrt(squares(points, centroids))
    assert (bounds <= exact).all()
    assert (bounds <= exact.min(1)[:, None]).mean() < 0.3


def test_few_or_no_vectors(spark):
    few = pivot_clusters.cluster(table(spark, [[1.0] * 8, [1.0] * 8, [2.0] * 8]), 8, 2, length=8).collect()
    assert len(few) == 3 and {r["inertia"] for r in few} == {0}
    none = pivot_clusters.cluster(table(spark, []), length=8)
    assert none.count() == 0 and none.columns == list(few[0].asDict())


def test_codes_equal_plain_rounds(spark):
    vectors = mixed_vectors(3)
    codes, books = vector_codes.compress(table(spark, vectors), parts=2, entries=20, rounds=3)
    got = {r["vec_id"]: (r["label"], r["code"], r["error"]) for r in codes.collect()}
    points = whole(vectors)
    assert got.keys() == {3 * i for i in range(len(points))}
    code, error = [""] * len(points), np.zeros(len(points), int)
    for part in range(2):
        mine = points[:, 4 * part : 4 * part + 4]
        book = mine[:20]
        for _ in range(3):
            nearest = squares(mine, book).argmin(1)
            book = np.array([mine[nearest == e].sum(0) // (nearest == e).sum() if (nearest == e).any() else old
                             for e, old in enumerate(book)])
        assert (books[part] == book).all()
        apart = squares(mine, book)
        code = [c + f"{e:02x}" for c, e in zip(code, apart.argmin(1), strict=True)]
        error += apart.min(1)
    assert got == {3 * i: (i % 3 or None, code[i], error[i]) for i in range(len(points))}


def test_trees_cover_their_points_and_decide_whole_subtrees():
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(8, 4)) * 3000
    points = np.unique(np.int64(middles[rng.integers(0, 8, 900)] + rng.normal(size=(900, 4)) * 30), axis=0)
    tree, place = vector_codes.build_tree(points, np.ones(len(points), int), net_points=40)
    assert (tree.points[place] == points).all()
    for starts, ends, radii in tree.levels():
        assert starts[0] == 0 and ends[-1] == len(points) and (ends[:-1] == starts[1:]).all()
        for a, b, r in zip(starts, ends, radii, strict=True):
            assert np.sqrt(((tree.points[a:b] - tree.points[a]) ** 2).sum(1)).max() <= r + 1e-6
    ranges = list(tree.assign(np.int64(middles)))
    assert sum(len(starts) for starts, *_ in ranges) < 100
    for starts, ends, entry, _ in ranges:
        for a, b, e in zip(starts, ends, entry, strict=True):
            assert (squares(tree.points[a:b], np.int64(middles)).argmin(1) == e).all()


def test_codes_of_huge_few_and_no_vectors(spark):
    # Whole numbers beyond what floating point holds exactly.
    huge = [[100_000.5, 3.0], [-100_000.25, 3.0], [100_000.0, 3.0]]
    codes, books = vector_codes.compress(table(spark, huge, []), parts=2, entries=2, rounds=1)
    assert {r["vec_id"]: r["error"] for r in codes.collect()} == {0: 256**2, 3: 0, 6: 256**2}
    assert books.tolist() == [[[102400256], [-102400256]], [[3072], [3072]]]
    codes, books = vector_codes.compress(table(spark, []))
    assert codes.count() == 0 and books.size == 0
