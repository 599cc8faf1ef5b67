import itertools

import numpy as np

from nearpass.llm.embedding_dedup import nearest_point, near_duplicate_vectors
from tests.llm.test_simhash import components


def test_nearest_lattice_point_against_all_points_near():
    x = np.random.default_rng(1).uniform(0, 1, (40, 8))
    grid = np.array([p for p in itertools.product((0, 1), repeat=8) if sum(p) % 2 == 0] + [(0.5,) * 8], dtype=float)
    best = ((x[:, None] - grid) ** 2).sum(axis=2).min(axis=1)
    got = nearest_point(x)
    assert (((x - got) ** 2).sum(axis=1) <= best + 1e-12).all()
    assert (got.sum(axis=1) % 2 == 0).all() and ((got % 1 == 0).all(axis=1) | (got % 1 == 0.5).all(axis=1)).all()


def test_links_against_brute_force(spark):
    """Clusters with noise around the limit, exact and scaled copies, and rows that link with nothing."""
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 64))
    rows = [(b + rng.normal(size=64) * s, i % 3) for i, b in enumerate(base) for s in (0, 0.05, 0.12, 0.15)]
    rows += [rows[0], rows[0], (rows[0][0] * 4, 0), (rows[0][0], 1), (rows[0][0][:32], 0)]
    table = [(i, [float(np.float32(x)) for x in v], label) for i, (v, label) in enumerate(rows)]
    good = {i: (np.array(v), label) for i, v, label in table}
    odd = [None, [0.0] * 64, [float("nan")] * 64, [float("inf")] * 64, [None] * 64, []]
    table += [(200 + i, v, 0) for i, v in enumerate(odd)] + [(300, table[0][1], None), (301, table[0][1], None)]

    def linked(a, b):
        (x, k), (y, m) = good[a], good[b]
        return a != b and k == m and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98

    frame = spark.createDataFrame(table, "vec_id long, embedding array<float>, label int").repartition(3)
    got = {r.vec_id: r for r in near_duplicate_vectors(frame).collect()}
    assert len(got) == len(table)
    expected = {a: sum(linked(a, b) for b in good) for a in good}
    assert sum(got[a].n_links for a in good) >= 0.97 * sum(expected.values()) > 100
    assert all(got[a].n_links <= n for a, n in expected.items())
    labels = components(good, linked)
    assert np.mean([got[a].component_id == labels[a] for a in good]) > 0.97
    assert all(got[i].n_links == 0 and got[i].kept for i, *_ in table[len(good) :])
    assert near_duplicate_vectors(frame.limit(0)).count() == 0


def test_rows_are_linked_by_their_own_vectors(spark):
    """One id has two different vectors, and a row without an id lies between two others."""
    a, b = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    rows = [(1, a, 0), (1, b, 0), (2, b, 0), (None, a, 0), (3, [1.0, 0.01, 0.0], 0), (None, [0.0, 0.0, 1.0], 0)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in got) == [(0, 0, 0), (0, 2, 1), (1, 1, 1), (1, 2, 1), (2, 1, 1), (3, 2, 1)]
