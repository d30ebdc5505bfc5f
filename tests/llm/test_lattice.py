"""Near-duplicate vectors against all pairs. All vectors are made up for the tests."""

import numpy as np

from tickersift.llm.lattice import nearest_points, near_duplicate_vectors, neighbours

VECTORS = "vec_id long, embedding array<float>, label int, links string, component_id string"


def test_nearest_points_are_nearest():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 8)) * 3
    found = nearest_points(x)
    assert ((found * 2 % 2 == 0).all(axis=1) | (found * 2 % 2 == 1).all(axis=1)).all() and (found.sum(axis=1) % 2 == 0).all()
    # A point of the lattice is the nearest one exactly if none of its neighbours is nearer.
    own = ((x - found) ** 2).sum(axis=1)
    around = ((x[:, None] - found[:, None] - neighbours()) ** 2).sum(axis=2)
    assert len(neighbours()) == 240 and (own <= around.min(axis=1) + 1e-9).all()


def wanted(rows, least=0.98):
    units = []
    for _, vector, label in rows:
        usable = vector and label is not None and None not in vector and np.isfinite(vector).all() and any(vector)
        units.append(np.array(vector, np.float32).astype(float) / np.linalg.norm(np.array(vector, np.float32).astype(float)) if usable else None)
    linked = [[j for j in range(len(rows)) if j != i and units[i] is not None and units[j] is not None and rows[i][2] == rows[j][2]
               and len(units[i]) == len(units[j]) and units[i] @ units[j] >= least] for i in range(len(rows))]
    found = []
    for i, (vec_id, _, _) in enumerate(rows):
        reached, open_ = {i}, [i]
        while open_:
            new = set(linked[open_.pop()]) - reached
            reached |= new
            open_ += new
        component = min((rows[j][0] for j in reached if rows[j][0] is not None), default=None)
        found.append((repr(vec_id), len(linked[i]), repr(component), vec_id == component))
    return sorted(found)


def test_links_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("tickersift.llm.lattice.BLOCK", 50)  # so that the large group takes several blocks
    rng = np.random.default_rng(2)

    def near(centre, spread):
        return (centre + rng.normal(size=len(centre)) * spread / len(centre) ** 0.5).tolist()

    rows = [(n, rng.normal(size=64).tolist(), int(rng.integers(3))) for n in range(300)]
    centre = rng.normal(size=64)
    centre /= np.linalg.norm(centre)
    rows += [(n, near(centre, 0.12), 1) for n in range(1000, 1180)]          # a large group around one centre
    for n in range(2000, 2060, 3):                                           # chains, also across labels
        start = rng.normal(size=64)
        start /= np.linalg.norm(start)
        rows += [(n, start.tolist(), 0), (n + 1, near(start, 0.17), 0), (n + 2, near(start, 0.1), n % 2)]
    rows += [(n, rows[4][1], rows[4][2]) for n in range(3000, 3040)] + [(2, rows[2][1], rows[2][2])]
    nan, inf = float("nan"), float("inf")
    rows += [(None, rows[4][1], rows[4][2]), (None, rng.normal(size=64).tolist(), 1), (4000, None, 1), (4001, [], 1), (4002, [0.0] * 64, 1),
             (4003, [nan] * 64, 1), (4004, [inf] + [1.0] * 63, 1), (4005, [None] + [1.0] * 63, 1), (4006, rows[4][1], None),
             (4007, [1e-38] * 64, 2), (4008, [1e38] * 64, 2), (4009, [1.0] * 32, 2), (4010, [2.0] * 32, 2)]
    table = spark.createDataFrame([(*row, "clash", "clash") for row in rows], VECTORS).repartition(5)
    got = sorted((repr(r.vec_id), r.n_links, repr(r.component_id), r.kept) for r in near_duplicate_vectors(table).collect())
    assert got == wanted(rows)


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], VECTORS)).collect() == []
