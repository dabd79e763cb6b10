"""Links between embeddings against the cosines of all pairs."""

import numpy as np
import pytest

from quarry.llm import metric_join
from quarry.llm.metric_join import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, row string"


def compared(rows, least=0.93):
    """``(vec_id, n_links, component_id, kept)`` from all pairs; ids are unique."""
    unit = {}
    for i, vector, label, _ in rows:
        if label is not None and vector and None not in vector and np.isfinite(vector).all() and any(vector):
            v = np.array(vector, dtype=np.float32).astype(float)
            unit[i] = (label, len(v)), v / np.linalg.norm(v)
    ids = list(unit)
    partners = {r[0]: set() for r in rows}
    for space in {s for s, _ in unit.values()}:
        own = [i for i in ids if unit[i][0] == space]
        all_vectors = np.array([unit[i][1] for i in own])
        for a, b in zip(*np.nonzero(np.triu(all_vectors @ all_vectors.T >= least, 1))):
            partners[own[a]].add(own[b]), partners[own[b]].add(own[a])
    root = {}
    for i in sorted(partners):
        todo = [i] if i not in root else []
        while todo:
            if (j := todo.pop()) not in root:
                root[j] = i
                todo += partners[j]
    return {(i, len(p), root[i], root[i] == i) for i, p in partners.items()}


def vectors(seed, dims=12):
    """Scattered vectors, chains, one tight group and one of equal vectors with a third of a label each, and some odd ones."""
    rng = np.random.default_rng(seed)
    noise = rng.normal(size=(500, dims))
    hot = rng.normal(size=dims) + rng.normal(size=(300, dims)) * 0.05
    loose = rng.normal(size=dims) + rng.normal(size=(200, dims)) * 0.25
    chain = [[np.cos(a), np.sin(a)] + [0] * (dims - 2) for a in np.arange(0, 3, 0.3)]
    equal = [rng.normal(size=dims)] * 250
    found = [*noise, *hot, *loose, *chain, *equal]
    order = rng.permutation(len(found))
    rows = [(int(i), [float(x) for x in found[k]], int(k % 7 == 0), "x") for i, k in enumerate(order)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * dims, [1.0, None], [1.0] * (dims - 1) + [nan], [inf] * dims, [1e-30] * dims, [1.0] * dims, [1.0] * 3, [2.0] * 3]
    return rows + [(5000 + i, v, 0, "x") for i, v in enumerate(odd)] + [(6000, rows[0][1], None, "x"), (6001, rows[0][1], None, "x")]


@pytest.mark.parametrize(("cell_rows", "least"), [(10**9, 0.93), (60, 0.93), (15, 0.93), (60, 0.6)])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, cell_rows, least):
    monkeypatch.setattr(metric_join, "CELL_ROWS", cell_rows)
    rows = vectors(seed=cell_rows % 97)
    got = [tuple(r) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), least).collect()]
    assert len(got) == len(rows) and set(got) == compared(rows, least)


def test_a_tight_group_over_many_cells_is_wholly_linked(spark, monkeypatch):
    monkeypatch.setattr(metric_join, "CELL_ROWS", 50)
    rng = np.random.default_rng(1)
    center = rng.normal(size=8)
    rows = [(i, "0", [float(x) for x in center + rng.normal(size=8) * 0.02]) for i in range(2000)]
    found = metric_join.link_vectors(spark.createDataFrame(rows, "row long, space string, vector array<float>"), 0.93)
    assert {r.n_links for r in found.where("n_links IS NOT NULL").collect()} == {1999}


def test_repeated_ids_and_an_empty_table(spark):
    rows = [(1, [1.0, 0.0], 0, ""), (1, [1.0, 0.0], 0, ""), (None, [1.0, 0.1], 0, ""), (2, [0.0, 1.0], 0, "")]
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(str, got.collect())) == sorted(
        f"Row(vec_id={i}, n_links={n}, component_id={c}, kept={k})" for i, n, c, k in [(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (2, 0, 2, True)]
    )
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
