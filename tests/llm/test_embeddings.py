"""Vector groups against the cosines of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tesela.llm import embeddings


def plain(rows, similarity=0.9):
    """Links and smallest reachable row, from all pairs."""
    good = {}
    for i, v in rows:
        if v and None not in v and np.isfinite(v).all() and any(v):
            good[i] = np.array(v, float)
    links = {i: set() for i, _ in rows}
    for i, a in good.items():
        for j, b in good.items():
            if i != j and len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= similarity:
                links[i].add(j)
    root = {i: i for i in links}
    for _ in rows:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in links}
    return {i: (len(links[i]), root[i], root[i] == i) for i in links}


@pytest.mark.parametrize("block", [3, 2000])
def test_links_equal_those_of_all_pairs(table, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", block)
    monkeypatch.setattr(embeddings, "BUCKET_ROWS", 8)
    rnd = np.random.default_rng(5)
    vectors = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] + [1.0] * 7, [float("inf")] * 8]
    for size in (1, 1, 2, 5, 30):
        centre = rnd.standard_normal(8)
        near = [(centre + 0.02 * rnd.standard_normal(8)).tolist() for _ in range(size)]
        vectors += near + near[:2] + [[2 * x for x in near[0]]]
    vectors += [[1.0, 2.0], [1.0, 2.1], [1e-150] * 8]
    rows = [(i, v) for i, v in enumerate(vectors)]
    got = embeddings.near_duplicate_vectors(table(rows, "vec_id long, embedding array<double>"), recall=0.999999)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got.collect()} == plain(rows)


def test_pairs_at_the_threshold_are_found_at_the_stated_rate():
    signs, tables = embeddings.table_sizes(1_000_000)
    rnd = np.random.default_rng(2)
    a = rnd.standard_normal((2000, 16))
    a /= np.linalg.norm(a, axis=1)[:, None]
    side = rnd.standard_normal(a.shape)
    side -= (side * a).sum(1)[:, None] * a
    b = 0.9 * a + np.sqrt(1 - 0.81) * side / np.linalg.norm(side, axis=1)[:, None]
    met = (embeddings.signatures(a, signs, tables) == embeddings.signatures(b, signs, tables)).any(axis=1)
    assert met.mean() > embeddings.RECALL - 0.02


def test_empty_table_gives_no_rows(table):
    assert embeddings.near_duplicate_vectors(table([], "vec_id long, embedding array<float>, label int")).collect() == []
