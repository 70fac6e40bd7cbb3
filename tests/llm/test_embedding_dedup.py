"""Links and components against all pairs."""

import numpy as np

from demandtree.llm.embedding_dedup import similar_embeddings


def test_links_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    rows = []
    for label in (1, 2, None):
        centres = rng.normal(size=(60, 64))
        near = np.concatenate([c + rng.normal(size=(6, 64)) * rng.choice([0.05, 0.1, 0.14]) for c in centres])
        rows += [(v.astype(np.float32).astype(float).tolist(), label) for v in near]
    rows += [rows[3], rows[3], ([2 * x for x in rows[3][0]], 1), (None, 1), ([0.0] * 64, 1), ([float("nan")] * 64, 1), ([], 1),
             ([None] + [1.0] * 63, 1), ([1.0, 2.0], 1), ([2.0, 4.0], 1)]
    ids = rng.permutation(len(rows)).tolist()
    frame = spark.createDataFrame([(i, *row, 1) for i, row in zip(ids, rows)], "vec_id long, embedding array<float>, label int, id int")
    found = {r.vec_id: r for r in similar_embeddings(frame).collect()}
    assert len(found) == len(rows)
    links = {i: set() for i in ids}
    sound = [(i, np.array(v, float), label) for i, (v, label) in zip(ids, rows) if v and label and None not in v and np.linalg.norm(v) > 0]
    for i, v, label in sound:
        for j, w, other in sound:
            if i != j and label == other and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                links[i].add(j)
    truth = sum(map(len, links.values()))
    assert all(found[i].n_links <= len(links[i]) for i in ids)
    assert sum(r.n_links for r in found.values()) >= 0.95 * truth > 500
    assert all(found[i].component_id == i and found[i].kept for i in ids if not links[i])
    copies = [i for i, row in zip(ids, rows) if row == rows[3]]
    assert len({found[i].component_id for i in copies}) == 1


def test_no_vectors(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert similar_embeddings(frame).collect() == []


def test_one_id_with_two_vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [0.0, 1.0], 1), (2, [0.0, 1.01], 1), (3, [1.0, 0.01], 1), (3, [1.0, 0.01], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in similar_embeddings(frame).collect())
    assert got == [(1, 1, 1), (1, 2, 1), (2, 1, 1), (3, 2, 1), (3, 2, 1)]
