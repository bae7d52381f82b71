"""Near-equal vectors, over rows made up for the test."""

from __future__ import annotations

import numpy as np

from moodtide.llm import vectors


def test_links_match_brute_force(spark, monkeypatch):
    random = np.random.default_rng(3)
    centres = random.standard_normal((5, 16))
    x = np.concatenate([centres[k % 5] + 0.15 * random.standard_normal(16) for k in range(60)]).reshape(60, 16)
    x[10] = x[0]
    rows = [(k, [float(c) for c in v], k % 2) for k, v in enumerate(x)]
    odd = [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, [None] * 16, 1), (104, rows[0][1], None), (105, [], 0), (106, rows[0][1][:8], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(60)[:, None] % 2 == np.arange(60) % 2)
    root = np.arange(60)
    for _ in range(60):
        root = np.where(linked, root[None, :], 60).min(axis=1)
    want = {k: (int(linked[k].sum()) - 1, int(root[k])) for k in range(60)} | {k: (0, k) for k in range(100, 107)}
    for block in (2_048, 4):
        monkeypatch.setattr(vectors, "BLOCK_ROWS", block)
        got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.similar_vectors(df).collect()}
        assert got == want
    assert vectors.similar_vectors(df.limit(0)).isEmpty()
