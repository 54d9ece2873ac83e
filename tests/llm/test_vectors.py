import numpy as np
import pytest

from countywatch.llm.vectors import link_vectors


@pytest.mark.parametrize("cell,tile", [(8192, 4096), (16, 8)])
def test_links_equal_a_comparison_of_all_pairs(spark, cell, tile):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(10, 8))
    x = np.concatenate([centres[rng.integers(0, 10, 90)] + rng.normal(size=(90, 8)) * 0.35, np.repeat(centres[:1], 6, 0)]).astype(np.float32)
    rows = [(i, [float(v) for v in row], "extra") for i, row in enumerate(x)]
    bad = [(200, None, "x"), (201, [0.0] * 8, "x"), (202, [float("nan")] * 8, "x"), (203, [1.0, None] + [0.0] * 6, "x"), (204, [float("inf")] * 8, "x")]
    got = link_vectors(spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, node string"), cell_vectors=cell, tile=tile)
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got.collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.arange(len(x))
    for _ in x:
        label = np.array([label[row].min() for row in near])
    for i in range(len(x)):
        assert got[i] == (near[i].sum() - 1, label[i], label[i] == i)
    assert all(got[b[0]] == (0, b[0], True) for b in bad)


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
