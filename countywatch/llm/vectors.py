"""Near-duplicate vectors by an exact metric range join.

A cosine of 0.9 is a Euclidean distance of 0.447 between unit vectors, so the
join is a range join in a metric space. Pivots cut the space into cells. By
the triangle inequality a vector can only have a partner in another cell if
it lies within that distance of the cell's border; it is copied there, and
then every cell finds the partners of its own vectors without the others.
Large cells are cut into tiles of bounded size. Equal vectors are joined
beforehand and count by their number.

In spaces of many dimensions without structure most vectors lie near most
borders. The join is then still exact, but compares nearly all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countywatch.operators.graph import connected_components
from countywatch.operators.joins import materialize

CELL_VECTORS = 8_192   # vectors per pivot
TILE = 4_096           # vectors on each side of a tile
_ROWS = 512            # rows of a tile that are compared at once


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Unit vectors in double precision."""
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _tile_links(tile: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links between a tile's own vectors and its others: how many per own vector, and a forest of them."""
    own, other = tile[tile["own"]], tile[~tile["own"]]
    if own.empty or other.empty:
        return pd.DataFrame({"node": [], "peer": [], "n": []}).astype("int64")
    a, b = _matrix(own["vec"]), _matrix(other["vec"])
    ids, peers, weight = own["node"].to_numpy(), other["node"].to_numpy(), other["weight"].to_numpy()
    fast_b = b.astype(np.float32).T.copy()
    counts, forest = np.zeros(len(a), np.int64), {}

    def root(x):
        while forest.setdefault(x, x) != x:
            forest[x] = forest[forest[x]]
            x = forest[x]
        return x

    for at in range(0, len(a), _ROWS):
        rough = a[at:at + _ROWS].astype(np.float32) @ fast_b
        near = rough >= cosine + 1e-5
        i, j = np.nonzero((rough >= cosine - 1e-5) & ~near)
        near[i, j] = np.einsum("ij,ij->i", a[at + i], b[j]) >= cosine  # too close for single precision
        counts[at:at + _ROWS] = near @ weight
        for row in np.flatnonzero(near.sum(1) > (near & (ids[at:at + _ROWS, None] == peers)).sum(1)):
            mine = root(int(ids[at + row]))
            for peer in peers[near[row]].tolist():
                theirs = root(peer)
                if theirs != mine:
                    forest[max(mine, theirs)] = mine = min(mine, theirs)
    edges = [(x, root(x), 0) for x in forest if root(x) != x]
    found = [(int(x), int(x), int(n)) for x, n in zip(ids, counts) if n]
    return pd.DataFrame(found + edges, columns=["node", "peer", "n"], dtype="int64")


def link_vectors(embeddings: DataFrame, cosine: float = 0.9, cell_vectors: int = CELL_VECTORS,
                 tile: int = TILE) -> DataFrame:
    """One row per input row: vec_id, n_links, component_id, kept.

    Takes ``vec_id`` and ``embedding``; all vectors must have equal length.
    Null and zero vectors and those with a null or non-finite component link
    with nothing. Rows that share a ``vec_id`` count one by one.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("vec"))
    sound = F.coalesce(F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists("vec", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    rows = materialize(rows.withColumn("vec", F.when(sound, F.col("vec"))))
    points = materialize(rows.where("vec is not null").groupBy("vec").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("weight")))
    n = points.count()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.col("vec_id").isNotNull().alias("kept"))
    # Two ids may share the smallest row of a vector; the hash of the vector tells points apart.
    chosen = points.orderBy(F.xxhash64("vec"), "node").limit(math.ceil(n / cell_vectors)).collect()
    pivots = _matrix(pd.Series([np.array(r["vec"]) for r in chosen]))
    gaps = np.maximum(np.linalg.norm(pivots[:, None] - pivots[None], axis=2), 1e-12) if len(pivots) <= 2000 else None
    reach = math.sqrt(2 - 2 * cosine) + 1e-6

    def to_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in range(0, len(batch), 1000):
                some = batch.iloc[part:part + 1000]
                near = _matrix(some["vec"]) @ pivots.T
                home = near.argmax(1)
                apart = gaps[home] if gaps is not None else np.maximum(
                    np.sqrt(np.maximum(0, 2 - 2 * pivots[home] @ pivots.T)), 1e-12)
                i, cell = np.nonzero((near[np.arange(len(near)), home][:, None] - near) <= reach * apart)
                yield some.iloc[i].assign(cell=cell, home=home[i] == cell)

    cells = materialize(points.mapInPandas(to_cells, "vec array<float>, node long, weight long, cell long, home boolean"))
    sizes = cells.groupBy("cell").agg(F.ceil(F.count_if("home") / tile).cast("int").alias("own_blocks"),
                                      F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("all_blocks"))
    placed = cells.join(F.broadcast(sizes), "cell").where("own_blocks > 0")  # one row per pivot
    block = F.xxhash64("node")
    others = placed.select("cell", F.explode(F.sequence(F.lit(0), F.col("own_blocks") - 1)).alias("i"),
                           F.pmod(block, F.col("all_blocks")).cast("int").alias("j"),
                           F.lit(False).alias("own"), "node", "weight", "vec")
    own = placed.where("home").select("cell", F.pmod(block, F.col("own_blocks")).cast("int").alias("i"),
                                      F.explode(F.sequence(F.lit(0), F.col("all_blocks") - 1)).alias("j"),
                                      F.lit(True).alias("own"), "node", "weight", "vec")
    links = materialize(own.unionByName(others).groupBy("cell", "i", "j").applyInPandas(
        lambda t: _tile_links(t, cosine), "node long, peer long, n long"))
    counts = links.where("node = peer").groupBy("node").agg(F.sum("n").alias("n"))
    groups = connected_components(points.select("node"), links.where("node != peer").select(
        F.col("node").alias("src"), F.col("peer").alias("dst")))
    classes = points.select("vec", "node").join(counts, "node", "left").join(groups, "node")
    return rows.join(classes, "vec", "left").select(
        "vec_id", (F.coalesce("n", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "vec_id") == F.col("vec_id"), F.lit(False)).alias("kept"))
