"""Groups of near-duplicate documents, found with an LSH forest of MinHash signatures.

Every document is its set of three-word shingles. Equal sets are joined first
and go on as one. A signature holds the least of 48 hashes of the set; a tree
of the forest sorts all documents by the signature read in an order of its
own. Neighbours there share a long prefix, and two sets with a Jaccard
similarity of 0.85 miss the first three hashes in all 16 trees once in about
four million cases.

A region is all documents that share the first three hashes of a tree. First a
document is compared with the next 256 of its region in the sorted order. Where
few documents share a region, these are all of them; in a crowded region they
are those with the longest common prefix.

Comparing signatures only proposes pairs; links are confirmed on the full
sets. First each document is held against its likeliest and its best-connected
neighbour, which joins most groups. Then the full sets of all documents of a
region that still lie in different groups are compared within one task, which
passes on only links that join groups. Crowded regions are compared block by
block. Documents of a region's main group meet only those outside it, so this
costs little where the first comparison joined nearly all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countywatch.operators.graph import connected_components
from countywatch.operators.joins import broadcast_if_small, materialize

HASHES, TREES = 48, 16
NEIGHBOURS = 256    # next documents in a tree's order that each one is compared with
BLOCK_ROWS, BLOCK_SHINGLES = 500, 1_000_000  # of a crowded region that are compared in one piece, about
LIKELY_HASHES = 26  # pairs with fewer equal hashes are not proposed, but still compared within their regions
_ODD = np.uint64(0x9E3779B97F4A7C15)
_DRAWN = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, (2, HASHES), dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """64-bit hashes of a text's distinct shingles.

    Letters A to Z are lower-cased and ASCII white space parts the words. A
    text of fewer words than a shingle is one shingle; without words it has none.
    """

    def __init__(self, words: int):
        self._words = words
        self._seen: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        if not words:
            return np.empty(0, np.uint64)
        seen = self._seen
        if len(seen) > 200_000:
            seen.clear()
        ids = [*map(seen.get, words)]
        if None in ids:
            for i, known in enumerate(ids):
                if known is None:
                    ids[i] = seen[words[i]] = int.from_bytes(hashlib.blake2b(words[i], digest_size=8).digest(), "little")
        h = np.array(ids, np.uint64)
        size = min(self._words, len(h))
        total = np.full(len(h) - size + 1, size, np.uint64)
        for k in range(size):
            total = _mixed(total * _ODD + h[k:len(h) - size + 1 + k])
        return np.unique(total)


def _node(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(HASHES, 2**32 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at:at + 4096, None] * _DRAWN[0] + _DRAWN[1]
        least = np.minimum(least, (part >> np.uint64(32)).min(0))
    return least.astype(np.uint32).view(np.int32)


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, text_hash, n_shingles, node, signature): equal sets share their ``node``; empty sets have none."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(shingle_words)
        for batch in batches:
            sets = [shingler(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text_hash": batch["text_hash"], "n_shingles": [len(s) for s in sets],
                                "node": [_node(s) if len(s) else None for s in sets],
                                "signature": [_signature(s) if len(s) else None for s in sets]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash")).mapInPandas(
        sign, "doc_id long, text_hash long, n_shingles long, node binary, signature array<int>")


def _turned() -> Column:
    """The signature in the order of ``tree``, which begins at its own three hashes."""
    first = 3 * F.col("tree")
    return F.concat(F.slice("signature", first + 1, HASHES), F.slice("signature", F.lit(1), first))


def shared_regions(nodes: DataFrame) -> DataFrame:
    """(region, tree, node, n) wherever a node shares the first three hashes of a tree with others; n nodes do."""
    places = nodes.select("node", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).select(
        F.xxhash64("tree", F.slice(_turned(), 1, 3)).alias("region"), "tree", "node")
    shared = places.groupBy("region").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return places.join(shared, "region")


def _likely(region: np.ndarray, signature: np.ndarray, seen: int, reach: int) -> tuple[np.ndarray, ...]:
    """Positions i < j of likely pairs and their equal hashes; j is not among the first ``seen`` rows."""
    found = [(np.empty(0, np.int64),) * 3]
    for apart in range(1, min(reach, len(region) - 1) + 1):
        i = np.flatnonzero(region[apart:] == region[:-apart])
        if not len(i):
            break
        i = i[i + apart >= seen]
        equal = (signature[i] == signature[i + apart]).sum(1)
        likely = equal >= LIKELY_HASHES
        found.append((i[likely], i[likely] + apart, equal[likely]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _in_order(regions: DataFrame, nodes: DataFrame) -> DataFrame:
    """The trees' sorted orders. Tasks take ranges of them; only a crowded region spreads over several."""
    rows = regions.join(nodes, "node").select("region", _turned().alias("signature"), "node", "n")
    # The next three hashes suffice to part a region; whole signatures would burden the driver, which sets the ranges.
    deeper = [F.when(F.col("n") > NEIGHBOURS, x) for x in (*[F.col("signature")[k] for k in (3, 4, 5)], F.col("node"))]
    return rows.repartitionByRange("region", *deeper).sortWithinPartitions("region", "signature", "node").drop("n")


def _windows(batches: Iterator[pd.DataFrame], reach: int) -> Iterator[tuple]:
    """(rows, i, j, equal) for each batch, which is preceded by the last rows before it."""
    before = None
    for batch in batches:
        rows = batch if before is None else pd.concat([before, batch], ignore_index=True)
        if len(rows):
            signature = np.concatenate(rows["signature"].to_numpy()).reshape(len(rows), -1)
            yield rows, *_likely(rows["region"].to_numpy(), signature, len(rows) - len(batch), reach)
        before = rows.iloc[-reach:]


def _chosen(rows: pd.DataFrame, i: np.ndarray, j: np.ndarray, equal: np.ndarray) -> Iterator[pd.DataFrame]:
    """Each row's likeliest and its best-connected partner."""
    degree = np.bincount(i, minlength=len(rows)) + np.bincount(j, minlength=len(rows))
    pair, node = np.arange(len(i)), rows["node"].to_numpy()
    for for_i, for_j in ((equal, equal), (degree[j], degree[i])):
        top = np.full(len(rows), -1, np.int64)
        np.maximum.at(top, i, for_i * len(i) + pair)
        np.maximum.at(top, j, for_j * len(i) + pair)
        at = np.flatnonzero(top >= 0)
        best = top[at] % len(i)
        peer = i[best] + j[best] - at
        yield pd.DataFrame({"node": node[at], "peer": node[peer], "equal": equal[best], "degree": degree[peer]})


def first_pairs(regions: DataFrame, nodes: DataFrame, reach: int = NEIGHBOURS) -> DataFrame:
    """Distinct (a, b), a < b: each node with its likeliest and its best-connected neighbour in all trees."""
    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, i, j, equal in _windows(batches, reach):
            if len(i):
                yield from _chosen(rows, i, j, equal)

    chosen = _in_order(regions, nodes).mapInPandas(choose, "node binary, peer binary, equal long, degree long")
    best = chosen.groupBy("node").agg(F.max(F.struct("equal", "degree", "peer"))["peer"].alias("likeliest"),
                                      F.max(F.struct("degree", "equal", "peer"))["peer"].alias("connected"))
    pairs = best.select("node", F.explode(F.array("likeliest", "connected")).alias("peer"))
    return pairs.select(F.least("node", "peer").alias("a"), F.greatest("node", "peer").alias("b")).distinct()


def shingle_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """(node, shingles) of the nodes in ``wanted`` (doc_id, node), read from the texts once more."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(shingle_words)
        for batch in batches:
            sets = [shingler(text) for text in batch["text"]]
            rows = [(node, s.view(np.int64)) for s, node in zip(sets, batch["node"]) if len(s) and _node(s) == node]
            yield pd.DataFrame(rows, columns=["node", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        broadcast_if_small(wanted, 1_000_000), "doc_id")
    return texts.select("text", "node").mapInPandas(read, "node binary, shingles array<long>").dropDuplicates(["node"])


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets share at least ``percent`` per cent of their union."""
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(end), F.col("shingles").alias(f"of_{end}")), end)
    both = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - both
    return pairs.where(100 * both >= percent * union).select(F.col("a").alias("src"), F.col("b").alias("dst"))


def _joining(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links (src, dst) that join the groups of two blocks, as few as connect all that are linked."""
    node, sizes = rows["node"].to_numpy(), rows["shingles"].map(len).to_numpy()
    left = np.flatnonzero(rows["block"] == rows["low"])
    right = np.flatnonzero(rows["block"] == rows["high"])
    label = np.unique(rows["component"].to_numpy(), return_inverse=True)[1]
    # Only shingles that several sets hold count; a matrix product counts them for all pairs.
    _, column, count = np.unique(np.concatenate(rows["shingles"].to_numpy()), return_inverse=True, return_counts=True)
    several = count[column] > 1
    owner, column = np.repeat(np.arange(len(rows)), sizes)[several], (np.cumsum(count > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(left), len(right)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, (start, start + 4096)))
        holds = np.zeros((len(rows), 4096), np.float32)
        holds[owner[part], column[part] - start] = 1
        both += holds[left] @ holds[right].T
    linked = 100 * both >= percent * (sizes[left][:, None] + sizes[right] - both)
    linked &= label[left][:, None] != label[right]
    found = []
    for i in np.flatnonzero(linked.any(1)):
        at, peers = left[i], right[linked[i]]
        groups, first = np.unique(label[peers], return_index=True)
        found += [(node[at], node[peer]) for peer in peers[first[groups != label[at]]]]
        label[np.isin(label, groups)] = label[at]
    return pd.DataFrame(found, columns=["src", "dst"])


def links_in_regions(regions: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(src, dst): links that join all linked ``groups`` of each region in ``regions`` (region, node)."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            starts = np.flatnonzero(rows["region"].diff() != 0)
            for start, end in zip(starts, starts[1:]):
                yield _joining(rows.iloc[start:end], percent)
            rest = rows.iloc[starts[-1]:] if len(starts) else None
        if rest is not None:
            yield _joining(rest, percent)

    members = materialize(regions.select("region", "node").join(groups, "node"))
    mixed = members.groupBy("region").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    rows = members.join(mixed.select("region"), "region", "left_semi").join(sets, "node")
    rows = rows.select("region", "node", "component", "shingles", *[F.lit(0).alias(c) for c in ("block", "low", "high")])
    return rows.repartition("region").sortWithinPartitions("region").mapInPandas(compare, "src binary, dst binary").distinct()


def links_in_crowds(crowds: DataFrame, nodes: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(src, dst): links that join all linked ``groups`` of each region in ``crowds`` (region, node)."""
    load = F.lit(1 / BLOCK_ROWS) + F.col("n_shingles") / BLOCK_SHINGLES
    members = materialize(crowds.select("region", "node").join(groups, "node").join(
        nodes.select("node", load.alias("load")), "node"))
    main = F.max(F.struct("load", "component"))
    parts = (members.groupBy("region", "component").agg(F.sum("load").alias("load"))
             .groupBy("region").agg(main.alias("main"), F.sum("load").alias("load"), F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("region", F.col("main.component").alias("main"), F.ceil("main.load").alias("inside"),
                     F.greatest(F.ceil(F.col("load") - F.col("main.load")), F.lit(1)).alias("outside")))
    rows = members.join(broadcast_if_small(materialize(parts)), "region")
    is_main, drawn = F.col("component") == F.col("main"), F.xxhash64("node")
    block = F.when(is_main, F.col("outside") + F.pmod(drawn, "inside")).otherwise(F.pmod(drawn, "outside"))
    others = F.col("outside") + F.when(is_main, 0).otherwise(F.col("inside")) - 1
    rows = rows.select("region", "node", "component", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), others)).alias("other"))
    rows = rows.select("region", "node", "component", "block", F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high")).join(sets, "node")
    return rows.groupBy("region", "low", "high").applyInPandas(lambda x: _joining(x, percent), "src binary, dst binary")


def _largest_of_each_node(regions: DataFrame) -> DataFrame:
    return regions.groupBy("node").agg(F.max(F.struct("n", "region")).alias("r")).select("r.*", "node")


def near_duplicates(docs: DataFrame, percent: int = 85, shingle_words: int = 3) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id, kept, text_hash.

    ``component_id`` is the smallest doc_id reachable over links. Null, empty
    and blank texts link with nothing. Rows that share a doc_id are looked at
    one by one; ``text_hash`` (xxhash64) tells them apart. Forest and signature are tuned for 80 per cent and more.
    """
    rows = materialize(signatures(docs, shingle_words))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"))
    nodes = materialize(nodes)
    regions = materialize(shared_regions(nodes))
    first = materialize(first_pairs(regions, nodes.select("node", "signature")))
    ends = materialize(regions.select("node").distinct())
    sets = materialize(shingle_sets(docs, materialize(nodes.join(ends, "node").select("doc_id", "node")), shingle_words))
    links = materialize(confirm(first, sets, percent))
    crowds = materialize(regions.where(F.col("n") > NEIGHBOURS))
    # One region for each node joins most of what is left, so few are still apart when all regions are compared.
    for part in (_largest_of_each_node(regions), regions):
        groups = materialize(connected_components(ends, links))
        links = materialize(links.unionByName(links_in_regions(part.where(F.col("n") <= NEIGHBOURS), groups, sets, percent)))
    groups = connected_components(ends, links)
    if not crowds.isEmpty():
        for part in (_largest_of_each_node(crowds), crowds):
            groups = materialize(groups)
            links = materialize(links.unionByName(links_in_crowds(part, nodes, groups, sets, percent)))
            groups = connected_components(ends, links)

    placed = nodes.select("node", "doc_id").join(groups, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), "doc_id")
    least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = placed.join(least, "component").select("node", "component_id")
    return rows.select("doc_id", "text_hash", "n_shingles", "node").join(classes, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "doc_id") == F.col("doc_id"), F.lit(False)).alias("kept"), "text_hash")
