"""Connected components and type-2 history against plain-Python versions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from countywatch.operators.graph import connected_components, star_edges, with_component_size
from countywatch.operators.history import merge_history, version_openings, versions
from countywatch.plans import facilities
from countywatch.sources.tables import FeedTables
from tests.conftest import as_rows


def union_find_components(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find_with_a_hub_and_a_chain(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(300)]
    members = [("hub", n) for n in nodes[:100]]                      # one group holding a third of the nodes
    members += [(f"c{i}", nodes[100 + i]) for i in range(60)] + [(f"c{i}", nodes[101 + i]) for i in range(60)]
    members += [(f"r{i}", rng.choice(nodes[170:])) for i in range(150)]
    df = spark.createDataFrame(members, "g string, node string")
    comps = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                                 star_edges(df, "g", "node"))
    got = {r["node"]: r["component"] for r in comps.collect()}
    pairs = []
    by_group = {}
    for g, n in members:
        by_group.setdefault(g, []).append(n)
    for ns in by_group.values():
        pairs += [(ns[0], x) for x in ns[1:]]
    assert got == union_find_components(nodes, pairs)


def test_component_sizes(spark):
    comps = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c")], "node string, component string")
    assert as_rows(with_component_size(comps)) == [("a", "a", 2), ("b", "a", 2), ("c", "c", 1)]


def test_co_located_groups_match_python(spark, sf_dir):
    air = FeedTables(spark, sf_dir).air_actions
    got = {r["ai"]: (r["component"], r["size"]) for r in facilities.co_located_facility_groups(spark, sf_dir).collect()}
    from countywatch.functions import text as tx
    zip_code = tx.clean_zip(tx.part(tx.split_parts("city_state_zip", ","), 2))
    rows = air.where(F.col("ai").isNotNull()).select("ai", tx.site_key("addressinfo", zip_code).alias("s")).collect()
    nodes = sorted({r["ai"] for r in rows})
    first_at = {}
    pairs = []
    for r in rows:
        if r["s"] is None:
            continue
        if r["s"] in first_at:
            pairs.append((first_at[r["s"]], r["ai"]))
        else:
            first_at[r["s"]] = r["ai"]
    want = union_find_components(nodes, pairs)
    sizes = {}
    for n, c in want.items():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {n: (c, sizes[c]) for n, c in want.items()}


def python_versions(rows):
    """rows: (ai, fetch_id, pos, name, key, addr) -> version tuples."""
    out = []
    by_ai = {}
    for r in sorted(set(rows), key=lambda r: (r[0], r[1], r[2])):
        by_ai.setdefault(r[0], []).append(r)
    for ai, rs in by_ai.items():
        opened = []
        for r in rs:
            if not opened or opened[-1][3:] != r[3:]:
                opened.append(r)
        for i, r in enumerate(opened):
            nxt = opened[i + 1][1] if i + 1 < len(opened) else None
            out.append((ai, i + 1, r[3], r[4], r[5], r[1], r[2], nxt, nxt is None))
    return sorted(out, key=repr)


def test_history_matches_python(spark, sf_dir):
    air = FeedTables(spark, sf_dir).air_actions
    rows = [tuple(r) for r in facilities.history_rows(air).collect()]
    got = as_rows(facilities.facility_versions(air))
    assert got == python_versions(rows)


def test_history_merge_equals_full_build(spark):
    attrs = ["facility_name", "county_key", "addressinfo"]
    rows = [("a", 1, 0, "Mill", "alder", "1 Rd"), ("a", 1, 5, "Mill", "alder", "1 Rd"),
            ("a", 2, 0, "Mill Inc", "alder", "1 Rd"), ("b", 1, 1, "Pier", None, None),
            ("a", 3, 0, "Mill", "alder", "1 Rd"), ("b", 3, 2, "Pier", "cedar", None), ("c", 3, 0, "Kiln", "x", "y"),
            ("a", 4, 0, "Mill", "alder", "1 Rd")]
    schema = "ai string, fetch_id long, pos long, facility_name string, county_key string, addressinfo string"
    df = spark.createDataFrame(rows, schema)
    full = versions(version_openings(df, "ai", attrs), "ai", attrs)
    early = df.where("fetch_id <= 2")
    stored = versions(version_openings(early, "ai", attrs), "ai", attrs)
    merged = merge_history(stored, df.where("fetch_id > 2"), "ai", attrs)
    assert as_rows(merged) == as_rows(full)
    replayed = merge_history(merged, df.where("fetch_id = 4"), "ai", attrs)
    assert as_rows(replayed) == as_rows(full)
    assert as_rows(full) == python_versions(rows)


def test_entity_clusters_link_spellings_and_sites_but_not_sister_plants(spark):
    # Made-up facility records of both feeds.
    air = spark.createDataFrame([
        ("1", "Riverbend Generating Station, LLC", "4400 Turbine Ridge Road", "Stoneport,EL,30671"),
        ("2", "Riverbend Generating Station LLC", "4400 Turbine Ridge Rd", "Stoneport,EL,30671"),
        ("3", "Sandpiper Ready Mix - Plant 1", "1 Quarry Rd", "Ironburg,EL,31541"),
        ("4", "Sandpiper Ready Mix - Plant 2", "9 Station Road", "Ironburg,EL,31541"),
        ("5", "Crescent Boatyard Inc", "4448 Station Rd", "Wolfburg,EL,30709"),
        ("6", "Crescent Boatyard Inc (New Owner)", "4448  station rd", "Wolfburg,EL,30709"),
        ("7", "Lone Works", None, None),
    ], "ai string, facility_name string, addressinfo string, city_state_zip string")
    water = spark.createDataFrame([
        ("1", "Riverbend Generating Station, L.L.C.", "4400 Turbine Ridge Road", "Stoneport,EL,30671"),
    ], "ai_id string, ai_name string, address string, city_state_zip string")
    rows = {(r["feed"], r["facility_id"]): (r["entity_id"], r["entity_size"])
            for r in facilities.entity_clusters(air, water).collect()}
    assert rows[("air", "1")] == rows[("air", "2")] == rows[("water", "1")] == ("air:1", 3)
    assert rows[("air", "3")] != rows[("air", "4")]
    assert rows[("air", "5")] == rows[("air", "6")] == ("air:5", 2)
    assert rows[("air", "7")] == ("air:7", 1)
