import random

from countywatch.llm.near_duplicates import near_duplicates
from tests.llm.rows import SCHEMA, odd_rows, prose


def _exact(rows, size=3, percent=85):
    """Smallest doc_id reachable over links, by comparing every pair."""
    sets = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets.append((doc_id, {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()))
    label = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j in range(i):
            b = sets[j][1]
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {c: min((d for (d, _), x in zip(sets, label) if x == c and d is not None), default=None) for c in set(label)}
    return sorted(((d, len(s), least[c]) for (d, s), c in zip(sets, label)), key=repr)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for group in range(12):
        source = prose(rng, 80).split()
        for _ in range(rng.randint(1, 12)):
            words = list(source)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = "changed"
            rows.append((len(rows), " ".join(words), "s", group))
    rows += odd_rows()
    rows.append((5, "the same id again", "s", 0))
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got), key=repr) == _exact(rows)
    assert all(r["kept"] == (r["doc_id"] is not None and r["doc_id"] == r["component_id"]) for r in got)


def test_crowded_group_hangs_together(spark):
    """300 variants that are all near the source, but not near each other."""
    rng = random.Random(4)
    source = prose(rng, 100).split()
    rows = [(1000, " ".join(source), "s", 0)]
    for i in range(300):
        words = list(source)
        for at in rng.sample(range(0, 100, 5), 2):
            words[at] = f"w{i}"
        rows.append((i, " ".join(words), "s", 0))
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["component_id"] for r in got} == {0}


def test_large_crowd_hangs_together(spark):
    """10,000 variants whose only near neighbour is the source."""
    rng = random.Random(6)
    source = prose(rng, 170).split()
    rows = [(10_000, " ".join(source), "s", 0)]
    for i in range(10_000):
        words = list(source)
        for at in rng.sample(range(2, 168, 3), 4):
            words[at] = f"w{i}"
        rows.append((i, " ".join(words), "s", 0))
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["component_id"] for r in got} == {0}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
