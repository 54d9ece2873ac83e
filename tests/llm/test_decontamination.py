import random

from countywatch.llm.decontamination import Benchmark, contaminated, without_benchmark
from tests.llm.rows import SCHEMA, odd_rows, prose


def _tiled(doc, item, least=5):
    """Greedy string tiling as published: mark a longest free match until none is left."""
    in_doc, in_item = set(), set()
    while True:
        best = (least - 1, 0, 0)
        for i in range(len(doc)):
            for j in range(len(item)):
                n = 0
                while (i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n]
                       and i + n not in in_doc and j + n not in in_item):
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < least:
            return len(in_item)
        in_doc.update(range(i, i + n))
        in_item.update(range(j, j + n))


def test_coverage_equals_plain_tiling():
    rng = random.Random(1)
    for _ in range(150):
        item = rng.sample(range(100), 30)
        doc = []
        for _ in range(5):
            at = rng.randrange(25)
            doc += item[at:at + rng.randint(4, 15)] + rng.sample(range(200, 300), rng.randint(0, 3))
        text = [" ".join(f"w{x}" for x in words) for words in (doc, item)]
        found = Benchmark([(7, text[1])]).find(text[0], 0.0)
        assert (found[0]["matched_words"] if found else 0) == _tiled(doc, item)


def test_short_items_match_whole():
    benchmark = Benchmark([(1, "three short words"), (2, "One"), (3, "!"), (4, None), (5, "a longer item of six words")])
    assert [x["item_id"] for x in benchmark.find("Holds three, short words.", 0.8)] == [1]
    assert [x["item_id"] for x in benchmark.find("one", 0.8)] == [2]
    assert benchmark.find("three words short", 0.8) == benchmark.find("", 0.8) == []


def test_reordered_items_are_found_and_others_stay(spark):
    rng = random.Random(2)
    items = [(i, prose(rng, 30)) for i in range(10)] + [(98, None), (99, "too short")]
    words = items[3][1].split()
    turned = " ".join(words[15:] + ["between"] + words[:15])
    rows = [(1, f"{prose(rng, 50)} {items[2][1].upper()}, {prose(rng, 50)}", "s", 1), (2, f"{prose(rng, 9)} {turned}", "s", 1),
            (3, prose(rng, 200), "s", 1), (4, " ".join(words[:15]), "s", 1)]
    docs = spark.createDataFrame(rows + odd_rows(), SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in contaminated(docs, benchmark).collect()) == [(1, 2), (2, 3)]
    kept = without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    assert without_benchmark(docs, benchmark.limit(0)).count() == docs.count()
    assert contaminated(docs.limit(0), benchmark).count() == 0
