import hashlib
import math
import random
import re
import zlib
from collections import Counter

from countywatch.llm import importance
from tests.llm.rows import SCHEMA, odd_rows, prose


def _features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = words + [" ".join(words[i:i + 2]) for i in range(len(words) - 1)]
    return len(words), [zlib.crc32(f.encode()) % 100 for f in runs]


def _expected(rows, target, percent, min_words):
    """All scores by the definition, sorted as a whole."""
    s = Counter(b for _, text, *_ in rows for b in _features(text)[1])
    t = Counter(b for text, in target for b in _features(text)[1])
    total = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (total[0] + 100) / ((s[b] + 1) * (total[1] + 100)))) for b in range(100)]
    out = []
    for doc_id, text, *_ in rows:
        n_words, found = _features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append((doc_id, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    pool = sorted((r for r in out if r[1] >= min_words), key=lambda r: (-r[4], r[0] is None, r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(pool[:percent * len(pool) // 100])}
    return sorted(((*r, ranks.get(id(r))) for r in out), key=repr)


def _rows(n):
    rng = random.Random(8)
    rows = [(i, prose(rng, rng.randint(1, 60)).title() + ", É1-x\nß", "s", i) for i in range(n)]
    return rows + odd_rows(10 * n)


def test_draw_equals_a_full_sort(spark):
    rows, target = _rows(400), [(prose(random.Random(9), 500),), (None,), ("É1 x",)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for percent in (0, 25, 100):
        got = importance.resample(docs, spark.createDataFrame(target, "text string"), percent, buckets=100)
        assert sorted(map(tuple, got.collect()), key=repr) == _expected(rows, target, percent, 20)


def test_ties_and_repeated_rows_are_cut_exactly(spark):
    """Ten different scores, each held by many rows, some of which share their doc_id or have none."""
    rows = [(None if i % 7 == 0 else i % 300, 50, i % 10) for i in range(2000)]
    scored = spark.createDataFrame(rows, "doc_id long, n_words long, score long").repartition(6)
    for percent in (1, 12, 33, 99):
        got = [r for r in importance.draw(scored, percent).collect() if r["rank"]]
        want = sorted(rows, key=lambda r: (-r[2], r[0] is None, r[0]))[:percent * 20]
        assert [(r["doc_id"], 50, r["score"]) for r in sorted(got, key=lambda r: r["rank"])] == want
        assert sorted(r["rank"] for r in got) == list(range(1, percent * 20 + 1))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert importance.resample(none, none).count() == 0
    assert importance.resample(spark.createDataFrame(_rows(30), SCHEMA), none).where("rank is not null").count() > 0
