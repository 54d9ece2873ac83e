import random

from countywatch.llm.line_dedup import dedup_lines, repeated_lines
from tests.llm.rows import SCHEMA, odd_rows, prose


def _result(spark, rows):
    got = dedup_lines(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    return {(r["doc_id"], r["node"]): (r["text"], r["lines_removed"]) for r in got}, len(got)


def test_later_passages_go_and_first_ones_stay(spark):
    rng = random.Random(1)
    passages = [[prose(rng, n) for n in sizes] for sizes in ([60], [10] * 7, [1, 30, 2, 25, 3], [5] * 40)]
    short = prose(rng, 8)
    rows, want = [], {}
    for i in range(40):
        own = [prose(rng, rng.randint(1, 40)) for _ in range(6)]
        passage = passages[i % 4]
        rows.append((i, "\n".join(own[:2] + [short, own[2]] + passage + own[3:]), "s", i))
        kept = own[:2] + [short, own[2]] + (passage if i < 4 else []) + own[3:]
        want[i] = "\n".join(kept)
    got, n = _result(spark, rows + odd_rows())
    assert n == 40 + len(odd_rows())
    assert {i: got[i, i][0] for i in range(40)} == want
    assert all(got[r[0], r[3]] == (r[1], 0) for r in odd_rows())


def test_a_passage_around_a_common_line_goes_whole(spark):
    """The line in the middle occurs earlier on its own, the whole passage only later."""
    rng = random.Random(5)
    rows, want = [], {}
    for i in range(0, 60, 3):
        before, common, after = prose(rng, 12), prose(rng, 30), prose(rng, 12)
        own = [prose(rng, 20) for _ in range(6)]
        texts = [own[0], common, own[1]], [own[2], before, common, after, own[3]], [own[4], before, common, after, own[5]]
        rows += [(i + k, "\n".join(text), "s", i + k) for k, text in enumerate(texts)]
        want[i + 2] = "\n".join(own[4:])
    got, _ = _result(spark, rows)
    assert {i: got[i, i][0] for i in want} == want


def test_a_copy_becomes_empty(spark):
    rng = random.Random(2)
    text = "\n".join(prose(rng, 30) for _ in range(5))
    got, _ = _result(spark, [(1, text, "s", 1), (2, text, "s", 2), (2, text, "s", 2), (3, "\n".join([text, text]), "s", 3)])
    assert got == {(1, 1): (text, 0), (2, 2): ("", 5), (3, 3): ("", 10)}


def test_empty_table(spark):
    assert dedup_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def _runs(lines, words):
    """(line, end) of the shortest run of ``words`` words from every line."""
    for i in range(len(lines)):
        total = 0
        for j in range(i, len(lines)):
            total += lines[j].count(" ") + 1
            if total >= words:
                yield i, j + 1
                break


def test_against_comparing_every_run(spark):
    """Every run of 50 words that occurred before goes, and no line goes that did not."""
    rng = random.Random(7)
    stock = [prose(rng, rng.randint(1, 30)) for _ in range(40)]
    texts = []
    for _ in range(80):
        lines = [rng.choice(stock) if rng.random() < 0.3 else prose(rng, rng.randint(1, 30)) for _ in range(rng.randint(1, 12))]
        if texts and rng.random() < 0.6:
            other = rng.choice(texts)
            start = rng.randrange(len(other))
            lines[2:2] = other[start:start + rng.randint(1, 8)]
        texts.append(lines)
    docs = spark.createDataFrame([(i, "\n".join(lines), "s", i) for i, lines in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: set(r["gone"]) for r in repeated_lines(docs.repartition(3)).collect()}
    seen_runs, seen_lines, must_go = set(), set(), 0
    for i, lines in enumerate(texts):
        gone = got.get(i, set())
        for a, b in _runs(lines, 50):
            if tuple(lines[a:b]) in seen_runs:
                must_go += 1
                assert set(range(a, b)) <= gone
            seen_runs.add(tuple(lines[a:b]))
        for k, line in enumerate(lines):
            assert k not in gone or line in seen_lines
            seen_lines.add(line)
    assert must_go > 20


def test_columns_of_any_name(spark):
    rng = random.Random(3)
    text = "\n".join(prose(rng, 30) for _ in range(4))
    names = ["doc_id", "text", "_id", "_hash", "gone", "text_hash", "a.b", "g", "lines_removed"]
    rows = [(i, text, *[i] * 7) for i in (1, 2)]
    got = dedup_lines(spark.createDataFrame(rows, names)).orderBy("doc_id")
    assert got.columns == names
    assert [tuple(r) for r in got.collect()] == [(1, text, *[1] * 6, 0), (2, "", *[2] * 6, 4)]
