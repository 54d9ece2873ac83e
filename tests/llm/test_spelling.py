import random
import re
from collections import Counter

from countywatch.llm import spelling
from tests.llm.rows import SCHEMA, odd_rows


def _near(a, b):
    letters = set(a + b)
    cut = [a[:i] + a[i + 1:] for i in range(len(a))]
    changed = [a[:i] + c + a[i + 1:] for i in range(len(a)) for c in letters]
    grown = [a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters]
    return a != b and b in {*cut, *changed, *grown}


def _expected(texts):
    """Every word against every other one."""
    words = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((o for o in words if abs(len(o) - len(w)) < 2 and _near(w, o)), key=lambda o: (-words[o], o)) for w in words}
    form = {w: o[0] if o and words[o[0]] >= 5 * words[w] else None for w, o in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted(((w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()), key=repr)


def _texts():
    rng = random.Random(2)
    stems = ["".join(rng.choices("abcmnyzéÿÉ", k=rng.randint(5, 9))) for _ in range(150)]
    stems += ["".join(rng.sample("amyamyam", 8)) for _ in range(30)]  # the same letters in another order
    words = []
    for stem in stems:
        n = rng.choice([5, 30, 200])
        words += [stem] * n
        for times in (n // 5, n // 25, 1):
            at = rng.randrange(len(stem))
            stem = stem[:at] + rng.choice(["", "q", "Q" + stem[at]]) + stem[at + 1:]
            words += [stem] * times
    rng.shuffle(words)
    return [" ".join(words[i:i + 50]) + "\n1-x" for i in range(0, len(words), 50)]


def test_groups_equal_a_comparison_of_all_words(spark, monkeypatch):
    texts = _texts()
    rows = [(i, t, "s", i) for i, t in enumerate(texts)] + odd_rows(10_000)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    want = _expected([r[1] for r in rows])
    assert sum(r[1] is not None and r[1] != r[2] for r in want) > 5  # longer chains occur
    for subtree_words in (50_000, 20, 1):
        monkeypatch.setattr(spelling, "SUBTREE_WORDS", subtree_words)
        assert sorted(map(tuple, spelling.group_variants(docs).collect()), key=repr) == want


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], SCHEMA)).count() == 0
    assert spelling.group_variants(spark.createDataFrame([(1, None, "s", 1)], SCHEMA)).count() == 0
