import random
import re

from countywatch.llm import personal_data as p
from tests.llm.rows import SCHEMA, odd_rows, prose

# Made-up personal data.
CARD, PHONE, EMAIL = "4539 1488 0343 6467", "+1 (405) 555-9439", "jo.doe@mail.example.com"


def test_fixed_formats_equal_plain_patterns():
    rng = random.Random(1)
    parts = ["@", ".", "a", "b_c", "-", " ", "+", "1", "22", "256", "1.2.3.4", CARD, PHONE, EMAIL, "(", ")", "é", "%"]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def fits(kind, text):
        digits = re.sub(r"[^0-9]", "", text)
        return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in text.split(".")),
                "card": 16 <= len(digits) <= 19 and p.luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]

    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        want = {k: [m.span() for m in re.finditer(x, text) if fits(k, m[0])] for k, x in plain.items()}
        assert p.base_spans(text) == want, repr(text)


def test_very_long_words_take_no_time():
    p.base_spans("a" * 300_000 + "@" + "1" * 300_000)
    p.proposals("a1" * 200_000)


def test_model_adds_keys_and_keeps_fixed_formats(spark):
    rng = random.Random(2)
    rows = []
    for i in range(300):
        key = "".join(rng.choices("0123456789abcdef", k=40))  # made up
        extra = [f'token = "{key}"', f"order {rng.randrange(10**13, 10**14)}", f"call {PHONE}", EMAIL, "chapter 12"][i % 5]
        rows.append((i, f"{prose(rng, 10)} {extra} {prose(rng, 10)}", "s", 1))
    docs = spark.createDataFrame(rows + odd_rows(), SCHEMA)
    found = {(r["doc_id"], r["text"]): r["personal_data"] for r in p.find_personal_data(docs, p.train(docs)).collect()}
    for doc_id, text, *_ in rows:
        kinds = [s["kind"] for s in found[doc_id, text]]
        assert kinds == [["secret"], [], ["phone"], ["email"], []][doc_id % 5], text
    assert found[900, None] == [] and found[901, ""] == []
    summary = p.summarize(p.find_personal_data(docs, p.train(docs.limit(0))))
    assert summary.count() == len(rows) + len(odd_rows())


def test_summary_counts_each_kind(spark):
    text = f"{EMAIL} {EMAIL} 10.0.0.1 {PHONE} {EMAIL} {CARD}, {CARD}"
    docs = spark.createDataFrame([(1, text, "s", 1), (2, None, "s", 1)], SCHEMA)
    found = p.summarize(p.find_personal_data(docs, p.SpanModel([]))).orderBy("doc_id").collect()
    assert [tuple(r)[:5] for r in found] == [(1, 3, 1, 2, 1), (2, 0, 0, 0, 0)]
    assert found[0]["spans"].startswith(f"email:0:{len(EMAIL)},")


def test_redact_joins_overlapping_spans():
    assert p.redact("abcdefgh", [(1, 3), (2, 5), (6, 7)]) == "a***f***h"
