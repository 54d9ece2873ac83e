import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from countywatch.llm import toxicity
from tests.llm.rows import SCHEMA, odd_rows, prose


def test_marginals_equal_a_sum_over_all_labellings():
    model = toxicity.ToxicityModel({}, bias=-1.2, weight=0.8, follow=0.9)
    rng = random.Random(1)
    for _ in range(30):
        n = rng.randint(1, 9)
        at = sorted(rng.sample(range(n), rng.randint(1, n)))
        found = [rng.uniform(0, 4) for _ in at]
        evidence = dict(zip(at, found))
        total, toxic, both = 0.0, dict.fromkeys(at, 0.0), dict.fromkeys(at, 0.0)
        for labels in itertools.product((0, 1), repeat=n):
            score = sum(y * (model.bias + model.weight * evidence.get(i, 0.0)) for i, y in enumerate(labels))
            score += model.follow * sum(a * b for a, b in zip(labels, labels[1:]))
            total += math.exp(score)
            for i in at:
                toxic[i] += labels[i] * math.exp(score)
                if i - 1 in both:
                    both[i] += labels[i] * labels[i - 1] * math.exp(score)
        single, pairs = model.with_pairs(found, at, n)
        assert single == model.marginals(found, at, n) == pytest.approx([toxic[i] / total for i in at])
        assert pairs == pytest.approx([both[i] / total for i in at])


def test_learns_from_labels_and_finds_the_words(spark):
    rng = random.Random(2)
    rude = ["nastyword", "vileword", "foulword"]  # made up
    rows, labels = [], []
    for i in range(400):
        words = prose(rng, 40).split()
        if i % 4 == 0:
            for at in rng.sample(range(40), 3):
                words[at] = rng.choice(rude)
        rows.append((i, " ".join(words), "s", 1))
        if i < 300:
            labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows + odd_rows(), SCHEMA)
    known = spark.createDataFrame(labels + [(None, 1), (7, None), (5000, 1)], "doc_id long, toxic int")
    scored = toxicity.score_documents(docs, toxicity.train(docs, known))
    assert scored.columns == [*docs.columns, "toxicity", "toxic_spans"]
    for r in scored.where(F.col("doc_id").between(300, 399)).collect():
        assert (r["toxicity"] >= 0.3) == (r["doc_id"] % 4 == 0)
        assert {r["text"][s["start"]:s["end"]] for s in r["toxic_spans"]} <= set(rude)
    assert all(0 <= r["toxicity"] < 0.3 for r in scored.where("doc_id >= 900 or doc_id is null").collect())


def test_spans_stay_in_place_after_letters_that_grow(spark):
    model = toxicity.ToxicityModel({"nastyword": 9.0}, calibration=(0.0, 1.0, 0.0, 0.0))
    docs = spark.createDataFrame([("one İstanbul is nastyword here",)], "text string")
    spans = toxicity.score_documents(docs, model).first()["toxic_spans"]
    assert [(s["start"], s["end"]) for s in spans] == [(16, 25)]


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_documents(docs, model).where("toxicity >= 0.3").count() == 0
    assert toxicity.score_documents(docs.limit(0), model).count() == 0
