"""Score documents for toxicity with a linear-chain conditional random field.

Documents are labelled as a whole, so token labels are derived first: words
and word beginnings get the log-odds of occurring in toxic documents as their
evidence, and a token of a toxic document is labelled toxic if its evidence
is strong. The field has two states per token, a weight for the evidence and
a weight for toxic tokens that follow each other. Forward-backward marginals
give each token's probability; the strongest ones and their sum give the
document's score through a calibrated logistic function.

Tokens without evidence all have the same potentials, so a stretch of them is
one matrix power. The recursion visits only tokens with evidence, with exact
results, however long the text is.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents that are learned from: at most so many of each label,
# chosen by the hash of their ids.
TRAINING_DOCS = 3_000
FIELD_DOCS = 500  # of them, evenly chosen, fit the weights of the field
# Words and beginnings with evidence, strongest first.
LEXICON_SIZE = 5_000
PREFIXES = (4, 5)
STRONG = 2.5     # evidence that labels a token of a toxic document
LEAST = 2.0      # weaker evidence is ignored
_WORD = re.compile(r"[^\W\d_]+")


def learn_evidence(labelled: DataFrame) -> dict[str, float]:
    """Log-odds per word, and per beginning (written ``abcd*``), from ``text`` and ``toxic``."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))

    def beginnings(n: int):
        longer = F.filter(words, lambda w: F.length(w) > n)
        return F.array_distinct(F.transform(longer, lambda w: F.concat(F.substring(w, 1, n), F.lit("*"))))

    counts = (labelled.select(F.explode(F.concat(words, *map(beginnings, PREFIXES))).alias("key"), F.col("toxic").cast("long").alias("toxic"))
              .where("key != ''").groupBy("key").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n")))
    evidence = F.log((F.col("bad") + 0.5) / (F.col("n") - F.col("bad") + 0.5))
    rows = (counts.where("bad >= 8").withColumn("evidence", evidence).where(F.col("evidence") >= LEAST)
            .orderBy(F.desc("evidence"), "key").limit(LEXICON_SIZE).collect())
    return {r["key"]: float(r["evidence"]) for r in rows}


@dataclass
class ToxicityModel:
    """The field's weights, the evidence per word and the document calibration."""

    evidence: dict[str, float]
    bias: float = -4.0
    weight: float = 1.0
    follow: float = 0.5
    calibration: tuple[float, ...] = (-4.0, 2.0, 2.0, 1.0)
    _powers: dict = field(default_factory=dict, repr=False)

    def tokens(self, text: str | None) -> tuple[list[float], list[int], int]:
        """Evidence and position of the tokens that have any, and the number of all tokens."""
        text = text or ""
        lower = text.lower()  # a few letters become two, which could part a word
        words = _WORD.findall(lower) if len(lower) == len(text) else [w.lower() for w in _WORD.findall(text)]
        get, at, found = self.evidence.get, [], []
        for i, word in enumerate(words):
            e = get(word, 0.0)
            for n in PREFIXES:
                if len(word) > n:
                    e = max(e, get(word[:n] + "*", 0.0))
            if e:
                at.append(i)
                found.append(e)
        return found, at, len(words)

    def _steps(self, k: int) -> np.ndarray:
        """The field's matrix over ``k`` tokens without evidence and the step to the next, scaled."""
        if k not in self._powers:
            step = np.array([[1.0, 1.0], [1.0, math.exp(self.follow)]])
            plain = step * np.array([1.0, math.exp(self.bias)])
            half = np.eye(2) if k == 0 else self._steps(k // 2) if k > 1 else None
            if k == 0:
                power = step
            elif k == 1:
                power = plain @ step
            else:  # plain^k step, from the half power
                power = half @ np.linalg.inv(step) @ (half if k % 2 == 0 else plain @ half)
            if len(self._powers) < 10_000:
                self._powers[k] = power / power.sum()
            return power / power.sum()
        return self._powers[k]

    def marginals(self, found: list[float], at: list[int], n: int) -> list[float]:
        """Probability of being toxic for each token with evidence."""
        return self._passes(found, at, n, False)[0]

    def with_pairs(self, found: list[float], at: list[int], n: int) -> tuple[list[float], list[float]]:
        """The marginals, and for each token the probability that it and the token
        right before it are both toxic, 0 where that one has no evidence."""
        return self._passes(found, at, n, True)

    def _passes(self, found: list[float], at: list[int], n: int, with_pairs: bool) -> tuple[list[float], list[float]]:
        start = np.array([1.0, 0.0])  # the text begins and ends next to a clean token
        forward, state = [], start
        last = -1
        for e, i in zip(found, at):
            state = (state @ self._steps(i - last - 1)) * (1.0, math.exp(min(50.0, self.bias + self.weight * e)))
            state = state / state.sum()
            forward.append(state)
            last = i
        out, pairs, back, following = [0.0] * len(at), [0.0] * len(at), start, n
        for j in range(len(at) - 1, -1, -1):
            back = self._steps(following - at[j] - 1) @ back
            both = forward[j] * back
            out[j] = float(both[1] / both.sum())
            back = back * (1.0, math.exp(min(50.0, self.bias + self.weight * found[j])))
            back = back / back.sum()
            if with_pairs and j and at[j - 1] == at[j] - 1:
                joint = forward[j - 1][:, None] * self._steps(0) * back
                pairs[j] = float(joint[1, 1] / joint.sum())
            following = at[j]
        return out, pairs

    @staticmethod
    def features(marginals: list[float]) -> tuple[float, float, float]:
        top = sorted(marginals, reverse=True)[:2] + [0.0, 0.0]
        return top[0], top[1], math.log1p(sum(marginals))

    def score(self, marginals: list[float]) -> float:
        c = self.calibration
        return 1 / (1 + math.exp(-(c[0] + sum(a * b for a, b in zip(c[1:], self.features(marginals))))))


def _fit_field(model: ToxicityModel, sequences: list[tuple[int, list[float], list[int], int]]) -> None:
    """Gradient ascent on the likelihood of the token labels.

    The gradient of a conditional random field is the difference of observed
    and expected features. The expectations are the marginals of single tokens
    and of neighbours. Tokens without evidence are left out of both sides.
    """
    strong = [[1.0 if toxic and e >= STRONG else 0.0 for e in found] for toxic, found, _, _ in sequences]
    total = max(1, sum(map(len, strong)))
    for step in range(25):
        model._powers.clear()
        gradient = np.zeros(2)
        observed = expected = 0.0
        for labels, (_, found, at, n) in zip(strong, sequences):
            p, both = model.with_pairs(found, at, n)
            gradient += [sum(labels) - sum(p), sum((y - q) * e for y, q, e in zip(labels, p, found))]
            next_to = [j for j in range(1, len(at)) if at[j] == at[j - 1] + 1]
            observed += sum(labels[j] * labels[j - 1] for j in next_to)
            expected += sum(both)
        rate = 4.0 / (1 + step / 10)
        model.bias += float(np.clip(rate * gradient[0] / total, -0.5, 0.5))
        model.weight += float(np.clip(rate * gradient[1] / total, -0.5, 0.5))
        model.follow = float(np.clip(model.follow + rate * (observed - expected) / total, -2.0, 3.0))
    model._powers.clear()


def _fit_calibration(model: ToxicityModel, sequences, weights: dict[int, float]) -> None:
    """Logistic regression of the document label, by Newton steps with a small penalty."""
    x = np.array([(1.0, *model.features(model.marginals(f, a, n))) for _, f, a, n in sequences])
    y = np.array([t for t, *_ in sequences], float)
    w = np.array([weights[t] for t, *_ in sequences])
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (w * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta))
        beta += np.linalg.solve(hessian, x.T @ (w * (y - p)) - 0.1 * beta)
    model.calibration = tuple(map(float, beta))


def train(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Learn from the documents that ``labels`` (doc_id, toxic) marks.

    At most ``training_docs`` documents of each label are used. Only the
    evidence and the positions of their tokens reach the driver. Without
    both labels the model knows no evidence and scores everything low.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return ToxicityModel({}, calibration=(-4.0, 0.0, 0.0, 0.0))
    chosen = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs) for t in (0, 1)]
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    model = ToxicityModel(learn_evidence(labelled))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(int(t), *model.tokens(text)) for t, text in zip(batch["toxic"], batch["text"])]
            yield pd.DataFrame(rows, columns=["toxic", "found", "at", "n"])

    rows = labelled.select("toxic", "text").mapInPandas(read, "toxic int, found array<double>, at array<int>, n int").collect()
    sequences = sorted((r["toxic"], list(r["found"]), list(r["at"]), r["n"]) for r in rows)
    if len({t for t, *_ in sequences}) < 2:
        return ToxicityModel({}, calibration=(-4.0, 0.0, 0.0, 0.0))
    _fit_field(model, [s for s in sequences if s[1]][::max(1, len(sequences) // FIELD_DOCS)])
    _fit_calibration(model, sequences, {t: totals[t] / min(totals[t], training_docs) for t in totals})
    return model


def score_documents(docs: DataFrame, model: ToxicityModel, span_probability: float = 0.5) -> DataFrame:
    """All columns of ``docs`` with ``toxicity`` (0 to 1) and ``toxic_spans``.

    Spans are (start, end, probability) in code points of the text, for every
    token at or above ``span_probability``. Null and empty texts have no
    token and get the score of a text without evidence.
    """
    def mark(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            scores, spans = [], []
            for text in batch:
                found, at, n = model.tokens(text)
                p = model.marginals(found, at, n)
                scores.append(model.score(p))
                offending = {i: q for i, q in zip(at, p) if q >= span_probability}
                spans.append([{"start": m.start(), "end": m.end(), "probability": offending[i]}
                              for i, m in enumerate(_WORD.finditer(text)) if i in offending] if offending else [])
            yield pd.DataFrame({"toxicity": scores, "toxic_spans": spans})

    marked = F.pandas_udf(mark, "toxicity double, toxic_spans array<struct<start:int,end:int,probability:double>>")
    kept = [c for c in docs.columns if c not in ("toxicity", "toxic_spans")]
    return docs.withColumn("_marked", marked("text")).select(*kept, "_marked.toxicity", "_marked.toxic_spans")
