"""Find personal data: fixed formats always, doubtful spans by a boosted model.

Four formats are always reported: e-mail and IP addresses, payment card and
phone numbers that pass their checks. Besides these, generators with high
recall propose spans that may overlap: groups of digits, spelled-out e-mail
addresses, and long mixed strings such as keys and passwords. Boosted trees
judge each from its format and its surroundings, and a threshold per kind,
calibrated on held-out spans, selects those to redact.

The trees learn from the corpus itself. A proposed span counts as personal if
it holds one of the fixed formats or stands after a telling word ("phone",
"token"); the trees see neither fact, only format and surroundings.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countywatch.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = KINDS[:4]
TRAINING_DOCS = 4_000      # documents that the trees learn from, chosen by the hash of their ids
TRAINING_SPANS = 20_000    # and spans of them at most
PRECISION = 0.95           # that a threshold must reach on held-out spans

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NUMBER = re.compile(r"(?<![A-Za-z0-9])[0-9](?:[ ().\-/]{0,2}[0-9]){5,}(?![A-Za-z0-9])")
_SPELLED = re.compile(r"[\w.%+-]{1,64} ?[(\[]at[)\]] ?[\w-]{1,64}(?: ?[(\[.](?:dot[)\]])? ?[\w-]{1,64})+")
_STRING = re.compile(r"[A-Za-z0-9_+/=-]*")
_TELLING = re.compile(r"(?i)(phone|tel|call|mobile|fax|card|key|token|secret|passw\w*|pwd)\W{0,4}\Z")
_KEY_FORM = re.compile(r"(AKIA|ghp_|sk-|xox)")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, end))
        at = text.find("@", max(at + 1, end))
        end = max(end, 0)
    return found


def base_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """(start, end) per kind, leftmost and without overlap within a kind."""
    spans: dict[str, list[tuple[int, int]]] = {k: [] for k in BASE_KINDS}
    if "@" in text:
        spans["email"] = _emails(text)
    if _DIGIT.search(text):
        spans["ip"] = [m.span() for m in _IP.finditer(text)
                       if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans["card"].append(m.span())
        if "+" in text:
            spans["phone"] = [m.span() for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def proposals(text: str) -> list[tuple[str, int, int]]:
    """Spans that may be personal data; a place can be proposed as several kinds."""
    found = []
    if "at)" in text or "at]" in text:
        found += [("email", *m.span()) for m in _SPELLED.finditer(text)]
    first = _DIGIT.search(text)
    if not first:
        return found
    for m in _NUMBER.finditer(text, first.start()):
        digits = sum(c.isdigit() for c in m[0])
        found += [(kind, *m.span()) for kind, least, most in (("phone", 7, 15), ("card", 13, 19)) if least <= digits <= most]
    done = 0
    while first:
        start = first.start()
        while start > done and (text[start - 1] in "_+/=-" or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        done = _STRING.match(text, first.start()).end()
        start = max(start, text.rfind("=", start, done - 8) + 1)
        if done - start >= 12 and any(c.isalpha() for c in text[start:min(done, start + 200)]):
            found.append(("secret", start, done))
        first = _DIGIT.search(text, max(done, first.end()))
    return found


def features(text: str, kind: str, start: int, end: int) -> tuple[float, ...]:
    """Format of the span and the characters around it."""
    span = text[start:min(end, start + 200)]
    n, counts = len(span), Counter(span)
    before, after = text[max(0, start - 2):start], text[end:end + 1]
    return (float(KINDS.index(kind)), float(end - start), sum(c.isdigit() for c in span) / n, sum(c.isupper() for c in span) / n,
            sum(c.islower() for c in span) / n, -sum(v / n * math.log2(v / n) for v in counts.values()),
            float(len(re.findall(r"[^0-9]+", span))), float("=" in before or ":" in before), float('"' in before or "'" in before),
            float("+" in before), float(after.isalnum()), float("(" in span))


def _telling(text: str, kind: str, start: int, end: int, base: dict) -> bool:
    if kind == "secret":
        return bool(_TELLING.search(text[max(0, start - 16):start]) or _KEY_FORM.match(text, start))
    return (any(a < end and start < b for a, b in base[kind])
            or bool(_TELLING.search(text[max(0, start - 16):start])))


class SpanModel:
    """Boosted trees and the threshold of each kind. Without examples it selects nothing."""

    def __init__(self, rows: list[tuple[bool, tuple[float, ...]]], precision: float = PRECISION):
        self.thresholds = dict.fromkeys(KINDS, 2.0)
        self._trees = BoostedTrees()
        learn = [r for i, r in enumerate(rows) if i % 3]
        if len({y for y, _ in learn}) < 2:
            return
        self._trees.fit(np.array([x for _, x in learn]), np.array([y for y, _ in learn], float))
        held_out = [(int(x[0]), self._trees.probability(x), y) for y, x in rows[::3]]
        for k, kind in enumerate(KINDS):
            ranked = sorted(((p, y) for of, p, y in held_out if of == k), reverse=True)
            right = 0
            for i, (p, y) in enumerate(ranked, 1):
                right += y
                if right >= precision * i and p >= 0.5 and (i == len(ranked) or ranked[i][0] < p):
                    self.thresholds[kind] = p

    def select(self, text: str, base: dict[str, list[tuple[int, int]]]) -> list[tuple[str, int, int]]:
        """Proposed spans to redact that no base span of their kind overlaps."""
        return [(kind, a, b) for kind, a, b in proposals(text)
                if self.thresholds[kind] <= 1 and not any(a < d and c < b for c, d in base.get(kind, ()))
                and self._trees.probability(features(text, kind, a, b)) >= self.thresholds[kind]]


def train(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> SpanModel:
    """Learn from the spans proposed in at most ``training_docs`` documents."""
    ids = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = base_spans(text)
                rows += [(_telling(text, *p, spans), list(features(text, *p))) for p in proposals(text)]
            yield pd.DataFrame(rows, columns=["personal", "features"])

    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(ids.distinct()), "doc_id", "left_semi")
    rows = texts.select("text").mapInPandas(read, "personal boolean, features array<double>").limit(TRAINING_SPANS).collect()
    return SpanModel(sorted((r[0], tuple(r[1])) for r in rows))


_FOUND = "array<struct<kind:string,start:int,end:int,base:boolean>>"


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """All columns of ``docs`` with ``personal_data``: kind, start, end and base of each span.

    Places count code points, ends are exclusive. Spans are ordered by kind as
    in ``KINDS``, then by start. Null and empty texts have none.
    """
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            out = []
            for text in batch:
                base = base_spans(text or "")
                spans = [(KINDS.index(k), a, b, True) for k, found in base.items() for a, b in found]
                spans += [(KINDS.index(k), a, b, False) for k, a, b in model.select(text or "", base)]
                out.append([{"kind": KINDS[k], "start": a, "end": b, "base": known} for k, a, b, known in sorted(spans)])
            yield pd.Series(out, dtype=object)

    return docs.withColumn("personal_data", F.pandas_udf(find, _FOUND)("text"))


def redact(text: str, spans: list[tuple[int, int]], mark: str = "***") -> str:
    """``text`` with every span replaced; overlapping spans become one mark."""
    out, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def summarize(found: DataFrame) -> DataFrame:
    """Counts and digests per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans."""
    def joined(only_base: bool):
        spans = F.filter("personal_data", lambda x: x["base"]) if only_base else F.col("personal_data")
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(
            ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter("personal_data", lambda x: x["base"] & (x["kind"] == kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(joined(True), 256).alias("base_sha256"), joined(False).alias("spans"))
