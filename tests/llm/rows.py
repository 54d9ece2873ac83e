"""Made-up documents for the tests: random words, and rows that are odd on purpose."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, node int"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(n))


def odd_rows(start: int = 900) -> list[tuple]:
    """Null, empty, blank, short and very long texts, a repeated row and a missing id.

    ``node`` clashes with a name that operators use themselves.
    """
    long_text = prose(random.Random(5), 20_000)
    return [(start, None, "s", 1), (start + 1, "", "s", 1), (start + 2, " \n ", "s", 1), (start + 3, "one", None, None),
            (start + 3, "one", None, None), (start + 4, long_text, "s", 1), (None, "no id here", "s", 1)]
