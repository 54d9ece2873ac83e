import hashlib
import random

from countywatch.llm import chat

# Made-up turns that look like the template's own marks.
PARTS = ["</s>", "<s>", "[INST]", "[/INST]", " [/INST]", "\\", " ", "x", "] ", "[INST:", "<s>[INST] ", "</s", "\n", "é"]


def _turns(rng, n):
    roles = ["user", "assistant", "system", "", "a] b", "[INST:"]
    return [(rng.choice(roles), "".join(rng.choices(PARTS, k=rng.randint(0, 7)))) for _ in range(n)]


def test_any_turns_can_be_read_back():
    rng = random.Random(1)
    for _ in range(4000):
        turns = _turns(rng, 3)
        assert chat.parse("".join(chat.render(*t) for t in turns)) == turns


def test_plain_turns_are_not_escaped():
    assert chat.render("user", "hello") + chat.render("assistant", "hi \\ there") == "<s>[INST] hello [/INST] hi \\ there</s>"


def test_digests_match_the_source(spark):
    rng = random.Random(2)
    rows = [(c, t, *turn) for c in range(20) for t, turn in enumerate(_turns(rng, 5))]
    rows += [(50, 0, "user", None), (50, 1, None, "x"), (50, 1, None, "x"), (51, 0, "assistant", "y" * 200_000), (None, 0, "user", "z")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    got = {r["conv_id"]: r for r in chat.format_and_digest(df).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted(((t, r or "", x or "") for c, t, r, x in rows if c == conv), key=lambda r: (r[0], r[1].encode(), r[2].encode()))
        loss = "".join(x for _, r, x in own if r == "assistant")
        want = (len(own), hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest(), len(loss),
                hashlib.sha256(loss.encode()).hexdigest())
        assert tuple(got[conv])[1:5] == want
    assert chat.format_and_digest(df.limit(0)).count() == 0
