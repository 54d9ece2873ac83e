import os
import random
import zlib
from itertools import permutations

import numpy as np
from tokenizers import Tokenizer

from countywatch.llm import genetic_packing as packing
from tests.llm.rows import SCHEMA, odd_rows, prose

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _check_windows(placed, lengths, window):
    """Every sequence is filled without gaps and holds at most a window."""
    sequences = {}
    for row, (sequence, offset) in placed.items():
        sequences.setdefault(sequence, []).append((offset, lengths[row]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= window
    return len(sequences)


def test_bound_is_never_above_the_fewest_windows():
    rng = random.Random(1)
    for _ in range(60):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(1, 6))]
        fewest = len(lengths)
        for order in permutations(lengths):  # filling one window after another finds the best packing in some order
            used, room = 0, 0
            for n in order:
                used, room = (used, room - n) if n <= room else (used + 1, 20 - n)
            fewest = min(fewest, used)
        bound = packing.fewest_windows(np.array(lengths), 20)
        assert fewest - 1 <= bound <= fewest


def test_evolution_saves_windows():
    """Pieces of about a third of a window, which best-fit decreasing packs badly."""
    lengths = np.random.default_rng(2).integers(1000, 2200, 3000)
    problem = packing.Problem(lengths, 4096, 5)
    start = problem.rank(problem.start(longest_first=True))
    solutions = problem.evolve(problem.evolve([]))
    assert problem.bound <= problem.rank(solutions[0])[0] < start[0]
    for solution in solutions:
        fills = problem.fills(solution)
        assert fills.max() <= 4096 and fills.min() > 0 and fills.sum() == lengths.sum()


def test_islands_and_rounds_place_every_piece_once(spark):
    rng = random.Random(3)
    lengths = {i * 7: rng.randint(330, 720) for i in range(3000)} | {50_000 + i: 1024 for i in range(5)}
    pieces = spark.createDataFrame(list(lengths.items()), "row long, length int").repartition(5)
    got = packing.pack_pieces(pieces, 1024, problem_pieces=500).collect()
    placed = {r["row"]: (r["sequence_id"], r["offset"]) for r in got}
    assert len(got) == len(placed) == len(lengths)
    used = _check_windows(placed, lengths, 1024)
    assert used <= 1.1 * packing.fewest_windows(np.array(list(lengths.values())), 1024)


def test_documents_are_cut_only_beyond_a_window(spark):
    rng = random.Random(4)
    rows = [(i * 3 % 101, prose(rng, rng.randint(1, 300)), "s", i) for i in range(100)] + odd_rows()
    got = packing.pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), BYTES, keeps_space=True, window=256).collect()
    whole = Tokenizer.from_file(BYTES)
    want = []
    for doc_id, text, *_ in rows:
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want += [(doc_id, s // 256, s, len(ids[s:s + 256]), zlib.crc32(ids[s:s + 256].tobytes())) for s in range(0, len(ids), 256)]
    assert sorted((tuple(r)[:5] for r in got), key=repr) == sorted(want, key=repr)
    lengths = {i: r["length"] for i, r in enumerate(got)}
    used = _check_windows({i: (r["sequence_id"], r["offset"]) for i, r in enumerate(got)}, lengths, 256)
    assert used <= packing.fewest_windows(np.array(list(lengths.values())), 256) + 1


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), BYTES).count() == 0
