import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from countywatch.llm import packing, token_files
from countywatch.llm.tokens import PieceEncoder
from tests.llm.rows import SCHEMA, odd_rows, prose

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("path,keeps_space", [(BYTES, True), (WORDS, False)])
def test_pieces_give_the_ids_of_the_whole_text(path, keeps_space):
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "\t", ".", ",", "...", "it's", "Été", "word", "12", " ", "\0", "<|endoftext|>", "é", "ΑΣ", "日本", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(1500)]
    texts += [" ".join(rng.choices(["one,", "two.", "Three", "it's", "x.y,", "é,"], k=9)) for _ in range(500)]
    whole = Tokenizer.from_file(path)
    encoder = PieceEncoder(path, keeps_space, cached_pieces=50)
    for text, ids in zip(texts, map(encoder.encode, texts)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("path,keeps_space", [(BYTES, True), (WORDS, False)])
def test_long_irregular_texts_are_cut_between_words(path, keeps_space, monkeypatch):
    monkeypatch.setattr("countywatch.llm.tokens.STRETCH", 20)
    rng = random.Random(9)
    text = "".join(rng.choices(["word", "it's", "  ", "\t", "\n\n", " ", "\u3000", "\x1c", "é\u0301", "12", ".", "\r\n"], k=4000))
    want = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(PieceEncoder(path, keeps_space).encode(text), "<u4").tolist() == want


def test_blocks_with_outliers():
    rng = np.random.default_rng(2)
    for n in (1, 7, 4096):
        for top in (1, 2, 300, 2**32):
            ids = rng.integers(0, top, n, dtype=np.uint32)
            ids[: n // 50] = 2**32 - 1
            assert (token_files.unpack_block(b"xx" + token_files.pack_block(ids), 2) == ids).all()


def _rows():
    rng = random.Random(3)
    return [(i * 3 % 101, prose(rng, rng.randint(1, 300)), "s", i) for i in range(100)] + odd_rows()


def _ids(text):
    return np.array(Tokenizer.from_file(BYTES).encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()


def test_files_hold_all_ids_in_order(spark, scratch_dir):
    rows = _rows()
    path = os.path.join(scratch_dir, "ids")
    token_files.write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(4), path, BYTES)
    got = sorted(map(tuple, token_files.read_token_index(spark, path).collect()), key=lambda r: r[1])
    start, want = 0, []
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = _ids(text)
        want.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert got == want


def test_no_documents(spark, scratch_dir):
    empty = spark.createDataFrame([], SCHEMA)
    token_files.write_token_files(empty, os.path.join(scratch_dir, "none"), BYTES)
    assert token_files.read_token_index(spark, os.path.join(scratch_dir, "none")).count() == 0
    assert packing.pack_documents(empty, WORDS).count() == 0


def test_pieces_go_to_the_tightest_window():
    rng = random.Random(4)
    lengths = [rng.randint(1, 50) for _ in range(300)]
    rooms = []
    want = {}
    for i in sorted(range(300), key=lambda i: -lengths[i]):
        fits = [r for r in rooms if r >= lengths[i]]
        room = min(fits) if fits else 50
        if fits:
            rooms.remove(room)
        rooms.append(room - lengths[i])
        want[i] = 50 - room
    assert [offset for _, offset in packing.best_fit_decreasing(lengths, 50)] == [want[i] for i in range(300)]


def test_every_id_lies_in_one_piece(spark):
    rows = _rows()
    got = packing.pack_documents(spark.createDataFrame(rows, SCHEMA).coalesce(2), BYTES, keeps_space=True, window=256).collect()
    sequences = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    want = sorted((d if d is not None else -1, s, zlib.crc32(ids[4 * s:4 * (s + 256)]), len(ids) // 4)
                  for d, text, *_ in rows for ids in [_ids(text)] for s in range(0, len(ids) // 4, 256))
    assert sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["start"], r["ids_crc32"], r["doc_tokens"]) for r in got) == want
    padding = sum(256 - sum(n for _, n in p) for p in sequences.values())
    assert padding < 0.02 * sum(r["length"] for r in got)
