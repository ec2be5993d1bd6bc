"""Periodic runs, chunked encoding and resampling against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from promolift.llm import chunked_bpe
from promolift.llm.byte_bpe import encoder
from promolift.llm.periodic_runs import find_runs, periodic_runs
from promolift.llm.target_resampling import _LETTERS, features, joined_crc, resample
from promolift.llm.words import Text

# Made-up texts with odd rows: null, empty, blank, one long text, copies, and characters beyond ASCII.
ODD_TEXTS = [None, "", " \n\t ", "word", "a b " * 5000, "x\x0by", "Ünï cødé 漢字 " * 12, "same text twice", "same text twice"]
DOCS = "doc_id long, text string, n_words string, runs int, part string"


def _docs(spark, texts=ODD_TEXTS):
    rows = [(i, t, "clash", 0, "p") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None)], DOCS)


# ---------------------------------------------------------------- periodic runs


def _plain_runs(words, min_words, min_periods):
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(min_words, min_periods * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((start, period, end) for (start, end), period in found.items())


@pytest.mark.parametrize("min_words, min_periods", [(24, 3), (6, 2), (4, 3), (1, 2)])
def test_runs_match_a_search_over_all_periods(min_words, min_periods):
    draw = random.Random(min_words)
    for _ in range(60):
        rows = []
        for _ in range(draw.randint(1, 5)):
            words = [draw.randrange(draw.choice([1, 2, 3, 30])) for _ in range(draw.randint(0, 120))]
            if words and draw.random() < 0.6:
                at = draw.randrange(len(words))
                period = 1 + draw.randrange(1 + (len(words) - at) // 3)
                words = [words[i] if i < at else words[at + (i - at) % period] for i in range(len(words))]
            rows.append(words)
        row = np.repeat(np.arange(len(rows)), [len(w) for w in rows])
        start, end, period = find_runs(np.array([w for r in rows for w in r], np.int64), row, min_words, min_periods)
        offsets = np.cumsum([0, *map(len, rows)])
        plain = [(s + o, p, e + o) for r, o in zip(rows, offsets) for s, p, e in _plain_runs(r, min_words, min_periods)]
        assert list(zip(start.tolist(), period.tolist(), end.tolist())) == plain


def test_periodic_runs_of_odd_rows(spark):
    found = {r["doc_id"]: r for r in periodic_runs(_docs(spark)).collect()}
    assert len(found) == len(ODD_TEXTS) + 1
    for i, text in enumerate(ODD_TEXTS):
        words = (text or "").encode().split()
        runs = _plain_runs(words, 24, 3) if len(words) < 1000 else [(0, 2, len(words))]
        assert [(r["start"], r["period"], r["start"] + r["length"]) for r in found[i]["runs"]] == runs
        dropped = {w for s, p, e in runs for w in range(s + p, e)}
        assert found[i]["collapsed"].encode() == b" ".join(w for j, w in enumerate(words) if j not in dropped)
        assert found[i]["n_words"] == len(words)
    assert periodic_runs(_docs(spark).limit(0)).count() == 0


# ---------------------------------------------------------------- encoding


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("bits, window", [(1, 4), (3, 8)])
def test_chunked_ids_are_those_of_the_whole_text(tokenizer_path, monkeypatch, bits, window):
    """Many cuts at awkward places: white space of all kinds, contractions, special tokens, long characters."""
    from tokenizers import Tokenizer

    monkeypatch.setattr(chunked_bpe, "CUT_BITS", bits)
    monkeypatch.setattr(chunked_bpe, "WINDOW", window)
    whole, draw = Tokenizer.from_file(tokenizer_path), random.Random(bits)
    parts = [" ", "  ", "\n", "\t", " ", " ", "　", "\x85", "a", "the", "'s", "'re", "'", "r", "e", "12", ".", "<", "<|endoftext|>", "<|endof", "text|>", "é", "漢字", "🙂", " of"]
    chunked = chunked_bpe.ChunkEncoder(encoder(tokenizer_path))
    for _ in range(60):
        texts = [None if draw.random() < 0.05 else "".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(8)]
        ids, bounds = chunked.encode(pa.array(texts, pa.string()))
        for i, text in enumerate(texts):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == whole.encode(text or "", add_special_tokens=False).ids, text


def test_encoding_and_decoding_of_odd_rows(spark, tokenizer_path):
    encoded = chunked_bpe.encode_texts(_docs(spark), tokenizer_path)
    texts = {r["doc_id"]: r["decoded"] for r in chunked_bpe.decode_texts(encoded, tokenizer_path).collect()}
    assert texts == {i: t or "" for i, t in enumerate(ODD_TEXTS)} | {None: "no id"}
    # Token 166 is a single byte that is no character by itself.
    broken = spark.createDataFrame([(1, bytearray(np.array([166], np.uint32).tobytes())), (2, None)], "doc_id long, ids binary")
    assert {r["doc_id"]: r["decoded"] is None for r in chunked_bpe.decode_texts(broken, tokenizer_path).collect()} == {1: False, 2: True}
    assert chunked_bpe.encode_texts(_docs(spark).limit(0), tokenizer_path).count() == 0


# ---------------------------------------------------------------- resampling


def test_checksums_are_composed():
    first, second = [b"", b"a", b"some words"], [b"xyz", b"", b"q" * 1000]
    crc = [np.array([*map(zlib.crc32, part)], np.uint32) for part in (first, second)]
    joined = joined_crc(*crc, np.array([*map(len, second)]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in zip(first, second)]


def _words(text):
    lower = re.sub(r"[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_features_are_hashed_word_runs():
    texts = ["Ab c  d-e", "", None, "é x1 Ünï 漢字 z", "one"]
    row, bucket = features(Text(pa.array(texts, pa.string()), ~_LETTERS), 3, 1 << 20)
    plain = [
        (i, zlib.crc32(" ".join(words[k : k + size]).encode()) % (1 << 20))
        for size in (1, 2, 3) for i, words in enumerate(map(_words, texts)) for k in range(len(words) - size + 1)
    ]
    assert list(zip(row.tolist(), bucket.tolist())) == plain


def test_draw_matches_a_plain_computation(spark):
    draw = random.Random(4)
    texts = [*ODD_TEXTS, *(" ".join(draw.choices(["Alpha", "beta", "gamma", "δ", "5"], k=draw.randint(0, 40))) for _ in range(60))]
    target = spark.createDataFrame([("alpha alpha beta",), (None,)], "text string")
    rows = {r["doc_id"]: r for r in resample(_docs(spark, texts), target, percent=30, buckets=50).collect()}

    def counts(all_texts):
        return np.bincount([zlib.crc32(w.encode()) % 50 for t in all_texts for w in _words(t)], minlength=50).tolist()

    s, t = counts([*texts, "no id"]), counts(["alpha alpha beta"])
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 50) / ((a + 1) * (sum(t) + 50)))) for a, b in zip(s, t)]
    scores = {}
    for i, text in enumerate(texts):
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[zlib.crc32(w.encode()) % 50] for w in _words(text))
        scores[i] = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        assert (rows[i]["weight"], rows[i]["score"], rows[i]["n_features"]) == (weight, scores[i], len(_words(text)))
    long_enough = sorted((i for i, t in enumerate(texts) if len(_words(t)) >= 20), key=lambda i: (-scores[i], i))
    drawn = long_enough[: len(long_enough) * 30 // 100]
    assert {i: r["rank"] for i, r in rows.items() if r["rank"]} == {i: n for n, i in enumerate(drawn, start=1)}
    assert resample(_docs(spark).limit(0), target).count() == 0
