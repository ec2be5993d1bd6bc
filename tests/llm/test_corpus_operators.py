"""Corpus operators against brute force, exact round trips and planted cases on small made-up texts."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from promolift.llm import (
    benchmark_leaks,
    byte_shards,
    chat_perspectives,
    class_ngrams,
    grammar_tokens,
    histogram_packing,
    jaccard_groups,
    quality_ledger,
    site_lines,
    toxicity,
)
from promolift.llm.components import components

SCHEMA = "doc_id long, text string, source string, part int, size long, id string"
WORDS = [f"{a}{b}{c}" for a in "bdfklmr" for b in "aeiou" for c in ("n", "st", "l")]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    """Nulls, empty and white-space texts, one very long text, copies, repeated rows; extra columns clash with internal names."""
    texts = [
        None, "", " \t\n ", "Word", "two  words", "a \n b\n\nc  d", "Ünïcode ßtraße 漢字 #$%", prose(1, 80), prose(1, 80), prose(1, 80).upper(),
        prose(2, 30_000), "line\nline\nline\nother", "tail ", "<|endoftext|> said",
    ]
    rows = [(i, t, f"s{i % 4}", 7, 7, "x") for i, t in enumerate(texts)]
    return [*rows, rows[7], (None, prose(3, 60), None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_sums(path: str, texts: list[str | None], end: int) -> list[tuple[int, int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    ids = [np.array([*e.ids, end], np.uint32) for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    return [(len(i), zlib.crc32(i.tobytes())) for i in ids]


def test_shards_are_contiguous_and_balanced(docs, odd_rows):
    rows = byte_shards.byte_shards(docs, n_shards=3).collect()
    assert Counter((r["doc_id"], r["size"]) for r in rows) == Counter((r[0], len((r[1] or "").encode()) + 1) for r in odd_rows)
    for shard in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    ordered = sorted(rows, key=lambda r: (r["shard"], r["slot"]))
    assert [r["doc_id"] or -1 for r in ordered] == sorted(r["doc_id"] or -1 for r in ordered)


def test_even_texts_give_even_shards(spark):
    even = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("four").alias("text"))
    sizes = Counter(r["shard"] for r in byte_shards.byte_shards(even, n_shards=4).collect())
    assert sizes == {0: 250, 1: 250, 2: 250, 3: 250}


def test_each_speaker_becomes_the_assistant(spark):
    # A made-up three-party dialogue; one turn is repeated, one speaker is missing.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ana", "Hi"), (1, 2, "bo b", "Hello"), (1, 2, "bo b", "Hello"), (1, 3, None, None), (None, 0, "ana", "Alone")]
    rows = chat_perspectives.chat_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    said = {(r["conv_id"], r["participant"]): [r["text"][s["start"]:s["end"]] for s in r["train_spans"]] for r in rows}
    assert said == {(1, "ana"): ["Hi<|im_end|>"], (1, "bo b"): ["Hello<|im_end|>"], (1, "unknown"): ["<|im_end|>"], (None, "ana"): ["Alone<|im_end|>"]}
    text = next(r["text"] for r in rows if r["participant"] == "ana" and r["conv_id"] == 1)
    assert text.startswith("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=bo%20b\nHello")


def test_token_files_round_trip(docs, odd_rows, tokenizer_path, tmp_path):
    files = grammar_tokens.write_token_files(docs, tokenizer_path, path=str(tmp_path / "files"))
    rows = sorted(grammar_tokens.read_token_files(files).collect(), key=lambda r: r["start"])
    assert Counter((r["n_tokens"], r["ids_crc32"]) for r in rows) == Counter(token_sums(tokenizer_path, [r[1] for r in odd_rows], 0))
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows])[:-1].tolist()]
    assert [r["doc_id"] or -1 for r in rows] == sorted(r["doc_id"] or -1 for r in rows)


def test_grammar_reads_any_range():
    ids = np.array([1, 2, 3, 1, 2, 3, 1, 2, 1, 1, 1, 1, 1, 2, 3] * 40, np.uint32)
    shard = grammar_tokens.compress(ids)
    assert len(shard[3]) < len(ids) / 3
    for start, stop in ((0, 600), (7, 8), (100, 433), (599, 600), (5, 5)):
        assert grammar_tokens.expand(*shard, start, stop).tolist() == ids[start:stop].tolist()


def test_grammar_replaces_all_that_repeats_often_enough():
    draw = np.random.default_rng(3)
    others, passage = draw.integers(0, 50_000, 100_000), draw.integers(0, 50_000, 500)
    ids = np.concatenate([np.concatenate([part, passage]) for part in np.split(others, 20)]).astype(np.uint32)
    shard = grammar_tokens.compress(ids)
    assert len(shard[3]) < 100_000 + 20 * 10
    assert np.array_equal(grammar_tokens.expand(*shard), ids)


def test_grammar_leaves_no_pair_worth_a_rule():
    for seed in range(20):
        ids = np.random.default_rng(seed).integers(0, 2 + seed, 700).astype(np.uint32) * (1 if seed % 2 else 40_000_000)
        shard = grammar_tokens.compress(ids)
        assert np.array_equal(grammar_tokens.expand(*shard), ids)
        symbols, seen, last = shard[3].tolist(), Counter(), {}
        for i, pair in enumerate(zip(symbols, symbols[1:])):
            if last.get(pair) != i - 1:
                seen[pair] += 1
                last[pair] = i
        assert max(seen.values()) < 4


def test_packing_keeps_every_token(docs, odd_rows, tokenizer_path):
    rows = histogram_packing.packed_sequences(docs, tokenizer_path, capacity=128).collect()
    assert sum(r["length"] for r in rows) == sum(n for n, _ in token_sums(tokenizer_path, [r[1] for r in odd_rows], 1))
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128


def test_pack_plan_fills_short_lengths_together():
    plan = histogram_packing.pack_plan({5: 100}, 20)
    assert sum(n for _, _, n, _, _ in plan) == 100
    assert max(first + n for _, _, n, first, _ in plan) == 25


def test_only_widespread_lines_go(spark):
    rows = [(i, f"own {i}\nshared by all\n\nshared by few {i // 3}", f"s{i}") for i in range(12)] + [(20, None, "s1")]
    out = {r["doc_id"]: r["text"] for r in site_lines.drop_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), 10).collect()}
    assert out[0] == rows[0][1]
    assert out[20] is None
    assert all(out[i] == f"own {i}\n\nshared by few {i // 3}" for i in range(1, 12))


def test_long_passages_go_from_three_sites_on(spark):
    # Made-up passages of 60 words in otherwise different documents: one on three sites, one on two; and a short line on three.
    shared, local = prose(700, 60), prose(701, 60)
    rows = [(i, f"{prose(i, 30)}\n{shared}\nYes.\n{local if i < 2 else prose(i + 50, 9)}", f"s{i}") for i in range(3)]
    out = {r["doc_id"]: r["text"] for r in site_lines.drop_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert out == {i: t if i == 0 else t.replace(f"{shared}\n", "") for i, t, _ in rows}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_brute_force(spark, odd_rows, size, percent):
    rows = [(r[0], r[1]) for r in odd_rows if r[0] is not None]
    for i in range(60):  # edited copies, some of copies
        words = prose(i // 12, 90).split()
        for k in range(i % 6):
            words[(k * 17 + i) % 90] = f"new{i}x{k}"
        rows.append((100 + i, " ".join(words)))
    sets = {}
    for i, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in split(text)]
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = jaccard_groups.jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string"), size, percent).collect()
    assert len(got) == len(rows)
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got} == {(i, len(s), root[i]) for i, s in sets.items()}


def test_signatures_miss_no_similar_sets():
    draw = np.random.default_rng(3)
    for _ in range(400):
        n, percent = int(np.exp(draw.uniform(1, 7))), int(draw.choice([80, 90]))
        gone, added = draw.integers(0, (100 - percent) * n // 100 + 1, 2)
        a = draw.integers(0, 2**63, n).astype(np.uint64)
        b = np.concatenate([a[gone:], draw.integers(0, 2**63, added).astype(np.uint64)])
        if 100 * (n - gone) < percent * (n + added) or gone + added == 0:
            continue
        row, found = jaccard_groups.signatures(np.repeat([0, 1], [n, len(b)]), np.concatenate([a, b]), np.array([n, len(b)]), percent)
        assert set(found[row == 0]) & set(found[row == 1])


def test_bitmaps_never_overstate_a_difference():
    draw = np.random.default_rng(5)
    for size in (1, 40, 700):
        a = draw.integers(0, 1 << 63, size, dtype=np.uint64)
        b = np.concatenate([a[: size - size // 8], draw.integers(0, 1 << 63, size, dtype=np.uint64)])
        row = np.repeat([0, 1], [len(a), len(b)])
        left, right = jaccard_groups.parities(row, np.concatenate([a, b]), 2)
        assert jaccard_groups.least_difference(left, left) == 0
        assert 0 < jaccard_groups.least_difference(left, right) <= len(set(a.tolist()) ^ set(b.tolist()))


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["root"] for r in components(chain).collect()} == {0}


def test_quality_measurements_equal_brute_force(docs, odd_rows):
    rows = quality_ledger.quality_ledger(docs).collect()
    expected = []
    for r in odd_rows:
        text, words = r[1] or "", split(r[1])
        lines = [x for x in text.split("\n") if split(x)]
        runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        expected.append((r[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered)))
    assert Counter(tuple(r)[:7] for r in rows) == Counter(expected)


def test_ablation_counts_what_one_rule_removes(spark):
    ledger = spark.createDataFrame([(0b00001,), (0b00011,), (0b00010,), (0,)], "failures long")
    rows = {r["rule"]: (r["n_failed"], r["n_only_this_rule"]) for r in quality_ledger.ablation(ledger, "v1").collect()}
    assert rows == {"too_few_words": (2, 1), "repeated_phrases": (2, 1)}


def test_base_likelihood_equals_brute_force(docs, odd_rows):
    training = F.col("doc_id") % 3 != 2
    rows = class_ngrams.class_model_scores(docs, training).collect()
    tokens = [[*(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in split(r[1])), ""] for r in odd_rows]
    counts = Counter(w for r, t in zip(odd_rows, tokens, strict=True) if r[0] is not None and r[0] % 3 != 2 for w in t)
    total = sum(counts.values())
    expected = sorted((len(t), sum(w in counts for w in t), round(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t), 4)) for t in tokens)
    assert sorted((r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in rows) == expected
    assert all(r["train_tokens"] == total and r["score"] <= 0 for r in rows)


def test_classes_separate_words_that_alternate():
    table = np.zeros((10, 10))
    for a in range(0, 8, 2):
        for b in range(1, 8, 2):
            table[a, b] = table[b, a] = 50
    of = class_ngrams.exchange_classes(table, classes=2)
    assert {*of[0:8:2]} != {*of[1:8:2]}
    assert len({*of[0:8:2]}) == len({*of[1:8:2]}) == 1


def test_rare_words_get_classes_of_their_own(spark, monkeypatch):
    # Made-up texts where words of two kinds alternate; all but the 20 most frequent words are rare.
    monkeypatch.setattr(class_ngrams, "FREQUENT_WORDS", 20)
    monkeypatch.setattr(class_ngrams, "START_WORDS", 20)
    draw = random.Random(5)
    kinds = [[f"{k}{i}" for i in range(200)] for k in "ab"]
    texts = [" ".join(kinds[i % 2][min(int(draw.paretovariate(0.5)) - 1, 199)] for i in range(60)) for _ in range(300)]
    rare = " ".join(kinds[i % 2][100 + i] for i in range(60))
    mixed = " ".join([*rare.split()[::2], *rare.split()[1::2]])
    rows = [*enumerate([*texts, rare]), (1000, rare), (1001, mixed)]
    got = class_ngrams.class_model_scores(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 1000).collect()
    score = {r["doc_id"]: (r["base_score"], r["score"]) for r in got}
    assert score[1000][0] == pytest.approx(score[1001][0])
    assert score[1000][1] > score[1001][1] + 30


def test_fitting_gives_memory_back(spark, monkeypatch):
    freed = []
    monkeypatch.setattr(toxicity, "release", lambda: freed.append(True))
    docs = spark.createDataFrame([(i, prose(i, 20), i % 2) for i in range(40)], "doc_id long, text string, toxic int")
    toxicity.toxicity_scores(docs.drop("toxic"), docs.select("doc_id", "toxic"), F.lit(True))
    assert freed == [True]


def test_toxic_words_are_learned(spark):
    # Made-up insults: one whole word, and one stem with changing ends.
    rows = []
    for i in range(600):
        words = prose(i, 70).split()
        if i % 4 == 0:
            words[i % 70] = "zorgwit" if i % 8 else f"quibblex{WORDS[i % 100]}"
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame([*rows, (1000, None, None), (1001, "", None)], "doc_id long, text string, toxic int")
    scored = toxicity.toxicity_scores(table.drop("toxic"), table.select("doc_id", "toxic"), F.col("doc_id") % 5 != 0).collect()
    score = {r["doc_id"]: r["toxicity"] for r in scored}
    held_out = [(score[i] >= 0.5) == bool(t) for i, _, t in rows if i % 5 == 0]
    assert np.mean(held_out) > 0.95
    assert score[1000] == score[1001] == 0


def test_copies_and_edited_copies_of_items_are_found(spark):
    item = prose(500, 40)
    edited = item.split()
    edited[5], edited[17], edited[29] = "changed", "words", "here"
    rows = [(1, f"{prose(1, 300)} {item} {prose(2, 300)}"), (2, f"{prose(3, 50)} {' '.join(edited).upper()}."), (3, prose(4, 2000)), (4, None), (5, item[: len(item) // 4])]
    items = spark.createDataFrame([(9, item), (10, prose(501, 30)), (11, None), (12, "two words")], "item_id long, text string")
    found = benchmark_leaks.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 9), (2, 9)}
    assert max(r["score"] for r in found) == 1


def test_an_edited_item_in_many_documents_is_found_in_each(spark):
    # Made-up leaks: every seventh word replaced, the same in all edited copies; two whole copies elsewhere.
    item = prose(502, 30)
    edited = " ".join("changed" if i % 7 == 6 else w for i, w in enumerate(item.split()))
    rows = [(i, f"{prose(i, 40)} {edited if i < 50 else item} {prose(i + 900, 40)}") for i in range(52)] + [(99, prose(99, 300))]
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = benchmark_leaks.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {r["doc_id"]: round(r["score"], 2) for r in found} == {i: 0.73 if i < 50 else 1 for i in range(52)}


def test_leaks_equal_aligning_every_item_with_every_text(spark):
    # Made-up items and copies of them with words replaced, added and left out at various distances.
    items = {i: prose(600 + i, 4 + 6 * i) for i in range(7)} | {7: "too short", 8: ""}
    texts = {90: None, 91: "", 92: prose(950, 2000)}
    for i in range(7):
        for every in (2, 3, 4, 6):
            words = items[i].split()
            replaced = ["changed" if k % every == every - 1 else w for k, w in enumerate(words)]
            longer = [x for k, w in enumerate(words) for x in ([w, "added"] if k % every == every - 1 else [w])]
            shorter = [w for k, w in enumerate(words) if k % every != every - 1]
            for kind, copy in enumerate((replaced, longer, shorter)):
                texts[1000 + 100 * i + 10 * every + kind] = f"{prose(i + every, 30)} {' '.join(copy)} {prose(i * every, 30)}"
    code = {w: n for n, w in enumerate({w for t in [*texts.values(), *items.values()] for w in split(t)})}
    numbers = {k: np.array([code[w] for w in split(t)], np.int64) for k, t in texts.items()}
    expected = set()
    for i, item in items.items():
        words = np.array([code[w] for w in split(item)], np.int64)
        for k, text in numbers.items():
            worth = benchmark_leaks.align(text, words)
            if worth >= max(4, len(words) / 2):
                expected.add((k, i, round(worth / len(words), 6)))
    found = benchmark_leaks.benchmark_leaks(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string")
    )
    assert {(r["doc_id"], r["item_id"], round(r["score"], 6)) for r in found.collect()} == expected
    assert len(expected) > 40


def test_empty_tables_give_empty_results(docs, tokenizer_path):
    none = docs.limit(0)
    assert byte_shards.byte_shards(none).isEmpty()
    assert histogram_packing.packed_sequences(none, tokenizer_path).isEmpty()
    assert grammar_tokens.read_token_files(grammar_tokens.write_token_files(none, tokenizer_path)).isEmpty()
    assert site_lines.drop_widespread_lines(none).isEmpty()
    assert jaccard_groups.jaccard_groups(none).isEmpty()
    assert quality_ledger.quality_ledger(none).isEmpty()
    assert class_ngrams.class_model_scores(none, F.lit(True)).isEmpty()
    assert benchmark_leaks.benchmark_leaks(none, docs.select(F.col("doc_id").alias("item_id"), "text")).isEmpty()
    assert toxicity.toxicity_scores(none, docs.select("doc_id", F.lit(1).alias("toxic")), F.lit(True)).isEmpty()


def test_all_stages_keep_the_columns(spark, odd):
    from corpus_pipeline import STAGES

    documents = spark.read.parquet(f"{odd}/documents.parquet")
    kept = documents
    for _, stage in STAGES[:-1]:
        kept = stage(spark, kept, odd).cache()
        assert kept.columns == documents.columns
        assert 0 < kept.count() <= documents.count()
