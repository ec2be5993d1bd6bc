"""Toxicity scores from a gated recurrent network over words and characters.

The network reads every overlapping window of a text. Each word enters as how
strongly the word itself, and the five-character strings in it, were seen to
go with toxic labels; rare and unseen words are judged by their characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.llm.byte_bpe import release
from promolift.llm.gated_network import predict, train
from promolift.llm.words import Text, mix, pieces

#: At most about so many labelled rows of each class are used for fitting.
SAMPLE_PER_CLASS = 4000
WINDOW, STRIDE = 32, 16
CHAR_BITS = 18
FEATURES = 3
#: Bytes of text and windows that are scored together.
SCORED_AT_ONCE, WINDOWS_AT_ONCE = 1 << 19, 1024
_CODES = np.arange(256, dtype=np.uint32)
_CODES[65:91] += 32
_CODES[[9, 10, 11, 12, 13]] = 32


def char_grams(text: Text) -> np.ndarray:
    """Hash of the five characters (bytes) around each byte, from the one before it on."""
    codes = np.concatenate([[32], _CODES[text.data], [32, 32, 32]]).astype(np.uint32)
    n, gram = len(text.data), np.zeros(len(text.data), np.uint32)
    for k in range(5):
        gram = (gram ^ codes[k : n + k]) * np.uint32(0x01000193)
        gram ^= gram >> np.uint32(15)
    return gram & np.uint32((1 << CHAR_BITS) - 1)


def _log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Smoothed log odds of a toxic label given a feature, from document counts; 0 when unseen."""
    prior = (n_toxic + 1) / (n_toxic + n_clean + 2)
    total = toxic + clean
    rate = (toxic + 2 * prior) / (total + 2)
    return (np.log(rate / (1 - rate)) - np.log(prior / (1 - prior))).astype(np.float32)


def _labelled(texts: pa.Array, toxic: np.ndarray) -> Iterator[tuple[Text, np.ndarray]]:
    """The texts in pieces of bounded size, with their labels."""
    for piece in pieces([pa.RecordBatch.from_pydict({"text": texts, "toxic": pa.array(toxic)})]):
        yield Text(piece.column("text")), piece.column("toxic").to_numpy(zero_copy_only=False)


class Evidence:
    """What labelled texts say about single words and character strings."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray):
        n_toxic, n_clean = int(toxic.sum()), int((~toxic).sum())
        words, in_toxic, grams = [np.zeros(0, np.uint64)], [np.zeros(0, bool)], np.zeros((2, 1 << CHAR_BITS))
        for text, mark in _labelled(texts, toxic):
            hashes = text.words()
            once = np.unique(mix(hashes + mix(text.row.astype(np.uint64))), return_index=True)[1]
            words.append(hashes[once])
            in_toxic.append(mark[text.row[once]])
            row = np.repeat(np.arange(text.rows), np.diff(text.offsets))[text.inside]
            seen = np.unique((row << CHAR_BITS) | char_grams(text)[text.inside])
            for i, of in enumerate((mark, ~mark)):
                grams[i] += np.bincount(seen & ((1 << CHAR_BITS) - 1), weights=of[seen >> CHAR_BITS], minlength=1 << CHAR_BITS)
        self.words, which = np.unique(np.concatenate(words), return_inverse=True)
        marked = np.concatenate(in_toxic)
        counts = [np.bincount(which, weights=m, minlength=len(self.words)) for m in (marked, ~marked)]
        self.word_odds = _log_odds(*counts, n_toxic, n_clean)
        self.gram_odds = _log_odds(*grams, n_toxic, n_clean)

    def features(self, text: Text) -> np.ndarray:
        """Per word: its own log odds, and the largest and the mean over its characters."""
        out = np.zeros((len(text.starts), FEATURES), np.float32)
        if not len(out):
            return out
        words = text.words()
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            out[:, 0] = np.where(self.words[at] == words, self.word_odds[at], 0)
        odds = np.where(text.inside, self.gram_odds[char_grams(text)], 0)
        out[:, 1] = np.maximum.reduceat(np.where(text.inside, odds, -9), text.starts)
        out[:, 2] = np.add.reduceat(odds, text.starts) / (text.ends - text.starts)
        return out


def windows(text: Text) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of every window, and its words as steps x windows, with a mark for steps that hold one."""
    each = np.where(text.n_words > 0, 1 + np.maximum(0, -(-(text.n_words - WINDOW) // STRIDE)), 0)
    row = np.repeat(np.arange(text.rows), each)
    number = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
    at = text.bounds[row] + number * STRIDE + np.arange(WINDOW)[:, None]
    return row, np.minimum(at, len(text.starts) - 1), at < text.bounds[row + 1]


def _fit(texts: pa.Array, toxic: np.ndarray) -> tuple[Evidence, dict] | None:
    """Evidence from one half of the sample, network from the other."""
    half = np.arange(len(texts)) % 2 == 0
    evidence = Evidence(texts.filter(pa.array(half)), toxic[half])
    inputs, marks, targets = [], [], []
    for text, mark in _labelled(texts.filter(pa.array(~half)), toxic[~half]):
        if not len(text.starts):
            continue
        row, at, real = windows(text)
        x = np.where(real[:, :, None], evidence.features(text)[at], np.float32(0))
        # A toxic text need not be toxic throughout: it gives the window with the strongest signs.
        # Clean texts give that window and one in three of the others.
        order = np.lexsort((-x.max(axis=0).sum(axis=1), row))
        use = ~mark[row] & (np.arange(len(row)) % 3 == 0)
        use[order[np.unique(row[order], return_index=True)[1]]] = True
        inputs.append(x[:, use])
        marks.append(real[:, use])
        targets.append(mark[row[use]].astype(np.float32))
    if not inputs:
        return None
    return evidence, train(np.concatenate(inputs, axis=1), np.concatenate(marks, axis=1), np.concatenate(targets))


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> DataFrame:
    """Every row of ``docs`` with ``toxicity``, the highest chance over all windows of its text.

    The model is fitted to labelled rows for which ``training`` (a condition on
    the id) holds, at most about 4,000 of each class, drawn by a hash of the id.
    A text without words scores 0. Repeated rows score alike, rows without a
    label or id are scored like any other, and no rows give no rows. At least
    one label of each class is needed, else every text scores 0.
    """
    known = labels.filter(training & F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(id_col, label_col)
    counts = {r[label_col]: r["n"] for r in known.groupBy(label_col).agg(F.count("*").alias("n")).collect()}
    draw = F.pmod(F.xxhash64(id_col), F.lit(1_000_000))
    share = F.when(F.col(label_col) == 1, SAMPLE_PER_CLASS / counts.get(1, 1)).otherwise(SAMPLE_PER_CLASS / counts.get(0, 1))
    chosen = known.filter(draw < share * 1_000_000)
    sample = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col).toPandas()
    sample = sample.sort_values([id_col, "text"]).drop_duplicates(id_col)
    toxic = sample[label_col].to_numpy() == 1
    model = _fit(pa.array(sample["text"], pa.string()), toxic) if 0 < toxic.sum() < len(toxic) else None
    # The driver would otherwise keep what fitting used.
    del sample, toxic
    release()
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for piece in pieces(batches, text_col, SCORED_AT_ONCE):
            text = Text(piece.column(text_col))
            best = np.zeros(text.rows)
            if model is not None and len(text.starts):
                evidence, weights = model
                features = evidence.features(text)
                row, at, real = windows(text)
                for low in range(0, len(row), WINDOWS_AT_ONCE):
                    part = slice(low, low + WINDOWS_AT_ONCE)
                    x = np.where(real[:, part, None], features[at[:, part]], np.float32(0))
                    np.maximum.at(best, row[part], predict(weights, x, real[:, part]))
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(best)], names=[*piece.schema.names, "toxicity"])
        # The worker may be idle during the steps that follow.
        release()

    return docs.mapInArrow(score, f"{fields}, toxicity double")


def held_out_fold(id_col: str = "doc_id") -> Column:
    """The fifth of all ids whose labels are never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; the labels of one fifth are held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = toxicity_scores(docs, labels, ~held_out_fold())
    return scored.select(
        "doc_id", held_out_fold().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
