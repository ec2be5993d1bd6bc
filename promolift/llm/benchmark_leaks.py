"""Search for benchmark items in training texts, edited copies included.

An item's rarest pairs of neighbouring words lead to the passages that may copy
it. Passages with enough words in common are aligned with the item word by word
(Smith-Waterman), which decides. An alignment worth v words keeps at least v - 1
of the item's word pairs whole, so every copy has one of the rarest n - v + 1
pairs of an item of n words, and the more frequent pairs need no search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.llm.byte_bpe import release
from promolift.llm.words import Text, mix, pieces, shingles

SEED_WORDS = 2
MIN_SCORE = 0.5
#: An alignment worth fewer words cannot be told from ordinary language.
MIN_WORDS = 4
ITEMS_AT_ONCE = 20_000
#: Words looked at together when passages are compared with their items.
WORDS_AT_ONCE = 1 << 20
#: ASCII white space, control characters and punctuation part words here.
_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def align(passage: np.ndarray, item: np.ndarray) -> int:
    """Best local alignment: 1 for a word in common, -1 for a word replaced, added or left out."""
    steps = np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(new + steps) - steps
        best = max(best, int(row.max()))
    return best


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one range after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _portions(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Slices of ``sizes`` that sum up to about ``most`` each, or hold one larger size."""
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, side="right")))
        yield slice(at, stop)
        at = stop


class Seeds:
    """Word sequences of a block of items, with the items and places that have them."""

    def __init__(self, items: pa.Array):
        text = Text(items, _SEPARATORS)
        words = text.words()
        self.items = np.split(words, text.bounds[1:-1])
        self.sizes = text.n_words
        #: What an alignment must be worth to count as a copy of each item.
        self.needed = np.maximum(np.ceil(MIN_SCORE * self.sizes), MIN_WORDS).astype(np.int64)
        seeds, at = shingles(words, text.row, SEED_WORDS)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.item = seeds[order], text.row[at][order]
        self.place = (at - text.bounds[text.row[at]])[order]
        self.owned, self.times = np.unique(self._own(words, text.row), return_counts=True)

    def count(self, texts: Iterable[Text]) -> tuple[np.ndarray, np.ndarray]:
        """The distinct seeds that occur in the texts, and how often."""
        seeds = np.unique(self.seeds)
        times = np.zeros(len(seeds), np.int64)
        for text in texts:
            runs, _ = shingles(text.words(), text.row, SEED_WORDS)
            at = np.minimum(np.searchsorted(seeds, runs), len(seeds) - 1)
            times += np.bincount(at[seeds[at] == runs], minlength=len(seeds))
        return seeds[times > 0], times[times > 0]

    def keep_rarest(self, seeds: np.ndarray, times: np.ndarray) -> None:
        """Keep as many of each item's rarest seeds as it takes to find every copy."""
        often = np.zeros(len(self.seeds), np.int64)
        if len(seeds):
            at = np.minimum(np.searchsorted(seeds, self.seeds), len(seeds) - 1)
            often = np.where(seeds[at] == self.seeds, times[at], 0)
        order = np.lexsort((self.place, often, self.item))
        item = self.item[order]
        rank = np.arange(len(order)) - np.searchsorted(item, item)
        keep = np.sort(order[rank <= (self.sizes - self.needed)[item]])
        self.seeds, self.item, self.place = self.seeds[keep], self.item[keep], self.place[keep]

    @staticmethod
    def _own(words: np.ndarray, item: np.ndarray) -> np.ndarray:
        """One hash for a word and the item it is looked up in."""
        return mix(words + mix(item.astype(np.uint64) + np.uint64(1)))

    def _in_common(self, words: np.ndarray, low: np.ndarray, high: np.ndarray, item: np.ndarray) -> np.ndarray:
        """How many words each passage ``low`` to ``high`` has in common with its item, in any order."""
        common = np.zeros(len(low), np.int64)
        for some in _portions(high - low, WORDS_AT_ONCE):
            sizes = (high - low)[some]
            passage = np.repeat(np.arange(len(sizes)), sizes)
            own = self._own(words[_ranges(low[some], sizes)], item[some][passage])
            at = np.minimum(np.searchsorted(self.owned, own), len(self.owned) - 1)
            found = self.owned[at] == own
            pair, times = np.unique(passage[found] * len(self.owned) + at[found], return_counts=True)
            least = np.minimum(times, self.times[pair % len(self.owned)])
            common[some] = np.bincount(pair // len(self.owned), weights=least, minlength=len(sizes))
        return common

    def candidates(self, text: Text, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, item and begin of every passage that shares a seed and enough words with an item.

        An alignment is worth no more than the words in common, so none that
        is worth enough is lost.
        """
        out = [np.zeros((3, 0), np.int64)]
        runs, at = shingles(words, text.row, SEED_WORDS)
        if len(self.seeds) and len(runs):
            low = np.searchsorted(self.seeds, runs)
            found = np.flatnonzero(self.seeds[np.minimum(low, len(self.seeds) - 1)] == runs)
            low, at = low[found], at[found]
            each = np.searchsorted(self.seeds, runs[found], side="right") - low
            for some in _portions(each, WORDS_AT_ONCE):
                entry, place = _ranges(low[some], each[some]), np.repeat(at[some], each[some])
                row, item, begin = text.row[place], self.item[entry], place - self.place[entry]
                order = np.lexsort((begin, item, row))
                hits = np.stack([row, item, begin])[:, order]
                new = np.ones(len(order), bool)
                new[1:] = (hits[:, 1:] != hits[:, :-1]).any(axis=0)
                row, item, begin = hits = hits[:, new]
                pad = self.sizes[item] // 2 + 1
                first = np.maximum(text.bounds[row], begin - pad)
                last = np.minimum(text.bounds[row + 1], begin + self.sizes[item] + pad)
                out.append(hits[:, self._in_common(words, first, last, item) >= self.needed[item]])
        row, item, begin = np.concatenate(out, axis=1)
        order = np.lexsort((begin, item, row))
        return row[order], item[order], begin[order]

    def matches(self, text: Text) -> Iterator[tuple[int, int, float]]:
        """Row, item and score of every passage that is close enough to an item."""
        words = text.words()
        row, item, begin = self.candidates(text, words)
        if not len(row):
            return
        size = self.sizes[item]
        apart = np.ones(len(row), bool)
        apart[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (np.diff(begin) > size[1:] // 2)
        opens = np.flatnonzero(apart)
        best: dict[tuple[int, int], float] = {}
        for first, last in zip(opens, np.append(opens[1:], len(row)) - 1, strict=True):
            r, i, pad = int(row[first]), int(item[first]), int(size[first]) // 2 + 1
            low = max(text.bounds[r], begin[first] - pad)
            passage = words[low : min(text.bounds[r + 1], begin[last] + size[first] + pad)]
            worth = align(passage, self.items[i])
            if worth >= self.needed[i]:
                best[r, i] = max(worth / int(size[first]), best.get((r, i), 0.0))
        for (r, i), score in best.items():
            yield r, i, score


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Documents that contain a benchmark item or an edited copy: id, item and ``score``.

    The score is the alignment's value as a share of the item's words: 1 for a
    copy of the whole item, whatever its case and punctuation. From 0.5 on it is
    a leak, if the alignment is worth four words or more: less cannot be told
    from ordinary language, so shorter items are never found. Null texts match nothing, repeated rows are reported each,
    other columns are ignored, and without documents or items there are no rows.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text).alias("text")).filter("text is not null").distinct()
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    id_type, item_type = (d.schema[0].dataType.simpleString() for d in (source, items))
    found = source.sparkSession.createDataFrame([], f"{id_col} {id_type}, {item_col} {item_type}, score double")
    for block in range(blocks):
        some = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item", "text").toPandas()
        found = found.union(_leaks(source, some["item"].tolist(), pa.array(some["text"], pa.string()), id_type, item_type))
    return found


def _leaks(source: DataFrame, names: list, texts: pa.Array, id_type: str, item_type: str) -> DataFrame:
    seeds = Seeds(texts)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        found, times = seeds.count(Text(piece.column("text"), _SEPARATORS) for piece in pieces(batches))
        yield pa.RecordBatch.from_pydict({"seed": pa.array(found.view(np.int64)), "times": pa.array(times)})

    if len(seeds.seeds):
        counted = source.select("text").mapInArrow(count, "seed long, times long").groupBy("seed").agg(F.sum("times").alias("times")).toArrow()
        found = counted.column("seed").to_numpy().view(np.uint64)
        order = np.argsort(found)
        seeds.keep_rarest(found[order], counted.column("times").to_numpy()[order])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for piece in pieces(batches):
            found = list(seeds.matches(Text(piece.column("text"), _SEPARATORS)))
            rows = pa.array([r for r, _, _ in found], pa.int64())
            item = pa.array([names[i] for _, i, _ in found], out_item)
            yield pa.RecordBatch.from_arrays([piece.column("id").take(rows), item, pa.array([s for _, _, s in found], pa.float64())], names=["id", "item", "score"])

    out_item = pa.array(names).type if names else pa.int64()
    return source.mapInArrow(search, f"id {id_type}, item {item_type}, score double")


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that contain an item of the benchmark."""
    return benchmark_leaks(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
