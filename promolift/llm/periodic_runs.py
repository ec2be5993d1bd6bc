"""Stretches of a text that repeat the same words over and over.

Texts are compressed by Re-Pair: frequent pairs of neighbouring words become
symbols, then frequent pairs of those, until no pair occurs twice; what is left
of a text is joined two by two. Every stretch that repeats lies across the
middle of some symbol. So each symbol is searched once, around its middle, and
what is found holds wherever the symbol stands. The longest stretches remain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.llm.words import Text, mix, pieces

MIN_WORDS = 24
MIN_PERIODS = 3
#: Pairs of middle and period that are tested at a time.
TESTED = 1 << 20
_PRIME = (1 << 31) - 1


@dataclass
class Nodes:
    """Places where symbols stand: ``rule`` numbers the symbol; words ``start`` to ``end``, in two parts that meet at ``middle``."""

    rule: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray

    def __getitem__(self, which: np.ndarray) -> Nodes:
        return Nodes(self.rule[which], self.start[which], self.middle[which], self.end[which])


def word_ids(text: Text) -> np.ndarray:
    """Number of each word; equal words have equal numbers."""
    ends = np.concatenate([[0], np.cumsum(text.ends - text.starts)])
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(text.data[text.inside])]
    return pa.Array.from_buffers(pa.large_binary(), len(text.starts), buffers).dictionary_encode().indices.to_numpy()


def _frequent_pairs(symbols: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of ``places`` of pairs: those whose pair occurs twice or more, which of them to replace, and their pairs' numbers.

    Of two pairs that overlap, the more frequent goes first, with frequencies
    taken to the power of two. So the most frequent pair is always replaced everywhere.
    """
    pair = pd.factorize((symbols[places] << 32) | symbols[places + 1])[0]
    count = np.bincount(pair)
    often = count[pair] > 1
    places, pair = places[often], pair[often]
    rank = ((np.frexp(count)[1].astype(np.int64) << 32) | ((np.arange(len(count)) * 0x9E3779B1) & 0xFFFFFFFF))[pair]
    # A row of one repeated symbol holds the same pair at every place; every other one is taken.
    beside = np.diff(places, prepend=-2) == 1
    opens = np.flatnonzero(~beside | (np.diff(rank, prepend=-1) != 0))
    height, joined = rank[opens], beside[opens]
    peak = np.ones(len(opens), bool)
    peak[1:] &= ~joined[1:] | (height[1:] > height[:-1])
    peak[:-1] &= ~joined[1:] | (height[:-1] > height[1:])
    length = np.diff(opens, append=len(places))
    nth = np.arange(len(places)) - np.repeat(opens, length)
    take = np.repeat(peak, length) & (nth % 2 == 0)
    return places, take, pair[take]


def grammar(ids: np.ndarray, row: np.ndarray, least: int) -> Nodes:
    """All places of symbols that span ``least`` words or more; no symbol reaches from one row into the next."""
    symbols, start, end = ids.astype(np.int64), np.arange(len(ids)), np.arange(1, len(ids) + 1)
    number = int(symbols.max(initial=0)) + 1
    found: list[Nodes] = []

    def join(take: np.ndarray, pair: np.ndarray) -> np.ndarray:
        nonlocal symbols, start, end, number
        node = Nodes(number + pair, start[take], start[take + 1], end[take + 1])
        found.append(node[node.end - node.start >= least])
        number += int(pair.max()) + 1
        symbols[take], end[take] = node.rule, node.end
        keep = np.ones(len(symbols), bool)
        keep[take + 1] = False
        symbols, start, end = symbols[keep], start[keep], end[keep]
        return keep

    # A pair seen once stays single, as later ones hold new symbols: only pairs that may occur again are counted.
    again = row[:-1] == row[1:]
    while True:
        places, take, pair = _frequent_pairs(symbols, np.flatnonzero(again))
        if not len(pair):
            break
        taken = places[take]
        again = np.zeros(len(symbols), bool)
        again[places] = again[np.maximum(taken, 1) - 1] = True
        keep = join(taken, pair)
        rows = row[start]
        again = again[keep][:-1] & (rows[:-1] == rows[1:])
    while True:
        rows = row[start]
        together = rows[:-1] == rows[1:]
        if not together.any():
            break
        first = np.flatnonzero(np.concatenate([[True], ~together]))
        nth = np.arange(len(rows)) - np.repeat(first, np.diff(first, append=len(rows)))
        take = np.flatnonzero(together & (nth[:-1] % 2 == 0))
        join(take, np.arange(len(take)))
    none = np.zeros(0, np.int64)
    return Nodes(*(np.concatenate([none, *(getattr(n, part) for n in found)]) for part in ("rule", "start", "middle", "end")))


class Stretches:
    """Tells whether stretches of words are equal, by two polynomial hashes modulo 2**64 and a prime."""

    def __init__(self, ids: np.ndarray):
        value, n = mix(ids.astype(np.uint64) + np.uint64(1)), len(ids)
        self.power, self.small_power = np.ones(n + 1, np.uint64), np.ones(n + 1, np.int64)
        self.power[1:] = np.multiply.accumulate(np.full(n, 0x9E3779B97F4A7C15, np.uint64))
        done = 1
        while done <= n:  # the first powers times the next one give as many again
            more = min(done, n + 1 - done)
            step = int(self.small_power[done - 1]) * 1_000_003 % _PRIME
            self.small_power[done : done + more] = self.small_power[:more] * step % _PRIME
            done += more
        self.sums, self.small_sums = np.zeros(n + 1, np.uint64), np.zeros(n + 1, np.int64)
        np.cumsum(value * self.power[:n], out=self.sums[1:])
        np.cumsum((value % np.uint64(_PRIME)).astype(np.int64) * self.small_power[:n] % _PRIME, out=self.small_sums[1:])

    def same(self, first: np.ndarray, apart: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words at ``first`` equal those that begin ``apart`` words later."""
        a, b = first + length, first + apart
        c = b + length
        same = (self.sums[a] - self.sums[first]) * self.power[apart] == self.sums[c] - self.sums[b]
        at = np.flatnonzero(same)
        a, b, c, first, apart = a[at], b[at], c[at], first[at], apart[at]
        near, far = (self.small_sums[a] - self.small_sums[first]) % _PRIME, (self.small_sums[c] - self.small_sums[b]) % _PRIME
        same[at] = near * self.small_power[apart] % _PRIME == far
        return same

    def reach(self, first: np.ndarray, apart: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words, at most ``most``, stay equal from ``first`` on, or before it."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            half = (low + high + 1) // 2
            same = self.same(first - half if back else first, apart, half)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low


def _across(nodes: Nodes, stretches: Stretches, min_words: int, min_periods: int) -> tuple[np.ndarray, ...]:
    """Node, start, end and period of the runs across the middles of nodes, as far as each node reaches.

    Half of a run's least length lies on one side of the middle, so only periods
    that hold there are followed to both ends.
    """
    none = np.zeros(0, np.int64)
    found = [(none, none, none, none)]
    size = nodes.end - nodes.start
    for side, ahead in ((nodes.end - nodes.middle, True), (nodes.middle - nodes.start, False)):
        periods = np.where(2 * side >= min_words, np.minimum(2 * side, size) // min_periods, 0)
        ends = np.cumsum(periods)
        total = int(ends[-1]) if len(ends) else 0
        for low in range(0, total, TESTED):
            which = np.arange(low, min(low + TESTED, total))
            node = np.searchsorted(ends, which, side="right")
            period = which - (ends - periods)[node] + 1
            half = (np.maximum(min_words, min_periods * period) + 1) // 2
            first = nodes.middle[node] - (0 if ahead else half)
            holds = stretches.same(first, period, half - period)
            node, period, first = node[holds], period[holds], first[holds]
            start = first - stretches.reach(first, period, first - nodes.start[node], back=True)
            end = first + period + stretches.reach(first, period, nodes.end[node] - first - period, back=False)
            long = end - start >= np.maximum(min_words, min_periods * period)
            found.append((node[long], start[long], end[long], period[long]))
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def _smallest_periods(start: np.ndarray, end: np.ndarray, period: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Of runs over the same words, which have the smallest period; ordered by group, start and end."""
    order = np.lexsort((period, end, start, group))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(group[order]) != 0) | (np.diff(start[order]) != 0) | (np.diff(end[order]) != 0)
    return order[new]


def find_runs(ids: np.ndarray, row: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run, by start and period; no run reaches from one row into the next.

    A run has at least ``min_words`` words and ``min_periods`` periods (two or
    more), and no word beside it keeps up its period.
    """
    nodes = grammar(ids, row, min_words)
    _, first, symbol = np.unique(nodes.rule, return_index=True, return_inverse=True)
    node, start, end, period = _across(nodes[first], Stretches(ids), min_words, min_periods)
    best = _smallest_periods(start, end, period, node)
    node, start, end, period = node[best], start[best], end[best], period[best]
    # What was found in a symbol holds at all its places.
    places, count = np.argsort(symbol, kind="stable"), np.bincount(symbol, minlength=len(first))
    times = count[node]
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    place = places[np.repeat((np.cumsum(count) - count)[node], times) + nth]
    moved = nodes.start[place] - np.repeat(nodes.start[first][node], times)
    start, end, period = np.repeat(start, times) + moved, np.repeat(end, times) + moved, np.repeat(period, times)
    # Smaller symbols see only a part of a run that reaches beyond them.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    furthest = np.maximum.accumulate(period * (len(ids) + 1) + end)
    whole = np.ones(len(order), bool)
    whole[1:] = (period * (len(ids) + 1) + end)[1:] > furthest[:-1]
    start, end, period = start[whole], end[whole], period[whole]
    best = _smallest_periods(start, end, period, np.zeros_like(start))
    start, end, period = start[best], end[best], period[best]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _collapsed(text: Text, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Each row's words outside the given stretches of words, joined by one space."""
    edges = np.zeros(len(text.starts) + 1, np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, end, -1)
    kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
    row = text.row[kept]
    followed = np.zeros(len(kept), bool)
    followed[:-1] = row[1:] == row[:-1]
    # Each kept word, and the byte after it as a space if another word follows.
    spread = np.zeros(len(text.data) + 2, np.int8)
    spread[text.starts[kept]] += 1
    spread[text.ends[kept] + followed] -= 1
    taken = np.cumsum(spread[:-2], dtype=np.int8).view(bool)
    data = text.data.copy()
    data[text.ends[kept[followed]]] = 32
    ends = np.zeros(len(text.data) + 1, np.int64)
    np.cumsum(taken, out=ends[1:])
    buffers = [None, pa.py_buffer(ends[text.offsets].astype(np.int32)), pa.py_buffer(data[taken])]
    return pa.Array.from_buffers(pa.string(), text.rows, buffers)


def periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Runs of every text, and the text with each run cut down to its first period.

    One row per input row: the id, ``n_words``, ``runs`` (word number of the
    start, length and smallest period, ordered by start and period) and
    ``collapsed``, the words left, joined by single spaces. A null or empty text
    has no words and no runs. Repeated rows give repeated results, other columns
    are ignored, and no rows give no rows. A task holds about 2 MB of text, or
    one longer text, at a time.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            text = Text(piece.column("text"))
            start, end, period = find_runs(word_ids(text), text.row, min_words, min_periods)
            parts = [start - text.bounds[text.row[start]], end - start, period]
            runs = pa.StructArray.from_arrays([*map(pa.array, parts)], names=["start", "length", "period"])
            yield pa.RecordBatch.from_pydict({
                "id": piece.column("id"), "n_words": pa.array(text.n_words),
                "runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(start, text.bounds), pa.int32()), runs),
                "collapsed": _collapsed(text, start + period, end),
            })

    fields = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(find, f"id {id_type}, {fields}").withColumnRenamed("id", id_col)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the one with the most periods, and checksums of all runs and of the collapsed text."""
    most = F.aggregate(
        "runs",
        F.lit(None).cast("struct<start:long,length:long,period:long>"),
        lambda best, run: F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", *(run[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    found = periodic_runs(docs).withColumn("most", most)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )
