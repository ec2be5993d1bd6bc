"""Learners of the CRM estimators.

Customers of a campaign are dealt by hash into blocks of about ``BLOCK_ROWS``.
Every block is a random sample of the campaign and gets models of its own, which
measure its customers; the blocks' totals add up. So a fit never needs more than
one block, all blocks, folds, replicates and campaigns are fitted side by side,
and a lost executor costs only the blocks that it held.

A learner is any function that takes customers, a target and weights, and returns
a function that predicts the target of other customers. ``BoostedTrees``,
``linear`` and ``cell_mean`` are learners.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 100_000
BLOCK = ["campaign_id", "block"]
#: Joint bins of columns that are counted together; their sums stay in a processor's cache.
JOINT_BINS = 1 << 12
#: Fewer rows than this are counted column by column.
FEW_ROWS = 1 << 12
#: Leaves that are told apart at once, each by a bit.
WORD = 32
#: Exponent of 1.0 as a double is stored.
EXPONENT = 1023


@dataclass(frozen=True)
class Encoding:
    """How customers become bins: upper edges of each number's bins, and the levels of each category.

    A level that is not listed belongs to no level, and the first level of each
    category cannot be told from those, so it has no indicator.
    """

    numbers: tuple[str, ...]
    edges: tuple[tuple[float, ...], ...]
    categories: tuple[str, ...]
    levels: tuple[tuple[str, ...], ...]

    @staticmethod
    def of(rows: pd.DataFrame, numbers: Sequence[str], categories: Sequence[str], bins: int = 64) -> Encoding:
        shares = np.arange(1, bins) / bins
        edges = [np.unique(np.quantile(rows[c].to_numpy(float), shares, method="higher")) if len(rows) else np.zeros(0) for c in numbers]
        levels = [sorted(rows[c].dropna().astype(str).unique()) for c in categories]
        return Encoding(tuple(numbers), tuple(tuple(e.tolist()) for e in edges), tuple(categories), tuple(map(tuple, levels)))

    def __call__(self, rows: pd.DataFrame) -> Customers:
        numbers = rows[list(self.numbers)].to_numpy(float).reshape(len(rows), len(self.numbers))
        codes = [pd.Categorical(rows[c], categories=list(levels)).codes.astype(np.int32) for c, levels in zip(self.categories, self.levels)]
        sizes = [len(e) + 1 for e in self.edges] + [len(levels) + 1 for levels in self.levels]
        columns = [np.searchsorted(e, numbers[:, i]) for i, e in enumerate(self.edges)] + [code + 1 for code in codes]
        starts = np.cumsum([0, *sizes])[:-1]
        bins = np.stack([c + s for c, s in zip(columns, starts)], axis=1).astype(np.int32) if columns else np.zeros((len(rows), 0), np.int32)
        return Customers(self, numbers, bins, np.arange(len(rows)))


class Bins:
    """What each bin of an encoding is, over all columns one after the other."""

    def __init__(self, encoding: Encoding):
        sizes = [len(e) + 1 for e in encoding.edges] + [len(levels) + 1 for levels in encoding.levels]
        self.column = np.repeat(np.arange(len(sizes)), sizes)
        self.start = np.repeat(np.cumsum([0, *sizes])[:-1], sizes)
        self.ordered = self.column < len(encoding.edges)
        place = np.arange(len(self.column)) - self.start
        # An indicator is a feature of its own, a number is one feature with many bins.
        self.usable = self.ordered | (place >= 2)
        self.feature = np.cumsum(np.where(self.ordered, place == 0, self.usable)) - 1
        self.n_features = int(self.feature.max(initial=-1)) + 1
        labels = [f"{c}_{v}" for c, levels in zip(encoding.categories, encoding.levels) for v in levels[1:]]
        self.names = [*encoding.numbers, *labels]
        #: Where the bins of each bin's column begin and end.
        self.bounds = [(s, s + sizes[c]) for s, c in zip(self.start.tolist(), self.column.tolist())]


@dataclass
class Customers:
    """Rows of customers as numbers and as bins; ``row`` tells which row of the encoded table each one is."""

    encoding: Encoding
    numbers: np.ndarray
    bins: np.ndarray
    row: np.ndarray

    def __len__(self) -> int:
        return len(self.bins)

    def __getitem__(self, rows: np.ndarray) -> Customers:
        return Customers(self.encoding, self.numbers[rows], self.bins[rows], self.row[rows])

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """The bins of every customer once, column by column, and which of them each row is, as resampling draws many twice."""
        _, first, which = np.unique(self.row, return_index=True, return_inverse=True)
        return np.ascontiguousarray(self.bins[first].T), which


Predict = Callable[[Customers], np.ndarray]
Learner = Callable[[Customers, np.ndarray, np.ndarray], Predict]


@dataclass
class Forest:
    """Fitted trees. A split moves rows of leaf ``leaf`` beyond ``bin`` (or outside it, for a level) to a new leaf."""

    base: float
    splits: list[list[tuple[int, int]]] = field(default_factory=list)
    values: list[list[float]] = field(default_factory=list)
    classify: bool = False
    gains: dict[str, float] = field(default_factory=dict)

    def __call__(self, customers: Customers) -> np.ndarray:
        bins, (columns, which) = Bins(customers.encoding), customers.distinct()
        value = np.full(columns.shape[1], self.base)
        joint = joined(bins, columns) if self.splits else []
        for splits, steps in zip(self.splits, self.values):
            for first in range(0, len(steps), WORD):
                open_leaves = _open_leaves(bins, splits, first)
                left = None
                for codes, _, places in joint:
                    table = open_leaves[places[0]]
                    for place in places[1:]:
                        table = np.bitwise_and.outer(table, open_leaves[place]).ravel()
                    found = table.take(codes, mode="clip")
                    left = found if left is None else np.bitwise_and(left, found, out=left)
                # One bit is left, or none if the leaf is in another word. As a float, its exponent tells which.
                step = np.zeros(EXPONENT + WORD)
                step[EXPONENT : EXPONENT + len(steps) - first] = steps[first : first + WORD]
                value += step.take(left.astype(float).view(np.int64) >> 52, mode="clip")
        return (1 / (1 + np.exp(-value)) if self.classify else value)[which]


def _open_leaves(bins: Bins, splits: list[tuple[int, int]], first: int) -> np.ndarray:
    """For each bin, the leaves that its rows may still fall into: a bit for each leaf from ``first`` on."""
    leaves = [1 << (leaf - first) if first <= leaf < first + WORD else 0 for leaf in range(len(splits) + 1)]
    everything = sum(leaves)
    out = np.full(len(bins.column), everything, np.uint32)
    # From the last split back, so that each side of a split is known with all leaves that came of it.
    for new, (old, at) in reversed([*enumerate(splits, 1)]):
        near, beyond = everything ^ leaves[new], everything ^ leaves[old]
        start, end = bins.bounds[at]
        if bins.ordered[at]:
            out[start : at + 1] &= near
            out[at + 1 : end] &= beyond
        else:
            out[start:at] &= beyond
            out[at] &= near
            out[at + 1 : end] &= beyond
        leaves[old] |= leaves[new]
    return out


def joined(bins: Bins, columns: np.ndarray) -> list[tuple[np.ndarray, tuple[int, ...], list[slice]]]:
    """Columns in groups with few joint bins: each row's joint bin, the group's shape and its columns' places among all bins."""
    starts, sizes = np.unique(bins.start, return_counts=True)
    groups: list[list[int]] = []
    for c in np.argsort(-sizes, kind="stable").tolist():
        room = (g for g in groups if np.prod(sizes[g]) * sizes[c] <= JOINT_BINS)
        group = next(room, None)
        if group is None:
            groups.append([c])
        else:
            group.append(c)
    out = []
    for g in groups:
        shape = tuple(sizes[g].tolist())
        codes = np.ravel_multi_index(tuple(columns[c] - starts[c] for c in g), shape)
        out.append((codes, shape, [slice(starts[c], starts[c] + sizes[c]) for c in g]))
    return out


class Histograms:
    """Sums of some values of chosen rows in every bin.

    Columns with few bins between them are counted together, by their joint bins,
    so that many rows are passed once for several columns.
    """

    def __init__(self, bins: Bins, columns: np.ndarray):
        self.size, self.rows, self.joint = len(bins.column), np.ascontiguousarray(columns.T), joined(bins, columns)

    def __call__(self, some: np.ndarray | None, values: Sequence[np.ndarray]) -> np.ndarray:
        """A row of sums for each of ``values``; ``some`` are row numbers, or None for all rows."""
        chosen = [v if some is None else v.take(some, mode="clip") for v in values]
        out = np.empty((len(values), self.size))
        if len(chosen[0]) < FEW_ROWS:
            at = (self.rows if some is None else self.rows.take(some, axis=0, mode="clip")).ravel().astype(np.intp)
            for i, v in enumerate(chosen):
                out[i] = np.bincount(at, v.repeat(self.rows.shape[1]), self.size)
            return out
        for codes, shape, places in self.joint:
            at = codes if some is None else codes.take(some, mode="clip")
            table = np.stack([np.bincount(at, v, math.prod(shape)) for v in chosen])
            for axis, place in enumerate(places):
                before, after = math.prod(shape[:axis]), math.prod(shape[axis + 1 :])
                inner = table.reshape(-1, after) @ np.ones(after) if after > 1 else table
                out[:, place] = np.ones(before) @ inner.reshape(len(values), before, shape[axis])
        return out


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees, grown leaf by leaf where the loss falls most, over histograms of gradients."""

    n_trees: int = 100
    learning_rate: float = 0.05
    max_leaves: int = 31
    min_rows_per_leaf: int = 200
    feature_fraction: float = 1.0
    classify: bool = False
    seed: int = 42

    def __call__(self, customers: Customers, target: np.ndarray, weight: np.ndarray) -> Forest:
        """Without rows the model predicts 0; with fewer than two leaves' rows, their mean."""
        if not len(customers) or not weight.sum():
            return Forest(0.0, classify=self.classify)
        base = float(np.average(target, weights=weight))
        if self.classify:
            share = min(max(base, 1e-6), 1 - 1e-6)
            base = float(np.log(share / (1 - share)))
        forest = Forest(base, classify=self.classify)
        if len(customers) < 2 * self.min_rows_per_leaf:
            return forest
        bins, draws = Bins(customers.encoding), np.random.default_rng(self.seed)
        # A customer drawn repeatedly is one row with the mean target and the weight of all.
        columns, which = customers.distinct()
        held = np.bincount(which).astype(float)
        summed = np.bincount(which, weight)
        mean, once = np.bincount(which, weight * target) / np.maximum(summed, 1e-300), held[which] == 1
        mean[which[once]] = target[once]
        target, weight = mean, summed
        histograms = Histograms(bins, columns)
        drawn = max(1, round(self.feature_fraction * bins.n_features))
        gains, value = np.zeros(bins.n_features), np.full(len(held), base)
        # Only a classifier's second derivatives change from tree to tree.
        fixed = [held] if np.array_equal(weight, held) else [weight, held]
        whole = None if self.classify else histograms(None, fixed)
        for _ in range(self.n_trees):
            if self.classify:
                chance = 1 / (1 + np.exp(-value))
                slope, bend = weight * (chance - target), weight * chance * (1 - chance)
                values = [slope, bend, held]
                sums = histograms(None, values)
            else:
                slope, bend = weight * (value - target), weight
                values = [slope, *fixed]
                sums = np.concatenate([histograms(None, [slope]), whole])
            allowed = np.zeros(bins.n_features, bool)
            allowed[draws.permutation(bins.n_features)[:drawn]] = True
            usable = np.flatnonzero(bins.usable & allowed[bins.feature])
            with np.errstate(divide="ignore", invalid="ignore"):
                splits, leaves = self._grow(bins, columns, histograms, values, sums, usable, gains)
            steps = []
            for rows in leaves:
                total = slope.take(rows, mode="clip").sum()
                steps.append(-self.learning_rate * float(total / max(bend.take(rows, mode="clip").sum(), 1e-12)))
                value[rows] += steps[-1]
            forest.splits.append(splits)
            forest.values.append(steps)
        forest.gains = dict(zip(bins.names, gains.tolist()))
        return forest

    def _grow(
        self, bins: Bins, columns: np.ndarray, histograms: Histograms, values: list[np.ndarray], sums: np.ndarray, usable: np.ndarray, gains: np.ndarray
    ) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
        """Splits of one tree and the rows of its leaves; adds each feature's gain to ``gains``.

        ``values`` are the rows' slopes, bends and how many rows each stands for
        (the last two may be one), ``sums`` their sums over all rows.
        """
        first = int(bins.column.searchsorted(1))
        # A number's rows up to a bin are those from its first bin on; a level's are its own.
        below, above = bins.start[usable], usable + 1
        levels = np.flatnonzero(~bins.ordered[usable])
        own = usable[levels]

        def best(sums: np.ndarray) -> list[tuple[float, int]]:
            """The best split of each leaf; ``sums`` are by leaf, value and bin."""
            if not len(usable):
                return [(0.0, -1)] * len(sums)
            up_to = np.zeros((*sums.shape[:2], sums.shape[2] + 1))
            sums.cumsum(axis=2, out=up_to[..., 1:])
            near = up_to.take(above, axis=2, mode="clip")
            near -= up_to.take(below, axis=2, mode="clip")
            near[..., levels] = sums.take(own, axis=2, mode="clip")
            total = sums[..., :first].sum(axis=2, keepdims=True)
            far = total - near
            fits = np.minimum(near[:, -1], far[:, -1]) >= self.min_rows_per_leaf
            fits &= np.minimum(near[:, 1], far[:, 1]) > 0
            gain = near[:, 0] ** 2 / near[:, 1] + far[:, 0] ** 2 / far[:, 1] - total[:, 0] ** 2 / total[:, 1]
            np.putmask(gain, ~fits, -np.inf)
            tops = gain.argmax(axis=1).tolist()
            return [(float(gain[leaf, top]), int(usable[top])) if fits[leaf, top] else (0.0, -1) for leaf, top in enumerate(tops)]

        leaves, held, chosen, splits = [np.arange(columns.shape[1])], [sums], best(sums[None]), []
        while len(leaves) < self.max_leaves:
            old = max(range(len(leaves)), key=lambda i: chosen[i][0])
            gain, at = chosen[old]
            if at < 0 or gain <= 1e-9:
                break
            gains[bins.feature[at]] += gain
            rows = leaves[old]
            column = columns[bins.column[at]].take(rows, mode="clip")
            near = column <= at if bins.ordered[at] else column == at
            parts = rows.take(np.flatnonzero(near), mode="clip"), rows.take(np.flatnonzero(~near), mode="clip")
            splits.append((old, at))
            leaves[old] = parts[0]
            leaves.append(parts[1])
            pair, options = (sums, sums), [(0.0, -1)] * 2
            # The last leaves, and those with too few rows to split again, need no sums.
            if len(leaves) < self.max_leaves and any(
                len(p) >= 2 * self.min_rows_per_leaf or values[-1].take(p, mode="clip").sum() >= 2 * self.min_rows_per_leaf for p in parts
            ):
                smaller = int(len(parts[1]) < len(parts[0]))
                pair = np.empty((2, *sums.shape))
                pair[smaller] = histograms(parts[smaller], values)
                np.subtract(held[old], pair[smaller], out=pair[1 - smaller])
                options = best(pair)
            held[old], chosen[old] = pair[0], options[0]
            held.append(pair[1])
            chosen.append(options[1])
        return splits, leaves


def linear(customers: Customers, target: np.ndarray, weight: np.ndarray) -> Predict:
    """Weighted linear regression on the numbers and the categories' indicators, hardly shrunk."""
    if not len(customers):
        return lambda others: np.zeros(len(others))
    centre, spread = customers.numbers.mean(axis=0), customers.numbers.std(axis=0) + 1e-9
    bins = Bins(customers.encoding)
    indicators = np.flatnonzero(~bins.ordered & bins.usable)

    def design(rows: Customers) -> np.ndarray:
        levels = rows.bins[:, bins.column[indicators]] == indicators
        return np.column_stack([np.ones(len(rows)), (rows.numbers - centre) / spread, levels])

    x = design(customers)
    ridge = np.full(x.shape[1], 1e-3 * weight.sum())
    ridge[0] = 0
    found = np.linalg.lstsq((x.T * weight) @ x + np.diag(ridge), x.T @ (weight * target), rcond=None)[0]
    return lambda others: design(others) @ found


def cell_mean(customers: Customers, target: np.ndarray, weight: np.ndarray) -> Predict:
    """Weighted mean among customers alike in their first two numbers, by quarters; the overall mean for an empty cell."""
    if not len(customers):
        return lambda others: np.zeros(len(others))
    cuts = np.quantile(customers.numbers[:, :2], [0.25, 0.5, 0.75], axis=0)

    def cell(rows: Customers) -> np.ndarray:
        return sum(np.searchsorted(cuts[:, i], rows.numbers[:, i]) * 4**i for i in range(cuts.shape[1]))

    total = np.bincount(cell(customers), weight * target, 16)
    held = np.bincount(cell(customers), weight, 16)
    mean = np.where(held > 0, total / np.maximum(held, 1e-12), np.average(target, weights=weight))
    return lambda others: mean[cell(others)]


# Defaults of the models that the CRM estimators fit.
PROPENSITY_TREES = BoostedTrees(min_rows_per_leaf=100, classify=True)
XLEARNER_TREES = BoostedTrees(feature_fraction=0.8)
DML_TREES = BoostedTrees()


def spread(customers: DataFrame, *keys: str) -> DataFrame:
    """Give every large group a task of its own, as fits take long for little data, which Spark would put into few tasks.

    Reads ``customers`` three times, so they should be written or cut from their lineage before.
    """
    groups = customers.select(*keys).distinct().count()
    return customers.repartitionByRange(max(1, 2 * groups), *keys)


def in_blocks(customers: DataFrame, rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``block`` and ``blocks``: each campaign's customers dealt by a hash of their key, about ``rows`` to a block."""
    blocks = customers.groupBy("campaign_id").agg(F.ceil(F.count("*") / rows).alias("blocks"))
    dealt = customers.join(F.broadcast(blocks), "campaign_id")  # one row per campaign
    return dealt.withColumn("block", F.pmod(F.xxhash64("customer_rk"), "blocks"))
