"""Class-based bigram language model over the whole corpus.

Words are counted over all training texts. Exchange clustering of the most
frequent words gives the first classes. Then, in each pass over the corpus,
every word of the vocabulary moves to the class that its neighbours' classes
predict best. A text is scored by class transitions and by how likely each class
emits the word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.llm.words import Text, pieces
from promolift.sinks.tables import cut_lineage, partitioned

CLASSES = 48
#: Words that the first classes are made from.
START_WORDS = 2048
#: Words whose counts and classes every task holds; those of all others are joined.
FREQUENT_WORDS = 1 << 18
#: Words whose neighbours are summed up within a task.
SUMMED_WORDS = 1 << 16
EXCHANGE_PASSES = 6
CORPUS_PASSES = 2
#: Share of the class model in a word's probability; word counts alone have the rest.
CLASS_SHARE = 0.8
#: Place among a text's rare words, class and count of a word, packed into one number.
FOUND = "array<bigint>"
PLACE_SHIFT, CLASS_SHIFT = 36, 30
LN_10 = np.log(10)
#: Key of the token that ends every text.
END = 0


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(which, weights=np.concatenate(counts), minlength=len(distinct)).astype(np.int64)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (a hash) and its count ``n`` over all rows of ``text``, one end token per text included."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for piece in pieces(batches):
            text = Text(piece.column("text"))
            words, n = np.unique(text.words().view(np.int64), return_counts=True)
            keys += [words, np.array([END])]
            counts += [n, np.array([text.rows])]
            if sum(map(len, keys)) > 2_000_000:
                merged = _merge(keys, counts)
                if len(merged[0]) > 1_000_000:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, merged)], names=["word", "n"])
                    merged = np.zeros(0, np.int64), np.zeros(0, np.int64)
                keys, counts = [merged[0]], [merged[1]]
        yield pa.RecordBatch.from_arrays([*map(pa.array, _merge(keys, counts))], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Words above the lowest count that at most ``most`` words reach, most frequent first."""
    level = F.floor(F.log2("n") * 16)
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect()
    held, lowest = 0, None
    for row in levels:
        held += row["words"]
        if held > most:
            break
        lowest = row["level"]
    if lowest is None:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows = counts.filter(level >= lowest).toPandas().sort_values(["n", "word"], ascending=[False, True])
    return rows["word"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)


class Lookup:
    """Positions of words in a list; -1 for words that are not in it."""

    def __init__(self, words: np.ndarray):
        self.order = np.argsort(words)
        self.words = words[self.order]

    def __call__(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.order[at], -1)


def _before(ids: np.ndarray, text: Text, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The id before each word, and the last id of each row; ``end`` stands before the first word."""
    before = np.concatenate([[end], ids[:-1]]) if len(ids) else ids
    filled = text.n_words > 0
    before[text.bounds[:-1][filled]] = end
    last = np.full(text.rows, end)
    last[filled] = ids[text.bounds[1:][filled] - 1]
    return before, last


def neighbour_counts(texts: DataFrame, words: np.ndarray) -> np.ndarray:
    """How often each of ``words``, any other word, or the text's end follows another, over all texts."""
    size = len(words) + 2
    lookup = Lookup(words)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for piece in pieces(batches):
            text = Text(piece.column("text"))
            ids = lookup(text.words().view(np.int64))
            ids[ids < 0] = size - 2
            before, last = _before(ids, text, size - 1)
            total += np.bincount(np.concatenate([before * size + ids, last * size + size - 1]), minlength=size * size)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], names=["pair", "n"])

    # At most (clustered words + 2) squared rows, however large the corpus.
    counted = texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").cast("double").alias("n"))
    table = np.zeros(size * size)
    for batch in counted.select(F.col("pair").cast("int"), "n").toArrow().to_batches():
        table[batch.column("pair").to_numpy()] = batch.column("n").to_numpy()
    return table.reshape(size, size)


def exchange_classes(table: np.ndarray, classes: int = CLASSES, passes: int = EXCHANGE_PASSES) -> np.ndarray:
    """Class of each symbol: words move to the class that raises the likelihood of class bigrams most.

    The last two symbols (other words and the end) keep classes of their own.
    """
    n_words = len(table) - 2
    of = np.concatenate([np.arange(n_words) % classes, [classes, classes + 1]])
    groups = classes + 2
    member = np.eye(groups)[of]
    after, before = table @ member, table.T @ member
    grid = member.T @ after

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(passes):
        moved = 0
        for w in range(n_words):
            old, own = of[w], table[w, w]
            right, left = after[w].copy(), before[w].copy()
            right[old] -= own
            left[old] -= own
            grid[old] -= right
            grid[:, old] -= left
            grid[old, old] -= own
            rows, columns = grid.sum(axis=1), grid.sum(axis=0)
            cell = np.diag(grid)
            gain = (f(grid + right) - f(grid)).sum(axis=1) + (f(grid + left[:, None]) - f(grid)).sum(axis=0)
            gain += f(cell + right + left + own) - f(cell + right) - f(cell + left) + f(cell)
            gain -= f(rows + right.sum() + own) - f(rows) + f(columns + left.sum() + own) - f(columns)
            new = int(np.argmax(gain[:classes]))
            grid[new] += right
            grid[:, new] += left
            grid[new, new] += own
            if new != old:
                moved += 1
                of[w] = new
                after[:, old] -= table[:, w]
                after[:, new] += table[:, w]
                before[:, old] -= table[w]
                before[:, new] += table[w]
        if not moved:
            break
    return of


class Known:
    """Class and count of the frequent words; the last entry stands for any other word."""

    def __init__(self, of: np.ndarray, n: np.ndarray):
        self.of, self.n = np.append(of, CLASSES), np.append(n, 0)

    def read(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Rows of about a million words: batch, word ids, row bounds, rare places, classes and counts."""
        for batch in batches:
            ends = np.cumsum(pc.list_value_length(batch.column("symbols")).to_numpy(zero_copy_only=False))
            at = 0
            while at < batch.num_rows:
                stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + 1_000_000, side="right")))
                piece = batch.slice(at, stop - at)
                at = stop
                ids = piece.column("symbols").flatten().to_numpy()
                bounds, rare_bounds, found_bounds = (
                    np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(piece.column(c)), 0).to_numpy())])
                    for c in ("symbols", "rare", "found")
                )
                group, n, rare = self.of[ids], self.n[ids], np.flatnonzero(ids < 0)
                found = piece.column("found").flatten()
                found = found.to_numpy(zero_copy_only=False).astype(np.int64)
                place = rare[(found >> PLACE_SHIFT) + np.repeat(rare_bounds[:-1], np.diff(found_bounds))]
                group[place] = (found >> CLASS_SHIFT) & ((1 << (PLACE_SHIFT - CLASS_SHIFT)) - 1)
                n[place] = found & ((1 << CLASS_SHIFT) - 1)
                yield piece, ids, bounds, rare, group, n


def _neighbours(group: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class before and after each word; the end's class lies around every text."""
    before, after = np.roll(group, 1), np.roll(group, -1)
    filled = np.diff(bounds) > 0
    before[bounds[:-1][filled]] = after[bounds[1:][filled] - 1] = CLASSES + 1
    return before, after


def _with_rare(tokens: DataFrame, classes: DataFrame, parts: int) -> DataFrame:
    """Add class and count of each text's rare words, as far as they are known.

    The tokens lie in ``parts`` partitions by key and stay there; only what was found travels.
    """
    packed = F.shiftleft(F.col("at").cast("bigint"), PLACE_SHIFT) + F.shiftleft(F.col("class").cast("bigint"), CLASS_SHIFT) + F.col("n")
    found = cut_lineage(
        tokens.select("key", F.posexplode("rare").alias("at", "word")).join(classes, "word")
        .repartition(parts, "key")
        .groupBy("key").agg(F.collect_list(packed).alias("found"))
    )
    return tokens.join(found.hint("shuffle_hash"), "key", "left").withColumn("found", F.col("found").cast(FOUND))


def class_grid(tokens: DataFrame, known: Known) -> np.ndarray:
    """How often each class follows another in the training texts."""
    groups = CLASSES + 2

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid = np.zeros(groups * groups, np.int64)
        for _, _, bounds, _, group, _ in known.read(batches):
            before, after = _neighbours(group, bounds)
            last = group[after == groups - 1]
            empty = int((np.diff(bounds) == 0).sum())
            grid += np.bincount(np.concatenate([before * groups + group, last * groups + groups - 1]), minlength=len(grid))
            grid[-1] += empty
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(grid))), pa.array(grid)], names=["pair", "n"])

    # One row per pair of classes.
    rows = tokens.filter("training").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    grid = np.zeros(groups * groups)
    for row in rows:
        grid[row["pair"]] = row["n"]
    return grid.reshape(groups, groups)


def best_classes(tokens: DataFrame, known: Known, words: np.ndarray, grid: np.ndarray) -> DataFrame:
    """The class of every ``word`` of the training texts that makes its neighbours' classes most likely."""
    groups = CLASSES + 2
    # Neighbours without a class say nothing.
    apart = np.log((grid + 0.5) / np.outer(grid.sum(axis=1) + groups, grid.sum(axis=0) + groups))
    weights = np.concatenate([apart[:, :CLASSES], apart[:CLASSES].T])
    weights[[CLASSES, groups + CLASSES]] = 0
    # A slot is a class before, a class after, or both at once.
    both = (weights[:groups, None] + weights[None, groups:]).reshape(-1, CLASSES)
    weights = np.concatenate([weights, both])
    summed = words[:SUMMED_WORDS]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(len(summed) * 2 * groups, np.int32)
        for piece, ids, bounds, rare, group, _ in known.read(batches):
            before, after = _neighbours(group, bounds)
            often = (ids >= 0) & (ids < len(summed))
            slot = ids[often].astype(np.int64) * 2 * groups
            table += np.bincount(np.concatenate([slot + before[often], slot + groups + after[often]]), minlength=len(table)).astype(np.int32)
            word = np.append(words, 0)[ids]
            word[rare] = piece.column("rare").flatten().to_numpy()
            word, slots = word[~often], 2 * groups + before[~often] * groups + after[~often]
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(slots, pa.int32()), pa.array(np.ones(len(word), np.int32))], names=names)
        used = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(summed[used // (2 * groups)]), pa.array(used % (2 * groups), pa.int32()), pa.array(table[used])], names=names)

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sums = np.zeros(0, np.int64), np.zeros((0, CLASSES))
        for batch in batches:
            word, slot, n = (batch.column(c).to_numpy() for c in names)
            if not len(word):
                continue
            opens = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            score, word = np.add.reduceat(weights[slot] * n[:, None], opens), word[opens]
            if len(held) and held[0] == word[0]:
                score[0] += sums[0]
            else:
                score, word = np.concatenate([sums, score]), np.concatenate([held, word])
            held, sums = word[-1:], score[-1:]
            yield pa.RecordBatch.from_arrays([pa.array(word[:-1]), pa.array(score[:-1].argmax(axis=1), pa.int32())], names=["word", "class"])
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums.argmax(axis=1), pa.int32())], names=["word", "class"])

    names = ["word", "slot", "n"]
    counted = tokens.filter("training").mapInArrow(count, "word long, slot int, n int")
    return counted.repartition("word").sortWithinPartitions("word").mapInArrow(choose, "word long, class int")


def class_model_scores(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a class bigram model and by smoothed word counts.

    Both learn from the rows where ``training`` holds. A-Z are lower-cased, and
    each text has one end token. ``base_score`` is the sum of log10 of
    (count + 1) / (all tokens + distinct tokens + 1); ``score`` is the class
    model's log10 probability of the text. There, an unknown word counts as one
    more word of the class with the most words, and each token's probability is
    a weighted mean of what classes and word counts alone give it. A null text is empty. Null ids
    and repeated rows are scored like any other, other columns are ignored, no
    rows give no rows, and without training rows every token is unknown.
    """
    source = docs.select(
        F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text_col).alias("text")
    )
    learned = source.filter("training")
    counts = cut_lineage(word_counts(learned).filter("n > 0"))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words, n = _most_frequent(counts, FREQUENT_WORDS)
    words, n = words[words != END], n[words != END]
    lookup = Lookup(words)

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 33
        for piece in pieces(batches):
            text = Text(piece.column("text"))
            hashes = text.words().view(np.int64)
            ids = lookup(hashes)
            rare_ends = np.concatenate([[0], np.cumsum(np.bincount(text.row[ids < 0], minlength=text.rows))])
            yield pa.RecordBatch.from_pydict({
                "key": pa.array(key + np.arange(text.rows)), "id": piece.column("id"), "training": piece.column("training"),
                "symbols": pa.ListArray.from_arrays(pa.array(text.bounds, pa.int32()), pa.array(ids, pa.int32())),
                "rare": pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), pa.array(hashes[ids < 0])),
            })
            key += text.rows

    id_type = source.schema["id"].dataType.simpleString()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = source.mapInArrow(number, f"key long, id {id_type}, training boolean, symbols array<int>, rare array<long>")
    tokens = partitioned(numbered, parts, "key")
    start = exchange_classes(neighbour_counts(learned, words[:START_WORDS]))[:-2]
    known = Known(np.concatenate([start, np.full(len(words) - len(start), CLASSES)]), n)
    classed = tokens.withColumn("found", F.lit(None).cast(FOUND))
    grid = class_grid(classed, known)
    for _ in range(CORPUS_PASSES):
        classes = cut_lineage(best_classes(classed, known, words, grid).join(counts, "word"))
        frequent = classes.filter(F.col("n") >= int(n.min(initial=total + 1))).toPandas()
        of = np.zeros(len(words), np.int64)
        of[lookup(frequent["word"].to_numpy(np.int64))] = frequent["class"].to_numpy(np.int64)
        known = Known(of, n)
        classed = _with_rare(tokens, classes, parts)
        grid = class_grid(classed, known)
    held, size = np.zeros(CLASSES + 1), np.zeros(CLASSES + 1)
    for row in classes.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        held[row["class"]], size[row["class"]] = row["n"], row["words"]
    largest = int(np.argmax(size))
    step = np.log10((grid + 1) / (grid.sum(axis=1, keepdims=True) + CLASSES + 1))
    emit_all, base_all = np.log10(held + size + 1), np.log10(total + distinct + 1)
    end_count = int(grid[:, -1].sum())

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, _, bounds, _, group, n in known.read(batches):
            group[group == CLASSES] = largest
            before, after = _neighbours(group, bounds)
            lengths = np.diff(bounds)
            row, log_count = np.repeat(np.arange(len(lengths)), lengths), np.log10(n + 1)
            last = np.full(len(lengths), CLASSES + 1)
            last[lengths > 0] = group[after == CLASSES + 1]

            def rows(values: np.ndarray) -> np.ndarray:
                return np.bincount(row, weights=values, minlength=len(lengths))

            def mixed(by_class: np.ndarray, alone: np.ndarray) -> np.ndarray:
                return np.logaddexp(by_class * LN_10 + np.log(CLASS_SHARE), alone * LN_10 + np.log(1 - CLASS_SHARE)) / LN_10

            of_word = mixed(step[before, group] + log_count - emit_all[group], log_count - base_all)
            of_end = mixed(step[last, CLASSES + 1], np.log10(end_count + 1) - base_all)
            yield pa.RecordBatch.from_pydict({
                "id": piece.column("id"), "held_out": pc.invert(piece.column("training")), "n_tokens": pa.array(lengths + 1),
                "n_known": pa.array(rows(n > 0).astype(np.int64) + (end_count > 0)),
                "train_tokens": pa.array(np.full(len(lengths), total, np.int64)),
                "base_score": pa.array(rows(log_count) + np.log10(end_count + 1) - (lengths + 1) * base_all),
                "score": pa.array(rows(of_word) + of_end),
            })

    fields = f"id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return classed.mapInArrow(score, fields).withColumnRenamed("id", id_col)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of every document; one in seven is held out of the training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return class_model_scores(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2)
