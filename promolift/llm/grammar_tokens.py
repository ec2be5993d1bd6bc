"""Token files compressed by a Re-Pair grammar, readable at any position.

A shard holds the ids of consecutive documents. Frequent pairs of neighbours
are replaced by new symbols, again and again; the shard keeps the rules, how
many ids each expands to, and the remaining symbols.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.llm.byte_bpe import encoder
from promolift.llm.words import pieces
from promolift.sinks.tables import write_table

SHARD_TOKENS = 1 << 20
#: A rule takes three numbers and saves one wherever it is used.
WORTH = 4
FILE_COLUMNS = (
    "part int, shard int, first_token long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "first_rule long, rules binary, rule_lengths binary, symbols binary"
)


def _numbered(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs in order, and which of them each one is."""
    left, right = pairs >> 32, pairs & 0xFFFFFFFF
    width, places = int(max(left.max(initial=0), right.max(initial=0))).bit_length(), len(pairs).bit_length()
    if 2 * width + places > 63:
        return np.unique(pairs, return_inverse=True)
    # Numbers that hold their place are sorted several times faster than places by number.
    packed = np.sort((((left << width) | right) << places) | np.arange(len(pairs)))
    order = packed & ((1 << places) - 1)
    packed >>= places
    opens = np.diff(packed, prepend=-1) != 0
    which = np.empty(len(pairs), np.int64)
    which[order] = np.cumsum(opens) - 1
    return pairs.take(order.take(np.flatnonzero(opens))), which


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Number of the first rule, the pair of each rule, ids each rule expands to, and the symbols left."""
    symbols = ids.astype(np.uint32)
    first = int(symbols.max(initial=0)) + 1
    rules, lengths = [np.zeros((0, 2), np.int64)], np.ones(first, np.int64)
    # Where a pair may be frequent. Later these are pairs with a new symbol, and frequent ones left over.
    at = np.arange(max(0, len(symbols) - 1))
    while len(at):
        # Bins count at least as much as the pairs in them, so fewer pairs need sorting.
        bits = min(20, len(at).bit_length())
        bins = (symbols.take(at) * np.uint32(0x9E3779B1) + symbols.take(at + 1) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - bits)
        bins = bins.astype(np.intp)
        at = at.take(np.flatnonzero((np.bincount(bins, minlength=1 << bits) >= WORTH).take(bins)))
        pairs = (symbols.take(at).astype(np.int64) << 32) | symbols.take(at + 1)
        # In a row of one symbol, every other pair counts.
        opens = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(pairs, prepend=-1) != 0))
        apart = (np.arange(len(at)) - np.repeat(opens, np.diff(opens, append=len(at)))) & 1 == 0
        distinct, which = _numbered(pairs)
        count = np.bincount(which.take(np.flatnonzero(apart)), minlength=len(distinct))
        if count.max(initial=0) < WORTH:
            break
        frequent = np.flatnonzero((count >= WORTH).take(which))
        at, which, apart = at.take(frequent), which.take(frequent), apart.take(frequent)
        # Of pairs that overlap, the more frequent one is replaced; the other may be next time.
        rank = np.empty(len(count), np.int64)
        rank[np.argsort(count, kind="stable")] = np.arange(len(count))
        strength = np.where(apart, rank.take(which), -1)
        close = np.diff(at) == 1
        take = apart.copy()
        take[1:] &= ~close | (strength[1:] > strength[:-1])
        take[:-1] &= ~close | (strength[:-1] > strength[1:])
        taken = np.flatnonzero(take)
        pair = which.take(taken)
        used = np.bincount(pair, minlength=len(count)) >= WORTH
        worth = np.flatnonzero(used.take(pair))
        pair, place = pair.take(worth), at.take(taken.take(worth))
        start = len(lengths)
        number = np.cumsum(used) - 1 + start
        symbols[place] = number.take(pair)
        keep, again = np.ones(len(symbols), bool), np.zeros(len(symbols), bool)
        keep[place + 1], again[at] = False, True
        kept = np.flatnonzero(keep)
        symbols, again = symbols.take(kept), again.take(kept)
        new = symbols >= start
        again |= new
        again[:-1] |= new[1:]
        at = np.flatnonzero(again[:-1])
        rules.append(np.stack([distinct[used] >> 32, distinct[used] & 0xFFFFFFFF], axis=1))
        lengths = np.concatenate([lengths, lengths[rules[-1]].sum(axis=1)])
    return first, np.concatenate(rules), lengths[first:], symbols


def expand(first: int, rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a shard; only the symbols that cover them are expanded."""
    sizes = np.ones(len(symbols), np.int64)
    ruled = symbols >= first
    sizes[ruled] = lengths[symbols[ruled] - first]
    ends = np.cumsum(sizes)
    lefts, rights = np.ascontiguousarray(rules.T)
    left_sizes = np.concatenate([[1], lengths]).take(np.maximum(lefts - first + 1, 0))
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    low, high = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop) + 1
    before = int(ends[low - 1]) if low else 0
    part, at = symbols[low:high], ends[low:high] - sizes[low:high] - before
    out = np.empty(int(ends[low:high].max(initial=before)) - before, np.uint32)
    # Each id is written once, where it belongs; only the symbols that still stand for several go on.
    while len(part):
        ruled = part >= first
        plain, ruled = np.flatnonzero(~ruled), np.flatnonzero(ruled)
        out[at.take(plain)] = part.take(plain)
        rule, at = part.take(ruled) - first, at.take(ruled)
        left, right = lefts.take(rule), rights.take(rule)
        part, at = np.concatenate([left, right]), np.concatenate([at, at + left_sizes.take(rule)])
    return out[start - before : stop - before]


def write_token_files(
    docs: DataFrame, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text", path: str | None = None
) -> DataFrame:
    """Encode every text whole, in id order, and write the shards; returns the written files as a table.

    Each document is closed with ``end_id``; a null text is empty. Null ids come
    first, repeated rows are written each, other columns are ignored, and no
    rows give files without shards. ``part`` and ``shard`` give the order.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, end, part = encoder(tokenizer_path), end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
        done = shard = held = 0
        ids: list[int] = []
        texts: list[bytes] = []

        def flush() -> pa.RecordBatch:
            first, rules, lengths, symbols = compress(np.frombuffer(b"".join(texts), np.uint32))
            row = [part, shard, done, held, ids, [len(t) // 4 for t in texts], first]
            row += [x.astype(np.uint32).tobytes() for x in (rules, lengths, symbols)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=names)

        for piece in pieces(batches):
            for doc, text in zip(piece.column("id").to_pylist(), bpe.encode(piece.column("text").to_pylist()), strict=True):
                ids.append(doc)
                texts.append(text + end)
                held += len(text) // 4 + 1
                if held >= SHARD_TOKENS:
                    yield flush()
                    done, shard, held, ids, texts = done + held, shard + 1, 0, [], []
        if ids:
            yield flush()

    names = [c.split()[0] for c in FILE_COLUMNS.split(", ")]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), *[pa.binary()] * 3]
    shards = source.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(write, FILE_COLUMNS)
    return write_table(shards, "token_files", path=path)


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: where it starts among all ids, how many it has, and their checksum."""
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    shifts, total = [], 0
    for p in parts:  # one row per written file
        shifts.append((p["part"], total))
        total += p["n"]
    shift = F.broadcast(files.sparkSession.createDataFrame(shifts, "part int, shift long"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                rules, lengths, symbols = (np.frombuffer(one[c].as_py(), np.uint32).astype(np.int64) for c in ("rules", "rule_lengths", "symbols"))
                ids = expand(one["first_rule"].as_py(), rules.reshape(-1, 2), lengths, symbols)
                sizes = one["doc_tokens"].values.to_numpy()
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
                starts = one["shift"].as_py() + one["first_token"].as_py() + ends - sizes
                yield pa.RecordBatch.from_arrays(
                    [one["doc_ids"].values, pa.array(starts), pa.array(sizes), pa.array(sums, pa.int64())],
                    names=["id", "start", "n_tokens", "ids_crc32"],
                )

    shifted = files.join(shift, "part").drop("part", "shard", "n_tokens")
    return shifted.mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_col)


def token_file_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token files, and describe each as read back from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path))
