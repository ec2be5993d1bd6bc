"""Groups of documents whose word shingle sets have a high Jaccard similarity.

Candidates come from PartEnum signatures. The features are dealt into parts,
and for high similarities each part into three cells. A signature covers a part,
or two of its three cells. For sets whose sizes lie in one band, the similarity
bounds how many features they differ in, hence there are so many parts that two
sets that are similar enough agree on a part, or differ in only one of its
cells, and share a signature. Candidates are then compared exactly, so no link is missed or added.
Before whole sets travel, short bitmaps rule out candidates that must differ in too many features.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from promolift.llm.byte_bpe import release
from promolift.llm.components import components
from promolift.llm.words import Text, mix, pieces, shingles
from promolift.sinks.tables import cut_lineage
from promolift.sources.tables import broadcast_bounded

#: Times that a set which leaves many cells empty is dealt anew before empty cells count.
DEALS = 4
#: Sets in one block of a comparison of all with all.
BLOCK = 512
#: Up to so many sets that share a signature are compared as pairs.
FEW = 16


def feature_sets(text: Text, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct lower-case shingles of every row: row and hash, in row order.

    A text with fewer words has its whole word sequence as its only feature.
    """
    words = text.words(lower=True)
    runs, first = shingles(words, text.row, size)
    row = text.row[first]
    for n in range(1, size):
        short = np.flatnonzero(text.n_words == n)
        whole = np.zeros(len(short), np.uint64)
        for k in range(n):
            whole = mix(whole + words[text.bounds[short] + k] + np.uint64(n))
        runs, row = np.concatenate([runs, whole]), np.concatenate([row, short])
    order = np.lexsort((runs, row))
    runs, row = runs[order], row[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (row[1:] != row[:-1])
    return row[new], runs[new]


def fingerprints(row: np.ndarray, features: np.ndarray, rows: int) -> np.ndarray:
    """One hash per set, whatever the order of its features."""
    sums = np.zeros(rows, np.uint64)
    np.add.at(sums, row, mix(features + np.uint64(1)))
    return mix(sums).view(np.int64)


def size_bands(percent: int, largest: int) -> np.ndarray:
    """Upper ends of the size bands: similar sets lie in the same or in neighbouring bands."""
    ends = [1]
    while ends[-1] < largest * 100 // percent + 1:
        ends.append(max(ends[-1] + 1, ends[-1] * 100 // percent + 1, int(ends[-1] * (100 / percent) ** 2)))
    return np.array(ends)


def signatures(row: np.ndarray, features: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of every set: row and signature."""
    out_row, out = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    if not len(features):
        return out_row[0], out[0].view(np.int64)
    cells = 3 if percent >= 85 else 1
    ends = size_bands(percent, int(sizes.max()))
    own = np.searchsorted(ends, sizes)
    for above in (0, 1):
        band = own + above
        # A set also meets the next band if a set there can be similar enough.
        take = (sizes > 0) & ((100 * sizes >= percent * (ends[own] + 1)) | (above == 0))
        differ = (100 - percent) * 2 * ends[np.minimum(band, len(ends) - 1)] // (100 + percent)
        take &= differ > 0
        needed = differ // 2 + 1 if cells == 3 else differ + 1
        spare = needed // 8
        parts = needed + spare
        for deal in range(DEALS):
            rows = np.flatnonzero(take)
            base = np.zeros(len(sizes), np.int64)
            base[rows] = np.cumsum(parts[rows]) - parts[rows]
            total = int(parts[rows].sum())
            mine = take[row]
            f, r = mix(features[mine] + np.uint64(deal * 7919 + 1)), row[mine]
            part = (f >> np.uint64(32)).astype(np.int64) % parts[r]
            cell = (base[r] + part) * cells + (f & np.uint64(0xFFFFFFFF)).astype(np.int64) % cells
            sums = np.zeros(total * cells, np.uint64)
            np.add.at(sums, cell, mix(f))
            sums = sums.reshape(total, cells)
            full = np.bincount(cell, minlength=total * cells).reshape(total, cells)
            of = np.repeat(rows, parts[rows])
            number = np.arange(total) - base[of]
            covered = [[0]] if cells == 1 else [[1, 2], [0, 2], [0, 1]]
            empty = np.stack([full[:, c].sum(axis=1) == 0 for c in covered], axis=1)
            # With more empty signatures than spare parts, a similar set could agree in those alone.
            weak = np.bincount(of, weights=empty.any(axis=1), minlength=len(sizes)) > spare
            for i, cs in enumerate(covered):
                key = ((band[of] * DEALS + deal) * (1 << 40) + number * cells + i).astype(np.uint64)
                use = ~empty[:, i] | (weak[of] & (deal == DEALS - 1))
                content = mix(sums[use][:, cs] + np.arange(len(cs), dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
                out_row.append(of[use])
                out.append(mix(content + mix(key[use])))
            take = take & weak
    return np.concatenate(out_row), np.concatenate(out).view(np.int64)


def parities(row: np.ndarray, features: np.ndarray, rows: int) -> list[bytes]:
    """A bitmap for each set: whether an odd number of its features fall on a bit.

    Each bit in which two bitmaps differ stands for at least one feature that only one set has.
    The number of bits is a power of two, at least the number of features.
    """
    sizes = np.bincount(row, minlength=rows)
    bits = np.left_shift(1, np.ceil(np.log2(np.maximum(sizes, 64))).astype(np.int64))
    ends = np.cumsum(bits)
    at = (ends - bits)[row] + (features & (bits[row] - 1).astype(np.uint64)).astype(np.int64)
    packed = np.packbits((np.bincount(at, minlength=int(bits.sum())) & 1).astype(np.uint8)).tobytes()
    return [packed[(end - n) // 8 : end // 8] for end, n in zip(ends.tolist(), bits.tolist(), strict=True)]


def _folded(bitmap: bytes, width: int) -> np.ndarray:
    """The bitmap that the same set has with only ``width`` bytes."""
    return np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint8).reshape(-1, width), axis=0)


def least_difference(a: bytes, b: bytes) -> int:
    """A number of features in which two sets differ at least."""
    width = min(len(a), len(b))
    return int(np.bitwise_count(_folded(a, width) ^ _folded(b, width)).sum())


def _maybe_linked(members: pa.Table, percent: int) -> pa.Table:
    """Sets of a block that may be similar to one of another root, going by their bitmaps."""
    bitmaps = members.column("parity").to_pylist()
    width = min(map(len, bitmaps))
    bits = np.stack([_folded(b, width) for b in bitmaps])
    agree = np.zeros((len(bits), len(bits)))
    for low in range(0, width, 512):
        signs = np.unpackbits(bits[:, low : low + 512], axis=1).astype(np.float32) * 2 - 1
        agree += signs @ signs.T
    size, root = members.column("size").to_numpy(), members.column("root").to_numpy()
    near = (100 + percent) * (8 * width - agree) / 2 <= (100 - percent) * (size[:, None] + size[None, :])
    near &= root[:, None] != root[None, :]
    return members.select(["signature", "set", "root", "i", "j"]).filter(pa.array(near.any(axis=1)))


def _concatenated(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every feature in a column of packed feature sets."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] // 8
    features = np.frombuffer(column.buffers()[2], np.uint64)[ends[0] : ends[-1]]
    return np.repeat(np.arange(len(column)), np.diff(ends)), features


def _linked_pairs(pairs: DataFrame, features: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of sets that are similar enough."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces([batch], "features_b"):
                for part in pieces([piece], "features_a"):
                    (row_a, of_a), (row_b, of_b) = (_concatenated(part.column(c)) for c in ("features_a", "features_b"))
                    row = np.concatenate([row_a, row_b])
                    keys = mix(np.concatenate([of_a, of_b]) + mix(row.astype(np.uint64)))
                    order = np.argsort(keys)
                    both = order[1:][keys[order[1:]] == keys[order[:-1]]]
                    common = np.bincount(row[both], minlength=part.num_rows)
                    union = np.bincount(row, minlength=part.num_rows) - common
                    yield part.select(["a", "b"]).filter(pa.array(100 * common >= percent * union))

    def plausible(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("size_a", "size_b", "parity_a", "parity_b"))
            near = [(100 + percent) * least_difference(a, b) <= (100 - percent) * (n + m) for n, m, a, b in zip(*columns, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    def with_both(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(features.select(F.col("set").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
        return pairs.select("a", "b", *[f"{c}_{side}" for c in columns for side in ("a", "b")])

    near = cut_lineage(with_both(pairs, "size", "parity").mapInArrow(plausible, "a long, b long"))
    return with_both(near, "features").mapInArrow(compare, "a long, b long")


def _joining_links(members: pa.Table, percent: int) -> pa.Table:
    """Compare all sets of a block; return links that connect what was apart, fewer than there are sets."""
    row, features = _concatenated(members.column("features").combine_chunks())
    n = members.num_rows
    sizes = np.bincount(row, minlength=n)
    _, code, count = np.unique(features, return_inverse=True, return_counts=True)
    row, code = row[count[code] > 1], code[count[code] > 1]
    code = np.unique(code, return_inverse=True)[1]
    common = np.zeros((n, n), np.float32)
    for low in range(0, int(code.max(initial=-1)) + 1, 4096):
        use = (code >= low) & (code < low + 4096)
        has = np.zeros((n, 4096), np.float32)
        has[row[use], code[use] - low] = 1
        common += has @ has.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    label = np.unique(members.column("root").to_numpy(), return_inverse=True)[1]
    links = []
    for i in range(n):
        near = np.flatnonzero(linked[i] & (label != label[i]))
        for j in near[np.unique(label[near], return_index=True)[1]]:
            links.append((i, j))
            label[label == label[j]] = label[i]
    sets = members.column("set").to_numpy()
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": sets[pairs[:, 0]], "b": sets[pairs[:, 1]]})


def _links(shared: DataFrame, features: DataFrame, percent: int) -> DataFrame:
    """Enough verified links among the sets that share signatures to connect every group.

    ``shared`` has ``signature``, its smallest set ``hub`` and another ``set``.
    Every set is compared with its hub first. Where some that share a signature
    are still apart, they are compared with each other: a few as pairs, many in
    blocks of bounded size inside the tasks, where pairs never become rows.
    """
    hubs = shared.select(F.col("hub").alias("a"), F.col("set").alias("b")).distinct()
    starred = cut_lineage(_linked_pairs(hubs, features, percent))
    placed = shared.join(components(starred).withColumnRenamed("node", "set"), "set", "left").select(
        "signature", "set", F.coalesce("root", "set").alias("root")
    )
    # Long texts share many signatures: of those with the same members one is enough.
    apart = (
        placed.groupBy("signature")
        .agg(
            F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"),
            F.bit_xor(F.xxhash64("set")).alias("members"),
        )
        .filter("low <> high")
        .groupBy("n", "members").agg(F.min("signature").alias("signature"))
    )
    left = cut_lineage(placed.join(apart.select("signature", "n"), "signature"))
    few = left.filter(F.col("n") <= FEW)
    other = few.select("signature", F.col("set").alias("b"), F.col("root").alias("other_root"))
    pairs = few.join(other, "signature").filter("set < b and root <> other_root").select(F.col("set").alias("a"), "b").distinct()
    paired = cut_lineage(_linked_pairs(pairs, features, percent))
    many = left.filter(F.col("n") > FEW).withColumn("blocks", F.ceil(F.col("n") / BLOCK))
    block = F.pmod(F.xxhash64("set"), "blocks")
    blocks = (
        many.select("signature", "set", "root", block.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("signature", "set", "root", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))
        .join(features.select("set", "size", "parity"), "set")
    )
    near = cut_lineage(blocks.groupBy("signature", "i", "j").applyInArrow(
        lambda t: _maybe_linked(t, percent), "signature long, set long, root long, i long, j long"
    ))
    joined = near.join(features.select("set", "features"), "set").groupBy("signature", "i", "j").applyInArrow(lambda t: _joining_links(t, percent), "a long, b long")
    return starred.union(paired).union(cut_lineage(joined))


def jaccard_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``n_shingles`` and ``component_id``.

    Two documents link when their sets of distinct ``shingle_words``-word
    shingles (A-Z lower-cased) have a Jaccard similarity of at least
    ``percent`` hundredths; the component is the smallest id reachable by links.
    Equal sets are one node, however many documents have them. A text without
    words links with nothing. Null ids never name a component unless no other
    id is in it; repeated rows give repeated results; other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for piece in pieces(batches):
            text = Text(piece.column("text"))
            row, features = feature_sets(text, shingle_words)
            n = np.bincount(row, minlength=text.rows)
            yield pa.RecordBatch.from_pydict({
                "id": piece.column("id"), "n_shingles": pa.array(n, pa.int64()),
                "set": pa.array(fingerprints(row, features, text.rows), pa.int64(), mask=n == 0),
            })

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        seen = np.zeros(0, np.int64)
        for piece in pieces(batches):
            text = Text(piece.column("text"))
            row, features = feature_sets(text, shingle_words)
            sets = fingerprints(row, features, text.rows)
            # Each task signs a set once, so many copies of a text stay few rows.
            new = np.zeros(text.rows, bool)
            new[np.unique(sets, return_index=True)[1]] = True
            new &= ~np.isin(sets, seen)
            seen = np.concatenate([seen, sets[new]])
            use = new[row]
            of, found = signatures(row[use], features[use], np.bincount(row[use], minlength=text.rows), percent)
            yield pa.RecordBatch.from_pydict({"signature": pa.array(found), "set": pa.array(sets[of])})

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for piece in pieces(batches):
            text = Text(piece.column("text"))
            row, features = feature_sets(text, shingle_words)
            size = np.bincount(row, minlength=text.rows)
            ends = np.concatenate([[0], np.cumsum(size)]) * 8
            packed = pa.Array.from_buffers(
                pa.binary(), text.rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(features.tobytes())]
            )
            yield pa.RecordBatch.from_pydict({
                "set": pa.array(fingerprints(row, features, text.rows)), "size": pa.array(size, pa.int64()),
                "parity": pa.array(parities(row, features, text.rows), pa.binary()), "features": packed,
            })

    sets = cut_lineage(source.mapInArrow(describe, "id long, n_shingles long, set long"))
    signed = source.select("text").mapInArrow(sign, "signature long, set long")
    hub = Window.partitionBy("signature").orderBy("set")
    shared = cut_lineage(
        signed.select("signature", F.first("set").over(hub).alias("hub"), "set").filter("hub <> set").distinct()
    )
    classes = sets.filter("set is not null").groupBy("set").agg(F.min("id").alias("id"))
    wanted = shared.select("set").union(shared.select("hub")).distinct()
    chosen = cut_lineage(classes.join(wanted, "set", "left_semi").select("id"))
    texts = source.join(broadcast_bounded(chosen), "id").select("text")
    packed = cut_lineage(texts.mapInArrow(pack, "set long, size long, parity binary, features binary").dropDuplicates(["set"]))
    roots = components(_links(shared, packed, percent))
    rooted = classes.join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    smallest = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    of_set = rooted.join(smallest, "root").select("set", "component_id")
    return sets.join(of_set, "set", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=3, percent=90)
