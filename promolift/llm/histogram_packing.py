"""Packing of tokenised documents into training sequences by their length histogram.

Shortest-pack-first: lengths are placed from the longest to the shortest, each
into the packs that hold least so far. Only counts are handled, so the plan is
as small for a billion documents as for a thousand; its patterns are then
joined to the documents by their rank within each length.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.llm.byte_bpe import CACHED_WORDS, encoder, release
from promolift.llm.positions import running_totals
from promolift.llm.words import PIECE_BYTES, pieces
from promolift.sinks.tables import cut_lineage


def pack_plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, count, first sequence, offset).

    Piece ``first rank + i`` of that length lies in ``first sequence + i``.
    """
    # Packs of equal content: (tokens held, tie-breaker, packs, ((length, first rank, offset), ...)).
    heap: list[tuple[int, int, int, tuple[tuple[int, int, int], ...]]] = []
    made = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if heap and heap[0][0] + length <= capacity:
                held, _, packs, parts = heapq.heappop(heap)
                used = min(packs, left)
                if used < packs:
                    made += 1
                    rest = tuple((size, first + used, at) for size, first, at in parts)
                    heapq.heappush(heap, (held, made, packs - used, rest))
                copies = 1
            else:
                copies = min(capacity // length, left)
                held, parts, used = 0, (), left // copies
            for _ in range(copies):
                parts = (*parts, (length, rank, held))
                rank, left, held = rank + used, left - used, held + length
            made += 1
            heapq.heappush(heap, (held, made, used, parts))
    plan, sequence = [], 0
    for _, _, packs, parts in heap:
        plan += [(length, first, packs, sequence, at) for length, first, at in parts]
        sequence += packs
    return plan


def packed_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    remembered_words: int = CACHED_WORDS,
    encoded_at_once: int = PIECE_BYTES,
) -> DataFrame:
    """One row per piece of a document, with its sequence and place there.

    Every document is encoded whole and closed with ``end_id``; one that is
    longer than ``capacity`` is cut into full pieces and a rest. A null text is
    empty and gives its end token. Null ids and repeated rows are packed like
    any other row, other columns are ignored, and no rows give no rows. Where
    memory is short, let each worker remember fewer words and encode fewer bytes
    of text at once, which takes longer.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release(keep=(tokenizer_path, remembered_words))
        bpe, end, step = encoder(tokenizer_path, remembered_words), end_id.to_bytes(4, "little"), 4 * capacity
        for piece in pieces(batches, size=encoded_at_once):
            rows = []
            for doc, ids in zip(piece.column("id").to_pylist(), bpe.encode(piece.column("text").to_pylist()), strict=True):
                ids += end
                rows += [
                    (doc, at // 4, min(step, len(ids) - at) // 4, zlib.crc32(ids[at : at + step]), len(ids) // 4)
                    for at in range(0, len(ids), step)
                ]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=names)

    names = ["id", "start", "length", "ids_crc32", "doc_tokens"]
    # Range partitioning reads its input twice; texts are encoded once.
    cuts = cut_lineage(source.mapInArrow(cut, ", ".join(f"{n} long" for n in names)))
    placed = running_totals(cuts, ["length", "id", "start", "ids_crc32"], "length")
    # One row per length, at most ``capacity``.
    lengths = placed.groupBy("length").agg(F.count("*").alias("n"), F.min("rows_before").alias("first_row")).collect()
    first_row = {r["length"]: r["first_row"] for r in lengths}
    plan = pack_plan({r["length"]: r["n"] for r in lengths}, capacity)
    patterns = docs.sparkSession.createDataFrame(
        [(length, first_row[length] + first, first_row[length] + first + n, sequence, at) for length, first, n, sequence, at in plan],
        "length long, from_row long, to_row long, first_sequence long, offset long",
    )
    here = (placed["length"] == patterns["length"]) & (F.col("rows_before") >= F.col("from_row")) & (F.col("rows_before") < F.col("to_row"))
    return placed.join(F.broadcast(patterns), here).select(
        F.col("id").alias(id_col), "start", placed["length"], "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + F.col("rows_before") - F.col("from_row")).alias("sequence_id"), "offset",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of up to 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_sequences(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
