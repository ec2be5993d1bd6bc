"""Draws training texts whose words are distributed like those of a target corpus.

Texts are described by counts of hashed word runs. A run's bucket is the CRC-32
of its bytes. A dictionary of the distinct words, each between delimiters,
holds their checksums and lengths; an Aho-Corasick automaton made from it reads
the texts and emits these in place of the words. The checksum of a longer run is
composed from those of its words, without looking at the text again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.llm.positions import running_totals
from promolift.llm.words import Text, pieces
from promolift.sinks.tables import cut_lineage, write_table

BUCKETS = 10_000
MAX_WORDS = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
#: Text that one dictionary serves.
DICTIONARY_BYTES = 8 << 20
#: Words are made of digits, letters and all characters beyond ASCII; A-Z count as a-z.
_LETTERS = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
_LOWER = np.where(_LETTERS, np.arange(256), 32).astype(np.uint8)
_LOWER[65:91] += 32


def _zero_byte_tables() -> list[np.ndarray]:
    """For each power of two, what that many zero bytes after some data make of the data's CRC, by the CRC's four bytes."""
    byte = np.arange(256, dtype=np.uint32)
    crc = byte
    for _ in range(8):
        crc = np.where(crc & 1, (crc >> 1) ^ np.uint32(0xEDB88320), crc >> 1)
    tables = [np.stack([crc, byte, byte << 8, byte << 16])]
    while len(tables) < 31:
        tables.append(_appended(tables[-1], tables[-1]))
    return tables


def _appended(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]


_ZERO_BYTES = _zero_byte_tables()


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings one after the other, from their CRCs and the length of the second."""
    first = first.copy()
    for power, table in enumerate(_ZERO_BYTES[: int(length.max(initial=0)).bit_length()]):
        longer = (length >> power) & 1 == 1
        first[longer] = _appended(first[longer], table)
    return first ^ second


def word_checksums(text: Text) -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 and length of every word, in order, as an automaton of the distinct words emits them."""
    import ahocorasick

    # Each text gets a delimiter before it, and the last one after it. One character stands for one byte.
    plain = np.insert(_LOWER[text.data], text.offsets, 32).tobytes()
    automaton = ahocorasick.Automaton()
    for word in set(plain.split()):
        automaton.add_word(f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
    if not len(automaton):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    automaton.make_automaton()
    found = np.fromiter(map(itemgetter(1), automaton.iter(plain.decode("latin-1"))), np.int64, len(text.starts))
    return (found & 0xFFFFFFFF).astype(np.uint32), found >> 32


def features(text: Text, max_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every run of 1 to ``max_words`` words, joined by one space."""
    word, length = word_checksums(text)
    run, space = word, np.uint32(zlib.crc32(b" "))
    rows, found = [text.row], [run % buckets]
    for size in range(2, max_words + 1):
        first = np.flatnonzero(text.row[: len(word) - size + 1] == text.row[size - 1 :]) if len(word) >= size else np.zeros(0, np.int64)
        spread = np.zeros(len(word), np.uint32)
        spread[first] = joined_crc(joined_crc(run[first], space, np.ones(len(first), np.int64)), word[first + size - 1], length[first + size - 1])
        run = spread
        rows.append(text.row[first])
        found.append(run[first] % buckets)
    return np.concatenate(rows), np.concatenate(found).astype(np.int64)


def text_features(texts: DataFrame, max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """``id`` and ``n_words`` of each text of ``texts``, and the buckets of its ``features``; written, as counting and scoring both read them."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, size=DICTIONARY_BYTES):
            text = Text(piece.column("text"), ~_LETTERS)
            row, bucket = features(text, max_words, buckets)
            order = np.argsort(row, kind="stable") if max_words > 1 else slice(None)
            bounds = np.searchsorted(row[order], np.arange(text.rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(bucket[order], pa.int32()))
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(text.n_words), lists], names=["id", "n_words", "features"])

    id_type = texts.schema["id"].dataType.simpleString()
    return write_table(texts.mapInArrow(read, f"id {id_type}, n_words long, features array<int>"), "text_features")


def bucket_counts(featured: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all texts in each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("features").flatten().to_numpy(), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    counted = featured.select("features").mapInArrow(count, "bucket long, n long")
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row per bucket
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier the target makes each bucket: 1000 times the log of the ratio, each bucket counted once more."""
    source_all, target_all = (float(counts.sum() + len(counts)) for counts in (source, target))
    return np.floor(1000 * np.log((target + 1) * source_all / ((source + 1) * target_all))).astype(np.int64)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, max_words: int = MAX_WORDS,
    buckets: int = BUCKETS, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
) -> DataFrame:
    """Score every text by importance weight and a seeded draw, and rank the ``percent`` drawn without replacement.

    One row per input row: the id, ``n_words``, ``n_features``, ``weight`` (sum of
    the gains of its features), ``score`` (weight plus Gumbel noise that depends
    on seed and id) and ``rank``, from 1 on for the texts drawn among those of
    at least ``min_words`` words; equal scores go by id. A null or empty text
    has no features, weight 0, and is never drawn if ``min_words`` is positive.
    Null ids are drawn like an empty id and come first among equals, repeated
    rows count each, other columns are ignored, and no rows give no rows.
    """
    source = text_features(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), max_words, buckets)
    aim = text_features(target.select(F.lit(None).cast("long").alias("id"), F.col(target_col).alias("text")), max_words, buckets)
    gains = bucket_gains(bucket_counts(source, buckets), bucket_counts(aim, buckets))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("features")
            counts = pc.list_value_length(found).to_numpy(zero_copy_only=False).astype(np.int64)
            row = np.repeat(np.arange(len(counts)), counts)
            weight = np.bincount(row, weights=gains[found.flatten().to_numpy()], minlength=len(counts)).astype(np.int64)
            columns = [batch.column("id"), batch.column("n_words"), pa.array(counts), pa.array(weight)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "n_features", "weight"])

    id_type = source.schema["id"].dataType.simpleString()
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8)
    draw = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    weighed = source.mapInArrow(weigh, f"id {id_type}, n_words long, n_features long, weight long")
    scored = cut_lineage(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))))
    long_enough = F.col("n_words") >= min_words
    eligible = scored.filter(long_enough).withColumn("below", -F.col("score"))
    drawn = eligible.count() * percent // 100
    place = F.col("rows_before") + 1
    ranked = running_totals(eligible, ["below", "id"], "n_words").withColumn("rank", F.when(place <= drawn, place))
    return ranked.select(*scored.columns, "rank").unionByName(
        scored.filter(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    ).withColumnRenamed("id", id_col)


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts in their words; all with their scores."""
    read = spark.read.parquet
    return resample(read(f"{tables_dir}/documents.parquet"), read(f"{tables_dir}/benchmark.parquet")).select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words"
    )
