"""Encoding and decoding of texts with a byte-level BPE file, reusing chunks that documents share.

A rolling hash of the last bytes decides where chunks end, so copies of a
passage fall into the same chunks wherever they stand. Each chunk is encoded
once in a task. Tokens near a cut may differ from those of the whole text: the
stretch around it is encoded anew, out to the nearest places on both sides where
the encodings of chunk and text must agree.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.llm.byte_bpe import ByteBpe, encoder
from promolift.llm.words import mix, pieces

#: Bytes that decide about a cut, and bits of their hash that are then 0: a chunk has 512 bytes on average.
WINDOW = 32
CUT_BITS = 9
#: Bytes of chunks that a task remembers before it starts anew.
REMEMBERED = 16 << 20
#: Words that new chunks are encoded from.
REMEMBERED_WORDS = 500_000
_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 28, 29, 30, 31, 32])
#: First bytes of characters that may be white space, which pre-tokenizers treat together with a space before them.
_MAYBE_WHITE = [0xC2, 0xE1, 0xE2, 0xE3]


def cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks end within texts, from the ``WINDOW`` bytes before; never within a character or after white space."""
    rolled = _GEAR[data]
    span = 1
    while span < WINDOW:
        rolled[span:] = rolled[span:] + (rolled[:-span] << np.uint32(span))
        span *= 2
    at = np.flatnonzero(rolled[:-1] >> np.uint32(32 - CUT_BITS) == 0) + 1
    at = at[((data[at] & 0xC0) != 0x80) & ~_WHITE[data[at - 1]]]
    return at[at - offsets[np.searchsorted(offsets, at, side="right") - 1] >= WINDOW]


class ChunkEncoder:
    """Encodes columns of texts chunk by chunk and remembers the chunks."""

    def __init__(self, bpe: ByteBpe):
        self._bpe = bpe
        self._known: dict[str, bytes] = {}
        self._held = 0
        # A space opens a token for certain if a character follows that is neither white nor the start of a special token.
        self._opened = ~_WHITE
        self._opened[_MAYBE_WHITE + [s.encode()[0] for s in bpe.special]] = False

    def _chunks(self, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Ids of all stretches between edges, one after the other."""
        chunks = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()
        distinct = chunks.dictionary.to_pylist()
        new = [chunk for chunk in distinct if chunk not in self._known]
        self._known.update(zip(new, self._bpe.encode(new), strict=True))
        self._held += sum(map(len, new))
        ids = [self._known[chunk] for chunk in distinct]
        if self._held > REMEMBERED:
            self._known, self._held = {}, 0
        return np.frombuffer(b"".join(map(ids.__getitem__, chunks.indices.to_pylist())), np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text's ids start and end."""
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        if not len(data):
            return np.zeros(0, np.uint32), offsets
        cut = cuts(data, offsets)
        ids = self._chunks(data, np.sort(np.concatenate([offsets, cut])))
        size = self._bpe.sizes[ids]
        start = np.cumsum(size) - size
        # Tokens surely start at texts' edges and at spaces that open a word.
        opens = np.zeros(len(data) + 1, bool)
        opens[:-2] = (data[:-1] == 32) & self._opened[data[1:]]
        opens[offsets[1:][offsets[1:] > 0] - 1] = False
        opens[offsets] = True
        sure = np.flatnonzero(opens)
        left = np.unique(sure[np.searchsorted(sure, cut[~opens[cut]]) - 1])
        right = sure[np.searchsorted(sure, left, side="right")]
        # Stretches around cuts, encoded anew, take the place of the tokens there.
        whole = data.tobytes()
        found = self._bpe.encode([whole[a:b].decode() for a, b in zip(left.tolist(), right.tolist(), strict=True)])
        counts = np.array([len(f) // 4 for f in found], np.int64)
        again = np.frombuffer(b"".join(found), np.uint32)
        within = np.searchsorted(left, start, side="right") - 1
        keep = (within < 0) | (start >= right[within]) if len(left) else np.ones(len(ids), bool)
        at = np.repeat(np.searchsorted(start[keep], left), counts)
        size = np.insert(size[keep], at, self._bpe.sizes[again])
        ids = np.insert(ids[keep], at, again)
        return ids, np.searchsorted(np.concatenate([[0], np.cumsum(size)]), offsets)


def encode_texts(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """One row per input row: its id and ``ids``, the whole text's token ids as little-endian unsigned 32-bit integers.

    With ``decode``, also ``decoded``, the text that the ids give, for those who check the round trip.

    The ids are those that the tokenizers library gives without adding special
    tokens; special tokens written out in a text count as such. A null text is
    empty and has no ids. Repeated rows give repeated results, other columns
    are ignored, and no rows give no rows. A task holds about 2 MB of text, or
    one longer text, at a time, besides the chunks it remembers.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunked = ChunkEncoder(encoder(tokenizer_path, REMEMBERED_WORDS))
        for piece in pieces(batches):
            ids, bounds = chunked.encode(piece.column("text"))
            buffers = [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids)]
            encoded = pa.Array.from_buffers(pa.binary(), piece.num_rows, buffers)
            decoded = {"decoded": _decoded(encoded, tokenizer_path)} if decode else {}
            yield pa.RecordBatch.from_pydict({"id": piece.column("id"), "ids": encoded, **decoded})

    fields = f"id {source.schema['id'].dataType.simpleString()}, ids binary{', decoded string' if decode else ''}"
    return source.mapInArrow(encode, fields).withColumnRenamed("id", id_col)


def _decoded(ids: pa.Array, tokenizer_path: str) -> pa.Array:
    bpe = encoder(tokenizer_path, REMEMBERED_WORDS)
    return pa.array((None if i is None else bpe.decode(i) for i in ids.to_pylist()), pa.string())


def decode_texts(encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for, special tokens included; null ids give null.

    Bytes that form no valid character become U+FFFD. Other columns stay; one
    already called ``decoded`` is replaced. No rows give no rows.
    """
    kept = encoded.drop("decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, ids_col):
            texts = _decoded(piece.column(ids_col), tokenizer_path)
            yield pa.RecordBatch.from_arrays([*piece.columns, texts], names=[*piece.schema.names, "decoded"])

    return kept.mapInArrow(decode, f"{fields}, decoded string")


def round_trip_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; number of tokens and checksums of ids and decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, decode=True)
    return decoded.select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
