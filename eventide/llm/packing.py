"""Packing documents into token sequences along a space-filling curve.

Each document's tokens are projected to a few dimensions with fixed random vectors, and its
place on a Hilbert curve through that space becomes its sort key. Documents with related
wording lie close on the curve, so range-partitioning by the key and filling sequences in
order puts them into the same training context.

A partition fills its sequences to the brim. What is left at its end is cut into sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.hashing import blocks, byte_values, spans
from eventide.llm.tables import documents, stored

SEQUENCE_TOKENS = 2048
DIMENSIONS = 4
BITS = 8
#: Word pieces whose tokens a Python worker remembers, and the slots it keeps for them.
REMEMBERED_PIECES = 1_000_000
_SLOTS = 1 << 21

#: Kinds of byte: 0 white space, 1 ASCII letter, 2 ASCII punctuation, 3 anything else. Tokenizers
#: part letters from punctuation, but some keep an apostrophe with the letters after it.
_KIND = np.full(256, 3, np.int8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[[b for b in range(33, 127) if not chr(b).isalnum() and b != 39]] = 2
_LOWER = bytes(range(256)).lower()

_tokenizers: dict[str, PieceTokens] = {}


class PieceTokens:
    """Token ids of whole texts, piece by piece with a memory of the pieces seen.

    For tokenizers that lower-case, drop white space and part letters from punctuation before
    they merge anything, the ids of a text are those of its pieces in a row. Texts repeat most
    of their pieces, which makes this many times faster than tokenising each text. The memory is
    a hash table in flat arrays: piece hash -> where its ids lie in one long array.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # Spark runs a worker for each core already; threads of the tokenizer's own only cost memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Where a text spells out a special token, that token reaches over several pieces.
        self.whole = Tokenizer.from_file(path)
        self.special = [t.content.lower().encode() for t in self.whole.get_added_tokens_decoder().values()]
        # Tokens that close a word, by which the ids of many pieces in one call are told apart.
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(_SLOTS, np.uint64)
        self.at = np.zeros(_SLOTS, np.int32)
        self.size = np.zeros(_SLOTS, np.int32)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.used = self.known = 0

    def _slots(self, pieces: np.ndarray) -> np.ndarray:
        """The slot of each piece hash, or the free slot where its search ended."""
        slot = (pieces & np.uint64(_SLOTS - 1)).astype(np.int64)
        open_ = np.flatnonzero((self.keys[slot] != pieces) & (self.keys[slot] != 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (_SLOTS - 1)
            found = self.keys[slot[open_]]
            open_ = open_[(found != pieces[open_]) & (found != 0)]
        return slot

    def _tokens(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Remembers distinct new pieces."""
        plain = np.array([p.isalpha() or (p.isascii() and not any(c.isalnum() or c == "'" for c in p)) for p in pieces])
        ids, sizes, order = [], [], []
        together = np.flatnonzero(plain).tolist()
        lots = [together[i:i + 1000] for i in range(0, len(together), 1000)]
        alone = np.flatnonzero(~plain).tolist()
        for lot, found in zip(lots, self._tokens([" ".join(pieces[i] for i in lot) for lot in lots])):
            flat = np.array(found, np.uint32)
            ends = np.flatnonzero(self.closes[flat]) + 1
            if len(ends) == len(lot):
                ids.append(flat)
                sizes.append(np.diff(ends, prepend=0))
                order += lot
            else:  # lower-casing parted a letter from its accent
                alone += lot
        for i, found in zip(alone, self._tokens([pieces[i] for i in alone])):
            ids.append(np.array(found, np.uint32))
            sizes.append(np.array([len(found)]))
            order.append(i)
        flat, size = np.concatenate(ids), np.concatenate(sizes)
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        self.ids[self.used:self.used + len(flat)] = flat
        at = self.used + np.cumsum(size) - size
        self.used += len(flat)
        self.known += len(pieces)
        waiting, keys = np.arange(len(order)), hashes[order]
        while len(waiting):  # of pieces that meet in a free slot, one takes it and the others search on
            slot = self._slots(keys[waiting])
            self.keys[slot] = keys[waiting]
            won = self.keys[slot] == keys[waiting]
            self.at[slot[won]], self.size[slot[won]] = at[waiting[won]], size[waiting[won]]
            waiting = waiting[~won]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each text has."""
        joined = (b" " + b" ".join(texts) + b" ").translate(_LOWER)
        data = np.frombuffer(joined, np.uint8)
        kind = _KIND[data]
        before, now = kind[:-1], kind[1:]
        parted = (before != now) & ((before == 0) | (now == 0) | (before + now == 3) & (before != 3) & (now != 3))
        starts = np.flatnonzero(parted & (now != 0)) + 1
        ends = np.flatnonzero(parted & (before != 0)) + 1
        pieces = spans(byte_values(data), starts, ends) | np.uint64(1)
        slot = self._slots(pieces)
        new = np.flatnonzero(self.keys[slot] != pieces)
        if len(new):
            if self.known + len(new) > REMEMBERED_PIECES:
                self._forget()
                new = np.arange(len(pieces))
            hashes, first = np.unique(pieces[new], return_index=True)
            self._learn(hashes, [joined[a:b].decode() for a, b in zip(starts[new[first]].tolist(), ends[new[first]].tolist())])
            slot = self._slots(pieces)
        size = self.size[slot]
        total = np.concatenate(([0], np.cumsum(size, dtype=np.int64)))
        ids = self.ids[np.repeat(self.at[slot] - total[:-1], size) + np.arange(total[-1])]
        text_ends = np.cumsum([len(t) + 1 for t in texts]) + 1
        counts = np.diff(total[np.searchsorted(starts, text_ends)], prepend=0)
        if any(s in joined for s in self.special):
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i, text in enumerate(texts):
                if any(s in text.lower() for s in self.special):
                    parts[i] = np.array(self.whole.encode(text.decode(), add_special_tokens=False).ids, np.uint32)
            ids, counts = np.concatenate(parts), np.array([len(p) for p in parts])
        return ids, counts


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of each row of unsigned coordinates below 2^bits.

    Turns the coordinates into the curve's transposed Gray code (exclusive ors and swaps from
    the highest bit down), then interleaves their bits.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(n):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where(x[n - 1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def _place(ids: np.ndarray, starts: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Curve keys of documents whose tokens lie end to end, each beginning at ``starts``."""
    total = np.add.reduceat(vectors[ids], starts, axis=0)
    unit = total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)
    return hilbert_key(np.minimum(((unit + 1) / 2 * (1 << BITS)).astype(np.int64), (1 << BITS) - 1))


def tokenised(docs: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, curve, n_tokens, ids): tokens of each document, closed with ``end_id``, and its curve key."""
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _tokenizers:
            _tokenizers[tokenizer] = PieceTokens(tokenizer)
        pieces = _tokenizers[tokenizer]
        vectors = np.random.default_rng(7).standard_normal((max(len(pieces.closes), end_id + 1), DIMENSIONS), np.float32)
        vectors[end_id] = 1e-6
        # Two bytes a token where the ids allow it: these are sorted and sent around.
        kind = np.uint16 if len(vectors) <= 1 << 16 else np.uint32
        for batch in batches:
            for first, texts in blocks(batch, "text", 1 << 18):
                ids, counts = pieces.encode(texts)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                counts = counts + 1
                starts = np.cumsum(counts) - counts
                curve = _place(ids, starts, vectors)
                data, width = ids.astype(kind).tobytes(), np.dtype(kind).itemsize
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, len(texts)), pa.array(curve), pa.array(counts),
                     pa.array([data[width * a:width * (a + n)] for a, n in zip(starts.tolist(), counts.tolist())], pa.binary())],
                    ["id", "curve", "n_tokens", "ids"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(tokens, f"id {texts.schema['id'].dataType.simpleString()}, curve long, n_tokens long, ids binary")


def _fill(length: int):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        open_pieces: list[tuple] = []  # (id, start, ids, n_tokens) of the sequence being filled
        filled = 0

        def rows(pieces: list[tuple]) -> list[tuple]:
            at, out = 0, []
            for doc, start, ids, n in pieces:
                out.append((doc, start, len(ids), ids.astype(np.uint32).tobytes(), n, number, at))
                at += len(ids)
            return out

        def batch_of(out: list[tuple]) -> pa.RecordBatch:
            names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field("id").type
            out: list[tuple] = []
            for doc, n, data in zip(batch.column("id").to_pylist(), batch.column("n_tokens").to_pylist(), batch.column("ids")):
                data = data.as_py()
                ids = np.frombuffer(data, np.uint16 if len(data) == 2 * n else np.uint32)
                start = 0
                while start < n:
                    take = min(length - filled, n - start)
                    open_pieces.append((doc, start, ids[start:start + take], n))
                    start += take
                    filled += take
                    if filled == length:
                        out += rows(open_pieces)
                        number, open_pieces, filled = number + 1, [], 0
            if out:
                yield batch_of(out)
        # The rest, cut at powers of two.
        out = []
        while filled:
            room = 1 << (filled.bit_length() - 1)
            now: list[tuple] = []
            filled -= room
            while room:
                doc, start, ids, n = open_pieces.pop(0)
                if len(ids) > room:
                    open_pieces.insert(0, (doc, start + room, ids[room:], n))
                    ids = ids[:room]
                now.append((doc, start, ids, n))
                room -= len(ids)
            out += rows(now)
            number += 1
        if out:
            yield batch_of(out)
    return fill


def packed_sequences(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_id: int = 1,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of documents laid into sequences of at most ``length`` tokens.

    Columns: id, start (tokens of the document before the piece), length, ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id, offset (of the piece in its sequence). Every
    token lies in exactly one piece. A null or empty text is its end token alone; rows with
    the same or a null id are packed separately; equal texts are neighbours. Other columns
    of ``docs`` are ignored; an empty table gives no pieces.
    """
    tokens = stored(tokenised(docs, tokenizer, end_id, id_column, text_column), "packing")
    pieces = (tokens.repartitionByRange("curve", "id").sortWithinPartitions("curve", "id")
              .mapInArrow(_fill(length), f"id {tokens.schema['id'].dataType.simpleString()}, start long, length long, ids binary, "
                                         "doc_tokens long, sequence_id long, offset long"))
    return pieces.withColumnRenamed("id", id_column)


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as training sequences, each piece with a checksum of its tokens."""
    return packed_digest(documents(spark, folder), os.environ["TOKENIZER_DIR"])


def packed_digest(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    pieces = packed_sequences(docs, os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
