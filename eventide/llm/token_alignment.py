"""Alignment of two tokenizers, with corpus-wide counts of the tokens that end together.

A byte-level tokenizer (A) and a piece tokenizer (B) cut the same bytes. Where tokens of both end,
the text falls into groups, and the two tokens that end there are linked. How often each pair of
token ids is linked in all documents tells the usual counterpart of a token from a chance one.

1. Each run of documents is cut into words once; a word's tokens and links are remembered. The run's
   pairs, with how many links of its documents hold them, are sorted by B token and split by B token
   into compressed pieces.
2. All pieces with the same B tokens meet in one task. A heap merges them in the order of (B, A), so
   a pair is counted when its records have passed, and the highest count of a B token is known when
   its last pair has. Both go back to the runs, in the order of their records.
3. Each run adds the counts up over the links of its documents.

A run sends one record for each distinct pair, so tokens that stand in every document weigh as much
as others. Spark moves, spills and repeats the pieces.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from heapq import merge
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.hashing import blocks
from eventide.llm.tables import documents, stored

#: Text of the documents in one run.
RUN_BYTES = 1 << 20
#: Words whose tokens a Python worker remembers between runs.
REMEMBERED_WORDS = 150_000

#: A word with the white space before it. Tokens of neither kind reach over its start: no piece holds a
#: space, tab or line feed behind other characters, which ``_Aligner`` checks.
_WORD = re.compile(r"[ \t\n]\s*(?:\S+(?:[^\S \t\n]\s*\S*)*)?")

_aligners: dict[tuple[str, str], _Aligner] = {}


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, and the others follow from U+0100 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


class _Aligner:
    """Words with their tokens: counts, links and groups, each word worked out once."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker for each core
        self.a = Tokenizer.from_file(byte_tokenizer)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_model)
        pieces = [self.b.id_to_piece(i).replace("▁", " ") for i in range(self.b.get_piece_size())]
        if any(re.search(r"[^ ] |.[\t\n]", p) for p in pieces):
            raise ValueError(f"{piece_model}: pieces that reach over the start of a word can't be aligned word by word")
        alphabet = byte_alphabet()
        vocabulary = self.a.get_vocab()
        a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            a_bytes[i] = bytes(alphabet.get(c, 0) for c in token)
        b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.encode() for i, p in enumerate(pieces)]
        self.bytes = a_bytes, b_bytes
        self.lengths = [np.array([len(t) for t in side]) for side in self.bytes]
        #: Each id with what may follow it: A's end a group's half, B's end a group or a word.
        self.texts = [f"{i}{mark}" for ids, marks in ((len(a_bytes), ",|"), (len(b_bytes), ",;\n")) for mark in marks for i in range(ids)]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.broken = np.zeros(0, bool)  # where the tokens don't give the word's bytes
        self.sizes = np.zeros((0, 3), np.int64)  # A tokens, B tokens, links
        self.links = np.zeros(0, np.uint64)  # B id above A id, word after word

    def learn(self, words: list[str]) -> None:
        # Tokens don't reach over the start of a word, so many words can be cut in one go; but white space
        # at the end would join what follows.
        alone = [w for w in words if w[-1].isspace() or "▁" in w]
        rest = sorted(set(words).difference(alone))
        self._learn([rest[i:i + 4000] for i in range(0, len(rest), 4000)] + [[w] for w in alone])

    def _learn(self, lots: list[list[str]]) -> None:
        if not lots:
            return
        # Each lot begins with a letter of its own, since B puts a space before what it is given.
        joined = ["".join(lot) for lot in lots]
        found_a = [e.ids[1:] for e in self.a.encode_batch_fast([" a" + text for text in joined], add_special_tokens=False)]
        found_b = [ids[1:] for ids in self.b.encode(["a" + text for text in joined], num_threads=1)]
        sizes, links, broken, again = [self.sizes], [self.links], [self.broken], []
        for lot, text, a, b in zip(lots, joined, found_a, found_b):
            aligned = self._aligned(lot, text.encode(), a, b)
            if aligned is None and len(lot) > 1:
                again += [[w] for w in lot]
                continue
            self.known.update(zip(lot, range(len(self.groups), len(self.groups) + len(lot))))
            broken.append(np.full(len(lot), aligned is None))
            groups, size, link = aligned or ([""], np.zeros((1, 3), np.int64), np.zeros(0, np.uint64))
            self.groups += groups
            sizes.append(size)
            links.append(link)
        self.sizes, self.links, self.broken = np.concatenate(sizes), np.concatenate(links), np.concatenate(broken)
        self._learn(again)

    def _aligned(self, words: list[str], plain: bytes, *tokens: list[int]) -> tuple[list[str], np.ndarray, np.ndarray] | None:
        """Groups, sizes and links of words laid end to end; None if the tokens don't give them back."""
        if any(b"".join(map(table.__getitem__, ids)) != plain for table, ids in zip(self.bytes, tokens)):
            return None
        a, b = (np.array(ids, np.int64) for ids in tokens)
        ends_a, ends_b = (np.cumsum(length[ids]) for length, ids in zip(self.lengths, (a, b)))
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)
        word_ends = np.cumsum([len(w.encode()) for w in words])
        if not np.isin(word_ends, both).all():
            return None
        last_a, last_b, last = np.searchsorted(ends_a, both), np.searchsorted(ends_b, both), np.searchsorted(both, word_ends)
        size = np.diff(np.stack((last_a[last], last_b[last], last), axis=1) + 1, axis=0, prepend=0)
        # The ids as text: for each group those of A, then those of B.
        a_text, b_text = a.copy(), b + 2 * len(self.bytes[0])
        a_text[last_a] += len(self.bytes[0])
        b_text[last_b] += len(self.bytes[1])
        b_text[last_b[last]] += len(self.bytes[1])
        order = np.argsort(np.concatenate((2 * np.searchsorted(both, ends_a), 2 * np.searchsorted(both, ends_b) + 1)), kind="stable")
        groups = "".join(map(self.texts.__getitem__, np.concatenate((a_text, b_text))[order].tolist()))
        return groups.split("\n")[:-1], size, (b[last_b] << 32 | a[last_a]).astype(np.uint64)

    def links_of(self, words: np.ndarray) -> np.ndarray:
        """The links of some words, word after word."""
        size = self.sizes[:, 2]
        first, size = (np.cumsum(size) - size)[words], size[words]
        return self.links[np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())]

    def words(self, text: str) -> list[str]:
        """The words of a text with a space before it; white space at its end belongs to the last one."""
        if not text:
            return []
        words = _WORD.findall(" " + text)
        if len(words) > 1 and words[-1].isspace():
            words[-2:] = [words[-2] + words[-1]]
        return words


def _runs(byte_tokenizer: str, piece_model: str, radices: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (byte_tokenizer, piece_model) not in _aligners:
            _aligners[byte_tokenizer, piece_model] = _Aligner(byte_tokenizer, piece_model)
        aligner = _aligners[byte_tokenizer, piece_model]
        run = TaskContext.get().partitionId() << 32
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            for first, texts in blocks(batch, "text", RUN_BYTES):
                if len(aligner.known) > REMEMBERED_WORDS:
                    aligner.forget()
                by_text = [aligner.words(t.decode()) for t in texts]
                new = set(chain.from_iterable(by_text)).difference(aligner.known)
                if new:
                    aligner.learn(list(new))
                counts = np.array([len(w) for w in by_text])
                words = np.fromiter(map(aligner.known.__getitem__, chain.from_iterable(by_text)), np.int64, counts.sum())
                del by_text, new
                used, words = np.unique(words, return_inverse=True)
                # A text with a word that its tokens don't give back has no tokens.
                broken = aligner.broken[used]
                text_of = np.repeat(np.arange(len(texts)), counts)
                whole = np.ones(len(texts), bool)
                whole[text_of[broken[words]]] = False
                words, counts = words[whole[text_of]], np.where(whole, counts, 0)
                times = np.bincount(words, minlength=len(used))

                sizes = aligner.sizes[used]
                pairs, link = np.unique(aligner.links_of(used), return_inverse=True)
                totals = np.zeros(len(pairs), np.int64)
                np.add.at(totals, link, np.repeat(times, sizes[:, 2]))
                radix = ((pairs >> np.uint64(32)) * np.uint64(0x9E3779B1) % np.uint64(2**32) * np.uint64(radices) >> np.uint64(32)).astype(np.int64)
                order = np.argsort(radix, kind="stable")
                place = np.empty(len(order), np.int64)
                place[order] = np.arange(len(order))
                cuts = np.flatnonzero(np.diff(radix[order], prepend=-1)).tolist() + [len(order)]
                pieces = [{"radix": int(radix[order[a]]),
                           "records": squeeze(pairs[order[a:b]].tobytes() + totals[order[a:b]].tobytes())} for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array([run]), pa.array([batch.column("id").slice(first, len(texts)).to_pylist()], pa.list_(batch.schema.field("id").type)),
                    *[pa.array([squeeze(values.astype("<i4").tobytes())]) for values in (counts, words, sizes, place[link])],
                    pa.array([squeeze("\n".join([aligner.groups[w] for w in used.tolist()]).encode())]),
                    pa.array([pieces], pa.list_(pa.struct([("radix", pa.int32()), ("records", pa.binary())])))],
                    ["run", "ids", "counts", "words", "sizes", "links", "groups", "pieces"])
                run += 1
    return runs


def _records(number: int, records: bytes) -> Iterator[tuple[int, int, int]]:
    """(pair, piece, links) in the order of pairs."""
    plain = np.frombuffer(zstandard.ZstdDecompressor().decompress(records), np.uint64)
    half = len(plain) // 2
    return zip(plain[:half].tolist(), repeat(number), plain[half:].tolist())


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each piece, its pairs' counts over all runs, and whether each is the highest of its B token."""
    names, records = [], []
    for batch in batches:
        names += zip(batch.column("run").to_pylist(), batch.column("radix").to_pylist())
        records += batch.column("records").to_pylist()
    counts, best = [array("q") for _ in names], [bytearray() for _ in names]

    def settle(pairs: list[tuple[int, list[int]]]) -> None:
        """Writes back all pairs of one B token."""
        highest = max((count for count, _ in pairs), default=0)
        for count, holders in pairs:
            for piece in holders:
                counts[piece].append(count)
                best[piece].append(count == highest)

    last, count, holders, pairs = -1, 0, [], []
    for pair, piece, links in merge(*[_records(i, r) for i, r in enumerate(records)]):
        if pair != last:
            if holders:
                pairs.append((count, holders))
            if pair >> 32 != last >> 32:
                settle(pairs)
                pairs = []
            last, count, holders = pair, 0, []
        count += links
        holders.append(piece)
    settle(pairs + [(count, holders)] if holders else pairs)
    for at in range(0, len(names), 1000):
        some = names[at:at + 1000]
        yield pa.RecordBatch.from_arrays([
            pa.array([run for run, _ in some], pa.int64()), pa.array([radix for _, radix in some], pa.int32()),
            pa.array([c.tobytes() for c in counts[at:at + 1000]], pa.binary()), pa.array([bytes(b) for b in best[at:at + 1000]], pa.binary())],
            ["run", "radix", "counts", "best"])


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each stretch of the given sizes."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[np.concatenate(([0], np.cumsum(sizes)))])


def _per_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            run = {name: batch.column(name)[i] for name in batch.schema.names}
            ids = run["ids"].values
            plain = {c: zstandard.ZstdDecompressor().decompress(run[c].as_py()) for c in ("counts", "words", "sizes", "links", "groups")}
            counts, words, sizes, links = (np.frombuffer(plain[c], "<i4") for c in ("counts", "words", "sizes", "links"))
            counts, sizes = counts.astype(np.int64), sizes.reshape(-1, 3).astype(np.int64)
            answers = run["answers"].as_py() or []
            totals = np.frombuffer(b"".join(a["counts"] for a in answers), np.int64)
            best = np.frombuffer(b"".join(a["best"] for a in answers), np.uint8).astype(np.int64)
            by_word = [*sizes.T, _sums(best[links], sizes[:, 2]), _sums(totals[links], sizes[:, 2])]
            n_a, n_b, n_links, n_best, count_sum = (_sums(v[words], counts) for v in by_word)
            texts, ends = plain["groups"].decode().split("\n"), np.cumsum(counts).tolist()
            places = words.tolist()
            # Documents leave in small batches: their groups are longer than their texts.
            at = 0
            while at < len(counts):
                end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + 200_000)))
                groups = [";".join([texts[w] for w in places[b - n:b]]) for b, n in zip(ends[at:end], counts[at:end].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, end - at), *[pa.array(c[at:end]) for c in (n_a, n_b, n_links, n_links, n_best, count_sum)], pa.array(groups, pa.string())],
                    ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])
                at = end


def aligned_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups.

    ``byte_tokenizer`` is the file of a byte-level tokenizer (A), ``piece_model`` that of a piece model
    with byte fallback (B), which puts a space before a text; A gets that space too. ``groups`` lists the
    ids, as in ``12,7|30;9|4,5``. n_best counts the links whose pair is linked most often among the pairs
    of its B token in all documents (ties included), count_sum adds up the links of those pairs.

    A text that is null or empty, or that the tokens of A or B don't give back byte for byte, has no
    tokens: zeros and no groups. Rows that repeat an id, or have none, are documents of their own. Other
    columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    radices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = stored(texts.mapInArrow(_runs(byte_tokenizer, piece_model, radices), f"""
        run long, ids array<{kind}>, counts binary, words binary, sizes binary, links binary, groups binary,
        pieces array<struct<radix: int, records: binary>>"""), "token-alignment", large_rows=True)
    pieces = runs.select("run", F.explode("pieces").alias("piece")).select("run", "piece.*")
    counted = pieces.repartition(radices, "radix").mapInArrow(_counted, "run long, radix int, counts binary, best binary")
    answers = counted.groupBy("run").agg(F.sort_array(F.collect_list(F.struct("radix", "counts", "best"))).alias("answers"))
    return (runs.drop("pieces").join(answers, "run", "left").mapInArrow(_per_document, f"""
        id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string""")
            .withColumnRenamed("id", id_column))


def token_alignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the piece vocabulary cut each document, and how usual its links are."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    found = aligned_tokens(documents(spark, folder), os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
