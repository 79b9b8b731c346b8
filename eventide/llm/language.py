"""Language identification by cross-parsing.

For each language a suffix automaton is built from a bounded sample of labelled text. A text is
then read against every automaton: the longest stretch the sample contains is one phrase, and the
next phrase starts where it ends. The language whose sample explains the text with the fewest
phrases a character wins. Automata are laid into one array, so many texts advance through all
languages together, one character a step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.hashing import blocks
from eventide.llm.tables import documents

#: The sample: up to so many whole documents a language, as long as they have no more characters together.
SAMPLE_DOCUMENTS = 60
SAMPLE_CHARACTERS = 40_000
UNKNOWN = "und"
#: Texts advance in stretches of at most this many characters; a stretch may end a phrase early.
STRETCH = 2048
_GAP, _FOREIGN = 0, 1
_NAME = (1 << 32) - 1


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    to: list[dict[int, int]] = [{}]
    length, link = [0], [-1]
    last = 0
    for c in codes:
        new = len(to)
        to.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in to[at]:
            to[at][c] = new
            at = link[at]
        if at >= 0:
            old = to[at][c]
            if length[old] != length[at] + 1:  # the longer strings of ``old`` need a state of their own
                copy = len(to)
                to.append(dict(to[old]))
                length.append(length[at] + 1)
                link.append(link[old])
                link[old] = copy
                while at >= 0 and to[at].get(c) == old:
                    to[at][c] = copy
                    at = link[at]
                old = copy
            link[new] = old
        last = new
    return to


def laid_out(to: list[dict[int, int]], width: int) -> tuple[np.ndarray, int]:
    """The automaton as one array, and the place of its start.

    A state is named by its place in the array. Its move by letter ``c`` stands ``c`` cells on, as the state's own name (upper
    half) and the next one's (lower half); a cell that names another state means there is no such move. States
    fill each other's gaps, so the size follows the number of moves, whatever the alphabet.
    """
    place = [0] * len(to)
    taken, named = bytearray(4 * len(to) + 2 * width), bytearray(4 * len(to) + 2 * width)
    low = 0
    for state in sorted(range(len(to)), key=lambda s: -len(to[s])):
        first, *others = sorted(to[state]) or [0]
        cell, tries = taken.find(0, max(low, first)), 0
        while named[cell - first] or any(taken[cell - first + c] for c in others):
            cell = taken.find(0, cell + 1)
            tries += 1
        if tries > 8:  # hardly anything fits below
            low = cell
        if len(taken) < cell + 4 * width:
            taken += bytes(len(taken))
            named += bytes(len(named))
        place[state] = cell - first
        named[cell - first] = 1
        for c in to[state]:
            taken[cell - first + c] = 1
    cells = np.full(max(place) + width, -1, np.int64)
    for state, moves in enumerate(to):
        for c, after in moves.items():
            cells[place[state] + c] = place[state] << 32 | place[after]
    return cells, place[0]


class CrossParser:
    """Counts the phrases of texts against each language's sample."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        letters = sorted({c for text in samples.values() for c in text.lower() if c.isalpha() and ord(c) < 1 << 16})
        code = {c: i + 2 for i, c in enumerate(letters)}
        self.width = len(letters) + 2
        #: Code of each character of the basic plane; whatever is no letter is a gap.
        self.codes = np.array([code.get(chr(i).lower(), _FOREIGN) if chr(i).isalpha() else _GAP for i in range(1 << 16)], np.int32)
        cells, self.starts, size = [], [], 0
        #: Where the sample goes no further, a phrase ends and the character begins the next: the state after it, by language.
        self.again = np.zeros((len(samples), self.width), np.int64)
        for i, language in enumerate(self.languages):
            flat = self._coded(np.frombuffer(samples[language].encode("utf-32-le", "replace"), np.uint32))
            to = suffix_automaton([int(c) for c in flat if c != _FOREIGN])
            own, start = laid_out(to, self.width)
            self.again[i] = start + size
            for c in to[0]:
                self.again[i, c] = (own[start + c] & _NAME) + size
            cells.append(np.where(own < 0, -1, own + (size << 32 | size)))
            self.starts.append(start + size)
            size += len(own)
        self.cells = np.concatenate(cells) if cells else np.zeros(0, np.int64)

    def _coded(self, points: np.ndarray) -> np.ndarray:
        codes = np.where(points < 1 << 16, self.codes[np.minimum(points, (1 << 16) - 1)], _FOREIGN)
        return codes[(codes != _GAP) | (np.append(1, codes[:-1]) != _GAP)]

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(texts x languages) phrases, and the characters read of each text."""
        coded = [self._coded(np.frombuffer(t.encode("utf-32-le", "replace"), np.uint32)) for t in texts]
        sizes = np.array([len(c) for c in coded])
        pieces = [(len(c[a:a + STRETCH]), i, a) for i, c in enumerate(coded) for a in range(0, len(c), STRETCH)]
        pieces.sort(reverse=True)
        counts = np.zeros((len(texts), len(self.languages)), np.int64)
        if not pieces:
            return counts, sizes
        lengths = np.array([p[0] for p in pieces])
        grid = np.zeros((lengths[0], len(pieces)), np.int32)
        for column, (n, i, a) in enumerate(pieces):
            grid[:n, column] = coded[i][a:a + STRETCH]
        state = np.repeat(np.array(self.starts, np.int64)[:, None], len(pieces), axis=1)
        ended = np.ones(state.shape, np.int64)
        open_ = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # pieces longer than each step
        for step, n in enumerate(open_.tolist()):
            letter, before = grid[step, :n], state[:, :n]
            move = self.cells[before + letter]
            over = move >> 32 != before
            ended[:, :n] += over
            state[:, :n] = np.where(over, self.again[:, letter], move & _NAME)
        np.add.at(counts, [p[1] for p in pieces], ended.T)
        return counts, sizes

    def identify(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and by what share it needs fewer phrases than the next best."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        counts, _ = self.phrases(texts)
        best = counts.argmin(axis=1)
        ranked = np.sort(counts, axis=1)
        lead = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1) if len(self.languages) > 1 else np.ones(len(texts))
        known = np.array([any(map(str.isalpha, t)) for t in texts], bool)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, lead, 0.0)


def labelled_samples(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text",
                     language_column: str = "lang") -> dict[str, str]:
    """Whole texts of each language from labelled rows where ``learn`` holds, within the sample's bounds.

    Rows are taken in the order of their hashed ids, those longer than the whole sample may be last and by length. The first is always
    taken, so a language that has only longer texts is learnt from its shortest. Of rows with the same id the shortest text counts.
    """
    length = F.length("text")
    rows = (docs.where(learn & F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
            .select(F.col(id_column).alias("id"), F.col(language_column).alias("language"), F.col(text_column).alias("text")))
    order = Window.partitionBy("language").orderBy(F.greatest("length", F.lit(SAMPLE_CHARACTERS)), F.xxhash64("id"), "id", "length")
    first = (rows.select("id", "language", length.alias("length")).withColumn("place", F.row_number().over(order))
             .where(F.col("place") <= SAMPLE_DOCUMENTS))
    so_far = F.sum("length").over(Window.partitionBy("language").orderBy("place"))
    picked = (first.withColumn("so_far", so_far).where((F.col("place") == 1) | (F.col("so_far") <= SAMPLE_CHARACTERS))
              .select(F.col("id").alias("picked_id"), F.col("language").alias("picked_language")).distinct())
    same = F.col("id").eqNullSafe(F.col("picked_id")) & (F.col("language") == F.col("picked_language"))
    texts = (rows.join(F.broadcast(picked), same, "left_semi").groupBy("language", "id")
             .agg(F.min(F.struct(length.alias("length"), "text")).alias("shortest")))
    samples: dict[str, list[str]] = {}
    for row in texts.orderBy("language", F.xxhash64("id"), "id").collect():
        samples.setdefault(row["language"], []).append(row["shortest"]["text"])
    return {language: " ".join(some) for language, some in samples.items()}


def identified(docs: DataFrame, parser: CrossParser, text_column: str = "text") -> DataFrame:
    """``docs`` with a last column ``identified``: a struct of language and score (0 to 1).

    Null texts and texts without a letter get language ``und`` and score 0. Ties go to the
    language first in the alphabet. All input columns pass through, whatever their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch, "text", 4 << 20):
                languages, scores = shared.value.identify([t.decode() for t in texts])
                found = pa.StructArray.from_arrays([pa.array(languages), pa.array(scores)], ["language", "score"])
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(first, len(texts)), found], ["row", "identified"])

    rows = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    return rows.mapInArrow(identify, f"row {rows.schema['row'].dataType.simpleString()}, identified struct<language:string,score:double>")


def language_parser(docs: DataFrame) -> CrossParser:
    """Learns from three quarters of the labelled documents, chosen by id; the rest can test it."""
    return CrossParser(labelled_samples(docs, ~_held_out()))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, with the documents that took no part in learning marked."""
    docs = documents(spark, folder)
    found = identified(docs.select("doc_id", "text"), language_parser(docs))
    return found.select("row.doc_id", "identified").select(
        "doc_id", _held_out().alias("held_out"), F.col("identified.language").alias("lang_pred"), F.col("identified.score").alias("score"))
