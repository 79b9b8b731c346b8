"""Hashes of words and of runs of words, for many texts at once.

Texts are laid end to end in one byte array. A word's hash is a polynomial over its bytes
(mod 2^64, each byte first replaced by a fixed random number), so all words of a block are
hashed by one cumulative sum instead of a Python loop. The same sum over word hashes gives
the hash of every run of k words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in blocks of about this many bytes; one longer text makes a block alone.
BLOCK_BYTES = 1 << 20

#: Odd multipliers of the two independent hash families.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

_BYTE = [np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
         for seed in (11, 12)]
_powers: dict[tuple[int, bool], np.ndarray] = {}


def powers(family: int, n: int, inverse: bool = False) -> np.ndarray:
    """base^0 .. base^(n-1), or those of the inverse, mod 2^64."""
    have = _powers.get((family, inverse))
    if have is None or len(have) < n:
        base = pow(BASES[family], -1, 2**64) if inverse else BASES[family]
        have = np.full(max(n, BLOCK_BYTES + 4096), base, np.uint64)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        if n <= 4 * BLOCK_BYTES:
            _powers[(family, inverse)] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, family: int = 0) -> np.ndarray:
    """Hash of values[start:end] for every span; equal contents hash alike wherever they stand."""
    n = len(values)
    total = np.empty(n + 1, np.uint64)
    total[0] = 0
    np.cumsum(values * powers(family, n), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(family, n + 1, inverse=True)[starts])


def runs(values: np.ndarray, size: int, family: int = 0) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values, by its first position."""
    first = np.arange(max(0, len(values) - size + 1))
    return spans(values, first, first + size, family)


def byte_values(data: np.ndarray, family: int = 0) -> np.ndarray:
    return _BYTE[family][data]


def blocks(batch: pa.RecordBatch, text: str, size: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, texts as UTF-8) of the batch in blocks of about ``size`` bytes; null reads as empty."""
    held: list[bytes] = []
    first = total = 0
    column = batch.column(text)
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        column = column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary())
    for row in range(len(column)):
        value = column[row].as_py() or b""
        if held and total + len(value) > size:
            yield first, held
            first, held, total = row, [], 0
        held.append(value)
        total += len(value) + 1
    if held:
        yield first, held


class Words:
    """The words of a block of texts: bounds in the block, the text each lies in, and hashes."""

    def __init__(self, texts: list[bytes], white: np.ndarray = WHITE, fold: bytes | None = None):
        joined = b" ".join(texts) + b" "
        self.data = np.frombuffer(joined.translate(fold) if fold else joined, np.uint8)
        self.text_starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
        letter = np.empty(len(self.data) + 1, np.int8)
        letter[0] = 0
        letter[1:] = ~white[self.data]
        change = np.diff(letter)
        self.starts = np.flatnonzero(change == 1)
        self.ends = np.flatnonzero(change == -1)
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        #: Word numbers at which each text begins, and one past the last.
        self.bounds = np.concatenate(([0], np.cumsum(self.counts)))
        self.text = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self, family: int = 0) -> np.ndarray:
        return spans(byte_values(self.data, family), self.starts, self.ends, family)

    def within(self, size: int) -> np.ndarray:
        """Whether a run of ``size`` words from each position stays inside one text."""
        n = len(self.text)
        return np.arange(max(0, n - size + 1)) + size <= self.bounds[1:][self.text[:max(0, n - size + 1)]]
