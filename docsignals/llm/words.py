"""Vectorised word splitting and hashing of Arrow text columns.

A word is a run of bytes other than space and the five ASCII control blanks
(tab to carriage return). Whole record batches are split at once with numpy, so a
task spends no Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 4 << 20  # text handled at once; a longer document forms a block of its own

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[[*b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of splitmix64)."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base`` modulo 2**64."""
    return _powers(base, 1 << max(16, (size - 1).bit_length()))[:size]


@dataclass
class Words:
    """The words of several texts, in order."""

    data: np.ndarray  # the texts' bytes, one blank after each text
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    offsets: np.ndarray  # text i has words offsets[i] to offsets[i + 1]

    def hashes(self) -> np.ndarray:
        """One 64-bit hash for each word, equal for equal bytes."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(self.data)), out=sums[1:])
        out = sums[self.ends] - sums[self.starts]
        out *= powers(_INVERSE, len(self.data))[self.starts]
        return mix(out)

    def trimmed(self) -> Words:
        """The same words without up to four ASCII signs at either end; one byte stays."""
        starts, ends = self.starts.copy(), self.ends.copy()
        for _ in range(4):
            starts += _PUNCTUATION[self.data[starts]] & (ends - starts > 1)
            ends -= _PUNCTUATION[self.data[ends - 1]] & (ends - starts > 1)
        return Words(self.data, starts, ends, self.offsets)

    def lowered(self) -> Words:
        """The same words with A-Z in lower case."""
        return Words(_LOWER[self.data], self.starts, self.ends, self.offsets)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_blocks(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds ``limit`` bytes of text or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[text]), 0), dtype=np.int64)
        ends = np.cumsum(sizes)
        first = 0
        while first < batch.num_rows:
            taken = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, taken + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last


def split_words(texts: pa.Array, lower: bool = False, blanks: np.ndarray = _BLANK) -> Words:
    """Split every text of an Arrow string column; null counts as empty.

    ``blanks`` says of each byte whether it separates words; a space has to.
    """
    empty, blank = pa.scalar(b"", pa.large_binary()), pa.scalar(b" ", pa.large_binary())
    joined = pc.binary_join_element_wise(texts.fill_null("").cast(pa.large_binary()), empty, blank)
    _, offsets, data = joined.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    if lower:
        data = _LOWER[data]
    blank = np.ones(len(data) + 1, dtype=bool)
    blank[1:] = blanks[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def block_words(table: pa.Table, text: str = "text", lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all rows in order, and the offsets of each row's words.

    Only the hashes stay in memory; the text is split piece by piece.
    """
    hashes, counts = [np.zeros(0, dtype=np.uint64)], [np.zeros(1, dtype=np.int64)]
    for piece in text_blocks(table.select([text]).to_batches(), text):
        words = split_words(piece[text], lower)
        hashes.append(words.hashes())
        counts.append(np.diff(words.offsets))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash for each run of ``width`` consecutive word hashes."""
    if len(hashes) < width:
        return np.zeros(0, dtype=np.uint64)
    spread = mix(hashes + np.uint64((seed * 0xD6E8FEB86659FD93 + 1) % (1 << 64)))
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(spread * powers(_BASE, len(hashes)), out=sums[1:])
    out = sums[width:] - sums[:-width]
    out *= powers(_INVERSE, len(hashes))[: len(out)]
    return mix(out)


def span_hashes(words: np.ndarray, first: np.ndarray, last: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash for each run of words from ``first`` up to ``last``."""
    spread = mix(words + np.uint64(seed))
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(spread * powers(_BASE, len(words)), out=sums[1:])
    out = (sums[last] - sums[first]) * powers(_INVERSE, len(words) + 1)[first]
    return mix(out + mix((last - first).astype(np.uint64)))
