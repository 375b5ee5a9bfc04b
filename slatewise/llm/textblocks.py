"""Vectorised views of text columns for Arrow batch functions: byte blocks, words, shingles and their fingerprints.

Everything works on UTF-8 bytes. A block holds whole texts of about ``BLOCK_BYTES`` together (one longer text makes a
block of its own), so the arrays built from it stay small whatever the size of the batch that Spark hands over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

# Odd multipliers, so that both have an inverse modulo 2^64.
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_MASK = (1 << 64) - 1
_BYTE_CODES = np.random.default_rng(20240611).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Bytes that separate words: space and the control characters from tab to carriage return.
SPACE_SEPARATED = np.ones(256, bool)
SPACE_SEPARATED[[0x20, *range(0x09, 0x0E)]] = False

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[0x41:0x5B] += 32


@dataclass
class Block:
    """Rows ``first`` to ``first + len(starts) - 1`` of a batch; text i is ``data[starts[i]:ends[i]]``."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)


def blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string or binary column into blocks of whole texts; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    wide = column.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(wide):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + block_bytes, "right")) - 1)
        piece = bounds[row : stop + 1] - bounds[row]
        yield Block(row, content[bounds[row] : bounds[stop]], piece[:-1], piece[1:])
        row = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of a base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < count:
            n = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(self.base, n, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(self.inverse, n, 1 << 64))])
        return self.up, self.down


_BYTE_POWERS = _Powers(_BYTE_BASE)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of the bytes; ``span_hashes`` turns two of them into a span's fingerprint."""
    up, _ = _BYTE_POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of the byte spans: equal bytes give equal values, wherever they stand."""
    _, down = _BYTE_POWERS.upto(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def value_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums of 64-bit values, and the factors that make their differences independent of the place."""
    up, down = _BYTE_POWERS.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return sums, down


def spans(block: Block, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every maximal run of bytes marked by the 256-entry table ``inside``."""
    flags = inside[block.data]
    if not len(flags):
        none = np.zeros(0, np.int64)
        return none, none, none
    begins = flags.copy()
    begins[1:] &= ~flags[:-1]
    at = block.starts[block.starts < len(flags)]
    begins[at] = flags[at]
    closes = flags.copy()
    closes[:-1] &= ~flags[1:]
    last = block.ends[block.ends > 0] - 1
    closes[last] = flags[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(block.starts, starts, "right") - 1


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of every window of ``size`` consecutive values (fewer values: none)."""
    count = len(values) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(_WORD_BASE) + values[k : k + count]
    return mix(total)


def shingle_sets(block: Block, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text: (values sorted within each text, bounds of length ``len(block) + 1``).

    Words are split at white space after A-Z became lower case. A text with fewer than ``size`` words has its whole
    word sequence as its only shingle; one without words has none.
    """
    lowered = Block(block.first, LOWER_ASCII[block.data], block.starts, block.ends)
    starts, ends, text = spans(lowered, SPACE_SEPARATED)
    words = span_hashes(prefix_sums(lowered.data), starts, ends)
    per_text = np.bincount(text, minlength=len(block))
    first_word = np.concatenate([[0], np.cumsum(per_text)])
    values = window_hashes(words, size)
    owner = text[: len(values)]
    whole = owner == text[size - 1 :] if len(values) else np.zeros(0, bool)
    values, owner = values[whole], owner[whole]
    short = np.flatnonzero((per_text > 0) & (per_text < size))
    if len(short):
        own = np.array([_sequence_hash(words[first_word[i] : first_word[i + 1]]) for i in short], np.uint64)
        values, owner = np.concatenate([values, own]), np.concatenate([owner, short])
    if len(short):
        order = np.argsort(owner, kind="stable")
        values, owner = values[order], owner[order]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(block)))])
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[first:last].sort()
    if len(values):
        keep = np.ones(len(values), bool)
        keep[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
        values, owner = values[keep], owner[keep]
    return values, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(block)))]).astype(np.int64)


def _sequence_hash(words: np.ndarray) -> int:
    total = len(words)
    for word in words.tolist():
        total = (total * _WORD_BASE + word) & _MASK
    return int(mix(np.array([total], np.uint64))[0])


def repeated(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark values that occur more than once for the same owner: (any occurrence, occurrences after the first)."""
    keyed = mix(values + owner.astype(np.uint64) * np.uint64(_WORD_BASE))
    order = np.argsort(keyed, kind="stable")
    ranked = keyed[order]
    same = np.zeros(len(ranked) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    every, later = np.zeros(len(values), bool), np.zeros(len(values), bool)
    every[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return every, later


def covered(flags: np.ndarray, size: int, count: int) -> np.ndarray:
    """Mark those of ``count`` positions that lie in a flagged window of ``size`` positions."""
    at = np.flatnonzero(flags)
    steps = np.bincount(at, minlength=count + 1) - np.bincount(np.minimum(at + size, count), minlength=count + 1)
    return np.cumsum(steps[:-1]) > 0


def code_points(data: np.ndarray) -> np.ndarray:
    """Number of code points before each byte offset (length ``len(data) + 1``)."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])


def list_array(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values)
