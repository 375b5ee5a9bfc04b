"""Byte-level BPE: encode texts with a given rank file, and decode ids back to bytes.

A text is cut into words by the vocabulary's split pattern. Each distinct word is merged once, best-ranked pair first,
and its ids are reused for every other place where the word stands, so the work follows the number of distinct words.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How texts are cut before merging. Letters come first as the most frequent case; the branches start with different
# characters, so their order changes nothing. White space is Unicode's property, without the separators 1C to 1F.
SPLIT = (
    r" ?\p{L}+| ?\p{N}+|'(?:s|t|re|ve|m|ll|d)| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Words whose ids a task remembers before it starts afresh; this bounds its memory.
REMEMBERED_WORDS = 400_000
ROWS_AT_ONCE = 256


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file beside the program: on each line a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


_NONE = 1 << 30


class BytePairs(dict):
    """Encoder and decoder of one vocabulary; as a dictionary it remembers the ids of each distinct word."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT) -> None:
        super().__init__()
        self.ranks, self._split = ranks, regex.compile(split)
        self.pieces = {rank: piece for piece, rank in ranks.items()}
        # Rank of joining two tokens, by both their ids in one number; a token can arise from several pairs.
        joined = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self._pairs = np.array(sorted(joined), np.int64)
        self._pair_ranks = np.array([*map(joined.get, self._pairs.tolist()), _NONE], np.int64)
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of joining the tokens pair by pair; _NONE where the vocabulary doesn't join them."""
        wanted = left << 32 | right
        at = np.searchsorted(self._pairs, wanted)
        at[at == len(self._pairs)] = 0
        return np.where(self._pairs[at] == wanted, self._pair_ranks[at], _NONE) if len(self._pairs) else np.full(len(left), _NONE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids (32-bit, in a row) of each word, which must not be empty.

        All words fold at once: each round joins, in every unfinished word, the first pair of lowest rank.
        """
        out: list[bytes] = [b""] * len(words)
        sizes = np.array([len(word) for word in words])
        number, ids = np.arange(len(words)), self._bytes[np.frombuffer(b"".join(words), np.uint8)]
        ranks = np.append(self._rank(ids[:-1], ids[1:]), _NONE)
        ranks[np.cumsum(sizes) - 1] = _NONE
        while len(number):
            first = np.cumsum(sizes) - sizes
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), first)
            open_ = best >> 32 != _NONE
            if not open_.all():
                finished = np.repeat(~open_, sizes)
                done, end = ids[finished].astype(np.int32).tobytes(), 0
                for word, size in zip(number[~open_].tolist(), sizes[~open_].tolist()):
                    out[word], end = done[end : end + 4 * size], end + 4 * size
                shift = np.cumsum(finished)
                ids, ranks = ids[~finished], ranks[~finished]
                number, sizes, first, best = number[open_], sizes[open_], first[open_], best[open_]
                at = best & 0xFFFFFFFF
                at, first = at - shift[at], first - shift[first]
            else:
                at = best & 0xFFFFFFFF
            if not len(number):
                break
            ids[at] = best >> 32
            followed, led = at + 2 < first + sizes, at > first
            ranks[at] = _NONE
            ranks[at[followed]] = self._rank(ids[at[followed]], ids[at[followed] + 2])
            ranks[at[led] - 1] = self._rank(ids[at[led] - 1], ids[at[led]])
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            ids, ranks, sizes = ids[kept], ranks[kept], sizes - 1
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts as 32-bit integers in a row."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        cut = [self._split.findall(text or "") for text in texts]
        new = [word for word in set().union(*cut) if word not in self]
        coded = [word.encode() for word in new]
        whole = [i for i, word in enumerate(coded) if word in self.ranks]
        self.update((new[i], self.ranks[coded[i]].to_bytes(4, "little")) for i in whole)
        rest = [i for i, word in enumerate(coded) if word not in self.ranks]
        if rest:
            self.update(zip((new[i] for i in rest), self.merge([coded[i] for i in rest])))
        return [b"".join(map(self.__getitem__, words)) for words in cut]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))


_CODERS: dict[str, BytePairs] = {}


def _coder(key: str, ranks: dict[bytes, int]) -> BytePairs:
    """The worker process's own coder, which keeps the words of its earlier tasks."""
    if key not in _CODERS:
        _CODERS.clear()
        _CODERS[key] = BytePairs(ranks)
    return _CODERS[key]


def _key(ranks: dict[bytes, int]) -> str:
    return hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with a column of token ids in place of a column named ``ids``, if any; other columns stay as they are.

    A null text counts as empty and has no ids. Special tokens are ordinary text.
    """
    kept = [c for c in docs.columns if c != ids or c == text]
    position, key = kept.index(text), _key(ranks)
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(ids, T.ArrayType(T.IntegerType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(key, ranks)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                coded = coder.encode(part.column(position).to_pylist())
                bounds = np.concatenate([[0], np.cumsum([len(c) // 4 for c in coded])]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(coded), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(bounds), values)], [*kept, ids]
                )

    return docs.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(run, schema)


def decode_ids(coded: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``coded`` with the bytes that its ids stand for as the last column ``out``."""
    position, key = coded.columns.index(ids), _key(ranks)
    schema = T.StructType([*coded.schema.fields, T.StructField(out, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(key, ranks)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                column = part.column(position)
                values, bounds = column.values.to_numpy(), column.offsets.to_numpy()
                pieces = [coder.decode(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(pieces, pa.binary())], [*part.schema.names, out])

    return coded.mapInArrow(run, schema)
