"""Benchmark decontamination: one Aho-Corasick automaton over normalised test items, one scan over each text.

Items and texts are reduced to lower-case words joined by single spaces, so a pattern of whole words matches however
the text is cased, spaced or punctuated. Matches are numbered by word and mapped back to offsets of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slatewise.llm import textblocks as tb
from slatewise.llm.lines import free_name

WINDOW = 10
# Largest amount of item text that one automaton holds. A larger benchmark is scanned for in several blocks.
BLOCK_CHARS = 4_000_000

# Digits, lower-case letters and everything beyond ASCII are parts of words.
_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[0x30:0x3A] = _WORD_BYTES[0x61:0x7B] = _WORD_BYTES[0x80:] = True
_NORMAL = bytes(b if _WORD_BYTES[b] else 0x20 for b in tb.LOWER_ASCII.tolist())


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL).split()


def automaton(items: list[tuple[str, str | None]], window: int = WINDOW) -> ahocorasick.Automaton:
    """Patterns of ``window`` consecutive item words (all words of a shorter item), each with the items that hold it."""
    patterns: dict[bytes, tuple[int, set[str]]] = {}
    for item, text in items:
        words = words_of(text)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            part = words[at : at + window]
            patterns.setdefault(b" " + b" ".join(part) + b" ", (len(part), set()))[1].add(item)
    machine = ahocorasick.Automaton()
    for pattern, found in patterns.items():
        machine.add_word(pattern.decode("latin-1"), found)
    if patterns:
        machine.make_automaton()
    return machine


def scan(machine: ahocorasick.Automaton, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
    """Which words lie in an occurrence of a pattern, and the items found."""
    if not len(machine) or not words:
        return np.zeros(0, bool), set()
    joined = b" " + b" ".join(words) + b" "
    found = [(end, size, items) for end, (size, items) in machine.iter(joined.decode("latin-1"))]
    if not found:
        return np.zeros(0, bool), set()
    ends = np.array([end for end, _, _ in found])
    sizes = np.array([size for _, size, _ in found])
    # A match ends at the space behind its last word; that space's number is the number of words before it.
    last = np.searchsorted(np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20), ends)
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, last - sizes, 1)
    np.add.at(steps, last, -1)
    return np.cumsum(steps[:-1]) > 0, set().union(*(items for _, _, items in found))


def original_spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words as code point offsets in the text as it was."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    block = tb.Block(0, tb.LOWER_ASCII[data], np.array([0]), np.array([len(data)]))
    starts, ends, _ = tb.spans(block, _WORD_BYTES)
    points = tb.code_points(data)
    edges = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    firsts, lasts = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
    return [{"start": int(a), "end": int(b)} for a, b in zip(points[starts[firsts]], points[ends[lasts]])]


def item_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[str, str | None]]]:
    """The items as lists of about ``block_chars`` characters; rows come to the driver one partition at a time."""
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        if item is None or text is None:
            continue
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text") -> DataFrame:
    """``docs`` with every column as it was plus, as last column, a struct of what the scan found.

    The added column ``contamination`` (under a free name if ``docs`` already has one) holds the number of words, the
    number of hit words, the ids of the items found, sorted as strings, and the hit runs as offsets of the original
    text. Null texts and texts without words have no hits; items without an id or without words match nothing;
    repeated items count once.
    """
    name = free_name(docs, "contamination")
    found = T.StructType.fromDDL(
        "n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>, hit binary"
    )
    schema = T.StructType([*docs.schema.fields, T.StructField(name, found)])
    position = docs.columns.index(text)
    out = docs
    for number, items in enumerate(item_blocks(benchmark)):
        out = out.mapInArrow(_scanner(items, window, position, number > 0, name), schema)
    return out


def _scanner(items: list[tuple[str, str | None]], window: int, position: int, again: bool, name: str):
    kind = pa.struct(
        [
            ("n_words", pa.int64()),
            ("n_hit", pa.int64()),
            ("items", pa.list_(pa.string())),
            ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ("hit", pa.binary()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = automaton(items, window)
        for batch in batches:
            before = batch.column(batch.num_columns - 1).to_pylist() if again else None
            results = []
            for row, value in enumerate(batch.column(position)):
                text = value.as_py()
                words = words_of(text)
                hit, ids = scan(machine, words)
                if again:
                    earlier = np.unpackbits(np.frombuffer(before[row]["hit"], np.uint8), count=len(words)).astype(bool)
                    hit = earlier | hit if len(hit) else earlier
                    ids |= set(before[row]["items"])
                results.append(
                    {
                        "n_words": len(words),
                        "n_hit": int(hit.sum()),
                        "items": sorted(ids),
                        "spans": original_spans(text, hit) if hit.any() else [],
                        "hit": np.packbits(hit if len(hit) else np.zeros(len(words), bool)).tobytes(),
                    }
                )
            columns = batch.columns[:-1] if again else batch.columns
            names = batch.schema.names[:-1] if again else batch.schema.names
            yield pa.RecordBatch.from_arrays([*columns, pa.array(results, kind)], [*names, name])

    return run

