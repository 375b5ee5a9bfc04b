"""Periodic runs in texts: stretches of words that repeat with a fixed period, and the texts without the repetitions.

The basic factors of a text are its word sequences of length 1, 2, 4, ... For a run of period q, take the largest such
length L that is not above q. The factor at the run's start occurs again q words later, less than 2L away. Occurrences of
one factor with gaps up to L / 2 form an arithmetic progression; one that follows another so closely also has the same
word before it, so no run starts there. Hence it is enough to pair occurrences that open a progression with all others
between L and 2L away. Each pair proposes a period, is extended as far as it goes, and equal stretches keep their
smallest period. This takes n log n steps for n words, whatever the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.llm import textblocks as tb
from slatewise.llm.lines import free_name

MIN_LENGTH = 12
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class _Sequence:
    """Words of several texts one after the other, with fingerprints of any stretch of them."""

    def __init__(self, words: np.ndarray, stops: np.ndarray) -> None:
        self.words, self.stops = words, stops
        self.sums, self.down = tb.value_sums(words)

    def names(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return (self.sums[starts + length] - self.sums[starts]) * self.down[starts]

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Number of equal words from ``left`` and from ``right`` on, up to the end of the text; left < right."""
        room, same = self.stops[right] - right, np.zeros(len(left), np.int64)
        step = 1 << max(0, int(room.max(initial=0)).bit_length() - 1)
        while step:
            fits = np.flatnonzero(same + step <= room)
            a, b = left[fits] + same[fits], right[fits] + same[fits]
            same[fits[self.names(a, step) == self.names(b, step)]] += step
            step >>= 1
        return same


def _between(keys: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row of ``low``, index into sorted ``keys``) for every key with low <= key < high."""
    first = np.searchsorted(keys, low)
    counts = np.searchsorted(keys, high) - first
    row = np.repeat(np.arange(len(low)), counts)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + first[row]


def find_runs(words: np.ndarray, owner: np.ndarray, min_length: int = MIN_LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start and period; ``owner`` is the text of each word, ascending.

    A run lies in one text, has at least ``min_length`` words and twice its period, and no neighbouring word extends it.
    """
    count = len(words)
    stops = np.searchsorted(owner, owner, "right")
    sequence, found = _Sequence(words, stops), []
    opens = np.ones(count, bool)
    opens[1:] = owner[1:] != owner[:-1]
    at, size = np.arange(count), 1
    while len(at):
        at = at[at + size <= stops[at]]
        # Occurrences of one factor in one text stand together, in the order of the text.
        names = sequence.names(at, size) + owner[at].astype(np.uint64) * _GOLDEN
        order = np.argsort(names, kind="stable")
        at, names = at[order], names[order]
        same = np.zeros(len(at) + 1, bool)
        same[1:-1] = names[1:] == names[:-1]
        repeated = same[1:] | same[:-1]
        at, follows = at[repeated], same[:-1][repeated]
        if not len(at):
            break
        keys = np.cumsum(~follows) * (count + 2 * size) + at
        gap = np.diff(at, prepend=0)
        lead = np.flatnonzero(~follows | (2 * gap > size))
        after, later = _between(keys, keys[lead] + size, keys[lead] + 2 * size)
        before, earlier = _between(keys, keys[lead] - 2 * size + 1, keys[lead] - size + 1)
        left = np.concatenate([at[lead[after]], at[earlier]])
        right = np.concatenate([at[later], at[lead[before]]])
        starts = opens[left] | (words[left - 1] != words[right - 1])
        left, right = left[starts], right[starts]
        length = right - left + sequence.common(left, right)
        whole = length >= np.maximum(min_length, 2 * (right - left))
        found.append(np.stack([left, length, right - left], 1)[whole])
        at, size = np.sort(at), 2 * size
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    return tuple(runs[np.lexsort((runs[:, 2], runs[:, 0]))].T)


def _collapsed(block: tb.Block, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    starts, ends, owner = starts[kept], ends[kept], owner[kept]
    data, steps = block.data.copy(), np.zeros(len(block.data) + 2, np.int8)
    # A word that another one follows has a separator behind it, which becomes the space.
    followed = np.append(owner[1:] == owner[:-1], np.zeros(min(1, len(owner)), bool))
    data[ends[followed]] = 0x20
    steps[starts] += 1
    np.subtract.at(steps, ends + followed, 1)
    inside = np.cumsum(steps[:-2], dtype=np.int8) > 0
    total = np.concatenate([[0], np.cumsum(inside)])
    bounds = np.append(total[block.starts], total[block.ends[-1]])
    return pa.Array.from_buffers(pa.large_string(), len(block), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[inside])])


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs`` with two more columns: ``runs`` (start, length, period; in words) and ``collapsed``.

    ``collapsed`` keeps the first period of every run and drops the rest, with one space between words. Words are parted
    by white space. A null text counts as empty and has no runs, as has every text shorter than ``min_length`` words.
    All rows stay, repeated ones too. If a column of that name is there already, the new one gets ``_`` added.
    """
    names = [free_name(docs, "runs"), free_name(docs, "collapsed")]
    columns, position = docs.columns, docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column(position)):
                starts, ends, owner = tb.spans(block, tb.SPACE_SEPARATED)
                words = tb.span_hashes(tb.prefix_sums(block.data), starts, ends)
                begin, length, period = find_runs(words, owner, min_length)
                steps = np.zeros(len(words) + 1, np.int64)
                np.add.at(steps, begin + period, 1)
                np.subtract.at(steps, begin + length, 1)
                texts = _collapsed(block, starts, ends, owner, np.cumsum(steps[:-1]) == 0)
                text = owner[begin]
                own = pa.StructArray.from_arrays([pa.array(begin - np.searchsorted(owner, text)), pa.array(length), pa.array(period)], ["start", "length", "period"])
                bounds = np.searchsorted(text, np.arange(len(block) + 1))
                rows = [column.slice(block.first, len(block)) for column in batch.columns]
                yield pa.RecordBatch.from_arrays([*rows, tb.list_array(own, bounds), texts.cast(pa.string())], [*columns, *names])

    schema = docs.withColumns(
        {names[0]: F.lit(None).cast("array<struct<start:bigint,length:bigint,period:bigint>>"), names[1]: F.lit(None).cast("string")}
    ).schema
    return docs.mapInArrow(run, schema)


def run_report(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Per document: number of runs, the longest one (ties: first start, then smallest period), and digests of the results.

    ``exponent_milli`` says how often the longest run repeats its period, in thousandths. Without a run it is null, as are
    start, length and period.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = collapse_runs(rows, min_length).drop("text")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    found = found.withColumns({"n_runs": F.size("runs").cast("long"), "longest": longest, "listed": F.sha2(listed, 256)})
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.col("listed").alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
