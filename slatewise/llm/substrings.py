"""Removal of long byte strings that an earlier document holds, with suffix arrays built one bucket at a time.

1. Every 50-byte string names an anchor inside itself (the 16 bytes of smallest fingerprint), so equal strings name the
   same anchor. Only regions around anchors of two or more texts can repeat; the regions of one anchor meet in a group.
   Anchors that very many texts share are replaced by longer ones, whose regions differ less, so groups stay small.
2. Each group sorts its suffixes. Ranks of a difference cover (three of every seven positions) are made first; suffixes
   are then sorted bucket by bucket, and those with the same first bytes by the ranks of the samples that both reach.
3. Neighbours in that order that share 50 bytes are the copies of one string; all but those of the smallest id go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slatewise.llm import textblocks as tb
from slatewise.llm.lines import text_key
from slatewise.llm.storage import stored

LENGTH = 50
ANCHOR = 16
# Anchors of common phrases, and how many places may share an anchor before its strings are named by those instead.
LONG_ANCHOR = 40
CROWDED = 10_000
# Anchors with fewer places meet in one group for each stretch of so many bytes of the text with the smallest key.
SHARED, STRETCH = 1_000, 2048
PERIOD, COVER = 7, (0, 1, 3)
# Bytes of regions that are sorted together, unless one group alone has more; and suffixes in a bucket.
TOGETHER = 1 << 20
BUCKET = 1 << 19
_LAST = np.iinfo(np.int64).max
# How far two positions must move, by their remainders, until both are samples of the cover.
_SHIFT = np.array([[next(k for k in range(PERIOD) if (a + k) % PERIOD in COVER and (b + k) % PERIOD in COVER) for b in range(PERIOD)] for a in range(PERIOD)])


def anchors(block: tb.Block, size: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, place in the text and fingerprint of the anchors (of ``size`` bytes) of all 50-byte strings."""
    reach = LENGTH - size
    starts = np.arange(max(0, len(block.data) - size + 1))
    values = tb.span_hashes(tb.prefix_sums(block.data), starts, starts + size)
    owner = np.repeat(np.arange(len(block)), block.ends - block.starts)
    least = _sliding(np.minimum, values, reach)
    least[owner[: len(least)] != owner[LENGTH - 1 :]] = 0  # strings that would cross into the next text name nothing
    # A place is an anchor if it has the smallest value of any string around it, which is then the largest such value.
    around = np.concatenate([np.zeros(reach, np.uint64), least, np.zeros(reach, np.uint64)])
    at = np.flatnonzero((_sliding(np.maximum, around, reach) == values) & (values > 0)) if len(least) else np.zeros(0, np.int64)
    return owner[at], at - block.starts[owner[at]], values[at]


def _sliding(best: np.ufunc, values: np.ndarray, reach: int) -> np.ndarray:
    """``best`` (minimum or maximum) of the ``reach`` + 1 values from each place on."""
    if len(values) <= reach:
        return values[:0].copy()
    width = 1
    while 2 * width <= reach + 1:
        values, width = best(values[:-width], values[width:]), 2 * width
    rest = reach + 1 - width
    return best(values[: len(values) - rest], values[rest:])


def cover_ranks(words: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Rank of each sample position marked in ``near`` by its next 56 bytes; ``words`` has seven bytes at each position."""
    size = len(near)
    at = np.flatnonzero(near & np.isin(np.arange(size) % PERIOD, COVER))
    ranks = np.zeros(size + 8 * PERIOD, np.int64)
    ranks[at] = np.unique(words[at], return_inverse=True)[1] + 1
    for step in (PERIOD, 2 * PERIOD, 4 * PERIOD):
        ranks[at] = np.unique(ranks[at] << 32 | ranks[at + step], return_inverse=True)[1] + 1
    return ranks


def sort_bucket(suffixes: np.ndarray, words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The suffixes in the order of their texts."""
    suffixes = suffixes[np.argsort(words[suffixes], kind="stable")]
    first = words[suffixes]
    group = np.cumsum(np.concatenate([[0], first[1:] != first[:-1]]))
    sizes = np.bincount(group)
    tied = np.flatnonzero(sizes[group] > 1)
    if not len(tied):
        return suffixes
    own, number = suffixes[tied], group[tied]
    kind = own % PERIOD
    place = np.zeros(len(own), np.int64)
    members = [np.flatnonzero(kind == b) for b in range(PERIOD)]
    for b in range(PERIOD):
        for a in range(PERIOD):
            if not len(members[a]) or not len(members[b]):
                continue
            k = _SHIFT[a, b]
            keys = number[members[b]] << 32 | ranks[own[members[b]] + k]
            order = np.argsort(keys, kind="stable")
            if a == b:
                before = np.empty(len(order), np.int64)
                before[order] = np.arange(len(order))
            else:
                before = np.searchsorted(keys[order], number[members[a]] << 32 | ranks[own[members[a]] + k], "right" if b < a else "left")
            # Members of earlier groups come before too; what counts is the place within the own group.
            place[members[a]] += before - np.searchsorted(number[members[b]], number[members[a]])
    # Ranks end after 56 bytes, so places can be equal, but never between suffixes that differ in their first 50 bytes.
    suffixes[tied] = own[np.argsort(number << 32 | place, kind="stable")]
    return suffixes


def repeated_windows(data: np.ndarray, valid: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Mark the positions in ``valid`` whose 50 bytes also start at a valid position of a smaller ``doc``."""
    size = len(data)
    padded = np.concatenate([data, np.zeros(8 * PERIOD, np.uint8)]).astype(np.int64)
    words = np.zeros(size + LENGTH, np.int64)
    for k in range(PERIOD):
        words[:size] |= padded[k : k + size] << (8 * (PERIOD - 1 - k))
    marked = np.zeros(size, bool)
    # Most suffixes have no partner, which their first and last seven bytes show without sorting.
    ends = tb.mix(words[valid].view(np.uint64) ^ (words[valid + LENGTH - PERIOD].view(np.uint64) << np.uint64(8))) >> np.uint64(42)
    valid = valid[np.bincount(ends.view(np.int64), minlength=1 << 22)[ends.view(np.int64)] > 1]
    if not len(valid):
        return marked
    starts = np.zeros(size, bool)
    starts[valid] = True
    ranks = cover_ranks(words, tb.covered(starts, LENGTH + 2 * PERIOD, size))
    lead = data[valid].astype(np.int64)
    cuts, total = [0], 0
    for value, count in enumerate(np.bincount(lead, minlength=256).tolist()):
        if total and total + count > BUCKET:
            cuts.append(value)
            total = 0
        total += count
    # One bucket of suffixes at a time, by their first byte.
    for low, high in zip(cuts, [*cuts[1:], 256]):
        suffixes = sort_bucket(valid[(lead >= low) & (lead < high)], words, ranks)
        if not len(suffixes):
            continue
        one, two = suffixes[:-1], suffixes[1:]
        same = np.ones(len(one), bool)
        for k in [*range(0, LENGTH - PERIOD, PERIOD), LENGTH - PERIOD]:
            same &= words[one + k] == words[two + k]
        run = np.cumsum(np.concatenate([[0], ~same]))
        begins = np.flatnonzero(np.concatenate([[True], ~same]))
        marked[suffixes] = doc[suffixes] > np.minimum.reduceat(doc[suffixes], begins)[run]
    return marked


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (home, key, doc, start, bytes) sorted by home and doc to the runs (key, start, end) that repeat earlier documents."""

    def solve(rows: list[tuple[int, int, int]], texts: dict[bytes, int], least: list[int]) -> pa.RecordBatch:
        # Equal regions are sorted once, for their smallest id; the others are covered by it as a whole.
        parts = list(texts)
        sizes = np.array([len(p) for p in parts])
        begins = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(parts), np.uint8)
        doc = np.repeat(np.array(least), sizes)
        left = np.repeat(begins + sizes, sizes) - np.arange(len(data))
        marked = repeated_windows(data, np.flatnonzero(left >= LENGTH), doc)
        gone = tb.covered(marked, LENGTH, len(data))
        edges = np.diff(np.concatenate([[0], gone.astype(np.int8), [0]]))
        opens, shuts = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        out = []
        for key, doc_id, start, text in rows:
            if doc_id > least[text]:
                out.append((key, start, start + int(sizes[text])))
                continue
            a, b = begins[text], begins[text] + sizes[text]
            for i in range(np.searchsorted(shuts, a, "right"), np.searchsorted(opens, b)):
                out.append((key, start + int(max(opens[i], a) - a), start + int(min(shuts[i], b) - a)))
        return runs(out)

    def runs(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in range(3)], ["key", "start", "end"])

    home, rows, texts, least, size = None, [], {}, [], 0
    copies: list[tuple[int, int, int]] = []
    for batch in batches:
        for group, key, doc, start, part in zip(*(column.to_pylist() for column in batch.columns)):
            if group != home and size > TOGETHER:
                yield solve(rows, texts, least)
                rows, texts, least, size = [], {}, [], 0
            home = group
            if part not in texts:
                texts[part] = len(texts)
                least.append(doc)
                size += len(part)
            number = texts[part]
            if doc > least[number]:  # goes as a whole, whatever else comes, so it need not be kept
                copies.append((key, start, start + len(part)))
                continue
            least[number] = doc
            rows.append((key, doc, start, number))
        yield runs(copies)
        copies = []
    if rows:
        yield solve(rows, texts, least)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in tb.blocks(batch.column(1)):
            owner, at, values = anchors(block)
            bounds = np.searchsorted(owner, np.arange(len(block) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(block)), tb.list_array(pa.array(at), bounds), tb.list_array(pa.array(values.view(np.int64)), bounds)],
                ["key", "at", "anchor"],
            )


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, doc, text, places, homes) to one row for each stretch of a text that shares anchors of one home.

    Stretches without a home (0) hold common phrases. They are cut into the regions of their longer anchors.
    """
    for batch in batches:
        places, homes = batch.column(3), batch.column(4)
        row = np.repeat(np.arange(batch.num_rows), np.diff(places.offsets.to_numpy()))
        at, home = places.flatten().to_numpy(), homes.flatten().to_numpy()
        order = np.lexsort((at, home, row))
        row, at, home = row[order], at[order].astype(np.int64), home[order]
        texts = batch.column(2).to_pylist()
        lengths = np.array([len(text) for text in texts])
        start, end = np.maximum(at - (LENGTH - ANCHOR), 0), np.minimum(at + LENGTH, lengths[row])
        opens = np.concatenate([[True], (row[1:] != row[:-1]) | (home[1:] != home[:-1]) | (start[1:] > end[:-1])])
        first = np.flatnonzero(opens)
        start, end, row, home = start[first], end[np.append(first[1:], len(end)) - 1], row[first], home[first]
        for low in range(0, len(row), 20_000):
            cut = slice(low, low + 20_000)
            parts = pa.array([texts[r][a:b] for r, a, b in zip(row[cut].tolist(), start[cut].tolist(), end[cut].tolist())], pa.binary())
            of, where, groups = row[cut], start[cut], home[cut]
            for chosen, begins, names, pieces in [_with_home(parts, groups), *_by_long_anchors(parts, groups)]:
                source = pa.array(of[chosen])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), batch.column(0).take(source), batch.column(1).take(source), pa.array(where[chosen] + begins), pieces],
                    ["home", "key", "doc", "start", "part"],
                )


def _with_home(parts: pa.Array, homes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Number, first byte, home and bytes of the parts that have a home."""
    chosen = np.flatnonzero(homes != 0)
    return chosen, np.zeros(len(chosen), np.int64), homes[chosen], parts.take(pa.array(chosen))


def _by_long_anchors(parts: pa.Array, homes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
    """The same for the regions around the long anchors of the parts without a home; the anchor is their home."""
    common = np.flatnonzero(homes == 0)
    for block in tb.blocks(parts.take(pa.array(common))):
        owner, at, values = anchors(block, LONG_ANCHOR)
        low, high = np.maximum(at - (LENGTH - LONG_ANCHOR), 0), np.minimum(at + LENGTH, (block.ends - block.starts)[owner])
        data, first = block.data.tobytes(), block.starts[owner]
        pieces = pa.array([data[a:b] for a, b in zip((first + low).tolist(), (first + high).tolist())], pa.binary())
        yield common[block.first + owner], low, values.view(np.int64), pieces


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans = [], [], []
        for data, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            merged: list[list[int]] = []
            for run in sorted(runs or [], key=lambda r: r["start"]):
                if merged and run["start"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], run["end"])
                else:
                    merged.append([run["start"], run["end"]])
            edges = [0, *(x for pair in merged for x in pair), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append(len(data) - len(kept[-1]))
            spans.append([{"start": a, "end": b} for a, b in merged])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            ["doc_id", "kept", "n_removed", "spans"],
        )


def repeated_regions(texts: DataFrame) -> DataFrame:
    """(home, key, doc, start, part): the parts of ``texts`` (key, doc_id, data) that others may repeat, and where they meet."""
    same = Window.partitionBy("anchor")
    stretch = F.xxhash64("first.key", F.floor(F.col("first.at") / STRETCH))
    home = F.when(F.col("places") <= SHARED, stretch).when(F.col("places") <= CROWDED, F.col("anchor")).otherwise(F.lit(0))
    shared = (
        texts.select("key", "data").mapInArrow(_anchor_rows, "key long, at array<long>, anchor array<long>")
        .select("key", F.explode(F.arrays_zip("at", "anchor")).alias("a"))
        .select("key", F.col("a.at").cast("int").alias("at"), F.col("a.anchor").alias("anchor"))
        .withColumns({"first": F.min(F.struct("key", "at")).over(same), "last": F.max("key").over(same), "places": F.count("*").over(same)})
        .where("first.key <> last")
        .withColumn("home", home)
        .groupBy("key").agg(F.collect_list(F.struct("at", "home")).alias("shared"))
    )
    return (
        texts.dropDuplicates(["key"]).join(stored(shared, "anchors"), "key")
        .select("key", F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), "data", "shared.at", "shared.home")
        .mapInArrow(_regions, "home long, key long, doc long, start long, part binary")
    )


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, the bytes kept, how many were removed, and the removed runs.

    A byte goes if a 50-byte string over it also starts in a row with a smaller doc_id; strings are judged on the texts
    as given. A null text counts as empty, a null doc_id as larger than all others. Rows alike in id and text, and rows
    that repeat an id, don't remove each other's bytes.
    """
    texts = docs.select(
        text_key().alias("key"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("data")
    )
    regions = repeated_regions(texts).repartition("home").sortWithinPartitions("home", "doc")
    runs = regions.mapInArrow(_compare_groups, "key long, start long, end long")
    found = stored(runs.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("runs")), "runs")
    return texts.join(found, "key", "left").select("doc_id", "data", "runs").mapInArrow(
        _cut, "doc_id long, kept binary, n_removed long, spans array<struct<start: long, end: long>>"
    )
