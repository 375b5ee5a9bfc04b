"""Exact n-gram Jaccard join of documents with signature trees.

Documents are sets of word shingles. Three steps lead to the groups of similar documents:

1. Equal sets become one node, so copies never meet each other.
2. A prefix filter sends every two nodes that may be similar to a common cell. Frequent shingles come last in the
   order that defines prefixes, so a passage shared by many documents doesn't bring them all together.
3. Each cell builds a signature tree: every shingle that two members share has a bit, inner nodes hold the OR of their
   members' bitmaps and their range of sizes, and a dual traversal skips pairs of tree nodes whose largest possible
   overlap is too small, or whose members are joined already. Overlaps at the leaves are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatewise.llm import textblocks as tb
from slatewise.llm.components import components
from slatewise.llm.lines import text_key
from slatewise.llm.storage import stored

PERCENT = 75
# A shingle counts as frequent if more than this share of all documents has it.
FREQUENT_SHARE = 1 / 2000
# Two similar documents share more than this part of the needed overlap in their prefixes.
PREFIX_SLACK = 0.1
# Most members of a cell and shingles of all of them that one tree holds; larger cells are cut into blocks.
CELL_MEMBERS = 1024
CELL_SHINGLES = 1_000_000
COUNTED_AT_ONCE = 4_000_000


def needed_overlap(size: np.ndarray | int) -> np.ndarray | int:
    """Fewest common shingles of a set and any set similar to it."""
    return (size * PERCENT + 99) // 100


def least_shared(size: np.ndarray | int) -> np.ndarray | int:
    """Of two similar sets with at least ``size`` shingles, each has this many common ones in its prefix."""
    return 1 + (size * PREFIX_SLACK).astype(np.int64) if isinstance(size, np.ndarray) else 1 + int(size * PREFIX_SLACK)


def frequent_shingles(docs: DataFrame, share: float = FREQUENT_SHARE) -> np.ndarray:
    """Shingles of more than ``share`` of all documents, sorted; at most the mean set size divided by ``share``.

    A shingle that frequent is as frequent in some part of the documents, so parts only report their own frequent ones.
    The list only sets an order: whatever it holds, the join stays exact.
    """

    def report(values: list[np.ndarray], texts: int) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(values), return_counts=True)
        often = counts > max(2, share * texts)
        return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = [], 0
        for batch in batches:
            for block in tb.blocks(batch.column(0)):
                held.append(tb.shingle_sets(block)[0])
                texts += len(block)
                if sum(map(len, held)) > COUNTED_AT_ONCE:
                    yield report(held, texts)
                    held, texts = [], 0
        if held:
            yield report(held, texts)

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("n") > F.lit(share * docs.count())).select("shingle").toPandas()
    return np.sort(rows.shingle.to_numpy(np.int64).view(np.uint64))


def document_sets(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Per row: key, doc_id, node (fingerprint of its set, null without words), size of the set, and the set's prefix.

    A task gives the prefix of equal sets once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for block in tb.blocks(batch.column(2)):
                values, bounds = tb.shingle_sets(block)
                nodes, sizes = node_names(values, bounds), np.diff(bounds)
                last = np.isin(values, frequent)
                keep = np.minimum(sizes, sizes - needed_overlap(sizes) + least_shared(sizes))
                prefixes = []
                for i, node in enumerate(nodes.tolist()):
                    if not sizes[i] or node in seen:
                        prefixes.append(None)
                        continue
                    seen.add(node)
                    own, late = values[bounds[i] : bounds[i + 1]], last[bounds[i] : bounds[i + 1]]
                    prefixes.append(np.concatenate([own[~late], own[late]])[: keep[i]].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(column.slice(block.first, len(block)) for column in batch.columns[:2]),
                        pa.array(nodes, mask=sizes == 0),
                        pa.array(sizes),
                        pa.array(prefixes, pa.list_(pa.int64())),
                    ],
                    ["key", "doc_id", "node", "size", "prefix"],
                )

    return keyed(docs).mapInArrow(run, "key long, doc_id long, node long, size long, prefix array<long>")


def keyed(docs: DataFrame) -> DataFrame:
    """(key, doc_id, text); rows alike in id and text have the same key."""
    return docs.select(text_key().alias("key"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def node_names(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tb.mix(values))])
    return tb.mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def cells(sets: DataFrame) -> DataFrame:
    """(cell, node, size, n): every two nodes that may be similar share a cell; n counts a node's reasons to be in it.

    A cell is named after the smallest node that has a certain shingle in its prefix. A node leaves out its fullest cells
    as long as its shingles there are too few for any partner.
    """
    by_shingle = Window.partitionBy("shingle")
    shared = (
        sets.where("prefix is not null")
        .select("node", F.explode("prefix").alias("shingle"))
        .withColumns({"cell": F.min("node").over(by_shingle), "last": F.max("node").over(by_shingle)})
        .where("cell <> last")
        .groupBy("node", "cell", "shingle").agg(F.lit(1).alias("n"))
        .groupBy("node", "cell").agg(F.count("*").alias("n"))
    )
    least = F.floor(F.floor((F.col("size") * PERCENT + 99) / 100) * PREFIX_SLACK) + 1
    sizes = sets.where("node is not null").groupBy("node").agg(F.min("size").alias("size"))
    shared = stored(shared.join(sizes, "node"), "shared")
    load = shared.groupBy("cell").agg(F.count("*").alias("load"))
    # Two similar nodes share at least that many shingles. Both go through their cells from the fullest on, in one order,
    # so both have counted as many when they come to the last cell that they share for one of these.
    fullest = Window.partitionBy("node").orderBy(F.desc("load"), "cell").rowsBetween(Window.unboundedPreceding, 0)
    members = shared.join(load, "cell").withColumn("counted", F.sum("n").over(fullest)).where(F.col("counted") >= least)
    return members.select("cell", "node", "size", "n")


class SignatureTree:
    """Members sorted by size; level 0 has leaves of ``FAN`` members, each further level joins ``FAN`` nodes."""

    FAN = 16

    def __init__(self, sets: list[np.ndarray], percent: int = PERCENT, joined: np.ndarray | None = None) -> None:
        """``joined`` has a number for each set; those with equal numbers count as joined from the start."""
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        self.order = np.argsort(self.sizes, kind="stable")
        self.sizes = self.sizes[self.order]
        values = np.concatenate([sets[i] for i in self.order])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, bit, counts = np.unique(values, return_inverse=True, return_counts=True)
        common = counts[bit] > 1
        place = np.cumsum(counts > 1) - 1
        bit, owner = place[bit[common]], owner[common]
        self.maps = np.zeros((len(sets), max(1, -(-int((counts > 1).sum()) // 64))), np.uint64)
        np.bitwise_or.at(self.maps, (owner, bit >> 6), np.uint64(1) << (bit & 63).astype(np.uint64))
        self.levels = []
        maps, low, high = self.maps, self.sizes, self.sizes
        while len(maps) > 1 or not self.levels:
            cuts = np.arange(0, len(maps), self.FAN)
            maps = np.bitwise_or.reduceat(maps, cuts)
            low, high = np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)
            self.levels.append((maps, low, high))
        self.group = (np.arange(len(sets)) if joined is None else joined)[self.order]

    def possible(self, level: int, a: int, b: int) -> bool:
        """Whether a member of node ``a`` can be similar to one of ``b``, which has no smaller members."""
        maps, low, high = self.levels[level]
        if 100 * high[a] < self.percent * low[b]:
            return False
        overlap = int(np.bitwise_count(maps[a] & maps[b]).sum())
        return 100 * overlap >= self.percent * (low[a] + low[b] - overlap)

    def join(self) -> np.ndarray:
        """Group number of each member, in the order given: equal if similar directly or through others."""
        stack = [(len(self.levels) - 1, 0, 0)]
        while stack:
            level, a, b = stack.pop()
            width = self.FAN ** (level + 1)
            groups = np.concatenate([self.group[a * width : (a + 1) * width], self.group[b * width : (b + 1) * width]])
            if (groups == groups[0]).all() or not self.possible(level, a, b):
                continue
            if not level:
                self._compare(a * width, b * width)
                continue
            below = len(self.levels[level - 1][0])
            left = range(a * self.FAN, min((a + 1) * self.FAN, below))
            right = range(b * self.FAN, min((b + 1) * self.FAN, below))
            stack += [(level - 1, x, y) for x in left for y in right if x <= y]
        out = np.empty(len(self.group), np.int64)
        out[self.order] = self.group
        return out

    def _compare(self, a: int, b: int) -> None:
        left, right = self.maps[a : a + self.FAN], self.maps[b : b + self.FAN]
        for i in range(len(left)):
            overlap = np.bitwise_count(left[i] & right).sum(axis=1, dtype=np.int64)
            union = self.sizes[a + i] + self.sizes[b : b + self.FAN] - overlap
            for j in np.flatnonzero(100 * overlap >= self.percent * union).tolist():
                one, two = self.group[a + i], self.group[b + j]
                if one != two:
                    self.group[self.group == two] = one


def _cell_links(percent: int, shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (cell, root, text) sorted by cell to links between roots with similar texts in one cell."""

    def links(roots: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
        known, joined = np.unique(roots, return_inverse=True)
        if len(known) < 2:
            return []
        first: dict[int, int] = {}
        groups = SignatureTree(sets, percent, joined).join().tolist()
        return list({(first[g], root) for root, g in zip(roots, groups) if first.setdefault(g, root) != root})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, roots, sets, found = None, [], [], []
        for batch in batches:
            keys, names = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for block in tb.blocks(batch.column(2)):
                values, bounds = tb.shingle_sets(block, shingle)
                for i in range(len(block)):
                    if keys[block.first + i] != cell:
                        found += links(roots, sets)
                        cell, roots, sets = keys[block.first + i], [], []
                    roots.append(names[block.first + i])
                    sets.append(values[bounds[i] : bounds[i + 1]].copy())
        found += links(roots, sets)
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return run


def _blocks(members: Column, shingles: Column) -> Column:
    return F.ceil(F.greatest(members / CELL_MEMBERS, shingles / CELL_SHINGLES, F.lit(1))).cast("long")


def home_cells(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each node's likeliest cell (node, home), and those cells as rows (cell, node, root) in blocks of bounded size.

    A cell is named after a node; that one is in every block, so that blocks of similar nodes hang together.
    """
    likeliest = F.max_by(F.struct("cell", "size"), F.struct("n", "cell"))
    home = members.where("cell <> node").groupBy("node").agg(likeliest.alias("best")).select("node", F.col("best.cell").alias("home"), F.col("best.size").alias("size"))
    load = home.groupBy("home").agg(_blocks(F.count("*"), F.sum("size")).alias("blocks"))
    block = F.xxhash64("home", F.pmod(F.xxhash64("node"), "blocks").cast("long"))
    leaders = load.select(F.col("home").alias("node"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    rows = home.join(load, "home").select(block.alias("cell"), "node").union(leaders.select(F.xxhash64("node", "block"), "node"))
    return home.select("node", "home"), rows.withColumn("root", F.col("node"))


def open_cells(members: DataFrame, percent: int) -> DataFrame:
    """(cell, node, root) of cells that still hold pairs to compare: not joined, not compared at home, of similar size.

    A large cell is parted by size first. What is still too large becomes blocks, and every two of them share a new cell.
    """
    compared = (F.col("cell") == F.col("node")) | F.col("cell").eqNullSafe(F.col("home"))

    def mixed(rows: DataFrame, *more: Column) -> DataFrame:
        cells = rows.groupBy("cell").agg(
            F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("members"), F.sum("size").alias("shingles"),
            F.min("size").alias("least"), F.max("size").alias("most"), *more,
        )
        alike = (F.col("members") > 2) | (100 * F.col("least") >= percent * F.col("most"))
        return cells.withColumn("blocks", _blocks(F.col("members"), F.col("shingles"))).where((F.col("low") != F.col("high")) & alike)

    cells = mixed(members, F.count_if(~compared).alias("new")).where("new > 0 or blocks > 1").select("cell", "blocks")
    rows = members.join(cells, "cell").select("cell", "node", "root", "size", "blocks")
    level = F.floor(F.log(F.col("size")) / F.log(F.lit(100 / percent)) + 1e-9)
    large = rows.where("blocks > 1").select("node", "root", "size", "cell", F.explode(F.array(level, level + 1)).alias("level"))
    large = large.withColumn("cell", F.xxhash64("cell", "level")).drop("level")
    parts = large.join(mixed(large).select("cell", "blocks"), "cell")
    own, other = F.pmod(F.xxhash64("node"), "blocks").cast("long"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    parts = parts.select("cell", "node", "root", own.alias("own"), other.alias("other"))
    parts = parts.select(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "node", "root")
    return rows.where("blocks = 1").select("cell", "node", "root").union(parts)


def join_cells(members: DataFrame, texts: DataFrame, percent: int = PERCENT, shingle: int = 5) -> DataFrame:
    """(node, root): nodes with equal roots are similar, directly or through others.

    ``members`` (cell, node, size, n) brings together all nodes that may be similar, and ``texts`` (node, text) has what to
    compare. Every node is first joined within its likeliest cell. Most groups are complete then, so only few texts are
    sent to further cells.
    """
    run = _cell_links(percent, shingle)

    def links(rows: DataFrame) -> DataFrame:
        sent = rows.distinct().join(texts, "node").select("cell", "root", "text")
        return stored(sent.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long"), "pairs")

    home, rows = home_cells(members)
    groups = components(links(rows)).withColumnRenamed("root", "old")
    placed = members.join(groups, "node", "left").join(home, "node", "left").withColumn("root", F.coalesce("old", "node")).drop("old")
    more = components(links(open_cells(stored(placed, "placed"), percent)))
    nodes = members.select("node").distinct().join(groups, "node", "left").select("node", F.coalesce("old", "node").alias("old"))
    return nodes.join(more.select(F.col("node").alias("old"), "root"), "old", "left").select("node", F.coalesce("root", "old").alias("root"))


def group_rows(docs: DataFrame, sets: DataFrame, members: DataFrame, percent: int = PERCENT, shingle: int = 5) -> DataFrame:
    """key, doc_id, n_shingles, component_id and ``first`` (doc_id and key of the group's first row) for every row.

    ``sets`` (key, doc_id, node, size) names the shingle set of every row of ``docs``, ``members`` is as in ``join_cells``.
    """
    known = sets.where("node is not null").groupBy("node").agg(F.min("key").alias("key"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
    # One text for each node of a cell; the others are not read again.
    chosen = stored(known.join(members.select("node").distinct(), "node", "left_semi").select("key", "node"), "chosen")
    texts = keyed(docs).select("key", "text").join(bounded_broadcast(chosen), "key").select("node", "text").dropDuplicates(["node"])
    groups = join_cells(members, stored(texts, "texts"), percent, shingle)
    named = known.join(groups, "node", "left").select("node", "first", F.coalesce("root", "node").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first").alias("first"))
    of_node = named.select("node", "root").join(smallest, "root").select("node", F.struct("first.doc_id", "first.key").alias("first"))
    alone = F.struct("doc_id", "key")
    return sets.join(of_node, "node", "left").select(
        "key", "doc_id", F.col("size").alias("n_shingles"), F.coalesce("first.doc_id", "doc_id").alias("component_id"), F.coalesce("first", alone).alias("first")
    )


def similar_rows(docs: DataFrame) -> DataFrame:
    """The groups of ``similar_documents`` with the key of every row and of the first row of its group."""
    sets = stored(document_sets(docs, frequent_shingles(docs)), "sets")
    return group_rows(docs, sets, stored(cells(sets), "cells"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs``.

    ``component_id`` is the smallest doc_id among all documents that a document is linked with, directly or through
    others. Null, empty and blank texts have no shingles and are linked with nothing. Rows that repeat a doc_id each
    get their own row; a null doc_id takes part but never names a group that has other ids.
    """
    return similar_rows(docs).select("doc_id", "n_shingles", "component_id")


def bounded_broadcast(rows: DataFrame, most: int = 2_000_000) -> DataFrame:
    """A hint to broadcast a table of one or two longs if it has at most ``most`` rows; else Spark joins by shuffling."""
    return F.broadcast(rows) if rows.count() <= most else rows
