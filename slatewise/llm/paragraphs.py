"""Near-duplicate paragraphs: MinHash bands find candidates, exact Jaccard confirms them, components cluster them.

Passages that repeat inside longer lines, or across lines that are broken otherwise, are found in a second way: every text
is cut into pieces of about ten words at borders set by its words alone, so a passage is cut alike wherever it stands.
Neighbouring pieces that other documents hold as well are joined again, and long enough ones are reported too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slatewise.llm import textblocks as tb
from slatewise.llm.components import components
from slatewise.llm.lines import NOT_NEWLINE
from slatewise.llm.similarity import PERCENT, join_cells, keyed, node_names
from slatewise.llm.storage import stored

MIN_WORDS = 20
ROWS_PER_BAND = 3
RECALL = 0.999
# A border stands before the word pair with the smallest fingerprint of all within this many words.
PIECE_REACH = 4


def tune_bands(similarity: float = PERCENT / 100, recall: float = RECALL, rows: int = ROWS_PER_BAND) -> int:
    """Fewest bands of ``rows`` minima in which two paragraphs of that similarity meet with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def paragraph_starts(words: np.ndarray, owner: np.ndarray, names: np.ndarray, min_words: int) -> np.ndarray:
    """Mark the lines that start a paragraph, by the words, the text and the fingerprint of each line.

    A line with ``min_words`` words is a paragraph. Shorter neighbours are joined, and parted again before each line that
    has the smallest fingerprint of all within ``min_words`` words. So a passage is parted alike wherever it stands, and
    no part has fewer words, unless all the short lines between two long ones have fewer.
    """
    count = len(words)
    long = words >= min_words
    opens = np.ones(count, bool)
    opens[1:] = long[1:] | long[:-1] | (owner[1:] != owner[:-1])
    total = np.concatenate([[0], np.cumsum(words)])
    first, stretch = np.flatnonzero(opens), np.cumsum(opens) - 1
    at = total[:-1]
    border = (at - at[first][stretch] >= min_words) & (total[np.append(first[1:], count)][stretch] - at >= min_words) & ~long
    for k in range(1, min(min_words, count)):
        near = at[k:] - at[:-k] < min_words
        border[k:] &= ~(near & (names[:-k] <= names[k:]))
        border[:-k] &= ~(near & (names[k:] < names[:-k]))
    return opens | border


def _paragraphs(block: tb.Block, min_words: int) -> tuple[tb.Block, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The paragraphs with at least ``min_words`` words as texts of their own: also text number, first and last line, words."""
    starts, ends, owner = tb.spans(block, NOT_NEWLINE)
    at = tb.spans(block, tb.SPACE_SEPARATED)[0]
    words = np.searchsorted(at, ends) - np.searchsorted(at, starts)
    starts, ends, owner, words = (x[words > 0] for x in (starts, ends, owner, words))
    breaks = np.concatenate([[0], np.cumsum(block.data == 0x0A)])
    if len(words):
        names = tb.span_hashes(tb.prefix_sums(tb.LOWER_ASCII[block.data]), starts, ends)
        first = np.flatnonzero(paragraph_starts(words, owner, names, min_words))
        last = np.append(first[1:], len(words)) - 1
        words = np.add.reduceat(words, first)
        whole = words >= min_words
        first, last, words = first[whole], last[whole], words[whole]
        line = breaks[starts] - breaks[block.starts[owner]]
        starts, ends, owner, number, until = starts[first], ends[last], owner[first], line[first], line[last]
    else:
        number = until = words
    # What lies between them becomes blank, so that no word crosses into them from a neighbouring text.
    steps = np.zeros(len(block.data) + 1, np.int8)
    steps[starts] += 1
    steps[ends] -= 1
    data = np.where(np.cumsum(steps[:-1]) > 0, block.data, np.uint8(0x0A))
    return tb.Block(0, data, starts, ends), owner, number, until, words


def paragraph_table(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(key, doc_id, paragraph, last_line, words, node, bands): node is the fingerprint of the shingle set, bands those of its minima."""
    bands = tune_bands()
    factors = np.random.default_rng(7).integers(1, 1 << 63, bands * ROWS_PER_BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column(2)):
                parts, owner, number, until, words = _paragraphs(block, min_words)
                if not len(parts):
                    continue
                values, bounds = tb.shingle_sets(parts)
                keys = np.empty((len(parts), bands), np.uint64)
                for band in range(bands):
                    key = np.full(len(parts), band, np.uint64)
                    for factor in factors[band * ROWS_PER_BAND : (band + 1) * ROWS_PER_BAND]:
                        key = tb.mix(key + np.minimum.reduceat(values * factor, bounds[:-1]))
                    keys[:, band] = key
                yield pa.RecordBatch.from_arrays(
                    [
                        *(column.take(pa.array(owner + block.first)) for column in batch.columns[:2]),
                        pa.array(number),
                        pa.array(until),
                        pa.array(words),
                        pa.array(node_names(values, bounds)),
                        tb.list_array(pa.array(keys.ravel().view(np.int64)), np.arange(len(parts) + 1) * bands),
                    ],
                    ["key", "doc_id", "paragraph", "last_line", "words", "node", "bands"],
                )

    return keyed(docs).mapInArrow(run, "key long, doc_id long, paragraph long, last_line long, words long, node long, bands array<long>")


def paragraph_texts(docs: DataFrame, nodes: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(node, text) of the paragraphs whose node is among ``nodes`` (key, node)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            wanted = batch.column(1).to_pylist()
            for block in tb.blocks(batch.column(0)):
                parts = _paragraphs(block, min_words)[0]
                if not len(parts):
                    continue
                names = node_names(*tb.shingle_sets(parts))
                needed = set().union(*wanted[block.first : block.first + len(block)]) - seen
                keep = [i for i, node in enumerate(names.tolist()) if node in needed and not (node in seen or seen.add(node))]
                texts = [parts.data[parts.starts[i] : parts.ends[i]].tobytes() for i in keep]
                yield pa.RecordBatch.from_arrays([pa.array(names[keep]), pa.array(texts, pa.binary())], ["node", "text"])

    homes = nodes.groupBy("key").agg(F.collect_set("node").alias("nodes"))
    return keyed(docs).join(homes, "key").select("text", "nodes").mapInArrow(run, "node long, text binary").dropDuplicates(["node"])


def near_paragraphs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The rows of ``repeated_paragraphs`` that are whole paragraphs."""
    table = stored(paragraph_table(docs, min_words), "paragraphs")
    nodes = table.groupBy("node").agg(F.min(F.struct("doc_id", "paragraph")).alias("first"), F.min("key").alias("key"))
    bands = table.dropDuplicates(["node"]).select("node", F.col("words").alias("size"), F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("cell"), F.max("node").alias("last")).where("cell <> last")
    # Bands that bring together around the same smallest node make one cell.
    met = bands.join(shared.select("band", "cell"), "band").groupBy("cell", "node", "size").agg(F.count("*").alias("n"))
    members = stored(met, "cells")
    wanted = nodes.join(members.select("node").distinct(), "node", "left_semi").select("key", "node")
    groups = join_cells(members, stored(paragraph_texts(docs, wanted, min_words), "texts"))
    named = nodes.join(groups, "node", "left").select("node", "first", F.coalesce("root", "node").alias("cluster"))
    kept = named.groupBy("cluster").agg(F.min("first").alias("kept"))
    return (
        table.select("doc_id", "paragraph", "last_line", "words", "node")
        .distinct()
        .join(named.select("node", "cluster").join(kept, "cluster"), "node")
        .where(~F.struct("doc_id", "paragraph").eqNullSafe(F.col("kept")))
        .select("doc_id", "paragraph", "words", "cluster", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.paragraph").alias("kept_paragraph"), "last_line")
    )


def piece_starts(names: np.ndarray, owner: np.ndarray, reach: int = PIECE_REACH) -> np.ndarray:
    """Mark the words that start a piece, by the fingerprint of the pair each word opens and by its text."""
    border = np.ones(len(names), bool)
    for k in range(1, min(reach + 1, len(names))):
        near = owner[k:] == owner[:-k]
        border[k:] &= ~(near & (names[:-k] <= names[k:]))
        border[:-k] &= ~(near & (names[k:] < names[:-k]))
    border[1:] |= owner[1:] != owner[:-1]
    border[:1] = True
    return border


def piece_table(docs: DataFrame) -> DataFrame:
    """(key, doc_id, piece, words, line, last_line, name): the pieces of every text in order; equal names mean equal words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column(2)):
                starts, ends, owner = tb.spans(block, tb.SPACE_SEPARATED)
                if not len(owner):
                    continue
                words = tb.span_hashes(tb.prefix_sums(tb.LOWER_ASCII[block.data]), starts, ends)
                sums, down = tb.value_sums(words)
                at = np.arange(len(words))
                pairs = tb.mix((sums[np.minimum(at + 2, len(words))] - sums[at]) * down[at])
                first = np.flatnonzero(piece_starts(pairs, owner))
                stop = np.append(first[1:], len(words))
                names = tb.mix((sums[stop] - sums[first]) * down[first])
                text = owner[first]
                breaks = np.concatenate([[0], np.cumsum(block.data == 0x0A)])
                line = lambda word: pa.array((breaks[starts[word]] - breaks[block.starts[text]]).astype(np.int32))
                number = np.arange(len(first)) - np.searchsorted(text, text)
                rows = pa.array(text + block.first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(rows), batch.column(1).take(rows), pa.array(number.astype(np.int32)),
                        pa.array((stop - first).astype(np.int32)), line(first), line(stop - 1), pa.array(names.view(np.int64)),
                    ],
                    ["key", "doc_id", "piece", "words", "line", "last_line", "name"],
                )

    return keyed(docs).mapInArrow(run, "key long, doc_id long, piece int, words int, line int, last_line int, name long")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Rows like those of ``repeated_paragraphs`` for passages of at least ``min_words`` words that an earlier document holds."""
    pieces = stored(piece_table(docs), "pieces")
    place = F.struct("doc_id", "key", "line")
    first = pieces.groupBy("name").agg(F.min(place).alias("first"), F.min("key").alias("low"), F.max("key").alias("high"))
    first = first.where("low <> high").select("name", "first")
    later = pieces.join(first, "name").where(F.col("key") != F.col("first.key")).dropDuplicates(["key", "piece"])
    # Pieces with consecutive numbers share the difference to their rank.
    stretch = later.withColumn("stretch", F.col("piece") - F.row_number().over(Window.partitionBy("key").orderBy("piece")))
    joined = stretch.groupBy("key", "doc_id", "stretch").agg(
        F.min("line").cast("long").alias("paragraph"), F.sum("words").alias("words"), F.min_by(F.struct("name", "first"), "piece").alias("kept"),
        F.max("last_line").cast("long").alias("last_line"),
    )
    return joined.where(F.col("words") >= min_words).select(
        "doc_id", "paragraph", "words", F.col("kept.name").alias("cluster"), F.col("kept.first.doc_id").alias("kept_doc_id"),
        F.col("kept.first.line").cast("long").alias("kept_paragraph"), "last_line",
    )


def repeated_paragraphs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row for each paragraph or passage to remove: its place, its cluster and the copy that is kept.

    Paragraphs are lines of at least ``min_words`` words, or several shorter lines that have as many together; they are
    named by their first line and reach to ``last_line``. Those whose shingle sets are similar, directly or through
    others, form a cluster; its first paragraph by (doc_id, paragraph) is kept. Passages are repeated word for word; those
    within the lines of a reported paragraph are left out. Documents without either, null and empty texts give no row.
    Rows that repeat a doc_id and its text count as one document.
    """
    whole = stored(near_paragraphs(docs, min_words), "whole")
    parts = repeated_passages(docs, min_words)
    inside = parts["doc_id"].eqNullSafe(whole["doc_id"]) & (whole["paragraph"] <= parts["paragraph"]) & (parts["last_line"] <= whole["last_line"])
    return whole.unionByName(parts.join(whole, inside, "left_anti"))
