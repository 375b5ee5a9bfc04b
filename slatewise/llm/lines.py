"""Removal of repeated line runs with a suffix array over line ids, built by distributed prefix doubling.

Every line is an id, every text a sequence of ids. Round k ranks the suffixes by their first 2^k lines: the rank of a suffix
and that of the one 2^(k-1) lines further on give its next rank. Suffixes with a unique beginning drop out on the way.
Suffixes that share their first n lines are neighbours in that order and form a common-prefix interval, which two
overlapping ranks name for any n. In each interval the first copy stays and the later ones go.

A run must have enough words as a whole. It is enough to look at the shortest such runs, one from each line on and one up
to each line. In a longer repeated run, each line either has enough words from there to the run's end, so the shortest run
from it lies inside; or it has not, so the shortest run up to the end holds it. The longest repeated runs are the unions of
these. As every line has a word, no suffix need be sorted by more lines than a run must have words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slatewise.llm import textblocks as tb
from slatewise.llm.storage import stored

MIN_WORDS = 20
WORD = re.compile(r"[^\x20\x09-\x0D]")

NOT_NEWLINE = np.ones(256, bool)
NOT_NEWLINE[0x0A] = False


def free_name(df: DataFrame, name: str) -> str:
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_key() -> F.Column:
    """Names a row by its id and text; rows alike in both are one document and keep or lose the same lines."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def shortest_runs(words: np.ndarray, owner: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First line and end of the shortest runs with ``min_words`` words from each line on and up to each line.

    ``words`` and ``owner`` are the number of words and the text of each line; a run stays in one text.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    line = np.arange(len(words))
    end = np.maximum(np.searchsorted(total, total[:-1] + min_words), line + 1)
    start = np.minimum(np.searchsorted(total, total[1:] - min_words, "right") - 1, line)
    onward = (end <= len(words)) & (owner[np.minimum(end, len(words)) - 1] == owner)
    upward = (start >= 0) & (owner[np.maximum(start, 0)] == owner)
    runs = np.unique(np.concatenate([np.stack([line, end], 1)[onward], np.stack([start, line + 1], 1)[upward]]), axis=0)
    return runs[:, 0], runs[:, 1]


def line_table(docs: DataFrame) -> DataFrame:
    """(key, doc_id, pos, words, rank) of every line with a word; pos counts such lines, rank is the line's fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column(2)):
                starts, ends, owner = tb.spans(block, NOT_NEWLINE)
                at = tb.spans(block, tb.SPACE_SEPARATED)[0]
                words = np.searchsorted(at, ends) - np.searchsorted(at, starts)
                starts, ends, owner, words = (x[words > 0] for x in (starts, ends, owner, words))
                pos = np.arange(len(owner)) - np.searchsorted(owner, owner)
                lines = tb.span_hashes(tb.prefix_sums(block.data), starts, ends)
                rows = pa.array(owner + block.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(pos), pa.array(words), pa.array(lines.view(np.int64))],
                    ["key", "doc_id", "pos", "words", "rank"],
                )

    rows = docs.select(text_key(), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "key long, doc_id long, pos long, words long, rank long")


def at_several_places(rows: DataFrame, *names: str) -> DataFrame:
    """The values of the columns ``names`` that stand at more than one place (key, pos), and their number of rows n."""
    place = F.xxhash64("key", "pos")
    found = rows.groupBy(*names).agg(F.min(place).alias("low"), F.max(place).alias("high"), F.count("*").alias("n"))
    return found.where("low < high").select(*names, "n")


def suffix_ranks(docs: DataFrame, depth: int) -> DataFrame:
    """(key, doc_id, pos, words, level, rank): the order of all suffixes by their first 2^level lines, at most ``depth``.

    Only suffixes that share these lines with another one are listed; equal ranks mean equal lines.
    """
    lines = stored(line_table(docs), "lines")
    level = stored(lines.join(at_several_places(lines, "rank").drop("n"), "rank").withColumn("level", F.lit(0)), "level")
    levels, size = level, 1
    while 2 * size <= depth:
        ahead = Window.partitionBy("key").orderBy("pos").rangeBetween(size, size)
        pairs = stored(level.withColumn("next", F.first("rank").over(ahead)).where("next is not null"), "pairs")
        # Ranks start as 64-bit fingerprints, far apart, so the number of smaller suffixes in the old group makes a new,
        # ordered rank, and leaves room for those to come.
        smaller = F.sum("n").over(Window.partitionBy("rank").orderBy("next")) - F.col("n")
        ranks = at_several_places(pairs, "rank", "next").withColumn("new", F.col("rank") + smaller).drop("n")
        ranked = pairs.join(ranks, ["rank", "next"]).drop("rank", "next").withColumnRenamed("new", "rank")
        level = stored(ranked.withColumn("level", F.col("level") + 1), "level")
        levels = levels.unionByName(level)
        size *= 2
    return levels


def whole_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join and cut batches sorted by their first column so that the rows of one text stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def interval_table(ranks: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(key, doc_id, pos, size, run): the shortest runs with enough words; ``run`` names their common-prefix interval."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_texts(batches):
            key, level, pos, words, rank = (table.column(name).to_numpy() for name in ("key", "level", "pos", "words", "rank"))
            text = np.cumsum(np.append(False, key[1:] != key[:-1]))
            place = text * (pos.max() + 2) + pos
            # Rows alike in id and text share a key, so a place can come several times.
            lines, rows = np.unique(np.where(level == 0, place, -1), return_index=True)
            lines, rows = lines[lines >= 0], rows[lines >= 0]
            begin, end = shortest_runs(words[rows], np.cumsum(np.diff(lines, prepend=lines[:1]) != 1), min_words)
            size = end - begin
            names, known = np.zeros(len(size), np.uint64), np.zeros(len(size), bool)
            for k in np.unique(level).tolist():
                own = np.flatnonzero((size >> k) == 1)
                places, at = np.unique(place[level == k], return_index=True)
                order = rank[level == k][at].view(np.uint64)
                head, tail = lines[begin[own]], lines[begin[own]] + size[own] - (1 << k)
                i, j = (np.minimum(np.searchsorted(places, x), len(places) - 1) for x in (head, tail))
                known[own] = (places[i] == head) & (places[j] == tail)
                names[own] = tb.mix(tb.mix(order[i] + size[own].astype(np.uint64)) + order[j])
            picked = pa.array(rows[begin[known]])
            columns = [table.column(name).take(picked).combine_chunks() for name in ("key", "doc_id", "pos")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(size[known]), pa.array(names[known].view(np.int64))], ["key", "doc_id", "pos", "size", "run"]
            )

    rows = ranks.select("key", "doc_id", "pos", "words", "level", "rank").repartition("key").sortWithinPartitions("key", "level", "pos")
    return rows.mapInArrow(run, "key long, doc_id long, pos long, size long, run long")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(key, pos, size): runs of lines with at least ``min_words`` words that stand earlier as well.

    Earlier means in a row with a smaller doc_id, or further up in the same text. Every longer repeated run is the union
    of such runs.
    """
    runs = stored(interval_table(suffix_ranks(docs, min_words), min_words), "runs")
    place = F.struct("doc_id", "key", "pos")
    first = runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").select("run", "first")
    return runs.join(first, "run").where(place > F.col("first")).select("key", "pos", "size")


def _keep_lines(text: str, runs: list[dict[str, int]]) -> tuple[str, int]:
    gone = {line for run in runs for line in range(run["pos"], run["pos"] + run["size"])}
    kept, number = [], -1
    for line in text.split("\n"):
        number += bool(WORD.search(line))
        if not (number in gone and WORD.search(line)):
            kept.append(line)
    return "\n".join(kept), len(gone)


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the later copies of repeated line runs, and a last column with the number of lines removed.

    All columns and rows stay; the added one is ``lines_removed`` (or a free name like it). Null and empty texts stay
    as they are. Lines are compared exactly; lines without a word are never removed and don't end a run.
    """
    key, runs, count = free_name(docs, "text_key"), free_name(docs, "line_runs"), free_name(docs, "lines_removed")
    found = repeated_runs(docs, min_words).groupBy(F.col("key").alias(key)).agg(F.collect_set(F.struct("pos", "size")).alias(runs))
    rows = docs.withColumn(key, text_key()).join(found, key, "left").select(*(F.col(f"`{c}`") for c in docs.columns), runs)
    position = docs.columns.index("text")
    schema = T.StructType([*docs.schema.fields, T.StructField(count, T.IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, spans = batch.columns
            texts, removed = [], []
            for text, own in zip(columns[position], spans.to_pylist()):
                new, n = _keep_lines(text.as_py(), own) if own else (text.as_py(), 0)
                texts.append(new)
                removed.append(n)
            columns[position] = pa.array(texts, batch.column(position).type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int32())], [*docs_columns, count])

    docs_columns = docs.columns
    return rows.mapInArrow(run, schema)
