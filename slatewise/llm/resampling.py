"""Importance resampling: draw the documents of a corpus that look most like a target set.

Words are hashed into buckets. A bucket's gain is the logarithm of how much likelier it is in the target than in the
corpus; a document's weight is the mean gain of its words. Adding Gumbel noise to the weights turns "take the highest
scores" into a draw without replacement. The limit is found by quickselect: random rows serve as pivots, exact counts of
smaller, equal and larger keys narrow the range until the k-th key is known. Only the winners are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.llm import textblocks as tb
from slatewise.llm.storage import stored
from slatewise.operators.ordering import with_global_index

BUCKETS = 10_000
MIN_WORDS = 20
SEED = 2024
PIVOTS = 15

# Digits, lower-case letters and everything beyond ASCII belong to words.
_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LONG_WORD = 64


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> 1), table >> 1)
    return table


_CRC = _crc_table()


def word_buckets(block: tb.Block, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, text number) of every word of a block, in order: the word's CRC-32 modulo ``buckets``."""
    lowered = tb.Block(block.first, tb.LOWER_ASCII[block.data], block.starts, block.ends)
    starts, ends, owner = tb.spans(lowered, _WORD_BYTES)
    length = ends - starts
    order = np.argsort(-length, kind="stable")
    at, counts = starts[order], np.bincount(np.minimum(length, _LONG_WORD), minlength=_LONG_WORD + 1)
    longer = np.cumsum(counts[::-1])[::-1]
    code = np.full(len(at), 0xFFFFFFFF, np.uint32)
    for k in range(_LONG_WORD):
        own = code[: longer[k + 1]]
        own[:] = _CRC[(own ^ lowered.data[at[: len(own)] + k]) & 0xFF] ^ (own >> np.uint32(8))
    code = ~code
    for i in range(longer[_LONG_WORD]):
        code[i] = zlib.crc32(lowered.data[at[i] : ends[order[i]]])
    out = np.empty(len(code), np.int64)
    out[order] = code % np.uint32(buckets)
    return out, owner


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Number of words of all ``texts`` in each bucket; each task sends its sums once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in tb.blocks(batch.column(0)):
                total += np.bincount(word_buckets(block, buckets)[0], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    rows = texts.select(F.col("text").cast("string")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows.collect():  # at most one row for each bucket
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, one added to every count."""
    of_corpus, of_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    ratio = lambda s, t: (t + 1) * of_corpus / ((s + 1) * of_target)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Noise in thousandths that depends on the id and the seed alone; a null id counts as empty text."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def weighted(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_features, weight): the mean gain of each document's words, rounded down; 0 without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column(1)):
                bucket, owner = word_buckets(block, len(gains))
                count = np.bincount(owner, minlength=len(block))
                total = np.zeros(len(block), np.int64)
                if len(owner):
                    first = np.searchsorted(owner, np.flatnonzero(count))
                    total[count > 0] = np.add.reduceat(gains[bucket], first)
                ids = batch.column(0).slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([ids, pa.array(count), pa.array(total // np.maximum(count, 1))], ["doc_id", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_features long, weight long")


def kth_smallest(rows: DataFrame, keys: list[str], k: int) -> tuple[int, ...] | None:
    """The k-th smallest composite key (k from 1) of ``rows``; ``keys`` are columns of longs, unique together.

    Null if there are fewer rows. Each round draws pivots at random from the rows that are left and counts the rows below
    and at each of them, so n rows take about log(n) / log(``PIVOTS``) rounds.
    """
    key, left, seed = F.array(*keys), rows, 0
    while True:
        seed += 1
        drawn = left.select(*keys).orderBy(F.xxhash64(*keys, F.lit(seed)), *keys).limit(PIVOTS).collect()
        pivots = sorted(tuple(row) for row in drawn)
        if not pivots:
            return None
        literal = {p: F.array(*(F.lit(v).cast("long") for v in p)) for p in pivots}
        sides = [F.count_if(c) for p in pivots for c in (key < literal[p], key == literal[p])]
        counts = left.agg(*(c.alias(f"c{i}") for i, c in enumerate(sides))).first()
        low = high = None
        skipped = 0
        for i, pivot in enumerate(pivots):
            below, equal = counts[2 * i], counts[2 * i + 1]
            if below < k <= below + equal:
                return pivot
            if k <= below:
                high = pivot
                break
            low, skipped = pivot, below + equal
        # The first column is compared by itself as well, so that the table's file statistics can skip parts of it.
        if low is not None:
            left = left.where((F.col(keys[0]) >= low[0]) & (key > literal[low]))
        if high is not None:
            left = left.where((F.col(keys[0]) <= high[0]) & (key < literal[high]))
        k -= skipped


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Every document with its weight and score, and the rank of those drawn: ``percent`` of those with enough words.

    Ranks count from 1 in the order of scores, the highest first; ties go to the smaller doc_id, then to the shorter
    text. The others have no rank. A null text has no words and is never drawn; a null doc_id comes last among ties.
    Repeated rows each count and get their own row. ``target`` needs a column ``text``; if it is empty, the least common
    words weigh most.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = weighted(docs, gains).withColumns(
        {
            "score": F.col("weight") + gumbel_noise(F.col("doc_id"), seed),
            "last": F.coalesce("doc_id", F.lit((1 << 63) - 1)),
            "row": F.monotonically_increasing_id(),
        }
    )
    scored = stored(scored.withColumn("below", -F.col("score")), "scores")
    able = scored.where(F.col("n_features") >= min_words)
    keys, wanted = ["below", "last", "n_features", "row"], percent * able.count() // 100
    limit = kth_smallest(able, keys, wanted) if wanted else None
    columns = ["doc_id", "n_features", "weight", "score"]
    if limit is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = (F.col("n_features") >= min_words) & (F.array(*keys) <= F.array(*(F.lit(v).cast("long") for v in limit)))
    ranked = with_global_index(scored.where(drawn), keys, "position").select(*columns, (F.col("position") + 1).alias("rank"))
    return ranked.unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
