"""Near-duplicate documents by min-max hashing.

A permutation of the hash values gives a set's smallest and its largest shingle. Two sets share either with a
probability equal to their Jaccard similarity, so each permutation yields two values for the price of one, and their
common estimate varies less than that of two separate ones. Bands of such values bring similar documents together.
Whether two of them are linked is then decided on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.llm import textblocks as tb
from slatewise.llm.similarity import group_rows, keyed, node_names
from slatewise.llm.storage import stored

PERCENT = 80
SHINGLE = 2
ROWS_PER_BAND = 4
# Largest probability that two sets with exactly the needed similarity share no band.
MISS = 1e-9


def band_count(percent: int = PERCENT, miss: float = MISS, rows: int = ROWS_PER_BAND) -> int:
    """An even number of bands: half of them hold minima, the others the maxima of the same permutations."""
    return 2 * math.ceil(math.log(miss) / math.log(1 - (percent / 100) ** rows) / 2)


def signature_bands(values: np.ndarray, bounds: np.ndarray, bands: int, rows: int = ROWS_PER_BAND) -> np.ndarray:
    """One key for each set and band; set i is ``values[bounds[i]:bounds[i + 1]]`` and not empty."""
    keys = np.empty((len(bounds) - 1, bands), np.uint64)
    factors = np.random.default_rng(12).integers(1, 1 << 63, (bands // 2, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for band in range(bands // 2):
        low, high = (np.full(len(keys), 2 * band + k, np.uint64) for k in (0, 1))
        for factor in factors[band]:
            permuted = values * factor
            permuted ^= permuted >> np.uint64(32)
            low = tb.mix(low + np.minimum.reduceat(permuted, bounds[:-1]))
            high = tb.mix(high + np.maximum.reduceat(permuted, bounds[:-1]))
        keys[:, 2 * band], keys[:, 2 * band + 1] = low, high
    return keys


def signatures(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """(key, doc_id, node, size, bands) of every row; node names the shingle set and is null without words.

    A task gives the bands of equal sets once.
    """
    bands = band_count(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for block in tb.blocks(batch.column(2)):
                values, bounds = tb.shingle_sets(block, shingle)
                nodes, sizes = node_names(values, bounds), np.diff(bounds)
                new = np.array([size > 0 and not (node in seen or seen.add(node)) for node, size in zip(nodes.tolist(), sizes.tolist())], bool)
                keys = signature_bands(values[np.repeat(new, sizes)], np.concatenate([[0], np.cumsum(sizes[new])]), bands)
                held = np.concatenate([[0], np.cumsum(new * bands)])
                yield pa.RecordBatch.from_arrays(
                    [
                        *(column.slice(block.first, len(block)) for column in batch.columns[:2]),
                        pa.array(nodes, mask=sizes == 0),
                        pa.array(sizes),
                        tb.list_array(pa.array(keys.ravel().view(np.int64)), held),
                    ],
                    ["key", "doc_id", "node", "size", "bands"],
                )

    return keyed(docs).mapInArrow(run, "key long, doc_id long, node long, size long, bands array<long>")


def band_cells(sets: DataFrame) -> DataFrame:
    """(cell, node, size, n): nodes that share a band share a cell, named after the smallest of them; n counts the bands."""
    bands = sets.select("node", "size", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("cell"), F.max("node").alias("last")).where("cell <> last")
    met = bands.join(shared.select("band", "cell"), "band")
    # Several tasks may have given the bands of one set.
    return met.groupBy("cell", "node", "size").agg(F.count_distinct("band").alias("n"))


def near_copies(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    Two documents are linked if ``percent`` of all their shingles are common to both. ``component_id`` is the smallest
    doc_id that a document is linked with, directly or through others, and the document with that id is kept. Null, empty
    and blank texts have no shingles, are linked with nothing and are kept. Rows that repeat a doc_id each get their own
    row; a null doc_id takes part but never names a group that has other ids.
    """
    sets = stored(signatures(docs, percent, shingle), "signatures")
    rows = group_rows(docs, sets, stored(band_cells(sets), "cells"), percent, shingle)
    return rows.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
