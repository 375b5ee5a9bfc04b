"""Quality rules from repetition coverage: how much of a text lies inside repeated word sequences and lines.

Rolling fingerprints of several n-gram lengths are compared inside each text, whole texts only. The function works on
Arrow batches in blocks of about a megabyte, so memory depends on the longest single text and not on the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.llm import textblocks as tb

# Largest share of a text's word characters that may lie in repeated n-grams of each length, and in repeated lines.
MAX_NGRAM_SHARE = {5: 0.35, 8: 0.30, 13: 0.25}
MAX_LINE_SHARE = 0.30
MIN_WORDS = 20
BASE_WINDOW = 8

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_NOT_NEWLINE = np.ones(256, bool)
_NOT_NEWLINE[0x0A] = False

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, dup_line_chars long, " + ", ".join(f"dup_{n}gram_chars long" for n in MAX_NGRAM_SHARE)
)


def measure(block: tb.Block) -> dict[str, np.ndarray]:
    """The counts of every text of a block."""
    texts = len(block)
    starts, ends, owner = tb.spans(block, tb.SPACE_SEPARATED)
    sums, points = tb.prefix_sums(block.data), tb.code_points(block.data)
    words, chars = tb.span_hashes(sums, starts, ends), points[ends] - points[starts]
    per_text = lambda weights: np.bincount(owner, weights, minlength=texts).astype(np.int64)
    out = {"n_words": np.bincount(owner, minlength=texts), "word_chars": per_text(chars)}
    symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[block.data])])
    out["n_symbols"] = symbols[block.ends] - symbols[block.starts]

    for size in sorted({BASE_WINDOW, *MAX_NGRAM_SHARE}):
        windows = tb.window_hashes(words, size)
        whole = np.flatnonzero(owner[: len(windows)] == owner[size - 1 :]) if len(windows) else np.zeros(0, np.int64)
        flags = np.zeros(len(words), bool)
        flags[whole] = tb.repeated(windows[whole], owner[whole])[0]
        inside = tb.covered(flags, size, len(words))
        if size == BASE_WINDOW:
            out["n_repeat_words"] = per_text(inside)
        if size in MAX_NGRAM_SHARE:
            out[f"dup_{size}gram_chars"] = per_text(chars * inside)

    line_starts, line_ends, line_owner = tb.spans(block, _NOT_NEWLINE)
    first_word = np.searchsorted(starts, line_starts)
    has_word = np.searchsorted(starts, line_ends) > first_word
    line_starts, line_ends, line_owner = line_starts[has_word], line_ends[has_word], line_owner[has_word]
    later = tb.repeated(tb.span_hashes(sums, line_starts, line_ends), line_owner)[1]
    out["n_dup_lines"] = np.bincount(line_owner, later, minlength=texts).astype(np.int64)
    line_chars = np.concatenate([[0], np.cumsum(chars)])
    in_line = line_chars[np.searchsorted(starts, line_ends)] - line_chars[np.searchsorted(starts, line_starts)]
    out["dup_line_chars"] = np.bincount(line_owner, later * in_line, minlength=texts).astype(np.int64)
    return out


def judge(counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Add the two verdicts to the counts."""
    failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])
    repetitive = counts["dup_line_chars"] > MAX_LINE_SHARE * counts["word_chars"]
    for size, share in MAX_NGRAM_SHARE.items():
        repetitive |= counts[f"dup_{size}gram_chars"] > share * counts["word_chars"]
    return counts | {"base_failed": failed, "kept": ~failed & ~repetitive}


def repetition_quality(docs: DataFrame) -> DataFrame:
    """One row per document with its repetition counts and whether it is kept.

    A null text counts as empty and has no words; it fails, as does every text under ``MIN_WORDS`` words. Repeated
    rows each get their own row. Columns besides ``doc_id`` and ``text`` are not used.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        for batch in batches:
            for block in tb.blocks(batch.column(1)):
                counts = judge(measure(block))
                ids = batch.column(0).slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(counts[n]) for n in names[1:])], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)
