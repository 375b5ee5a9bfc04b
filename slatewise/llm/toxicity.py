"""Toxicity scores from a weighted finite-state pattern grammar.

A lexicon turns words into symbols (insult, threat, target, negation, report). Small transducers for each of these are
composed into one machine that reads a clause word by word and writes a pattern for every abusive word: whether it is
aimed at someone, negated, or reported speech. The score of a text is a logistic function of its matched patterns.

Word lists for insults are extended, and all pattern weights are fitted, from labelled documents.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of labelled documents that the lexicon and the weights are fitted on.
SAMPLE_ROWS = 20_000
THRESHOLD = 0.7
# Strength of a word from the built-in lists; learnt ones have their log-odds.
STRONG = 6.0

INSULTS = "idiot moron loser scum trash clown stupid pathetic worthless disgusting".split()
THREATS = "kill hurt destroy murder strangle stab".split()
TARGETS = "you your yourself he she him her they them their".split()
NEGATIONS = "not never no nobody neither nor isn't aren't don't wasn't".split()
REPORTS = "said says wrote writes claimed claims quoted quotes reported reports called".split()

CLAUSE_END = re.compile(r"[.,;:!?\n]+")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


@dataclass(frozen=True)
class Transducer:
    """Deterministic: ``moves[state][symbol]`` is (next state, mark to write); state 0 starts, other symbols stay put."""

    moves: tuple[dict[str, tuple[int, str]], ...]

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.moves[state].get(symbol, self.moves[state]["other"])


def scope(opener: str, mark: str, reach: int) -> Transducer:
    """Writes ``mark`` for abusive words up to ``reach`` words behind an ``opener`` in the same clause."""
    closed = {opener: (1, ""), "other": (0, "")}
    within = [
        {opener: (1, ""), "insult": (n, mark), "threat": (n, mark), "other": (n + 1 if n < reach else 0, "")}
        for n in range(1, reach + 1)
    ]
    return Transducer((closed, *within))


def abuse(kind: str) -> Transducer:
    """Writes the kind of an abusive word."""
    return Transducer(({kind: (0, kind), "other": (0, "")},))


def compose(machines: list[Transducer], symbols: tuple[str, ...]) -> list[dict[str, tuple[int, str]]]:
    """The machines run side by side as one machine over their reachable joint states; marks are joined."""
    start = (0,) * len(machines)
    numbers, table, queue = {start: 0}, [], [start]
    for joint in queue:
        row = {}
        for symbol in symbols:
            steps = [m.step(s, symbol) for m, s in zip(machines, joint)]
            after = tuple(s for s, _ in steps)
            if after not in numbers:
                numbers[after] = len(numbers)
                queue.append(after)
            row[symbol] = (numbers[after], "+".join(mark for _, mark in steps if mark))
        table.append(row)
    return table


SYMBOLS = ("insult", "threat", "target", "negation", "report", "other")
GRAMMAR = compose(
    [
        abuse("insult"),
        abuse("threat"),
        scope("target", "aimed", 6),
        scope("negation", "negated", 3),
        scope("report", "reported", 12),
    ],
    SYMBOLS,
)
PATTERNS = [
    "+".join(p for p in (kind, *marks) if p)
    for kind in ("insult", "threat")
    for marks in itertools.product(("", "aimed"), ("", "negated"), ("", "reported"))
]


@dataclass
class ToxicityModel:
    """Insult stems with their strength (a word is an insult if it starts with one) and the weight of each pattern."""

    stems: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS, STRONG))
    bias: float = -3.0
    weights: list[float] = field(
        default_factory=lambda: [0.8 if "negated" in p or "reported" in p else 2.5 for p in PATTERNS]
    )

    def __post_init__(self) -> None:
        words = "|".join(map(re.escape, sorted({*self.stems, *THREATS}, key=len, reverse=True)))
        self._trigger = re.compile(rf"(?<![^\W\d_])(?:{words})")
        self._insult = re.compile("|".join(map(re.escape, sorted(self.stems, key=len, reverse=True))))
        self._symbols = {
            word: symbol
            for symbol, group in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS))
            for word in group
        }

    def patterns(self, text: str | None) -> list[float]:
        """How strongly each pattern occurs: the logarithm of one plus the summed strength of its matches."""
        lowered = (text or "").lower()
        found = dict.fromkeys(PATTERNS, 0.0)
        if self._trigger.search(lowered):
            for clause in CLAUSE_END.split(lowered):
                if self._trigger.search(clause):
                    state = 0
                    for word in WORD.findall(clause):
                        insult = self._insult.match(word)
                        state, mark = GRAMMAR[state]["insult" if insult else self._symbols.get(word, "other")]
                        if mark:
                            found[mark] += self.stems[insult[0]] if insult else STRONG
        return [math.log1p(found[p]) for p in PATTERNS]

    def score(self, text: str | None) -> float:
        total = self.bias + sum(w * x for w, x in zip(self.weights, self.patterns(text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each beginning of a word: the number of toxic and of other documents that have it."""
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = set(WORD.findall((text or "").lower()))
            stems = {word[:size] for word in words for size in range(4, min(len(word), 9) + 1)}
            (toxic if label else clean).update(stems)
    kept = list(toxic)  # a stem without toxic documents is never chosen
    yield pa.RecordBatch.from_arrays(
        [pa.array(kept, pa.string()), pa.array([toxic[s] for s in kept], pa.int64())], ["stem", "toxic"]
    )
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(clean), pa.string()), pa.array([-n for n in clean.values()], pa.int64())], ["stem", "toxic"]
    )


def insult_stems(rows: DataFrame, toxic_rows: int, clean_rows: int) -> dict[str, float]:
    """Word beginnings that explain the toxic documents, each with its log-odds as weight.

    Candidates stand mostly in toxic documents, too often for chance. They are then chosen one by one, each for the
    toxic documents that no earlier one explains, so words that merely share a document with an insult stay out.
    """
    counts = (
        rows.mapInArrow(_stem_counts, "stem string, toxic long")
        .groupBy("stem")
        .agg(F.sum(F.greatest("toxic", F.lit(0))).alias("toxic"), F.sum(-F.least("toxic", F.lit(0))).alias("clean"))
    )
    # With this many toxic documents a stem is not one of a million that are there by chance.
    needed = max(4, math.ceil(math.log(1e-6) / math.log(toxic_rows / (toxic_rows + clean_rows))))
    found = counts.where((F.col("toxic") >= needed) & (F.col("clean") <= F.col("toxic")))
    seen = {row.stem: (row.toxic, row.clean) for row in found.toLocalIterator()}

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = (set(WORD.findall((text or "").lower())) for text in batch.column(0).to_pylist())
            stems = [sorted({w[:n] for w in own for n in range(4, min(len(w), 9) + 1)} & seen.keys()) for own in words]
            yield pa.RecordBatch.from_arrays([pa.array(stems, pa.list_(pa.string()))], ["stems"])

    holders: dict[str, set[int]] = {stem: set() for stem in seen}
    toxic = rows.where("toxic = 1").select("text").mapInArrow(present, "stems array<string>")
    for number, row in enumerate(toxic.toLocalIterator()):
        for stem in row.stems:
            holders[stem].add(number)
    chosen: dict[str, float] = {}
    while holders:
        best = max(holders, key=lambda s: (len(holders[s]) - seen[s][1], len(s), s))
        gain = holders.pop(best)
        if len(gain) - seen[best][1] < needed / 2:
            break
        inside, outside = seen[best]
        chosen[best] = math.log((inside + 0.5) / (outside + 0.5) * clean_rows / toxic_rows)
        holders = {stem: left for stem, docs in holders.items() if (left := docs - gain)}
    return chosen


def fit_weights(features: np.ndarray, labels: np.ndarray, penalty: float = 0.05) -> np.ndarray:
    """Logistic regression with a small ridge penalty by Newton steps; the first weight is the bias."""
    x = np.column_stack([np.ones(len(features)), features])
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-3, *[penalty] * features.shape[1]])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def held_out(doc_id: str) -> F.Column:
    """A third of all documents, by a checksum of the id, that no model is fitted on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit the lexicon and the pattern weights on up to ``sample_rows`` labelled documents that are not held out.

    Which ones are taken depends on a hash of the id only. Labels that are null or contradict each other are left out.
    Without labels of both kinds the model keeps its built-in word lists and weights.
    """
    sample = (
        labels.select(F.col("doc_id").cast("long").alias("id"), F.col("toxic").cast("int").alias("toxic"))
        .where(F.col("id").isNotNull() & ~held_out("id"))
        .groupBy("id")
        .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
        .where(F.col("toxic") == F.col("most"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample_rows)
        .select("id", "toxic")
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    # The sample is bounded, so it may be broadcast whatever the size of the tables.
    rows = texts.join(F.broadcast(sample), "id").select("text", "toxic").repartition(16).persist()
    try:
        seen = {row.toxic: row["count"] for row in rows.groupBy("toxic").count().collect()}
        if min(seen.get(0, 0), seen.get(1, 0)) == 0:
            return ToxicityModel()
        learnt = insult_stems(rows, seen[1], seen[0])
        known = [word for word in INSULTS if not word.startswith(tuple(learnt))]
        model = ToxicityModel(stems=learnt | dict.fromkeys(known, STRONG))

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [model.patterns(text) for text in batch.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column(1)], ["x", "toxic"])

        fitted = rows.mapInArrow(measure, "x array<double>, toxic int").toPandas()
    finally:
        rows.unpersist()
    weights = fit_weights(np.array(fitted.x.tolist(), float), fitted.toxic.to_numpy(float))
    return ToxicityModel(stems=model.stems, bias=float(weights[0]), weights=weights[1:].tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, held_out and score (0 to 1) of every row; a null or empty text has no patterns and gets the bias alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores)], ["doc_id", "held_out", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out("doc_id").alias("held_out"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, held_out boolean, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    position = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(text.as_py()) < threshold for text in batch.column(position)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
