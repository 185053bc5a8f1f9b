"""Judge text quality with a sparse ensemble of readable rules.

Texts are summed up by a few statistics.  Shallow boosted trees over labelled
documents propose conditions on them; every path of a tree is a rule.  A
logistic model with a lasso penalty weighs the rules and drops most.  What is
left is one Spark column expression, so scoring needs no model at run time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.llm.text import LOWER, held_out, text_bytes, unused
from stratum.llm.training import labelled_sample
from stratum.sources.tables import read_table

STATISTICS = (
    "words",  # number of words
    "word_length",  # mean bytes per word
    "upper",  # share of bytes that are A-Z
    "digits",  # share of bytes that are 0-9
    "symbols",  # share of bytes that are ASCII marks other than . and ,
    "stops",  # share of bytes that are . or ,
    "lines",  # line breaks per word
    "distinct",  # share of words that are the first of their kind
    "repeated",  # share of words equal to the word before
    "variety",  # distinct words over the square root of all
)
BYTE_CLASSES = np.zeros((256, 5))
BYTE_CLASSES[65:91, 0] = BYTE_CLASSES[48:58, 1] = 1
BYTE_CLASSES[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,"], 2] = 1
BYTE_CLASSES[[ord("."), ord(",")], 3] = BYTE_CLASSES[10, 4] = 1


def statistics(text: bytes) -> list[float]:
    """The statistics of a whole text; all are 0 for an empty one."""
    words = text.translate(LOWER).split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), len(text)
    upper, digits, symbols, stops, breaks = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ BYTE_CLASSES
    same = sum(map(bytes.__eq__, words, words[1:]))
    kinds = len(set(words))
    return [
        n, size / n, upper / size, digits / size, symbols / size, stops / size, breaks / n,
        kinds / n, same / n, kinds / n**0.5,
    ]


@F.arrow_udf(T.StructType([T.StructField(s, T.DoubleType()) for s in STATISTICS]))
def text_statistics(texts: pa.Array) -> pa.Array:
    table = np.array([statistics(t) for t in text_bytes(texts)], float).reshape(-1, len(STATISTICS))
    return pa.StructArray.from_arrays([pa.array(c) for c in table.T.copy()], list(STATISTICS))


@dataclass(frozen=True)
class Condition:
    """``statistic <= bound``, or ``>`` if ``above``."""

    statistic: int
    bound: float
    above: bool

    def holds(self, table: np.ndarray) -> np.ndarray:
        return (table[:, self.statistic] > self.bound) == self.above

    def column(self, stats: str) -> Column:
        value = F.col(f"{stats}.{STATISTICS[self.statistic]}")
        return value > self.bound if self.above else value <= self.bound


Rule = frozenset[Condition]


def grow(table: np.ndarray, residual: np.ndarray, rows: np.ndarray, depth: int, path: Rule) -> list[tuple[Rule, np.ndarray, float]]:
    """The leaves (rule, rows, mean residual) of a least-squares tree."""
    best = (1e-9, None)
    total, n = residual[rows].sum(), len(rows)
    for statistic in range(table.shape[1]) if depth and n >= 40 else ():
        values = table[rows, statistic]
        order = np.argsort(values, kind="stable")
        ranked, sums = values[order], np.cumsum(residual[rows][order])
        cuts = np.flatnonzero(ranked[1:] > ranked[:-1])
        cuts = cuts[(cuts >= 9) & (cuts < n - 10)]
        if len(cuts):
            left, k = sums[cuts], cuts + 1
            gain = left**2 / k + (total - left) ** 2 / (n - k) - total**2 / n
            at = int(gain.argmax())
            if gain[at] > best[0]:
                cut = cuts[at]
                best = (gain[at], (statistic, float((ranked[cut] + ranked[cut + 1]) / 2)))
    if best[1] is None:
        return [(path, rows, total / max(n, 1))]
    leaves = []
    for above in (False, True):
        condition = Condition(*best[1], above)
        inside = rows[condition.holds(table[rows])]
        leaves += grow(table, residual, inside, depth - 1, path | {condition})
    return leaves


def propose_rules(table: np.ndarray, label: np.ndarray, trees: int, depth: int, seed: int = 7) -> list[Rule]:
    """All distinct paths of boosted trees, each grown on half of the rows."""
    rng, margin, rules = np.random.default_rng(seed), np.zeros(len(label)), {}
    for _ in range(trees):
        residual = label - 1 / (1 + np.exp(-margin))
        some = rng.permutation(len(label))[: max(1, len(label) // 2)]
        for path, _, value in grow(table, residual, np.sort(some), depth, frozenset()):
            inside = np.all([c.holds(table) for c in path] or [np.ones(len(table), bool)], axis=0)
            margin[inside] += 2 * value
            if path:
                rules[path] = None
    return list(rules)


def lasso_logistic(inputs: np.ndarray, label: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Weights of a logistic model with an L1 penalty, by accelerated proximal steps."""
    n, k = inputs.shape
    full = np.column_stack([inputs, np.ones(n)])
    rate = 4 * n / max(np.linalg.norm(full, 2) ** 2, 1e-9)
    weights = ahead = np.zeros(k + 1)
    pace = 1.0
    for _ in range(steps):
        slope = full.T @ (1 / (1 + np.exp(-full @ ahead)) - label) / n
        moved = ahead - rate * slope
        moved[:k] = np.sign(moved[:k]) * np.maximum(np.abs(moved[:k]) - rate * penalty, 0)
        faster = (1 + (1 + 4 * pace**2) ** 0.5) / 2
        ahead = moved + (pace - 1) / faster * (moved - weights)
        weights, pace = moved, faster
    return weights[:k], float(weights[k])


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; :meth:`score` is their logistic sum as a Spark column."""

    rules: tuple[Rule, ...]
    weights: tuple[float, ...]
    start: float

    @classmethod
    def fit(cls, table: np.ndarray, label: np.ndarray, trees: int = 30, depth: int = 3, penalty: float = 1e-3) -> RuleEnsemble:
        if len(set(label.tolist())) < 2:
            # Nothing to tell apart: always the one label seen, or undecided.
            return cls((), (), 0.0 if not len(label) else 4.0 * (2 * float(label[0]) - 1))
        rules = propose_rules(table, label, trees, depth)
        holds = np.column_stack([np.all([c.holds(table) for c in r], axis=0) for r in rules] or [np.zeros(len(label))])
        weights, start = lasso_logistic(holds.astype(float), label, penalty, 400)
        kept = [i for i in range(len(rules)) if abs(weights[i]) > 1e-6]
        return cls(tuple(rules[i] for i in kept), tuple(float(weights[i]) for i in kept), start)

    def score(self, stats: str = "stats") -> Column:
        total = F.lit(self.start)
        for rule, weight in zip(self.rules, self.weights):
            holds = None
            for condition in sorted(rule, key=lambda c: (c.statistic, c.bound, c.above)):
                column = condition.column(stats)
                holds = column if holds is None else holds & column
            total = total + F.when(holds, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def learn_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, limit: int = 12_000) -> RuleEnsemble:
    """Fit the rules on at most ``limit`` labelled training documents."""
    rows = labelled_sample(docs, labels, "quality", folds, limit).select("label", text_statistics("text").alias("s"))
    known = rows.select("label", "s.*").toPandas().sort_values(list(STATISTICS) + ["label"])
    return RuleEnsemble.fit(known[list(STATISTICS)].to_numpy(float), known["label"].to_numpy(float))


def quality_scores(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``quality_score`` from 0 to 1 to documents; null texts score as empty ones.

    Every row keeps its columns; one of that name is replaced.
    """
    kept = [c for c in docs.columns if c != "quality_score"]
    stats = unused(docs, "text_stats")
    scored = docs.select(*kept, text_statistics("text").alias(stats))
    return scored.select(*kept, model.score(stats).alias("quality_score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document, learnt without the held-out third."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn_quality(docs, read_table(spark, tables_dir, "labels"))
    scored = quality_scores(docs, model)
    return scored.select(
        "doc_id",
        held_out("doc_id", 3).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )
