"""Find toxic texts with a small convolutional classifier.

Every word is hashed to a row of an embedding table.  Filters one, two and
three words wide slide over the text, the strongest answer of each filter
counts, and a logistic layer weighs the answers.  All of it is trained in
numpy.  One threshold per language is chosen on documents kept from training;
the language is guessed from the text's own function words, never read from a
column.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.llm.text import LOWER_ALNUM, held_out, text_bytes, word_hashes
from stratum.llm.training import labelled_sample
from stratum.sources.tables import read_table

BITS = 20  # the embedding table has 2^20 rows
DEPTH = 4  # numbers per word
WIDTHS = (1, 2, 3)
FILTERS = 4  # per width
VERDICT = 0.7  # a score from here on means toxic
# Frequent function words by language, to guess a text's language.
FUNCTION_WORDS = {
    "en": "the of and to is that was with for it",
    "de": "der die und das ist nicht mit von den ein",
    "fr": "le et les des est une pour dans que du",
    "es": "el los que y del las por con una para",
}


def word_rows(texts: list[bytes]) -> list[np.ndarray]:
    """The embedding rows of each text's words."""
    return [(w & np.uint64(2**BITS - 1)).astype(np.int32) for w in word_hashes(texts, LOWER_ALNUM)]


def language_rows() -> np.ndarray:
    """For each embedding row, the language it is a function word of, from 1, or 0."""
    table = np.zeros(2**BITS, np.uint8)
    for number, rows in enumerate(word_rows([w.encode() for w in FUNCTION_WORDS.values()]), 1):
        table[rows] = number
    return table


def logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class TextNet:
    """Embeddings, filters of each width, the last layer and language thresholds."""

    embedding: np.ndarray  # 2^BITS x DEPTH
    filters: list[np.ndarray]  # width x DEPTH x FILTERS
    weights: np.ndarray
    bias: float
    thresholds: np.ndarray  # by guessed language, 0 for none

    def answers(self, rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest answer of every filter in each text, and where it is.

        ``rows`` holds the words of all texts in turn, each followed by at
        least two blank rows, so no filter sees two texts at once.
        """
        vectors = self.embedding[rows]
        best, places = [], []
        for width, bank in zip(WIDTHS, self.filters):
            out = vectors @ bank[0]
            for step in range(1, width):
                out[:-step] += vectors[step:] @ bank[step]
            top = np.maximum.reduceat(out, starts, axis=0)
            best.append(top)
            places.append(out)
        return np.concatenate(best, axis=1), places

    def margins(self, texts: list[np.ndarray], languages: np.ndarray) -> np.ndarray:
        """Log-odds of each text over its language's threshold."""
        if not texts:
            return np.empty(0)
        rows, starts = joined(texts)
        best, _ = self.answers(rows, starts)
        votes = languages[rows]
        counts = np.stack([np.add.reduceat(votes == k, starts, dtype=np.int64) for k in range(1, len(FUNCTION_WORDS) + 1)], axis=1)
        guess = np.where(counts.max(axis=1) > 0, counts.argmax(axis=1) + 1, 0)
        return np.maximum(best, 0) @ self.weights + self.bias - self.thresholds[guess]


BLANK = 2**BITS  # an extra embedding row that stays zero


def joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    gap = np.full(max(WIDTHS), BLANK, np.int32)
    rows = np.concatenate([part for text in texts for part in (text, gap)])
    sizes = np.array([len(t) + len(gap) for t in texts])
    return rows, np.concatenate(([0], np.cumsum(sizes)[:-1]))


def train(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 6, seed: int = 3) -> TextNet:
    """Fit the net by Adagrad on batches of texts.

    A word's first number starts as its smoothed log-odds of standing in a
    toxic text, the others at random; words never seen stay zero, so they
    cannot add to a score.
    """
    rng = np.random.default_rng(seed)
    seen = np.zeros((2, 2**BITS + 1), np.float32)
    for text, label in zip(texts, labels.astype(int)):
        seen[label, np.unique(text)] += 1
    n = np.maximum(np.bincount(labels.astype(int), minlength=2), 1)
    base = seen.sum(axis=0) / n.sum()
    # Shrunk towards no evidence: as if eight more texts had the usual share.
    odds = np.log((seen[1] + 8 * n[1] / n.sum() + 0.01) / (n[1] / n.sum() * (seen.sum(axis=0) + 8) + 0.01))
    embedding = (rng.normal(0, 0.05, (2**BITS + 1, DEPTH)) * (base > 0)[:, None]).astype(np.float32)
    embedding[:, 0] = np.where(base > 0, odds, 0)
    embedding[BLANK] = 0
    filters = [rng.normal(0, 0.1, (w, DEPTH, FILTERS)).astype(np.float32) for w in WIDTHS]
    for bank in filters:
        bank[:, 0, :] += 1.0 / len(bank) ** 0.5
    net = TextNet(embedding, filters, np.full(len(WIDTHS) * FILTERS, 0.3, np.float32), -2.0, np.zeros(len(FUNCTION_WORDS) + 1))
    squares = {"e": np.full(embedding.shape, 0.1, np.float32), "w": np.full(net.weights.shape, 0.1), "b": 0.1,
               "f": [np.full(f.shape, 0.1) for f in filters]}
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for some in np.array_split(order, max(1, len(order) // 128)):
            rows, starts = joined([texts[i] for i in some])
            best, outs = net.answers(rows, starts)
            active = np.maximum(best, 0)
            error = (logistic(active @ net.weights + net.bias) - labels[some]) / len(some)
            back = error[:, None] * net.weights * (best > 0)
            ends = np.append(starts[1:], len(rows))
            slopes = [np.zeros_like(f) for f in filters]
            at, steps = [], []
            for text in np.flatnonzero(np.abs(error) * len(some) > 0.02):
                for k, (width, out) in enumerate(zip(WIDTHS, outs)):
                    place = starts[text] + out[starts[text] : ends[text]].argmax(axis=0)
                    slope = back[text, k * FILTERS : (k + 1) * FILTERS]
                    for step in range(width):
                        word = rows[np.minimum(place + step, len(rows) - 1)]
                        slopes[k][step] += (net.embedding[word] * slope[:, None]).T
                        at.append(word)
                        steps.append(filters[k][step].T * slope[:, None])
            slope = active.T @ error
            squares["w"] += slope**2
            net.weights -= (0.1 * slope / squares["w"] ** 0.5).astype(np.float32)
            squares["b"] += error.sum() ** 2
            net.bias -= 0.1 * error.sum() / squares["b"] ** 0.5
            for k, bank in enumerate(filters):
                squares["f"][k] += slopes[k] ** 2
                bank -= (0.05 * slopes[k] / squares["f"][k] ** 0.5).astype(np.float32)
            if at:
                words, inverse = np.unique(np.concatenate(at), return_inverse=True)
                sums = np.zeros((len(words), DEPTH), np.float32)
                np.add.at(sums, inverse, np.concatenate(steps))
                sums[words == BLANK] = 0
                squares["e"][words] += sums**2
                net.embedding[words] -= 0.1 * sums / squares["e"][words] ** 0.5
    return net


def calibrate(net: TextNet, texts: list[np.ndarray], labels: np.ndarray, least: int = 20) -> None:
    """Set each language's threshold where most of the given texts are judged right.

    A language with fewer than ``least`` toxic texts takes the threshold of all.
    """
    rows, starts = joined(texts)
    languages = np.append(language_rows(), 0)
    counts = np.stack([np.add.reduceat(languages[rows] == k, starts, dtype=np.int64) for k in range(1, len(FUNCTION_WORDS) + 1)], axis=1)
    guess = np.where(counts.max(axis=1) > 0, counts.argmax(axis=1) + 1, 0)
    margins = net.margins(texts, languages)

    def cut(some: np.ndarray) -> float:
        value, label = np.sort(margins[some]), labels[some][np.argsort(margins[some], kind="stable")]
        right = np.concatenate(([label.sum()], label.sum() + np.cumsum(1 - 2 * label)))
        tops = np.flatnonzero(right == right.max())
        at = tops[len(tops) // 2]
        edges = np.concatenate(([value[0] - 1], value, [value[-1] + 1]))
        return float((edges[at] + edges[at + 1]) / 2)

    everywhere = cut(np.ones(len(labels), bool))
    net.thresholds = np.array([
        cut(guess == k) if labels[guess == k].sum() >= least else everywhere
        for k in range(len(FUNCTION_WORDS) + 1)
    ])


def learn_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, limit: int = 16_000) -> TextNet | None:
    """Train on at most ``limit`` labelled training documents, a fifth of them for the thresholds.

    Without documents of both labels there is nothing to learn: None.
    """

    @F.arrow_udf(T.BinaryType())
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([rows.tobytes() for rows in word_rows(text_bytes(texts))], pa.binary())

    known = labelled_sample(docs, labels, "toxic", folds, limit).select("doc_id", "label", hashed("text").alias("rows"))
    known = sorted(known.collect(), key=lambda r: (r["doc_id"], bytes(r["rows"])))
    texts = [np.frombuffer(r["rows"], np.int32) for r in known]
    label = np.array([r["label"] for r in known], np.float32)
    if len(set(label.tolist())) < 2:
        return None
    apart = np.arange(len(texts)) % 5 == 4
    net = train([t for t, a in zip(texts, apart) if not a], label[~apart])
    if len(set(label[apart].tolist())) == 2:
        calibrate(net, [t for t, a in zip(texts, apart) if a], label[apart])
    return net


def toxicity_scorer(spark: SparkSession, net: TextNet | None, text: str = "text") -> Column:
    """A column from 0 to 1; the language's threshold scores exactly 0.7.

    Null texts score as empty ones.  The net has a fixed size (17 MB) and is
    broadcast.
    """
    if net is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast((net, np.append(language_rows(), 0).astype(np.uint8)))

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        model, languages = shared.value
        margins: list[np.ndarray] = []
        waiting, words = [], 0
        for rows in word_rows(text_bytes(texts)):
            waiting.append(rows)
            words += len(rows)
            if words > 100_000:
                margins.append(model.margins(waiting, languages))
                waiting, words = [], 0
        margins.append(model.margins(waiting, languages))
        return pa.array(logistic(np.concatenate(margins).astype(float) + np.log(VERDICT / (1 - VERDICT))))

    return score(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, learnt without the held-out third."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    net = learn_toxicity(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", toxicity_scorer(spark, net).alias("score"))
    return scored.select(
        "doc_id",
        held_out("doc_id", 3).alias("held_out"),
        "score",
        (F.col("score") >= VERDICT).cast("int").alias("predicted"),
    )
