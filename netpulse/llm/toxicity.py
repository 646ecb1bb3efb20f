"""Toxicity by a classifier chain over labelled categories.

The categories are predicted one after another.  The model of a category reads
the words and word stems of a document and the probabilities of all earlier categories.  For
training, those probabilities come from models that did not see the document
(out-of-fold), so that a later model learns from them as they will be when it
is used.  All models are linear and are fitted here, on at most
`max_training_rows` labelled documents chosen by a hash of their id.

Null text is a text without words.  Labelled rows with a null label, or whose
document does not exist, are not used; repeated label rows count once, with
their largest labels.  Without a label of both kinds for a category, its
probability is the share of that label (0 without any row).  Repeated documents
get equal scores.  `score` reads the key and the text only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.llm.textcols import slices, words

FEATURES = 1 << 18
FOLDS = 3
STEM_BYTES = 4
#: Fewer documents of the sample than this say nothing about a word.
LEAST_DOCUMENTS = 10
STEPS = 200
SHRINKAGE = 1.5e-3
RATE = 0.3


def word_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words and word stems of each text in a row, and where each text's begin and the last end."""
    whole, stems = words(texts, letters=True), words(texts, letters=True, stem=STEM_BYTES)
    doc = np.repeat(np.arange(len(texts)), np.diff(whole.first)) << 18
    low = np.uint64(FEATURES - 1)
    pairs = np.unique(np.concatenate([doc | (whole.hashes & low).astype(np.int64), doc | (stems.hashes >> np.uint64(20) & low).astype(np.int64)]))
    return pairs & (FEATURES - 1), np.searchsorted(pairs, np.arange(len(texts) + 1) << 18)


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of each run of values between neighbouring positions."""
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[at[1:]] - total[at[:-1]]


class Link:
    """One model of the chain: weights of the words, of earlier probabilities, and a constant."""

    def __init__(self, features: np.ndarray, at: np.ndarray, earlier: np.ndarray, labels: np.ndarray):
        """Logistic regression by adaptive steps that shrink weights of no use to zero."""
        n, share = len(labels), labels.mean() if len(labels) else 0.0
        self.words = np.zeros(FEATURES)
        self.earlier = np.zeros(earlier.shape[1])
        self.constant = float(np.log(max(share, 1e-9) / max(1 - share, 1e-9)))
        if not 0 < share < 1:
            return
        doc = np.repeat(np.arange(n), np.diff(at))
        useful = np.bincount(features, minlength=FEATURES)[features] >= LEAST_DOCUMENTS
        features, doc = features[useful], doc[useful]
        at = np.searchsorted(doc, np.arange(n + 1))
        seen, column = np.unique(features, return_inverse=True)
        weights, squares = np.zeros(len(seen)), np.full(len(seen), 1e-8)
        dense, dense_squares = np.zeros(earlier.shape[1] + 1), np.full(earlier.shape[1] + 1, 1e-8)
        dense[-1] = self.constant
        inputs = np.column_stack([earlier, np.ones(n)])
        for _ in range(STEPS):
            wrong = (1 / (1 + np.exp(-np.clip(_sums(weights[column], at) + inputs @ dense, -30, 30))) - labels) / n
            slope = np.bincount(column, wrong[doc], len(seen))
            squares += slope**2
            rate = RATE / np.sqrt(squares)
            weights -= rate * slope
            weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * SHRINKAGE, 0)
            slope = wrong @ inputs
            dense_squares += slope**2
            dense -= 0.2 * slope / np.sqrt(dense_squares)
        self.words[seen] = weights
        self.earlier, self.constant = dense[:-1], float(dense[-1])

    def probabilities(self, features: np.ndarray, at: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_sums(self.words[features], at) + earlier @ self.earlier + self.constant, -30, 30)))


def fit_chain(features: np.ndarray, at: np.ndarray, labels: np.ndarray, folds: np.ndarray) -> list[Link]:
    """One model per column of `labels`; later ones learn from out-of-fold probabilities of earlier ones."""

    def rows(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(at)
        return features[np.repeat(chosen, sizes)], np.concatenate([[0], np.cumsum(sizes[chosen])])

    links, earlier = [], np.zeros((len(labels), 0))
    for column in range(labels.shape[1]):
        links.append(Link(features, at, earlier, labels[:, column]))
        if column + 1 < labels.shape[1]:
            apart = np.zeros(len(labels))
            for fold in range(FOLDS):
                out = folds == fold
                apart[out] = Link(*rows(~out), earlier[~out], labels[~out, column]).probabilities(*rows(out), earlier[out])
            earlier = np.column_stack([earlier, apart])
    return links


class ToxicityChain:
    """Fitted chain; `score` gives a probability `p_<category>` for each category."""

    def __init__(self, docs: DataFrame, labels: DataFrame, categories: dict[str, Column], key: str = "doc_id", text: str = "text", max_training_rows: int = 8_000):
        """categories: name and 0/1 expression over the columns of `labels`, in the order of the chain."""
        self.names = list(categories)
        known = labels.select(F.col(key).alias("id"), *(value.cast("int").alias(f"y{i}") for i, value in enumerate(categories.values()))).dropna()
        ys = [f"y{i}" for i in range(len(categories))]
        known = known.groupBy("id").agg(*(F.max(y).alias(y) for y in ys))
        chosen = known.orderBy(F.xxhash64("id"), "id").limit(max_training_rows).select("id", F.array(*ys).alias("labels"))
        # The labels sent to every task, and the word sets sent back, are bounded by max_training_rows.
        texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
        rows = sorted(texts.mapInArrow(_training_rows, "id long, labels array<int>, words binary").toLocalIterator())
        sets = [np.frombuffer(row.words, "<i4") for row in rows]
        at = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int64)
        y = np.array([row.labels for row in rows], float).reshape(-1, len(categories))
        self.links = fit_chain(np.concatenate([np.empty(0, np.int64), *sets]).astype(np.int64), at, y, np.array([zlib.crc32(b"%d" % row.id) % FOLDS for row in rows], int))

    def score(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """Key of every document and the probabilities of the categories."""
        sent = docs.sparkSession.sparkContext.broadcast(self.links)

        def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches):
                known = probabilities(sent.value, part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("key"), *map(pa.array, np.ascontiguousarray(known.T))], ["key", *names])

        names = [f"p_{name}" for name in self.names]
        rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
        return rows.mapInArrow(scored, ", ".join(["key long", *(f"{name} double" for name in names)])).withColumnRenamed("key", key)

    def keep(self, docs: DataFrame, category: str, below: float, text: str = "text") -> DataFrame:
        """The documents, with all their columns, whose probability of a category is below a limit."""
        sent, column = docs.sparkSession.sparkContext.broadcast(self.links), self.names.index(category)

        def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, text):
                yield part.filter(pa.array(probabilities(sent.value, part.column(text))[:, column] < below))

        return docs.mapInArrow(kept, docs.schema)


def probabilities(links: list[Link], texts: pa.Array) -> np.ndarray:
    """Probability of each category for each text."""
    features, at = word_sets(texts)
    known = np.zeros((len(texts), 0))
    for link in links:
        known = np.column_stack([known, link.probabilities(features, at, known)])
    return known


def _training_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        features, at = word_sets(part.column("text"))
        packed = [features[a:b].astype("<i4").tobytes() for a, b in zip(at, at[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([part.column("id"), part.column("labels"), pa.array(packed, pa.binary())], ["id", "labels", "words"])
