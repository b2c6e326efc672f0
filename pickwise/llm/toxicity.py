"""Toxic documents and the sentences that make them so, learned from document labels.

Multiple-instance learning: a document is toxic if any of its sentences is. Each
sentence gets a probability from its words and word beginnings; a noisy-or over the
sentences gives that of the document, and its gradient trains the sentence scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from pickwise.llm.shingles import NOT_ALPHANUMERIC, Words, word_blocks

# Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 12_000

# A feature is a word (None) or its first bytes; those most telling of a label are used.
PREFIXES = (None, 4, 5, 7)
FEATURES = 2_000
LEAST_DOCUMENTS = 5
STEPS = 300

_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?\n"))

RESULT = "struct<score: double, sentences: array<struct<start: int, end: int, score: double>>>"


class ToxicityModel(NamedTuple):
    """Sorted feature hashes, their weights, and the logit of a sentence without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def word_weights(self, words: Words) -> np.ndarray:
        """The summed weights of each word's features."""
        total = np.zeros(len(words.starts))
        for hashes in _features(words):
            at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
            total += np.where(self.features[at] == hashes, self.weights[at], 0.0)
        return total


def _features(words: Words) -> Iterator[np.ndarray]:
    for kind, prefix in enumerate(PREFIXES):
        yield words.hashes(prefix) + np.uint64(kind)


def _sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where the sentences of a block start (its end comes last), and the sentence of each word."""
    ends = np.flatnonzero(_ENDS_SENTENCE[words.data]) + 1
    starts = np.union1d(words.rows_at, ends)
    return starts, np.searchsorted(starts, words.starts, "right") - 1


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0.0, x)


def _fit(batches: Iterator[pa.RecordBatch]) -> ToxicityModel:
    """Choose features by how unevenly labels have them, then climb the noisy-or likelihood."""
    labels, found, sentences, docs_of, n_sentences, n_docs = [], [[] for _ in PREFIXES], [], [], 0, 0
    for batch in batches:
        labels.append(batch["label"].to_numpy())
        for words in word_blocks(batch["text"], NOT_ALPHANUMERIC):
            starts, sentence = _sentences(words)
            for kind, hashes in enumerate(_features(words)):
                found[kind].append(hashes)
            sentences.append((sentence + n_sentences).astype(np.int32))
            docs_of.append(np.searchsorted(words.rows_at, starts[:-1], "right") - 1 + n_docs)
            n_sentences += len(starts) - 1
            n_docs += len(words.rows_at) - 1
    label = np.concatenate(labels) if labels else np.zeros(0)
    if label.min(initial=1.0) == label.max(initial=0.0) or not len(label):
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), 10.0 if label.any() else -10.0)
    doc, sentence = np.concatenate(docs_of), np.concatenate(sentences)
    rate, candidates = label.mean(), []
    # One kind of feature at a time is in memory, and of each only the most telling ones stay.
    for kind in range(len(PREFIXES)):
        hashes = np.concatenate(found[kind])
        found[kind] = []
        names, feature = np.unique(hashes, return_inverse=True)
        del hashes
        seen = np.unique(feature * n_docs + doc[sentence])
        of, toxic = seen // n_docs, label[seen % n_docs] > 0
        with_it, with_label = np.bincount(of, minlength=len(names)), np.bincount(of, toxic, len(names))
        surprise = np.abs(with_label - rate * with_it) / np.sqrt(rate * (1 - rate) * np.maximum(with_it, 1))
        best = np.argsort(np.where(with_it >= LEAST_DOCUMENTS, -surprise, 0.0), kind="stable")[:FEATURES]
        place = np.full(len(names), -1, np.int32)
        place[best] = np.arange(len(best))
        at = place[feature]
        candidates.append((names[best], np.where(with_it[best] >= LEAST_DOCUMENTS, surprise[best], 0.0), at[at >= 0], sentence[at >= 0]))
        del names, feature, seen, of, toxic, at
    names, surprise = (np.concatenate([x[k] for x in candidates]) for k in (0, 1))
    shifts = np.cumsum([0, *(len(x[0]) for x in candidates[:-1])])
    feature = np.concatenate([x[2] + shift for x, shift in zip(candidates, shifts, strict=True)])
    sentence = np.concatenate([x[3] for x in candidates])
    chosen = np.argsort(-surprise, kind="stable")[:FEATURES]
    chosen = chosen[np.argsort(names[chosen])]
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    used = place[feature] >= 0
    feature, sentence = place[feature[used]], sentence[used]

    # Adam on the mean log-likelihood; the last parameter is the bias.
    values = np.zeros(len(chosen) + 1)
    values[-1] = -5.0
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        logit = values[-1] + np.bincount(sentence, values[feature], n_sentences)
        doubt = np.maximum(np.bincount(doc, _softplus(logit), n_docs), 1e-9)
        slope = np.where(label > 0, -1 / np.expm1(np.minimum(doubt, 50.0)), 1.0)[doc] / (1 + np.exp(-logit))
        gradient = np.append(np.bincount(feature, slope[sentence], len(chosen)), slope.sum()) / n_docs
        gradient[:-1] += 1e-4 * np.sign(values[:-1])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(names[chosen], values[:-1], float(values[-1]))


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learn in one task from ``sample`` (text, label 0.0 or 1.0), whose size the caller bounds.

    With one label or none, all documents score alike.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, weights, bias = _fit(batches)
        yield pa.RecordBatch.from_pydict({"features": [features.tobytes()], "weights": [weights.tobytes()], "bias": [bias]})

    row = sample.repartition(1).mapInArrow(fit, "features binary, weights binary, bias double").first()
    if row is None:  # without any rows there may be no task either
        return _fit(iter(()))
    return ToxicityModel(np.frombuffer(row["features"], np.uint64), np.frombuffer(row["weights"]), row["bias"])


def toxicity(text: Column | str, model: ToxicityModel, least: float = 0.5) -> Column:
    """The toxicity of a whole text, 0 to 1, and its sentences that score ``least`` or more.

    Sentences are given by code points (end exclusive). A null or empty text counts as one
    sentence without words.
    """

    @arrow_udf(RESULT)
    def scored(column: pa.Array) -> pa.Array:
        out = []
        for words in word_blocks(column, NOT_ALPHANUMERIC):
            starts, sentence = _sentences(words)
            logit = model.bias + np.bincount(sentence, model.word_weights(words), max(len(starts) - 1, 0))
            doubt = np.append(0.0, np.cumsum(_softplus(logit)))
            chars = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
            bounds = np.searchsorted(starts, words.rows_at)
            guilty = np.flatnonzero(logit >= np.log(least / (1 - least)))
            for low, high, at in zip(bounds[:-1], bounds[1:], words.rows_at[:-1], strict=True):
                total = doubt[high] - doubt[low] if high > low else _softplus(model.bias)
                own = guilty[np.searchsorted(guilty, low):np.searchsorted(guilty, high)]
                out.append({"score": float(-np.expm1(-total)), "sentences": [
                    {"start": int(chars[starts[k]] - chars[at]), "end": int(chars[starts[k + 1]] - chars[at]),
                     "score": float(1 / (1 + np.exp(-logit[k])))} for k in own]})
        return pa.array(out, pa.struct([("score", pa.float64()), ("sentences", pa.list_(pa.struct(
            [("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))]))

    return scored(text)
