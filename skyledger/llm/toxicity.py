"""Toxicity scores from logistic regression over hashed words and word pairs.

A document's features are its distinct words and their stems, adjacent word
pairs and pairs with one word between them (skip-grams), hashed into a fixed
space. The
weights are learned by FTRL-proximal: every coordinate has its own learning
rate, and the L1 term holds coordinates at exactly zero until there is
enough evidence for them. The few weights left are a small table of bounded
size that every scoring task gets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.examples import training_examples
from skyledger.llm.words import mix, slices, split_words

STEM = 6   # bytes of a word that stand for its inflections and compounds
BITS = 20  # features are hashed into 2**BITS coordinates


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and coordinate of each feature of each text, repeats included."""
    words = split_words(column, lower=True, marks=False)
    h, row = words.hash, words.row
    parts = [(row, mix(h)), (row, mix(words.stems(STEM) + np.uint64(1)))]
    for gap in (1, 2):
        if len(h) > gap:
            same = row[gap:] == row[:-gap]
            pair = mix(h[:-gap][same] * np.uint64(2 * gap + 1) + h[gap:][same])
            parts.append((row[gap:][same], pair))
    return (np.concatenate([p[0] for p in parts]),
            (np.concatenate([p[1] for p in parts]) >> np.uint64(64 - BITS)).astype(np.int64))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _learn(alpha: float, beta: float, l1: float, l2: float, passes: int):
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, labels = [], []
        for batch in slices(batches):
            row, at = _features(batch["text"])
            key = np.unique((row << BITS) + at)
            cut = np.searchsorted(key, np.arange(len(batch) + 1) << BITS)
            at = (key & ((1 << BITS) - 1)).astype(np.int32)
            examples += [at[a:b] for a, b in zip(cut, cut[1:])]
            labels.append(batch["label"].to_numpy())
        if not examples:
            return
        labels = np.concatenate(labels)
        z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)  # the last coordinate is the intercept
        order = np.random.default_rng(1)
        for _ in range(passes):
            for i in order.permutation(len(examples)):
                at = np.append(examples[i], 1 << BITS)
                zi, root = z[at], np.sqrt(n[at])
                cut = np.where(at == 1 << BITS, 0.0, l1)
                w = np.where(np.abs(zi) <= cut, 0.0, (np.sign(zi) * cut - zi) / ((beta + root) / alpha + l2))
                g = _sigmoid(w.sum()) - labels[i]
                after = np.sqrt(n[at] + g * g)
                z[at] = zi + g - (after - root) / alpha * w
                n[at] += g * g
        cut = np.full(len(z), l1)
        cut[-1] = 0
        w = np.where(np.abs(z) <= cut, 0.0, (np.sign(z) * cut - z) / ((beta + np.sqrt(n)) / alpha + l2))
        at = np.union1d(np.flatnonzero(w), [1 << BITS])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(w[at])], ["at", "weight"])
    return learn


def learn_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = 20_000, alpha: float = 1.0,
                   beta: float = 1.0, l1: float = 4.0, l2: float = 0.1, passes: int = 2) -> dict[int, float]:
    """Weights by coordinate, learned from at most about ``most`` labelled documents.

    Only rows outside the held-out fold are used (see ``examples``). Without
    any labelled row there are no weights, and every score is 0.5.
    """
    examples = training_examples(docs, labels, label, most)
    return {r["at"]: r["weight"] for r in examples.mapInArrow(
        _learn(alpha, beta, l1, l2, passes), "at long, weight double").toLocalIterator()}


def _score_rows(weights: dict[int, float], names: list[str]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BITS, np.float64)
        for at, w in weights.items():
            if at < len(table):
                table[at] = w
        for batch in slices(batches):
            row, at = _features(batch["text"])
            hit = table[at] != 0
            key = np.unique((row[hit] << BITS) + at[hit])
            total = np.bincount(key >> BITS, table[key & ((1 << BITS) - 1)], len(batch))
            score = pa.array(_sigmoid(total + weights.get(1 << BITS, 0.0)))
            yield pa.RecordBatch.from_arrays([score if c == "score" else batch[c] for c in names], names)
    return rows


def score_toxicity(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """Add ``score`` (0 to 1; higher: more likely toxic) to every row of ``docs``.

    Reads only ``text``, whole. Null and empty texts get the score of a text
    without features. Other columns stay; one named ``score`` is replaced.
    """
    docs = docs.drop("score")
    names = docs.columns + ["score"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + ["score double"])
    return docs.mapInArrow(_score_rows(weights, names), schema)
