"""Text quality from a small convolutional network over raw bytes.

The network reads a document as overlapping chunks that cover all of it.
Learned filters, each over a few neighbouring bytes, run along every chunk;
a filter's strongest response anywhere in the document is kept (max pooling
over positions, then over chunks), and a hidden layer combines the responses
into one probability. Bytes are one-hot, so a filter is a lookup table and
scoring costs a few table reads per position. Each position also shows
whether the text there repeats what stands a few bytes before, which lets
filters see copied words of any length.
"""

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.examples import training_examples
from skyledger.llm.words import slices, utf8

WIDTH, FILTERS, HIDDEN = 6, 32, 16
CHUNK = 4096   # positions a chunk scores at once; the next begins WIDTH - 1 bytes before its end
_LAGS = range(2, 22)
_SYMBOLS = 512  # 256 bytes, without and with a repeat


def _symbols(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bytes, plus 256 where the last six bytes equal those at one fixed distance before."""
    again = np.zeros(len(data), bool)
    for lag in _LAGS:
        same = np.zeros(len(data), np.int8)
        same[lag:] = data[lag:] == data[:-lag]
        run = np.ones(len(data), bool)
        for back in range(6):
            run[back:] &= same[:len(data) - back].astype(bool)
            run[:back] = False
        again |= run
    for back in range(max(_LAGS) + 6):  # nothing reaches back into the text before
        at = offsets[:-1] + back
        again[at[at < np.minimum(offsets[1:], len(data))]] = False
    return data.astype(np.int16) + 256 * again


def _responses(symbols: np.ndarray, filters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strongest response of each filter in one text, and its position."""
    symbols = np.concatenate([symbols, np.zeros(max(0, WIDTH - len(symbols)), np.int16)])
    most, where = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64)
    for begin in range(0, len(symbols) - WIDTH + 1, CHUNK):
        part = symbols[begin:begin + CHUNK + WIDTH - 1]
        n = len(part) - WIDTH + 1
        out = filters[0][part[:n]]
        for j in range(1, WIDTH):
            out += filters[j][part[j:j + n]]
        at = out.argmax(0)
        top = out[at, np.arange(FILTERS)]
        where = np.where(top > most, begin + at, where)
        most = np.maximum(most, top)
    return most, where


def _forward(pooled: np.ndarray, net: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    act = np.tanh(pooled)
    hidden = np.tanh(act @ net["w1"] + net["b1"])
    return act, hidden, 1 / (1 + np.exp(-np.clip(hidden @ net["w2"] + net["b2"], -30, 30)))


def _joined(pooled: np.ndarray, labels: np.ndarray, earlier: dict[float, deque], rng) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Responses, labels and sources of texts that join all of a batch with one label, and some of earlier batches.

    The strongest response of joined texts is that of one of them, so very long
    examples cost nothing to read. The source is the batch's text that a
    response comes from, -1 for an earlier batch.
    """
    rows, kinds, sources = [], np.unique(labels), []
    for label in kinds:
        mine = np.flatnonzero(labels == label)
        now, before = pooled[mine].max(0), earlier[label]
        past = [before[i] for i in rng.permutation(len(before))[:rng.integers(0, len(before) + 1)]]
        most = np.max([now, *past], 0)
        rows.append(most)
        sources.append(np.where(most > now, -1, mine[pooled[mine].argmax(0)]))
        before.append(now)
    return np.array(rows), kinds, np.array(sources)


def _learn(passes: int):
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in slices(batches):
            data, offsets = utf8(batch["text"])
            symbols = _symbols(data, offsets)
            texts += [symbols[a:b].copy() for a, b in zip(offsets, offsets[1:])]
            labels.append(batch["label"].to_numpy())
        if not texts:
            return
        labels, rng = np.concatenate(labels).astype(np.float64), np.random.default_rng(3)
        net = {"filters": rng.normal(0, 0.1, (WIDTH, _SYMBOLS, FILTERS)).astype(np.float32),
               "w1": rng.normal(0, 0.3, (FILTERS, HIDDEN)), "b1": np.zeros(HIDDEN),
               "w2": rng.normal(0, 0.3, HIDDEN), "b2": np.zeros(1)}
        slow = {k: [np.zeros(v.shape, np.float32), np.zeros(v.shape, np.float32)] for k, v in net.items()}
        step, size, earlier = 0, 32, defaultdict(lambda: deque(maxlen=24))
        texts = [np.concatenate([t, np.zeros(max(0, WIDTH - len(t)), np.int16)]) for t in texts]
        for epoch in range(passes):
            order = rng.permutation(len(texts))
            for begin in range(0, len(order), size):
                parts = [texts[i] for i in order[begin:begin + size]]
                most, places = map(np.array, zip(*(_responses(part, net["filters"]) for part in parts)))
                y = labels[order[begin:begin + size]]
                long, kinds, sources = _joined(most, y, earlier, rng)
                act, hidden, p = _forward(np.vstack([most, long]), net)
                out = (p - np.concatenate([y, kinds])) / len(p)
                back = np.outer(out, net["w2"]) * (1 - hidden ** 2)
                into = (back @ net["w1"].T) * (1 - act ** 2)
                for g, source in zip(into[len(parts):], sources):
                    own = np.flatnonzero(source >= 0)
                    into[source[own], own] += g[own]
                grad = {"w2": hidden.T @ out, "b2": out.sum(keepdims=True), "w1": act.T @ back, "b1": back.sum(0),
                        "filters": np.zeros(net["filters"].shape, np.float32)}
                for g, where, part in zip(into, places, parts):
                    for j in range(WIDTH):
                        grad["filters"][j, part[where + j], np.arange(FILTERS)] += g
                step += 1
                rate = 0.01 * (1 - step * size / (passes * len(order) + size)) + 0.0005
                for k, g in grad.items():
                    m, v = slow[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    net[k] -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)).astype(net[k].dtype)
        names = list(net)
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array([net[k].astype(np.float32).tobytes() for k in names])],
                                         ["name", "value"])
    return learn


_SHAPES = {"filters": (WIDTH, _SYMBOLS, FILTERS), "w1": (FILTERS, HIDDEN), "b1": (HIDDEN,), "w2": (HIDDEN,), "b2": (1,)}


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 6_000,
                  passes: int = 6) -> dict[str, bytes]:
    """The network's parameters (a fixed size), learned from about ``most`` labelled documents.

    Only rows outside the held-out fold are used (see ``examples``). Each of
    ``passes`` passes reads them whole, as scoring does, and also as parts of
    far longer texts of one label. Without any labelled row, or in an empty
    table, there are no parameters, and every score is 0.5.
    """
    examples = training_examples(docs, labels, label, most)
    return {r["name"]: bytes(r["value"]) for r in examples.mapInArrow(_learn(passes), "name string, value binary").collect()}


def _score_rows(parameters: dict[str, bytes], names: list[str]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = {k: np.frombuffer(v, np.float32).reshape(_SHAPES[k]) for k, v in parameters.items()}
        for batch in slices(batches):
            score = np.full(len(batch), 0.5)
            if net:
                data, offsets = utf8(batch["text"])
                symbols = _symbols(data, offsets)
                pooled = [_responses(symbols[a:b], net["filters"])[0] for a, b in zip(offsets, offsets[1:])]
                score = _forward(np.array(pooled), net)[2].astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(score) if c == "score" else batch[c] for c in names], names)
    return rows


def score_quality(docs: DataFrame, parameters: dict[str, bytes]) -> DataFrame:
    """Add ``score`` (0 to 1; higher: more likely of good quality) to every row of ``docs``.

    Reads only ``text``, whole. Null and empty texts are scored as a blank.
    Other columns stay; one named ``score`` is replaced.
    """
    docs = docs.drop("score")
    names = docs.columns + ["score"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + ["score double"])
    return docs.mapInArrow(_score_rows(parameters, names), schema)
