"""Removal of passages that already stand earlier in the corpus.

Seed and extend. Every window of ``window`` words picks its anchor: the
k-word piece with the smallest hash in it. Equal windows pick equal anchors,
so documents are joined on anchors (about one per nine words) rather than on
every window. The stretch of windows that share an anchor is its context:
where all documents with an anchor agree on the whole context, the repeat
extends over it at once; where they differ, the extension is settled window
by window, both ways from the anchor. Adjoining repeats merge into the
maximal ones when the words they cover are taken out.

Nothing is gathered per anchor: hot passages are reduced by grouped minima
before each shuffle, and only per-document lists of positions are collected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import Words, mix, signed, slices, split_words
from skyledger.session import materialize

_PIECE = 5  # words of an anchor


def _windows(words: Words, window: int) -> np.ndarray:
    """Numbers of the words at which a window of one text starts."""
    last = len(words.hash) - window + 1
    if last <= 0:
        return np.zeros(0, np.int64)
    return np.flatnonzero(words.row[:last] == words.row[window - 1:])


def _contexts(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and number of windows of each anchor's context."""
    at = _windows(words, window)
    if not len(at):
        return np.zeros(0, np.uint64), at, at
    piece = words.ngrams(_PIECE)
    best, reach, width = np.arange(len(piece)), 1, window - _PIECE + 1
    while reach < width:  # leftmost smallest piece of each window, by doubling
        step = min(reach, width - reach)
        left, right = best[:-step], best[step:]
        best = np.where(piece[right] < piece[left], right, left)
        reach += step
    anchor = best[at]
    begin = np.flatnonzero(np.diff(anchor, prepend=-1))
    return piece[anchor[begin]], at[begin], np.diff(begin, append=len(anchor))


def _repeated_within(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows, their hashes, and which of them repeat an earlier one of the same text."""
    at = _windows(words, window)
    hashes = words.sequences(at, at + window)
    _, first = np.unique(hashes ^ mix(words.row[at].astype(np.uint64) + np.uint64(1)), return_index=True)
    again = np.ones(len(at), bool)
    again[first] = False
    return at, hashes, again


def _seed_rows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"])
            anchor, at, n = _contexts(words, window)
            row = words.row[at]
            yield pa.RecordBatch.from_arrays([
                pa.array(signed(anchor)), batch["doc_id"].take(pa.array(row)),
                pa.array((at - words.first[row]).astype(np.int32)), pa.array(n.astype(np.int32)),
                pa.array(signed(words.sequences(at, at + n + window - 1)))],
                ["anchor", "doc_id", "at", "n", "context"])
    return rows


def _ranges(batch: pa.RecordBatch, column: str, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of the ranges listed for each text."""
    lists = batch[column]
    lengths = np.diff(lists.offsets.to_numpy()) if lists.null_count == 0 else \
        np.array([len(x) if x is not None else 0 for x in lists.to_pylist()])
    flat = lists.flatten()
    row = np.repeat(np.arange(len(lists)), lengths)
    return flat.field("at").to_numpy() + words.first[row], flat.field("n").to_numpy()


def _window_rows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"])
            first, n = _ranges(batch, "_open", words)
            edge = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(edge, first, 1)
            np.add.at(edge, first + n, -1)
            at, hashes, again = _repeated_within(words, window)
            use = (np.cumsum(edge)[at] > 0) & ~again
            at, row = at[use], words.row[at[use]]
            yield pa.RecordBatch.from_arrays([
                pa.array(signed(hashes[use])), batch["doc_id"].take(pa.array(row)),
                pa.array((at - words.first[row]).astype(np.int32))], ["window", "doc_id", "at"])
    return rows


def _without(window: int, names: list[str], tidy: bool):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"])
            total = len(words.hash)
            edge = np.zeros(total + 1, np.int64)
            first, n = _ranges(batch, "_repeats", words)
            if batch["_known"].null_count or not batch["_known"].true_count == len(batch):
                ours = batch["_known"].to_numpy(zero_copy_only=False)[words.row[first]] if len(first) else np.zeros(0, bool)
                first, n = first[ours], n[ours]
            at, _, again = _repeated_within(words, window)
            first, n = np.concatenate([first, at[again]]), np.concatenate([n, np.ones(again.sum(), np.int64)])
            np.add.at(edge, first, 1)
            np.add.at(edge, first + n + window - 1, -1)
            keep = np.cumsum(edge)[:total] == 0
            # A kept word takes the white-space byte after it along, unless it is its text's last kept word.
            start, end, row = words.start[keep], words.end[keep], words.row[keep]
            more = np.zeros(len(row), bool)
            more[:-1] = row[1:] == row[:-1]
            taken = np.zeros(len(words.data) + 1, np.int8)
            taken[start] += 1
            np.subtract.at(taken, end + more, 1)
            taken = np.cumsum(taken[:-1], dtype=np.int8).astype(bool)
            data = words.data.copy()
            data[end[more]] = 32
            offsets = np.concatenate([[0], np.cumsum(taken)])[words.offsets]
            text = pa.LargeStringArray.from_buffers(
                len(batch), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[taken])).cast(pa.string())
            n_words = np.diff(words.first)
            kept = np.bincount(row, minlength=len(batch))
            if not tidy:
                text = pc.if_else(pa.array(kept == n_words), pc.fill_null(batch["text"], ""), text)
            new = {"text": text, "n_words": pa.array(n_words), "n_removed": pa.array(n_words - kept)}
            yield pa.RecordBatch.from_arrays([new[c] if c in new else batch[c] for c in names], names)
    return rows


def remove_repeats(docs: DataFrame, window: int = 20, tidy: bool = True) -> DataFrame:
    """Remove every word covered by a window of words that starts earlier.

    A window is ``window`` consecutive words (runs of bytes other than ASCII
    white space) of one document; earlier means a smaller ``doc_id``, or the
    same document and an earlier start. Windows are judged on the input, so a
    passage stays once, at its first place.

    ``docs`` needs ``doc_id`` (long) and ``text``. Returns its columns with
    ``text`` holding the kept words joined by single spaces, and the longs
    ``n_words`` and ``n_removed`` (input columns of those names are replaced).
    Without ``tidy``, a text that loses no word stays exactly as it is.
    A null or empty text becomes an empty one. A row without ``doc_id`` is
    compared with itself only. Rows that share a ``doc_id`` count as one
    document for order, and none removes the other's words. An empty table
    gives an empty result.
    """
    if window < _PIECE:
        raise ValueError(f"window must be {_PIECE} words at least")
    docs = docs.drop("n_words", "n_removed")
    seeds = docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        _seed_rows(window), "anchor long, doc_id long, at int, n int, context long")
    # Written first, so that the join below can split an anchor that very many documents have.
    shared = materialize(seeds.groupBy("anchor").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
        F.min("context").alias("low"), F.max("context").alias("high")).where("first < last").select(
        "anchor", "first", (F.col("low") == F.col("high")).alias("agreed")))
    found = seeds.join(shared, "anchor").where("not agreed or doc_id > first")

    def listed(ranges: DataFrame, name: str) -> DataFrame:
        return ranges.groupBy(F.coalesce("doc_id", F.lit(0)).alias("_key")).agg(
            F.collect_list(F.struct("at", "n")).alias(name))

    # Both joins below take the texts with the same columns and a key that is never null, so that Spark
    # shuffles the texts once and uses them twice. Texts without doc_id have a sign of their own.
    texts = docs.withColumn("_key", F.coalesce("doc_id", F.lit(0))).withColumn("_known", F.col("doc_id").isNotNull())
    whole = found.where("agreed").select("doc_id", "at", "n")
    windows = texts.join(listed(found.where("not agreed"), "_open"), "_key").mapInArrow(
        _window_rows(window), "window long, doc_id long, at int").where("doc_id is not null")
    known = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where(
        "first < last").select("window", "first")
    single = windows.join(known, "window").where("doc_id > first").select("doc_id", "at", F.lit(1).alias("n"))
    repeats = listed(whole.union(single), "_repeats")
    names = [c for c in docs.columns] + ["n_words", "n_removed"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] +
                       ["n_words long", "n_removed long"])
    return texts.join(repeats, "_key", "left").mapInArrow(_without(window, names, tidy), schema)
