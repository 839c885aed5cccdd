"""Stupid-backoff language-model scores of documents, from the corpus itself.

A word scores how often it follows the words before it, relative to how often
those stand anywhere. The longest n-gram that is known counts, up to
``ORDER`` words; each step to a shorter one costs a factor of ``BACKOFF``, and
the last resort is the word's own frequency. A document's own occurrences
don't count for it, so it is judged by the rest of the corpus.

Every occurrence has to meet its count. To keep that join small, blocks of
documents first reduce their n-grams to distinct ones. The sorted hashes and
counts travel packed, to the part of the count table that holds their length
and hash range; it adds up the counts and sends each block the ones it asked
for. Words and pairs go first. A longer n-gram can stand in another document
only if all its pairs do, so most of the longer ones need not be asked for.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import Words, slices, split_words
from skyledger.session import materialize

ORDER = 5
BACKOFF = 0.4
_BLOCK_ROWS = 2_000   # documents in a block
_PART_ROWS = 4_000    # documents whose n-grams of one length fill one part of the count table


def _grams(words: Words, n: int, live: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the n-grams within texts, and the number of the word that each ends with.

    ``live`` marks the last words of those wanted."""
    if live is not None:
        last = np.flatnonzero(live)
        return words.sequences(last - n + 1, last + 1), last
    last = np.arange(n - 1, len(words.hash))
    within = words.row[last] == words.row[last - n + 1]
    return (words.ngrams(n) if n > 1 else words.hash)[within], last[within]


def _longer(live: np.ndarray) -> np.ndarray:
    """Last words of the n-grams whose two parts, one word shorter, are both marked in ``live``."""
    return live & np.concatenate([[False], live[:-1]])


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes, the lowest byte of all first, after their count and width."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return np.array([len(numbers), width], np.uint64).tobytes() + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    size, width = np.frombuffer(packed, np.uint64, 2).tolist()
    planes = np.frombuffer(pa.decompress(packed[16:], size * width, "zstd"), np.uint8).reshape(width, size)
    numbers = np.zeros((size, 8), np.uint8)
    numbers[:, :width] = planes.T
    return numbers.view(np.uint64)[:, 0]


def _split(table: pa.Table) -> Words:
    """Words of a block's texts, without the texts. They are split slice by slice, as large arrays of bytes are slow."""
    parts = [split_words(s.column("text")) for s in slices(table.select(["text"]).to_batches())]
    parts = parts or [split_words(pa.array([], pa.string()))]
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.first) for p in parts]))]).astype(np.int64)
    none = np.zeros(0, np.int64)
    return Words(none, none, np.repeat(np.arange(len(first) - 1), np.diff(first)), none, none,
                 np.concatenate([p.hash for p in parts]), first)


def _by_key(keys: np.ndarray) -> np.ndarray:
    """Stable argsort of hashes. Plain numbers sort many times faster, so each
    key's place takes its lowest bits; the rare keys that need these are sorted the slow way."""
    bits = np.uint64(len(keys).bit_length())
    places = np.sort(keys >> bits << bits | np.arange(len(keys), dtype=np.uint64))
    by = (places & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    found = keys[by]
    return by if (found[1:] >= found[:-1]).all() else np.argsort(keys, kind="stable")


def _asked(block: int, parts: int, grams: Iterable[tuple[int, np.ndarray]]) -> pa.Table:
    """A block's distinct n-grams and their counts, by part of the count table. ``grams``: lengths and keys."""
    step = (1 << 64) // parts + 1
    starts = np.array([i * step for i in range(parts)], np.uint64)
    rows = []
    for n, found in grams:
        keys, counts = np.unique(found, return_counts=True)
        cut = np.concatenate([[0], np.searchsorted(keys, starts[1:]), [len(keys)]])
        rows += [((n - 1) * parts + i, _pack(np.diff(keys[cut[i]:cut[i + 1]], prepend=starts[i])),
                  _pack(counts[cut[i]:cut[i + 1]])) for i in np.flatnonzero(np.diff(cut))]
    return pa.table({
        "part": pa.array([r[0] for r in rows], pa.int32()), "block": pa.array([block] * len(rows), pa.int64()),
        "keys": pa.array([r[1] for r in rows], pa.binary()), "counts": pa.array([r[2] for r in rows], pa.binary())})


def _count_short(parts: int, order: int):
    def count(docs: pa.Table) -> pa.Table:
        words = _split(docs)
        return _asked(docs["block"][0].as_py(), parts, ((n, _grams(words, n)[0]) for n in range(1, order + 1)))
    return count


def _count_long(parts: int, order: int):
    def count(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        """N-grams of three words and more whose pairs all stand in other documents too."""
        words = _split(docs)
        live = _elsewhere(words, *_grams(words, 2), _totals(pairs))[0] > 0

        def grams():
            ends = live
            for n in range(3, order + 1):
                ends = _longer(ends)
                yield n, _grams(words, n, ends)[0]
        return _asked(docs["block"][0].as_py(), parts, grams())
    return count


def _sum_part(parts: int):
    def add(table: pa.Table) -> pa.Table:
        """Corpus counts of the keys each block asked for, and the corpus's words in this part."""
        keys = [np.cumsum(_unpack(k), dtype=np.uint64) for k in table["keys"].to_pylist()]
        counts = np.concatenate([_unpack(c) for c in table["counts"].to_pylist()])
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(at, counts).astype(np.int64)
        words = int(total.sum()) if table["part"][0].as_py() < parts else 0
        ends = np.cumsum([len(k) for k in keys])
        totals = [_pack(t) for t in np.split(total[at], ends[:-1])]
        return pa.table({"block": table["block"], "part": table["part"], "totals": pa.array(totals, pa.binary()),
                         "words": pa.array([words] * len(keys), pa.int64())})
    return add


def _totals(known: pa.Table) -> np.ndarray:
    """Corpus counts of a block's distinct n-grams, by length and key."""
    return np.concatenate([np.zeros(0, np.int64)] + [
        _unpack(t).view(np.int64) for t in known.sort_by("part")["totals"].to_pylist()])


def _elsewhere(words: Words, keys: np.ndarray, last: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int]:
    """How often the n-gram that ends with each word stands in other documents, and how many distinct ones there are.

    ``counts`` begins with those of the distinct ``keys``, in ascending order."""
    by = _by_key(keys)  # equal keys stay in the order of their documents
    keys, last = keys[by], last[by]
    fresh = np.diff(keys, prepend=~keys[:1]) != 0
    often = np.diff(np.flatnonzero(fresh | (np.diff(words.row[last], prepend=-1) != 0)), append=len(keys))
    # Occurrences in the document itself are taken off.
    rest = np.zeros(len(words.hash), np.int64)
    rest[last] = counts[np.cumsum(fresh) - 1] - np.repeat(often, often)
    return rest, np.count_nonzero(fresh)


def _word_scores(words: Words, counts: np.ndarray, corpus: int, order: int) -> np.ndarray:
    """Score of each word. ``counts`` holds those of the distinct n-grams, by length and key."""
    others = np.maximum(corpus - np.diff(words.first)[words.row], 1)
    score = before = np.zeros(0)
    live = None
    for n in range(1, order + 1):
        live = _longer(live) if n > 3 else _longer(before > 0) if n == 3 else None
        rest, used = _elsewhere(words, *_grams(words, n, live), counts)
        counts = counts[used:]
        if n == 1:
            score = np.maximum(rest, 0.5) / others
        else:
            context = np.concatenate([[1], before[:-1]])
            score = np.where(rest > 0, rest / np.maximum(context, 1), BACKOFF * score)
        before = rest
    return np.minimum(score, 1.0)


def _score_block(order: int):
    def score(docs: pa.Table, known: pa.Table) -> pa.Table:
        words = _split(docs)
        rows, n = docs.num_rows, np.diff(words.first)
        total = np.zeros(rows)
        if len(words.hash):
            scores = _word_scores(words, _totals(known), sum(known["words"].to_pylist()), order)
            total = np.bincount(words.row, np.log(scores), rows)
        return pa.table({"doc_id": docs["doc_id"], "n_words": pa.array(n, pa.int64()), "log_score": pa.array(total),
                         "mean_log_score": pa.array(np.where(n > 0, total / np.maximum(n, 1), 0), mask=n == 0)})
    return score


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Language-model scores of every document, by the counts of all others.

    Words are runs of bytes other than ASCII white space; n-grams have up to
    ``order`` of them. Returns ``doc_id``, ``n_words`` (long), ``log_score``
    (sum of the words' log scores) and ``mean_log_score`` (per word; near 0:
    predictable, null without words), one row per input row. Null and empty
    texts have no words and a sum of 0. A word that no other document has
    counts as half an occurrence. N-grams that would begin before the text
    count as unknown. Repeated rows are documents of their own and vouch for
    each other. An empty table gives an empty result.
    """
    rows = docs.count()
    blocks, parts = rows // _BLOCK_ROWS + 1, rows // _PART_ROWS + 1
    placed = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))
    asked = "part int, block long, keys binary, counts binary"

    def known(counted: DataFrame) -> DataFrame:
        return counted.groupBy("part").applyInArrow(_sum_part(parts), "block long, part int, totals binary, words long")

    found = known(placed.groupBy("block").applyInArrow(_count_short(parts, min(order, 2)), asked))
    if order > 2:
        found = materialize(found)  # read twice, and much smaller than the n-grams behind it
        pairs = found.where(F.col("part") >= parts)
        found = found.unionByName(known(placed.groupBy("block").cogroup(pairs.groupBy("block")).applyInArrow(
            _count_long(parts, order), asked)))
    return placed.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        _score_block(order), "doc_id long, n_words long, log_score double, mean_log_score double")
