"""Byte-pair encoding and decoding as bounded-lookahead streaming transducers.

Whether two neighbouring tokens stay apart depends on the text that follows,
but only on a bounded stretch of it: a merge can be forestalled only by an
earlier merge that takes its right part away, that one by a still earlier
merge further right, and so on. ``Encoder.lookahead`` is the longest such
chain of the merge list in bytes. Once that many bytes have been seen after a
token boundary it is final, so tokens are emitted and forgotten there and a
word of any length is encoded in constant memory. Decoding turns tokens into
bytes and bytes into text with an incremental UTF-8 state machine.
"""

import json
import unicodedata
from array import array
from bisect import bisect_left
from codecs import getincrementaldecoder
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from skyledger.llm.words import slices

_PIECE = 1 << 16   # characters normalised at once, cut at white space
_BLOCK = 512       # bytes of a word that are merged at once, beyond the lookahead
_KNOWN = 300_000   # words whose tokens are remembered


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class _Known(dict):
    """Tokens of each word met, as little-endian 32-bit ids; forgets all when full."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _KNOWN:
            self.clear()
        ids = array("I", self.encode(word.encode())).tobytes()
        if len(word) < 64:
            self[word] = ids
        return ids


class Encoder:
    """Encodes and decodes by a tokenizer file of byte-level BPE with a word-end suffix."""

    def __init__(self, definition: dict):
        model, steps = definition["model"], definition["normalizer"]["normalizers"]
        split = definition["pre_tokenizer"]["pretokenizers"][0]
        suffix, vocab, letters = model["end_of_word_suffix"], model["vocab"], _byte_letters()
        if [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"] or not split["invert"] or definition["decoder"]:
            raise ValueError("only byte-level BPE files with NFC, white-space and lower-case steps are read")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.inner = [vocab[c] for c in letters]
        self.final = [vocab[c + suffix] for c in letters]
        self.added = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.ranks, self.made = {}, []
        merges = []
        for rank, (a, b) in enumerate(model["merges"]):
            left, right, new = vocab[a], vocab[b], vocab[a + b]
            self.ranks[left << 20 | right] = rank
            self.made.append(new)
            merges.append((left, right, new))
        self.lookahead = _lookahead(merges)
        self.known = _Known(self.encode_word)
        names = {i: t for t, i in vocab.items()} | {i: t for t, i in self.added.items()}
        self.names = [names.get(i, "").encode() for i in range(max(names) + 1)]

    def _merge(self, ids: list[int]) -> list[int]:
        """Apply the merges to one block of symbols, lowest rank first, leftmost first."""
        get, none = self.ranks.get, len(self.made)
        ranks = [get(a << 20 | b, none) for a, b in zip(ids, ids[1:])]
        while ranks:
            rank = min(ranks)
            if rank == none:
                break
            i = ranks.index(rank)
            ids[i:i + 2] = [self.made[rank]]
            del ranks[i]
            if i:
                ranks[i - 1] = get(ids[i - 1] << 20 | ids[i], none)
            if i < len(ranks):
                ranks[i] = get(ids[i] << 20 | ids[i + 1], none)
        return ids

    def encode_word(self, word: bytes) -> Iterator[int]:
        """Tokens of one word, emitted once no later byte can change them."""
        size, inner, final = _BLOCK + self.lookahead, self.inner, self.final
        at = 0
        while len(word) - at > size:
            block = word[at:at + size]
            stable = at + _BLOCK
            for token in self._merge([inner[b] for b in block]):
                end = at + self.length(token)
                if end > stable:
                    break
                yield token
                at = end
        yield from self._merge([*(inner[b] for b in word[at:-1]), final[word[-1]]])

    @lru_cache(maxsize=1 << 17)
    def length(self, token: int) -> int:
        """Bytes that an inner token covers."""
        return len(self.names[token].decode())

    def encode(self, text: str) -> bytes:
        """Token ids of a text, each as four bytes, little-endian."""
        out, at = [], 0
        while at < len(text):
            to = at + _PIECE
            while to < len(text) and not text[to].isspace():
                to += 1
            piece = text[at:to]
            at = to
            parts = self.specials.split(piece) if self.specials and any(t in piece for t in self.added) else [piece]
            for part in parts:
                if part in self.added:
                    out.append(self.added[part].to_bytes(4, "little"))
                else:  # lower case letter by letter: a final sigma is no special case
                    part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                    out.extend(map(self.known.__getitem__, self.words.findall(part)))
        return b"".join(out)

    def decode(self, ids: Iterable[int]) -> str:
        """Text of token ids: the tokens' own text with a space between them."""
        machine, names = getincrementaldecoder("utf-8")("replace"), self.names
        ids, out = list(ids), []
        for begin in range(0, len(ids), 4096):
            part = b" ".join(map(names.__getitem__, ids[begin:begin + 4096]))
            out.append(machine.decode(b" " + part if begin else part))
        return "".join(out) + machine.decode(b"", True)


def _lookahead(merges: list[tuple[int, int, int]]) -> int:
    """Bytes after a token boundary that can decide whether it stays.

    For each left part, ``taken`` lists the merges that take it away, by rank,
    with the farthest byte that has a say in any of them so far.
    """
    size: dict[int, int] = {}
    born: dict[int, tuple[int, int]] = {}  # token: rank that makes it, its right part
    taken: dict[int, tuple[list[int], list[int]]] = {}
    longest = 0
    for rank, (left, right, new) in enumerate(merges):
        size[new] = size.get(left, 1) + size.get(right, 1)
        part, before, reach = right, rank, 0
        while True:  # the right part, or the last piece of it while it forms, may be taken by an earlier merge
            ranks, reaches = taken.get(part, ((), ()))
            i = bisect_left(ranks, before)
            if i:
                reach = max(reach, reaches[i - 1])
            if part not in born:
                break
            before, part = born[part]
        reach += size.get(right, 1)
        ranks, reaches = taken.setdefault(left, ([], []))
        ranks.append(rank)
        reaches.append(max(reach, reaches[-1] if reaches else 0))
        born.setdefault(new, (rank, right))
        longest = max(longest, reach)
    return longest


@lru_cache(maxsize=2)
def load(name: str) -> Encoder:
    """The encoder of a tokenizer file that was shipped to the executors under ``name``."""
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return Encoder(json.load(file))


def _ship(docs: DataFrame, tokenizer: str) -> str:
    docs.sparkSession.sparkContext.addFile(tokenizer)
    return tokenizer.rstrip("/").rpartition("/")[2]


def _schema(docs: DataFrame, extra: str) -> str:
    return ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [extra])


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``ids`` (binary: four bytes a token, little-endian) and ``n_tokens`` to every row.

    ``tokenizer`` is the path of a tokenizer file of byte-level BPE, on any
    file system that Spark reads. Whole texts are encoded, without added
    tokens, truncation or padding; a special token's string in the text
    becomes that token. Null and empty texts have no tokens. Other columns
    stay; ones named ``ids`` or ``n_tokens`` are replaced.
    """
    docs = docs.drop("ids", "n_tokens")
    name, names = _ship(docs, tokenizer), docs.columns

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(name)
        for batch in slices(batches):
            ids = [encoder.encode(t or "") for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64())],
                [*names, "ids", "n_tokens"])

    return docs.mapInArrow(rows, _schema(docs, "ids binary, n_tokens long"))


def decode(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids`` (as ``encode`` writes them).

    The file has no decoder of its own, so tokens are written as the
    vocabulary spells them, with a space between them. Null and empty ``ids``
    give an empty text. A column named ``decoded`` is replaced.
    """
    tokens = tokens.drop("decoded")
    name, names = _ship(tokens, tokenizer), tokens.columns

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(name)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [encoder.decode(array("I", i or b"")) for i in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in names), pa.array(texts, pa.string())], [*names, "decoded"])

    return tokens.mapInArrow(rows, _schema(tokens, "decoded string"))
