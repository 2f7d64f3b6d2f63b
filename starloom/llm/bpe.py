"""Byte-pair encoding of whole texts, and decoding of the ids.

Texts are split into words by the vocabulary's pattern. The distinct words of a batch
are walked in byte order, which visits the trie of their prefixes depth first: the
state of a prefix is the last token of its encoding, so a prefix that many words share
is encoded once. The token that ends a longer prefix is the one suffix token that may
follow the state before it, and a word's ids are read back along those states.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.textops import CHUNK_BYTES, chunks

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""Byte-level vocabularies split text into words by this pattern."""

CACHED_WORDS = 800_000
"""A worker that knows more words than this keeps those that came again; the others are encoded anew if they do."""


def byte_letters() -> dict[str, int]:
    """The printable letters that stand for bytes in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """A byte-level BPE vocabulary: token bytes, merge ranks and special strings."""

    def __init__(self, text: str):
        spec, letters = json.loads(text), byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        model = spec["model"]
        self.ids = {raw(token): i for token, i in model["vocab"].items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(self.ids[raw(a)], self.ids[raw(b)]): (rank, self.ids[raw(a + b)]) for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.longest = max(map(len, self.ids))
        self.tokens = [self.bytes.get(i, b"") for i in range(max(self.bytes) + 1)]
        self.follows: dict[int, bool] = {}
        self.whole: dict[int, bool] = {}
        self.most = CACHED_WORDS
        self.words: dict[str | int, bytes] = {}
        """The ids of known words and special strings, as 32-bit integers."""

    def merged(self, ids: list[int]) -> list[int]:
        """Apply merges to a short id list, the lowest rank first and leftmost."""
        while len(ids) > 1:
            best = min(((*self.ranks[p], i) for i, p in enumerate(zip(ids, ids[1:])) if p in self.ranks), default=None)
            if best is None:
                break
            rank, new, _ = best
            out, i = [], 0
            while i < len(ids):
                if i + 1 < len(ids) and self.ranks.get((ids[i], ids[i + 1]), (None,))[0] == rank:
                    out.append(new)
                    i += 2
                else:
                    out.append(ids[i])
                    i += 1
            ids = out
        return ids

    def may_follow(self, last: int, token: int) -> bool:
        """Whether the bytes of both tokens together encode to just these two."""
        data = self.bytes[last] + self.bytes[token]
        found = self.follows[last << 32 | token] = self.merged([self.ids[data[i : i + 1]] for i in range(len(data))]) == [last, token]
        return found

    def is_whole(self, token: int) -> bool:
        """Whether a token's bytes encode to the token itself."""
        found = self.whole.get(token)
        if found is None:
            data = self.bytes[token]
            found = self.whole[token] = self.merged([self.ids[data[i : i + 1]] for i in range(len(data))]) == [token]
        return found

    def learn(self, words: set[str | int]) -> None:
        """Encode words that are new by one depth-first walk over the trie of their bytes."""
        new = words.difference(self.words)
        if len(self.words) + len(new) > self.most:
            self.words = {w: self.words[w] for w in words - new}
        self.words |= {i: np.int32(i).tobytes() for i in (self.special.values() if self.special else ())}
        if len(self.follows) > 2 * self.most:
            self.follows.clear()
        get, longest, follows = self.ids.get, self.longest, self.follows
        before, last, size = b"", [0], [0]
        for data, word in sorted((w.encode("utf-8", "surrogatepass"), w) for w in new if type(w) is str):
            shared, most = 0, min(len(before), len(data))
            while shared < most and before[shared] == data[shared]:
                shared += 1
            del last[shared + 1 :], size[shared + 1 :]
            for end in range(shared + 1, len(data) + 1):
                for start in range(max(0, end - longest), end):
                    token = get(data[start:end])
                    if token is None:
                        continue
                    if start:
                        fits = follows.get(last[start] << 32 | token)
                        if fits is None:
                            fits = self.may_follow(last[start], token)
                    else:
                        fits = self.is_whole(token)
                    if fits:
                        last.append(token)
                        size.append(end - start)
                        break
            before, end, out = data, len(data), []
            while end:
                out.append(last[end])
                end -= size[end]
            self.words[word] = pack(f"={len(out)}i", *reversed(out))

    def pieces(self, text: str) -> Iterator[tuple[str, bool]]:
        """Stretches of ordinary text and the special strings between them."""
        if not self.special or not any(s in text for s in self.special):
            yield text, False
            return
        split = "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True))
        for i, piece in enumerate(regex.split(f"({split})", text)):
            yield piece, i % 2 == 1

    def split(self, text: str) -> list[str | int]:
        """The words of a text, with the id of each special string in its place."""
        found: list[str | int] = []
        for piece, special in self.pieces(text):
            found += [self.special[piece]] if special else SPLIT_ASCII(piece) if piece.isascii() else SPLIT(piece)
        return found

    def encode_all(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for low, high in chunks(texts, 2 * CHUNK_BYTES):
            words = [self.split(t) for t in texts[low:high]]
            self.learn(set().union(*words))
            for own in words:
                yield np.frombuffer(b"".join(map(self.words.__getitem__, own)), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


SPLIT = regex.compile(WORDS).findall
SPLIT_ASCII = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z]+| ?[0-9]+| ?[^ \t-\rA-Za-z0-9]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+").findall
"""The same pattern for texts of ASCII letters only, which a simpler engine splits faster."""
_loaded: dict[str, Vocabulary] = {}


def vocabulary(text: str) -> Vocabulary:
    """The vocabulary of a file's text, parsed once in each worker."""
    name = hashlib.sha256(text.encode()).hexdigest()
    if name not in _loaded:
        _loaded.clear()
        _loaded[name] = Vocabulary(text)
    return _loaded[name]


def encode(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text", cached_words: int = CACHED_WORDS) -> DataFrame:
    """(doc_id, ids): the token ids of every row's whole text; a null text counts as empty.

    Special strings in a text become their own ids. ``vocabulary_file`` is read where
    the job is started and sent to the executors; its size does not depend on the data.
    Workers remember up to ``cached_words`` words between tasks: fewer save memory and cost time.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(shared.value)
        words.most = cached_words
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                ids = list(words.encode_all(part.column(1).to_pylist()))
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids]))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])
        pa.default_memory_pool().release_unused()

    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(
        run, f"doc_id {docs.schema[id_col].dataType.simpleString()}, ids array<int>"
    )


def decode(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """(doc_id, ids, text): ``encoded`` with the text that its ids stand for."""
    with open(vocabulary_file, encoding="utf-8") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(shared.value)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                texts = pa.array([words.decode(i.values.to_numpy().tolist()) for i in part.column(1)], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")
