"""Align the tokens of two vocabularies over the same texts.

Both encodings of a text cut the same bytes, so each is a rising list of token ends. Tokens are
aligned where both end together. Over long stretches the two cut alike, and token ``i`` of one
ends with token ``i + shift`` of the other. Such a run is skipped by comparing ever longer slices
of both lists at the current shift, then halving the slice that differs to find where the run
stops. The tokens from there to the next common end form an irregular group, found step by
step, after which the shift is the new one.

Counting which tokens are linked needs the whole corpus: pairs are counted in each task first,
and a text's links are then looked up. The most frequent pairs, a bounded number of them, are
sent to every task; links of the others, which are rare, are joined by a shuffle.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.bpe import WORDS, byte_letters
from starloom.llm.frames import new_folder, small_batches
from starloom.llm.textops import chunks

FREQUENT_PAIRS = 1_000_000
"""At most this many pairs of linked tokens (16 bytes each) are sent to every task."""

HELD_PAIRS = 2_000_000
"""A task passes its pair counts on when it holds more than this many."""

BATCH_BYTES = 1 << 20
"""Texts of about this many bytes are encoded at a time."""


class ByteVocabulary:
    """A byte-level BPE vocabulary from its JSON file, without special tokens."""

    def __init__(self, data: bytes):
        model, letters = json.loads(data)["model"], byte_letters()
        self.tokens = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if all(c in letters for c in token)}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        order = [model["vocab"][a + b] for a, b in merges]
        if order != sorted(order):
            raise ValueError("ids of this vocabulary do not follow the order of its merges")
        special = {t for t in self.tokens if len(t) > 1} - {bytes(letters[c] for c in a + b) for a, b in merges}
        ranks = {t: i for t, i in self.tokens.items() if t not in special}
        self.encoder = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.bytes = by_id({i: t for t, i in ranks.items()})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoder.encode_ordinary(" " + t) for t in texts]


class PieceVocabulary:
    """A SentencePiece model, which puts a space before each text."""

    def __init__(self, data: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=data)
        pieces = {i: self.model.id_to_piece(i) for i in range(self.model.get_piece_size())}
        self.bytes = by_id({
            i: bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces.items()
        })

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def by_id(tokens: dict[int, bytes]) -> list[bytes]:
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


class Encoder:
    """Both vocabularies over the same texts, each after one space."""

    def __init__(self, a: ByteVocabulary, b: PieceVocabulary):
        self.both = a, b
        self.lengths = [np.fromiter(map(len, v.bytes), np.int32) for v in self.both]

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """The ids of each text by both vocabularies; none if it is empty or one does not keep its bytes."""
        found = []
        for text, *ids in zip(texts, *(v.encode(texts) for v in self.both)):
            data = b" " + text.encode()
            kept = text and all(b"".join(map(v.bytes.__getitem__, i)) == data for v, i in zip(self.both, ids))
            found.append(tuple(ids) if kept else ([], []))
        return found


_loaded: dict[str, object] = {}


def encoder(byte_data: bytes, piece_data: bytes) -> Encoder:
    """The encoder of two vocabulary files, made once in each worker."""
    name = hashlib.sha256(byte_data).hexdigest() + hashlib.sha256(piece_data).hexdigest()
    if name not in _loaded:
        _loaded.clear()
        _loaded[name] = Encoder(ByteVocabulary(byte_data), PieceVocabulary(piece_data))
    return _loaded[name]


PROBE = 16
"""Ends that are compared at first when a run begins."""


def irregular_groups(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Where two rising lists of ends (32-bit, with the same last end) stop being one to one.

    Each group is a row (first in a, number in a, number in b); all else is aligned one to one.
    """
    a_bytes, b_bytes, a_ends, b_ends = a.tobytes(), b.tobytes(), a.tolist(), b.tolist()
    i = j = 0
    found, number, last = [], int.from_bytes, len(a_ends)
    while True:
        # Skip the run at this shift: blocks double while they are equal, and the lowest
        # bit in which two blocks differ tells where the run stops.
        width = 4 * PROBE
        while i < last:
            differ = number(a_bytes[4 * i : 4 * i + width], "little") ^ number(b_bytes[4 * j : 4 * j + width], "little")
            if differ:
                run = ((differ & -differ).bit_length() - 1) >> 5
                i, j = i + run, j + run
                break
            i, j, width = i + width // 4, j + width // 4, 2 * width
        if i >= last:
            return np.array(found, np.int64).reshape(-1, 3)
        # Step to the next common end.
        first, second, x, y = i, j, a_ends[i], b_ends[j]
        while x != y:
            if x < y:
                i += 1
                x = a_ends[i]
            else:
                j += 1
                y = b_ends[j]
        i, j = i + 1, j + 1
        found += (first, i - first, j - second)


def group_sizes(n_a: int, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of either list each group holds, in order."""
    first, in_a, in_b = groups.T
    before = np.cumsum(in_a - 1) - (in_a - 1)
    sizes = np.ones((2, n_a - int((in_a - 1).sum())), np.int32)
    sizes[:, first - before] = in_a, in_b
    return sizes[0], sizes[1]


IDS = ["a_ids", "b_ids", "a_sizes", "b_sizes"]


def packed_type(lengths: list[np.ndarray]) -> np.dtype:
    """How ids are packed: in two bytes each where they fit, else in four."""
    return np.dtype("<u2" if max(map(len, lengths)) <= 1 << 16 else "<u4")


def packed_rows(values: np.ndarray, counts: np.ndarray, kind: np.dtype) -> pa.Array:
    """One value of bytes for each text, from the values of all texts."""
    ends = np.append(0, np.cumsum(counts)).astype(np.int32) * kind.itemsize
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values.astype(kind))])


def align(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, a_ids, b_ids, a_sizes, b_sizes, groups_sha256): both encodings of every whole text, cut into groups that end together.

    The byte-level vocabulary ``a`` encodes the text after a space, as the piece vocabulary ``b``
    adds one itself. Special strings in a text are plain text. Group ``k`` holds the next
    ``a_sizes[k]`` and ``b_sizes[k]`` ids. All four are packed as bytes, which ``unpacked`` turns into arrays.
    The digest of the written groups, empty without any, tells whether two runs align a text alike. A null
    or empty text has no ids, and neither has one that a vocabulary does not keep byte for byte. Repeated rows
    stay, and an empty table gives an empty result. Vocabulary files are read where the job is started; their
    size does not depend on the data.
    """
    context = docs.sparkSession.sparkContext
    files = []
    for path in (byte_file, piece_file):
        with open(path, "rb") as f:
            files.append(context.broadcast(f.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = encoder(*(f.value for f in files))
        kind = packed_type(both.lengths)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for low, high in chunks(texts, BATCH_BYTES):
                ids = both.encode(texts[low:high])
                # Texts follow each other as one text would, since both encodings end where a text ends.
                a, b = (np.fromiter(chain.from_iterable(i[k] for i in ids), np.int32) for k in (0, 1))
                n_a, n_b = (np.fromiter((len(i[k]) for i in ids), np.int64, len(ids)) for k in (0, 1))
                ends = (lengths[i].cumsum(dtype=np.int32) for lengths, i in zip(both.lengths, (a, b)))
                sizes = group_sizes(len(a), irregular_groups(*ends))
                per_text = np.diff(np.searchsorted(np.cumsum(sizes[0]), np.append(0, np.cumsum(n_a)), "right"))
                text, cuts = groups_text(a, b, *sizes)
                cuts = np.append(0, cuts)[np.append(0, np.cumsum(per_text))].tolist()
                digests = [hashlib.sha256(text[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(cuts, cuts[1:])]
                columns = [packed_rows(v, n, kind) for v, n in zip((a, b, *sizes), (n_a, n_b, per_text, per_text))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), *columns, pa.array(digests, pa.string())], ["doc_id", *IDS, "groups_sha256"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kinds = "".join(f", {name} binary" for name in IDS)
    return rows.mapInArrow(run, f"doc_id {docs.schema[id_col].dataType.simpleString()}{kinds}, groups_sha256 string")


def unpacked(aligned: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``aligned`` with its ids and group sizes as arrays."""
    lengths = token_lengths(aligned.sparkSession, byte_file, piece_file)
    kept = [f for f in aligned.schema.fields if f.name not in IDS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = packed_type(lengths.value)
        for batch in batches:
            arrays = [pa.array([np.frombuffer(v, kind) for v in batch.column(name).to_pylist()], pa.list_(pa.int32())) for name in IDS]
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], *arrays], [*[f.name for f in kept], *IDS])

    return aligned.mapInArrow(run, ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], *[f"{name} array<int>" for name in IDS]]))


@dataclass
class Groups:
    """The aligned ids of several texts in one sequence, with the text and group of each."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, lengths: list[np.ndarray]) -> Groups:
        kind = packed_type(lengths)
        values = [np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).astype(np.int32) for name in IDS]
        return cls(*values, sizes_of(batch, "a_sizes", lengths))

    def links(self, a_len: np.ndarray, b_len: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of overlapping tokens as one number, and the position of its text."""
        text = np.repeat(np.arange(len(self.per_text)), self.per_text)
        # Groups of one token on either side are one link each for every token of the other side.
        single = (self.a_sizes == 1) | (self.b_sizes == 1)
        in_a, in_b = np.repeat(single, self.a_sizes), np.repeat(single, self.b_sizes)
        a_sizes, b_sizes = self.a_sizes[single], self.b_sizes[single]
        a = np.repeat(self.a_ids[in_a], np.repeat(b_sizes, a_sizes))
        b = np.repeat(self.b_ids[in_b], np.repeat(a_sizes, b_sizes))
        pairs, texts = [packed(a, b)], [np.repeat(text[single], np.maximum(a_sizes, b_sizes))]
        if not single.all():
            # Elsewhere each stretch between two neighbouring ends lies in one token of either side.
            a, b = self.a_ids[~in_a], self.b_ids[~in_b]
            a_ends, b_ends = a_len[a].cumsum(dtype=np.int64), b_len[b].cumsum(dtype=np.int64)
            ends = np.union1d(a_ends, b_ends)
            at_a = np.searchsorted(a_ends, ends)
            pairs.append(packed(a[at_a], b[np.searchsorted(b_ends, ends)]))
            texts.append(np.repeat(text[~single], self.a_sizes[~single])[at_a])
        return np.concatenate(pairs), np.concatenate(texts)


def sizes_of(batch: pa.RecordBatch, name: str, lengths: list[np.ndarray]) -> np.ndarray:
    """How many packed values each row has."""
    return pc.binary_length(batch.column(name)).to_numpy(zero_copy_only=False).astype(np.int64) // packed_type(lengths).itemsize


def packed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.int64) << 32 | b


def summed(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs in rising order, with their counts added up."""
    order = np.argsort(pairs, kind="stable")
    pairs, counts = pairs[order], counts[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[first], np.add.reduceat(counts, first) if len(first) else counts


def token_lengths(spark: SparkSession, byte_file: str, piece_file: str):
    """The byte length of every token of both vocabularies, for all tasks."""
    found = []
    for kind, path in ((ByteVocabulary, byte_file), (PieceVocabulary, piece_file)):
        with open(path, "rb") as f:
            found.append(np.fromiter(map(len, kind(f.read()).bytes), np.int32))
    return spark.sparkContext.broadcast(found)


def count_pairs(aligned: DataFrame, lengths) -> DataFrame:
    """(pair, links): how often each two tokens are linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = (np.zeros(0, np.int64), np.zeros(0, np.int64)), []
        out = lambda: pa.RecordBatch.from_arrays([pa.array(c) for c in held], ["pair", "links"])
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                pairs, _ = Groups.of(batch.slice(low, 500), lengths.value).links(*lengths.value)
                waiting.append(np.unique(pairs, return_counts=True))
                if sum(len(p) for p, _ in waiting) > HELD_PAIRS // 2:
                    held, waiting = summed(*(np.concatenate(c) for c in zip(held, *waiting))), []
                    if len(held[0]) > HELD_PAIRS:
                        yield out()
                        held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        held = summed(*(np.concatenate(c) for c in zip(held, *waiting)))
        yield out()

    return aligned.select(*IDS).mapInArrow(run, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))


def with_best(counts: DataFrame) -> DataFrame:
    """``counts`` with whether no token is linked to this ``b`` more often."""
    other = F.col("pair").bitwiseAND(0xFFFFFFFF)
    most = counts.groupBy(other.alias("b")).agg(F.max("links").alias("most"))  # one row for each token of b
    return counts.join(most, other == F.col("b")).select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def frequent(counts: DataFrame, at_most: int = FREQUENT_PAIRS) -> int:
    """The smallest number of links that at most ``at_most`` pairs reach."""
    power = F.floor(F.log2("links") * 8)  # a few hundred steps, whatever the data
    steps = counts.groupBy(power.alias("step")).agg(F.count("*").alias("n"), F.min("links").alias("least"))
    total, least = 0, None
    for row in steps.orderBy(F.desc("step")).collect():
        total += row["n"]
        if total > at_most:
            break
        least = row["least"]
    return least if least is not None else 2**62


def link_strength(aligned: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``aligned`` with how its links fare in the whole corpus, in place of the ids.

    Adds n_a, n_b, n_groups, n_links, n_best (links whose pair is the most frequent one of its ``b``
    token, ties included) and count_sum (the corpus-wide counts of all links, added up). Other
    columns stay. ``aligned`` is read more than once and should be stored. Texts without tokens have zeros.
    """
    spark = aligned.sparkSession
    lengths, folder = token_lengths(spark, byte_file, piece_file), new_folder(spark, "linked-tokens")
    with small_batches(spark):
        count_pairs(aligned, lengths).write.parquet(f"{folder}/pairs")
    counts = with_best(spark.read.parquet(f"{folder}/pairs"))
    least = frequent(counts)
    top = counts.where(F.col("links") >= least).toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast([top.column(c).to_numpy() for c in ("pair", "links", "best")])
    others = [f for f in aligned.schema.fields if f.name not in IDS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, best = known.value
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                groups, n = Groups.of(part, lengths.value), part.num_rows
                own, text = groups.links(*lengths.value)
                own, back = np.unique(own, return_inverse=True)
                at = np.minimum(np.searchsorted(pairs, own), max(len(pairs) - 1, 0))
                hit = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
                value = np.where(hit, links[at], 0) if len(pairs) else np.zeros(len(own), np.int64)
                top_links = hit & best[at] if len(pairs) else hit
                sums = np.zeros(n, np.int64)
                np.add.at(sums, text, value[back])
                rest = ~hit[back]
                order = np.argsort(text[rest], kind="stable")
                left = own[back[rest]][order]
                ends = np.cumsum(np.append(0, np.bincount(text[rest], minlength=n)), dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(f.name) for f in others] + [pa.array(sizes_of(part, c, lengths.value)) for c in IDS[:3]]
                    + [pa.array(np.bincount(text, minlength=n)), pa.array(np.bincount(text, top_links[back], n).astype(np.int64)), pa.array(sums)]
                    + [pa.ListArray.from_arrays(ends, left)],
                    [f.name for f in others] + ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "_rare"],
                )

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    found = aligned.mapInArrow(run, kept + "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, _rare array<long>")
    with small_batches(spark):
        found.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    found = spark.read.parquet(f"{folder}/texts")
    rare = counts.where(F.col("links") < least)
    more = found.select("_row", F.explode("_rare").alias("pair")).join(rare, "pair").groupBy("_row").agg(
        F.count_if("best").alias("_best"), F.sum("links").alias("_sum")
    )
    return found.join(more, "_row", "left").select(
        *[f"`{f.name}`" for f in others], "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"), (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"),
    )


def groups_text(a_ids: np.ndarray, b_ids: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Groups written as ``a1,a2|b1;a3|b2,b3;`` and where each group's text ends."""
    n_a, n_b = np.cumsum(a_sizes, dtype=np.int64), np.cumsum(b_sizes, dtype=np.int64)
    ids, signs = np.empty(len(a_ids) + len(b_ids), np.int32), np.full(len(a_ids) + len(b_ids), ord(","), np.uint8)
    ids[np.arange(len(a_ids)) + np.repeat(n_b - b_sizes, a_sizes)] = a_ids
    ids[np.arange(len(b_ids)) + np.repeat(n_a, b_sizes)] = b_ids
    signs[n_a - 1 + n_b - b_sizes] = ord("|")
    signs[n_a + n_b - 1] = ord(";")
    width = len(str(ids.max(initial=0)))
    letters, shown = np.empty((len(ids), width + 1), np.uint8), np.ones((len(ids), width + 1), bool)
    letters[:, width] = signs
    for place in reversed(range(width)):
        shown[:, place] = (ids > 0) | (place == width - 1)
        rest = ids // 10
        letters[:, place] = ids - 10 * rest + ord("0")
        ids = rest
    return letters[shown].tobytes(), np.cumsum(shown.sum(axis=1))[n_a + n_b - 1]
