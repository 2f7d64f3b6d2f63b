"""Homomorphic document fingerprints: sums of wide vectors hashed from paragraphs.

A paragraph is a line with at least one word. It hashes to a vector of four 64-bit lanes,
the parts of a BLAKE2b digest of its exact bytes, and 128 lanes of 16 bits, which count its three-word shingles with
random signs. A document's fingerprint is the sum of its paragraphs' vectors, lane by lane,
modulo 2**64 and 2**16. So paragraph order does not matter, a paragraph can be added or
taken away without reading the rest, and the small lanes estimate how much two texts share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import text_key, utf8
from starloom.llm.textops import BASE, CHUNK_BYTES, TextBlock, chunks, mix

WIDE, SMALL, SHINGLE = 4, 128, 3


def text_vectors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The wide (uint64) and small (uint16) lanes of each text's fingerprint."""
    wide, small = np.zeros((len(texts), WIDE), np.uint64), np.zeros((len(texts), SMALL), np.uint16)
    for low, high in chunks(texts):
        block = TextBlock(texts[low:high])
        if not len(block.word_start):
            continue
        words, docs = block.word_hashes(), block.word_docs()
        # Texts are joined by line feeds, so every paragraph lies between two of them.
        breaks = np.concatenate([[-1], np.flatnonzero(block.data == 10)])
        lines = np.searchsorted(breaks, block.word_start)
        first = np.flatnonzero(np.diff(lines, prepend=-1))
        line = lines[first]
        data = memoryview(block.data)
        digests = (hashlib.blake2b(data[a:b], digest_size=8 * WIDE).digest() for a, b in zip((breaks[line - 1] + 1).tolist(), breaks[line].tolist()))
        np.add.at(wide[low:high], docs[first], np.frombuffer(b"".join(digests), "<u8").reshape(-1, WIDE))
        # A shingle stops at the end of its paragraph; short paragraphs have shorter ones.
        shingle = words.copy()
        for i in range(1, SHINGLE):
            same = lines[i:] == lines[:-i]
            shingle[:-i][same] = mix(shingle[:-i][same] * np.uint64(BASE) + words[i:][same])
        lane = (shingle % np.uint64(SMALL)).astype(np.int64) + docs * SMALL
        signs = np.where(shingle >> np.uint64(63), 1.0, -1.0)
        sums = np.bincount(lane, signs, (high - low) * SMALL)
        small[low:high] = sums.astype(np.int64).astype(np.uint16).reshape(-1, SMALL)
    return wide, small


def to_hex(wide: np.ndarray, small: np.ndarray) -> list[str]:
    data = np.hstack([wide.astype(">u8").view(np.uint8).reshape(len(wide), -1), small.astype(">u2").view(np.uint8).reshape(len(small), -1)])
    return [row.tobytes().hex() for row in data]


def from_hex(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    data = bytes.fromhex(fingerprint)
    return np.frombuffer(data[: 8 * WIDE], ">u8").astype(np.uint64), np.frombuffer(data[8 * WIDE :], ">u2").astype(np.uint16)


def combine(a: str, b: str, sign: int = 1) -> str:
    """The fingerprint of two texts' paragraphs together, or of ``a`` without those of ``b`` (sign -1)."""
    (wide_a, small_a), (wide_b, small_b) = from_hex(a), from_hex(b)
    wide = wide_a + wide_b if sign > 0 else wide_a - wide_b
    small = small_a + small_b if sign > 0 else small_a - small_b
    return to_hex(wide[None], small[None])[0]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Estimated share of common shingles, from 0 to 1, row by row; equal fingerprints give 1."""
    x, y = a[1].view(np.int16).astype(float), b[1].view(np.int16).astype(float)
    norm = (x * x).sum(axis=1) + (y * y).sum(axis=1)
    found = np.clip(2 * (x * y).sum(axis=1) / np.maximum(norm, 1), 0, 1)
    same = (a[0] == b[0]).all(axis=1) & (a[1] == b[1]).all(axis=1)
    return np.where(same, 1.0, np.where(found < 1, found, np.nextafter(1, 0)))


def fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) for every row, in hex; a null or blank text has the zero fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(to_hex(*text_vectors(batch.column(1).to_pylist())), pa.string())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("doc_id"), utf8(F.col(text_col)).alias("data"))
    return rows.mapInArrow(run, f"doc_id {docs.schema[id_col].dataType.simpleString()}, fingerprint string")


def edit_sensitivity(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How each fingerprint answers to a large edit of its text, and to another text.

    The edit replaces the last half of the code points (rounded down) by as many from the start
    of the next document, in descending order of ids; the last document is followed by the first.
    Null ids come last, rows with equal ids follow each other by their texts' hashes, and a null
    text counts as empty. Returns (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next).

    Rows are cut into ranges at existing ids, as many as the cluster has work for, and the row at
    a cut also goes to the range that it follows. So each text is shuffled once and read in order.
    """
    spark = docs.sparkSession
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    ranges = 8 * max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    shares = [i / ranges for i in range(1, ranges)]
    top, cuts = docs.agg(F.max(number), F.percentile_approx(number, shares, 100 * ranges)).first()
    cuts = np.array(sorted(set(cuts or [])), np.int64)

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        """The range of an id, then the ranges whose last row it follows."""
        at = np.searchsorted(cuts, ids.to_numpy())
        ahead = np.where(np.isin(ids, cuts), at + 1, -1)
        return pd.Series([[a, *([b] if b > 0 else []), *([0] if i == top else [])] for a, b, i in zip(at, ahead, ids)])

    rows = docs.select(number.alias("id"), F.col(id_col).cast("long").alias("doc_id"), *text_key(F.col(text_col)), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.select("*", F.posexplode(places("id")).alias("ahead", "range"))
    order = ["range", F.col("ahead") > 0, F.desc("id"), "key_a", "key_b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, following, size, before = [], [], [], 0, None
        for batch in batches:
            for place, ahead, doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                if before is not None and before[0] == place:
                    ids.append(before[1])
                    texts.append(before[2])
                    following.append(text)
                    size += len(text)
                    if size > CHUNK_BYTES:
                        yield compared(ids, texts, following)
                        ids, texts, following, size = [], [], [], 0
                before = (place, doc, text) if not ahead else None
        if ids:
            yield compared(ids, texts, following)

    # Columns used for the order stay in Spark.
    dealt = rows.repartition("range").sortWithinPartitions(*order).select("range", "ahead", "doc_id", "text")
    return dealt.mapInArrow(run, SENSITIVITY)


SENSITIVITY = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def compared(ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
    """One batch of results of ``edit_sensitivity``."""
    edited = [(a[: len(a) - len(a) // 2] + b[: len(a) // 2]).encode() for a, b in zip(texts, following)]
    # Most texts are followed by the next in the list; the others are fingerprinted after it.
    own = {id(t): i for i, t in enumerate(texts)}
    other = [t for t in following if id(t) not in own]
    own |= {id(t): len(texts) + i for i, t in enumerate(other)}
    wide, small = text_vectors([t.encode() for t in texts + other])
    mine, after = (wide[: len(texts)], small[: len(texts)]), [own[id(t)] for t in following]
    changed = text_vectors(edited)
    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.int64()), pa.array(list(map(len, texts)), pa.int64()), pa.array([hashlib.sha256(e).hexdigest() for e in edited]),
        pa.array(to_hex(*mine)), pa.array(to_hex(*changed)), pa.array(likeness(mine, changed)), pa.array(likeness(mine, (wide[after], small[after]))),
    ], [c.split()[0] for c in SENSITIVITY.split(", ")])
