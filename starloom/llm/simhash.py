"""SimHash near-duplicates: fingerprints whose bits differ in few places.

The 64 bits are cut into ``max_bits // 2 + 1`` parts, so two linked fingerprints
differ by at most one bit in some part. A covering code gives each part its anchors:
every 15 bits hold a Hamming code, whose words lie within one bit of any value. A
fingerprint lives at its nearest anchor and visits every anchor that covers a value
within the part's threshold, so each link meets at an anchor, where all 64 bits are
compared. Only links that join groups are written, never all pairs of a dense group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.frames import KEYS, join_small, stored, text_key, utf8

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
CELL_ROWS = 4096
"""An anchor with more fingerprints than this is compared as a grid of smaller cells."""
NAMED = ["_id", "_without_id", "_key_a", "_key_b"]


def simhash(text: bytes, width: int = 4, seed: int = 42) -> int:
    """Majority bits of the XXH64 hashes of all word shingles, repeats included.

    A-Z are lower-cased; fewer words than ``width`` make one shingle, and no words give 0.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined, hash64 = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= width:
        return hash64(joined, seed)
    ends = list(accumulate(map(len, words), lambda x, y: x + y + 1))
    starts = [0, *(e + 1 for e in ends[:-width])]
    counts, step = np.zeros(64, np.int64), 1 << 16
    for i in range(0, len(starts), step):
        own = zip(starts[i : i + step], ends[i + width - 1 : i + width - 1 + step])
        hashes = np.array([hash64(joined[s:e], seed) for s, e in own], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4) -> DataFrame:
    """(doc_id, key_a, key_b, fingerprint) for every row; the fingerprint is a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(t.as_py(), width) for t in batch.column(3)]
            hashes = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], hashes], ["doc_id", *KEYS, "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), *text_key(F.col(text_col)), utf8(F.col(text_col)).alias("data"))
    return rows.mapInArrow(run, "doc_id long, key_a long, key_b long, fingerprint long")


def _syndromes() -> np.ndarray:
    """For each 15-bit value, the bit to flip to reach its nearest Hamming code word (0: none)."""
    values, out = np.arange(1 << 15), np.zeros(1 << 15, np.int64)
    for bit in range(15):
        out ^= np.where(values >> bit & 1, bit + 1, 0)
    return np.where(out, 1 << np.maximum(out - 1, 0), 0)


def nearest_anchor(values: np.ndarray, bits: int) -> np.ndarray:
    """The code word nearest to each value; bits beyond a multiple of 15 belong to the anchor as they are."""
    flip = _syndromes()
    for low in range(0, bits // 15 * 15, 15):
        values = values ^ flip[values >> low & 0x7FFF] << low
    return values


def anchor_visits(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell, home): the anchors where each fingerprint lives or visits."""
    parts = max_bits // 2 + 1
    cuts = [64 * i // parts for i in range(parts + 1)]
    found = []
    for part, (low, high) in enumerate(zip(cuts, cuts[1:])):
        bits = high - low
        own = (prints >> np.uint64(low) & np.uint64((1 << bits) - 1)).astype(np.int64)
        flips = np.concatenate([[0], 1 << np.arange(bits)]) if max_bits else np.zeros(1, np.int64)
        cells = nearest_anchor(own[:, None] ^ flips[None, :], bits)
        home = cells[:, :1].copy()
        cells.sort(axis=1)
        keep = np.ones(cells.shape, bool)
        keep[:, 1:] = cells[:, 1:] != cells[:, :-1]
        row, col = np.nonzero(keep)
        cell = cells[row, col]
        found.append((row, cell * parts + part, cell == home[row, 0]))
    return tuple(np.concatenate(x) for x in zip(*found))


def near_links(prints: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Links that connect whatever is connected among distinct ``prints``; one fewer than each group's size."""
    a, b = [], []
    if len(prints) <= 256:
        near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= max_bits
        if near.sum() == len(prints):
            return a, b
        prints = prints[near.sum(axis=1) > 1]
    while len(prints):
        reached, prints = [int(prints[0])], prints[1:]
        while reached and len(prints):
            here = reached.pop()
            near = np.bitwise_count(prints ^ np.uint64(here)) <= max_bits
            if near.any():
                new = prints[near].tolist()
                a += [here] * len(new)
                b += new
                reached += new
                prints = prints[~near]
    return a, b


def link_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """(a, b): enough links between distinct ``fingerprint`` values to connect all that lie within ``max_bits``."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            row, cell, _ = anchor_visits(values, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(values[row].view(np.int64))], ["cell", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = (np.zeros((0, 3), np.int64))

        def links(rows: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero((np.diff(rows[:, :2], axis=0) != 0).any(axis=1)) + 1
            a, b = [], []
            for low, high in zip([0, *cuts], [*cuts, len(rows)]):
                if high - low > 1:
                    x, y = near_links(np.unique(rows[low:high, 2]).view(np.uint64), max_bits)
                    a, b = a + x, b + y
            pair = [pa.array(np.array(v, np.uint64).view(np.int64)) for v in (a, b)]
            return pa.RecordBatch.from_arrays(pair, ["a", "b"])

        for batch in batches:
            rows = np.concatenate([rest, np.column_stack([c.to_numpy() for c in batch.columns])])
            if len(rows):
                last = int(np.argmax((rows[:, :2] == rows[-1, :2]).all(axis=1)))
                yield links(rows[:last])
                rest = rows[last:]
        if len(rest):
            yield links(rest)

    visits = prints.select("fingerprint").distinct().mapInArrow(visit, "cell long, fingerprint long")
    # An anchor with many fingerprints becomes a triangle of cells; each pair of its slices meets in one.
    crowded = visits.groupBy("cell").count().where(F.col("count") > CELL_ROWS).select(
        "cell", F.ceil(F.col("count") * 2 / CELL_ROWS).cast("int").alias("slices")
    )
    n, own = F.coalesce("slices", F.lit(1)), F.pmod(F.xxhash64("fingerprint"), F.coalesce("slices", F.lit(1)))
    dealt = join_small(visits, stored(crowded), ["cell"], "left").withColumn("own", own)
    dealt = dealt.select("cell", "fingerprint", "own", F.explode(F.sequence(F.lit(0), n - 1)).alias("other"))
    dealt = dealt.select("cell", (F.least("own", "other") * 2**31 + F.greatest("own", "other")).cast("long").alias("slice"), "fingerprint")
    return dealt.repartition("cell", "slice").sortWithinPartitions("cell", "slice").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, key_a, key_b, fingerprint, component_id, group_fingerprint): every row with the smallest id it is linked to.

    Null and blank texts share fingerprint 0 and are linked like any other. Rows whose
    ids are all null have a null component. Repeated rows stay repeated.
    """
    rows = stored(fingerprints(docs, id_col, text_col, width))
    classes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    reach = connected_components(link_fingerprints(classes, max_bits)).toDF("fingerprint", "root")
    classes = classes.join(reach, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    ids = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(ids, "root").select("fingerprint", "component_id", F.col("root").alias("group_fingerprint"))
    return rows.join(classes, "fingerprint").select("doc_id", *KEYS, "fingerprint", "component_id", "group_fingerprint")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest id, with all its columns.

    Of several rows with that id, one is kept. A group without ids keeps one row too.
    """
    groups = near_duplicates(docs, id_col, text_col, width, max_bits)
    name = groups.groupBy("group_fingerprint").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *KEYS)).alias("first"))

    def named(row_id: Column, keys: list[Column]) -> list[Column]:
        """What tells a row from others, without nulls: the join and the removal of repeats then share one shuffle of the rows."""
        return [c.alias(n) for c, n in zip([F.coalesce(row_id, F.lit(0)), row_id.isNull(), *keys], NAMED)]

    kept = name.select(named(F.col("first.doc_id"), [F.col(f"first.{k}") for k in KEYS]))
    # Whole rows travel as one column, so that no name of theirs can clash.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    marked = docs.select(row.alias("row"), *named(F.col(id_col).cast("long"), text_key(F.col(text_col))))
    return marked.join(kept, NAMED, "left_semi").dropDuplicates(NAMED).select("row.*")
