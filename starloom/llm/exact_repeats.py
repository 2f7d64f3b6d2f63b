"""Remove every byte of long strings that occur more than once in a collection of texts.

Suffix arrays of shards find the repeats exactly. To bring equal strings to one shard, each
string of ``length`` bytes is filed under the smallest hash of the short grams inside it, its
anchor, which equal strings share. Neighbouring strings mostly have the same anchor, so a text
becomes a few overlapping segments. Only segments whose anchor occurs again are sent on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import KEYS, text_key, utf8
from starloom.llm.suffixes import repeated_starts
from starloom.llm.textops import TextBlock, chunks, mix, prefix_hashes, powers, sliding_min

LENGTH = 400
GRAM = 64
SHARD_BYTES = 1 << 18
"""A suffix array covers about this many bytes of segments, to stay in the processor's cache; those of one anchor stay together."""
LOW32 = (1 << 32) - 1


def segments(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """(text, anchor, first, last, places): runs of string starts that share their anchor.

    ``places`` is 2 where the anchor lies at several places in the run, which may repeat itself.
    """
    gram, found = min(GRAM, length), []
    for low, high in chunks(texts):
        block = TextBlock(texts[low:high])
        prefix = prefix_hashes(block.data)
        n = len(block.data) - gram + 1
        if n <= 0:
            continue
        grams = mix((prefix[gram:] - prefix[:n]) * powers(len(prefix))[1][:n])
        # The low bits hold the place, so that the leftmost of equal grams is found.
        low24 = np.uint64((1 << 24) - 1)
        least = sliding_min(grams & ~low24 | np.arange(n, dtype=np.uint64) & low24, length - gram + 1)
        own = np.arange(len(least), dtype=np.uint64)
        place = (own + (least - own & low24)).astype(np.int64)
        anchors = grams[place].view(np.int64)
        long = np.flatnonzero(block.sizes >= length)
        if not len(long):
            continue
        # Starts whose string would cross into the next text are left out.
        inside = np.zeros(len(anchors) + 1, np.int8)
        inside[block.starts[long]] += 1
        np.subtract.at(inside, np.minimum(block.starts[long] + block.sizes[long] - length + 1, len(anchors)), 1)
        inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        change = np.append(True, (anchors[1:] != anchors[:-1]) | ~inside[:-1])
        change[block.starts[long]] = True
        first = np.flatnonzero(change & inside)
        edge = np.append(np.flatnonzero(change | ~inside), len(anchors))
        last = edge[np.searchsorted(edge, first, "right")] - 1
        text = np.searchsorted(block.starts, first, "right") - 1
        places = 1 + (place[first] != place[last])
        found.append((text + low, anchors[first], first - block.starts[text], last - block.starts[text], places))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    return tuple(np.concatenate(x) for x in zip(*found))


def merged_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(zip(starts.tolist(), ends.tolist())):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, spans, kept): each row's text without the bytes of repeated strings.

    A string of ``length`` bytes repeats if it starts at any other place, in the same row or
    another; all its bytes go, at every place. Spans are (start, end) byte offsets of the removed
    runs. Null texts count as empty, texts shorter than ``length`` stay whole, and rows with equal
    texts repeat each other. What is left may not be valid UTF-8, so ``kept`` is binary.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), *text_key(F.col(text_col)), utf8(F.col(text_col)).alias("data"))

    def file_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, anchor, first, last, places = segments(batch.column(2).to_pylist(), length)
            keys = [batch.column(i).take(pa.array(text)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(anchor), *keys, pa.array(first << 32 | last), pa.array(places)], ["anchor", *KEYS, "run", "places"])

    filed = rows.select(*KEYS, "data").mapInArrow(file_segments, "anchor long, key_a long, key_b long, run long, places long")
    again = filed.groupBy("anchor").agg(F.sum("places").alias("places")).where("places > 1").select("anchor")
    wanted = filed.drop("places").join(again, "anchor").groupBy(*KEYS).agg(F.collect_set(F.struct("anchor", "run")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            keys = list(zip(*(batch.column(i).to_pylist() for i in (1, 2))))
            # Copies of a text follow each other: the first two stand for all.
            copies = 0
            for i, key in enumerate(keys):
                copies = copies + 1 if key == before else 0
                before = key
                if copies > 1:
                    continue
                data, runs = batch.column(3)[i].as_py(), batch.column(4)[i].values
                anchor, run = (runs.field(j).to_numpy() for j in (0, 1))
                pieces = [data[r >> 32 : (r & LOW32) + length] for r in run.tolist()]
                n = len(run)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), *(pa.array(np.full(n, k)) for k in key), pa.array(run), pa.array(pieces, pa.binary())], ["anchor", *KEYS, "run", "piece"])

    pieces = rows.join(wanted, KEYS).select("doc_id", *KEYS, "data", "runs").sortWithinPartitions(*KEYS).mapInArrow(
        cut, "anchor long, key_a long, key_b long, run long, piece binary"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, list[tuple[int, int, int]]] = {}
        here: dict[bytes, list[tuple[int, int, int]]] = {}  # the pieces of one anchor
        whole: list[tuple[int, int, int, int]] = []
        size, before = 0, None

        def close_anchor() -> int:
            """Set the anchor's pieces aside for sorting, and return their size."""
            if len(here) == 1:
                # Equal pieces that no other shares its anchor with repeat whole; nothing is left to compare.
                [(piece, owners)] = here.items()
                if len(owners) > 1:
                    whole.extend((ka, kb, run >> 32, (run >> 32) + len(piece)) for ka, kb, run in owners)
                    here.clear()
            held.update(here)
            added = sum(map(len, here))
            here.clear()
            return added

        def results() -> pa.RecordBatch:
            found = whole.copy()
            for (piece, owners), hits in zip(held.items(), repeated_starts(list(held), length) if held else []):
                if len(owners) > 1:
                    hits = np.ones(len(hits), bool)
                edge = np.diff(hits.astype(np.int8), prepend=0, append=0)
                for a, b in zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist()):
                    found += [(ka, kb, (run >> 32) + a, (run >> 32) + b - 1 + length) for ka, kb, run in owners]
            held.clear()
            whole.clear()
            columns = zip(*found) if found else [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [*KEYS, "start", "end"])

        for batch in batches:
            for anchor, ka, kb, run, piece in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != before:
                    size += close_anchor()
                    if size > SHARD_BYTES or len(whole) > SHARD_BYTES:
                        yield results()
                        size = 0
                before = anchor
                here.setdefault(piece, []).append((ka, kb, run))
        close_anchor()
        if held or whole:
            yield results()

    found = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "key_a long, key_b long, start long, end long")
    spans = found.groupBy(*KEYS).agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for data, own in zip(batch.column(3), batch.column(4)):
                data, own = data.as_py(), own.values
                gone = merged_spans(own.field(0).to_numpy(), own.field(1).to_numpy()) if own is not None else []
                edges = [0, *(x for span in gone for x in span), len(data)]
                removed.append([{"start": a, "end": b} for a, b in gone])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            sizes = pa.array([len(d) for d in batch.column(3).to_pylist()], pa.int64())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(removed, kind), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.join(spans, KEYS, "left").select("doc_id", *KEYS, "data", "spans").mapInArrow(
        remove, f"doc_id {id_type}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    )
