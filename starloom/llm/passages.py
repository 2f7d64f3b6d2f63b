"""Find passages that nearly repeat a passage of another text, by compact windows of min-hashes.

A text is the sequence of its word shingles, and several hash functions rank them. For one
function, every stretch of at least ``least`` shingles has a smallest hash, and the stretches with
their minimum at the same place form a compact window: how far they reach to the left and to
the right. The windows are nodes of the Cartesian tree over the hashes, few enough to shuffle.

Most windows have a minimum that no other text has. To find the others, all texts first send their
minima alone, cut short and packed together, and learn which of them occur elsewhere. Only the windows
of these are sent whole.

Windows with equal minima hint at a shared passage and tie a place in one text to a place in
the other. Texts that enough functions tie together are compared shingle by shingle. In a small
group of equal minima every two windows are tied. A crowded group may share no more than a common
sentence, so it is split by signatures: the minima of further functions over the same stretch.
Windows with one signature share a passage, so each is tied only to the group's leader and to the one
that is most alike, first inside each task and then across tasks. A passage in a third of all texts thus never meets
in one place.

Such ties can miss a link between two other members. So once the links are known, the windows of one signature are looked at
again: where they are not all known to repeat one passage, every two that may still be strangers are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.exact_repeats import merged_spans
from starloom.llm.frames import join_small, stored, utf8
from starloom.llm.textops import TextBlock, chunks, mix, shingle_hashes, sliding_min, smaller

SHINGLE = 5
LEAST_WORDS = 50
SIMILARITY = 0.8
FUNCTIONS = 8
AGREEING = 2
FUNCTION_BITS = 7
CROWD = 8
"""A group of more equal minima than this is split by signatures."""
FINE_BITS = np.uint64(16)
LOW24 = np.uint64((1 << 24) - 1)
LOW32 = (1 << 32) - 1
BRIEF_BYTES = 5
"""What is sent of a minimum besides its bucket. Different minima that look equal cost a little work, and change no result."""
PACKED = "bucket long, crowded boolean, keys binary, sizes binary, minima binary, seen binary"
WINDOW = "minimum long, key long, place long, span long, signed boolean, tie binary"
TIES = "key long, function long, lead long, tie long, low long, high long"
LABELS = "signature long, label long, key long"
NEAR = "signature long, label long, key long, place long, span long, slices long, near binary"
STRANGERS = "key long, lead long, tie long, low long, high long"
MEETING = 1000
"""Larger groups of windows with one signature are cut into slices of about this many, and every two slices meet in a task of their own."""
TIE = np.dtype([("key", "<i8"), ("place", "<i8"), ("span", "<i8")])


def shingles(block: TextBlock) -> np.ndarray:
    """A hash for each word of a block, of the shingle that starts there."""
    found = shingle_hashes(block.word_hashes(), SHINGLE)
    return np.append(found, np.zeros(len(block.word_start) - len(found), np.uint64))


def minimum_places(hashes: np.ndarray, first: np.ndarray, counts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ranks, place, run): the places of the runs hashes[first:first+count] that are the minimum of some stretch of ``least`` values.

    Of equal hashes the leftmost is the smallest, so the ranks that are compared hold the place too.
    """
    own = np.arange(len(hashes), dtype=np.uint64)
    ranks = hashes & ~LOW24 | own & LOW24
    low = sliding_min(ranks, least)
    long = np.flatnonzero(counts >= least)
    if not len(low) or not len(long):
        return ranks, np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts, sizes = first[long], counts[long] - least + 1
    valid = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    places = valid + (low[valid] - own[valid] & LOW24).astype(np.int64)
    places = places[np.append(True, places[1:] != places[:-1])]
    return ranks, places, long[np.searchsorted(starts, places, "right") - 1]


def compact_windows(hashes: np.ndarray, first: np.ndarray, counts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, left, right): the compact windows of each run hashes[first:first+count], ends included.

    A value has a window only if it is the minimum of some stretch of ``least`` values. The next
    smaller value on either side is such a minimum too, so the Cartesian tree is built over these few alone.
    """
    ranks, places, run = minimum_places(hashes, first, counts, least)
    left, right = first[run].tolist(), (first + counts - 1)[run].tolist()
    values, where, runs, stack = ranks[places].tolist(), places.tolist(), run.tolist(), []
    for i, value in enumerate(values):
        if stack and runs[stack[-1]] != runs[i]:
            stack = []
        while stack and values[stack[-1]] > value:
            right[stack.pop()] = where[i] - 1
        if stack:
            left[i] = where[stack[-1]] + 1
        stack.append(i)
    return places, np.array(left, np.int64), np.array(right, np.int64)


def ranking(base: np.ndarray, function: int) -> np.ndarray:
    """The hashes by which one function ranks shingles."""
    return mix(base * np.uint64(2 * function + 3) + np.uint64(function))


def named(hashes: np.ndarray, function: int) -> np.ndarray:
    """Minima whose last bits name their function."""
    return hashes & ~np.uint64(FUNCTION_BITS) | np.uint64(function)


def text_minima(texts: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, minimum) of all windows."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for low, high in chunks(texts):
        block = TextBlock([t.lower() for t in texts[low:high]])
        base, counts = shingles(block), np.maximum(block.word_counts - SHINGLE + 1, 0)
        for function in range(FUNCTIONS):
            hashes = ranking(base, function)
            _, place, text = minimum_places(hashes, block.word_first[:-1], counts, least)
            found.append((text + low, named(hashes[place], function)))
    return tuple(np.concatenate(x) for x in zip(*found))


def block_windows(block: TextBlock, base: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """(minimum, text, place, left, right) of all windows of a block, counted in its words."""
    found, first = [], block.word_first[:-1]
    for function in range(FUNCTIONS):
        hashes = ranking(base, function)
        place, left, right = compact_windows(hashes, first, np.maximum(block.word_counts - SHINGLE + 1, 0), least)
        found.append((named(hashes[place], function), np.searchsorted(first, place, "right") - 1, place, left, right))
    return tuple(np.concatenate(x) for x in zip(*found))


def brief(minimum: np.ndarray, buckets: int) -> np.ndarray:
    """Short names of minima: the bucket is the remainder by ``buckets``, and the quotient has ``BRIEF_BYTES`` bytes."""
    quotient, bucket = np.divmod(mix(minimum), np.uint64(buckets))
    return (quotient & np.uint64((1 << 8 * BRIEF_BYTES) - 1)) * np.uint64(buckets) + bucket


def packed(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of whole numbers, all first bytes before all second ones, which compresses well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes, width: int) -> np.ndarray:
    """The numbers that ``packed`` has packed."""
    found = np.zeros((len(data) // width, 8), np.uint8)
    found[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return found.view("<u8").ravel()


def pack_minima(keys: np.ndarray, text: np.ndarray, name: np.ndarray, buckets: int) -> pa.RecordBatch:
    """The short names of the minima of a batch of texts, a row for each bucket.

    Where many windows have one minimum, two texts show its bucket that it is crowded. The others
    know it already, and go to any bucket.
    """
    order = np.lexsort((text, name))
    text, name = text[order], name[order]
    start = np.flatnonzero(np.append(True, (name[1:] != name[:-1]) | (text[1:] != text[:-1]))[: len(name)])
    seen = np.diff(np.append(start, len(name)))
    text, name = text[start], name[start]
    at, _ = group_places(name)
    group = np.cumsum(at == 0) - 1
    crowded = np.bincount(group, seen)[group] > CROWD if len(name) else np.zeros(0, bool)
    seen = np.where(crowded, CROWD + 1, seen)
    known = crowded & (at > 1)
    bucket = np.where(known, mix(keys[text].view(np.uint64)) % np.uint64(buckets), name % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((text, bucket, known))
    text, name, seen, known, bucket = (c[order] for c in (text, name, seen, known, bucket))
    edges = np.flatnonzero(np.append(True, (bucket[1:] != bucket[:-1]) | (known[1:] != known[:-1]))[: len(name)])
    rows = []
    for low, high in zip(edges, np.append(edges[1:], len(name))):
        first = np.flatnonzero(np.append(True, text[low + 1 : high] != text[low : high - 1]))
        minima = packed(name[low:high], 8) if known[low] else packed(name[low:high] // np.uint64(buckets), BRIEF_BYTES)
        rows.append((bucket[low], known[low], keys[text[low + first]].tobytes(), packed(np.diff(np.append(first, high - low)), 4), minima, packed(seen[low:high], 1)))
    kinds = [pa.int64(), pa.bool_(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [[]] * 6, kinds)], PACKED_NAMES)


def shared_minima(bucket: int, rows: list[tuple], buckets: int) -> pa.RecordBatch:
    """The minima of one bucket that several texts have, a row for each text and minimum; those of crowded groups are inverted, and so negative."""
    columns = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    spread = [(np.repeat(np.frombuffer(keys, np.int64), unpacked(sizes, 4).astype(np.int64)), minima, seen, known) for known, keys, sizes, minima, seen in rows]
    columns += [(keys, ~unpacked(minima, 8).astype(np.int64)) for keys, minima, _, known in spread if known]
    met = [(keys, unpacked(minima, BRIEF_BYTES), unpacked(seen, 1)) for keys, minima, seen, known in spread if not known]
    if met:
        keys, minima, seen = (np.concatenate(c) for c in zip(*met))
        order = np.argsort(minima, kind="stable")
        keys, minima, seen = keys[order], minima[order], seen[order]
        at, size = group_places(minima)
        group = np.cumsum(at == 0) - 1
        crowded = np.bincount(group, seen)[group] > CROWD
        name = (minima * np.uint64(buckets) + np.uint64(bucket)).astype(np.int64)
        columns.append((keys[size > 1], np.where(crowded, ~name, name)[size > 1]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*columns)], ["key", "minimum"])


def group_places(minimum: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place in its group, size of its group) of each of the sorted minima."""
    starts = np.flatnonzero(np.append(True, minimum[1:] != minimum[:-1])) if len(minimum) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(minimum)))
    return np.arange(len(minimum)) - np.repeat(starts, sizes), np.repeat(sizes, sizes)


def all_pairs(minimum: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(member, other): every two windows of different texts in the small groups of windows sorted by minimum and key."""
    found = [(np.zeros(0, np.int64),) * 2]
    for step in range(1, CROWD):
        member = np.arange(step, len(minimum))
        member = member[(minimum[step:] == minimum[:-step]) & (key[step:] != key[:-step])]
        found.append((member, member - step))
    return tuple(np.concatenate(x) for x in zip(*found))


def signatures(base: np.ndarray, minimum: np.ndarray, place: np.ndarray, left: np.ndarray, right: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(signature, index of its window): a window's minimum with two other functions' minima, for each stretch of ``least`` shingles in it.

    The last ``FINE_BITS`` bits come from two functions more: they don't divide a group, but put stretches that are more alike next to each other.
    """
    start = np.maximum(left, place - least + 1)
    count = np.minimum(place, right - least + 1) - start + 1
    lows = [sliding_min(ranking(base, function), least) for function in range(FUNCTIONS)]
    found = []
    for function in range(FUNCTIONS):
        own = np.flatnonzero(minimum & FUNCTION_BITS == function)
        index, before = np.repeat(own, count[own]), np.cumsum(count[own]) - count[own]
        at = start[index] + np.arange(len(index)) - np.repeat(before, count[own])
        value = mix(minimum.view(np.uint64)[index])
        for other in (function + 1, function + 3):
            value = mix(value + lows[other % FUNCTIONS][at])
        fine = mix(value + lows[(function + 2) % FUNCTIONS][at] + mix(lows[(function + 5) % FUNCTIONS][at]))
        value = value >> FINE_BITS << FINE_BITS | fine >> np.uint64(64) - FINE_BITS
        new = np.append(True, value[1:] != value[:-1])[: len(value)]
        found.append((value[new].view(np.int64), index[new]))
    return tuple(np.concatenate(x) for x in zip(*found))


def wanted_windows(block: TextBlock, base: np.ndarray, least: int, minima: pa.ListArray, buckets: int) -> tuple[np.ndarray, ...]:
    """(minimum, text, place, left, right, crowded) of the windows whose minima are listed for their text; those of crowded groups are listed inverted."""
    wanted = minima.flatten().to_numpy()
    minimum, text, place, left, right = block_windows(block, base, least)
    owner = np.repeat(np.arange(len(minima)), pc.list_value_length(minima).to_numpy())
    # A text wants its own minima only, so each is looked up together with its text.
    known = mix(np.where(wanted < 0, ~wanted, wanted).view(np.uint64) + mix(owner.astype(np.uint64)))
    order = np.argsort(known)
    asked = mix(brief(minimum, buckets) + mix(text.astype(np.uint64)))
    at = order[np.minimum(np.searchsorted(known[order], asked), len(known) - 1)]
    shared = known[at] == asked
    return tuple(c[shared] for c in (minimum.view(np.int64), text, place, left, right, wanted[at] < 0))


def surroundings(block: TextBlock, base: np.ndarray, text: np.ndarray, place: np.ndarray, reach: int) -> np.ndarray:
    """Short hashes of the shingles up to ``reach`` places before and after each place, zero beyond the text."""
    at = place[:, None] + np.arange(-reach, reach + 1)
    first = block.word_first[text][:, None]
    inside = (at >= first) & (at <= first + block.word_counts[text][:, None] - SHINGLE)
    return np.where(inside, np.maximum(base[np.clip(at, 0, len(base) - 1)] >> np.uint64(48), np.uint64(1)), np.uint64(0)).astype(np.uint16)


def common_shingles(near: np.ndarray) -> np.ndarray:
    """How many shingles around window i also stand around window j, repeats included, for all i and j."""
    size = len(near)
    row, column = np.nonzero(near)
    found, times = np.unique(near[row, column].astype(np.int64) * size + row, return_counts=True)
    shingle, row = found // size, found % size
    shared = np.bincount(shingle)[shingle] > 1
    shingle, row, times = np.unique(shingle[shared], return_inverse=True)[1], row[shared], times[shared]
    common = np.zeros((size, size), np.float32)
    for low in range(0, int(shingle.max(initial=-1)) + 1, 4096):
        part = slice(*np.searchsorted(shingle, (low, low + 4096)))
        counts = np.zeros((size, 4096), np.float32)
        counts[row[part], shingle[part] - low] = times[part]
        common += counts @ (counts > 0).astype(np.float32).T
    return common


def tie_windows(minimum: np.ndarray, key: np.ndarray, place: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(leader, member, other) for windows sorted by signature and key: the smallest key leads its group, and who is tied to whom.

    Every window is tied to the leader and to the window before it; the smaller key is always the other one.
    """
    at, size = group_places(minimum >> FINE_BITS.astype(np.int64))
    starts = np.flatnonzero(at == 0)
    leaders = np.lexsort((key, np.arange(len(key)) - at))[starts]
    leader, own = np.repeat(leaders, size[starts]), np.arange(len(key))
    before = np.where(at > 0, own - 1, leader)
    near = np.flatnonzero((key != key[before]) & (before != leader) & (own != leader))
    far = np.flatnonzero(key != key[leader])
    turned = key[near] < key[before[near]]
    member, other = np.where(turned, before[near], near), np.where(turned, near, before[near])
    return leaders, np.concatenate([far, member]), np.concatenate([leader[far], other])


def tie_batch(columns: list[np.ndarray], member: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    """Ties as rows: a text's place, and the other text's key, place and span in bytes."""
    _, key, place, span = columns
    # Several signatures tie the same two places.
    same = mix(mix(mix(key[member].view(np.uint64)) + key[other].view(np.uint64)) + (place[member] << 32 | place[other]).view(np.uint64))
    once = np.unique(same, return_index=True)[1]
    member, other = member[once], other[once]
    tie = np.zeros(len(member), TIE)
    tie["key"], tie["place"], tie["span"] = key[other], place[other], span[other]
    data = pa.Array.from_buffers(pa.binary(), len(tie), [None, pa.py_buffer(np.arange(len(tie) + 1, dtype=np.int32) * TIE.itemsize), pa.py_buffer(tie.tobytes())])
    spread = mix(key[member].view(np.uint64) + place[member].view(np.uint64)).view(np.int64)  # a tie goes anywhere
    return pa.RecordBatch.from_arrays([*map(pa.array, (spread, key[member], place[member], span[member], np.ones(len(tie), bool))), data], WINDOW_NAMES)


def longest_stretch(gain: np.ndarray, here: int) -> tuple[int, int]:
    """(first, last) of the longest stretch around ``here`` whose gains do not add up to a loss; ``gain`` holds running sums."""
    least = np.minimum.accumulate(gain[: here + 1])
    first = np.searchsorted(-least, -gain[here + 1 :])
    sizes = np.where(first <= here, np.arange(here + 1, len(gain)) - first, 0)
    last = int(np.argmax(sizes))
    return min(int(first[last]), here), here + last


def similar_stretches(own: np.ndarray, other: np.ndarray, ties: list[tuple[int, int]], least: int, similarity: float) -> list[tuple[int, int, int, int]]:
    """(first, last, other first, other last) of the stretches of ``own`` that nearly repeat one of ``other``.

    From a tied place a stretch grows to both sides as long as it has matches enough for its gaps, and
    counts if the two stretches' shingle sets have at least the given Jaccard similarity.
    """
    order = np.argsort(other, kind="stable")
    known = other[order]
    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
    match, where = known[at] == own, order[at]
    # A gap costs as much as makes the sets too different; failing that, a stretch without gaps is tried.
    gains = [np.append(0, np.cumsum(np.where(match, 1.0, -cost))) for cost in (2 * similarity / max(1 - similarity, 1e-9), 1e9)]
    gains[0] = np.round(gains[0], 6)

    def candidates(here: int) -> Iterator[tuple[int, int]]:
        first, last = longest_stretch(gains[0], here)
        if last - first + 1 >= least:
            # Gaps at the ends belong to the surroundings, unless the stretch would be too short without them.
            inner = first + np.flatnonzero(match[first : last + 1])
            end = max(int(inner[-1]), min(last, int(inner[0]) + least - 1))
            yield min(int(inner[0]), end - least + 1), end
        for gain in gains:
            yield here - int(np.argmin(gain[: here + 1][::-1])), here + int(np.argmax(gain[here + 1 :]))

    found: list[tuple[int, int, int, int]] = []
    for here, there in sorted(ties):
        if not 0 <= here < len(own) or not match[here] or found and here <= found[-1][1]:
            continue
        for first, last in candidates(here):
            if last - first + 1 < least:
                continue
            # The other stretch reaches as far from its tied place, or to where the same shingles stand if words were added or left out.
            low, high = max(0, there - here + first), min(len(other) - 1, there - here + last)
            moved = [int(where[x]) if match[x] and abs(where[x] - y) <= (last - first) // 4 else y for x, y in ((first, low), (last, high))]
            a = set(own[first : last + 1].tolist())
            for low, high in ((low, high), moved):
                b = set(other[low : high + 1].tolist())
                if len(a & b) >= similarity * len(a | b):
                    found.append((first, last, low, high))
                    break
            else:
                continue
            break
    return found


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """(key, first_id, passages): the texts that share passages of at least ``least_words`` words with another row.

    ``key`` is ``xxhash64`` of the text. A passage is (start, end, repeats, leader): word offsets, whether
    a text that leads it holds the passage too, and that text's key. Of two texts the one with the smaller key leads, so
    one text keeps what all share. Rows with equal texts are copies of the row with the smallest id,
    ``first_id``, which is null where a text occurs once; their whole text is a passage of its own.
    ASCII case is ignored. Null and short texts share nothing, nor does a text that repeats only itself.
    Minima meet in as many buckets as there are shuffle partitions, and a task holds one bucket at a time:
    set ``spark.sql.shuffle.partitions`` to suit the data.
    """
    # Every user of ``texts`` reads all its columns, so that the texts are shuffled once.
    least = least_words - SHINGLE + 1
    rows = docs.select(F.col(id_col).alias("doc_id"), utf8(F.col(text_col)).alias("data")).withColumn("key", F.xxhash64("data"))
    texts = rows.groupBy("key").agg(F.first("data").alias("data"), F.count("*").alias("n"), F.min("doc_id").alias("first_id"))

    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The minima of all windows, packed."""
        for batch in smaller(batches):
            text, minimum = text_minima(batch.column(1).to_pylist(), least)
            yield pack_minima(batch.column(0).to_numpy(), text, brief(minimum, buckets), buckets)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's minima that other texts have too, from one bucket after the other."""
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for bucket, own in groupby(rows, key=itemgetter(0)):
            yield shared_minima(bucket, [row[1:] for row in own], buckets)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The windows whose minima other texts have, those of crowded groups under their signatures; of equal signatures in a batch only the leader goes on, with ties to the others."""
        for batch in smaller(batches, 1000):
            found, few, data, keys, minima = [], [], batch.column(1).to_pylist(), batch.column(0).to_numpy(), batch.column(2)
            for low, high in chunks(data):
                block = TextBlock([t.lower() for t in data[low:high]])
                base = shingles(block)
                minimum, text, place, left, right, crowded = wanted_windows(block, base, least, minima.slice(low, high - low), buckets)
                first = block.word_first[text]
                columns = minimum, keys[low + text], place - first, left - first << 32 | right - first
                few.append([c[~crowded] for c in columns])
                chosen = np.flatnonzero(crowded)
                signature, index = signatures(base, *(c[chosen] for c in (columns[0], place, left, right)), least)
                found.append((signature, *(c[chosen[index]] for c in columns[1:])))
            for columns, signed in ((few, False), (found, True)):
                columns = [np.concatenate(x) for x in zip(*columns)] if columns else [np.zeros(0, np.int64)] * 4
                first = np.arange(len(columns[0]))
                if signed:
                    order = np.lexsort((columns[2], columns[1], columns[0]))
                    columns = [c[order] for c in columns]
                    leaders, member, other = tie_windows(*columns)
                    yield tie_batch(columns, member, other)
                    first = np.union1d(leaders, np.flatnonzero(group_places(columns[0])[0] == 0))
                yield pa.RecordBatch.from_arrays([*(pa.array(c[first]) for c in columns), pa.array(np.full(len(first), signed)), pa.nulls(len(first), pa.binary())], WINDOW_NAMES)

    def untie(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Ties by signature; several functions agree in each."""
        tie = np.frombuffer(b"".join(batch.column(5).to_pylist()), TIE)
        lead_key, lead_place, span = (np.ascontiguousarray(tie[c]) for c in TIE.names)
        columns = [batch.column(1), np.full(len(tie), (1 << AGREEING) - 1), lead_key, batch.column(2).to_numpy() << 32 | lead_place, span >> 32, span & LOW32]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], TIE_NAMES)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ties of windows with one minimum, every two of them, and of windows with one signature."""
        few = rest = [np.zeros(0, np.int64)] * 4
        for batch in batches:
            yield untie(batch.filter(batch.column(5).is_valid()))
            batch = batch.filter(batch.column(5).is_null())
            new = batch.filter(pc.invert(batch.column(4)))
            minimum, key, place, span = columns = [np.concatenate([r, c.to_numpy()]) for r, c in zip(few, new.columns)]
            member, other = all_pairs(minimum, key)
            fresh = member >= len(few[0])
            member, other = member[fresh], other[fresh]
            pairs = [key[member], 1 << (minimum[member] & FUNCTION_BITS), key[other], place[member] << 32 | place[other], span[other] >> 32, span[other] & LOW32]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in pairs], TIE_NAMES)
            few = [c[-CROWD:] for c in columns]  # the last group may go on
            new = batch.filter(batch.column(4))
            columns = [np.concatenate([r, c.to_numpy()]) for r, c in zip(rest, new.columns)]
            leaders, member, other = tie_windows(*columns)
            fresh = np.maximum(member, other) >= len(rest[0])
            yield untie(tie_batch(columns, member[fresh], other[fresh]))
            if len(leaders):  # the last group may go on: its leader and its latest window stay
                keep = np.unique([leaders[-1], len(columns[0]) - 1])
                rest = [c[keep] for c in columns]

    shared = texts.mapInArrow(find, PACKED).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(meet, "key long, minimum long")
    minima = shared.groupBy("key").agg(F.collect_list("minimum").alias("minima"))
    signed = texts.join(minima, "key").select("key", "data", "minima", "n", "first_id").mapInArrow(sign, WINDOW)
    ties = signed.repartition(F.shiftright("minimum", int(FINE_BITS))).sortWithinPartitions("minimum", "key", "place").mapInArrow(lead, TIES)
    pairs = ties.groupBy("key", "lead").agg(
        F.bit_or("function").alias("functions"), F.min("low").alias("low"), F.max("high").alias("high"), F.collect_set("tie").alias("ties")
    ).where(F.bit_count("functions") >= AGREEING)

    def lend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The shingles of leading texts between ``low`` and ``high``, addressed to the texts tied to them."""
        before = own = None
        for part in smaller(batches, 1000):
            out = []
            for low, high, lead, data in zip(*(part.column(i) for i in (1, 2, 3, 5))):
                if lead.as_py() != before:
                    before, own = lead.as_py(), short_shingles(data.as_py())
                out.append(own[low.as_py() : high.as_py() + 1].tobytes())
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), part.column(3), part.column(4), pa.array(out, pa.binary())], ["key", "low", "lead", "ties", "shingles"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller(batches, 1000):
            found = []
            for key, data, lent_to in zip(*batch.columns[:3]):
                own = short_shingles(data.as_py())
                for x in lent_to.as_py():
                    tied, other = [(t >> 32, (t & LOW32) - x["low"]) for t in x["ties"]], np.frombuffer(x["shingles"], np.uint32)
                    for first, last, low, high in similar_stretches(own, other, tied, least, similarity):
                        found.append((key.as_py(), first, last + SHINGLE, True, x["lead"]))
                        found.append((x["lead"], low + x["low"], high + x["low"] + SHINGLE, False, None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 5, PASSAGE_TYPES)], ["key", "start", "end", "repeats", "leader"])

    def compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """The passages that tied texts share."""
        leaders = texts.withColumnRenamed("key", "lead")
        lent = pairs.join(leaders, "lead").select("key", "low", "high", "lead", "ties", *texts.columns[1:]).mapInArrow(
            lend, "key long, low long, lead long, ties array<long>, shingles binary"
        ).groupBy("key").agg(F.collect_list(F.struct("lead", "low", "ties", "shingles")).alias("lent"))
        return texts.join(lent, "key").select("key", "data", "lent", *texts.columns[2:]).mapInArrow(check, "key long, start long, end long, repeats boolean, leader long")

    words = F.regexp_count(F.col("data").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    copies = texts.where("n > 1").select("key", F.lit(0).cast("long").alias("start"), words.alias("end"), F.lit(False).alias("repeats"), F.lit(None).cast("long").alias("leader"), "first_id").where(F.col("end") >= least_words)
    crowds = minima.select("key", F.filter("minima", lambda m: m < 0).alias("crowded")).where(F.size("crowded") > 0)
    passage = F.struct("start", "end", "repeats", "leader")
    found = stored(compare(pairs, texts).unionByName(copies, True).unionByName(crowds, True).groupBy("key").agg(
        F.max("first_id").alias("first_id"), F.collect_set(F.when(F.col("start").isNotNull(), passage)).alias("passages"), F.max("crowded").alias("crowded")
    ))

    # Where windows of one signature are not all known to repeat one passage, the others are compared too.
    reach = connected_components(passage_links(found), "key", "leader").toDF("key", "root")
    crowds = stored(found.where("crowded is not null").join(reach, "key", "left").select(
        "key", "crowded", F.coalesce("root", "key").alias("root"), F.filter("passages", lambda p: p["repeats"]).alias("repeats"), "first_id"
    ))

    def members(some: DataFrame) -> DataFrame:
        """The texts with these keys, of copies the first."""
        return join_small(rows.select("key", "data", "doc_id"), some, ["key"], "inner").where(F.coalesce(F.col("doc_id") == F.col("first_id"), F.lit(True)))

    def signed_windows(batch: pa.RecordBatch) -> Iterator[tuple]:
        """For some texts at a time, (low, high, block, base) and (signature, label, key, text, place, left, right) of their windows in crowded groups.

        The label is the text's class where the text is known to repeat a passage of another, else the text's own key.
        """
        keys, data, roots = batch.column(0).to_numpy(), batch.column(1).to_pylist(), batch.column(3).to_numpy()
        for low, high in chunks(data):
            block = TextBlock([t.lower() for t in data[low:high]])
            base, spans = shingles(block), batch.column(4).slice(low, high - low)
            minimum, text, place, left, right, _ = wanted_windows(block, base, least, batch.column(2).slice(low, high - low), buckets)
            signature, index = signatures(base, minimum, place, left, right, least)
            first = np.repeat(block.word_first[:-1], pc.list_value_length(spans).to_numpy())
            start, end = (spans.flatten().field(i).to_numpy() + first for i in (0, 1))
            edge = np.zeros(len(base) + 1, np.int64)
            np.add.at(edge, start, 1)
            np.add.at(edge, end - SHINGLE + 1, -1)
            repeated = np.cumsum(edge)[place[index]] > 0
            signature, text = signature >> FINE_BITS.astype(np.int64), text[index]
            once = np.unique(mix(mix(signature.view(np.uint64)) + (text * 2 + repeated).view(np.uint64)), return_index=True)[1]
            text, index = text[once], index[once]
            label = np.where(repeated[once], roots[low + text], keys[low + text])
            yield (low, high, block, base), (signature[once], label, keys[low + text], text, place[index], left[index], right[index])

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller(batches, 1000):
            for _, columns in signed_windows(batch):
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns[:3])], ["signature", "label", "key"])

    def look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The windows of the signatures that are asked of each text, with the shingles around them."""
        for batch in smaller(batches, 1000):
            for (low, high, block, base), columns in signed_windows(batch):
                asked = batch.column(5).slice(low, high - low)
                signature, slices = (asked.flatten().field(i).to_numpy() for i in (0, 1))
                owner = np.repeat(np.arange(high - low), pc.list_value_length(asked).to_numpy())
                wanted = mix(mix(signature.view(np.uint64)) + owner.view(np.uint64))
                order = np.argsort(wanted)
                own = mix(mix(columns[0].view(np.uint64)) + columns[3].view(np.uint64))
                at = order[np.minimum(np.searchsorted(wanted[order], own), len(wanted) - 1)]
                chosen = wanted[at] == own
                signature, label, key, text, place, left, right = (c[chosen] for c in columns)
                first = block.word_first[text]
                near = pa.array([x.tobytes() for x in surroundings(block, base, text, place, least + SHINGLE)], pa.binary())
                columns = signature, label, key, place - first, left - first << 32 | right - first, slices[at[chosen]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), near], NEAR_NAMES)

    def meet_strangers(group: pa.Table) -> pa.Table:
        """The pairs of windows with different labels that have shingles enough in common for a passage."""
        key, label, place, span, own, low, high = (group[c].to_numpy() for c in ("key", "label", "place", "span", "slice", "slice_a", "slice_b"))
        common = common_shingles(np.frombuffer(b"".join(group["near"].to_pylist()), np.uint16).reshape(len(key), -1))
        alike = np.maximum(common, common.T) >= least * 2 * similarity / (1 + similarity) - 1e-3
        apart = (own[:, None] != own) | (low[0] == high[0])
        member, other = np.nonzero(alike & apart & (label[:, None] != label) & (key[:, None] > key))
        return pa.table([key[member], key[other], place[member] << 32 | place[other], span[other] >> 32, span[other] & LOW32], STRANGER_NAMES)

    # Two windows alone were tied to each other already.
    shown = ["key", "data", "crowded", "root", "repeats"]
    group = Window.partitionBy("signature")
    mixed = members(crowds).select(shown).mapInArrow(labelled, LABELS).select(
        "key", "signature", F.min("label").over(group).alias("least"), F.max("label").over(group).alias("most"), F.count("*").over(group).alias("n")
    ).where("least < most AND n > 2").groupBy("key").agg(F.collect_set(F.struct("signature", F.ceil(F.col("n") / MEETING).alias("slices"))).alias("asked"))
    asked = stored(crowds.join(mixed, "key"))
    windows = members(asked).select(*shown, "asked").mapInArrow(look_around, NEAR).withColumn("slice", F.pmod(F.xxhash64("key"), "slices"))
    windows = windows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    windows = windows.withColumn("slice_a", F.least("slice", "other")).withColumn("slice_b", F.greatest("slice", "other"))
    strangers = stored(windows.groupBy("signature", "slice_a", "slice_b").applyInArrow(meet_strangers, STRANGERS).groupBy("key", "lead").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.collect_set("tie").alias("ties")
    ))
    tied = strangers.select("key").union(strangers.select("lead")).distinct().join(crowds.select("key", "first_id"), "key")
    more = stored(compare(strangers, members(tied).select("key", "data").dropDuplicates(["key"])).groupBy("key").agg(F.collect_set(passage).alias("more")))
    passages = F.sort_array(F.array_union("passages", F.coalesce("more", F.array().cast(found.schema["passages"].dataType))))
    return join_small(found, more, ["key"], "left").select("key", "first_id", passages.alias("passages")).where(F.size("passages") > 0)


def passage_links(found: DataFrame) -> DataFrame:
    """(key, leader): every text with the texts whose passages it repeats."""
    return found.select("key", F.explode("passages.leader").alias("leader")).where("leader is not null").distinct()


def passage_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """(doc_id, text_key, class_id, links, passages, repeated, first_id): every row with the class of rows it shares passages with.

    ``class_id`` is the smallest id that shared passages lead to, from text to text; a row that shares none is
    a class of its own. ``links`` counts the other texts that a text is linked to; where more than ``CROWD``
    windows meet, texts that are known to repeat one passage are not compared with each other again. A passage's
    ``leader`` is the ``text_key`` of such a text. ``repeated`` tells whether another row keeps a passage
    of this one, ``first_id`` the row that a copy repeats.
    """
    found = stored(repeated_passages(docs, id_col, text_col, **options))
    own = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(utf8(F.col(text_col))).alias("key"))
    links = stored(passage_links(found))
    counts = links.union(links.select("leader", "key")).groupBy("key").agg(F.count("*").alias("links"))
    reach = connected_components(links, "key", "leader").toDF("key", "root")
    texts = found.select("key").join(reach, "key", "left").withColumn("root", F.coalesce("root", "key"))
    ids = texts.join(own.groupBy("key").agg(F.min("doc_id").alias("least")), "key").groupBy("root").agg(F.min("least").alias("class_id"))
    classes = found.join(join_small(texts, ids, ["root"], "inner"), "key").join(counts, "key", "left")
    repeated = F.exists("passages", lambda p: p["repeats"]) | (F.col("doc_id") != F.col("first_id"))
    return own.join(classes, "key", "left").select(
        "doc_id", F.col("key").alias("text_key"), F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"), F.coalesce("passages", F.array().cast(found.schema["passages"].dataType)).alias("passages"),
        F.coalesce(repeated, F.lit(False)).alias("repeated"), "first_id",
    )


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the passages that a leading text or an earlier copy holds too.

    What is left of a text is joined where a passage was cut out. Rows of which nothing is left are
    dropped; texts that were blank before stay as they are.
    """
    found = repeated_passages(docs, id_col, text_col, **options).select(F.col("key").alias("_key"), F.col("first_id").alias("_first"), F.col("passages").alias("_passages"))

    @F.pandas_udf("string")
    def cut(data: pd.Series, passages: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(data, passages):
            if text is None:
                out.append(None)
                continue
            block = TextBlock([text])
            edges = np.append(block.word_start, len(text))
            gone = merged_spans(np.array([p["start"] for p in own if p["repeats"]]), np.array([p["end"] for p in own if p["repeats"]]))
            ends = [0, *(int(edges[x]) for span in gone for x in span), len(text)]
            out.append(b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2])).decode())
        return pd.Series(out, dtype=object)

    # Whole rows travel as one column, so that no name of theirs can clash.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    joined = docs.select(row.alias("row"), F.xxhash64(utf8(F.col(text_col))).alias("_key")).join(found, "_key", "left")
    text, own_id = F.col("row")[text_col], F.col("row")[id_col]
    is_copy = F.col("_first").isNotNull() & ~own_id.eqNullSafe(F.col("_first"))
    has_repeats = F.coalesce(F.exists("_passages", lambda p: p["repeats"]), F.lit(False))
    # Only texts that lose something are sent to Python. Were ``cut`` deterministic, the filter below would run it
    # again, in a second Python worker beside the first.
    rest = cut.asNondeterministic()(F.when(has_repeats & ~is_copy, utf8(text)), F.col("_passages"))
    left = F.when(is_copy, F.lit("")).when(has_repeats, rest).otherwise(text)
    kept = joined.withColumn("_left", left).where(~(is_copy | has_repeats) | (F.trim("_left") != ""))
    return kept.select(*[F.col("_left").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def short_shingles(data: bytes) -> np.ndarray:
    """The shingle hashes of one text, cut to 32 bits for comparing."""
    block = TextBlock([data.lower()])
    return (shingles(block)[: max(0, len(block.word_start) - SHINGLE + 1)] >> np.uint64(32)).astype(np.uint32)


WINDOW_NAMES, PACKED_NAMES, TIE_NAMES, NEAR_NAMES, STRANGER_NAMES = ([c.split()[0] for c in x.split(", ")] for x in (WINDOW, PACKED, TIES, NEAR, STRANGERS))
PASSAGE_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64()]
