"""Exact top-k search by inner product, pruned by segment means and deviations.

A vector is summarised at several resolutions: cut into 1, 4 and 16 segments, each with
its mean and its deviation around it. For a query q and a vector x, a segment of length n
adds at most n * (mean_q * mean_x + dev_q * dev_x) to their product, which bounds their
distance from below. Candidates are tested coarse to fine against the queries' best scores
so far, a block of queries at a time, and only survivors are compared exactly, in whole numbers.

Rows and queries are dealt to a grid of bounded cells, so neither side has to fit in one
task, and only each cell's k best per query are shuffled on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_VECTORS = 8192
CELL_QUERIES = 4096
SCALE = 1024
RESOLUTIONS = (1, 4, 16)
# Queries and vectors whose bounds and scores are worked out by one matrix product.
BLOCK_QUERIES, BLOCK_VECTORS = 32, 2048
# Doubles add up whole numbers exactly while no sum goes beyond this.
EXACT_SUM = 2.0**52


def summaries(x: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations of each segment; their dot product bounds the inner product."""
    cuts = np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int)
    size = np.diff(cuts)
    mean = np.add.reduceat(x, cuts[:-1], axis=1) / size
    power = np.add.reduceat(x * x, cuts[:-1], axis=1) / size
    return np.hstack([mean, np.sqrt(np.maximum(power - mean * mean, 0))]) * np.sqrt(np.tile(size, 2))


class Best:
    """The k best (score, id) of each query so far; equal scores go to the smaller id."""

    def __init__(self, queries: np.ndarray, rows: np.ndarray, k: int):
        self.queries, self.rows, self.k = queries, rows, k
        self.score = np.full((len(queries), k), -np.iinfo(np.int64).max)
        self.id = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.summary = [summaries(queries.astype(float), s) for s in RESOLUTIONS]
        self.norm = np.linalg.norm(queries.astype(float), axis=1)

    def add(self, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        for first in range(0, len(ids), BLOCK_VECTORS):
            block = slice(first, first + BLOCK_VECTORS)
            self._add_block(vectors[block], ids[block], rows[block])

    def _add_block(self, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        plain = vectors.astype(float)
        levels, longest = [summaries(plain, s) for s in RESOLUTIONS], np.linalg.norm(plain, axis=1).max()
        if longest * self.norm.max() < EXACT_SUM:
            vectors = plain  # the products are the same, and many times faster
        for first in range(0, len(self.queries), BLOCK_QUERIES):
            block = slice(first, first + BLOCK_QUERIES)
            queries, other = self.queries[block].astype(vectors.dtype), rows != self.rows[block, None]
            bar = self.score[block, -1].copy()
            empty = self.id[block, -1] == np.iinfo(np.int64).max
            if empty.any() and other.sum(axis=1).min() > self.k:
                # Nothing to beat yet: the exact scores of the longest vectors that point the right way set the bar.
                bounds = np.where(other, self.summary[-1][block] @ levels[-1].T, -np.inf)
                for i in np.flatnonzero(empty):
                    bar[i] = (vectors[np.argpartition(-bounds[i], self.k - 1)[: self.k]] @ queries[i]).min()
            # Rounding can lower a bound by far less than one; scores are whole numbers.
            least = (bar - 1e-6 * (1 + longest * self.norm[block]))[:, None]
            left = np.arange(len(ids))
            for own, level in zip(self.summary, levels):
                left = left[(own[block] @ level[left].T >= least).any(axis=0)]
            scores = queries @ vectors[left].T
            for i, better in enumerate((scores >= bar[:, None]) & other[:, left], first):
                if better.any():
                    score = np.append(self.score[i], scores[i - first, better].astype(np.int64))
                    found = np.append(self.id[i], ids[left[better]])
                    order = np.lexsort((found, -score))[: self.k]
                    self.score[i], self.id[i] = score[order], found[order]


def search(
    vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): each query row's k highest integer inner products.

    Components become floor(1024 * x). Every other row is a candidate, also one with the
    same id or vector; ties go to the smaller id. Rows whose id or vector is null, and
    vectors with a null or non-finite component, take no part. Vectors of different
    lengths are not comparable and never meet. Each repeated query row has its own result,
    told apart by ``query_row``.
    """
    x = F.col(vector_col)
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(x.isNotNull() & F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"), whole.alias("x"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    )
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    cells, blocks = max(1, -(-total // CELL_VECTORS)), max(1, -(-asked // CELL_QUERIES))
    cells = max(cells, min(total // 256 + 1, vectors.sparkSession.sparkContext.defaultParallelism))
    # Each row is read once and sent to all its cells, as a query and as a candidate.
    deal = lambda n: F.pmod(F.xxhash64("row", "id"), F.lit(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    place = lambda kind, cell, block: F.struct(F.lit(kind).alias("kind"), cell.alias("cell"), block.alias("block"))
    asks = F.when(F.col("is_query"), F.transform(every(cells), lambda cell: place(0, cell, deal(blocks))))
    holds = F.transform(every(blocks), lambda block: place(1, deal(cells), block))
    dealt = rows.select("id", "row", "x", F.explode(F.concat(F.coalesce(asks, F.array().cast("array<struct<kind:int,cell:int,block:int>>")), holds)).alias("to"))
    dealt = dealt.select("id", "row", "x", "to.kind", "to.cell", "to.block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, queries, best = None, [], {}

        def results() -> Iterator[pa.RecordBatch]:
            for own in best.values():
                full = own.id != np.iinfo(np.int64).max
                q, _ = np.nonzero(full)
                columns = [own.rows[q], own.ids[q], own.id[full], own.score[full]]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query_row", "query_id", "vec_id", "score"])

        for batch in batches:
            place = np.column_stack([batch.column(c).to_numpy() for c in ("cell", "block", "kind")]).astype(np.int64)
            size = np.diff(batch.column("x").offsets.to_numpy())
            flat = batch.column("x").flatten().to_numpy()
            ids, numbers = batch.column("id").to_numpy(), batch.column("row").to_numpy()
            offset = np.cumsum(size) - size
            cuts = np.flatnonzero((np.diff(place, axis=0) != 0).any(axis=1)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(place)]):
                if low == high:
                    continue
                if where != tuple(place[low, :2]):
                    yield from results()
                    where, queries, best = tuple(place[low, :2]), [], {}
                for width in np.unique(size[low:high]):
                    own = low + np.flatnonzero(size[low:high] == width)
                    matrix = flat[offset[own][:, None] + np.arange(width)] if width else np.zeros((len(own), 0), np.int64)
                    if place[low, 2] == 0:
                        queries.append((width, matrix, ids[own], numbers[own]))
                        continue
                    if width not in best and any(q[0] == width for q in queries):
                        _, vec, query_ids, query_rows = zip(*(q for q in queries if q[0] == width))
                        best[width] = Best(np.concatenate(vec), np.concatenate(query_rows), k)
                        best[width].ids = np.concatenate(query_ids)
                    if width in best:
                        best[width].add(matrix, ids[own], numbers[own])
        yield from results()

    dealt = dealt.repartition("cell", "block").sortWithinPartitions("cell", "block", "kind")
    found = dealt.mapInArrow(run, "query_row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query_row", "query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score", "query_row")
