"""Quality scores by the votes of the nearest labelled texts in latent semantic space.

A text's hashed features (words, word shapes and repeats) are projected on the main
directions of a labelled sample. Its exact cosines with every labelled vector are computed in
blocks, and the nearest neighbours vote with weights that grow with their similarity.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import utf8
from starloom.llm.textops import TextBlock, chunks, mix
from starloom.llm.toxicity import labelled_sample

FEATURES = 2048
SHAPES = 512
"""Features of word shapes; the others are hashed words."""
DIMENSIONS = 48
NEIGHBOURS = 15
SHARPNESS = 8
LABELLED_ROWS = 5000
"""At most about this many labelled texts are fitted and broadcast, a few MB; every text is scored."""
KIND = np.zeros(256, np.uint8)
"""Classes of bytes in a word's shape: lower-case 1, capital 2, digit 3, mark 4, other 5."""
KIND[:] = 5
KIND[97:123], KIND[65:91], KIND[48:58] = 1, 2, 3
KIND[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 4


def feature_counts(texts: list[bytes]) -> np.ndarray:
    """Dampened feature counts of each text, scaled to length one; a text without words is zero."""
    block = TextBlock(texts)
    out = np.zeros((len(texts), FEATURES), np.float32)
    if not len(block.word_start):
        return out
    docs, words = block.word_docs() * FEATURES, block.word_hashes()
    size = np.minimum(block.word_end - block.word_start, 7)
    kind = KIND[block.data]
    first, last = kind[block.word_start].astype(np.int64), kind[block.word_end - 1].astype(np.int64)
    before = kind[np.maximum(block.word_end - 2, block.word_start)].astype(np.int64)
    repeat = np.append(False, (words[1:] == words[:-1]) & (docs[1:] == docs[:-1])).astype(np.int64)
    shape = (((repeat * 6 + first) * 6 + before) * 6 + last) % (SHAPES - 8)
    found = np.concatenate([
        docs + SHAPES + (mix(words) % np.uint64(FEATURES - SHAPES)).astype(np.int64), docs + shape, docs + SHAPES - 8 + size,
    ])
    counts = np.bincount(found, minlength=out.size).reshape(out.shape).astype(np.float32)
    share = counts / np.maximum(block.word_counts[:, None], 1)
    out = np.sqrt(share)
    out[:, SHAPES:] *= 0.5
    return out


class NeighbourVotes:
    """The projection, and the labelled vectors with their labels."""

    def __init__(self, texts: list[bytes], labels: np.ndarray, dimensions: int = DIMENSIONS):
        self.labels = labels.astype(np.float32)
        x = self.features(texts)
        self.mean = x.mean(axis=0) if len(x) else np.zeros(FEATURES, np.float32)
        x = x - self.mean
        # The main directions are the leading eigenvectors of the features' covariance.
        _, vectors = np.linalg.eigh(x.T @ x) if len(x) else (None, np.eye(FEATURES, dtype=np.float32))
        self.axes = np.ascontiguousarray(vectors[:, ::-1][:, :dimensions], np.float32)
        self.vectors = self.unit(x @ self.axes)

    @staticmethod
    def features(texts: list[bytes]) -> np.ndarray:
        return np.concatenate([np.zeros((0, FEATURES), np.float32), *(feature_counts(texts[a:b]) for a, b in chunks(texts))])

    @staticmethod
    def unit(x: np.ndarray) -> np.ndarray:
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The neighbours' weighted share of label 1; 0.5 without labelled texts."""
        out, k = np.full(len(texts), 0.5), min(NEIGHBOURS, len(self.labels))
        if not k:
            return out
        for low, high in chunks(texts):
            for start in range(low, high, 1000):
                end = min(high, start + 1000)
                near = self.unit((feature_counts(texts[start:end]) - self.mean) @ self.axes) @ self.vectors.T
                top = np.argpartition(-near, k - 1, axis=1)[:, :k]
                weight = np.maximum(np.take_along_axis(near, top, axis=1), 1e-3) ** SHARPNESS
                out[start:end] = (weight * self.labels[top]).sum(axis=1) / weight.sum(axis=1)
        return np.clip(out, 0, 1)


def train(docs: DataFrame, labels: DataFrame, use: Column, id_col: str = "doc_id", text_col: str = "text", label: str = "quality", rows: int = LABELLED_ROWS) -> NeighbourVotes:
    """Fit on labelled texts where ``use`` holds, as many of each label as there are."""
    sample = labelled_sample(docs, labels, label, use, rows, id_col, text_col)
    return NeighbourVotes(sample["data"].map(bytes).tolist(), sample["label"].to_numpy())


def quality(model: NeighbourVotes, text: Column) -> Column:
    """The score of a text, from 0 to 1; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(data: pd.Series) -> pd.Series:
        return pd.Series(model.score(data.tolist()))

    return score(utf8(text))
