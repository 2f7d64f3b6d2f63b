"""Token alignment against comparing every pair of byte ranges, on small invented texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starloom.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

# Invented texts; special strings, odd spaces and the piece vocabulary's own space sign are there on purpose.
TEXTS = [
    "The quick brown fox, unbelievably, jumps.", "Übergrößenträger  und\n\tKäse", "漢字かな交じり文 🦄🦄", None, "", " ", "a", "<|endoftext|> and </s><s>",
    "sign ▁ in a text", "word " * 3000, "wow!\x1c", "end.\x1c\x1d next\u3000 one\xa0 two \x85 ", "a\n b\n  c\n\n d \n", "antidisestablishmentarianism 1234567890", "The quick brown fox, unbelievably, jumps.", "<0x41>\x00\r\n",
]


def plain_groups(texts):
    """The links and groups of each text, by looking at all pairs of byte ranges."""
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    letters = alignment.byte_letters()
    for text in texts:
        data = f" {text}".encode()
        a_ids, b_ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text or "")
        a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
        b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in b_ids for p in [b.id_to_piece(i)]]
        if not text or b"".join(a_bytes) != data or b"".join(b_bytes) != data:
            yield [], "", 0, 0
            continue
        a_ends, b_ends = np.cumsum([*map(len, a_bytes)]), np.cumsum([*map(len, b_bytes)])
        links = [
            (a_ids[i], b_ids[j]) for i in range(len(a_ids)) for j in range(len(b_ids))
            if max(a_ends[i] - len(a_bytes[i]), b_ends[j] - len(b_bytes[j])) < min(a_ends[i], b_ends[j])
        ]
        groups, i, j = [], 0, 0
        for end in sorted({*a_ends.tolist()} & {*b_ends.tolist()}):
            k, m = int(np.searchsorted(a_ends, end)) + 1, int(np.searchsorted(b_ends, end)) + 1
            groups.append(f"{','.join(map(str, a_ids[i:k]))}|{','.join(map(str, b_ids[j:m]))}")
            i, j = k, m
        yield links, ";".join(groups), len(a_ids), len(b_ids)


@pytest.mark.parametrize("sent", [1_000_000, 20, 0])
def test_alignment_equals_comparing_all_ranges(spark, monkeypatch, sent):
    texts = [t if t is None or len(t) < 5000 else t[:2000] for t in TEXTS]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, a_ids string").repartition(3)
    folder = alignment.new_folder(spark, "aligned")
    alignment.align(docs, *FILES).write.parquet(folder)
    aligned = spark.read.parquet(folder)
    want = list(plain_groups(texts))
    for row in alignment.unpacked(aligned, *FILES).collect():
        groups = want[row["doc_id"]][1]
        assert alignment.groups_text(*[np.array(row[c], np.int64) for c in alignment.IDS])[0].decode().removesuffix(";") == groups
        assert row["groups_sha256"] == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")

    count = Counter(link for links, *_ in want for link in links)
    best = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    expected = {
        i: (n_a, n_b, groups.count(";") + bool(groups), len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links))
        for i, (links, groups, n_a, n_b) in enumerate(want)
    }
    at_most = alignment.frequent
    monkeypatch.setattr(alignment, "frequent", lambda counts: at_most(counts, sent))
    got = {r[0]: tuple(r)[1:] for r in alignment.link_strength(aligned, *FILES).drop("groups_sha256").collect()}
    assert got == expected


def test_runs_are_skipped_to_the_exact_place():
    rng = np.random.default_rng(5)
    for _ in range(300):
        last = int(rng.integers(1, 120))
        a, b = (np.unique(np.append(rng.choice(last + 1, int(rng.integers(1, last + 1))), last)) for _ in range(2))
        a, b = a[a > 0], b[b > 0]
        sizes = alignment.group_sizes(len(a), alignment.irregular_groups(a.astype(np.int32), b.astype(np.int32)))
        common = np.intersect1d(a, b)
        assert a[np.cumsum(sizes[0]) - 1].tolist() == b[np.cumsum(sizes[1]) - 1].tolist() == common.tolist()


def test_an_empty_table_gives_no_rows(spark):
    aligned = alignment.align(spark.createDataFrame([], "doc_id long, text string"), *FILES)
    assert alignment.link_strength(aligned, *FILES).count() == 0
