"""Text operators against brute force, on small invented texts with odd rows among them."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from starloom.llm import bpe, exact_repeats, fingerprints, mixing, passages, quality, simhash, topk, toxicity, warc
from starloom.llm.components import connected_components
from starloom.llm.suffixes import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, source string, key_a string, _n int"


def invented(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Unique texts, copies, near copies, a shared passage, blanks, nulls and a periodic text, all made up."""
    shared, base = invented(1, 80), invented(2, 120)
    rows = [invented(i, 60 + i) for i in range(10, 30)]
    rows += [base, base, base.replace(" ", "  ", 3), base + " end", None, "", " \n\t ", "x", "la " * 400, "Ünï çødé 漢字 " * 30]
    rows += [f"{invented(40 + i, 40)} {shared} {invented(50 + i, 40)}" for i in range(3)]
    return [(i if i != 7 else None, t, None if i % 5 == 0 else f"s{i % 3}", "clash", i) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([*texts, texts[3]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 91), (None, 3)], "a long, b long")
    got = dict(map(tuple, connected_components(links).collect()))
    assert got == {i: 0 for i in range(41)} | {90: 90, 91: 90}


def test_suffixes_match_plain_sorting():
    rng = np.random.default_rng(3)
    for size, symbols in [(1, 1), (40, 1), (60, 2), (200, 3), (300, 200)]:
        data = np.tile(rng.integers(0, symbols, size).astype(np.uint8), 2)
        plain = sorted(range(len(data)), key=lambda i: data[i:].tolist())
        assert suffix_array(data).tolist() == plain
        shared = common_prefixes(data, suffix_array(data))
        for a, b in zip(plain, plain[1:]):
            assert shared[b] == len(os.path.commonprefix([data[a:].tolist(), data[b:].tolist()]))


def test_exact_repeats_match_counting(docs, empty):
    length, rows = 50, [((r["text"] or "").encode(), r["doc_id"]) for r in docs.collect()]
    seen = Counter(t[i : i + length] for t, _ in rows for i in range(len(t) - length + 1))
    want = []
    for text, doc in rows:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = True
        want.append((doc, np.frombuffer(text, np.uint8)[~gone].tobytes()))
    got = [(r["doc_id"], bytes(r["kept"])) for r in exact_repeats.remove_repeats(docs, length=length).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert exact_repeats.remove_repeats(empty).count() == 0


def plain_simhash(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs, empty):
    rows = docs.collect()
    prints = [plain_simhash(r["text"]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    least = {g: min((r["doc_id"] for r, own in zip(rows, group) if own == g and r["doc_id"] is not None), default=None) for g in group}
    want = [(r["doc_id"], p, least[g]) for r, p, g in zip(rows, prints, group)]
    got = [(r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.keep_one_per_group(empty).count() == 0


def test_rows_are_shuffled_once_to_keep_one_per_group(spark, docs):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, -1)
    try:
        plan = simhash.keep_one_per_group(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
    after_join, found, _ = plan.partition("SortMergeJoin")
    assert found and "Exchange" not in after_join


@pytest.mark.parametrize("max_bits", [2, 4])
def test_linked_fingerprints_meet_at_an_anchor(max_bits):
    rng = random.Random(max_bits)
    for _ in range(200):
        a = rng.getrandbits(64)
        b = a ^ sum(1 << i for i in rng.sample(range(64), max_bits))
        row, cell, home = simhash.anchor_visits(np.array([a, b], np.uint64), max_bits)
        assert set(cell[(row == 0) & home]) & set(cell[row == 1])


def test_shared_passages_are_found_and_kept_once(docs, texts, empty):
    found = passages.repeated_passages(docs)
    keys = {r[0]: r[1] for r in docs.select(F.xxhash64(F.coalesce("text", F.lit(""))), "_n").collect()}
    assert {30, 31, 32} <= {keys[r["key"]] for r in found.collect()}
    left = passages.without_repeats(docs)
    assert left.columns == docs.columns
    rest = {r["_n"]: r["text"] for r in left.collect()}
    shared = invented(1, 80)
    assert sum(shared in (rest.get(i) or "") for i in (30, 31, 32)) == 1
    assert all(rest[i] == texts[i][1] for i in [*range(0, 20), 24, 25, 26, 27, 28])
    assert passages.repeated_passages(empty).count() == 0


def test_texts_are_cut_in_one_python_worker(docs):
    plan = passages.without_repeats(docs)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("words", range(50, 91, 10))
def test_passages_with_one_changed_word_are_similar(words):
    rng = np.random.default_rng(words)
    before, passage, after = (rng.integers(0, 2**32, n, np.uint64) for n in (40, words, 40))
    other = passages.shingle_hashes(np.concatenate([rng.permutation(before) + np.uint64(1), passage, after + np.uint64(1)]), passages.SHINGLE)
    for changed in range(words):
        copy = passage.copy()
        copy[changed] += np.uint64(1)
        own = passages.shingle_hashes(np.concatenate([before, copy, after]), passages.SHINGLE)
        for tie in set(range(40, 36 + words)) - set(range(36 + changed, 41 + changed)):
            (first, last, low, high), = passages.similar_stretches(own, other, [(tie, tie)], 46, 0.8)
            assert last - first >= 45 and first <= 41 + 4 and last >= 40 + words - 10


def test_enough_functions_tie_short_near_copies():
    for seed in range(400):
        words = invented(1000 + seed, 50).split()
        copy = [*words[:25], "changed", *words[26:]]
        text, minimum = passages.text_minima([" ".join(x).encode() for x in (words, copy)], 46)
        assert len(set(minimum[text == 0]) & set(minimum[text == 1])) >= passages.AGREEING


@pytest.mark.parametrize("texts", [2, 30])
def test_shared_minima_do_not_multiply_with_buckets(texts):
    # Made-up minima: all texts share 40 of them, and each has 10 of its own.
    keys, text = np.arange(texts) + 100, np.repeat(np.arange(texts), 50)
    minimum = np.concatenate([np.append(np.arange(40), 1000 * (i + 1) + np.arange(10)) for i in range(texts)]).astype(np.uint64)
    for buckets in (1, 4, 64):
        name = passages.brief(minimum, buckets)
        packed = sorted(passages.pack_minima(keys, text, name, buckets).to_pylist(), key=lambda r: r["bucket"])
        rows = []
        for bucket, own in groupby(packed, key=lambda r: r["bucket"]):
            rows += passages.shared_minima(bucket, [tuple(r.values())[1:] for r in own], buckets).to_pylist()
        found = sorted((r["key"], r["minimum"] if r["minimum"] >= 0 else ~r["minimum"]) for r in rows)
        shared = minimum < 40
        assert found == sorted(zip(keys[text[shared]].tolist(), name[shared].astype(np.int64).tolist()))
        assert {r["minimum"] < 0 for r in rows} == {texts > passages.CROWD}


def test_every_row_has_a_passage_class(docs, empty):
    rows = passages.passage_classes(docs).collect()
    assert len(rows) == docs.count()
    own = {r["doc_id"]: r for r in rows}
    assert [own[i]["class_id"] for i in (30, 31, 32)] == [30] * 3
    keys = {own[i]["text_key"] for i in (30, 31, 32)}
    assert all(p["leader"] in keys for i in (30, 31, 32) for p in own[i]["passages"] if p["repeats"])
    assert sum(own[i]["links"] for i in (30, 31, 32)) >= 4
    assert [own[i]["class_id"] for i in (20, 21, 22, 23)] == [20] * 4
    assert all((own[i]["class_id"], own[i]["links"], own[i]["passages"]) == (i, 0, []) for i in (0, 10, 25, 26, 27))
    assert passages.passage_classes(empty).count() == 0


def test_passages_around_a_common_sentence_are_linked(spark):
    """Made-up pairs share 52 words, of which 42 are a sentence that stands in all other texts too."""
    common = invented(5, 42)
    rows = [(i, f"{invented(2000 + i, 60)} {common} {invented(3000 + i, 60)}") for i in range(200)]
    rows += [(200 + i, f"{invented(4000 + i, 60)} {invented(5000 + i // 2, 10)} {common} {invented(6000 + i, 60)}") for i in range(80)]
    found = passages.passage_classes(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i if i < 200 else i - i % 2 for i in range(280)}


@pytest.mark.parametrize("meeting", [1000, 30])
def test_no_member_of_a_crowd_loses_its_link(spark, monkeypatch, meeting):
    """Made-up pairs share 50 words, of which 44 stand in all other texts too, so most of their minima are everybody's."""
    monkeypatch.setattr(passages, "MEETING", meeting)
    common = invented(7, 44)
    rows = [(i, f"{invented(7000 + i, 40)} own{i} {invented(8000 + i // 2, 5)} pair{i // 2} {common} end{i} {invented(9000 + i, 40)}") for i in range(160)]
    found = passages.passage_classes(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r["doc_id"]: (r["class_id"], r["links"]) for r in found} == {i: (i - i % 2, 1) for i in range(160)}


def test_compact_windows_match_the_definition():
    hashes = np.random.default_rng(4).integers(0, 50, 60).astype(np.uint64) << np.uint64(30)
    place, left, right = passages.compact_windows(hashes, np.array([0, 35]), np.array([35, 25]), 6)
    got = {(int(a), int(b), int(c)) for a, b, c in zip(left, place, right)}
    for low, high in ((0, 35), (35, 60)):
        for i in range(low, high):
            for j in range(i + 5, high):
                at = i + int(np.argmin(hashes[i : j + 1]))
                assert sum(a <= i <= b <= j <= c and b == at for a, b, c in got) == 1


def test_tokens_match_the_tokenizers_library(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, own = Tokenizer.from_file(path), bpe.vocabulary(open(path, encoding="utf-8").read())
    odd = ["<|endoftext|> a<|endoftext|>", "it's  I'LL\r\n\n x\u0085\x1c y", "½²٣ 👨‍👩‍👧 �", "a" * 5000, *(t[1] or "" for t in texts)]
    for text, ids in zip(odd, own.encode_all(odd)):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
        assert own.decode(ids.tolist()) == plain.decode(ids.tolist(), skip_special_tokens=False) == text
    back = bpe.decode(bpe.encode(docs, path), path)
    assert sorted(r["text"] for r in back.collect()) == sorted(r["text"] or "" for r in docs.collect())


def test_fingerprints_add_up(docs, empty):
    one, two = "first line here\n\nsecond one", "third line\n"
    prints = lambda *t: fingerprints.to_hex(*fingerprints.text_vectors([x.encode() for x in t]))
    a, b, both, turned, blank = prints(one, two, f"{one}\n{two}", f"{two}{one}", " \n")
    assert both == turned == fingerprints.combine(a, b)
    assert fingerprints.combine(both, b, -1) == a != b and set(blank) == {"0"}
    # Thue-Morse words have equal polynomial hashes modulo a power of two, whatever the base.
    word = "a"
    for _ in range(11):
        word += word.translate({97: "b", 98: "a"})
    other = word.translate({97: "b", 98: "a"})
    assert prints(word)[0] != prints(other)[0] and prints(word) == prints(f"\n{word}\n")
    got = fingerprints.edit_sensitivity(docs).collect()
    assert len(got) == docs.count() and all(0 <= r["near_next"] <= 1 for r in got)
    assert fingerprints.edit_sensitivity(empty).count() == 0


def test_search_matches_all_products(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in rng.normal(size=20).round(2)]) for i in range(300)]
    rows += [(100, rows[5][1]), (301, None), (302, [None] * 20), (303, [float("nan")] * 20), (None, rows[6][1]), (304, [1.0])]
    got = topk.search(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0, 10)
    x, ids = np.floor(np.array([r[1] for r in rows[:301]], np.float32).astype(float) * 1024).astype(int), np.array([r[0] for r in rows[:301]])
    want = []
    for q in np.flatnonzero(ids % 100 == 0):
        score = x @ x[q]
        best = [i for i in np.lexsort((ids, -score)) if i != q][:10]
        want += [(int(ids[q]), rank + 1, int(ids[i]), int(score[i])) for rank, i in enumerate(best)]
    assert sorted(tuple(r)[:4] for r in got.collect()) == sorted(want)


@pytest.mark.parametrize("scale", [3, 40_000_000])  # sums beyond 2**53 are no whole numbers in doubles
def test_best_matches_over_several_batches_and_blocks(scale):
    rng = np.random.default_rng(7)
    x = rng.integers(-9, 10, (230, 24)) * scale + rng.integers(0, 2, (230, 24))
    x[50:90], x[100] = x[10], 0  # equal scores go to the smaller id
    rows, ids = np.arange(230), rng.permutation(230) // 2
    asked = rows[: 2 * topk.BLOCK_QUERIES + 5]
    best = topk.Best(x[asked], asked, 10)
    for some in np.split(rows, [4, 130]):  # the first batch holds fewer vectors than are asked for
        best.add(x[some], ids[some], some)
    for i in asked:
        score, others = x @ x[i], rows != i
        order = np.lexsort((ids[others], -score[others]))[:10]
        assert best.score[i].tolist() == score[others][order].tolist() and best.id[i].tolist() == ids[others][order].tolist()


def test_mix_reaches_its_targets(docs, empty):
    taken, shards = mixing.mix(docs, block_words=4)
    rows = taken.collect()
    assert len(rows) == docs.count() and all(r["taken"] <= 3 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 8
    assert sum(r["target"] / sum(o["source"] == r["source"] for o in rows) for r in rows) == pytest.approx(sum(r["size"] for r in rows))
    assert sorted(map(str, mixing.mix(docs, block_words=4)[0].collect())) == sorted(map(str, rows))
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(empty).count() == 0 and shards.count() > 0


def test_archives_round_trip(spark, scratch):
    rows = [(i, f"http://Www.Example.org/{i % 7}?q={i}", f"<p>é{i % 9}</p>") for i in range(40)]
    rows += [(40, None, None), (41, "no host\r\n", ""), (None, "http://a.b/", "<p>é1</p>"), rows[2]]  # invented pages
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    captures = warc.write_archives(pages, scratch)
    got = warc.look_up(warc.write_index(captures, scratch), pages).collect()
    assert sorted(str(r["page_id"]) for r in got) == sorted(str(r[0]) for r in rows)
    stored = {bytes(r["payload"]).decode(): r["page_id"] for r in got if r["record_type"] == "response"}
    assert stored == {t: max(i for i, _, h in rows if (h or "") == t and i is not None) for t in {r[2] or "" for r in rows}}
    for r in got:
        html = next(h or "" for i, _, h in rows if i == r["page_id"]).encode()
        first = stored[html.decode()]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(html), base64.b32encode(hashlib.sha1(html).digest()).decode())
        assert r["refers_to"] == (first if r["record_type"] == "revisit" else None)
    one = warc.look_up(spark.read.parquet(f"{scratch}/index"), pages.where("page_id = 5"))
    assert [r["page_id"] for r in one.collect()] == [5]


def test_a_url_with_a_third_of_all_pages_spans_several_parts(spark, scratch):
    url = F.when(F.col("id") % 3 == 0, "http://hot.example/").otherwise(F.concat(F.lit("http://cold.example/"), "id"))  # invented addresses
    pages = spark.range(9000).select(F.col("id").alias("page_id"), url.alias("url"), F.col("id").cast("string").alias("html")).repartition(4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few pages would become one part
    try:
        index = warc.write_index(warc.write_archives(pages, scratch), scratch)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    hot = "example,hot)/"
    assert index.where((F.col("first_key") <= hot) & (F.col("last_key") >= hot)).select("part").distinct().count() > 1
    assert sorted(r["page_id"] for r in warc.look_up(index, pages.where("page_id = 3")).collect()) == list(range(0, 9000, 3))
    part, key = index.where("first_key < 'example,cold)/5' AND last_key > 'example,cold)/5'").select("part", F.lit("example,cold)/5").alias("first_key")).first()
    needed = warc.possible_blocks(index, spark.createDataFrame([(part, key)], "part long, first_key string"))
    assert needed.count() == 1 < index.count()


def test_classifiers_learn_held_out_texts(spark):
    # Invented texts: label 1 marks those that hold an invented insult, or plain text without junk marks.
    rows = [(i, invented(i, 60) + (" grumblehead zorkface" if i % 3 == 0 else "") + (" !!! $$$ %%%" * 20 if i % 4 == 0 else ""), "xx") for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", "xx")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0), int(i % 3 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    use = F.col("doc_id") % 5 != 0
    model = toxicity.train(docs, labels, use)
    votes = quality.train(docs, labels, use)
    got = docs.select("doc_id", toxicity.toxicity(model, F.col("text")).alias("toxic"), quality.quality(votes, F.col("text")).alias("quality")).collect()
    assert all(0 <= r["toxic"] <= 1 and 0 <= r["quality"] <= 1 for r in got)
    held = [r for r in got if r["doc_id"] < 400 and r["doc_id"] % 5 == 0]
    assert np.mean([(r["toxic"] >= 0.3) == (r["doc_id"] % 3 == 0) for r in held]) > 0.95
    assert np.mean([(r["quality"] >= 0.3) == (r["doc_id"] % 4 != 0) for r in held]) > 0.95
    none = toxicity.train(docs, labels.limit(0), use)
    assert docs.select(toxicity.toxicity(none, F.col("text")).alias("s")).where("s >= 0.3").count() == 0


def test_toxicity_is_learnt_from_all_labelled_texts(spark, monkeypatch):
    # Made-up texts: all that hold the invented insult are very long, and the texts fill several shards.
    monkeypatch.setattr(toxicity, "SHARD_TEXTS", 100)
    rows = [(i, invented(i, 7000 if i % 3 == 0 else 60) + (" grumblehead zorkface" if i % 3 == 0 else ""), "xx") for i in range(240)]
    assert min(len(text) for i, text, _ in rows if i % 3 == 0) > 1 << 15
    rows += [(i, invented(i, 7000), "xx") for i in range(240, 280)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 240 and i % 3 == 0)) for i in range(280)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, F.col("doc_id") % 5 != 0)
    held = docs.where("doc_id % 5 = 0").select("doc_id", toxicity.toxicity(model, F.col("text")).alias("score")).collect()
    assert np.mean([(r["score"] >= 0.3) == (r["doc_id"] < 240 and r["doc_id"] % 3 == 0) for r in held]) > 0.95


def test_more_training_shards_need_no_more_tasks(spark, monkeypatch):
    # Made-up texts in some 30 shards: what tasks send in a round must not grow with the shards.
    kept, store = [], toxicity.stored
    monkeypatch.setattr(toxicity, "SHARD_TEXTS", 10)
    monkeypatch.setattr(toxicity, "stored", lambda df: kept.append(store(df)) or kept[-1])
    docs = spark.createDataFrame([(i, invented(i, 30) + " zorkface" * (i % 3 == 0), "xx") for i in range(300)], "doc_id long, text string, lang string")
    model = toxicity.train(docs, docs.selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic"), F.lit(True))
    texts = next(df for df in kept if "shard" in df.columns)
    assert texts.select("shard").distinct().count() > 20
    assert texts.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert model.score([b"a b zorkface c"])[0] > toxicity.CUT > model.score([b"a b c"])[0]


def test_thresholds_split_bins_where_f1_is_best():
    bins = pd.DataFrame({"bin": [-3000, 2000, 1000, -1000], "n": [5, 2, 1, 4], "hits": [0, 2, 1, 0]})
    assert toxicity.best_cut(bins) == 0.0
    assert toxicity.best_cut(bins.assign(hits=0)) == 3.0
