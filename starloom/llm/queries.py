"""One runnable job per text operator, over the tables of a folder.

Each function takes a Spark session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import alignment, bpe, exact_repeats, fingerprints, licenses, mixing, passages, quality, simhash, topk, toxicity, warc
from starloom.llm.frames import new_folder, small_batches, table


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document and a heavily edited copy of it, with their likeness."""
    return fingerprints.edit_sensitivity(table(spark, sf_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicates(table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with the vocabulary in $TOKENIZER_DIR, decode it, and return digests of both."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(table(spark, sf_dir, "documents"), path), path)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every vector whose id is divisible by 100."""
    return topk.search(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes from each document, and its source's target."""
    taken, _ = mixing.mix(table(spark, sf_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, then look each one up by its URL and read it back."""
    return warc.archive_round_trip(spark, table(spark, sf_dir, "pages"), new_folder(spark, "page-archive"))


def exact_repeat_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every 400-byte string that occurs more than once, and return what is left of each document as a digest."""
    found = exact_repeats.remove_repeats(table(spark, sf_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality; labels of every fifth fold are held out."""
    docs, held_out = table(spark, sf_dir, "documents"), fold("doc_id", 5) == 0
    model = quality.train(docs, table(spark, sf_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity; labels of one fold in four are held out."""
    docs, held_out = table(spark, sf_dir, "documents"), fold("doc_id", 4) == 2
    model = toxicity.train(docs, table(spark, sf_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", "lang", held_out.alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("score"))
    return scored.select(
        "doc_id", "held_out", "score", (F.col("score") >= toxicity.CUT).cast("int").alias("predicted"),
        toxicity.is_toxic(model, F.col("score"), F.col("lang")).alias("over_language_threshold"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its class of documents that share passages of 50 words or more, and where they are."""
    return passages.passage_classes(table(spark, sf_dir, "documents"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's licences: where short notices stand, and all labels with the best score."""
    found = licenses.scan(table(spark, sf_dir, "documents"))
    notices = F.filter("places", lambda p: p["notice"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(notices).cast("long").alias("n_base"),
        F.array_min(notices)["start"].alias("first_word"), F.array_max(notices)["start"].alias("last_word"),
        labels(notices).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"),
    )


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align two vocabularies in $TOKENIZER_DIR over every document, with the strength of the links between their tokens."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = alignment.align(table(spark, sf_dir, "documents"), *files)
    folder = new_folder(spark, "aligned-tokens")
    with small_batches(spark):
        aligned.write.parquet(folder)
    found = alignment.link_strength(spark.read.parquet(folder), *files)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
