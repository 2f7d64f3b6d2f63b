"""Mix sources to target weights, in blocks of tokens drawn by pseudorandom index.

A source's documents, laid end to end, form its token stream, cut into blocks of fixed
length. The source gets as many slots as its target needs, and every slot is dealt to a
random output shard, so a shard's source counts are multinomial draws around the target
shares while their totals stay exact. The slots walk the source's blocks by an index
permutation, one per pass over the source, and are joined to the blocks by index. All
of it is plain DataFrame work; no seed but the arguments decides a draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.frames import join_small, stored, text_key

WEIGHTS = (5, 2, 1)
"""Weights of the sources in code-point order, repeating; a null source comes last."""
MAX_REPEATS = 3
BLOCK_WORDS = 128
SHARD_BLOCKS = 8192
BUCKET_ROWS = 20_000
PRIMES = (2**61 - 1, 2**62 - 57, 2**63 - 25)
"""One multiplier for each pass; a prime above the number of blocks permutes their indexes."""


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target``.

    The targets share the total by weight. One that passes ``max_repeats`` times its source's
    size stops there, and the excess is shared again among the others until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    w = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = stored(sizes.withColumn("weight", w.cast("double")).withColumn("most", F.col("source_size") * float(max_repeats)))
    total = float(rows.agg(F.sum("source_size")).first()[0] or 0)
    share, before = 0.0, -1
    while True:
        full = F.col("most") <= F.col("weight") * share
        fixed, open_weight, count = rows.agg(
            F.sum(F.when(full, F.col("most")).otherwise(0.0)), F.sum(F.when(~full, F.col("weight")).otherwise(0.0)), F.count_if(full)
        ).first()
        if count == before or not open_weight:
            break
        before, share = count, max(share, (total - fixed) / open_weight)
    return rows.select("source", "source_size", F.least("most", F.col("weight") * share).alias("target"))


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """How often the mix takes each document, and the shards it takes them to.

    The first result has one row per input row: (doc_id, key_a, key_b, size, source,
    source_size, target, taken). The second has one row per shard and source: (shard,
    source, blocks). A null or blank text has size 0 and is never taken; repeated rows
    count as documents of their own. Reruns over the same rows agree.
    """
    rows = stored(docs.select(
        F.col(id_col).alias("doc_id"), *text_key(F.col(text_col)), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
    ))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(sizes, weights, max_repeats)
    whole = F.floor(F.col("target") / F.col("source_size"))
    per_source = stored(targets.join(sizes.select(F.col("source").alias("s"), "n"), F.col("source").eqNullSafe(F.col("s"))).select(
        F.xxhash64(F.col("source").isNull(), "source").alias("sid"), "source", "source_size", "target",
        F.ceil(F.col("n") / BUCKET_ROWS).alias("buckets"),
        F.ceil(F.col("source_size") / block_words).alias("blocks"),
    ).withColumn("passes", F.coalesce(F.when(F.col("source_size") > 0, whole), F.lit(0)).cast("long")).withColumn(
        "slots", F.col("passes") * F.col("blocks") + F.least("blocks", F.round((F.col("target") - F.col("passes") * F.col("source_size")) / block_words).cast("long"))
    ))

    # Each document's place in its source's stream: an offset per bucket plus a running sum within it.
    rows = rows.withColumn("sid", F.xxhash64(F.col("source").isNull(), "source")).drop("source")
    rows = join_small(rows, per_source, ["sid"], "inner").withColumn("bucket", F.pmod(F.xxhash64("doc_id", "key_a"), "buckets"))
    starts = rows.groupBy("sid", "bucket").agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("sid").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(starts.select("sid", "bucket", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("offset")))
    within = Window.partitionBy("sid", "bucket").orderBy("doc_id", "key_a", "key_b")
    placed = join_small(rows, starts, ["sid", "bucket"], "inner").withColumns({
        "place": F.row_number().over(within),
        "end": F.col("offset") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)),
    }).withColumn("start", F.col("end") - F.col("size"))

    # Slots, their shards and their blocks; long sources are unrolled in two steps.
    step = 1 << 14
    slots = per_source.where("slots > 0").select(
        "sid", "source", "blocks", "slots", F.explode(F.sequence(F.lit(0), F.col("slots") - 1, F.lit(step))).alias("low")
    ).repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "sid", "low")
    slots = slots.withColumn("slot", F.explode(F.sequence("low", F.least("low", F.col("slots") - step) + step - 1)))
    n_shards = F.lit(max(1, -(-int(per_source.agg(F.sum("slots")).first()[0] or 0) // SHARD_BLOCKS)))
    one_pass = F.floor(F.col("slot") / F.col("blocks"))
    prime = F.element_at(F.array(*[F.lit(p) for p in PRIMES]), (F.pmod(one_pass, F.lit(len(PRIMES))) + 1).cast("int"))
    turn = F.pmod(F.xxhash64("sid", one_pass), "blocks")
    index = (F.pmod("slot", "blocks").cast("decimal(19,0)") * (prime % F.col("blocks")).cast("decimal(18,0)") + turn) % F.col("blocks")
    slots = slots.select("sid", "source", F.pmod(F.xxhash64("sid", "slot"), n_shards).alias("shard"), index.cast("long").alias("block"))
    taken = slots.groupBy("sid", "block").agg(F.count("*").alias("times"))

    # A document has a share of every block that its stretch of the stream touches.
    touched = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words)))
    parts = placed.select("sid", "bucket", "place", "start", "end", F.explode(touched).alias("block"))
    shared = F.least("end", (F.col("block") + 1) * block_words) - F.greatest("start", F.col("block") * block_words)
    # Both sides grow with the input, however well they compress, so neither may be broadcast.
    used = parts.join(taken.hint("merge"), ["sid", "block"]).groupBy("sid", "bucket", "place").agg(F.sum(shared * F.col("times")).alias("taken"))
    result = placed.join(used.hint("merge"), ["sid", "bucket", "place"], "left").select(
        "doc_id", "key_a", "key_b", "size", "source", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
    return result, slots.groupBy("shard", "source").agg(F.count("*").alias("blocks"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """``docs`` as the mix takes them, whole: each row as often as its words were taken on average.

    A remainder decides by the document's own hash whether one more copy is made, so the
    words of a source still come near its target. Rows with no words are left out.
    """
    taken, _ = mix(docs, id_col, text_col, source_col, **options)
    share = F.col("taken") / F.col("size")
    chance = F.pmod(F.xxhash64("key_b", "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    copies = taken.where("taken > 0").select(
        F.col("doc_id").alias("_id"), F.col("key_a").alias("_a"), F.col("key_b").alias("_b"), F.col("source").alias("_source"),
        (F.floor(share) + (chance < share - F.floor(share)).cast("int")).cast("int").alias("_n"),
    )
    # Equal rows share one count, the mean of theirs, so that the join does not multiply them.
    copies = copies.groupBy("_id", "_a", "_b", "_source").agg(F.round(F.avg("_n")).cast("int").alias("_n")).where("_n > 0")
    # Whole rows travel as one column, so that no name of theirs can clash.
    key = text_key(F.col(text_col))
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key[0].alias("_own_a"), key[1].alias("_own_b"))
    same = (F.col("_own_a") == F.col("_a")) & (F.col("_own_b") == F.col("_b")) & own["row"][id_col].eqNullSafe(F.col("_id")) & own["row"][source_col].eqNullSafe(F.col("_source"))
    return own.join(copies, same).select("row", F.explode(F.sequence(F.lit(1), "_n"))).select("row.*")
