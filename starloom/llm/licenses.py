"""Find software and content licences in texts by the rarest words of their wording.

A positional index holds, for every known wording, its rarest words and their places in it.
"Rare" is measured on the texts that are scanned. A text that has all these words is looked at
closely: each place of a rare word, less the word's place in the wording, tells where the wording
would have to start, and only starts on which all rare words agree go on. There the wording's
mandatory phrases must stand word for word. The share of its other words that also stand in their
places, weighted by rarity, is the score. Texts are read by built-in Spark functions and never shuffled.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
"""What stands between words once A-Z are lower case: every ASCII character but letters and digits."""

PROBES = 3
"""Rare words of each wording that the index holds."""


@dataclass(frozen=True)
class Wording:
    """Words by which a licence is recognised.

    ``phrases`` are the parts that must stand word for word; without any, all of it must.
    A ``notice`` is the short form that names a licence, as opposed to a passage of its terms.
    """

    label: str
    text: str
    phrases: tuple[str, ...] = ()
    notice: bool = False


# Wordings of public licences, in lower case and without punctuation.
WORDINGS = (
    Wording("mit", "under the mit license", notice=True),
    Wording("apache-2", "apache license version 2", notice=True),
    Wording("cc-by-nc", "cc by nc", notice=True),
    Wording("agpl", "gnu affero general public license"),
    Wording("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at", ("except in compliance with the license",)),
    Wording("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ("redistribution and use in source and binary forms",)),
    Wording("cc-by-sa", "cc by sa"),
    Wording("cc0", "cc0 1 0 universal"),
    Wording("gpl-2", "gnu general public license version 2"),
    Wording("gpl-3", "gnu general public license version 3"),
    Wording("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ("for any purpose with or without fee",)),
    Wording("lgpl", "gnu lesser general public license"),
    Wording("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ("permission is hereby granted free of charge", "software and associated documentation files")),
    Wording("mpl-2", "mozilla public license v 2 0"),
    Wording("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
)


def split_text(text: Column) -> Column:
    """The words of a text in lower case; there may be an empty one before the first and after the last.

    Characters beyond ASCII belong to words. A null text counts as empty.
    """
    return F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS)


def split_words(text: str) -> list[str]:
    """The words of a wording, split as those of texts are."""
    return [w for w in re.split(SEPARATORS, text.lower()) if w]


def literal(words: list[str]) -> Column:
    """A constant array of words."""
    return F.split(F.lit(" ".join(words)), " ")


def word_rarity(words: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """The inverse document frequency of each word of ``vocabulary`` over all texts.

    Counting is combined in each task, and the result has one row for each word that the
    wordings use, however many texts there are.
    """
    # Every text also counts under the empty word, so one pass gives the number of texts.
    found = F.array_union(F.array(F.lit("")), F.array_intersect("words", literal(sorted(vocabulary))))
    counts = {r["word"]: r["n"] for r in words.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}
    return {w: math.log((counts.get("", 0) + 2) / (counts.get(w, 0) + 1)) for w in vocabulary}


def phrase_start(wanted: list[str], phrase: list[str]) -> int:
    """Where a phrase starts inside its wording."""
    return next(i for i in range(len(wanted)) if wanted[i : i + len(phrase)] == phrase)


PLACES = "array<struct<start:bigint,label:string,notice:boolean,score:double>>"


def places_of(wording: Wording, wanted: list[str], probes: list[int], rarity: dict[str, float]) -> Column:
    """Every place of one wording in ``words`` where its rare words agree and its phrases stand."""

    def stand(start: str, expected: list[str]) -> str:
        return f"slice(words, {start} + 1, {len(expected)}) = split('{' '.join(expected)}', ' ')"

    # Each place of a rare word tells where the wording would start.
    starts = [f"array_compact(transform(words, (w, i) -> if(w = '{wanted[at]}', i - {at}, null)))" for at in probes]
    agreed = starts[0]
    for other in starts[1:]:
        agreed = f"array_intersect({agreed}, {other})"
    phrases = [split_words(p) for p in wording.phrases] or [wanted]
    verified = " AND ".join(stand(f"s + {phrase_start(wanted, p)}", p) for p in phrases)
    total = sum(rarity[w] for w in wanted)
    shares = " + ".join(f"if(get(words, s + {i}) <=> '{w}', {rarity[w] / total!r}D, 0D)" for i, w in enumerate(wanted))
    found = F.expr(f"transform(filter(filter({agreed}, s -> s >= 0), s -> {verified}), s -> struct(s AS start, least({shares}, 1D) AS score))")
    return F.transform(
        found, lambda p: F.struct(p["start"].cast("long").alias("start"), F.lit(wording.label).alias("label"), F.lit(wording.notice).alias("notice"), p["score"])
    )


def scan(docs: DataFrame, wordings: tuple[Wording, ...] = WORDINGS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, places): every place of every wording, with its label, start word, notice flag and score.

    All rows are returned, repeated ones as often as they come; a text that is null, empty or
    without a licence has an empty list. Places are sorted by start, then label. An empty
    table gives an empty result. Other columns of ``docs`` are not read.
    """
    split = docs.select(F.col(id_col).alias("doc_id"), split_text(F.col(text_col)).alias("words"))
    texts = [split_words(w.text) for w in wordings]
    rarity = word_rarity(split, set().union(*texts))
    index = [sorted({t.index(w) for w in set(t)}, key=lambda i: (-rarity[t[i]], i))[:PROBES] for t in texts]
    rare = [[t[i] for i in probes] for t, probes in zip(texts, index)]

    blank = (F.element_at("words", 1) == "").cast("long") + ((F.size("words") > 1) & (F.element_at("words", -1) == "")).cast("long")
    looked_up = split.select(
        "doc_id", (F.size("words") - blank).alias("n_words"), "words",
        F.array_intersect("words", literal(sorted(set().union(*rare)))).alias("rare"),
    )
    possible = F.array_compact(F.array(*[F.when(F.size(F.array_except(literal(r), "rare")) == 0, k) for k, r in enumerate(rare)]))
    looked_up = looked_up.select("doc_id", "n_words", "words", F.when(F.size("rare") > 0, possible).alias("possible"))
    # Only a text that holds all the rare words of some wording is looked at word by word.
    looked_up = looked_up.select("doc_id", "n_words", "possible", F.when(F.size("possible") > 0, F.array_remove("words", "")).alias("words"))
    none = F.array().cast(PLACES)
    found = [
        F.when(F.array_contains("possible", k), places_of(wording, t, p, rarity)).otherwise(none)
        for k, (wording, t, p) in enumerate(zip(wordings, texts, index))
    ]
    places = F.when(F.col("words").isNotNull(), F.array_sort(F.concat(*found))).otherwise(none)
    return looked_up.select("doc_id", "n_words", places.alias("places"))
