"""The licence scan against a plain search for phrases, on small invented texts."""

from __future__ import annotations

import re

import pytest

from starloom.llm import licenses

NOTICES = {w.label: w.text.split() for w in licenses.WORDINGS if w.notice}
TERMS = next(w.text for w in licenses.WORDINGS if w.label == "bsd")

# Invented texts with licence lines, some broken or repeated on purpose.
TEXTS = [
    "Released under the MIT License.", "under the MIT-license, under\nTHE  mit license", "cc by nc cc by nc by cc nc",
    "Licensed under the Apache License, Version 2.0.", "apache license version two", "license under mit the", "",
    None, " \n ", "ünder the mit license", "CC-BY-NC", "GNU General Public License, version 3", "the mit license " * 5000 + "under the mit license",
    f"Copyright. {TERMS}: thanks", TERMS.replace("permitted", "allowed"), TERMS.replace("binary", "any"), "under the mit license",
]


def plain(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return len(words), sorted((i, label) for label, p in NOTICES.items() for i in range(len(words)) if words[i : i + len(p)] == p)


@pytest.fixture(scope="module")
def found(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, words string").repartition(3)
    return {r["doc_id"]: r for r in licenses.scan(docs).collect()}


def test_notices_stand_where_a_plain_search_finds_them(found):
    got = {i: (r["n_words"], [(p["start"], p["label"]) for p in r["places"] if p["notice"]]) for i, r in found.items()}
    assert got == {i: plain(t) for i, t in enumerate(TEXTS)}


def test_other_wordings_need_their_phrases_and_score_by_what_stands(found):
    labels = {i: {p["label"]: p["score"] for p in r["places"]} for i, r in found.items()}
    assert labels[11] == {"gpl-3": pytest.approx(1)}
    assert labels[13] == {"bsd": pytest.approx(1)}
    assert 0.5 < labels[14].get("bsd", 0.9) < 1
    assert labels[15] == {}


def test_an_empty_table_gives_no_rows(spark):
    assert licenses.scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0
