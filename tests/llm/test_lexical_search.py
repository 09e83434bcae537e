"""Ranked word search against scores of all documents, on invented texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tablelens.llm import lexical_search
from tablelens.llm.lexical_search import search_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def expected(documents, items):
    counted = [(d, Counter(split(t))) for d, t in documents]
    counted = [(d, c) for d, c in counted if c]
    n_all, length = len(counted), sum(sum(c.values()) for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    for item, text in set(items):
        scored = []
        for doc, c in counted:
            m = 100 - 90 + 90 * sum(c.values()) * n_all // length
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(split(text)))
            if score:
                scored.append((-score, doc is None, doc))
        yield from ((item, i + 1, d, -s) for i, (s, _, d) in enumerate(sorted(scored, key=lambda s: s[:2] + (s[2] or 0,))[:10]))


@pytest.mark.parametrize("first, block", [(50, 1000), (10, 5)])
def test_search_ranks_all_documents(spark, monkeypatch, first, block):
    monkeypatch.setattr(lexical_search, "FIRST", first)
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    rng = np.random.default_rng(11)
    vocabulary = np.array(["É", "Zwölf", "42", "THE", *["".join(rng.choice(list("abcdefgh"), 4)) for _ in range(800)]])
    odds = 1 / np.arange(1, len(vocabulary) + 1)
    draw = lambda n: ", ".join(rng.choice(vocabulary, n, p=odds / odds.sum()))
    documents = [(i, draw(rng.integers(1, 400))) for i in range(400)]
    documents += [(1000, None), (1001, ""), (1002, "?!"), (1003, "the " * 3000), (1004, documents[5][1]), (None, documents[6][1]), documents[7], documents[7]]
    items = [(i, draw(rng.integers(1, 40))) for i in range(12)] + [(50, None), (51, " "), (52, "unseen"), (53, "42"), (None, "THE")]
    df = spark.createDataFrame([(*d, 1, 2.0) for d in documents], "doc_id long, text string, rank int, score double").repartition(5)
    asked = spark.createDataFrame([(*i, 1) for i in [*items, items[0]]], "item_id long, text string, doc_id int")
    got = [tuple(r) for r in search_documents(df, asked).collect()]
    assert sorted(got, key=str) == sorted(expected(documents, items), key=str)


def test_search_of_nothing(spark):
    df = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert search_documents(df.limit(0), items).count() == 0 and search_documents(df, items.limit(0)).count() == 0
    assert [r.doc_id for r in search_documents(df, items).collect()] == [1]
