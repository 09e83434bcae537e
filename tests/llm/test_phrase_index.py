"""Benchmark passages against a search of every position, on invented texts."""

from __future__ import annotations

import re

import numpy as np

from tablelens.llm import words
from tablelens.llm.phrase_index import build_index, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, row long, words string"
ITEMS = "item_id long, text string, size int, key string"


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    words, hit, found = split(text), set(), set()
    for item, passage in items:
        wanted = split(passage)
        k = min(10, len(wanted))
        for s in range(len(wanted) - k + 1 if k else 0):
            for i in range(len(words) - k + 1):
                if words[i:i + k] == wanted[s:s + k]:
                    hit |= set(range(i, i + k))
                    found |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(found)


def test_passages_match_a_full_search(spark):
    rng = np.random.default_rng(7)
    # Few different words, so that rare and frequent ones recur by chance.
    vocabulary = ["the", "Of", "and", "É", "zwölf", "42", *["".join(rng.choice(list("abcde"), 3)) for _ in range(60)]]
    items = [(i, " ".join(rng.choice(vocabulary, rng.integers(8, 30)))) for i in range(12)]
    items += [(20, "the the the the the the the the the the the"), (21, "Unique"), (22, None), (23, " ,. "), (None, items[0][1] + " more"), items[3]]
    rows = []
    for i in range(60):
        words = list(rng.choice(vocabulary, rng.integers(0, 120)))
        if i % 3 == 0:
            passage = split(items[i % 12][1])
            cut = rng.integers(0, max(1, len(passage) - 9))
            words[5:5] = passage[cut:cut + rng.integers(9, 14)]
        rows.append((i, ", ".join(words)))
    rows += [(100, None), (101, ""), (102, "?"), (103, "the " * 500), (104, items[1][1].upper()), (105, items[2][1]), (106, "a unique word"), (107, "unique"), (None, items[4][1]), rows[0], rows[0]]
    df = spark.createDataFrame([(*r, 1, "mine") for r in rows], DOCUMENTS).repartition(4)
    got = find_passages(df, spark.createDataFrame([(*r, 1, "mine") for r in items], ITEMS)).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in got) == sorted((str(d), *expected(t, items)) for d, t in rows)
    assert all(r.n_hit == len({w for s in r.spans for w in range(s.start, s.stop)}) for r in got)


def test_near_items_share_their_rarest_words(spark):
    item = "seven crimson otters paddle under the bridge"
    rows = [(1, "under the bridge seven more crimson otters paddle"), (2, "the bridge " * 200 + "seven"), (3, "seven " + "the " * 500 + "crimson otters paddle bridge under")]
    df = spark.createDataFrame([(*r, 1, "mine") for r in rows], DOCUMENTS)
    items = spark.createDataFrame([(1, item, 1, "mine")], ITEMS)
    got = {r.doc_id: r for r in find_passages(df, items).collect()}
    assert not any(r.n_hit for r in got.values()) and got[1].n_near == 1 and got[2].n_near == 0
    assert {r.n_hit for r in find_passages(df, items.limit(0)).collect()} == {0}
    assert find_passages(df.limit(0), items).count() == 0


def test_no_task_sorts_the_postings_of_too_many_documents(spark, monkeypatch):
    monkeypatch.setattr(words, "BUCKET_HASHES", 500)
    rows = [(i, " ".join(f"w{(i * k) % 97}" for k in range(100))) for i in range(60)] + [(None, "two words"), (70, None), (71, ""), (None, None)]
    index = build_index(spark.createDataFrame([*rows, rows[3]], "doc_id long, text string").coalesce(1))
    parts = [spark.read.parquet(f).collect() for f in index.inputFiles()]
    assert sum(map(len, parts)) == 61 * 100 + 2 and max(map(len, parts)) < 2500
    assert all(a.term <= b.term for part in parts for a, b in zip(part, part[1:]))
