"""The text and vector operators against brute-force versions, on small tables made here."""

from __future__ import annotations

import hashlib
import itertools
import json
import math
import os
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.llm import quality, versions, words
from tablelens.llm.jaccard import index_keys, near_duplicates
from tablelens.llm.language import MAX_FALSE_POSITIVES, UNKNOWN, identify_language, learn_filters
from tablelens.llm.line_spread import remove_widespread_lines
from tablelens.llm.mixing import mix_sources, repetition_rates
from tablelens.llm.neighbours import nearest_neighbours
from tablelens.llm.packing import LONG_TEXT, pack_documents, token_encoder
from tablelens.llm.quality import score_quality
from tablelens.llm.substrings import remove_repeated_passages
from tablelens.llm.url_filter import filter_urls
from tablelens.llm.versions import compare_versions, fingerprint, passage_digests, sketch
from tablelens.session import work_dir, write_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep string, score double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def invented_texts(n: int, seed: int = 0) -> list[str]:
    """Invented prose: random words in lines, some of them shared or copied between texts."""
    rng = np.random.default_rng(seed)
    vocabulary = ["".join(rng.choice(list("abcdefghiéß"), rng.integers(2, 8))) for _ in range(3000)]
    passage = " ".join(rng.choice(vocabulary, 60))
    texts = []
    for i in range(n):
        words = list(rng.choice(vocabulary, rng.integers(30, 400)))
        if i % 5 == 1 and texts:
            words = texts[rng.integers(len(texts))].split(" ")
            for at in rng.integers(0, len(words), i % 4 * 3):
                words[at] = "edited"
        if i % 7 == 2:
            words[10:10] = passage.split(" ")
        texts.append(" ".join(w + "\n" * (rng.random() < 0.08) for w in words))
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    """Invented documents with every odd row: nulls, empty and one-word texts, repeats, a very
    long text, and columns named like those that operators add."""
    odd = [None, "", " \n\t ", "one", "Two WORDS", "two words", "%%% 123 &&&", "word " * 30_000, "\u00a0x\u2003y 你好 \U0001f600"]
    rows = [(i, t, "aa" if i % 2 else "bb", f"site{i % 4}", 0, "mine", 1.5) for i, t in enumerate(invented_texts(60) + odd)]
    rows += [rows[3], rows[3], (None, rows[5][1], None, None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(params=[words.BUCKET_HASHES, 3000])
def buckets(request, monkeypatch):
    """Run with all hashes in one bucket and with many buckets."""
    monkeypatch.setattr(words, "BUCKET_HASHES", request.param)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_find_every_link(documents, nothing, buckets):
    got = near_duplicates(documents).collect()
    assert len(got) == documents.count()
    sets = {}
    for r in documents.collect():
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        name = (r.doc_id is None, r.doc_id, hash(r.text))
        sets[name] = {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    group = {k: k for k in sets}
    for a, b in itertools.combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
            low, high = sorted([group[a], group[b]], key=lambda k: (k[0], k[1] or 0))
            group = {k: low if g == high else g for k, g in group.items()}
    expected = {(k[1], len(sets[k]), g[1]) for k, g in group.items()}
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == expected
    assert near_duplicates(nothing).count() == 0


def test_pages_of_one_template_are_not_all_compared(spark):
    """Made-up pages with 160 words in common and 40 of their own, and one copy of each tenth page."""
    def pages(first, n):
        template = " ".join(f"menu{i}" for i in range(160))
        own = lambda i: " ".join(f"w{i}x{k}" for k in range(40))
        rows = [(i, f"{template} {own(i)}") for i in range(first, first + n)]
        return spark.createDataFrame(rows + [(10**6 + i, text + " more") for i, text in rows[::10]], "doc_id long, text string")

    got = {r.doc_id: r.component_id for r in near_duplicates(pages(0, 3000)).collect()}
    assert got == {i: i % 10**6 for i in got} and len(got) == 3300


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(3)
    for n in (5, 20, 150, 900):
        for _ in range(20):
            common = rng.integers(1, 1 << 60, n, dtype=np.uint64)
            differ = n // 7  # n - d shared of n + d in all is a similarity of at least 0.75
            spread = {int(x): int(rng.integers(1, 12)) for x in common}
            a, b = (np.sort(np.delete(common, rng.choice(n, differ // 2, replace=False))) for _ in range(2))
            keys = [index_keys(len(s), s, np.array([spread[int(x)] for x in s], np.uint8), 75) for s in (a, b)]
            assert len(np.intersect1d(*keys)), n


def test_repeated_passages(documents, nothing, buckets):
    kept = {(r.doc_id, r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(documents).collect()}
    seen, expected = set(), set()
    rows = {(r.doc_id, r.text) for r in documents.collect()}
    for doc, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is not None)):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = hashlib.md5(" ".join(words[i:i + 20]).encode()).digest()
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        expected.add((doc, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    assert kept == expected
    assert remove_repeated_passages(nothing).count() == 0


def test_packing_is_a_round_trip(documents, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = pack_documents(documents, TOKENIZER, length=256).collect()
    streams = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert len(p.ids) == 4 * p.length and p.length > 0
        streams.setdefault(p.sequence_id, []).append(p)
    assert sorted(streams) == list(range(len(streams)))
    for number, parts in streams.items():
        assert [p.offset for p in parts] == [0, *np.cumsum([p.length for p in parts])[:-1]]
        assert sum(p.length for p in parts) == 256 or number == len(streams) - 1
    ordered, texts, held = sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), [], b""
    for p in ordered:
        assert p.start == len(held) // 4
        held += p.ids
        if len(held) == 4 * p.doc_tokens:
            texts.append((p.doc_id, held))
            held = b""
    encoded = [(r.doc_id, np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for r in documents.collect()]
    assert sorted(texts, key=str) == sorted(encoded, key=str)
    assert pack_documents(nothing, TOKENIZER).count() == 0


def test_token_encoder_takes_long_blanks():
    from tokenizers import Tokenizer

    definition = open(TOKENIZER, encoding="utf-8").read()
    text = "a" + " " * (2 * LONG_TEXT) + "<|endoftext|> b\n"
    slow = Tokenizer.from_str(definition)
    assert json.loads(definition)["model"]["type"] == "BPE"
    for t in (text, "one <|endoftext|> two  <|endoftext|><|endoftext|>\n\nthree"):
        assert token_encoder(definition)(t) == slow.encode(t, add_special_tokens=False).ids


def test_versions_match_set_similarity(spark, documents):
    rows = documents.select("doc_id", "text").dropDuplicates(["doc_id", "text"]).where("doc_id is not null")
    edited = rows.withColumns({
        "id": F.col("doc_id"), "own": passage_digests("text"),
        "other": passage_digests(F.when(F.col("doc_id") % 3 == 0, F.col("text")).otherwise(F.concat(F.lit("new\n"), F.expr("right(text, length(text) div 2)"))))})
    got = {r.id: r for r in compare_versions(edited, ["id"], "own", "other").collect()}
    for r in edited.collect():
        a, b = set(r.own), set(r.other)
        assert got[r.id].differing == len(a ^ b)
        assert got[r.id].likeness == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
    prints = rows.select("text", fingerprint(sketch(passage_digests("text"))).alias("f")).collect()
    assert all((a.f == b.f) for a, b in itertools.combinations(prints, 2) if a.text == b.text)


@pytest.mark.parametrize("bits", [versions.WIDE_PLACE_BITS, 1])
def test_long_versions_are_compared_without_storing_their_digests(spark, monkeypatch, bits):
    monkeypatch.setattr(versions, "WIDE_PLACE_BITS", bits)  # with one bit, no table can be read and all are peeled
    n = 20_000 if bits > 1 else 200
    digests = lambda first: passage_digests(F.array_join(F.transform(F.sequence(F.lit(first), F.lit(first + n - 1)), lambda i: i.cast("string")), "\n"))
    sets = write_table(spark.range(4).select("id", digests(0).alias("a"), digests(n // 4).alias("b")), "sets")
    stored = lambda: sum(f.stat().st_size for f in Path(work_dir(spark).removeprefix("file:")).rglob("*.parquet"))
    before = stored()
    apart = compare_versions(sets.select("id", "a"), ["id"], "a", "b", sets.select("id", "b")).collect()
    together = compare_versions(sets, ["id"], "a", "b").collect()
    assert [r.differing for r in apart + together] == [n // 4 * 2] * 8
    assert bits == 1 or stored() - before < 8 * n


def test_only_digests_of_unread_tables_travel_again(spark, monkeypatch):
    monkeypatch.setattr(versions, "WIDE_PLACE_BITS", 1)  # no table can be read
    peeled, peel_tables = [], versions._peel_tables
    monkeypatch.setattr(versions, "_peel_tables", lambda pairs, *rest: peeled.append(pairs) or peel_tables(pairs, *rest))
    # An empty set, a null key, and keys that one side lacks.
    digests = lambda first, n: passage_digests(F.array_join(F.transform(F.sequence(F.lit(first), F.lit(first + n)), lambda i: i.cast("string")), "\n"))
    rows = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).alias("id"), F.when(F.col("id") == 2, F.array().cast("array<bigint>")).otherwise(digests(0, 199)).alias("a"))
    others = spark.range(1, 6).select("id", digests(50, 199).alias("b"))
    got = compare_versions(write_table(rows, "rows"), ["id"], "a", "b", write_table(others, "others")).collect()
    assert sorted((r.id, r.differing) for r in got) == [(1, 100), (2, 200), (3, 100)]
    plan = peeled[0]._jdf.queryExecution().optimizedPlan().toString()
    joined = plan[plan.index("Join Inner"):]
    assert joined.count("Join LeftSemi") == 2


def test_versions_share_passages_after_an_insertion_and_in_short_texts(spark):
    words = [w for t in invented_texts(3, seed=8) for w in t.split()][:300]
    long, short = " ".join(words), " ".join(words[:30])
    rows = [(long, " ".join([*words[:3], "inserted", *words[3:]])), (short, " ".join(words[:20] + words[200:210])), ("word " * 500, "word " * 400 + long[:500]),
            ("".join(map(chr, range(0x4E00, 0x4E80))), "".join(map(chr, [0x4E00, 0x5000, *range(0x4E01, 0x4E80)])))]
    pairs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, a string, b string")
    got = {r.id: r.likeness for r in compare_versions(pairs.select("id", passage_digests("a").alias("a"), passage_digests("b").alias("b")), ["id"], "a", "b").collect()}
    assert got[0] > 0.9 and got[1] > 0.2 and got[2] > 0 and got[3] > 0.8


def test_url_rules(spark):
    urls = [None, "no scheme", "http://A.Example.ORG/es/1?x=/en/", "http://example.org", "https://x.org/en/12#a", "https://example.org/en/12",
            "http://notexample.org/es/", "ftp://org/", "http://b.com/de/?q", "http://org.com/fr", "http://é.com/fr/\n://x"]
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/de/", "block"), ("com", "/de/", "allow"), (None, "/", "block")]
    df = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls + urls[:3])], "page_id long, url string, Verdict string")
    got = {r.page_id: r for r in filter_urls(df, spark.createDataFrame(rules, "host string, path string, action string")).collect()}
    assert len(got) == len(urls) + 3
    for i, url in enumerate(urls + urls[:3]):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].replace("A", "a").replace("E", "e").replace("ORG", "org").lower() if found else "", found[2] if found else "")
        fits = [(len(h + p), a, h + p) for h, p, a in rules if h and ("." + host).endswith("." + h) and path.startswith(p)]
        best = max(fits, default=(0, "allow", None))
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, best[2], best[1])
    assert filter_urls(df.limit(0), spark.createDataFrame([], "host string, path string, action string")).count() == 0


def test_widespread_lines_stay_once(spark, nothing):
    common, near = "All rights are reserved here.", "Seen on two sites at most."
    rows = [(i, f"own line number {i}\n {common} \n{near if i < 4 else ''}", f"s{i % 2 if i < 4 else i}") for i in range(12)]
    rows += [(20, None, "s1"), (21, "", None), (22, common, "s3"), (22, common, "s3"), (None, common, "s4")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_lines", F.lit("mine"))
    got = remove_widespread_lines(df, min_sites=3).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id == 0:
            assert common in r.text and near in r.text and r.n_removed == 0
        elif r.doc_id is not None and r.doc_id < 12:
            assert common not in r.text and f"own line number {r.doc_id}\n" in r.text and r.n_removed == 1
    assert [(r.text, r.n_removed) for r in got if r.doc_id == 22] == [("", 1)] * 2
    assert {r.doc_id: r.text for r in got}[20] is None and {r.doc_id: r.text for r in got}[21] == ""
    assert remove_widespread_lines(nothing).count() == 0


def test_short_widespread_lines_go_and_blank_lines_stay(spark):
    rows = [(i, f"Log in\n\n \t\nown line {i}", f"s{i}") for i in range(5)]
    got = remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=3).collect()
    assert {r.doc_id: r.text for r in got} == {i: ("Log in\n" if i == 0 else "") + f"\n \t\nown line {i}" for i in range(5)}


def test_widespread_line_without_ids_stays_once(spark):
    rows = [(None, f"Seen everywhere.\nown {i}", f"s{i}") for i in range(5)]
    got = remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=3).collect()
    assert sum("Seen everywhere." in r.text for r in got) == 1 and sum(r.n_removed for r in got) == 4


def test_mix_reaches_target_shares(spark, nothing):
    df = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 6, "hot").when(F.col("id") % 10 < 9, "mid").alias("source"))
    counts = {r["source"]: r["count"] for r in mix_sources(df, weights={"hot": 1, "mid": 3}).groupBy("source").count().collect()}
    assert counts == {"hot": pytest.approx(7_500, rel=0.05), "mid": pytest.approx(22_500, rel=0.05)}
    rates = {r["__source"]: r for r in repetition_rates(df, "source").collect()}
    assert sum(r.share for r in rates.values()) == pytest.approx(1) and None in rates
    few = mix_sources(df.where("doc_id < 40"), total=40_000, exponent=1.0)
    copies = [r["count"] for r in few.groupBy("doc_id").count().collect()]
    assert np.mean(copies) == pytest.approx(1000, rel=0.03) and 15 < np.std(copies) < 60
    assert sorted(mix_sources(df).collect(), key=str) == sorted(mix_sources(df.repartition(7)).collect(), key=str)
    assert mix_sources(nothing).count() == 0 and mix_sources(nothing).columns == nothing.columns


def invented_language(letters: str, n: int, seed: int) -> list[str]:
    rng = np.random.default_rng(seed)
    syllables = ["".join(rng.choice(list(letters), 3)) for _ in range(40)]
    return [" ".join("".join(rng.choice(syllables, 2)) for _ in range(40)) for _ in range(n)]


def test_languages_and_quality(spark, nothing):
    rows = [(i, t, "aa", "s", 0, "k", 0.0) for i, t in enumerate(invented_language("abcdefgh", 150, 1))]
    rows += [(1000 + i, t, "zz", "s", 0, "k", 0.0) for i, t in enumerate(invented_language("efghijkl", 150, 2))]
    odd = [(2000, None, None, None, None, None, None), (2001, "12 %%", "aa", None, None, None, None), (2002, "", "zz", None, None, None, None)]
    noise = [(3000 + i, "&%$ " * 50 + str(i), "aa", "s", 0, "k", 0.0) for i in range(5)]
    df = spark.createDataFrame(rows + odd + noise, SCHEMA)
    filters = learn_filters(df.where("doc_id % 3 != 0"))
    assert filters.languages == ("aa", "zz")
    got = {r.doc_id: r for r in identify_language(df, filters).collect()}
    held_out = [r for r in rows if r[0] % 3 == 0]
    assert np.mean([got[r[0]].lang_pred == r[2] for r in held_out]) > 0.98
    assert all(0 <= r.score <= 1 for r in got.values()) and {got[r[0]].lang_pred for r in odd} == {UNKNOWN}
    assert identify_language(df, learn_filters(nothing)).where("lang_pred != 'und'").count() == 0

    trusted = df.where("doc_id % 2 = 0 and doc_id < 2000").select("doc_id")
    judged = {r.doc_id: r for r in score_quality(df, trusted).collect()}
    assert np.mean([judged[r[0]].keep for r in rows]) > 0.9
    assert not any(judged[r[0]].keep for r in noise) and judged[2000].perplexity is None and not judged[2002].keep
    assert score_quality(nothing, nothing.select("doc_id")).count() == 0


def test_quality_knows_words_their_order_and_every_script(spark):
    latin = invented_language("abcdefgh", 300, 1)
    cyrillic = invented_language("абвгдежзийклмнопрстуфхцчшщыэюя", 40, 2)
    order = "the cat sat on the mat and saw a dog run to the old red barn"
    rng = np.random.default_rng(6)
    shuffled = " ".join(rng.permutation(order.split()))
    gibberish = " ".join("".join(rng.permutation(list(w))) for w in cyrillic[0].split())  # made up for the test
    rows = list(enumerate(latin + cyrillic + [order] * 40)) + [(1000, order), (1001, shuffled), (1002, cyrillic[0]), (1003, gibberish)]
    df = spark.createDataFrame([(i, t, "aa") for i, t in rows], "doc_id long, text string, lang string")
    got = {r.doc_id: r.perplexity for r in score_quality(df, df.where("doc_id < 1000").select("doc_id")).collect()}
    assert got[1001] > 1.5 * got[1000] and got[1003] > 3 * got[1002]


def kneser_ney(sequences: list[tuple], order: int, floor):
    """Probability of a token after a context, by the textbook's recursion over plain counters."""
    counts = {order: Counter(s[i - order + 1:i + 1] for s in sequences for i in range(order - 1, len(s)))}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(gram[1:] for gram in counts[k + 1])
    discounts, after = {}, defaultdict(list)
    for k, grams in counts.items():
        n1, n2, n3, n4 = [sum(n == i for n in grams.values()) for i in (1, 2, 3, 4)]
        y = n1 / (n1 + 2 * n2) if n1 else 0
        discounts[k] = [min(max(d, 0.01), i + 1.0) for i, d in enumerate(
            (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3))] if n1 and n2 and n3 and n4 else [0.5, 1.0, 1.5]
        for gram, n in grams.items():
            after[gram[:-1]].append(n)

    def probability(gram: tuple) -> float:
        k, found = len(gram), after.get(gram[:-1])
        lower = probability(gram[1:]) if k > 1 else floor(gram[0])
        if not found:
            return lower
        n, off = counts[k].get(gram, 0), [0, *discounts[k]]
        return (n - off[min(n, 3)] + sum(off[min(f, 3)] for f in found) * lower) / sum(found)

    return probability


def test_perplexities_are_those_of_kneser_ney(spark, monkeypatch):
    texts = invented_language("abcdefgh", 30, 1) + ["", "ab ab  ab", "Éa éa 中文"]
    new = invented_language("abcdefgh", 4, 1) + invented_language("efghijkl", 4, 2) + ["éa ab", "中"]
    words = [t.lower().split() + [""] for t in texts]
    letters = kneser_ney([("<",) * 3 + tuple(w) + (">",) for t in words for w in t], 4, lambda _: 1 / (0x110000 + 1))

    def spelled(word):
        marked = ("<",) * 3 + tuple(word) + (">",)
        return math.prod(letters(marked[i - 3:i + 1]) for i in range(3, len(marked)))

    model = kneser_ney([("<",) * 2 + tuple(t) for t in words], 3, spelled)
    want = []
    for text in new:
        t = ("<",) * 2 + tuple(text.lower().split() + [""])
        want.append(math.exp(-sum(math.log(model(t[i - 2:i + 1])) for i in range(2, len(t))) / sum(len(w) + 1 for w in t[2:])))
    monkeypatch.setattr(quality, "PART_CHARS", 700)  # several rounds, parts and shards
    trained = quality.train_model(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3), 3)
    rows = spark.createDataFrame(list(enumerate(new)) + [(0, new[0])], "row long, text string")
    got = {r.row: r.perplexity for r in quality.perplexities(rows, trained, sum(map(len, new))).collect()}
    assert [got[i] for i in range(len(new))] == pytest.approx(want, rel=1e-4)


def test_quality_models_take_few_bytes(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(map(str, rng.integers(30_000, size=2000))) for _ in range(50)]
    table = quality.train_model(spark.createDataFrame([(t,) for t in texts], "text string"), 2).table
    grams = table.agg(F.sum("size")).first()[0]
    size = sum(os.path.getsize(f.removeprefix("file://")) for f in table.inputFiles())
    assert grams > 200_000 and size < 8 * grams


def test_language_filters_grow_with_their_trigrams(spark):
    rng = np.random.default_rng(4)
    many = ["".join(map(chr, rng.integers(0x4E00, 0x9F00, 20_000))) for _ in range(40)]
    rows = [(t, "zh") for t in many] + [(t, "aa") for t in invented_language("abcdefgh", 20, 1)]
    filters = learn_filters(spark.createDataFrame(rows, "text string, lang string"))
    assert filters.false_positives.max() <= MAX_FALSE_POSITIVES
    got = identify_language(spark.createDataFrame([(many[0],), (rows[-1][0],)], "text string"), filters).collect()
    assert [r.lang_pred for r in got] == ["zh", "aa"]


def test_neighbours_recall_and_exact_scores(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 16)) + 4 * rng.normal(size=(12, 16))[rng.integers(12, size=3000)]
    vectors[100:400] = vectors[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [None] + [1.0] * 15), (5150, [float("nan")] * 16), (5200, [1.0]), (None, rows[0][1]), rows[7], rows[50]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("rank", F.lit("mine"))
    got = nearest_neighbours(df, F.col("id") % 50 == 0, probes=8).collect()
    hits = 0
    for q in range(0, 3000, 50):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10]
        found = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in found] == list(range(1, 11)) and [r.score for r in found] == [distance[r.vec_id] for r in found]
        hits += len({r.vec_id for r in found} & set(best.tolist()))
    assert hits / 600 >= 0.9 and len(got) == 600
    assert nearest_neighbours(df.where("vec_id < 5"), F.col("id") == 0).count() == 4
    assert nearest_neighbours(df.limit(0), F.col("id") == 0).count() == 0
