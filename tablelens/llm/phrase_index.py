"""Benchmark passages in training text, found through a positional inverted index.

The index lists where each word stands in each document.  Every task writes the postings of its own
documents, ordered by word, so postings are never shuffled and a search reads little beyond the words
it asks for.  Documents are dealt out first, so that no task sorts more than about two million postings.  A passage is looked up by its rarest words: the list of each, less the word's place in
the passage, gives the places where the passage would have to begin, and only where two lists agree
is the text compared.  Where the rarest words of an item merely stand close together, it counts as
near.

Everything here is DataFrame work; no Python runs on the executors.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.llm.words import bucket_count
from tablelens.operators.relate import join_per_group
from tablelens.session import write_table

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RAREST = 3  # words of an item that show whether a document is near it


def words_of(text: Column | str) -> Column:
    """The words of a text: runs of ASCII letters, digits and all characters beyond ASCII, with A-Z
    in lower case.  Null has none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    plain = F.length(text) == F.octet_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, NO_WORD), "")


def _row_key(doc: str, text: str) -> Column:
    return F.xxhash64(F.col(doc), F.col(text))


def build_index(df: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """The postings of all words of ``df``: ``term`` (a hash), ``row`` (a hash of id and text) and
    ``place`` (from 0)."""
    rows = df.select(_row_key(doc, text).alias("row"), F.col(text).alias("text"))
    # Moving texts takes less than spilling their postings, which are many times as large.
    placed = rows.repartition(bucket_count(df, text), "row").select("row", F.posexplode(words_of("text")).alias("place", "word"))
    return write_table(placed.select(F.xxhash64("word").alias("term"), "row", "place").sortWithinPartitions("term"), "postings")


def _items(items: DataFrame, item: str, text: str, size: int) -> DataFrame:
    """Each different item with its ``words`` and the length ``size`` of its windows."""
    found = items.select(F.col(item).alias("item"), words_of(text).alias("words")).distinct().where(F.size("words") > 0)
    return write_table(found.select(F.xxhash64("item", "words").alias("key"), "item", "words", F.least(F.size("words"), F.lit(size)).alias("size")), "items")


def _item_terms(index: DataFrame, items: DataFrame) -> DataFrame:
    """The words of the items with the number ``n`` of their postings."""
    terms = items.select("key", "size", F.posexplode("words").alias("at", "word")).select("key", "size", "at", F.xxhash64("word").alias("term"))
    asked = terms.select("term").distinct()
    counts = join_per_group(index.select("term"), asked, ["term"]).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return write_table(terms.join(counts, "term", "left").withColumn("n", F.coalesce("n", F.lit(0))), "item_terms")


def _alignments(index: DataFrame, terms: DataFrame) -> DataFrame:
    """``row``, ``key`` and ``shift`` wherever two of the rarest words of a window have the same
    distance in a document as in the item.  Windows of one word need only that one."""
    windows = terms.join(terms.groupBy("key").agg(F.count(F.lit(1)).alias("length")), "key").withColumn(
        "window", F.explode(F.sequence(F.greatest(F.col("at") - F.col("size") + 1, F.lit(0)), F.least("at", F.col("length") - F.col("size")))))
    rarest = windows.groupBy("key", "size", "window").agg(F.sort_array(F.collect_list(F.struct("n", "at", "term"))).alias("terms"))
    # A window with a word that no document has can't occur.
    anchors = rarest.where(F.get("terms", F.lit(0))["n"] > 0).select("key", "size", F.inline(F.slice("terms", 1, 2))).select("key", "size", "at", "term").distinct()
    placed = join_per_group(index, anchors, ["term"])
    agreed = placed.groupBy("row", "key", "size", (F.col("place") - F.col("at")).alias("shift")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    found = agreed.where("first < last or size = 1")
    return found.join(windows.select("key", "length").distinct(), "key").select("row", "key", "shift", "length")


def _near(index: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """``row`` and ``key`` where the rarest words of an item share a stretch of ``reach`` words.
    Stretches begin at every half of that length, so words half as far apart always share one."""
    rarest = terms.groupBy("key", "term").agg(F.min("n").alias("n")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy("n", "term"))).where(F.col("rank") <= RAREST)
    wanted = rarest.withColumn("asked", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("asked > 1").select("key", "term", "asked")
    half = F.floor(F.col("place") / (reach // 2))
    found = join_per_group(index, wanted, ["term"]).select("row", "key", "asked", "term", F.explode(F.array(half, half - 1)).alias("stretch"))
    together = found.distinct().groupBy("row", "key", "stretch", "asked").agg(F.count(F.lit(1)).alias("seen"))
    return together.where("seen = asked").select("row", "key").distinct()


def _covered(spans: Column) -> Column:
    """How many places the spans (``start``, ``stop``) cover together."""
    def add(state, span):
        new = F.greatest(span["stop"] - F.greatest(span["start"], state["end"]), F.lit(0))
        return F.struct(F.greatest(state["end"], span["stop"]).alias("end"), (state["total"] + new).alias("total"))

    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    return F.aggregate(F.array_sort(spans), start, add, lambda state: state["total"])


def find_passages(df: DataFrame, items: DataFrame, doc: str = "doc_id", text: str = "text", item: str = "item_id", size: int = 10,
                  reach: int = 100, index: DataFrame | None = None) -> DataFrame:
    """Find every run of ``size`` words of an item in the documents of ``df``.

    An item with fewer words is looked up as a whole.  Returns one row per input row: ``doc``,
    ``n_words``, ``n_hit`` (words inside any such run), ``spans`` (``start`` and ``stop`` of each run, in
    words), ``items`` (the different items, sorted as text) and ``n_near`` (items
    whose rarest words stand within about ``reach`` words, in any order).  ``index`` is the result
    of ``build_index`` for the same rows, if there is one.

    Null and empty texts have no words and no hits; items without words are never found.  Runs of
    items without an id count as hits, but null isn't listed among ``items``.  Repeated rows give equal
    results, repeated items count once.  Other columns are not read; an empty table on either
    side gives no hits.
    """
    index = build_index(df, doc, text) if index is None else index
    items = _items(items, item, "text", size)
    terms = _item_terms(index, items)
    wanted = _alignments(index, terms).groupBy("row").agg(F.collect_set(F.struct("key", "shift", "length")).alias("wanted"))
    rows = df.select(F.col(doc).alias("doc"), _row_key(doc, text).alias("row"), words_of(text).alias("words"))
    # From here on, a document is the few words at each place to compare.
    pieces = F.transform("wanted", lambda w: F.struct(
        w["key"].alias("key"), w["shift"].alias("shift"),
        F.slice("words", F.greatest(w["shift"], F.lit(0)) + 1, w["length"] + F.least(w["shift"], F.lit(0))).alias("piece")))
    read = write_table(join_per_group(rows, wanted, ["row"], "left").select("doc", "row", F.size("words").alias("n_words"), pieces.alias("pieces")), "document_pieces")

    compared = join_per_group(read.select("row", F.inline("pieces")).distinct(), items, ["key"])
    begin = F.greatest(-F.col("shift"), F.lit(0))
    end = begin + F.size("piece") - F.col("size")
    same = lambda at: F.slice("words", at + 1, F.col("size")) == F.slice("piece", at - begin + 1, F.col("size"))
    starts = F.when(end >= begin, F.filter(F.sequence(begin, end), same))
    spans = F.transform("starts", lambda at: F.struct((F.col("shift") + at).alias("start"), (F.col("shift") + at + F.col("size")).alias("stop")))
    hits = compared.withColumn("starts", starts).where(F.size("starts") > 0).select("row", "item", spans.alias("spans"))
    found = hits.groupBy("row").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"),
                                    F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    near = _near(index, terms, reach).join(items.select("key", "item"), "key").groupBy("row").agg(F.count_distinct("item").alias("n_near"))
    none = F.array()
    answers = found.join(near, "row", "full")
    return join_per_group(read.select("doc", "row", "n_words"), answers, ["row"], "left").select(
        F.col("doc").alias(doc), F.col("n_words").cast("long").alias("n_words"),
        F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", none.cast("array<struct<start: int, stop: int>>")).alias("spans"),
        F.coalesce("items", none.cast("array<string>")).alias("items"), F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"))
