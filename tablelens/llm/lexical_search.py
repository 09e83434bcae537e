"""Ranked search for words with exact scores, computed for few documents only.

Each document is summarized by a sketch: every word is hashed to three places, and a place holds the
highest count of any word there.  The lowest count at a word's places sets the most that it can add to
the score, so a look at the places of a query's words bounds the score from above.  The documents with the highest
bounds are scored from their texts first.  The tenth best of these scores is a threshold that the
answer has to reach, so only documents whose bound reaches it have to be scored as well.

Queries are answered in blocks of bounded size, each against the sketches of all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.llm.words import text_slices, word_hashes
from tablelens.operators.relate import join_per_group
from tablelens.session import write_table

BLOCK = 250  # queries that are answered together
FIRST = 50  # documents with the highest bounds that set a query's threshold
FULL = 255  # count in a sketch that stands for itself and all higher ones
HIGHEST = 10**6  # no count of a word adds more than this times its weight
# Bytes as words see them: A-Z in lower case, and a blank for ASCII other than letters and digits.
SEEN = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in np.arange(256).tolist()], np.uint8)
SEEN[ord("A"):ord("Z") + 1] = SEEN[ord("a"):ord("z") + 1]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and where each text's begin."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = SEEN[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]]
    return word_hashes(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data)))


def _impacts(counts: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What each count of a word adds to the score of a document, before the word's weight."""
    return 10**9 * counts // (1000 * counts + 8 * m)


def _places(terms: np.ndarray, size: int) -> list[np.ndarray]:
    """The three places of each word in a sketch of ``size`` places, a power of two."""
    return [(terms >> np.uint64(21 * k) & np.uint64(size - 1)).astype(np.int64) for k in range(3)]


def build_sketches(df: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``row`` (a hash of id and text), ``n`` (its words) and the compressed ``sketch`` with its ``size``
    of each row with words."""

    def summarize(batches):
        for batch in text_slices(batches, 1):
            words, first = _words(batch.column(1))
            sketches, sizes = [], []
            for a, b in zip(first[:-1], first[1:]):
                terms, counts = np.unique(words[a:b], return_counts=True)
                # At least 16 places for each word, so that a word without any rarely finds all three taken.
                places, order = np.zeros(64 << (len(terms) // 4).bit_length(), np.uint8), np.argsort(counts)
                for at in _places(terms[order], len(places)):
                    places[at] = np.maximum(places[at], np.minimum(counts[order], FULL))  # of equal places, the last and highest stays
                sketches.append(pa.compress(places.tobytes(), "zstd", asbytes=True))
                sizes.append(len(places))
            found = pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(first), pa.int64()), pa.array(sizes, pa.int32()), pa.array(sketches, pa.binary())],
                                                    names=["row", "n", "size", "sketch"])
            yield found.filter(pc.greater(found["n"], 0))

    rows = df.select(F.xxhash64(doc, text).alias("row"), F.col(text).alias("text"))
    return write_table(rows.mapInArrow(summarize, "row long, n long, size int, sketch binary"), "sketches")


class Queries:
    """The words of a block of queries and what each weighs."""

    def __init__(self, terms: list[np.ndarray], documents: int, length: int):
        self.terms, self.documents, self.length = terms, documents, length
        self.vocabulary = np.unique(np.concatenate(terms))
        self.weights: list[np.ndarray] = []

    def weigh(self, holders: dict[int, int]) -> None:
        """Set the weights from the number of documents that hold each word, by its hash."""
        df = np.array([holders.get(int(t), 0) for t in self.vocabulary.view(np.int64)], np.float64)
        weights = np.floor(1000 * np.log((2.0 * self.documents + 2) / (2 * df + 1))).astype(np.int64)
        places = [np.searchsorted(self.vocabulary, t) for t in self.terms]
        self.weights = [weights[at] for at in places]
        self.share = np.zeros((len(weights), len(places)))  # each word's weight in each query
        for q, at in enumerate(places):
            self.share[at, q] = weights[at]

    def damping(self, n: np.ndarray) -> np.ndarray:
        return 10 + 90 * n * self.documents // self.length

    def bounds(self, places: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The most that each document (a row of equally many ``places``) can score for each query."""
        first, second, third = _places(self.vocabulary, places.shape[1])
        counts = np.minimum(np.minimum(places[:, first], places[:, second]), places[:, third]).astype(np.int64)
        # All sums stay below 2**53, so floating point keeps them exact.
        return np.where(counts == FULL, HIGHEST, _impacts(counts, self.damping(n)[:, None])).astype(np.float64) @ self.share

    def scores(self, words: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The scores of one document for the queries in ``wanted``."""
        terms, counts = np.unique(words, return_counts=True)
        impacts, terms = np.append(_impacts(counts, self.damping(np.int64(len(words)))), 0), np.append(terms, np.uint64(0))
        scores = []
        for q in wanted:
            at = np.searchsorted(terms[:-1], self.terms[q])
            scores.append(int((self.weights[q] * np.where(terms[at] == self.terms[q], impacts[at], 0)).sum()))
        return np.array(scores, np.int64)


def _holders(df: DataFrame, text: str, vocabulary: np.ndarray) -> dict[int, int]:
    """How many rows hold each word of the vocabulary."""

    def count(batches):
        total = np.zeros(len(vocabulary), np.int64)
        for batch in text_slices(batches, 0):
            words, first = _words(batch.column(0))
            at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            known = np.flatnonzero(vocabulary[at] == words)
            owner = np.searchsorted(first, known, "right") - 1
            total += np.bincount(np.unique(owner * len(vocabulary) + at[known]) % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary.view(np.int64)), pa.array(total)], names=["term", "n"])

    counted = df.select(F.col(text)).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r.term: r.n for r in counted.toLocalIterator()}


def _candidates(sketches: DataFrame, queries: Queries, least: np.ndarray, most: int | None) -> DataFrame:
    """``row``, ``query`` and ``bound`` where the bound reaches the query's ``least``; with ``most``,
    only some of the highest, which include the highest of all."""

    def judge(batches):
        enough = least
        for batch in batches:
            n, sizes = batch["n"].to_numpy(), batch["size"].to_numpy()
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                for part in np.array_split(own, -(-len(own) * (int(size) + 8 * len(queries.vocabulary)) // (1 << 22))):
                    sketches = (pa.decompress(s, int(size), "zstd", asbytes=True) for s in batch["sketch"].take(pa.array(part)).to_pylist())
                    places = np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, size)
                    bounds = queries.bounds(places, n[part])
                    if most and len(part) > most:  # what comes later has to beat these as well
                        enough = np.maximum(enough, np.partition(bounds, -most, axis=0)[-most])
                    at, query = np.nonzero(bounds >= enough)
                    yield pa.RecordBatch.from_arrays([batch["row"].take(pa.array(part[at])), pa.array(query.astype(np.int32)), pa.array(bounds[at, query].astype(np.int64))],
                                                     names=["row", "query", "bound"])

    return sketches.mapInArrow(judge, "row long, query int, bound long")


def _best(scored: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search_documents(df: DataFrame, items: DataFrame, doc: str = "doc_id", text: str = "text", item: str = "item_id", top: int = 10,
                     sketches: DataFrame | None = None) -> DataFrame:
    """The ``top`` documents of ``df`` for the words of each row of ``items`` (``item`` and ``text``).

    Words are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z as a-z.  A word
    weighs more the fewer documents hold it, and counts for less in long documents.  Returns
    ``item``, ``rank`` (from 1), ``doc`` and ``score``, above 0 only; equal scores rank by ``doc``, null
    last.  ``sketches`` is the result of ``build_sketches`` for the same rows, if there is one.

    Null and empty texts are no documents and find nothing.  Repeated rows of ``df`` are documents of
    their own; repeated rows of ``items`` are answered once, and different texts with the same id each
    for itself.  Other columns are not read; an empty table on either side gives an empty result.
    """
    spark = df.sparkSession
    sketches = build_sketches(df, doc, text) if sketches is None else sketches
    size = sketches.agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("length")).first()
    asked = write_table(items.select(F.col(item).alias("item"), F.col("text").alias("wording")).distinct(), "queries")
    blocks = -(-asked.count() // BLOCK)
    rows = df.select(F.xxhash64(doc, text).alias("row"), F.col(doc).alias("doc"), F.col(text).alias("text"))
    doc_type, item_type = df.schema[doc].dataType, items.schema[item].dataType
    answers = spark.createDataFrame([], f"{item} {item_type.simpleString()}, rank int, {doc} {doc_type.simpleString()}, score long")
    for block in range(blocks if size.documents else 0):
        own = asked.where(F.pmod(F.xxhash64("item", "wording"), F.lit(blocks)) == block).toArrow()
        words, first = _words(own["wording"].combine_chunks())
        terms = [np.unique(words[a:b]) for a, b in zip(first[:-1], first[1:])]
        if not len(words):
            continue
        queries = Queries(terms, size.documents, size.length)
        queries.weigh(_holders(df, text, queries.vocabulary))

        def score(batches, queries=queries):
            for batch in text_slices(batches, 1):
                words, first = _words(batch.column(1))
                wanted = [np.array(w, np.int32) for w in batch.column(2).to_pylist()]
                scores = [queries.scores(words[a:b], w) for a, b, w in zip(first[:-1], first[1:], wanted)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(wanted)), batch.column(0).take(pa.array(np.repeat(np.arange(len(wanted)), [len(w) for w in wanted]))),
                                                  pa.array(np.concatenate(scores))], names=["query", "doc", "score"])

        def rescored(candidates):
            by_row = candidates.groupBy("row").agg(F.collect_set("query").alias("wanted"))
            texts = join_per_group(rows, by_row, ["row"]).select("doc", "text", "wanted")
            return _best(texts.mapInArrow(score, f"query int, doc {doc_type.simpleString()}, score long").where("score > 0"), top)

        least = np.ones(len(terms))
        highest = Window.partitionBy("query").orderBy(F.desc("bound"), "row")
        leading = _candidates(sketches, queries, least, FIRST).withColumn("place", F.row_number().over(highest)).where(F.col("place") <= FIRST)
        for r in rescored(leading).where(F.col("rank") == top).select("query", "score").collect():
            least[r["query"]] = r["score"]
        names = spark.createDataFrame(pa.table({"query": pa.array(np.arange(len(own), dtype=np.int32)), "item": own["item"]}))
        found = rescored(_candidates(sketches, queries, least, None)).join(F.broadcast(names), "query")
        answers = answers.unionByName(found.select(F.col("item").alias(item), "rank", F.col("doc").alias(doc), "score"))
    return answers
