"""Text quality from the perplexity of an n-gram model trained on trusted text.

The model predicts each word from the two before it.  What it holds back for unseen words goes
to a second model, which predicts the letters of a word one by one.  Both use interpolated
modified Kneser-Ney smoothing and know no fixed vocabulary or alphabet: their counts are Spark
tables that grow with the trusted text and never have to fit in one task.

Documents are scored in parts of bounded size.  The distinct n-grams of a part are looked up in
the counts, which are dealt over shards by n-gram, and the answers return to the part's texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablelens.llm.chars import CODE_POINTS
from tablelens.llm.words import mix
from tablelens.operators.relate import join_per_group
from tablelens.session import brief_shuffles, write_table

WORDS, LETTERS = 3, 4  # tokens in the longest n-grams
# One number for each kind and length of n-gram keeps their ids apart.
SEEDS = {order: mix(np.arange(100 * order, 100 * order + order + 1, dtype=np.uint64)) for order in (WORDS, LETTERS)}
KINDS = WORDS + LETTERS + 1  # n-grams of words have their length as kind, those of letters follow
ID_SHIFT = np.uint64(12)  # ids keep 52 bits, enough to tell billions of n-grams apart
START, END = np.uint64(0), CODE_POINTS
PART_CHARS = 4 << 20
SHARD_GRAMS = 4_000_000
ROUNDS = 12
# What the model tells of an n-gram: its discounted count and, as a context, the total of the
# counts after it and what is held back of them.
FIGURES = ("mass", "total", "held")
GRAMS = pa.schema({"shard": pa.int32(), "n_words": pa.int64(), "words": pa.binary(), "size": pa.int64(), "grams": pa.binary()})
# ``counts`` has how often each n-gram occurs and, unless it is of full length, the sum of the
# counts after it and how many n-grams after it occur once, twice and more often.
COUNTS = pa.schema({"shard": pa.int32(), "kind": pa.int32(), "size": pa.int64(), "ids": pa.binary(), "counts": pa.binary()})
ASKED = pa.schema({"shard": pa.int32(), "part": pa.int32(), "size": pa.int64(), "ids": pa.binary()})


class Tokens:
    """The words of some texts and the letters of their distinct words, as hashes.

    Every sequence follows ``order - 1`` start marks.  A text ends with an empty word and a word
    with an end mark, so that the probabilities of all texts sum to 1."""

    def __init__(self, texts: list[str]):
        number: dict[str, int] = {"": 0}
        found = [[number.setdefault(w, len(number)) for w in text.lower().split()] + [0] for text in texts]
        self.lengths = np.array([len(f) for f in found], np.int64)
        self.words = np.fromiter((w for f in found for w in f), np.int64, int(self.lengths.sum()))
        self.letters = np.array([len(w) + 1 for w in number], np.int64)
        hashes = pd.util.hash_array(np.array(list(number), object), categorize=False)
        codes = np.full(int(self.letters.sum()), END, np.uint64)
        inside = np.ones(len(codes), bool)
        inside[np.cumsum(self.letters) - 1] = False
        codes[inside] = np.frombuffer("".join(number).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.sequences = {WORDS: self._spread(hashes[self.words], self.lengths, WORDS),
                          LETTERS: self._spread(mix(codes + np.uint64(1)), self.letters, LETTERS)}

    @staticmethod
    def _spread(tokens: np.ndarray, lengths: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """The tokens with start marks before each sequence, and where the tokens are."""
        at = np.arange(len(tokens)) + np.repeat(np.arange(1, len(lengths) + 1) * (order - 1), lengths)
        spread = np.full(len(tokens) + len(lengths) * (order - 1), START)
        spread[at] = tokens
        return spread, at

    def grams(self, order: int) -> list[np.ndarray]:
        """For each length from 0 to ``order``, the id of the n-gram that ends at each place of the
        sequences; the empty n-gram has one id for all places."""
        spread = self.sequences[order][0]
        total, ids = np.zeros(len(spread), np.uint64), [SEEDS[order][:1] >> ID_SHIFT]
        for k in range(order):
            total[k:] ^= _turned(spread[:len(spread) - k], k)
            ids.append((total ^ SEEDS[order][k + 1]) >> ID_SHIFT)
        return ids

    def distinct(self) -> np.ndarray:
        """The sorted ids of all n-grams that the texts' probabilities depend on."""
        ids = np.sort(np.concatenate([ids for order in (WORDS, LETTERS) for ids in self.grams(order)]))
        return ids[np.append(True, ids[1:] != ids[:-1])]

    def _smoothed(self, order: int, ids: np.ndarray, figures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's probability from the counts, and the share that its contexts leave to
        tokens without any."""
        at = self.sequences[order][1]
        empty, *grams = self.grams(order)
        which = slice(None)
        if order == LETTERS:  # the same few n-grams again and again, so each is worked out once
            which, different = pd.factorize(grams[-1][at])
            first = np.empty(len(different), np.int64)
            first[which] = at
            # Each of them with the places before it, on which its contexts end.
            grams, at = [gram[np.stack([first - 1, first], axis=1).ravel()] for gram in grams], np.arange(len(first)) * 2 + 1
        seen, left, context = 0.0, 1.0, figures[np.searchsorted(ids, empty)]
        for gram in grams:
            places = _places(ids, gram)
            known, total = context[:, 1] > 0, np.maximum(context[:, 1], 1).astype(np.float64)
            share = np.where(known, context[:, 2] / total, 1)
            seen = np.where(known, figures[places[at], 0] / total, 0) + share * seen
            left = left * share
            context = figures[places[at - 1]]
        return seen[which], left[which]

    def perplexities(self, ids: np.ndarray, figures: np.ndarray) -> np.ndarray:
        """Perplexity per character of each text, where a run of white space is one character.
        ``figures`` has a row of ``FIGURES`` for each of the ids in ``distinct()``."""
        seen, left = self._smoothed(LETTERS, ids, figures)
        letters = np.log(seen + left / (CODE_POINTS + 1))
        spelled = np.add.reduceat(letters, np.cumsum(self.letters) - self.letters)[self.words]
        seen, left = self._smoothed(WORDS, ids, figures)
        with np.errstate(divide="ignore"):  # words without counts
            logs = np.logaddexp(np.log(seen), np.log(left) + spelled)
        first = np.cumsum(self.lengths) - self.lengths
        return np.exp(-np.add.reduceat(logs, first) / np.add.reduceat(self.letters[self.words], first))


def _turned(tokens: np.ndarray, k: int) -> np.ndarray:
    return tokens << np.uint64(k) | tokens >> np.uint64(64 - k) if k else tokens


def _places(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """``np.searchsorted``, several times faster because neighbouring searches are alike."""
    order, places = np.argsort(wanted), np.empty(len(wanted), np.int64)
    places[order] = np.searchsorted(ids, wanted[order])
    return places


def _gram_ids(tokens: list[np.ndarray], order: int) -> np.ndarray:
    """The ids of n-grams from their tokens, last one first, as in ``Tokens.grams``."""
    return reduce(np.bitwise_xor, [_turned(t, k) for k, t in enumerate(tokens)], SEEDS[order][len(tokens)]) >> ID_SHIFT


def _id(tokens: list[str], order: int) -> Column:
    """The same from columns."""
    turned = [F.shiftleft(t, k).bitwiseOR(F.shiftrightunsigned(t, 64 - k)) if k else F.col(t) for k, t in enumerate(tokens)]
    return F.shiftrightunsigned(reduce(Column.bitwiseXOR, turned, F.lit(int(SEEDS[order][len(tokens)].view(np.int64)))), int(ID_SHIFT))


def _pack(rows: np.ndarray) -> bytes:
    """Compress numbers: the first bytes of all rows stand together, then the second ones, and so on."""
    return pa.compress(np.ascontiguousarray(rows.view(np.uint8).reshape(len(rows), -1).T), "zstd", asbytes=True) if len(rows) else b""


def _unpack(packed: bytes, size: int, dtype: type, width: int = 1) -> np.ndarray:
    """``size`` rows of ``width`` numbers each."""
    if not size:
        return np.empty((0, width), dtype)
    planes = np.frombuffer(pa.decompress(packed, size * width * np.dtype(dtype).itemsize, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(-1, size).T).view(dtype)


def _pack_sorted(ids: np.ndarray) -> bytes:
    return _pack(np.diff(ids, prepend=np.uint64(0)))


def _unpack_sorted(packed: bytes, size: int) -> np.ndarray:
    return np.cumsum(_unpack(packed, size, np.uint64)[:, 0], dtype=np.uint64)


def _coded(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, and the place of each row among them."""
    codes = np.zeros(len(rows), np.int64)
    for column in rows.T:
        values, _ = pd.factorize(column)
        codes, _ = pd.factorize(codes * (values.max(initial=0) + 1) + values)
    first = np.empty(codes.max(initial=-1) + 1, np.int64)
    first[codes] = np.arange(len(rows))
    return rows[first], codes


def _pack_coded(distinct: np.ndarray, codes: np.ndarray) -> bytes:
    """Compress rows of 32-bit floats that repeat much, given as by ``_coded``."""
    used = np.bincount(codes, minlength=len(distinct)) > 0
    distinct = distinct[used]
    return np.uint32(len(distinct)).tobytes() + distinct.tobytes() + _pack((np.cumsum(used) - 1)[codes].astype(np.uint32))


def _unpack_coded(packed: bytes, size: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    n = int(np.frombuffer(packed, np.uint32, 1)[0])
    return np.frombuffer(packed, np.float32, n * width, 4).reshape(n, width), _unpack(packed[4 + 4 * n * width:], size, np.uint32)[:, 0]


def _shards(ids: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each id.  Shards are ranges of ids, so sorted ids are sorted by shard too."""
    return ((ids >> np.uint64(32) - ID_SHIFT) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _cuts(shards: np.ndarray) -> list[tuple[int, int, int]]:
    """Each of the sorted shards, and where its rows begin and end."""
    found, first = np.unique(shards, return_index=True)
    return list(zip(found.tolist(), first.tolist(), [*first[1:].tolist(), len(shards)]))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Tokens]:
    """Tokens of about ``PART_CHARS`` characters of texts at a time."""
    held, size = [], 0
    for batch in batches:
        for text in batch.column(0).to_pylist():
            held.append(text)
            size += len(text)
            if size >= PART_CHARS:
                yield Tokens(held)
                held, size = [], 0
    if held:
        yield Tokens(held)


def _packed_counts(kind: int, ids: np.ndarray, counts: list[np.ndarray], shards: int) -> Iterator[dict]:
    """Rows of ``COUNTS`` that hold the sums for each id, one for each shard."""
    order = np.argsort(ids)
    ids = ids[order]
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])[:len(ids)])
    if len(first):
        ids, sums = ids[first], np.stack([np.add.reduceat(c[order], first, dtype=np.float64) for c in counts], axis=1).astype(np.float32)
        for shard, start, stop in _cuts(_shards(ids, shards)):
            yield {"shard": shard, "kind": kind, "size": stop - start, "ids": _pack_sorted(ids[start:stop]), "counts": _pack_coded(*_coded(sums[start:stop]))}


def _after(n: np.ndarray) -> list[np.ndarray]:
    """What n-grams that occur ``n`` times add to the counts of their contexts."""
    return [np.zeros(len(n)), n, n == 1, n == 2, n > 2]


def _word_counts(texts: DataFrame, shards: int) -> DataFrame:
    """``COUNTS`` of the words.  The longest n-grams are dealt by their last words but the first,
    and as all counts are sums, each shard adds its share to those of shorter n-grams."""

    def count(batches):
        for tokens in _parts(batches):
            spread, at = tokens.sequences[WORDS]
            *_, shorter, longest = tokens.grams(WORDS)
            _, first, which = np.unique(longest[at], return_index=True, return_inverse=True)
            ends, n = at[first], np.bincount(which)
            shard = _shards(shorter[ends], shards)
            order = np.argsort(shard, kind="stable")
            rows = []
            for s, start, stop in _cuts(shard[order]):
                own = order[start:stop]
                # The words are listed once, and the n-grams by their places in that list.
                words, places = np.unique(np.stack([spread[ends[own] - k] for k in range(WORDS)]), return_inverse=True)
                grams = np.vstack([places.reshape(WORDS, -1), n[own]])
                grams = grams[:, np.lexsort(grams[WORDS - 1::-1])]
                grams[0] = np.diff(grams[0], prepend=0)
                rows.append({"shard": s, "n_words": len(words), "words": _pack_sorted(words), "size": len(own),
                             "grams": _pack(np.ascontiguousarray(grams.T, np.uint32))})
            yield pa.RecordBatch.from_pylist(rows, GRAMS)

    def share(table):
        parts = []
        for row in table.to_pylist():
            words, grams = _unpack_sorted(row["words"], row["n_words"]), _unpack(row["grams"], row["size"], np.uint32, WORDS + 1)
            parts.append([words[np.cumsum(grams[:, 0], dtype=np.int64)], *[words[grams[:, k]] for k in range(1, WORDS)], grams[:, WORDS]])
        *tokens, n = [np.concatenate(column) for column in zip(*parts)]
        rows, contexts = [], None
        for k in range(WORDS, 0, -1):
            ids, first, which = np.unique(_gram_ids(tokens[:k], WORDS), return_index=True, return_inverse=True)
            # Shorter n-grams count the different words before them.
            tokens, n = [t[first] for t in tokens[:k]], np.bincount(which, n if k == WORDS else None)
            counts = [n]
            if contexts:
                none = np.zeros(len(n))
                ids, counts = np.append(ids, contexts[0]), [np.append(*c) for c in zip([n, none, none, none, none], contexts[1])]
            rows += _packed_counts(k, ids, counts, shards)
            contexts = k > 1 and (_gram_ids(tokens[1:], WORDS), _after(n))
        return pa.Table.from_pylist(rows, COUNTS)

    return texts.mapInArrow(count, from_arrow_schema(GRAMS)).groupBy("shard").applyInArrow(share, from_arrow_schema(COUNTS))


def _letter_counts(texts: DataFrame, shards: int) -> DataFrame:
    """``COUNTS`` of the letters in words, each word as often as it occurs."""
    names, n = [f"t{k}" for k in range(LETTERS)], F.col("n")

    def count(batches):
        for tokens in _parts(batches):
            spread, at = tokens.sequences[LETTERS]
            _, first, which = np.unique(tokens.grams(LETTERS)[-1][at], return_index=True, return_inverse=True)
            times = np.repeat(np.bincount(tokens.words, minlength=len(tokens.letters)), tokens.letters)
            yield pa.RecordBatch.from_arrays([*[pa.array(spread[at[first] - k].view(np.int64)) for k in range(LETTERS)],
                                              pa.array(np.bincount(which, times).astype(np.int64))], [*names, "n"])

    def pack(batches):
        for batch in batches:
            kinds, ids, *counts = [column.to_numpy() for column in batch.columns]
            rows = [row for kind in np.unique(kinds) for at in [kinds == kind]
                    for row in _packed_counts(int(kind), ids[at].view(np.uint64), [c[at] for c in counts][:1 if kind == WORDS + LETTERS else None], shards)]
            yield pa.RecordBatch.from_pylist(rows, COUNTS)

    counts = texts.mapInArrow(count, ", ".join(f"{t} long" for t in names) + ", n long").groupBy(*names).agg(F.sum("n").alias("n"))
    rows, none = [], F.lit(0)
    for k in range(LETTERS, 0, -1):
        tokens = names[:k]
        if k < LETTERS:  # shorter n-grams count the different letters before them
            counts = counts.groupBy(*tokens).agg(F.count(F.lit(1)).alias("n"))
        counts = write_table(counts, "letters")
        rows.append(counts.select(F.lit(WORDS + k).alias("kind"), _id(tokens, LETTERS).alias("id"), "n", *[none.alias(c) for c in "abcd"]))
        if k > 1:
            rows.append(counts.groupBy(F.lit(WORDS + k - 1).alias("kind"), _id(tokens[1:], LETTERS).alias("id")).agg(
                F.lit(0).alias("n"), F.sum(n).alias("a"), F.count_if(n == 1).alias("b"), F.count_if(n == 2).alias("c"), F.count_if(n > 2).alias("d")))
    return reduce(DataFrame.unionByName, rows).mapInArrow(pack, from_arrow_schema(COUNTS))


def _discounts(seen: np.ndarray) -> list[float]:
    """The three modified Kneser-Ney discounts, from the numbers of n-grams seen 1 to 4 times."""
    if not all(seen):
        return [0.5, 1.0, 1.5]  # too little text to estimate them
    y = seen[0] / (seen[0] + 2 * seen[1])
    # Something is always held back, or unseen tokens would be impossible.
    return [min(max(k - (k + 1) * y * seen[k] / seen[k - 1], 0.01), float(k)) for k in (1, 2, 3)]


class Model(NamedTuple):
    """Counts of all n-grams as a table with a row for each shard, and what follows from their sums."""

    table: DataFrame
    shards: int
    discounts: np.ndarray  # of each kind, for n-grams seen once, twice and more often
    empty: dict[int, list[float]]  # ``FIGURES`` of the empty n-gram of each order


def train_model(texts: DataFrame, shards: int) -> Model:
    """Train on the column ``text``, which has no nulls.  Without any text the model is empty."""

    def merge(table):
        ids, distinct, codes, seen = [], [], [], np.zeros((KINDS, 6))
        for kind in np.unique(table["kind"].to_numpy()).tolist():
            rows = table.filter(pc.equal(table["kind"], kind)).to_pylist()
            width = 1 if kind in (WORDS, WORDS + LETTERS) else 5
            parts = [_unpack_coded(r["counts"], r["size"], width) for r in rows]
            found, which = np.unique(np.concatenate([_unpack_sorted(r["ids"], r["size"]) for r in rows]), return_inverse=True)
            sums = np.stack([np.bincount(which, np.concatenate([d[c, i] for d, c in parts])) for i in range(width)], axis=1).astype(np.float32)
            n = sums[:, 0]
            seen[kind] = [*[np.count_nonzero(n == k) for k in (1, 2, 3, 4)], np.count_nonzero(n), n.sum(dtype=np.float64)]
            different, code = _coded(sums)
            ids.append(found)
            codes.append(code + sum(map(len, distinct)))
            distinct.append(np.pad(np.insert(different, 0, kind, axis=1), ((0, 0), (0, 5 - width))))
        ids = np.concatenate(ids)
        order = np.argsort(ids)
        return pa.table({"shard": table["shard"][:1], "size": [len(ids)], "ids": [_pack_sorted(ids[order])],
                         "counts": [_pack_coded(np.concatenate(distinct), np.concatenate(codes)[order])], "seen": [seen.ravel()]})

    packed = _word_counts(texts, shards).unionByName(_letter_counts(texts, shards))
    table = write_table(packed.groupBy("shard").applyInArrow(
        merge, "shard int, size long, ids binary, counts binary, seen array<double>"), "model")
    seen = np.zeros(KINDS * 6)
    for place, total in table.select(F.posexplode("seen")).groupBy("pos").agg(F.sum("col")).collect():
        seen[place] = total
    seen = seen.reshape(KINDS, 6)
    discounts = np.array([_discounts(s[:4]) for s in seen])
    empty = {}
    for order, kind in ((WORDS, 1), (LETTERS, WORDS + 1)):
        once, twice, *_, different, total = seen[kind]
        empty[order] = [0, total, discounts[kind] @ [once, twice, different - once - twice]]
    return Model(table, shards, discounts, empty)


def perplexities(texts: DataFrame, model: Model, chars: int) -> DataFrame:
    """``row`` and ``perplexity`` of each distinct ``row`` of ``texts`` (columns ``row``, a hash, and
    ``text``, neither null nor empty), which have ``chars`` characters.

    The texts are scored in up to ``ROUNDS`` rounds.  What a round shuffles is removed after it."""
    rounds = min(ROUNDS, math.ceil(chars / PART_CHARS) or 1)
    n_parts = rounds * (math.ceil(chars / PART_CHARS / rounds) or 1)
    shards, discounts, empty = model.shards, model.discounts, model.empty

    def distinct_rows(table):
        rows, first = np.unique(table["row"].to_numpy(), return_index=True)
        tokens = Tokens(table["text"].take(pa.array(first)).to_pylist())
        return rows, tokens, tokens.distinct()

    def ask(table):
        _, _, ids = distinct_rows(table)
        part = table["part"][0].as_py()
        return pa.Table.from_pylist([{"shard": shard, "part": part, "size": stop - start, "ids": _pack_sorted(ids[start:stop])}
                                     for shard, start, stop in _cuts(_shards(ids, shards))], ASKED)

    def answer(asked, known):
        # The last row stands for all n-grams that the model doesn't have.
        ids, codes, figures = np.empty(0, np.uint64), np.zeros(1, np.int64), np.zeros((1, len(FIGURES)), np.float32)
        for row in known.to_pylist():
            ids, (counts, codes) = _unpack_sorted(row["ids"], row["size"]), _unpack_coded(row["counts"], row["size"], 6)
            kinds, n, total = counts[:, 0].astype(np.int64), counts[:, 1], counts[:, 2]
            mass = np.where(n > 0, n - discounts[kinds, np.clip(n, 1, 3).astype(np.int64) - 1], 0)
            # What is held back of a context's n-grams, which are one token longer.
            held = (discounts[np.minimum(kinds + 1, KINDS - 1)] * counts[:, 3:]).sum(axis=1)
            figures = np.append(np.stack([mass, total, held], axis=1).astype(np.float32), figures, axis=0)
            codes = np.append(codes, len(counts))
        found, padded = [], np.append(ids, ~np.uint64(0))
        for wanted, size in zip(asked["ids"].to_pylist(), asked["size"].to_pylist()):
            wanted = _unpack_sorted(wanted, size)
            at = np.searchsorted(ids, wanted)  # both are sorted
            at[padded[at] != wanted] = len(ids)
            found.append(_pack_coded(figures, codes[at]))
        return pa.table({"part": asked["part"], "shard": asked["shard"], "size": asked["size"], "figures": pa.array(found, pa.binary())})

    def score(table, answers):
        if not table.num_rows:
            return pa.table({"row": pa.array([], pa.int64()), "perplexity": pa.array([], pa.float64())})
        rows, tokens, ids = distinct_rows(table)
        answers = [_unpack_coded(a["figures"], a["size"], len(FIGURES)) for a in answers.sort_by("shard").to_pylist()]
        figures = np.concatenate([distinct[codes] for distinct, codes in answers])
        for order, of_empty in empty.items():
            figures[np.searchsorted(ids, tokens.grams(order)[0])] = of_empty
        return pa.table({"row": pa.array(rows), "perplexity": pa.array(tokens.perplexities(ids, figures))})

    scores = []
    for k in range(rounds):
        part = F.pmod("row", F.lit(n_parts)).cast("int")
        dealt = texts.select(part.alias("part"), "row", "text").where(F.col("part") % rounds == k)
        asked = dealt.groupBy("part").applyInArrow(ask, from_arrow_schema(ASKED))
        answers = asked.groupBy("shard").cogroup(model.table.drop("seen").groupBy("shard")).applyInArrow(
            answer, "part int, shard int, size long, figures binary")
        scores.append(write_table(dealt.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(score, "row long, perplexity double"), "perplexities"))
    return reduce(DataFrame.unionByName, scores)


def score_quality(df: DataFrame, trusted: DataFrame, doc: str = "doc_id", text: str = "text", lang: str = "lang",
                  quantile: float = 0.99) -> DataFrame:
    """Add ``perplexity``, ``threshold`` and ``keep`` to every row of ``df``.

    ``trusted`` holds ids of trusted documents in a column named as ``doc``.  Three quarters of
    them, by hash, train the model.  The others set each language's threshold: the given
    quantile of their perplexities, or that over all languages where one has none.  A document
    is kept when its perplexity is at most the threshold.

    Null and empty texts have no perplexity and are not kept.  A null language is a group of
    its own; without any trusted document the threshold is null and all other texts are kept.
    Repeated rows are scored alike, and input columns named like an added one are replaced.
    """
    row = F.xxhash64(F.col(doc), F.col(text))
    ids = trusted.select(F.col(doc).alias("__trusted")).dropna().distinct()
    flagged = join_per_group(
        df.select(F.col(doc).alias("__trusted"), F.col(lang).alias("lang"), F.col(text).alias("text"), row.alias("row")), ids, ["__trusted"])
    testing = F.pmod(F.xxhash64("__trusted"), F.lit(4)) == 0
    learned = flagged.where(~testing).select("text").dropna()
    texts = df.select(row.alias("row"), F.col(text).alias("text")).where("text != ''")
    chars, learned_chars = [t.agg(F.sum(F.length("text"))).first()[0] or 0 for t in (texts, learned)]
    # A text has a distinct n-gram for every two characters at most, about.
    shards = math.ceil((learned_chars + chars / ROUNDS) / 2 / SHARD_GRAMS) or 1
    with brief_shuffles(df.sparkSession):
        scores = perplexities(texts, train_model(learned, shards), chars)

    known = write_table(flagged.where(testing).select("lang", "row").join(scores, "row").select("lang", F.col("perplexity").alias("p")), "trusted_perplexity")
    overall = known.agg(F.percentile_approx("p", quantile, 10_000)).first()[0]
    limits = known.groupBy("lang").agg(F.percentile_approx("p", quantile, 10_000).alias("__limit"))
    keyed = df.withColumns({"__lang": F.col(lang), "__row": row})
    scored = keyed.join(scores.select(F.col("row").alias("__row"), F.col("perplexity").alias("__p")), "__row", "left")
    limit = F.coalesce(F.col("__limit"), F.lit(overall).cast("double"))
    kept = [c for c in df.columns if c.lower() not in ("perplexity", "threshold", "keep")]
    return join_per_group(scored, limits.withColumnRenamed("lang", "__lang"), ["__lang"], "left").select(
        *kept, F.col("__p").alias("perplexity"), limit.alias("threshold"),
        (F.col("__p").isNotNull() & F.coalesce(F.col("__p") <= limit, F.lit(True))).alias("keep"))
