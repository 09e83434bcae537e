"""Language identification with n-gram filters that answer for all languages at once.

Each language keeps the letter trigrams that are typical of it in a Bloom filter.  The
filters are bit-sliced: a slot holds one bit per language, so ANDing the slots of a trigram
gives the set of languages that contain it.  A document's hits per language, corrected for
each filter's false positives, decide.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm.chars import code_slices, letters
from tablelens.session import write_table

MIN_SLOTS_LOG2 = 20
HASHES = 3
# Bound on the chance that a filter contains a trigram its language does not have.
MAX_FALSE_POSITIVES = 0.01
LANGUAGES_PER_WORD = 63
UNKNOWN = "und"
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
FLUSH = 1 << 22


@dataclass(frozen=True)
class LanguageFilters:
    """``slots[word, slot]`` has bit ``i % 63`` of word ``i // 63`` set when language ``i`` uses
    the slot; ``false_positives`` is each language's chance that a foreign trigram passes."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positives: np.ndarray


def trigrams(text: str) -> np.ndarray:
    """Codes of the letter trigrams of a text, with every run of other characters as one blank;
    empty when the text has no letter."""
    found = []
    for codes in code_slices(f" {text} ", 2):
        codes = np.where(letters()[codes], codes, 0).astype(np.uint64)
        codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
        if len(codes) >= 3:
            found.append(codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:])
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def slots_log2(n_grams: int) -> int:
    """Binary logarithm of the number of slots that keeps a filter of ``n_grams`` trigrams within
    ``MAX_FALSE_POSITIVES``."""
    filled = MAX_FALSE_POSITIVES ** (1 / HASHES)
    # The margin covers chance: the share of filled slots varies a little around its mean.
    return max(MIN_SLOTS_LOG2, math.ceil(math.log2(max(n_grams, 1) * 1.05 * HASHES / -math.log1p(-filled))))


def slots_of(grams: np.ndarray, log2: int) -> list[np.ndarray]:
    """The slots of each trigram among ``2**log2``, one array per hash function."""
    mixed = (grams ^ grams >> np.uint64(29)) * MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(32)
    return [(mixed * m >> np.uint64(64 - log2)).astype(np.int64) for m in MULTIPLIERS[:HASHES]]


def _count_trigrams(batches):
    """(lang, gram, n) of each partition, summed before it leaves the task."""
    held, size = {}, 0

    def flush():
        for lang, parts in held.items():
            grams, n = np.unique(np.concatenate(parts), return_counts=True)
            yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": n})

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            grams = trigrams(text)
            held.setdefault(lang, []).append(grams)
            size += len(grams)
            if size > FLUSH:
                yield from flush()
                held, size = {}, 0
    yield from flush()


def learn_filters(df: DataFrame, text: str = "text", lang: str = "lang", typical: float = 0.4) -> LanguageFilters:
    """Learn the filters from all rows of ``df`` with a text and a language.

    A trigram enters a language's filter when its share there is at least ``typical`` times its
    largest share in any language; this keeps out the odd foreign passage.  The number of slots
    follows from the distinct trigrams of the language that has the most, so that no filter's
    false positives exceed ``MAX_FALSE_POSITIVES`` however large the corpus is.
    """
    labelled = df.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    counts = write_table(
        labelled.mapInPandas(_count_trigrams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")),
        "trigrams",
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"), F.count("gram").alias("distinct"))
    sizes = {r["lang"]: r["distinct"] for r in totals.select("lang", "distinct").collect()}
    languages, log2 = tuple(sorted(sizes)), slots_log2(max(sizes.values(), default=0))
    if not languages:
        return LanguageFilters((), np.zeros((1, 1 << log2), np.int64), np.zeros(0))
    share = counts.join(F.broadcast(totals), "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
    most = share.groupBy("gram").agg(F.max("share").alias("most"))
    chosen = share.join(most, "gram").where(F.col("share") >= typical * F.col("most"))

    def to_slots(batches):
        index = {name: i for i, name in enumerate(languages)}
        for batch in batches:
            i = batch["lang"].map(index).to_numpy()
            for slot in slots_of(batch["gram"].to_numpy().view(np.uint64), log2):
                yield pd.DataFrame({"word": i // LANGUAGES_PER_WORD, "slot": slot, "bits": np.left_shift(1, i % LANGUAGES_PER_WORD)})

    used = chosen.select("lang", "gram").mapInPandas(to_slots, "word long, slot long, bits long")
    rows = used.groupBy("word", "slot").agg(F.bit_or("bits").alias("bits")).toArrow()  # one row per used slot at most
    # The narrowest integers that hold a bit for each language keep large filters small.
    width = np.min_scalar_type((1 << min(LANGUAGES_PER_WORD, len(languages))) - 1)
    slots = np.zeros((-(-len(languages) // LANGUAGES_PER_WORD), 1 << log2), width)
    slots[rows["word"].to_numpy(), rows["slot"].to_numpy()] = rows["bits"].to_numpy().astype(width)
    filled = [(slots[i // LANGUAGES_PER_WORD] >> (i % LANGUAGES_PER_WORD) & 1).mean() for i in range(len(languages))]
    return LanguageFilters(languages, slots, np.array(filled) ** HASHES)


def identify_language(df: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1: the share of the text's trigrams that the language
    contains, without the expected false positives) to every row.

    A null text and one without a letter give ``und`` and 0.  Ties go to the alphabetically
    first language, and a text with letters always gets a learned language when there is one.
    Input columns named ``lang_pred`` or ``score`` are replaced; all other columns, repeated rows
    and the order of columns stay.
    """
    shared = df.sparkSession.sparkContext.broadcast(filters)

    def best(value: str | None) -> tuple[str, float]:
        grams = trigrams(value) if value else ()
        model = shared.value
        if not len(grams) or not model.languages:
            return UNKNOWN, 0.0
        at = slots_of(grams, model.slots.shape[1].bit_length() - 1)
        hits = []
        for word in model.slots:
            contained = word[at[0]]
            for slot in at[1:]:
                contained = contained & word[slot]
            hits += [np.count_nonzero(contained >> i & 1) for i in range(min(LANGUAGES_PER_WORD, len(model.languages) - len(hits)))]
        chance = model.false_positives
        corrected = (np.array(hits) / len(grams) - chance) / np.maximum(1 - chance, 1e-9)
        top = int(corrected.argmax())
        return model.languages[top], float(np.clip(corrected[top], 0, 1))

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best(t) for t in texts], columns=["lang", "score"])

    kept = [c for c in df.columns if c.lower() not in ("lang_pred", "score")]
    return df.withColumn("__best", identify(F.col(text))).select(
        *kept, F.col("__best.lang").alias("lang_pred"), F.col("__best.score").alias("score"))


def held_out(doc: str = "doc_id") -> Column:
    """Whether a document is set aside for testing: a third of all ids, chosen by hash."""
    return F.coalesce(F.crc32(F.col(doc).cast("string").cast("binary")) % 3 == 1, F.lit(False))
