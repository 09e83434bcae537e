"""Hashes of the words and word windows of many texts at once, as NumPy arrays.

A word is a run of bytes other than ASCII white space.  Its hash is a polynomial over its
bytes, taken from running sums over the whole batch, so no Python code runs per word.  Windows
travel between tasks in buckets: one row carries the hashes that many documents have in one
range of hash values, which costs a shuffle little more than the hashes themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE = 1 << 20
BATCH_BYTES = 8 << 20
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(1).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_BYTE_VALUES = BYTE_VALUES.copy()
LOWER_BYTE_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]
PLACES = np.random.default_rng(2).integers(1 << 63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Hashes in one bucket on average, which bounds the memory of the task that compares them.
BUCKET_HASHES = 2_000_000
# Bytes of a text for each of its words, at least about.
BYTES_PER_WORD = 6


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each hash over all bits."""
    h = (h ^ h >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ h >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return h ^ h >> np.uint64(31)


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    powers = [np.cumprod(np.full(size, b, np.uint64)) for b in (BASE, pow(BASE, -1, 1 << 64))]
    return powers[0], powers[1]


def text_slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of a slice have about ``BATCH_BYTES`` bytes; only a
    longer text by itself has more."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = size[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(size, before + BATCH_BYTES, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, and where each text's words begin (one more entry than
    texts).  Null texts have no words.  ``lower`` compares A-Z as a-z."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    values = LOWER_BYTE_VALUES if lower else BYTE_VALUES
    at, end, hashes, starts = int(offsets[0]), int(offsets[-1]), [], []
    while at < end:
        # A slice ends at white space or where a text ends.
        stop = min(at + SLICE, end)
        text_end = int(offsets[np.searchsorted(offsets, stop)])
        while stop < text_end:
            blank = np.flatnonzero(BLANK[data[stop:min(stop + SLICE, text_end)]])
            if len(blank):
                stop += int(blank[0])
                break
            stop = min(stop + SLICE, text_end)
        part = data[at:stop]
        blank = BLANK[part]
        edges = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, stop)] - at
        before, after = np.append(True, blank[:-1]), np.append(blank[1:], True)
        before[edges], after[edges - 1] = True, True
        first, last = np.flatnonzero(~blank & before), np.flatnonzero(~blank & after)
        power, inverse = _powers(1 << max(20, (len(part) - 1).bit_length()))
        sums = np.append(np.uint64(0), np.cumsum(values[part] * power[:len(part)]))
        hashes.append(mix((sums[last + 1] - sums[first]) * inverse[first] + (last - first).astype(np.uint64)))
        starts.append(first + at)
        at = stop
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total += words[k:len(words) - size + 1 + k] * PLACES[k % len(PLACES)]
    return mix(total)


def bucket_count(df: DataFrame, text: str) -> int:
    """How many buckets keep each near ``BUCKET_HASHES`` hashes for all texts of ``df``."""
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, -(-size // (BYTES_PER_WORD * BUCKET_HASHES)))


def buckets_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash: ranges of equal width over the upper half of its bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def pack_buckets(hashes: np.ndarray, owners: np.ndarray, buckets: int, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, bytes]]:
    """The hashes in each bucket as (bucket, owners present, hashes of each, packed hashes).

    ``owners`` must not decrease.  The lowest ``width`` bytes of each hash are kept; the bucket
    holds some of the others.
    """
    bucket = buckets_of(hashes, buckets)
    order = np.argsort(bucket, kind="stable")
    hashes, owners, bounds = hashes[order], owners[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(bounds)):
        own = slice(bounds[b], bounds[b + 1])
        first = np.flatnonzero(np.append(True, owners[own][1:] != owners[own][:-1]))
        yield int(b), owners[own][first], np.diff(np.append(first, len(owners[own]))), pack(hashes[own], width)


def pack(hashes: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each hash."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack(packed: list[bytes], width: int) -> np.ndarray:
    """The hashes of ``pack``, with zeros for the missing bytes."""
    flat = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, width)
    out = np.zeros((len(flat), 8), np.uint8)
    out[:, :width] = flat
    return out.view("<u8").ravel()
