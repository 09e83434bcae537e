"""Removal of repeated passages by looking up every word window in all earlier text.

The corpus is its own reference.  Buckets index the word windows of all documents by hash, each
with its earliest place.  Every window of a document is looked up by itself, and the windows
that occur earlier are united to spans.  There is no factoring into longest earlier matches, as
relative Lempel-Ziv parsing has: where two factors with different sources meet, it can miss a
repeated window across the joint, while separate lookups find each one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.words import bucket_count, buckets_of, mix, pack_buckets, text_slices, unpack, window_hashes, word_hashes
from tablelens.operators.relate import null_safe_join
from tablelens.session import write_table

# Bytes of each window hash that travel; with the bucket they tell apart trillions of windows.
WIDTH = 7
NULL_DOC = np.iinfo(np.int64).max


def _document_windows(texts: pa.Array, size: int):
    """Hashes of all windows within single texts, and the text of each."""
    words, first = word_hashes(texts)
    windows = window_hashes(words, size)
    n = np.maximum(np.diff(first) - size + 1, 0)
    owner = np.repeat(np.arange(len(texts)), n)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    return windows[first[owner] + place], owner, place, first


def repeated_windows(df: DataFrame, size: int, buckets: int) -> DataFrame:
    """One row for each document (``doc``, ``hash``) with windows that occur earlier.  ``buckets``
    lists the buckets that have any, and ``bits`` has a bit for each of the document's windows
    in these; every bucket begins a new byte."""

    def send(batches):
        for batch in text_slices(batches, 2):
            docs, keys = batch.column(0).fill_null(NULL_DOC).to_numpy(), batch.column(1).to_numpy()
            windows, owner, place, _ = _document_windows(batch.column(2), size)
            rows = [[], [], [], [], []]
            for bucket, owners, counts, packed in pack_buckets(windows, owner, buckets, WIDTH):
                for column, value in zip(rows, (bucket, docs[owners].tobytes(), keys[owners].tobytes(), counts.astype(np.int32).tobytes(), packed)):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(rows[0], pa.int32()), *[pa.array(r, pa.binary()) for r in rows[1:]]],
                                             names=["bucket", "docs", "keys", "counts", "windows"])

    def compare(block: pa.Table) -> pa.Table:
        docs, keys, counts = (np.frombuffer(b"".join(block[c].to_pylist()), t) for c, t in (("docs", np.int64), ("keys", np.int64), ("counts", np.int32)))
        windows = unpack(block["windows"].to_pylist(), WIDTH)
        owner = np.repeat(np.arange(len(docs)), counts)
        place = np.arange(len(windows)) - np.repeat(np.cumsum(counts) - counts, counts)
        # Equal windows in the order of the corpus: by document, then by place.
        rank = np.empty(len(docs), np.int64)
        rank[np.lexsort((keys, docs))] = np.arange(len(docs))
        order = np.lexsort((place, rank[owner], windows))
        windows, own, place = windows[order], owner[order], place[order]
        new = np.append(True, windows[1:] != windows[:-1])
        earliest = np.flatnonzero(new)[np.cumsum(new) - 1]
        # Repeats of one row are the same place, not an earlier one.
        same = (docs[own] == docs[own[earliest]]) & (keys[own] == keys[own[earliest]]) & (place == place[earliest])
        found = np.zeros(len(windows), bool)
        found[order] = ~same
        ends = np.cumsum(counts)
        some = np.flatnonzero(np.add.reduceat(found, ends - counts)) if len(found) else np.empty(0, int)
        # Dealt anew by document, again packed: a row for each range of documents.
        part = (mix(keys.view(np.uint64)[some]) % np.uint64(buckets)).astype(np.int64)
        some, part = some[np.argsort(part, kind="stable")], np.sort(part)
        bits = [np.packbits(found[ends[i] - counts[i]:ends[i]]).tobytes() for i in some]
        rows = []
        for number in np.unique(part):
            own = slice(*np.searchsorted(part, [number, number + 1]))
            rows.append((int(number), block["bucket"][0].as_py(), docs[some[own]].tobytes(), keys[some[own]].tobytes(),
                         np.array([len(b) for b in bits[own]], np.int32).tobytes(), b"".join(bits[own])))
        columns = list(zip(*rows)) or [[]] * 6
        return pa.table({name: pa.array(c, pa.int32() if name in ("part", "bucket") else pa.binary()) for name, c in zip(
            ("part", "bucket", "docs", "keys", "sizes", "bits"), columns)})

    def gather(block: pa.Table) -> pa.Table:
        per_row = [len(k) // 8 for k in block["keys"].to_pylist()]
        docs, keys, sizes = (np.frombuffer(b"".join(block[c].to_pylist()), t) for c, t in (("docs", np.int64), ("keys", np.int64), ("sizes", np.int32)))
        bucket, bits, ends = np.repeat(block["bucket"].to_numpy().astype(np.int32), per_row), b"".join(block["bits"].to_pylist()), np.cumsum(sizes)
        order = np.lexsort((bucket, keys, docs))
        docs, keys, bucket = docs[order], keys[order], bucket[order]
        new = np.append(True, (docs[1:] != docs[:-1]) | (keys[1:] != keys[:-1]))
        once = new | np.append(True, bucket[1:] != bucket[:-1])  # repeats of a row have equal bits
        docs, keys, bucket, new, order = docs[once], keys[once], bucket[once], new[once], order[once]
        start = np.flatnonzero(new)
        pieces, stop = [bits[ends[i] - sizes[i]:ends[i]] for i in order], np.append(start[1:], len(order))
        return pa.table({
            "doc": pa.array(docs[start], mask=docs[start] == NULL_DOC), "hash": keys[start],
            "buckets": pa.array([bucket[a:b].tobytes() for a, b in zip(start, stop)], pa.binary()),
            "bits": pa.array([b"".join(pieces[a:b]) for a, b in zip(start, stop)], pa.binary()),
        })

    sent = df.mapInArrow(send, "bucket int, docs binary, keys binary, counts binary, windows binary")
    found = sent.groupBy("bucket").applyInArrow(compare, "part int, bucket int, docs binary, keys binary, sizes binary, bits binary")
    return write_table(found.groupBy("part").applyInArrow(gather, "doc long, hash long, buckets binary, bits binary"), "repeated_windows")


def remove_repeated_passages(df: DataFrame, doc: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """Remove every word that lies in a run of ``window`` words which also occurs earlier: in a
    document with a smaller id, or further up in the same one.

    Words are separated by ASCII white space and compared as they are.  Returns one row per
    input row with ``doc``, ``n_words``, ``n_removed``, ``spans`` (``start`` and ``length`` in
    words of each removed passage) and ``kept``, the remaining words joined by single spaces.

    Windows are judged on the texts as given, not on what is left of them.  Null and empty texts
    have no words.  A null id counts as the largest.  Exact repeats of a row are one document
    and give equal results; of different texts with the same id, the one with the smaller hash
    counts as earlier.  Other columns are not read; an empty table gives an empty result.
    """
    rows = df.select(F.col(doc).cast("long").alias("doc"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    buckets = bucket_count(df, text)
    found = repeated_windows(rows, window, buckets)

    def cut(batches):
        for batch in text_slices(batches, 1):
            windows, owner, place, first = _document_windows(batch.column(1), window)
            n = np.bincount(owner, minlength=batch.num_rows)
            ends = np.cumsum(n)
            out = []
            for i, (text_value, hits, bits) in enumerate(zip(*(batch.column(c).to_pylist() for c in (1, 2, 3)))):
                words = int(first[i + 1] - first[i])
                covered = np.zeros(words + 1, np.int64)
                if hits:
                    bucket = buckets_of(windows[ends[i] - n[i]:ends[i]], buckets)
                    order = np.argsort(bucket, kind="stable")
                    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
                    at = 0
                    for hit in np.frombuffer(hits, np.int32):
                        own = order[bounds[hit]:bounds[hit + 1]]
                        starts = own[np.unpackbits(np.frombuffer(bits, np.uint8, -(-len(own) // 8), at), count=len(own)).astype(bool)]
                        at += -(-len(own) // 8)
                        covered[starts] += 1
                        covered[starts + window] -= 1
                gone = np.cumsum(covered)[:words] > 0
                edges = np.flatnonzero(np.diff(np.concatenate(([0], gone.view(np.int8), [0]))))
                spans = [{"start": int(a), "length": int(b - a)} for a, b in edges.reshape(-1, 2)]
                # bytes.split() takes the same white space as the hashes do.
                split = (text_value or "").encode().split()
                kept = b" ".join(split if not spans else [w for w, g in zip(split, gone) if not g])
                out.append((words, int(gone.sum()), spans, kept.decode()))
            columns = list(zip(*out)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))), pa.array(columns[3], pa.string())],
                names=["doc", "n_words", "n_removed", "spans", "kept"])

    joined = null_safe_join(rows, found, ["doc", "hash"], "left").select("doc", "text", "buckets", "bits")
    return joined.mapInArrow(cut, "doc long, n_words long, n_removed long, spans array<struct<start: long, length: long>>, kept string"
                             ).withColumnRenamed("doc", doc)
