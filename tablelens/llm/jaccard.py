"""Near-duplicate documents by the Jaccard similarity of their word shingles, without losing a link.

Two sets with a similarity of at least t share many elements, so they also share some of the
elements that come first in any common order.  Ordered from rare to frequent, few documents
have any such element in common by chance.  Rare shingles are indexed one by one.  Frequent
ones would bring together too many documents, so the prefixes are extended until they must
share several, and pairs of them are indexed instead.  All candidates are verified.

Documents with equal sets are one class, and classes stand for them everywhere.  Within a key,
classes are first compared with one of them; only those that stay apart meet each other.  A
group of thousands of near copies therefore costs thousands of comparisons, not millions.
"""

from __future__ import annotations

from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.components import connected_components
from tablelens.llm.words import PLACES, bucket_count, mix, pack_buckets, text_slices, unpack, window_hashes, word_hashes
from tablelens.session import write_table

# Bytes of each shingle hash that travel; the bucket adds some.
WIDTH = 6
# Shingles in this many classes or more are indexed in pairs.
FREQUENT = 64
# Bits that summarize a set, to tell most dissimilar sets apart without their shingles.
MARK_BITS = 512


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text, as sorted hashes.  A text with fewer than ``size``
    words has all of them as its only shingle."""
    words, first = word_hashes(texts, lower=True)
    windows, sets = window_hashes(words, size), []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            sets.append(np.unique(windows[a:b - size + 1]))
        elif b > a:
            total = (words[a:b] * PLACES[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mix(mix(np.array([total], np.uint64))))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def _class_of(shingles: np.ndarray) -> int:
    """A hash of a set as a whole."""
    return int(mix(mix(shingles * PLACES[7]).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _repeated_shingles(texts: DataFrame, size: int, percent: int, buckets: int) -> DataFrame:
    """For each class the shingles that other classes have as well (``shingles``) and in how
    many, as a power of two (``spread``).  ``n`` is the size of its set and ``own`` the number of its
    other shingles.  Bit i of ``marks`` tells whether the shingles with hash i are odd in number.
    Classes with too few shared shingles to be similar to another one are left out."""

    def send(batches):
        for batch in text_slices(batches, 0):
            sets = {_class_of(s): s for s in shingle_sets(batch.column(0), size) if len(s)}
            if not sets:
                continue
            classes, sizes = np.array([*sets], np.int64), np.array([len(s) for s in sets.values()], np.int32)
            rows = [[], [], [], [], []]
            for bucket, owners, counts, packed in pack_buckets(np.concatenate([*sets.values()]), np.repeat(np.arange(len(sets)), sizes), buckets, WIDTH):
                for column, value in zip(rows, (bucket, classes[owners].tobytes(), sizes[owners].tobytes(), counts.astype(np.int32).tobytes(), packed)):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(rows[0], pa.int32()), *[pa.array(r, pa.binary()) for r in rows[1:]]],
                                             names=["bucket", "classes", "sizes", "counts", "shingles"])

    def compare(block: pa.Table) -> pa.Table:
        classes, sizes, counts = (np.frombuffer(b"".join(block[c].to_pylist()), t) for c, t in (("classes", np.int64), ("sizes", np.int32), ("counts", np.int32)))
        names, at = np.unique(classes, return_index=True)
        shingles = unpack(block["shingles"].to_pylist(), WIDTH)
        owner = np.repeat(np.searchsorted(names, classes), counts)
        order = np.lexsort((owner, shingles))
        shingles, owner = shingles[order], owner[order]
        once = np.append(True, (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1]))
        shingles, owner = shingles[once], owner[once]
        start = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
        holders = np.repeat(np.diff(np.append(start, len(shingles))), np.diff(np.append(start, len(shingles))))
        shingles, owner, holders = shingles[holders > 1], owner[holders > 1], holders[holders > 1]
        # Dealt anew by class, again packed: a row for each range of classes, not for each class.
        dealt = mix(names.view(np.uint64))[owner] % np.uint64(buckets)
        order = np.lexsort((owner, dealt))
        bucket = block["bucket"][0].as_py() if len(block) else 0
        shingles, owner, dealt = shingles[order] | np.uint64(bucket & 0xFFFF) << np.uint64(8 * WIDTH), owner[order], dealt[order]
        spread = np.log2(holders[order]).astype(np.uint8)
        rows = []
        for part in np.unique(dealt):
            own = slice(*np.searchsorted(dealt, [part, part + np.uint64(1)]))
            present, counts = np.unique(owner[own], return_counts=True)
            rows.append((int(part), names[present].tobytes(), sizes[at[present]].tobytes(), counts.astype(np.int32).tobytes(),
                         shingles[own].tobytes(), spread[own].tobytes()))
        columns = list(zip(*rows)) or [[]] * 6
        return pa.table({name: pa.array(c, pa.int32() if name == "part" else pa.binary()) for name, c in zip(
            ("part", "classes", "sizes", "counts", "shingles", "spread"), columns)})

    def gather(block: pa.Table) -> pa.Table:
        classes, sizes, counts, shingles, spread = (np.frombuffer(b"".join(block[c].to_pylist()), t) for c, t in (
            ("classes", np.int64), ("sizes", np.int32), ("counts", np.int32), ("shingles", np.uint64), ("spread", np.uint8)))
        names, at, owner = np.unique(classes, return_index=True, return_inverse=True)
        owner = np.repeat(owner, counts)
        order = np.argsort(owner, kind="stable")
        ends = np.cumsum(np.bincount(owner, minlength=len(names)))
        starts, n = np.append(0, ends[:-1]), sizes[at].astype(np.int64)
        enough = np.flatnonzero((ends - starts) * 100 >= n * percent)
        marks = [np.packbits(np.bincount((mix(shingles[order[starts[i]:ends[i]]]) % np.uint64(MARK_BITS)).astype(np.int64), minlength=MARK_BITS) % 2 == 1)
                 .view(np.int64) for i in enough]
        return pa.table({
            "class": names[enough], "n": pa.array(n[enough], pa.int64()),
            "own": pa.array((n - ends + starts)[enough], pa.int64()), "marks": pa.array(marks, pa.list_(pa.int64())),
            "shingles": pa.array([shingles[order[starts[i]:ends[i]]].tobytes() for i in enough], pa.binary()),
            "spread": pa.array([spread[order[starts[i]:ends[i]]].tobytes() for i in enough], pa.binary()),
        })

    sent = texts.mapInArrow(send, "bucket int, classes binary, sizes binary, counts binary, shingles binary")
    compared = sent.groupBy("bucket").applyInArrow(
        compare, "part int, classes binary, sizes binary, counts binary, shingles binary, spread binary")
    return compared.groupBy("part").applyInArrow(gather, "class long, n long, own long, marks array<long>, shingles binary, spread binary")


def index_keys(n: int, shingles: np.ndarray, spread: np.ndarray, percent: int) -> np.ndarray:
    """The keys under which a set of ``n`` shingles meets every set at least ``percent`` similar.

    ``shingles`` are those that other sets have as well; the rest of the ``n`` come first in the
    order and need no key.  Similar sets differ in size by a factor of at most 1 / t, so they
    have a size class in common when each uses its own and the next.  In class ``s``, prefixes
    are extended by ``groups`` elements and so share more elements than there are groups.  If one
    of these is rare, its own key is shared.  Otherwise two lie in the same group, and their pair is.
    """
    order = np.lexsort((shingles, spread))
    shingles, frequent = shingles[order], spread[order] >= int(log(FREQUENT, 2))
    own, may_differ = n - len(shingles), n - -(-n * percent // 100)
    size_class, keys, longest = int(log(n) / -log(percent / 100)), [], 0
    for s in (size_class, size_class + 1):
        groups = max(1, int((100 / percent) ** s / 8))
        length = max(0, may_differ + 1 + groups - own)
        longest = max(longest, length)
        often = shingles[:length][frequent[:length]]
        group = mix(often) % np.uint64(groups)
        by_group = np.lexsort((often, group))
        often, group = often[by_group], group[by_group]
        for apart in range(1, len(often)):
            pair = group[apart:] == group[:-apart]
            if not pair.any():
                break
            keys.append(mix(often[:-apart][pair] * PLACES[0] + often[apart:][pair] * PLACES[1] + np.uint64(s)))
    keys.append(shingles[:longest][~frequent[:longest]])
    return np.unique(np.concatenate(keys))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of classes whose sets are at least ``percent`` similar."""

    def similar(batches):
        for batch in batches:
            a, b, n_a, n_b, of_a, of_b = (c.to_pylist() for c in batch.columns)
            same = [len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True)) for x, y in zip(of_a, of_b)]
            keep = [100 * s >= percent * (x + y - s) for s, x, y in zip(same, n_a, n_b)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: sets.select(F.col("class").alias(name), F.col("n").alias(f"n_{name}"), F.col("shingles").alias(f"of_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "n_b", "of_a", "of_b")
    return both.mapInArrow(similar, "a long, b long")


def _apart(keys: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of ``keys`` (``key``, ``class``) whose key still holds several components, with
    the ``component`` of the class and ``top``, the key's largest one."""
    known = connected_components(links, "a", "b").select(F.col("node").alias("class"), "component")
    placed = write_table(keys.join(known, "class", "left").withColumn("component", F.coalesce("component", "class")), "placed_keys")
    parts = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = parts.groupBy("key").agg(F.max(F.struct("n", "component")).alias("top"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    return placed.join(largest.select("key", F.col("top.component").alias("top")), "key")


def similar_classes(texts: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """``class`` and ``component`` of the shingle sets that are linked with another one."""
    sets = write_table(_repeated_shingles(texts.select(text), size, percent, bucket_count(texts, text)), "shingle_sets")

    def index(batches):
        for batch in batches:
            for name, n, shingles, spread in zip(*(batch[c].to_pylist() for c in ("class", "n", "shingles", "spread"))):
                keys = index_keys(n, np.frombuffer(shingles, np.uint64), np.frombuffer(spread, np.uint8), percent)
                usual = np.frombuffer(spread, np.uint8).sum() / n
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), name)), pa.array(np.full(len(keys), usual))],
                                                 names=["key", "class", "usual"])

    keys = write_table(sets.mapInArrow(index, "key long, class long, usual double"), "set_keys")
    # The text that near copies derive from has the most usual shingles: all first meet that one.
    first = keys.groupBy("key").agg(F.max(F.struct("usual", "class")).alias("most"), F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "key", F.col("most.class").alias("a"))
    pairs = keys.withColumnRenamed("class", "b").join(first, "key").where("a != b").select("a", "b").distinct()
    links = write_table(_verified(pairs, sets, percent), "set_links")

    # Those still apart meet all others under their keys, so no link is lost.  A shingle that only
    # one of two sets has turns over one of its marks, so different marks bound the similarity.
    # Shingles that no other set has differ in any pair.  ``room`` is what they leave for further
    # differences, and a pair needs some of it in sum, so two sets without any never have to meet.
    # Pages that share a template but have much text of their own are of that kind.
    room = ((100 - percent) * F.col("n") - (100 + percent) * F.col("own")).alias("room")
    apart = _apart(keys, links).join(sets.select("class", "n", "own", "marks", room), "class")
    most = apart.groupBy("key").agg(F.max("room").alias("most_room"))
    apart = write_table(apart.join(most, "key").where("room + most_room >= 0").drop("most_room"), "apart_keys")
    few = apart.where("component != top").select("key", *[F.col(c).alias(f"{c}_x") for c in ("class", "component", "n", "own", "marks", "room")])
    turned = sum((F.bit_count(F.get("marks", F.lit(i)).bitwiseXOR(F.get("marks_x", F.lit(i)))) for i in range(MARK_BITS // 64)), F.col("own") + F.col("own_x"))
    may_link = (100 - percent) * (F.col("n") + F.col("n_x")) >= (100 + percent) * turned
    met = few.join(apart.where("room >= 0"), "key").unionByName(few.where("room_x >= 0").join(apart.where("room < 0"), "key"))
    crossing = met.where((F.col("component") != F.col("component_x")) & may_link).select(
        F.least("class_x", "class").alias("a"), F.greatest("class_x", "class").alias("b")).distinct()
    links = links.unionByName(write_table(_verified(crossing, sets, percent), "set_links"))
    return connected_components(links, "a", "b").select(F.col("node").alias("class"), "component")


def near_duplicates(df: DataFrame, doc: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are at least ``percent`` similar.

    Returns one row per input row: ``doc``, ``n_shingles``, ``component_id`` (the smallest id that
    links lead to), ``text_hash`` and ``is_first``, which marks the one text of each component
    that a deduplicated corpus keeps.  Words are separated by ASCII white space, and A-Z equal
    a-z.  A text of fewer than ``size`` words has them all as its only shingle.

    Null texts and texts without words have no shingles and no links; their component is their
    own id and they are first.  A null id never names a component unless all its members have
    none.  Repeated rows belong together and share ``is_first``; of different texts with the same
    id, the one with the smaller hash is first.  Other columns are not read; an empty table gives
    an empty result.
    """

    def describe(batches):
        for batch in text_slices(batches, 2):
            sets = shingle_sets(batch.column(2), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([_class_of(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64())],
                names=["doc", "text_hash", "class", "n_shingles"])

    docs = write_table(df.select(F.col(doc).cast("long").alias("doc"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
                       .mapInArrow(describe, "doc long, text_hash long, class long, n_shingles long"), "shingled_documents")
    # Rows with an id come before those without.
    place = F.struct(F.col("doc").isNull().alias("nameless"), "doc", "text_hash")
    classes = docs.where("class is not null").groupBy("class").agg(F.min(place).alias("first"))
    linked = similar_classes(df.select(F.col(text)), text, size, percent)
    named = classes.join(linked, "class", "left").withColumn("component", F.coalesce("component", "class"))
    components = named.join(named.groupBy("component").agg(F.min("first").alias("top")), "component").select("class", "top")
    return docs.join(components, "class", "left").select(
        F.col("doc").alias(doc), "n_shingles", F.coalesce("top.doc", "doc").alias("component_id"), "text_hash",
        (F.col("top").isNull() | (F.col("top") == place)).alias("is_first"))
