"""Packing documents into fixed-length token sequences by concatenating and cutting.

The first pass tokenizes each input partition and numbers its tokens from zero.  Prefix sums
over the partition totals turn those numbers into positions in one global token stream.  The
second pass cuts the stream at multiples of the sequence length, so only the last sequence
is short.  Tokens never leave the task that made them, except into the stored table.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.session import new_path

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A longer document is stored in several rows, which bounds the size of a row.
SEGMENT_TOKENS = 1 << 17
BATCH_BYTES = 4 << 20
# From this length a run of white space can exhaust the faster library's regular expressions.
LONG_TEXT = 100_000
LONG_BLANK = re.compile(rf"\s{{{LONG_TEXT}}}")


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Byte strings and ids of a byte-level BPE vocabulary, whose JSON form writes each byte
    as a printable character: itself, or the next free one from 256 on."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()}


def token_encoder(definition: str):
    """A function from text to token ids for the JSON definition of a byte-level BPE tokenizer.

    ``tiktoken`` encodes with the same vocabulary several times faster than ``tokenizers``,
    which takes the texts with extremely long runs of white space.  Both read an added token that
    a text spells out, such as ``<|endoftext|>``, as that token.
    """
    import tiktoken
    from tokenizers import Tokenizer

    parsed = json.loads(definition)
    special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
    ranks = byte_ranks({t: i for t, i in parsed["model"]["vocab"].items() if t not in special})
    fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    slow = Tokenizer.from_str(definition)

    def encode(text: str) -> list[int]:
        if len(text) >= LONG_TEXT and LONG_BLANK.search(text):
            return slow.encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


def pack_documents(df: DataFrame, tokenizer_path: str, doc: str = "doc_id", text: str = "text",
                   length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all documents of ``df`` into sequences of ``length`` tokens; one row per piece.

    A document is its token ids followed by ``end_id``; a null or empty text is ``end_id``
    alone.  Columns: ``doc`` (as in the input, null or repeated ids included), ``start`` (ids of
    the document before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (place in the sequence).  Sequences are
    numbered from 0 without gaps and all but the last are full.  Documents longer than
    ``SEGMENT_TOKENS`` may have an additional cut there.  Other input columns are not read;
    an empty table gives an empty result.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    broadcast = df.sparkSession.sparkContext.broadcast(definition)

    def tokenize(batches):
        encode = token_encoder(broadcast.value)
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows, size = [], 0
            for doc_value, text_value in zip(batch.column(0), batch.column(1)):
                ids = np.array([*encode(text_value.as_py() or ""), end_id], dtype="<u4")
                for start in range(0, len(ids), SEGMENT_TOKENS):
                    piece = ids[start:start + SEGMENT_TOKENS]
                    rows.append((doc_value, part, at, start, len(piece), len(ids), piece.tobytes()))
                    at += len(piece)
                    size += piece.nbytes
                if size >= BATCH_BYTES:
                    yield as_batch(rows, batch.schema.field(0).type)
                    rows, size = [], 0
            if rows:
                yield as_batch(rows, batch.schema.field(0).type)

    def as_batch(rows, doc_type):
        docs, *numbers, ids = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array([d.as_py() for d in docs], doc_type), *[pa.array(n, pa.int64()) for n in numbers], pa.array(ids, pa.binary())],
            names=["doc", "part", "at", "start", "n", "doc_tokens", "ids"],
        )

    kind = df.schema[doc].dataType.simpleString()
    path = new_path(df.sparkSession, "tokens")
    (df.select(F.col(doc), F.col(text))
     .mapInArrow(tokenize, f"doc {kind}, part long, at long, start long, n long, doc_tokens long, ids binary")
     .write.option("compression", "zstd").parquet(path))
    tokens = df.sparkSession.read.parquet(path)

    # One row per input partition, so the ordered window is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tokens.groupBy("part").agg(F.sum("n").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    first = F.col("base") + F.col("at")
    cut = tokens.join(F.broadcast(offsets), "part").withColumn("first", first).withColumn(
        "sequence_id", F.explode(F.expr(f"sequence(first div {length}, (first + n - 1) div {length})")))
    skipped = F.greatest(F.lit(0), F.col("sequence_id") * length - F.col("first"))
    piece = cut.withColumn("skipped", skipped).withColumn(
        "length", F.least(F.col("n"), (F.col("sequence_id") + 1) * length - F.col("first")) - F.col("skipped"))
    return piece.select(
        F.col("doc").alias(doc),
        (F.col("start") + F.col("skipped")).alias("start"),
        F.col("length"),
        F.expr("substring(ids, cast(4 * skipped + 1 as int), cast(4 * length as int))").alias("ids"),
        "doc_tokens",
        "sequence_id",
        (F.col("first") + F.col("skipped") - F.col("sequence_id") * length).alias("offset"),
    )

