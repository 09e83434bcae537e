"""Conversation repair against a version that tries all edits, on invented chat turns."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import defaultdict

import numpy as np
import pytest

from tablelens.llm.conversations import diagnose_conversations, repaired_turns, transcript_digests

SCHEMA = "conv_id long, turn long, role string, text string, cost string, place int"
WORD = re.compile(r"[^\x20\x09-\x0D]")


def cheapest(rows):
    """Try every way to keep, rename or delete each row with at most one insertion.  Deleting up to
    four rows costs at most 8, less than two insertions."""
    best = None
    choices = [[("D", None, 2)] if fault in ("blank", "duplicate") else
               [("D", None, 2), ("K", role, 5 * (fault == "truncated")), *[("R", r, 1 + 5 * (fault == "truncated")) for r in ("user", "assistant")]]
               for role, _, fault in rows]
    for picked in itertools.product(*choices):
        edits = [(e, role, rows[i][1], cost) for i, (e, role, cost) in enumerate(picked)]
        for at, new in [(None, None), *itertools.product(range(len(rows) + 1), ("user", "assistant"))]:
            whole = edits if at is None else [*edits[:at], ("I", new, "", 5), *edits[at:]]
            turns = [(role, text) for _, role, text, _ in whole if role is not None]
            if all(r for r, _ in turns) and re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in turns)):
                way = (sum(w[3] for w in whole), "".join(w[0] for w in whole), "\n".join(f"{r}:{t}" for r, t in turns))
                best = min(best or way, way)
    return best


def expected(rows):
    rows, seen, judged = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), set(), []
    for _, role, text in rows:
        role, text = role or " ", text or ""
        marks = WORD.findall(text)
        fault = "blank" if not marks else "duplicate" if (role, text) in seen else "truncated" if marks[-1] not in ".!?" else ""
        seen.add((role, text))
        judged.append((role, text, fault))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    faults = [f for _, _, f in judged]
    illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
    cost, audit, text = cheapest(judged)
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit), hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("partitions", [1, 12])
def test_repair_is_the_cheapest(spark, partitions):
    rng = np.random.default_rng(4)
    texts = ["Made up?", "Also made up.", "cut off", "", " \n", None, "Fine!\t", "one more. ", "x"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    rows = []
    for conv in range(100):
        turns = sorted(rng.choice(9, rng.integers(1, 5), replace=False).tolist())
        for i, t in enumerate(turns):
            rows.append((conv, None if conv % 9 == 0 and i == 0 else t, roles[rng.integers(7)], texts[rng.integers(9)]))
        if conv % 10 == 3 and len(turns) < 4:
            rows.append(rows[-1])  # a repeated row
    rows.append((None, 2, "user", "Nobody's."))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        df = spark.createDataFrame([(*r, "mine", 1) for r in rows], SCHEMA).repartition(3)
        found = diagnose_conversations(df)
        diagnosis = {r[0]: tuple(r)[1:] for r in found.collect()}
        digests = {r.conv_id: r.sha256 for r in transcript_digests(repaired_turns(df, found)).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    groups = defaultdict(list)
    for conv, *row in rows:
        groups[conv].append(row)
    assert set(diagnosis) == set(groups)
    for conv, group in groups.items():
        figures, digest = expected(group)
        assert diagnosis[conv] == figures, group
        assert digests.get(conv, hashlib.sha256(b"").hexdigest()) == digest


def test_long_conversation_over_many_tasks(spark):
    """A made-up transcript of 3,000 sound turns with one turn missing, read in many ranges."""
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"turn {t}.", "", 0) for t in range(3000) if t != 1501]
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    found = diagnose_conversations(df)
    r = found.first()
    assert (r.gaps, r.illegal, r.cost, r.audit) == (1, 1, 2, "K" * 1500 + "D" + "K" * 1498)
    turns = repaired_turns(df, found).collect()
    assert [t.place for t in turns] == list(range(1, len(turns) + 1)) and {a.role for a in turns[::2]} == {"user"}


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert diagnose_conversations(nothing).count() == 0
    assert repaired_turns(nothing, diagnose_conversations(nothing)).count() == 0
