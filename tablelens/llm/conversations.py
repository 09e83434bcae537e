"""Repair of chat transcripts whose turns no longer alternate, by weighted interval parsing.

A sound transcript reads "an optional system turn, then user and assistant by turns".  Reading one
passes through four states: nothing yet, after the system, after a user, after an assistant.  The
repair grammar has a symbol ``[p, q]`` for each two states that rows can lead between, with the
rule ``[p, q] -> [p, r] [r, q]`` for every state between them.  Single rows derive from keeping,
renaming or deleting them, and the closure over insertions lets turns that are missing appear
around any row.  A cell of the chart holds the cheapest (cost, edits) of each symbol over a span
of rows.  Whatever a symbol derives can be split at every row of its span, so one split for each
span is enough: spans double from level to level, and the chart grows in step with the rows.

Spans of a conversation that lie in different tasks are joined by the same rules, so a very long
one is parsed by many tasks.  Its texts are only needed for the repaired turns, which pass in order
and are never held together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
KEEP, RENAME, DELETE, INSERT, UNFINISHED = 0, 1, 2, 5, 5  # cost of each edit
START, SYSTEM, USER, ASSISTANT = range(4)
# States that each role leads to.
MOVES = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NAMES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWS = {("s", "u"), ("u", "a"), ("a", "u")}

Cell = dict[tuple[int, int], tuple[int, str]]


def _best(ways: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for symbol, way in ways:
        if symbol not in cell or way < cell[symbol]:
            cell[symbol] = way
    return cell


def join_cells(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans taken together."""
    onward = [[(q, *way) for (r, q), way in right.items() if r == state] for state in range(4)]
    return _best(((p, q), (cost + more, edits + further)) for (p, r), (cost, edits) in left.items() for q, more, further in onward[r])


def _inserted() -> Cell:
    """The cell of no rows at all: only insertions lead from state to state."""
    step: Cell = {(p, p): (0, "") for p in range(4)}
    step |= {(p, q): (INSERT, "I") for role in "ua" for p, q in MOVES[role].items()}
    closed = join_cells(step, step)
    while closed != step:
        step, closed = closed, join_cells(closed, closed)
    return closed


NOTHING = _inserted()


def row_cell(initial: str, fault: str) -> Cell:
    """The cell of one row from its role's initial and its ``fault``: ``b`` (blank) and ``d``
    (duplicate) must go, ``t`` (truncated) costs more to keep, others are sound."""
    ways = [((p, p), (DELETE, "D")) for p in range(4)]
    if fault not in "bd":
        extra = UNFINISHED if fault == "t" else 0
        ways += [(move, (KEEP + extra, "K")) for move in MOVES.get(initial, {}).items()]
        ways += [(move, (RENAME + extra, "R")) for role in "ua" for move in MOVES[role].items()]
    return join_cells(join_cells(NOTHING, _best(iter(ways))), NOTHING)


ROW_CELLS = {initial + fault: row_cell(initial, fault) for initial in "sua-" for fault in "bdt-"}
SHORT = 4  # rows in spans that are alike so often that their cells are remembered


def _upward(spans: list[Cell]) -> Cell:
    """Join neighbouring spans until one covers them all."""
    while len(spans) > 1:
        joined = [join_cells(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = joined + spans[len(spans) - len(spans) % 2:]
    return spans[0]


@lru_cache(1 << 16)
def _short_span(rows: str) -> Cell:
    return _upward([ROW_CELLS[rows[i:i + 2]] for i in range(0, len(rows), 2)])


def parse(rows: str) -> Cell:
    """The cell over all ``rows`` (two letters each: initial and fault), from single rows to ever
    longer spans."""
    return _upward([_short_span(rows[i:i + 2 * SHORT]) for i in range(0, len(rows), 2 * SHORT)])


class Piece(NamedTuple):
    """What is known of neighbouring rows of one conversation."""

    first_turn: int | None
    last_turn: int | None
    turns: int  # different ones, without null
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    first_role: str
    last_role: str
    cell: list[tuple[int, int, int, str]]


PIECE = ("first_turn long, last_turn long, turns long, blank long, duplicate long, truncated long, illegal long, "
         "first_role string, last_role string, cell array<struct<p: int, q: int, cost: long, edits: string>>")


def _describe(rows: list[tuple[int | None, str, str]]) -> Piece:
    """The piece of consecutive rows (turn, initial, fault)."""
    turns = [t for t, _, _ in rows if t is not None]
    initials, faults = "".join(r[1] for r in rows), "".join(r[2] for r in rows)
    cell = parse("".join(r[1] + r[2] for r in rows))
    return Piece(turns[0] if turns else None, turns[-1] if turns else None, len(set(turns)), faults.count("b"), faults.count("d"),
                 faults.count("t"), sum(pair not in FOLLOWS for pair in zip(initials, initials[1:])), initials[0], initials[-1],
                 [(p, q, cost, edits) for (p, q), (cost, edits) in cell.items()])


def _follow(a: Piece, b: Piece) -> Piece:
    """Two neighbouring pieces as one."""
    cells = [{(p, q): (cost, edits) for p, q, cost, edits in piece.cell} for piece in (a, b)]
    return Piece(b.first_turn if a.first_turn is None else a.first_turn, a.last_turn if b.last_turn is None else b.last_turn,
                 a.turns + b.turns - (a.last_turn is not None and a.last_turn == b.first_turn), a.blank + b.blank, a.duplicate + b.duplicate,
                 a.truncated + b.truncated, a.illegal + b.illegal + ((a.last_role, b.first_role) not in FOLLOWS), a.first_role, b.last_role,
                 [(p, q, cost, edits) for (p, q), (cost, edits) in join_cells(*cells).items()])


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _with_digest(df: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    role, text = F.coalesce(F.col(role), F.lit(" ")), F.coalesce(F.col(text), F.lit(""))
    return df.select(F.col(conv).alias("conv"), F.col(turn).cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                     F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"))


def diagnose_conversations(df: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Count the faults of each conversation and find its cheapest repair.

    Returns for each value of ``conv``: ``gaps`` (turn numbers missing between the first and the
    last), ``blank``, ``duplicate`` and ``truncated`` rows (each row counts under the first that
    fits: no text, role and text seen earlier, no full stop, ``!`` or ``?`` at the end), ``illegal``
    (neighbouring rows whose roles don't follow each other), ``cost`` and ``audit``, the edits in
    order: K keeps a row, R gives it the role that is due, D deletes it, I inserts an empty turn.
    Of equally cheap repairs the one that sorts first is taken.

    Rows count in the order of ``turn``, nulls first; rows of one turn follow by a digest of role
    and text.  A null text is blank and a null role an unknown one.  Repeated rows are duplicates.
    Rows with a null ``conv`` are one conversation.  Other columns are not read; an empty table
    gives an empty result.
    """
    rows = _with_digest(df, conv, turn, role, text)
    end = F.rtrim("text", F.lit(BLANKS))
    state = F.when(end == "", "b").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-")
    initial = F.left("role", F.lit(1))
    keys = ["conv", "turn", "digest"]
    # Equal rows are counted before they travel, however many there are.
    counted = rows.groupBy(*keys).agg(F.max(F.when(initial.isin("s", "u", "a"), initial).otherwise("-")).alias("initial"),
                                      F.max(state).alias("state"), F.count(F.lit(1)).alias("n"))
    earliest = counted.groupBy("conv", "digest").agg(F.min(F.struct("turn")).alias("at"))
    marked = counted.withColumn("is_first", F.lit(False)).unionByName(
        earliest.select("conv", "at.turn", "digest", F.lit("").alias("initial"), F.lit("").alias("state"), F.lit(0).cast("long").alias("n"), F.lit(True).alias("is_first")))
    ordered = (marked.groupBy(*keys).agg(F.max("initial").alias("initial"), F.max("state").alias("state"), F.sum("n").alias("n"), F.max("is_first").alias("is_first"))
               .repartitionByRange(*keys).sortWithinPartitions(*keys))
    conv_type = df.schema[conv].dataType
    piece_type = f"conv {conv_type.simpleString()}, from_turn long, from_digest binary, {PIECE}"

    def read(batches):
        """A piece for each conversation in this range of rows."""
        def pieces():
            for name, group in groupby(_stream(batches), key=lambda r: r[0]):
                first, held = None, []
                for _, at, digest, initial, fault, n, is_first in group:
                    first = first or (at, digest)
                    again = "b" if fault == "b" else "d"
                    held += [(at, initial, fault if is_first else again)] + [(at, initial, again)] * (n - 1)
                yield name, *first, *_describe(held)
        return _batches(pieces(), schema)

    def unite(batches):
        """One row for each conversation from its pieces in order."""
        def whole():
            for name, group in groupby(_stream(batches), key=lambda r: r[0]):
                piece = None
                for _, _, _, *figures in group:
                    new = Piece(*figures[:-1], [(c["p"], c["q"], c["cost"], c["edits"]) for c in figures[-1]])
                    piece = new if piece is None else _follow(piece, new)
                cost, audit = min((cost, edits) for p, q, cost, edits in piece.cell if (p, q) in ((START, START), (START, ASSISTANT)))
                gaps = piece.last_turn - piece.first_turn + 1 - piece.turns if piece.turns else 0
                yield name, gaps, piece.blank, piece.duplicate, piece.truncated, piece.illegal, cost, audit
        return _batches(whole(), result)

    arrow = _arrow_type(df, conv)
    span = pa.struct([("p", pa.int32()), ("q", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])
    numbers = ("first_turn", "last_turn", "turns", "blank", "duplicate", "truncated", "illegal")
    schema = pa.schema([("conv", arrow), ("from_turn", pa.int64()), ("from_digest", pa.binary()), *[(n, pa.int64()) for n in numbers],
                        ("first_role", pa.string()), ("last_role", pa.string()), ("cell", pa.list_(span))])
    figures = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    result = pa.schema([("conv", arrow), *[(n, pa.int64()) for n in figures], ("audit", pa.string())])
    pieces = ordered.mapInArrow(read, piece_type)
    in_order = pieces.repartition("conv").sortWithinPartitions("conv", "from_turn", "from_digest")
    return in_order.mapInArrow(unite, f"conv {conv_type.simpleString()}, {', '.join(f'{n} long' for n in figures)}, audit string").withColumnRenamed("conv", conv)


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    return df.select(column).limit(0).toArrow().schema.field(0).type


def repaired_turns(df: DataFrame, diagnosis: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Apply the edits that ``diagnose_conversations`` found for ``df``.

    Returns ``conv``, ``place`` (from 1), ``role`` and ``text`` of each repaired turn.  All turns of
    a conversation lie in one partition, in order.  They pass one by one, so memory doesn't
    depend on their number.
    """
    texts = _with_digest(df, conv, turn, role, text).select("conv", F.lit(None).cast("string").alias("audit"), "turn", "digest", "role", "text")
    none = F.lit(None)
    edits = diagnosis.select(F.col(conv).alias("conv"), "audit", none.cast("long").alias("turn"), none.cast("binary").alias("digest"),
                             none.cast("string").alias("role"), none.cast("string").alias("text"))
    # The edits come before the turns that they apply to.
    ordered = edits.unionByName(texts).repartition("conv").sortWithinPartitions("conv", F.col("audit").asc_nulls_last(), "turn", "digest")

    def apply(batches):
        def turns():
            for name, group in groupby(_stream(batches), key=lambda r: r[0]):
                audit, state, place = iter(next(group)[1]), START, 0
                for edit in audit:
                    row = next(group) if edit != "I" else None
                    if edit == "D":
                        continue
                    due = ASSISTANT if state == USER else USER
                    kept = row[4] if edit == "K" else NAMES[due]
                    state, place = SYSTEM if kept[0] == "s" else due, place + 1
                    yield name, place, kept, row[5] if row else ""
        return _batches(turns(), schema, 256)

    schema = pa.schema([("conv", _arrow_type(df, conv)), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return ordered.mapInArrow(apply, f"conv {df.schema[conv].dataType.simpleString()}, place long, role string, text string").withColumnRenamed("conv", conv)


def transcript_digests(turns: DataFrame, conv: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation in ``repaired_turns`` as lines of ``role:text`` (``sha256``)."""
    from hashlib import sha256

    def digest(batches):
        def lines():
            for name, group in groupby(_stream(batches), key=lambda r: r[0]):
                whole = sha256()
                for _, place, role, text in group:
                    whole.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode())
                yield name, whole.hexdigest()
        return _batches(lines(), schema)

    schema = pa.schema([("conv", _arrow_type(turns, conv)), ("sha256", pa.string())])
    return turns.select(conv, "place", "role", "text").mapInArrow(digest, f"{conv} {turns.schema[conv].dataType.simpleString()}, sha256 string")
