"""Document fingerprints that tell how far two versions differ, as invertible Bloom lookup tables.

A text is the set of its passages, a few words each.  A passage ends at the end of a line and
after any word whose hash is the smallest around it, so an insertion changes only the passages
near it.  Each
passage's digest is added to three cells of a
small table, and a cell keeps the number and the exclusive-or of its digests.  Subtracting the
tables of two versions cancels what they share.  Cells left with one digest reveal it; removing
it from its other cells reveals more, until the table is empty and the differing passages are
known.  Where too many differ for one table, the digests are dealt over more and wider tables.

Everything here is DataFrame work; no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.operators.relate import join_per_group, null_safe_join
from tablelens.session import write_table

# Words on each side that a passage's last word is compared with; passages have about twice as many.
REACH = 2
# Scripts without blanks between words: each of their characters counts as a word.
UNSPACED = r"\p{IsIdeographic}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
# Where a word ends: before a blank, and around characters that count as words.  The tests for blanks
# and for characters beyond ASCII come first, as they are quick and fail at most places.
WORD_END = rf"(?=[\s[^\x00-\x7F]])(?=[\s{UNSPACED}])(?<=\S)|(?<=[^\x00-\x7F])(?<=[{UNSPACED}])(?=\S)"
TABLES, PLACE_BITS = 3, 4
CELLS = TABLES << PLACE_BITS
GROUP = 4  # cells that are filled together
CHECK_BITS = 24
CHECK = (1 << CHECK_BITS) - 1
PEELING_ROUNDS = 12
# Digests that share a table on average when a comparison takes more than one table.
DIGESTS_PER_TABLE = 10
# Places in each third of a wide table, as bits.  Only cells in use exist, so they cost nothing.
WIDE_PLACE_BITS = 13
# Thirds of a wide table that are filled; with so many places, two list nearly every table.
FILLED = 2
# Digests that one task compares on average, which bounds its memory.
DIGESTS_PER_TASK = 400_000


def _checked(digest: Column) -> Column:
    """The digest with its lowest bits replaced by a hash of the others."""
    kept = F.shiftrightunsigned(digest, CHECK_BITS)
    return F.shiftleft(kept, CHECK_BITS).bitwiseOR(F.xxhash64(kept).bitwiseAND(F.lit(CHECK)))


def passage_digests(text: Column | str) -> Column:
    """The distinct digests of a text's passages.  Null and empty texts have none."""
    text = F.col(text) if isinstance(text, str) else text

    def cut(words):
        """The line with a line end after each passage."""
        def marked(hashes):
            around = lambda i: F.least(*[F.get(hashes, i + k) for k in range(-REACH, REACH + 1)])  # ignores places beyond the line
            return F.transform(words, lambda word, i: F.when(F.get(hashes, i) == around(i), F.concat(word, F.lit("\n"))).otherwise(word))

        return F.array_join(_once(F.transform(words, lambda word: F.xxhash64(word)), marked), "")

    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: _once(F.split(line, WORD_END), cut))
    passages = F.filter(F.split(F.array_join(lines, "\n"), "\n"), lambda passage: passage != "")
    return F.array_distinct(F.transform(passages, lambda passage: _checked(F.xxhash64(passage))))


def _cell(digest: Column, table: int, bits: int = PLACE_BITS) -> Column:
    """The digest's cell in one of the three tables, numbered over all of them."""
    moved = F.shiftrightunsigned(digest, CHECK_BITS + bits * table)
    return moved.bitwiseAND(F.lit((1 << bits) - 1)).cast("int") + F.lit(table << bits)


def _cells(digest: Column) -> Column:
    """The digest's three cells as bits of one number, so that each cell is tested in one step."""
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), _cell(digest, t)) for t in range(TABLES)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def sketch(digests: Column | str) -> Column:
    """The lookup table of a set of digests: an array of (``cell``, ``n``, ``x``)."""

    # Digests are first told apart by groups of cells, so that each cell looks at few of them.
    groups = F.array(*[F.struct(F.lit(c).alias("first"), F.lit(((1 << GROUP) - 1) << c).cast("long").alias("bits")) for c in range(0, CELLS, GROUP)])

    def filled(near, cell):
        own = F.filter(near, lambda d: F.getbit(d["cells"], cell) == 1)
        return _once(own, lambda o: F.struct(cell.alias("cell"), F.size(o).alias("n"),
                                             F.aggregate(o, F.lit(0).cast("long"), lambda x, d: x.bitwiseXOR(d["x"])).alias("x")))

    def table(placed):
        def part(group):
            near = F.filter(placed, lambda d: d["cells"].bitwiseAND(group["bits"]) != 0)
            return _once(near, lambda near: F.transform(F.sequence(group["first"], group["first"] + GROUP - 1), lambda cell: filled(near, cell)))

        return F.flatten(F.transform(groups, part))

    return _once(F.transform(digests, lambda d: F.struct(d.alias("x"), _cells(d).alias("cells"))), table)


def fingerprint(cells: Column | str) -> Column:
    """A lookup table as text: two bytes for the number and eight for the digests of each cell."""
    written = F.transform(cells, lambda c: F.concat(F.lpad(F.right(F.hex(c["n"]), F.lit(4)), 4, "0"), F.lpad(F.hex(c["x"]), 16, "0")))
    return F.base64(F.unhex(F.array_join(written, "")))


def subtract(a: Column | str, b: Column | str) -> Column:
    """The table of what only one of two sets has; ``n`` is negative for the second."""
    return F.zip_with(a, b, lambda x, y: F.struct(
        x["cell"].alias("cell"), (x["n"] - y["n"]).alias("n"), x["x"].bitwiseXOR(y["x"]).alias("x")))


def _single(n: Column, x: Column) -> Column:
    """Whether a subtracted cell holds exactly one digest."""
    kept = F.shiftrightunsigned(x, CHECK_BITS)
    return (F.abs(n) == 1) & (F.xxhash64(kept).bitwiseAND(F.lit(CHECK)) == x.bitwiseAND(F.lit(CHECK)))


def peel(difference: Column | str) -> Column:
    """Recover the digests from a subtracted table: (``found``, an array of (``x``, ``n``)) and
    ``left``, the cells that could not be emptied."""
    difference = F.col(difference) if isinstance(difference, str) else difference

    def reveal(state):
        pure = F.array_distinct(F.transform(F.filter(state["left"], lambda c: _single(c["n"], c["x"])), lambda c: F.struct(c["x"].alias("x"), c["n"].alias("n"))))
        placed = F.transform(pure, lambda p: F.struct(p["x"].alias("x"), p["n"].alias("n"), _cells(p["x"]).alias("cells")))
        return F.struct(state["found"].alias("found"), state["left"].alias("left"), placed.alias("pure"))

    def remove(state):
        def without(c):
            return F.aggregate(
                F.filter(state["pure"], lambda p: F.getbit(p["cells"], c["cell"]) == 1), c,
                lambda rest, p: F.struct(rest["cell"].alias("cell"), (rest["n"] - p["n"]).alias("n"), rest["x"].bitwiseXOR(p["x"]).alias("x")))

        found = F.transform(state["pure"], lambda p: F.struct(p["x"].alias("x"), p["n"].alias("n")))
        kept = F.filter(F.transform(state["left"], without), lambda c: (c["n"] != 0) | (c["x"] != 0))
        # A round without a single digest changes nothing, nor does any after it.
        return F.when(F.size(state["pure"]) == 0, F.struct(state["found"].alias("found"), state["left"].alias("left"))).otherwise(
            F.struct(F.concat(state["found"], found).alias("found"), kept.alias("left")))

    emptied = F.filter(difference, lambda c: (c["n"] != 0) | (c["x"] != 0))
    start = F.struct(F.array().cast("array<struct<x: bigint, n: int>>").alias("found"),
                     emptied.cast("array<struct<cell: int, n: int, x: bigint>>").alias("left"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEELING_ROUNDS)), start, lambda state, _: _once(reveal(state), remove))


def _likeness(size: Column, differing: Column) -> Column:
    """Jaccard similarity of two sets from the sum of their sizes and the number of differences."""
    return F.when(size == 0, F.lit(1.0)).otherwise((size - differing) / (size + differing))


def _signed(digests: str, sign: int) -> Column:
    return F.transform(digests, lambda d: F.struct(d.alias("digest"), F.lit(sign).alias("sign")))


def _read_tables(pairs: DataFrame, others: DataFrame | None, key: list[str], a: str, b: str) -> DataFrame:
    """``size`` and ``differing`` of each pair; the second is null where its tables can't be read.

    Pairs with at most ``CELLS`` digests are tried with one table for each version.  The others, and
    those it is too small for, get a wide table for every ``DIGESTS_PER_TABLE`` digests.  Every digest
    has one cell in each third of its table, so a third whose cells all hold one digest lists them.
    """
    count = lambda table, of: table.agg(F.sum(of)).first()[0] or 0
    size = F.size(a) + F.size(b)
    n_digests = count(pairs, size) if others is None else count(pairs, F.size(a)) + count(others, F.size(b))
    # Dealt by key once: the join and all that follows group by the key and need no other shuffle.
    tasks = n_digests // DIGESTS_PER_TASK + 1
    pairs = pairs.repartition(tasks, *key)
    if others is not None:
        pairs = pairs.join(others.repartition(tasks, *key), key)
    peeled = F.when(size <= CELLS, peel(subtract(sketch(a), sketch(b))))
    tried = pairs.select(*key, a, b, size.alias("size"), peeled.alias("peeled"))
    found = F.when(F.size("peeled.left") == 0, F.size("peeled.found"))
    none = F.array(F.struct(F.lit(None).cast("long").alias("digest"), F.lit(0).alias("sign")))
    # A pair that is settled goes on as one row without a digest.
    digests = tried.select(*key, "size", a, b, found.alias("found")).select(
        *key, "size", "found", F.inline(F.when(F.col("found").isNotNull(), none).otherwise(F.concat(_signed(a, 1), _signed(b, -1)))))
    split = F.greatest(F.ceil(F.col("size") / DIGESTS_PER_TABLE), F.lit(1))
    table = F.pmod(F.xxhash64("digest"), split)
    places = F.array(*[_cell(F.col("digest"), t, WIDE_PLACE_BITS) for t in range(FILLED)])
    cells = (
        digests.select(*key, "size", "found", "sign", "digest", table.alias("table"), F.explode(places).alias("cell"))
        .groupBy(*key, "size", "found", "table", "cell").agg(F.sum("sign").alias("n"), F.bit_xor("digest").alias("x"))
    )
    used = (F.col("n") != 0) | (F.col("x") != 0)
    third = F.shiftright("cell", WIDE_PLACE_BITS)
    listed = [F.when(F.bool_and((third != t) | ~used | _single(F.col("n"), F.col("x"))), F.count_if((third == t) & used)) for t in range(FILLED)]
    tables = cells.groupBy(*key, "size", "found", "table").agg(F.coalesce(*listed).alias("listed"))
    return tables.groupBy(*key, "size", "found").agg(F.sum("listed").alias("listed"), F.count_if(F.col("listed").isNull()).alias("unread")).select(
        *key, "size", F.coalesce("found", F.when(F.col("unread") == 0, F.col("listed"))).alias("differing"))


def compare_versions(pairs: DataFrame, key: list[str], a: str, b: str, others: DataFrame | None = None) -> DataFrame:
    """Compare the passage digests in the arrays ``a`` and ``b`` of each row of ``pairs``.  With
    ``others``, ``b`` comes from the row of that table with the same key, which has no nulls.

    Returns the columns in ``key``, which must identify a row, ``differing`` (how many passages
    only one of the two has) and ``likeness`` (shared passages among all, 0 to 1; 1 for two
    empty texts).  The few pairs whose wide tables can't be read get tables that are peeled, and
    tables that can't be emptied are dealt over two with other places, until none is left.
    """
    first = write_table(_read_tables(pairs, others, key, a, b), "compared")
    done = [first.where("differing is not null")]
    sizes = first.where("differing is null").select(*key, "size")
    n_sizes = sizes.count()
    if n_sizes:
        # Each side is narrowed to these few pairs before the two meet, so no other digests travel again.
        unread = lambda side: join_per_group(side, sizes.select(*key), key, "left_semi", groups=n_sizes)
        few = unread(pairs) if others is None else unread(pairs).join(unread(others), key)
        done.append(_peel_tables(few.select(*key, a, b), sizes, key, a, b))
    return reduce(DataFrame.unionByName, done).select(*key, "differing", _likeness(F.col("size"), F.col("differing")).alias("likeness"))


def _peel_tables(pairs: DataFrame, sizes: DataFrame, key: list[str], a: str, b: str) -> DataFrame:
    """``size`` and ``differing`` of each pair, from as many peeled tables as it takes."""
    # Dealt by key before they multiply: all that follows groups by the key and needs no shuffle.
    digests = pairs.repartition(*key).select(
        *key, F.lit(0).cast("long").alias("table"), F.ceil((F.size(a) + F.size(b)) / DIGESTS_PER_TABLE).alias("split"), F.inline(F.concat(_signed(a, 1), _signed(b, -1))))
    counts = []
    attempt = 0
    while True:
        attempt += 1
        hashed = F.xxhash64("digest", F.lit(attempt))
        dealt = digests.withColumns({
            "table": F.col("table") * F.col("split") + F.pmod(F.xxhash64(hashed), F.col("split")), "moved": _checked(hashed)})
        cells = (
            dealt.withColumn("cell", F.explode(F.array(*[_cell(F.col("moved"), t) for t in range(TABLES)])))
            .groupBy(*key, "table", "cell").agg(F.sum("sign").cast("int").alias("n"), F.bit_xor("moved").alias("x"))
            .where("n != 0 or x != 0")
        )
        peeled = write_table(
            cells.groupBy(*key, "table").agg(F.collect_list(F.struct("cell", "n", "x")).alias("cells"))
            .withColumn("peeled", peel("cells"))
            .select(*key, "table", F.size("peeled.found").alias("differing"), (F.size("peeled.left") > 0).alias("failed")),
            "peeled",
        )
        counts.append(peeled.where("not failed").groupBy(*key).agg(F.sum("differing").alias("differing")))
        failed = peeled.where("failed").select(*key, "table")
        n_failed = failed.count()
        if not n_failed:
            break
        again = join_per_group(dealt.select(*key, "table", "digest", "sign"), failed, [*key, "table"], "left_semi", groups=n_failed)
        digests = write_table(again.withColumn("split", F.lit(2).cast("long")), "digests")
    total = reduce(DataFrame.unionByName, counts).groupBy(*key).agg(F.sum("differing").alias("differing"))
    return null_safe_join(sizes, total, key, "left").select(*key, "size", F.coalesce("differing", F.lit(0)).alias("differing"))
