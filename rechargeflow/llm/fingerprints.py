"""Document fingerprints: invertible Bloom lookup sketches of a text's paragraphs.

Every paragraph digest is added to three cells of a small table; a cell keeps the
number of its digests and their XOR. Two tables subtract cell by cell, what both
texts share cancels, and the rest is peeled: a cell with a single digest names
it, and taking that digest out of its other cells frees further ones.

A table recovers only about half as many differences as it has cells. Where it is
overloaded, both texts are tried again with a table 16 times as large: one table
for each sixteenth of the digests. Only the parts that still can't be peeled go on
to the next size, so all differences are found, and the work follows their number.

Everything here is a column expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS = 18
# Paragraphs end at line breaks; long ones are cut at sentence ends and after 48 characters.
_PARAGRAPH = r"[^\n.!?]{1,48}+[\n.!?]*+|[\n.!?]++"
_PLACES = 3
# A digest is 36 bits of hash, 10 bits that verify them, and one bit for each cell, set for the cells that hold it.
_SEAL_BITS = CELLS + 10
_SPLIT_BITS = 4
_RETRIES = 9


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, as the element of a one-element array."""
    return F.transform(F.array(value), use)[0]


def _seal(value: Column) -> Column:
    """The lower bits of a digest, which follow from its hash: one cell in each third of the table, and a check."""
    third = CELLS // _PLACES

    def seal(mixed: Column) -> Column:
        cells = [F.element_at(F.array(*[F.lit(1 << (part * third + i)).cast("long") for i in range(third)]),
                              (F.shiftrightunsigned(mixed, 12 * part).bitwiseAND(F.lit(0xFFF)) % third + 1).cast("int"))
                 for part in range(_PLACES)]
        check = F.shiftleft(F.shiftrightunsigned(mixed, 54), CELLS)
        return check.bitwiseOR(cells[0]).bitwiseOR(cells[1]).bitwiseOR(cells[2])

    return _bind(F.xxhash64(value), seal)


def paragraph_digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs."""

    def digest(part: Column) -> Column:
        return _bind(F.shiftrightunsigned(F.xxhash64(part), _SEAL_BITS), lambda value: F.shiftleft(
            value, _SEAL_BITS).bitwiseOR(_seal(value)))

    parts = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_PARAGRAPH), F.lit(0))
    return F.transform(F.array_distinct(parts), digest)


def _is_digest(value: Column) -> Column:
    return value.bitwiseAND(F.lit((1 << _SEAL_BITS) - 1)) == _seal(F.shiftrightunsigned(value, _SEAL_BITS))


def _bits() -> Column:
    return F.array(*[F.lit(1 << i).cast("long") for i in range(CELLS)])


def lookup_table(digests: Column) -> Column:
    """The sketch of an array of digests: an array of cells (n, xor)."""

    def cell(held: Column) -> Column:
        return F.struct(F.size(held).alias("n"), F.aggregate(
            held, F.lit(0).cast("long"), lambda xor, d: xor.bitwiseXOR(d)).alias("xor"))

    return F.transform(_bits(), lambda bit: _bind(F.filter(digests, lambda d: d.bitwiseAND(bit) != 0), cell))


def subtract(left: Column, right: Column) -> Column:
    """The sketch of the digests that only one of two sketches holds; ``n`` is negative for the right one's."""
    return F.zip_with(left, right, lambda a, b: F.struct(
        (a["n"] - b["n"]).alias("n"), a["xor"].bitwiseXOR(b["xor"]).alias("xor")))


def _no(kind: str) -> Column:
    return F.array().cast(f"array<{kind}>")


def peel(table: Column) -> Column:
    """(found, whole): the digests recovered from a difference, and whether none are left in it."""
    start = F.struct(table.alias("cells"), _no("struct<n:int,xor:bigint>").alias("found"), F.lit(True).alias("more"))

    def without(cells: Column, known: Column) -> Column:
        return F.zip_with(cells, _bits(), lambda cell, bit: F.aggregate(
            F.filter(known, lambda s: s["xor"].bitwiseAND(bit) != 0), cell, lambda c, s: F.struct(
                (c["n"] - s["n"]).alias("n"), c["xor"].bitwiseXOR(s["xor"]).alias("xor"))))

    def step(state: Column, _: Column) -> Column:
        single = F.array_distinct(F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & _is_digest(c["xor"])))
        return F.when(state["more"], _bind(single, lambda known: F.struct(
            F.when(F.size(known) > 0, without(state["cells"], known)).otherwise(state["cells"]).alias("cells"),
            F.concat(state["found"], known).alias("found"), (F.size(known) > 0).alias("more")))).otherwise(state)

    return F.aggregate(F.sequence(F.lit(1), F.lit(CELLS + 1)), start, step, lambda s: F.struct(
        s["found"].alias("found"),
        (~F.exists(s["cells"], lambda c: (c["n"] != 0) | (c["xor"] != 0))).alias("whole")))


def digest_fingerprint(digests: Column) -> Column:
    """The fingerprint of an array of digests: the count and the XOR of each cell of its sketch, in hexadecimal."""
    return F.array_join(F.transform(lookup_table(digests), lambda c: F.concat(F.hex(c["n"]), F.lit(":"), F.hex(c["xor"]))), ",")


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, as a string; equal texts have equal ones, and null counts as empty."""
    return _bind(paragraph_digests(text), digest_fingerprint)


def difference(left: Column, right: Column) -> Column:
    """The digests that only one of two arrays of digests has, as an array of (n, xor).

    ``n`` is 1 for those of the left array and -1 for those of the right one. Sketches that can't be
    peeled are tried again in 16 parts, and so on; two digests with equal hashes count as one.
    """
    state = "struct<a:array<bigint>,b:array<bigint>>"

    def signed(digests: Column, n: int) -> Column:
        return F.transform(digests, lambda d: F.struct(F.lit(n).alias("n"), d.alias("xor")))

    def attempt(part: Column) -> Column:
        # More digests than cells are never recovered, so such a part goes to the next size at once.
        hopeless = F.abs(F.size(part["a"]) - F.size(part["b"])) > CELLS
        # Where only one text has digests, these are the difference.
        alone = F.struct(F.concat(signed(part["a"], 1), signed(part["b"], -1)).alias("found"), F.lit(True).alias("whole"))
        return F.struct(part.alias("part"), F.when((F.size(part["a"]) == 0) | (F.size(part["b"]) == 0), alone).when(
            ~hopeless, peel(subtract(lookup_table(part["a"]), lookup_table(part["b"])))).alias("peeled"))

    def larger(part: Column, retry: Column) -> Column:
        def share(digests: Column, number: Column) -> Column:
            return F.filter(digests, lambda d: F.call_function(
                "shiftrightunsigned", d, F.lit(64 - _SPLIT_BITS) - retry * _SPLIT_BITS).bitwiseAND(F.lit((1 << _SPLIT_BITS) - 1)) == number)

        return F.filter(
            F.transform(F.sequence(F.lit(0), F.lit((1 << _SPLIT_BITS) - 1)), lambda number: F.struct(
                share(part["a"], number).alias("a"), share(part["b"], number).alias("b"))),
            lambda p: (F.size(p["a"]) > 0) | (F.size(p["b"]) > 0))

    def step(s: Column, retry: Column) -> Column:
        def settle(tried: Column) -> Column:
            whole = F.filter(tried, lambda t: F.coalesce(t["peeled"]["whole"], F.lit(False)))
            failed = F.filter(tried, lambda t: ~F.coalesce(t["peeled"]["whole"], F.lit(False)))
            return F.struct(
                F.flatten(F.transform(failed, lambda t: larger(t["part"], retry))).alias("parts"),
                F.concat(s["found"], F.flatten(F.transform(whole, lambda t: t["peeled"]["found"]))).alias("found"))

        return F.when(F.size(s["parts"]) == 0, s).otherwise(_bind(F.transform(s["parts"], attempt), settle))

    start = F.struct(F.array(F.struct(left.alias("a"), right.alias("b"))).cast(f"array<{state}>").alias("parts"),
                     _no("struct<n:int,xor:bigint>").alias("found"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(_RETRIES - 1)), start, step, lambda s: s["found"])


def digest_likeness(left: Column, right: Column) -> Column:
    """The Jaccard similarity of two arrays of digests, from their difference; 1 if both are empty."""
    both = F.size(left) + F.size(right)
    return F.when(both == 0, F.lit(1.0)).otherwise(_bind(F.size(difference(left, right)), lambda n: (both - n) / (both + n)))


def likeness(left: Column, right: Column) -> Column:
    """How alike two texts are, from 0 to 1: the Jaccard similarity of their paragraphs.

    It comes from the difference of their fingerprints, made anew in a larger size where that
    can't be peeled. Two empty texts are alike, and null counts as empty.
    """
    return _bind(F.struct(paragraph_digests(left).alias("a"), paragraph_digests(right).alias("b")),
                 lambda pair: digest_likeness(pair["a"], pair["b"]))


def compare_versions(text: Column, edited: Column, other: Column) -> Column:
    """(fingerprint, edited_fingerprint, near_edited, near_other) of a text, its edited version and another text.

    Each text is digested once.
    """
    digests = F.struct(*[paragraph_digests(t).alias(name) for t, name in ((text, "a"), (edited, "b"), (other, "c"))])
    return _bind(digests, lambda d: F.struct(
        digest_fingerprint(d["a"]).alias("fingerprint"), digest_fingerprint(d["b"]).alias("edited_fingerprint"),
        digest_likeness(d["a"], d["b"]).alias("near_edited"), digest_likeness(d["a"], d["c"]).alias("near_other")))


def changed_paragraphs(versions: DataFrame, old: str, new: str, out: str = "changed") -> DataFrame:
    """Adds the digests of the paragraphs that differ between two text columns, as an array of (n, xor).

    ``n`` is 1 for paragraphs that only the old text has and -1 for those of the
    new one. Null counts as empty. An existing column ``out`` is replaced.
    """
    return versions.withColumn(out, _bind(
        F.struct(paragraph_digests(F.col(old)).alias("a"), paragraph_digests(F.col(new)).alias("b")),
        lambda pair: difference(pair["a"], pair["b"])))
