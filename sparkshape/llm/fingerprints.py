"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches.

A text is the set of its paragraphs, each known by a 64-bit digest that carries its
own check bits. A paragraph is cut at the first sentence end after 30 characters, or
after 90, so that a short text has several pieces too and an edit changes only some.
A sketch has three tables of cells; every digest is added (by exclusive or) to one cell of each. Subtracting
the sketches of two versions cancels what they share. A cell that then holds a
single digest shows it by the check bits; taking that digest out of its other
cells uncovers more, until all cells are empty and the differing digests are
known.

The fingerprint is the smallest sketch, ``CELLS`` cells a table, the same size for
every text. When two texts differ in more than it can hold, peeling gets stuck and
is repeated on larger sketches: digests are spread over as many small sketches as
the texts need, and those that still get stuck are repeated with four times the
cells.

All of this is Spark expressions on one row; a row never meets another except its
neighbour. Defined results: a NULL text is empty, its sketch holds zeros; two texts
without any paragraph are alike (1).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkshape.llm.neighbours import with_next
from sparkshape.sources.files import read_table

CELLS = 8  # in each of the three tables; a power of two
LARGER = (8, 32, 128, 512, 2048)
PEELING_ROUNDS = 12
LOAD = 8  # digests for each small sketch of a larger one
PARAGRAPH = r"[^\n]{1,30}[^.!?\n]{0,60}[.!?]*"
CHECK_BITS = 20  # the lowest bits of a digest; three times 14 bits above them name its cells
CHECK = (1 << CHECK_BITS) - 1


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def checked(digest: Column) -> Column:
    """The check bits that belong to a digest."""
    return F.xxhash64(digest.bitwiseAND(F.lit(~CHECK))).bitwiseAND(F.lit(CHECK))


def digests(text: Column) -> Column:
    """The digests of the distinct paragraphs of a text."""
    parts = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    plain = F.transform(parts, lambda p: F.xxhash64(p).bitwiseAND(F.lit(~CHECK)))
    return F.array_distinct(F.transform(plain, lambda d: d.bitwiseOR(checked(d))))


def cell(digest: Column, table: Column | int, size: Column | int) -> Column:
    """The cell of a digest in one of the three tables."""
    size = size if isinstance(size, Column) else F.lit(size)
    moved = F.call_function("shiftright", digest, F.lit(CHECK_BITS) + table * 14)
    return moved.bitwiseAND((size - 1).cast("long"))


def sketch(items: Column, size: Column | int) -> Column:
    """Three tables of ``size`` cells, one after the other, each the exclusive or of its digests."""
    size = size if isinstance(size, Column) else F.lit(size)

    def one_table(table: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), size - 1),
            lambda c: F.aggregate(
                items, F.lit(0).cast("long"), lambda x, d: F.when(cell(d, table, size) == c, x.bitwiseXOR(d)).otherwise(x)
            ),
        )

    return F.flatten(F.transform(F.array(F.lit(0), F.lit(1), F.lit(2)), one_table))


def peeled(cells: Column, size: Column | int, most: Column) -> Column:
    """How many digests a subtracted sketch holds, or NULL if peeling gets stuck.

    ``most``: the number of digests that the two texts have in all.
    """
    size = size if isinstance(size, Column) else F.lit(size)
    start = F.struct(cells.alias("cells"), F.lit(0).alias("found"))

    def step(state: Column, _: Column) -> Column:
        single = F.array_distinct(
            F.filter(state["cells"], lambda x: (x != 0) & (checked(x) == x.bitwiseAND(F.lit(CHECK))))
        )

        def without(found: Column) -> Column:
            rest = F.transform(
                state["cells"],
                lambda x, i: F.aggregate(
                    found,
                    x,
                    lambda y, d: F.when(cell(d, F.floor(i / size).cast("int"), size) == i % size, y.bitwiseXOR(d)).otherwise(y),
                ),
            )
            more = F.struct(rest.alias("cells"), (state["found"] + F.size(found)).alias("found"))
            return F.when(F.size(found) == 0, state).otherwise(more)

        return bound(single, without)

    # A round takes out every digest that stands alone, so a few rounds empty any sketch that isn't stuck.
    end = F.aggregate(F.sequence(F.lit(1), F.least(F.greatest(most, F.lit(1)), F.lit(PEELING_ROUNDS))), start, step)
    return bound(end, lambda e: F.when(~F.exists(e["cells"], lambda x: x != 0), e["found"]))


def spread(items: Column, groups: Column) -> Column:
    """Digests dealt into ``groups`` arrays or some more, in two steps to keep long texts quick."""
    coarse = F.ceil(F.sqrt(groups)).cast("int")
    first = F.transform(F.sequence(F.lit(0), coarse - 1), lambda g: F.filter(items, lambda d: F.pmod(d, coarse) == g))
    return F.flatten(
        F.transform(
            first,
            lambda part: F.transform(
                F.sequence(F.lit(0), coarse - 1), lambda g: F.filter(part, lambda d: F.pmod(F.xxhash64(d), coarse) == g)
            ),
        )
    )


def differing(a: str, b: str, sketch_a: str, sketch_b: str) -> Column:
    """How many digests are in only one of the arrays ``a`` and ``b``, by their sketches."""
    total = F.size(a) + F.size(b)
    small = peeled(F.zip_with(sketch_a, sketch_b, lambda x, y: x.bitwiseXOR(y)), CELLS, total)

    def retried(items: Column) -> Column:
        # One sketch of both arrays is the difference of their sketches: what is in both cancels.
        return F.aggregate(
            F.array(*map(F.lit, LARGER)),
            F.lit(None).cast("int"),
            lambda found, size: F.when(found.isNotNull(), found).otherwise(peeled(sketch(items, size), size, F.size(items))),
        )

    groups = F.greatest(F.lit(1), F.ceil(total / LOAD).cast("int"))
    large = F.aggregate(
        F.transform(spread(F.concat(F.col(a), F.col(b)), groups), retried), F.lit(0), lambda x, n: x + n
    )
    return F.coalesce(small, large)


def likeness(a: str, b: str, difference: Column) -> Column:
    """Shared paragraphs over all paragraphs of two texts (0 to 1)."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise((total - difference) / (total + difference))


def as_text(cells: str) -> Column:
    """A sketch as hexadecimal digits, 16 for each cell."""
    return F.array_join(F.transform(cells, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def compare_versions(df: DataFrame, old: str, new: str) -> DataFrame:
    """All columns of ``df``, the fingerprints of two of its texts, and how alike these are.

    Adds ``<old>_fingerprint``, ``<new>_fingerprint``, ``n_differing`` (paragraphs
    in only one of them) and ``likeness``.
    """
    known = df.select("*", digests(F.col(old)).alias("__a"), digests(F.col(new)).alias("__b"))
    sketched = known.select("*", sketch(F.col("__a"), CELLS).alias("__x"), sketch(F.col("__b"), CELLS).alias("__y"))
    counted = sketched.withColumn("n_differing", differing("__a", "__b", "__x", "__y"))
    return counted.select(
        *[F.col(f"`{c}`") for c in df.columns],
        as_text("__x").alias(f"{old}_fingerprint"),
        as_text("__y").alias(f"{new}_fingerprint"),
        "n_differing",
        likeness("__a", "__b", F.col("n_differing")).alias("likeness"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare both.

    In the edited version the second half (rounded down) is replaced by as many
    characters from the start of the next document. ``near_edited`` and
    ``near_next`` say how alike the document is to that version and to the next
    document.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = documents.withColumn("own", digests(F.col("text"))).withColumn("cells", sketch(F.col("own"), CELLS))
    pairs = with_next(own, "doc_id", ["text", "own", "cells"])
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    versions = pairs.select(
        "doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "own", "cells", "next_own", "next_cells"
    )
    versions = versions.select("*", F.sha2("edited", 256).alias("edited_sha256"), digests(F.col("edited")).alias("new")).drop("edited")
    versions = versions.withColumn("new_cells", sketch(F.col("new"), CELLS))
    versions = versions.select(
        "*",
        differing("own", "new", "cells", "new_cells").alias("from_edited"),
        differing("own", "next_own", "cells", "next_cells").alias("from_next"),
    )
    return versions.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text("cells").alias("fingerprint"),
        as_text("new_cells").alias("edited_fingerprint"),
        likeness("own", "new", F.col("from_edited")).alias("near_edited"),
        likeness("own", "next_own", F.col("from_next")).alias("near_next"),
    )
