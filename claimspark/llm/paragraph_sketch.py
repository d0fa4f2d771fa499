"""Document fingerprints that tell which paragraphs two versions don't share.

A fingerprint is an invertible Bloom lookup table over the digests of a text's
distinct paragraphs (its lines).  Every digest is added to three cells, one in
each third of the table; a cell holds a count, the exclusive or of its digests
and that of their check hashes.  Subtracting two tables cancels what the texts
share.  A cell that is left with one digest reveals it, which frees others; in
this way the differing digests are peeled off one by one.

A table that is too small for the differences can't be peeled to the end.  Then
the digests are dealt by hash over as many tables as their number needs, and
what fails again over four times as many.

Everything is a column expression or a grouping, without Python code at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from claimspark.llm.common import stored

THIRD = 12  # cells in each third of a table
PEELS = 12  # each frees all cells that hold a single digest
PER_TABLE = 6  # digests that a table gets on a retry, on average
RETRIES = 3

CELL = "struct<n:int,digest:bigint,check:bigint>"


def paragraph_digests(text: Column) -> Column:
    """Digests of the distinct paragraphs; a null text counts as empty."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line)))


def _cell(n: Column, digest: Column, check: Column) -> Column:
    return F.struct(n.cast("int").alias("n"), digest.alias("digest"), check.alias("check"))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit("check"))


def _falls_on(digest: Column, cell: Column) -> Column:
    """Whether a digest belongs in the cell of that number."""
    bits = F.when(cell < THIRD, digest).when(cell < 2 * THIRD, F.shiftright(digest, 20)).otherwise(
        F.shiftright(digest, 40))
    return F.pmod(bits, F.lit(THIRD)) == F.pmod(cell, F.lit(THIRD))


def sketch(digests: Column) -> Column:
    """The table of an array of distinct digests."""
    empty = _cell(F.lit(0), F.lit(0).cast("long"), F.lit(0).cast("long"))

    def fill(cell: Column) -> Column:
        own = F.filter(digests, lambda d: _falls_on(d, cell))
        return F.aggregate(own, empty, lambda c, d: _cell(
            c.n + 1, c.digest.bitwiseXOR(d), c.check.bitwiseXOR(_check(d))))

    return F.transform(F.sequence(F.lit(0), F.lit(3 * THIRD - 1)), fill)


def subtract(a: Column, b: Column) -> Column:
    """What is left in a table when another one is taken out of it."""
    return F.zip_with(a, b, lambda x, y: _cell(
        x.n - y.n, x.digest.bitwiseXOR(y.digest), x.check.bitwiseXOR(y.check)))


def peel(table: Column) -> Column:
    """The digests left in a subtracted table, or null if it was too small."""
    def step(state: Column, _: Column) -> Column:
        single = F.filter(state.cells, lambda c: (F.abs(c.n) == 1) & (c.check == _check(c.digest)))
        found = F.array_distinct(F.transform(single, lambda c: F.struct(c.n.alias("n"), c.digest.alias("digest"))))
        return F.when(F.size(single) == 0, state).otherwise(F.struct(
            take_out(state.cells, found).alias("cells"),
            F.concat(state.found, F.transform(found, lambda x: x.digest)).alias("found")))

    def take_out(cells: Column, found: Column) -> Column:
        return F.transform(cells, lambda cell, i: F.aggregate(
            F.filter(found, lambda x: _falls_on(x.digest, i)), cell, lambda c, x: _cell(
                c.n - x.n, c.digest.bitwiseXOR(x.digest), c.check.bitwiseXOR(_check(x.digest)))))

    start = F.struct(table.cast(f"array<{CELL}>").alias("cells"),
                     F.array().cast("array<bigint>").alias("found"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(PEELS)), start, step,
        lambda s: F.when(~F.exists(s.cells, lambda c: (c.n != 0) | (c.digest != 0) | (c.check != 0)),
                         s.found))


def as_text(table: Column) -> Column:
    """The cells in order, in hexadecimal digits."""
    return F.concat_ws(",", F.transform(table, lambda c: F.when(c.n == 0, "").otherwise(
        F.concat_ws(":", F.hex(c.n), F.hex(c.digest), F.hex(c.check)))))


def differing_paragraphs(pairs: DataFrame, keys: list[str], a: str, b: str) -> DataFrame:
    """Per pair of digest arrays: ``keys`` and ``n_differing``.

    ``keys`` name a pair and must be unique and not null.  The tables of a retry
    are made from the digests of the failed pairs alone, so a text of any length
    is dealt over rows of bounded size.  What the last retry leaves, about one
    table in a billion, is counted from its digests.
    """
    def tried(rows: DataFrame) -> DataFrame:
        left = peel(subtract(sketch(F.col("a")), sketch(F.col("b"))))
        return rows.withColumn("left", F.size(left))

    rows = stored(tried(pairs.select(*keys, F.col(a).alias("a"), F.col(b).alias("b"))), "peeled")
    done = rows.where("left >= 0").select(*keys, "left")
    failed = rows.where("left < 0 or left is null").select(
        *keys, "a", "b", F.lit(0).alias("table"),
        F.greatest(F.lit(2), F.ceil((F.size("a") + F.size("b")) / PER_TABLE)).cast("long").alias("tables"))
    for retry in range(RETRIES):
        sides = F.concat(F.transform("a", lambda d: F.struct(F.lit(True).alias("first"), d.alias("d"))),
                         F.transform("b", lambda d: F.struct(F.lit(False).alias("first"), d.alias("d"))))
        dealt = failed.select(*keys, "tables", F.explode(sides).alias("x")).withColumn(
            "table", F.pmod(F.xxhash64("x.d", F.lit(retry)), "tables"))
        rows = stored(tried(dealt.groupBy(*keys, "tables", "table").agg(
            F.collect_list(F.when(F.col("x.first"), F.col("x.d"))).alias("a"),
            F.collect_list(F.when(~F.col("x.first"), F.col("x.d"))).alias("b"))), f"retry_{retry}")
        done = done.unionByName(rows.where("left >= 0").select(*keys, "left"))
        failed = rows.where("left < 0 or left is null").withColumn("tables", F.col("tables") * 4)
    rest = failed.select(*keys, (F.size(F.array_except("a", "b")) + F.size(F.array_except("b", "a")))
                         .alias("left"))
    return done.unionByName(rest).groupBy(*keys).agg(F.sum("left").alias("n_differing"))


def likeness(size_a: Column, size_b: Column, differing: Column) -> Column:
    """Shared paragraphs over all paragraphs of both, from 0 to 1."""
    return (size_a + size_b - differing) / (size_a + size_b + differing)
