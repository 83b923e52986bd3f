"""Homomorphic document fingerprints: sums of wide vectors hashed from paragraphs, modulo powers of two.

The order of the paragraphs does not matter, and adding or taking away a paragraph is adding or
taking away its vector.  A vector has two parts.  The identity lanes, uniform modulo 2**32, tell
different multisets of paragraphs apart.  The likeness lanes, modulo 2**20, add up one hash bit
of every clause of the paragraph; what two texts share cancels out in the difference of these
lanes, so its length tells how much of the texts differs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blogsift.session import materialise

IDENTITY = 8  # hashes of a paragraph, two lanes each
WORDS = 21  # 64-bit words of likeness lanes, three lanes each
ONE = 1 | 1 << 21 | 1 << 42
LANES = 0xFFFFF * ONE
LOW = 0xFFFFFFFF
CLAUSE_END = r"[.,;:!?|\n]+"


def vector(text: str) -> tuple[Column, Column]:
    """Hashes of the clauses of a text, and the sum of its paragraphs' vectors over them; null counts as empty.

    Clauses end with their paragraph, and empty ones do not count, so every paragraph has the same
    clauses wherever it stands.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    paragraphs = F.split(whole, "\n", -1)
    clauses = F.transform(F.filter(F.split(whole, CLAUSE_END, -1), lambda c: c != ""), lambda c: F.xxhash64(F.lit(-1), c))
    low = F.lit(LOW)
    zero = F.lit(0).cast("long")

    def identity(k: int, high: bool):
        part = (lambda h: F.shiftrightunsigned(h, 32)) if high else (lambda h: h.bitwiseAND(low))
        return F.aggregate(paragraphs, zero, lambda a, p: (a + part(F.xxhash64(F.lit(k), p))).bitwiseAND(low))

    def likeness(k: int):
        return F.aggregate(F.col("_clauses"), zero, lambda a, h: (a + F.shiftrightunsigned(h, k).bitwiseAND(F.lit(ONE))).bitwiseAND(F.lit(LANES)))

    return clauses, F.array(*[identity(k, high) for k in range(IDENTITY) for high in (False, True)], *[likeness(k) for k in range(WORDS)])


def with_vector(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Adds the vector of ``text`` as column ``name``, and the number of its clauses as the last element."""
    clauses, lanes = vector(text)
    return rows.withColumn("_clauses", clauses).withColumn(name, F.concat(lanes, F.array(F.size("_clauses").cast("long")))).drop("_clauses")


def _lanewise(a: str, b: str, identity, likeness, count) -> Column:
    parts = [(1, 2 * IDENTITY, identity), (2 * IDENTITY + 1, WORDS, likeness), (2 * IDENTITY + WORDS + 1, 1, count)]
    return F.concat(*[F.zip_with(F.slice(F.col(a), start, n), F.slice(F.col(b), start, n), f) for start, n, f in parts])


def add(a: str, b: str) -> Column:
    """The vector of a text with vector ``a`` after the paragraphs with vector ``b`` are put in, at whatever place."""
    return _lanewise(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(LOW)), lambda x, y: (x + y).bitwiseAND(F.lit(LANES)), lambda x, y: x + y)


def subtract(a: str, b: str) -> Column:
    """The vector of a text with vector ``a`` after its paragraphs with vector ``b`` are taken out."""
    borrow = F.lit(ONE << 20)  # the bit above each lane, so that no lane takes from the next
    return _lanewise(a, b, lambda x, y: (x - y).bitwiseAND(F.lit(LOW)), lambda x, y: (x + borrow - y).bitwiseAND(F.lit(LANES)), lambda x, y: x - y)


def fingerprint(lanes: str) -> Column:
    """The vector as a hexadecimal string."""
    return F.lower(F.array_join(F.transform(F.col(lanes), lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(a: str, b: str) -> Column:
    """Estimated share of clauses that two vectors have in common (0 to 1); 1 for equal vectors.

    A clause's bits count as +1 and -1.  With f and g the clause counts of the texts, this is
    2 f.g / (f.f + g.g), with a standard error of about 0.1.
    """

    def signed(column: str):
        words = F.slice(F.col(column), 2 * IDENTITY + 1, WORDS)
        lane = lambda k: F.transform(words, lambda w: 2 * F.shiftrightunsigned(w, k).bitwiseAND(F.lit(0xFFFFF)) - F.element_at(F.col(column), -1))
        return F.concat(lane(0), lane(21), lane(42))

    square = lambda xs: F.aggregate(xs, F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    apart = square(F.zip_with(signed(a), signed(b), lambda x, y: x - y))
    near = 1 - F.try_divide(apart, square(signed(a)) + square(signed(b)))  # null if neither has a clause
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(near, F.lit(0.0)))))


def id_cuts(rows: DataFrame, id_col: str) -> list[int]:
    """Ascending ids that cut the rows into ranges of about equal numbers of rows."""
    ranges = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / ranges for k in range(1, ranges)]
    return sorted(set(rows.agg(F.percentile_approx(id_col, shares, max(10_000, 10 * ranges))).first()[0] or []))


def id_range(id_col: str, cuts: list[int]) -> Column:
    """How many of the cuts are at most the id, by binary search; 0 for null."""
    places = F.lit(cuts) if cuts else F.array().cast("array<long>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(max(1, len(cuts).bit_length())))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(places, at + step - 1) <= F.col(id_col), at + step).otherwise(at)).cast("long")


def with_next(rows: DataFrame, id_col: str, columns: dict[str, str]) -> DataFrame:
    """Adds columns of the next row by descending id; the last row is followed by the first.

    Rows are cut into ranges of ids with about as many rows each, so no task sorts them all.  The
    first row of each range is also sent to the range before it, where it ends the sequence.
    """
    part = id_range(id_col, id_cuts(rows, id_col))
    firsts = rows.groupBy(part.alias("_part")).agg(F.max(id_col).alias("_first"))
    everything = Window.partitionBy(F.lit(0))  # a row per range
    guests = firsts.select("_first", F.coalesce(F.lead("_part").over(everything.orderBy("_part")), F.min("_part").over(everything)).alias("_guest"))
    guests = materialise(guests, "ranges")
    placed = rows.withColumn("_part", part).join(guests, F.col(id_col) == F.col("_first"), "left")
    both = F.array(F.struct(F.col("_part").alias("part"), F.lit(False).alias("guest")), F.struct(F.col("_guest").alias("part"), F.lit(True).alias("guest")))
    placed = placed.withColumn("_at", F.explode(F.filter(both, lambda x: x["part"].isNotNull()))).drop("_part", "_first", "_guest")
    order = Window.partitionBy("_at.part").orderBy("_at.guest", F.col(id_col).desc_nulls_last(), *columns)
    return placed.withColumns({new: F.lead(old).over(order) for old, new in columns.items()}).where("not _at.guest").drop("_at")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited one, whose second half is the start of the next document.

    Null texts count as empty.  The edit replaces the last floor(n / 2) code points by the first as
    many (or all) of the next document by descending id.  Rows that share an id follow each other
    in the order of their texts.
    """
    rows = with_vector(docs.select(F.col(id_col), F.coalesce(F.col(text), F.lit("")).alias("text")), "text", "lanes")
    rows = with_next(rows, id_col, {"text": "next_text", "lanes": "next_lanes"})
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next_text"), F.lit(1), half))
    rows = with_vector(rows.withColumn("edited", edited), "edited", "edited_lanes")
    return rows.select(
        id_col,
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint("lanes").alias("fingerprint"),
        fingerprint("edited_lanes").alias("edited_fingerprint"),
        likeness("lanes", "edited_lanes").alias("near_edited"),
        likeness("lanes", "next_lanes").alias("near_next"),
    )
