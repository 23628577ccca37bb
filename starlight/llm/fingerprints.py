"""Order-independent document fingerprints that can be updated in place.

A fingerprint is a homomorphic multiset hash: every paragraph (line) of a text is
hashed to a wide vector of lanes, and the fingerprint is the sum of the vectors,
each lane modulo a power of two.  So it does not depend on the order of the
paragraphs, and inserting or deleting one is adding or subtracting its vector
(:func:`combine`, :func:`remove`), without the rest of the text.

The vector of a paragraph has two parts:

* identity lanes (modulo 2^32): seeded 64-bit hashes of the whole paragraph, which
  make different multisets of paragraphs differ;
* likeness lanes (modulo 2^20): for each lane, how many of the paragraph's phrases
  of up to three words have that bit set in their hash, and last the number of
  phrases.  Sums of such random signs keep inner products, so :func:`likeness` of two
  fingerprints estimates how much of the two texts' phrases are shared.

Everything is built from Spark's own functions.  A NULL text is an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlight.operators.keys import dense_ids
from starlight.operators.lookups import bounded_broadcast
from starlight.session import read_table

HASHES = 8  # 64-bit hashes of a paragraph, two identity lanes each
IDENTITY_LANES = 2 * HASHES
SHIFTS = 21  # three likeness lanes for each shift of a phrase's hash
LIKENESS_LANES = 3 * SHIFTS
PHRASE = r"[^\s.]{1,24}(?:[ \t]+[^\s.]{1,24}){0,2}"

_LANE32 = (1 << 32) - 1
_LANE20 = (1 << 20) - 1
_ONES = 1 | 1 << 21 | 1 << 42  # the lowest bit of each of three packed counters
_COUNTERS = _LANE20 * _ONES  # their 20 bits each, without the carry bit between them

# Documents that look up their successor within one group of neighbours.
NEIGHBOURS = 1024
# Rows of (doc_id, place) that may be sent to every task; more are joined by a shuffle.
PLACES_LIMIT = 4_000_000


def _summed(items: Column, addends, width: int, mask: int) -> Column:
    """Lane-wise sums over ``items`` of the ``width`` columns ``addends(item)``, under ``mask``."""
    zero = F.struct(*[F.lit(0).cast("bigint").alias(f"c{i}") for i in range(width)])

    def step(acc: Column, item: Column) -> Column:
        return F.struct(
            *[(acc[f"c{i}"] + x).bitwiseAND(F.lit(mask)).alias(f"c{i}") for i, x in enumerate(addends(item))]
        )

    return F.aggregate(items, zero, step)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: an array of 80 lanes (bigint)."""
    text = F.coalesce(text, F.lit(""))
    hashes = F.transform(
        F.split(text, "\n", -1),
        lambda p: F.struct(*[F.xxhash64(F.lit(i), p).alias(f"h{i}") for i in range(HASHES)]),
    )
    identity = _summed(
        hashes,
        lambda h: [
            half
            for i in range(HASHES)
            for half in (h[f"h{i}"].bitwiseAND(F.lit(_LANE32)), F.shiftrightunsigned(h[f"h{i}"], 32))
        ],
        IDENTITY_LANES,
        _LANE32,
    )
    phrases = F.transform(F.regexp_extract_all(text, F.lit(PHRASE), F.lit(0)), lambda p: F.xxhash64(p))
    signs = _summed(
        phrases,
        lambda h: [F.shiftrightunsigned(h, i).bitwiseAND(F.lit(_ONES)) for i in range(SHIFTS)],
        SHIFTS,
        _COUNTERS,
    )
    parts = F.struct(identity.alias("identity"), signs.alias("signs"), F.size(phrases).cast("bigint").alias("n"))
    # One pass over a single-element array names the sums, so that they are computed once.
    return F.element_at(
        F.transform(
            F.array(parts),
            lambda s: F.array(
                *[s["identity"][f"c{i}"] for i in range(IDENTITY_LANES)],
                *[
                    F.shiftrightunsigned(s["signs"][f"c{i}"], at).bitwiseAND(F.lit(_LANE20))
                    for i in range(SHIFTS)
                    for at in (0, 21, 42)
                ],
                s["n"].bitwiseAND(F.lit(_LANE20)),
            ),
        ),
        1,
    )


def _lane_mask(i: Column) -> Column:
    return F.when(i < IDENTITY_LANES, F.lit(_LANE32)).otherwise(F.lit(_LANE20))


def combine(a: Column, b: Column) -> Column:
    """The fingerprint of all paragraphs of two fingerprints together."""
    return F.transform(F.zip_with(a, b, lambda x, y: x + y), lambda s, i: s.bitwiseAND(_lane_mask(i)))


def remove(a: Column, b: Column) -> Column:
    """Fingerprint ``a`` without the paragraphs of fingerprint ``b``."""
    return F.transform(F.zip_with(a, b, lambda x, y: x - y), lambda s, i: s.bitwiseAND(_lane_mask(i)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of phrases that two fingerprinted texts have in common, 0 to 1.

    Equal fingerprints have 1.  Texts without phrases (blank ones) are like equal texts only.
    """

    def signed(fp: Column) -> Column:
        lanes = F.slice(fp, IDENTITY_LANES + 1, LIKENESS_LANES)
        return F.transform(lanes, lambda c: (2 * c - F.element_at(fp, -1)).cast("double"))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    x, y = signed(a), signed(b)
    shared = total(F.zip_with(x, y, lambda p, q: 2 * p * q))
    whole = total(F.zip_with(x, y, lambda p, q: p * p + q * q))
    return (
        F.when(a == b, F.lit(1.0))
        .when(whole == 0, F.lit(0.0))
        .otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), shared / whole)))
    )


def as_text(fp: Column) -> Column:
    """A fingerprint as lowercase hexadecimal digits."""
    return F.lower(
        F.array_join(
            F.transform(fp, lambda x, i: F.lpad(F.hex(x), F.when(i < IDENTITY_LANES, 8).otherwise(5), "0")), ""
        )
    )


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Append ``next_<column>``: the values of the next row by ``doc_id``; the first row follows the last.

    Ids get dense places first, and neighbouring places share a group; the first row of each
    group is also sent to the group before it.  So no task orders the whole table.  Rows of one
    ``doc_id`` follow each other in the order of ``columns``; a NULL id comes last.
    """
    ids = dense_ids(docs.select("doc_id").distinct(), ["doc_id"], "_place").select(
        F.col("doc_id").alias("_id"), (F.col("_place") - 1).alias("_place")
    )
    last = ids.agg(F.max("_place")).first()[0] or 0
    place, group = F.col("_place"), F.floor(F.col("_place") / NEIGHBOURS).cast("bigint")
    before = F.when(place == 0, F.lit(last // NEIGHBOURS)).otherwise(group - 1)
    copies = F.array(F.struct(group.alias("group"), place.alias("at"), F.lit(False).alias("guest")))
    guest = F.struct(
        before.alias("group"),
        F.when(place == 0, F.lit(last + 1)).otherwise(place).alias("at"),
        F.lit(True).alias("guest"),
    )
    placed = (
        docs.join(bounded_broadcast(ids, PLACES_LIMIT), F.col("doc_id").eqNullSafe(F.col("_id")))
        .withColumn("_to", F.when(place % NEIGHBOURS == 0, F.concat(copies, F.array(guest))).otherwise(copies))
        .withColumn("_to", F.explode("_to"))
    )
    near = Window.partitionBy("_to.group").orderBy("_to.at", *columns)
    return (
        placed.withColumn("_next", F.lead(F.struct(*columns)).over(near))
        .where(~F.col("_to.guest"))
        .select(*docs.columns, *[F.col(f"_next.{c}").alias(f"next_{c}") for c in columns])
    )


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (``doc_id, text``) and an edited version of it.

    The edited text has its last quarter (rounded down, in code points) replaced by as many
    first characters of the next document by ``doc_id``, or all of it if it is shorter.  The
    result shows how fingerprints react to a partial rewrite: ``near_edited`` should be high,
    ``near_next`` low unless neighbours are copies.

    One row per input row: ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``.  NULL texts are empty; other columns of
    ``docs`` are ignored; an empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(texts.withColumn("print", fingerprint(F.col("text"))), ["text", "print"])
    n = F.length("text")
    cut = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    return (
        pairs.select("doc_id", n.cast("bigint").alias("n_chars"), edited.alias("edited"), "print", "next_print")
        .withColumn("edited_print", fingerprint(F.col("edited")))
        .select(
            "doc_id",
            "n_chars",
            F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            as_text(F.col("print")).alias("fingerprint"),
            as_text(F.col("edited_print")).alias("edited_fingerprint"),
            likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
            likeness(F.col("print"), F.col("next_print")).alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`edited_fingerprints` of the ``documents`` table."""
    return edited_fingerprints(read_table(spark, source_dir, "documents"))
