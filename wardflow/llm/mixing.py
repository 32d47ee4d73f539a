"""A training mix that gives every source its share of words.

Sources get targets by weight, up to a number of repeats.  Within a source every
document first gets the whole copies that are certain.  What is missing then comes from
one more copy of some documents, chosen by Pareto order sampling: each document draws a
uniform number u, and documents are ranked by the odds of u divided by their own
inclusion odds.  The sample is the start of that order which has the missing number of
words, so its size is fixed while its members' chances differ.

All steps are built-in Spark functions.  Where the order is cut is found by counting
words in ranges of the order, so no task ever sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.common import stored, text_of
from wardflow.llm.hilbert import ranked

WORD = r"[^\x20\x09-\x0D]+"
#: The order has 2**50 places; two rounds of counting look at 10 of these bits each.
PLACE_BITS, STEP_BITS = 50, 10
#: Size classes for each doubling of the size, for the documents that fill what a cut leaves.
CLASSES = 4


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of each source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share all words.
    A target ends at ``most`` times the source's size; the rest goes to the other sources
    by weight, which is repeated until no target is above its end.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("unnamed", F.col("source").isNull())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights)).cast("int"))
    sources = stored(ranked(totals, ["unnamed", "source"]).withColumn("weight", weight), "sources")
    end = F.col("source_size") * float(most)
    words, each, full = sources.agg(F.sum("source_size"), F.sum("weight")).first() + (0,)
    share = (words or 0) / (each or 1)
    while True:
        ended = end <= F.col("weight") * share
        now, used, free = sources.agg(F.count_if(ended), F.sum(F.when(ended, end)), F.sum(F.when(~ended, F.col("weight")))).first()
        if now == full or not free:
            break
        full, share = now, (words - (used or 0)) / free
    return sources.select("source", "source_size", F.least(end, F.col("weight") * share).alias("target"))


def _order(size: Column, half_odds: int) -> Column:
    """Place of a document in the Pareto order.  Inclusion odds grow with the size of a text;
    their common factor does not matter, since the sample's size is fixed."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "text_hash"), 11) + 0.5) / 2.0**53
    ratio = u / (1 - u) * (size + half_odds) / size
    return F.floor(ratio / (1 + ratio) * 2.0**PLACE_BITS).cast("long")


def sample_ends(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Where each source's sample ends: the ``cut`` is the first document in order that no
    longer fits, and ``missing`` the number of words left before it.

    ``wanted`` has the words ``missing`` from each source, fewer than the source has."""
    by = F.col("source").eqNullSafe(F.col("at"))
    rest = rows
    for step in (1, 2):
        digit = F.shiftright("place", PLACE_BITS - step * STEP_BITS)
        sums = rest.groupBy("source", digit.alias("digit")).agg(F.sum("size").alias("size"))
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("digit"))
        crossed = sums.withColumn("upto", upto).join(wanted.select(F.col("source").alias("at"), "missing"), by)
        crossed = crossed.where("upto > missing and upto - size <= missing")
        wanted = stored(crossed.select("source", "digit", (F.col("missing") - F.col("upto") + F.col("size")).alias("missing")), "crossed")
        here = wanted.select(F.col("source").alias("at"), F.col("digit").alias("at_digit"))
        rest = rest.join(here, by & (digit == F.col("at_digit"))).drop("at", "at_digit")
    order = F.struct("place", "doc_id", "text_hash", "row")
    rest = rest.withColumn("upto", F.sum("size").over(Window.partitionBy("source").orderBy(order)))
    over = rest.join(wanted.select(F.col("source").alias("at"), "missing"), by).where("upto > missing")
    first = over.groupBy("source").agg(F.min(F.struct(order.alias("cut"), (F.col("missing") - F.col("upto") + F.col("size")).alias("missing"))).alias("end"))
    return first.select("source", "end.cut", "end.missing")


def fillers(rest: DataFrame) -> DataFrame:
    """Rows that fill what the cuts leave missing: of the documents behind a cut the first
    of each size class, larger ones first, as long as they fit; then one that does not fit,
    if it brings the sum closer."""
    size_class = F.floor(F.log2("size") * CLASSES)
    first = rest.groupBy("source", "missing", size_class).agg(F.min(F.struct("place", "doc_id", "text_hash", "row", "size")).alias("doc"))
    docs = F.sort_array(F.collect_list(F.struct("doc.size", "doc.row")), asc=False)
    none = F.array().cast("array<bigint>")
    start = F.struct(F.col("missing").cast("double").alias("left"), none.alias("rows"))

    def take(acc: Column, doc: Column) -> Column:
        more = F.struct((acc["left"] - doc["size"]).alias("left"), F.concat(acc["rows"], F.array(doc["row"])).alias("rows"))
        return F.when(doc["size"] <= acc["left"], more).otherwise(acc)

    filled = first.groupBy("source", "missing").agg(docs.alias("docs")).withColumn("fill", F.aggregate("docs", start, take))
    over = F.filter("docs", lambda d: (d["size"] > F.col("fill.left")) & (d["size"] < 2 * F.col("fill.left")) & ~F.array_contains("fill.rows", d["row"]))
    last = F.array_min(over)["row"]
    return filled.select(F.explode(F.concat("fill.rows", F.when(last.isNotNull(), F.array(last)).otherwise(none))).alias("row"))


def source_mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, half_odds: int = 100) -> DataFrame:
    """How often a training mix takes each document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words
    that the mix wants from the source), ``copies`` and ``taken`` (``copies`` times ``size``).
    No document is taken more than ``most`` times.  A text of ``half_odds`` words has half
    the inclusion odds of a very long one.  Draws depend on the id and the text only, so
    reruns agree.

    Null, empty and blank texts have size 0 and are never taken.  Documents without a
    source are a source of their own.  Repeated rows are drawn one by one; which of them
    is taken makes no difference.  An empty table gives no rows, and other columns are ignored.
    """
    sizes = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.regexp_count(text_of(), F.lit(WORD)).cast("long").alias("size"), F.xxhash64(text_of()).alias("text_hash"),
    )
    rows = stored(sizes.withColumn("row", F.monotonically_increasing_id()).withColumn("place", F.when(F.col("size") > 0, _order(F.col("size"), half_odds))), "sizes")
    whole = F.floor(F.try_divide("target", "source_size"))
    targets = source_targets(rows, weights, most).withColumn("whole", F.coalesce(whole, F.lit(0)).cast("int"))
    targets = stored(targets.withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size")), "targets")
    ends = stored(sample_ends(rows.where("size > 0"), targets.where("source_size > 0").select("source", "missing")), "ends")
    about = targets.drop("missing").alias("t").join(ends.alias("e"), F.col("t.source").eqNullSafe(F.col("e.source")), "left")
    about = about.select(F.col("t.source").alias("at"), "source_size", "target", "whole", "cut", "missing")
    placed = rows.join(about, F.col("source").eqNullSafe(F.col("at"))).drop("at")
    before = F.coalesce(F.struct("place", "doc_id", "text_hash", "row") < F.col("cut"), F.lit(False))
    placed = placed.withColumn("before", before & (F.col("size") > 0))
    extra = fillers(placed.where("size > 0 and not before and missing > 0")).withColumn("fills", F.lit(1))
    copies = F.col("whole") + F.when(F.col("before"), 1).otherwise(F.coalesce("fills", F.lit(0)))
    mixed = placed.join(extra, "row", "left").withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
