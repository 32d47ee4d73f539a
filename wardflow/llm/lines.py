"""Boilerplate lines: lines that stand on many different sites.

Sites of a line are counted with HyperLogLog sketches, which merge by aggregation
and stay small however common a line is.  Only lines whose estimate lies near the
threshold are counted exactly.

A text that many sites publish would make all its lines look like boilerplate.  So a
line must also stand in as many different texts, where equal and near-equal ones are one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import row_key, stored, text_of
from wardflow.llm.simhash import near_duplicates

BLANKS = " \t\r\x0b\x0c"
SKETCH_BITS = 12
#: Relative error that a sketch of 2**12 registers exceeds about once in 10,000 times.
SKETCH_ERROR = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)


def document_groups(docs: DataFrame, site: str) -> DataFrame:
    """The row key of every document on a site, its ``site`` and its ``group`` of near-duplicates."""
    row = F.xxhash64("key_id", "key_text").alias("row")
    rows = docs.select(*row_key(), F.col(site).cast("string").alias("site")).distinct().withColumn("row", row)
    groups = near_duplicates(docs.select(*row_key(), "text").select(row.alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group")).distinct()
    return stored(rows.where("site is not null").join(groups, "row").select("key_id", "key_text", "site", "group"), "sites")


def widespread_lines(lines: DataFrame, places: DataFrame, min_sites: int) -> DataFrame:
    """Keys (``h1``, ``h2``) of the lines on ``min_sites`` sites and in as many groups of documents.

    ``lines`` holds the keys and the row key of the document, ``places`` the ``site`` and
    ``group`` of each row key.  A line on k sites occurs k times at least, so rarer lines
    need no sketch.
    """
    key, kinds = ["h1", "h2"], ["site", "group"]
    common = lines.groupBy(*key).count().where(F.col("count") >= min_sites).drop("count")
    seen = stored(lines.join(common, key, "left_semi").join(places, ["key_id", "key_text"]).select(*key, *kinds), "seen")
    about = [F.hll_sketch_estimate(F.hll_sketch_agg(k, F.lit(SKETCH_BITS))).alias(k) for k in kinds]
    least = F.least(*kinds)
    spread = stored(seen.groupBy(*key).agg(*about).where(least >= min_sites * (1 - SKETCH_ERROR)), "spread")
    sure = least > min_sites * (1 + SKETCH_ERROR)
    near = seen.join(spread.where(~sure), key, "left_semi").groupBy(*key).agg(*[F.countDistinct(k).alias(k) for k in kinds])
    return spread.where(sure).select(*key).unionByName(near.where(least >= min_sites).select(*key))


def without_boilerplate(docs: DataFrame, min_sites: int = 10, site: str = "source") -> DataFrame:
    """Take lines on ``min_sites`` sites or more out of every text.

    Returns all columns of ``docs`` with the shorter ``text``, packed as struct
    ``doc``, beside ``n_lines`` and ``n_removed``.  Lines end at a line feed and are
    compared without outer white space; blank lines always stay.  A line must stand in
    ``min_sites`` groups of near-duplicates too, so a text that many sites publish keeps
    the lines that stand nowhere else.  Null texts stay null with no lines, documents
    without a site don't count, and repeated rows are treated alike.
    """
    split = F.split(text_of(), "\n")
    spots = docs.select(*row_key(), F.posexplode(split).alias("line_no", "line"))
    spots = spots.withColumn("line", F.btrim("line", F.lit(BLANKS))).where("line <> ''")
    lines = stored(
        spots.select("key_id", "key_text", "line_no", F.xxhash64("line").alias("h1"), F.hash("line").alias("h2")),
        "lines",
    )
    spread = widespread_lines(lines.drop("line_no"), document_groups(docs, site), min_sites)
    found = lines.join(spread, ["h1", "h2"]).groupBy("key_id", "key_text").agg(
        F.collect_set("line_no").alias("drop")  # a set, as repeated rows share their key
    )
    whole = docs.select(F.struct("*").alias("doc"), *row_key())
    joined = whole.join(found, ["key_id", "key_text"], "left")
    text = F.col("doc.text").cast("string")
    cut = F.col("drop").isNotNull()
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("drop", i)), "\n")
    return joined.select(
        F.col("doc").withField("text", F.when(cut, kept).otherwise(text)).alias("doc"),
        F.when(text.isNull(), 0).otherwise(F.size(F.split(text, "\n"))).cast("long").alias("n_lines"),
        F.when(cut, F.size("drop")).otherwise(0).cast("long").alias("n_removed"),
    )
