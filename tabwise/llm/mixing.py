"""Mixing sources to target weights by thresholds on a hash of each document.

Every document has a fixed place: the hash of its identifier and text. Of each
source, the mix takes the documents below a threshold. Words are summed by
source and range of hashes; the range in which a source's budget runs out is
cut into smaller ranges until one document is left in it. No row is sorted,
and a larger budget always takes all that a smaller one does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.llm.common import row_key, written
from tabwise.sources.tables import read_table

#: Bits of a document's place, and how many of them each round resolves.
PLACE_BITS, ROUND_BITS = 56, 8

#: How often the mix may take a document.
MOST_COPIES = 3

#: How much the sources weigh, in their order and from the start again.
WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total: float | None = None,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """What the mix takes of each source: ``sizes`` (source, source_size) with a ``target``.

    Sources weigh ``weights`` in code-point order, NULL last, and share
    ``total``, by default the size of all. No target exceeds ``most_copies``
    times its source; what is above it goes to the others by weight. That ends
    at one level for which each source gets the lesser of its limit and
    weight x level, so the sources are filled in the order of limit / weight.
    """
    in_order, by_limit = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("_ratio", "_position")
    weight = F.element_at(F.lit(list(map(float, weights))), (F.col("_position") % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) if total is None else F.lit(total)
    filled = (sizes.withColumn("_position", F.row_number().over(in_order) - 1).withColumn("_weight", weight)
                   .withColumn("_limit", F.lit(float(most_copies)) * F.col("source_size"))
                   .withColumn("_ratio", F.col("_limit") / F.col("_weight"))
                   .withColumn("_budget", budget)
                   .withColumn("_before", F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_limit"))
                   .withColumn("_open", F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
                   .withColumn("_level", (F.col("_budget") - F.col("_before")) / F.col("_open")))
    level = F.max(F.when(F.col("_ratio") > F.col("_level"), F.col("_level"))).over(everything)
    # least() skips the NULL level of a mix in which every source is at its limit.
    return filled.select("source", "source_size", F.least("_limit", F.col("_weight") * level).alias("target"))


def _thresholds(placed: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with how often each document is taken (``copies``), once more if its place is below ``cut``."""
    copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    plan = written(targets.withColumn("copies", copies).withColumn("cut", F.lit(0).cast("long"))
                          .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size")), "mixing")
    within = placed
    for bits in range(PLACE_BITS - ROUND_BITS, -1, -ROUND_BITS):
        width = 1 << bits
        ranges = (within.groupBy("source", F.shiftright("place", bits).alias("range"))
                        .agg(F.sum("size").alias("words"), F.count_if(F.col("size") > 0).alias("n")))
        until = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
        open_ranges = ranges.withColumn("before", until - F.col("words")).alias("r")
        # The range in which the budget runs out; ranges without words can't be it.
        plan = plan.drop("words", "n")
        hit = (plan.alias("p").join(open_ranges, F.col("p.source").eqNullSafe(F.col("r.source"))
                                    & (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
                   .select("p.source", "range", "before", "words", "n"))
        found = (plan.alias("p").join(hit.alias("h"), F.col("p.source").eqNullSafe(F.col("h.source")), "left")
                     .select("p.source", "source_size", "target", "copies",
                             F.coalesce(F.col("range") * width, "cut").alias("cut"),
                             (F.col("rest") - F.coalesce("before", F.lit(0))).alias("rest"),
                             F.coalesce("words", F.lit(0)).alias("words"), F.coalesce("n", F.lit(0)).alias("n")))
        plan = written(found, "mixing")
        if bits == 0 or plan.where("n > 1").isEmpty():
            # One document is left: it is taken if that comes nearer to the target.
            taken = (F.col("n") > 0) & (2 * F.col("rest") >= F.col("words"))
            return plan.withColumn("cut", F.col("cut") + F.when(taken, width).otherwise(0)).drop("rest", "words", "n")
        boundary = plan.where("n > 0").select("source", F.shiftright("cut", bits).alias("range")).alias("b")
        within = written(within.alias("w").join(boundary, F.col("w.source").eqNullSafe(F.col("b.source"))
                                                & (F.shiftright("w.place", bits) == F.col("b.range")), "left_semi"), "mixing")
    return plan


def mixed(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          weights: Sequence[float] = WEIGHTS, total: float | None = None, most_copies: int = MOST_COPIES) -> DataFrame:
    """One row per row of ``rows``: how often a mix of the sources takes it.

    Returns the identifier, ``size`` in words, ``source_size``, its source's
    ``target`` (see ``source_targets``) and ``copies``. The words taken of a
    source differ from its target by half a document at most; repeated rows
    share a place and are taken together. NULL texts have no words; a NULL
    source is one of its own. Other columns are ignored, whatever their names;
    an empty table gives an empty result. Equal input gives an equal mix.
    """
    keyed = rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(source_col).alias("source"))
    place = F.shiftrightunsigned(F.xxhash64(row_key("id", "text")), 64 - PLACE_BITS)
    placed = written(keyed.select("id", "source", word_count(F.col("text")).alias("size"), place.alias("place")), "mixing")
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = _thresholds(placed, source_targets(sizes, weights, total, most_copies))
    return (placed.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
                  .select(F.col("id").alias(id_col), "size", "source_size", "target",
                          (F.col("copies") + (F.col("place") < F.col("cut")).cast("long")).alias("copies")))


def document_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words a mix of all ``documents`` takes of each."""
    return mixed(read_table(spark, table_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
