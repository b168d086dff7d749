"""Exact duplicates by sorting contents.

Texts are equal when they are identical without white space. Sampled
splitters cut the order of all contents into ranges of about equal size, each
range is sorted on its own, and neighbours are compared in full. The order
breaks ties by length and identifier, so a text with very many copies spreads
over several ranges instead of filling one task; a table with at most two rows
per range joins such a group together again.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.llm.common import written
from tabwise.sources.tables import read_table

#: Characters that don't count when texts are compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Sampled rows per range; more make the ranges more even.
SAMPLES_PER_RANGE = 40

#: Order of the rows: equal contents side by side, the one to keep in front.
ORDER = ["_place.head", "_place.hash", "_content", "_place.shorter", "_place.unnamed", "_place.id"]


def content(text: Column) -> Column:
    """The text without white space; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _placed(rows: DataFrame) -> DataFrame:
    """Adds each row's content, and its place in the order in a few bytes."""
    return rows.withColumn("_content", content(F.col("text"))).withColumn("_place", F.struct(
        F.substring("_content", 1, 24).alias("head"), F.xxhash64("_content").alias("hash"),
        (-F.coalesce(F.length("text"), F.lit(0))).alias("shorter"),
        F.col("id").isNull().alias("unnamed"), F.col("id").alias("id")))


def _splitters(rows: DataFrame, ranges: int) -> Column:
    """Places that cut the rows into ``ranges`` parts, as one constant array."""
    share = min(1.0, ranges * SAMPLES_PER_RANGE / max(rows.count(), 1))
    sample = _placed(rows.sample(share, seed=7)).select("_place").sort("_place")
    kind = sample.schema["_place"].dataType.simpleString()
    found = [r[0] for r in sample.select(F.to_json("_place")).collect()]
    cuts = [found[i * len(found) // ranges] for i in range(1, ranges)] if found else []
    return F.from_json(F.lit(json.dumps([json.loads(c) for c in cuts])), f"array<{kind}>")


def _range_of(place: Column, cuts: Column, ranges: int) -> Column:
    """How many cuts are at or before ``place``, by binary search."""
    def halve(span: Column, _: Column) -> Column:
        middle = F.shiftright(span["low"] + span["high"], 1)
        return (F.when(span["low"] == span["high"], span)
                 .when(F.get(cuts, middle) <= place, F.struct((middle + 1).alias("low"), span["high"].alias("high")))
                 .otherwise(F.struct(span["low"].alias("low"), middle.alias("high"))))

    whole = F.struct(F.lit(0).alias("low"), F.lit(ranges - 1).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ranges.bit_length())), whole, halve)["low"]


def _sorted_runs(rows: DataFrame) -> DataFrame:
    """``rows`` (id, text and any others) in runs of equal neighbours.

    Adds the range ``_part``, the number ``_run`` of the run in its range, and
    ``_first``, true for the row that opens the run. A text whose copies span
    ranges has a run in each.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = Window.partitionBy("_part").orderBy(*ORDER)
    cuts = _splitters(rows.select("id", "text"), ranges)
    return (_placed(rows)
            .withColumn("_part", _range_of(F.col("_place"), cuts, ranges))
            .repartitionById(ranges, "_part")
            .withColumn("_first", ~F.col("_content").eqNullSafe(F.lag("_content").over(in_order)))
            .withColumn("_run", F.sum(F.col("_first").cast("int")).over(in_order)))


def _spanning(firsts: DataFrame) -> DataFrame:
    """The first and last run of each range, and what they belong to.

    ``firsts`` has a row per run (_part, _run, digest, keeper, n). Across the
    edge of a range, the SHA-256 digest stands for the text. ``leads`` marks
    the first run of its text, ``leader`` and ``total`` hold for all its runs.
    """
    ends = firsts.groupBy("_part").agg(F.max("_run").alias("_end"))
    edges = (firsts.join(F.broadcast(ends), "_part").where((F.col("_run") == 1) | (F.col("_run") == F.col("_end")))
                   .select("_part", "_run", "digest", "keeper", "n"))
    order = Window.orderBy("_part", "_run")
    new = ~F.col("digest").eqNullSafe(F.lag("digest").over(order))
    grouped = edges.withColumn("leads", new).withColumn("_group", F.sum(F.col("leads").cast("int")).over(order))
    group = Window.partitionBy("_group")
    return grouped.select("_part", "_run", "leads", F.sum("n").over(group).alias("total"),
                          F.first("keeper").over(group.orderBy("_part", "_run")).alias("leader"))


def duplicate_groups(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``rows``, with the copy that stays.

    Returns the identifier, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the text without white space). Of equal texts, the one
    with the most characters stays, then the one with the smallest identifier;
    a NULL identifier comes last. Of repeated rows exactly one stays. A NULL
    text counts as empty, and all empty texts are equal. Other columns are
    ignored, whatever their names; an empty table gives an empty result.
    """
    run = Window.partitionBy("_part", "_run")
    runs = (_sorted_runs(rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
            .select("id", "_part", "_run", "_first", F.sha2("_content", 256).alias("digest"))
            .withColumn("n", F.count("*").over(run))
            .withColumn("keeper", F.max(F.when(F.col("_first"), F.struct("id"))).over(run)["id"]))
    runs = written(runs, "exact_dedup")
    edges = _spanning(runs.where("_first")).withColumn("_edge", F.lit(True))
    return (runs.join(F.broadcast(edges), ["_part", "_run"], "left")
                .select(F.col("id").alias(id_col),
                        F.when(F.col("_edge"), F.col("leader")).otherwise(F.col("keeper")).alias("keep_id"),
                        F.coalesce("total", "n").alias("group_size"),
                        (F.col("_first") & F.coalesce("leads", F.lit(True))).alias("kept"),
                        F.col("digest").alias("text_sha256")))


def drop_duplicates(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``rows`` that stay, with all their columns; see ``duplicate_groups``."""
    whole = rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct("*").alias("_row"))
    firsts = written(_sorted_runs(whole).where("_first")
                     .select("_part", "_run", F.sha2("_content", 256).alias("digest"), "_row"), "exact_dedup")
    edges = _spanning(firsts.select("_part", "_run", "digest", F.lit(None).alias("keeper"), F.lit(1).alias("n")))
    return (firsts.join(F.broadcast(edges.where("not leads")), ["_part", "_run"], "left_anti").select("_row.*"))


def exact_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """The copies in ``documents`` and which of them stay."""
    return duplicate_groups(read_table(spark, table_dir, "documents"))
