"""Contiguous shards of equal bytes.

Rows keep the order in which the table stores them. Each partition's bytes are
totalled, the totals are summed up to where each partition begins, and a row
belongs to the shard that its own middle byte falls into. No row moves to
another task for that, so a hot key or source makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.llm.common import written
from tabwise.session import new_run_dir
from tabwise.sources.tables import read_table

#: monotonically_increasing_id() holds the partition above this many bits.
POSITION_BITS = 33


def assign_shards(rows: DataFrame, size_col: str, shards: int) -> DataFrame:
    """``rows`` with two more columns: ``shard`` from 0 and ``slot``, gapless in its shard.

    Shard and slot follow the stored order. A shard's bytes differ from an
    equal share by less than the size of one row at either end. Sizes must be
    positive. Repeated rows each get a slot of their own; an empty table gives
    an empty result. Columns named ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    placed = written(rows.select(F.struct("*").alias("row"), F.col(size_col).alias("size"),
                                 F.monotonically_increasing_id().alias("at")), "shards")
    part = F.shiftright("at", POSITION_BITS)
    totals = placed.groupBy(part.alias("part")).agg(F.sum("size").alias("bytes")).sort("part").collect()
    begins, before = [], 0
    for part_no, size in totals:
        begins.append((part_no, before))
        before += size
    whole = max(before, 1)
    starts = spark.createDataFrame(begins, "part long, begin long")
    in_part = Window.partitionBy("part").orderBy("at")
    middle = F.col("begin") + F.sum("size").over(in_part) - F.col("size") / 2
    cut = (placed.withColumn("part", part).join(F.broadcast(starts), "part")
                 .withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / whole)).cast("int")))
    # A shard's first slot in each partition: its rows in the partitions before.
    pieces = Window.partitionBy("shard").orderBy("part")
    offsets = (cut.groupBy("part", "shard").agg(F.count("*").alias("n"))
                  .select("part", "shard", (F.sum("n").over(pieces) - F.col("n")).alias("offset")))
    in_piece = Window.partitionBy("part", "shard").orderBy("at")
    return (cut.withColumn("slot", F.row_number().over(in_piece) - 1)
               .join(F.broadcast(offsets), ["part", "shard"])
               .withColumn("slot", F.col("slot") + F.col("offset"))
               .select(*[F.col("row")[c].alias(c) for c in rows.columns if c.lower() not in ("shard", "slot")], "shard", "slot"))


def write_shards(rows: DataFrame, text_col: str, shards: int, path: str | None = None) -> str:
    """Writes ``rows`` as Parquet in folders ``shard=0`` onwards; returns the path."""
    path = path or new_run_dir(rows.sparkSession, "shard_files")
    sized = rows.withColumn("_size", F.coalesce(F.octet_length(text_col), F.lit(0)) + 1)
    assign_shards(sized, "_size", shards).drop("_size").write.partitionBy("shard").parquet(path)
    return path


def document_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """All ``documents`` in 16 contiguous shards of about the same bytes."""
    rows = read_table(spark, table_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return assign_shards(rows, "size", 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
