"""Global row positions in a total order, computed without a single-task sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwise.session import work_dir

_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position of each row in ``order`` (ties broken arbitrarily).

    The rows are range-partitioned on the order and sorted within each
    partition; a per-partition row counter plus the sizes of all earlier
    partitions gives the global position. Only one count per partition
    reaches the driver. The numbered rows are checkpointed so that both
    passes see the same partitioning.
    """
    spark = df.sparkSession
    work_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                  .withColumn("_rid", F.monotonically_increasing_id())
                  .checkpoint(eager=True))
    sizes = (numbered.groupBy(F.shiftright(F.col("_rid"), 33).alias("_pid"))
                     .agg(F.count("*").alias("_n")).orderBy("_pid").collect())
    offsets, total = [], 0
    for row in sizes:
        offsets.append((int(row["_pid"]), total))
        total += int(row["_n"])
    if not offsets:
        return numbered.drop("_rid").withColumn(rank_col, F.lit(None).cast("bigint"))
    off = spark.createDataFrame(offsets, "_pid long, _off long")
    return (numbered.join(F.broadcast(off), F.shiftright(F.col("_rid"), 33) == F.col("_pid"))
                    .withColumn(rank_col, F.col("_off") + (F.col("_rid").bitwiseAND(F.lit(_LOW_BITS))) + 1)
                    .drop("_rid", "_pid", "_off"))
