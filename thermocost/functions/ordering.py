"""Distributed positions.

``with_position`` numbers the rows of a DataFrame 1..n in a total order without
funnelling them through one task: a global sort (range partitioning), then a
per-partition count whose running sum gives each partition its offset. The
sorted rows are checkpointed first so both passes see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def with_position(df: DataFrame, order: list[Column], name: str = "position", kind: str = "int") -> DataFrame:
    """Add a 1-based ``name`` column of type ``kind`` ranking rows by ``order`` (a total order)."""
    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_pos_part", F.spark_partition_id())
        .withColumn("_pos_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    running = Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = (
        tagged.groupBy("_pos_part")
        .agg(F.count(F.lit(1)).alias("_pos_n"), F.min("_pos_id").alias("_pos_first"))
        .withColumn("_pos_offset", F.coalesce(F.sum("_pos_n").over(running), F.lit(0)))
    )
    return (
        tagged.join(F.broadcast(offsets), "_pos_part")
        .withColumn(name, (F.col("_pos_offset") + F.col("_pos_id") - F.col("_pos_first") + 1).cast(kind))
        .drop("_pos_part", "_pos_id", "_pos_n", "_pos_first", "_pos_offset")
    )


def with_group_position(df: DataFrame, group: list[str], order: list[Column], name: str = "rank", kind: str = "int") -> DataFrame:
    """Add a 1-based ``name`` ranking rows by ``order`` within each ``group``.

    Same result as ``row_number()`` over a window partitioned by ``group``, but
    a large group is not sorted in one task: rows get a global position in
    (group, order) order, and each group's first position is subtracted. The
    table of first positions has one row per group.
    """
    ranked = with_position(df, [F.col(g) for g in group] + list(order), "_gpos", "long")
    firsts = ranked.groupBy(*group).agg(F.min("_gpos").alias("_gfirst"))
    return (
        ranked.join(firsts, group)
        .select(*df.columns, (F.col("_gpos") - F.col("_gfirst") + 1).cast(kind).alias(name))
    )
