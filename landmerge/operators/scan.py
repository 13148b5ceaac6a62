"""Order-dependent scans that stay parallel when one key is very hot.

``prior_value`` gives each row the last non-null value among earlier rows
of the same key.  A plain window partitioned by the key would put every
row of a hot key into one task; instead rows are cut into fixed-size
blocks of the order column:

1. per (key, block): the block's last non-null value (an aggregate with
   map-side combine);
2. per key over blocks: the carry-in from earlier blocks (a window over
   one row per block, so a hot key contributes rows / block_size rows);
3. per (key, block): the running value inside the block, falling back
   to the carry-in (a window over at most ``block_size`` rows).

``dense_positions`` numbers rows 1..n in a global order without a
single-partition window: a range-partitioned sort, row numbers inside
each partition, and offsets from the per-partition counts (one small
row per partition).  The numbered rows are checkpointed into the
session's checkpoint folder so both uses see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 4096


def prior_value(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    block_size: int = DEFAULT_BLOCK,
    first: str | None = None,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among rows with equal keys and smaller ``order``.

    ``order`` must be an integral column, unique within a key.  The column
    ``first``, if named, becomes its first non-null value among all rows of the key.
    """
    keys = list(keys)
    d = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block_size)))
    found = [F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order))).alias("_blast")]
    if first:
        found.append(F.min_by(F.col(first), F.when(F.col(first).isNotNull(), F.col(order))).alias("_bfirst"))
    blocks = d.groupBy(*keys, "_blk").agg(*found)
    by_block = Window.partitionBy(*keys).orderBy("_blk")
    over_blocks = by_block.rowsBetween(Window.unboundedPreceding, -1)
    carried = [F.last("_blast", ignorenulls=True).over(over_blocks).alias("_carry")]
    if first:
        all_blocks = by_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        carried.append(F.first("_bfirst", ignorenulls=True).over(all_blocks).alias(first))
    carry = blocks.select(*keys, "_blk", *carried)
    d = (d.drop(first) if first else d).join(carry, [*keys, "_blk"], "left")
    in_block = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return d.withColumn(out, F.coalesce(F.last(value, ignorenulls=True).over(in_block), F.col("_carry"))).drop(
        "_blk", "_carry"
    )


def dense_positions(df: DataFrame, order: Sequence[str], out: str = "seq") -> DataFrame:
    """Add ``out``: the 1-based position of each row in the global ``order``."""
    sorted_df = df.orderBy(*order).withColumn("_part", F.spark_partition_id())
    in_part = Window.partitionBy("_part").orderBy(*order)
    # Pinned so the counts and the rows below see one and the same partitioning.
    numbered = sorted_df.withColumn("_rn", F.row_number().over(in_part)).checkpoint()
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_off") + F.col("_rn")).cast("bigint"))
        .drop("_part", "_rn", "_off")
    )
