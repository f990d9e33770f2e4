"""Exact global numbering and tiling without a single-partition window.

A window with no partition key runs on one task.  Here rows are split into
ordered ranges by sampling (``repartitionByRange``), numbered inside each
range, and shifted by the number of rows in earlier ranges.  The range
assignment is checkpointed to shared storage before it is read twice, so a
lost executor cannot re-sample it differently.  The counts, one row per
range, are summed up in range order and broadcast back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.functions import integral_div
from tillroll.session import reliable_checkpoint

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in 33 bits


def global_row_number(
    df: DataFrame, order: list[Column], name: str = "row_number", num_ranges: int | None = None
) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    ``order`` must be a total order (add a unique tie-breaker) for the
    numbering to be deterministic.
    """
    return number_rows(df, order, name, num_ranges)[0]


def number_rows(
    df: DataFrame, order: list[Column], name: str, num_ranges: int | None = None
) -> tuple[DataFrame, int]:
    """As ``global_row_number``, with the number of rows beside the frame."""
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = reliable_checkpoint(ranged.withColumn("_rid", F.monotonically_increasing_id()))
    pid = F.shiftrightunsigned(F.col("_rid"), _POS_BITS)
    pos = F.col("_rid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    # One row per range: small enough to number in one task.
    ranges = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_rows"))
    before = W.orderBy("_pid").rowsBetween(W.unboundedPreceding, -1)
    offsets = reliable_checkpoint(
        ranges.select("_pid", "_rows", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    )
    total = offsets.agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]
    placed = tagged.withColumn("_pid", pid).join(F.broadcast(offsets.drop("_rows")), "_pid")
    return placed.withColumn(name, (F.col("_before") + pos + 1).cast("long")).drop("_rid", "_pid", "_before"), total


def ntile_from_position(position: Column, total: Column | int, tiles: int) -> Column:
    """Tile (1..tiles) of a 1-based ``position`` among ``total`` rows, with
    the same rule as SQL ``NTILE``: tiles of ``total div tiles`` rows, the
    first ``total mod tiles`` tiles one row larger."""
    i = (position - 1).cast("long")
    t = (F.lit(total) if isinstance(total, int) else total).cast("long")
    b = integral_div(t, F.lit(tiles))
    r = t % tiles
    big = r * (b + 1)
    return (
        F.when(i < big, integral_div(i, b + 1) + 1)
        .otherwise(r + integral_div(i - big, F.when(b > 0, b)) + 1)
        .cast("int")
    )


def global_ntile(df: DataFrame, order: list[Column], tiles: int, name: str) -> DataFrame:
    """Add ``name`` = ``NTILE(tiles)`` over ``order`` (a total order)."""
    numbered, total = number_rows(df, order, "_pos")
    return numbered.withColumn(name, ntile_from_position(F.col("_pos"), total, tiles)).drop("_pos")


def ntile_within_groups(df: DataFrame, group: str, order: list[Column], tiles: int, name: str) -> DataFrame:
    """Add ``name`` = ``NTILE(tiles)`` over ``order`` within each value of ``group``.

    All groups are numbered in one distributed ordering, so a group may be as
    large as the table.  ``order`` must be a total order within a group, and
    the groups few, such as months: one row for each is broadcast.
    """
    numbered, _ = number_rows(df, [F.col(group).asc(), *order], "_pos")
    groups = numbered.groupBy(group).agg(F.count(F.lit(1)).alias("_size"), F.min("_pos").alias("_first"))
    placed = numbered.join(F.broadcast(groups), group)
    tile = ntile_from_position(F.col("_pos") - F.col("_first") + 1, F.col("_size"), tiles)
    return placed.withColumn(name, tile).select(*df.columns, name)
