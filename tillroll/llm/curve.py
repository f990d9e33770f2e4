"""Shards along a Hilbert curve through several metadata columns.

Each column is cut into ``2**BITS`` ranges of about equal row counts.  The
ranges of a row are the coordinates of a cell, cells are ordered along a
Hilbert curve, and the ordered rows are cut into runs of equal length.  Rows
near each other on the curve are near each other in every column, so the
minimum and maximum of each file are narrow in all columns at once and a
filter on any of them skips files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.operators.ranking import number_rows
from tillroll.session import reliable_checkpoint

BITS = 5


def _curve_steps(dims: int) -> tuple[list[int], list[int]]:
    """For each state of the curve and each half-space pattern of a point:
    the digit of the index and the next state.

    A state is the corner where the curve enters a cube and the direction in
    which it leaves.  The sub-cubes of a cube are passed in Gray-code order.
    """
    size, mask = 1 << dims, (1 << dims) - 1
    gray = [i ^ (i >> 1) for i in range(size)]
    trailing_ones = lambda i: (~i & (i + 1)).bit_length() - 1
    turn = lambda x, k: ((x << k % dims) | (x >> (dims - k % dims))) & mask
    digits, states = [], []
    for state in range(dims * size):
        direction, corner = divmod(state, size)
        for pattern in range(size):
            digit = gray.index(turn(pattern ^ corner, dims - (direction + 1) % dims))
            entry = gray[2 * ((digit - 1) // 2)] if digit else 0
            leaves = trailing_ones(digit - 1 + digit % 2) if digit else 0
            digits.append(digit)
            states.append((direction + leaves + 1) % dims * size + (corner ^ turn(entry, direction + 1)))
    return digits, states


def hilbert_index(cells: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of the cell with these coordinates
    (each from 0 to ``2**bits - 1``)."""
    digits, states = (F.array(*map(F.lit, table)) for table in _curve_steps(len(cells)))
    size = 1 << len(cells)

    def step(at: Column, bit: Column) -> Column:
        pattern = sum(
            (F.pmod(F.floor(c / F.pow(F.lit(2), bit)), F.lit(2)) * (1 << k) for k, c in enumerate(cells)), F.lit(0)
        )
        here = (at["state"] * size + pattern + 1).cast("int")
        return F.struct(
            (at["index"] * size + F.element_at(digits, here)).cast("long").alias("index"),
            F.element_at(states, here).cast("int").alias("state"),
        )

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("state"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0), F.lit(-1)), start, step, lambda at: at["index"])


def _text_cuts(df: DataFrame, text: Column) -> list[str]:
    """The values that end each of ``2**BITS`` ranges of about equal row counts.

    Whole values are counted and put in order in ranges, so neither a common
    beginning nor the number of different values matters.
    """
    spark = df.sparkSession
    counts = df.groupBy(text.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = reliable_checkpoint(counts.repartitionByRange(ranges, "value").withColumn("range", F.spark_partition_id()))
    # One row for each range, so one task can add them up.
    earlier = W.orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    before = counts.groupBy("range").agg(F.sum("rows").alias("held")).select(
        "range", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"), F.sum("held").over(W.partitionBy()).alias("total")
    )
    so_far = W.partitionBy("range").orderBy("value").rowsBetween(W.unboundedPreceding, 0)
    ends = counts.withColumn("end", F.sum("rows").over(so_far)).join(F.broadcast(before), "range")
    cell = lambda rows: F.floor((F.col("before") + rows) * (1 << BITS) / F.col("total"))
    last = ends.filter((cell(F.col("end")) > cell(F.col("end") - F.col("rows"))) & (F.col("before") + F.col("end") < F.col("total")))
    return [r["value"] for r in last.select("value").collect()]


def _cells(df: DataFrame, dimensions: list[str]) -> list[Column]:
    """The range that each row's value is in, for each dimension."""
    kinds = dict(df.dtypes)
    values = {d: F.coalesce(d, F.lit("")) if kinds[d] == "string" else F.coalesce(F.col(d).cast("double"), F.lit(0.0)) for d in dimensions}
    steps = F.array(*[F.lit(i / (1 << BITS)) for i in range(1, 1 << BITS)])
    numbers = [d for d in dimensions if kinds[d] != "string"]
    found = df.agg(F.count(F.lit(1)), *[F.percentile_approx(values[d], steps) for d in numbers]).first()
    cuts = dict(zip(numbers, found[1:])) | {d: _text_cuts(df, values[d]) for d in dimensions if kinds[d] == "string"}
    return [sum((F.when(values[d] > c, 1).otherwise(0) for c in set(cuts[d] or [])), F.lit(0)) for d in dimensions]


def curve_shards(df: DataFrame, dimensions: list[str], tie_breakers: list[str], shards: int = 8) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (its place in
    the shard, from 0), in the order of a Hilbert curve through ``dimensions``.

    Row counts of shards differ by one at most.  Nulls count as 0 or as an
    empty text.  ``tie_breakers`` order the rows of one cell; rows equal in
    all of them are interchangeable.  An empty table gives an empty result.
    Columns of ``df`` that are called shard or slot are replaced.
    """
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    placed = df.select(F.struct(*kept).alias("row"), F.struct(*tie_breakers).alias("ties"), F.array(*_cells(df, dimensions)).alias("cells"))
    curve = hilbert_index([F.col("cells")[i] for i in range(len(dimensions))])
    numbered, total = number_rows(placed.withColumn("curve", curve).drop("cells"), [F.col("curve"), F.col("ties")], "nth")
    shard = F.expr(f"(nth - 1) * {shards} div {max(total, 1)}")
    numbered = numbered.withColumn("shard", shard.cast("int"))
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return numbered.select("row.*", "shard", (F.col("nth") - 1 - first).alias("slot"))


def write_shards(df: DataFrame, dimensions: list[str], tie_breakers: list[str], path: str, shards: int = 8) -> None:
    """Write ``df`` as Parquet, one folder a shard, rows in curve order."""
    curve_shards(df, dimensions, tie_breakers, shards).write.partitionBy("shard").parquet(path)
