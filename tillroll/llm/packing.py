"""Packing documents into training sequences of fixed length.

How full a sequence gets depends on lengths only, so the plan is made from the
number of pieces of each length: a table that never has more rows than a
sequence has tokens, whatever the size of the corpus.  Pieces above a third of
the capacity share a sequence with one other such piece at most; they are
matched greedily, the longest with the longest that still fits.  Shorter
pieces then go, longest first, to the tightest gap that holds them.

The plan says, for a run of pieces of one length, which run of sequences they
go to.  Spark numbers the pieces of each length and looks their places up.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.llm.arrow_blocks import blocks, texts_of
from tillroll.llm.token_ids import token_ids
from tillroll.session import written_table

CAPACITY = 4096


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length.

    Each row is (length, first piece, first sequence, pieces a sequence,
    offset): pieces of this length from this number on go to the sequences
    from this number on, so many to each, the first of them at this offset.
    It holds until the next row of the same length.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    placed = dict.fromkeys(left, 0)
    plan: list[tuple[int, int, int, int, int]] = []
    #: Runs of equal sequences by what they have free: gap -> [(first sequence, how many)].
    runs: dict[int, list[tuple[int, int]]] = {}
    gaps: list[int] = []
    sequences = 0

    def put(length: int, first: int, many: int, each: int, offset: int) -> None:
        plan.append((length, placed[length], first, each, offset))
        placed[length] += many * each
        left[length] -= many * each

    def keep(gap: int, first: int, many: int) -> None:
        if gap and many:
            if gap not in runs:
                insort(gaps, gap)
                runs[gap] = []
            runs[gap].append((first, many))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        a = large[-1]
        at = bisect_left(large, capacity - a + 1) - 1  # the longest partner that fits
        b = large[at] if at >= 0 else 0
        many = left[a] if not b else left[a] // 2 if a == b else min(left[a], left[b])
        if b and not many:  # a single piece left that would fit its own kind only
            b = large[at - 1] if at else 0
            many = min(left[a], left[b]) if b else left[a]
        put(a, sequences, many, 1, 0)
        if b:
            put(b, sequences, many, 1, a)
        keep(capacity - a - b, sequences, many)
        sequences += many
        large = [n for n in large if left[n]]

    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            at = bisect_left(gaps, n)
            if at == len(gaps):
                many = -(-left[n] // (capacity // n))
                keep(capacity, sequences, many)
                sequences += many
                continue
            gap = gaps[at]
            first, many = runs[gap].pop()
            if not runs[gap]:
                del runs[gap], gaps[at]
            each = min(gap // n, left[n])
            used = min(many, left[n] // each)
            put(n, first, used, each, capacity - gap)
            keep(gap - each * n, first, used)
            keep(gap, first + used, many - used)
    return plan


def tokenized_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = CAPACITY,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """The documents' token ids, each ended by ``end_id``, cut at ``capacity``.

    One row per piece: doc_id, piece, start, length, ids (little-endian
    unsigned 32-bit), task and nth: the piece is the nth of its length in its
    task, from 0.
    """
    kind = dict(docs.dtypes)[id_col]
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.spark_partition_id().alias("task")
    )
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = token_ids(tokenizer_path), [0] * (capacity + 1)
        for block in blocks(batches, "text"):
            rows = []
            encoded = encoder.encode(texts_of(block, "text"))
            for doc, task, ids in zip(block.column("doc_id").to_pylist(), block.column("task").to_pylist(), encoded):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    n = len(own) // 4
                    rows.append((doc, piece, at // 4, n, own, task, seen[n]))
                    seen[n] += 1
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], block.schema.field("doc_id").type)]
                + [pa.array(c, t) for c, t in zip(columns[1:], _PIECE_TYPES)],
                ["doc_id", "piece", "start", "length", "ids", "task", "nth"],
            )

    return texts.mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary, task int, nth long"
    )


_PIECE_TYPES = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset in place of task and nth.

    Needs length, task and nth as ``tokenized_pieces`` gives them; no length
    may be above ``capacity``.  No two pieces overlap and sequences have no
    gaps before their last piece.
    """
    spark = pieces.sparkSession
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = W.partitionBy("length").orderBy("task").rowsBetween(W.unboundedPreceding, -1)
    per_task = written_table(
        per_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts"
    )
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = sorted(packing_plan(counts, capacity))
    lengths, firsts, sequences, each, offsets = np.array(plan or [(0,) * 5], np.int64).T
    table = spark.sparkContext.broadcast((lengths, firsts, sequences, each, offsets))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, number):
        import pandas as pd

        lengths, firsts, sequences, each, offsets = table.value
        n, r = length.to_numpy(), number.to_numpy()
        # The last row of this length that starts at or before this number.
        row = np.empty(len(n), np.int64)
        for own in np.unique(n):
            low, high = np.searchsorted(lengths, [own, own + 1])
            mine = n == own
            row[mine] = low + np.searchsorted(firsts[low:high], r[mine], "right") - 1
        nth = r - firsts[row]
        return pd.DataFrame(
            {"sequence_id": sequences[row] + nth // each[row], "offset": offsets[row] + nth % each[row] * n}
        )

    numbered = pieces.join(per_task.select("length", "task", "before"), ["length", "task"])
    placed = numbered.withColumn("at", place("length", F.col("before") + F.col("nth")))
    return placed.select(*[c for c in pieces.columns if c not in ("task", "nth")], "at.sequence_id", "at.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes, with its ids.

    One row per piece: doc_id, piece, start, length, ids, sequence_id, offset.
    Null texts are empty: their document is the end id alone.  An empty table
    gives an empty result.
    """
    return pack(written_table(tokenized_pieces(docs, tokenizer_path, end_id, capacity), "pieces"), capacity)
