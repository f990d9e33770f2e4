"""Counting the pairs of products that share baskets, as a matrix product.

With baskets as rows and products as columns, the transposed matrix times itself
holds the count of every pair.  Each task multiplies its own baskets, block by
block, and Spark adds up what the tasks found.  Listing the pairs of each basket
instead takes time with the square of its size, once for every basket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items (of whole baskets) whose pairs are counted at once.
ITEMS = 4_000_000
#: Products on each side of a block, and baskets multiplied at once.
PRODUCTS, BASKETS = 2048, 1024


def _chunks(batches: Iterator[pa.RecordBatch], items: int) -> Iterator[pa.Table]:
    """The rows, sorted by basket, in pieces of whole baskets."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= items:
            table = pa.Table.from_batches(held)
            last = table.column("basket")[rows - 1]
            whole = rows - pc.sum(pc.equal(table.column("basket"), last)).as_py()
            if whole:
                yield table.slice(0, whole)
                held = table.slice(whole).to_batches()
                rows -= whole
    if rows:
        yield pa.Table.from_batches(held)


def _block(row: np.ndarray, product: np.ndarray, weight: np.ndarray, low: int, shape: tuple, kind: type) -> np.ndarray:
    """Baskets by products from number ``low`` on."""
    inside = (product >= low) & (product < low + shape[1])
    block = np.zeros(shape, kind)
    block[row[inside], product[inside] - low] = weight[inside]
    return block


def _count(batches: Iterator[pa.RecordBatch], items: int, side: int) -> Iterator[pa.RecordBatch]:
    for table in _chunks(batches, items):
        table = table.combine_chunks()
        basket, weight = table.column("basket"), table.column("weight").to_numpy()
        changes = pc.not_equal(basket.slice(1), basket.slice(0, len(basket) - 1)).to_numpy()
        row = np.concatenate([[0], np.cumsum(changes)])
        codes = table.column("code").combine_chunks().dictionary_encode()
        codes = codes.chunk(0) if isinstance(codes, pa.ChunkedArray) else codes
        product, names = codes.indices.to_numpy(), codes.dictionary
        starts = np.searchsorted(row, np.arange(0, row[-1] + 1 + BASKETS, BASKETS))
        # Single precision is exact up to 2 ** 24.
        kind = np.float32 if int(weight.max()) ** 2 * BASKETS < 1 << 24 else np.float64
        for i in range(0, len(names), side):
            for j in range(i, len(names), side):
                wide, high = min(side, len(names) - i), min(side, len(names) - j)
                counts = np.zeros((wide, high))
                for a, b in zip(starts, starts[1:]):
                    part = row[a:b] - row[a], product[a:b], weight[a:b]
                    many = int(part[0][-1]) + 1
                    left = _block(*part, i, (many, wide), kind)
                    counts += left.T @ (left if i == j else _block(*part, j, (many, high), kind))
                first, second = np.nonzero(np.triu(counts, 1) if i == j else counts)
                for at in range(0, len(first), 1 << 20):
                    x, y = first[at : at + (1 << 20)], second[at : at + (1 << 20)]
                    found = [names.take(pa.array(x + i)), names.take(pa.array(y + j)), pa.array(counts[x, y].astype(np.int64))]
                    yield pa.RecordBatch.from_arrays(found, ["a", "b", "times"])


def pair_counts(items: DataFrame, basket_col: str, items_at_once: int = ITEMS, side: int = PRODUCTS) -> DataFrame:
    """(a, b, times) for every two codes, a < b, that share a basket.

    ``items`` has one row (``basket_col``, stock_code, weight) for each code of a
    basket, none null; a shared basket counts as often as the product of the two weights.
    """
    rows = items.select(F.col(basket_col).alias("basket"), F.col("stock_code").alias("code"), "weight")
    found = rows.sortWithinPartitions("basket").mapInArrow(
        lambda batches: _count(batches, items_at_once, side), "a string, b string, times long"
    )
    return found.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("times").alias("times"))
