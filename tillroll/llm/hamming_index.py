"""Nearest neighbours by short binary codes.

A code holds the signs of a vector's components after a rotation that was learned
from a sample, so that similar vectors get codes with few different bits.  Codes
are cut into substrings, and each substring is an index of its own.  If two codes
differ in at most r bits, they differ in at most r // 4 in one of four
substrings.  So looking up every value that near to the query's, in every index,
retrieves all codes within r bits.  Their vectors are then compared exactly.

Each task indexes the rows it reads and searches them for a block of queries at a
time, so neither rows nor queries have to fit in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.llm.vectors import finite, matrix
from tillroll.session import written_table

BITS, SUBSTRINGS, NEAREST = 64, 4, 5
#: Vectors from which rotation and radius are learned, and how many of them look
#: for neighbours among the others to find the radius.
SAMPLE, TRIED, FOUND = 10_000, 500, 0.99
#: Queries searched in one pass over the rows, and rows indexed at once.
QUERIES, ROWS = 20_000, 16_384
#: Scores this close may be equal when computed in another order.
_CLOSE = 1e-9


class Coder(NamedTuple):
    """How vectors are coded, and the radius that holds nearly all neighbours."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, unit: np.ndarray) -> np.ndarray:
        """One 64-bit number for each vector of length 1."""
        signs = np.zeros((len(unit), BITS), bool)
        # Neighbouring components go to different substrings.
        order = np.arange(BITS).reshape(-1, SUBSTRINGS).T.argsort(axis=None)
        signs[:, order[: self.rotation.shape[1]]] = (unit - self.mean) @ self.rotation > 0
        return np.packbits(signs, axis=1).view(np.uint64)[:, 0]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1))[:, None]


def learn_coder(sample: np.ndarray, turns: int = 50) -> Coder:
    """Rotate the main directions of the sample until signs change its vectors least."""
    unit = _unit(sample)
    mean = unit.mean(0)
    directions = np.linalg.eigh((unit - mean).T @ (unit - mean))[1][:, ::-1][:, :BITS]
    flat = (unit - mean) @ directions
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(flat.shape[1],) * 2))[0]
    for _ in range(turns):
        u, _, v = np.linalg.svd(np.sign(flat @ rotation).T @ flat)
        rotation = (u @ v).T
    coder = Coder(mean, directions @ rotation, BITS)
    scores = unit[:TRIED] @ unit.T
    np.fill_diagonal(scores, -2)
    near = np.argsort(-scores, 1)[:, : min(NEAREST, len(unit) - 1)]
    codes = coder.codes(unit)
    apart = np.bitwise_count(codes[:TRIED, None] ^ codes[near])
    return coder._replace(radius=int(np.quantile(apart, FOUND, method="higher"))) if apart.size else coder


class BlockIndex:
    """The codes of some rows: for each substring, its values and where they occur."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.tables = [np.unique(part, return_inverse=True) for part in self.substrings(codes)]

    @staticmethod
    def substrings(codes: np.ndarray) -> np.ndarray:
        return codes.view(np.uint16).reshape(-1, SUBSTRINGS).T

    def within(self, queries: np.ndarray, radius: int) -> np.ndarray:
        """For each query and row, whether their codes differ in at most ``radius`` bits."""
        found = np.zeros((len(queries), len(self.codes)), bool)
        for part, (values, place) in zip(self.substrings(queries), self.tables):
            found |= (np.bitwise_count(part[:, None] ^ values) <= radius // SUBSTRINGS)[:, place]
        return found & (np.bitwise_count(queries[:, None] ^ self.codes) <= radius)


class _Best:
    """The nearest rows seen so far for each query."""

    def __init__(self, count: int):
        self.count, self.rows = count, [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]

    def add(self, query: np.ndarray, row_id: np.ndarray, score: np.ndarray) -> None:
        query, row_id, score = map(np.concatenate, zip(self.rows, (query, row_id, score)))
        order = np.lexsort((row_id, -score, query))
        query = query[order]
        first = np.searchsorted(query, query)
        best = np.arange(len(query)) - first < self.count
        self.rows = [query[best], row_id[order][best], score[order][best]]


def _searched(
    batches: Iterator[pa.RecordBatch], coder: Coder, ids: np.ndarray, queries: np.ndarray, count: int
) -> Iterator[pa.RecordBatch]:
    """The nearest rows of a partition for each query."""
    best, units = _Best(count), _unit(queries)
    codes, lengths = coder.codes(units), np.sqrt((queries * queries).sum(1))
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            block = batch.slice(at, ROWS)
            row_ids, rows = block.column("id").to_numpy(), matrix(block.column("x")).astype(np.float64)
            row_units, row_lengths = _unit(rows), np.sqrt((rows * rows).sum(1))
            index = BlockIndex(coder.codes(row_units))
            step = max(1, (1 << 22) // len(rows))
            for q in range(0, len(queries), step):
                part = slice(q, q + step)
                found = index.within(codes[part], coder.radius) & (ids[part, None] != row_ids)
                scores = np.where(found, units[part] @ row_units.T, -np.inf)
                least = -np.partition(-scores, min(count, len(rows)) - 1, 1)[:, min(count, len(rows)) - 1]
                query, row = np.nonzero(found & (scores >= least[:, None] - _CLOSE))
                # Equal vectors must get equal scores, which a matrix product doesn't promise.
                dots = (queries[query + q] * rows[row]).sum(1)
                best.add(query + q, row_ids[row], dots / (lengths[query + q] * row_lengths[row]))
    query, row, score = best.rows
    yield pa.RecordBatch.from_pydict({"query_id": ids[query], "id": row, "score": score})


def _arrays(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = rows.select("id", "x").toArrow().combine_chunks()
    vectors = table.column("x").combine_chunks()
    return table.column("id").to_numpy(), matrix(vectors).astype(np.float64)


def nearest_neighbours(
    table: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", count: int = NEAREST
) -> DataFrame:
    """(query_id, rank, id, score): for each row that ``is_query`` its ``count``
    nearest other rows by cosine, found within the learned radius; equally near
    ones by id.

    A query that finds fewer rows within the radius is compared with all.  Left out
    are rows without an id and vectors that are null, of length 0, hold null or
    non-finite components or aren't as long as those of most of the sample.  Rows
    with the query's own id aren't its neighbours.  Ids are whole numbers.
    """
    usable = table.filter(F.col(id_col).isNotNull() & finite(F.col(vector_col)) & F.exists(vector_col, lambda x: x != 0))
    rows = usable.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("x"), is_query.alias("asks"))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE)
    lengths = [r[0] for r in sample.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()]
    if not lengths:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    rows = rows.filter(F.size("x") == lengths[0])
    coder = learn_coder(_arrays(sample.filter(F.size("x") == lengths[0]))[1])
    asking = rows.filter("asks")

    def search(queries: DataFrame, coder: Coder) -> DataFrame:
        parts, found = queries.count() // QUERIES + 1, []
        for part in range(parts):
            block = _arrays(queries.filter(F.pmod(F.xxhash64("id"), F.lit(parts)) == part))
            search_block = partial(_searched, coder=coder, ids=block[0], queries=block[1], count=count)
            found.append(written_table(rows.mapInArrow(search_block, "query_id long, id long, score double"), "neighbours"))
        return reduce(DataFrame.union, found)

    found = search(asking, coder)
    served = found.groupBy("query_id").count().filter(F.col("count") >= count)
    alone = asking.join(served, asking.id == served.query_id, "left_anti")
    if not alone.isEmpty():
        found = found.join(served, "query_id", "left_semi").union(search(alone, coder._replace(radius=BITS)))
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count).select("query_id", "rank", "id", "score")
