"""Groups of near-duplicate documents by the exact Jaccard similarity of their
word shingles.

Two similar sets differ in few shingles, so under any order of all shingles
their first ones cannot all differ.  Candidates have to pass this test under
two orders:

1. By hash, but the shingles of passages that very many documents share come
   last.  The first third of a set must share more than a twelfth of the set's
   size with others.  A set whose first shingles occur nowhere else is done
   with after one pass.
2. By how many sets hold the shingle, among those first ones.  The most
   frequent (a sixteenth of the set's size) are left out.

The sizes of two sets say how many shingles either may have for itself, so the
one in which they meet must stand early enough in the first order of both.

A passage that many documents share brings no candidates by itself unless it is
most of their text.

Sets that meet in a remaining shingle are candidates and are compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.llm.arrow_blocks import HASHED_CHARS, blocks
from tillroll.llm.linking import linked_groups
from tillroll.llm.word_arrays import SPACED, Words, mix
from tillroll.session import drop_written, written_table

SHINGLE = 5
#: Sets link when 100 * shared >= SIMILAR * union.
SIMILAR = 75
#: Shingles put last in the first order: at most so many, met so often at least
#: among so many shingles of documents seen together.
FREQUENT, OFTEN, TOGETHER = 250_000, 4, 1_000_000
#: Sizes (n, m) and places in the first order of a shared shingle that allow it:
#: similar sets share 3 of 7 of all their shingles, and more than a twelfth of
#: the smaller size among as many first ones as may differ and that twelfth.
_SPARE = "- (3 * (n.size + m.size) + 6) div 7 + least(n.size, m.size) div 12 + 1"
_COMPARABLE = (
    "4 * least(n.size, m.size) >= 3 * greatest(n.size, m.size)"
    f" and n.place <= n.size {_SPARE} and m.place <= m.size {_SPARE}"
)

#: Each set has a bit for every 1,024th of the hashes, set if it holds an odd number
#: of them.  Every shingle that only one of two sets has changes one bit, and
#: similar sets have at most a seventh of all their shingles for themselves.
PARITY_LONGS = 16
_ALIKE = " + ".join(f"bit_count(n.detail[{i}] ^ m.detail[{i}])" for i in range(PARITY_LONGS))
_ALIKE = f"{_ALIKE} <= (n.size + m.size) div 7"


def shingle_sets(texts: list[bytes | None], size: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer words is one shingle; one without words has none.
    """
    words = Words(texts, SPACED)
    counts = words.counts()
    ends = counts.cumsum()
    sums = np.zeros(len(words.hashes), np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.zeros(len(short), np.uint64)
    for k in range(size):
        term = mix(words.hashes + np.uint64(k + 1))
        sums[: max(len(sums) - k, 0)] += term[k:]
        longer = counts[short] > k
        whole[longer] += term[(ends - counts)[short[longer]] + k]
    hashes = mix(sums)
    out = [np.unique(hashes[b - n : b - size + 1]) if n >= size else hashes[:0] for n, b in zip(counts.tolist(), ends.tolist())]
    for i, h in zip(short.tolist(), mix(whole + counts[short].astype(np.uint64))):
        out[i] = np.array([h])
    return out


def _often_met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles that many of the documents seen together hold."""
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        found, times = np.unique(np.concatenate(held), return_counts=True)
        often = times >= OFTEN
        return pa.RecordBatch.from_arrays(
            [pa.array(found[often].view(np.int64)), pa.array(times[often], pa.int64())], ["shingle", "times"]
        )

    for block in blocks(batches, "text", HASHED_CHARS):
        for s in shingle_sets(block.column("text").cast(pa.binary()).to_pylist()):
            held.append(s)
            size += len(s)
        if size >= TOGETHER:
            yield counted()
            held, size = [], 0
    if held:
        yield counted()


def frequent_shingles(texts: DataFrame, most: int = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of all texts in ascending order, and their counts.

    Only the order of comparing depends on them, never the result.
    """
    counts = texts.select("text").mapInArrow(_often_met, "shingle long, times long").groupBy("shingle")
    table = counts.agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "shingle").limit(most).toArrow()
    found, times = (table.column(c).to_numpy() for c in ("shingle", "times"))
    order = np.argsort(found.view(np.uint64))
    return found.view(np.uint64)[order], times[order]


def _first(shingles: np.ndarray, many: int, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The first ``many`` of the ascending ``shingles``, frequent ones last."""
    found, times = frequent
    if not len(found):
        return shingles[:many]
    at = np.minimum(np.searchsorted(found, shingles), len(found) - 1)
    return shingles[np.argsort(np.where(found[at] == shingles, times[at], 0), kind="stable")[:many]]


def _first_pass(batches: Iterator[pa.RecordBatch], frequent: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text", HASHED_CHARS):
        sets = shingle_sets(block.column("text").cast(pa.binary()).to_pylist())
        sizes = [len(s) for s in sets]
        # At least three quarters of a set are shared; see the module's text.
        first = [_first(s, n - -(-3 * n // 4) + n // 12 + 1, frequent).view(np.int64) for s, n in zip(sets, sizes)]
        keys = [mix(mix(s).sum(keepdims=True) + np.uint64(n)).view(np.int64)[0] if n else None for s, n in zip(sets, sizes)]
        lists = pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *map(len, first)]), pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *first]))
        )
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), lists],
            ["doc_id", "n_shingles", "node", "first"],
        )


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text", HASHED_CHARS):
        sets = shingle_sets(block.column("text").cast(pa.binary()).to_pylist())
        yield pa.RecordBatch.from_arrays(
            [block.column("node"), pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(map(_parity, sets))],
            ["node", "shingles", "detail"],
        )


def _parity(shingles: np.ndarray) -> np.ndarray:
    odd = np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=64 * PARITY_LONGS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        # The sets are read where they lie; a batch of long ones is large.
        for s, t in zip(batch.column("x"), batch.column("y")):
            both = np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in (s, t)])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= SIMILAR * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    x = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(x, "a").join(y, "b").mapInArrow(_linked, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id.

    Words are what stands between white space, with A-Z in lower case.  A
    document's set holds its distinct shingles of five words; a shorter text is
    one shingle.  Documents link when 75 of 100 shingles of either are in both.
    ``component_id`` is the smallest id reachable by links.  Null texts and
    texts without words are empty sets, which link with nothing.

    Sets are told apart by 64-bit hashes.
    """
    kind = dict(docs.dtypes)[id_col]
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(texts))
    table = texts.mapInArrow(lambda batches: _first_pass(batches, frequent.value), f"doc_id {kind}, n_shingles long, node long, first array<long>")
    table = written_table(table, "first-shingles")
    # Equal sets are one node, spoken for by one document.
    nodes = written_table(
        table.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "shingle-sets"
    )
    by_shingle = W.partitionBy("shingle")
    shared = (
        table.select("doc_id", "node", F.col("n_shingles").alias("n"), "first")
        .join(nodes, ["doc_id", "node"], "left_semi")
        .select("node", "n", F.posexplode("first").alias("at", "shingle"))
        .withColumn("holders", F.count(F.lit(1)).over(by_shingle))
        .filter("holders > 1")
    )
    frequent_first = W.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    known = F.struct(F.col("n").alias("size"), (F.col("at") + 1).alias("place"), "met")
    postings = written_table(
        shared.withColumn("place", F.row_number().over(frequent_first))
        .withColumn("met", F.sum("holders").over(W.partitionBy("node")))
        .filter("place > n div 16")
        .select(F.col("shingle").alias("key"), "node", known.alias("n")),
        "postings",
    )
    whole, table = table, written_table(table.drop("first"), "shingle-counts")
    drop_written(whole)
    asked = nodes.join(postings.select("node").distinct(), "node")
    sets = written_table(
        texts.join(asked, "doc_id").select("node", "text").mapInArrow(_whole_sets, "node long, shingles binary, detail array<long>"), "sets"
    )
    similar = linked_groups(
        postings, lambda pairs: _similar(pairs, sets), _COMPARABLE, details=sets.select("node", "detail"), alike=_ALIKE, central="n.met"
    )
    drop_written(postings, sets)
    groups = nodes.join(similar, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = written_table(groups.join(smallest, "component").select("node", "component_id"), "groups")
    return table.join(groups, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
