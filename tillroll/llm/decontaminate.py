"""Finding benchmark passages in training documents.

A benchmark item is cut into windows of ten consecutive words.  Each task
builds an FM-index over a block of documents and searches it for all windows.
The index speaks the benchmark's vocabulary: any other word ends a passage,
and passages too short for a window are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow_blocks import blocks
from tillroll.llm.fm_index import FMIndex
from tillroll.llm.word_arrays import ALPHANUMERIC, Words

WINDOW = 10
#: Characters of benchmark text that are searched for (and broadcast) at once.
PHRASE_CHARS = 16 << 20


class Phrases:
    """The distinct windows of some items: rows of word numbers from 1, filled
    up with zeros on the left, and the items that each belongs to."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        words = Words([t and t.encode() for _, t in items], ALPHANUMERIC)
        self.vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
        ends, owners = words.counts().cumsum(), {}
        for (item, _), low, high in zip(items, [0, *ends], ends):
            for i in range(low, max(high - window, low) + 1 if high > low else low):
                owners.setdefault(tuple((numbers[i : min(i + window, high)] + 1).tolist()), set()).add(item)
        self.rows = np.array([(0,) * (window - len(k)) + k for k in owners], np.int64).reshape(-1, window)
        self.lengths = (self.rows > 0).sum(axis=1)
        self.owners = [sorted(x for x in s if x is not None) for s in owners.values()]

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Every place in ``words`` where a window begins, and which window."""
        none = np.empty(0, np.int64)
        if not len(self.rows) or not len(words.hashes):
            return none, none
        number = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[number] == words.hashes
        # Passages: runs of known words of one text.
        starts = known.copy()
        starts[1:] &= ~known[:-1] | (words.texts[1:] != words.texts[:-1])
        at = np.flatnonzero(known)
        passage = np.cumsum(starts[at]) - 1
        long_enough = np.bincount(passage) >= self.lengths.min() if len(at) else none
        keep = long_enough[passage] if len(at) else none.astype(bool)
        at, passage = at[keep], np.cumsum(starts[at[keep]]) - 1
        if not len(at):
            return none, none
        symbols = np.zeros(len(at) + passage[-1] + 1, np.int64)
        symbols[np.arange(len(at)) + passage] = number[at] + 1
        index = FMIndex(symbols)
        low, high = index.search(self.rows)
        many = high - low
        which = np.repeat(np.arange(len(many)), many)
        suffixes = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
        found = index.locate(suffixes)
        # Each passage before this one took one more symbol than it has words.
        return at[found - np.cumsum(symbols == 0)[found]], which


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[dict]:
    """Byte spans joined where they overlap."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
    return [{"start": int(a), "end": int(b)} for a, b in zip(starts[new], reach[[*new[1:] - 1, -1]])]


def _search(batches: Iterator[pa.RecordBatch], phrases: Phrases, types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Adds what these phrases hit to the spans and items found before."""
    for block in blocks(batches, "text"):
        texts = block.column("text")
        words = Words(texts.cast(pa.binary()).to_pylist(), ALPHANUMERIC)
        first, which = phrases.occurrences(words)
        last = first + phrases.lengths[which] - 1 if len(which) else first
        spans, items, n_hit = (block.column(c).to_pylist() for c in ("spans", "items", "n_hit"))
        text, ends = words.texts[first], words.counts().cumsum()
        order = np.argsort(text, kind="stable")
        first, last, which, text = first[order], last[order], which[order], text[order]
        hit, begins = np.unique(text, return_index=True)
        for t, low, high in zip(hit.tolist(), begins, [*begins[1:], len(text)]):
            old = spans[t]
            spans[t] = _merged(
                np.concatenate([np.array([s["start"] for s in old], np.int64), words.starts[first[low:high]]]),
                np.concatenate([np.array([s["end"] for s in old], np.int64), words.ends[last[low:high]]]),
            )
            found = {i for w in np.unique(which[low:high]).tolist() for i in phrases.owners[w]}
            items[t] = sorted(found.union(items[t]))
            own = words.starts[ends[t - 1] if t else 0 : ends[t]]
            n_hit[t] = sum(int(np.searchsorted(own, s["end"]) - np.searchsorted(own, s["start"])) for s in spans[t])
        columns = [block.column("doc_id"), texts, words.counts(), n_hit, items, spans]
        yield pa.RecordBatch.from_arrays(
            [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types)],
            ["doc_id", "text", "n_words", "n_hit", "items", "spans"],
        )


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_TYPES = [None, None, pa.int64(), pa.int64(), pa.list_(pa.string()), _SPANS]


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", phrase_chars: int = PHRASE_CHARS,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_hit, items, spans.

    Words are runs of letters, digits and characters beyond ASCII, in lower
    case.  ``n_hit`` words lie in an occurrence of a window of ten words of an
    item, or of a whole shorter item.  ``items`` are the sorted ids, as text,
    of the items found; an item without an id hits but is not listed.
    ``spans`` are the byte ranges to remove from the UTF-8 text.  Null texts
    have no words.  The benchmark is gone through in blocks of bounded size,
    each searched in all documents.
    """
    spark, kind = docs.sparkSession, dict(docs.dtypes)[id_col]
    found = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_hit"), F.expr("cast(array() as array<string>)").alias("items"),
        F.expr("cast(array() as array<struct<start: long, end: long>>)").alias("spans"),
    )
    schema = f"doc_id {kind}, text string, n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"

    def searched(block: list) -> DataFrame:
        phrases = spark.sparkContext.broadcast(Phrases(block))
        return found.mapInArrow(lambda batches: _search(batches, phrases.value, _TYPES), schema)

    block, size = [], 0
    for item in benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col)).toLocalIterator():
        block.append(tuple(item))
        size += len(item[1] or "")
        if size >= phrase_chars:
            found, block, size = searched(block), [], 0
    return searched(block).drop("text")
