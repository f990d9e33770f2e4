"""Grading documents with an ordinal regression on hashed text.

A document's score is the sum of one weight per feature; the features are its
distinct words and marks, hashed to a fixed number of places, and how often
words repeat or marks occur.  All grades share these weights.  Ordered
thresholds on the score give the chance of each grade (cumulative logits).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow_blocks import HASHED_CHARS, blocks
from tillroll.llm.word_arrays import ALPHANUMERIC, SPACED, Words, mix

BITS = 18
#: Rated documents that the model is fitted on at most, chosen by a hash of the id.
RATED = 20_000
STEPS = 150
#: Chance of the highest grade from which a document is worth keeping.
SELECTED = 0.5


def features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) for each distinct feature of each text, in order."""
    words, marks = Words(texts, ALPHANUMERIC), Words(texts, SPACED & ~ALPHANUMERIC)
    n_words = np.maximum(words.counts(), 1)
    again = (words.hashes[1:] == words.hashes[:-1]) & (words.texts[1:] == words.texts[:-1])
    repeats = np.bincount(words.texts[1:][again], minlength=len(texts)) / n_words
    shares = np.stack([repeats, np.minimum(marks.counts() / n_words, 2)], axis=1)
    described = mix((np.ceil(shares * 8).astype(np.uint64) * np.uint64(2) + np.array([0, 1], np.uint64)).ravel())
    hashes = np.concatenate([words.hashes, marks.hashes, described])
    owners = np.concatenate([words.texts, marks.texts, np.repeat(np.arange(len(texts)), 2)])
    keys = np.unique(owners << BITS | (hashes >> np.uint64(64 - BITS)).astype(np.int64))
    return keys >> BITS, keys & (1 << BITS) - 1


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """``weights`` of the features and the ascending ``thresholds`` between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, places: np.ndarray, grades: np.ndarray, penalty: float = 1e-4) -> OrdinalModel:
        """By gradient steps (Adam) on the likelihood of the grades.

        ``rows`` and ``places`` list the features of each document.  Without
        two different grades there is nothing to learn, and every document
        gets the highest grade.
        """
        if len(np.unique(grades)) < 2:
            return cls(np.zeros(1 << BITS, np.float32), np.array([-np.inf]))
        n_grades, n = int(grades.max()) + 1, len(grades)
        below = np.array([(grades < k).mean() for k in range(1, n_grades)]).clip(1e-3, 1 - 1e-3)
        start = np.log(below / (1 - below))
        # The thresholds are the first one and the logarithms of the gaps.
        x = np.concatenate([np.zeros(1 << BITS), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
        mean, square = np.zeros_like(x), np.zeros_like(x)
        for step in range(1, STEPS + 1):
            weights, free = x[: 1 << BITS], x[1 << BITS :]
            gaps = np.exp(free[1:])
            edges = np.concatenate([[-np.inf], free[0] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
            score = np.bincount(rows, weights[places], n)
            upper, lower = _logistic(edges[grades + 1] - score), _logistic(edges[grades] - score)
            chance = np.maximum(upper - lower, 1e-9)
            up, down = upper * (1 - upper) / chance / n, lower * (1 - lower) / chance / n
            slope = np.bincount(places, (up - down)[rows], 1 << BITS) + penalty * weights
            at_edge = np.bincount(grades, down, n_grades)[1:] - np.bincount(grades, up, n_grades)[:-1]
            after = np.cumsum(at_edge[::-1])[::-1]
            gradient = np.concatenate([slope, after[:1], after[1:] * gaps])
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.999 * square + 0.001 * gradient**2
            x -= 0.05 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        free = x[1 << BITS :]
        return cls(x[: 1 << BITS].astype(np.float32), free[0] + np.concatenate([[0], np.cumsum(np.exp(free[1:]))]))

    def at_least(self, texts: list[bytes | None]) -> np.ndarray:
        """For each text, the chance of a grade of 1 or more, 2 or more, and so on."""
        rows, places = features(texts)
        score = np.bincount(rows, self.weights[places], len(texts))
        return _logistic(score[:, None] - self.thresholds)


def fit_grades(rated: DataFrame, limit: int = RATED) -> OrdinalModel:
    """Fit on ``rated`` (doc_id, text, grade from 0 up), on ``limit`` documents
    at most.  Rows without a grade are left out; null texts are empty."""
    chosen = rated.filter("grade is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", HASHED_CHARS):
            rows, found = features(block.column("text").cast(pa.binary()).to_pylist())
            ends = np.searchsorted(rows, np.arange(block.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32()))
            yield pa.RecordBatch.from_arrays([block.column("grade"), lists], ["grade", "places"])

    table = chosen.select(F.col("grade").cast("int"), "text").mapInArrow(places, "grade int, places array<int>").toArrow()
    found = table.column("places").combine_chunks()
    sizes = np.asarray(found.value_lengths())
    return OrdinalModel.fit(np.repeat(np.arange(len(sizes)), sizes), np.asarray(found.flatten()), table.column("grade").to_numpy())


def grade_documents(docs: DataFrame, model: OrdinalModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, expected_grade and top_chance, the
    chance of the highest grade.  Null texts are graded as empty ones."""
    kind = dict(docs.dtypes)[id_col]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", HASHED_CHARS):
            chances = shared.value.at_least(block.column("text").cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(chances.sum(axis=1)), pa.array(chances[:, -1])],
                ["doc_id", "expected_grade", "top_chance"],
            )

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(graded, f"doc_id {kind}, expected_grade double, top_chance double")


def keep_good(docs: DataFrame, model: OrdinalModel, least: float = SELECTED, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose chance of the highest grade is
    ``least`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text_col, HASHED_CHARS):
            chances = shared.value.at_least(block.column(text_col).cast(pa.binary()).to_pylist())
            yield block.filter(pa.array(chances[:, -1] >= least))

    return docs.mapInArrow(kept, docs.schema)
