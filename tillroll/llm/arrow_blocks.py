"""Going through Arrow batches of texts in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: Characters of text worked on at once; a single longer text is a block of its own.
BLOCK_CHARS = 4 << 20
#: The same where words are hashed, which takes some fifty times the text's size.
HASHED_CHARS = 1 << 20


def blocks(batches: Iterator[pa.RecordBatch], text_col: str, limit: int = BLOCK_CHARS) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of each piece stay under ``limit`` bytes."""
    for batch in batches:
        sizes = batch.column(text_col).cast(pa.large_string()).cast(pa.large_binary())
        sizes = pc.fill_null(pc.binary_length(sizes), 0).to_pylist()
        first = total = 0
        for i, size in enumerate(sizes):
            if total and total + size > limit:
                yield batch.slice(first, i - first)
                first, total = i, 0
            total += size
        if first < len(sizes):
            yield batch.slice(first)


def texts_of(batch: pa.RecordBatch, text_col: str) -> list[str]:
    """The texts of a batch; null counts as empty."""
    return [t or "" for t in batch.column(text_col).to_pylist()]
