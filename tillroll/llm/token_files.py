"""Token-id files with byte planes.

A file table has one row per chunk: whole documents in a row, at least
``CHUNK_IDS`` ids unless the table's range of documents ends.  The ids of a
chunk are cut into blocks of ``BLOCK_IDS``; of each block, the lowest bytes of
all ids come first, then the second bytes, and so on, and each of these planes
is compressed with zstandard.  High bytes hardly vary, so their planes shrink
to almost nothing.  Beside the planes a chunk keeps its index: documents,
their first ids and lengths.

The table is stored as Parquet, whose writer makes a lost task's output vanish
and whose statistics let a reader fetch the chunks of some documents only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.llm.arrow_blocks import blocks, texts_of
from tillroll.llm.token_ids import token_ids

BLOCK_IDS = 65_536
CHUNK_IDS = 1_048_576


def to_planes(ids: bytes, block_ids: int = BLOCK_IDS) -> list[list[bytes]]:
    """The four compressed byte planes of each block of little-endian 32-bit ids."""
    pack = zstandard.ZstdCompressor(level=1).compress
    rows = np.frombuffer(ids, np.uint8).reshape(-1, 4)
    return [
        [pack(np.ascontiguousarray(rows[i : i + block_ids, k]).tobytes()) for k in range(4)]
        for i in range(0, len(rows), block_ids)
    ]


def from_planes(planes: list[list[bytes]]) -> bytes:
    """The ids that ``to_planes`` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    return b"".join(
        np.stack([np.frombuffer(unpack(p), np.uint8) for p in block], axis=1).tobytes() for block in planes
    )


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write the token ids of ``docs``, each document ended by ``end_id``, in
    ascending order of id to the new folder ``path``.

    Null texts are empty.  Documents without an id come first; those that
    share one stand next to each other.
    """
    kind = dict(docs.dtypes)[id_col]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("part", F.spark_partition_id())
    )
    end = np.array([end_id], "<u4").tobytes()

    def chunk(part: int, start: int, held: list, doc_type: pa.DataType) -> pa.RecordBatch:
        ids = b"".join(x for _, x in held)
        values = [[part], [start], [len(ids) // 4], [[d for d, _ in held]], [[len(x) // 4 for _, x in held]]]
        types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(doc_type), pa.list_(pa.int64())]
        arrays = [pa.array(v, t) for v, t in zip(values, types)]
        arrays.append(pa.array([to_planes(ids)], pa.list_(pa.list_(pa.binary()))))
        return pa.RecordBatch.from_arrays(arrays, ["part", "start", "n_ids", "doc_ids", "lengths", "planes"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held, size, start, part, doc_type = token_ids(tokenizer_path), [], 0, 0, 0, None
        for block in blocks(batches, "text"):
            part, doc_type = block.column("part")[0].as_py(), block.schema.field("doc_id").type
            for doc, ids in zip(block.column("doc_id").to_pylist(), encoder.encode(texts_of(block, "text"))):
                held.append((doc, ids + end))
                size += len(ids) // 4 + 1
                if size >= CHUNK_IDS:
                    yield chunk(part, start, held, doc_type)
                    held, size, start = [], 0, start + size
        if held:
            yield chunk(part, start, held, doc_type)

    table = ordered.mapInArrow(
        encoded,
        f"part int, start long, n_ids long, doc_ids array<{kind}>, lengths array<long>, planes array<array<binary>>",
    )
    table.write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents
    before it), n_tokens, ids (little-endian unsigned 32-bit)."""
    chunks = spark.read.parquet(path)
    kind = chunks.schema["doc_ids"].dataType.elementType.simpleString()
    # One row for each part of the files, so one task can add them up.
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    placed = chunks.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, docs, lengths, planes = (batch.column(i)[row] for i in range(4))
                ids, lengths = from_planes(planes.as_py()), lengths.as_py()
                ends = np.cumsum([0, *lengths])
                yield pa.RecordBatch.from_arrays(
                    [
                        docs.values,
                        pa.array(start.as_py() + ends[:-1], pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return placed.select("start", "doc_ids", "lengths", "planes").mapInArrow(
        documents, f"doc_id {kind}, start long, n_tokens long, ids binary"
    )
