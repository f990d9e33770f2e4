"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir), works on what the one before it kept
and returns documents; the last returns the pieces of the packed sequences.

Documents without an id and documents that share one are kept or dropped each by
its own text.  A null text is an empty one.  No documents give no pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tillroll.llm import decontaminate, jaccard_join, ordinal, packing, recipes
from tillroll.llm.queries import WORD_TOKENIZER, rated_documents, table, tokenizer_file
from tillroll.session import written_table


def _without(docs: DataFrame, dropped: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``dropped`` doesn't list.

    Ids may be missing or repeated, so rows are told apart by where they are
    stored: ``dropped`` gets them with a column ``row_key`` and returns those keys,
    which sort like the ids.  The list is stored first: Spark then knows its size
    and moves it, not the texts, where it is small.
    """
    try:
        stored = docs.select("*", "_metadata.file_path", "_metadata.row_index")
    except AnalysisException:  # not read from files
        docs = written_table(docs, "documents")
        stored = docs.select("*", "_metadata.file_path", "_metadata.row_index")
    key = F.struct("doc_id", F.xxhash64("file_path").alias("file"), F.col("row_index").alias("row"))
    keyed = stored.select(*docs.columns, key.alias("row_key"))
    gone = written_table(dropped(keyed).select("row_key"), "dropped")
    return keyed.join(gone, "row_key", "left_anti").select(*docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out toxic and poor documents."""
    return ordinal.keep_good(docs, ordinal.fit_grades(rated_documents(docs, table(spark, data_dir, "labels"))))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents with the same text, that with the largest id."""

    def copies(rows: DataFrame) -> DataFrame:
        found = recipes.exact_duplicates(rows, id_col="row_key")
        return found.filter(~F.col("kept")).withColumnRenamed("doc_id", "row_key")

    return _without(docs, copies)


def distinct_contents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id."""

    def copies(rows: DataFrame) -> DataFrame:
        found = jaccard_join.near_duplicates(rows, id_col="row_key")
        return found.filter("doc_id <> component_id").withColumnRenamed("doc_id", "row_key")

    return _without(docs, copies)


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents with a passage of a benchmark item."""

    def leaks(rows: DataFrame) -> DataFrame:
        found = decontaminate.benchmark_hits(rows, table(spark, data_dir, "benchmark"), id_col="row_key")
        return found.filter("n_hit > 0").withColumnRenamed("doc_id", "row_key")

    return _without(docs, leaks)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each piece and its place in the training sequences."""
    return packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("benchmarks", unseen_by_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents of ``data_dir``, each one's result stored."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
