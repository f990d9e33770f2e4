"""Exact duplicates by content-defined chunk recipes.

A text is cut after the first sentence or line end past ``MIN_CHUNK``
characters, so where it is cut depends on its content and not on offsets.
Every distinct chunk is moved once, to check that its 64-bit identifier stands
for one content only.  Texts are then compared by their ordered lists of
identifiers, which are about a hundredth of their length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import written_table

MIN_CHUNK = 512
MAX_CHUNK = 8192

#: Lazily up to a sentence or line end, else (none in reach, or the tail) as much as allowed.
_CHUNK = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?(?<=[.!?\n])(?=\s)|.{{1,{MAX_CHUNK}}}"


def chunks(text: Column) -> Column:
    """The text cut into content-defined chunks; joined again they are the text."""
    return F.regexp_extract_all(text, F.lit(_CHUNK), F.lit(0))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    identifier: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical; null counts as empty.  The row
    with the largest id of each group stays.  Rows that repeat an id are the
    same document and share its fate; a group without any id has a null
    keep_id and all of its rows stay.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    recipes = written_table(
        texts.select(
            "doc_id",
            F.sha2("text", 256).alias("text_sha256"),
            F.transform(chunks(F.col("text")), lambda c: identifier(c)).alias("recipe"),
        ),
        "recipes",
    )
    distinct_chunks = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).select(
        identifier(F.col("chunk")).alias("id"), "chunk"
    ).distinct()
    ambiguous = written_table(
        distinct_chunks.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("id"), "ambiguous"
    )
    # Texts with an identifier that several chunks share are compared whole.
    whole = F.lit("")
    if not ambiguous.isEmpty():
        unsure = recipes.select("doc_id", F.explode("recipe").alias("id")).join(ambiguous, "id", "left_semi")
        unsure = texts.join(unsure.select("doc_id").distinct(), "doc_id", "left_semi").select(
            "doc_id", F.sha2("text", 256).alias("text_sha256"), F.col("text").alias("whole")
        )
        recipes = recipes.join(unsure.distinct(), ["doc_id", "text_sha256"], "left")
        whole = F.coalesce(F.col("whole"), F.lit(""))
    recipes = recipes.withColumn("whole", whole)
    groups = recipes.groupBy("recipe", "whole").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    return recipes.join(groups, ["recipe", "whole"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )
