"""The corpus operators applied to the tables of a dataset folder.

Every function takes (spark, data_dir) and works on the whole table.
Tokenizer files are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    curve,
    decontaminate,
    fuzzy_lines,
    hamming_index,
    jaccard_join,
    main_text,
    ordinal,
    packing,
    phrases,
    recipes,
    token_counts,
    token_files,
    vector_codes,
)
from tillroll.session import checkpoint_root, written_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of equal row counts along a Hilbert curve through source,
    language and size, so that a filter on any of them reads few files."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = curve.curve_shards(docs, ["source", "lang", "size"], ["doc_id", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which of the documents with the same text stays."""
    return recipes.exact_duplicates(table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether it is longer than 2,048."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4,096 tokens."""
    docs = table(spark, data_dir, "documents")
    pieces = packing.tokenized_pieces(docs, tokenizer_file(WORD_TOKENIZER))
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    placed = packing.pack(written_table(digests, "pieces"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents to token-id files and lists what they then hold."""
    path = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(table(spark, data_dir, "documents"), path, tokenizer_file(BYTE_TOKENIZER))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each page."""
    return main_text.main_texts(table(spark, data_dir, "pages"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return jaccard_join.near_duplicates(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    hits = decontaminate.benchmark_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def rated_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with a rating: 0 toxic, 1 poor, 2 good.

    As many as the model takes, so that the labels can go to the documents.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    rated = labels.select("doc_id", grade.alias("grade")).dropna()
    rated = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(ordinal.RATED)
    return docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id")


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of each document, and whether it is good enough to train on."""
    docs = table(spark, data_dir, "documents")
    model = ordinal.fit_grades(rated_documents(docs, table(spark, data_dir, "labels")))
    graded = ordinal.grade_documents(docs, model)
    return graded.withColumn("selected", F.col("top_chance") >= ordinal.SELECTED)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of each document that repeat, nearly, a line elsewhere."""
    return fuzzy_lines.repeated_lines(table(spark, data_dir, "documents"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with the error of each and of its label."""
    codes, books = vector_codes.vector_codes(table(spark, data_dir, "embeddings"), keep=("label",))
    digest = hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    found = phrases.collocations(phrases.frequent_phrases(table(spark, data_dir, "documents")))
    return found.withColumn("rank", F.col("rank").cast("long"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings for each one in fifty."""
    embeddings = table(spark, data_dir, "embeddings")
    found = hamming_index.nearest_neighbours(embeddings, F.col("vec_id") % 50 == 0)
    return found.withColumnRenamed("id", "vec_id")
