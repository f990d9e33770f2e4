"""Empty tables, and columns named like those that the operators make."""

import pytest
from pyspark.sql import functions as F

from tillroll.llm import decontaminate, jaccard_join, main_text, packing, recipes, token_counts
from tillroll.llm.queries import WORD_TOKENIZER, tokenizer_file

PATH = tokenizer_file(WORD_TOKENIZER)
OPERATORS = {
    "exact copies": recipes.exact_duplicates,
    "near copies": jaccard_join.near_duplicates,
    "token counts": lambda docs: token_counts.count_tokens(docs, PATH),
    "packing": lambda docs: packing.pack_documents(docs, PATH),
    "benchmark": lambda docs: decontaminate.benchmark_hits(docs, docs, item_col="doc_id"),
    "main text": lambda docs: main_text.main_texts(docs, "doc_id", "url", "text"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_and_clashing_columns(spark, name):
    rows = spark.createDataFrame([(1, "one two", "u"), (2, None, None), (2, "", "u")], "doc_id long, text string, url string")
    docs = rows.withColumns({c: F.lit("x") for c in ("node", "n", "kept", "length", "ids", "host", "recipe", "items", "task")})
    assert OPERATORS[name](docs).count() == 3
    assert OPERATORS[name](docs.limit(0)).count() == 0
