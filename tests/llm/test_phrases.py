"""Phrase mining against counting one text at a time."""

import pytest

from tests.conftest import assert_same_rows, dataset
from tests.llm import plain_phrases
from tillroll.llm import phrases

# Made-up texts: repeated phrases, all kinds of breaks and spaces, odd rows.
TEXTS = [
    *[(i, "Red  Wine\tglass, red wine. GLASS red wine", "en") for i in range(12)],
    *[(7, "rotwein glas; rotwein glas\nrotwein É É É", "de") for _ in range(11)],  # one id, many rows
    *[(None, "no language here no language here", None) for _ in range(10)],
    (50, None, "en"), (51, "", "en"), (52, " \t.,", "fr"), (53, "einmal", "de"), (54, "x " * 50_000, "en"),
]


def docs(spark, rows):
    return spark.createDataFrame([(*r, "n") for r in rows], "doc_id long, text string, lang string, phrase string")


@pytest.mark.parametrize("bits", [64, 10], ids=["whole hashes", "hashes that collide"])
def test_made_up_texts(spark, bits):
    got = phrases.collocations(phrases.frequent_phrases(docs(spark, TEXTS).repartition(4), bits=bits))
    want = plain_phrases.collocations([(lang, text) for _, text, lang in TEXTS])
    assert {r[0] for r in want} == {"en", "de", "und"}
    assert_same_rows(got.collect(), want)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_documents(spark, data):
    table = spark.read.parquet(f"{dataset(data)}/documents.parquet")
    got = phrases.collocations(phrases.frequent_phrases(table))
    assert_same_rows(got.collect(), plain_phrases.collocations([(r.lang, r.text) for r in table.collect()]))


def test_the_first_of_many(spark):
    found = phrases.frequent_phrases(docs(spark, TEXTS))
    want = plain_phrases.collocations([(lang, text) for _, text, lang in TEXTS], top=2)
    assert_same_rows(phrases.collocations(found, top=2).collect(), want)


def test_no_texts(spark):
    assert phrases.collocations(phrases.frequent_phrases(docs(spark, TEXTS[:0]))).collect() == []
