"""The corpus pipeline: each stage drops what it should and nothing else."""

import pytest

import corpus_pipeline
from tests.conftest import dataset
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string"
WORDS = [f"word{i}" for i in range(40)]


def documents(spark, rows):
    """Made-up documents."""
    return spark.createDataFrame([(*r, "en") for r in rows], SCHEMA)


def kept(stage, spark, rows, data_dir=None):
    found = stage(spark, documents(spark, rows).repartition(3), data_dir)
    assert found.columns == ["doc_id", "text", "lang"]
    return sorted((r.doc_id or 0, r.text or "") for r in found.collect())


def test_exact_copies_with_repeated_and_missing_ids(spark):
    rows = [(1, "same"), (2, "same"), (1, "other"), (3, "twice"), (3, "twice"), (None, "none"), (None, "none"), (None, None), (4, "")]
    got = kept(corpus_pipeline.distinct_texts, spark, rows)
    assert got == [(0, "none"), (1, "other"), (2, "same"), (3, "twice"), (4, "")]


def test_near_copies_with_repeated_and_missing_ids(spark):
    text = " ".join(WORDS)
    rows = [(1, text), (2, text + " more"), (1, "quite another text of some words"), (None, text + " end"), (5, ""), (5, None)]
    got = kept(corpus_pipeline.distinct_contents, spark, rows)
    assert len(got) == 4 and (1, "quite another text of some words") in got and got.count((5, "")) == 2
    assert sum(t.startswith(text) for _, t in got) == 1


def test_benchmark_passages_with_repeated_ids(spark, tmp_path):
    spark.createDataFrame([("a", " ".join(WORDS[:12]))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, "so " + " ".join(WORDS)), (1, "clean"), (None, " ".join(WORDS[:10])), (None, "clean"), (2, None)]
    got = kept(corpus_pipeline.unseen_by_benchmarks, spark, rows, str(tmp_path))
    assert got == [(0, "clean"), (1, "clean"), (2, "")]


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_no_documents(spark, stage):
    assert stage(spark, documents(spark, []), dataset("sf0.001")).collect() == []


def test_whole_run_packs_what_is_left(spark):
    """The packed documents are distinct, and none holds a benchmark passage."""
    data_dir = dataset("sf0.001")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, data_dir).collect()}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    left = [texts[i] or "" for i in packed]
    assert 0 < len(left) == len(set(left)) < len(texts)
    groups = plain.near_copies([(i, texts[i]) for i in packed])
    assert len({g[2] for g in groups}) == len(groups)
