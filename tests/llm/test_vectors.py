"""Vector codes and neighbours against plain versions."""

import numpy as np
import pytest

from tests.conftest import dataset
from tests.llm import plain_vectors
from tillroll.llm import hamming_index, vector_codes
from tillroll.llm.queries import embedding_codes

SCHEMA = "vec_id long, embedding array<float>, label int, x string, code string"


def vectors(spark, rows):
    """Made-up vectors; the last two columns have names that the operators use too."""
    return spark.createDataFrame([(i, v, None, "x", "c") for i, v in rows], SCHEMA)


def random_rows(n, width, seed=1):
    rng = np.random.default_rng(seed)
    return [(i, [float(x) for x in np.float32(rng.normal(size=width))]) for i in range(n)]


ODD = [(900, None), (901, []), (902, [1.0, None] * 4), (903, [float("nan")] * 8), (904, [float("inf")] * 8)]


@pytest.mark.parametrize("entries", [1, 3, 16])
def test_codes_match_plain_version(spark, entries):
    rows = random_rows(300, 8)
    rows += [(300 + i, v) for i, v in rows[:40]] + [(400, [0.0] * 8), (401, [0.0] * 8)]  # ties
    got, books = vector_codes.vector_codes(vectors(spark, rows + ODD).repartition(5), entries=entries)
    want, want_books = plain_vectors.codes(dict(rows), entries)
    assert {r.vec_id: (bytes(r.code), r.error) for r in got.collect()} == want
    assert (books == want_books).all()


def test_label_errors_add_up(spark):
    got = embedding_codes(spark, dataset("odd")).toPandas()
    labels = spark.read.parquet(f"{dataset('odd')}/embeddings.parquet").select("vec_id", "label").toPandas()
    both = got.merge(labels, on="vec_id")
    assert len(both) == len(got)
    totals = both.groupby("label", dropna=False)["error"].transform("sum")
    assert (both["label_error"] == totals).all()


def test_no_vectors_no_codes(spark):
    assert vector_codes.vector_codes(vectors(spark, ODD))[0].collect() == []
    assert hamming_index.nearest_neighbours(vectors(spark, ODD), hamming_index.F.lit(True)).collect() == []


def found_neighbours(table, **options):
    found = hamming_index.nearest_neighbours(table, hamming_index.F.expr("vec_id % 10 = 0"), **options)
    return {(r.query_id, r["rank"]): (r.id, r.score) for r in found.collect()}


def test_neighbours_of_copies_and_of_few_rows(spark):
    """Copies tie and go by id; with few rows all are found, whatever their codes."""
    copies = [(i, [1.0, 2.0, 3.0, 4.0]) for i in range(30)]
    few = [(40, [-1.0, 0.0, 0.0, 0.0]), (41, [1.0, 0.0, 0.0, 0.0]), (42, [0.0, 0.0, 0.0, 0.0])]
    for rows in (copies + few, few):
        got = found_neighbours(vectors(spark, rows + [(i, v) for i, v in ODD if i != 900]).repartition(3))
        want = plain_vectors.neighbours(dict(rows), {i for i, _ in rows if i % 10 == 0})
        assert got.keys() == want.keys()
        assert [got[k][0] for k in sorted(got)] == [want[k][0] for k in sorted(want)]


def test_nine_in_ten_neighbours_are_found(spark):
    table = spark.read.parquet(f"{dataset('sf0.1')}/embeddings.parquet")
    rows = {r.vec_id: r.embedding for r in table.collect()}
    got = found_neighbours(table)
    want = plain_vectors.neighbours(rows, {i for i in rows if i % 10 == 0})
    assert got.keys() == want.keys()
    right = {(q, v) for (q, _), (v, _) in got.items()} & {(q, v) for (q, _), (v, _) in want.items()}
    assert len(right) >= 0.9 * len(want)


def test_index_retrieves_every_code_within_the_radius():
    codes = np.random.default_rng(2).integers(0, 2**63, 400).astype(np.uint64)
    codes[1::2] = codes[::2] ^ np.uint64(0b1011)  # neighbours three bits apart
    for radius in (0, 3, 7, 30, 64):
        apart = np.array([[bin(int(a) ^ int(b)).count("1") for b in codes] for a in codes])
        assert (hamming_index.BlockIndex(codes).within(codes, radius) == (apart <= radius)).all()
