"""The corpus queries against plain-Python versions, over whole tables."""

import os
import re
import zlib
from collections import defaultdict

import duckdb
import pytest

from tests.conftest import dataset
from tests.llm import plain
from tillroll.llm import queries


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request):
    return dataset(request.param)


def stored(data_dir, name, columns):
    return duckdb.sql(f"SELECT {columns} FROM read_parquet('{data_dir}/{name}.parquet')").fetchall()


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def same(df, want, *columns):
    got, want = rows(df, *columns), sorted(map(tuple, want), key=repr)
    assert len(got) == len(want)
    assert [x for x in zip(got, want) if x[0] != x[1]][:3] == []


def test_exact_copies(spark, data_dir):
    same(queries.exact_copies(spark, data_dir), plain.exact_copies(stored(data_dir, "documents", "doc_id, text")))


def test_near_copies(spark, data_dir):
    same(queries.near_copies(spark, data_dir), plain.near_copies(stored(data_dir, "documents", "doc_id, text")))


def test_benchmark_leaks(spark, data_dir):
    items = stored(data_dir, "benchmark", "item_id, text")
    same(queries.benchmark_leaks(spark, data_dir), plain.benchmark_leaks(stored(data_dir, "documents", "doc_id, text"), items))


def test_token_counts(spark, data_dir):
    path = queries.tokenizer_file(queries.WORD_TOKENIZER)
    same(queries.document_token_counts(spark, data_dir), plain.token_counts(stored(data_dir, "documents", "doc_id, text"), path))


def test_packed_documents(spark, data_dir):
    placed = queries.packed_documents(spark, data_dir).cache()
    path = queries.tokenizer_file(queries.WORD_TOKENIZER)
    docs = stored(data_dir, "documents", "doc_id, text")
    same(placed, plain.pieces(docs, path), "doc_id", "piece", "start", "length", "ids_crc32")
    sequences = defaultdict(list)
    for r in placed.collect():
        sequences[r.sequence_id].append((r.offset, r.length))
    total = 0
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 4096
        total += end
    assert len(sequences) <= 1.02 * -(-total // 4096) + 1


def test_token_files(spark, data_dir):
    docs = stored(data_dir, "documents", "doc_id, text")
    path = queries.tokenizer_file(queries.BYTE_TOKENIZER)
    got, want = rows(queries.token_file_contents(spark, data_dir)), list(plain.token_files(docs, path))
    # Rows that repeat an id may stand in any order.
    assert sorted((a, c, d) for a, _, c, d in got) == sorted((a, c, d) for a, _, c, d in want)
    end = 0
    for doc, start, n, _ in sorted(got, key=lambda r: r[1]):
        assert start == end
        end += n
    assert [r[0] for r in sorted(got, key=lambda r: r[1])] == [r[0] for r in want]


def test_document_shards(spark, data_dir):
    got = queries.document_shards(spark, data_dir)
    docs = stored(data_dir, "documents", "doc_id, text")
    want = [(d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in docs]
    same(got, want, "doc_id", "size", "text_crc32")
    slots = defaultdict(list)
    for r in got.collect():
        assert (r.law, r.grown_shard) == ("rows", None)
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_document_grades_follow_the_labels(spark, data_dir):
    got = {r.doc_id: r.selected for r in queries.document_grades(spark, data_dir).collect()}
    labels = [x for x in stored(data_dir, "labels", "doc_id, quality, toxic") if x[0] in got and None not in x]
    right = sum(got[d] == (q == 1 and t == 0) for d, q, t in labels)
    assert right >= 0.95 * len(labels)


def test_pages_have_clean_text(spark, data_dir):
    got = queries.page_main_texts(spark, data_dir).collect()
    assert len(got) == len(stored(data_dir, "pages", "page_id"))
    assert sum(r.n_chars > 0 for r in got) > 0.9 * len(got)
    for r in got:
        assert r.n_chars == len(r.text)
        assert not re.search(r"  |\n\n|^\s|\s$|</?(p|div|script)\b", r.text)


def test_repeated_lines_cover_equal_lines(spark, data_dir):
    got = queries.repeated_lines(spark, data_dir).collect()
    assert len(got) == len(stored(data_dir, "documents", "doc_id"))
    assert all(r.repeated == sorted(set(r.repeated)) for r in got)
    assert any(r.repeated for r in got)
