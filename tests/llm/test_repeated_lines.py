"""Repeated lines against edit distances of all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm import fuzzy_lines
from tillroll.llm.fuzzy_lines import LONGEST, lines, normalised, repeated_lines


def changed(rng, line, kind):
    """``line`` with up to a tenth of its characters changed: in one word, or anywhere."""
    edits = len(line) // 10
    if kind == "word":
        at = rng.randrange(len(line) - edits + 1)
        return line[:at] + "".join(rng.choice("qxz") for _ in range(edits)) + line[at + edits :]
    letters = list(line)
    for at in rng.sample(range(len(letters)), edits):
        letters[at] = rng.choice(["", "q", "x"])
    return "".join(letters)


def share_found(spark, kind):
    """Of the lines with an earlier one within a tenth of edits, how many are found; none else may be."""
    rng = random.Random(7)
    # Made-up words and lines; the copies are damaged on purpose.
    words = ["".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(1, 9))) for _ in range(2000)]
    lines = [" ".join(rng.choice(words) for _ in range(rng.randint(2, 60))) for _ in range(400)]
    lines = [line for line in lines if len(line) >= 10]
    docs = spark.createDataFrame(list(enumerate(lines + [changed(rng, line, kind) for line in lines])), "doc_id long, text string")
    x = docs.select(F.col("doc_id").alias("a"), normalised(F.col("text")).alias("x")).repartition(8)
    y = docs.select(F.col("doc_id").alias("b"), normalised(F.col("text")).alias("y"))
    allowed = F.expr("cast(greatest(length(x), length(y)) div 10 as int)")
    similar = x.crossJoin(F.broadcast(y)).filter("a < b").filter(F.call_function("levenshtein", F.col("x"), F.col("y"), allowed) >= 0)
    want = {r.b for r in similar.select("b").distinct().collect()}
    got = {r.doc_id for r in repeated_lines(docs).collect() if r.repeated}
    assert len(want) > 300 and got <= want
    return len(got) / len(want)


def test_lines_changed_in_one_place_are_all_found(spark):
    assert share_found(spark, "word") == 1


def test_lines_changed_all_over_are_mostly_found(spark):
    found = share_found(spark, "letters")
    print(f"found {found:.3f}")
    assert found >= 0.8


def test_all_punctuation_and_digits_count_alike(spark):
    same = ["“it’s” – 12… so", "\"it's\" - 34... so", "「it＇s」 — ١٢。so"]
    every = [f"a{chr(i)}b" for i in range(256)]
    rows = spark.createDataFrame(list(enumerate(same + every + [f"{x} \u4e00" for x in every])), "i int, line string")
    got = [r.n for r in rows.orderBy("i").select(normalised(F.col("line")).alias("n")).collect()]
    assert got[:3] == ["it s 00 so"] * 3
    # A letter beyond Latin-1 changes nothing about the rest of its line.
    assert [f"{x} \u4e00" for x in got[3:259]] == got[259:]


@pytest.mark.parametrize("end", [". ", " "])
def test_long_lines_align_again_after_a_change(spark, end):
    rng = random.Random(3)
    # Made-up sentences.
    word = lambda: "".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 9)))
    sentences = [" ".join(word() for _ in range(rng.randint(5, 20))) for _ in range(200)]
    texts = [end.join(sentences), end.join([*sentences[:2], "one more sentence stands here", *sentences[2:]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in docs.select("text", lines(F.col("text")).alias("pieces")).collect():
        assert "".join(r.pieces) == r.text and max(map(len, r.pieces)) <= LONGEST
    first, second = repeated_lines(docs).orderBy("doc_id").collect()
    assert first.repeated == [] and len(second.repeated) >= 0.8 * second.n_lines


def test_texts_are_normalised_once(spark, monkeypatch):
    plans, write = [], fuzzy_lines.written_table

    def noted(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(fuzzy_lines, "written_table", noted)
    docs = spark.createDataFrame([(1, "one line of made-up text\nand another"), (2, "one line of made-up test")], "doc_id long, text string")
    assert [r.repeated for r in repeated_lines(docs).orderBy("doc_id").collect()] == [[], [0]]
    assert sum(r"\p{L}\p{M}\p{N}" in p for p in plans) == 1
