"""Groups of near copies are found without comparing all their members."""

import random

from tillroll.llm import linking
from tillroll.llm.jaccard_join import near_duplicates


def test_copies_of_one_text_are_joined_through_it(spark, monkeypatch):
    rng = random.Random(3)
    # Made-up words.  Each copy has another passage changed, so that it resembles the
    # first text but hardly any other copy.
    words = [f"w{k}" for k in range(400)]
    copies = []
    for k in range(120):
        at = 3 * k
        copies.append(words[:at] + [f"x{rng.random()}" for _ in range(40)] + words[at + 40 :])
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate([words, *copies])], "doc_id long, text string")
    compared = []

    def counted(postings, comparable, find=linking._all_partners):
        pairs = find(postings, comparable)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(linking, "_all_partners", counted)
    assert {r.component_id for r in near_duplicates(docs).collect()} == {0}
    assert compared == [0]
