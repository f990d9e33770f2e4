"""Counting tokens by byte-pair merging without making any.

A word starts as a linked list of its symbols.  A heap holds the adjacent
pairs that the vocabulary can merge, lowest rank first; each merge removes one
symbol and may add two pairs.  The number of tokens is the number of symbols
less the number of merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.arrow_blocks import blocks, texts_of
from tillroll.llm.token_ids import word_splitter
from tillroll.llm.words_cache import WordTable


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left when no adjacent pair can be merged any more."""
    after = list(range(1, len(symbols) + 1))
    before = list(range(-1, len(symbols) - 1))
    end, merges = len(symbols), 0
    heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapify(heap)
    while heap:
        _, i, pair = heappop(heap)
        j = after[i]
        if symbols[i] != pair[0] or j == end or symbols[j] != pair[1]:
            continue  # one side was merged meanwhile
        symbols[i], symbols[j] = pair[0] + pair[1], None
        merges += 1
        k = after[i] = after[j]
        if k < end:
            before[k] = i
            if (new := (symbols[i], symbols[k])) in ranks:
                heappush(heap, (ranks[new], i, new))
        if (h := before[i]) >= 0 and (new := (symbols[h], symbols[i])) in ranks:
            heappush(heap, (ranks[new], h, new))
    return end - merges


class TokenCounter:
    """Counts the tokens of texts by the merges of a tokenizer file.

    The file's own steps normalise a word and split it; special strings in a
    text count as one token each.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            definition = json.load(f)
        model = definition["model"]
        if model["type"] != "BPE" or model.get("unk_token") or model.get("byte_fallback") or model.get("dropout"):
            raise ValueError(f"{path} is no plain byte-pair vocabulary")
        self.steps = Tokenizer.from_file(path)
        self.vocabulary = set(model["vocab"])
        self.suffix = model.get("end_of_word_suffix") or ""
        self.ranks = {tuple(m): i for i, m in enumerate(model["merges"])}
        specials = [t["content"] for t in definition["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, specials)) or r"(?!)")
        self.table = WordTable(self._counts, word_splitter(definition), specials)

    def _piece(self, piece: str) -> int:
        symbols = [*piece[:-1], piece[-1] + self.suffix]
        return merged_length([s for s in symbols if s in self.vocabulary], self.ranks)

    def _counts(self, words: list[str]) -> list[int]:
        normalise = self.steps.normalizer.normalize_str if self.steps.normalizer else str
        split = self.steps.pre_tokenizer.pre_tokenize_str
        out = []
        for word in words:
            between = self.special.split(word)
            pieces = (p for part in between if part for p, _ in split(normalise(part)))
            out.append(len(between) - 1 + sum(map(self._piece, pieces)))
        return out

    def count(self, texts: list[str]) -> list[int]:
        parts, counts = self.table.words(texts)
        return [sum(map(counts.__getitem__, words)) for words in parts]


@cache
def token_counter(path: str) -> TokenCounter:
    """The counter of a tokenizer file, kept for the life of a Python worker."""
    return TokenCounter(path)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_tokens, over_limit.

    Null and empty texts have no bytes and no tokens.  ``tokenizer_path`` must
    be readable on every executor.
    """
    kind = dict(docs.dtypes)[id_col]
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer_path)
        for block in blocks(batches, "text"):
            texts = texts_of(block, "text")
            sizes = pa.array([len(t.encode()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), sizes, pa.array(counter.count(texts), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    counts = texts.mapInArrow(counted, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
