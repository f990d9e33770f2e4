"""Token ids and counts by remembered words, on texts made up for the test."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillroll.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_file
from tillroll.llm.token_counts import token_counter
from tillroll.llm.token_files import from_planes, to_planes
from tillroll.llm.token_ids import token_ids

PIECES = [" ", "  ", "\n", "\t", " \n", "\r\n", " ", "　", "\x1c", "word", "Word.", "$$$", "\n", "Éä", "ß", "Don't", "it's", "ΣΑΣ", "İ", "é", "é", "12", "...", "日本", "😀", "<|endoftext|>", "<|ENDOFTEXT|>"]
texts = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_ids_and_counts_are_those_of_the_library(name):
    path = tokenizer_file(name)
    library = Tokenizer.from_file(path)

    @settings(max_examples=1500, deadline=None)
    @given(texts)
    def compare(text):
        want = library.encode(text, add_special_tokens=False).ids
        got = token_ids(path).encode([text])[0]
        assert [int.from_bytes(got[i : i + 4], "little") for i in range(0, len(got), 4)] == want
        assert token_counter(path).count([text]) == [len(want)]

    compare()


@given(st.lists(st.integers(0, 2**32 - 1), max_size=50))
def test_planes_round_trip(ids):
    data = b"".join(i.to_bytes(4, "little") for i in ids)
    assert from_planes(to_planes(data, block_ids=7)) == data
