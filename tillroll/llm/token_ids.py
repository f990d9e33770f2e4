"""Token ids of texts by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from tillroll.llm.words_cache import WordTable, lower_words, plain_words, spaced_words

#: Words in one call of the tokenizer.
_CALL = 20_000
#: Pieces of words remembered in each Python worker.
_PIECES = 200_000

#: Western letters, and marks without the apostrophe, which may begin a piece.
_L, _M = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff", r"!-&(-/:-@\[-`{-~"
#: Words that every tokenizer here cuts into runs of letters, of marks, and line breaks.
_SIMPLE = re.compile(rf" ?[{_L}]+[{_M}]*(?:\n[{_L}]+[{_M}]*)?")
_RUN = re.compile(rf" ?[{_L}]+")
_PIECE = re.compile(rf" ?[{_L}]+|[{_M}]+|\n")

#: Byte-level vocabularies write printable bytes as themselves and the others as
#: the letters from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate(sorted({*range(0x100)} - _PRINTABLE))}


def word_splitter(definition: dict) -> Callable[[str], list[str]]:
    """How texts may be cut into words before this tokenizer sees them."""
    steps = definition["pre_tokenizer"] or {}
    drops_space = any(
        s["type"] == "Split" and s["behavior"] == "Removed" and s["invert"] for s in steps.get("pretokenizers", [steps])
    )
    steps = definition["normalizer"] or {}
    ignores_case = any(s["type"] == "Lowercase" for s in steps.get("normalizers", [steps]) if s)
    return (lower_words if ignores_case else plain_words) if drops_space else spaced_words


class TokenIds:
    """Encodes texts to their ids as little-endian unsigned 32-bit integers,
    without the begin and end tokens that a model may want."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            definition = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = [t["content"] for t in definition["added_tokens"]]
        split = word_splitter(definition)
        self.ignores_case = split is lower_words
        self.table = WordTable(self._ids, split, self.specials)
        self.merges = self.tokenizer.model
        self.pieces: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        """The ids of a piece that the tokenizer doesn't cut further."""
        letters = piece.lower() if self.ignores_case else piece
        if letters.isascii():
            letters = letters.replace(" ", "\u0120").replace("\n", "\u010a")
        else:
            letters = letters.encode().decode("latin-1").translate(_BYTE_LETTERS)
        found = self.merges.tokenize(letters)
        if len(found) == 1:
            return found[0].id.to_bytes(4, "little")
        return array("I", [t.id for t in found]).tobytes()

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word.  Pieces of simple words go straight to the
        tokenizer's merges, which takes less than half the time."""
        if len(self.pieces) > _PIECES:
            self.pieces.clear()
        known, out, others = self.pieces, [], []
        for word in words:
            if _RUN.fullmatch(word):
                # Words are remembered elsewhere, so that only parts of other words are here.
                out.append(known.get(word) or self._piece(word))
            elif _SIMPLE.fullmatch(word):
                ids = b""
                for piece in _PIECE.findall(word):
                    own = known.get(piece)
                    if own is None:
                        own = known[piece] = self._piece(piece)
                    ids += own
                out.append(ids)
            else:
                others.append(len(out))
                out.append(b"")
        for i, ids in zip(others, self._whole_ids([words[i] for i in others])):
            out[i] = ids
        return out

    def _whole_ids(self, words: list[str]) -> list[bytes]:
        out = []
        for i in range(0, len(words), _CALL):
            call = words[i : i + _CALL]
            if any(s in w for w in call for s in self.specials):
                found = self.tokenizer.encode_batch(call, add_special_tokens=False)
                out += [np.array(e.ids, "<u4").tobytes() for e in found]
                continue
            found = self.tokenizer.encode(call, is_pretokenized=True, add_special_tokens=False)
            counts = np.bincount(np.array(found.word_ids, np.int64), minlength=len(call))
            ids, ends = np.array(found.ids, "<u4").tobytes(), (4 * counts.cumsum()).tolist()
            out += [ids[a:b] for a, b in zip([0, *ends], ends)]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        parts, ids = self.table.words(texts)
        return [b"".join(map(ids.__getitem__, words)) for words in parts]


@cache
def token_ids(path: str) -> TokenIds:
    """The encoder of a tokenizer file, kept for the life of a Python worker."""
    return TokenIds(path)
