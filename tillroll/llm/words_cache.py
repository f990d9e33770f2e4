"""Working on texts through their distinct words.

A tokenizer of the byte-pair family never joins characters across the start
of a run of white space.  So a text's tokens are those of its words in order,
and a word that comes again needs no second look.
"""

from __future__ import annotations

import re
from itertools import chain

#: Words remembered in each Python worker, and the length of the longest of them.
REMEMBERED = 400_000
LONGEST = 64

#: Characters that Python and the tokenizers don't both see as white space.
_UNLIKE = "\x1c\x1d\x1e\x1f"
_WITH_SPACE = re.compile(r"\s*\S+|\s+")
#: A space that isn't simply the one before a word.
_OTHER_SPACE = re.compile(r" (?:\s|\Z)")
#: Begins a word that has no single space before it.
_MARK = "\x1c"


def plain_words(text: str) -> list[str]:
    """The words without the white space, for tokenizers that drop it."""
    return text.split()


def lower_words(text: str) -> list[str]:
    """As ``plain_words``, in lower case, for tokenizers that ignore case."""
    # Python writes a capital sigma at a word's end in another way than the
    # tokenizers, and a string in capitals must not turn into a special token.
    return (text if "\u03a3" in text or "<|" in text else text.lower()).split()


def spaced_words(text: str) -> list[str]:
    """The words with the white space before them; ``restored`` and joined they
    are the text.  The space before most words is left out."""
    if not text:
        return []
    if _OTHER_SPACE.search(text):
        return [w[1:] if w[0] == " " else _MARK + w for w in _WITH_SPACE.findall(text)]
    words = text.split(" ")
    words[0] = _MARK + words[0]
    return words


def restored(word: str) -> str:
    return word[1:] if word.startswith(_MARK) else " " + word


class WordTable:
    """What ``look_up`` says about each word, remembered from text to text.

    ``specials`` are strings that the tokenizer treats as tokens of their own.
    Texts that hold one of them, or rare separator characters, are looked up
    whole.
    """

    def __init__(self, look_up, split, specials: list[str]):
        self.look_up, self.split, self.whole = look_up, split, ""
        if split is spaced_words:
            self.look_up, self.whole = lambda words: look_up(list(map(restored, words))), _MARK
        self.unlike = [*specials, *_UNLIKE]
        self.known: dict = {}
        self.long: list[str] = []

    def words(self, texts: list[str]) -> tuple[list[list[str]], dict]:
        """The words of each text, and what is known of them until the next call."""
        known = self.known
        for word in self.long:
            del known[word]
        if len(known) > REMEMBERED:
            known.clear()
        parts = [[self.whole + t] if any(x in t for x in self.unlike) else self.split(t) for t in texts]
        new = list(set(chain.from_iterable(parts)).difference(known))
        known.update(zip(new, self.look_up(new)))
        self.long = [w for w in new if len(w) > LONGEST]
        return parts, known
