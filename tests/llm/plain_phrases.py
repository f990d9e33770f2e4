"""Phrase mining one text at a time."""

import re
from collections import Counter


def lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def collocations(docs, least=10, inside=50, top=2000):
    """Rows (lang, rank, phrase, a, l, r, n, score) for (lang, text) pairs."""
    n, f = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    around, found = Counter(), {}
    for p, a in f.items():
        if len(p) == 4 and a >= least:
            for part in ((*p[:1], *p[1:3]), (*p[:1], *p[2:])):
                around[part] = max(around[part], a)
    for p, a in f.items():
        if len(p) > 2 and a >= least and not (around[p] and 100 * around[p] >= inside * a):
            cuts = [(f[p[: k + 1]], f[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1)]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), l, r))
    return [
        (lang, rank, phrase.decode(), -a, l, r, n[lang], -score)
        for lang, rows in found.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)
    ]
