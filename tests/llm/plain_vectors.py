"""Plain versions of the vector operators, one vector at a time."""

import math

import numpy as np


def usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def codes(vectors, entries=256, rounds=4):
    """{id: (code, error)} and the codebooks for {id: vector}, all in whole numbers."""
    x = {i: np.floor(np.array(v, float) * 1024).astype(np.int64).reshape(4, -1) for i, v in vectors.items() if usable(v)}
    books = np.array([x[i] for i in sorted(x)[:entries]]).swapaxes(0, 1)
    for turn in range(rounds + 1):
        found = {i: [((books[p] - v[p]) ** 2).sum(1) for p in range(4)] for i, v in x.items()}
        best = {i: [int(np.argmin(d)) for d in found[i]] for i in x}
        if turn == rounds:
            return {i: (bytes(best[i]), int(sum(d.min() for d in found[i]))) for i in x}, books
        new = books.copy()
        for p in range(4):
            for e in range(books.shape[1]):
                parts = [x[i][p] for i in x if best[i][p] == e]
                if parts:
                    new[p, e] = np.sum(parts, 0) // len(parts)
        books = new


def neighbours(vectors, queries, count=5):
    """{(query, rank): (id, cosine)} by comparing everything."""
    x = {i: np.array(v, float) for i, v in vectors.items() if usable(v) and any(v)}
    found = {}
    for q in queries & x.keys():
        scores = sorted((-float((x[q] * v).sum() / (np.sqrt((x[q] ** 2).sum()) * np.sqrt((v**2).sum()))), i) for i, v in x.items() if i != q)
        found |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(scores[:count], 1)}
    return found
