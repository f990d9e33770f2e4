"""Plain-Python versions of the corpus queries, for comparison."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def crc_of_ids(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def exact_copies(docs):
    groups = defaultdict(list)
    for doc, text in docs:
        groups[text or ""].append(doc)
    for doc, text in docs:
        group = groups[text or ""]
        keep = max((d for d in group if d is not None), default=None)
        sha = hashlib.sha256((text or "").encode()).hexdigest()
        yield doc, keep, len(group), keep is None or doc == keep, sha


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def near_copies(docs):
    """(doc, shingles, component) by comparing all pairs that share a shingle."""
    sets = [shingles(t) for _, t in docs]
    parent = list(range(len(docs)))

    def root(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    holders = defaultdict(list)
    for i, s in enumerate(sets):
        for x in s:
            holders[x].append(i)
    shared = Counter((a, b) for h in holders.values() for k, b in enumerate(h) for a in h[:k])
    for (a, b), n in shared.items():
        if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n):
            parent[root(b)] = root(a)
    least = {}
    for i, (doc, _) in enumerate(docs):
        least[root(i)] = min(least.get(root(i), doc), doc)
    return [(doc, len(sets[i]), least[root(i)]) for i, (doc, _) in enumerate(docs)]


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def benchmark_leaks(docs, items, window=10):
    owners = defaultdict(set)
    for item, text in items:
        words = words_of(text)
        for i in range(max(len(words) - window, 0) + 1 if words else 0):
            owners[tuple(words[i : i + window])].add(item)
    sizes = {len(w) for w in owners}
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if (own := owners.get(tuple(words[i : i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= own
        found = sorted(str(x) for x in found if x is not None)
        yield doc, len(words), len(hit), len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), bool(hit)


def token_counts(docs, path):
    tokenizer = Tokenizer.from_file(path)
    for doc, text in docs:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        yield doc, len((text or "").encode()), n, n > 2048


def pieces(docs, path, capacity=4096, end_id=1):
    tokenizer = Tokenizer.from_file(path)
    for doc, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for k, i in enumerate(range(0, len(ids), capacity)):
            yield doc, k, i, len(ids[i : i + capacity]), crc_of_ids(ids[i : i + capacity])


def token_files(docs, path, end_id=0):
    tokenizer, start = Tokenizer.from_file(path), 0
    for doc, text in sorted(docs, key=lambda d: d[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc, start, len(ids), crc_of_ids(ids)
        start += len(ids)
