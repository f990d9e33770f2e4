"""Phrases whose words stand together more often than chance, in each language.

Every run of one to three words is hashed, with polynomials over the words'
hashes, and only hashes are counted.  Each comes with a pointer to one place where
it occurs, and phrases are read from the texts there if they turn out to be
frequent.  A run's hash also carries a second one.  Where that differs between
occurrences, different phrases share the hash, and they are counted again by text.

Tasks count what they see first and send the hashes on in packed ranges, so a
phrase that fills half of the texts costs no more than one that a task sees once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.llm.arrow_blocks import HASHED_CHARS, blocks
from tillroll.llm.word_arrays import Words, byte_set, mix, runs
from tillroll.session import written_table

LONGEST, FREQUENT, INSIDE, TOP = 3, 10, 50, 2000
#: Where a phrase can't go on, and what separates its words.
BREAKS = ".,;:!?\n\x0b\x0c\r"
_BREAK, _WORD = ~byte_set(BREAKS), byte_set(BREAKS + " \t")

#: Hashes that a task counts before it sends them on, and bytes of text for each
#: range of hashes.
HELD, RANGE = 1_000_000, 4 << 20
#: The last two bits of a hash tell how many words it stands for; 0 is for the
#: language, counted once a word.
_SIZE = np.uint64(3)
_FIELDS = {"hash": np.uint64, "n": np.int64, "doc": np.int64, "at": np.int32, "second": np.uint16}


def _merged(found: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """One entry per hash in ascending order: the sum of ``n`` and one place.
    ``second`` becomes 0 where it isn't always the same."""
    order = np.argsort(found["hash"], kind="stable")
    found = {name: values[order] for name, values in found.items()}
    first = np.flatnonzero(np.diff(found["hash"], prepend=~found["hash"][:1]))
    out = {name: values[first] for name, values in found.items()}
    if len(first):
        out["n"] = np.add.reduceat(found["n"], first)
        low, high = (f.reduceat(found["second"], first) for f in (np.minimum, np.maximum))
        out["second"] = np.where(low == high, low, 0).astype(np.uint16)
    return out


def _hashed(texts: list[bytes], langs: list[str], longest: int, bits: int) -> Iterator[dict[str, np.ndarray]]:
    """The runs of words in ``texts``; ``doc`` counts the texts from 0."""
    words = Words(texts, _WORD)
    data = np.concatenate([[0], np.cumsum(_BREAK[np.frombuffer(b"\n".join(texts), np.uint8)], dtype=np.int32)])
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])[words.texts]
    before, after = data[words.starts + begins], data[words.ends + begins]
    language = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()) for lang in set(langs)}
    language = np.array([language[lang] for lang in langs], np.uint64)[words.texts]
    mask = np.uint64((1 << 64) - (1 << 64 - bits)) & ~_SIZE
    other = mix(words.hashes ^ np.uint64(0x5851F42D4C957F2D))
    for size in range(longest + 1):
        last = max(size - 1, 0)
        at = np.flatnonzero(before[last:] == after[: max(len(after) - last, 0)])
        run, second = (runs(h, size)[at] if size else np.zeros(len(at), np.uint64) for h in (words.hashes, other))
        yield {
            "hash": mix(run + language[at]) & mask | np.uint64(size),
            "n": np.ones(len(at), np.int64),
            "doc": words.texts[at],
            "at": words.starts[at].astype(np.int32),
            "second": (mix(second ^ language[at]) % np.uint64(65535)).astype(np.uint16) + np.uint16(1),
        }


def _packed(values: np.ndarray) -> bytes:
    """Bytes of equal weight together, where they compress best."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _counted(batches: Iterator[pa.RecordBatch], longest: int, bits: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """The runs that a task sees, counted and packed by range of hashes."""
    held, size = [], 0

    def sent() -> pa.RecordBatch:
        found = _merged({name: np.concatenate([h[name] for h in held]) for name in _FIELDS})
        place = ((found["hash"] >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        edges = np.flatnonzero(np.diff(place, prepend=-1, append=ranges))
        parts = [{name: v[a:b] for name, v in found.items()} for a, b in zip(edges, edges[1:])]
        for part in parts:
            part["hash"] = np.diff(part["hash"], prepend=np.uint64(0))
        packed = {name: [_packed(part[name]) for part in parts] for name in _FIELDS}
        return pa.RecordBatch.from_pydict({"range": place[edges[:-1]], **packed})

    for block in blocks(batches, "text", HASHED_CHARS):
        texts = [t or b"" for t in block.column("text").cast(pa.binary()).to_pylist()]
        docs = block.column("doc").to_numpy()
        for found in _hashed(texts, block.column("lang").to_pylist(), longest, bits):
            found["doc"] = docs[found["doc"]]
            held.append(_merged(found))
            size += len(held[-1]["n"])
        if size >= HELD:
            yield sent()
            held, size = [], 0
    if size:
        yield sent()


def _frequent(table: pa.Table, least: int) -> pa.Table:
    """The frequent hashes of one range, and the languages."""
    parts = {name: [_unpacked(v, kind) for v in table.column(name).to_pylist()] for name, kind in _FIELDS.items()}
    parts["hash"] = [np.cumsum(v, dtype=np.uint64) for v in parts["hash"]]
    found = _merged({name: np.concatenate(values) for name, values in parts.items()})
    keep = (found["n"] >= least) | (found["hash"] & _SIZE == 0)
    found["hash"], found["second"] = found["hash"].view(np.int64), found["second"].astype(np.int32)
    return pa.table({name: values[keep] for name, values in found.items()})


def _phrase(text: bytes, at: int, size: int) -> str:
    """The ``size`` words from a place on, in lower case, with single spaces."""
    found = _PHRASES[size].match(text, at).group()
    return b" ".join(found.lower().split()).decode()


_PHRASES = [re.compile(rf"[^{BREAKS} \t]+(?:[ \t]+[^{BREAKS} \t]+){{{n - 1}}}".encode()) for n in range(1, LONGEST + 1)]
_PHRASES.insert(0, re.compile(b""))


def _read(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The phrases at the ``wanted`` places of each text, if they have the hashes
    that are looked for there; another text may have the same id."""
    for batch in batches:
        rows = []
        for lang, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("lang", "text", "wanted"))):
            text = (text or "").encode()
            for w in wanted:
                if w["at"] < len(text):
                    size = w["hash"] & int(_SIZE)
                    found = _PHRASES[max(size, 1)].match(text, w["at"])
                    if found:
                        rows.append((w["hash"], w["n"], lang, size, _phrase(text, w["at"], max(size, 1))))
        if not rows:
            continue
        hashes, n, langs, sizes, phrases = map(list, zip(*rows))
        right = np.zeros(len(rows), bool)
        for size, found in enumerate(_hashed([p.encode() for p in phrases], langs, LONGEST, bits)):
            doc = found["doc"][found["at"] == 0]
            same = found["hash"][found["at"] == 0].view(np.int64) == np.array(hashes)[doc]
            right[doc[same & (np.array(sizes)[doc] == size)]] = True
        phrases = [p if size else "" for p, size in zip(phrases, sizes)]
        out = pa.RecordBatch.from_pydict({"hash": hashes, "lang": langs, "phrase": phrases, "n": n})
        yield out.filter(pa.array(right))


def _recounted(batches: Iterator[pa.RecordBatch], shared: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """All phrases that have one of the ``shared`` hashes, counted by text."""
    for block in blocks(batches, "text", HASHED_CHARS):
        texts = [t or b"" for t in block.column("text").cast(pa.binary()).to_pylist()]
        langs, counts = block.column("lang").to_pylist(), Counter()
        for size, found in enumerate(_hashed(texts, langs, LONGEST, bits)):
            here = np.isin(found["hash"], shared)
            places = zip(found["doc"][here].tolist(), found["at"][here].tolist())
            counts.update((langs[doc], _phrase(texts[doc], at, size)) for doc, at in places)
        if counts:
            yield pa.RecordBatch.from_pydict(
                {"lang": [k[0] for k in counts], "phrase": [k[1] for k in counts], "n": list(counts.values())}
            )


def frequent_phrases(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", least: int = FREQUENT, bits: int = 64
) -> DataFrame:
    """(lang, phrase, n): how often each phrase of up to three words occurs, if at
    least ``least`` times.  The empty phrase stands for all words of a language.

    Words are what stands between spaces and tabs, with A-Z in lower case; no
    phrase goes on past one of ``BREAKS``.  A null language is ``und``.  Null texts
    have no words; ids may be null or repeated.  ``bits`` is the length of the
    hashes.
    """
    key = F.col(id_col) if dict(docs.dtypes)[id_col] in ("tinyint", "smallint", "int", "bigint") else F.xxhash64(id_col)
    texts = docs.select(
        F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"),
        F.coalesce(key.cast("long"), F.lit(0)).alias("doc"),
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counted = texts.mapInArrow(
        partial(_counted, longest=LONGEST, bits=bits, ranges=size // RANGE + 1),
        "range long, hash binary, n binary, doc binary, at binary, second binary",
    )
    found = written_table(
        counted.groupBy("range").applyInArrow(
            lambda table: _frequent(table, least), "hash long, n long, doc long, at int, second int"
        ),
        "frequent-hashes",
    )
    places = found.filter("second > 0").groupBy("doc").agg(F.collect_list(F.struct("hash", "at", "n")).alias("wanted"))
    read = texts.join(places, "doc").mapInArrow(partial(_read, bits=bits), "hash long, lang string, phrase string, n long")
    phrases = read.dropDuplicates(["hash"]).select("lang", "phrase", "n")
    # About one pair in 2**64 shares a hash: few, however many phrases there are.
    shared = np.array([r.hash for r in found.filter("second = 0").select("hash").collect()], np.int64).view(np.uint64)
    if len(shared):
        again = texts.mapInArrow(partial(_recounted, shared=shared, bits=bits), "lang string, phrase string, n long")
        again = again.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        phrases = phrases.union(again.filter((F.col("n") >= least) | (F.col("phrase") == "")))
    return written_table(phrases, "phrases")


def collocations(phrases: DataFrame, inside: int = INSIDE, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words
    stand together than their frequencies suggest.

    Takes what ``frequent_phrases`` gives.  A phrase of frequency a, cut in two
    parts of frequencies l and r, scores a * a / (l * r), in millionths; the cut
    with the lowest score counts.  Left out are phrases that mostly occur inside
    a longer one: in at least ``inside`` percent of all places.
    """
    words = F.split("phrase", " ")
    longer = phrases.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).filter(F.size("words") > 1)
    cuts = longer.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumn("first", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " "))
    cuts = cuts.withColumn("rest", F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " "))
    part = phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    cuts = cuts.join(part, ["lang", "first"]).join(part.toDF("lang", "rest", "r"), ["lang", "rest"])
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r"))
    # a is at most l and r, so that no step leaves the 38 digits of a decimal.
    score = F.call_function("div", (a * a).cast("decimal(32,0)") * F.lit(1_000_000).cast("decimal(7,0)"), l * r)
    scored = cuts.withColumn("score", score.cast("long")).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("best")
    )
    subs = [
        F.array_join(F.slice("words", start, size), " ")
        for size in range(2, LONGEST) for start in range(1, LONGEST - size + 2)
    ]
    around = longer.filter(F.size("words") == LONGEST).select("lang", F.col("a").alias("n"), F.explode(F.array(*subs)).alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    free = scored.join(around, ["lang", "phrase"], "left").filter(f"around is null or 100 * around < {inside} * a")
    free = free.select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share of a language first, so that no task orders all of it.
    share = W.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = free.withColumn("rank", F.row_number().over(share)).filter(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    total = phrases.filter("phrase = ''").select("lang", "n")
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
