"""Lines that repeat across documents with small changes.

Lines are compared without case, digits' values and punctuation.  Two are
similar if a tenth of the longer one's characters changed at most.  Only lines
of about the same length that share a key are compared: their first or last
characters, or one of several stretches of text, which both lines choose by
hash.  A change in one place never touches all keys; changes scattered over a
line rarely do.  Of each connected group of similar lines the first occurrence
stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.llm.linking import linked_groups
from tillroll.session import drop_written, written_table

#: Edits allowed, as a share of the longer line.
DIFFERENT_SHARE = 0.1
#: A longer line is cut into several, of so many characters at least but the last.
LONGEST, SHORTEST = 2000, 200
#: Cut at the first sentence end, else where a word begins with the letter that
#: ends the one before, so that copies are cut alike again after a change; else at a space.
_PIECE = (
    rf"(?s).{{{SHORTEST},{LONGEST - 1}}}?(?:[.!?…](?: |\z)|[。！？])|.{{{SHORTEST},{LONGEST - 2}}}?(\p{{L}}) (?=\1)"
    rf"|.{{1,{LONGEST - 1}}}(?: |\z)|.{{1,{LONGEST}}}"
)
#: Stretches chosen of a line, and their characters in lines under SHORT and in others.
CHOSEN, SHORT, WIDTHS = 8, 60, (8, 16)
#: Lines are compared within ranges of length, each ending at so many times its start.
RANGE = 1.25
#: Scripts without spaces between words.
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u9fff\x{20000}-\x{3ffff}"


def lines(text: Column) -> Column:
    """The lines of a text; joined, after a break for each but the last, they
    are the text, but that very long ones are cut."""
    cut = lambda line: F.when(F.length(line) <= LONGEST, F.array(line)).otherwise(
        F.regexp_extract_all(line, F.lit(_PIECE), F.lit(0))
    )
    return F.flatten(F.transform(F.split(text, "\n"), cut))


def normalised(line: Column) -> Column:
    """Lower case, one space for all but letters, marks and digits, 0 for each digit."""
    words = F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", " ")
    return F.trim(F.regexp_replace(words, r"\p{N}", "0"))


def _stretches(content: Column, width: int) -> Column:
    """Hashes of the characters from each word on, the lowest ones.

    A letter of a script without spaces counts as a word.
    """
    chosen = lambda word: F.regexp_extract_all(content, F.lit(rf"(?=(.{{{width}}})){word} ?+"), F.lit(1))
    # ASCII lines have no such letters, and a simpler pattern takes less time.
    ascii_only = F.octet_length(content) == F.length(content)
    found = F.when(ascii_only, chosen("[^ ]++")).otherwise(chosen(rf"(?:[{UNSPACED}]|[^ {UNSPACED}]++)"))
    hashes = F.transform(found, lambda s: F.xxhash64(s))
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, CHOSEN)


def _keyed(lines: DataFrame) -> DataFrame:
    """(key, node, length) for each key of the ``lines`` (node, content), for each range
    of length that a similar, longer one can be in."""
    length, same = F.col("length"), 1 - DIFFERENT_SHARE
    none = F.expr("cast(array() as array<bigint>)")
    content = F.col("content")
    chosen = F.concat(
        F.when(length < SHORT, _stretches(content, WIDTHS[0])).otherwise(none),
        F.when(length >= SHORT * same, _stretches(content, WIDTHS[1])).otherwise(none),
    )
    within = lambda size: F.floor(F.log(RANGE, size)).cast("int")
    ranges = F.array_distinct(F.array(within(length), within((length + 0.5) / same)))
    k = F.col("range")
    # A change in one place leaves as much at one end of the range's shortest line.
    end = F.least(F.lit(WIDTHS[1]), F.ceil(F.pow(F.lit(RANGE), k) * (same / 2))).cast("int")
    ends = F.array(F.xxhash64(k, F.lit("first"), F.left(content, end)), F.xxhash64(k, F.lit("last"), F.right(content, end)))
    keys = F.concat(ends, F.transform("chosen", lambda s: F.xxhash64(k, s)))
    # Shorter lines have no similar ones but equal ones.
    long_enough = lines.withColumn("length", F.length("content")).filter(length >= same / DIFFERENT_SHARE)
    # The stretches are chosen once for all ranges, before these become rows.
    each = long_enough.withColumn("chosen", chosen).select("*", F.explode(ranges).alias("range"))
    return each.select(F.explode(keys).alias("key"), "node", "length")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_lines, repeated.

    ``repeated`` are the ascending numbers, from 0, of the entries of ``lines``
    that are similar to an earlier one, in order of document id and line.
    Lines without letters or digits are never repeated; null texts have no
    lines.  Lines equal after normalising are told by a 64-bit hash.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    each = texts.select("doc_id", F.posexplode(lines(F.col("text"))).alias("line", "content"))
    table = written_table(each.withColumn("content", normalised(F.col("content"))), "lines")
    each = table.filter("content <> ''").withColumn("node", F.xxhash64("content"))
    # Keys are made for distinct lines, and pass between tasks once.
    of_key = W.partitionBy("key")
    keys = _keyed(each.select("node", "content").distinct())
    met = keys.withColumn("low", F.min("node").over(of_key)).withColumn("high", F.max("node").over(of_key)).filter("low < high")
    postings = written_table(met.select("key", "node", F.struct("length").alias("n")).distinct(), "postings")
    asked = written_table(postings.select("node").distinct(), "compared")
    contents = written_table(each.select("node", "content").join(asked, "node").distinct(), "line-contents")

    def similar(pairs: DataFrame) -> DataFrame:
        x = contents.select(F.col("node").alias("a"), F.col("content").alias("x"))
        y = contents.select(F.col("node").alias("b"), F.col("content").alias("y"))
        allowed = F.floor(F.greatest(F.length("x"), F.length("y")) * DIFFERENT_SHARE).cast("int")
        edits = F.call_function("levenshtein", F.col("x"), F.col("y"), allowed)
        return written_table(pairs, "pairs").join(x, "a").join(y, "b").filter(edits >= 0).select("a", "b")

    comparable = f"least(n.length, m.length) >= {1 - DIFFERENT_SHARE} * greatest(n.length, m.length)"
    groups = written_table(linked_groups(postings, similar, comparable), "line-groups")
    placed = each.select("doc_id", "line", "node").join(groups, "node", "left")
    placed = written_table(placed.select("doc_id", "line", F.coalesce("component", "node").alias("group")), "placed-lines")
    drop_written(table, postings, asked, contents)
    first = placed.groupBy("group").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count(F.lit(1)).alias("times"))
    again = placed.join(first.filter("times > 1"), "group").filter(F.struct("doc_id", "line") != F.col("first"))
    again = again.groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("repeated"))
    counts = texts.select("doc_id", F.coalesce(F.size(lines(F.col("text"))), F.lit(0)).alias("n_lines"))
    none = F.expr("cast(array() as array<int>)")
    return counts.join(again, "doc_id", "left").select("doc_id", F.greatest("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("repeated", none).alias("repeated"))
