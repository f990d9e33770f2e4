"""Finding all groups of similar things from the keys they share, without
comparing all that share a key.

Each thing is first compared with one that it shares most keys with, several
times over while that finds links.  That joins large groups by about as many
comparisons as they have members.  Then
only things of different groups that still share a key are compared, all of
them, so no group is missed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.session import drop_written, written_table

#: Turns of comparing each thing with one other before all pairs left are compared.
TURNS = 3


def _grouped(postings: DataFrame, links: DataFrame) -> DataFrame:
    """The postings of keys that several groups hold, with the group."""
    labels = components(links).withColumnRenamed("component", "label")
    labelled = postings.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    groups = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    return written_table(
        labelled.join(groups.filter("low < high").select("key"), "key").select("key", "node", "n", "label"), "open"
    )


def _best_partners(postings: DataFrame, turn: int, comparable: str, central: str) -> DataFrame:
    """For each node one of another group that it meets under many keys.

    The first turn compares with the most ``central`` node of a key, later ones with
    any."""
    order = F.struct(-F.expr(central) if turn == 0 else F.lit(0), F.xxhash64("node", F.lit(turn)))
    one = postings.groupBy("key").agg(F.min_by(F.struct("node", "n", "label"), order).alias("one"))
    met = postings.join(one, "key").withColumn("m", F.col("one.n")).filter(F.col("label") != F.col("one.label"))
    met = met.filter(comparable).groupBy("node", F.col("one.node").alias("other")).agg(F.count(F.lit(1)).alias("times"))
    return met.groupBy(F.col("node").alias("a")).agg(F.max_by("other", F.struct("times", "other")).alias("b"))


def _all_partners(postings: DataFrame, comparable: str) -> DataFrame:
    """All pairs of nodes of different groups that meet under a key."""
    sizes = postings.groupBy("key", "label").agg(F.count(F.lit(1)).alias("size"))
    main = sizes.groupBy("key").agg(F.max_by("label", F.struct("size", "label")).alias("main"))
    # Every such pair has a node outside the key's largest group.
    outside = postings.join(main, "key").filter("label <> main").select(
        "key", F.col("node").alias("other"), F.col("n").alias("m"), F.col("label").alias("other_label")
    )
    pairs = postings.join(outside, "key").filter("label <> other_label").filter(comparable)
    return pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def linked_groups(
    postings: DataFrame, similar: Callable[[DataFrame], DataFrame], comparable: str, turns: int = TURNS,
    details: DataFrame | None = None, alike: str = "true", central: str = "0",
) -> DataFrame:
    """(node, component) for every node that is similar to another.

    ``postings`` (key, node, n) lists the keys of each node and what is known
    of it, such as its size; ``similar`` keeps the pairs (a, b) that are;
    ``comparable`` is a condition on what is known of two nodes, n and m, that
    similar ones always meet.  ``alike`` is a further one for the last step, when
    many pairs are left; it may also use what ``details`` (node, detail) holds, as
    n.detail and m.detail.  ``central`` is a number from n, larger for nodes that
    share keys with more others: copies of one text may resemble it more than each
    other, and are all joined by comparing them with it.
    """
    open_postings, links = postings.withColumn("label", F.col("node")), None
    for turn in range(turns):
        found = written_table(similar(_best_partners(open_postings, turn, comparable, central)), "links")
        if links is not None and found.isEmpty():
            break
        links = found if links is None else links.union(found)
        before, open_postings = open_postings, _grouped(postings, links)
        if turn:
            drop_written(before)
    left = open_postings
    if details is not None:
        left = left.join(details, "node").withColumn("n", F.col("n").withField("detail", F.col("detail"))).drop("detail")
    pairs = _all_partners(left, f"{comparable} and {alike}")
    links = links.union(written_table(similar(pairs), "links"))
    drop_written(open_postings)
    return components(links)
