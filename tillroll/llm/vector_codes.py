"""Short codes for vectors: each of four parts is replaced by the number of the
nearest entry in that part's codebook.

Codebooks are refined by k-means.  Most parts keep their entry from one round to
the next, and bounds show it without computing all distances: each part
remembers the entries that were next nearest, with a lower bound on the distance
to each in ascending order, and one bound that holds for all entries off this
list.  When entries move, bounds shrink by as much.  A part whose bounds
all exceed the distance to its own entry keeps it; one that only the list could
change is compared with the list; only the others are compared with every entry.

Components and bounds are whole numbers and distances are compared as squares, so
rounding never decides and the codes don't depend on how Spark splits the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.vectors import finite, lists, matrix
from tillroll.session import drop_written, written_table

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Entries remembered for each part at first.
LISTED = 8
#: Lists are cut to as many places as supplied all but one in so many changes.
SPARE = 1000
#: Numbers held at once while distances are computed.
_BLOCK = 1 << 21


def _scan(x: np.ndarray, entries: np.ndarray, listed: int) -> tuple[np.ndarray, ...]:
    """The nearest entry of each row, its squared distance, the ``listed`` next
    ones and the bounds."""
    squares = (x * x).sum(1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(1)
    best = squares.argmin(1)[:, None]  # the first of equals
    error = np.take_along_axis(squares, best, 1)
    np.put_along_axis(squares, best, np.inf, 1)
    near = np.argpartition(squares, listed, 1)[:, : listed + 1]
    far = np.take_along_axis(squares, near, 1)
    order = far.argsort(1)
    near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
    return best[:, 0], error[:, 0], near[:, :listed], np.minimum(np.sqrt(far), 2**31 - 1).astype(np.int64)


def _follow(
    x: np.ndarray, entries: np.ndarray, moved: np.ndarray, listed: int, best: np.ndarray, near: np.ndarray, far: np.ndarray
) -> tuple[np.ndarray, ...]:
    """As ``_scan``, from what it gave before the entries moved; and how many
    rows found their entry at each place of the list, off the list last."""
    error = ((x - entries[best]) ** 2).sum(1)
    far = far - np.column_stack([moved[near], np.full(len(x), moved.max())])
    # In ascending order again, each bound also holds for all places after it.
    far = np.maximum(np.minimum.accumulate(far[:, ::-1], 1)[:, ::-1], 0)[:, : listed + 1]
    near, best, found = near[:, :listed].copy(), best.copy(), np.zeros(listed + 2, np.int64)
    off_list = far[:, -1] ** 2 <= error
    on_list = np.flatnonzero((far[:, 0] ** 2 <= error) & ~off_list)
    if len(on_list):
        choice = np.column_stack([best[on_list], near[on_list]])
        squares = ((x[on_list, None] - entries[choice]) ** 2).sum(2)
        order = np.lexsort((choice, squares))  # the lower number of equals first
        found[: listed + 1] = np.bincount(order[:, 0], minlength=listed + 1)
        choice, squares = np.take_along_axis(choice, order, 1), np.take_along_axis(squares, order, 1)
        best[on_list], near[on_list], error[on_list] = choice[:, 0], choice[:, 1:], squares[:, 0]
        far[on_list, :-1] = np.sqrt(squares[:, 1:])
    again = np.flatnonzero(off_list)
    if len(again):
        found[-1] = len(again)
        best[again], error[again], near[again], far[again] = _scan(x[again], entries, listed)
    return best, error, near, far, found


def _new_codes(x: np.ndarray, entries: np.ndarray, moved: np.ndarray | None, listed: int, state: list[np.ndarray]):
    """``_scan`` at first and ``_follow`` later, in steps of bounded size."""
    step = max(1, _BLOCK // max(len(entries), (listed + 1) * x.shape[1]))
    done = []
    for at in range(0, len(x), step):
        rows = slice(at, at + step)
        if moved is None:
            done.append((*_scan(x[rows], entries, listed), np.zeros(listed + 2, np.int64)))
        else:
            done.append(_follow(x[rows], entries, moved, listed, *(s[rows] for s in state)))
    *new, found = zip(*done)
    return *map(np.concatenate, new), sum(found)


def _round(
    batches: Iterator[pa.RecordBatch], books: np.ndarray, moved: np.ndarray | None, listed: int
) -> Iterator[pa.RecordBatch]:
    """New codes and bounds for each vector of a partition, and a last row with
    what the next codebooks need: for each entry the number and sum of its parts."""
    parts, entries, width = books.shape
    sums, places = np.zeros((parts, entries, width + 1), np.int64), np.zeros(listed + 2, np.int64)
    kind = None
    for batch in batches:
        kind = batch.column("kept").type
        if not len(batch):
            continue
        x = matrix(batch.column("x")).astype(np.float64)
        if 4 * width * max(np.abs(x).max(), np.abs(books).max()) ** 2 >= 2**53:
            raise ValueError("vectors are too long for exact distances")
        state = [] if moved is None else [np.split(matrix(batch.column(c)), parts, 1) for c in ("near", "far")]
        state = state and [matrix(batch.column("code")).T, *state]
        new = []
        for p, part in enumerate(np.split(x, parts, 1)):
            best, error, near, far, found = _new_codes(
                part, books[p], None if moved is None else moved[p], listed, [s[p] for s in state]
            )
            new.append((best[:, None], near, far, error[:, None]))
            places += found
            sums[p, :, 0] += np.bincount(best, minlength=entries)
            for i in range(width):
                sums[p, :, i + 1] += np.bincount(best, part[:, i], entries).astype(np.int64)
        *ints, error = (np.concatenate(s, 1) for s in zip(*new))
        ints = [lists(m, pa.int32()) for m in ints]
        nothing = pa.nulls(len(batch), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("kept"), batch.column("x"), *ints, pa.array(error.sum(1).astype(np.int64)), nothing, nothing], _STATE
        )
    if kind is not None:
        blank = [pa.nulls(1, t) for t in [kind, pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 3, pa.int64()]]
        yield pa.RecordBatch.from_arrays([*blank, *(lists(v.reshape(1, -1), pa.int64()) for v in (sums, places))], _STATE)


_STATE = ["kept", "x", "code", "near", "far", "error", "sums", "places"]


def _totals(table: DataFrame, column: str, size: int) -> np.ndarray:
    """The sum of all lists in a column that only the last row of a task has."""
    places = table.filter(F.col(column).isNotNull()).select(F.posexplode(column).alias("place", "n"))
    total = np.zeros(size, object)  # whole numbers of any size
    for place, n in places.groupBy("place").agg(F.sum(F.col("n").cast("decimal(38,0)"))).collect():
        total[place] = int(n)
    return total


def _listed(places: np.ndarray) -> int:
    """The length of the list from which all but a few changes were served."""
    served = places[1:-1]
    rest = served.sum() - np.cumsum(served)
    return max(2, int((rest * SPARE > served.sum()).sum()) + 1) if len(served) else 1


def vector_codes(
    table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = (),
    entries: int = ENTRIES, rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """The codes of all vectors and the codebooks (part, entry, component).

    Returns for each vector its id, the columns to ``keep``, ``code`` (one byte a
    part) and ``error``, the squared distance to the coded vector in whole
    components (1,024 times the original ones, rounded down).

    Codebooks start with the parts of the vectors with the smallest ids; with
    fewer than ``entries`` vectors they are shorter.  An entry that no part is
    nearest to stays as it is.  Left out are vectors that are null, hold null or
    non-finite components, or are not as long as the one with the smallest id,
    whose length must be a multiple of four.  An id may occur more than once.

    Only the codebooks pass through Spark's driver.  Their size doesn't depend on
    the number of vectors.
    """
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE))
    usable = table.filter(finite(F.col(vector_col)) & (F.size(vector_col) > 0))
    usable = usable.select(F.struct(id_col, *keep).alias("kept"), whole.alias("x"))
    seeds = [r.x for r in usable.orderBy(F.col(f"kept.{id_col}").asc_nulls_last(), "x").limit(entries).collect()]
    length = len(seeds[0]) if seeds else PARTS
    if length % PARTS:
        raise ValueError(f"vectors of {length} components can't be cut into {PARTS} equal parts")
    seeds = np.array([s for s in seeds if len(s) == length], np.float64).reshape(-1, PARTS, length // PARTS)
    books, moved, listed = seeds.swapaxes(0, 1), None, min(LISTED, max(len(seeds) - 1, 0))
    usable = usable.filter(F.size("x") == length)
    schema = (
        f"kept {usable.schema['kept'].dataType.simpleString()}, x array<long>, code array<int>, near array<int>,"
        " far array<int>, error long, sums array<long>, places array<long>"
    )
    state = usable
    for turn in range(rounds + 1 if len(seeds) else 0):
        given = state.filter("kept is not null")
        now = written_table(given.mapInArrow(partial(_round, books=books, moved=moved, listed=listed), schema), "vector-codes")
        if turn:
            drop_written(state)
            listed = min(listed, _listed(_totals(now, "places", listed + 2)))
        state = now
        if turn < rounds:
            sums = _totals(now, "sums", books.size + books.shape[0] * books.shape[1]).reshape(*books.shape[:2], -1)
            used, old = sums[:, :, :1], books
            books = np.where(used > 0, sums[:, :, 1:] // np.maximum(used, 1), old.astype(np.int64)).astype(np.float64)
            moved = np.ceil(np.sqrt(((books - old) ** 2).sum(2))).astype(np.int64)
    if state is usable:
        return usable.select("kept.*", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), books
    code = F.unhex(F.array_join(F.transform("code", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return state.filter("kept is not null").select("kept.*", code.alias("code"), "error"), books
