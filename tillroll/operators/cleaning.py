"""Data quality and cleaning of invoice lines.

The cleaning stages are ``raw`` (as loaded) -> ``deduped`` (repeats removed)
-> ``described`` (no null description) -> ``clean`` (no description starting
with ``?``).  Each operator documents the stage it expects.

Every operator has a DuckDB statement beside it (``*_SQL``) over a view named
``invoice_lines``, stating the same result as plain SQL; the tests compare the
two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schema import LINE_COLUMNS, LINE_KEY

# --------------------------------------------------------------------------
# Shared SQL stages (DuckDB), used as the start of every SQL statement.
# --------------------------------------------------------------------------

_KEY_SQL = ", ".join(LINE_KEY)

DEDUPED_CTE_SQL = f"""
deduped AS (
    SELECT min(invoice_no) AS invoice_no, {_KEY_SQL}
    FROM invoice_lines
    GROUP BY {_KEY_SQL}
),
described AS (SELECT * FROM deduped WHERE description IS NOT NULL),
clean AS (SELECT * FROM described WHERE NOT starts_with(description, '?'))"""

SALES_CTE_SQL = (
    DEDUPED_CTE_SQL
    + """,
sales AS (
    SELECT *, quantity * unit_price AS sales
    FROM clean
    WHERE quantity > 0 AND unit_price > 0
      AND length(stock_code) >= 5 AND NOT starts_with(stock_code, 'AMAZON')
),
purchases AS (
    SELECT *,
           CASE WHEN invoice_date IS NOT NULL
                THEN greatest((year(invoice_date) - 2010) * 12 + month(invoice_date) - 12, 0)
           END::INTEGER AS visit_month
    FROM clean
    WHERE unit_price > 0 AND quantity > 0 AND customer_id IS NOT NULL
)"""
)

_LINE_SQL = ", ".join(LINE_COLUMNS)


def half_up_sql(num: str, den: str, places: int = 0, num_scale: int = 0) -> str:
    """SQL for ``num / den`` rounded half away from zero, on exact integers
    (DuckDB's ``//`` only floors integers, so both sides are cast first)."""
    n = f"(({num}) * {10 ** (num_scale + places)})::HUGEINT"
    d = f"(({den}) * {10 ** num_scale})::HUGEINT"
    q = f"(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})))"
    return f"{q}::BIGINT" if places == 0 else f"({q} / {10 ** places})::DOUBLE"


# --------------------------------------------------------------------------
# Repeats
# --------------------------------------------------------------------------


def line_groups(raw: DataFrame) -> DataFrame:
    """One row per group of lines equal on every column but ``invoice_no``:
    the surviving line (smallest invoice number) and ``copies``, the group's
    size.  Both the clean stage and its audit counts derive from it."""
    return raw.groupBy(*LINE_KEY).agg(
        F.min("invoice_no").alias("invoice_no"), F.count(F.lit(1)).alias("copies")
    ).select(*LINE_COLUMNS, "copies")


def deduplicate_lines(raw: DataFrame) -> DataFrame:
    """Collapse lines equal on every column but ``invoice_no`` into one line.

    The survivor carries the smallest invoice number in binary order, so a
    plain invoice wins over its ``C`` cancellation twin.  Nulls compare equal.
    Written as one aggregation: exact copies collapse map-side before the
    shuffle, so a heavily repeated line never lands whole on one task.
    """
    return raw.groupBy(*LINE_KEY).agg(F.min("invoice_no").alias("invoice_no")).select(*LINE_COLUMNS)


DEDUPLICATE_LINES_SQL = f"WITH {DEDUPED_CTE_SQL} SELECT {_LINE_SQL} FROM deduped"


def duplicate_lines(raw: DataFrame, chunk: int = 100_000) -> DataFrame:
    """The surplus copies of repeated lines, numbered within their group.

    Lines equal on every column but ``invoice_no`` form a group, numbered
    1, 2, ... by ``invoice_no``; rows numbered 2 or more are returned with
    ``rownum``.  Exact copies are first counted per (line, invoice), so the
    numbering window only sees one row per distinct invoice of a group; the
    copies are then regenerated in chunks of at most ``chunk`` rows spread
    over tasks, so a group holding a large share of the table is not
    expanded by a single task.
    """
    per_invoice = raw.groupBy(*LINE_KEY, "invoice_no").agg(F.count(F.lit(1)).alias("_copies"))
    w = Window.partitionBy(*LINE_KEY).orderBy("invoice_no")
    numbered = per_invoice.withColumn("_last", F.sum("_copies").over(w)).withColumn(
        "_first", F.col("_last") - F.col("_copies") + 1
    )
    surplus = numbered.withColumn("_lo", F.greatest(F.col("_first"), F.lit(2))).filter(
        F.col("_lo") <= F.col("_last")
    )
    chunks = surplus.withColumn(
        "_chunk", F.explode(F.sequence(F.col("_lo"), F.col("_last"), F.lit(chunk).cast("long")))
    ).repartition("_chunk", *LINE_KEY, "invoice_no")
    rows = chunks.withColumn(
        "_rownum",
        F.explode(F.sequence(F.col("_chunk"), F.least(F.col("_chunk") + chunk - 1, F.col("_last")))),
    )
    return rows.select(*LINE_COLUMNS, F.col("_rownum").cast("int").alias("rownum"))


DUPLICATE_LINES_SQL = f"""
SELECT * FROM (
    SELECT {_LINE_SQL},
           row_number() OVER (PARTITION BY {_KEY_SQL} ORDER BY invoice_no)::INTEGER AS rownum
    FROM invoice_lines
) WHERE rownum > 1"""


# --------------------------------------------------------------------------
# Inspection of the raw table
# --------------------------------------------------------------------------


def inspect_lines(raw: DataFrame) -> DataFrame:
    """Every line's description, quantity, customer, country and price,
    cheapest and smallest first (nulls last), so odd values surface first."""
    return raw.select("description", "quantity", "customer_id", "country", "unit_price").orderBy(
        F.col("unit_price").asc_nulls_last(), F.col("quantity").asc_nulls_last()
    )


INSPECT_LINES_SQL = """
SELECT description, quantity, customer_id, country, unit_price
FROM invoice_lines ORDER BY unit_price ASC NULLS LAST, quantity ASC NULLS LAST"""


def bad_debt_lines(raw: DataFrame) -> DataFrame:
    """Lines with a negative unit price: bad-debt adjustments."""
    return raw.filter(F.col("unit_price") < 0)


BAD_DEBT_LINES_SQL = "SELECT * FROM invoice_lines WHERE unit_price < 0"

#: Side sales channels named in descriptions, tested in this order.
SIDE_CHANNELS = ["amazon", "ebay", "dotcom"]


def side_channel_lines(raw: DataFrame, channels: list[str] = SIDE_CHANNELS) -> DataFrame:
    """Lines whose lower-cased description names a side channel; the first
    channel that matches is reported."""
    text = F.lower(F.col("description"))
    channel: Column | None = None
    for name in channels:
        channel = (F.when if channel is None else channel.when)(text.contains(name), F.lit(name))
    return raw.withColumn("channel", channel).filter(F.col("channel").isNotNull())


SIDE_CHANNEL_LINES_SQL = """
SELECT * FROM (
    SELECT *, CASE WHEN contains(lower(description), 'amazon') THEN 'amazon'
                   WHEN contains(lower(description), 'ebay') THEN 'ebay'
                   WHEN contains(lower(description), 'dotcom') THEN 'dotcom' END AS channel
    FROM invoice_lines
) WHERE channel IS NOT NULL"""

#: Formats of the data dictionary: invoice numbers are six digits, optionally
#: after a ``C``; stock codes five digits; customer numbers five digits.
INVOICE_NO_FORMAT = r"^C?[0-9]{6}\z"
STOCK_CODE_FORMAT = r"^[0-9]{5}\z"
CUSTOMER_ID_RANGE = (10000, 99999)


def dictionary_violations(raw: DataFrame) -> DataFrame:
    """Null counts per column and identifiers breaking the dictionary formats.

    One pass over the table; reports and drops nothing.  Eleven rows:
    ``(column, 'null')`` for the eight columns and ``(column, 'format')`` for
    invoice_no, stock_code and customer_id.
    """
    lo, hi = CUSTOMER_ID_RANGE
    checks: list[tuple[str, str, Column]] = [(c, "null", F.col(c).isNull()) for c in LINE_COLUMNS]
    checks += [
        ("invoice_no", "format", ~F.col("invoice_no").rlike(INVOICE_NO_FORMAT)),
        ("stock_code", "format", ~F.col("stock_code").rlike(STOCK_CODE_FORMAT)),
        ("customer_id", "format", ~F.col("customer_id").between(lo, hi)),
    ]
    counts = raw.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"{c}|{r}") for c, r, cond in checks])
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(f"`{c}|{r}`").alias("violations"))
                    for c, r, _ in checks
                ]
            )
        ).alias("v")
    )
    return stacked.select("v.column_name", "v.rule", F.col("v.violations").cast("long").alias("violations"))


DICTIONARY_VIOLATIONS_SQL = (
    "SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, 'null' AS rule, count(*) FILTER (WHERE {c} IS NULL) AS violations FROM invoice_lines"
        for c in LINE_COLUMNS
    )
    + """ UNION ALL SELECT 'invoice_no', 'format', count(*) FILTER (WHERE NOT regexp_full_match(invoice_no, 'C?[0-9]{6}')) FROM invoice_lines
 UNION ALL SELECT 'stock_code', 'format', count(*) FILTER (WHERE NOT regexp_full_match(stock_code, '[0-9]{5}')) FROM invoice_lines
 UNION ALL SELECT 'customer_id', 'format', count(*) FILTER (WHERE customer_id < 10000 OR customer_id > 99999) FROM invoice_lines)"""
)


# --------------------------------------------------------------------------
# Stages after deduplication
# --------------------------------------------------------------------------


def cancellation_lines(deduped: DataFrame) -> DataFrame:
    """Lines of cancellation invoices, whose numbers start with ``C``."""
    return deduped.filter(F.col("invoice_no").startswith("C"))


CANCELLATION_LINES_SQL = f"WITH {DEDUPED_CTE_SQL} SELECT * FROM deduped WHERE starts_with(invoice_no, 'C')"


def country_share(deduped: DataFrame) -> DataFrame:
    """Lines per country and each country's percentage of all lines.

    The percentage is rounded half away from zero to three places; largest
    first.  The country groups are few, so the grand total is a window over
    the aggregated rows, not over lines.
    """
    from tillroll.functions import round_ratio

    per_country = deduped.groupBy("country").agg(F.count("country").alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return per_country.withColumn(
        "percentage_of_total", round_ratio(F.col("count") * 100, total, places=3)
    ).orderBy(F.col("percentage_of_total").desc_nulls_last())


COUNTRY_SHARE_SQL = f"""
WITH {DEDUPED_CTE_SQL},
per_country AS (SELECT country, count(country) AS count FROM deduped GROUP BY country)
SELECT country, count,
       (((2 * 100000 * count + sum(count) OVER ()) // (2 * sum(count) OVER ())) / 1000)::DOUBLE
           AS percentage_of_total
FROM per_country ORDER BY percentage_of_total DESC"""


def blank_description_lines(deduped: DataFrame) -> DataFrame:
    """Lines with a null description (an empty string is not null)."""
    return deduped.filter(F.col("description").isNull())


BLANK_DESCRIPTION_LINES_SQL = f"WITH {DEDUPED_CTE_SQL} SELECT * FROM deduped WHERE description IS NULL"


def drop_blank_descriptions(deduped: DataFrame) -> DataFrame:
    return deduped.filter(F.col("description").isNotNull())


#: Substrings that mark a zero-price negative note as something other than a
#: write-off: give/given, sold, amazon, ebay, dotcom, reverse.
WRITE_OFF_EXCLUSIONS = ["ive", "old", "mazon", "bay", "otcom", "everse"]


def write_off_lines(described: DataFrame, exclusions: list[str] = WRITE_OFF_EXCLUSIONS) -> DataFrame:
    """Stock write-offs: anonymous, zero-price, negative lines whose note
    names no sale, gift, side channel or reversal.

    The text test is case-sensitive on the original description; the output
    description is lower-cased afterwards.
    """
    cond = (
        F.col("description").isNotNull()
        & (F.col("quantity") < 0)
        & (F.col("unit_price") == 0)
        & F.col("customer_id").isNull()
    )
    for s in exclusions:
        cond = cond & ~F.col("description").contains(s)
    return described.filter(cond).withColumn("description", F.lower("description")).select(*LINE_COLUMNS)


WRITE_OFF_LINES_SQL = f"""
WITH {DEDUPED_CTE_SQL}
SELECT invoice_no, stock_code, lower(description) AS description, quantity, invoice_date,
       unit_price, customer_id, country
FROM described
WHERE quantity < 0 AND unit_price = 0 AND customer_id IS NULL
  AND NOT contains(description, 'ive') AND NOT contains(description, 'old')
  AND NOT contains(description, 'mazon') AND NOT contains(description, 'bay')
  AND NOT contains(description, 'otcom') AND NOT contains(description, 'everse')"""


def unclear_description_lines(described: DataFrame) -> DataFrame:
    """Lines whose description starts with ``?``, largest quantity first."""
    return described.filter(F.col("description").startswith("?")).orderBy(F.col("quantity").desc_nulls_first())


UNCLEAR_DESCRIPTION_LINES_SQL = f"""
WITH {DEDUPED_CTE_SQL}
SELECT * FROM described WHERE starts_with(description, '?') ORDER BY quantity DESC NULLS FIRST"""


def drop_unclear_descriptions(described: DataFrame) -> DataFrame:
    """Remove lines whose description starts with ``?``; a null description
    (if ``described`` still holds one) is kept, like a SQL ``DELETE``."""
    return described.filter(~F.coalesce(F.col("description").startswith("?"), F.lit(False)))


def clean_lines(raw: DataFrame) -> DataFrame:
    """The clean stage: deduplicated, described, without ``?`` descriptions.

    The description tests are on grouping columns, so the optimizer applies
    them before the deduplication shuffle and down into the scan.
    """
    return drop_unclear_descriptions(drop_blank_descriptions(deduplicate_lines(raw)))


CLEAN_LINES_SQL = f"WITH {DEDUPED_CTE_SQL} SELECT * FROM clean"


def lost_found_matches(clean: DataFrame) -> DataFrame:
    """Pair lines noting lost or missing stock with lines noting found stock.

    Lost: description contains ``ost``, ``issin``, or ``ix`` followed later by
    ``up``.  Found: contains ``found``.  Both tests are case-sensitive on the
    original text.  Pairs share country and stock code; many-to-many, no
    time condition.  Both descriptions are lower-cased in the output.
    """
    d = F.col("description")
    lost = clean.filter(d.contains("ost") | d.contains("issin") | d.like("%ix%up%"))
    found = clean.filter(d.contains("found"))

    def side(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *[
                (F.lower(F.col(c)) if c == "description" else F.col(c)).alias(f"{prefix}_{c}")
                for c in LINE_COLUMNS
            ]
        )

    pairs = side(lost, "lost").join(
        side(found, "found"),
        (F.col("lost_country") == F.col("found_country")) & (F.col("lost_stock_code") == F.col("found_stock_code")),
        "inner",
    )
    return pairs


LOST_FOUND_MATCHES_SQL = f"""
WITH {DEDUPED_CTE_SQL},
lost AS (SELECT * FROM clean WHERE contains(description, 'ost') OR contains(description, 'issin')
                                  OR description LIKE '%ix%up%'),
found AS (SELECT * FROM clean WHERE contains(description, 'found'))
SELECT l.invoice_no AS lost_invoice_no, l.stock_code AS lost_stock_code,
       lower(l.description) AS lost_description, l.quantity AS lost_quantity,
       l.invoice_date AS lost_invoice_date, l.unit_price AS lost_unit_price,
       l.customer_id AS lost_customer_id, l.country AS lost_country,
       f.invoice_no AS found_invoice_no, f.stock_code AS found_stock_code,
       lower(f.description) AS found_description, f.quantity AS found_quantity,
       f.invoice_date AS found_invoice_date, f.unit_price AS found_unit_price,
       f.customer_id AS found_customer_id, f.country AS found_country
FROM lost l JOIN found f ON l.country = f.country AND l.stock_code = f.stock_code"""


# --------------------------------------------------------------------------
# Audits
# --------------------------------------------------------------------------


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Row counts through the four cleaning stages, with rows removed by each.

    One aggregation over the line groups gives all four counts: the number of
    raw rows is the sum of group sizes, deduped rows are the groups, and the
    description tests apply per group.
    """
    return audit_from_counts(raw.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("copies")).agg(*stage_counts()))


def stage_counts() -> list[Column]:
    """The rows of each cleaning stage, counted over line groups with their ``copies``."""
    d = F.col("description")
    return [
        F.sum("copies").alias("raw"),
        F.count(F.lit(1)).alias("deduped"),
        F.count_if(d.isNotNull()).alias("described"),
        F.count_if(d.isNotNull() & ~d.startswith("?")).alias("clean"),
    ]


def audit_from_counts(counts: DataFrame) -> DataFrame:
    """The audit from one row with the counts of all stages."""
    stages = ["raw", "deduped", "described", "clean"]
    rows = []
    for i, s in enumerate(stages):
        removed = F.lit(0) if i == 0 else F.col(stages[i - 1]) - F.col(s)
        rows.append(
            F.struct(
                F.lit(s).alias("stage"),
                F.coalesce(F.col(s), F.lit(0)).cast("long").alias("row_count"),
                F.coalesce(removed, F.lit(0)).cast("long").alias("removed"),
            )
        )
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


CLEANING_AUDIT_SQL = f"""
WITH {DEDUPED_CTE_SQL},
c AS (SELECT (SELECT count(*) FROM invoice_lines) AS raw, (SELECT count(*) FROM deduped) AS deduped,
             (SELECT count(*) FROM described) AS described, (SELECT count(*) FROM clean) AS clean)
SELECT 'raw' AS stage, raw AS row_count, 0 AS removed FROM c
UNION ALL SELECT 'deduped', deduped, raw - deduped FROM c
UNION ALL SELECT 'described', described, deduped - described FROM c
UNION ALL SELECT 'clean', clean, described - clean FROM c"""


def anomalies_by_country(deduped: DataFrame) -> DataFrame:
    """Where blank-description, write-off and ``?`` lines come from.

    Kinds may overlap; each line is exploded into the kinds it has, then one
    aggregation per (kind, country) counts lines and what they lack.
    """
    d = F.col("description")
    write_off = d.isNotNull() & (F.col("quantity") < 0) & (F.col("unit_price") == 0) & F.col("customer_id").isNull()
    for s in WRITE_OFF_EXCLUSIONS:
        write_off = write_off & ~d.contains(s)
    kinds = F.filter(
        F.array(
            F.when(d.isNull(), F.lit("blank_description")),
            F.when(F.coalesce(write_off, F.lit(False)), F.lit("write_off")),
            F.when(F.coalesce(d.startswith("?"), F.lit(False)), F.lit("unclear_description")),
        ),
        lambda k: k.isNotNull(),
    )
    tagged = deduped.select(F.explode(kinds).alias("kind"), "country", "quantity", "unit_price", "customer_id")
    return tagged.groupBy("kind", "country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("quantity") < 0).alias("negative_quantity"),
        F.count_if(F.col("unit_price") == 0).alias("zero_price"),
        F.count_if(F.col("customer_id").isNull()).alias("anonymous"),
    )


ANOMALIES_BY_COUNTRY_SQL = f"""
WITH {DEDUPED_CTE_SQL},
tagged AS (
    SELECT 'blank_description' AS kind, * FROM deduped WHERE description IS NULL
    UNION ALL
    SELECT 'write_off', * FROM deduped
    WHERE description IS NOT NULL AND quantity < 0 AND unit_price = 0 AND customer_id IS NULL
      AND NOT contains(description, 'ive') AND NOT contains(description, 'old')
      AND NOT contains(description, 'mazon') AND NOT contains(description, 'bay')
      AND NOT contains(description, 'otcom') AND NOT contains(description, 'everse')
    UNION ALL
    SELECT 'unclear_description', * FROM deduped WHERE starts_with(description, '?')
)
SELECT kind, country, count(*) AS lines,
       count(*) FILTER (WHERE quantity < 0) AS negative_quantity,
       count(*) FILTER (WHERE unit_price = 0) AS zero_price,
       count(*) FILTER (WHERE customer_id IS NULL) AS anonymous
FROM tagged GROUP BY kind, country"""


def stock_note_summary(deduped: DataFrame) -> DataFrame:
    """Per product, units written out and found back through stock notes:
    zero-price, anonymous lines with a description."""
    notes = deduped.filter(
        (F.col("unit_price") == 0) & F.col("customer_id").isNull() & F.col("description").isNotNull()
    )
    q = F.col("quantity")
    return notes.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("notes"),
        F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("long").alias("units_out"),
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("long").alias("units_in"),
        F.countDistinct("description").alias("descriptions"),
    )


STOCK_NOTE_SUMMARY_SQL = f"""
WITH {DEDUPED_CTE_SQL}
SELECT stock_code, count(*) AS notes,
       coalesce(sum(-quantity) FILTER (WHERE quantity < 0), 0) AS units_out,
       coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS units_in,
       count(DISTINCT description) AS descriptions
FROM deduped
WHERE unit_price = 0 AND customer_id IS NULL AND description IS NOT NULL
GROUP BY stock_code"""
