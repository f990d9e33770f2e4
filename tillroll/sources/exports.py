"""Daily CSV export files, delivered as one row per text line.

A file's first line is the header; empty lines carry nothing.  A data line is
good when it reads as exactly eight CSV fields (comma separated, double-quote
quoting, doubled quotes inside) whose identifiers, numbers and times have the
expected formats.  Everything is checked with Spark's regular expressions
and typed ``try_`` functions, so no line enters Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schema import EXPORT_HEADER, LINE_COLUMNS, PRICE_TYPE

#: One CSV field: quoted (with doubled quotes inside), unquoted, or empty.
#: The possessive ``*+`` keeps long fields off the matcher's stack.
_FIELD = r'("(?:[^"]|"")*+"|[^,"][^,]*+|)'
#: A line of exactly eight fields, each captured.
EIGHT_FIELDS = "^" + ",".join([_FIELD] * 8) + "$"

INVOICE_NO_PATTERN = r"^C?[0-9]{6,}\z"
QUANTITY_PATTERN = r"^-?[0-9]+\z"
#: Export times are written M/D/YYYY H:MM.
DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"
PRICE_PATTERN = r"^-?([0-9]+(\.[0-9]{0,3})?|\.[0-9]{1,3})\z"
CUSTOMER_PATTERN = r"^([0-9]+)(\.0)?\z"

#: Line kinds of an export file.
HEADER, EMPTY, GOOD, BAD = "header", "empty", "good", "bad"


def _field(line: Column, i: int) -> Column:
    """The i-th (1-based) field of a well-formed line, unquoted; an empty
    field is null.  Lines without quotes are split on commas; only quoted
    lines pay for the full CSV pattern."""
    quoted_line = line.contains('"')
    raw = F.when(quoted_line, F.regexp_extract(line, EIGHT_FIELDS, i)).otherwise(
        F.try_element_at(F.split(line, ",", -1), F.lit(i))
    )
    quoted = raw.startswith('"')
    inner = F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"')
    return F.when(raw.isin("", '""'), F.lit(None)).when(quoted, inner).otherwise(raw)


def _spread(rows: DataFrame) -> DataFrame:
    """Spread a small input (e.g. one file) over the cluster's cores before
    the CPU-heavy parse; inputs that already have enough partitions are left
    as they are."""
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < cores:
        return rows.repartition(cores, "file_name", "line_no")
    return rows


def parse_export_rows(rows: DataFrame) -> DataFrame:
    """Classify and parse every line of ``rows`` (file_name, line_no,
    received_at, line).

    Adds ``kind`` (header, empty, good, bad), ``reason`` for bad lines and
    the eight typed line columns (null unless good).
    """
    rows = _spread(rows)
    line = F.col("line")
    shaped = F.when(line.contains('"'), line.rlike(EIGHT_FIELDS)).otherwise(F.size(F.split(line, ",", -1)) == 8)
    f = {name: _field(line, i + 1) for i, name in enumerate(LINE_COLUMNS)}
    date_parts = [F.regexp_extract(f["invoice_date"], DATE_PATTERN, k).try_cast("int") for k in range(1, 6)]
    month, day, year, hour, minute = date_parts
    ts = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    qty = F.col("_quantity_raw").try_cast("int")
    price = F.col("_price_raw").try_cast(PRICE_TYPE)
    cust_digits = F.regexp_extract(F.col("_customer_raw"), CUSTOMER_PATTERN, 1)

    staged = rows.select(
        "*",
        shaped.alias("_shaped"),
        f["invoice_no"].alias("_invoice_raw"),
        f["stock_code"].alias("_code_raw"),
        f["description"].alias("_desc_raw"),
        f["quantity"].alias("_quantity_raw"),
        f["invoice_date"].alias("_date_raw"),
        ts.alias("_ts"),
        f["unit_price"].alias("_price_raw"),
        f["customer_id"].alias("_customer_raw"),
        f["country"].alias("_country_raw"),
    )
    ok_invoice = F.coalesce(F.col("_invoice_raw").rlike(INVOICE_NO_PATTERN), F.lit(False))
    ok_qty = F.coalesce(F.col("_quantity_raw").rlike(QUANTITY_PATTERN) & qty.isNotNull(), F.lit(False))
    ok_date = F.coalesce(F.col("_date_raw").rlike(DATE_PATTERN) & F.col("_ts").isNotNull(), F.lit(False))
    ok_price = F.coalesce(F.col("_price_raw").rlike(PRICE_PATTERN) & price.isNotNull(), F.lit(False))
    ok_cust = F.col("_customer_raw").isNull() | F.coalesce(
        F.col("_customer_raw").rlike(CUSTOMER_PATTERN) & cust_digits.try_cast("bigint").isNotNull(), F.lit(False)
    )
    reason = (
        F.when(~F.col("_shaped"), F.lit("field_count"))
        .when(~ok_invoice, F.lit("invoice_no"))
        .when(~ok_qty, F.lit("quantity"))
        .when(~ok_date, F.lit("invoice_date"))
        .when(~ok_price, F.lit("unit_price"))
        .when(~ok_cust, F.lit("customer_id"))
    )
    kind = (
        F.when(F.col("line_no") == 1, F.lit(HEADER))
        .when(line == "", F.lit(EMPTY))
        .when(reason.isNull(), F.lit(GOOD))
        .otherwise(F.lit(BAD))
    )
    classified = staged.withColumn("kind", kind).withColumn("reason", F.when(F.col("kind") == BAD, reason))
    good = F.col("kind") == GOOD
    return classified.select(
        "file_name",
        "line_no",
        "received_at",
        "line",
        "kind",
        "reason",
        F.when(good, F.col("_invoice_raw")).alias("invoice_no"),
        F.when(good, F.col("_code_raw")).alias("stock_code"),
        F.when(good, F.col("_desc_raw")).alias("description"),
        F.when(good, qty).alias("quantity"),
        F.when(good, F.col("_ts")).alias("invoice_date"),
        F.when(good, price).alias("unit_price"),
        F.when(good, cust_digits.try_cast("bigint")).alias("customer_id"),
        F.when(good, F.col("_country_raw")).alias("country"),
    )


def good_export_lines(parsed: DataFrame) -> DataFrame:
    """Typed invoice lines of the good export lines, with their file and line."""
    return parsed.filter(F.col("kind") == GOOD).select("file_name", "line_no", *LINE_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("kind") == BAD).select("file_name", "line_no", "line", "reason")


def export_file_report(rows: DataFrame) -> DataFrame:
    """Per export file: arrival, line counts by kind, a header check and the
    earlier file it re-sends, if any.

    Files are grouped by a content fingerprint (line count and two
    independent 64-bit hashes summed over (line_no, line)); within a group
    the earliest file received no later is the candidate, and the candidate
    is confirmed by an exact line-by-line comparison, so a fingerprint
    collision can never report a false re-send.  No pairs of files are
    formed beyond one candidate per file.
    """
    parsed = parse_export_rows(rows)
    data = F.col("line_no") > 1
    per_file = parsed.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("line") == EXPORT_HEADER)), F.lit(False)).alias(
            "header_ok"
        ),
        F.count_if(data & (F.col("kind") == GOOD)).alias("good_lines"),
        F.count_if(data & (F.col("kind") == BAD)).alias("bad_lines"),
        F.count_if(data & (F.col("kind") == EMPTY)).alias("empty_lines"),
        F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.hash("line_no", "line").cast("decimal(38,0)")).alias("_h2"),
    )
    group = Window.partitionBy("lines", "_h1", "_h2").orderBy("received_at", "file_name")
    first = F.first("file_name").over(group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    second = F.nth_value("file_name", 2).over(group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    second_at = F.nth_value("received_at", 2).over(
        group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    with_candidate = per_file.withColumn(
        "_candidate",
        F.when(F.col("file_name") != first, first).when(second_at == F.col("received_at"), second),
    )
    # Exact confirmation: every line of the file equals the candidate's line.
    mine = rows.select(F.col("file_name").alias("_f"), "line_no", F.col("line").alias("_mine"))
    theirs = rows.select(F.col("file_name").alias("_candidate"), "line_no", F.col("line").alias("_theirs"))
    pairs = with_candidate.filter(F.col("_candidate").isNotNull()).select(
        F.col("file_name").alias("_f"), "_candidate"
    )
    compared = (
        pairs.join(mine, "_f")
        .join(theirs, ["_candidate", "line_no"], "left")
        .groupBy("_f", "_candidate")
        .agg(F.count_if(~F.coalesce(F.col("_mine") == F.col("_theirs"), F.lit(False))).alias("_diff"))
    )
    confirmed = compared.filter(F.col("_diff") == 0).select(F.col("_f").alias("file_name"), F.col("_candidate").alias("resend_of"))
    return per_file.join(confirmed, "file_name", "left").select(
        "file_name", "received_at", "lines", "header_ok", "good_lines", "bad_lines", "empty_lines", "resend_of"
    )


def lines_per_file(parsed: DataFrame) -> DataFrame:
    """Good, bad and skipped (header and empty) lines per file."""
    k = F.col("kind")
    return parsed.groupBy("file_name").agg(
        F.count_if(k == GOOD).alias("good"),
        F.count_if(k == BAD).alias("bad"),
        F.count_if((k == HEADER) | (k == EMPTY)).alias("skipped"),
    )
