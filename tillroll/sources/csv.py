"""CSV reading and writing of invoice lines and result tables.

Spark's CSV writer trims spaces and turns empty strings into nulls by
default; these options keep spaces and quotes so values survive a round trip
(an empty string still comes back as null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import DICTIONARY_NAMES, LINE_COLUMNS, PRICE_TYPE
from tillroll.sources.exports import CUSTOMER_PATTERN, DATE_PATTERN, PRICE_PATTERN, QUANTITY_PATTERN

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def parse_lines_csv(spark: SparkSession, path: str) -> DataFrame:
    """All records of the transaction CSV files under ``path``, good and bad.

    The files have the dictionary header, times as M/D/YYYY H:MM and customer
    numbers as 17850 or 17850.0.  A quoted field may hold line breaks, so Spark
    reads a file in one task: deliver many files rather than one large file.  An
    empty field is null, quoted or not.

    Adds to the eight typed line columns the name of the file and, for a record
    that can't be read, its ``text`` and the ``reason``: field_count or the
    column whose value has the wrong form.
    """
    fields = T.StructType([T.StructField(name, T.StringType()) for name in [*DICTIONARY_NAMES, "_text"]])
    options = CSV_OPTIONS | {"multiLine": "true", "columnNameOfCorruptRecord": "_text"}
    raw = spark.read.options(**options).schema(fields).csv(path).select("*", F.col("_metadata.file_name"))
    month, day, year, hour, minute = (F.regexp_extract("InvoiceDate", DATE_PATTERN, k).try_cast("int") for k in range(1, 6))
    typed = {
        "quantity": F.when(F.col("Quantity").rlike(QUANTITY_PATTERN), F.col("Quantity").try_cast("int")),
        "invoice_date": F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0)),
        "unit_price": F.when(F.col("UnitPrice").rlike(PRICE_PATTERN), F.col("UnitPrice").try_cast(PRICE_TYPE)),
        "customer_id": F.regexp_extract("CustomerID", CUSTOMER_PATTERN, 1).try_cast("bigint"),
    }
    reason = F.when(F.col("_text").isNotNull(), "field_count")
    for name, column in DICTIONARY_NAMES.items():
        if column in typed:
            reason = reason.when(F.col(name).isNotNull() & typed[column].isNull(), column)
    text = F.coalesce("_text", F.to_csv(F.struct(*DICTIONARY_NAMES), {"escape": '"', "nullValue": ""}))
    return raw.select(
        *[typed.get(column, F.col(name)).alias(column) for name, column in DICTIONARY_NAMES.items()],
        "file_name",
        reason.alias("reason"),
        text.alias("text"),
    ).withColumn("text", F.when(F.col("reason").isNotNull(), F.col("text")))


def read_lines_csv(spark: SparkSession, path: str) -> DataFrame:
    """The good records of :func:`parse_lines_csv` in the line schema."""
    return parse_lines_csv(spark, path).filter("reason is null").select(*LINE_COLUMNS)


def rejected_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The text (``line``) of the records that :func:`read_lines_csv` leaves
    out, and why."""
    return parse_lines_csv(spark, path).filter("reason is not null").select(F.col("text").alias("line"), "reason")


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header line, replacing earlier output.

    Timestamps are written as ``YYYY-MM-DD HH:MM:SS`` and decimals in plain
    notation; nulls become empty fields.
    """
    out = df.select(
        [
            # As text, so that no time is moved through the session's zone.
            F.col(f.name).cast("string").alias(f.name)
            if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with ``schema``."""
    return spark.read.options(**CSV_OPTIONS, multiLine="true").schema(schema).csv(path)
