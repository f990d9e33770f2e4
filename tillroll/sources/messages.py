"""Invoice lines delivered as JSON messages.

A payload is good when it is a JSON object whose present, non-null fields
have the expected shapes: quantity an integer (or a string holding one),
invoice_date ``YYYY-MM-DDTHH:MM:SS``, unit_price decimal text with at most
three places and customer_id a number.  Missing and JSON-null fields become
nulls.  Payloads are parsed JVM-side into Spark's VARIANT type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import LINE_COLUMNS, PRICE_TYPE

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

MESSAGE_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
QUANTITY_PATTERN = r"^-?[0-9]+\z"
PRICE_PATTERN = r"^-?([0-9]+(\.[0-9]{0,3})?|\.[0-9]{1,3})\z"
INTEGRAL_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


#: Fields whose type counts, beside texts.
_CHECKED = ["quantity", "invoice_date", "unit_price", "customer_id"]
_LINE = ", ".join(f"{c}: {'variant' if c in _CHECKED else 'string'}" for c in LINE_COLUMNS)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``good`` and the eight typed line columns (null unless good)."""
    # Each step's columns are used several times by the next.  As columns of a step
    # of their own they are worked out once, which matters most for the parsing.
    # The parser ignores what follows a value.  In a list the payload must be
    # followed by the next entry.
    pairs = messages.withColumn("_pair", F.try_parse_json(F.concat(F.lit("["), "payload", F.lit(",0]"))))
    followed = F.try_variant_get("_pair", "$[1]", "string") == "0"
    # All fields are taken out at once; what isn't an object gives null.
    line = F.when(followed, F.try_variant_get("_pair", "$[0]", f"struct<{_LINE}>"))
    objects = pairs.withColumn("_object", line)
    value = lambda name, kind: F.try_variant_get(f"_object.{name}", "$", kind)
    fields = objects.withColumns(
        {f"_{c}": value(c, "string") if c in _CHECKED else F.col(f"_object.{c}") for c in LINE_COLUMNS if c != "customer_id"}
        | {f"_{c}_type": F.schema_of_variant(f"_object.{c}") for c in _CHECKED}
        | {
            "_is_object": F.col("_object").isNotNull(),
            "_customer_id": value("customer_id", "bigint"),
            "_customer_number": value("customer_id", "double"),
        }
    )
    # Where the parts of a date stand that has the pattern; others are never good.
    places = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]
    date_parts = [F.substring("_invoice_date", start, length).try_cast("int") for start, length in places]
    typed = fields.withColumns(
        {
            "_units": F.col("_quantity").try_cast("int"),
            "_time": F.try_make_timestamp_ntz(*date_parts),
            "_price": F.col("_unit_price").try_cast(PRICE_TYPE),
        }
    )

    def absent(field: str) -> Column:
        t = F.col(f"_{field}_type")
        return ~(t.isNotNull() & (t != "VOID"))

    qty_type, cust_type = F.col("_quantity_type"), F.col("_customer_id_type")
    qty_ok = absent("quantity") | (
        (qty_type.isin(INTEGRAL_TYPES) | (qty_type == "STRING"))
        & F.col("_quantity").rlike(QUANTITY_PATTERN)
        & F.col("_units").isNotNull()
    )
    date_ok = absent("invoice_date") | (
        (F.col("_invoice_date_type") == "STRING")
        & F.col("_invoice_date").rlike(MESSAGE_DATE_PATTERN)
        & F.col("_time").isNotNull()
    )
    price_ok = absent("unit_price") | (
        (F.col("_unit_price_type") == "STRING")
        & F.col("_unit_price").rlike(PRICE_PATTERN)
        & F.col("_price").isNotNull()
    )
    cust_ok = absent("customer_id") | (
        (cust_type.isin(INTEGRAL_TYPES) | cust_type.startswith("DECIMAL") | (cust_type == "DOUBLE"))
        & (F.col("_customer_number") == F.col("_customer_id"))
    )
    good = F.coalesce(F.col("_is_object") & qty_ok & date_ok & price_ok & cust_ok, F.lit(False))
    values = {"quantity": "_units", "invoice_date": "_time", "unit_price": "_price"}
    return typed.withColumn("good", good).select(
        "msg_key",
        "msg_offset",
        "topic_partition",
        "arrived_at",
        "payload",
        "good",
        *[F.when(F.col("good"), F.col(values.get(c, f"_{c}"))).alias(c) for c in LINE_COLUMNS],
    )


def first_deliveries(parsed: DataFrame) -> DataFrame:
    """The delivery with the smallest msg_offset of every msg_key in ``parsed``."""
    first = parsed.groupBy("msg_key").agg(F.min_by(F.struct(*parsed.columns), F.col("msg_offset")).alias("m"))
    return first.select("m.*")


def message_quality(messages: DataFrame) -> DataFrame:
    """Per partition: deliveries, distinct keys, redeliveries, unparseable
    payloads, offset range and latest arrival."""
    parsed = parse_messages(messages)
    return (
        parsed.groupBy("topic_partition")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.countDistinct("msg_key").alias("distinct_keys"),
            F.count_if(~F.col("good")).alias("bad_payloads"),
            F.min("msg_offset").alias("min_offset"),
            F.max("msg_offset").alias("max_offset"),
            F.max("arrived_at").alias("max_arrival"),
        )
        .select(
            "topic_partition",
            "deliveries",
            "distinct_keys",
            (F.col("deliveries") - F.col("distinct_keys")).alias("redeliveries"),
            "bad_payloads",
            "min_offset",
            "max_offset",
            "max_arrival",
        )
    )
