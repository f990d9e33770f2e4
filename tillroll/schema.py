"""Schema of the invoice-line fact table and names shared by all operators."""

from pyspark.sql import types as T

#: The eight columns of an invoice line, in storage order.
LINE_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]

#: Columns that identify a line when looking for repeats: everything but the
#: invoice number, so the same line booked on two invoices counts as a repeat.
LINE_KEY = [c for c in LINE_COLUMNS if c != "invoice_no"]

PRICE_TYPE = T.DecimalType(12, 3)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", PRICE_TYPE),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

#: The dictionary names used by the CSV exports, mapped to our column names.
DICTIONARY_NAMES = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

#: The header line of an export file.
EXPORT_HEADER = ",".join(DICTIONARY_NAMES)
