"""Plain-Python versions of the parsing rules, used as independent checks."""

import csv
import datetime as dt
import decimal
import json
import re

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def parse_export_line(line):
    """(kind, values) of one data line: kind is 'empty', 'good' or 'bad'."""
    if line == "":
        return "empty", None
    if re.search(r'(^|,)"(?:[^"]|"")*"[^,]', line) or re.search(r'(^|,)"(?:[^"]|"")*$', line):
        return "bad", None
    fields = next(csv.reader([line]))
    if len(fields) != 8:
        return "bad", None
    inv, code, desc, qty, date, price, cust, country = fields
    if not re.fullmatch(r"C?[0-9]{6,}", inv):
        return "bad", None
    if not re.fullmatch(r"-?[0-9]+", qty) or not INT_MIN <= int(qty) <= INT_MAX:
        return "bad", None
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})", date)
    if not m:
        return "bad", None
    mo, d, y, h, mi = map(int, m.groups())
    try:
        ts = dt.datetime(y, mo, d, h, mi)
    except ValueError:
        return "bad", None
    if not re.fullmatch(r"-?([0-9]+(\.[0-9]{0,3})?|\.[0-9]{1,3})", price):
        return "bad", None
    p = decimal.Decimal(price)
    if abs(p) >= 10**9:
        return "bad", None
    if cust and not re.fullmatch(r"[0-9]+(\.0)?", cust):
        return "bad", None
    values = (
        inv,
        code or None,
        desc if desc != "" else None,
        int(qty),
        ts,
        p,
        int(cust.split(".")[0]) if cust else None,
        country or None,
    )
    return "good", values


def parse_payload(payload):
    """Typed line values of a good payload, else None."""
    try:
        obj = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    qty = obj.get("quantity")
    if qty is not None:
        if isinstance(qty, bool):
            return None
        if isinstance(qty, int):
            pass
        elif isinstance(qty, str) and re.fullmatch(r"-?[0-9]+", qty) and INT_MIN <= int(qty) <= INT_MAX:
            qty = int(qty)
        else:
            return None
        if not INT_MIN <= qty <= INT_MAX:
            return None
    date = obj.get("invoice_date")
    ts = None
    if date is not None:
        if not isinstance(date, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", date):
            return None
        try:
            ts = dt.datetime.strptime(date, "%Y-%m-%dT%H:%M:%S")
        except ValueError:
            return None
    price = obj.get("unit_price")
    p = None
    if price is not None:
        if not isinstance(price, str) or not re.fullmatch(r"-?([0-9]+(\.[0-9]{0,3})?|\.[0-9]{1,3})", price):
            return None
        p = decimal.Decimal(price)
    cust = obj.get("customer_id")
    if cust is not None and (isinstance(cust, bool) or not isinstance(cust, int)):
        return None

    def text(k):
        v = obj.get(k)
        return v if v is None or isinstance(v, str) else json.dumps(v)

    return (text("invoice_no"), text("stock_code"), text("description"), qty, ts, p, cust, text("country"))
