"""Declared schemas of every table the jobs read or write.

Raw exports are CSV-born, so every raw column is a nullable string.  Staged and
gold tables carry the types the warehouse promises; nothing is inferred.
"""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _strings(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


# Raw layer: the exports as received.
MOVIE_REVIEW_RAW = _strings("cid", "review_str", "id_review")
LOG_REVIEWS_RAW = _strings("id_review", "log")
USER_PURCHASE_RAW = _strings(
    "InvoiceNo", "StockCode", "Description", "Quantity",
    "InvoiceDate", "UnitPrice", "CustomerID", "Country",
)

RAW_SCHEMAS = {
    "movie_review": MOVIE_REVIEW_RAW,
    "log_reviews": LOG_REVIEWS_RAW,
    "user_purchase": USER_PURCHASE_RAW,
}

# Export header -> purchase table column, in table order.
PURCHASE_COLUMN_NAMES = {
    "InvoiceNo": "invoice_number",
    "StockCode": "stock_code",
    "Description": "detail",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

# Declared purchase table: varchar limits are checked by the loader.
PURCHASE = StructType([
    StructField("invoice_number", StringType(), True),
    StructField("stock_code", StringType(), True),
    StructField("detail", StringType(), True),
    StructField("quantity", IntegerType(), True),
    StructField("invoice_date", TimestampNTZType(), True),
    StructField("unit_price", DecimalType(8, 3), True),
    StructField("customer_id", IntegerType(), True),
    StructField("country", StringType(), True),
])

# Character limits of the purchase table's varchar columns.
PURCHASE_TEXT_LIMITS = {"invoice_number": 10, "stock_code": 20, "detail": 1000, "country": 20}

# Database column types of the purchase table, for JDBC table creation.
PURCHASE_DDL_TYPES = (
    "invoice_number VARCHAR(10), stock_code VARCHAR(20), detail VARCHAR(1000), "
    "quantity INTEGER, invoice_date TIMESTAMP, unit_price NUMERIC(8,3), "
    "customer_id INTEGER, country VARCHAR(20)"
)

STAGED_REVIEWS = StructType([
    StructField("user_id", StringType(), True),
    StructField("review_id", StringType(), True),
    StructField("positive_review", IntegerType(), False),
])

STAGED_LOGS = _strings(
    "log_id", "log_date", "device", "os", "location", "ip", "phone_number", "browser",
)

LOG_REJECTS = _strings("id_review", "log", "reason")

PURCHASE_REJECTS = StructType(list(USER_PURCHASE_RAW.fields) + [StructField("reason", StringType(), True)])

# The five review attributes: attribute name -> (staged log column, gold table, key column).
DIMENSIONS = {
    "device": ("device", "devices", "device_id"),
    "os": ("os", "os", "os_id"),
    "date": ("log_date", "date", "date_id"),
    "location": ("location", "location", "location_id"),
    "browser": ("browser", "browser", "browser_id"),
}

REVIEW_FACT = StructType([
    StructField("review_id", StringType(), True),
    StructField("user_id", StringType(), True),
    StructField("positive_review", IntegerType(), True),
    StructField("location_id", LongType(), True),
    StructField("browser_id", LongType(), True),
    StructField("device_id", LongType(), True),
    StructField("date_id", LongType(), True),
    StructField("os_id", LongType(), True),
])

CUSTOMER = StructType([
    StructField("customer_id", StringType(), True),
    StructField("amount_spent", LongType(), True),
    StructField("num_pos_reviews", LongType(), True),
    StructField("num_reviews", LongType(), True),
])
