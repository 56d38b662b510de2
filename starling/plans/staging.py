"""Staging jobs: raw exports to typed, checked staged tables.

* reviews: keyword flag, ids renamed, text dropped (one narrow projection);
* logs: one XML parse per row, eight flat columns, browser from the OS;
* purchases: bound by header name, conformed to the declared table types, with
  rows that do not fit set aside together with a reason.

Every job here is a single map-side stage (no shuffle), so it scales linearly
with the input and keeps partitioning of the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling import schemas
from starling.functions import conform, lookup, text, xml
from starling.sources.tables import read_raw

LOG_TAGS = ["logDate", "device", "os", "location", "ipAddress", "phoneNumber"]
# Staged log column -> XML tag it comes from.
LOG_FIELDS = {
    "log_date": "logDate",
    "device": "device",
    "os": "os",
    "location": "location",
    "ip": "ipAddress",
    "phone_number": "phoneNumber",
}


# ---------------------------------------------------------------- reviews

def classify(reviews: DataFrame, keyword: str = "good") -> DataFrame:
    """Flag reviews whose text contains ``keyword``; rename the ids, drop the text."""
    return reviews.select(
        F.col("cid").alias("user_id"),
        F.col("id_review").alias("review_id"),
        text.keyword_flag(F.col("review_str"), keyword).alias("positive_review"),
    )


def classify_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Staged reviews from the raw review export under ``root``."""
    return classify(read_raw(spark, root, "movie_review"))


# ---------------------------------------------------------------- logs

def shred_logs(logs: DataFrame, record_tag: str = "log", browsers: dict | None = None) -> DataFrame:
    """Parse every log once and attach the staged columns and a refusal reason.

    Output: ``id_review, log, reason`` plus the eight staged columns.  ``reason``
    is NULL for accepted rows, else the first failing check of: ``null_log``,
    ``malformed`` (not well-formed, or no element under the root),
    ``missing_tag`` (a tag absent from the root's first child, letter case counts), ``unknown_os``
    (os empty or not a known name, exact case).  Within the first record the
    last repeated tag wins, extra tags are ignored, entities are decoded and
    text is kept exactly; an empty element becomes NULL.

    The parse sits inside a generator so that filters on the result cannot be
    pushed below it and duplicate the parse per predicate.
    """
    browsers = lookup.OS_TO_BROWSER if browsers is None else browsers
    parsed = logs.select(
        "id_review", "log",
        F.explode(F.array(xml.parse_document(
            xml.with_first_child_named(F.col("log"), record_tag), LOG_TAGS, record_tag))).alias("doc"),
    )
    rec = xml.first_record(F.col("doc"), record_tag)
    field = {tag: rec.getField(tag) for tag in LOG_TAGS}
    missing = F.lit(False)
    for tag in LOG_TAGS:
        missing = missing | field[tag].isNull() | ~xml.has_tag(F.col("log"), tag)
    known_os = field["os"].isin(list(browsers))
    reason = (
        F.when(F.col("log").isNull(), F.lit("null_log"))
        .when(F.col("doc").getField(xml.CORRUPT).isNotNull() | rec.isNull()
              | ~xml.ends_with_root(F.col("log")), F.lit("malformed"))
        .when(missing, F.lit("missing_tag"))
        .when(~known_os, F.lit("unknown_os"))
    )
    staged = [F.nullif(field[tag], F.lit("")).alias(col) for col, tag in LOG_FIELDS.items()]
    browser = lookup.map_lookup(field["os"], browsers).alias("browser")
    return parsed.select(
        "id_review", "log", reason.alias("reason"),
        F.col("id_review").alias("log_id"), *staged, browser,
    )


STAGED_LOG_COLUMNS = [f.name for f in schemas.STAGED_LOGS.fields]


ON_ERROR = ("quarantine", "fail")


def _refuse(rows: DataFrame, on_error: str, what: str, key: str) -> DataFrame:
    """Keep rows without a reason; with ``fail`` the first refused row aborts the job."""
    if on_error == "quarantine":
        return rows.where(F.col("reason").isNull())
    if on_error == "fail":
        message = F.concat(F.lit(f"refused {what} "), F.coalesce(F.col(key), F.lit("NULL")),
                           F.lit(": "), F.col("reason"))
        return rows.where(F.when(F.col("reason").isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))
    raise ValueError(f"on_error must be one of {ON_ERROR}, got {on_error!r}")


def accepted_logs(shredded: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Staged log rows (the eight columns) of logs that passed every check.

    With ``on_error="fail"`` a refused log aborts the job instead of being set
    aside.
    """
    return _refuse(shredded, on_error, "log", "id_review").select(*STAGED_LOG_COLUMNS)


def rejected_logs(shredded: DataFrame) -> DataFrame:
    """Refused log rows, unchanged, with the reason for refusal."""
    return shredded.where(F.col("reason").isNotNull()).select("id_review", "log", "reason")


def parse_logs(spark: SparkSession, root: str) -> DataFrame:
    """Staged logs: accepted rows of the raw log export under ``root``."""
    return accepted_logs(shred_logs(read_raw(spark, root, "log_reviews")))


def log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined logs of the raw log export under ``root``, with reasons."""
    return rejected_logs(shred_logs(read_raw(spark, root, "log_reviews")))


# ---------------------------------------------------------------- purchases

RAW_PREFIX = "raw_"

def conform_purchases(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bind the export by header name, convert to the declared types, attach a reason.

    Output: the eight raw columns (prefixed ``raw_``, since column names are
    case-insensitive), the eight typed table columns and ``reason`` (NULL when
    the row fits, else the name of a failing table column), and any further
    columns of the export that ``keep`` names.  Text is kept exactly; a NULL
    detail becomes ''.  Numbers and the date are read after trimming spaces, and
    NULL or empty reads as NULL.

    Values are converted once per row, then checked against the converted
    columns.
    """
    names = schemas.PURCHASE_COLUMN_NAMES
    parsers = {
        "quantity": conform.parse_int(F.col("Quantity")),
        "invoice_date": conform.parse_timestamp(F.col("InvoiceDate")),
        "unit_price": conform.parse_decimal(F.col("UnitPrice"), 8, 3),
        "customer_id": conform.parse_int(F.col("CustomerID")),
    }
    sources = {"quantity": "Quantity", "invoice_date": "InvoiceDate", "unit_price": "UnitPrice",
               "customer_id": "CustomerID"}
    typed = {
        "invoice_number": F.col("InvoiceNo"),
        "stock_code": F.col("StockCode"),
        "detail": F.coalesce(F.col("Description"), F.lit("")),
        "country": F.col("Country"),
        **{c: parsed[0] for c, parsed in parsers.items()},
    }
    # The conversion sits inside a generator so that a filter on ``reason``
    # cannot be pushed below it and repeat every conversion in the predicate.
    row = F.struct(
        *[F.col(c).alias(RAW_PREFIX + c) for c in names],
        *[typed[c].alias(c) for c in names.values()],
        *keep,
    )
    converted = raw.select(F.explode(F.array(row)).alias("_row")).select("_row.*")
    checks: list[tuple[str, Column]] = []
    for col in parsers:
        t = F.trim(F.col(RAW_PREFIX + sources[col]))
        checks.append((col, t.isNull() | (t == F.lit("")) | F.col(col).isNotNull()))
    for col, limit in schemas.PURCHASE_TEXT_LIMITS.items():
        checks.append((col, conform.fits_length(F.col(col), limit)))
    reason = F.lit(None).cast("string")
    for col, ok in reversed(checks):
        reason = F.when(~ok, F.lit(col)).otherwise(reason)
    return converted.select("*", reason.alias("reason"))


PURCHASE_COLUMNS = [f.name for f in schemas.PURCHASE.fields]


def loaded_purchases(conformed: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Rows that fit the purchase table, in its column order and types.

    With ``on_error="fail"`` a refused line aborts the job instead of being set
    aside.
    """
    return _refuse(conformed, on_error, "purchase line", RAW_PREFIX + "InvoiceNo").select(*PURCHASE_COLUMNS)


def refused_purchases(conformed: DataFrame) -> DataFrame:
    """Rows that do not fit, with the raw values unchanged and a failing column."""
    raw_cols = [F.col(RAW_PREFIX + c).alias(c) for c in schemas.PURCHASE_COLUMN_NAMES]
    return conformed.where(F.col("reason").isNotNull()).select(*raw_cols, "reason")


def load_purchase_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed purchase table rows conformed from the raw purchase export under ``root``."""
    return loaded_purchases(conform_purchases(read_raw(spark, root, "user_purchase")))


def purchase_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Purchase export lines refused by the purchase table, with a failing column."""
    return refused_purchases(conform_purchases(read_raw(spark, root, "user_purchase")))


def clean(purchases: DataFrame, token: str = "&quote") -> DataFrame:
    """Replace every double quote in ``detail`` by ``token``; nothing else changes."""
    return purchases.withColumn("detail", text.replace_all(F.col("detail"), '"', token))


def clean_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Staged purchases: the loaded purchase table with quotes in ``detail`` replaced."""
    return clean(load_purchase_table(spark, root))


# ---------------------------------------------------------------- SQL statements of the same results
# DuckDB SQL over the raw tables (as views named like them) that states what the
# staging jobs return, written independently of Spark's XML reader: it finds
# the first record with patterns and decodes the predefined XML entities.  The
# tests compare the jobs with these statements.

def _xml_text(tag: str) -> str:
    """Texts of every ``tag`` element in ``rec`` (empty element gives '')."""
    return f"regexp_extract_all(rec, '<{tag}>([^<]*)</{tag}>|<{tag}\\s*/>', 1)"


def _decoded_last(list_col: str) -> str:
    v = f"{list_col}[-1]"
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "''"), ("&amp;", "&")):
        v = f"replace({v}, '{entity}', '{char}')"
    return f"nullif({v}, '')"


SHREDDED_LOGS_CTE = f"""
logs_located AS (
  SELECT id_review, log,
         regexp_extract(log, '^<([A-Za-z_][A-Za-z0-9_.-]*)>', 1) AS root_tag,
         regexp_matches(log, '(?s)^<[A-Za-z_][A-Za-z0-9_.-]*>\\s*<log>.*?</log>') AS has_record,
         regexp_extract(log, '(?s)^<[A-Za-z_][A-Za-z0-9_.-]*>\\s*<log>(.*?)</log>', 1) AS rec
  FROM log_reviews
),
logs_tagged AS (
  SELECT id_review, log, root_tag, has_record,
         {_xml_text('logDate')} AS t_date, {_xml_text('device')} AS t_device,
         {_xml_text('os')} AS t_os, {_xml_text('location')} AS t_location,
         {_xml_text('ipAddress')} AS t_ip, {_xml_text('phoneNumber')} AS t_phone
  FROM logs_located
),
shredded_logs AS (
  SELECT id_review, log,
    CASE
      WHEN log IS NULL THEN 'null_log'
      WHEN root_tag = '' OR NOT has_record OR NOT ends_with(rtrim(log), '</' || root_tag || '>') THEN 'malformed'
      WHEN len(t_date) = 0 OR len(t_device) = 0 OR len(t_os) = 0 OR len(t_location) = 0
           OR len(t_ip) = 0 OR len(t_phone) = 0 THEN 'missing_tag'
      WHEN coalesce({_decoded_last('t_os')}, '') NOT IN
           ('Microsoft Windows', 'Linux', 'Apple iOS', 'Apple MacOS', 'Google Android') THEN 'unknown_os'
    END AS reason,
    id_review AS log_id,
    {_decoded_last('t_date')} AS log_date,
    {_decoded_last('t_device')} AS device,
    {_decoded_last('t_os')} AS os,
    {_decoded_last('t_location')} AS location,
    {_decoded_last('t_ip')} AS ip,
    {_decoded_last('t_phone')} AS phone_number,
    CASE {_decoded_last('t_os')}
      WHEN 'Microsoft Windows' THEN 'Chrome' WHEN 'Google Android' THEN 'Chrome'
      WHEN 'Linux' THEN 'Firefox' WHEN 'Apple iOS' THEN 'Safari' WHEN 'Apple MacOS' THEN 'Safari'
    END AS browser
  FROM logs_tagged
)"""

STAGED_REVIEWS_CTE = """
staged_reviews AS (
  SELECT cid AS user_id, id_review AS review_id,
         CASE WHEN strpos(review_str, 'good') > 0 THEN 1 ELSE 0 END AS positive_review
  FROM movie_review
)"""

CLASSIFY_REVIEWS_SQL = f"WITH {STAGED_REVIEWS_CTE} SELECT * FROM staged_reviews"

PARSE_LOGS_SQL = f"""WITH {SHREDDED_LOGS_CTE}
SELECT log_id, log_date, device, os, location, ip, phone_number, browser
FROM shredded_logs WHERE reason IS NULL"""

LOG_REJECTS_SQL = f"""WITH {SHREDDED_LOGS_CTE}
SELECT id_review, log, reason FROM shredded_logs WHERE reason IS NOT NULL"""


def _sql_int(c: str) -> str:
    t = f"trim({c}, ' ')"
    return (f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.0*)?$') "
            f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END")


def _sql_int_ok(c: str) -> str:
    t = f"trim({c}, ' ')"
    return f"({c} IS NULL OR {t} = '' OR ({_sql_int(c)}) IS NOT NULL)"


_PRICE = ("CASE WHEN regexp_matches(trim(raw_unit_price, ' '), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') "
          "AND abs(round(TRY_CAST(trim(raw_unit_price, ' ') AS DECIMAL(38,10)), 3)) < 100000 "
          "THEN round(TRY_CAST(trim(raw_unit_price, ' ') AS DECIMAL(38,10)), 3)::DECIMAL(8,3) END")
_STAMP = ("CASE WHEN regexp_matches(trim(raw_invoice_date, ' '), "
          "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') "
          "THEN TRY_STRPTIME(trim(raw_invoice_date, ' '), '%Y-%m-%d %H:%M:%S') END")

CONFORMED_PURCHASES_CTE = f"""
purchases_raw AS (
  SELECT InvoiceNo AS raw_invoice_no, StockCode AS raw_stock_code, Description AS raw_description,
         Quantity AS raw_quantity, InvoiceDate AS raw_invoice_date, UnitPrice AS raw_unit_price,
         CustomerID AS raw_customer_id, Country AS raw_country
  FROM user_purchase
),
purchases_typed AS (
  SELECT *,
    raw_invoice_no AS invoice_number, raw_stock_code AS stock_code,
    coalesce(raw_description, '') AS detail,
    {_sql_int('raw_quantity')} AS quantity, {_STAMP} AS invoice_date, {_PRICE} AS unit_price,
    {_sql_int('raw_customer_id')} AS customer_id, raw_country AS country
  FROM purchases_raw
),
conformed_purchases AS (
  SELECT *,
    CASE
      WHEN NOT {_sql_int_ok('raw_quantity')} THEN 'quantity'
      WHEN NOT (raw_invoice_date IS NULL OR trim(raw_invoice_date, ' ') = ''
                OR invoice_date IS NOT NULL) THEN 'invoice_date'
      WHEN NOT (raw_unit_price IS NULL OR trim(raw_unit_price, ' ') = ''
                OR unit_price IS NOT NULL) THEN 'unit_price'
      WHEN NOT {_sql_int_ok('raw_customer_id')} THEN 'customer_id'
      WHEN length(invoice_number) > 10 THEN 'invoice_number'
      WHEN length(stock_code) > 20 THEN 'stock_code'
      WHEN length(detail) > 1000 THEN 'detail'
      WHEN length(country) > 20 THEN 'country'
    END AS reason
  FROM purchases_typed
),
loaded_purchases AS (
  SELECT invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country
  FROM conformed_purchases WHERE reason IS NULL
)"""

LOAD_PURCHASE_TABLE_SQL = f"WITH {CONFORMED_PURCHASES_CTE} SELECT * FROM loaded_purchases"

PURCHASE_REJECTS_SQL = f"""WITH {CONFORMED_PURCHASES_CTE}
SELECT raw_invoice_no AS InvoiceNo, raw_stock_code AS StockCode, raw_description AS Description,
       raw_quantity AS Quantity, raw_invoice_date AS InvoiceDate, raw_unit_price AS UnitPrice,
       raw_customer_id AS CustomerID, raw_country AS Country, reason
FROM conformed_purchases WHERE reason IS NOT NULL"""

CLEAN_PURCHASES_SQL = f"""WITH {CONFORMED_PURCHASES_CTE}
SELECT invoice_number, stock_code, replace(detail, '"', '&quote') AS detail, quantity, invoice_date,
       unit_price, customer_id, country
FROM loaded_purchases"""
