"""Schemas and column lists of every layer.

The payload keys, staging columns and mart columns are fixed by the warehouse
design: the raw layer mirrors the market API objects, staging holds them typed
under the key ``(load_date, id)``, and the marts project staging.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(38, 18)

# The 29 top-level keys of one coin object returned by the markets endpoint,
# in the order the API sends them.
PAYLOAD_KEYS = [
    "id", "symbol", "name", "image", "current_price", "market_cap", "market_cap_rank",
    "fully_diluted_valuation", "total_volume", "high_24h", "low_24h", "price_change_24h",
    "price_change_percentage_24h", "market_cap_change_24h", "market_cap_change_percentage_24h",
    "circulating_supply", "total_supply", "max_supply", "ath", "ath_change_percentage",
    "ath_date", "atl", "atl_change_percentage", "atl_date", "roi", "last_updated",
    "price_change_percentage_1h_in_currency", "price_change_percentage_24h_in_currency",
    "price_change_percentage_7d_in_currency",
]

TEXT_KEYS = ["id", "symbol", "name", "image"]
TIMESTAMP_KEYS = ["ath_date", "atl_date", "last_updated"]
ROI_PARTS = ["roi_times", "roi_currency", "roi_percentage"]

# Numeric payload keys, market_cap_rank included.
NUMERIC_KEYS = [k for k in PAYLOAD_KEYS if k not in TEXT_KEYS + TIMESTAMP_KEYS + ["roi"]]
# Numeric keys held as DECIMAL(38,18) in staging.
MEASURE_KEYS = [k for k in NUMERIC_KEYS if k != "market_cap_rank"]

# Raw layer: the flattened objects, values as decoded from JSON, plus load_date.
RAW_COLUMNS = PAYLOAD_KEYS + ROI_PARTS + ["load_date"]


def _raw_type(name: str) -> T.DataType:
    if name in TEXT_KEYS or name in TIMESTAMP_KEYS or name in ("roi_currency", "load_date"):
        return T.StringType()
    if name == "roi":
        return T.IntegerType()
    return T.DoubleType()


RAW_SCHEMA = T.StructType([T.StructField(c, _raw_type(c), True) for c in RAW_COLUMNS])

# Typed staging table: 34 columns, key (load_date, id).
STAGING_COLUMNS = ["load_date"] + PAYLOAD_KEYS + ROI_PARTS + ["inserted_at"]


def _staging_type(name: str) -> T.DataType:
    if name == "load_date":
        return T.DateType()
    if name in TEXT_KEYS or name == "roi_currency":
        return T.StringType()
    if name in TIMESTAMP_KEYS or name == "inserted_at":
        return T.TimestampNTZType()
    if name in ("roi", "market_cap_rank"):
        return T.IntegerType()
    return DEC


# Every field is nullable in the schema: Parquet cannot enforce NOT NULL, so the
# loaders check the key columns themselves.
STAGING_SCHEMA = T.StructType([T.StructField(c, _staging_type(c), True) for c in STAGING_COLUMNS])
STAGING_KEY = ["load_date", "id"]

# Element schema used to decode one coin object with exact decimals. Timestamps
# stay text until they are cast, so that the trailing 'Z' can be dropped.
ROI_STRUCT_TYPED = T.StructType([
    T.StructField("times", DEC), T.StructField("currency", T.StringType()),
    T.StructField("percentage", DEC),
])
TYPED_ELEMENT_SCHEMA = T.StructType([
    T.StructField(k, (T.StringType() if k in TEXT_KEYS + TIMESTAMP_KEYS
                      else ROI_STRUCT_TYPED if k == "roi" else DEC), True)
    for k in PAYLOAD_KEYS
])

# Element schema used when landing raw rows: values as JSON decodes them.
ROI_STRUCT_RAW = T.StructType([
    T.StructField("times", T.DoubleType()), T.StructField("currency", T.StringType()),
    T.StructField("percentage", T.DoubleType()),
])
RAW_ELEMENT_SCHEMA = T.StructType([
    T.StructField(k, (T.StringType() if k in TEXT_KEYS + TIMESTAMP_KEYS
                      else ROI_STRUCT_RAW if k == "roi" else T.DoubleType()), True)
    for k in PAYLOAD_KEYS
])

PAYLOADS_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("endpoint", T.StringType()), T.StructField("request", T.StringType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("payload", T.StringType()),
])

# Staging view (26 columns): staging name -> view name, in view order.
STG_MARKETS_COLUMNS = [
    ("load_date", "load_date"), ("id", "coin_id"), ("symbol", "symbol"), ("name", "name"),
    ("image", "image"), ("current_price", "price"), ("market_cap", "market_cap"),
    ("market_cap_rank", "market_cap_rank"), ("total_volume", "volume"),
    ("high_24h", "high_24h"), ("low_24h", "low_24h"), ("price_change_24h", "price_change_24h"),
    ("price_change_percentage_24h", "price_change_percentage_24h"),
    ("market_cap_change_24h", "market_cap_change_24h"),
    ("market_cap_change_percentage_24h", "market_cap_change_percentage_24h"),
    ("circulating_supply", "circulating_supply"), ("total_supply", "total_supply"),
    ("max_supply", "max_supply"), ("ath", "ath"), ("ath_change_percentage", "ath_change_percentage"),
    ("ath_date", "ath_date"), ("atl", "atl"), ("atl_change_percentage", "atl_change_percentage"),
    ("atl_date", "atl_date"), ("last_updated", "last_updated"), ("inserted_at", "ingested_at"),
]

DIM_COIN_COLUMNS = ["coin_id", "symbol", "name", "ath", "ath_date", "atl", "atl_date"]

FCT_MARKET_DAILY_COLUMNS = [
    "load_date", "coin_id", "price", "high_24h", "low_24h", "price_change_24h",
    "price_change_percentage_24h", "market_cap", "market_cap_rank", "market_cap_change_24h",
    "market_cap_change_percentage_24h", "volume", "circulating_supply", "total_supply",
    "max_supply", "last_updated", "ingested_at",
]
