"""Column layouts of every layer, from the API record to the marts."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve fields of an asset record in the provider's response, in order.
RECORD_FIELDS = (
    "id", "rank", "symbol", "name", "supply", "maxSupply", "marketCapUsd",
    "volumeUsd24Hr", "priceUsd", "changePercent24Hr", "vwap24Hr", "explorer",
)

# Every record field is read as text; casts happen in the refine step.
RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])

# The response envelope: provider timestamp (epoch ms) and the record list.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("timestamp", T.LongType()),
    T.StructField("data", T.ArrayType(RECORD_SCHEMA)),
])

# Raw layer: record fields as received plus the run stamp.
RAW_SCHEMA = T.StructType(
    list(RECORD_SCHEMA.fields)
    + [
        T.StructField("timestamp", T.LongType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("load_datetime", T.StringType()),
    ]
)

PRICE = T.DecimalType(28, 8)
CHANGE = T.DecimalType(18, 8)
CAP = T.DecimalType(38, 2)
SHARE = T.DecimalType(5, 2)

# Core layer: one typed row per (asset_id, load_date); every column nullable.
CORE_SCHEMA = T.StructType([
    T.StructField("asset_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("asset_name", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("price_usd", PRICE),
    T.StructField("change_24h", CHANGE),
    T.StructField("market_cap", CAP),
    T.StructField("load_datetime", T.TimestampType()),
    T.StructField("load_date", T.DateType()),
])
CORE_COLUMNS = tuple(f.name for f in CORE_SCHEMA.fields)
CORE_KEY = ("asset_id", "load_date")

# Warehouse history: the core columns, never NULL, plus the append batch.
HISTORY_SCHEMA = T.StructType(
    [T.StructField(f.name, f.dataType, False) for f in CORE_SCHEMA.fields]
    + [T.StructField("batch_id", T.LongType(), False)]
)
HISTORY_COLUMNS = tuple(f.name for f in HISTORY_SCHEMA.fields)
HISTORY_VERSION = ("load_datetime", "batch_id")

# Values stored for a NULL in the never-NULL history columns.
HISTORY_DEFAULTS = {"symbol": "", "asset_name": "", "rank": 0, "change_24h": 0}

# Staging: history renamed to the reporting vocabulary.
STAGING_RENAMES = {"rank": "market_rank", "change_24h": "price_change_24h_pct", "load_datetime": "loaded_at"}
STAGING_COLUMNS = (
    "asset_id", "symbol", "asset_name", "market_rank", "price_usd",
    "price_change_24h_pct", "market_cap", "loaded_at", "load_date",
)

ENRICHED_COLUMNS = STAGING_COLUMNS + (
    "market_share_pct", "rank_category", "price_movement_category", "price_change_usd",
)

TOP_ASSETS_COLUMNS = (
    "load_date", "asset_id", "symbol", "asset_name", "market_rank", "price_usd",
    "price_change_24h_pct", "price_change_usd", "market_cap", "market_share_pct",
    "rank_category", "price_movement_category",
)

OVERVIEW_COLUMNS = (
    "load_date", "total_market_cap", "btc_dominance_pct", "eth_dominance_pct",
    "avg_change_24h", "highest_price_symbol", "top_gainer_symbol", "top_loser_symbol",
    "market_sentiment",
)

SUMMARY_COLUMNS = (
    "load_date", "total_assets", "total_market_cap", "avg_market_cap", "avg_price",
    "max_price", "min_price", "avg_change_24h", "growing_count", "declining_count",
    "top_10_count", "top_50_count", "strong_growth_count", "growth_count",
    "decline_count", "strong_decline_count", "load_datetime",
)
