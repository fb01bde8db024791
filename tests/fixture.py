"""A small raw layer with a known answer for every model.

Made up for the tests: fifteen raw records over two days, chosen to hit every
boundary of the labels, the version order and the filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from snapmart.schemas import RAW_SCHEMA

# load_date, hour of the run (loader clock), id, symbol, rank, priceUsd, changePercent24Hr, marketCapUsd
RECORDS = [
    ("2026-02-15", 9, "bitcoin", "BTC", "1", "50000", "2", "600"),
    ("2026-02-15", 9, "ethereum", "ETH", "2", "3000", "-2", "400"),
    ("2026-02-16", 9, "bitcoin", "BTC", "1", "51000", "1", "610"),
    ("2026-02-16", 10, "bitcoin", "BTC", "1", "52000", "10", "625"),
    ("2026-02-16", 9, "ethereum", "ETH", "2", "2700", "-10", "250"),
    ("2026-02-16", 10, "ethereum", "ETH", "2", "n/a", "-9", "255"),
    ("2026-02-16", 9, "alpha", "ALP", "10", "2", "10.00000001", "60"),
    ("2026-02-16", 9, "beta", "BET", "11", "1.5", "0", "30"),
    ("2026-02-16", 9, "gamma", "GAM", "50", "0.5", "-9.99999999", "20"),
    ("2026-02-16", 9, "delta", "DLT", "51", "0.25", "25", "8"),
    ("2026-02-16", 9, "omega", "OMG", "100", "0.1", "-30", "5"),
    ("2026-02-16", 9, "tail", "TAL", "101", "0.01", None, "2"),
    ("2026-02-16", 9, "dust", "DST", "102", "0.000000004", "1", "1"),
    ("2026-02-16", 9, "nocap", "NOC", "103", "1", "1", None),
    ("2026-02-16", 9, "negcap", "NEG", "104", "1", "1", "-5"),
]


def raw_fixture(spark: SparkSession) -> DataFrame:
    rows = []
    for day, hour, asset, symbol, rank, price, change, cap in RECORDS:
        rows.append(tuple(
            {"id": asset, "rank": rank, "symbol": symbol, "name": asset.capitalize(), "priceUsd": price,
             "changePercent24Hr": change, "marketCapUsd": cap}.get(f.name)
            for f in RAW_SCHEMA.fields[:12]
        ) + (1771000000000, dt.date.fromisoformat(day), f"{day} {hour:02d}:00:00"))
    return spark.createDataFrame(rows, RAW_SCHEMA)
