"""Refine step: raw records to the clean core table, and its reports.

Raw records keep every field as received text. Refining types nine of them,
drops rows without a positive price and market cap, and keeps one row per
(asset_id, load_date). The reports here explain what refining did: how many
rows it read, kept and dropped, and why.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.functions.text import decimal_from_text, instant_from_clock, int_from_text
from snapmart.operators.dedup import keep_latest
from snapmart.schemas import CORE_COLUMNS, CORE_KEY

# Raw fields profiled for missing and unreadable values, in report order.
PROFILED_FIELDS = ("rank", "symbol", "name", "priceUsd", "changePercent24Hr", "marketCapUsd")


def typed_fields(raw: DataFrame) -> dict[str, Column]:
    """The nine core columns as expressions over raw text.

    Unreadable text becomes NULL; values are rounded half away from zero to
    the column's scale; ``load_datetime`` is the loader's UTC+3 clock text
    (a column that already holds timestamps is taken as it is).
    """
    clock_is_text = dict(raw.dtypes).get("load_datetime") == "string"
    return {
        "asset_id": F.col("id"),
        "symbol": F.col("symbol"),
        "asset_name": F.col("name"),
        "rank": int_from_text(F.col("rank")),
        "price_usd": decimal_from_text(F.col("priceUsd"), 28, 8),
        "change_24h": decimal_from_text(F.col("changePercent24Hr"), 18, 8),
        "market_cap": decimal_from_text(F.col("marketCapUsd"), 38, 2),
        "load_datetime": instant_from_clock(F.col("load_datetime")) if clock_is_text
        else F.col("load_datetime").cast("timestamp"),
        "load_date": F.col("load_date"),
    }


def cast_raw_assets(raw: DataFrame) -> DataFrame:
    """Every raw row typed into the nine core columns; other fields dropped."""
    return raw.select(*[e.alias(n) for n, e in typed_fields(raw).items()])


def is_valid(price: Column, cap: Column) -> Column:
    """Price and market cap both present and above zero (after the cast).

    A NULL compares to NULL, never true, so a missing value fails without a
    separate test (and each cast is evaluated once).
    """
    return F.coalesce((price > 0) & (cap > 0), F.lit(False))


def core_order() -> list[Column]:
    """Which row of an (asset_id, load_date) wins, best first.

    The newest load time; then the greatest price, market cap and change
    (NULL lowest); then the smallest symbol, name and rank (NULL last).
    """
    return [
        F.col("load_datetime").desc_nulls_last(),
        F.col("price_usd").desc_nulls_last(),
        F.col("market_cap").desc_nulls_last(),
        F.col("change_24h").desc_nulls_last(),
        F.col("symbol").asc_nulls_last(),
        F.col("asset_name").asc_nulls_last(),
        F.col("rank").asc_nulls_last(),
    ]


def refine(typed: DataFrame) -> DataFrame:
    """Filter typed rows to positive price and cap, then keep one row per key.

    The filter runs first, so an older valid row beats a newer invalid one.
    Running it on its own output changes nothing.
    """
    valid = typed.where(is_valid(F.col("price_usd"), F.col("market_cap")))
    return keep_latest(valid, CORE_KEY, core_order()).select(*CORE_COLUMNS)


def build_core(raw: DataFrame) -> DataFrame:
    """Raw layer to the clean core table: cast, filter, one row per asset and day."""
    return refine(cast_raw_assets(raw))


def audit_counts(raw: DataFrame) -> DataFrame:
    """Per load date: raw rows read, rows passing the filter, rows core keeps.

    Core keeps one row per asset among the valid rows, so the kept count is
    the number of distinct assets among them; one aggregate gives all three.
    """
    t = typed_fields(raw)
    valid = is_valid(t["price_usd"], t["market_cap"])
    return raw.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(valid).cast("long").alias("rows_valid"),
        F.count_distinct(F.when(valid, t["asset_id"])).cast("long").alias("rows_kept"),
    )


# Raw fields that decide a row's typed values and its quarantine entry.
RECORD_IDENTITY = ("id", "load_date", "load_datetime", "symbol", "name", "rank", "priceUsd",
                   "changePercent24Hr", "marketCapUsd")


def _reason(t: dict[str, Column]) -> Column:
    price, cap = t["price_usd"], t["market_cap"]
    return (
        F.when(price.isNull(), "bad_price")
        .when(price <= 0, "nonpositive_price")
        .when(cap.isNull(), "missing_cap")
        .when(cap <= 0, "nonpositive_cap")
    )


def _file_row_identity(raw: DataFrame) -> list[Column] | None:
    """(file, row index) of each row of a file scan; None for other DataFrames."""
    ident = [F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row")]
    try:
        raw.select(*ident).schema
    except AnalysisException:
        return None
    return ident


def rejected_raw_rows(raw: DataFrame) -> DataFrame:
    """Raw rows the refine step drops, each with the first reason that applies.

    Reasons in order: bad_price (no readable price), nonpositive_price,
    missing_cap, nonpositive_cap, else superseded (valid, but another row won
    its asset and day). Rejected plus kept rows are all raw rows.

    Invalid rows go straight from the scan to the output. Each valid row
    carries its place in the stored files (file, row index), a stable
    identity; the winner of each key is chosen with the refine step's
    partial group limit, that identity breaking full ties, and superseded
    rows are the valid rows whose identity did not win - an anti-join on a
    unique, uniformly hashed key. No group of repeated records, however
    large, is gathered in one task.
    """
    identity = _file_row_identity(raw)
    if identity is None:
        return _rejected_by_counting(raw)
    t = typed_fields(raw)
    out_cols = ["id", "load_date", "load_datetime", "priceUsd", "marketCapUsd", "reason"]
    rows = raw.select(
        "id", "load_date", "load_datetime", "priceUsd", "marketCapUsd", *identity,
        *[t[c].alias(f"__{c}") for c in CORE_COLUMNS if c != "load_date"],
        _reason(t).alias("reason"),
    )
    invalid = rows.where(F.col("reason").isNotNull()).select(*out_cols)
    valid = rows.where(F.col("reason").isNull())
    by_value = [
        F.col("__load_datetime").desc_nulls_last(), F.col("__price_usd").desc_nulls_last(),
        F.col("__market_cap").desc_nulls_last(), F.col("__change_24h").desc_nulls_last(),
        F.col("__symbol").asc_nulls_last(), F.col("__asset_name").asc_nulls_last(), F.col("__rank").asc_nulls_last(),
        F.col("__file").asc(), F.col("__row").asc(),
    ]
    winners = keep_latest(valid, ["__asset_id", "load_date"], by_value).select("__file", "__row")
    superseded = (valid.join(winners, ["__file", "__row"], "left_anti")
                  .withColumn("reason", F.lit("superseded")).select(*out_cols))
    return invalid.unionByName(superseded)


def _rejected_by_counting(raw: DataFrame) -> DataFrame:
    """``rejected_raw_rows`` for raw rows that were not read from files.

    Raw rows are first counted per distinct record (a partial aggregate, so
    repeated records collapse before the shuffle) and only distinct records
    are cast. The winner of each key is chosen among the valid records with
    the refine step's partial group limit; every other valid record is
    superseded in all its copies, the winner in all copies but one. Records
    are matched on their full content, so no row ids are needed and a hot
    key is never gathered in one task.
    """
    records = raw.groupBy(*RECORD_IDENTITY).agg(F.count(F.lit(1)).alias("copies"))
    t = typed_fields(raw)
    price, cap = t["price_usd"], t["market_cap"]
    reason = (
        F.when(price.isNull(), "bad_price")
        .when(price <= 0, "nonpositive_price")
        .when(cap.isNull(), "missing_cap")
        .when(cap <= 0, "nonpositive_cap")
    )
    # Evaluated on the counted records: referring to the count keeps the
    # optimizer from pushing the reason below the aggregate into every branch,
    # so all branches share one scan and one shuffle.
    flagged = records.withColumn("reason", F.when(F.col("copies") > 0, reason))
    out_cols = ["id", "load_date", "load_datetime", "priceUsd", "marketCapUsd", "reason"]

    def expand(df: DataFrame, n) -> DataFrame:
        """One row per copy: ``n`` copies of each record."""
        return (df.where(n > 0)
                .select("*", F.explode(F.sequence(F.lit(1).cast("long"), n.cast("long"))).alias("__copy"))
                .select(*out_cols))

    invalid = expand(flagged.where(F.col("reason").isNotNull()), F.col("copies"))
    valid = flagged.where(F.col("reason").isNull())
    typed = valid.select("*", *[t[c].alias(f"__{c}") for c in CORE_COLUMNS if c != "load_date"])
    by_value = [
        F.col("__load_datetime").desc_nulls_last(), F.col("__price_usd").desc_nulls_last(),
        F.col("__market_cap").desc_nulls_last(), F.col("__change_24h").desc_nulls_last(),
        F.col("__symbol").asc_nulls_last(), F.col("__asset_name").asc_nulls_last(), F.col("__rank").asc_nulls_last(),
    ] + [F.col(c).asc_nulls_last() for c in RECORD_IDENTITY if c not in ("id", "load_date")]
    winners = keep_latest(typed, ["__asset_id", "load_date"], by_value).select(
        *[F.col(c).alias(f"w_{c}") for c in RECORD_IDENTITY], F.lit(1).alias("won"))
    same = None
    for c in RECORD_IDENTITY:
        cond = valid[c].eqNullSafe(winners[f"w_{c}"])
        same = cond if same is None else same & cond
    marked = valid.join(winners, same, "left").withColumn("reason", F.lit("superseded"))
    superseded = expand(marked, F.col("copies") - F.coalesce(F.col("won"), F.lit(0)))
    return invalid.unionByName(superseded)


def raw_null_profile(raw: DataFrame) -> DataFrame:
    """Per date and core field: rows, missing values and unreadable values.

    Unreadable means present but NULL after the cast (never for symbol and
    name). One aggregate per date, then unpivoted to one row per field.
    """
    casts = {
        "rank": int_from_text(F.col("rank")),
        "symbol": F.col("symbol"),
        "name": F.col("name"),
        "priceUsd": decimal_from_text(F.col("priceUsd"), 28, 8),
        "changePercent24Hr": decimal_from_text(F.col("changePercent24Hr"), 18, 8),
        "marketCapUsd": decimal_from_text(F.col("marketCapUsd"), 38, 2),
    }
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for f in PROFILED_FIELDS:
        aggs.append(F.count_if(F.col(f).isNull()).cast("long").alias(f"n__{f}"))
        aggs.append(F.count_if(F.col(f).isNotNull() & casts[f].isNull()).cast("long").alias(f"u__{f}"))
    per_day = raw.groupBy("load_date").agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"n__{f}").alias("null_rows"), F.col(f"u__{f}").alias("unreadable_rows"))
        for f in PROFILED_FIELDS
    ])
    return per_day.select("load_date", "total_rows", F.inline(entries)).select(
        "load_date", "field", "total_rows", "null_rows", "unreadable_rows")


def late_labelled_runs(raw: DataFrame) -> DataFrame:
    """Runs stored under a date other than the day they ran on the loader's clock.

    A run is the rows sharing (load_date, load_datetime). Backfills label a
    run with an earlier date; ``lag_days`` is run date minus label.
    """
    runs = raw.groupBy("load_date", "load_datetime").agg(F.count(F.lit(1)).alias("run_rows"))
    run_date = F.substring(F.col("load_datetime"), 1, 10).try_cast("date")
    return (
        runs.withColumn("run_date", run_date)
        .where(F.col("run_date") != F.col("load_date"))
        .select("load_date", "load_datetime", "run_date",
                F.datediff(F.col("run_date"), F.col("load_date")).cast("int").alias("lag_days"), "run_rows")
    )


def approx_distinct_assets_daily(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per load date: raw rows and an estimate of distinct asset ids.

    HyperLogLog++ sketches merge map-side, so the estimate costs one partial
    aggregate however many rows a day holds. With ``rsd=0.01`` the relative
    standard error is 1%, and small days are counted almost exactly. The
    estimate is capped at the row count, which it can never truly exceed.
    """
    return raw.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("row_total"),
        F.approx_count_distinct("id", rsd).alias("__approx"),
    ).select("load_date", "row_total", F.least(F.col("__approx"), F.col("row_total")).cast("long").alias("approx_assets"))


def last_run_per_date(raw: DataFrame) -> DataFrame:
    """The raw layer left after replaying runs in time order with partition overwrite.

    Each run replaces its own date's partition, so a date ends up holding
    exactly the rows of its latest run (``load_datetime`` text orders runs).
    The latest run per date is found with a small per-date aggregate that is
    joined back, rather than a window that would put a busy date in one task.
    """
    last = raw.groupBy("load_date").agg(F.max("load_datetime").alias("__last"))
    return (
        raw.join(last, "load_date", "inner")
        .where(F.col("load_datetime") == F.col("__last"))
        .select(*raw.columns)
    )
