"""Properties of the refine step on generated raw layers.

Hypothesis builds small raw layers with dirty text (padding, exponents,
placeholders, repeated records, ties on the load time); Spark's refine step
is compared with a plain Python statement of its rules, and checked for
idempotence and for not depending on how the input is partitioned.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from oracle import normalized
from snapmart.plans import core
from snapmart.schemas import RAW_SCHEMA

NUMBER_TEXT = st.one_of(
    st.decimals(min_value=-1000, max_value=10**6, places=9, allow_nan=False, allow_infinity=False).map(str),
    st.sampled_from(["n/a", "", "NaN", "0", "-0", " 12.5\t", "1.5e-3", "4e-9", "-5", "7.", ".25", None]),
)
RAW_ROW = st.tuples(
    st.sampled_from(["bitcoin", "ethereum", "alpha"]),          # id
    st.sampled_from(["1", " 2 ", "3.7", "", None]),             # rank
    st.sampled_from(["BTC", "ETH", "btc", None]),               # symbol
    NUMBER_TEXT, NUMBER_TEXT, NUMBER_TEXT,                      # price, change, cap
    st.sampled_from([0, 1]),                                    # day
    st.sampled_from(["09:00:00", "10:00:00"]),                  # run time
)


def _dec(text, places):
    if text is None:
        return None
    body = text.strip(" \t")
    if not body or any(ch not in "0123456789.eE+-" for ch in body):
        return None
    try:
        v = Decimal(body).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v


def _int(text):
    if text is None:
        return None
    body = text.strip(" \t")
    if not body or any(ch not in "0123456789+-" for ch in body):
        return None
    try:
        v = int(body)
    except ValueError:
        return None
    return v if -2**31 <= v < 2**31 else None


def _python_refine(rows):
    best = {}
    for r in rows:
        price, change, cap = _dec(r[3], 8), _dec(r[4], 8), _dec(r[5], 2)
        if price is None or price <= 0 or cap is None or cap <= 0:
            continue
        day = dt.date(2026, 1, 1) + dt.timedelta(days=r[6])
        typed = (r[0], r[2], r[0].capitalize(), _int(r[1]), price, change, cap,
                 dt.datetime.combine(day, dt.time.fromisoformat(r[7])) - dt.timedelta(hours=3), day)

        def order(t):
            """Best first: newest time; greatest price, cap, change (NULL last); smallest texts, rank."""
            high = (lambda x: (1, 0) if x is None else (0, -x))
            low = (lambda x: (1, "") if x is None else (0, x))
            return (-t[7].timestamp(), high(t[4]), high(t[6]), high(t[5]),
                    low(t[1]), low(t[2]), (1, 0) if t[3] is None else (0, t[3]))

        key = (typed[0], typed[8])
        if key not in best or order(typed) < order(best[key]):
            best[key] = typed
    return list(best.values())


def _raw_df(spark, rows):
    data = []
    for r in rows:
        day = dt.date(2026, 1, 1) + dt.timedelta(days=r[6])
        fields = {"id": r[0], "rank": r[1], "symbol": r[2], "name": r[0].capitalize(), "priceUsd": r[3],
                  "changePercent24Hr": r[4], "marketCapUsd": r[5]}
        data.append(tuple(fields.get(f.name) for f in RAW_SCHEMA.fields[:12]) + (0, day, f"{day} {r[7]}"))
    return spark.createDataFrame(data, RAW_SCHEMA)


TIED_ROW = st.tuples(
    st.just("bitcoin"), st.sampled_from(["1", "2", None]), st.sampled_from(["BTC", "XBT", None]),
    st.just("100"), st.sampled_from(["1", "-2", None, "n/a"]), st.sampled_from(["500", "500.00", "700"]),
    st.just(0), st.just("09:00:00"),
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TIED_ROW, min_size=1, max_size=8))
def test_ties_follow_the_refine_order(spark, rows):
    assert normalized(core.build_core(_raw_df(spark, rows)).collect()) == normalized(_python_refine(rows))


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(RAW_ROW, min_size=0, max_size=25))
def test_refine_matches_python_and_is_stable(spark, rows):
    raw = _raw_df(spark, rows)
    got = core.build_core(raw)
    want = normalized(_python_refine(rows))
    assert normalized(got.collect()) == want
    assert normalized(core.build_core(raw.repartition(3)).collect()) == want
    assert normalized(core.refine(got).collect()) == want


# Made up for the test: response bodies of each kind the fetch rules tell apart.
BODIES = {
    "valid": '{"timestamp": 1, "data": [{"id": "bitcoin", "priceUsd": 1.50}]}',
    "null_ts": '{"timestamp": null, "data": [{"id": "eth"}]}',
    "empty": '{"timestamp": 1, "data": []}',
    "no_data": '{"timestamp": 1}',
    "truncated": '{"timestamp": 1, "data": [{"id": "bit',
    "html": "<html>rate limited</html>",
}
ATTEMPT = st.tuples(
    st.integers(min_value=1, max_value=4),                    # attempt_no
    st.sampled_from([200, 200, 200, 429, 500, None]),         # http_status
    st.sampled_from(sorted(BODIES)),                          # body kind
    st.booleans(),                                            # logged twice
)
