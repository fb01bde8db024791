"""The rules-table checks against a plain Python evaluation of every rule."""

from __future__ import annotations

from decimal import Decimal

import pytest

from table_sets import tables
from snapmart import queries
from snapmart.plans.checks import published_models


def _text(v):
    return None if v is None else str(v)


def _python_checks(models, rules):
    report, violations = {}, []
    for r in rules:
        if not r["enabled"]:
            continue
        rows = models[r["model"]]
        cols = list(r["column_names"])
        if r["check_kind"] == "unique_combination":
            seen = {}
            for row in rows:
                key = tuple(row[c] for c in cols)
                seen[key] = seen.get(key, 0) + 1
            report[r["rule_id"]] = sum(1 for n in seen.values() if n > 1)
            continue
        c = cols[0]
        if r["check_kind"] == "not_null":
            bad = [row for row in rows if row[c] is None]
        elif r["check_kind"] == "accepted_range":
            lo = None if r["min_value"] is None else Decimal(repr(r["min_value"]))
            hi = None if r["max_value"] is None else Decimal(repr(r["max_value"]))
            inclusive = r["inclusive"] is not False

            def out(v):
                v = Decimal(str(v))
                if lo is not None and (v < lo if inclusive else v <= lo):
                    return True
                return hi is not None and (v > hi if inclusive else v >= hi)

            bad = [row for row in rows if row[c] is not None and out(row[c])]
        else:
            bad = [row for row in rows if row[c] is not None and row[c] not in list(r["accepted"])]
        report[r["rule_id"]] = len({row[c] for row in bad}) if r["check_kind"] == "accepted_values" else len(bad)
        for row in bad:
            violations.append((r["rule_id"], row.asDict().get("asset_id"), row["load_date"],
                               None if r["check_kind"] == "not_null" else _text(row[c])))
    return report, violations


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_checks_match_a_plain_evaluation(spark, sf):
    t = tables(sf)
    hist = spark.read.parquet(f"{t}/asset_history.parquet")
    models = {name: df.collect() for name, df in published_models(hist).items()}
    rules = spark.read.parquet(f"{t}/quality_rules.parquet").collect()
    want_report, want_rows = _python_checks(models, rules)
    got = {r["rule_id"]: (r["failures"], r["passed"]) for r in queries.check_suite(spark, t).collect()}
    assert got == {k: (v, v == 0) for k, v in want_report.items()}
    got_rows = [tuple(r) for r in queries.check_violation_rows(spark, t).collect()]
    assert sorted(got_rows, key=repr) == sorted(want_rows, key=repr)
