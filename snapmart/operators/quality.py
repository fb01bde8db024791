"""Declarative data checks: not-null, accepted range, accepted values, uniqueness.

A check returns its violations; no violations means it passes, and an empty
table passes every check. NULL values pass range and accepted-values checks
(only not-null reports them).

Each check is a predicate on one row, so a whole suite over a model runs as
one aggregate (a count per check) instead of one scan per check.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL, ACCEPTED_RANGE, ACCEPTED_VALUES, UNIQUE_COMBINATION = (
    "not_null", "accepted_range", "accepted_values", "unique_combination")
CHECK_KINDS = (NOT_NULL, ACCEPTED_RANGE, ACCEPTED_VALUES, UNIQUE_COMBINATION)


@dataclass(frozen=True)
class Check:
    """One declarative check on one model."""

    rule_id: int
    model: str
    kind: str
    columns: tuple[str, ...]
    min_value: float | None = None
    max_value: float | None = None
    inclusive: bool = True
    accepted: tuple[str, ...] = ()

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)


def _bound(value: float) -> Column:
    """A numeric bound as an exact decimal literal, so decimal columns compare exactly."""
    return F.lit(Decimal(repr(float(value))))


def not_null(column: str) -> Column:
    """Violation predicate: the column is NULL."""
    return F.col(column).isNull()


def accepted_range(column: str, min_value=None, max_value=None, inclusive: bool = True) -> Column:
    """Violation predicate: a non-NULL value outside the bounds.

    Bounds are allowed values unless ``inclusive`` is false; a missing bound
    is no limit.
    """
    c = F.col(column)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < _bound(min_value)) if inclusive else (c <= _bound(min_value)))
    if max_value is not None:
        bad = bad | ((c > _bound(max_value)) if inclusive else (c >= _bound(max_value)))
    return c.isNotNull() & bad


def accepted_values(column: str, values: Sequence[str]) -> Column:
    """Violation predicate: a non-NULL value not in ``values`` (exact text)."""
    c = F.col(column)
    return c.isNotNull() & ~c.isin(*values)


def row_violation(check: Check) -> Column:
    """The violation predicate of a row-level check."""
    if check.kind == NOT_NULL:
        return not_null(check.columns[0])
    if check.kind == ACCEPTED_RANGE:
        return accepted_range(check.columns[0], check.min_value, check.max_value, check.inclusive)
    if check.kind == ACCEPTED_VALUES:
        return accepted_values(check.columns[0], check.accepted)
    raise ValueError(f"{check.kind} is not a row-level check")


def failure_count(check: Check) -> Column:
    """Aggregate expression counting a row-level check's failures.

    Not-null and range checks count rows; accepted-values checks count the
    distinct values outside the list.
    """
    if check.kind == ACCEPTED_VALUES:
        return F.count_distinct(F.when(row_violation(check), F.col(check.columns[0])))
    return F.count_if(row_violation(check))


def duplicate_combinations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Value combinations of ``columns`` that occur in more than one row."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def _report_row(check: Check, failures: Column) -> Column:
    return F.struct(
        F.lit(check.rule_id).cast("long").alias("rule_id"),
        F.lit(check.model).alias("model"),
        F.lit(check.kind).alias("check_kind"),
        F.lit(check.column_name).alias("column_name"),
        failures.cast("long").alias("failures"),
    )


def _no_rows(models: dict[str, DataFrame], schema: str) -> DataFrame:
    return next(iter(models.values())).sparkSession.createDataFrame([], schema)


def run_checks(models: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` on ``models``; one report row per check.

    Columns: rule_id, model, check_kind, column_name, failures, passed.
    Row-level checks of one model share a single aggregate; each uniqueness
    check is one grouped count. The report is one lazy DataFrame, empty
    without checks.
    """
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for check in checks:
        if check.model not in models:
            raise KeyError(f"check {check.rule_id} names unknown model {check.model!r}")
        missing = [c for c in check.columns if c not in models[check.model].columns]
        if missing:
            raise KeyError(f"check {check.rule_id} names unknown columns {missing} of {check.model!r}")
        if check.kind == UNIQUE_COMBINATION:
            dupes = duplicate_combinations(models[check.model], check.columns)
            parts.append(dupes.agg(F.count(F.lit(1)).alias("n")).select(
                F.inline(F.array(_report_row(check, F.col("n"))))))
        elif check.kind in CHECK_KINDS:
            by_model.setdefault(check.model, []).append(check)
        else:
            raise ValueError(f"unknown check kind {check.kind!r}")
    for model, model_checks in by_model.items():
        aggs = [failure_count(c).alias(f"f{i}") for i, c in enumerate(model_checks)]
        counts = models[model].agg(*aggs)
        rows = F.array(*[_report_row(c, F.col(f"f{i}")) for i, c in enumerate(model_checks)])
        parts.append(counts.select(F.inline(rows)))
    if not parts:
        return _no_rows(models, "rule_id long, model string, check_kind string, column_name string, failures long, passed boolean")
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0)


def violation_rows(models: dict[str, DataFrame], checks: Sequence[Check],
                   row_id: Sequence[str] = ("asset_id", "load_date")) -> DataFrame:
    """Every model row breaking a row-level check, one row per (check, row).

    Columns: rule_id, the model's ``row_id`` columns (NULL where the model
    lacks one) and bad_value, the checked value as text (NULL for not-null).
    Each model is read once: its rows carry an array of the checks they
    break, which is exploded.
    """
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for check in checks:
        if check.kind in (NOT_NULL, ACCEPTED_RANGE, ACCEPTED_VALUES):
            by_model.setdefault(check.model, []).append(check)
    for model, model_checks in by_model.items():
        df = models[model]
        hits = F.array(*[
            F.when(row_violation(c), F.struct(
                F.lit(c.rule_id).cast("long").alias("rule_id"),
                (F.lit(None) if c.kind == NOT_NULL else F.col(c.columns[0])).cast("string").alias("bad_value"),
            )) for c in model_checks
        ])
        ids = [(F.col(k) if k in df.columns else F.lit(None)).alias(f"__{k}") for k in row_id]
        exploded = df.select(*ids, F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("hit"))
        parts.append(exploded.select(
            F.col("hit.rule_id").alias("rule_id"),
            F.col("__asset_id").cast("string").alias("asset_id") if "asset_id" in row_id else F.lit(None),
            *[F.col(f"__{k}").alias(k) for k in row_id if k != "asset_id"],
            F.col("hit.bad_value").alias("bad_value"),
        ))
    if not parts:
        return _no_rows(models, "rule_id long, asset_id string, load_date date, bad_value string").select("rule_id", *row_id, "bad_value")
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report
