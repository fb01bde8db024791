"""The data checks of the published models, driven by the rules table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.operators.quality import Check, run_checks, violation_rows
from snapmart.plans import models
from snapmart.sinks.tables import materialize


def load_checks(rules: DataFrame) -> list[Check]:
    """The enabled rules of a rules table as checks, ordered by rule id.

    Rules are configuration, read once to build the check expressions.
    """
    rows = rules.where(F.col("enabled")).orderBy("rule_id").collect()
    return [
        Check(
            rule_id=r["rule_id"], model=r["model"], kind=r["check_kind"], columns=tuple(r["column_names"]),
            min_value=r["min_value"], max_value=r["max_value"],
            inclusive=True if r["inclusive"] is None else bool(r["inclusive"]),
            accepted=tuple(r["accepted"] or ()),
        )
        for r in rows
    ]


def published_models(history: DataFrame) -> dict[str, DataFrame]:
    """The checked models built from appended history, by rules-table name.

    Versions are resolved once and the current rows are materialized in the
    shared checkpoint folder; every model reads that copy, so the history is
    shuffled once however many models and checks read it.
    """
    staging = models.rename_to_staging(materialize(models.current_history(history)))
    enriched = models.enriched_assets(staging)
    return {
        "staging_assets": staging,
        "enriched_assets": enriched,
        "top_assets": models.top_assets(enriched),
        "market_overview": models.market_overview_of_staging(staging),
    }


def check_suite(model_tables: dict[str, DataFrame], rules: DataFrame) -> DataFrame:
    """One report row per enabled rule: failures and whether it passed."""
    report = run_checks(model_tables, load_checks(rules))
    return report.select("rule_id", "model", "check_kind", "column_name", "failures", "passed")


def check_violations(model_tables: dict[str, DataFrame], rules: DataFrame) -> DataFrame:
    """Every model row breaking an enabled not-null, range or accepted-values rule."""
    return violation_rows(model_tables, load_checks(rules))


class ChecksFailed(RuntimeError):
    """Raised after the report is written when any check failed."""


def enforce(report_rows) -> None:
    """Fail the job if any row of a collected report did not pass."""
    failed = [r["rule_id"] for r in report_rows if not r["passed"]]
    if failed:
        raise ChecksFailed(f"{len(failed)} data checks failed: rules {failed}")
