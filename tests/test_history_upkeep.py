"""Compaction of appended history, the summary kept in versions, and models found by a later session."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches_sql, normalized, sql_text
from snapmart import queries
from snapmart.operators.numbering import number_rows
from snapmart.plans import compaction, models
from snapmart.sinks import versions
from snapmart.sinks.versions import newest_commit, read_versioned
from table_sets import tables


def same(a, b):
    assert normalized(a.collect()) == normalized(b.collect())


def halves(spark):
    """The odd history cut in two at a batch: what was appended first and what came later."""
    hist = spark.read.parquet(f"{tables('odd')}/asset_history.parquet")
    batches = sorted(r[0] for r in hist.select("batch_id").distinct().collect())
    early = F.col("batch_id") <= batches[len(batches) // 2]
    return hist, hist.where(early), hist.where(~early)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["history_compaction", "summary_batches_applied"])
def test_results_match_sql(spark, name, sf):
    assert_matches_sql(getattr(queries, name)(spark, tables(sf)), tables(sf), sql_text(name))


def test_compaction_between_appends_gives_the_same_table(spark, scratch_dir, monkeypatch):
    hist, early, late = halves(spark)
    path = f"{scratch_dir}/history"
    compaction.append_batches(late, path)
    assert compaction.compact_history(spark, path)
    before = newest_commit(spark, path)
    assert compaction.compact_history(spark, path) == [] and newest_commit(spark, path) == before
    compaction.append_batches(early, path)  # older versions arrive late
    appended = read_versioned(spark, path)
    assert appended.count() > models.current_history(hist).count()

    def die(*_):
        raise RuntimeError("made up for the test: the driver dies with the new files written")

    with monkeypatch.context() as patched:
        patched.setattr(versions, "commit", die)
        with pytest.raises(RuntimeError):
            compaction.compact_history(spark, path)
    same(read_versioned(spark, path), appended)
    touched = compaction.compact_history(spark, path)
    assert set(touched) <= {r[0] for r in appended.select("load_month").distinct().collect()}
    same(read_versioned(spark, path).drop("load_month"), models.current_history(hist))


def test_an_empty_history_is_compacted_to_nothing(spark, scratch_dir):
    hist, *_ = halves(spark)
    compaction.append_batches(hist.limit(0), f"{scratch_dir}/history")
    assert compaction.compact_history(spark, f"{scratch_dir}/history") == []
    assert read_versioned(spark, f"{scratch_dir}/history").count() == 0
    assert compaction.compact_history(spark, f"{scratch_dir}/never written") == []


def test_rows_are_numbered_without_gaps(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("id")).repartition(7)
    assert sorted((r.id, r.n) for r in number_rows(df, ["id"], "n").collect()) == [(i, i) for i in range(1000)]
    assert number_rows(df.limit(0), ["id"], "n").count() == 0
