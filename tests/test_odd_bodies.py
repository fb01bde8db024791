"""Bodies that are valid JSON but awkward: each must be read in full, next to normal ones. All are made up."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from snapmart.sources.responses import parse_responses


def body(tokens: str, timestamp: str = "5", name: str = '"Bit"') -> str:
    return f'{{"timestamp": {timestamp}, "data": [{{"id": "bitcoin", "name": {name}, "tokens": {tokens}}}]}}'


def test_bodies_reach_python_tasks_a_few_megabytes_at_a_time(spark):
    rows = spark.range(12, numPartitions=1).select(F.col("id").alias("response_id"), F.repeat(F.lit("x"), 1 << 20).alias("body"))
    assert parse_responses(rows).where("status = 'malformed'").count() == 12

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [len(batch)]})

    found = [r.rows for r in rows.mapInArrow(sizes, "rows long").collect()]
    assert sum(found) == 12
    assert max(found) <= 5
