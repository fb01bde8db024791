"""Mixing a corpus to target domain weights with soft membership.

1. A naive Bayes classifier over hashed words, fitted on a labelled table,
   gives every document its probabilities of belonging to each domain.
2. Every document gets a rate, how often it should be used. Starting from 1,
   projected gradient steps of a least-squares problem change the rates, never
   below 0, until the expected tokens of every domain meet its target. The step
   for a document depends on its probabilities and on the domains' present
   excess alone, so a round is one aggregate over a narrow table.

Rules: NULL or empty texts have no tokens and the labelled table's domain
shares as probabilities; rows with equal ids count as one document; rows with
a NULL domain are not learned from; extra columns are kept by ``resample`` and
dropped elsewhere; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.labels import MAX_FITTED, sample_by_hash
from snapmart.sinks.work import new_work_dir

BINS = 1 << 13
#: Words a document's evidence is counted for; more would only push probabilities to 0 and 1.
EVIDENCE_WORDS = 30
MAX_ROUNDS, TOLERANCE = 40, 1e-3


def _words(documents: DataFrame, *columns: str) -> DataFrame:
    word = F.explode(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\s\p{Punct}]+")).alias("word")
    return documents.select("doc_id", *columns, word).select(
        "doc_id", *columns, F.when(F.col("word") != "", F.pmod(F.xxhash64("word"), F.lit(BINS))).cast("int").alias("bin"))


def domain_posteriors(documents: DataFrame, labelled: DataFrame, domains: list[str], max_fitted: int = MAX_FITTED) -> DataFrame:
    """doc_id, n_tokens (words) and a probability column ``p0``, ``p1``, ... for each of ``domains``.

    ``labelled`` has doc_id, text and domain; at most ``max_fitted`` of its
    rows are learned from.
    """
    known = labelled.where(F.col("domain").isin(domains))
    chosen = F.broadcast(sample_by_hash(known.select("doc_id"), "doc_id", max_fitted).distinct())  # bounded by max_fitted
    counts = _words(known.join(chosen, "doc_id"), "domain").where("bin IS NOT NULL").groupBy("bin").agg(
        *(F.count(F.when(F.col("domain") == d, 1)).alias(f"c{k}") for k, d in enumerate(domains)))
    totals = counts.agg(*(F.coalesce(F.sum(f"c{k}"), F.lit(0)).alias(f"t{k}") for k in range(len(domains)))).first()
    whole = sum(totals) + len(domains)
    model = F.broadcast(counts.select("bin", *(F.log((F.col(f"c{k}") + 0.5) / (totals[k] + 0.5 * BINS)).alias(f"l{k}") for k in range(len(domains)))))  # at most BINS rows
    logs = _words(documents).join(model, "bin", "left").groupBy("doc_id").agg(
        F.count("bin").alias("n_tokens"), *(F.coalesce(F.avg(f"l{k}"), F.lit(0.0)).alias(f"l{k}") for k in range(len(domains))))
    evidence = F.least("n_tokens", F.lit(EVIDENCE_WORDS))
    scores = [F.col(f"l{k}") * evidence + F.log(F.lit((totals[k] + 1) / whole)) for k in range(len(domains))]
    logs = logs.select("doc_id", "n_tokens", *(s.alias(f"s{k}") for k, s in enumerate(scores)))
    highest = F.greatest(*(f"s{k}" for k in range(len(domains)))) if len(domains) > 1 else F.col("s0")
    raised = logs.select("doc_id", "n_tokens", *(F.exp(F.col(f"s{k}") - highest).alias(f"e{k}") for k in range(len(domains))))
    total = reduce(add, (F.col(f"e{k}") for k in range(len(domains))))
    return raised.select("doc_id", "n_tokens", *((F.col(f"e{k}") / total).alias(f"p{k}") for k in range(len(domains))))


def domains_of(labelled: DataFrame) -> list[str]:
    """Names of the domains of a labelled table, one unnamed domain if it has none."""
    return sorted(r[0] for r in labelled.where("domain IS NOT NULL").select("domain").distinct().collect()) or ["unknown"]


def smoothed_weights(shares: dict[str, float], exponent: float = 0.7) -> dict[str, float]:
    """Target weights that raise small domains: shares to the power of ``exponent``, summing to 1."""
    raised = {d: s**exponent for d, s in shares.items()}
    total = sum(raised.values()) or 1.0
    return {d: r / total for d, r in raised.items()}


def mixing_rates(documents: DataFrame, labelled: DataFrame, domains: list[str], weights: dict[str, float] | None = None) -> DataFrame:
    """doc_id, n_tokens, ``domain`` (the likeliest), ``probabilities`` and ``rate`` of every document.

    ``weights`` gives each domain's share of the corpus's tokens; without it,
    the present shares are smoothed (``smoothed_weights``). Rates keep the total number of tokens.
    """
    spark, work = documents.sparkSession, new_work_dir(documents.sparkSession, "mixing")
    domain_posteriors(documents, labelled, domains).write.parquet(work)
    rows, count = spark.read.parquet(work), len(domains)
    chances = [F.col(f"p{k}") for k in range(count)]

    def tokens_at(rate: Column) -> list[float]:
        found = rows.agg(*(F.sum(F.col("n_tokens") * p * rate) for p in chances)).first()
        return [float(x or 0) for x in found]

    rate: Column = F.lit(1.0)
    present = now = tokens_at(rate)
    total = sum(present)
    if weights is None:
        weights = smoothed_weights({d: n / total if total else 0.0 for d, n in zip(domains, present, strict=True)})
    targets = [weights.get(d, 0.0) * total for d in domains]
    for _ in range(MAX_ROUNDS):
        excess = [n - t for n, t in zip(now, targets, strict=True)]
        if max(map(abs, excess)) <= TOLERANCE * total:
            break
        # Each domain's error counts relative to its size, which makes a full step safe for any memberships.
        step = [e / n if n else 0.0 for e, n in zip(excess, present, strict=True)]
        rate = F.greatest(rate - reduce(add, (p * s for p, s in zip(chances, step, strict=True))), F.lit(0.0))
        now = tokens_at(rate)
    likeliest = F.array_max(F.array(*(F.struct(p.alias("p"), F.lit(-k).alias("k"), F.lit(d).alias("d")) for k, (p, d) in enumerate(zip(chances, domains, strict=True)))))
    return rows.select("doc_id", "n_tokens", likeliest["d"].alias("domain"), F.array(*chances).alias("probabilities"), rate.alias("rate"))


def resample(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """``documents`` with each row repeated by its rate; a part of a copy is kept for as large a part of the ids, by hash."""
    whole = F.floor("rate")
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("mixing")), F.lit(1 << 30)) / float(1 << 30)
    copies = (whole + F.when(drawn < F.col("rate") - whole, 1).otherwise(0)).cast("int")
    numbers = rates.select("doc_id", F.explode(F.array_repeat(F.lit(0), copies)).alias("copy")).drop("copy")
    return documents.join(numbers, "doc_id").select(*documents.columns)
