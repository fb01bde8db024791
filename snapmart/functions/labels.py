"""Bucket labels and calendar keys used by the reporting models.

A NULL input falls through every test and gets the final ``else`` label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rank buckets, best first: (upper rank bound, label); anything else is "Other".
RANK_BUCKETS = ((10, "Top_10"), (50, "Top_50"), (100, "Top_100"))
RANK_OTHER = "Other"
RANK_LABELS = ("Top_10", "Top_50", "Top_100", "Other")

# 24-hour movement buckets on the change in percent: (exclusive lower bound, label).
MOVEMENT_BUCKETS = ((10, "Strong_Growth"), (0, "Growth"), (-10, "Decline"))
MOVEMENT_OTHER = "Strong_Decline"
MOVEMENT_LABELS = ("Strong_Growth", "Growth", "Decline", "Strong_Decline")

# Market mood on the mean 24-hour change: (exclusive lower bound, label).
SENTIMENT_BUCKETS = ((5, "Very Bullish"), (0, "Bullish"), (-5, "Bearish"))
SENTIMENT_OTHER = "Very Bearish"
SENTIMENT_LABELS = ("Very Bullish", "Bullish", "Bearish", "Very Bearish")


def rank_category(rank: Column) -> Column:
    """Top_10 for rank <= 10, Top_50 for <= 50, Top_100 for <= 100, else Other."""
    out = F
    for bound, label in RANK_BUCKETS:
        out = out.when(rank <= bound, F.lit(label))
    return out.otherwise(F.lit(RANK_OTHER))


def movement_category(pct: Column) -> Column:
    """Strong_Growth above 10, Growth above 0, Decline above -10, else Strong_Decline."""
    out = F
    for bound, label in MOVEMENT_BUCKETS:
        out = out.when(pct > bound, F.lit(label))
    return out.otherwise(F.lit(MOVEMENT_OTHER))


def market_sentiment(mean_pct: Column) -> Column:
    """Very Bullish above 5, Bullish above 0, Bearish above -5, else Very Bearish."""
    out = F
    for bound, label in SENTIMENT_BUCKETS:
        out = out.when(mean_pct > bound, F.lit(label))
    return out.otherwise(F.lit(SENTIMENT_OTHER))


def sentiment_of_sum(total: Column, count: Column) -> Column:
    """market_sentiment of total / count, decided without dividing.

    ``mean > t`` is tested as ``total > t * count`` so that a mean that is a
    hair above a threshold is never rounded onto it.
    """
    out = F
    for bound, label in SENTIMENT_BUCKETS:
        out = out.when(total > F.lit(bound) * count, F.lit(label))
    return out.otherwise(F.lit(SENTIMENT_OTHER))


def month_key(day: Column) -> Column:
    """Integer month partition key: year * 100 + month, e.g. 202511."""
    return (F.year(day) * 100 + F.month(day)).cast("int")
