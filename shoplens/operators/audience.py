"""Distinct visitors and buyers of any period, from one small summary per day.

A day's summary is a mergeable sketch of its users.  Merging is idempotent: a day taken
in twice, or rows that arrive late, only add users that the sketch lacks, so neither
earlier sessions nor orders are read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import utc_date
from shoplens.operators.cleaning import COMPLETED

SKETCH_BITS = 14
"""2 ** 14 registers: a standard error of about 0.8%, in at most 16 KB a day."""

SUMMARY = "date date, visitors binary, buyers binary"


def daily_audience(sessions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Rows (date, visitors, buyers): sketches of the users with a session, and of those with a completed order."""
    visits = sessions.select(utc_date("start_time").alias("date"), F.col("user_id").alias("visitor"), F.lit(None).cast("string").alias("buyer"))
    sold = transactions.where(F.col("status") == COMPLETED).select(utc_date("timestamp"), F.lit(None).cast("string"), "user_id")
    seen = visits.union(sold).where("date IS NOT NULL AND (visitor IS NOT NULL OR buyer IS NOT NULL)")
    return seen.groupBy("date").agg(F.hll_sketch_agg("visitor", SKETCH_BITS).alias("visitors"),
                                    F.hll_sketch_agg("buyer", SKETCH_BITS).alias("buyers"))


def merged(summaries: DataFrame) -> DataFrame:
    """One summary per date from several."""
    return summaries.groupBy("date").agg(F.hll_union_agg("visitors").alias("visitors"), F.hll_union_agg("buyers").alias("buyers"))


def audience(summaries: DataFrame, periods: Sequence[int] = (7, 30)) -> DataFrame:
    """Rows (date, days, visitors, buyers): estimates over each stored date and the ``days`` - 1 calendar dates before it."""
    days = F.explode(F.array(*(F.lit(p) for p in periods))).alias("days")
    spread = summaries.select(F.col("date").alias("of"), "visitors", "buyers", days).select(
        "days", "visitors", "buyers", F.explode(F.sequence("of", F.date_add("of", F.col("days") - 1))).alias("date"))
    counts = (F.hll_sketch_estimate(F.hll_union_agg(c)).cast("double").alias(c) for c in ("visitors", "buyers"))
    return spread.join(summaries.select("date"), "date", "left_semi").groupBy("date", "days").agg(*counts)
