"""Buyers won in each week, and what they do in the weeks that follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import MONEY, utc_date
from shoplens.functions.frames import attach_row
from shoplens.operators.cleaning import completed_transactions


def buyer_cohorts(transactions: DataFrame) -> DataFrame:
    """One row per cohort (the Monday of its buyers' first order) and week since, up to the latest order of any buyer.

    Orders are summed per buyer and week before the first week is looked up, so
    a buyer with very many orders is a few rows.  Weeks without orders have zeros.
    """
    orders = completed_transactions(transactions).where("user_id IS NOT NULL AND timestamp IS NOT NULL")
    week = F.trunc(utc_date("timestamp"), "week").alias("week")
    weekly = orders.groupBy("user_id", week).agg(F.sum("total").alias("revenue"))
    dated = weekly.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    active = dated.groupBy("cohort_week", "week").agg(F.count("*").alias("active_buyers"), F.sum("revenue").alias("revenue"))

    cohorts = active.where("week = cohort_week").select("cohort_week", F.col("active_buyers").alias("buyers"))
    weeks = F.floor(F.date_diff("last_week", "cohort_week") / 7).cast("int")
    grid = attach_row(cohorts, active.agg(F.max("week").alias("last_week"))).select(
        "cohort_week", "buyers", F.explode(F.sequence(F.lit(0), weeks)).alias("week_no"))
    active = active.withColumn("week_no", (F.date_diff("week", "cohort_week") / 7).cast("int")).drop("week")
    count = F.coalesce("active_buyers", F.lit(0))
    return grid.join(active, ["cohort_week", "week_no"], "left").select(
        "cohort_week", "week_no", "buyers", count.alias("active_buyers"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"), (count / F.col("buyers")).alias("retention"))
