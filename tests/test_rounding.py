"""Rates and means are rounded once, half-up, from the exact quotient."""

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from shoplens.functions.columns import pct, ratio_half_up


def test_quotients_near_a_half(spark):
    rows = [(3079, 20013), (1, 8), (5, 1000), (0, 7), (7, 7), (1, 3), (2, 3), (5, 0), (5, None), (None, 5)]
    df = spark.createDataFrame(rows, "n long, d long").select("n", "d", pct("n", "d").alias("p"))
    for n, d, p in df.collect():
        exact = Decimal(n or 0) * 100 / d if d else Decimal(0)
        assert p == float(exact.quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert df.where("d = 20013").first()["p"] == 15.38


def test_mean_money(spark):
    df = spark.sql("SELECT cast(246912.34 AS decimal(28,2)) AS total, 20001L AS orders")
    assert df.select(ratio_half_up("total", "orders", 2)).first()[0] == Decimal("12.34")
    assert df.select(ratio_half_up(-F.col("total"), "orders", 2)).first()[0] == Decimal("-12.34")
