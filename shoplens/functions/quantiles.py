"""Exact rank quantiles without gathering a column into one task.

The shop's segmentation threshold for quantile q over n values is the value at
zero-based position ``min(floor(n*q), n-1)`` of the ascending order.  A global
sort or ``percentile_disc`` would hold every distinct value in one task, so the
position is found in two passes over a histogram instead:

1. Values are grouped into logarithmic buckets (``BUCKETS_PER_OCTAVE`` per
   power of two, at most a few tens of thousands in all), counted in a
   distributed aggregate.  Running counts over this small bucket table locate
   the bucket that holds each target position.
2. Only rows in those buckets are counted per distinct value; a running count
   inside the bucket gives the exact value at the position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_OCTAVE = 1024


def _bucket(x: Column) -> Column:
    """Monotone (non-decreasing) bucket number of a numeric value."""
    d = x.cast("double")
    mag = F.floor(F.log2(F.abs(d) + F.lit(1.0)) * F.lit(BUCKETS_PER_OCTAVE))
    return (F.signum(d) * mag).cast("long")


def rank_quantiles(df: DataFrame, value_cols: str | Sequence[str], quantiles: Sequence[float],
                   prefix: str | None = None) -> DataFrame:
    """One row holding, for every column and quantile, the value at zero-based
    position min(floor(n*q), n-1) of that column's non-null values.

    Output columns are ``<column>_<i>`` (i = index in ``quantiles``), or
    ``<prefix><i>`` when a single column and a prefix are given.  All columns
    are handled in the same two passes; a column without values gives null.
    """
    cols = [value_cols] if isinstance(value_cols, str) else list(value_cols)
    vals = df.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("m"), F.col(c).cast("decimal(38,6)").alias("v")) for m, c in enumerate(cols)
    ]))).filter(F.col("v").isNotNull())
    qs = F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(float(q)).alias("q")) for i, q in enumerate(quantiles)])

    hist = vals.groupBy("m", _bucket(F.col("v")).alias("b")).agg(F.count("*").alias("c"))
    # The bucket table is small (bounded by the number of log buckets per
    # column), so ordered windows over it are cheap.
    w = Window.partitionBy("m").orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.select("m", "b", "c", (F.sum("c").over(w) - F.col("c")).alias("before"),
                       F.sum("c").over(Window.partitionBy("m")).alias("n"))
    targets = (
        hist.select("*", F.inline(qs))
        .withColumn("pos", F.least(F.floor(F.col("n") * F.col("q")).cast("long"), F.col("n") - 1))
        .filter((F.col("before") <= F.col("pos")) & (F.col("pos") < F.col("before") + F.col("c")))
        .select("m", "qi", "b", (F.col("pos") - F.col("before")).alias("offset"))
    )
    # At most (columns x quantiles) target rows: a proven bound for the broadcast.
    cand = vals.withColumn("b", _bucket(F.col("v"))).join(F.broadcast(targets), ["m", "b"])
    per_value = cand.groupBy("m", "qi", "offset", "v").agg(F.count("*").alias("c"))
    w2 = Window.partitionBy("m", "qi").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picked = (
        per_value.withColumn("upto", F.sum("c").over(w2))
        .filter((F.col("upto") - F.col("c") <= F.col("offset")) & (F.col("offset") < F.col("upto")))
        .select("m", "qi", "v")
    )
    types = dict(df.dtypes)

    def name(c: str, i: int) -> str:
        return f"{prefix}{i}" if (prefix is not None and len(cols) == 1) else f"{c}_{i}"

    return picked.groupBy().agg(*[
        F.max(F.when((F.col("m") == m) & (F.col("qi") == i), F.col("v"))).cast(types[c]).alias(name(c, i))
        for m, c in enumerate(cols) for i in range(len(quantiles))
    ])
