"""Small DataFrame helpers: de-duplication, one-row attachment and ranked top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def _has_map(t: DataType) -> bool:
    if isinstance(t, MapType):
        return True
    if isinstance(t, ArrayType):
        return _has_map(t.elementType)
    if isinstance(t, StructType):
        return any(_has_map(f.dataType) for f in t.fields)
    return False


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for tables whose repeated keys are identical copies.

    Identical copies make this a plain ``distinct()`` over the projected
    columns, which plans as a hash aggregate (map-side combine, no sort).
    Keeping one copy per key with ``dropDuplicates`` would instead carry the
    other columns through ``first()``, which for arrays and strings falls back
    to a sort-based aggregate on both sides of the shuffle.  Top-level map
    columns, which cannot be grouped on, travel as sorted entry arrays.
    """
    fields = df.schema.fields
    if any(_has_map(f.dataType) and not isinstance(f.dataType, MapType) for f in fields):
        return df.dropDuplicates([key])
    maps = [f.name for f in fields if isinstance(f.dataType, MapType)]
    if not maps:
        return df.distinct()
    enc = df.select(*[F.array_sort(F.map_entries(F.col(c))).alias(c) if c in maps else F.col(c) for c in df.columns])
    return enc.distinct().select(
        *[F.map_from_entries(F.col(c)).alias(c) if c in maps else F.col(c) for c in df.columns])


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row frame (a global aggregate) to every row.

    The row travels as a scalar subquery, computed once and shipped to the
    tasks as a literal, so no join or cross product is planned.
    """
    cols = one_row.columns
    packed = one_row.select(F.struct(*cols).alias("_row")).scalar()
    return df.select("*", packed.alias("_row")).select(
        *[F.col(c) for c in df.columns], *[F.col(f"_row.{c}").alias(c) for c in cols]
    )


def one_row(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Combine several one-row global aggregates into a single one-row frame."""
    out = first
    for o in others:
        out = attach_row(out, o)
    return out


def ranked_top(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k.

    The limit runs as a distributed top-k (TakeOrderedAndProject); the numbering
    window then sees at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias(rank_col), *top.columns)


def top_n_per_key(df: DataFrame, key: str, order: Sequence[Column], n: int,
                  rank_col: str = "rank", salt_buckets: int = 32, salt_col: str | None = None) -> DataFrame:
    """Rows ranked 1..n within each ``key`` by ``order``, skew-safe.

    For small ``n`` Spark plans a partial ``WindowGroupLimit`` before the
    shuffle: every map task keeps at most n rows per key, so even a key with
    a large share of all rows reaches the final window as n rows per task.
    Above Spark's group-limit threshold a salted first pass keeps n rows per
    (key, salt) group before the final per-key window.  Both are exact.
    """
    threshold = int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    w = Window.partitionBy(key).orderBy(*order)
    if n <= threshold:
        return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= n)
    salt_src = F.col(salt_col) if salt_col else F.monotonically_increasing_id()
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_src), F.lit(salt_buckets)))
    w1 = Window.partitionBy(key, "_salt").orderBy(*order)
    pre = salted.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= n).drop("_r1", "_salt")
    return pre.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= n)
