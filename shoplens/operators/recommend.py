"""Products to show next, by what is viewed together with those a user has seen.

Likeness between products is a sparse matrix.  It is cut by candidate into
blocks that fit into a task, and all users stream past each block: a user's scores for its
candidates are summed in memory, and only the best few leave the task.  No
table of users and products is ever written or shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.frames import distinct_by
from shoplens.operators.affinity import cooccurrence_of
from shoplens.session import new_run_dir
from shoplens.sources import storage

# The function below travels to the Python workers by value, so the executors need
# numpy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_PAIRS = 4_000_000
FOUND = "user_id string, candidate bigint, score double"


def _numbered(viewed: DataFrame) -> DataFrame:
    """Every viewed product with the number of its sessions and a number of its own, in the order of product_id."""
    spark = viewed.sparkSession
    counts = viewed.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("n"))
    rows = counts.repartitionByRange("product_id").sortWithinPartitions("product_id").withColumn(
        "number", F.monotonically_increasing_id())
    return spark.read.schema(rows.schema).parquet(storage.write_version(rows, new_run_dir(spark, "viewed_products")))


def likeness(viewed: DataFrame, numbered: DataFrame) -> DataFrame:
    """Rows (seen, candidate, likeness) for all products viewed together, in both directions.

    Likeness is the number of common sessions by the root of the product of both products' numbers.
    """
    pairs = cooccurrence_of(viewed)
    for side in ("a", "b"):
        pairs = pairs.join(numbered.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"n_{side}"),
                                           F.col("number").alias(side)), f"product_{side}")
    value = F.col("co_occurrence_count") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))
    both = F.array(F.struct(F.col("a").alias("seen"), F.col("b").alias("candidate")),
                   F.struct(F.col("b").alias("seen"), F.col("a").alias("candidate")))
    return pairs.select(F.inline(both), value.alias("likeness"))


def _best(k: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score users against the block's candidates; the block's pairs come first, in the order of ``seen``."""
        held, block, places = [], None, None
        for batch in batches:
            at, is_user = batch["block"].to_numpy(), batch["user_id"].is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(at) != 0) | (is_user[1:] != is_user[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(at)]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if at[start] != block:
                    held, block, places = [], at[start], None
                if not is_user[start]:
                    held.append([part[c].to_numpy() for c in ("number", "candidate", "likeness")])
                    continue
                if places is None:
                    seen, candidates, values = map(np.concatenate, zip(*held)) if held else (np.empty(0, int),) * 3
                    names, places = np.unique(candidates, return_inverse=True)
                    held = []
                found = [[], [], []]
                for user, products in zip(part["user_id"].to_pylist(), part["products"]):
                    products = np.sort(products.values.to_numpy())
                    first, last = np.searchsorted(seen, products), np.searchsorted(seen, products, "right")
                    rows = np.repeat(first - np.cumsum(last - first) + (last - first), last - first) + np.arange((last - first).sum())
                    scores = np.floor(np.bincount(places[rows], values[rows], len(names)) * 1e9 + 0.5) / 1e9
                    scores[np.isin(names, products, assume_unique=True)] = 0
                    best = np.flatnonzero(scores > 0)
                    if len(best) > k:
                        best = best[scores[best] >= np.partition(scores[best], -k)[-k]]
                        best = best[np.lexsort((names[best], -scores[best]))[:k]]
                    found[0] += [user] * len(best)
                    found[1].append(names[best])
                    found[2].append(scores[best])
                yield pa.record_batch([pa.array(found[0], pa.string()), pa.array(np.concatenate(found[1]).astype(np.int64)),
                                       pa.array(np.concatenate(found[2]).astype(float))], ["user_id", "candidate", "score"])
    return score


def product_recommendations(sessions: DataFrame, products: DataFrame, k: int = 10, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """Rows (user_id, rank, product_id, score): per user, the ``k`` best active products in stock that they haven't seen.

    A product's score is the sum of its likeness to every product the user has seen;
    equal scores come in the order of product_id, and products without a score are left out.
    """
    spark = sessions.sparkSession
    views = distinct_by(sessions.select("session_id", "user_id", "viewed_products"), "session_id").select(
        "user_id", F.array_sort(F.array_distinct(F.array_compact("viewed_products"))).alias("products"))
    viewed = spark.read.schema(views.schema).parquet(storage.write_version(views, new_run_dir(spark, "viewed")))
    numbered = _numbered(viewed)
    offered = numbered.join(products.where("is_active AND current_stock > 0").select("product_id"), "product_id").select(
        F.col("number").alias("candidate"))
    pairs = likeness(viewed, numbered).join(offered, "candidate").withColumnRenamed("seen", "number")
    pairs = spark.read.schema(pairs.schema).parquet(storage.write_version(pairs, new_run_dir(spark, "likeness")))
    blocks = max(spark.sparkContext.defaultParallelism, -(-pairs.count() // block_pairs))

    seen = viewed.where("user_id IS NOT NULL").select("user_id", F.explode("products").alias("product_id")).distinct()
    seen = seen.join(numbered.select("product_id", "number"), "product_id").groupBy("user_id").agg(
        F.collect_list("number").alias("products"))
    users = seen.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    cut = pairs.withColumn("block", F.pmod(F.hash("candidate"), F.lit(blocks)))
    line = cut.unionByName(users, allowMissingColumns=True).repartitionById(blocks, F.col("block")).sortWithinPartitions(
        "block", F.col("user_id").isNotNull(), "number")
    found = line.mapInArrow(_best(k), FOUND)

    # Numbers follow the order of product_id, so they settle ties as well.
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "candidate")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(numbered, top["candidate"] == numbered["number"]).select("user_id", "rank", "product_id", "score")
